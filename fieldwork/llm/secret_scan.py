"""Credentials in text, also when they are wrapped in encodings.

Three kinds are matched in the text itself. A worklist then unwraps URL escapes, Unicode
escapes, base64 and compressed data, again and again until nothing new appears; each layer is
scanned in turn and its finds are mapped back to the original text.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect, insort
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate
from string import ascii_letters, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")  # without one, ASSIGN can't match
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
ESCAPE = re.compile(r"((?:%[0-9A-Fa-f]{2})+)|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
# The run may go on over line breaks, as many tools wrap it.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}+(?:\r?\n[ \t]*+[A-Za-z0-9+/_-]++)*+")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]++")
URL_SAFE = str.maketrans("-_", "+/")
PACKED = re.compile(rb"\x1f\x8b|\x78[\x01\x5e\x9c\xda]")
#: Texts without any of these hold neither a secret nor another layer.
HOLDS = re.compile(r"[A-Za-z0-9+/_-]{16}|%[0-9A-Fa-f]{2}|\\[ux][0-9A-Fa-f]{2}|(?:" + "|".join(NAMES) + ")", re.I | re.A)
#: Compressed data is unpacked from PIECE bytes at a time and scanned in texts of about SCANNED
#: characters, each with the last ones of the text before.
PIECE, SCANNED, OVERLAP = 1 << 14, 1 << 24, 1 << 16
WRAPPED = ascii_letters + digits + "+/_- \t\r\n"

Span = tuple[str, int, int]


def direct_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) in the text as it stands, in code points, end exclusive."""
    spans = [("hex", *m.span()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    lower = text.lower()
    if any(name in lower for name in NAMES):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    return in_order(spans)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _unescaped(text: str) -> tuple[str, list[tuple[int, int]]] | None:
    """The text without URL and Unicode escapes and, for each character, where it came from."""
    out, origin, at = [], [], 0
    for m in ESCAPE.finditer(text):
        try:
            more = bytes.fromhex(m[1].replace("%", "")).decode() if m[1] else chr(int(m[2] or m[3], 16))
        except UnicodeDecodeError:
            continue
        out += [text[at:m.start()], more]
        origin += [(k, k + 1) for k in range(at, m.start())]
        # characters of one byte have an escape of their own; others share the run
        single = len(more) * 3 == len(m[0]) if m[1] else False
        origin += [(m.start() + 3 * k, m.start() + 3 * k + 3) if single else m.span() for k in range(len(more))]
        at = m.end()
    if not out:
        return None
    return "".join([*out, text[at:]]), origin + [(k, k + 1) for k in range(at, len(text))]


def _packed_size(data: bytes, start: int) -> int:
    """Bytes from ``start`` on that are one compressed stream; 0 if there is none."""
    unzip, at = zlib.decompressobj(47), start
    try:
        while at < len(data) and not unzip.eof:
            unzip.decompress(data[at:at + PIECE])
            at += PIECE
    except zlib.error:
        return 0
    return min(at, len(data)) - len(unzip.unused_data) - start


def _unpacked(data: bytes, start: int, size: int) -> Iterator[str]:
    """The characters in a compressed stream, one for each byte, in pieces that overlap."""
    unzip, text, enough = zlib.decompressobj(47), "", SCANNED
    for at in range(start, start + size, PIECE):
        text += unzip.decompress(data[at:min(at + PIECE, start + size)]).decode("latin-1")
        if len(text) >= enough:
            cut = len(text.rstrip(WRAPPED))  # base64 that goes on is kept whole
            if cut:
                yield text
                text = text[min(cut, len(text) - OVERLAP):]
            enough = len(text) + SCANNED if cut else 2 * enough
    yield text


def _behind_base64(text: str, start: int, end: int) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Texts behind a run of base64 lines, with the origin of each character.

    The run may begin with other characters of the same alphabet, so it is decoded from each of four
    places. Every byte stands for a character of its own: secrets are ASCII, whatever is around them."""
    spans = [m.span() for m in BASE64_LINE.finditer(text, start, end)]
    body = "".join(text[a:b] for a, b in spans).translate(URL_SAFE)
    place = [k for a, b in spans for k in range(a, b)]
    firsts = list(accumulate((b - a for a, b in spans), initial=0))[:-1]
    for shift in range(4):
        chars = len(body) - shift
        data = base64.b64decode(body[shift:len(body) - (chars % 4 == 1)] + "=" * (-chars % 4 % 3))
        origin = lambda a, b: (place[shift + a * 4 // 3], place[min(shift - (-b * 4 // 3), len(place)) - 1] + 1)
        done = 0
        for first in firsts:  # compressed data begins with a line, or at one of the four places
            at = (first - shift) * 3 // 4 if first else 0
            if at < done or first and (first - shift) % 4 or not PACKED.match(data, at):
                continue
            if size := _packed_size(data, at):
                done = at + size
                whole = (origin(at, done)[0], re.compile("=*").match(text, origin(at, done)[1]).end())
                yield from ((inner, [whole] * len(inner)) for inner in _unpacked(data, at, size))
        inner = data.decode("latin-1")
        if HOLDS.search(inner):
            yield inner, [origin(k, k + 1) for k in range(len(inner))]


def _layers(text: str) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Texts one decoding step below this one, with the origin of each of their characters."""
    if ("%" in text or "\\" in text) and (found := _unescaped(text)):
        yield found
    for m in BASE64.finditer(text):
        yield from _behind_base64(text, *m.span())


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The direct spans, and those together with the ones found behind encodings."""
    direct = direct_spans(text)
    # the places of each layer's text, none overlapping: text that decodes to itself ends, copies elsewhere count
    digest = lambda t: sha256(t.encode("utf-8", "surrogatepass")).digest()
    found, seen, work = set(direct), {digest(text): [(0, len(text))]}, [(_layers(text), None)]
    while work:
        layers, origin = work[-1]
        inner, steps = next(layers, (None, None))
        if inner is None:
            work.pop()
            continue
        if origin is not None:
            same = steps and steps[0] is steps[-1]  # compressed text has one origin
            steps = [(origin[a][0], origin[b - 1][1]) for a, b in steps[:1 if same else None]] * (len(inner) if same else 1)
        if not inner:
            continue
        start, end, places = steps[0][0], steps[-1][1], seen.setdefault(digest(inner), [])
        k = bisect(places, (start, end))
        if k and places[k - 1][1] > start or k < len(places) and places[k][0] < end:
            continue
        insort(places, (start, end))
        found |= {(kind, steps[a][0], steps[b - 1][1]) for kind, a, b in direct_spans(inner)}
        work.append((_layers(inner), steps))
    return direct, in_order(list(found))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, direct, spans) of each row: arrays of (kind, start, end) in code points, ``direct``
    with those found in the plain text and ``spans`` with all.

    Null and empty texts have none. Repeated rows give repeated rows; other columns are left out."""
    span = "array<struct<kind: string, start: long, end: long>>"

    @F.arrow_udf(f"struct<direct: {span}, spans: {span}>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = [all_spans(t or "") for t in texts.to_pylist()]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        as_rows = lambda k: pa.array([[dict(zip(("kind", "start", "end"), s)) for s in r[k]] for r in rows], kind)
        return pa.StructArray.from_arrays([as_rows(0), as_rows(1)], ["direct", "spans"])

    return docs.select(F.col(id_col), scan(F.col(text_col)).alias("found")).select(F.col(id_col), "found.*")
