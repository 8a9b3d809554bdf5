"""Near-duplicate documents by SimHash: fingerprints, bit-sliced comparison, components.

Two fingerprints within ``radius`` differing bits agree on at least two of ``radius + 2``
blocks of bits, so each distinct fingerprint is filed once under every pair of blocks and only
fingerprints filed together are compared. A file's fingerprints are held as vertical bit
planes: one 64-bit word holds one bit of 64 fingerprints, and carry-save counters add up 64
distances at a time. Blocks in which every distance has passed the radius are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.operators.graph import connected_components

SHINGLE_WORDS = 4
RADIUS = 4
#: Fingerprints compared by one task under one pair of blocks; fuller files are cut into parts
#: and every two parts meet in a task of their own.
FILE_SIZE = 8192
WORD = np.uint64(64)
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text: a bit is set when it is set in over half of the
    XXH64 hashes (seed 42) of its word shingles. A text without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
                if len(words) >= shingle_words else [b" ".join(words)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    votes = sum(part.sum(axis=0, dtype=np.uint8).astype(np.int64)
                for part in np.split(bits, range(255, len(bits), 255)))
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text", out_col: str = "fingerprint",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with its SimHash as a signed 64-bit ``out_col``; a null text counts as empty."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t or b"", shingle_words) for t in texts.cast(pa.binary()).to_pylist()],
                        pa.int64())

    return docs.withColumn(out_col, of(F.col(text_col)))


def _over(counter: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose vertical counter (lowest bit first) is above ``radius``."""
    above, equal = over.copy(), np.full_like(over, ALL)
    for k in reversed(range(len(counter))):
        if radius >> k & 1:
            equal &= counter[k]
        else:
            above |= equal & counter[k]
            equal &= ~counter[k]
    return above


def near_pairs(prints: np.ndarray, ends: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j), i < j < ends[i], of fingerprints within ``radius`` bits of each other,
    in portions of at most 64 partners for each i. ``ends[i]`` is the end of i's file."""
    n = len(prints)
    words = n // 64 + 2
    planes = np.zeros((64, words * 8), np.uint8)
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(bits, axis=0, bitorder="little").T
    planes[:, :packed.shape[1]] = packed
    planes = planes.view(np.uint64)
    at, offset = np.arange(n), 1
    while len(at := at[ends[at] - at > offset]):
        left = np.minimum(ends[at] - at - offset, 64).astype(np.uint64)
        lanes = ALL >> (WORD - left)
        rows, word = at, (at + offset) // 64
        shift = ((at + offset) % 64).astype(np.uint64)
        counter = [np.zeros(len(rows), np.uint64) for _ in range(radius.bit_length())]
        over = np.zeros(len(rows), np.uint64)
        for k in range(64):
            plane = planes[k]
            # shifting by 64 is undefined, hence the two steps
            window = plane[word] >> shift | (plane[word + 1] << np.uint64(1)) << (np.uint64(63) - shift)
            carry = window ^ -(prints[rows] >> np.uint64(k) & np.uint64(1))
            for digit in counter:
                digit ^= carry
                carry &= ~digit
            over |= carry
            if k % 8 == 7:
                lanes = lanes & ~_over(counter, over, radius)
                alive = lanes != 0
                if not alive.all():
                    rows, word, shift, lanes, over = (x[alive] for x in (rows, word, shift, lanes, over))
                    counter = [digit[alive] for digit in counter]
                if not len(rows):
                    break
        if len(rows):
            hit, lane = np.nonzero(np.unpackbits(lanes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            yield rows[hit], rows[hit] + offset + lane
        offset += 64


def _join_up(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the linked positions a and b, and all linked to them before, one smallest root."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root != (up := root[root])).any():
            root[:] = up


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links that hold each file's near fingerprints together: a tree, not all pairs."""
    def links(files: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        edge = np.flatnonzero((files[1:] != files[:-1]).any(axis=1)) + 1
        bounds = np.concatenate([edge, [len(files)]])
        ends = np.repeat(bounds, np.diff(bounds, prepend=0))
        root = np.arange(len(files))
        for a, b in near_pairs(prints, ends, radius):
            _join_up(root, a, b)
        tied = np.flatnonzero(root != np.arange(len(root)))
        a, b = prints[tied].view(np.int64), prints[root[tied]].view(np.int64)
        return pa.record_batch({"src": np.minimum(a, b), "dst": np.maximum(a, b)})

    files, prints = np.zeros((0, 2), np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        file, part, fingerprint = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        files = np.concatenate([files, np.stack([file, part], axis=1)])
        prints = np.concatenate([prints, fingerprint.view(np.uint64)])
        whole = int(np.flatnonzero((files != files[-1]).any(axis=1))[-1:].sum() + 1) if len(files) else 0
        if len(files) and (files[0] != files[-1]).any():  # the last file may go on in the next batch
            yield links(files[:whole], prints[:whole])
            files, prints = files[whole:], prints[whole:]
    if len(files):
        yield links(files, prints)


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, file_size: int = FILE_SIZE) -> DataFrame:
    """Links (src < dst) between the distinct values of ``prints.fingerprint`` that connect
    exactly those reachable from each other over steps of at most ``radius`` bits."""
    bounds = [64 * k // (radius + 2) for k in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(bounds, bounds[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keys = [F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(signed(a | b))))
            for k, (a, b) in enumerate(combinations(blocks, 2))]
    filed = prints.select("fingerprint").distinct().select(F.explode(F.array(*keys)).alias("file"), "fingerprint")
    full = (filed.groupBy("file").count().where(F.col("count") > file_size)
            .select("file", F.ceil(F.col("count") / (file_size // 2)).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("parts")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                           lambda other: (F.least(own, other) * F.col("parts") + F.greatest(own, other)).cast("long"))
    dealt = (filed.join(full, "file", "left")
             .select("file", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long")))
                                       .otherwise(meetings)).alias("part"), "fingerprint"))
    return (dealt.repartition("file", "part").sortWithinPartitions("file", "part")
            .mapInArrow(lambda batches: _compare(batches, radius), "src long, dst long").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row (``id_col``, fingerprint, component_id) for each row of ``docs``.

    ``component_id`` is the smallest id reachable over fingerprints at most ``radius`` bits
    apart. Null and empty texts have fingerprint 0 and are linked like any other; repeated rows
    give repeated rows; a null id is never a component's id unless all its ids are null. Other
    columns of ``docs`` are ignored. An empty table gives an empty result."""
    prints = (with_fingerprint(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                               shingle_words=shingle_words)
              .select("id", "fingerprint").checkpoint())
    components = connected_components(fingerprint_links(prints, radius))
    first = (prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
             .join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
             .checkpoint())
    smallest = first.groupBy("component").agg(F.min("first").alias("component_id")).checkpoint()
    # checkpointed, so that adaptive execution can split the fingerprint most documents share
    named = first.join(smallest, "component").select("fingerprint", "component_id").checkpoint()
    return (prints.join(named, "fingerprint")
            .select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    "component_id"))


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with only the document of smallest id of each near-duplicate group."""
    kept = (near_duplicates(docs, id_col, text_col, shingle_words, radius)
            .where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("kept_id")))
    return docs.join(kept, docs[id_col].eqNullSafe(kept["kept_id"]), "left_semi")
