"""Token ids in ORC files: integer run-length encoding, row indexes, Bloom filters on ids.

Documents are tokenised where they lie and dealt out by ranges of their id, so files hold
ascending ids and a reader can skip stripes by their statistics or by the Bloom filter.
"""

from __future__ import annotations

import re
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

END_ID = 0
#: Encoded parts, and pieces, that a worker remembers; beyond that it starts afresh.
REMEMBERED = 400_000
# A byte-level tokenizer never joins a word to the one before it when a single space lies between.
PIECES = re.compile(r"(?<=\S)(?= \S)")
WIDE_SPACE = re.compile(r" (?:(?=\s)|(?<=\s ))")
LETTERS = "".join(chr(c) for c in range(0x100) if chr(c).isalpha() and c not in b"\xaa\xb5\xba")
#: Texts of these characters are split here as the tokenizer splits them.
PLAIN = re.compile(f"[\x00-\x7f{LETTERS}]*")
PARTS = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[0-9]+| ?[^\s{LETTERS}0-9]+|\s+(?!\S)|\s+", re.A)


class PartEncoder(dict):
    """Token ids, as little-endian 32-bit integers, of parts that the tokenizer never splits."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model = tokenizer.model
        # how the tokenizer spells the UTF-8 bytes of a character
        spelling = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelt = str.maketrans({c: spelling(c)[0][0] for c in (*map(chr, range(128)), *LETTERS)})
        self.ids = [k.to_bytes(4, "little") for k in range(max(tokenizer.get_vocab().values()) + 1)]

    def __missing__(self, part: str) -> bytes:
        ids = self.ids
        found = self[part] = b"".join([ids[t.id] for t in self.model.tokenize(part.translate(self.spelt))])
        return found


class TextEncoder(dict):
    """Token ids of whole texts, and of pieces that follow a single space."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.parts = PartEncoder(self.tokenizer)

    def ids(self, text: str) -> bytes:
        if PLAIN.fullmatch(text) and not any(token in text for token in self.added):
            return b"".join(map(self.parts.__getitem__, PARTS.findall(text)))
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        found = self[piece] = self.ids(f" {piece}")
        return found

    def encode(self, text: str, end_id: int = END_ID) -> bytes:
        """The ids of the whole text, as the tokenizer gives them, and the end id."""
        for known in (self, self.parts):
            if len(known) > REMEMBERED:
                known.clear()
        if PLAIN.fullmatch(text):
            first, others = text, ()
        elif WIDE_SPACE.search(text):
            first, *others = PIECES.split(text)
            others = [piece[1:] for piece in others]
        else:
            first, *others = text.split(" ")
        return b"".join([self.ids(first), *map(self.__getitem__, others), end_id.to_bytes(4, "little")])


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder for all tasks that a worker process runs."""
    return TextEncoder(tokenizer_json)


def tokenized(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids array<int>) of each row; a null text counts as empty and holds the end id
    only. ``tokenizer_json`` is the definition of a byte-level tokenizer that adds no prefix
    space and has no normaliser."""
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encode = encoder(tokenizer_json).encode
        rows = [encode(t or "") for t in texts.to_pylist()]
        offsets = np.cumsum([0, *(len(r) // 4 for r in rows)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), np.int32)))

    return docs.select(F.col(id_col).alias("doc_id"), ids(F.col(text_col)).alias("ids"))


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Write the token ids of ``docs`` to a new folder ``path``, in ascending order of id
    (nulls first; rows of equal id in no set order). Other columns are left out; an empty table
    gives a folder without rows."""
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    (tokenized(source.repartitionByRange("doc_id"), tokenizer_json, "doc_id")
     .sortWithinPartitions("doc_id").write
     .option("compression", "zstd").option("orc.create.index", "true").option("orc.row.index.stride", "1000")
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
     .orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, ids) as written; filters on doc_id skip stripes and row groups."""
    return spark.read.schema("doc_id long, ids array<int>").orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document stands in the stream of all token ids of the files in ``path``:
    (doc_id, start, n_tokens, ids_crc32). Rows of equal id follow each other in order of length
    and checksum."""
    @F.arrow_udf("struct<n_tokens: long, ids_crc32: long>")
    def measure(ids: pa.Array) -> pa.Array:
        values = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        at = ids.offsets.to_numpy()
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(at), pa.int64()),
             pa.array([zlib.crc32(values[a:b]) for a, b in zip(at, at[1:])], pa.int64())],
            ["n_tokens", "ids_crc32"])

    rows = (read_token_files(spark, path).withColumn("file", F.input_file_name())
            .select("doc_id", "file", measure("ids").alias("m")).select("doc_id", "file", "m.*").checkpoint())
    # files hold ascending ranges of ids, so their totals give each file's place in the stream
    files = rows.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("total"))
    before = (F.sum("total").over(Window.orderBy(F.asc_nulls_first("first"), "file")) - F.col("total")).alias("before")
    inside = Window.partitionBy("file").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("upto", F.sum("n_tokens").over(inside))
            .join(files.select("file", before), "file")
            .select("doc_id", (F.col("before") + F.col("upto") - F.col("n_tokens")).alias("start"),
                    "n_tokens", "ids_crc32"))
