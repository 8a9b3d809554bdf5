"""Training sequences of fixed length: documents' tokens are concatenated and cut.

A first pass tokenises every partition where it lies and adds up its tokens; a prefix sum over
these totals gives each document its place in one stream of all tokens. A second pass cuts the
stream into fixed windows. Only windows that cross the edge of a batch of rows come in several
boundary records, which are then put together, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.token_files import encoder
from fieldwork.session import scratch_path

LENGTH = 2048
END_ID = 1


class Windows:
    """Where the sequences of a token stream lie. What is left after the last full one is cut
    into powers of two, so that nothing needs padding."""

    def __init__(self, total: int, length: int):
        self.length, self.full = length, total // length
        rest = total % length
        sizes = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
        self.tail = self.full * length + np.cumsum([0, *sizes])

    def at(self, places: np.ndarray) -> np.ndarray:
        """The sequence that holds each place in the stream."""
        beyond = self.full - 1 + np.searchsorted(self.tail, places, side="right")
        return np.where(places < self.full * self.length, places // self.length, beyond)

    def start(self, sequences: np.ndarray) -> np.ndarray:
        """Where each sequence begins; that of the next one is its end."""
        return np.where(sequences < self.full, sequences * self.length, self.tail[np.maximum(sequences - self.full, 0)])


def _write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """First pass: (doc_id, ids, n_tokens, part, before) of ``docs`` (doc_id, text), ``before`` being
    the tokens of earlier rows of the same partition."""
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, encode = TaskContext.get().partitionId(), 0, encoder(tokenizer_json).encode
        for batch in batches:
            rows = [encode(text or "", end_id) for text in batch.column("text").to_pylist()]
            at = np.cumsum([0, *(len(r) // 4 for r in rows)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(rows, pa.binary()), pa.array(np.diff(at), pa.int64()),
                 pa.array(np.full(len(rows), part), pa.int64()), pa.array(before + at[:-1], pa.int64())],
                ["doc_id", "ids", "n_tokens", "part", "before"])
            before += int(at[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    (docs.mapInArrow(tokenize, f"doc_id {kind}, ids binary, n_tokens long, part long, before long")
     .write.option("compression", "zstd").parquet(path))


def _cut(tokens: DataFrame, windows: Windows, offsets: np.ndarray) -> DataFrame:
    """Second pass: the part of each sequence that lies in one batch of rows."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            n, part, before = (batch.column(c).to_numpy() for c in ("n_tokens", "part", "before"))
            start = offsets[part] + before
            first, last = windows.at(start), windows.at(start + n - 1)
            row = np.repeat(np.arange(len(n)), last - first + 1)
            sequence = first[row] + np.arange(len(row)) - np.searchsorted(row, row)
            opening = windows.start(sequence)
            begin = np.maximum(start[row], opening)
            end = np.minimum((start + n)[row], windows.start(sequence + 1))
            # rows of different files may meet in a batch, so the stream can jump
            fresh = np.flatnonzero(np.r_[True, (sequence[1:] != sequence[:-1]) | (begin[1:] != end[:-1])])
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), "V4")
            flat = np.r_[0, np.cumsum(end - begin)]
            cuts = np.r_[flat[fresh], flat[-1]]
            pieces = pa.StructArray.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), *map(pa.array, (begin - start[row], end - begin, n[row], begin - opening))],
                ["doc_id", "start", "length", "doc_tokens", "offset"])
            own = sequence[fresh]
            yield pa.RecordBatch.from_arrays(
                [pa.array(own), pa.array(begin[fresh] - opening[fresh]), pa.array(np.diff(cuts) == windows.start(own + 1) - opening[fresh]),
                 pa.array([ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.r_[fresh, len(row)], pa.int32()), pieces)],
                ["sequence_id", "at", "whole", "ids", "pieces"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    piece = f"struct<doc_id: {kind}, start: long, length: long, doc_tokens: long, offset: long>"
    return tokens.select("doc_id", "ids", "n_tokens", "part", "before").mapInArrow(
        cut, f"sequence_id long, at long, whole boolean, ids binary, pieces array<{piece}>")


def packed_sequences(docs: DataFrame, tokenizer_json: str, length: int = LENGTH, end_id: int = END_ID,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(sequence_id, ids, pieces): all tokens of ``docs``, an end id after each document, in sequences
    of ``length`` ids, as little-endian 32-bit integers. Only the last few are shorter, each a power of
    two long.

    ``pieces`` (doc_id, start, length, doc_tokens, offset) says which part of which document lies
    where in the sequence. Null and empty texts hold the end id only; repeated rows and null ids are
    documents of their own; an empty table gives no sequence; other columns are left out. For
    ``tokenizer_json`` see ``token_files.tokenized``. Two tables are written to the scratch folder."""
    spark = docs.sparkSession
    path, cut_path = scratch_path(spark, "packing-tokens"), scratch_path(spark, "packing-sequences")
    _write_tokens(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), path, tokenizer_json, end_id)
    tokens = spark.read.parquet(path)
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()  # one number for each partition
    sizes = np.zeros(1 + max((r["part"] for r in totals), default=0), np.int64)
    for part, n in totals:
        sizes[part] = n
    _cut(tokens, Windows(int(sizes.sum()), length), np.cumsum(sizes) - sizes).write.option("compression", "zstd").parquet(cut_path)
    records = spark.read.parquet(cut_path)
    # the records of one sequence hold at most ``length`` tokens together
    joined = (records.where("not whole").groupBy("sequence_id")
              .agg(F.sort_array(F.collect_list(F.struct("at", "ids", "pieces"))).alias("r"))
              .select("sequence_id", F.aggregate("r.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"),
                      F.flatten("r.pieces").alias("pieces")))
    return records.where("whole").select("sequence_id", "ids", "pieces").unionAll(joined)
