"""The package's operators applied to the tables of a data folder, with production parameters."""

from __future__ import annotations

import os
import zlib
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm import (decontamination, divergence, lexical_search, line_dedup, mixing, packing, personal_data,
                           quality, secret_scan, simhash, token_files, toxicity)
from fieldwork.session import scratch_path
from fieldwork.sources import read_table

#: Environment variable with the folder of tokenizer definitions, and the definition used.
TOKENIZER_DIR, TOKENIZER = "TOKENIZER_DIR", "byte_bpe_50k.json"


def _third(doc_id: str = "doc_id") -> Column:
    """0, 1 or 2 by a checksum of the id; documents of 1 are held out from learning."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3


def _joined(spans: Column | str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of the documents with balanced sources, languages and topics."""
    sample = mixing.mix(read_table(spark, data_dir, "documents"))
    return sample.select("doc_id", "source", "lang", "weight", "probability")


def tokenizer_definition(folder: str | None = None) -> str:
    with open(os.path.join(folder or os.environ[TOKENIZER_DIR], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def token_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files and returns where each stands in them."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_definition())
    return token_files.token_index(spark, path)


def toxicity_model(spark: SparkSession, data_dir: str) -> dict:
    """The toxicity model of a data folder, learnt without the held-out third of its labels."""
    labels = read_table(spark, data_dir, "labels").where(_third() != 1)
    return toxicity.learn(read_table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score and whether it passes the threshold."""
    docs = read_table(spark, data_dir, "documents")
    return (docs.select("doc_id", toxicity.toxicity(toxicity_model(spark, data_dir), "text").alias("score"))
            .select("doc_id", (_third() == 1).alias("held_out"), "score",
                    (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality counts and verdict; documents labelled good are the trusted ones."""
    docs = read_table(spark, data_dir, "documents")
    good = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    ratios = quality.log_ratios(quality.rows_of(docs.select("doc_id", "text"), good), docs)
    return quality.judge(docs, ratios).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "llr")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontamination.contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the plain ones and all spans."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *(_count("direct", k).alias(f"n_{k}") for k in secret_scan.KINDS),
                        F.sha2(_joined("direct"), 256).alias("base_sha256"), _joined("spans").alias("spans"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages that an earlier document or position already has."""
    return line_dedup.without_repeats(read_table(spark, data_dir, "documents")).select("doc_id", "text", "n_removed")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans and their scores."""
    base = ("email", "ip", "card", "phone")
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    direct = F.filter("spans", lambda s: s["kind"].isin(*base))
    return found.select("doc_id", *(_count("spans", k).alias(f"n_{k}") for k in base),
                        F.sha2(_joined(direct), 256).alias("base_sha256"), _joined("spans").alias("spans"),
                        F.transform("spans", lambda s: s["score"]).alias("scores"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and the words that mark each."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item's words."""
    return lexical_search.best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into training sequences and returns where each piece of a document lies."""
    sequences = packing.packed_sequences(read_table(spark, data_dir, "documents"), tokenizer_definition())

    @F.arrow_udf("array<bigint>")
    def checksums(ids: pa.Array, lengths: pa.Array) -> pa.Array:
        rows = []
        for row, sizes in zip(ids.to_pylist(), lengths.to_pylist()):
            ends = [4 * n for n in accumulate(sizes)]
            rows.append([zlib.crc32(row[a:b]) for a, b in zip([0, *ends], ends)])
        return pa.array(rows, pa.list_(pa.int64()))

    summed = sequences.select("sequence_id", "pieces", checksums("ids", F.col("pieces.length")).alias("sums"))
    return (summed.select("sequence_id", F.explode(F.arrays_zip("pieces", "sums")).alias("p"))
            .select("p.pieces.doc_id", "p.pieces.start", "p.pieces.length", F.col("p.sums").alias("ids_crc32"),
                    "p.pieces.doc_tokens", "sequence_id", "p.pieces.offset"))
