"""Benchmark passages in documents, found by latent semantic retrieval.

Benchmark items are cut into overlapping passages of TF-IDF weights; a randomised SVD, summed up
over Spark tasks, gives their latent space. Every document is searched with a sliding passage
wherever it shares enough words with an item: those near a benchmark passage by cosine are
candidates, and a longest common subsequence with the whole item and a look for its answer decide.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE_WORDS = 16
DIMENSIONS = 64
LEAST_COSINE = 0.7
#: Share of an item's words found in order: enough alone, and enough beside the answer.
COPY, PARAPHRASE = 0.8, 0.6
#: Without an answer column, an item's last words count as its answer.
ANSWER_WORDS = 5
#: Benchmark items searched for in one pass over the documents.
BLOCK_ITEMS = 20_000

# A to Z become a to z, other ASCII signs separate words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


def common_in_order(item: list[bytes], text: list[bytes]) -> int:
    """Length of the longest common subsequence; one bit for each word of ``item``."""
    places: dict[bytes, int] = {}
    for k, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << k
    rest = full = (1 << len(item)) - 1
    for w in text:
        hit = rest & places.get(w, 0)
        rest = (rest + hit | rest - hit) & full
    return len(item) - rest.bit_count()


def share_in_order(item: list[bytes], answer: list[bytes], text: list[bytes]) -> float:
    """The share of the item's words that the text has in order, or 0 if that is too little."""
    held = set(text)
    # without the whole answer, or enough of the words in any order, there is no need to look closer
    if sum(map(held.__contains__, item)) / len(item) < (min(COPY, PARAPHRASE) if held.issuperset(answer) else COPY):
        return 0.0
    share = common_in_order(item, text) / len(item)
    return share if share >= COPY or share >= PARAPHRASE and common_in_order(answer, text) == len(answer) else 0.0


class Index:
    """Benchmark items in latent space: what a search task needs, bounded by the block of items."""

    def __init__(self, items: list[tuple[int, list[bytes], list[bytes]]], idf: dict[bytes, float]):
        self.items = items
        self.number = {w: k for k, w in enumerate(sorted(idf))}
        self.weights = np.array([idf[w] for w in self.number], np.float32)
        self.owner, passages = [], []
        holders: list[list[int]] = [[] for _ in range(len(idf) + 1)]  # the last: unknown words
        for k, (_, words, _) in enumerate(items):
            for w in words:
                holders[self.number[w]].append(k)
            for start in range(0, max(1, len(words) - PASSAGE_WORDS // 2), PASSAGE_WORDS // 2):
                self.owner.append(k)
                passages.append([self.number[w] for w in words[start:start + PASSAGE_WORDS]])
        self.owner, self.passages = np.array(self.owner, np.int64), passages
        self.sizes = np.array([len(p) for p in passages], np.int64)
        self.lengths = np.array([len(words) for _, words, _ in items], np.int64)
        self.answers = [{self.number[w] for w in answer if w in self.number} for _, _, answer in items]
        self.holders = [np.array(h, np.int64) for h in holders]  # items with each word, once for each place
        #: Most words of a text that one item is compared with.
        self.reach = PASSAGE_WORDS + 2 * int(self.lengths.max(initial=0))

    def fit(self, basis: np.ndarray) -> Index:
        """Weigh the words' latent vectors and place all passages."""
        self.vectors = np.vstack([basis * self.weights[:, None], np.zeros(basis.shape[1])]).astype(np.float32)
        placed = np.array([self.vectors[p].sum(axis=0) for p in self.passages])
        self.placed = placed / np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-9)
        return self

    def _likely(self, section: np.ndarray) -> np.ndarray:
        """The items that can lie in a section: no more words can be in order than are there at all."""
        present = set(section.tolist())
        shared = np.bincount(np.concatenate([self.holders[w] for w in present]), minlength=len(self.items)) / self.lengths
        likely = shared >= min(COPY, PARAPHRASE)
        for k in np.flatnonzero(likely & (shared < COPY)):  # found beside their whole answer only
            likely[k] = self.answers[k] <= present
        return likely

    def _near(self, ids: np.ndarray) -> np.ndarray:
        """Rows of item, start, size and cosine, in this order, of the windows near a passage of an item.
        A window is as long as the passage, and words outside the benchmark have no part in the cosine."""
        near = [np.zeros((4, 0))]
        for at in range(0, max(1, len(ids) - self.reach), self.reach):
            section = ids[at:at + 2 * self.reach]  # all that an item is compared with lies in one section
            likely = self._likely(section)
            if not likely.any():
                continue
            sums = np.vstack([np.zeros(self.vectors.shape[1]), np.cumsum(self.vectors[section], axis=0, dtype=np.float64)])
            own = np.flatnonzero(likely[self.owner])
            for size in np.unique(self.sizes[own]):
                passages, size = own[self.sizes[own] == size], min(int(size), len(section))
                vectors = sums[size:] - sums[:-size]
                norms = np.sqrt(np.maximum(np.einsum("ij,ij->i", vectors, vectors), 1e-18))
                cosines = vectors @ self.placed[passages].T / norms[:, None]
                row, k = np.nonzero(cosines >= LEAST_COSINE)
                near.append(np.array([self.owner[passages[k]], at + row, np.full(len(row), size), cosines[row, k]]))
        every = np.concatenate(near, axis=1)
        return every[:, np.lexsort(every[2::-1])]

    def search(self, text: bytes | None) -> list[tuple[int, float, float]]:
        """(item, cosine, share of the item's words in order) of each item in the text."""
        words = words_of(text)
        if not words:
            return []
        ids = np.fromiter(map(self.number.get, words, repeat(len(self.number))), np.int64, len(words))
        near = self._near(ids)
        items, firsts = np.unique(near[0].astype(np.int64), return_index=True)
        found = []
        for item, hits in zip(items, np.split(near[1:], firsts[1:], axis=1)):
            number, wanted, answer = self.items[item]
            share, k = 0.0, 0
            starts, sizes = hits[:2].astype(np.int64).tolist()
            while k < len(starts):
                start, end = starts[k], starts[k] + sizes[k]
                share = max(share, share_in_order(wanted, answer, words[max(0, start - len(wanted)):end + len(wanted)]))
                k = bisect_left(starts, end, k)
            if share:
                found.append((number, float(hits[2].max()), share))
        return found


def _document_frequency(docs: DataFrame, vocabulary: frozenset[bytes]) -> tuple[int, dict[bytes, int]]:
    """The number of texts, and of texts with each word of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total.update(vocabulary.intersection(words_of(text)))
                total[b""] += 1
        yield pa.record_batch({"word": pa.array(list(total), pa.binary()), "n": pa.array(list(total.values()), pa.int64())})

    rows = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n"))
    counts = {bytes(w): n for w, n in rows.collect()}  # at most a row for each word of the block's items
    return counts.pop(b"", 0), counts


def latent_basis(items: DataFrame, number: dict[bytes, int], weights: np.ndarray, dimensions: int = DIMENSIONS,
                 rounds: int = 3) -> np.ndarray:
    """Orthonormal basis (words x dimensions) of the strongest directions of the items' TF-IDF
    passages: randomised subspace iteration. Each task adds up its passages' part of A'AQ."""
    size = min(dimensions, len(number))
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((len(number), size)))[0]
    for _ in range(rounds):
        def multiply(batches: Iterator[pa.RecordBatch], basis: np.ndarray = basis) -> Iterator[pa.RecordBatch]:
            out = np.zeros_like(basis)
            for batch in batches:
                for text in batch.column(0).to_pylist():
                    words = [number[w] for w in words_of(text)]
                    for start in range(0, max(1, len(words) - PASSAGE_WORDS // 2), PASSAGE_WORDS // 2):
                        ids = np.array(words[start:start + PASSAGE_WORDS], np.int64)
                        weight = weights[ids][:, None]
                        np.add.at(out, ids, weight * (basis[ids] * weight).sum(axis=0))
            word = np.flatnonzero(out.any(axis=1))
            yield pa.record_batch({"word": np.repeat(word, size), "at": np.tile(np.arange(size), len(word)),
                                   "value": out[word].ravel()})

        rows = (items.select(F.col("text").cast("binary")).mapInArrow(multiply, "word long, at long, value double")
                .groupBy("word", "at").agg(F.sum("value").alias("value")).toPandas())
        product = np.zeros_like(basis)
        product[rows["word"], rows["at"]] = rows["value"]
        basis = np.linalg.qr(product)[0]
    return basis


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """(doc_id, item_id, cosine, lcs_share) of each benchmark item found in a document.

    Null and empty documents and items match nothing; repeated documents and items each give
    their own rows. Only the named columns are read. All documents are read twice for every
    BLOCK_ITEMS items."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    answer = F.col(answer_col).cast("binary") if answer_col else F.lit(None).cast("binary")
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"), answer.alias("answer"))
    blocks = max(1, ceil(items.count() / BLOCK_ITEMS))
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        held = own.collect()
        rows = [(k, words, words_of(r["answer"]) or words[-ANSWER_WORDS:])
                for k, r in enumerate(held) if (words := words_of((r["text"] or "").encode()))]
        names = spark.createDataFrame([(k, r["item_id"]) for k, r in enumerate(held)],
                                      f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        n, counts = _document_frequency(docs, frozenset(w for _, words, _ in rows for w in words))
        idf = {w: log((n + 2) / (counts.get(w, 0) + 1)) for _, words, _ in rows for w in words}
        index = Index(rows, idf)
        if rows:
            index.fit(latent_basis(own, index.number, index.weights))

        def search(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [(doc, *hit) for doc, text in zip(*(c.to_pylist() for c in batch.columns))
                        for hit in (index.search(text) if index.items else ())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([h[k] for h in hits], kind) for k, kind in
                     enumerate((batch.schema.types[0], pa.int64(), pa.float64(), pa.float64()))],
                    ["doc_id", "item", "cosine", "lcs_share"])

        kind = docs.schema["doc_id"].dataType.simpleString()
        found.append(docs.select("doc_id", F.col("text").cast("binary").alias("text"))
                     .mapInArrow(search, f"doc_id {kind}, item long, cosine double, lcs_share double")
                     .join(F.broadcast(names), "item").select("doc_id", "item_id", "cosine", "lcs_share"))
    return reduce(DataFrame.unionAll, found)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, with the same columns."""
    hits = contaminated(docs, benchmark, id_col, text_col).select(F.col("doc_id").alias("hit_id")).distinct()
    return docs.join(hits, docs[id_col].eqNullSafe(hits["hit_id"]), "left_anti")
