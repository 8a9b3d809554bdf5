"""The documents that best match given texts by their words, exactly ranked.

Documents become sparse vectors over the words of the queries. Every task arranges its vectors in
ball trees, whose centroids and radii bound the score of all documents below a node. A query visits
the nodes best first and stops once no bound reaches its last place; leaves are scored in whole
numbers, so the ranking is exact and does not depend on how documents are spread over tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush, nsmallest
from itertools import repeat
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.llm.decontamination import words_of
from fieldwork.session import scratch_path

TOP = 20
#: Documents in one tree and in one leaf, and queries answered in one pass over the documents.
TREE_DOCS, LEAF_DOCS, BLOCK_ITEMS = 8192, 128, 2000
#: How far rounding can put a bound below the true score, relative to the numbers it is made of.
ROUNDING = 1e-9


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values of each row; no row is empty."""
    return np.add.reduceat(values, offsets[:-1])


class BallTree:
    """Sparse vectors (rows of ``terms`` and ``values`` between ``offsets``, none empty) in nested balls."""

    def __init__(self, offsets: np.ndarray, terms: np.ndarray, values: np.ndarray, scale: np.ndarray):
        self.offsets, self.terms, self.values = offsets, terms, values
        self.scale = scale
        self.placed = values * scale[terms]
        self.squares = _sums(self.placed ** 2, offsets)
        self.centres, self.radii, self.below = [], [], []
        self._add(np.arange(len(offsets) - 1))
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def rows(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Offsets of the given rows alone and the places of their terms."""
        size = (self.offsets[1:] - self.offsets[:-1])[rows]
        offsets = np.r_[0, np.cumsum(size)]
        return offsets, np.arange(offsets[-1]) + np.repeat(self.offsets[rows] - offsets[:-1], size)

    def _add(self, rows: np.ndarray) -> int:
        offsets, at = self.rows(rows)
        terms, placed = self.terms[at], self.placed[at]
        dots = lambda point: _sums(placed * point[terms], offsets)
        distances = lambda point: np.maximum(self.squares[rows] - 2 * dots(point) + point @ point, 0)
        centre = np.bincount(terms, placed, len(self.scale)) / len(rows)
        far = distances(centre)
        node = len(self.radii)
        self.centres.append(centre)
        self.radii.append(np.sqrt(far.max() + ROUNDING * (self.squares[rows].max() + centre @ centre)))
        self.below.append(rows)
        if len(rows) > LEAF_DOCS:
            def point(k: int) -> np.ndarray:
                part = slice(offsets[k], offsets[k + 1])
                return np.bincount(terms[part], placed[part], len(self.scale))

            one = point(int(far.argmax()))
            other = point(int(distances(one).argmax()))
            order = np.argsort(dots(one - other), kind="stable")  # half of them lie nearer to each
            half = len(rows) // 2
            self.below[node] = (self._add(rows[order[:half]]), self._add(rows[order[half:]]))
        return node

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(rows, scores) of one leaf after the other, the most promising first. ``send`` it the score
        that others must reach; it ends when none can."""
        aim = weights / self.scale[terms]
        inner = self.centres[:, terms] @ aim
        size = np.sqrt(aim @ aim)
        bounds = inner + size * self.radii
        bounds += ROUNDING * (np.abs(self.centres[:, terms]) @ aim + size * self.radii) + 1
        factor = np.zeros(len(self.scale), np.int64)
        factor[terms] = weights
        queue = [(-bounds[0], 0)]
        while queue and -queue[0][0] >= least:
            bound, node = heappop(queue)
            if isinstance(self.below[node], tuple):
                for child in self.below[node]:
                    heappush(queue, (max(bound, -bounds[child]), child))
                continue
            offsets, at = self.rows(self.below[node])
            least = yield self.below[node], _sums(factor[self.terms[at]] * self.values[at], offsets)


def _vectors(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, times): the words of each text, and those with a number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, terms, times = [], [], []
            for text in batch.column("text").to_pylist():
                words = words_of(text)
                ids = np.fromiter(map(number.get, words, repeat(-1)), np.int32, len(words))
                found, often = np.unique(ids[ids >= 0], return_counts=True)
                size.append(len(words))
                terms.append(found)
                times.append(often)
            at = pa.array(np.cumsum([0, *map(len, terms)]), pa.int32())
            flat = lambda parts, kind: pa.ListArray.from_arrays(at, pa.array(np.concatenate([*parts, []]).astype(kind)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(size, pa.int64()), flat(terms, np.int32),
                                              flat(times, np.int64)], ["doc_id", "n", "terms", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(count, f"doc_id {kind}, n long, terms array<int>, times array<bigint>")


def _document_frequency(vectors: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each of the ``terms``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=terms)
        yield pa.record_batch({"term": np.arange(terms, dtype=np.int32), "n": total})

    held = np.zeros(terms, np.int64)
    for term, n in vectors.select("terms").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n")).collect():
        held[term] = n
    return held


def _best(vectors: DataFrame, queries: list[Counter], weights: np.ndarray, n_docs: int, n_words: int, top: int) -> DataFrame:
    """(query, doc_id, score): each task's best documents for each query."""
    kind = vectors.schema["doc_id"].dataType.simpleString()
    sparse = []
    for k, query in enumerate(queries):
        terms = np.array([t for t in query if weights[t] > 0], np.int64)
        if len(terms):
            sparse.append((k, terms, np.array([query[t] for t in terms], np.int64) * weights[terms]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list] = {k: [] for k, _, _ in sparse}  # (-score, id is null, id), the best first
        id_type = pa.null()
        for whole in batches:
            id_type = whole.column("doc_id").type
            for at in range(0, whole.num_rows, TREE_DOCS):
                batch = whole.slice(at, TREE_DOCS)
                batch = batch.filter(pa.array(np.diff(batch.column("terms").offsets.to_numpy()) > 0))
                if not batch.num_rows:
                    continue
                offsets = batch.column("terms").offsets.to_numpy().astype(np.int64)
                length = np.array([75 + 25 * n * n_docs // n_words for n in batch.column("n").to_pylist()], np.int64)
                times = batch.column("times").flatten().to_numpy()
                values = 1_000_000_000 * times // (1000 * times + 12 * np.repeat(length, np.diff(offsets)))
                tree = BallTree(offsets - offsets[0], batch.column("terms").flatten().to_numpy(), values,
                                np.sqrt(np.maximum(weights, 1)))
                ids = batch.column("doc_id")
                for k, terms, factors in sparse:
                    last = lambda: max(1, -best[k][-1][0]) if len(best[k]) == top else 1
                    leaves, least = tree.search(terms, factors, last()), None
                    try:
                        while True:
                            rows, scores = leaves.send(least)
                            good = np.flatnonzero(scores >= last())
                            if len(good):
                                found = ((-int(scores[g]), i is None, i) for g in good for i in (ids[int(rows[g])].as_py(),))
                                best[k] = nsmallest(top, [*best[k], *found])
                            least = last()
                    except StopIteration:
                        pass
        hits = [(k, i, -score) for k, found in best.items() for score, _, i in found]
        if hits:
            yield pa.RecordBatch.from_arrays(
                [pa.array([h[c] for h in hits], t) for c, t in enumerate((pa.int64(), id_type, pa.int64()))],
                ["query", "doc_id", "score"])

    return vectors.mapInArrow(search, f"query long, doc_id {kind}, score long")


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents for each item's words.

    A word weighs more the fewer documents hold it, and counts less the more often it stands in a
    document and the longer that is. Equal scores follow the document id, nulls last. Null texts and
    texts without words are not ranked, items without a known word get no rows, repeated documents
    and repeated items each have their own; other columns are left out. Documents are read once, and
    their vectors written to the scratch folder, for every BLOCK_ITEMS items."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    items = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).cast("binary").alias("text"))
    blocks = max(1, ceil(items.count() / BLOCK_ITEMS))
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        words = [Counter(words_of(r["text"])) for r in own]
        number = {w: k for k, w in enumerate(sorted({w for q in words for w in q}))}
        path = scratch_path(spark, "search-vectors")
        _vectors(docs, number).write.parquet(path)
        vectors = spark.read.parquet(path)
        n_docs, n_words = vectors.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        held = _document_frequency(vectors, len(number))
        weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(h) + 1))) for h in held], np.int64)
        hits = _best(vectors, [Counter({number[w]: n for w, n in q.items()}) for q in words], weights, n_docs, n_words or 1, top)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        names = spark.createDataFrame([(k, r["item_id"]) for k, r in enumerate(own)], f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        found.append(hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
                     .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionAll, found)
