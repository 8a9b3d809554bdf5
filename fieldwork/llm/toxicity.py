"""Toxic text, also when it is disguised.

A character language model of the whole corpus reads disguised words (``1d10t``, ``i d i o t``,
``idiiiiot``): every character is a set of possible letters, and a Viterbi search picks the most
likely word. Restored text is then scored by rules "at least k different words begin with this
stem", each with the share of toxic documents among the labelled documents it applies to. The
surest rule that applies counts, and an isotonic fit over the labelled documents turns it into
the score.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from math import log

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents of each class that rules are learnt from.
SAMPLE_ROWS = 30_000
#: A text at or above this score counts as toxic.
THRESHOLD = 0.7
#: Rules apply from so many different words on.
LEVELS = (1, 2, 3, 4, 6, 8)
#: A rule holds for at least this share of the toxic sample, and this many documents.
LEAST_SHARE, LEAST_DOCS = 0.005, 5
#: Documents of average toxicity added to each rule's own.
PRIOR_DOCS = 4
#: A stem is the start of a word, from 3 to 8 letters, or the whole word.
STEMS = range(4, 10)

# Letters that digits and symbols stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "il", "|": "il", "+": "t"}
#: Log probability of a symbol or a digit being no letter, and least mean log probability of a word.
DROPPED, DROPPED_DIGIT, READABLE = -5.0, -12.0, -4.5
#: Log probability of a separator between single characters parting two words.
PARTED = -2.0
LETTERS = 128  # letters a to z and their accented forms below U+0180; 0 is any other character
WORDS = re.compile(r"[^\W\d_]+")
#: Characters that may stand between the letters of a word, or between words.
SEPARATORS = " .-_*"
SPACED = re.compile(r"\b[^\W_](?:[ .*_-]{1,2}[^\s.*_-]){2,}(?!\w)")
ENDS = re.compile(r"^.[ .*_-]+|[ .*_-]+.$")
DISGUISED = re.compile(r"[^\W\d_].*[0-9@$!|+]|[0-9@$!|+].*[^\W\d_]|([^\W_])\1\1")
REPEATED = re.compile(r"(.)\1\1")
RUNS = re.compile(r"(.)\1*", re.DOTALL)


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    codes = np.zeros(0x180, np.int32)
    letters = [c for c in range(0x180) if chr(c).isalpha() and chr(c).lower() == chr(c)]
    codes[letters[:LETTERS - 1]] = np.arange(1, min(len(letters), LETTERS - 1) + 1)
    return codes


def _codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return letter_codes()[np.where(points < 0x180, points, 0)]


def letter_trigrams(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(gram, n): counts of letter trigrams over all texts, word boundaries as letter 0."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS ** 3, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                c = _codes(f"  {(text or '').lower()} ")
                np.add.at(total, (c[:-2] * LETTERS + c[1:-1]) * LETTERS + c[2:], 1)
        gram = np.flatnonzero(total)
        yield pa.record_batch({"gram": gram.astype(np.int32), "n": total[gram]})

    return (docs.select(F.col(text_col).cast("string")).mapInArrow(count, "gram int, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")))


class Reader:
    """Restores disguised words with the letter trigrams of a corpus."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        n = np.zeros(LETTERS ** 3, np.float32)
        n[grams] = counts
        n = n.reshape(LETTERS, LETTERS, LETTERS)
        pairs = n.sum(axis=0) + 0.01
        back_off = pairs / pairs.sum(axis=1, keepdims=True)
        self.logp = np.log((n + 5 * back_off) / (n.sum(axis=2, keepdims=True) + 5))
        self.code = {chr(c): int(k) for c, k in enumerate(letter_codes()) if k}
        self.place = self.code | {" ": 0}

    def read(self, token: str) -> str:
        """The likeliest word behind a token, or the token itself if none is likely."""
        paths = {(0, 0): (0.0, "")}
        for run in RUNS.finditer(token):
            char, times = run[1], len(run[0])
            letters = LOOKALIKES.get(char, char if char in self.code else "")
            options = [(x * k, 0.0) for x in letters for k in ((1,) if times == 1 else (1, 2))]
            if char not in self.code:
                options.append(("", 0.0 if not letters else DROPPED_DIGIT if char.isdigit() else DROPPED))
            if char in SEPARATORS:  # may part two words, more likely so if it is repeated
                options.append((" ", PARTED if times == 1 else 0.0))
            reached: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, word) in paths.items():
                for more, cost in options:
                    x, y, s = a, b, score + cost
                    for letter in more:
                        z = self.place[letter]
                        s, x, y = s + float(self.logp[x, y, z]), y, z
                    if (x, y) not in reached or s > reached[x, y][0]:
                        reached[x, y] = (s, word + more)
            paths = reached
        score, word = max((s + float(self.logp[x, y, 0]), w) for (x, y), (s, w) in paths.items())
        return word if word and score / (len(word) + 1) >= READABLE else token

    def words(self, token: str) -> list[str]:
        """The words of a token, or of a run of single characters, disguises removed."""
        if SPACED.fullmatch(token):
            # a letter at either end may be a word of its own, which letters alone don't tell
            token = " ".join(map(self.read, {token, *(token[:m.start()] + token[m.end():] for m in ENDS.finditer(token))}))
        elif DISGUISED.search(token):
            token = self.read(token)
        return WORDS.findall(token)


def stems(word: str) -> set[str]:
    """Starts of the word, marked by a leading space, and the whole word between spaces."""
    padded = f" {word} "
    return {padded[:k] for k in STEMS if k < len(padded)} | {padded}


class StemCounter(dict):
    """How many different words of a text begin with each stem; only ``known`` stems, if given. It
    remembers the (word, stems) of each token."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, known: frozenset[str] | None = None):
        super().__init__()
        self.reader, self.known = Reader(grams, counts), known
        self.starts = {s[:STEMS[0]] for s in known or ()}  # most words share none of these

    def __missing__(self, token: str) -> tuple[tuple[str, tuple[str, ...]], ...]:
        if len(self) > (50_000 if self.known is None else 200_000):  # all stems take more room
            self.clear()
        plain = token.isalpha() and not REPEATED.search(token)
        each = [(w, tuple(s for s in stems(w) if self.known is None or s in self.known))
                for w in ((token,) if plain else self.reader.words(token))
                if self.known is None or f" {w} "[:STEMS[0]] in self.starts]
        found = self[token] = tuple(x for x in each if x[1])
        return found

    def __call__(self, text: str) -> Counter:
        text = text.lower()
        words = dict(chain.from_iterable(map(self.__getitem__, {*text.split(), *SPACED.findall(text)})))
        counts: Counter = Counter()
        for s in words.values():
            counts.update(s)
        return counts


def _rule_counts(texts: DataFrame, model: tuple, known: frozenset[str] | None) -> DataFrame:
    """(stem, level, n): in how many texts at least ``level`` words begin with ``stem``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_stems, total = StemCounter(*model, known), Counter()

        def out() -> pa.RecordBatch:
            keys = list(total)
            return pa.record_batch({"stem": pa.array([k[0] for k in keys], pa.string()),
                                    "level": pa.array([k[1] for k in keys], pa.int32()),
                                    "n": pa.array(list(total.values()), pa.int64())})

        for batch in batches:
            for text in batch.column(0).to_pylist():
                total.update((s, k) for s, n in count_stems(text or "").items() for k in LEVELS if k <= n)
                if len(total) > 200_000:
                    yield out()
                    total.clear()
        yield out()

    return (texts.mapInArrow(count, "stem string, level int, n long")
            .groupBy("stem", "level").agg(F.sum("n").alias("n")))


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> dict:
    """A model for ``toxicity``: the corpus' letter trigrams and the rules.

    Trigrams are counted over all of ``docs``; rules are learnt from at most ``sample_rows``
    labelled documents of each class, those whose ids hash lowest. Null labels and labels
    without a document are left out; without toxic examples every text scores 0."""
    rows = letter_trigrams(docs, text_col).toPandas()  # at most LETTERS ** 3 rows
    model = (rows["gram"].to_numpy(np.int64), rows["n"].to_numpy(np.float64))
    labels = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
              .join(docs.select(F.col(id_col).alias("id")), "id", "left_semi").checkpoint())
    totals = {r["label"]: r["count"] for r in labels.where("label in (0, 1)").groupBy("label").count().collect()}

    def sample(label: int) -> DataFrame:
        ids = (labels.where(F.col("label") == label).select("id").distinct()
               .orderBy(F.xxhash64("id"), "id").limit(sample_rows))
        # at most sample_rows ids are sent to each executor
        return (docs.join(F.broadcast(ids), F.col(id_col) == F.col("id"), "left_semi")
                .select(F.col(text_col).cast("string").alias("text")))

    n_toxic, n_clean = (min(totals.get(x, 0), sample_rows) for x in (1, 0))
    if not n_toxic:
        return {"letters": model, "rules": {}, "base": 0.0, "steps": ([0.0], [0.0])}
    least = max(LEAST_DOCS, LEAST_SHARE * n_toxic)
    toxic = {(r["stem"], r["level"]): r["n"]
             for r in _rule_counts(sample(1), model, None).where(F.col("n") >= least).collect()}
    known = frozenset(s for s, _ in toxic)
    clean = {(r["stem"], r["level"]): r["n"] for r in _rule_counts(sample(0), model, known).collect()}
    scale = totals.get(0, 0) / n_clean * n_toxic / totals[1] if n_clean else 0
    share = n_toxic / (n_toxic + n_clean * scale)
    rules = defaultdict(list)
    for (stem, level), t in toxic.items():
        c = clean.get((stem, level), 0) * scale
        p = (t + PRIOR_DOCS * share) / (t + c + PRIOR_DOCS)
        # evidence against chance, given how many rules were tried
        evidence = t * log(t / (t + c) / share) + (c * log(c / (t + c) / (1 - share)) if c else 0)
        if p > share and evidence > log(len(toxic)) + 4:
            rules[stem].append((level, p))
    found = {"letters": model, "rules": dict(rules), "base": share / 2, "steps": ([0.0, 1.0], [0.0, 1.0])}
    # several rules together hold for more clean texts than each alone, so the score is fitted anew
    scored = sample(1).select(F.lit(1.0).alias("label"), F.lit(1.0).alias("weight"), "text").unionAll(
        sample(0).select(F.lit(0.0), F.lit(float(scale or 1)), "text")).withColumn("features", toxicity(found, "text"))
    alike = scored.groupBy("label", "features").agg(F.sum("weight").alias("weight")).checkpoint()  # many texts score the same
    fit = IsotonicRegression(weightCol="weight").fit(alike)
    return found | {"steps": (fit.boundaries.toArray().tolist(), fit.predictions.toArray().tolist())}


def toxicity(model: dict, text: Column | str) -> Column:
    """The score, 0 to 1, of a text column; null and empty texts score as texts no rule fits."""
    rules, base, steps = model["rules"], model["base"], model["steps"]

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_stems = StemCounter(*model["letters"], frozenset(rules))
        for texts in batches:
            surest = np.array([max([base, *(p for stem, n in count_stems(t or "").items()
                                            for level, p in rules[stem] if level <= n)])
                               for t in texts.to_pylist()], np.float64)
            # a small part of the rule's own figure keeps the order within a step
            yield pa.array(0.98 * np.interp(surest, *steps) + 0.02 * surest)

    return score(text)


def without_toxic(docs: DataFrame, model: dict, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with the same columns."""
    return docs.where(toxicity(model, F.col(text_col)) < threshold)
