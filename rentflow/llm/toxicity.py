"""Toxicity scores of texts whose insults may be disguised.

A disguised word ("1d1ot", "s.c.u.m", "looooser", "m o r o n") is treated as a
clean word sent through a noisy channel.  Every character opens a few readings
(itself, the letter it stands in for, nothing, one or two of a repeated run),
and a Viterbi search picks the path that a character trigram model, counted
over the whole corpus, finds most likely.  The restored words and their
beginnings are the features of a sparse logistic regression.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.common import read_documents, written
from rentflow.operators.common import checked_broadcast
from rentflow.sources.tables import read_table

# Letters that each sign is used for in disguised words.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
SUBSTITUTION_COST, REMOVAL_COST, DOUBLING_COST = 1.5, 1.0, 1.0

# Character classes of the trigram model: 0 a boundary, 1 to 26 the letters a to z, 27 any other letter.
CLASSES = 28
CHAR_CLASS = np.array([ord(c) - 96 if "a" <= c <= "z" else 27 if c.isalpha() else 0
                       for c in map(chr, range(1 << 16))], dtype=np.int32)

PLAIN = re.compile(r"[^\W\d_]+")
TRIPLE = re.compile(r"(.)\1\1")
RUN = re.compile(r"(.)\1*", re.DOTALL)
# Single characters with a blank or sign between them, at least four in a row.
SPACED = re.compile(r"(?<!\S)\S(?:[ ._*-]\S){3,}(?!\S)")
EDGES = ".,;:?!\"'()[]{}%&#*…«»“”-_|"

PREFIXES = (4, 5, 6)
# The classifier is fitted on at most this many labelled documents and features.
SAMPLE_DOCS = 10_000
MAX_FEATURES = 1_000
MIN_TOXIC_DOCS = 3
REMEMBERED = 300_000


def trigram_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Character trigram counts over every text; the table has a fixed number of cells."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CLASSES ** 3, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                codes = CHAR_CLASS[np.frombuffer(f"  {text or ''} ".lower().encode("utf-16-le", "replace"), "<u2")]
                a, b, c = codes[:-2], codes[1:-1], codes[2:]
                total += np.bincount(((a * (b > 0)) * CLASSES + b) * CLASSES + c, minlength=CLASSES ** 3)
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells, "n": total[cells]})

    counts = np.zeros(CLASSES ** 3)
    parts = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "cell long, n long")
    for cell, n in parts.groupBy("cell").agg(F.sum("n")).collect():  # at most CLASSES ** 3 rows
        counts[cell] = n
    return counts


class Restorer:
    """Restores disguised words with a character model; remembers recent tokens."""

    def __init__(self, counts: np.ndarray):
        table = counts.reshape(CLASSES, CLASSES, CLASSES) + 0.1
        self._costs = -np.log(table / table.sum(axis=2, keepdims=True))

    @staticmethod
    def _readings(run: str) -> list[tuple[str, float]]:
        """What one run of equal characters may stand for, with the channel's cost."""
        char = run[0]
        letters = [(char, 0.0)] if char.isalpha() else [(c, SUBSTITUTION_COST) for c in STANDS_FOR.get(char, "")]
        if len(run) <= 2:
            readings = [(c * len(run), cost * len(run)) for c, cost in letters]
        else:
            readings = [(c * n, cost + DOUBLING_COST * (n - 1)) for c, cost in letters for n in (1, 2)]
        return readings if char.isalpha() else [*readings, ("", REMOVAL_COST)]

    def restore(self, token: str) -> str:
        """The most likely clean word behind a token (lower case, no white space)."""
        paths = {(0, 0): (0.0, "")}
        for run in RUN.finditer(token):
            longer: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, word) in paths.items():
                for letters, channel in self._readings(run[0]):
                    x, y, total = a, b, cost + channel
                    for letter in letters:
                        code = int(CHAR_CLASS[min(ord(letter), 0xFFFF)])
                        total += self._costs[x if y else 0, y, code]
                        x, y = y, code
                    if (x, y) not in longer or total < longer[x, y][0]:
                        longer[x, y] = (total, word + letters)
            paths = longer
        return min((cost + self._costs[a if b else 0, b, 0], word) for (a, b), (cost, word) in paths.items())[1]

    def words(self, token: str) -> list[str]:
        """The words of one token: itself when plain, else restored; none without letters."""
        bare = token.strip(EDGES)
        if PLAIN.fullmatch(bare) and not TRIPLE.search(bare):
            return [bare]
        if not any(c.isalpha() for c in token):
            return []
        return [w for w in {self.restore(token), self.restore(bare)} if w]


def tokens_of(text: str | None) -> set[str]:
    """Distinct lower-case tokens, plus every spaced-out word with its gaps closed."""
    text = (text or "").lower()
    return {*text.split(), *(m[0][::2] for m in SPACED.finditer(text))}


def features_of(words: Iterable[str]) -> set[str]:
    """Each word, and its beginnings, which stand for all words of a stem."""
    return {f for w in words for f in (w, *(w[:n] + "*" for n in PREFIXES if len(w) >= n))}


class Scorer:
    """Probability of toxicity from the weights of the features a text has."""

    def __init__(self, counts: np.ndarray, bias: float, weights: dict[str, float]):
        self._restorer, self._bias, self._weights = Restorer(counts), bias, weights
        self._known: dict[str, frozenset[str]] = {}

    def _weighted(self, token: str) -> frozenset[str]:
        found = self._known.get(token)
        if found is None:
            found = frozenset(f for f in features_of(self._restorer.words(token)) if f in self._weights)
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            self._known[token] = found
        return found

    def __call__(self, text: str | None) -> float:
        present = frozenset().union(*map(self._weighted, tokens_of(text)))
        total = self._bias + math.fsum(self._weights[f] for f in present)
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))


def fit_sparse_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 5e-4, steps: int = 400) -> tuple[float, np.ndarray]:
    """Bias and L1-penalised weights by accelerated proximal gradient steps."""
    n, k = x.shape
    rate = 4.0 / (1.0 + max(1.0, float(np.linalg.norm(x, 2)) ** 2 / n))
    weights = ahead = np.zeros(k + 1, dtype=np.float32)
    momentum = 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead[1:] + ahead[0], -30, 30))) - y
        moved = ahead - rate * np.concatenate(([error.mean()], x.T @ error / n))
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - rate * penalty, 0)
        faster = (1 + math.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = moved + (momentum - 1) / faster * (moved - weights)
        weights, momentum = moved, faster
    return float(weights[0]), weights[1:]


def held_out(id_col: Column | str = "doc_id") -> Column:
    """One fifth of the ids, by checksum, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Scorer:
    """Fit a scorer on labelled documents outside the held-out fifth.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a NULL are ignored, and
    an id with several labels counts as toxic if one says so.  At most
    ``sample_docs`` labelled documents are used, picked by a hash of their id;
    the character model counts every text.  Without both kinds of label the
    scorer returns the same low score for every text.
    """
    counts = trigram_counts(docs)
    picked = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").where(~held_out())
                    .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs))
    restorer = Restorer(counts)

    @F.pandas_udf("array<string>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(features_of(w for t in tokens_of(text) for w in restorer.words(t)))
                          for text in texts], dtype=object)

    sample = written(docs.select("doc_id", "text").join(checked_broadcast(written(picked, "labels")), "doc_id")
                         .select("toxic", features("text").alias("features")), "features")
    sizes = {bool(toxic): n for toxic, n in sample.groupBy(F.col("toxic") > 0).count().collect()}
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    if not toxic or not clean:
        return Scorer(counts, math.log((toxic + 0.5) / (toxic + clean + 10)), {})
    t, c = F.sum(F.expr("int(toxic > 0)")), F.sum(F.expr("int(toxic <= 0)"))
    share = (F.col("t") + F.col("c")) / (toxic + clean)
    lift = (F.col("t") / toxic - F.col("c") / clean) / F.sqrt(share * (1.0001 - share))
    chosen = (sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
                    .agg(t.alias("t"), c.alias("c")).where(F.col("t") >= MIN_TOXIC_DOCS)
                    .orderBy(lift.desc(), "feature").limit(MAX_FEATURES).select("feature"))
    names = [r.feature for r in chosen.collect()]
    wanted = F.array(*map(F.lit, names)) if names else F.array().cast("array<string>")
    rows = sample.select("toxic", F.array_intersect("features", wanted).alias("features")).collect()  # sample_docs rows
    index = {name: i for i, name in enumerate(names)}
    x, y = np.zeros((len(rows), len(names)), dtype=np.float32), np.zeros(len(rows), dtype=np.float32)
    for i, row in enumerate(rows):
        x[i, [index[f] for f in row.features]] = 1
        y[i] = row.toxic > 0
    bias, weights = fit_sparse_logistic(x, y)
    return Scorer(counts, bias, {f: float(w) for f, w in zip(names, weights) if w})


def toxicity(text: Column | str, scorer: Scorer) -> Column:
    """Score of a text column, 0 to 1; a NULL text is scored as an empty one."""
    return F.pandas_udf(lambda texts: pd.Series([scorer(t) for t in texts], dtype="float64"), "double")(text)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with whether its label was held out from training."""
    docs = read_documents(spark, root)
    scorer = train(docs, read_table(spark, root, "labels"))
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity("text", scorer).alias("score"))
                .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
