"""Quality scores learned by pairwise ranking.

A Bradley-Terry model gives every document a strength, linear in features of its
text, such that the better document of a pair wins with the logistic probability
of the difference.  It is fitted by logistic loss on all pairs of a good and a bad
labelled document.  The cut between keeping and dropping is a quantile of the training
strengths: the share of bad labels.

Pairs are never written out.  The chance of a pair depends on its two strengths only, so
each step adds up the documents of about equal strength on the executors and then weighs
these few thousand groups against each other.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.llm.batches import map_texts
from platewatch.session import ensure_checkpoint_dir

FEATURES = ("log_words", "word_length", "upper", "digits", "symbols", "exclamations", "stops", "line_breaks",
            "non_ascii", "stutter", "distinct", "capitalised")
# Weight of the squared weights against the mean loss of a pair.
RIDGE = 5e-6
# Groups of strengths per unit around 0; they widen with the distance from it.
GROUPS_PER_UNIT = 256


def _class(members: bytes) -> np.ndarray:
    held = np.zeros(256, bool)
    held[list(members)] = True
    return held


UPPER = _class(bytes(range(65, 91)))
LOWER = _class(bytes(range(97, 123)))
DIGITS = _class(b"0123456789")
SYMBOLS = _class(b"#*$%&|<>~^=_{}[]\\/@")
STOPS = _class(b".,;:?")
NON_ASCII = np.arange(256) >= 128


def text_features(text: str) -> list[float]:
    """Rates over the whole text, none of which depends on its language or subject; zeros without words."""
    data = text.encode()
    words = data.split()
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    letters = counts[UPPER].sum() + counts[LOWER].sum() + 1
    stutter = sum(map(bytes.__eq__, words, words[1:])) / n
    return [np.log(n), min(30.0, len(data) / n), counts[UPPER].sum() / letters, *(
        np.log1p(20 * rate / n) for rate in (counts[DIGITS].sum(), counts[SYMBOLS].sum(), counts[ord("!")],
                                             counts[STOPS].sum(), counts[10])),
            counts[NON_ASCII].sum() / len(data), stutter, len(set(words)) / n ** 0.9,
            sum(map(bytes.istitle, words)) / n]


@dataclass(frozen=True)
class RankingModel:
    """Strength of a document: ``(features - mean) / scale @ weights``; ``cut`` is the strength at the threshold."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def strength(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.scale @ self.weights

    def score(self, features: np.ndarray, threshold: float) -> np.ndarray:
        """Strengths mapped to 0..1, increasing, with ``cut`` at ``threshold``."""
        margin = self.strength(features) - self.cut + np.log(threshold / (1 - threshold))
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


@dataclass(frozen=True)
class StrengthGroups:
    """Documents of one label in groups of about equal strength.

    Per group: their number, mean strength, sum of features and sum of products of features.
    """

    count: np.ndarray
    strength: np.ndarray
    total: np.ndarray
    products: np.ndarray


def _newton_step(weights: np.ndarray, better: StrengthGroups, worse: StrengthGroups, ridge: float) -> np.ndarray:
    """Newton step on the mean logistic loss of all pairs of a document in ``better`` and one in ``worse``."""
    lose = 1 / (1 + np.exp(np.clip(better.strength[:, None] - worse.strength, -30, 30)))
    bend = lose * (1 - lose)
    pairs = better.count.sum() * worse.count.sum()
    gradient = ((lose @ worse.count) @ better.total - (better.count @ lose) @ worse.total) / pairs - ridge * weights
    crossed = better.total.T @ bend @ worse.total
    curvature = (np.tensordot(bend @ worse.count, better.products, 1) + np.tensordot(better.count @ bend, worse.products, 1)
                 - crossed - crossed.T) / pairs + ridge * np.eye(len(weights))
    return np.linalg.solve(curvature, gradient)


def _fit_weights(size: int, groups: Callable[[np.ndarray], tuple[StrengthGroups, StrengthGroups]], ridge: float,
                 steps: int) -> np.ndarray:
    weights = np.zeros(size)
    for _ in range(steps):
        step = _newton_step(weights, *groups(weights), ridge)
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _even_model(size: int) -> RankingModel:
    """With labels of one kind only there is nothing to compare: every document scores the threshold."""
    return RankingModel(np.zeros(size), np.ones(size), np.zeros(size), 0.0)


def fit_ranking(features: np.ndarray, good: np.ndarray, ridge: float = RIDGE, steps: int = 25) -> RankingModel:
    """Fit a model to a few documents in memory, each being a group of its own."""
    size = features.shape[1] if features.ndim == 2 else len(FEATURES)
    if good.all() or not good.any():
        return _even_model(size)
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    unit = (features - mean) / scale

    def groups(weights: np.ndarray) -> tuple[StrengthGroups, StrengthGroups]:
        better, worse = (StrengthGroups(np.ones(len(x)), x @ weights, x, x[:, :, None] * x[:, None]) for x in (unit[good], unit[~good]))
        return better, worse

    weights = _fit_weights(size, groups, ridge, steps)
    return RankingModel(mean, scale, weights, float(np.quantile(unit @ weights, np.mean(~good))))


def _value_at(values: DataFrame, place: int) -> float:
    """The value at ``place`` (from 0) of the ascending column ``value``: ranges of values are counted and narrowed down."""
    low, high = values.agg(F.min("value"), F.max("value")).first()
    while low < high:
        part = F.floor((F.col("value") - low) / (high - low) * 1000)
        parts = (values.where(F.col("value").between(low, high)).groupBy(part.alias("part"))
                 .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).orderBy("part").collect())
        for found in parts:
            if place < found["n"]:
                break
            place -= found["n"]
        low, high = found["low"], found["high"]
    return low


def train_ranking(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", ridge: float = RIDGE, steps: int = 25) -> RankingModel:
    """Fit on all documents of ``labels`` (1 good, 0 bad; others ignored).

    Only features are joined with the labels, never texts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("labelled"), (F.col(label_col) == 1).alias("good"))
    texts = docs.select(F.col(id_col).alias("labelled"), F.col(text_col).alias("text"))
    rows = (map_texts(texts, "labelled", "text", "features array<double>", _feature_rows).join(known, "labelled")
            .select("good", *(F.col("features")[i].alias(name) for i, name in enumerate(FEATURES))).checkpoint())
    size = len(FEATURES)
    seen = rows.agg(F.count(F.lit(1)), F.count_if(~F.col("good")), *map(F.avg, FEATURES), *map(F.stddev_pop, FEATURES)).first()
    n, bad = seen[:2]
    if bad in (0, n):
        return _even_model(size)
    mean, scale = np.array(seen[2:2 + size]), np.array(seen[2 + size:]) + 1e-6
    unit = rows.select("good", *((F.col(name) - float(m)) / float(s) for name, m, s in zip(FEATURES, mean, scale))).toDF("good", *FEATURES)

    def strength(weights: np.ndarray) -> Column:
        return sum((F.col(name) * float(w) for name, w in zip(FEATURES, weights)), F.lit(0.0))

    upper = np.triu_indices(size)
    products = [F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i, j in zip(*upper)]

    def groups(weights: np.ndarray) -> tuple[StrengthGroups, StrengthGroups]:
        placed = unit.withColumn("strength", strength(weights))
        found = (placed.groupBy("good", F.round(F.asinh("strength") * GROUPS_PER_UNIT))
                 .agg(F.count(F.lit(1)), F.avg("strength"), *map(F.sum, FEATURES), *products).collect())

        def of(good: bool) -> StrengthGroups:
            held = np.array([row[2:] for row in found if row["good"] == good], float)
            square = np.zeros((len(held), size, size))
            square[:, upper[0], upper[1]] = square[:, upper[1], upper[0]] = held[:, 2 + size:]
            return StrengthGroups(held[:, 0], held[:, 1], held[:, 2:2 + size], square)

        return of(True), of(False)

    weights = _fit_weights(size, groups, ridge, steps)
    # The quantile lies between the last document below the cut and the first above it.
    strengths = unit.select(strength(weights).alias("value"))
    below, above = (_value_at(strengths, place) for place in (bad - 1, bad))
    return RankingModel(mean, scale, weights, below + (above - below) * (1 - bad / n))


def _feature_rows(texts: list[str]) -> list[pa.Array]:
    return [pa.array([text_features(text) for text in texts], pa.list_(pa.float64()))]


def score_texts(docs: DataFrame, model: RankingModel, threshold: float = 0.3, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """(id, score, predicted): score in 0..1 of every whole text, and 1 where it reaches ``threshold``.

    NULL and empty texts are scored as texts without words.  Only the text enters
    the score; rows are scored one by one without a shuffle.
    """
    def rows(texts: list[str]) -> list[pa.Array]:
        score = model.score(np.array([text_features(text) for text in texts]), threshold)
        return [pa.array(score)]

    return (map_texts(docs, id_col, text_col, "score double", rows)
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
