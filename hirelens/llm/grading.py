"""Grade documents by an ordinal regression on their hashed words.

All grades share one weight per hashed text feature; ordered thresholds part the
grades. The model gives each text its expected grade and the probability of at
least a wanted grade, by which documents are selected.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.stored import saved

FEATURE_BITS = 18
#: Features of fewer training texts than this say nothing general and keep weight zero.
LEAST_TEXTS = 5
#: Weight of the squared weights against the likelihood of all training texts together.
PENALTY = 0.25
STEPS = 300
WORD = re.compile(r"\w+|[^\w\s]+")


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a whole text and their values.

    Features are lower-case words and runs of marks, and two signs of junk: a
    word that repeats the one before, and capital letters. A word's value grows with the
    logarithm of its count; how common marks, repeats, capitals and distinct words
    are is a share. An empty text has
    only the constant "empty".
    """
    words = WORD.findall((text or "").lower())
    if not words:
        return np.array([zlib.crc32(b"\0empty") >> (32 - FEATURE_BITS)]), np.ones(1)
    counts = Counter(words)
    letters = np.frombuffer(text.encode(), np.uint8)
    shares = {
        b"\0marks": sum(counts[word] for word in counts if not word[0].isalnum()) / len(words),
        b"\0repeats": sum(map(str.__eq__, words, words[1:])) / len(words),
        b"\0capitals": np.count_nonzero((letters >= 65) & (letters <= 90)) / len(letters),
        b"\0distinct": len(counts) / len(words),
    }
    names = [*map(zlib.crc32, map(str.encode, counts)), *map(zlib.crc32, shares)]
    values = np.concatenate([np.log1p([*counts.values()]) / 2, 4 * np.array([*shares.values()])])
    return np.array(names) >> (32 - FEATURE_BITS), values


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass(frozen=True)
class GradeModel:
    """P(grade <= k) = sigmoid(thresholds[k] - weights . features).

    A threshold without ratings on both sides is unknown (NaN).
    """

    weights: np.ndarray
    thresholds: np.ndarray

    @staticmethod
    def fit(texts: list[str | None], grades: np.ndarray, top: int) -> GradeModel:
        """Weights and thresholds of the greatest penalised likelihood, by Adam on all texts.

        top is the highest grade there is, whether or not a text has it.
        """
        parted = (grades.min(initial=top) <= np.arange(top)) & (grades.max(initial=0) > np.arange(top))
        if not parted.any():
            return GradeModel(np.zeros(1 << FEATURE_BITS), np.full(top, np.nan))
        pairs = [text_features(text) for text in texts]
        sizes = np.fromiter((len(names) for names, _ in pairs), np.int64)
        names, columns = np.unique(np.concatenate([n for n, _ in pairs]), return_inverse=True)
        values = np.concatenate([v for _, v in pairs])
        common = np.bincount(columns) >= min(LEAST_TEXTS, len(texts))
        values = values * common[columns]
        used = np.flatnonzero(values)
        owner, columns, values = np.repeat(np.arange(len(texts)), sizes)[used], columns[used], values[used]
        # The thresholds' gaps are exponentials, so the thresholds stay in order.
        state = np.zeros(len(names) + top)
        state[len(names)] = -1.0
        mean, spread = np.zeros((2, len(state)))
        for step in range(1, STEPS + 1):
            weights, cuts = state[: len(names)], state[len(names) :]
            edges = np.concatenate([cuts[:1], cuts[0] + np.cumsum(np.exp(cuts[1:]))])
            score = np.bincount(owner, weights[columns] * values, len(texts))
            bounds = np.concatenate([[-np.inf], edges, [np.inf]])
            high = _sigmoid(bounds[grades + 1] - score)
            low = _sigmoid(bounds[grades] - score)
            chance = np.maximum(high - low, 1e-12)
            slope_high, slope_low = high * (1 - high) / chance, low * (1 - low) / chance
            by_edge = np.bincount(grades, slope_high, top + 1)[:top]
            by_edge = by_edge - np.bincount(grades, slope_low, top + 1)[1:]
            later = np.cumsum(by_edge[::-1])[::-1]
            by_cut = np.concatenate([later[:1], later[1:] * np.exp(cuts[1:])])
            by_weight = np.bincount(columns, (slope_low - slope_high)[owner] * values, len(names))
            slope = np.concatenate([by_weight, by_cut]) / len(texts)
            slope[: len(names)] -= PENALTY / len(texts) * weights
            mean = 0.9 * mean + 0.1 * slope
            spread = 0.99 * spread + 0.01 * slope**2
            state += 0.1 * (1 - step / STEPS) * (mean / (1 - 0.9**step)) / (
                np.sqrt(spread / (1 - 0.99**step)) + 1e-8
            )
        weights = np.zeros(1 << FEATURE_BITS)
        weights[names] = state[: len(names)]
        cuts = state[len(names) :]
        edges = np.concatenate([cuts[:1], cuts[0] + np.cumsum(np.exp(cuts[1:]))])
        return GradeModel(weights, np.where(parted, edges, np.nan))

    def reach(self, texts: list[str | None]) -> np.ndarray:
        """Probability of at least grade 1, 2, ... of each text: one row a text."""
        scores = np.array([self.weights[names] @ values for names, values in map(text_features, texts)])
        return _sigmoid(scores.reshape(-1, 1) - self.thresholds)


def train(
    docs: DataFrame,
    ratings: DataFrame,
    id_column: str,
    text_column: str,
    grade: Column,
    top: int,
    most_texts: int = 8_000,
) -> GradeModel:
    """Fit a model on rated documents.

    ratings: the id column and what the grade (a whole number from 0) is computed
    from; top is the highest grade there is. At most most_texts ratings are used, in the order of their hashed
    ids, which bounds what the driver gathers; a rating without a grade or
    a document is left out.
    """
    rated = ratings.select(F.col(id_column).alias("rated_id"), grade.cast("int").alias("grade"))
    some = saved(
        rated.where("grade is not null").orderBy(F.xxhash64("rated_id"), "grade").limit(most_texts),
        "ratings",
    )
    texts = docs.select(F.col(id_column).alias("rated_id"), F.col(text_column).alias("text"))
    # Ids may repeat in the documents; the bound holds for the joined rows too.
    rows = texts.join(some, "rated_id").orderBy("rated_id", "grade").limit(most_texts).toPandas()
    return GradeModel.fit(rows["text"].tolist(), rows["grade"].to_numpy(np.int64), top)


def grade_texts(model: GradeModel, text: Column, least: int) -> Column:
    """Struct of expected_grade and tail_probability, that of at least the grade given.

    Either is null where the ratings could not tell the grades apart.
    """
    shared = model

    @F.pandas_udf("expected_grade double, tail_probability double")
    def score(texts: pd.Series) -> pd.DataFrame:
        reach = shared.reach(texts.tolist())
        return pd.DataFrame({"expected_grade": reach.sum(axis=1), "tail_probability": reach[:, least - 1]})

    return score(text)
