"""Document quality by Bradley-Terry ranking of pairs.

The model never asks whether a document is good, only which of two is better:
the chance that document a is preferred to b is a logistic function of the
difference of their scores, and a score is a weighted sum of simple statistics
of the text.  Weights are fitted to all preference pairs, each a labelled good
document and a bad one.  Scores have no natural zero, so the cut between accepted
and rejected documents lies where it misplaces the fewest labelled ones.

Pairs are far too many to list.  Documents of nearly equal score have nearly equal
chances against any other, so each pass of the fit sums the labelled documents up
in narrow bins of the score, and the pairs of bins stand for those of documents.
"""

from __future__ import annotations

import math
import operator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromaint.llm.samples import single_labels
from aeromaint.llm.tables import stored
from aeromaint.llm.whitening import summed

ACCEPTED = 0.7  # the score at the cut
PAIRING_BINS = 512
CUTTING_BINS = 20_000
REACH = 8  # standard deviations to both sides of the mean that the bins cover; the outer ones hold the rest
_LETTERS_AND_SPACE = bytes(b for b in range(256) if b > 127 or chr(b).isalpha() or chr(b).isspace())
_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_PLAIN_MARKS = b".,;:'\"-()"
FEATURES = ("marks", "plain_marks", "upper", "digits", "new_words", "same_as_last_word", "word_length",
            "repeated_lines", "words", "new_words_of_long_texts")


def text_features(text: bytes | None) -> list[float]:
    """Statistics of one UTF-8 text, all between 0 and about 1; zeros without words."""
    text = text or b""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    size, count = len(text), len(words)
    others = text.translate(None, _LETTERS_AND_SPACE)
    unusual = others.translate(None, _PLAIN_MARKS + _DIGITS)
    lines = [line for line in text.split(b"\n") if line.strip()]
    distinct = len(set(words)) / count
    return [
        min(1.0, 10 * len(unusual) / size),
        min(1.0, 10 * (len(others) - len(unusual)) / size),
        (size - len(text.translate(None, _UPPER))) / size,
        min(1.0, 10 * (size - len(text.translate(None, _DIGITS))) / size),
        distinct,
        sum(map(operator.eq, words, words[1:])) / count,
        min(2.0, size / count / 10),
        1 - len(set(lines)) / len(lines),
        math.log1p(count) / 10,
        distinct * math.log1p(count) / 10,
    ]


class Ranking(NamedTuple):
    """Weights of the standardised features, and where the scores are cut."""

    mean: list[float]
    spread: list[float]
    weights: list[float]
    cut: float
    scale: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """0 to 1; the cut lies at ``ACCEPTED``."""
        raw = ((features - self.mean) / self.spread) @ np.array(self.weights)
        shift = math.log(ACCEPTED / (1 - ACCEPTED))
        return 1 / (1 + np.exp(-np.clip((raw - self.cut) / self.scale + shift, -30, 30)))


def _bins(scores: np.ndarray, spread: float, bins: int) -> np.ndarray:
    """The bin of each score; scores have mean zero and standard deviation ``spread``."""
    return np.clip((scores / spread + REACH) / (2 * REACH) * bins, 0, bins - 1).astype(np.int64)


def _products(rows: DataFrame, mean: np.ndarray, spread: np.ndarray, weights: np.ndarray, width: float,
              bins: int) -> np.ndarray | None:
    """By label and bin of the score, the summed products of any two of 1 and the standardised features."""
    def measure(block: np.ndarray) -> np.ndarray:
        x = (block[:, 1:] - mean) / spread
        cell = block[:, 0].astype(np.int64) * bins + _bins(x @ weights, width, bins)
        columns = [np.ones(len(x)), *x.T]
        return np.array([[np.bincount(cell, a * b, 2 * bins) for a in columns] for b in columns])

    total = summed(rows, measure, "row")
    size = len(mean) + 1
    return None if total is None else np.moveaxis(total.reshape(size, size, 2, bins), (2, 3), (0, 1))


def _step(products: np.ndarray, weights: np.ndarray, penalty: float) -> np.ndarray:
    """Newton's step on the mean logistic loss of all pairs of a good and a bad document."""
    (bad, bad_sum), (good, good_sum) = ((kind[:, 0, 0], kind[:, 0, 1:]) for kind in products)
    pairs = good.sum() * bad.sum()
    ahead = (good_sum @ weights / np.maximum(good, 1))[:, None] - bad_sum @ weights / np.maximum(bad, 1)
    lost = 1 / (1 + np.exp(np.clip(ahead, -30, 30)))
    slope = penalty * weights - ((lost @ bad) @ good_sum - (good @ lost) @ bad_sum) / pairs
    bend = lost * (1 - lost)
    squares = np.tensordot(bend @ bad, products[1, :, 1:, 1:], 1) + np.tensordot(good @ bend, products[0, :, 1:, 1:], 1)
    mixed = good_sum.T @ bend @ bad_sum
    return np.linalg.solve((squares - mixed - mixed.T) / pairs + penalty * np.eye(len(weights)), slope)


def fit_ranking(rows: DataFrame, penalty: float = 1e-3) -> Ranking:
    """Fits the weights to all pairs of a document labelled 1 and one labelled 0.

    ``rows`` is a stored table with one array ``row`` per document: its label and
    its features.  With labels of one kind, or none, every document scores ``ACCEPTED``.
    """
    size = len(FEATURES)
    zero, one = np.zeros(size), np.ones(size)
    first = _products(rows, zero, one, zero, 1.0, 1)
    if first is None or not first[:, 0, 0, 0].all():
        return Ranking([0.0] * size, [1.0] * size, [0.0] * size, 0.0, 1.0)
    whole = first.sum(axis=(0, 1)) / first[:, 0, 0, 0].sum()
    # Sums differ in their last digits with the order of the rows; rounded, they are the same again.
    mean = whole[0, 1:].round(9)
    covariance = whole[1:, 1:] - np.outer(whole[0, 1:], whole[0, 1:])
    spread = (np.sqrt(np.maximum(covariance.diagonal(), 0)) + 1e-3).round(9)
    covariance = covariance / np.outer(spread, spread)

    def width(weights: np.ndarray) -> float:
        return math.sqrt(max(weights @ covariance @ weights, 0)) + 1e-9

    weights = zero
    for _ in range(25):
        step = _step(_products(rows, mean, spread, weights, width(weights), PAIRING_BINS), weights, penalty)
        weights = (weights - step).round(6)
        if np.abs(step).max() < 1e-3:
            break
    reach = round(width(weights), 9)

    def by_score(block: np.ndarray) -> np.ndarray:
        scores = ((block[:, 1:] - mean) / spread) @ weights
        return np.bincount(block[:, 0].astype(np.int64) * CUTTING_BINS + _bins(scores, reach, CUTTING_BINS),
                           minlength=2 * CUTTING_BINS)

    bad, good = summed(rows, by_score, "row").reshape(2, CUTTING_BINS)
    # Wrongly placed documents for a cut before each bin: good ones below, bad ones above.
    wrong = np.r_[0, np.cumsum(good)] + bad.sum() - np.r_[0, np.cumsum(bad)]
    best = np.flatnonzero(wrong == wrong.min())
    cut = (2 * best[len(best) // 2] / CUTTING_BINS - 1) * REACH * reach
    return Ranking(mean.tolist(), spread.tolist(), weights.tolist(), float(cut), reach / 4)


def labelled_features(docs: DataFrame, labels: DataFrame, label_column: str = "quality",
                      usable: Column | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One array ``row`` for every document labelled 0 or 1: the label and the features."""

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(text_features)

    known = single_labels(labels, label_column, usable, id_column).where("label in (0, 1)")
    # Features come before the join, so that no text is moved.
    measured = docs.select(id_column, features(F.col(text_column).cast("binary")).alias("features"))
    return measured.join(known, id_column).select(
        F.concat(F.array(F.col("label").cast("double")), "features").alias("row"))


def train_ranking(docs: DataFrame, labels: DataFrame, label_column: str = "quality",
                  usable: Column | None = None, id_column: str = "doc_id", text_column: str = "text") -> Ranking:
    """Fits a ranking to all labelled documents; ``usable`` says which labels count."""
    rows = labelled_features(docs, labels, label_column, usable, id_column, text_column)
    return fit_ranking(stored(rows, "labelled-features"))


def quality_score(text: Column, ranking: Ranking) -> Column:
    """Score of a text column, 0 to 1; null and empty texts have that of no words."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(ranking.scores(np.array([text_features(x) for x in texts]).reshape(-1, len(FEATURES))))

    return score(text.cast("binary"))


def score_quality(docs: DataFrame, ranking: Ranking, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """(id, ``score``, ``predicted``: 1 from ``ACCEPTED`` on) of every row; other columns are not read."""
    return docs.select(F.col(id_column), quality_score(F.col(text_column), ranking).alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPTED).cast("int"))


def keep_accepted(docs: DataFrame, ranking: Ranking, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``ACCEPTED`` or more, unchanged."""
    return docs.where(quality_score(F.col(text_column), ranking) >= ACCEPTED)
