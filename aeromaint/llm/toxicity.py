"""Toxic documents by multiple-instance learning, with the sentences at fault.

Labels are given to documents, but toxicity sits in sentences.  A document is
toxic when at least one of its sentences is, so sentence probabilities combine
by noisy-or: one minus the product of the chances that each is harmless.
Training the sentence model through that formula makes it find out by itself
which sentences caused the labels.

A sentence is judged by the cue words in it.  Cues are all words that toxic
documents of the sample hold more often than chance explains, also those that
mostly stand beside another cue; training weighs them against each other.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromaint.llm.samples import labelled_sample

TOXIC = 0.7
_WORD = re.compile(r"[^\W\d_]+")
_SENTENCE_END = re.compile(r"[.!?\n]+")


class ToxicityModel(NamedTuple):
    """Log-odds of a sentence: ``bias`` and the weights of its cue words."""

    weights: dict[str, float]
    bias: float
    background: float

    def sentences(self, text: str | None) -> list[tuple[int, int, float]]:
        """(start, end, probability) of every sentence with a cue word."""
        text = text or ""
        if self.weights.keys().isdisjoint(_WORD.findall(text.lower())):
            return []
        hits = [(m.start(), word) for m in _WORD.finditer(text) if (word := m[0].lower()) in self.weights]
        result, at = [], 0
        if not hits:
            return result
        ends = [m.start() for m in _SENTENCE_END.finditer(text)] + [len(text)]
        begin = 0
        for end in ends:
            inside = set()
            while at < len(hits) and hits[at][0] < end:
                inside.add(hits[at][1])
                at += 1
            if inside:
                odds = self.bias + sum(self.weights.get(word, 0.0) for word in inside)
                result.append((begin, end, 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))))
            begin = end + 1
        return result

    def score(self, text: str | None) -> float:
        """Noisy-or of the sentences; ``background`` is the chance without any cue."""
        harmless = 1 - self.background
        for _, _, probability in self.sentences(text):
            harmless *= 1 - probability
        return 1 - harmless


def surprise(toxic: int, clean: int, n_toxic: int, n_clean: int) -> float:
    """How little chance explains that a word is more frequent among toxic documents.

    The likelihood ratio statistic; 0 when the word is not more frequent there.
    """
    if toxic * n_clean <= clean * n_toxic:
        return 0.0
    rate = (toxic + clean) / (n_toxic + n_clean)
    return 2 * sum(x * math.log(x / (total * p))
                   for count, total in ((toxic, n_toxic), (clean, n_clean))
                   for x, p in ((count, rate), (total - count, 1 - rate)) if x)


def fit_sentences(bags: list[list[set[str]]], labels: np.ndarray, words: list[str],
                  steps: int = 400, penalty: float = 1e-5) -> tuple[dict[str, float], float]:
    """Weights and bias by gradient descent on the documents' logistic loss through noisy-or.

    ``penalty`` only settles what the documents leave open: a larger one keeps
    clear cues weak when there are many words.
    """
    place = {word: i for i, word in enumerate(words)}
    owner, sentence, cue = [], [], []
    for doc, bag in enumerate(bags):
        for inside in bag:
            known = [place[w] for w in inside if w in place]
            if known:
                sentence += [len(owner)] * len(known)
                cue += known
                owner.append(doc)
    weights, bias = np.ones(len(words)), -1.0
    if not owner:
        return {}, bias
    owner, sentence, cue = map(np.array, (owner, sentence, cue))
    speed, momentum = np.zeros(len(words) + 1), 0.9
    square = np.zeros(len(words) + 1)
    with_cue = len(np.unique(owner))
    for step in range(1, steps + 1):
        odds = bias + np.bincount(sentence, weights[cue], minlength=len(owner))
        p = np.clip(1 / (1 + np.exp(-np.clip(odds, -30, 30))), 1e-9, 1 - 1e-9)
        harmless = np.exp(np.bincount(owner, np.log(1 - p), minlength=len(bags)))
        toxic = np.clip(1 - harmless, 1e-9, 1.0)
        # d loss / d odds of a sentence: p for clean documents, -p * harmless / toxic for toxic ones
        slope = np.where(labels[owner] == 1, -p * harmless[owner] / toxic[owner], p) / with_cue
        gradient = np.r_[np.bincount(cue, slope[sentence], minlength=len(words)) + penalty * weights, slope.sum()]
        speed = momentum * speed + (1 - momentum) * gradient
        square = 0.99 * square + 0.01 * gradient**2
        move = 0.1 * (speed / (1 - momentum**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return dict(zip(words, weights.tolist())), float(bias)


def train_toxicity(docs: DataFrame, labels: DataFrame, label_column: str = "toxic",
                   usable: Column | None = None, sample: int = 20_000, id_column: str = "doc_id",
                   text_column: str = "text") -> ToxicityModel:
    """Fits the model to up to ``sample`` labelled documents; ``usable`` says which labels count.

    Without toxic documents among them, no text is ever found toxic.
    """
    chosen = labelled_sample(docs, labels, label_column, sample, usable, id_column, text_column)

    def count(batches):
        toxic, clean, totals = Counter(), Counter(), [0, 0]
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                totals[int(label == 1)] += 1
                (toxic if label == 1 else clean).update(set(_WORD.findall((text or "").lower())))
        words = list(toxic.keys() | clean.keys())
        yield pd.DataFrame({"word": [None, *words], "toxic": [totals[1], *(toxic[w] for w in words)],
                            "clean": [totals[0], *(clean[w] for w in words)]})

    counts = chosen.select("text", "label").mapInPandas(count, "word string, toxic long, clean long")
    counts = counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    seen = counts.agg(F.count("word").alias("words"), F.sum(F.when(F.col("word").isNull(), F.col("toxic"))).alias("toxic"),
                      F.sum(F.when(F.col("word").isNull(), F.col("clean"))).alias("clean")).first()
    n_toxic, n_clean = seen["toxic"] or 0, seen["clean"] or 0
    base = ToxicityModel({}, 0.0, 0.01)
    if not n_toxic:
        return base
    # The bar rises with the number of words tested, so that hardly any passes by chance.
    bar = 1.5 * math.log(seen["words"] + 1) + 2

    @F.pandas_udf("double")
    def surprising(toxic: pd.Series, clean: pd.Series) -> pd.Series:
        return pd.Series([surprise(t, c, n_toxic, n_clean) for t, c in zip(toxic, clean)], dtype=float)

    # A word of a single toxic document says nothing about others.
    cues = counts.where(F.col("word").isNotNull() & (F.col("toxic") > 1)).where(surprising("toxic", "clean") > bar)
    known = {r["word"] for r in cues.select("word").collect()}
    if not known:
        return base

    @F.pandas_udf("array<string>")
    def sentence_cues(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [" ".join(sorted(inside)) for sentence in _SENTENCE_END.split((text or "").lower())
                                       if (inside := known.intersection(_WORD.findall(sentence)))])

    bags = chosen.select(id_column, "label", sentence_cues("text").alias("cues")).where(F.size("cues") > 0)
    found = bags.toPandas().sort_values(id_column)  # cue words of ``sample`` documents at most
    sentences = [[set(s.split(" ")) for s in cues] for cues in found["cues"]]
    labels_found = found["label"].to_numpy()
    weights, bias = fit_sentences(sentences, labels_found, sorted(known))
    missed = n_toxic - int((labels_found == 1).sum())
    others = n_toxic + n_clean - len(found)
    return ToxicityModel(weights, bias, min(0.5, (missed + 0.5) / (others + 1)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """(id, ``score``, ``offending``, ``predicted``: 1 from ``TOXIC`` on) of every row; other columns are not read.

    ``offending`` lists (start, end, score) of the sentences more likely toxic
    than not, in code points, end exclusive.  Null and empty texts have the
    score of a text without cues.
    """

    @F.pandas_udf("struct<score:double,offending:array<struct<start:int,end:int,score:double>>>")
    def judged(texts: pd.Series) -> pd.DataFrame:
        scores, sentences = [], []
        for text in texts:
            found = model.sentences(text)
            scores.append(1 - (1 - model.background) * math.prod(1 - p for _, _, p in found))
            sentences.append([{"start": s, "end": e, "score": p} for s, e, p in found if p > 0.5])
        return pd.DataFrame({"score": scores, "offending": sentences})

    found = docs.select(F.col(id_column), judged(F.col(text_column)).alias("judged"))
    return found.select(id_column, "judged.score", "judged.offending").withColumn(
        "predicted", (F.col("score") >= TOXIC).cast("int"))
