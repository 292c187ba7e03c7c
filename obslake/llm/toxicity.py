"""Toxicity of documents by multiple-instance learning: labels mark documents, the model finds the sentences.

A sentence's score is a logistic function of the words and word beginnings in it, and a document's score is
the noisy-or of its sentences: toxic if any one of them is. Training sees only document labels; the gradient
reaches the sentences that explain them. Scoring is one pass over the documents without a shuffle.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTENCE_END = re.compile(r"[.!?\n]+")
EDGE = " \t\r\v\f,;:|\"'()[]{}<>*#%&$!?.-_"
STEMS = range(4, 9)
CACHE = 500_000
# Sentences with a chance of 1 % or less count, but all of a text's together for 10 % at most, or length alone would make
# it toxic.
FAINT, FAINT_TOGETHER = 0.01, 0.1


def word_features(word: str) -> list[str]:
    """The bare lower-case word, and its beginnings of 4 to 8 characters, which catch inflected forms."""
    w = word.strip(EDGE).lower()
    return [w + "$", *(w[:n] for n in STEMS if len(w) >= n)] if w else []


@dataclass
class SentenceModel:
    """Weights of the features that count, and the score of a sentence without any."""

    bias: float
    weights: dict[str, float] = field(default_factory=dict)
    _seen: dict[str, float] = field(default_factory=dict, repr=False)

    def word(self, word: str) -> float:
        w = self._seen.get(word)
        if w is None:
            if len(self._seen) >= CACHE:
                self._seen.clear()
            w = self._seen[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return w

    def sentences(self, text: str) -> Iterator[tuple[str, float]]:
        """Each sentence with its log-odds."""
        word, seen = self.word, self._seen
        for s in SENTENCE_END.split(text):
            words = set(s.split())
            if words:
                yield s, self.bias + sum([seen[w] if w in seen else word(w) for w in words])

    def judge(self, text: str | None, threshold: float = 0.3) -> tuple[float, list[str]]:
        """Score of a document, and its sentences that reach ``threshold`` alone."""
        strong, faint, found = 0.0, 0.0, []  # minus the log of the probability that no such sentence is toxic
        for s, z in self.sentences(text or ""):
            doubt = math.log1p(math.exp(min(z, 50.0)))
            if doubt > FAINT:
                strong += doubt
            else:
                faint += doubt
            if z >= math.log(threshold / (1 - threshold)):
                found.append(s.strip())
        return -math.expm1(-strong - FAINT_TOGETHER * -math.expm1(-faint / FAINT_TOGETHER)), found


def train(texts: list[str], toxic: np.ndarray, rounds: int = 120, min_docs: int = 10, rate: float = 0.1, sparsity: float = 2e-4) -> SentenceModel:
    """Fit the sentence model to document labels by gradient steps on the noisy-or likelihood.

    Features in fewer than ``min_docs`` documents are left out; ``sparsity`` draws weights to zero, so that
    frequent harmless words get none. With one class only, the score is that of the bias: almost never toxic,
    or toxic in each document with a sentence.
    """
    if not len(texts) or not toxic.any():
        return SentenceModel(-20.0)
    if toxic.all():
        return SentenceModel(5.0)
    number: dict[str, int] = {}
    numbered = lru_cache(CACHE)(lambda word: [number.setdefault(f, len(number)) for f in word_features(word)])
    features, ends, docs_of = array("i"), [], []
    for d, text in enumerate(texts):
        for s in SENTENCE_END.split(text):
            for word in set(s.split()):
                features.extend(numbered(word))
            ends.append(len(features))
            docs_of.append(d)
    feature, doc = np.array(features), np.array(docs_of)
    sentence = np.repeat(np.arange(len(ends)), np.diff([0, *ends]))
    had = np.unique(doc[sentence].astype(np.int64) * len(number) + feature)
    frequent = np.bincount(had % max(1, len(number)), minlength=len(number)) >= min_docs
    names = [f for f, keep in zip(number, frequent) if keep]
    renumbered = np.cumsum(frequent) - 1
    sentence, feature = sentence[frequent[feature]], renumbered[feature[frequent[feature]]]
    weight, bias = np.zeros(len(names)), -9.0
    moment, power, bias_moment, bias_power = np.zeros(len(names)), np.zeros(len(names)), 0.0, 0.0
    share = 1 / len(texts)
    for t in range(1, rounds + 1):
        z = bias + np.bincount(sentence, weight[feature], len(doc))
        p = 1 / (1 + np.exp(-np.clip(z, -40, 40)))
        clean = np.bincount(doc, -np.logaddexp(0, z), len(texts))  # log P(document is clean)
        any_toxic = np.maximum(-np.expm1(clean), 1e-9)
        # d loss / d z of a sentence: p for clean documents, -p * P(clean) / P(toxic) for toxic ones.
        slope = np.where(toxic, -np.exp(clean) / any_toxic, 1.0) * share
        g = p * slope[doc]
        grad = np.bincount(feature, g[sentence], len(names))
        moment, power = 0.9 * moment + 0.1 * grad, 0.99 * power + 0.01 * grad**2
        step = rate / (np.sqrt(power / (1 - 0.99**t)) + 1e-4)
        weight -= step * moment / (1 - 0.9**t)
        weight = np.sign(weight) * np.maximum(np.abs(weight) - step * sparsity, 0)
        bias_moment, bias_power = 0.9 * bias_moment + 0.1 * g.sum(), 0.99 * bias_power + 0.01 * g.sum() ** 2
        bias -= rate * bias_moment / (1 - 0.9**t) / (math.sqrt(bias_power / (1 - 0.99**t)) + 1e-4)
    return SentenceModel(float(bias), {f: float(w) for f, w in zip(names, weight) if abs(w) > 1e-3})


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, each: int) -> DataFrame:
    """At most ``each`` labelled documents of either class, chosen by the hash of their id: ``text``, ``label``.

    ``labels`` has ``doc_id`` and a 0/1 column; rows with nulls are left out. Only the chosen ids (at most
    twice ``each``) are sent to the tasks that read the documents.
    """
    rows = labels.select(F.col("doc_id").alias("_id"), F.col(label_col).alias("label")).filter("_id is not null")
    chosen = [rows.filter(F.col("label") == k).orderBy(F.xxhash64("_id"), "_id").limit(each) for k in (0, 1)]
    ids = F.broadcast(chosen[0].unionByName(chosen[1]).dropDuplicates(["_id"]))
    found = docs.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("_id"))
    return found.filter("text is not null").orderBy("_id", "text").select("text", "label")


def fit(docs: DataFrame, labels: DataFrame, each: int = 500) -> SentenceModel:
    """Train on a bounded sample of ``labels`` (``doc_id``, ``toxic``) over ``docs`` (``doc_id``, ``text``): at
    most ``each`` documents of either class."""
    sample = labelled_sample(docs, labels, "toxic", each).toPandas()
    return train(sample["text"].tolist(), sample["label"].to_numpy(int) == 1)


def score(docs: DataFrame, model: SentenceModel, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, the document's ``score``, ``toxic`` (score of ``threshold`` or more)
    and ``sentences``, those that reach the threshold alone.

    Null and empty texts have no sentence and score 0. Repeated rows come back repeated; other columns are
    not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores, found = [], []
            for text in b.column(1).to_pylist():
                p, sentences = sent.value.judge(text, threshold)
                scores.append(p)
                found.append(sentences)
            toxic = [p >= threshold for p in scores]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(scores, pa.float64()), pa.array(toxic, pa.bool_()), pa.array(found, pa.list_(pa.string()))], names=["doc_id", "score", "toxic", "sentences"]
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, score double, toxic boolean, sentences array<string>")


def without_toxic(docs: DataFrame, model: SentenceModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text scores under ``threshold``. Null and empty texts
    score 0 and stay."""
    sent, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array([sent.value.judge(t, threshold)[0] < threshold for t in b.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
