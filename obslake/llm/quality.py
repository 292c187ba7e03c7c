"""Quality of documents by a small convolutional network over bytes, written in numpy.

Filters of ``WIDTH`` bytes run over the whole text. It is read in overlapping chunks; each filter's largest
response in a chunk is kept, a logistic unit turns them into the chunk's log-odds, and their mean over all
chunks gives the document's probability of being good. Scoring is one pass without a shuffle, in memory
bounded by a block of chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslake.llm.toxicity import labelled_sample

WIDTH = 4
CHUNK = 256
BLOCK = 64  # chunks convolved at a time


@dataclass
class ByteNetwork:
    """``filters``: response of each filter to each byte at each place, (WIDTH, filters, 256); ``mix`` and
    ``bias``: the logistic unit over the pooled responses."""

    filters: np.ndarray
    mix: np.ndarray
    bias: float

    def pooled(self, chunks: np.ndarray, where: bool = False):
        """Largest response of each filter in each chunk (rows of CHUNK + WIDTH - 1 bytes), at least 0."""
        response = np.take(self.filters[0], chunks[:, :CHUNK], axis=1)
        for k in range(1, WIDTH):
            response += np.take(self.filters[k], chunks[:, k : CHUNK + k], axis=1)
        if not where:
            return np.maximum(response.max(axis=2), 0).T
        at = response.argmax(axis=2)
        return np.maximum(np.take_along_axis(response, at[:, :, None], axis=2)[:, :, 0], 0).T, at.T

    def score(self, text: bytes | None) -> float:
        """Probability that a text is good; a null or empty text is judged as one chunk of padding."""
        chunks = chunks_of(text)
        total = sum(float((self.pooled(chunks[i : i + BLOCK]) @ self.mix).sum()) for i in range(0, len(chunks), BLOCK))
        return float(1 / (1 + np.exp(-np.clip(total / len(chunks) + self.bias, -30, 30))))


def chunks_of(text: bytes | None) -> np.ndarray:
    """The whole text as rows of CHUNK bytes that also hold the next WIDTH - 1 bytes, padded with zeros."""
    raw = np.frombuffer(text or b"", np.uint8)
    count = max(1, -(-len(raw) // CHUNK))
    padded = np.zeros(count * CHUNK + WIDTH - 1, np.uint8)
    padded[: len(raw)] = raw
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK + WIDTH - 1)[::CHUNK]


def train(texts: list[bytes], good: np.ndarray, filters: int = 8, rounds: int = 600, batch: int = 32, chunks_each: int = 8, rate: float = 0.02, seed: int = 7) -> ByteNetwork:
    """Fit the network by Adam on batches of documents, each seen through up to ``chunks_each`` random chunks
    a time. Without both classes the score is the constant class (a half when there are no documents)."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork((rng.standard_normal((WIDTH, filters, 256)) * 0.1).astype(np.float32), (rng.standard_normal(filters) * 0.1).astype(np.float32), 0.0)
    if not len(texts) or good.all() or not good.any():
        net.mix[:] = 0
        net.bias = 0.0 if not len(texts) else 5.0 if good.all() else -5.0
        return net
    by_class = [np.flatnonzero(good == k) for k in (False, True)]
    parts = [chunks_of(t) for t in texts]
    values = [net.filters, net.mix, np.zeros(1, np.float32)]
    state = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for t in range(1, rounds + 1):
        net.bias = float(values[2][0])
        docs = np.concatenate([rng.choice(c, batch // 2) for c in by_class])
        picked = [parts[d][rng.integers(0, len(parts[d]), min(chunks_each, len(parts[d])))] for d in docs]
        doc = np.repeat(np.arange(len(docs)), [len(p) for p in picked])
        share = 1 / np.bincount(doc)
        chunks = np.concatenate(picked)
        top, at = net.pooled(chunks, where=True)
        z = np.bincount(doc, (top @ net.mix) * share[doc]) + net.bias
        slope = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - good[docs]) / len(docs)
        each = (slope * share)[doc]
        back = each[:, None] * net.mix * (top > 0)
        grad = np.zeros_like(net.filters)
        row, unit = np.arange(len(chunks))[:, None], np.arange(filters)
        for k in range(WIDTH):
            np.add.at(grad[k], (unit, chunks[row, at + k]), back)
        for v, g, (m, s) in zip(values, [grad, each @ top + 1e-4 * net.mix, np.array([slope.sum()])], state):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            v -= rate * (m / (1 - 0.9**t)) / (np.sqrt(s / (1 - 0.99**t)) + 1e-6)
    net.bias = float(values[2][0])
    return net


def fit(docs: DataFrame, labels: DataFrame, each: int = 700) -> ByteNetwork:
    """Train on a bounded sample of ``labels`` (``doc_id``, ``quality``) over ``docs`` (``doc_id``, ``text``): at
    most ``each`` documents of either class."""
    sample = labelled_sample(docs, labels, "quality", each).toPandas()
    return train([t.encode() for t in sample["text"]], sample["label"].to_numpy(int) == 1)


def score(docs: DataFrame, net: ByteNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id`` and ``score``, the probability that the text is good.

    Null and empty texts get the score of an empty text; repeated rows come back repeated; other columns are
    not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = [sent.value.score(t) for t in b.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
