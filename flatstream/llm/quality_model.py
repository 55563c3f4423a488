"""A quality classifier on hashed words and word pairs.

A text is cut into words, numbers and runs of signs. Each of them, and each pair of
neighbours, is hashed to one of ``BUCKETS`` weights. Pairs of equal words share one
bucket whatever the word, and so do words that return after one other. The text's features are the shares of the buckets among all its
words and pairs, so that long and short texts compare. A logistic regression is fitted to
labelled texts by follow-the-regularised-leader updates, text by text; a score is one
sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
#: The most labelled texts that the model is fitted to, drawn by the hash of their ids.
SAMPLE = 20_000
EPOCHS = 5
#: Step size and penalties of the updates.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.01, 0.01
#: Shares are multiplied by this, to be of the size that the step suits.
SCALE = 10.0
#: Scores from here on predict good quality.
GOOD = 0.7
TOKEN = re.compile(rb"[a-z\x80-\xff]+|[0-9]+|[^a-z0-9\x80-\xff\x09-\x0D ]+")


def buckets(text: bytes) -> np.ndarray:
    """The bucket of every token, pair of neighbours and return, repeated ones too."""
    tokens = TOKEN.findall(text.lower())
    words = np.fromiter(map(crc32, tokens), np.uint64, len(tokens))
    first, second = words[:-1], words[1:]
    pairs = np.where(first == second, np.uint64(1), first * np.uint64(0x9E3779B97F4A7C15) + second)
    returns = np.full(np.count_nonzero(words[:-2] == words[2:]), 2, np.uint64)
    mixed = np.concatenate([words, pairs, returns]) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


class Leader:
    """Weights of a logistic regression under follow-the-regularised-leader updates."""

    def __init__(self, size: int) -> None:
        self.z, self.n = np.zeros(size), np.zeros(size)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def learn(self, at: np.ndarray, x: np.ndarray, label: float) -> None:
        """One text: its different features, their values, and its label."""
        w = self.weights(at)
        g = (logistic(w @ x) - label) * x
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / ALPHA * w
        self.n[at] = n + g * g


def logistic(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weights fitted to all given texts; the last one is the constant."""
    texts = []
    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
            at, counts = np.unique(buckets(text.as_py()), return_counts=True)
            x = counts * (SCALE / max(1, counts.sum()))
            texts.append((np.append(at, BUCKETS).astype(np.int32), np.append(x, 1.0).astype(np.float32), label))
    leader = Leader(BUCKETS + 1)
    for _ in range(EPOCHS):
        for text in texts:
            leader.learn(*text)
    yield pa.RecordBatch.from_arrays([pa.array([leader.weights().astype(np.float32).tobytes()], pa.binary())], names=["weights"])


def score_batches(weights: np.ndarray):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for text in batch.column(1):
                at = buckets(text.as_py())
                sums.append(float(weights[at].sum()) * SCALE / max(1, len(at)))
            scores = logistic(np.array(sums, float) + float(weights[-1]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["id", "score"])
    return work


def remainder(id_col: Column) -> Column:
    """The CRC-32 of the id as text, modulo 4; a null id counts as the empty text."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")) % 4


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        sample: int = SAMPLE) -> np.ndarray:
    """Weights learned from labelled texts that are not held out.

    At most about ``sample`` texts are used. They are drawn by the hash of their ids and
    learned in that order, by one task that holds their features.
    """
    known = labels.filter(labels[label_col].isNotNull()).groupBy(labels[id_col].alias("labelled")).agg(F.min(label_col).cast("double").alias("label"))
    known = known.filter(remainder(F.col("labelled")) != 2)
    order = F.xxhash64(F.col("labelled").cast("string"))
    share = min(1.0, sample / max(1, known.count()))
    drawn = known.filter(F.pmod(order, F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").cast("binary").alias("text"))
    rows = texts.join(F.broadcast(drawn), F.col("id") == F.col("labelled"))
    ordered = rows.select(F.coalesce("text", F.lit(b"")).alias("text"), "label", order.alias("order")).repartition(1).sortWithinPartitions("order", "text")
    fitted = ordered.select("text", "label").mapInArrow(fit_batches, "weights binary").first()
    return np.frombuffer(fitted.weights, np.float32) if fitted else np.zeros(BUCKETS + 1, np.float32)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  sample: int = SAMPLE) -> DataFrame:
    """How likely each whole text is of good quality, learned from labels of other texts.

    Texts with a remainder of 2 (see :func:`remainder`) are held out: their labels are
    never read. Only texts are scored; other columns, whatever their names, are not read.
    Returns the id, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``GOOD`` on),
    one row per input row, repeated ones too. A null text is empty: it has the score of a
    text without words. An id that is labelled twice counts as poor if one label says so.
    Without labels every score is 0.5. An empty table gives no rows.
    """
    weights = fit(docs, labels, id_col, text_col, label_col, sample)
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col].cast("string").cast("binary"), F.lit(b"")).alias("text"))
    scored = rows.mapInArrow(score_batches(weights), f"id {rows.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_col), (remainder(F.col("id")) == 2).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))
