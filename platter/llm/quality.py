"""Quality classifier: logistic regression on hashed word n-grams, trained by FTRL-proximal.

A text is read as runs of letters or digits and runs of other signs, so ``word***`` gives the
two tokens ``word`` and ``***``. A token equal to the one before it, or a pair equal to the pair
before it, is read as a repeat mark. Tokens and neighbouring pairs are hashed into ``2**bits`` slots. Training runs in
``shards`` parallel tasks over a bounded sample of labelled rows, and their weights are averaged.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platter.llm.common import bounded_sample, held_out, per_text, table

BITS = 18
_TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")
_REPEAT = np.uint32(crc32(b"a token equal to the one before"))
_SCALE = 20.0


def ngram_slots(text: str | None, bits: int = BITS) -> np.ndarray:
    """The weight slot of every token and every pair of neighbouring tokens, repeats included."""
    tokens = _TOKEN.findall((text or "").encode())
    words = np.fromiter(map(crc32, tokens), np.uint32, len(tokens))
    words[1:][words[1:] == words[:-1]] = _REPEAT
    pairs = words[:-1] * np.uint32(2654435761) + words[1:]
    pairs[2:][pairs[2:] == pairs[:-2]] = _REPEAT
    return (np.concatenate([words, pairs]) * np.uint32(2246822519)) >> np.uint32(32 - bits)


class FtrlModel:
    """Per-coordinate follow-the-regularised-leader state of one logistic regression."""

    def __init__(self, bits: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.01, l2: float = 0.1):
        self.bits, self.alpha, self.beta, self.l1, self.l2 = bits, alpha, beta, l1, l2
        self.z = np.zeros(2**bits + 1)  # the last coordinate is the intercept
        self.n = np.zeros(2**bits + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, x: np.ndarray, label: int) -> None:
        w = self.weights(at)
        gradient = (_logistic(w @ x) - label) * x
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + gradient**2


def _logistic(margin: float) -> float:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def train(
    labelled: DataFrame, id_col: str, text_col: str, label_col: str, bits: int = BITS, shards: int = 6, epochs: int = 4
) -> np.ndarray:
    """Weights (one per slot, then the intercept) learned from rows with label 0 or 1.

    Rows with a null label teach nothing; a null text counts as empty. Without any labelled row
    every weight is zero, so every text scores one half. ``labelled`` must be of bounded size.
    """

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        model = FtrlModel(bits)
        examples = []
        for text, label in rows.sort_values("_order")[["_text", "_label"]].itertuples(index=False):
            slots, counts = np.unique(ngram_slots(text, bits), return_counts=True)
            x = np.append(_SCALE * counts / max(counts.sum(), 1), 1.0)
            examples.append((np.append(slots, 2**bits).astype(np.int64), x, label))
        for _ in range(epochs):
            for example in examples:
                model.learn(*example)
        return pd.DataFrame({"rows": [len(rows)], "weights": [model.weights()]})

    rows = labelled.where(F.col(label_col).isNotNull()).select(
        F.col(text_col).alias("_text"),
        F.col(label_col).cast("int").alias("_label"),
        F.xxhash64(F.col(id_col), F.lit("order")).alias("_order"),
    )
    fitted = (
        rows.groupBy(F.pmod("_order", F.lit(shards)).alias("_shard"))
        .applyInPandas(fit, "rows long, weights array<double>")
        .collect()  # one row per shard
    )
    if not fitted:
        return np.zeros(2**bits + 1)
    return np.average([r["weights"] for r in fitted], axis=0, weights=[r["rows"] for r in fitted])


def scorer(spark: SparkSession, weights: np.ndarray):
    """A column function giving each text's score in 0..1: a sparse dot product with the weights."""
    bits = int(np.log2(len(weights) - 1))
    shared = spark.sparkContext.broadcast(weights.astype(np.float32))  # 2**bits numbers, whatever the input

    def score(text: str | None) -> float:
        slots = ngram_slots(text, bits)
        w = shared.value
        return float(_logistic(w[-1] + (_SCALE * w[slots].mean(dtype=np.float64) if len(slots) else 0.0)))

    return per_text(score, pa.float64())


def trained_scorer(spark: SparkSession, docs: DataFrame, labels: DataFrame, train_rows: int = 12_000):
    """Learn ``labels.quality`` from at most about ``train_rows`` labelled documents outside the held-out third."""
    known = labels.where(F.col("quality").isNotNull() & ~held_out("doc_id")).select("doc_id", "quality")
    sample = bounded_sample(known, "doc_id", train_rows, known.count())
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # bounded by train_rows
    return scorer(spark, train(labelled, "doc_id", "text", "quality"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; ``held_out`` marks those never used for training.

    Returns doc_id, held_out, score (higher: good quality likelier) and predicted (score >= 0.5).
    Null and empty texts get the score of the intercept. Repeated rows are scored alike.
    """
    docs = table(spark, data_dir, "documents")
    score = trained_scorer(spark, docs, table(spark, data_dir, "labels"))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without the documents that the classifier rejects, all columns unchanged."""
    score = trained_scorer(spark, docs, table(spark, data_dir, "labels"))
    return docs.where(score("text") >= 0.5)
