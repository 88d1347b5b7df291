"""Score documents for quality with a Bradley-Terry model.

The model gives each document a strength, a weighted sum of features of its text, so that
of a pair the better one is preferred with the logistic of the difference. It learns the
weights from pairs of a good and a bad labelled document. The threshold is the quantile
of strengths below which the labelled share of bad documents lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import prepare, store
from salesmart.operators.rank import global_position

#: Good documents that each bad one is paired with, at least.
PAIRS = 8
#: Weight of the squared weights in the loss.
PENALTY = 1e-3
#: The score at the threshold.
CUT = 0.3

_KIND = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate((
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>@^~=+_\\/{}[]", b"|", b"!?", b".,;:",
        b"\n"), 1):
    _KIND[list(_bytes)] = _kind


def features(text: bytes) -> np.ndarray:
    """Measures of a text: shares of character kinds, repetition, lengths."""
    words = text.split()
    n = len(words)
    kinds = np.bincount(_KIND[np.frombuffer(text, np.uint8)], minlength=8)[1:] / max(len(text), 1)
    lines = [x for x in text.split(b"\n") if x.strip()]
    echo = sum(a == b for a, b in zip(words, words[1:])) / max(n - 1, 1)
    long_runs = len(set(zip(words, words[1:], words[2:]))) / max(n - 2, 1) if n > 2 else 1.0
    shares = np.array([*kinds, echo, 1 - min(long_runs, 1.0), 1 - len(set(lines)) / max(len(lines), 1)])
    length = sum(map(len, words)) / max(n, 1)
    return np.array([*np.sqrt(shares), *(shares > 0.002)[[2, 3, 4]], np.log1p(n), min(length, 30)])


@dataclass(frozen=True)
class QualityModel:
    """Weights and offset of the strength; ``score`` is ``CUT`` at the threshold."""

    weights: np.ndarray
    offset: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights + self.offset, -30, 30)))


def _feature_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"good": batch["good"], "x": [features(x) for x in batch["text"]]})


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            yield pd.DataFrame({"rows": [(np.stack(batch["better"]) - np.stack(batch["worse"])).tobytes()]})


def _pairs(rows: DataFrame, n_good: int, n_bad: int) -> DataFrame:
    """Differences between the features of a good and a bad document, packed into matrices.

    ``rows`` are numbered within their label. Every document is in at least one pair, and each
    bad one in ``PAIRS`` or more.
    """
    stride = 7919 if n_good % 7919 else 7907  # a prime that does not divide n_good reaches every good one
    pair = rows.sparkSession.range(max(n_bad * PAIRS, n_good)).select(
        (F.col("id") * stride % n_good).alias("g"), (F.col("id") % n_bad).alias("b"))
    better = rows.where("good = 1").select(F.col("number").alias("g"), F.col("x").alias("better"))
    worse = rows.where("good = 0").select(F.col("number").alias("b"), F.col("x").alias("worse"))
    return store(pair.join(worse, "b").join(better, "g").select("better", "worse")
                 .mapInPandas(_packed, "rows binary"), "quality-pairs")


def _slopes(pairs: DataFrame, w: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Sums over all pairs: one row for the slope of the logistic loss, the others for its curvature."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(w) + 1, len(w)))
        for batch in batches:
            for packed in batch["rows"]:
                x = np.frombuffer(packed).reshape(-1, len(w)) / scale
                p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
                total += np.vstack((-x.T @ (1 - p), (x.T * (p * (1 - p))) @ x))
        yield pd.DataFrame({"total": [total.tobytes()]})

    parts = pairs.mapInPandas(add, "total binary").collect()
    return sum(np.frombuffer(r.total).reshape(len(w) + 1, -1) for r in parts)


def _quantile(values: DataFrame, n: int, share: float) -> float:
    """The exact quantile of the column ``value``, between neighbours in proportion."""
    at = (n - 1) * share
    near = global_position(values, [F.col("value")]).where(F.col("position").isin(int(at) + 1, int(at) + 2))
    low, *high = [r.value for r in near.orderBy("position").collect()]
    return low + (high[0] - low) * (at - int(at)) if high else low


def train(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> QualityModel:
    """Fit the model on all labelled documents (1 good, 0 bad).

    Rows with a null id or label are left out; a null text counts as empty. One kind of label
    alone gives equal scores.
    """
    prepare(df.sparkSession)
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good")).dropna()
    texts = df.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    rows = store(texts.join(marks, "id").select("good", "text")
                 .mapInPandas(_feature_rows, "good int, x array<double>"), "quality-features")
    d = len(features(b""))
    tally = {"good": "good = 1", "bad": "good = 0", "below": "good < 0", "below_good": "good < 1"}
    seen = rows.agg(F.count("*").alias("n"), *[F.count_if(F.expr(which)).alias(name) for name, which in tally.items()],
                    F.array(*[F.stddev_pop(F.col("x")[i]) for i in range(d)]).alias("scale")).first()
    if not seen.good or not seen.bad:
        return QualityModel(np.zeros(d), 1.0 if seen.good else -1.0)
    first = F.when(F.col("good") == 1, seen.below_good).otherwise(seen.below)
    numbered = global_position(rows, [F.col("good"), F.col("x")]).withColumn("number", F.col("position") - 1 - first)
    pairs = _pairs(numbered, seen.good, seen.bad)
    n_pairs = max(seen.bad * PAIRS, seen.good)
    scale = np.array(seen.scale) + 1e-9
    w = np.zeros(d)
    for _ in range(25):  # Newton steps on the logistic loss of differences
        slope, *curve = _slopes(pairs, w, scale) / n_pairs
        step = np.linalg.solve(np.array(curve) + PENALTY * np.eye(d), slope + PENALTY * w)
        w -= step
        if abs(step).max() < 1e-9:
            break
    # The last digits depend on the order in which tasks were added up.
    w = np.array([float(f"{x:.11g}") for x in w / scale])

    def strength(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"value": [float(x @ w) for x in batch["x"]]})

    threshold = _quantile(rows.select("x").mapInPandas(strength, "value double"), seen.n, seen.bad / seen.n)
    return QualityModel(w, float(np.log(CUT / (1 - CUT)) - threshold))


def score(df: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, higher for better texts. Empty and null texts get one too."""
    prepare(df.sparkSession)

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([features(x) for x in texts])) if len(texts) else [], dtype=float)

    return df.withColumn("score", of(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))
