"""A quality classifier: regularised quadratic discriminant over document statistics.

Each text is turned into a dozen numbers: length, word shape, shares of symbols, capitals
and digits, and measures of repetition. Ratios are taken as logarithms, which brings them
near the bell curve that the method assumes. Each class keeps its own mean and covariance;
the covariance is shrunk towards the pooled one and a multiple of the identity. A score is
the logistic of the difference of the two log-densities, each a Mahalanobis distance that
is taken through a Cholesky factor computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What a byte of UTF-8 text counts as.
_KINDS = {"symbol": b"#*$%&|<>{}[]~^_=+\\@", "mark": b"!?", "stop": b".,;:", "digit": b"0123456789",
          "capital": bytes(range(65, 91)), "small": bytes(range(97, 123)), "space": b" \t\n\v\f\r"}
_TABLE = np.zeros(256, np.uint8)
for _i, _chars in enumerate(_KINDS.values(), 1):
    _TABLE[list(_chars)] = _i
_CHUNK = 1 << 20


def statistics(text: str | None) -> list[float]:
    """The numbers that describe one text; a null or empty text gives those of no words."""
    data = (text or "").encode()
    counts = np.zeros(len(_KINDS) + 1)
    for i in range(0, len(data), _CHUNK):
        counts += np.bincount(_TABLE[np.frombuffer(data[i:i + _CHUNK], np.uint8)], minlength=len(counts))
    words = data.split()
    n = max(len(words), 1)
    lines = [x for x in data.split(b"\n") if x.strip()]
    other, symbol, mark, stop, digit, capital, small, _ = counts
    letters = other + capital + small
    again = sum(map(bytes.__eq__, words, words[1:]))

    def ratio(a: float, b: float) -> float:
        return float(np.log(a / max(b, 1) + 0.01))

    return [float(np.log1p(len(words))), float(np.log1p(letters / n)), ratio(symbol, n), ratio(mark, n),
            ratio(stop, n), ratio(digit, n), ratio(capital, letters), ratio(again, n),
            float(np.log((len(set(words)) + 1) / (n + 1))), ratio(len(lines) - len(set(lines)), len(lines)),
            float(np.log1p(len(words) / max(len(lines), 1)))]


@dataclass(frozen=True)
class Discriminant:
    """Two classes: means, inverses of the Cholesky factors, and constants of the densities."""

    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    whiten: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        z = (x - self.centre) / self.scale
        density = [c - 0.5 * np.square((z - m) @ w.T).sum(1)
                   for m, w, c in zip(self.means, self.whiten, self.constants, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit_discriminant(x: np.ndarray, y: np.ndarray, pooled: float = 0.1, ridge: float = 0.05) -> Discriminant:
    """Fit on rows ``x`` with labels 0 and 1. A class without rows gets the pooled moments."""
    d = x.shape[1]
    centre, scale = (x.mean(0), x.std(0) + 1e-6) if len(x) else (np.zeros(d), np.ones(d))
    z = (x - centre) / scale
    groups = [z[y == k] for k in (0, 1)]
    spread = [np.cov(g.T, bias=True) if len(g) > 1 else np.eye(d) for g in groups]
    both = sum((len(g) + 1) * s for g, s in zip(groups, spread, strict=True)) / (len(z) + 2)
    means, whiten, constants = [], [], []
    for g, s in zip(groups, spread, strict=True):
        factor = np.linalg.cholesky((1 - pooled - ridge) * s + pooled * both + ridge * np.eye(d))
        means.append(g.mean(0) if len(g) else np.zeros(d))
        whiten.append(np.linalg.inv(factor))
        constants.append(np.log((len(g) + 1) / (len(z) + 2)) - np.log(np.diag(factor)).sum())
    return Discriminant(centre, scale, np.array(means), np.array(whiten), np.array(constants))


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, key: str = "doc_id",
                  text: str = "text", label: str = "quality") -> Discriminant:
    """Fit on at most ``max_rows`` labelled documents, those with the smallest hash of the key.

    Labels other than 0 and 1 and labels without a document are left out. The rows that reach
    the driver hold a dozen numbers each, so ``max_rows`` bounds its memory too.
    """
    chosen = (labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("__id"), F.col(label).alias("__y"))
              .orderBy(F.xxhash64("__id"), "__id").limit(max_rows))

    def describe(batches):
        for b in batches:
            yield pa.RecordBatch.from_pydict({
                "x": pa.array([statistics(t) for t in b.column("t").to_pylist()], pa.list_(pa.float64())),
                "y": b.column("y").cast(pa.int32())})

    # At most max_rows narrow rows: small enough to send to every task.
    rows = docs.select(F.col(key).alias("__id"), F.col(text).alias("t")).join(F.broadcast(chosen), "__id")
    found = rows.select("t", F.col("__y").alias("y")).mapInArrow(describe, "x array<double>, y int").collect()
    width = len(statistics(""))
    return fit_discriminant(np.array([r.x for r in found]).reshape(-1, width), np.array([r.y for r in found]))


def quality_score(model: Discriminant):
    """A column function: text to the probability that its quality is 1."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = np.array([statistics(t.as_py()) for t in texts]).reshape(-1, len(model.centre))
        return pa.array(model.score(found), pa.float64())

    return score


def held_out(key: str = "doc_id"):
    """The fifth of the documents that training never sees. Rows without a key are not in it."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document; empty texts get a score too."""
    model = train_quality(docs, labels.where(~held_out()), max_rows)
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
