"""Counts, means and products of many columns at once, from matrix products on batches of rows.

Every task keeps one small matrix per group and merges each batch of rows into it, so no row is
multiplied and what leaves a task does not grow with its rows. Means and products are kept about
the mean, not about zero, which keeps them exact for columns with a large mean.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.functions.columns import col

_GROUPS = 1000  # groups that a task keeps before it hands on what it has


def column_matrix(batch: pa.RecordBatch, first: int = 0) -> np.ndarray:
    """Columns from ``first`` on as a matrix of doubles; NULL becomes NaN."""
    return np.column_stack([np.asarray(c.to_numpy(zero_copy_only=False) if isinstance(c, pa.Array) else c.to_numpy(), float)
                            for c in batch.columns[first:]])


class PairMoments:
    """For every two columns, over the rows where both are finite: their number ``n``, the first
    one's mean and spread (sum of squares about the mean), and the sum of products ``both``."""

    def __init__(self, x: np.ndarray):
        there = np.isfinite(x)
        middle = np.where(there, x, 0.0).sum(0) / np.maximum(there.sum(0), 1)
        x, there = np.where(there, x - middle, 0.0), there.astype(float)
        self.rows, self.n = len(x), there.T @ there
        some = np.maximum(self.n, 1)
        off = x.T @ there / some
        self.mean = middle[:, None] + off
        self.spread = np.square(x).T @ there - off * off * some
        self.both = x.T @ x - off * off.T * some

    def add(self, other: PairMoments) -> None:
        n = self.n + other.n
        off, weight = other.mean - self.mean, self.n * other.n / np.maximum(n, 1)
        off[(self.n == 0) | (other.n == 0)] = 0.0
        self.mean = np.where(self.n == 0, other.mean, self.mean + off * other.n / np.maximum(n, 1))
        self.spread += other.spread + off * off * weight
        self.both += other.both + off * off.T * weight
        self.rows, self.n = self.rows + other.rows, n


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[object, pa.RecordBatch]]:
    """The rows of each value of the first column."""
    coded = pc.dictionary_encode(batch.column(0), null_encoding="encode")
    codes = coded.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    batch, ends = batch.take(pa.array(order)), np.cumsum(np.bincount(codes, minlength=len(coded.dictionary)))
    for name, start, end in zip(coded.dictionary.to_pylist(), np.r_[0, ends[:-1]], ends):
        yield name, batch.slice(start, end - start)


def pair_moments(df: DataFrame, columns: Sequence[str], group: str | None = None) -> DataFrame:
    """``<group>, i, j, n_rows, n, mean_i, mean_j, spread_i, spread_j, both`` for every two columns ``i < j``.

    ``n_rows`` counts all rows of the group, ``n`` those where both values are finite; the rest is
    as in ``PairMoments``. ``i`` and ``j`` are positions in ``columns``.
    """
    i, j = np.array(list(combinations(range(len(columns)), 2)), int).reshape(-1, 2).T
    kind = df.schema[group].dataType.simpleString() if group else "int"
    facts = ["n", "mean_i", "mean_j", "spread_i", "spread_j", "both"]

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[object, PairMoments] = {}

        def summary() -> pa.RecordBatch:
            parts = [[p.n[i, j], p.mean[i, j], p.mean[j, i], p.spread[i, j], p.spread[j, i], p.both[i, j]]
                     for p in found.values()]
            return pa.RecordBatch.from_arrays([
                pa.array(np.repeat(np.arange(len(found)), len(i))).cast(pa.int32()) if not group else
                pa.array([g for g in found for _ in i], group_type),
                *[pa.array(np.tile(x, len(found)), pa.int32()) for x in (i, j)],
                pa.array(np.repeat([p.rows for p in found.values()], len(i)), pa.int64()),
                *[pa.array(np.concatenate([p[k] for p in parts])) for k in range(len(facts))],
            ], ["g", "i", "j", "n_rows", *facts])

        for batch in batches:
            group_type = batch.schema.field(0).type
            for name, rows in _groups(batch):
                part = PairMoments(column_matrix(rows, 1))
                if name in found:
                    found[name].add(part)
                else:
                    found[name] = part
            if len(found) > _GROUPS:
                yield summary()
                found.clear()
        if found:
            yield summary()

    rows = df.select(col(group).alias("g") if group else F.lit(0).alias("g"),
                     *[col(c).cast("double").alias(f"x{k}") for k, c in enumerate(columns)])
    parts = rows.mapInArrow(collect, f"g {kind}, i int, j int, n_rows long, " + ", ".join(f"{f} double" for f in facts))
    # The same merge for the parts of all tasks: their spreads, and that of their means.
    pair = Window.partitionBy("g", "i", "j")
    some = F.greatest(F.sum("n").over(pair), F.lit(1.0))
    off_i, off_j = (F.col(m) - F.sum(F.col("n") * F.col(m)).over(pair) / some for m in ("mean_i", "mean_j"))
    merged = parts.select("*", off_i.alias("off_i"), off_j.alias("off_j")).groupBy("g", "i", "j").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n").alias("n"),
        *[(F.sum(F.col("n") * F.col(m)) / F.greatest(F.sum("n"), F.lit(1.0))).alias(m) for m in ("mean_i", "mean_j")],
        *[F.sum(F.col(s) + F.col("n") * F.col(a) * F.col(b)).alias(s) for s, a, b in (
            ("spread_i", "off_i", "off_i"), ("spread_j", "off_j", "off_j"), ("both", "off_i", "off_j"))])
    return merged.withColumnRenamed("g", group) if group else merged.drop("g")


def joint_counts(df: DataFrame, columns: Sequence[str], lows: Sequence[float], highs: Sequence[float],
                 bins: int) -> DataFrame:
    """``i, j, x, y, n``: rows by the bins of every two columns ``i < j``.

    Bins have equal width between a column's low and high; the high falls in the last one, and
    missing values have a bin of their own. A column with one value has one bin.
    """
    pairs = list(combinations(range(len(columns)), 2))
    low, width, side = np.array(lows, float), np.array(highs, float) - np.array(lows, float), bins + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(pairs), side * side), np.int64)
        for batch in batches:
            x = column_matrix(batch)
            at = np.minimum(np.floor(bins * (x - low) / np.where(width == 0, 1, width)), bins - 1)
            at = np.where(np.isnan(x), bins, at).astype(np.int64)
            for k, (i, j) in enumerate(pairs):
                found[k] += np.bincount(at[:, i] * side + at[:, j], minlength=side * side)
        k, cell = np.nonzero(found)
        i, j = np.array(pairs, int).reshape(-1, 2)[k].T
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32()) for c in (i, j, cell // side, cell % side)]
                                         + [pa.array(found[k, cell])], ["i", "j", "x", "y", "n"])

    rows = df.select(*[col(c).cast("double").alias(f"x{k}") for k, c in enumerate(columns)])
    return rows.mapInArrow(count, "i int, j int, x int, y int, n long").groupBy("i", "j", "x", "y").agg(F.sum("n").alias("n"))


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, dict[str, float]]:
    """For each column: ``n`` finite values, their ``mean`` and ``spread`` (sum of squares about
    it), and the number of ``strange`` values, NaN or infinite. NULLs do not count."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = mean = spread = strange = np.zeros(len(columns))
        for batch in batches:
            x = column_matrix(batch)
            there = np.isfinite(x)
            more = there.sum(0)
            middle = np.where(there, x, 0.0).sum(0) / np.maximum(more, 1)
            off, both = middle - mean, np.maximum(n + more, 1)
            spread = spread + np.square(np.where(there, x - middle, 0.0)).sum(0) + off * off * n * more / both
            mean, n = mean + off * more / both, n + more
            strange = strange + len(x) - more - np.array([c.null_count for c in batch.columns])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(columns)), pa.int32()), *map(pa.array, (
            n, mean, spread, strange.astype(float)))], ["i", "n", "mean", "spread", "strange"])

    rows = df.select(*[col(c).cast("double").alias(f"x{k}") for k, c in enumerate(columns)])
    parts = rows.mapInArrow(collect, "i int, n double, mean double, spread double, strange double")
    column = Window.partitionBy("i")
    off = F.col("mean") - F.sum(F.col("n") * F.col("mean")).over(column) / F.greatest(F.sum("n").over(column), F.lit(1.0))
    merged = parts.withColumn("off", off).groupBy("i").agg(
        F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("mean")) / F.greatest(F.sum("n"), F.lit(1.0))).alias("mean"),
        F.sum(F.col("spread") + F.col("n") * F.col("off") * F.col("off")).alias("spread"), F.sum("strange").alias("strange"))
    found = {columns[r["i"]]: {k: r[k] for k in ("n", "mean", "spread", "strange")} for r in merged.collect()}
    return {c: found.get(c, dict.fromkeys(("n", "mean", "spread", "strange"), 0.0)) for c in columns}


def removed_sums(rows: DataFrame | pa.Table, bounds: Sequence[tuple[float, float]], centre: Sequence[float]) -> np.ndarray:
    """What the last of ``bounds`` removes from the rows that the earlier ones keep.

    ``rows`` has columns of doubles. ``bounds`` are for the first of them, in order, both ends
    included; infinite ones remove nothing, not even NaN. For each column of the removed rows:
    the finite values, their sum and sum of squares about ``centre``, and the strange values, as
    in ``column_moments``.
    """
    low, high = np.array(bounds, float).T
    middle, last = np.array(centre, float), len(bounds) - 1

    def sums(part: pa.RecordBatch | pa.Table) -> np.ndarray:
        x = column_matrix(part)
        inside = (low <= x[:, :last + 1]) & (x[:, :last + 1] <= high) | np.isneginf(low)
        gone = inside[:, :last].all(1) & ~inside[:, last]
        nulls = np.column_stack([c.is_null().to_numpy(zero_copy_only=False) for c in part.columns])[gone]
        there = np.isfinite(x[gone])
        off = np.where(there, x[gone] - middle, 0.0)
        return np.array([there.sum(0), off.sum(0), np.square(off).sum(0), (~there & ~nulls).sum(0)])

    if isinstance(rows, pa.Table):
        return sums(rows)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(sums, batches), np.zeros((4, len(middle))))
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["sums"])

    # One short row per task, so they are added up here, which saves a shuffle for each column.
    parts = [r["sums"] for r in rows.mapInArrow(collect, "sums array<double>").collect()]
    return np.sum(parts, axis=0).reshape(4, -1) if parts else np.zeros((4, len(middle)))
