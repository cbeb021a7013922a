"""Row cleaning: drop incomplete rows, remove three-sigma outliers, report what was removed.

The sequential outlier filter takes each feature's bounds over the rows the earlier features
kept. Without grouping it reads the table twice and then works on the few rows near the bounds
(see ``_sequential_bounds``). The bounds are two numbers per feature, so they come back to the
driver and become literal filters that Spark pushes into the scan. With grouping (one set of bounds per site, say) the bounds
stay distributed: each round aggregates the surviving rows per group (partial
aggregation, so a hot group is not a hot task), and only the small per-group bounds table
is written out between rounds. The row table itself is never rewritten.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.functions.columns import FEATURES, TARGET, all_of, col, complete, finite, numeric_columns
from tablegraph.operators.moments import column_moments, removed_sums
from tablegraph.session import tabulate

_AT_HAND = 100_000  # extreme rows that fit the driver with ease
_SET_ASIDE = 0.92  # rows beyond this share of the bounds are kept at hand


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with no NULL or NaN in ``columns`` (default: every column). Infinities stay."""
    return df.where(complete(list(columns) if columns is not None else df.columns))


def _within(feature: str, lo: float, hi: float) -> Column:
    return col(feature).between(F.lit(lo), F.lit(hi))


def _bounds(n: float, mean: float, spread: float, strange: float, n_sigma: float) -> tuple[float, float] | None:
    """Three-sigma bounds from a column's moments; None where they are undefined."""
    if n < 2 or strange:
        return None
    reach = n_sigma * math.sqrt(max(spread, 0.0) / (n - 1))
    return mean - reach, mean + reach


def _sequential_bounds(df: DataFrame, features: list[str], n_sigma: float) -> dict[str, tuple[float, float]]:
    """Each feature's bounds over the rows that the features before it keep.

    One scan gives the moments of all features, a second one sets aside the rows that lie near or
    beyond any bound. Only these can be removed, so from then on each step reads them alone, and
    takes what it removes out of the moments. Up to ``_AT_HAND`` such rows are fetched once, which
    saves a job for each feature. Should a bound move so far in that rows are missing from that
    table, both scans start again for the features that are left.
    """
    bounds: dict[str, tuple[float, float]] = {}
    while features:
        rows = df.where(all_of([_within(f, *b) for f, b in bounds.items()]))
        found = column_moments(rows, features)
        near = {f: _bounds(m["n"], m["mean"], m["spread"], 0, _SET_ASIDE * n_sigma) for f, m in found.items()}
        inside = [F.coalesce(_within(f, *b), F.lit(False)) for f, b in near.items() if b]
        extreme = tabulate(rows.where(~all_of(inside)).select(
            *[col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)]), "extreme-rows").persist()
        at_hand = extreme.toArrow() if extreme.count() <= _AT_HAND else extreme
        n, mean, spread, strange = (np.array([found[f][k] for f in features]) for k in ("n", "mean", "spread", "strange"))
        off, limits = np.zeros(len(features)), []
        for i, f in enumerate(features):
            some = max(n[i], 1)
            limit = _bounds(n[i], mean[i] + off[i] / some, spread[i] - off[i] ** 2 / some, strange[i], n_sigma)
            if limit and near[f] and (limit[0] > near[f][0] or limit[1] < near[f][1]):
                break
            limits.append(limit or (-math.inf, math.inf))
            if limit:
                bounds[f] = limit
                gone = removed_sums(at_hand, limits, mean)
                n, off, spread, strange = n - gone[0], off - gone[1], spread - gone[2], strange - gone[3]
        extreme.unpersist()
        features = features[len(limits):]
    return bounds


def sigma_filter(df: DataFrame, features: Sequence[str] = FEATURES, n_sigma: float = 3.0,
                 mode: str = "sequential") -> DataFrame:
    """Remove rows with a value more than ``n_sigma`` sample deviations from its column mean.

    ``mode="sequential"`` takes each feature's mean and deviation over the rows the
    earlier features kept, so column order matters. ``mode="simultaneous"`` takes every
    feature's bounds from the same input rows. A feature whose bounds are undefined
    (fewer than two rows, or a non-finite mean or deviation) removes nothing. Bounds are
    inclusive. Columns not in ``features`` are carried unchanged.
    """
    if mode not in ("sequential", "simultaneous"):
        raise ValueError(f"unknown mode {mode!r}")
    features = list(features)
    if not features:
        return df
    if mode == "simultaneous":
        found = {f: _bounds(**m, n_sigma=n_sigma) for f, m in column_moments(df, features).items()}
    else:
        found = _sequential_bounds(df, features, n_sigma)
    return df.where(all_of([_within(f, *b) for f, b in found.items() if b]))


def sigma_filter_by_group(df: DataFrame, group: str, features: Sequence[str] = FEATURES,
                          n_sigma: float = 3.0) -> DataFrame:
    """Sequential three-sigma filter with bounds taken separately within each group.

    Each round aggregates the surviving rows per group and adds that feature's bounds to
    a small per-group table. It is written and read back, so that Spark knows how small it is
    and sends it to the rows instead of moving them. The last plan reads the source.
    """
    features = list(features)
    base = df.persist(StorageLevel.MEMORY_AND_DISK)
    bounds: DataFrame | None = None
    done: list[str] = []

    def survivors() -> DataFrame:
        if bounds is None:
            return base
        return base.join(bounds, on=group, how="inner").where(
            all_of([_group_condition(f) for f in done])
        ).select(*[col(c) for c in base.columns])

    for f in features:
        agg = survivors().groupBy(group).agg(
            F.count(col(f)).alias("n"), F.avg(col(f)).alias("mean"),
            F.stddev_samp(col(f)).alias("std"),
        )
        ok = (F.col("n") >= 2) & finite(F.col("mean")) & finite(F.col("std"))
        new = agg.select(
            group,
            ok.alias(f"ok__{f}"),
            (F.col("mean") - n_sigma * F.col("std")).alias(f"lo__{f}"),
            (F.col("mean") + n_sigma * F.col("std")).alias(f"hi__{f}"),
        )
        # Groups that lost every row drop out of the inner join, which is what we want.
        bounds = new if bounds is None else bounds.join(new, on=group, how="inner")
        bounds = tabulate(bounds, "group-bounds")
        done.append(f)
    base.unpersist()
    base = df
    return survivors()


def _group_condition(f: str) -> Column:
    return ~F.col(f"ok__{f}") | col(f).between(F.col(f"lo__{f}"), F.col(f"hi__{f}"))


def clean(df: DataFrame, features: Sequence[str] | None = FEATURES, target: str | None = TARGET,
          n_sigma: float = 3.0, mode: str = "sequential", key: str | None = None) -> DataFrame:
    """Drop rows missing a feature or the label, then filter outliers feature by feature.

    ``features=None`` takes every numeric column other than the label and ``key``, in
    schema order; text and other columns ride along unchecked.
    """
    if features is None:
        features = numeric_columns(df, exclude=[c for c in (target, key) if c])
    target = target if target and target in df.columns else None
    needed = list(features) + ([target] if target else [])
    return sigma_filter(drop_incomplete(df, needed), features, n_sigma, mode)


def clean_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows before, rows after and rows removed."""
    b = before.agg(F.count(F.lit(1)).alias("rows_before"))
    a = after.agg(F.count(F.lit(1)).alias("rows_after"))
    return b.crossJoin(a).select(
        "rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed")
    )


def clean_report_by_group(before: DataFrame, after: DataFrame, group: str) -> DataFrame:
    """Per group: rows before, rows after (0 when all were removed) and rows removed."""
    b = before.groupBy(group).agg(F.count(F.lit(1)).alias("rows_before"))
    a = after.groupBy(group).agg(F.count(F.lit(1)).alias("rows_after"))
    return b.join(a, on=group, how="left").select(
        group,
        "rows_before",
        F.coalesce(F.col("rows_after"), F.lit(0)).cast("bigint").alias("rows_after"),
        (F.col("rows_before") - F.coalesce(F.col("rows_after"), F.lit(0))).cast("bigint").alias("rows_removed"),
    )
