"""How far new data has drifted from a table: gaps, and the distance of whole distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.functions.columns import col, usable
from tablegraph.operators.sampling import running_total


def _gaps(rows: DataFrame, columns: Sequence[str], share: str, *keys: Column) -> DataFrame:
    """``<keys>, column, n_rows`` and the share of rows without a usable value."""
    missing = [F.avg((~usable(col(c).cast("double"))).cast("int")).alias(f"m{i}") for i, c in enumerate(columns)]
    shares = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"m{i}").alias(share)) for i, c in enumerate(columns)])
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), *missing).select(
        *[c for c in ("batch",) if keys], "n_rows", F.inline(shares))


def _value_counts(rows: DataFrame, columns: Sequence[str], *keys: Column) -> DataFrame:
    """``<keys>, column, value, n``: how often each usable value occurs."""
    values = F.array(*[F.struct(F.lit(c).alias("column"), col(c).cast("double").alias("value")) for c in columns])
    long = rows.select(*keys, F.inline(values)).where(usable(F.col("value")))
    return long.groupBy(*long.columns).agg(F.count(F.lit(1)).alias("n"))


def _shares(counts: DataFrame, keys: list[str], name: str) -> DataFrame:
    """For each value of a column: the share of values under it, and up to it."""
    running = running_total(counts, [*keys, "value"], "n", "before")
    spans = running.groupBy(*keys).agg(F.min("before").alias("start"), F.sum("n").alias("total"))
    under = F.col("before") - F.col("start")
    return running.join(spans, keys).select(
        *keys, "value", F.try_divide(under, "total").alias(f"{name}_under"),
        F.try_divide(under + F.col("n"), "total").alias(f"{name}_upto"))


def column_drift(new: DataFrame, table: DataFrame, columns: Sequence[str], batch: str) -> DataFrame:
    """``<batch>, column, n_rows, missing_upload, missing_table, distance`` for every batch of ``new``.

    ``distance`` is the Kolmogorov-Smirnov distance: the largest difference, over all x, between
    the shares of usable values up to x in the batch and in the table. It is exact, and NULL where
    either side has no usable value. NULL and NaN are missing; infinities are values. An empty
    table has NULL for ``missing_table``, an empty ``new`` gives no rows.

    Equal values are counted before they are moved, and the shares come from running totals over
    ranges of values, so neither a large batch nor a frequent value ends up in one task.
    """
    key = F.struct(col(batch).alias("name")).alias("batch")  # a struct, as NULL equals NULL inside one
    found = _value_counts(new, columns, key)
    # The batch's share only changes at its own values, so the table's is needed there alone.
    asked = found.select("column", "value").distinct().withColumn("n", F.lit(0).cast("long"))
    known = _value_counts(table, columns).unionByName(asked).groupBy("column", "value").agg(F.sum("n").alias("n"))
    both = _shares(found, ["batch", "column"], "new").join(_shares(known, ["column"], "old"), ["column", "value"])
    apart = F.greatest(*[F.abs(F.col(f"new_{x}") - F.col(f"old_{x}")) for x in ("under", "upto")])
    distance = both.groupBy("batch", "column").agg(F.max(apart).alias("distance"))
    return (_gaps(new, columns, "missing_upload", key)
            .join(_gaps(table, columns, "missing_table").drop("n_rows"), "column")
            .join(distance, ["batch", "column"], "left")
            .select(F.col("batch.name").alias(batch), "column", "n_rows", "missing_upload", "missing_table", "distance"))
