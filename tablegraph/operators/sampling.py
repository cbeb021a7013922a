"""Reproducible samples and gap-free row numbers.

``sample_rows`` is a top-k by a seeded hash of the key: Spark plans it as a per-partition
top-k followed by one small merge, so no full sort happens and the same rows come out
whatever the partitioning.

``number_rows`` gives every row its 0-based position in a total order without sending the
table through one task: the table is range-partitioned on the order, written once to the
checkpoint folder (so the partitioning is fixed), each partition is counted, and the
per-partition offsets (one number per partition) are broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.functions.columns import col, seeded_key_hash
from tablegraph.session import materialize

_LOW_BITS = (1 << 33) - 1


def sample_rows(df: DataFrame, key: str | None, size: int | None, seed: str = "42",
                tie_columns: Sequence[str] | None = None) -> DataFrame:
    """The ``min(size, rows)`` rows with the smallest hash of ``'<seed>:<key>'``.

    Ties (a repeated key) are broken by the key and then by ``tie_columns`` (default:
    every other column), ascending. A table without a key (``key=None``) is ordered by
    the hash of all its columns as text. ``size=None`` returns every row.
    """
    if size is None:
        return df
    if key is None:
        whole = F.concat_ws("\u0001", *[F.coalesce(col(c).cast("string"), F.lit("")) for c in df.columns])
        order = [seeded_key_hash(whole, seed).asc()] + [col(c).asc() for c in df.columns]
        return df.orderBy(*order).limit(int(size))
    ties = list(tie_columns) if tie_columns is not None else [c for c in df.columns if c != key]
    order = [seeded_key_hash(col(key), seed).asc(), col(key).asc()] + [col(c).asc() for c in ties]
    return df.orderBy(*order).limit(int(size))


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str = "row_num",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = the row's 0-based position in ``order`` (no gaps, no repeats).

    Rows equal in every ordering column get consecutive numbers in an unspecified order,
    so ``order`` should cover every column when identical rows must be interchangeable.
    """
    spark = df.sparkSession
    order_cols = [col(o) if isinstance(o, str) else o for o in order]
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n_parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    # Fix the partitioning and the in-partition positions before counting partitions.
    ranged = materialize(ranged)
    ranged = ranged.withColumn("__part", F.shiftright(F.col("__mid"), 33))
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__off"),
    )
    # One row per partition: a proven bound, so broadcasting it is safe.
    return (
        ranged.join(F.broadcast(offsets), on="__part", how="inner")
        .withColumn(name, (F.coalesce(F.col("__off"), F.lit(0))
                           + F.col("__mid").bitwiseAND(F.lit(_LOW_BITS))).cast("bigint"))
        .drop("__part", "__mid", "__off")
    )


def running_total(df: DataFrame, order: Sequence[Column | str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before this one in ``order``.

    Works like ``number_rows``: sums within range partitions, shifted by the partitions before.
    """
    order_cols = [col(o) if isinstance(o, str) else o for o in order]
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n_parts, *order_cols).sortWithinPartitions(*order_cols)
                         .withColumn("__mid", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("__part", F.shiftright("__mid", 33))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranged.groupBy("__part").agg(F.sum(value).alias("__sum")).select(
        "__part", F.sum("__sum").over(earlier.orderBy("__part")).alias("__shift"))
    within = F.coalesce(F.sum(value).over(earlier.partitionBy("__part").orderBy("__mid")), F.lit(0))
    # One row per partition: a proven bound, so broadcasting it is safe.
    return ranged.withColumn(name, within).join(F.broadcast(shifts), "__part").withColumn(
        name, F.col(name) + F.coalesce("__shift", F.lit(0))).drop("__part", "__mid", "__shift")


def assign_row_ids(df: DataFrame, key: str, prefix: str = "instance_",
                   tie_columns: Sequence[str] | None = None) -> DataFrame:
    """Number rows from 0 in key order and give each the id ``<prefix><number>``.

    Output columns: ``row_num``, ``id``, then the input columns.
    """
    ties = list(tie_columns) if tie_columns is not None else [c for c in df.columns if c != key]
    numbered = number_rows(df, [col(key)] + [col(c) for c in ties])
    return numbered.select(
        "row_num",
        F.concat(F.lit(prefix), F.col("row_num").cast("string")).alias("id"),
        *[col(c) for c in df.columns],
    )
