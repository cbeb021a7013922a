"""Column statistics computed in one scan each.

Every statistic here is a single aggregation over the table (grouped or not), so Spark
combines partial results map-side and never moves rows for it. Wide results (one value
per column or per column pair) are reshaped into rows with ``inline`` on the one-row (or
one-row-per-group) aggregate, which costs nothing at scale.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablegraph.functions.columns import FEATURES, col, finite
from tablegraph.operators.moments import joint_counts, pair_moments
from tablegraph.operators.sampling import running_total

_INF = float("inf")


def named_rows(spark: SparkSession, names: Sequence[str], column: str) -> DataFrame:
    """One row per name, with its ``position``."""
    return spark.createDataFrame(list(enumerate(names)), f"position int, {column} string")


def _inline(df: DataFrame, structs: list[Column], keep: Sequence[str] = ()) -> DataFrame:
    """Turn a list of struct columns of each row into one row per struct."""
    return df.select(*[F.col(k) for k in keep], F.inline(F.array(*structs)))


# ---------------------------------------------------------------------------------------
# describe_columns
# ---------------------------------------------------------------------------------------

def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, stddev, min and max of every numeric and text column.

    Numeric columns are summarised as doubles (NaN sorts above every number, as in
    Spark); text columns report their extremes in ``min_str`` / ``max_str`` instead.
    Other types (timestamps, booleans) are left out. The table is unpivoted to
    ``(column, value)`` rows and aggregated once per column name, which keeps the
    generated code small however many columns there are.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    if columns is None:
        columns = [n for n, t in fields.items()
                   if isinstance(t, (T.NumericType, T.StringType))]
    numeric = [c for c in columns if not isinstance(fields[c], T.StringType)]
    text = [c for c in columns if isinstance(fields[c], T.StringType)]
    parts = []
    if numeric:
        long = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column"), col(c).cast("double").alias("v")) for c in numeric
        ])))
        parts.append(long.groupBy("column").agg(
            F.count("v").alias("count"), F.avg("v").alias("mean"),
            F.when(F.count("v") >= 2, F.stddev_samp("v")).alias("stddev"),
            F.min("v").alias("min"), F.max("v").alias("max"),
            F.lit(None).cast("string").alias("min_str"), F.lit(None).cast("string").alias("max_str"),
        ))
    if text:
        long = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column"), col(c).alias("s")) for c in text
        ])))
        parts.append(long.groupBy("column").agg(
            F.count("s").alias("count"), F.lit(None).cast("double").alias("mean"),
            F.lit(None).cast("double").alias("stddev"), F.lit(None).cast("double").alias("min"),
            F.lit(None).cast("double").alias("max"), F.min("s").alias("min_str"), F.max("s").alias("max_str"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    names = named_rows(df.sparkSession, columns, "column")
    # From the names, so that a table without rows still has a row per column.
    return names.join(out, "column", "left").orderBy("position").select(
        "column", F.coalesce("count", F.lit(0)).alias("count"), *out.columns[2:])


# ---------------------------------------------------------------------------------------
# column_profile
# ---------------------------------------------------------------------------------------

PROFILE_STATS = ["mean", "std", "min", "max", "range", "skewness", "kurtosis", "cv"]


def profile_columns(keep: Sequence[str]) -> list[Column]:
    n, mean, std = F.coalesce("n", F.lit(0)), F.col("mean_"), F.col("std_")
    lo, hi = F.col("min_"), F.col("max_")
    few = n < 2
    # Skewness and kurtosis are undefined for a constant column; they count as 0 there.
    flat = std == 0

    def moment(m: Column) -> Column:
        return F.when(few | flat, F.lit(0.0)).otherwise(F.coalesce(m, F.lit(0.0)))

    zero = F.lit(0.0)
    return [
        *[F.col(k) for k in keep], F.col("feature"),
        F.when(few, zero).otherwise(mean).alias("mean"),
        F.when(few, zero).otherwise(std).alias("std"),
        F.when(few, zero).otherwise(lo).alias("min"),
        F.when(few, zero).otherwise(hi).alias("max"),
        F.when(few, zero).otherwise(hi - lo).alias("range"),
        moment(F.col("skew_")).alias("skewness"),
        moment(F.col("kurt_")).alias("kurtosis"),
        F.when(few | (mean == 0), zero).otherwise(std / F.abs(mean)).alias("cv"),
    ]


def unpivot(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
            name: str = "feature", value: str = "v") -> DataFrame:
    """One row per input row and column: ``keep..., name, value`` (values as doubles)."""
    columns = list(columns)
    values = F.array(*[col(c).cast("double") for c in columns])
    names = F.array(*[F.lit(c) for c in columns])
    staged = df.select(*[col(k) for k in keep], values.alias("__v"),
                       F.explode(F.sequence(F.lit(1), F.lit(len(columns)))).alias("__p"))
    return staged.select(*[col(k) for k in keep],
                         F.element_at(names, F.col("__p")).alias(name),
                         F.element_at(F.col("__v"), F.col("__p")).alias(value))


def column_profile(df: DataFrame, features: Sequence[str] = FEATURES,
                   group: str | None = None) -> DataFrame:
    """mean, std, min, max, range, skewness, kurtosis and cv of every feature.

    std is the sample deviation; skewness and kurtosis are the population moments
    (kurtosis in excess of 3), 0 for a constant column; cv = std / |mean|, 0 when the mean
    is 0. A feature with fewer than two values gets all eight values 0. With ``group``
    the profile is computed per group value. The table is unpivoted to one row per
    value and aggregated per (group, feature), combined map-side.
    """
    keep = [group] if group else []
    long = unpivot(df, features, keep)
    agg = long.groupBy(*keep, "feature").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean_"), F.stddev_samp("v").alias("std_"),
        F.min("v").alias("min_"), F.max("v").alias("max_"),
        F.skewness("v").alias("skew_"), F.kurtosis("v").alias("kurt_"),
    )
    if not keep:  # every feature has a row, in the given order, also when the table has none
        agg = named_rows(df.sparkSession, features, "feature").join(agg, "feature", "left").orderBy("position")
    return agg.select(*profile_columns(keep))


# ---------------------------------------------------------------------------------------
# correlation
# ---------------------------------------------------------------------------------------

def feature_pairs(features: Sequence[str]) -> list[tuple[int, int]]:
    return list(combinations(range(len(features)), 2))


def _guarded_ratio(num: Column, den: Column) -> Column:
    # try_divide keeps a zero-variance column from failing the whole aggregate under ANSI.
    r = F.try_divide(num, den)
    return F.when(~F.isnan(r), r)


def pair_rows(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and feature pair ``i < j``: ``keep..., pair, x, y``.

    ``pair`` numbers the pairs from 1 in column order (see ``pair_names``). The values go
    into one array and each row is exploded over the pair numbers, with the pair's two
    positions looked up in constant arrays, so the generated code stays small however
    many pairs there are, and later grouping is on one integer. Streams need this form, as their
    running state is one of Spark's own aggregates.
    """
    features = list(features)
    pairs = feature_pairs(features)
    values = F.array(*[col(f).cast("double") for f in features])
    first = F.array(*[F.lit(i + 1) for i, _ in pairs])
    second = F.array(*[F.lit(j + 1) for _, j in pairs])
    staged = df.select(*[col(k) for k in keep], values.alias("__v"),
                       F.explode(F.sequence(F.lit(1), F.lit(len(pairs)))).alias("pair"))
    return staged.select(
        *[col(k) for k in keep], "pair",
        F.element_at(F.col("__v"), F.element_at(first, F.col("pair"))).alias("x"),
        F.element_at(F.col("__v"), F.element_at(second, F.col("pair"))).alias("y"),
    )


def pair_names(features: Sequence[str], pair: Column) -> tuple[Column, Column]:
    """The two column names of pair number ``pair`` (as numbered by ``pair_rows``)."""
    pairs = feature_pairs(features)
    first = F.array(*[F.lit(features[i]) for i, _ in pairs])
    second = F.array(*[F.lit(features[j]) for _, j in pairs])
    return F.element_at(first, pair), F.element_at(second, pair)


def _names(features: Sequence[str]) -> tuple[Column, Column]:
    """The names of columns number ``i`` and ``j``."""
    names = F.array(*[F.lit(f) for f in features])
    return names[F.col("i")].alias("col1"), names[F.col("j")].alias("col2")


def _pearson(df: DataFrame, features: Sequence[str], group: str | None = None) -> DataFrame:
    found = pair_moments(df, features, group)
    r = _guarded_ratio(F.col("both"), F.sqrt(F.col("spread_i")) * F.sqrt(F.col("spread_j")))
    return found.select(*([group] if group else []), *_names(features), r.alias("correlation"), "n_rows",
                        F.col("n").cast("long").alias("n"))


def correlation_pairs(df: DataFrame, features: Sequence[str] = FEATURES, threshold: float = 0.5,
                      group: str | None = None, with_counts: bool = False, nulls: str = "keep") -> DataFrame:
    """Pearson r of every feature pair over all rows of ``df``, kept when |r| >= threshold.

    All pairs come from one matrix per task and group (see ``moments``). Pairs with a constant
    column, or with a missing or infinite value in any row, have no r and are dropped. Output
    ``col1, col2, correlation`` (earlier feature first), plus ``n_rows`` with ``with_counts`` and
    the group column with ``group``. ``nulls="zero"`` reads NULL and NaN as 0.
    """
    keep = [group] if group else []
    if nulls == "zero":
        df = df.select(*keep, *[F.coalesce(F.nanvl(col(f).cast("double"), F.lit(0.0)), F.lit(0.0)).alias(f)
                                for f in features])
    out = _pearson(df, features, group).where(
        (F.col("n_rows") >= 2) & (F.col("n") == F.col("n_rows")) & finite(F.col("correlation"))
        & (F.abs(F.col("correlation")) >= threshold)
    )
    return out.select(*keep, "col1", "col2", "correlation", *(["n_rows"] if with_counts else []))


def correlation_pairs_pairwise(df: DataFrame, features: Sequence[str] = FEATURES,
                               threshold: float = 0.5) -> DataFrame:
    """Pearson r of each feature pair over the rows where both values are finite.

    Each pair sees its own rows, so a missing value in one column does not remove the row
    from the other pairs; ``n_rows`` is the rows a pair used.
    """
    return _pearson(df, features).drop("n_rows").withColumnRenamed("n", "n_rows").where(
        (F.col("n_rows") >= 2) & finite(F.col("correlation"))
        & (F.abs(F.col("correlation")) >= threshold)
    )


def correlation_summary(pairs: DataFrame, n_features: int = 16) -> DataFrame:
    """Average, max, min and population spread of |r|, strong and moderate counts, density.

    ``correlation_density`` divides the pair count by ``n_features * (n_features-1) / 2``;
    with no pairs all seven values are 0.
    """
    a = F.abs(F.col("correlation"))
    possible = n_features * (n_features - 1) / 2.0
    agg = pairs.agg(
        F.count(F.lit(1)).alias("k"),
        F.avg(a).alias("avg"), F.max(a).alias("max"), F.min(a).alias("min"),
        F.stddev_pop(a).alias("std"),
        F.count_if(a > 0.7).alias("strong"),
        F.count_if((a > 0.3) & (a <= 0.7)).alias("moderate"),
    )
    z = F.lit(0.0)
    empty = F.col("k") == 0
    return agg.select(
        F.when(empty, z).otherwise(F.col("avg")).alias("avg_correlation"),
        F.when(empty, z).otherwise(F.col("max")).alias("max_correlation"),
        F.when(empty, z).otherwise(F.col("min")).alias("min_correlation"),
        F.when(empty, z).otherwise(F.col("std")).alias("std_correlation"),
        F.col("strong").cast("bigint").alias("num_strong_correlations"),
        F.col("moderate").cast("bigint").alias("num_moderate_correlations"),
        (F.col("k") / F.lit(possible)).alias("correlation_density"),
    )


# ---------------------------------------------------------------------------------------
# quantiles
# ---------------------------------------------------------------------------------------

def approx_quantiles(df: DataFrame, features: Sequence[str] = FEATURES,
                     probabilities: Sequence[float] = (0.25, 0.5, 0.75, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of every feature in one pass (Greenwald-Khanna sketches).

    Each returned value is a value of the column whose rank is within
    ``n / accuracy`` of the exact rank, so the default keeps the rank error near 0.01 %.
    """
    features = list(features)
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    aggs = [F.percentile_approx(col(f), probs, accuracy).alias(f"q{i}") for i, f in enumerate(features)]
    names = [f"p{int(round(p * 100)):02d}" for p in probabilities]
    structs = [
        F.struct(F.lit(f).alias("feature"),
                 *[F.col(f"q{i}")[k].alias(names[k]) for k in range(len(names))])
        for i, f in enumerate(features)
    ]
    return _inline(df.agg(*aggs), structs)


def exact_quantiles(df: DataFrame, group: str, features: Sequence[str] = FEATURES,
                    percents: Sequence[int] = (25, 50, 75, 99)) -> DataFrame:
    """``<group>, feature, p25, p50, ...``: each quantile is the value at the smallest whole
    position that reaches its share of the group's rows.

    Equal values are counted first; what is left is sorted over the whole cluster, so that
    a large group spreads over many tasks. Running counts then tell which value holds a
    position.
    """
    values = unpivot(df, features, [group]).groupBy(group, "feature", "v").agg(F.count(F.lit(1)).alias("n"))
    placed = running_total(values, [group, "feature", "v"], "n", "before")
    # One row per group and feature.
    totals = placed.groupBy(group, "feature").agg(F.min("before").alias("__first"), F.sum("n").alias("__total"))
    start = F.col("before") - F.col("__first")

    def holds(percent: int) -> Column:
        position = F.expr(f"(__total * {int(percent)} + 99) div 100")
        return (start < position) & (position <= start + F.col("n"))

    return placed.join(totals, [group, "feature"]).groupBy(group, "feature").agg(
        *[F.max(F.when(holds(p), F.col("v"))).alias(f"p{p:02d}") for p in percents])


# ---------------------------------------------------------------------------------------
# mutual information
# ---------------------------------------------------------------------------------------

def mutual_info_pairs(df: DataFrame, features: Sequence[str] = FEATURES, bins: int = 10) -> DataFrame:
    """Binned mutual information (nats) of every feature pair: ``col1, col2, mi``.

    Each feature is cut into ``bins`` equal-width bins between its minimum and maximum
    (the maximum falls in the last bin; a constant feature has one bin). Features with an
    infinite extreme are left out. Each task counts all pairs of bins in one array, so the
    shuffle carries at most ``pairs * bins^2`` rows per partition; marginals come from window
    sums over that small table.
    """
    features = list(features)
    ext = df.agg(*[F.min(col(f)).alias(f"lo{i}") for i, f in enumerate(features)],
                 *[F.max(col(f)).alias(f"hi{i}") for i, f in enumerate(features)],
                 F.count(F.lit(1)).alias("n")).first()
    n = ext["n"]
    keep: list[int] = []
    for i, _ in enumerate(features):
        lo, hi = ext[f"lo{i}"], ext[f"hi{i}"]
        if lo is None or hi is None or abs(lo) == _INF or abs(hi) == _INF or lo != lo or hi != hi:
            continue
        keep.append(i)
    schema = "col1 string, col2 string, mi double"
    spark = df.sparkSession
    if n == 0 or len(keep) < 2:
        return spark.createDataFrame([], schema)

    kept = [features[i] for i in keep]
    joint = joint_counts(df, kept, [ext[f"lo{i}"] for i in keep], [ext[f"hi{i}"] for i in keep], bins).select(
        *_names(kept), "x", "y", F.col("n").alias("nxy"))
    wx = Window.partitionBy("col1", "col2", "x")
    wy = Window.partitionBy("col1", "col2", "y")
    total = F.lit(float(n))
    with_marg = joint.select(
        "col1", "col2", "nxy",
        F.sum("nxy").over(wx).alias("nx"), F.sum("nxy").over(wy).alias("ny"),
    )
    term = (F.col("nxy") / total) * F.log((F.col("nxy") * total) / (F.col("nx") * F.col("ny")))
    return with_marg.groupBy("col1", "col2").agg(F.sum(term).alias("mi"))
