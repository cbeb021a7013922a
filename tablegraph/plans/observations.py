"""Jobs over the numeric observation table.

Each job takes a session and the folder holding the tables and returns a lazy DataFrame.
The observation table is read as N: ``obs_id``, ``feature_1..feature_15`` and ``target``;
"complete rows" are the rows of N with no NULL or NaN in a feature or the label
(infinities are values and stay), and "cleaned rows" are the complete rows after the
sequential three-sigma filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.functions.columns import FEATURES, KEY, SITE, TARGET, col, observation_frame
from tablegraph.operators import cleaning, features, graph, model, sampling, statistics
from tablegraph.session import scratch_path
from tablegraph.sources.tables import read_table, write_table

VALUE_COLUMNS = FEATURES + [TARGET]


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation table as stored."""
    return read_table(spark, data_dir, "observations")


def n_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """N: the key, the 15 features and the label, every row as stored."""
    return observation_frame(observations(spark, data_dir))


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of N with no NULL or NaN in a feature or the label."""
    return cleaning.drop_incomplete(n_rows(spark, data_dir), VALUE_COLUMNS)


def cleaned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows after the sequential three-sigma filter."""
    return cleaning.sigma_filter(complete_rows(spark, data_dir), FEATURES)


def numbered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows numbered from 0 in key order (ties by features, then label)."""
    return sampling.assign_row_ids(complete_rows(spark, data_dir), KEY, tie_columns=VALUE_COLUMNS)


# --- cleaning -----------------------------------------------------------------------------

def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of N with every feature and the label present (not NULL, not NaN)."""
    return complete_rows(spark, data_dir)


def sigma_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows after removing three-sigma outliers feature by feature, in order."""
    return cleaned_rows(spark, data_dir)


def sigma_filter_simultaneous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows inside every feature's three-sigma bounds, all bounds from the same rows."""
    return cleaning.sigma_filter(complete_rows(spark, data_dir), FEATURES, mode="simultaneous")


def clean_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before cleaning, after it, and removed by it."""
    return cleaning.clean_report(n_rows(spark, data_dir), cleaned_rows(spark, data_dir))


def write_clean_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the complete rows as Parquet to ``out_dir`` (replacing it) and read them back."""
    path = out_dir or scratch_path(spark, "complete-rows")
    return write_table(complete_rows(spark, data_dir), path)


# --- sampling and numbering -----------------------------------------------------------------

def sample_rows(spark: SparkSession, data_dir: str, size: int | None = 100) -> DataFrame:
    """The ``size`` complete rows with the smallest seeded key hash."""
    return sampling.sample_rows(complete_rows(spark, data_dir), KEY, size, seed="42",
                                tie_columns=VALUE_COLUMNS)


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows with their 0-based position in key order and the id ``instance_<n>``."""
    return numbered_rows(spark, data_dir)


# --- statistics -----------------------------------------------------------------------------

def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, stddev, min and max of the raw table's numeric and text columns."""
    cols = [KEY, SITE] + FEATURES + [TARGET, "note"]
    return statistics.describe_columns(observations(spark, data_dir), cols)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments and spread of every feature over the complete rows."""
    return statistics.column_profile(complete_rows(spark, data_dir), FEATURES)


def correlation_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Feature pairs with |Pearson r| at least ``threshold`` over the complete rows."""
    return statistics.correlation_pairs(complete_rows(spark, data_dir), FEATURES, threshold)


def correlation_pairs_pairwise(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Feature pairs correlated over the rows where both of their values are finite."""
    return statistics.correlation_pairs_pairwise(n_rows(spark, data_dir), FEATURES, threshold)


def correlation_pairs_zero(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Feature pairs correlated over all rows, with missing values read as 0."""
    return statistics.correlation_pairs(n_rows(spark, data_dir), FEATURES, threshold, nulls="zero")


def mutual_info_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual information and Pearson r of all 105 feature pairs over the cleaned rows, to
    find dependence that correlation misses. A measure that is undefined is NULL."""
    rows = cleaned_rows(spark, data_dir)
    names = spark.createDataFrame([(FEATURES[i], FEATURES[j]) for i, j in statistics.feature_pairs(FEATURES)],
                                  "col1 string, col2 string")
    shared = statistics.mutual_info_pairs(rows, FEATURES, bins=10).withColumnRenamed("mi", "mutual_information")
    linear = statistics.correlation_pairs(rows, FEATURES, threshold=0.0)
    return names.join(shared, ["col1", "col2"], "left").join(linear, ["col1", "col2"], "left")


def correlation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average, extremes and spread of the kept |r|, strong/moderate counts and density."""
    return statistics.correlation_summary(correlation_pairs(spark, data_dir), n_features=16)


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and 99th percentile of every feature, within 0.01 % rank error."""
    return statistics.approx_quantiles(complete_rows(spark, data_dir), FEATURES)


def mutual_info_edges(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Two opposite edges per feature pair whose binned mutual information reaches 0.3 nats."""
    mi = statistics.mutual_info_pairs(cleaned_rows(spark, data_dir), FEATURES, bins=10)
    kept = mi.where(F.col("mi") >= threshold)
    both = F.array(
        F.struct(F.col("col1").alias("src"), F.col("col2").alias("dst")),
        F.struct(F.col("col2").alias("src"), F.col("col1").alias("dst")),
    )
    return kept.select(F.explode(both).alias("e"), "mi").select(
        F.col("e.src").alias("src"), F.col("e.dst").alias("dst"),
        F.lit("mutual_information").alias("relationship"), F.col("mi").alias("weight"),
    )


def feature_selection_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features in the order in which to add them to a model: each next one tells most about
    the label beyond what those before it tell (mutual information over the cleaned rows)."""
    shared = statistics.mutual_info_pairs(cleaned_rows(spark, data_dir), VALUE_COLUMNS, bins=10)
    return features.selection_order(shared, FEATURES, TARGET)


# --- graph pieces over complete rows ----------------------------------------------------------

def feature_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vertex per feature and the label, with mean, deviation and importance."""
    return graph.feature_vertices(complete_rows(spark, data_dir), VALUE_COLUMNS)


def feature_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both directions of every strongly correlated feature pair (complete rows)."""
    return graph.feature_edges(correlation_pairs(spark, data_dir))


def instance_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vertex per complete row, numbered in key order."""
    return graph.instance_vertices(numbered_rows(spark, data_dir), FEATURES, TARGET)


def similarity_edges(spark: SparkSession, data_dir: str, min_similarity: float = 0.5) -> DataFrame:
    """Every pair of complete rows within Euclidean distance 1, earlier row first (exact)."""
    return graph.similarity_edges(numbered_rows(spark, data_dir), FEATURES, min_similarity)


def approx_similarity_edges(spark: SparkSession, data_dir: str, min_similarity: float = 0.5) -> DataFrame:
    """Most pairs within distance 1, copying rows only to cells within half the radius."""
    return graph.similarity_edges(numbered_rows(spark, data_dir), FEATURES, min_similarity, reach=0.5)


# --- models -----------------------------------------------------------------------------------

def gbt_regression(spark: SparkSession, data_dir: str, model_dir: str | None = None, **params) -> DataFrame:
    """Train on complete rows whose key is not a multiple of 5; predict the others."""
    rows = complete_rows(spark, data_dir)
    held = (col(KEY) % 5) == 0
    path = model_dir or scratch_path(spark, "gbt-model")
    fitted = model.fit(rows.where(~held), FEATURES, TARGET, path, **params)
    return model.score(fitted, rows.where(held), [KEY, TARGET])


def gbt_feature_importance(spark: SparkSession, data_dir: str, model_dir: str | None = None, **params) -> DataFrame:
    """Features ranked by how much the boosted trees, trained on all complete rows, rely on them."""
    path = model_dir or scratch_path(spark, "gbt-all-rows")
    return model.feature_importance(model.fit(complete_rows(spark, data_dir), FEATURES, TARGET, path, **params), spark)


def gbt_cross_validation(spark: SparkSession, data_dir: str, model_dir: str | None = None, **params) -> DataFrame:
    """Five-fold held-out error of the boosted trees over the complete rows."""
    path = model_dir or scratch_path(spark, "gbt-cv")
    return model.cross_validate(complete_rows(spark, data_dir), KEY, FEATURES, TARGET, 5, path, **params)
