"""Jobs over the feature graph of the observation table.

The feature graph has one vertex per feature plus the label (16 vertices) and two
opposite edge rows per feature pair with |Pearson r| >= 0.5. Unless a job says otherwise
it is built over the cleaned rows (complete rows after the sequential three-sigma
filter). The heavy work is the single correlation scan; everything after it runs on a
graph of at most 16 vertices and 210 edge rows, so loops stay lazy there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablegraph.functions.columns import FEATURES, KEY, TARGET
from tablegraph.operators import algorithms, cleaning, features, graph, model, statistics
from tablegraph.operators.graph import Graph
from tablegraph.plans.observations import VALUE_COLUMNS, cleaned_rows, complete_rows, n_rows
from tablegraph.session import join_path, materialize, scratch_path
from tablegraph.sources.tables import write_table


def build(rows: DataFrame, threshold: float = 0.5) -> Graph:
    """Feature graph of ``rows``: vertices for the features and the label, correlation edges.

    Both tables are at most 16 and 210 rows, so they are computed once and kept; the
    graph algorithms that follow then never re-read the observation table.
    """
    pairs = statistics.correlation_pairs(rows, FEATURES, threshold)
    g = graph.feature_graph(rows, pairs, FEATURES, TARGET)
    return Graph(materialize(g.vertices), materialize(g.edges))


def cleaned_graph(spark: SparkSession, data_dir: str) -> Graph:
    """The feature graph of the cleaned rows."""
    return build(cleaned_rows(spark, data_dir))


def feature_graph_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, correlate and build the feature graph; write report, vertices and edges.

    Returns the vertex table as written.
    """
    out = out_dir or scratch_path(spark, "feature-graph")
    cleaned = cleaned_rows(spark, data_dir)
    write_table(cleaning.clean_report(n_rows(spark, data_dir), cleaned), join_path(out, "clean_report"))
    g = build(cleaned)
    write_table(g.edges, join_path(out, "edges"))
    return write_table(g.vertices, join_path(out, "vertices"))


def feature_graph_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns ranked by 10-round PageRank in the cleaned rows' feature graph."""
    return features.importance(cleaned_graph(spark, data_dir), "pagerank", rounds=10, small=True)


def feature_degree_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with a strong correlation over the complete rows, ranked by degree."""
    return features.importance(build(complete_rows(spark, data_dir)), "degree")


def feature_graph_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and density of the cleaned rows' feature graph, counting both edge directions."""
    return algorithms.graph_metrics(cleaned_graph(spark, data_dir))


def feature_graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight graph-level features of the cleaned rows' feature graph."""
    return algorithms.graph_features(cleaned_graph(spark, data_dir))


def feature_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns grouped by chains of strong correlation; label = smallest name in the group."""
    return algorithms.connected_components(cleaned_graph(spark, data_dir))


def feature_node_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degrees, PageRank, centrality and in/out ratio of each correlated column."""
    return features.node_features(cleaned_graph(spark, data_dir), rounds=10, small=True)


def selected_column_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature's place in the cleaned rows' feature graph beside its own statistics."""
    cleaned = cleaned_rows(spark, data_dir)
    profile = materialize(statistics.column_profile(cleaned, FEATURES))
    return features.select_features(build(cleaned), profile=profile, stats=["mean", "std", "skewness", "kurtosis"],
                                    small=True).withColumnRenamed("id", "feature")


def mutual_info_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns ranked by 10-round PageRank in the mutual-information graph."""
    from tablegraph.plans.observations import mutual_info_edges
    vertices = spark.createDataFrame([(c,) for c in VALUE_COLUMNS], "id string")
    g = Graph(vertices, materialize(mutual_info_edges(spark, data_dir)))
    return features.importance(g, "pagerank", rounds=10, small=True)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows plus the feature graph's eight graph-level values and every feature's
    eight column statistics, as constant columns."""
    cleaned = cleaned_rows(spark, data_dir)
    g = build(cleaned)
    return features.feature_matrix(cleaned, algorithms.graph_features(g),
                                   statistics.column_profile(cleaned, FEATURES))


def graph_boosted_model(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                        **params) -> DataFrame:
    """Five-fold held-out error of the boosted trees trained on the feature matrix."""
    fm = feature_matrix(spark, data_dir)
    inputs = [c for c in fm.columns if c not in (KEY, TARGET)]
    path = model_dir or scratch_path(spark, "graph-gbt")
    return model.cross_validate(fm, KEY, inputs, TARGET, 5, path, **params)
