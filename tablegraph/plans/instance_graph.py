"""Jobs over the instance graph of the observation table.

Vertices are complete rows numbered from 0 in key order (id ``instance_<n>``); an edge
runs from the earlier-numbered row to the later one when their 15 features (all finite)
lie within Euclidean distance 1. Unless a job says otherwise the graph covers every
complete row; the numbering is computed once per job and shared by vertices and edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.functions.columns import FEATURES, KEY, TARGET
from tablegraph.operators import algorithms, features, graph, model, neighbourhoods, sampling
from tablegraph.operators.graph import Graph
from tablegraph.plans.observations import VALUE_COLUMNS, complete_rows, numbered_rows
from tablegraph.session import join_path, materialize, scratch_path
from tablegraph.sources.tables import write_graph, write_table


def linked_rows(spark: SparkSession, data_dir: str, triangles: bool = False) -> tuple[DataFrame, DataFrame]:
    """The numbered rows, and the neighbourhood of each row with an edge (computed once)."""
    numbered = numbered_rows(spark, data_dir)
    return numbered, neighbourhoods.neighbourhoods(graph.points(numbered, FEATURES), len(FEATURES), 0.5, triangles)


def _degrees(numbered: DataFrame, near: DataFrame) -> DataFrame:
    before = F.size("before").cast("long")
    return numbered.select("id", F.col("row_num").alias("k")).join(near.select(
        "k", (before + F.col("after")).alias("degree"), before.alias("inDegree"), F.col("after").alias("outDegree"),
        "triangles"), "k").drop("k")


def _ranks(numbered: DataFrame, near: DataFrame, rounds: int, state_dir: str | None = None) -> DataFrame:
    ranks = neighbourhoods.pagerank(numbered.select(F.col("row_num").alias("k")), near, rounds, state_dir=state_dir)
    return numbered.select("id", F.col("row_num").alias("k")).join(ranks, "k").select("id", "pagerank")


def instance_graph_build(spark: SparkSession, data_dir: str, sample_size: int | None = 100,
                         out_dir: str | None = None) -> DataFrame:
    """The default instance graph over a seeded sample of 100 complete rows.

    Writes the similarity edges (typed even when empty) and returns the vertices.
    """
    sample = sampling.sample_rows(complete_rows(spark, data_dir), KEY, sample_size, "42", VALUE_COLUMNS)
    numbered = sampling.assign_row_ids(sample, KEY, tie_columns=VALUE_COLUMNS)
    g = graph.instance_graph(numbered, FEATURES, TARGET)
    out = out_dir or scratch_path(spark, "instance-graph")
    write_table(g.edges, join_path(out, "edges"))
    return g.vertices


def instance_graph_node_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Degrees, 10-round PageRank, centrality and in/out ratio of every linked row."""
    numbered, near = linked_rows(spark, data_dir)
    g = write_graph(graph.instance_graph(numbered, FEATURES, TARGET), out_dir or scratch_path(spark, "instance-graph"))
    return features.node_features(g, _ranks(numbered, near, 10), degree=_degrees(numbered, near).drop("triangles"))


def instance_graph_export(spark: SparkSession, data_dir: str, max_nodes: int = 100,
                          out_dir: str | None = None) -> DataFrame:
    """The 100 vertices with the smallest id strings; the edges among them are written.

    The rows are chosen first, so only they are compared.
    """
    chosen = materialize(numbered_rows(spark, data_dir).orderBy("id").limit(max_nodes))
    g = graph.instance_graph(chosen, FEATURES, TARGET)
    write_table(g.edges, join_path(out_dir or scratch_path(spark, "instance-export"), "edges"))
    return g.vertices


def row_graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete row with its place in the similarity graph, ready for model training:
    degrees, 10-round PageRank and clustering beside the row's own values."""
    numbered, near = linked_rows(spark, data_dir, triangles=True)
    d = F.col("degree")
    node = _degrees(numbered, near).select(
        "id", "degree", F.col("inDegree").alias("in_degree"), F.col("outDegree").alias("out_degree"),
        F.when(d < 2, 0.0).otherwise(2.0 * F.col("triangles") / (d.cast("double") * (d - 1))).alias("clustering_coefficient"))
    joined = numbered.join(_ranks(numbered, near, 10), "id").join(node, "id", "left")
    return joined.fillna(0, ["degree", "in_degree", "out_degree", "clustering_coefficient"]).select(
        "id", KEY, *VALUE_COLUMNS, "degree", "in_degree", "out_degree", "pagerank", "clustering_coefficient")


def row_graph_model(spark: SparkSession, data_dir: str, model_dir: str | None = None, **params) -> DataFrame:
    """Does a row's place in the similarity graph help to predict its label? Held-out error of
    boosted trees with and without the graph columns, on the same five folds."""
    rows = materialize(row_graph_features(spark, data_dir))
    graph_columns = [c for c in rows.columns if c not in ("id", KEY, *VALUE_COLUMNS)]
    return model.held_out_errors(rows, KEY, {"rmse_features": FEATURES, "rmse_graph": FEATURES + graph_columns},
                                 TARGET, 5, model_dir or scratch_path(spark, "row-graph-gbt"), **params)


def instance_graph_pagerank(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """20-round PageRank of every complete row, with its key."""
    numbered, near = linked_rows(spark, data_dir)
    return _ranks(numbered, near, 20, state_dir).join(numbered.select("id", KEY), on="id").select("id", KEY, "pagerank")


def instance_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of near-identical rows: component label = smallest id string in it."""
    numbered, near = linked_rows(spark, data_dir)
    rows = numbered.select("id", KEY, F.col("row_num").alias("k")).join(neighbourhoods.components(near), "k", "left")
    first = rows.where("component is not null").groupBy("component").agg(F.min("id").alias("first"))
    return rows.join(first, "component", "left").select("id", KEY, F.coalesce("first", "id").alias("component"))


def instance_graph_component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct record keys of each cluster; several keys mark repeat measurements."""
    return instance_graph_components(spark, data_dir).groupBy("component").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct(KEY).alias("n_keys"))


def instance_graph_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through each complete row in the similarity graph."""
    numbered, near = linked_rows(spark, data_dir, triangles=True)
    return numbered.select("id", F.col("row_num").alias("k")).join(near.select("k", "triangles"), "k", "left").select(
        "id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("count"))


def instance_graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight graph-level features of the similarity graph over complete rows."""
    numbered, near = linked_rows(spark, data_dir, triangles=True)
    vertices = numbered.select(F.col("row_num").alias("id"))
    found = neighbourhoods.components(near).withColumnRenamed("k", "id")
    component = vertices.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    # Each triangle shows at its three corners.
    total = near.agg((F.coalesce(F.sum("triangles"), F.lit(0)) / 3).cast("double").alias("num_triangles"))
    return algorithms.graph_features(Graph(vertices, neighbourhoods.links(near)), component, total)
