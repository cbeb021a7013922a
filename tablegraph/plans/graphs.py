"""Jobs over the property graph (vertex table ``graph_nodes``, edge table ``graph_edges``).

The graph's vertices are every ``graph_nodes`` row; its edges are the ``graph_edges`` rows
whose two ends are vertices, each row counted, repeats and self-loops included, directed
``src -> dst``. Rows with an unknown end are set aside, never silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tablegraph.operators import algorithms, features
from tablegraph.operators import communities as densely_linked
from tablegraph.operators.graph import Graph, induced_subgraph as cut_subgraph
from tablegraph.operators.graph import split_edges, undirected_edges as collapse_edges
from tablegraph.session import join_path, scratch_path, tabulate
from tablegraph.sources.tables import read_table, write_graph, write_table


def property_graph(spark: SparkSession, data_dir: str) -> Graph:
    """The graph: every vertex row, and the edge rows whose two ends are vertices."""
    vertices = read_table(spark, data_dir, "graph_nodes")
    good, _ = split_edges(vertices, read_table(spark, data_dir, "graph_edges"))
    return Graph(vertices, good)


def checked_graph(spark: SparkSession, data_dir: str) -> Graph:
    """The graph's ids alone, for jobs that read its edges more than once: whether their ends
    exist is looked up once, and the edges that stay are written."""
    g = property_graph(spark, data_dir)
    return Graph(g.vertices.select("id"), tabulate(g.edges.select("src", "dst"), "checked-edges"))


def graph_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and write the graph; edges with an unknown end go to ``quarantine``.

    Returns the valid edge rows as written.
    """
    out = out_dir or scratch_path(spark, "graph")
    vertices = read_table(spark, data_dir, "graph_nodes")
    good, bad = split_edges(vertices, read_table(spark, data_dir, "graph_edges"))
    write_table(bad, join_path(out, "quarantine"))
    return write_graph(Graph(vertices, good), join_path(out, "graph")).edges


def write_property_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write both tables of the graph under one folder, in place of a graph that is there.

    Returns all rows as read back: ``part`` tells vertices from edges, and the columns of the
    other table are NULL.
    """
    g = write_graph(property_graph(spark, data_dir), out_dir or scratch_path(spark, "graph"))
    return g.vertices.select(F.lit("vertex").alias("part"), "*").unionByName(
        g.edges.select(F.lit("edge").alias("part"), "*"), allowMissingColumns=True)


def induced_subgraph(spark: SparkSession, data_dir: str, max_nodes: int = 100,
                     out_dir: str | None = None) -> DataFrame:
    """Edge rows among the ``max_nodes`` smallest vertex ids; the vertex subset is written."""
    sub = cut_subgraph(property_graph(spark, data_dir), max_nodes)
    out = out_dir or scratch_path(spark, "subgraph")
    write_table(sub.vertices, join_path(out, "vertices"))
    return sub.edges


def undirected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct undirected links ``a < b`` with the edge rows between them."""
    return collapse_edges(property_graph(spark, data_dir).edges)


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex with an incoming row: the edge rows pointing to it."""
    return algorithms.in_degrees(property_graph(spark, data_dir))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex with an outgoing row: the edge rows leaving it."""
    return algorithms.out_degrees(property_graph(spark, data_dir))


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex with an edge: the edge rows touching it (a self-loop counts twice)."""
    return algorithms.degrees(property_graph(spark, data_dir))


def pagerank(spark: SparkSession, data_dir: str, rounds: int = 20,
             state_dir: str | None = None) -> DataFrame:
    """20-round PageRank of every vertex; resumable through ``state_dir``."""
    return algorithms.pagerank(checked_graph(spark, data_dir), rounds=rounds, state_dir=state_dir)


def pagerank_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge rows with ``transition = 1 / out(src)``; the stored weight is kept."""
    return algorithms.transition_edges(property_graph(spark, data_dir)).select(
        "edge_id", "src", "dst", "weight", "transition")


def pagerank_converged(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """PageRank run until no rank moves by more than 1e-7 (at most 500 rounds)."""
    return algorithms.pagerank_until_converged(checked_graph(spark, data_dir), 1e-7, 500,
                                               state_dir=state_dir)


def top_ranked_vertices(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` highest 20-round PageRanks, ties by smaller id, with their position."""
    ranks = algorithms.pagerank(checked_graph(spark, data_dir), rounds=20)
    top = ranks.orderBy(F.desc("pagerank"), F.asc("id")).limit(k)
    # The window runs over at most k rows.
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("pagerank"), F.asc("id"))).cast("int").alias("rank"),
        "id", "pagerank",
    )


def connected_components(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each vertex with the smallest id of its component (direction ignored)."""
    return algorithms.connected_components(property_graph(spark, data_dir), state_dir=state_dir)


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connected component: its vertices and the edge rows inside it."""
    g = checked_graph(spark, data_dir)
    return algorithms.component_sizes(g, algorithms.connected_components(g))


def communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vertex with its community, named by the smallest id in it."""
    return densely_linked.communities(property_graph(spark, data_dir))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each vertex sits in the densely linked part of the graph."""
    return algorithms.core_numbers(checked_graph(spark, data_dir))


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through each vertex, direction, repeats and self-loops ignored."""
    return algorithms.triangle_count(checked_graph(spark, data_dir))


def approx_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated triangle total, within five percent, from a sample of link pairs."""
    return algorithms.approx_triangle_total(checked_graph(spark, data_dir))


def local_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vertex's triangles, distinct neighbours and local clustering coefficient."""
    return algorithms.local_clustering(checked_graph(spark, data_dir))


def approx_distinct_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct neighbours per vertex: HyperLogLog for hubs, exact up to 100."""
    return algorithms.approx_distinct_neighbours(property_graph(spark, data_dir))


def graph_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex and edge-row counts, density and average degree."""
    return algorithms.graph_metrics(property_graph(spark, data_dir))


def graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight graph-level features: size, density, degree, components, triangles, clustering, connectivity."""
    return algorithms.graph_features(checked_graph(spark, data_dir))


def node_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex with an edge: degrees, 10-round PageRank, degree centrality, in/out ratio."""
    return features.node_features(checked_graph(spark, data_dir), rounds=10)


def importance_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex scored by 10-round PageRank over the largest rank."""
    return features.importance(checked_graph(spark, data_dir), "pagerank", rounds=10)


def importance_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex with an edge scored by its degree over the largest degree."""
    return features.importance(checked_graph(spark, data_dir), "degree")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured selection: node degree, in/out degree, PageRank and clustering
    coefficient, plus the graph's component count, triangle count and density."""
    return features.select_features(checked_graph(spark, data_dir))
