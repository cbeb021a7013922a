"""Model features drawn from graphs: per vertex, per graph, and per column.

Per-vertex features are joins of grouped counts and PageRank; graph-wide values are
one-row aggregates attached with a broadcast cross join, which is safe because the
broadcast side is exactly one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.operators.algorithms import (
    all_degrees,
    connected_components,
    degrees,
    graph_metrics,
    local_clustering,
    pagerank,
    pagerank_small,
    total_triangles,
)
from tablegraph.operators.graph import Graph
from tablegraph.operators.statistics import PROFILE_STATS

def node_features(graph: Graph, ranks: DataFrame | None = None, rounds: int = 10,
                  save_every: int | None = 10, small: bool = False, degree: DataFrame | None = None) -> DataFrame:
    """Per vertex with at least one edge row: degrees, PageRank, centrality, in/out ratio.

    ``degree_centrality = degree / (N - 1)`` where N counts the vertices with an edge (0
    when N = 1); ``in_out_ratio = inDegree / outDegree``, or ``inDegree`` when the vertex
    has no outgoing row. PageRank runs ``rounds`` rounds over all vertices.
    ``ranks`` and ``degree`` (as from ``all_degrees``) are taken as given when they are known.
    """
    deg = all_degrees(graph) if degree is None else degree
    if ranks is not None:
        pr = ranks
    elif small:
        pr = pagerank_small(graph, rounds=rounds)
    else:
        pr = pagerank(graph, rounds=rounds, save_every=save_every)
    n = deg.agg(F.count(F.lit(1)).alias("__n"))
    out = deg.join(pr, on="id", how="left").crossJoin(F.broadcast(n))
    N = F.col("__n").cast("double")
    return out.select(
        "id", "degree", "inDegree", "outDegree",
        F.coalesce(F.col("pagerank"), F.lit(0.0)).alias("pagerank"),
        F.when(N <= 1, F.lit(0.0)).otherwise(F.col("degree") / (N - 1)).alias("degree_centrality"),
        F.when(F.col("outDegree") == 0, F.col("inDegree").cast("double"))
        .otherwise(F.col("inDegree") / F.col("outDegree")).alias("in_out_ratio"),
    )


def _normalised(scores: DataFrame) -> DataFrame:
    """Divide ``importance`` by its maximum when that is positive; sort descending."""
    mx = scores.agg(F.max("importance").alias("__m"))
    return scores.crossJoin(F.broadcast(mx)).select(
        "feature",
        F.when(F.col("__m") > 0, F.col("importance") / F.col("__m"))
        .otherwise(F.col("importance")).alias("importance"),
    ).orderBy(F.desc("importance"), F.asc("feature"))


def importance(graph: Graph, method: str = "pagerank", rounds: int = 10,
               save_every: int | None = 10, small: bool = False) -> DataFrame:
    """``feature, importance``: PageRank (every vertex) or degree (vertices with an edge),
    divided by the largest score. ``small`` ranks a bounded graph in one grouped step."""
    if method == "pagerank":
        ranks = (pagerank_small(graph, rounds=rounds) if small
                 else pagerank(graph, rounds=rounds, save_every=save_every))
        scores = ranks.select(
            F.col("id").alias("feature"), F.col("pagerank").cast("double").alias("importance"))
    elif method == "degree":
        scores = degrees(graph).select(
            F.col("id").alias("feature"), F.col("degree").cast("double").alias("importance"))
    else:
        raise ValueError(f"importance is measured by 'pagerank' or 'degree', not {method!r}")
    return _normalised(scores)


def importance_by_group(ranks: DataFrame, group: str) -> DataFrame:
    """Per group: ``importance = pagerank / max pagerank`` of that group."""
    mx = ranks.groupBy(group).agg(F.max("pagerank").alias("__m"))
    return ranks.join(mx, on=group).select(
        group, F.col("id").alias("feature"),
        F.when(F.col("__m") > 0, F.col("pagerank") / F.col("__m"))
        .otherwise(F.col("pagerank")).alias("importance"),
    )


def feature_matrix(rows: DataFrame, graph_level: DataFrame | None, profile: DataFrame | None,
                   include_graph_features: bool = True) -> DataFrame:
    """The input rows plus constant columns: ``graph_<name>`` for each graph-level value
    and ``<column>_<stat>`` for each column statistic.

    ``graph_level`` is a one-row frame; ``profile`` has one row per column with
    ``feature`` and the statistics. Both are reshaped into a single row and attached with a
    broadcast cross join. A new name that clashes with an input column is an error.
    """
    if not include_graph_features:
        return rows
    gcols = [F.col(c).alias(f"graph_{c}") for c in graph_level.columns]
    feats = [r["feature"] for r in profile.select("feature").collect()]
    pivoted = profile.agg(*[
        F.max(F.when(F.col("feature") == f, F.col(s))).alias(f"{f}_{s}")
        for f in feats for s in PROFILE_STATS
    ])
    one = graph_level.select(*gcols).crossJoin(pivoted)
    clash = set(one.columns) & set(rows.columns)
    if clash:
        raise ValueError(f"feature matrix columns clash with input columns: {sorted(clash)}")
    return rows.crossJoin(F.broadcast(one))


NODE_SELECTABLE = ("degree", "in_degree", "out_degree", "pagerank", "clustering_coefficient")
GRAPH_SELECTABLE = ("connected_components", "triangle_count", "density")


def select_features(graph: Graph, node: Sequence[str] = NODE_SELECTABLE,
                    graph_level: Sequence[str] = GRAPH_SELECTABLE, rounds: int = 10,
                    profile: DataFrame | None = None, stats: Sequence[str] = (), small: bool = False) -> DataFrame:
    """Only the named node and graph features, per vertex with an edge row.

    For a graph of columns, ``profile`` (see ``statistics.column_profile``) adds the columns
    named in ``stats`` and decides the rows: one for each of its features, with an edge or
    not. ``small`` ranks a bounded graph in one grouped step. Algorithms nobody asked for are not run: PageRank only for ``pagerank``, triangles
    only for ``clustering_coefficient`` or ``triangle_count``, components only for
    ``connected_components``.
    """
    unknown = ((set(node) - set(NODE_SELECTABLE)) | (set(graph_level) - set(GRAPH_SELECTABLE))
               | (set(stats) - set(PROFILE_STATS if profile is not None else ())))
    if unknown:
        raise ValueError(f"unknown features: {sorted(unknown)}")
    out = all_degrees(graph)
    if profile is not None:
        out = profile.select(F.col("feature").alias("id"), *stats).join(out, "id", "left").fillna(
            0, ["degree", "inDegree", "outDegree"])
    cols = [F.col("id")]
    names = {"degree": "degree", "in_degree": "inDegree", "out_degree": "outDegree"}
    for n in node:
        if n in names:
            cols.append(F.col(names[n]).alias(n))
    if "pagerank" in node:
        ranks = pagerank_small(graph, rounds=rounds) if small else pagerank(graph, rounds=rounds)
        out = out.join(ranks, on="id", how="left")
        cols.append(F.coalesce(F.col("pagerank"), F.lit(0.0)).alias("pagerank"))
    if "clustering_coefficient" in node:
        lc = local_clustering(graph).select("id", F.col("clustering").alias("clustering_coefficient"))
        out = out.join(lc, on="id", how="left")
        cols.append(F.col("clustering_coefficient"))
    if "connected_components" in graph_level:
        nc = connected_components(graph).agg(
            F.countDistinct("component").cast("double").alias("num_components"))
        out = out.crossJoin(F.broadcast(nc))
        cols.append(F.col("num_components"))
    if "triangle_count" in graph_level:
        out = out.crossJoin(F.broadcast(total_triangles(graph)))
        cols.append(F.col("num_triangles"))
    if "density" in graph_level:
        out = out.crossJoin(F.broadcast(graph_metrics(graph).select("density")))
        cols.append(F.col("density"))
    return out.select(*cols, *stats)


def selection_order(shared: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """``position, feature, relevance, redundancy, score``: features in the order to choose them.

    ``shared`` has the mutual information ``mi`` of every two columns ``col1, col2``. The next
    feature is always the one with the highest score: what it tells about the target, less what
    it tells on average about the features chosen before. Scores that agree to nine decimals
    tie, and the earlier of ``features`` wins. Features without figures have no row.
    """
    # One row for every two columns, however many rows the figures were taken from.
    known = {frozenset((r["col1"], r["col2"])): r["mi"] for r in shared.select("col1", "col2", "mi").collect()}
    left = {f: known[frozenset((f, target))] for f in features if frozenset((f, target)) in known}
    told, order = dict.fromkeys(left, 0.0), []
    while left:
        overlap = {f: told[f] / max(len(order), 1) for f in left}
        best = max(left, key=lambda f: round(left[f] - overlap[f], 9))
        relevance = left.pop(best)
        order.append((len(order) + 1, best, relevance, overlap[best], relevance - overlap[best]))
        for f in left:
            told[f] += known[frozenset((f, best))]
    return shared.sparkSession.createDataFrame(
        order, "position int, feature string, relevance double, redundancy double, score double")
