"""Property graphs as a pair of DataFrames, and the ways this library builds them.

A ``Graph`` is a vertex table with an ``id`` column and an edge table with ``src`` and
``dst`` columns; any other columns ride along. Every algorithm in
``tablegraph.operators.algorithms`` takes one, with integer or string ids.

Two graphs are built from a numeric table:

* the feature graph: one vertex per column, two opposite edges per strongly
  correlated pair of columns;
* the instance graph: one vertex per row, an edge from the earlier-numbered row to the
  later one when their features lie within a Euclidean radius. That edge set is an exact
  distance self-join. Features are cut at quantiles into cells, each row is copied only
  to the cells its radius-ball can reach, and cells are compared in blocks (see ``blocks``).
  No pair within the radius is lost, and Spark never plans a nested-loop or cartesian join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.functions.columns import FEATURES, TARGET, all_finite, col, sum_of
from tablegraph.operators.blocks import join_blocks

_SAMPLE_ROWS = 3000  # rows on which the cuts of the similarity join are planned
_COPY_COST = 20_000.0  # moving a row costs as much as looking for its neighbours among so many rows


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame


# ---------------------------------------------------------------------------------------
# loading and cutting a property graph
# ---------------------------------------------------------------------------------------

def split_edges(vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges whose two ends are vertices, and the rest (the quarantine), columns unchanged.

    One left join per end marks each row, so the edge table is read once for both
    outputs' plans; vertex ids are assumed unique, as a vertex table's key.
    """
    ids = vertices.select(F.col("id").alias("__vid"))
    marked = (
        edges.join(ids.withColumnRenamed("__vid", "__s"), F.col("src") == F.col("__s"), "left")
        .join(ids.withColumnRenamed("__vid", "__d"), F.col("dst") == F.col("__d"), "left")
    )
    ok = F.col("__s").isNotNull() & F.col("__d").isNotNull()
    cols = [F.col(c) for c in edges.columns]
    return marked.where(ok).select(*cols), marked.where(~ok).select(*cols)


def induced_subgraph(graph: Graph, max_nodes: int = 100) -> Graph:
    """The ``max_nodes`` smallest vertex ids and every edge row with both ends among them.

    The subset is a top-k, so it is bounded by ``max_nodes`` and safe to broadcast.
    """
    subset = graph.vertices.orderBy(F.col("id").asc()).limit(int(max_nodes))
    ids = F.broadcast(subset.select("id"))
    edges = (
        graph.edges.join(ids.withColumnRenamed("id", "src"), on="src", how="left_semi")
        .join(ids.withColumnRenamed("id", "dst"), on="dst", how="left_semi")
        .select(*graph.edges.columns)
    )
    return Graph(subset, edges)


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Distinct unordered pairs ``a < b`` joined by an edge row either way, with ``n_rows``.

    Self-loops give no row.
    """
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_rows"))
    )


# ---------------------------------------------------------------------------------------
# feature graph
# ---------------------------------------------------------------------------------------

def feature_vertices(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One vertex per column: mean, sample deviation and ``importance = |mean| + std``."""
    columns = list(columns)
    agg = df.agg(*[F.avg(col(c)).alias(f"m{i}") for i, c in enumerate(columns)],
                 *[F.stddev_samp(col(c)).alias(f"s{i}") for i, c in enumerate(columns)])
    structs = [
        F.struct(F.lit(c).alias("id"), F.lit(c).alias("name"), F.lit("feature").alias("type"),
                 F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"),
                 (F.abs(F.col(f"m{i}")) + F.col(f"s{i}")).alias("importance"))
        for i, c in enumerate(columns)
    ]
    return agg.select(F.inline(F.array(*structs)))


def feature_edges(pairs: DataFrame) -> DataFrame:
    """Two opposite edges per correlated pair, weight |r| and the signed r."""
    r = F.col("correlation")
    both = F.array(
        F.struct(F.col("col1").alias("src"), F.col("col2").alias("dst")),
        F.struct(F.col("col2").alias("src"), F.col("col1").alias("dst")),
    )
    return pairs.select(F.explode(both).alias("e"), r.alias("correlation")).select(
        F.col("e.src").alias("src"), F.col("e.dst").alias("dst"),
        F.lit("correlation").alias("relationship"),
        F.abs(F.col("correlation")).alias("weight"), F.col("correlation"),
    )


def feature_graph(df: DataFrame, pairs: DataFrame, features: Sequence[str] = FEATURES,
                  target: str | None = TARGET) -> Graph:
    """Vertices for the features and the label; edges from the correlation pairs."""
    cols = list(features) + ([target] if target and target in df.columns else [])
    return Graph(feature_vertices(df, cols), feature_edges(pairs))


# ---------------------------------------------------------------------------------------
# instance graph
# ---------------------------------------------------------------------------------------

def instance_vertices(numbered: DataFrame, features: Sequence[str] = FEATURES,
                      target: str | None = TARGET) -> DataFrame:
    """One vertex per numbered row: id, type, target value (0 without a label), feature sum."""
    tv = col(target).cast("double") if target and target in numbered.columns else F.lit(0.0)
    return numbered.select(
        F.col("id"), F.lit("data_instance").alias("type"), tv.alias("target_value"),
        sum_of(list(features)).alias("feature_sum"),
    )


def _overlaps(x: np.ndarray, splits: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The interval of each value, and the first and last interval that its radius reaches."""
    return (np.searchsorted(splits, x, "right"), np.searchsorted(splits, x - radius, "right"),
            np.searchsorted(splits, x + radius, "left"))


def choose_splits(sample: np.ndarray, n_rows: int, radius: float, dims: Sequence[int],
                  max_copies: float = 64.0) -> dict[int, list[float]]:
    """Where to cut which features, as cut points by feature number.

    Cuts lie at quantiles. Each further cut leaves fewer candidate pairs but copies the rows
    near it to both of its sides. Starting from none, the cut that lowers the estimated work
    most is added until none does or a row would have more than ``max_copies`` copies. The
    estimates come from ``sample``; they decide the pace, never the result.
    """
    if len(sample) < 2:
        return {}
    pairs = sample[:500]

    def measure(d: int, parts: int):
        splits = np.unique(np.quantile(sample[:, d], np.arange(1, parts) / parts))
        _, first, last = _overlaps(sample[:, d], splits, radius)
        own, low, high = _overlaps(pairs[:, d], splits, radius)
        return splits, last - first + 1, (low[:, None] <= own) & (own <= high[:, None])

    chosen: dict[int, tuple] = {}
    best = _COPY_COST + n_rows / 2.0
    while True:
        options = []
        for d in dims:
            others = [m for k, m in chosen.items() if k != d]
            copies = np.prod([m[1] for m in others], axis=0) if others else 1.0
            meet = np.logical_and.reduce([m[2] for m in others]) if others else True
            for more in (1, 3):  # a single cut through a dense middle may not pay, several can
                found = measure(d, len(chosen[d][0]) + 1 + more if d in chosen else 1 + more)
                per_row = float(np.mean(copies * found[1]))
                work = _COPY_COST * per_row + float(np.mean(meet & found[2])) * n_rows / 2
                if per_row <= max_copies and len(found[0]):
                    options.append((work, d, found))
        if not options or min(o[0] for o in options) >= best:
            return {d: m[0].tolist() for d, m in chosen.items()}
        best, d, found = min(options, key=lambda o: o[:2])
        chosen[d] = found


def points(numbered: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """``k, id, x0, x1, ...`` of numbered rows whose features are all finite."""
    return numbered.where(all_finite(list(features))).select(
        F.col("row_num").alias("k"), "id", *[col(f).alias(f"x{i}") for i, f in enumerate(features)])


def similarity_edges(numbered: DataFrame, features: Sequence[str] = FEATURES,
                     min_similarity: float = 0.5, block_on: Sequence[str] | None = None,
                     reach: float = 1.0) -> DataFrame:
    """Edges between rows within Euclidean distance ``1/min_similarity - 1``.

    ``numbered`` needs ``row_num`` and ``id`` (see ``assign_row_ids``). For each pair of
    rows ``i < j`` (by ``row_num``) whose features are all finite and whose distance d
    satisfies ``1 / (1 + d) > min_similarity``, one edge ``id_i -> id_j`` with
    ``weight = 1/(1+d)`` and ``distance = d``. ``block_on`` names the features that may be
    cut into cells; by default all may.

    ``reach`` below 1 trades completeness for speed: rows are copied only to cells within
    ``reach * radius``, so a pair can be missed only when its two rows sit on opposite
    sides of a cut and farther apart than that. Every returned edge
    still passes the exact distance test.
    """
    features = list(features)
    pairs = close_pairs(points(numbered, features), None, len(features), min_similarity, block_on_index(features, block_on), reach)
    return pairs.select(F.col("a_id").alias("src"), F.col("b_id").alias("dst"),
                        F.lit("similarity").alias("relationship"), "weight", "distance")


def block_on_index(features: Sequence[str], block_on: Sequence[str] | None) -> list[int] | None:
    return None if block_on is None else [list(features).index(b) for b in block_on]


def _reached(x: Column, cuts: Sequence[float], limit: Column):
    """For a cell so far, the cells one feature longer that stay within ``limit``."""
    ends = [-math.inf, *cuts, math.inf]
    gaps = F.array(*[F.greatest(F.lit(low) - x, x - F.lit(high), F.lit(0.0)) for low, high in zip(ends, ends[1:])])

    def extend(so_far: Column) -> Column:
        longer = F.transform(gaps, lambda gap, i: F.struct(
            (so_far["cell"] * (len(cuts) + 1) + i).alias("cell"), (so_far["gap"] + gap * gap).alias("gap")))
        return F.filter(longer, lambda c: c["gap"] < limit)

    return extend


def cells_of(rows: DataFrame, n_features: int, min_similarity: float = 0.5, dims: Sequence[int] | None = None,
             reach: float = 1.0) -> tuple[Column, Column, bool]:
    """The cell in which a row lies, an array of all cells (field ``cell``) that its radius reaches,
    and whether there is more than one cell.

    Where to cut is planned on a sample of ``rows``.
    """
    radius = 1.0 / min_similarity - 1.0
    xs = [f"x{i}" for i in range(n_features)]
    n_rows = rows.count()
    # Chosen by key and put in order, so that reruns cut alike.
    some = rows.where(F.pmod(F.xxhash64("k"), F.lit(-(-n_rows // _SAMPLE_ROWS) or 1)) == 0).select("k", *xs).collect()
    sample = np.array([r[1:] for r in sorted(some)], float).reshape(-1, n_features)
    splits = choose_splits(sample, n_rows, radius * reach, range(n_features) if dims is None else dims)
    own = F.lit(0).cast("long")
    for d, cuts in splits.items():
        own = own * (len(cuts) + 1) + sum((F.col(f"x{d}") >= F.lit(c)).cast("long") for c in cuts)

    # The cells that a row's ball reaches, one feature at a time, as long as the squared gaps to
    # the intervals add up to less than the squared radius. The expression grows linearly with the
    # number of cuts.
    limit = F.lit((reach * radius) ** 2 * (1 + 1e-9))
    cells = F.array(F.struct(F.lit(0).cast("long").alias("cell"), F.lit(0.0).alias("gap")))
    for d, cuts in splits.items():
        cells = F.flatten(F.transform(cells, _reached(F.col(f"x{d}"), cuts, limit)))
    return own, cells, bool(splits)


def close_pairs(probe: DataFrame, build: DataFrame | None, n_features: int, min_similarity: float = 0.5,
                dims: Sequence[int] | None = None, reach: float = 1.0) -> DataFrame:
    """Pairs ``(a from probe, b from build)`` within the similarity radius, exactly.

    Both inputs have an integer ``k``, ``id`` and finite features ``x0..x{n-1}``. Without
    ``build``, pairs are among the rows of ``probe``, each once, with ``a.k < b.k``.
    Output: ``a_k, a_id, b_k, b_id, distance, weight``.
    """
    alone, build = build is None, probe if build is None else build
    xs = [f"x{i}" for i in range(n_features)]
    own, cells, cut = cells_of(build, n_features, min_similarity, dims, reach)
    b = build.select("k", "id", *xs, own.alias("cell"))
    if not alone:
        a = probe.select("k", "id", *xs, F.explode(cells).alias("to")).select("k", "id", *xs, "to.cell")
        return join_blocks(a, b, n_features, min_similarity)
    inside = join_blocks(b, None, n_features, min_similarity)
    if not cut:
        return inside
    # Two rows in different cells meet once, in the later cell.
    later = F.filter(F.transform(cells, lambda c: c["cell"]), lambda c: c > F.col("cell"))
    guests = b.withColumn("cell", F.explode(later))
    return inside.unionByName(join_blocks(guests, b, n_features, min_similarity, ordered=True))


def instance_graph(numbered: DataFrame, features: Sequence[str] = FEATURES,
                   target: str | None = TARGET, min_similarity: float = 0.5) -> Graph:
    """Vertices and similarity edges of numbered rows."""
    return Graph(instance_vertices(numbered, features, target),
                 similarity_edges(numbered, features, min_similarity))
