"""Communities: groups of vertices with many links inside and few to the rest.

The measure is modularity, the share of links inside communities less what chance would put
there. As in the Louvain method (Blondel and others, 2008), vertices move to the neighbouring
community that raises it most; then each community becomes one vertex, and the same starts again
on the smaller graph.

Here a round of moves is a few joins and sums over all vertices. Two neighbours that move at once
could swap places for ever, so each round lets a different half of the vertices move. A graph
that has shrunk to a bounded number of links is finished in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.operators.algorithms import keep
from tablegraph.operators.graph import Graph, undirected_edges
from tablegraph.session import tabulate


def _round(links: DataFrame, state: DataFrame, total: float, number: int) -> DataFrame:
    """One round of moves over ``state`` (``id, k, community``); adds whether each vertex moved.

    ``links`` holds both directions. ``k`` is the sum of a vertex's link weights, and ``total``
    that of all vertices. Joining a community gains the weight of the links to it, less the
    share that chance would give. Only links of vertices whose turn it is are looked at, and they
    are shuffled once, together with what is known of the communities at their other ends.
    """
    def turn(vertex: str) -> Column:
        return F.pmod(F.xxhash64(vertex, F.lit(number // 2)), F.lit(2)) == number % 2

    sizes = state.groupBy("community").agg(F.sum("k").alias("size"))
    known = state.join(sizes, "community")
    near = links.where(turn("src")).join(known.select(F.col("id").alias("dst"), F.col("community").alias("to"), "size"),
                                          "dst").select(F.col("src").alias("id"), "to", "size", "w")
    # The own community is an option too, also without a link to it; its row brings the vertex's weight.
    own = known.where(turn("id")).select("id", F.col("community").alias("to"), "size", F.lit(0.0).alias("w"), "k")
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    options = near.unionByName(own, allowMissingColumns=True).repartition(parts, "id").groupBy("id", "to").agg(
        F.sum("w").alias("w"), F.first("size").alias("size"), F.max("k").alias("own_k"))
    rated = options.withColumn("k", F.max("own_k").over(Window.partitionBy("id"))).withColumn("own", F.col("own_k").isNotNull())
    others = F.col("size") - F.when(F.col("own"), F.col("k")).otherwise(0.0)
    best = rated.withColumn("gain", F.round(F.col("w") - F.col("k") * others / total, 9)).groupBy("id").agg(
        F.first("k").alias("k"), F.max(F.when(F.col("own"), F.col("to"))).alias("community"),
        F.max(F.when(F.col("own"), F.col("gain"))).alias("stay"),
        F.max_by(F.struct("to", "gain"), F.struct("gain", "own", F.xxhash64("to"))).alias("best"))
    moves = F.col("best.gain") > F.col("stay")
    return best.select("id", "k", F.when(moves, F.col("best.to")).otherwise(F.col("community")).alias("community"),
                       moves.alias("moved")).unionByName(state.where(~turn("id")).withColumn("moved", F.lit(False)))


def _settle(links: DataFrame, vertices: DataFrame, total: float, calm: float, most_rounds: int) -> DataFrame:
    """Rounds of moves until two in a row move less than the share ``calm`` of all vertices."""
    state = vertices.withColumn("community", F.col("id"))
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = keep(links.repartition(parts, "dst"))
    count, quiet = vertices.count(), 0
    held.count()  # fills the cache, so that no round is planned to shuffle the links
    for number in range(most_rounds):
        state = tabulate(_round(held, state, total, number), "community-round")
        quiet = quiet + 1 if state.where("moved").count() <= calm * count else 0
        state = state.drop("moved")
        if quiet == 2:
            break
    held.unpersist()
    return state


def merge_small(weights: dict[int, float], near: dict[int, dict[int, float]]) -> dict[int, int]:
    """The same on plain dictionaries, vertex by vertex, until no move helps: ``id`` to community.

    ``weights`` are the vertices' link weights, ``near`` the links of each to others.
    """
    total = sum(weights.values())
    belongs = {v: v for v in weights}
    while True:
        place, size, moved, changed = {v: v for v in weights}, dict(weights), True, False
        while moved:
            moved = False
            for v, k in weights.items():
                old = place[v]
                size[old] -= k
                to: dict[int, float] = {old: 0.0}
                for u, w in near.get(v, {}).items():
                    to[place[u]] = to.get(place[u], 0.0) + w
                best = max(to, key=lambda c: (round(to[c] - k * size[c] / total, 9), c == old))
                size[best] += k
                if best != old:
                    place[v], moved, changed = best, True, True
        if not changed:
            return belongs
        belongs = {v: place[c] for v, c in belongs.items()}
        joined: dict[int, dict[int, float]] = {}
        for v, others in near.items():
            for u, w in others.items():
                a, b = place[v], place[u]
                if a != b:
                    joined.setdefault(a, {})[b] = joined.get(a, {}).get(b, 0.0) + w
        near, weights = joined, {c: size[c] for c in set(place.values())}


def _finish(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """``id, community`` of a graph that fits one task."""
    rows = vertices.select("id", F.lit(None).cast(vertices.schema["id"].dataType).alias("dst"), F.col("k").alias("w"))
    kind = vertices.schema["id"].dataType.simpleString()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, near = {}, {}
        for batch in batches:
            for a, b, w in zip(*(c.to_pylist() for c in batch.columns)):
                if b is None:
                    weights[a] = w
                else:
                    near.setdefault(a, {})[b] = w
        if weights:
            found = merge_small(dict(sorted(weights.items())), near)
            yield pa.RecordBatch.from_arrays([pa.array(found, batch.schema.field(0).type),
                                              pa.array(found.values(), batch.schema.field(0).type)], ["id", "community"])

    return rows.unionByName(links.select(F.col("src").alias("id"), "dst", "w")).coalesce(1).mapInArrow(
        merge, f"id {kind}, community {kind}")


def communities(graph: Graph, one_task: int = 200_000, calm: float = 0.01, most_rounds: int = 30) -> DataFrame:
    """``id, community`` of every vertex; a community is named by its smallest id.

    Links are distinct pairs of different vertices, whatever their direction; weights do not
    count. A vertex without links is alone. Communities never reach beyond a connected component.
    The first moves always run over the whole cluster; a contracted graph with up to
    ``one_task`` links is finished in one task. ``calm`` and ``most_rounds`` end the rounds on one
    level: what they leave undone, the next levels can still merge.
    """
    pairs = undirected_edges(graph.edges).select("a", "b")
    links = tabulate(pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("src"), F.col("b").alias("dst")), F.struct(F.col("b").alias("src"), F.col("a").alias("dst")))),
        F.lit(1.0).alias("w")).select("src", "dst", "w"), "community-links")
    total = float(links.count())
    vertices = links.groupBy(F.col("src").alias("id")).agg(F.sum("w").alias("k"))
    belongs = vertices.select("id", F.col("id").alias("community"))
    while True:
        state = _settle(links, vertices, total, calm, most_rounds)
        place = state.select(F.col("id").alias("community"), F.col("community").alias("next"))
        belongs = tabulate(belongs.join(place, "community").select("id", F.col("next").alias("community")), "communities")
        new = state.groupBy(F.col("community").alias("id")).agg(F.sum("k").alias("k"))
        shrunk = tabulate(new, "community-vertices")
        merged = links.join(place.toDF("src", "a"), "src").join(place.toDF("dst", "b"), "dst").where("a != b").groupBy(
            F.col("a").alias("src"), F.col("b").alias("dst")).agg(F.sum("w").alias("w"))
        links = tabulate(merged, "community-links")
        if links.count() <= one_task:
            last = _finish(links, shrunk).select(F.col("id").alias("community"), F.col("community").alias("next"))
            belongs = belongs.join(last, "community").select("id", F.col("next").alias("community"))
            break
        if state.where("id != community").isEmpty():
            break
        vertices = shrunk
    names = belongs.groupBy("community").agg(F.min("id").alias("name"))
    named = belongs.join(names, "community").select("id", F.col("name").alias("community"))
    return graph.vertices.select("id").join(named, "id", "left").select("id", F.coalesce("community", "id").alias("community"))


def modularity(graph: Graph, found: DataFrame) -> DataFrame:
    """One row, ``modularity``, of the communities in ``found`` (``id, community``); 0 without links."""
    ends = undirected_edges(graph.edges).join(found.toDF("a", "ca"), "a").join(found.toDF("b", "cb"), "b")
    sums = ends.select(F.inline(F.array(*[F.struct(F.col(c).alias("c"), (F.col("ca") == F.col("cb")).alias("inside"))
                                          for c in ("ca", "cb")]))).groupBy("c").agg(
        F.count(F.lit(1)).cast("double").alias("degrees"), (F.count_if("inside") / 2).alias("links"))
    total = sums.agg(F.sum("degrees").alias("total"))
    share = F.col("degrees") / F.col("total")
    return sums.crossJoin(total).agg(F.coalesce(F.sum(2 * F.col("links") / F.col("total") - share * share), F.lit(0.0)).alias(
        "modularity"))
