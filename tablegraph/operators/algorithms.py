"""Graph algorithms written as DataFrame joins and aggregations.

They accept any ``Graph`` (integer or string ids) and count edge rows, so repeated rows
and self-loops weigh as often as they occur unless an algorithm says otherwise.

* Degrees are grouped counts; Spark pre-aggregates them map-side, so a hub is not a hot
  task.
* PageRank is a loop of one join (ranks to edge rows, on the source) and one grouped sum
  (on the destination). Parallel edge rows are folded into one weighted row first.
* Connected components alternate large-star and small-star steps, whose number grows
  with the logarithm of the path lengths, not with the diameter.
* Triangles orient every undirected edge from its lower-degree end to its higher-degree
  end and intersect the lists of the two ends. No list is longer than about the square root
  of twice the edge count, so hubs do not produce quadratic work.

Loops write their state to a round folder (see ``tablegraph.operators.iteration``)
every few rounds, which keeps plans flat and lets a stopped job resume.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.operators.graph import Graph
from tablegraph.operators.iteration import RoundStore
from tablegraph.session import materialize, scratch_path, tabulate



def keep(df: DataFrame) -> DataFrame:
    """Cache a loop-invariant table. Unlike a checkpoint, the cache keeps the table's
    partitioning, so joins against it in every round need no shuffle of it; a lost block
    is recomputed from its short lineage."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


# ---------------------------------------------------------------------------------------
# degrees
# ---------------------------------------------------------------------------------------


def in_degrees(graph: Graph) -> DataFrame:
    return graph.edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("inDegree"))


def out_degrees(graph: Graph) -> DataFrame:
    return graph.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("outDegree"))


def degrees(graph: Graph) -> DataFrame:
    """Edge rows touching each vertex; a self-loop counts twice. Isolated vertices absent."""
    ends = graph.edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def all_degrees(graph: Graph, keys: Sequence[str] = ()) -> DataFrame:
    """``degree``, ``inDegree`` and ``outDegree`` in one grouped count."""
    keys = list(keys)
    ends = graph.edges.select(*keys, F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
    )))
    return ends.groupBy(*keys, "id").agg(
        F.count(F.lit(1)).alias("degree"),
        F.sum("i").cast("bigint").alias("inDegree"),
        F.sum("o").cast("bigint").alias("outDegree"),
    )


# ---------------------------------------------------------------------------------------
# PageRank
# ---------------------------------------------------------------------------------------


def transition_edges(graph: Graph) -> DataFrame:
    """Each edge row with ``transition = 1 / out(src)``, out counting edge rows."""
    out = out_degrees(graph).withColumnRenamed("id", "src")
    return graph.edges.join(out, on="src", how="inner").withColumn(
        "transition", F.lit(1.0) / F.col("outDegree")
    ).drop("outDegree")


def _weighted_links(graph: Graph, keys: list[str]) -> DataFrame:
    e = graph.edges.select(*keys, "src", "dst")
    out = e.groupBy(*keys, "src").agg(F.count(F.lit(1)).alias("out"))
    folded = e.groupBy(*keys, "src", "dst").agg(F.count(F.lit(1)).alias("m"))
    return folded.join(out, on=keys + ["src"]).select(
        *keys, "src", "dst", (F.col("m") / F.col("out")).alias("w")
    )


def _rank_step(links: DataFrame, ranks: DataFrame, keys: list[str], reset: float,
               salts: int, with_old: bool = False) -> DataFrame:
    """One round; it reads the previous ranks exactly once.

    ``links`` holds the weighted links plus one zero-weight self-link per vertex. The
    self-link keeps every vertex in the output and carries its previous rank (``old``)
    and hub flag. Links leaving a hub are spread over ``salts`` buckets by destination,
    and a hub's rank row is copied to each bucket, so no task holds a hub's whole
    out-list; every other source uses bucket 0. The only shuffle of the round is the
    map-side-combined sum by destination. Without hubs ``salts`` is 0, and ranks are already
    where the next round's links are.
    """
    r = ranks.select(*keys, F.col("id").alias("src"), "pagerank", "is_hub")
    if salts:
        spread = F.when(F.col("is_hub"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
        r = r.withColumn("salt", F.explode(spread))
    contrib = links.join(r.drop("is_hub"), on=keys + ["src"] + (["salt"] if salts else [])).select(
        *keys, F.col("dst").alias("id"), (F.col("pagerank") * F.col("w")).alias("c"),
        F.when(F.col("self"), F.col("pagerank")).alias("old"),
        F.when(F.col("self"), F.col("is_hub")).alias("hub"))
    new = contrib.groupBy(*keys, "id").agg(
        (F.lit(reset) + F.lit(1.0 - reset) * F.sum("c")).alias("pagerank"),
        F.max("old").alias("old"), F.max("hub").alias("is_hub"))
    if with_old:
        return new.select(*keys, "id", "pagerank", "is_hub",
                          F.abs(F.col("pagerank") - F.col("old")).alias("delta"))
    return new.select(*keys, "id", "pagerank", "is_hub")


def _prepare_links(links: DataFrame, vertices: DataFrame, keys: list[str], parts: int,
                   hub_out: int | None) -> tuple[DataFrame, DataFrame, int]:
    """Links with self-links, hub flags and salt buckets (cached, partitioned by source
    and bucket), the vertices with their hub flag, and the number of buckets (0 without hubs).
    A hub has at least ``hub_out`` distinct out-links. The list of hubs is written as a table,
    so that Spark knows its size when it plans the joins."""
    hubs, salts = None, 0
    if hub_out:
        out = links.groupBy(*keys, "src").agg(F.count(F.lit(1)).alias("__n"))
        hubs = tabulate(out.where(F.col("__n") >= hub_out).select(*keys, "src", F.lit(True).alias("is_hub")), "hubs")
        salts = 0 if hubs.isEmpty() else parts
    if salts:
        flagged = vertices.join(hubs.withColumnRenamed("src", "id"), on=keys + ["id"], how="left")
        plain = links.join(hubs, on=keys + ["src"], how="left")
    else:
        flagged, plain = (df.withColumn("is_hub", F.lit(False)) for df in (vertices, links))
    is_hub = F.coalesce(F.col("is_hub"), F.lit(False)).alias("is_hub")
    flagged = flagged.select(*keys, "id", is_hub)
    src_flag = flagged.withColumnRenamed("id", "src")
    plain = plain.select(*keys, "src", "dst", "w", F.lit(False).alias("self"), is_hub)
    plain = plain.withColumn("salt", F.when(F.col("is_hub"), F.pmod(F.xxhash64("dst"), F.lit(max(salts, 1))))
                             .otherwise(F.lit(0)).cast("int"))
    self_links = src_flag.select(*keys, "src", F.col("src").alias("dst"), F.lit(0.0).alias("w"),
                                 F.lit(True).alias("self"), "is_hub", F.lit(0).alias("salt"))
    all_links = keep(plain.unionByName(self_links).repartition(parts, *keys, "src", *(["salt"] if salts else [])))
    return all_links, flagged, salts


def rank_store(graph: Graph, vertices: DataFrame, kind: str, reset: float, state_dir: str | None) -> RoundStore:
    """Saved rounds in ``state_dir``, or in a new folder, which nothing can be resumed from.

    What ranks in ``state_dir`` belong to is kept there: settings, vertex count and a digest of
    the links.
    """
    spark = vertices.sparkSession
    if not state_dir:
        return RoundStore(spark, scratch_path(spark, "pagerank"))
    store = RoundStore(spark, state_dir)
    edges, digest = _links_digest(graph.edges.select("src", "dst"))
    store.check_meta({"kind": kind, "reset": float(reset), "vertices": vertices.count(), "edges": edges,
                      "digest": digest})
    return store


def scale_ranks(ranks: DataFrame, keys: list[str]) -> DataFrame:
    total = ranks.groupBy(*keys).agg(F.sum("pagerank").alias("__t"), F.count(F.lit(1)).alias("__n"))
    joined = ranks.join(total, on=keys, how="inner") if keys else ranks.crossJoin(F.broadcast(total))
    return joined.withColumn(
        "pagerank", F.col("pagerank") * F.col("__n") / F.col("__t")
    ).drop("__t", "__n")


def pagerank(graph: Graph, rounds: int = 20, reset: float = 0.15, keys: Sequence[str] = (),
             state_dir: str | None = None, save_every: int | None = 10,
             hub_out: int | None = 100_000) -> DataFrame:
    """Fixed-round, unweighted PageRank: ``(keys..., id, pagerank)``.

    Every vertex starts at 1; each round ``r(v) = reset + (1-reset) * sum r(u)/out(u)``
    over edge rows ``u -> v``; a vertex without outgoing rows passes nothing on. At the
    end ranks are scaled so they sum to the vertex count (per ``keys`` group, when given:
    then each group is its own graph). With ``save_every``, ranks are written to
    ``state_dir`` (a new folder by default) every that many rounds; calling again with the
    same ``state_dir`` resumes from the last saved round. ``save_every=None`` keeps the
    loop lazy, which suits small graphs. Sources with at least ``hub_out`` distinct
    out-links are handled as hubs (see ``_rank_step``).
    """
    keys = list(keys)
    spark = graph.vertices.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links, vertices, salts = _prepare_links(_weighted_links(graph, keys), graph.vertices.select(*keys, "id"),
                                            keys, parts, hub_out)
    start, ranks = 0, vertices.select(*keys, "id", F.lit(1.0).alias("pagerank"), "is_hub")
    store = None
    if save_every:
        store = rank_store(graph, vertices, "pagerank", reset, state_dir)
        start = store.latest(rounds)
        if start:
            ranks = store.load(start)
        links.count()  # fills the cache, so that no round is planned to shuffle the links
    for r in range(start + 1, rounds + 1):
        ranks = _rank_step(links, ranks, keys, reset, salts)
        if store is not None and (r % save_every == 0 or r == rounds):
            ranks = store.save(ranks, r)
    if store is not None:
        links.unpersist()
    return scale_ranks(ranks.select(*keys, "id", "pagerank"), keys)


def pagerank_small(graph: Graph, rounds: int = 10, reset: float = 0.15,
                   keys: Sequence[str] = ()) -> DataFrame:
    """PageRank of graphs whose size is bounded by construction, one grouped step.

    For graphs such as a table's column graph (one vertex per column, so at most a few
    hundred edge rows however many rows the table has), a loop of joins spends its time
    on job overhead. Here each graph -- the whole graph, or each ``keys`` group -- is
    one group of ``applyInPandas``, ranked by a short dense power iteration with the same
    update and final scaling as ``pagerank``. Only use it when every graph is small:
    the whole graph is held by one task.
    """
    keys = list(keys)
    v = graph.vertices.select(*keys, F.col("id").alias("a"), F.lit(None).cast(
        graph.vertices.schema["id"].dataType).alias("b"))
    e = graph.edges.select(*keys, F.col("src").alias("a"), F.col("dst").alias("b"))
    both = v.withColumn("edge", F.lit(False)).unionByName(e.withColumn("edge", F.lit(True)))
    id_type = graph.vertices.schema["id"].dataType.simpleString()
    key_fields = [f"{k} {graph.vertices.schema[k].dataType.simpleString()}" for k in keys]
    schema = ", ".join(key_fields + [f"id {id_type}", "pagerank double"])

    def rank(pdf):
        import numpy as np
        import pandas as pd

        verts = pdf.loc[~pdf["edge"], "a"].tolist()
        pos = {x: i for i, x in enumerate(verts)}
        n = len(verts)
        ed = pdf.loc[pdf["edge"]]
        src = np.array([pos[x] for x in ed["a"]], dtype=np.int64)
        dst = np.array([pos[x] for x in ed["b"]], dtype=np.int64)
        out = np.bincount(src, minlength=n).astype(float)
        r = np.ones(n)
        for _ in range(rounds):
            c = np.zeros(n)
            if len(src):
                np.add.at(c, dst, r[src] / out[src])
            r = reset + (1.0 - reset) * c
        if n:
            r = r * n / r.sum()
        res = pd.DataFrame({"id": verts, "pagerank": r})
        for k in keys:
            res.insert(len(res.columns) - 2, k, pdf[k].iloc[0])
        return res[keys + ["id", "pagerank"]]

    grouped = both.groupBy(*keys) if keys else both.groupBy(F.lit(0).alias("__g"))
    return grouped.applyInPandas(rank, schema)


def _rank_blocks(graph: Graph, most: int, hub_out: int | None) -> tuple[int, DataFrame, DataFrame, DataFrame]:
    """The number of blocks of about ``most`` vertices, the vertices with their block, place and
    out-degree, and what each block sends to others and receives from them.

    Two blocks exchange one value for each place in the second to which the first has an edge, or
    for each hub in the first. Both sides know these values by the same ``slot``, so in a round only
    the values travel, in its order.
    """
    n_blocks = -(-graph.vertices.count() // most) or 1
    block = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
    out = out_degrees(graph)
    vertices = tabulate(graph.vertices.select("id").distinct().join(out, "id", "left").select(
        "id", block.alias("block"), (F.row_number().over(Window.partitionBy(block).orderBy("id")) - 1).alias("place"),
        F.coalesce("outDegree", F.lit(0)).alias("out")), "rank-places")
    start = vertices.select(F.col("id").alias("src"), F.col("block").alias("a"), F.col("place").alias("i"), "out")
    end = vertices.select(F.col("id").alias("dst"), F.col("block").alias("b"), F.col("place").alias("j"))
    links = tabulate(graph.edges.select("src", "dst").join(start, "src").join(end, "dst").select(
        "a", "i", "b", "j", (F.col("out") >= hub_out if hub_out else F.lit(False)).alias("hub")), "rank-links")

    def slot(other: str) -> Column:
        key = F.when(F.col("hub"), F.col("i") + F.lit(1 << 31)).otherwise(F.col("j"))
        return (F.col(other) * F.lit(1 << 32) + key).alias("slot")

    # A repeated edge counts each time, on the side that keeps the edges.
    sent = links.select(F.col("a").alias("block"), slot("b"), F.col("i").alias("place"), "hub")
    got = links.select(F.col("b").alias("block"), slot("a"), F.col("j").alias("place"), "hub")
    sent, got = (df.where(full).unionByName(df.where(~full).distinct()).drop("hub")
                 for df, full in ((sent, ~F.col("hub")), (got, F.col("hub"))))
    return n_blocks, vertices, sent, got


def _packed_links(links: pa.Table) -> pa.Table:
    slots, slot = np.unique(links.column("slot").to_numpy(), return_inverse=True)
    others, counts = np.unique(slots >> 32, return_counts=True)
    return pa.table({"block": links.column("block")[:1], **{name: pa.array([x.astype(np.int32).tobytes()]) for name, x in (
        ("place", links.column("place").to_numpy()), ("slot", slot), ("others", others), ("counts", counts))}})


def _packed_degrees(vertices: pa.Table) -> pa.Table:
    out = vertices.sort_by("place").column("out").to_numpy()
    return pa.table({"block": vertices.column("block")[:1], "out": pa.array([out.astype(np.int32).tobytes()])})


def _send(block: int, out: np.ndarray, links: tuple, ranks: np.ndarray, change: np.ndarray | None):
    """For each other block the values it needs: whole ones, or how much they changed."""
    place, slot, others, counts = links
    share = (ranks if change is None else change) / np.maximum(out, 1)
    values = np.bincount(slot, share[place], counts.sum()).astype(np.float64 if change is None else np.float32)
    for other, part in zip(others.tolist(), np.split(values, np.cumsum(counts)[:-1])):
        yield other, (block, part)


def _receive(ranks: np.ndarray, whole: bool, links: tuple | None, messages: list, reset: float) -> tuple:
    """The new ranks, and how much they changed."""
    total = np.zeros(len(ranks))
    if links:
        place, slot, _, _ = links
        values = np.concatenate([part for _, part in sorted(messages, key=lambda m: m[0])]).astype(np.float64)
        total = np.bincount(place, values[slot], len(ranks))
    change = (1.0 - reset) * total + (reset - ranks if whole else 0.0)
    return ranks + change, change


def pagerank_until_converged(graph: Graph, tol: float = 1e-7, max_rounds: int = 500,
                             reset: float = 0.15, state_dir: str | None = None,
                             hub_out: int | None = 100_000, save_every: int = 10, most: int = 100_000) -> DataFrame:
    """PageRank repeated until no rank moves by more than ``tol`` in a round.

    Returns ``id, pagerank, rounds`` (scaled to sum to the vertex count). Vertices are dealt into
    blocks of about ``most``, which keep their ranks and links in the cache, and a round only sends
    values between blocks, without ids. Ranks are written to ``state_dir`` every ``save_every``
    rounds, and a stopped run resumes from there. The round after that sends whole values in double
    precision; the others send changes in single precision, whose rounding is too small to matter
    and does not add up beyond the next whole round. Sources with at least ``hub_out`` outgoing rows
    are sent to where their edges end; the values of all others are added up before they are sent.
    """
    spark = graph.vertices.sparkSession
    n_blocks, vertices, sent, got = _rank_blocks(graph, most, hub_out)
    store = rank_store(graph, vertices, f"pagerank in blocks of {most} until {tol}", reset, state_dir)

    def by_block(df: DataFrame, kind: type = np.int32) -> RDD:
        return df.rdd.map(lambda row: (row[0], tuple(np.frombuffer(x, kind) for x in row[1:]))).partitionBy(n_blocks)

    packed = "block int, place binary, slot binary, others binary, counts binary"
    degrees = by_block(vertices.groupBy("block").applyInArrow(_packed_degrees, "block int, out binary"))
    senders = degrees.join(by_block(sent.groupBy("block").applyInArrow(_packed_links, packed)), n_blocks).persist(
        StorageLevel.MEMORY_AND_DISK)
    receivers = by_block(got.groupBy("block").applyInArrow(_packed_links, packed)).persist(StorageLevel.MEMORY_AND_DISK)

    def load(r: int) -> RDD:
        return by_block(store.load(r).select("block", "ranks"), np.float64).mapValues(lambda x: (x[0], None))

    def save(ranks: RDD, r: int) -> None:
        rows = ranks.map(lambda x: (x[0], x[1][0].tobytes(), float(np.abs(x[1][1]).max())))
        store.save(spark.createDataFrame(rows, "block int, ranks binary, delta double"), r)

    def step(ranks: RDD, whole: bool) -> RDD:
        messages = senders.join(ranks, n_blocks).flatMap(
            lambda x: _send(x[0], x[1][0][0][0], x[1][0][1], *x[1][1])).partitionBy(n_blocks)
        return ranks.cogroup(receivers, n_blocks).cogroup(messages, n_blocks).mapValues(
            lambda x: _receive(list(list(x[0])[0][0])[0][0], whole, next(iter(list(x[0])[0][1]), None), list(x[1]), reset))

    r = saved = store.latest(max_rounds)
    if r:
        ranks, delta = load(r), store.load(r).agg(F.max("delta")).first()[0] or 0.0
    else:
        ranks, delta = degrees.mapValues(lambda x: (np.ones(len(x[0])), None)), None
    held = []
    while r < max_rounds and (delta is None or delta > tol):
        ranks = step(ranks, r == saved).persist(StorageLevel.MEMORY_AND_DISK)
        r += 1
        delta = ranks.map(lambda x: float(np.abs(x[1][1]).max())).fold(0.0, max)
        held.append(ranks)
        if r - saved == save_every or r == max_rounds or delta <= tol:
            save(ranks, r)
            store.drop(saved)
            ranks, saved = load(r), r
        # The last round is kept until the next one has been made from it.
        for old in held[:-1] if r != saved else held:
            old.unpersist()
        held = held[-1:] if r != saved else []
    for df in (senders, receivers):
        df.unpersist()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ranks in zip(batch.column("block").to_pylist(), batch.column("ranks")):
                values = np.frombuffer(ranks.as_buffer(), np.float64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), block, np.int32)), pa.array(
                    np.arange(len(values), dtype=np.int32)), pa.array(values)], ["block", "place", "pagerank"])

    found = (store.load(r).select("block", "ranks").mapInArrow(spread, "block int, place int, pagerank double") if r
             else vertices.select("block", "place", F.lit(1.0).alias("pagerank")))
    return scale_ranks(vertices.join(found, ["block", "place"]).select("id", "pagerank"), []).withColumn("rounds", F.lit(r))


# ---------------------------------------------------------------------------------------
# connected components
# ---------------------------------------------------------------------------------------


def _star_round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over distinct links ``hi > lo``.

    The large star hangs each link's upper end on the smallest neighbour of its lower end;
    the small star then hangs everything below a vertex on that vertex's smallest link.
    Either step turns one link into one link, so the table never grows. The minima are
    pre-aggregated before their shuffle and hold one row per vertex; a hub's links stay on
    the side of the join that adaptive execution can split.
    """
    ends = links.select(F.inline(F.array(
        F.struct(F.col("hi").alias("u"), F.col("lo").alias("v")),
        F.struct(F.col("lo").alias("u"), F.col("hi").alias("v")))))
    least_near = ends.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("lo"), F.least("u", "m").alias("m"))
    large = links.join(least_near, "lo").select("hi", F.col("m").alias("lo"))
    lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
    small = large.join(lowest, "hi").select(
        F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo")).alias("hi"),
        F.col("m").alias("lo"))
    return small.distinct()


def _links_digest(links: DataFrame) -> tuple[int, str]:
    """Row count and an order-independent sum of row hashes: equal for equal tables."""
    row = links.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64(*links.columns).cast("decimal(38,0)")).alias("h")).first()
    return int(row["n"]), str(row["h"])


def component_roots(pairs: DataFrame, state_dir: str | None = None) -> DataFrame:
    """``id, component`` for every id in the two columns of ``pairs``: the smallest id that
    can be reached over the pairs, ignoring direction.

    Alternating star steps (Kiveris and others, 2014) until the links stop changing. The
    rounds needed grow with the logarithm of the longest path, whatever the order of the
    ids along it, and there is no limit on them. Each round is written to ``state_dir``;
    the round before it is deleted if this run wrote it.
    """
    spark = pairs.sparkSession
    a, b = (F.col(f"`{c}`") for c in pairs.columns[:2])
    first = pairs.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()
    store = RoundStore(spark, state_dir or scratch_path(spark, "components"))
    start = 0
    if state_dir:
        n, digest = _links_digest(pairs)
        store.check_meta({"kind": "components", "pairs": n, "digest": digest})
        start = store.latest()
    links = store.load(start) if start else store.save(first, start := 1)
    digest, before = _links_digest(links), None
    while digest != before:
        start, before = start + 1, digest
        links = store.save(_star_round(links), start)
        digest = _links_digest(links)
        store.drop(start - 1)
    roots = links.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("id"), F.col("lo").alias("component")).unionByName(roots)


def connected_components(graph: Graph, state_dir: str | None = None) -> DataFrame:
    """``id, component``: the smallest vertex id reachable ignoring direction.

    A run started again on the same ``state_dir`` resumes from its last whole round.
    """
    roots = component_roots(graph.edges.select("src", "dst"), state_dir)
    return graph.vertices.select("id").join(roots, on="id", how="left").select(
        "id", F.coalesce("component", "id").alias("component"))


def component_sizes(graph: Graph, components: DataFrame) -> DataFrame:
    """Per component: its vertices and the edge rows with both ends in it."""
    nv = components.groupBy("component").agg(F.count(F.lit(1)).alias("n_vertices"))
    ne = graph.edges.select("src").join(
        components.withColumnRenamed("id", "src"), on="src"
    ).groupBy("component").agg(F.count(F.lit(1)).alias("n_edges"))
    return nv.join(ne, on="component", how="left").select(
        "component", "n_vertices", F.coalesce(F.col("n_edges"), F.lit(0)).cast("bigint").alias("n_edges")
    )


# ---------------------------------------------------------------------------------------
# triangles
# ---------------------------------------------------------------------------------------


def _simple_edges(graph: Graph) -> DataFrame:
    return graph.edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).distinct()


def _oriented(simple: DataFrame) -> DataFrame:
    """Each link as ``u, v``, from the end with fewer links to the one with more."""
    deg = simple.select(F.explode(F.array("a", "b")).alias("x")).groupBy("x").agg(
        F.count(F.lit(1)).alias("d"))
    da = deg.select(F.col("x").alias("a"), F.col("d").alias("da"))
    db = deg.select(F.col("x").alias("b"), F.col("d").alias("db"))
    e = simple.join(da, on="a").join(db, on="b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    return e.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"),
    )


def _shared_neighbours(simple: DataFrame) -> DataFrame:
    """``u, v, shared`` for each link: the vertices that both of its ends point to, each closing
    a triangle that shows nowhere else.

    Links point to the end with more links, so no list is longer than about the square root of
    twice the links, and those of hubs are short. A link travels with the list of its later end;
    the open pairs of links that a join would make of these lists never exist as rows.
    """
    oriented = tabulate(_oriented(simple), "oriented-links")
    lists = tabulate(oriented.groupBy("u").agg(F.collect_list("v").alias("near")), "neighbour-lists")
    later = oriented.join(lists.select(F.col("u").alias("v"), F.col("near").alias("others")), "v")
    return later.join(lists, "u").select("u", "v", F.array_intersect("near", "others").alias("shared")).where(
        F.size("shared") > 0)


def triangle_count(graph: Graph) -> DataFrame:
    """``id, count``: triangles through each vertex, direction, repeats and loops ignored."""
    found = _shared_neighbours(_simple_edges(graph))
    n = F.size("shared").cast("long").alias("n")
    corners = F.concat(F.array(F.struct(F.col("u").alias("id"), n), F.struct(F.col("v").alias("id"), n)),
                       F.transform("shared", lambda w: F.struct(w.alias("id"), F.lit(1).cast("long").alias("n"))))
    per = found.select(F.inline(corners)).groupBy("id").agg(F.sum("n").alias("n"))
    return graph.vertices.select("id").join(per, on="id", how="left").select(
        "id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"))


def total_triangles(graph: Graph) -> DataFrame:
    """One row, ``num_triangles``: the number of distinct triangles."""
    return _shared_neighbours(_simple_edges(graph)).agg(
        F.coalesce(F.sum(F.size("shared")), F.lit(0)).cast("double").alias("num_triangles"))


def _closed(oriented: DataFrame, simple: DataFrame, part: float = 1.0, seed: int = 42) -> DataFrame:
    """Pairs of links from one vertex whose ends are linked: every triangle once, as
    ``(u, v1, v2)``. With ``part`` below 1, only that share of the pairs is looked up."""
    e1 = oriented.select("u", F.col("v").alias("v1"))
    e2 = oriented.select("u", F.col("v").alias("v2"))
    wedges = e1.join(e2, on="u").where(F.col("v1") < F.col("v2"))
    if part < 1:
        wedges = wedges.where(F.pmod(F.xxhash64("u", "v1", "v2", F.lit(seed)), F.lit(1 << 40)) < int(part * (1 << 40)))
    return wedges.join(
        simple.select(F.col("a").alias("v1"), F.col("b").alias("v2")), on=["v1", "v2"], how="left_semi"
    ).select("u", "v1", "v2")


def approx_triangle_total(graph: Graph, error: float = 0.05, seed: int = 42) -> DataFrame:
    """One row, ``num_triangles``: an estimate within ``error`` of the total, relative.

    Every triangle shows once as a pair of links that leave its lowest-ranked vertex. A seeded
    hash samples such pairs before they are looked up, and the closed ones are scaled up. The
    estimate's spread depends only on how many closed pairs were seen, so the sample grows
    until there are enough for four standard deviations within ``error``, or until it holds
    all pairs. The same rule holds for every graph.
    """
    simple = materialize(_simple_edges(graph))
    oriented = materialize(_oriented(simple))
    enough = (4 / error) ** 2
    pairs = oriented.groupBy("u").agg(F.count(F.lit(1)).cast("double").alias("d")).agg(
        F.sum(F.col("d") * (F.col("d") - 1) / 2)).first()[0] or 0.0
    part = min(1.0, 2 * enough / max(pairs, 1.0))
    while True:
        closed = _closed(oriented, simple, part, seed).count()
        if closed >= enough or part >= 1:
            return graph.vertices.sparkSession.createDataFrame([(closed / part,)], "num_triangles double")
        part = min(1.0, part * min(100.0, 1.5 * enough / max(closed, 1)))


def local_clustering(graph: Graph) -> DataFrame:
    """``id, triangles, neighbours, clustering = 2t / (d(d-1))`` (0 when d < 2)."""
    simple = _simple_edges(graph)
    nbrs = simple.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("d"))
    tri = triangle_count(graph)
    d = F.coalesce(F.col("d"), F.lit(0))
    return tri.join(nbrs, on="id", how="left").select(
        "id", F.col("count").alias("triangles"), d.cast("bigint").alias("neighbours"),
        F.when(d < 2, F.lit(0.0)).otherwise(
            F.lit(2.0) * F.col("count") / (d.cast("double") * (d - 1))).alias("clustering"),
    )


# ---------------------------------------------------------------------------------------
# core numbers
# ---------------------------------------------------------------------------------------


def core_numbers(graph: Graph) -> DataFrame:
    """``id, core``: the largest k for which a vertex is in a set where each is linked to k others of it.

    Every vertex starts with its number of neighbours. In each round it takes the largest h for
    which h neighbours have at least h, until nothing changes; what remains are the core numbers
    (Lü and others, 2016). Neighbours are counted by value, so a hub has few rows. A change moves one link a round: dense graphs need few rounds, a long chain
    about half its length. Direction, repeats, self-loops and weights do not count.
    """
    simple = _simple_edges(graph)
    parts = int(graph.vertices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = keep(simple.select(F.inline(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other")),
                                               F.struct(F.col("b").alias("id"), F.col("a").alias("other"))))))
    cores = tabulate(both.groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("core"), F.lit(True).alias("changed")),
                     "cores")
    # A vertex is linked to itself too, which brings its own value along without a second join.
    links = keep(both.unionByName(cores.select("id", F.col("id").alias("other"))).repartition(parts, "other"))
    own = F.col("id") == F.col("other")
    above = Window.partitionBy("id").orderBy(F.desc("value"))
    while not cores.where("changed").isEmpty():
        # The values go to where the links are, and never through the driver, however small they are.
        known = cores.select(F.col("id").alias("other"), F.col("core").alias("value")).hint("shuffle_hash")
        values = links.join(known, "other").groupBy("id", "value").agg(
            F.count_if(~own).alias("n"), F.max(F.when(own, F.col("value"))).alias("core"))
        reached = values.withColumn("n", F.sum("n").over(above)).groupBy("id").agg(
            F.max(F.least("value", "n")).cast("int").alias("new"), F.max("core").alias("core"))
        cores = tabulate(reached.select("id", F.col("new").alias("core"), (F.col("new") != F.col("core")).alias("changed")),
                         "cores")
    both.unpersist()
    links.unpersist()
    return graph.vertices.select("id").join(cores, "id", "left").select("id", F.coalesce("core", F.lit(0)).alias("core"))


# ---------------------------------------------------------------------------------------
# neighbour counts
# ---------------------------------------------------------------------------------------


def approx_distinct_neighbours(graph: Graph, exact_up_to: int = 100, rsd: float = 0.01) -> DataFrame:
    """``id, neighbours``: distinct other vertices joined to each vertex, estimated.

    Only vertices with many edge rows are estimated, with HyperLogLog++ (relative error ``rsd``),
    as a sketch takes far more room than a few neighbours. All others, and those whose estimate
    could be at most ``exact_up_to`` (with a wide margin), are counted exactly, so hubs never go
    through an exact distinct.
    """
    pairs = graph.edges.where(F.col("src") != F.col("dst")).select(
        F.inline(F.array(
            F.struct(F.col("src").alias("id"), F.col("dst").alias("n")),
            F.struct(F.col("dst").alias("id"), F.col("src").alias("n")),
        ))
    )
    pairs = materialize(pairs)
    margin = 2 * exact_up_to + 10
    busy = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > margin).select("id")
    big = tabulate(pairs.join(busy, "id", "left_semi").groupBy("id").agg(
        F.approx_count_distinct("n", rsd).alias("neighbours")).where(F.col("neighbours") > margin), "hub-neighbours")
    exact = pairs.join(big, "id", "left_anti").distinct().groupBy("id").agg(F.count(F.lit(1)).alias("neighbours"))
    return exact.unionByName(big).select("id", F.col("neighbours").cast("bigint"))


# ---------------------------------------------------------------------------------------
# graph-level measures
# ---------------------------------------------------------------------------------------


def graph_metrics(graph: Graph) -> DataFrame:
    """``num_vertices, num_edges, density, avg_degree`` counting edge rows."""
    v = graph.vertices.agg(F.count(F.lit(1)).alias("num_vertices"))
    e = graph.edges.agg(F.count(F.lit(1)).alias("num_edges"))
    V, E = F.col("num_vertices").cast("double"), F.col("num_edges").cast("double")
    return v.crossJoin(e).select(
        "num_vertices", "num_edges",
        F.when(V <= 1, F.lit(0.0)).otherwise(F.lit(2.0) * E / (V * (V - 1))).alias("density"),
        F.when(V == 0, F.lit(0.0)).otherwise(F.lit(2.0) * E / V).alias("avg_degree"),
    )


def graph_features(graph: Graph, components: DataFrame | None = None,
                   triangles: DataFrame | None = None) -> DataFrame:
    """The eight graph-level doubles: size, density, degree, components, triangles,
    clustering (``3T / (E (avg_degree - 1))``, 0 when avg_degree <= 1) and connectivity."""
    comps = components if components is not None else connected_components(graph)
    tri = triangles if triangles is not None else total_triangles(graph)
    nc = comps.agg(F.countDistinct("component").cast("double").alias("num_components"))
    m = graph_metrics(graph)
    V, E = F.col("num_vertices").cast("double"), F.col("num_edges").cast("double")
    ad = F.col("avg_degree")
    return m.crossJoin(nc).crossJoin(tri).select(
        V.alias("num_vertices"), E.alias("num_edges"), F.col("density"), ad.alias("avg_degree"),
        F.col("num_components"), F.col("num_triangles"),
        F.when(ad <= 1, F.lit(0.0)).otherwise(
            F.lit(3.0) * F.col("num_triangles") / (E * (ad - 1))).alias("clustering_coefficient"),
        F.when(V == 0, F.lit(0.0)).otherwise(F.lit(1.0) - F.col("num_components") / V).alias("connectivity"),
    )
