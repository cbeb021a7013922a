import math
import random

import pytest
from pyspark.sql import functions as F

from fixtures import (
    components_brute_force,
    graph_of,
    pagerank_brute_force,
    property_graph_frames,
    tiny_graph,
    triangles_brute_force,
)
from tablegraph.operators import algorithms, features
from tablegraph.operators.graph import Graph, undirected_edges
from tablegraph.operators.iteration import RoundStore
from tablegraph.plans import graphs


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_tiny_pagerank_directed_and_symmetric(spark):
    got = as_dict(algorithms.pagerank(tiny_graph(spark), rounds=10), "id", "pagerank")
    expected = {1: 0.576034, 2: 0.820848, 3: 1.518569, 4: 1.866818, 5: 0.576034, 6: 1.065663, 7: 0.576034}
    for v, r in expected.items():
        assert got[v] == pytest.approx(r, abs=1e-6)
    sym = as_dict(algorithms.pagerank(tiny_graph(spark, True), rounds=10, save_every=None), "id", "pagerank")
    expected_sym = {1: 1.121166, 2: 1.121166, 3: 1.664183, 4: 0.646331, 5: 1.138211, 6: 1.138211, 7: 0.170732}
    for v, r in expected_sym.items():
        assert sym[v] == pytest.approx(r, abs=1e-6)
    assert sum(sym.values()) == pytest.approx(7.0)


def test_tiny_components_triangles_and_clustering(spark):
    g = tiny_graph(spark)
    assert as_dict(algorithms.connected_components(g), "id", "component") == {
        1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 5, 7: 7}
    assert as_dict(algorithms.triangle_count(g), "id", "count") == {
        1: 1, 2: 1, 3: 1, 4: 0, 5: 0, 6: 0, 7: 0}
    lc = as_dict(algorithms.local_clustering(g), "id", "clustering")
    assert lc[3] == pytest.approx(1 / 3) and lc[1] == 1.0 and lc[4] == 0.0 and lc[7] == 0.0


def test_tiny_graph_features(spark):
    row = algorithms.graph_features(tiny_graph(spark)).first()
    assert (row.num_vertices, row.num_edges, row.num_components, row.num_triangles) == (7, 5, 3, 1)
    assert row.density == pytest.approx(0.238095, abs=1e-6)
    assert row.avg_degree == pytest.approx(1.428571, abs=1e-6)
    assert row.clustering_coefficient == pytest.approx(1.4)
    assert row.connectivity == pytest.approx(0.571429, abs=1e-6)
    sym = algorithms.graph_features(tiny_graph(spark, True)).first()
    assert sym.num_edges == 10 and sym.num_triangles == 1
    assert sym.clustering_coefficient == pytest.approx(0.161538, abs=1e-6)


def test_tiny_node_features(spark):
    nf = {r.id: r for r in features.node_features(tiny_graph(spark), rounds=10).collect()}
    assert 7 not in nf
    assert (nf[3].inDegree, nf[3].outDegree, nf[3].degree) == (2, 1, 3)
    assert nf[3].degree_centrality == pytest.approx(0.6)
    assert nf[1].in_out_ratio == 0.0 and nf[4].in_out_ratio == 1.0 and nf[3].in_out_ratio == 2.0
    assert nf[2].pagerank == pytest.approx(0.820848, abs=1e-6)


def test_importance_by_degree_and_pagerank(spark):
    g = tiny_graph(spark)
    deg = features.importance(g, "degree").collect()
    assert deg[0].feature == 3 and deg[0].importance == 1.0
    assert 7 not in {r.feature for r in deg}
    pr = features.importance(g, "pagerank").collect()
    assert pr[0].feature == 4 and len(pr) == 7
    with pytest.raises(ValueError):
        features.importance(g, "closeness")


def test_empty_and_degenerate_graphs(spark):
    empty = graph_of(spark, 0, [])
    assert algorithms.pagerank(empty, rounds=3).count() == 0
    assert algorithms.connected_components(empty).count() == 0
    m = algorithms.graph_metrics(empty).first()
    assert (m.num_vertices, m.num_edges, m.density, m.avg_degree) == (0, 0, 0.0, 0.0)
    no_edges = graph_of(spark, 3, [])
    assert as_dict(algorithms.pagerank(no_edges, rounds=5), "id", "pagerank") == {0: 1.0, 1: 1.0, 2: 1.0}
    assert algorithms.degrees(no_edges).count() == 0
    loop = graph_of(spark, 2, [(0, 0), (0, 1), (0, 1)])
    assert as_dict(algorithms.degrees(loop), "id", "degree") == {0: 4, 1: 2}
    assert as_dict(algorithms.triangle_count(loop), "id", "count") == {0: 0, 1: 0}
    assert undirected_edges(loop.edges).collect()[0].n_rows == 2


def test_long_path_components_converge(spark):
    n = 1000
    edges = [(i, i + 1) for i in range(n - 1)]
    comps = algorithms.connected_components(graph_of(spark, n, edges))
    assert comps.agg(F.countDistinct("component"), F.max("component")).first() == (1, 0)


def test_star_triangles_are_zero_and_hub_degree(spark):
    edges = [(0, i) for i in range(1, 200)]
    g = graph_of(spark, 200, edges)
    assert algorithms.triangle_count(g).agg(F.sum("count")).first()[0] == 0
    assert as_dict(algorithms.degrees(g), "id", "degree")[0] == 199


def test_pagerank_resumes_from_saved_rounds(spark, tmp_path):
    g = tiny_graph(spark)
    state = str(tmp_path / "ranks")
    algorithms.pagerank(g, rounds=10, state_dir=state, save_every=5).collect()
    resumed = as_dict(algorithms.pagerank(g, rounds=20, state_dir=state, save_every=5), "id", "pagerank")
    fresh = as_dict(algorithms.pagerank(g, rounds=20, save_every=5), "id", "pagerank")
    for v in fresh:
        assert resumed[v] == pytest.approx(fresh[v], abs=1e-12)
    saved = spark.read.parquet(state + "/rounds")
    # Rounds 5 and 10 were written once: the second run did not start over.
    assert saved.where("round = 5").count() == 7
    assert sorted(r[0] for r in saved.select("round").distinct().collect()) == [5, 10, 15, 20]
    other = graph_of(spark, 3, [(0, 1)])
    with pytest.raises(ValueError):
        algorithms.pagerank(other, rounds=20, state_dir=state).collect()


def test_components_resume(spark, tmp_path):
    g = graph_of(spark, 50, [(i, i + 1) for i in range(49)])
    state = str(tmp_path / "cc")
    first = as_dict(algorithms.connected_components(g, state_dir=state), "id", "component")
    again = as_dict(algorithms.connected_components(g, state_dir=state), "id", "component")
    assert first == again and set(first.values()) == {0}


def test_property_graph_matches_brute_force(spark, sf001):
    nodes, valid = property_graph_frames(sf001)
    vertices = sorted(nodes.id)
    edges = list(zip(valid.src, valid.dst))
    g = graphs.property_graph(spark, sf001)
    assert g.edges.count() == len(edges)

    ranks = as_dict(algorithms.pagerank(g, rounds=20), "id", "pagerank")
    ref = pagerank_brute_force(vertices, edges, 20)
    assert max(abs(ranks[v] - ref[v]) for v in vertices) < 1e-9
    assert sum(ranks.values()) == pytest.approx(len(vertices))

    comps = as_dict(algorithms.connected_components(g), "id", "component")
    assert comps == components_brute_force(vertices, edges)

    tri, total, adj = triangles_brute_force(vertices, edges)
    got = as_dict(algorithms.triangle_count(g), "id", "count")
    assert got == tri
    assert algorithms.approx_triangle_total(g).first()[0] == total  # too few to sample from

    deg = as_dict(algorithms.degrees(g), "id", "degree")
    assert sum(deg.values()) == 2 * len(edges)
    nbrs = as_dict(algorithms.approx_distinct_neighbours(g), "id", "neighbours")
    for v, ns in adj.items():
        if len(ns) <= 100:
            assert nbrs[v] == len(ns)
        else:
            assert abs(nbrs[v] - len(ns)) <= 0.05 * len(ns)


def test_converged_pagerank_is_a_fixed_point(spark, sf0001):
    nodes, valid = property_graph_frames(sf0001)
    vertices = sorted(nodes.id)
    edges = list(zip(valid.src, valid.dst))
    got = algorithms.pagerank_until_converged(graphs.property_graph(spark, sf0001)).collect()
    rounds = got[0].rounds
    ref = pagerank_brute_force(vertices, edges, 400)
    assert rounds < 500
    assert max(abs(r.pagerank - ref[r.id]) for r in got) < 1e-5


def test_triangle_estimate_is_close(spark, sf001):
    g = graphs.property_graph(spark, sf001)
    exact = algorithms.total_triangles(g).first()[0]
    assert abs(algorithms.approx_triangle_total(g).first()[0] - exact) <= 0.05 * exact


def test_sampled_triangles_are_within_the_error(spark):
    """A complete graph of 80 vertices has 82,160 triangles, far more than a sample needs."""
    g = graph_of(spark, 80, [(i, j) for i in range(80) for j in range(i)])
    for seed in range(3):
        estimate = algorithms.approx_triangle_total(g, seed=seed).first()[0]
        assert estimate != 82160 and abs(estimate - 82160) <= 0.05 * 82160


def test_component_sizes_add_up(spark, sf0001):
    g = graphs.property_graph(spark, sf0001)
    sizes = algorithms.component_sizes(g, algorithms.connected_components(g))
    totals = sizes.agg(F.sum("n_vertices"), F.sum("n_edges")).first()
    assert totals[0] == g.vertices.count() and totals[1] == g.edges.count()


def test_graph_with_string_ids(spark):
    v = spark.createDataFrame([("b",), ("a",), ("c",), ("d",)], "id string")
    e = spark.createDataFrame([("b", "c"), ("c", "b"), ("a", "d")], "src string, dst string")
    comps = as_dict(algorithms.connected_components(Graph(v, e)), "id", "component")
    assert comps == {"a": "a", "d": "a", "b": "b", "c": "b"}


def test_small_graph_pagerank_equals_loop(spark):
    g = tiny_graph(spark)
    loop = as_dict(algorithms.pagerank(g, rounds=10, save_every=None), "id", "pagerank")
    small = as_dict(algorithms.pagerank_small(g, rounds=10), "id", "pagerank")
    assert loop.keys() == small.keys()
    assert all(abs(loop[v] - small[v]) < 1e-12 for v in loop)
    keyed_v = g.vertices.crossJoin(spark.createDataFrame([("x",), ("y",)], "site string"))
    keyed_e = g.edges.withColumn("site", F.lit("x")).unionByName(
        spark.createDataFrame([(5, 6, "y")], "src bigint, dst bigint, site string"))
    keyed = Graph(keyed_v, keyed_e)
    by_loop = {(r.site, r.id): r.pagerank for r in
               algorithms.pagerank(keyed, rounds=10, keys=["site"], save_every=None).collect()}
    by_small = {(r.site, r.id): r.pagerank for r in
                algorithms.pagerank_small(keyed, rounds=10, keys=["site"]).collect()}
    assert by_loop.keys() == by_small.keys()
    assert all(abs(by_loop[k] - by_small[k]) < 1e-12 for k in by_loop)
    assert by_small[("x", 4)] == pytest.approx(1.866818, abs=1e-6)


def test_pagerank_with_hub_sources_split_out(spark):
    edges = [(0, i) for i in range(1, 60)] + [(i, i + 1) for i in range(1, 59)] + [(5, 0), (7, 0)]
    g = graph_of(spark, 61, edges)
    plain = as_dict(algorithms.pagerank(g, rounds=12, save_every=None, hub_out=None), "id", "pagerank")
    split = as_dict(algorithms.pagerank(g, rounds=12, save_every=4, hub_out=10), "id", "pagerank")
    ref = pagerank_brute_force(list(range(61)), edges, 12)
    assert all(abs(split[v] - ref[v]) < 1e-9 and abs(plain[v] - ref[v]) < 1e-9 for v in ref)


def test_converged_pagerank_with_hubs_matches_plain(spark):
    edges = [(0, i) for i in range(1, 40)] + [(i, i + 1) for i in range(1, 39)] + [(3, 0)]
    g = graph_of(spark, 41, edges)
    plain = {r.id: (r.pagerank, r.rounds) for r in
             algorithms.pagerank_until_converged(g, tol=1e-6, hub_out=None).collect()}
    split = {r.id: (r.pagerank, r.rounds) for r in
             algorithms.pagerank_until_converged(g, tol=1e-6, hub_out=10).collect()}
    assert all(abs(plain[v][0] - split[v][0]) < 1e-9 and plain[v][1] == split[v][1] for v in plain)


@pytest.mark.parametrize("n", [1_000, 100_000])
def test_long_path_with_shuffled_ids_is_one_component(spark, monkeypatch, n):
    """The rounds follow the logarithm of the path's length, also when ids jump about."""
    rounds = []
    save = RoundStore.save
    monkeypatch.setattr(RoundStore, "save", lambda self, df, r: rounds.append(r) or save(self, df, r))
    ids = list(range(n))
    random.Random(1).shuffle(ids)
    pairs = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    found = algorithms.component_roots(pairs)
    assert found.count() == n and [r[0] for r in found.select("component").distinct().collect()] == [0]
    assert max(rounds) <= 2 * math.log2(n)


def test_half_written_round_is_ignored_and_other_graph_refused(spark, tmp_path):
    state = str(tmp_path / "state")
    pairs = spark.createDataFrame([(i, i + 1) for i in range(20)], "src long, dst long")
    expected = sorted(algorithms.component_roots(pairs, state).collect())
    last = max((tmp_path / "state" / "rounds").iterdir(), key=lambda p: int(p.name.split("=")[1]))
    half = last.with_name("round=99")
    half.mkdir()
    part = next(last.glob("part-*"))
    (half / part.name).write_bytes(part.read_bytes())
    assert sorted(algorithms.component_roots(pairs, state).collect()) == expected
    other = spark.createDataFrame([(i, i + 2) for i in range(20)], "src long, dst long")
    with pytest.raises(ValueError):
        algorithms.component_roots(other, state)


def peeled_cores(vertices, edges):
    """Take away the vertex with the fewest links left, again and again."""
    near = {v: set() for v in vertices}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    cores, k = {}, 0
    while near:
        v = min(near, key=lambda x: len(near[x]))
        k = max(k, len(near[v]))
        cores[v] = k
        for u in near.pop(v):
            near[u].discard(v)
    return cores


def test_core_numbers_equal_peeling(spark, sf001):
    nodes, valid = property_graph_frames(sf001)
    found = as_dict(graphs.core_numbers(spark, sf001), "id", "core")
    assert found == peeled_cores(list(nodes.id), list(zip(valid.src, valid.dst)))


def test_core_numbers_of_known_graphs(spark):
    clique = [(i, j) for i in range(6) for j in range(6)]
    tail = [(5, 6), (6, 7), (7, 8), (7, 9), (9, 7)]
    found = as_dict(algorithms.core_numbers(graph_of(spark, 11, clique + tail)), "id", "core")
    assert found == {**{i: 5 for i in range(6)}, 6: 1, 7: 1, 8: 1, 9: 1, 10: 0}
    assert algorithms.core_numbers(graph_of(spark, 0, [])).count() == 0


def test_core_numbers_send_no_values_through_the_driver(spark, monkeypatch):
    plans, write = [], algorithms.tabulate

    def tabulate(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(algorithms, "tabulate", tabulate)
    found = as_dict(algorithms.core_numbers(graph_of(spark, 4, [(0, 1), (1, 2), (2, 0), (2, 3)])), "id", "core")
    assert found == {0: 2, 1: 2, 2: 2, 3: 1}
    assert len(plans) > 1 and not any("BroadcastExchange" in p for p in plans)


def test_vertices_with_few_edge_rows_are_not_sketched(spark, monkeypatch):
    monkeypatch.setattr(algorithms.F, "approx_count_distinct",
                        lambda *_: algorithms.F.max(algorithms.F.raise_error("sketched").cast("long")))
    g = graph_of(spark, 4, [(0, 1), (1, 0), (1, 2), (2, 2)])
    assert as_dict(algorithms.approx_distinct_neighbours(g), "id", "neighbours") == {0: 1, 1: 2, 2: 1}
