"""Graph and model jobs on the smallest tables against plain Python, with what they write."""

import numpy as np
import pandas as pd
import pytest

from fixtures import (
    FEATURES,
    complete_rows_frame,
    components_brute_force,
    pagerank_brute_force,
    property_graph_frames,
    similarity_brute_force,
    triangles_brute_force,
)
from tablegraph.plans import feature_graph, graphs, instance_graph, observations, uploads

VALUES = [*FEATURES, "target"]


@pytest.fixture(scope="module")
def rows(sf0001):
    return complete_rows_frame(sf0001).sort_values(["obs_id", *VALUES]).reset_index(drop=True)


@pytest.fixture(scope="module")
def links(rows):
    ids = [f"instance_{i}" for i in range(len(rows))]
    return ids, list(similarity_brute_force(rows[FEATURES].to_numpy(), ids))


def strong_pairs(table, threshold=0.5):
    with np.errstate(invalid="ignore", divide="ignore"):
        r = np.corrcoef(table[FEATURES].to_numpy(float).T)
    return {(a, b): r[i, j] for i, a in enumerate(FEATURES) for j, b in enumerate(FEATURES)
            if i < j and np.isfinite(r[i, j]) and abs(r[i, j]) >= threshold}


def test_rows_with_their_place_in_the_similarity_graph(spark, sf0001, rows, links):
    ids, edges = links
    got = instance_graph.row_graph_features(spark, sf0001).toPandas().set_index("id").loc[ids]
    assert got.obs_id.tolist() == rows.obs_id.tolist()
    np.testing.assert_array_equal(got[VALUES].to_numpy(), rows[VALUES].to_numpy())
    out, into = pd.Series([a for a, _ in edges]), pd.Series([b for _, b in edges])
    assert got.out_degree.tolist() == out.value_counts().reindex(ids, fill_value=0).tolist()
    assert got.in_degree.tolist() == into.value_counts().reindex(ids, fill_value=0).tolist()
    ranks = pagerank_brute_force(ids, edges, 10)
    triangles, _, _ = triangles_brute_force(ids, edges)
    for i, r in got.iterrows():
        assert r.pagerank == pytest.approx(ranks[i])
        assert r.clustering_coefficient == pytest.approx(
            2 * triangles[i] / (r.degree * (r.degree - 1)) if r.degree > 1 else 0)


def test_similarity_graph_jobs(spark, sf0001, links, tmp_path):
    ids, edges = links
    found = {r.id: r.component for r in instance_graph.instance_graph_components(spark, sf0001).collect()}
    assert found == components_brute_force(ids, edges)
    ranks = pagerank_brute_force(ids, edges, 20)
    assert {r.id: r.pagerank for r in instance_graph.instance_graph_pagerank(spark, sf0001).collect()} == pytest.approx(ranks)
    triangles, total, _ = triangles_brute_force(ids, edges)
    assert {r["id"]: r["count"] for r in instance_graph.instance_graph_triangles(spark, sf0001).collect()} == triangles
    whole = instance_graph.instance_graph_features(spark, sf0001).first()
    assert (whole.num_vertices, whole.num_edges, whole.num_triangles) == (len(ids), len(edges), total)
    out = str(tmp_path / "view")
    view = {r.id for r in instance_graph.instance_graph_export(spark, sf0001, 60, out).collect()}
    assert view == set(sorted(ids)[:60])
    written = {(r.src, r.dst) for r in spark.read.parquet(f"{out}/edges").collect()}
    assert written == {e for e in edges if view.issuperset(e)}


def test_loaded_graph_sets_unknown_ends_aside(spark, sf0001, tmp_path):
    nodes, valid = property_graph_frames(sf0001)
    everything = pd.read_parquet(f"{sf0001}/graph_edges.parquet")
    out = str(tmp_path / "graph")
    graphs.graph_load(spark, sf0001, out)
    assert spark.read.parquet(f"{out}/graph/vertices").count() == len(nodes)
    assert spark.read.parquet(f"{out}/graph/edges").count() == len(valid)
    assert spark.read.parquet(f"{out}/quarantine").count() == len(everything) - len(valid)


def test_feature_graph_is_written_with_its_report(spark, sf0001, tmp_path):
    out = str(tmp_path / "feature-graph")
    assert {r.id for r in feature_graph.feature_graph_build(spark, sf0001, out).collect()} == set(VALUES)
    pairs = strong_pairs(observations.sigma_filter(spark, sf0001).toPandas())
    edges = {(r.src, r.dst): r.correlation for r in spark.read.parquet(f"{out}/edges").collect()}
    assert edges == pytest.approx({**pairs, **{(b, a): r for (a, b), r in pairs.items()}})
    report = spark.read.parquet(f"{out}/clean_report").first()
    assert report.rows_before == len(pd.read_parquet(f"{sf0001}/observations.parquet"))


def test_selected_column_features(spark, sf001):
    table = observations.sigma_filter(spark, sf001).toPandas()
    edges = [e for a, b in strong_pairs(table) for e in ((a, b), (b, a))]
    ranks = pagerank_brute_force(VALUES, edges, 10)
    triangles, total, near = triangles_brute_force(VALUES, edges)
    got = {r.feature: r for r in feature_graph.selected_column_features(spark, sf001).collect()}
    assert list(sorted(got)) == sorted(FEATURES)
    for f, r in got.items():
        p = len(near[f]) if f in near else 0
        assert (r.degree, r.in_degree, r.out_degree, r.num_triangles) == (2 * p, p, p, total)
        assert r.pagerank == pytest.approx(ranks[f])
        assert r.clustering_coefficient == pytest.approx(2 * triangles[f] / (p * (p - 1)) if p > 1 else 0)
        if np.isfinite(table[f]).all():
            assert (r.mean, r.std) == pytest.approx((table[f].mean(), table[f].std()))


def test_uploads_refresh_the_feature_graph(spark, sf001, tmp_path):
    out = str(tmp_path / "refresh")
    got = {(r.col1, r.col2): r for r in uploads.refresh_feature_graph(spark, sf001, 0.5, out).collect()}
    merged = spark.read.parquet(f"{out}/observations")
    accepted = spark.read.parquet(f"{out}/accepted")
    assert merged.count() == observations.n_rows(spark, sf001).count() + accepted.count() > accepted.count() > 0
    before = strong_pairs(observations.sigma_filter(spark, sf001).toPandas())
    edges = {(r.src, r.dst) for r in spark.read.parquet(f"{out}/graph/edges").collect()}
    assert {k for k, r in got.items() if r.change != "added"} == set(before)
    assert {k for k, r in got.items() if r.change != "removed"} == {e for e in edges if e in got}
    assert all(got[k].correlation_before == pytest.approx(r) for k, r in before.items())


def test_configured_run_writes_every_result(spark, sf001, tmp_path):
    out = str(tmp_path / "run")
    summary = uploads.configured_run(spark, sf001, out).first()
    pairs = strong_pairs(spark.read.parquet(f"{out}/cleaned").toPandas())
    assert (summary.num_vertices, summary.num_edges) == (16, 2 * len(pairs))
    edges = [e for a, b in pairs for e in ((a, b), (b, a))]
    ranks = {r.id: r.pagerank for r in spark.read.parquet(f"{out}/pagerank").collect()}
    assert ranks == pytest.approx(pagerank_brute_force(VALUES, edges, 20))


def test_tree_jobs_with_few_trees(spark, sf0001, rows, tmp_path):
    """Wiring only: which rows are trained on and scored, and what is saved."""
    held = observations.gbt_regression(spark, sf0001, str(tmp_path / "model"), maxIter=2).toPandas()
    assert sorted(held.obs_id) == sorted(rows.obs_id[rows.obs_id % 5 == 0]) and (tmp_path / "model").exists()
    folds = observations.gbt_cross_validation(spark, sf0001, str(tmp_path / "cv"), maxIter=2).toPandas()
    assert folds.n_test.sum() == len(rows) and set(folds.n_train + folds.n_test) == {len(rows)}
    ranked = observations.gbt_feature_importance(spark, sf0001, maxIter=2).collect()
    assert {r.feature for r in ranked} == set(FEATURES) and ranked[0].importance == 1
    assert all(0 <= r.importance <= 1 for r in ranked)
    scored = uploads.gbt_score_uploads(spark, sf0001, str(tmp_path / "uploads"), maxIter=2)
    accepted = spark.read.parquet(str(tmp_path / "uploads/ingest/accepted")).toPandas()
    assert scored.count() == len(accepted.dropna(subset=VALUES))
