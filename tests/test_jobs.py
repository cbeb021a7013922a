"""Whole jobs on the small tables against pandas and NumPy."""

import numpy as np
import pandas as pd
import pytest

from tablegraph.functions.columns import FEATURES, TARGET
from tablegraph.operators import statistics
from tablegraph.plans import feature_graph, graphs, instance_graph, observations
from tablegraph.sources.tables import read_table


@pytest.fixture(scope="module")
def raw(sf001):
    return pd.read_parquet(f"{sf001}/observations.parquet")


def pair_values(matrix):
    return {(FEATURES[i], FEATURES[j]): matrix[i, j] for i in range(15) for j in range(i + 1, 15)}


def test_correlation_with_missing_values_as_zero(spark, sf001, raw):
    with np.errstate(invalid="ignore"):
        r = pair_values(np.corrcoef(raw[FEATURES].fillna(0).to_numpy(float).T))
    got = {(x.col1, x.col2): x.correlation for x in observations.correlation_pairs_zero(spark, sf001).collect()}
    assert got == pytest.approx({k: v for k, v in r.items() if np.isfinite(v) and abs(v) >= 0.5})


def test_mutual_information_beside_correlation(spark, sf001):
    rows = observations.sigma_filter(spark, sf001).toPandas()[FEATURES].to_numpy(float)
    got = {(x.col1, x.col2): x for x in observations.mutual_info_pairs(spark, sf001).collect()}
    assert len(got) == 105
    finite = np.isfinite(rows).all(0)
    bins = []
    for x in rows.T:
        lo, hi = x.min(), x.max()
        bins.append(np.minimum(np.floor(10 * (x - lo) / (hi - lo)), 9) if np.isfinite([lo, hi]).all() else None)
    for i in range(15):
        for j in range(i + 1, 15):
            found = got[FEATURES[i], FEATURES[j]]
            if not (finite[i] and finite[j]):
                assert found.mutual_information is None and found.correlation is None
                continue
            p = pd.crosstab(bins[i], bins[j]).to_numpy() / len(rows)
            both = p.sum(1)[:, None] * p.sum(0)
            assert found.mutual_information == pytest.approx((p[p > 0] * np.log(p[p > 0] / both[p > 0])).sum())
            assert found.correlation == pytest.approx(np.corrcoef(rows[:, i], rows[:, j])[0, 1])


def test_graph_is_written_over_an_earlier_one(spark, sf001, sf0001, tmp_path):
    out = str(tmp_path / "graph")
    for folder in (sf001, sf0001, sf0001):
        back = graphs.write_property_graph(spark, folder, out)
        nodes = read_table(spark, folder, "graph_nodes")
        kept = back.where("part = 'vertex'").select(nodes.columns)
        assert kept.exceptAll(nodes).count() == nodes.exceptAll(kept).count() == 0
        ids = {r.id for r in nodes.select("id").collect()}
        edges = read_table(spark, folder, "graph_edges").toPandas()
        assert back.where("part = 'edge'").count() == (edges.src.isin(ids) & edges.dst.isin(ids)).sum()


def test_cluster_sizes(spark, sf0001):
    rows = instance_graph.instance_graph_components(spark, sf0001).toPandas()
    want = rows.groupby("component").obs_id.agg(["size", "nunique"])
    got = instance_graph.instance_graph_component_sizes(spark, sf0001).toPandas().set_index("component")
    assert got.n_rows.to_dict() == want["size"].to_dict() and got.n_keys.to_dict() == want["nunique"].to_dict()


def test_feature_graph_jobs_agree_with_its_edges(spark, sf001):
    """The jobs on the feature graph, from a correlation matrix of the cleaned rows."""
    rows = observations.sigma_filter(spark, sf001).toPandas()
    with np.errstate(invalid="ignore"):
        r = pair_values(np.corrcoef(rows[FEATURES].to_numpy(float).T))
    strong = [k for k, v in r.items() if np.isfinite(v) and abs(v) >= 0.5]
    metrics = feature_graph.feature_graph_metrics(spark, sf001).first()
    assert (metrics.num_vertices, metrics.num_edges) == (16, 2 * len(strong))
    label = {f: f for f in [*FEATURES, TARGET]}
    for _ in label:
        for a, b in strong:
            label[a] = label[b] = min(label[a], label[b])
    found = feature_graph.feature_graph_components(spark, sf001).collect()
    assert {x[0]: x[1] for x in found} == label


def test_tables_without_rows_keep_a_row_per_column(spark):
    none = spark.createDataFrame([], "a double, b double, t string")
    assert [r.feature for r in statistics.column_profile(none, ["b", "a"]).collect()] == ["b", "a"]
    assert all(set(r[1:]) == {0.0} for r in statistics.column_profile(none, ["b", "a"]).collect())
    assert [(r[0], r[1]) for r in statistics.describe_columns(none).collect()] == [("a", 0), ("b", 0), ("t", 0)]


def test_cleaning_leaves_no_cache(spark, sf0001):
    before = len(spark.sparkContext._jsc.getPersistentRDDs())
    cleaned = observations.sigma_filter(spark, sf0001)
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == before
    assert "InMemoryTableScan" not in cleaned._jdf.queryExecution().executedPlan().toString()
