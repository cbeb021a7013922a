import numpy as np
import pytest
from pyspark.sql import functions as F

from fixtures import tiny_graph
from tablegraph.operators import algorithms, features
from tablegraph.plans import feature_graph, instance_graph, observations


def test_feature_matrix_layout(spark, sf0001):
    fm = feature_graph.feature_matrix(spark, sf0001)
    assert len(fm.columns) == 17 + 8 + 15 * 8
    assert "graph_num_components" in fm.columns and "feature_3_kurtosis" in fm.columns
    assert fm.count() == observations.sigma_filter(spark, sf0001).count()
    constant = fm.agg(F.countDistinct("graph_density"), F.countDistinct("feature_1_mean")).first()
    assert tuple(constant) == (1, 1)


def test_feature_matrix_name_clash_is_an_error(spark):
    rows = spark.createDataFrame([(1.0, 2.0)], "x double, graph_density double")
    graph_level = spark.createDataFrame([(0.5,)], "density double")
    profile = spark.createDataFrame([("x",) + (0.0,) * 8],
                                    "feature string, mean double, std double, min double, max double, "
                                    "range double, skewness double, kurtosis double, cv double")
    with pytest.raises(ValueError):
        features.feature_matrix(rows, graph_level, profile)
    assert features.feature_matrix(rows, graph_level, profile, include_graph_features=False).columns == rows.columns


def test_select_features_only_what_is_asked(spark):
    g = tiny_graph(spark)
    chosen = features.select_features(g, node=["degree", "clustering_coefficient"], graph_level=["density"])
    assert chosen.columns == ["id", "degree", "clustering_coefficient", "density"]
    rows = {r.id: r for r in chosen.collect()}
    assert rows[3].clustering_coefficient == pytest.approx(1 / 3) and 7 not in rows
    full = {r.id: r for r in features.select_features(g).collect()}
    nf = {r.id: r for r in features.node_features(g).collect()}
    assert all(full[v].pagerank == pytest.approx(nf[v].pagerank) for v in nf)
    assert full[1].num_components == 3.0 and full[1].num_triangles == 1.0
    with pytest.raises(ValueError):
        features.select_features(g, node=["closeness"])


def test_graph_features_accept_precomputed_parts(spark):
    g = tiny_graph(spark)
    comps = algorithms.connected_components(g)
    assert algorithms.graph_features(g, components=comps).first() == algorithms.graph_features(g).first()


def model_rows(spark, n=400, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = 0.8 * x[:, 0] - 0.5 * x[:, 1] + 0.1 * rng.normal(size=n)
    rows = [(int(k), *map(float, x[k]), float(y[k])) for k in range(n)]
    rows[0] = (0, float("inf"), 0.0, 0.0, 0.5)  # an infinite input, as measurements may hold
    return spark.createDataFrame(rows, "key bigint, a double, b double, c double, y double")


def test_graph_models_on_stored_rows(spark, sf0001, tmp_path):
    """The full jobs with few trees: laws of the folds, errors far below the label's spread."""
    rows = observations.complete_rows(spark, sf0001)
    std, n = rows.agg(F.stddev("target"), F.count("*")).first()
    by_graph = instance_graph.row_graph_model(spark, sf0001, str(tmp_path / "r"), maxIter=8, stepSize=0.4).collect()
    assert sum(r.n_test for r in by_graph) == n and all(r.n_train + r.n_test == n for r in by_graph)
    assert all(r.rmse_features < std and r.rmse_graph < std for r in by_graph)
    whole = feature_graph.graph_boosted_model(spark, sf0001, str(tmp_path / "g"), maxIter=8, stepSize=0.4).collect()
    assert sum(r.n_test for r in whole) == observations.cleaned_rows(spark, sf0001).count()
    assert all(r.rmse < std for r in whole) and (tmp_path / "g" / "fold=4").exists()
