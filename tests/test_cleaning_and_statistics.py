import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fixtures import FEATURES, complete_rows_frame
from tablegraph.operators import cleaning, sampling, statistics
from tablegraph.plans import observations


def order_table(spark):
    # a: 21 zeros then 100; b: 20 zeros, 10, 100.
    rows = [(0.0, 0.0)] * 20 + [(0.0, 10.0), (100.0, 100.0)]
    return spark.createDataFrame(rows, "a double, b double")


def test_sequential_filter_depends_on_column_order(spark):
    df = order_table(spark)
    assert cleaning.sigma_filter(df, ["a", "b"]).count() == 20
    assert cleaning.sigma_filter(df, ["b", "a"]).count() == 21
    assert cleaning.sigma_filter(df, ["a", "b"], mode="simultaneous").count() == 21
    once = cleaning.sigma_filter(df, ["b"])
    assert once.count() == 21
    assert cleaning.sigma_filter(once, ["b"]).count() == 20


def test_filter_skips_undefined_bounds(spark):
    one = spark.createDataFrame([(1.0, 5.0)], "a double, b double")
    assert cleaning.sigma_filter(one, ["a", "b"]).count() == 1
    inf = spark.createDataFrame([(float("inf"),), (1.0,), (2.0,)], "a double")
    assert cleaning.sigma_filter(inf, ["a"]).count() == 3
    empty = spark.createDataFrame([], "a double")
    assert cleaning.sigma_filter(empty, ["a"]).count() == 0


def kept_by_pandas(x, features):
    for f in features:
        m, s = x[f].mean(), x[f].std(ddof=1)
        if len(x) >= 2 and np.isfinite(m) and np.isfinite(s):
            x = x[(x[f] >= m - 3 * s) & (x[f] <= m + 3 * s)]
    return sorted(x["k"])


@pytest.mark.parametrize("at_hand", [0, 100_000])
@pytest.mark.parametrize("shared, scans", [(0, 1), (40, 3)])
def test_filter_scans_again_only_when_bounds_move_far(spark, monkeypatch, shared, scans, at_hand):
    """Rows that are far out in several columns leave with the first one; the other bounds shrink."""
    monkeypatch.setattr(cleaning, "_AT_HAND", at_hand)
    rng = np.random.default_rng(shared)
    x = rng.normal(1e6, 1, size=(3000, 4))
    x[:shared] += 30 * rng.normal(1, 0.1, size=(shared, 4))
    x[100, 2], x[200, 3] = np.inf, -np.inf
    x[100, 0] = 0
    frame = pd.DataFrame(x, columns=list("abcd")).assign(k=range(3000))
    calls = []
    real = cleaning.column_moments
    monkeypatch.setattr(cleaning, "column_moments", lambda *a: calls.append(1) or real(*a))
    found = cleaning.sigma_filter(spark.createDataFrame(frame).repartition(5), list("abcd"))
    assert sorted(r.k for r in found.select("k").collect()) == kept_by_pandas(frame, "abcd")
    assert len(calls) <= scans and (len(calls) > 1) == bool(shared)


def test_drop_incomplete_keeps_infinities(spark):
    rows = [(1, 1.0, 2.0), (2, None, 2.0), (3, float("nan"), 1.0), (4, float("inf"), 1.0), (4, float("inf"), 1.0)]
    df = spark.createDataFrame(rows, "k bigint, x double, y double")
    assert sorted(r.k for r in cleaning.drop_incomplete(df, ["x", "y"]).collect()) == [1, 4, 4]


def test_grouped_filter_equals_filter_per_group(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g, n in [("hot", 300), ("b", 40), ("c", 1), ("d", 2)]:
        for _ in range(n):
            x, y = rng.normal(size=2)
            if rng.random() < 0.05:
                x *= 12
            rows.append((g, float(x), float(y)))
    df = spark.createDataFrame(rows, "g string, x double, y double")
    grouped = cleaning.sigma_filter_by_group(df, "g", ["x", "y"])
    counts = {r.g: r["count"] for r in grouped.groupBy("g").count().collect()}
    for g in ["hot", "b", "c", "d"]:
        alone = cleaning.sigma_filter(df.where(F.col("g") == g), ["x", "y"]).count()
        assert counts.get(g, 0) == alone
    report = {r.g: r for r in cleaning.clean_report_by_group(df, grouped, "g").collect()}
    assert report["hot"].rows_before == 300 and report["hot"].rows_removed == 300 - counts["hot"]


def test_cleaning_matches_pandas(spark, sf001):
    comp = complete_rows_frame(sf001)
    cur = comp
    for f in FEATURES:
        x = cur[f]
        m, s = x.mean(), x.std(ddof=1)
        if len(x) >= 2 and np.isfinite(m) and np.isfinite(s):
            cur = cur[(x >= m - 3 * s) & (x <= m + 3 * s)]
    assert observations.drop_incomplete(spark, sf001).count() == len(comp)
    assert observations.sigma_filter(spark, sf001).count() == len(cur)
    report = observations.clean_data(spark, sf001).first()
    assert report.rows_after == len(cur) and report.rows_before - report.rows_after == report.rows_removed


def stats_table(spark):
    rows = [(1.0, 5.0, 1.0, "a"), (2.0, 5.0, None, "b"), (3.0, 5.0, 3.0, "c"), (10.0, 5.0, 4.0, "d")]
    return spark.createDataFrame(rows, "x double, k double, n double, s string")


def test_profile_of_small_columns(spark):
    prof = {r.feature: r for r in statistics.column_profile(stats_table(spark), ["x", "k"]).collect()}
    x = prof["x"]
    assert (x.mean, x.range) == (4.0, 9.0)
    assert x.std == pytest.approx(4.082483, abs=1e-6)
    assert x.skewness == pytest.approx(1.018234, abs=1e-6)
    assert x.kurtosis == pytest.approx(-0.7696, abs=1e-4)
    assert x.cv == pytest.approx(1.020621, abs=1e-6)
    k = prof["k"]
    assert (k.std, k.skewness, k.kurtosis, k.cv) == (0.0, 0.0, 0.0, 0.0)
    single = spark.createDataFrame([(3.0,)], "x double")
    assert statistics.column_profile(single, ["x"]).first()[1:] == (0.0,) * 8


def test_describe_text_and_numbers(spark):
    d = {r.column: r for r in statistics.describe_columns(stats_table(spark)).collect()}
    assert (d["s"].min_str, d["s"].max_str, d["s"].mean) == ("a", "d", None)
    assert d["n"]["count"] == 3 and d["x"].max == 10.0 and d["x"].min_str is None
    nan = spark.createDataFrame([(1.0,), (float("nan"),)], "v double")
    row = statistics.describe_columns(nan).first()
    assert row["count"] == 2 and math.isnan(row["max"]) and math.isnan(row["mean"])


def test_pairwise_and_complete_correlation(spark):
    df = stats_table(spark)
    pw = statistics.correlation_pairs_pairwise(df, ["x", "k", "n"], threshold=0.0).collect()
    assert len(pw) == 1 and (pw[0].col1, pw[0].col2, pw[0].n_rows) == ("x", "n", 3)
    assert pw[0].correlation == pytest.approx(0.877338, abs=1e-6)
    full = statistics.correlation_pairs(df.fillna(0.0, ["n"]), ["x", "k", "n"], threshold=0.0).collect()
    assert [(r.col1, r.col2) for r in full] == [("x", "n")]
    assert full[0].correlation == pytest.approx(0.804984, abs=1e-6)


def test_correlation_matches_numpy(spark, sf001):
    comp = complete_rows_frame(sf001)
    x = comp[FEATURES].to_numpy()
    expected = {}
    for i in range(15):
        for j in range(i + 1, 15):
            with np.errstate(all="ignore"):
                r = np.corrcoef(x[:, i], x[:, j])[0, 1]
            if np.isfinite(r) and abs(r) >= 0.5:
                expected[(FEATURES[i], FEATURES[j])] = r
    got = {(r.col1, r.col2): r.correlation for r in observations.correlation_pairs(spark, sf001).collect()}
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)
    summary = observations.correlation_summary(spark, sf001).first()
    a = np.abs(np.array(list(expected.values())))
    assert summary.avg_correlation == pytest.approx(a.mean()) and summary.std_correlation == pytest.approx(a.std())
    assert summary.correlation_density == pytest.approx(len(a) / 120)


def test_summary_of_no_pairs_is_zero(spark):
    empty = spark.createDataFrame([], "col1 string, col2 string, correlation double")
    assert statistics.correlation_summary(empty).first() == (0.0, 0.0, 0.0, 0.0, 0, 0, 0.0)


def test_quantiles_within_rank_error(spark, sf001):
    comp = complete_rows_frame(sf001)
    got = {r.feature: r for r in observations.approx_column_quantiles(spark, sf001).collect()}
    for f in FEATURES:
        values = np.sort(comp[f].to_numpy())
        n = len(values)
        for p, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            lo, hi = math.floor((p - 0.01) * n), math.ceil((p + 0.01) * n)
            window = values[max(lo - 1, 0):min(hi, n)]
            assert got[f][name] in set(window.tolist())


def test_mutual_information_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=400)
    rows = [(float(a), float(a * a + 0.05 * rng.normal()), float(rng.normal()), 1.0) for a in x]
    df = spark.createDataFrame(rows, "x double, y double, z double, c double")
    got = {(r.col1, r.col2): r.mi for r in statistics.mutual_info_pairs(df, ["x", "y", "z", "c"]).collect()}

    def binned(v):
        lo, hi = v.min(), v.max()
        return np.zeros(len(v), int) if hi == lo else np.minimum(np.floor(10 * (v - lo) / (hi - lo)), 9).astype(int)

    cols = {c: binned(np.array([r[i] for r in rows])) for i, c in enumerate(["x", "y", "z", "c"])}
    for (a, b), mi in got.items():
        joint = np.zeros((10, 10))
        np.add.at(joint, (cols[a], cols[b]), 1)
        p = joint / len(rows)
        pa, pb = p.sum(1, keepdims=True), p.sum(0, keepdims=True)
        nz = p > 0
        assert mi == pytest.approx((p[nz] * np.log(p[nz] / (pa @ pb)[nz])).sum(), abs=1e-9)
    assert got[("x", "y")] > 0.3 and got[("x", "c")] == pytest.approx(0.0)


def test_sample_is_stable_and_exact_size(spark):
    rows = [(k % 37, float(k)) for k in range(200)]
    df = spark.createDataFrame(rows, "key bigint, v double")
    a = sampling.sample_rows(df, "key", 50).collect()
    b = sampling.sample_rows(df.repartition(7), "key", 50).collect()
    assert len(a) == 50 and sorted(a) == sorted(b)
    assert sampling.sample_rows(df, "key", 1000).count() == 200


def test_row_numbers_have_no_gaps(spark):
    rows = [(k % 13, float(k % 5)) for k in range(500)]
    df = spark.createDataFrame(rows, "key bigint, v double").repartition(11)
    numbered = sampling.assign_row_ids(df, "key").collect()
    assert sorted(r.row_num for r in numbered) == list(range(500))
    ordered = sorted(numbered, key=lambda r: r.row_num)
    assert [(r.key, r.v) for r in ordered] == sorted((r.key, r.v) for r in numbered)
    assert all(r.id == f"instance_{r.row_num}" for r in numbered)


def test_clean_defaults_to_numeric_columns(spark):
    rows = [(i, f"n{i}", float(i % 5), 1.0) for i in range(40)] + [(99, "far", 500.0, 1.0), (98, None, 1.0, None)]
    df = spark.createDataFrame(rows, "key bigint, label string, x double, target double")
    cleaned = cleaning.clean(df, features=None, key="key")
    assert cleaned.count() == 40 and cleaned.columns == df.columns
    no_target = cleaning.clean(df.drop("target"), features=None, target="target", key="key")
    assert no_target.count() == 41


def test_keyless_sample_is_stable(spark):
    df = spark.createDataFrame([(float(i % 7), f"t{i % 3}") for i in range(90)], "x double, s string")
    a = sampling.sample_rows(df, None, 20).collect()
    b = sampling.sample_rows(df.repartition(5), None, 20).collect()
    assert len(a) == 20 and sorted(a) == sorted(b)
