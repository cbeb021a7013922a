import numpy as np
import pandas as pd
import pytest

from fixtures import FEATURES
from tablegraph.operators import drift, features
from tablegraph.plans import observations, uploads

VALUES = FEATURES + ["target"]


def plain_drift(new, table, columns, batch):
    """Both distributions compared at every value of either side."""
    found = {}
    for name, rows in new.groupby(batch, dropna=False):
        for c in columns:
            a, b = np.sort(rows[c].dropna()), np.sort(table[c].dropna())
            distance = None
            if len(a) and len(b):
                x = np.concatenate([a, b])
                distance = np.abs(np.searchsorted(a, x, "right") / len(a) - np.searchsorted(b, x, "right") / len(b)).max()
            found[None if pd.isna(name) else name, c] = (
                len(rows), rows[c].isna().mean(), table[c].isna().mean() if len(table) else None, distance)
    return found


def assert_drift(rows, want):
    got = {(r[0], r["column"]): tuple(r)[2:] for r in rows}
    assert len(rows) == len(want) and got.keys() == want.keys()
    for k, expected in want.items():
        assert got[k] == pytest.approx(expected, abs=1e-12)


def test_drift_of_odd_batches(spark):
    """Made-up batches: one without a name, gaps, infinities, signed zeros, a column without values."""
    rng = np.random.default_rng(1)
    inf, nan = np.inf, np.nan
    new = pd.DataFrame({"file": ["a"] * 40 + ["b"] * 3 + [None] * 2,
                        "x": [*rng.normal(1, 1, 38), inf, nan, -inf, -0.0, 0.0, 5, 5], "y": [nan] * 40 + [1.0] * 5})
    table = pd.DataFrame({"x": [*rng.normal(0, 1, 60), inf, nan, 0.0, 5, 5], "y": [nan, 2.0, 1.0, 1.0, 0.0] * 13})
    made, known = spark.createDataFrame(new.astype({"file": object}), "file string, x double, y double"), spark.createDataFrame(table)
    assert_drift(drift.column_drift(made, known, ["x", "y"], "file").collect(), plain_drift(new, table, ["x", "y"], "file"))
    twice = drift.column_drift(made, known.union(known), ["x", "y"], "file").collect()
    assert_drift(twice, plain_drift(new, table, ["x", "y"], "file"))
    empty = drift.column_drift(made, known.limit(0), ["x"], "file").collect()
    assert {(r.missing_table, r.distance) for r in empty} == {(None, None)} and len(empty) == 3
    assert drift.column_drift(made.limit(0), known, ["x"], "file").count() == 0


def test_upload_drift_matches_numpy(spark, sf0001):
    accepted = uploads.csv_ingest(spark, sf0001).toPandas()
    table = pd.read_parquet(f"{sf0001}/observations.parquet")
    want = plain_drift(accepted, table, VALUES, "file_name")
    assert_drift(uploads.upload_drift(spark, sf0001).collect(), want)


def shared_information(a, b):
    joint = np.histogram2d(a, b, bins=[10 if np.ptp(v) else 1 for v in (a, b)])[0] / len(a)
    apart = joint.sum(1, keepdims=True) * joint.sum(0, keepdims=True)
    return (joint[joint > 0] * np.log(joint[joint > 0] / apart[joint > 0])).sum()


def test_selection_order_matches_a_plain_search(spark, sf0001):
    rows = observations.cleaned_rows(spark, sf0001).toPandas()
    left = [f for f in FEATURES if np.isfinite(rows[f]).all()]
    chosen, want = [], []
    while left:
        scores = {}
        for f in left:
            relevance = shared_information(rows[f], rows.target)
            redundancy = np.mean([shared_information(rows[f], rows[s]) for s in chosen]) if chosen else 0.0
            scores[f] = (relevance, redundancy, relevance - redundancy)
        best = max(left, key=lambda f: (round(scores[f][2], 9), -FEATURES.index(f)))
        left.remove(best)
        chosen.append(best)
        want.append((len(chosen), best, *scores[best]))
    got = sorted(map(tuple, observations.feature_selection_order(spark, sf0001).collect()))
    assert [r[:2] for r in got] == [r[:2] for r in want]
    assert np.allclose([r[2:] for r in got], [r[2:] for r in want], atol=1e-9)


def test_selection_order_ties_and_missing_pairs(spark):
    """Made-up figures: two features tell the same, a third has no figures at all."""
    pairs = [("a", "b", 0.5), ("a", "t", 0.7), ("b", "t", 0.7), ("c", "t", 0.1), ("a", "c", 0.0), ("b", "c", 0.0)]
    shared = spark.createDataFrame(pairs, "col1 string, col2 string, mi double")
    found = sorted(map(tuple, features.selection_order(shared, ["a", "b", "c", "d"], "t").collect()))
    assert [r[1] for r in found] == ["a", "b", "c"] and found[1][3:] == pytest.approx((0.5, 0.2))
    assert features.selection_order(shared.limit(0), ["a", "b"], "t").count() == 0
