import numpy as np
import pytest

from fixtures import FEATURES, complete_rows_frame, similarity_brute_force
from tablegraph.operators import graph, sampling
from tablegraph.plans import observations


def numbered(spark, rows, n_features):
    names = [f"f{i}" for i in range(n_features)]
    df = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)],
                               "key bigint, " + ", ".join(f"{c} double" for c in names))
    return sampling.assign_row_ids(df, "key"), names


def edges_of(spark, rows, n_features=2, **kw):
    nb, names = numbered(spark, rows, n_features)
    return {(r.src, r.dst): r for r in graph.similarity_edges(nb, names, **kw).collect()}


def test_edge_cases(spark):
    rows = [
        (0.0, 0.0), (0.0, 0.0),          # identical rows: weight 1
        (5.0, 5.0), (6.0, 5.0),          # exactly 1 apart: no edge
        (2.999, 9.0), (3.001, 9.0),      # either side of a cell boundary
        (-4.2, -7.1), (-4.6, -7.4),      # negative coordinates
        (float("inf"), 0.0), (float("nan"), 0.0),  # never linked
    ] + [(100.0 + 10 * i, 0.0) for i in range(4)]  # more than ten rows
    got = edges_of(spark, rows)
    assert got[("instance_0", "instance_1")].weight == 1.0
    assert ("instance_2", "instance_3") not in got
    assert got[("instance_4", "instance_5")].distance == pytest.approx(0.002)
    assert got[("instance_6", "instance_7")].distance == pytest.approx(0.5)
    assert set(got) == {("instance_0", "instance_1"), ("instance_4", "instance_5"), ("instance_6", "instance_7")}


def test_direction_follows_row_numbers_not_id_text(spark):
    rows = [(float(i) * 3, 0.0) for i in range(12)]
    rows[11] = (rows[2][0] + 0.5, 0.0)
    got = edges_of(spark, rows)
    assert set(got) == {("instance_2", "instance_11")}


@pytest.mark.parametrize("block_on", [None, [], ["f0", "f1", "f2"]])
def test_blocking_equals_brute_force_on_random_rows(spark, block_on):
    rng = np.random.default_rng(11)
    base = rng.normal(scale=0.8, size=(150, 4))
    rows = np.vstack([base, base[:30] + rng.normal(scale=0.05, size=(30, 4))])
    got = edges_of(spark, [tuple(map(float, r)) for r in rows], 4, block_on=block_on)
    ref = similarity_brute_force(rows, [f"instance_{i}" for i in range(len(rows))])
    assert set(got) == set(ref)
    assert all(abs(got[k].distance - ref[k]) < 1e-9 for k in ref)


def test_observation_similarity_matches_brute_force(spark, sf001):
    comp = complete_rows_frame(sf001).sort_values(["obs_id"] + FEATURES + ["target"]).reset_index(drop=True)
    ref = similarity_brute_force(comp[FEATURES].to_numpy(), [f"instance_{i}" for i in range(len(comp))])
    got = {(r.src, r.dst): r for r in observations.similarity_edges(spark, sf001).collect()}
    assert set(got) == set(ref)
    assert all(r.relationship == "similarity" and abs(r.weight - 1 / (1 + r.distance)) < 1e-12 for r in got.values())
    approx = {(r.src, r.dst): r.distance for r in observations.approx_similarity_edges(spark, sf001).collect()}
    assert set(approx) <= set(ref)
    assert len(approx) >= 0.9 * len(ref)
    assert all(abs(approx[k] - ref[k]) < 1e-9 for k in approx)


def test_many_rows_are_cut_into_cells_without_loss(spark, monkeypatch):
    monkeypatch.setattr(graph, "_COPY_COST", 5.0)  # as if there were far more rows
    rng = np.random.default_rng(8)
    x = rng.normal(scale=3, size=(900, 3))
    assert graph.choose_splits(x, len(x), 1.0, range(3))
    got = edges_of(spark, [tuple(map(float, r)) for r in x], 3)
    assert set(got) == set(similarity_brute_force(x, [f"instance_{i}" for i in range(len(x))]))


def test_rows_of_a_large_table_have_few_copies():
    """Millions of rows: cells are searched in large blocks instead of being cut ever smaller."""
    x = np.random.default_rng(4).normal(size=(3000, 15))
    copies = np.ones(len(x))
    for d, cuts in graph.choose_splits(x, 3_000_000, 1.0, range(15)).items():
        _, first, last = graph._overlaps(x[:, d], np.array(cuts), 1.0)
        copies *= last - first + 1
    assert copies.mean() < 16
