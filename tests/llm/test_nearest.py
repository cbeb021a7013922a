import numpy as np
import pytest
from pyspark.sql import functions as F

from tablegraph.llm import nearest


def plain_search(rows, k):
    ids = np.array([i for i, _ in rows])
    data = np.array([v for _, v in rows], float)
    found = {}
    for i, v in zip(ids, data):
        if i % 100 == 0:
            distance = np.sqrt(np.square(data - v).sum(1))
            order = [j for j in np.lexsort((ids, distance)) if ids[j] != i][:k]
            found[int(i)] = [(int(ids[j]), float(distance[j])) for j in order]
    return found


def searched(df, **settings):
    found = {}
    for r in sorted(nearest.nearest_neighbours(df, F.col("vec_id") % 100 == 0, **settings).collect()):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    return found


@pytest.mark.parametrize("block", [100, 8192])
def test_recall_against_all_distances(spark, data_root, block):
    df = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet")
    want = plain_search([(r.vec_id, r.embedding) for r in df.collect()], 10)
    got = searched(df, block=block, query_block=block // 10)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.99 * sum(map(len, want.values()))


def test_odd_vectors_copies_and_ties(spark):
    """Vectors made up for the test: 40 copies of one, and some that take no part."""
    odd = [(500, None), (501, [0.0, 0.0]), (502, [float("nan"), 1.0]), (503, [None, 1.0]), (600, [float("inf"), 1.0]),
           (None, [1.0, 2.0])]
    rows = [(i, [1.0, 2.0]) for i in range(40)] + [(100, [1.0, 2.5]), (200, [3.0, 1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("rank", F.lit("x"))
    for block in (7, 8192):
        assert searched(df, block=block, query_block=1) == plain_search(rows, 10)
    few = df.where("vec_id in (0, 3, 5, 500)")
    assert searched(few) == {0: [(3, 0.0), (5, 0.0)]}
    assert searched(df.limit(0)) == {}


def test_error_bound_holds():
    rng = np.random.default_rng(3)
    data, query = rng.normal(size=(4000, 64)), rng.normal(size=64)
    centre, turn = data.mean(0), nearest.rotation(64)
    guess, bound = nearest.estimate(*nearest.encode(data, centre, turn), turn @ (query - centre), 64, 4.0)
    assert (np.abs(guess - np.square(data - query).sum(1)) <= bound).mean() > 0.999


def test_repeated_rows_count_once(spark):
    """Every vector occurs three times; each query still gets ten different neighbours."""
    rng = np.random.default_rng(9)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(150, 8)))]
    df = spark.createDataFrame(rows * 3, "vec_id long, embedding array<double>").repartition(4)
    found = searched(df)
    assert found == plain_search(rows, 10)
    assert all(len({i for i, _ in near}) == 10 for near in found.values())
