"""Nearest neighbours of a query set through randomly rotated one-bit codes.

Vectors are centred, rotated by a random orthogonal matrix and reduced to their signs. Two
scalars are kept with each code: the vector's length and how well the signs represent it.
With them, the inner product of a query with the packed bits estimates the true one, within
a bound that holds with a chosen confidence (Gao and Long, 2024). Only vectors whose bound
reaches into the best ``k`` are measured on the original numbers.

Every query meets every vector, in blocks of bounded size: a task holds one block of vectors
and one block of queries, and returns the best of that block for each query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rotation(width: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray):
    """Packed signs, lengths, and the inner products of unit vectors with their signs."""
    turned = (vectors - centre) @ turn.T
    length = np.linalg.norm(turned, axis=1)
    signs = turned > 0
    fit = np.abs(turned).sum(1) / np.maximum(length, 1e-300) / np.sqrt(turned.shape[1])
    return np.packbits(signs, axis=1), length, np.where(length > 0, fit, 1.0)


def estimate(codes, length, fit, query: np.ndarray, width: int, confidence: float):
    """Estimated squared distances from a rotated, centred query, and their error bounds."""
    size = np.linalg.norm(query)
    unit = query / max(size, 1e-300)
    # A table per byte of the codes: the sum of the query's parts where the byte has ones.
    parts = np.zeros(codes.shape[1] * 8)
    parts[:width] = unit
    tables = parts.reshape(-1, 8) @ _BYTES.T
    ones = tables[np.arange(codes.shape[1]), codes].sum(1)
    product = (2 * ones - unit.sum()) / np.sqrt(width) / fit
    error = confidence * np.sqrt(np.maximum(1 - fit**2, 0)) / fit / np.sqrt(max(width - 1, 1))
    scale = 2 * length * size
    return length**2 + size**2 - scale * product, scale * error


_BYTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(float)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                 confidence: float = 4.0) -> list[tuple[int, int, float]]:
    """The ``k`` nearest of ``vectors`` for each query, without the query's own row."""
    centre, turn = vectors.mean(0), rotation(vectors.shape[1])
    codes, length, fit = encode(vectors, centre, turn)
    turned = (queries - centre) @ turn.T
    found = []
    for q, exact, query in zip(query_ids, queries, turned, strict=True):
        guess, bound = estimate(codes, length, fit, query, len(centre), confidence)
        other = ids != q
        reach = np.where(other, guess + bound, np.inf)
        limit = np.partition(reach, k - 1)[k - 1] if len(ids) > k else np.inf
        near = np.flatnonzero(other & (guess - bound <= limit))
        distance = np.sqrt(np.square(vectors[near] - exact).sum(1))
        best = np.lexsort((ids[near], distance))[:k]
        found += [(int(q), int(ids[near[i]]), float(distance[i])) for i in best]
    return found


def usable_vector(v: Column) -> Column:
    """Neither null nor all zero, and every component a finite number."""
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id",
                       vector: str = "embedding", block: int = 8192, query_block: int = 65_536) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` nearest rows by Euclidean distance.

    Queries are the rows where ``is_query`` holds; candidates are all rows but the query's
    own. Ties go to the smaller key. Vectors that are null, zero or hold null or non-finite
    components take no part, nor do rows without a key; vectors of different lengths are never
    compared. Rows equal in key and vector count once. With ``k`` or fewer candidates, all are
    returned, and an empty table gives an empty result. A task holds about ``block`` vectors and
    ``query_block`` queries; every vector is sent once for each block of queries.
    """
    rows = vectors.where(F.col(key).isNotNull() & usable_vector(F.col(vector))).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("v"),
        F.size(vector).alias("width"), F.coalesce(is_query, F.lit(False)).alias("asks")).dropDuplicates(["id", "v"])
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    across, down = max(1, -(-total // block)), max(1, -(-asking // query_block))

    def spread(own: int, other: int, own_first: bool) -> Column:
        mine = F.pmod(F.xxhash64("id"), F.lit(own)).cast("int")
        pair = (lambda o: F.struct(mine.alias("x"), o.alias("y"))) if own_first else (
            lambda o: F.struct(o.alias("x"), mine.alias("y")))
        return F.inline(F.transform(F.sequence(F.lit(0), F.lit(other - 1)), pair))

    cells = ["width", "x", "y"]
    pool = rows.select("id", "v", "width", spread(across, down, True)).groupBy(*cells)
    asked = rows.where("asks").select("id", "v", "width", spread(down, across, False)).groupBy(*cells)

    def matrix(t: pa.Table) -> np.ndarray:
        return t.column("v").combine_chunks().flatten().to_numpy().reshape(len(t), -1).astype(float)

    def search(right: pa.Table, left: pa.Table) -> pa.Table:
        found = search_block(right.column("id").to_numpy(), matrix(right), left.column("id").to_numpy(),
                             matrix(left), k) if len(right) and len(left) else []
        q, v, s = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(v, pa.int64()),
                         "score": pa.array(s, pa.float64())})

    best = pool.cogroup(asked).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
