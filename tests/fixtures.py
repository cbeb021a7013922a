"""Small hand-checkable inputs and brute-force versions used across the tests."""

from __future__ import annotations

import collections

import numpy as np
import pandas as pd

from tablegraph.operators.graph import Graph

FEATURES = [f"feature_{i}" for i in range(1, 16)]

# A seven-vertex graph: a triangle 1-2-3 with a tail to 4, a separate edge 5->6, and an
# isolated vertex 7.
TINY_EDGES = [(1, 2), (1, 3), (2, 3), (3, 4), (5, 6)]


def tiny_graph(spark, symmetric: bool = False) -> Graph:
    edges = list(TINY_EDGES)
    if symmetric:
        edges += [(b, a) for a, b in TINY_EDGES]
    v = spark.createDataFrame([(i,) for i in range(1, 8)], "id bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    return Graph(v, e)


def graph_of(spark, n_vertices, edges) -> Graph:
    v = spark.createDataFrame([(i,) for i in range(n_vertices)], "id bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    return Graph(v, e)


def pagerank_brute_force(vertices, edges, rounds, reset=0.15):
    pos = {v: i for i, v in enumerate(vertices)}
    n = len(vertices)
    out = collections.Counter(s for s, _ in edges)
    r = np.ones(n)
    src = np.array([pos[s] for s, _ in edges], dtype=int)
    dst = np.array([pos[d] for _, d in edges], dtype=int)
    w = np.array([1.0 / out[s] for s, _ in edges])
    for _ in range(rounds):
        c = np.zeros(n)
        if len(edges):
            np.add.at(c, dst, r[src] * w)
        r = reset + (1 - reset) * c
    r = r * n / r.sum()
    return {v: r[pos[v]] for v in vertices}


def components_brute_force(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in vertices}


def triangles_brute_force(vertices, edges):
    adj = collections.defaultdict(set)
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    count = collections.Counter()
    total = 0
    for u in adj:
        for v in adj[u]:
            if v > u:
                for w in adj[u] & adj[v]:
                    if w > v:
                        total += 1
                        count[u] += 1
                        count[v] += 1
                        count[w] += 1
    return {v: count[v] for v in vertices}, total, adj


def property_graph_frames(folder):
    nodes = pd.read_parquet(f"{folder}/graph_nodes.parquet")
    edges = pd.read_parquet(f"{folder}/graph_edges.parquet")
    ids = set(nodes.id)
    valid = edges[edges.src.isin(ids) & edges.dst.isin(ids)]
    return nodes, valid


def complete_rows_frame(folder):
    obs = pd.read_parquet(f"{folder}/observations.parquet")
    return obs[["obs_id"] + FEATURES + ["target"]].dropna()


def similarity_brute_force(rows: np.ndarray, keys, radius=1.0):
    """All pairs (i < j) of finite rows within ``radius``, by brute force."""
    finite = np.isfinite(rows).all(axis=1)
    idx = np.where(finite)[0]
    z = rows[idx]
    out = {}
    for a in range(len(idx)):
        d = np.sqrt(((z[a + 1:] - z[a]) ** 2).sum(axis=1))
        for off in np.where(1.0 / (1.0 + d) > 1.0 / (1.0 + radius))[0]:
            b = a + 1 + off
            out[(keys[idx[a]], keys[idx[b]])] = d[off]
    return out
