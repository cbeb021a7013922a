"""Equivalent SQL for the jobs, runnable on a single-node SQL engine (DuckDB dialect).

Each constant states in plain SQL what one job returns, over the tables registered as
views under their names (``observations``, ``graph_nodes``, ``graph_edges``). They serve
as independent checks of the Spark jobs on small data; repetitive parts (the 105 column
pairs, the 15-step sequential filter, unrolled PageRank rounds) are generated by rule.
"""

from __future__ import annotations

from itertools import combinations

FEATURES = [f"feature_{i}" for i in range(1, 16)]
VALUES = FEATURES + ["target"]
_N_COLUMNS = ", ".join(["obs_id"] + VALUES)
_COMPLETE = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in VALUES)

COMPLETE_ROWS_SQL = f"SELECT {_N_COLUMNS} FROM observations WHERE {_COMPLETE}"

VALID_EDGES_SQL = (
    "SELECT * FROM graph_edges WHERE src IN (SELECT id FROM graph_nodes) "
    "AND dst IN (SELECT id FROM graph_nodes)"
)


def _sequential_filter(source: str) -> str:
    """CTEs c0..c15: each feature's bounds over the rows the earlier features kept."""
    parts = [f"c0 AS ({source})"]
    for k, f in enumerate(FEATURES, start=1):
        parts.append(
            f"b{k} AS (SELECT count({f}) AS n, avg({f}) AS m, stddev_samp({f}) AS s FROM c{k - 1})"
        )
        parts.append(
            f"c{k} AS (SELECT c{k - 1}.* FROM c{k - 1}, b{k} WHERE NOT (n >= 2 AND isfinite(m) "
            f"AND isfinite(s)) OR {f} BETWEEN m - 3 * s AND m + 3 * s)"
        )
    return "WITH " + ",\n".join(parts)


SIGMA_FILTER_SQL = _sequential_filter(COMPLETE_ROWS_SQL) + f"\nSELECT {_N_COLUMNS} FROM c15"

CLEAN_DATA_SQL = (
    _sequential_filter(COMPLETE_ROWS_SQL)
    + "\nSELECT (SELECT count(*) FROM observations) AS rows_before, "
    "(SELECT count(*) FROM c15) AS rows_after, "
    "(SELECT count(*) FROM observations) - (SELECT count(*) FROM c15) AS rows_removed"
)

SIGMA_FILTER_SIMULTANEOUS_SQL = (
    f"WITH c AS ({COMPLETE_ROWS_SQL}), b AS (SELECT "
    + ", ".join(f"count({f}) AS n{i}, avg({f}) AS m{i}, stddev_samp({f}) AS s{i}"
                for i, f in enumerate(FEATURES))
    + f" FROM c) SELECT {', '.join('c.' + x for x in ['obs_id'] + VALUES)} FROM c, b WHERE "
    + " AND ".join(
        f"(NOT (n{i} >= 2 AND isfinite(m{i}) AND isfinite(s{i})) OR {f} BETWEEN m{i} - 3 * s{i} AND m{i} + 3 * s{i})"
        for i, f in enumerate(FEATURES))
)


def _pairs_sql(source: str, group: str | None = None) -> str:
    key = f"{group}, " if group else ""
    by = f" GROUP BY {group}" if group else ""
    selects = [
        f"SELECT {key}'{a}' AS col1, '{b}' AS col2, corr({a}, {b}) AS correlation, count(*) AS n_rows "
        f"FROM ({source}){by}"
        for a, b in combinations(FEATURES, 2)
    ]
    return "SELECT * FROM (" + " UNION ALL ".join(selects) + ") WHERE n_rows >= 2 AND isfinite(correlation) AND abs(correlation) >= 0.5"


CORRELATION_PAIRS_SQL = (
    f"SELECT col1, col2, correlation FROM ({_pairs_sql(COMPLETE_ROWS_SQL)})"
)

CORRELATION_PAIRS_BY_SITE_SQL = _pairs_sql(
    f"SELECT nullif(lower(trim(site, ' ')), '') AS site, * EXCLUDE (site) FROM observations "
    f"WHERE {_COMPLETE} AND nullif(lower(trim(site, ' ')), '') IS NOT NULL", group="site")

QUANTILES_BY_SITE_SQL = (
    "WITH v AS (UNPIVOT (SELECT nullif(lower(trim(site, ' ')), '') AS site, COLUMNS('feature_[0-9]+') "
    f"FROM observations WHERE {_COMPLETE}) ON COLUMNS('feature_[0-9]+') INTO NAME feature VALUE v), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY site, feature ORDER BY v) AS k, "
    "count(*) OVER (PARTITION BY site, feature) AS n FROM v WHERE site IS NOT NULL) SELECT site, feature, "
    + ", ".join(f"max(v) FILTER (WHERE k = (n * {p} + 99) // 100) AS p{p}" for p in (25, 50, 75, 99))
    + " FROM r GROUP BY site, feature"
)

CORRELATION_SUMMARY_SQL = (
    f"WITH p AS ({CORRELATION_PAIRS_SQL}) SELECT "
    "coalesce(avg(abs(correlation)), 0) AS avg_correlation, "
    "coalesce(max(abs(correlation)), 0) AS max_correlation, "
    "coalesce(min(abs(correlation)), 0) AS min_correlation, "
    "coalesce(stddev_pop(abs(correlation)), 0) AS std_correlation, "
    "count(*) FILTER (WHERE abs(correlation) > 0.7) AS num_strong_correlations, "
    "count(*) FILTER (WHERE abs(correlation) > 0.3 AND abs(correlation) <= 0.7) AS num_moderate_correlations, "
    "count(*) / 120.0 AS correlation_density FROM p"
)

FEATURE_VERTICES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS id, '{c}' AS name, 'feature' AS type, avg({c}) AS mean, "
    f"stddev_samp({c}) AS std, abs(avg({c})) + stddev_samp({c}) AS importance FROM ({COMPLETE_ROWS_SQL})"
    for c in VALUES
)

FEATURE_EDGES_SQL = (
    f"WITH p AS ({CORRELATION_PAIRS_SQL}) "
    "SELECT col1 AS src, col2 AS dst, 'correlation' AS relationship, abs(correlation) AS weight, correlation FROM p "
    "UNION ALL SELECT col2, col1, 'correlation', abs(correlation), correlation FROM p"
)

SAMPLE_ROWS_SQL = (
    f"SELECT {_N_COLUMNS} FROM ({COMPLETE_ROWS_SQL}) "
    f"ORDER BY md5('42:' || CAST(obs_id AS VARCHAR)), {_N_COLUMNS} LIMIT 100"
)

_NUMBERED = (
    f"SELECT row_number() OVER (ORDER BY {_N_COLUMNS}) - 1 AS row_num, * FROM ({COMPLETE_ROWS_SQL})"
)

ASSIGN_ROW_IDS_SQL = (
    f"SELECT row_num, 'instance_' || CAST(row_num AS VARCHAR) AS id, {_N_COLUMNS} FROM ({_NUMBERED})"
)

INSTANCE_VERTICES_SQL = (
    f"SELECT 'instance_' || CAST(row_num AS VARCHAR) AS id, 'data_instance' AS type, "
    f"target AS target_value, {' + '.join(FEATURES)} AS feature_sum FROM ({_NUMBERED})"
)

DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS column, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
     f"CASE WHEN count({c}) >= 2 THEN stddev_samp(CAST({c} AS DOUBLE)) END AS stddev, "
     f"min(CAST({c} AS DOUBLE)) AS min, max(CAST({c} AS DOUBLE)) AS max, "
     f"CAST(NULL AS VARCHAR) AS min_str, CAST(NULL AS VARCHAR) AS max_str FROM observations"
     for c in ["obs_id"] + VALUES]
    + [f"SELECT '{c}', count({c}), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), "
       f"CAST(NULL AS DOUBLE), min({c}), max({c}) FROM observations" for c in ["site", "note"]]
)

# --- property graph --------------------------------------------------------------------------

IN_DEGREES_SQL = f"SELECT dst AS id, count(*) AS inDegree FROM ({VALID_EDGES_SQL}) GROUP BY dst"
OUT_DEGREES_SQL = f"SELECT src AS id, count(*) AS outDegree FROM ({VALID_EDGES_SQL}) GROUP BY src"
DEGREES_SQL = (
    f"SELECT id, count(*) AS degree FROM (SELECT src AS id FROM ({VALID_EDGES_SQL}) "
    f"UNION ALL SELECT dst FROM ({VALID_EDGES_SQL})) GROUP BY id"
)

GRAPH_METRICS_SQL = (
    f"WITH v AS (SELECT count(*) AS n FROM graph_nodes), e AS (SELECT count(*) AS m FROM ({VALID_EDGES_SQL})) "
    "SELECT n AS num_vertices, m AS num_edges, "
    "CASE WHEN n <= 1 THEN 0.0 ELSE 2.0 * m / (CAST(n AS DOUBLE) * (n - 1)) END AS density, "
    "CASE WHEN n = 0 THEN 0.0 ELSE 2.0 * m / n END AS avg_degree FROM v, e"
)

UNDIRECTED_EDGES_SQL = (
    f"SELECT least(src, dst) AS a, greatest(src, dst) AS b, count(*) AS n_rows FROM ({VALID_EDGES_SQL}) "
    "WHERE src <> dst GROUP BY 1, 2"
)

PAGERANK_EDGES_SQL = (
    f"WITH e AS ({VALID_EDGES_SQL}), o AS (SELECT src, count(*) AS out FROM e GROUP BY src) "
    "SELECT e.edge_id, e.src, e.dst, e.weight, 1.0 / o.out AS transition FROM e JOIN o USING (src)"
)

INDUCED_SUBGRAPH_SQL = (
    "WITH s AS (SELECT id FROM graph_nodes ORDER BY id LIMIT 100) "
    f"SELECT edge_id, src, dst, relationship, weight, seen_at, loaded_at FROM ({VALID_EDGES_SQL}) "
    "WHERE src IN (SELECT id FROM s) AND dst IN (SELECT id FROM s)"
)

_TRIANGLES = (
    f"WITH u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM ({VALID_EDGES_SQL}) "
    "WHERE src <> dst), t AS (SELECT x.a AS p, x.b AS q, y.b AS r FROM u x JOIN u y ON x.b = y.a "
    "JOIN u z ON z.a = x.a AND z.b = y.b), per AS (SELECT p AS id FROM t UNION ALL SELECT q FROM t "
    "UNION ALL SELECT r FROM t)"
)

TRIANGLE_COUNT_SQL = (
    _TRIANGLES + " SELECT n.id, coalesce(c.k, 0) AS count FROM graph_nodes n "
    "LEFT JOIN (SELECT id, count(*) AS k FROM per GROUP BY id) c USING (id)"
)

LOCAL_CLUSTERING_SQL = (
    _TRIANGLES + ", d AS (SELECT id, count(*) AS k FROM (SELECT a AS id FROM u UNION ALL SELECT b FROM u) GROUP BY id) "
    "SELECT n.id, coalesce(c.k, 0) AS triangles, coalesce(d.k, 0) AS neighbours, "
    "CASE WHEN coalesce(d.k, 0) < 2 THEN 0.0 ELSE 2.0 * coalesce(c.k, 0) / (d.k * (d.k - 1.0)) END AS clustering "
    "FROM graph_nodes n LEFT JOIN (SELECT id, count(*) AS k FROM per GROUP BY id) c USING (id) LEFT JOIN d USING (id)"
)

IMPORTANCE_DEGREE_SQL = (
    f"WITH d AS ({DEGREES_SQL}) SELECT id AS feature, CAST(degree AS DOUBLE) / (SELECT max(degree) FROM d) "
    "AS importance FROM d"
)


def _pagerank_sql(rounds: int) -> str:
    """Unrolled rounds, each reading the previous one once, then scaled to sum to V."""
    parts = [
        f"e AS ({VALID_EDGES_SQL})",
        "o AS (SELECT src, count(*) AS out FROM e GROUP BY src)",
        "l AS (SELECT e.src, e.dst, 1.0 / o.out AS w FROM e JOIN o USING (src))",
        "r0 AS (SELECT id, 1.0 AS pr FROM graph_nodes)",
    ]
    for k in range(1, rounds + 1):
        parts.append(
            f"r{k} AS (SELECT v.id, 0.15 + 0.85 * coalesce(s.c, 0) AS pr FROM graph_nodes v LEFT JOIN "
            f"(SELECT l.dst AS id, sum(r.pr * l.w) AS c FROM l JOIN r{k - 1} r ON r.id = l.src GROUP BY l.dst) s "
            "USING (id))"
        )
    return (
        "WITH " + ",\n".join(parts)
        + f"\nSELECT id, pr * (SELECT count(*) FROM r{rounds}) / (SELECT sum(pr) FROM r{rounds}) AS pagerank FROM r{rounds}"
    )


PAGERANK_SQL = _pagerank_sql(20)

TOP_RANKED_VERTICES_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY pagerank DESC, id) AS INTEGER) AS rank, id, pagerank "
    f"FROM ({PAGERANK_SQL}) ORDER BY pagerank DESC, id LIMIT 100"
)

IMPORTANCE_PAGERANK_SQL = (
    f"WITH p AS ({_pagerank_sql(10)}) SELECT id AS feature, "
    "CASE WHEN (SELECT max(pagerank) FROM p) > 0 THEN pagerank / (SELECT max(pagerank) FROM p) "
    "ELSE pagerank END AS importance FROM p"
)
