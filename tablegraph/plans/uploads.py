"""Jobs over uploaded CSV observation files.

Uploads arrive as lines (``file_name, line_no, line``): the table of lines the loader
keeps, or the lines of real files read with ``tablegraph.sources.csv.read_csv_lines``.
Each line is validated against the declared observation layout; rejected lines go to a
quarantine table with their position, accepted records to a Parquet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.functions.columns import FEATURES, KEY, TARGET, observation_frame
from tablegraph.operators import algorithms, cleaning, drift, model, statistics
from tablegraph.operators.graph import feature_graph
from tablegraph.plans.observations import VALUE_COLUMNS, complete_rows, n_rows, observations
from tablegraph.session import join_path, materialize, scratch_path
from tablegraph.sources.csv import parse_lines
from tablegraph.sources.tables import read_table, write_graph, write_table


def ingest_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Validate upload lines; write ``quarantine`` and ``accepted``; return the accepted rows."""
    parsed = parse_lines(lines).cached()
    write_table(parsed.rejected, join_path(out_dir, "quarantine"))
    accepted = write_table(parsed.accepted, join_path(out_dir, "accepted"))
    parsed.marked.unpersist()
    return accepted


def csv_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted upload records, typed, with their file name and line number."""
    lines = read_table(spark, data_dir, "csv_lines")
    return ingest_lines(lines, out_dir or scratch_path(spark, "csv-ingest"))


def configured_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The configured batch run over the uploads: ingest, clean, build the feature graph
    (threshold 0.5, every row), run PageRank, components and triangles, write every
    result under ``out_dir`` and return the graph-level features."""
    out = out_dir or scratch_path(spark, "configured-run")
    accepted = csv_ingest(spark, data_dir, join_path(out, "ingest"))
    rows = observation_frame(accepted)
    cleaned = write_table(cleaning.clean(rows, FEATURES, TARGET), join_path(out, "cleaned"))
    pairs = statistics.correlation_pairs(cleaned, FEATURES, 0.5)
    g = write_graph(feature_graph(cleaned, pairs, FEATURES, TARGET), join_path(out, "feature_graph"))
    write_table(algorithms.pagerank_small(g, rounds=20), join_path(out, "pagerank"))
    comps = write_table(algorithms.connected_components(g), join_path(out, "components"))
    write_table(algorithms.triangle_count(g), join_path(out, "triangles"))
    feats = algorithms.graph_features(g, components=comps)
    return write_table(feats, join_path(out, "graph_features"))


def gbt_score_uploads(spark: SparkSession, data_dir: str, out_dir: str | None = None, **params) -> DataFrame:
    """Train the boosted trees on every complete observation and score complete uploads."""
    out = out_dir or scratch_path(spark, "gbt-uploads")
    fitted = model.fit(complete_rows(spark, data_dir), FEATURES, TARGET, join_path(out, "model"), **params)
    accepted = csv_ingest(spark, data_dir, join_path(out, "ingest"))
    scoreable = cleaning.drop_incomplete(accepted, VALUE_COLUMNS)
    scores = model.score(fitted, scoreable, ["file_name", "line_no", KEY, TARGET])
    return write_table(scores, join_path(out, "scores"))


def upload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every uploaded file and column, how far values and gaps are from the observation
    table's, to be looked at before the file is used."""
    return drift.column_drift(csv_ingest(spark, data_dir), observations(spark, data_dir), VALUE_COLUMNS, "file_name")


def refresh_feature_graph(spark: SparkSession, data_dir: str, threshold: float = 0.5,
                          out_dir: str | None = None) -> DataFrame:
    """Add the uploads to the observation table and report how the column links change.

    Writes the quarantined lines, the merged table and the new feature graph. Returns the
    pairs linked before, after or both, with both correlations (NULL where undefined).
    """
    out = out_dir or scratch_path(spark, "refresh")
    columns = [KEY, *VALUE_COLUMNS]
    before = n_rows(spark, data_dir)
    merged = write_table(before.select(columns).unionByName(
        observation_frame(ingest_lines(read_table(spark, data_dir, "csv_lines"), out)).select(columns)),
        join_path(out, "observations"))

    def correlations(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        cleaned = cleaning.clean(rows, FEATURES, TARGET)
        return cleaned, materialize(statistics.correlation_pairs(cleaned, FEATURES, threshold=0.0)
                                    .withColumnRenamed("correlation", name))

    _, old = correlations(before, "correlation_before")
    cleaned, new = correlations(merged, "correlation_after")
    links = new.where(F.abs("correlation_after") >= threshold).withColumnRenamed("correlation_after", "correlation")
    write_graph(feature_graph(cleaned, links, FEATURES, TARGET), join_path(out, "graph"))
    was, now = (F.coalesce(F.abs(c) >= threshold, F.lit(False)) for c in ("correlation_before", "correlation_after"))
    return old.join(new, ["col1", "col2"], "full").where(was | now).withColumn(
        "change", F.when(was & now, "kept").when(now, "added").otherwise("removed"))
