"""Reading the project's tables and writing results.

Tables are Parquet folders or files named ``<name>.parquet`` under a data folder. Readers
return lazy DataFrames, so Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablegraph.operators.graph import Graph
from tablegraph.session import join_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (replacing what was there by default) and read it back.

    Parquet keeps NaN, infinities and NULLs bit for bit; CSV is written with a header.
    The returned frame reads the written files, not the input plan.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    spark = df.sparkSession
    if fmt == "parquet":
        writer.parquet(path)
        return spark.read.parquet(path)
    if fmt == "csv":
        writer.option("header", True).csv(path)
        return spark.read.option("header", True).schema(df.schema).csv(path)
    raise ValueError(f"unsupported format {fmt!r}")


def write_graph(graph: Graph, path: str, mode: str = "overwrite") -> Graph:
    """Write a graph's two tables to ``path/vertices`` and ``path/edges``; read them back."""
    v = write_table(graph.vertices, join_path(path, "vertices"), mode=mode)
    e = write_table(graph.edges, join_path(path, "edges"), mode=mode)
    return Graph(v, e)
