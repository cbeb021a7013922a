"""Where jobs keep intermediate state.

Iterative jobs cut their lineage by writing a table to the folder the cluster names in
``spark.checkpoint.dir`` (or that ``SparkContext.setCheckpointDir`` set). On a local
master with no such folder a fresh private folder is created, which is what tests and
single-machine runs need; on a cluster a missing setting is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_OUTPUT_CONF = "spark.tablegraph.outputDir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a private one only on a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: iterative jobs keep their "
            "state there so that they survive executor loss"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablegraph-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name for one run's outputs.

    Outputs go under ``spark.tablegraph.outputDir`` when it is set, else beside the
    checkpoints. The folder is not created here; writers create it.
    """
    base = spark.conf.get(_OUTPUT_CONF, None) or checkpoint_dir(spark)
    return join_path(base, f"{name}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def _hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, through which the cluster's own stores are reached."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Paths directly inside a folder; none when it does not exist."""
    p, fs = _hadoop_path(spark, path)
    return [s.getPath().toString() for s in fs.listStatus(p)] if fs.exists(p) else []


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete an intermediate table. Callers pass only folders that they wrote in this run."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the reliable checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def tabulate(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a Parquet table and read it back.

    Unlike a checkpoint, the table tells Spark its size, so a join can broadcast it when it is
    small and shuffle it when it is not. Zstandard packs hashes, numbers and text much closer
    than the default does.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
