"""Saved rounds of an iterative graph job.

An iterative job writes its per-vertex state every few rounds as a Parquet table
partitioned by round number, under a folder the caller names (on a cluster, a shared
one). The write cuts the plan's lineage, and a job started again with the same folder
resumes from the last complete round instead of starting over. A one-row ``meta`` table
records what the state belongs to, so a folder is never resumed against other input.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablegraph.session import delete_folder, join_path, list_folder, path_exists


class RoundStore:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.rounds_path = join_path(folder, "rounds")
        self.meta_path = join_path(folder, "meta")
        self._written: set[int] = set()

    def check_meta(self, meta: dict) -> None:
        """Record ``meta`` for a new folder, or make sure it matches the saved one."""
        try:
            saved = self.spark.read.parquet(self.meta_path).first()
        except AnalysisException:
            saved = None
        if saved is None:
            row = self.spark.createDataFrame([tuple(meta.values())], list(meta.keys()))
            row.coalesce(1).write.mode("overwrite").parquet(self.meta_path)
            return
        if saved.asDict() != meta:
            raise ValueError(
                f"saved rounds in {self.folder} belong to other input ({saved.asDict()} != {meta})"
            )

    def latest(self, at_most: int | None = None) -> int:
        """The highest whole round not above ``at_most``, or 0 when none is saved.

        A round counts only with the marker that Spark writes last, so one that a lost
        driver left half written is ignored.
        """
        whole = [int(p.rpartition("round=")[2]) for p in list_folder(self.spark, self.rounds_path)
                 if path_exists(self.spark, join_path(p, "_SUCCESS"))]
        return max([r for r in whole if at_most is None or r <= at_most], default=0)

    def _round_path(self, round_no: int) -> str:
        return join_path(self.rounds_path, f"round={round_no}")

    def load(self, round_no: int) -> DataFrame:
        return self.spark.read.parquet(self._round_path(round_no))

    def save(self, df: DataFrame, round_no: int) -> DataFrame:
        """Write one round and return it read back, with a flat plan.

        Each round has its own folder, written with overwrite, so a round repeated after
        a failure replaces its partial output instead of adding to it.
        """
        df.write.mode("overwrite").parquet(self._round_path(round_no))
        self._written.add(round_no)
        return self.load(round_no)

    def drop(self, round_no: int) -> None:
        """Delete a round, if this store wrote it."""
        if round_no in self._written:
            delete_folder(self.spark, self._round_path(round_no))
            self._written.discard(round_no)
