"""From raw documents to a mixed, encoded training corpus.

Each stage takes the documents that the stage before it kept and is written before the next
one reads it, so a stopped run loses at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.llm import mixing, pieces, quality, rules, simhash
from tablegraph.llm.queries import tokenizer_file
from tablegraph.session import scratch_path
from tablegraph.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.3."""
    labels = read_table(spark, sf_dir, "labels").where(~quality.held_out())
    model = quality.train_quality(docs, labels)
    return docs.where(quality.quality_score(model)("text") >= 0.3)


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return rules.apply_rules(docs).where("kept").select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights.

    Rows are told apart by a hash of what they hold, as ids may be missing or occur again.
    Equal rows are taken equally often.
    """
    rows = docs.withColumn("__row", F.xxhash64("doc_id", "source", "text"))
    taken = mixing.mix_sources(rows, key="__row").where("taken > 0").groupBy("__row").agg(
        F.max(F.col("taken") / F.col("size")).cast("int").alias("__times"))
    return rows.join(taken, "__row").withColumn(
        "__time", F.explode(F.sequence(F.lit(1), "__times"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of every document of the mix."""
    return pieces.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_by_rules),
    ("near duplicates", keep_one_copy),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
