"""The operators applied to whole tables with production settings.

Each function takes a session and the folder of the tables and returns a DataFrame.
Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.llm import (archive, infill, mixing, nearest, pages, phrases, pieces, quality, rules, secret_scan,
                            simhash, tokens, urls)
from tablegraph.session import scratch_path
from tablegraph.sources.tables import read_table

#: Host and path rules for URLs.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base measures and the cascade's verdict for every document."""
    judged = rules.apply_rules(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("row.doc_id", *[c for c in judged.columns if c != "row"])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return quality.score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return pages.main_text(read_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mix of one and a half times the corpus."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and index them as read back."""
    path = scratch_path(spark, "tokens")
    tokens.write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return tokens.token_index(spark, path)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and describe the records as read back."""
    path = scratch_path(spark, "archive")
    archive.write_archive(read_table(spark, data_dir, "pages"), path)
    return archive.archive_index(spark, path).withColumnRenamed("id", "page_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page's URL, by rule or by shape."""
    return urls.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    coded = pieces.encode_pieces(read_table(spark, data_dir, "documents"), model)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                        pieces.decode_pieces(model)("ids").alias("decoded"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its middle moved behind its end, as digests of both texts."""
    return infill.infill_digests(read_table(spark, data_dir, "documents"))


def telling_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where secrets stand in each document: counts and a digest for the basic kinds, places for all."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = [r.kind for r in secret_scan.BASE_RULES]

    def of_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in base]
    basic = secret_scan.spans_text(of_kind(*base))
    return found.select("doc_id", *counts, F.sha2(basic, 256).alias("base_sha256"),
                        secret_scan.spans_text(F.col("secrets")).alias("spans"))
