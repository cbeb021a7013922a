"""A content-addressed web archive.

An archive has two tables. ``payloads`` holds each distinct payload once, under its SHA-256.
``headers`` holds the exact WARC header block of every record. Joining the two on the digest
gives the original records back, byte for byte.

A payload that occurs again is recorded as a ``revisit`` that refers to the record with the
smallest key; payloads too short to be worth it are always whole ``response`` records.

Payloads are known by the digest of their bytes as read. Reading a record whose payload is
missing or changed is an error; ``damaged_records`` lists such records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.session import join_path, tabulate

_END = "\r\n"


def _field(name: str) -> Column:
    return F.regexp_extract("header", rf"(?md)^{name}: ([^\r\n]*)", 1)


def write_archive(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                  date: str = "1970-01-01T00:00:00Z", revisit_bytes: int = 100) -> None:
    """Archive every row of ``pages``; keys identify records and must be whole numbers.

    Null payloads count as empty, a null URL or key is left out of the header. Rows that
    occur again each have a record, an empty table gives an empty archive. ``date`` is the
    capture time that the headers state.
    """
    body = F.encode(F.coalesce(F.col(f"`{payload}`"), F.lit("")), "UTF-8")
    rows = pages.select(F.col(f"`{key}`").alias("id"), F.col(f"`{url}`").alias("url"), body.alias("payload"))
    facts = rows.select("id", "url", F.sha2("payload", 256).alias("digest"),
                        F.octet_length("payload").alias("bytes"))
    # Counted before the shuffle: a payload with very many copies is one row per task and key.
    named = facts.groupBy("digest", "id").agg(F.count(F.lit(1)).alias("rows"))
    first = F.min(F.struct(F.isnull("id").alias("unnamed"), F.col("id").alias("owner"), "rows"))
    owners = tabulate(named.groupBy("digest").agg(first.alias("first")).select("digest", "first.owner", "first.rows"),
                      "first-records")
    seen = facts.join(owners.drop("rows"), "digest")
    again = (F.col("bytes") >= revisit_bytes) & ~F.col("id").eqNullSafe(F.col("owner"))
    # A URL with line breaks would end its header line, so these are percent-encoded.
    safe_url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = F.concat_ws(
        _END, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("id").cast("string"), F.lit(">")),
        F.lit(f"WARC-Date: {date}"), F.concat(F.lit("WARC-Target-URI: "), safe_url),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(again, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("owner").cast("string"), F.lit(">"))),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("Content-Length: "), F.when(again, F.lit(0)).otherwise(F.col("bytes")).cast("string")),
        F.lit(_END))
    seen.select(header.alias("header")).write.parquet(join_path(path, "headers"))

    def stored(of: DataFrame) -> DataFrame:
        own = F.col("id").eqNullSafe(F.col("owner")) & (F.col("hash") == F.col("digest"))
        return rows.select("id", F.sha2("payload", 256).alias("hash"), "payload").join(
            of, own, "left_semi").select(F.col("hash").alias("digest"), "payload")

    # Only where the first record itself occurs again do payloads have to be compared.
    single, repeated = stored(owners.where("rows = 1")), stored(owners.where("rows > 1"))
    single.unionByName(repeated.dropDuplicates(["digest"])).write.parquet(join_path(path, "payloads"))


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """The fields of every record header: key, type, digest, the key referred to, and the block."""
    def number(name: str) -> Column:
        return F.regexp_extract(_field(name), r"(-?\d+)>$", 1).try_cast("long")

    return spark.read.parquet(join_path(path, "headers")).select(
        number("WARC-Record-ID").alias("id"),
        _field("WARC-Type").alias("record_type"),
        F.regexp_extract(_field("WARC-Payload-Digest"), r"sha256:(\w+)", 1).alias("digest"),
        number("WARC-Refers-To").alias("refers_to"), "header")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Each distinct payload once, under the digest taken from its bytes as read."""
    return spark.read.parquet(join_path(path, "payloads")).select(
        F.sha2("payload", 256).alias("digest"), "payload")


def damaged_records(spark: SparkSession, path: str) -> DataFrame:
    """``id, digest`` of the records whose payload is missing or no longer has its digest."""
    return read_headers(spark, path).join(read_payloads(spark, path), "digest", "left_anti").select("id", "digest")


def _sound(column: str) -> Column:
    """The column of a joined payload; an error where the join found none."""
    lost = F.concat(F.lit("missing or damaged payload sha256:"), "digest")
    return F.when(F.col(column).isNull(), F.raise_error(lost)).otherwise(F.col(column))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``id, record, payload``: the record as it stands in a WARC file, and its full payload,
    which for a revisit is that of the record it refers to."""
    joined = read_headers(spark, path).join(read_payloads(spark, path), "digest", "left").withColumn(
        "payload", _sound("payload"))
    own = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return joined.select("id", F.concat(F.encode("header", "UTF-8"), own, F.lit(b"\r\n\r\n")).alias("record"), "payload")


def archive_index(spark: SparkSession, path: str) -> DataFrame:
    """``id, payload_bytes, payload_digest, record_type, refers_to``, from the stored bytes."""
    stored = read_payloads(spark, path).select(
        "digest", F.octet_length("payload").cast("long").alias("payload_bytes"))
    return read_headers(spark, path).join(stored, "digest", "left").select(
        "id", _sound("payload_bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type",
        "refers_to")
