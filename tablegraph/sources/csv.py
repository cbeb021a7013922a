"""CSV input: plain scans with inferred types, and validated ingestion of uploaded files.

Uploaded files are handled as lines (``file_name, line_no, line``) so that every
rejected line can be set aside with its position. ``read_csv_lines`` turns files in a
folder into that shape; ``parse_lines`` validates and types the lines with Spark SQL
expressions only (split on commas outside quotes, strict patterns, ``try_`` casts), so
parsing runs in generated code on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.functions.columns import FEATURES, TARGET, all_of

# The declared layout of an uploaded observation file: column name and kind, in order.
OBSERVATION_UPLOAD_LAYOUT: list[tuple[str, str]] = (
    [("obs_id", "long"), ("site", "string"), ("recorded_at", "timestamp")]
    + [(f, "double") for f in FEATURES]
    + [(TARGET, "double"), ("note", "string")]
)

# A comma that is followed by an even number of double quotes is outside any quoted field.
_SPLIT_OUTSIDE_QUOTES = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_MISSING = ("", "NA")


@dataclass(frozen=True)
class ParsedLines:
    """Validated lines: ``marked`` holds every non-skipped line with an ``__ok`` flag."""

    marked: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.marked.where(F.col("__ok")).drop("line", "__ok")

    @property
    def rejected(self) -> DataFrame:
        return self.marked.where(~F.col("__ok")).select("file_name", "line_no", "line")

    def cached(self) -> "ParsedLines":
        """Keep the parsed lines so that writing both outputs parses each line once."""
        return ParsedLines(self.marked.persist(StorageLevel.MEMORY_AND_DISK))


def scan_csv(spark: SparkSession, path: str, header: bool = True, schema: str | None = None,
             recursive: bool = True) -> DataFrame:
    """Read CSV files; column types are inferred from the values unless ``schema`` is given.

    Errors (a missing path, say) propagate. Inference costs an extra pass over the data;
    production jobs should pass ``schema``.
    """
    reader = spark.read.option("header", header).option("recursiveFileLookup", recursive)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_csv_lines(spark: SparkSession, path: str, base: str | None = None) -> DataFrame:
    """Every line of the files under ``path`` as ``file_name, line_no, line``.

    Each file is read whole by one task (uploads are bounded in size) so that line
    numbers are exact; ``file_name`` is the path relative to ``base`` when given.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
        .select("path", F.decode(F.col("content"), "UTF-8").alias("value"))
    )
    return lines_of_files(files, base)


def lines_of_files(files: DataFrame, base: str | None = None) -> DataFrame:
    """Split whole-file rows ``(path, value)`` into numbered lines."""
    name = F.col("path")
    if base is not None:
        root = base.split("://")[-1].rstrip("/")
        name = F.regexp_extract(name, _regex_escape(root) + "/(.*)$", 1)
    parts = files.select(name.alias("file_name"), F.split(F.col("value"), "\n", -1).alias("ls"))
    # A final line break leaves one empty element that is not a line.
    parts = parts.select(
        "file_name",
        F.when(F.element_at("ls", -1) == "", F.slice("ls", 1, F.size("ls") - 1)).otherwise(F.col("ls")).alias("ls"),
    )
    return parts.select("file_name", F.posexplode("ls").alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def _regex_escape(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in s)


def _typed(raw: Column, kind: str) -> tuple[Column, Column]:
    """(parsed value, parse succeeded) for one raw field."""
    missing = raw.isin(*_MISSING)
    if kind == "string":
        return F.when(raw != "", raw), F.lit(True)
    if kind == "long":
        value = raw.try_cast("bigint")
        return F.when(~missing, value), missing | (raw.rlike(_INTEGER) & value.isNotNull())
    if kind == "double":
        special = (F.when(raw == "NaN", F.lit(float("nan")))
                   .when(raw == "Inf", F.lit(float("inf")))
                   .when(raw == "-Inf", F.lit(float("-inf"))))
        is_special = raw.isin("NaN", "Inf", "-Inf")
        value = F.when(is_special, special).when(raw.rlike(_DECIMAL), raw.try_cast("double"))
        return F.when(~missing, value), missing | is_special | raw.rlike(_DECIMAL)
    if kind == "timestamp":
        value = F.try_to_timestamp(F.concat(raw, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
        return F.when(~missing, value), missing | (raw.rlike(_TIMESTAMP) & value.isNotNull())
    raise ValueError(f"unknown field kind {kind!r}")


def parse_lines(lines: DataFrame, layout: Sequence[tuple[str, str]] = OBSERVATION_UPLOAD_LAYOUT,
                header: str | None = None) -> ParsedLines:
    """Validate and type CSV lines against ``layout``.

    A line is skipped when, after one trailing carriage return is dropped, it is empty or
    equals the header (by default the layout's names joined by commas). Fields split on
    commas outside double quotes and lose their enclosing quotes. A line is accepted when
    it has exactly ``len(layout)`` fields and every field parses; an empty field or ``NA``
    is NULL, except in text fields, which are kept verbatim with empty meaning NULL.
    Everything else is rejected, with ``file_name, line_no, line`` as read.
    """
    layout = list(layout)
    header = header if header is not None else ",".join(n for n, _ in layout)
    text = F.regexp_replace(F.col("line"), "\r$", "")
    fields = F.split(text, _SPLIT_OUTSIDE_QUOTES, -1)
    staged = lines.select("file_name", "line_no", "line", text.alias("__t"), fields.alias("__f"))
    staged = staged.where((F.col("__t") != "") & (F.col("__t") != F.lit(header)))
    # Numeric fields are typed together by one higher-order function over an array, so
    # the generated code holds one copy of the number rules instead of one per field.
    unquote = '^"(.*)"$'
    numeric = [i for i, (_, kind) in enumerate(layout) if kind == "double"]
    raw = staged.select(
        "file_name", "line_no", "line", F.size("__f").alias("__n"),
        *[F.regexp_replace(F.get(F.col("__f"), i), unquote, "$1").alias(f"__r{i}")
          for i, (_, kind) in enumerate(layout) if kind != "double"],
        F.transform(F.array(*[F.get(F.col("__f"), i) for i in numeric]),
                    lambda x: F.regexp_replace(x, unquote, "$1")).alias("__nums"),
    )
    typed_nums = raw.select(
        "*",
        F.transform("__nums", lambda x: _typed(x, "double")[0]).alias("__vals"),
        F.forall("__nums", lambda x: F.coalesce(_typed(x, "double")[1], F.lit(False))).alias("__nums_ok"),
    )
    values, oks = [], [F.col("__nums_ok")]
    for i, (name, kind) in enumerate(layout):
        if kind == "double":
            values.append(F.element_at("__vals", numeric.index(i) + 1).alias(name))
            continue
        v, ok = _typed(F.col(f"__r{i}"), kind)
        values.append(v.alias(name))
        oks.append(ok)
    good = (F.col("__n") == len(layout)) & all_of(oks)
    marked = typed_nums.select(
        "file_name", "line_no", "line", F.coalesce(good, F.lit(False)).alias("__ok"), *values
    )
    return ParsedLines(marked)
