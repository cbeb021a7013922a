"""URL filters: exact rules for hosts and paths, and boosted trees for every other URL.

The trees see only the shape of a URL: lengths, depth, digits, letter entropy, parameters,
hyphens, and how often URLs under the same suffix were labelled to be blocked. They are
trained on labelled URLs. Everything runs in DataFrame expressions and Spark's own trees.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.llm.pages import host_of, path_of

FEATURES = ["length", "host_length", "depth", "labels", "hyphens", "digits", "entropy", "parameters",
            "longest_label", "suffix_rate", "suffix_length"]

#: Words that, as part of a host name, label a URL as one to block.
BLOCK_WORDS = ["ad", "ads", "adult", "bet", "bets", "casino", "cheap", "dating", "farm", "free", "loan", "loans",
               "pills", "poker", "porn", "sex", "spam", "track", "tracker", "viagra", "warez", "xxx"]


def match_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to verdict) that fits, else null.

    A rule fits its host and all hosts below it, where the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_words_label(host: Column, words: Sequence[str] = BLOCK_WORDS) -> Column:
    """1 where a part of the host name, split at dots and hyphens, is one of ``words``."""
    return F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, words))).cast("int")


def _shape(urls: DataFrame) -> DataFrame:
    """Add the lexical features but for the suffix rate. Needs ``url``, ``host`` and ``path``."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    letters = F.split(host, "")
    entropy = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda a, c: a - (
        F.size(F.filter(letters, lambda x: x == c)) / F.size(letters)) * F.log2(
        F.size(F.filter(letters, lambda x: x == c)) / F.size(letters)))
    return urls.withColumns({
        "suffix": F.substring_index(host, ".", -1),
        "length": F.length(url), "host_length": F.length(host), "depth": F.size(F.split(path, "/")) - 1,
        "labels": F.size(F.split(host, r"\.")), "hyphens": F.size(F.split(host, "-", -1)) - 1,
        "digits": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "entropy": entropy, "parameters": F.regexp_count(url, F.lit("[?&][^&=#]+=")),
        "longest_label": F.array_max(F.transform(F.split(host, r"\."), lambda x: F.length(x))),
        "suffix_length": F.length(F.substring_index(host, ".", -1))})


def _assembled(shaped: DataFrame, rates: DataFrame, usual: float) -> DataFrame:
    rated = shaped.join(F.broadcast(rates), "suffix", "left").withColumn(
        "suffix_rate", F.coalesce("suffix_rate", F.lit(usual)))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rated)


def train_url_trees(labelled: DataFrame, max_rows: int = 20_000, rounds: int = 10, depth: int = 4,
                    seed: int = 3) -> tuple[GBTClassificationModel | float, DataFrame, float]:
    """Fit on at most ``max_rows`` URLs of ``url, host, path, label``, those with the smallest hash.

    A URL counts once, however often it occurs, with the label that most of its rows have.
    Returns the trees, the block rate by suffix (no more rows than were trained on) and the
    rate over all. When the labels hold a single class, that class stands for the trees.
    """
    urls = labelled.where(F.col("label").isin(0, 1)).groupBy("url", "host", "path").agg(
        (F.avg("label") >= 0.5).cast("int").alias("label"))
    rows = _shape(urls.orderBy(F.xxhash64("url"), "url").limit(max_rows)).persist()
    try:
        total, blocked = rows.agg(F.count(F.lit(1)), F.sum("label")).first()
        usual = (blocked or 0) / max(total, 1)
        counted = rows.groupBy("suffix").agg(
            ((F.sum("label") + 10 * usual) / (F.count(F.lit(1)) + 10)).alias("suffix_rate")).collect()
        rates = labelled.sparkSession.createDataFrame(
            [(r.suffix, float(r.suffix_rate)) for r in counted], "suffix string, suffix_rate double")
        if usual in (0, 1):
            return float(usual), rates, usual
        trees = GBTClassifier(labelCol="label", maxIter=rounds, maxDepth=depth, seed=seed)
        return trees.fit(_assembled(rows, rates, usual)), rates, usual
    finally:
        rows.unpersist()


def judge_urls(pages: DataFrame, rules: Mapping[str, str], key: str = "page_id", url: str = "url",
               labelled: DataFrame | None = None, max_rows: int = 20_000) -> DataFrame:
    """``<key>, host, path, rule, verdict, block_score`` for every URL.

    The verdict is the fitting rule's, else that of the trees. ``labelled`` has ``url`` and
    ``label`` (1: block); without it, the URLs at hand are labelled by words in their host
    names. A null URL, or one without ``://``, has an empty host and path and is judged by the
    trees like any other. Repeated rows are judged alike; an empty table gives no rows.
    """
    def parts(df: DataFrame) -> DataFrame:
        return df.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))

    rows = parts(pages.select(F.col(f"`{key}`").alias("id"), F.col(f"`{url}`").alias("url")))
    known = (rows.withColumn("label", host_words_label(F.col("host"))) if labelled is None
             else parts(labelled.select("url", "label")))
    trees, rates, usual = train_url_trees(known.select("url", "host", "path", "label"), max_rows)
    if isinstance(trees, float):
        scored = rows.withColumn("block_score", F.lit(trees))
    else:
        scored = trees.transform(_assembled(_shape(rows), rates, usual)).withColumn(
            "block_score", vector_to_array("probability")[1])
    rule = match_rule(F.col("host"), F.col("path"), rules)
    verdict = F.create_map(*[F.lit(x) for item in rules.items() for x in item])[F.col("rule")] if rules else F.lit(None)
    return scored.withColumn("rule", rule).select(
        F.col("id").alias(key), "host", "path", "rule",
        F.coalesce(verdict, F.when(F.col("block_score") > 0.5, "block").otherwise("allow")).alias("verdict"),
        "block_score")
