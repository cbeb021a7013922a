"""Quality rules as a short-circuit cascade, in DataFrame expressions only.

Every document gets a few base measures. The remaining rules then run as a cascade: a
document that fails one rule is not shown to the next. A sample tells how long each rule
takes and how many documents it rejects, and the rules run in the order of rejections per
second, so cheap and strict rules spare the expensive ones. A rule's time is that of the rule
alone, less what Spark needs for a rule that does nothing. The verdict is the same in any
order; only the time differs.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8


def bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words inside runs of ``window`` words that occur twice or more in the text.

    Runs are compared by a 64-bit hash. Texts without a repeated run, the usual case, stop
    after one distinct count; in the others the runs are sorted by hash, so that equal ones
    lie side by side, and the lengths that the repeated runs cover are added up in text order.
    """
    def covered(runs: Column) -> Column:
        tagged = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            return F.array_sort(F.transform(
                F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])),
                lambda x: x["i"]))

        total = F.aggregate(
            bind(tagged, starts), F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")),
            lambda a, i: F.struct((a["n"] + F.least(F.lit(window), i - a["last"])).alias("n"), i.alias("last")))
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), total["n"]).otherwise(0)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    runs = bind(hashes, lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - window), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(window)])))
    return F.when(F.size(words) > window, bind(runs, covered)).otherwise(0).cast("long")


def _worded_lines() -> Column:
    return F.filter(F.split("text", "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (the input row), ``text`` (null read as empty) and the base measures.

    Wrapping the row keeps the measures apart from input columns of the same names.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    split = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), body.alias("text"),
                        F.split(body, SPACE, -1).alias("parts"))
    words = split.withColumn("words", F.array_remove("parts", ""))
    return words.select(
        "row", "text", F.size("words").cast("long").alias("n_words"),
        (F.length("text") - F.size("parts") + 1).cast("long").alias("word_chars"),
        (F.size(F.split("text", SYMBOLS, -1)) - 1).cast("long").alias("n_symbols"),
        bind(_worded_lines(), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"))


def base_failed(min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """Too short, or too large a share of repeated runs."""
    return (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def _share(pattern: str, of: str) -> Column:
    return (F.size(F.split("text", pattern, -1)) - 1) / F.greatest(F.size(F.split("text", of, -1)) - 1, F.lit(1))


def standard_rules() -> dict[str, Column]:
    """Rules over ``text`` and the base measures, each true for a document to reject."""
    return {
        "symbols": F.col("n_symbols") > 0.3 * F.col("n_words"),
        "word length": (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 25 * F.col("n_words")),
        # Lines are counted only where some repeat.
        "repeated lines": (F.col("n_dup_lines") > 0) & (2 * F.col("n_dup_lines") > F.size(_worded_lines())),
        "capitals": _share(r"\p{Lu}", r"\p{L}") > 0.5,
        "exclamations": F.size(F.split("text", "!", -1)) - 1 > 0.3 * F.col("n_words"),
    }


def _seconds(sample: DataFrame, rule: Column, times: int) -> float:
    """How long it takes to judge every row of the sample ``times`` times, the best of two runs."""
    again = sample.withColumn("__time", F.explode(F.sequence(F.lit(1), F.lit(times))))
    taken = []
    for _ in range(2):
        began = time.perf_counter()
        again.agg(F.count_if(rule)).first()
        taken.append(time.perf_counter() - began)
    return min(taken)


def order_rules(docs: DataFrame, rules: Mapping[str, Column], text: str = "text", sample_rows: int = 2000,
                seed: int = 7) -> list[str]:
    """Names of the rules, most rejections per second first.

    ``sample_rows`` bounds the expected size of the sample on which each rule is timed. A
    rule whose own time does not stand out from the job's judges the sample again, many times over.
    """
    chosen = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed)
    sample = measured(chosen, text).select(
        "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").persist()
    try:
        seen, *rejected = sample.agg(F.count(F.lit(1)), *map(F.count_if, rules.values())).first()
        idle = {times: _seconds(sample, F.col("n_words") < 0, times) for times in (1, 20)}
        gain = {}
        for (name, rule), n in zip(rules.items(), rejected, strict=True):
            for times, base in idle.items():
                own = _seconds(sample, rule, times) - base
                if own > 0.1:
                    break
            gain[name] = (n + 1) / (seen + 2) * times / max(own, 0.01)  # less is noise
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda name: -gain[name])


def apply_rules(docs: DataFrame, text: str = "text", rules: Mapping[str, Column] | None = None,
                sample_rows: int = 2000) -> DataFrame:
    """``row``, the base measures, ``base_failed`` and ``kept`` for every document.

    A null text counts as empty. Empty and short texts fail the base rule. Repeated rows are
    judged alike, and an empty table gives an empty result.
    """
    rules = standard_rules() if rules is None else rules
    rows = measured(docs, text)
    reject = base_failed()
    for name in order_rules(docs, rules, text, sample_rows):
        reject = reject | rules[name]  # the right side runs only where the left is false
    return rows.select("row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       base_failed().alias("base_failed"), (~reject).alias("kept"))
