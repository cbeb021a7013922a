import random
import re

from pyspark.sql import functions as F

from tablegraph.llm import rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    """The base measures, counted plainly."""
    text = text or ""
    words = WORD.findall(text)
    runs = {}
    for i in range(len(words) - 7):
        runs.setdefault(tuple(words[i:i + 8]), []).append(i)
    covered = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered))


def test_measures_match_a_plain_count(spark, odd_docs, odd_texts, sf0001):
    real = spark.read.parquet(f"{sf0001}/documents.parquet")
    for docs, texts in ((odd_docs, dict(odd_texts)), (real, {r.doc_id: r.text for r in real.collect()})):
        found = rules.apply_rules(docs).collect()
        assert len(found) == len(texts)
        for r in found:
            n, *rest = want = measures(texts[r.row.doc_id])
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
            assert r.base_failed == (n < 20 or 100 * rest[-1] > 30 * n)
            assert not (r.kept and r.base_failed)


def test_verdict_is_that_of_all_rules_in_any_order(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = rules.measured(docs)
    failed = rules.base_failed()
    for rule in rules.standard_rules().values():
        failed = failed | rule
    want = {r.id: r.ok for r in rows.select(F.col("row.doc_id").alias("id"), (~failed).alias("ok")).collect()}
    assert {r.row.doc_id: r.kept for r in rules.apply_rules(docs).collect()} == want
    assert 0.5 < sum(want.values()) / len(want) < 1


def test_blank_lines_do_not_hide_repeated_ones(spark):
    """Six made-up lines in mixed order, so that no longer passage repeats."""
    draw = random.Random(1)
    text = "\n\n".join(draw.choice(["red", "green", "blue", "white", "black", "brown"]) for _ in range(30))
    row = rules.apply_rules(spark.createDataFrame([(text,)], "text string")).first()
    assert not row.base_failed and not row.kept


def test_strict_and_cheap_rules_come_first(spark):
    docs = spark.createDataFrame([("word " * 30,)] * 50, "text string")
    never = F.length(F.regexp_replace("text", "(w|o)+r?", "")) < 0
    order = rules.order_rules(docs, {"never": never, "always": F.col("n_words") > 0})
    assert order == ["always", "never"]


def test_a_rule_s_own_time_counts(spark, sf001):
    """Counting capitals takes most of the time and rejects little, so it comes last."""
    order = rules.order_rules(spark.read.parquet(f"{sf001}/documents.parquet"), rules.standard_rules())
    assert order[-1] == "capitals"


def test_repeated_rows_are_judged_alike(spark):
    """Made-up rows, each of them three times, one with a null text."""
    rows = [(1, " ".join(f"w{i}" for i in range(30))), (2, "short"), (None, None)] * 3
    found = rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.row.doc_id, r.kept) for r in found), key=str) == sorted(
        [(1, True), (2, False), (None, False)] * 3, key=str)


def test_empty_table(spark, odd_docs):
    assert rules.apply_rules(odd_docs.limit(0)).count() == 0
