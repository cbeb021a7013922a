"""The stages of the corpus pipeline on small rows made up for the tests."""

from collections import Counter

import pytest

import corpus_pipeline


@pytest.fixture
def docs(spark):
    texts = [" ".join(f"{w}{i}" for i in range(50)) for w in ("ab", "cd", "ef", "gh")]
    rows = [(1, texts[0], "s"), (2, texts[0], "s"), (3, texts[1], None), (3, texts[1], None), (3, texts[2], "t"),
            (None, texts[3], "s"), (5, None, "t"), (6, "too short", "s")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_rules_drop_short_and_empty_texts(spark, docs):
    kept = corpus_pipeline.keep_by_rules(spark, docs, None)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == {1: 1, 2: 1, 3: 3, None: 1}


def test_one_document_of_each_group_stays(spark, docs):
    kept = corpus_pipeline.keep_one_copy(spark, docs, None)
    assert Counter(r.doc_id for r in kept.collect()) == {1: 1, 3: 2, None: 1, 5: 1, 6: 1}


def test_mix_repeats_rows_at_most_twice(spark, docs):
    given = Counter(map(tuple, docs.collect()))
    mixed = Counter(map(tuple, corpus_pipeline.mix(spark, docs, None).collect()))
    assert mixed and all(n <= 2 * given[row] for row, n in mixed.items())
    words = sum(n * len((row[1] or "").split()) for row, n in given.items())
    assert abs(sum(n * len(row[1].split()) for row, n in mixed.items()) - 1.5 * words) <= 100


def test_quality_stage_drops_bad_documents_only(spark, tmp_path):
    good = [" ".join(f"word{(i * k) % 97}" for i in range(60 + k)) + "." for k in range(1, 41)]
    bad = ["$$$ BUY!!! NOW!!! ### " * (5 + k) for k in range(40)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == set(range(40))


def test_empty_table(spark, docs):
    for stage in (corpus_pipeline.keep_by_rules, corpus_pipeline.keep_one_copy, corpus_pipeline.mix):
        assert stage(spark, docs.limit(0), None).count() == 0
