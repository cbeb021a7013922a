import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablegraph.llm import phrases
from tablegraph.llm.phrases import PhraseIndex, collocations, phrase_counts

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def brute_force(rows, least, top=2000, longest=5):
    """All phrases by sliding windows, and the definition applied word for word."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts.update((lang, tuple(words[i:i + k])) for i in range(len(words) - k + 1))
    often = {p: a for p, a in counts.items() if a >= least and len(p[1]) > 1}
    found = {}
    for (lang, words), a in often.items():
        inside = any(lang == other and a2 >= a and len(longer) > len(words) and any(
            longer[i:i + len(words)] == words for i in range(len(longer)))
            for (other, longer), a2 in often.items())
        if inside:
            continue
        n = totals[lang]
        cuts = [(1000 * a * n // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]],
                                           counts[lang, words[k:]], n))
    return [(lang, rank, p.decode(), -a, left, right, n, -score) for lang, all_of in sorted(found.items())
            for rank, (score, a, p, left, right, n) in enumerate(sorted(all_of)[:top], 1)]


def result(df):
    assert df.columns == COLUMNS
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture
def sayings():
    """Texts made up for the test, with phrases that repeat, overlap themselves and cross line ends."""
    rng = np.random.default_rng(5)
    words = ["new", "york", "New", "city", "of", "the", "été", "日本", "a", "a", "is", "\x0b", "end.", "so,on", "x\ty"]
    rows = [(str(rng.choice(["en", "fr"])), " ".join(rng.choice(words, rng.integers(0, 40)))) for _ in range(300)]
    rows += [("en", "a a a a a a a"), (None, "lone words here lone words here"), ("und", "lone words"), ("en", None),
             ("fr", ""), ("en", " \t\n .. "), ("en", "New York City is\r\nthe end!?"), ("en", "new york " * 3000)]
    return rows + rows[:40]


def test_index_finds_every_phrase_on_both_sides():
    rng = np.random.default_rng(1)
    row = np.append(rng.integers(0, 5, 400), 0)
    for length, found in enumerate(PhraseIndex(row, 6).all(), 2):
        expected = Counter(tuple(row[i:i + length]) for i in range(len(row) - length + 1) if all(row[i:i + length]))
        assert {tuple(s): c for s, c in zip(found.symbols, found.counts)} == expected


@pytest.mark.parametrize("bits", [1 << 15, 1 << 28])
def test_counts_do_not_depend_on_the_bits(spark, sayings, bits):
    docs = spark.createDataFrame(sayings, "lang string, text string")
    few = phrase_counts(docs, group="lang", least=9, most_bits=bits).where("phrase = 'new york'").collect()
    every = [len(re.findall("(?=new york\\b)", (t or "").lower())) for g, t in sayings if g == "en"]
    assert [r["n"] for r in few if r["group"] == "en"] == [sum(every)]


@pytest.mark.parametrize("least, top", [(4, 2000), (30, 2000), (2, 7)])
def test_equals_brute_force(spark, sayings, least, top):
    docs = spark.createDataFrame([(lang, text, "?", 1.0) for lang, text in sayings],
                                 "lang string, text string, phrase string, score double").repartition(5)
    assert result(collocations(docs, least=least, top=top)) == brute_force(sayings, least, top)


def test_small_parts_add_up(spark, sayings, monkeypatch):
    monkeypatch.setattr(phrases, "_PART", 500)
    batches = spark.createDataFrame(sayings, "group string, text string").fillna("").toArrow().to_batches()
    total = sum(b.column("n").to_pandas().sum() for b in phrases._hashed_counts(iter(batches)))
    monkeypatch.undo()
    assert total == sum(b.column("n").to_pandas().sum() for b in phrases._hashed_counts(iter(batches)))


def test_empty_and_odd_tables(spark, odd_docs):
    docs = odd_docs.withColumnRenamed("source", "lang")
    assert collocations(docs.limit(0)).collect() == []
    rows = [(r["lang"], r["text"]) for r in docs.collect()]
    assert result(collocations(docs, least=3)) == brute_force(rows, 3)


def test_scores_pass_64_bits(spark):
    """Counts as a very large corpus would give them."""
    a, n, left, right = 10**12, 10**14, 3 * 10**12, 2 * 10**12
    assert 1000 * a * n > 2**64
    found = spark.createDataFrame([(a, n, left, right)], "a long, total long, l long, r long").select(
        phrases.chance_score().alias("s")).first()["s"]
    assert found == 1000 * a * n // (left * right)


def test_counting_takes_little_memory_whatever_the_batch():
    rng = np.random.default_rng(3)
    text = " ".join(f"w{n}" for n in rng.zipf(1.3, 400) % 5000)
    batch = pa.RecordBatch.from_pydict({"text": [text] * (7_000_000 // len(text)), "group": ["en"] * (7_000_000 // len(text))})
    tracemalloc.start()
    try:
        assert sum(1 for _ in phrases._hashed_counts(iter([batch]))) > 1
        assert tracemalloc.get_traced_memory()[1] < 125_000_000
    finally:
        tracemalloc.stop()
