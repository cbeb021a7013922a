import hashlib

import pytest

from tablegraph.llm import infill
from tablegraph.llm.infill import infill_digests, infill_texts

COLUMNS = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(key, text):
    """The whole output at once, by string slicing."""
    text = text or ""
    h = [int(sha(f"1:{'' if key is None else key}")[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if text == "" or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 90:
        return text, (key, len(text), "plain", None, None, sha(text), sha(text))
    a, b = sorted([h[0] % (len(text) + 1), h[1] % (len(text) + 1)])
    form = "spm" if h[3] % 100 < 20 else "psm"
    whole = (f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}" if form == "spm"
             else f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")
    return whole, (key, len(text), form, a, b - a, sha(whole), sha(text))


def in_order(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("longest", [7, 1 << 16])
def test_equals_whole_texts(spark, odd_texts, longest):
    rows = [(i, t) for i, t in odd_texts] + [(None, "no id"), (None, None), (3, "same id"), (3, "same id"), (8, "a<M>b"),
                                             (9, "<"), (10, "P>" * 30), (11, "<<P" * 9)]
    docs = spark.createDataFrame([(t, i, "x", 1) for i, t in rows], "text string, doc_id long, form string, n int")
    digests = infill_digests(docs.repartition(3), longest=longest)
    assert digests.columns == COLUMNS
    assert in_order(tuple(r) for r in digests.collect()) == in_order(expected(*r)[1] for r in rows)
    texts = infill_texts(docs, longest=longest).collect()
    assert in_order((r["doc_id"], r["output"]) for r in texts) == in_order((i, expected(i, t)[0]) for i, t in rows)
    assert {r["form"] for r in texts} == {"plain", "psm", "spm"}


def test_many_copies_of_one_row(spark):
    docs = spark.range(3000).selectExpr("id div 2000 * id as doc_id", "repeat('copied text ', 20) as text").repartition(6)
    found = infill_digests(docs, longest=50).groupBy("doc_id", "restored_sha256").count().collect()
    assert {(r["doc_id"], r["count"]) for r in found} == {(0, 2000)} | {(i, 1) for i in range(2000, 3000)}
    assert {r["restored_sha256"] for r in found} == {sha("copied text " * 20)}


def test_text_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([("k", "some text")], "doc_id string, text string")
    assert tuple(infill_digests(docs).first()) == expected("k", "some text")[1]
    assert infill_digests(docs.limit(0)).collect() == infill_texts(docs.limit(0)).collect() == []


def test_settings_choose_the_forms():
    def forms(**settings):
        return {infill.plan_text(i, "text", **settings).form for i in range(300)}

    assert forms(rate=0) == {"plain"}
    assert forms(rate=100, suffix_first=100) == {"spm"}
    assert forms(rate=100, suffix_first=0, seed=7) == {"psm"}
