import re

from pyspark.sql import functions as F

from tablegraph.llm import urls
from tablegraph.llm.queries import URL_RULES


def plain_parts(url):
    rest = (url or "").partition("://")
    if not rest[1]:
        return "", ""
    host = re.split(r"[/?#]", rest[2])[0]
    path = re.split(r"[?#]", rest[2][len(host):])[0]
    return "".join(c.lower() if c.isascii() else c for c in host), path


def plain_rule(host, path):
    def fits(rule):
        name, _, rest = rule.partition("/")
        return (host == name or host.endswith("." + name)) and path.startswith("/" + rest)

    return max(filter(fits, URL_RULES), key=len, default=None)


def test_rules_and_trees(spark, data_root):
    odd = [None, "", "no scheme/x", "http://", "https://EXAMPLE.org", "http://example.org/es/?a=b", "ftp://É.com/fr/x#y",
           "http://notorg/", "http://example.org/en/17", "http://a://b/c", "http://x.com?u=http://y/de/", "x://a\nb.org/"]
    pages = spark.read.parquet(f"{data_root}/sf0.1/pages.parquet").select("page_id", "url")
    made_up = spark.createDataFrame([(-i, u) for i, u in enumerate(odd, 1)], "page_id long, url string")
    df = pages.union(made_up).withColumn("features", F.lit("taken")).withColumn("label", F.lit(3))
    known = {r.page_id: r.url for r in df.collect()}
    rows = urls.judge_urls(df, URL_RULES).collect()
    assert len(rows) == len(known)
    right = []
    for r in rows:
        host, path = plain_parts(known[r.page_id])
        rule = plain_rule(host, path)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        if rule:
            assert r.verdict == URL_RULES[rule]
        elif host:
            right.append((r.verdict == "block") == bool(set(re.split("[.-]", host)) & set(urls.BLOCK_WORDS)))
    assert sum(right) / len(right) > 0.95


def test_given_labels_single_class_and_empty_table(spark):
    df = spark.createDataFrame([(1, "http://a.net/"), (2, None), (2, None)], "page_id long, url string")
    labelled = spark.createDataFrame([("http://b.net/", 1), ("http://c.net/", None)], "url string, label int")
    assert [r.verdict for r in urls.judge_urls(df, {}, labelled=labelled).collect()] == ["block"] * 3
    assert [r.verdict for r in urls.judge_urls(df, URL_RULES, labelled=labelled.limit(0)).collect()] == ["allow"] * 3
    assert urls.judge_urls(df.limit(0), URL_RULES).count() == 0


def test_a_frequent_url_is_learned_from_once(spark):
    labelled = spark.createDataFrame([("http://a.net/", "a.net", "/", 1), ("http://b.org/", "b.org", "/", 0)] * 20,
                                     "url string, host string, path string, label int")
    _, rates, usual = urls.train_url_trees(labelled, max_rows=20, rounds=1)
    assert usual == 0.5 and rates.count() == 2
