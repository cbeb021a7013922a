import random
import re

import pytest
from pyspark.sql import functions as F

from tablegraph.llm.secret_scan import (ANY, BASE_RULES, SERVICE_RULES, Rule, find_secrets, secret_spans, spans_text,
                                        trigram_query)

# All secrets in this file are made up for the tests.
HEX = "0123456789abcdef" * 2
SECRETS = [
    "password = hunter22", "PassWord:'abc.def'", "api_key=\"A1b2C3d4\"", "APIKEY : x/y+z=1", "token=short", "secret=12345",
    "secret=token:abcdefgh", "token=token=token=abcdef", "passwd  =  'qwertz1'", "tokens: abcdef", "AKIA" + "Q7" * 8, "AKIAQQ",
    "AKIA" + "Z9" * 40, HEX, HEX[:23], HEX[:24], HEX.upper(), "Key ſecret=abcdef", "toKen=abcdefgh",
    "ghp_" + "aB3" * 12, "xoxb-" + "12345-" * 5, "AIza" + "x" * 35, "sk_live_" + "a1" * 10,
    "eyJhbGciOiJIUzI1.eyJzdWIiOiIxMjM0.c2lnbmF0dXJl", "-----BEGIN RSA PRIVATE KEY-----", "-----BEGIN PRIVATE KEY-----",
]


def plain(text, rules):
    """Every rule tried on the whole text."""
    found = []
    for n, r in enumerate(rules):
        for m in re.finditer(r.pattern.replace("(?i:", "(?ai:"), text or ""):
            if len(m.group(r.value)) >= r.least:
                found.append((m.start(), n, m.end()))
    return [(rules[n].kind, a, b) for a, n, b in sorted(found)]


def made_up_texts():
    rng = random.Random(4)
    glue = [" ", "\n", "", ".", "é", "日本", "\U0001f600", " the ", "=", ": "]
    return ["".join(rng.choice(SECRETS + glue * 3) for _ in range(rng.randrange(12))) for _ in range(600)]


def test_equals_plain_search(spark, odd_texts):
    texts = [t for _, t in odd_texts] + SECRETS + made_up_texts() + ["x" * 300_000 + SECRETS[0]]
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)], "id int, text string, secrets string")
    rules = BASE_RULES + SERVICE_RULES
    for r in find_secrets(docs.repartition(3)).collect():
        assert [tuple(s) for s in r["secrets"]] == plain(texts[r["id"]], rules), texts[r["id"]][:200]


def test_every_secret_kind_is_found(spark):
    docs = spark.createDataFrame([(s,) for s in SECRETS], "text string")
    kinds = {s["kind"] for r in find_secrets(docs).collect() for s in r["secrets"]}
    assert kinds == {r.kind for r in BASE_RULES + SERVICE_RULES}
    prose = spark.createDataFrame([("The secret of a good token economy: keep the password policy simple.",)], "text string")
    assert prose.select(secret_spans(F.col("text"))).first()[0] == []


@pytest.mark.parametrize("pattern, query", [
    ("AKIA[A-Z0-9]+", ("and", ("or", ("and", b"aki", b"kia")))),
    ("[0-9a-f]+", ANY),
    ("ab", ANY),
    ("ab|cdef", ANY),
    ("(abc)?x", ANY),
    ("(abc)*xyz", ("and", ("or", ("and", b"xyz")))),
    ("(abc|xyz)+", ("and", ("or", ("and", b"abc"), ("and", b"xyz")))),
    ("a[0-9]bcd", ("and", ("or", ("and", b"bcd")))),
    ("api_?key", ("or", ("and", b"api", b"i_k", b"key", b"pi_", b"_ke"), ("and", b"api", b"ike", b"key", b"pik"))),
])
def test_queries_follow_from_expressions(pattern, query):
    def same(q):
        return q if isinstance(q, bytes) else (q[0], frozenset(map(same, q[1:])))

    assert same(trigram_query(pattern)) == same(query)


def test_no_match_escapes_its_query(spark):
    """Texts that match odd expressions hold what the query asks for."""
    rules = [Rule(str(i), p) for i, p in enumerate([
        "(ab|c(de|fg)h)ijk", "x{3}", "(?:foo|ba[rz]){2}", "q?u?i?c?k", "a.c", "(?i:HeLLo) *world", "é+", "ab{0,2}c", "(abcd|)e"])]
    texts = ["abijk", "cdehijk", "cfghijk", "xxx", "foobar", "bazfoo", "k", "abc", "hello world", "HELLOworld", "é", "ac",
             "abbc", "e", "abcde", ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in docs.select("text", secret_spans(F.col("text"), rules).alias("s")).collect():
        assert [tuple(s) for s in r["s"]] == plain(r["text"], rules)


def test_spans_as_text(spark):
    row = spark.createDataFrame([("é token=abcdef " + HEX,)], "text string").select(
        spans_text(secret_spans(F.col("text"))).alias("s"), spans_text(secret_spans(F.lit(None).cast("string"))).alias("e"))
    assert tuple(row.first()) == ("assign:2:14,hex:15:47", "")
    assert find_secrets(spark.createDataFrame([], "text string")).collect() == []
