"""Queries over stored tables, against plain Python on the same rows."""

import hashlib
import re

import pytest

from tablegraph.llm import queries


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}


def test_document_secrets(spark, sf001, documents):
    kinds = {"assign": (r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
             "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}
    found = queries.document_secrets(spark, sf001).collect()
    assert len(found) == len(documents) and any(r["spans"] for r in found)
    for r in found:
        spans = [(m.start(), n, kind, m.end()) for n, (kind, (pattern, group, least)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, documents[r["doc_id"]]) if len(m[group]) >= least]
        joined = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans))
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(s[2] == k for s in spans) for k in kinds]
        assert r["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()


def test_infilled_documents(spark, sf001, documents):
    found = queries.infilled_documents(spark, sf001).collect()
    assert {r["doc_id"]: r["restored_sha256"] for r in found} == {
        i: hashlib.sha256(t.encode()).hexdigest() for i, t in documents.items()}
    assert len({r["form"] for r in found}) == 3
