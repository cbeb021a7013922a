import random
import string
import struct

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tablegraph.llm import pieces


def test_chunks_of_any_text_give_the_model_s_ids(piece_model):
    coder, draw = pieces.Pieces(piece_model), random.Random(5)
    some = [p for p in sorted(coder.known) if p.isalpha()][::97]
    kinds = [string.ascii_letters + string.digits + "+/", "ab -=", some, ["日本", "é", "the", " ", "\n", "  ", "aaaa"]]
    for n in range(400):
        text = "".join(draw.choices(kinds[n % 4], k=draw.randrange(200)))
        whole = coder.model.normalize(text)
        cuts = coder.cuts(whole, draw.choice([20, 33, 60]))
        chunks = list(zip(cuts, cuts[1:]))
        states = pieces.boundary_states([coder.transfer(whole, a, b) for a, b in chunks])
        ids = [i for (a, b), s, e in zip(chunks, states, states[1:]) for i in coder.trace(whole, a, b, s, e)]
        assert ids == coder.model.encode(text)


def test_combining_is_associative():
    rng = np.random.default_rng(0)
    a, b, c = (np.where(rng.random(s) < 0.5, 0.0, -np.inf) for s in ((2, 3), (3, 4), (4, 2)))
    left, right = pieces.combine(pieces.combine(a, b), c), pieces.combine(a, pieces.combine(b, c))
    assert np.array_equal(left, right)


def test_documents_round_trip(spark, odd_docs, odd_texts, piece_model):
    model = SentencePieceProcessor(model_file=piece_model)
    want = sorted((i, model.encode(t or "")) for i, t in odd_texts)
    for chunk in (500, 1 << 16):
        coded = pieces.encode_pieces(odd_docs, piece_model, chunk=chunk)
        rows = coded.select("doc_id", "ids", pieces.decode_pieces(piece_model)("ids").alias("text")).collect()
        assert sorted((r.doc_id, r.ids) for r in rows) == want
        assert {r.doc_id: r.text for r in rows} == {i: t or "" for i, t in odd_texts}
    assert pieces.encode_pieces(odd_docs.limit(0), piece_model).count() == 0


def test_unigram_models_are_refused(tmp_path):
    """A unigram model made up for the test, written field by field."""
    def piece(text, score, kind):
        body = b"\x0a" + bytes([len(text.encode())]) + text.encode() + b"\x15" + struct.pack("<f", score)
        body += b"\x18" + bytes([kind])
        return b"\x0a" + bytes([len(body)]) + body

    made = piece("<unk>", 0, 2) + piece("\u2581a", -1.25, 1) + piece("a", -2.5, 1)
    file = tmp_path / "unigram.model"
    file.write_bytes(made)
    with pytest.raises(ValueError, match="pair-merging"):
        pieces.Pieces(str(file))


def test_repeated_rows_keep_their_result_rows(spark, piece_model):
    """Made-up rows, each of them three times, one long enough for chunks."""
    docs = spark.createDataFrame([(1, "one two"), (2, "ab=" * 300), (None, None)] * 3, "doc_id long, text string")
    found = pieces.encode_pieces(docs, piece_model, chunk=200).collect()
    assert len(found) == 9 and len({(r.doc_id, tuple(r.ids)) for r in found}) == 3
