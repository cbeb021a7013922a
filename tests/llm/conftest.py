import os

import pytest


@pytest.fixture(scope="session")
def word_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def piece_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: null, empty, blank, repeated, very long, with symbols."""
    passage = " ".join(f"w{i}" for i in range(30))
    texts = [None, "", " \n\t ", "one", "two words", "Two WORDS", f"{passage} and {passage}", passage,
             passage.replace("w7", "x7"), "same line\nsame line\n\nsame line ", "a b été 日本語 \U0001f600",
             "### *** $$$ | | <b> & %", "LOUD WORDS! " * 40, "aa " * 5000, "x" * 60000, "\x1c a\x0bb\x0cc\r\nd "]
    return list(enumerate(texts + texts[:7]))


@pytest.fixture
def odd_docs(spark, odd_texts):
    """The odd texts with extra columns named like results, and one row that occurs twice."""
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "kept?", 1.5) for i, t in odd_texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string, score double")
