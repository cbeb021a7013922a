import zlib

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from tablegraph.llm import tokens


def test_files_hold_the_tokenizer_s_ids(spark, odd_docs, odd_texts, sf0001, word_tokenizer, tmp_path):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    real = spark.read.parquet(f"{sf0001}/documents.parquet")
    for n, (docs, texts) in enumerate(((odd_docs, odd_texts), (real, [(r.doc_id, r.text) for r in real.collect()]))):
        path, start, want = str(tmp_path / str(n)), 0, []
        for i, t in sorted(texts, key=lambda x: x[0]):
            ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
            want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
            start += len(ids)
        tokens.write_token_files(docs, path, word_tokenizer)
        assert sorted(map(tuple, tokens.token_index(spark, path).collect())) == want


def test_whole_texts_where_words_are_not_apart(word_tokenizer):
    other = tokens.Encoder(word_tokenizer.replace("word_bpe_49k", "byte_bpe_50k"))
    assert not other.by_word and tokens.Encoder(word_tokenizer).by_word


def test_encodings_and_page_index(spark, sf001, word_tokenizer, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    tokens.write_token_files(docs, str(tmp_path / "t"), word_tokenizer, row_group_bytes=1 << 16, page_bytes=1 << 14)
    files = [pq.ParquetFile(p) for p in sorted((tmp_path / "t").glob("*.parquet"))]
    assert any(f.num_row_groups > 1 for f in files)
    columns = [files[0].metadata.row_group(0).column(i) for i in range(3)]
    assert all(c.has_column_index and c.has_offset_index for c in columns[:2])
    assert "DELTA_BINARY_PACKED" in columns[0].encodings and "RLE_DICTIONARY" in columns[2].encodings


def test_empty_table(spark, odd_docs, word_tokenizer, tmp_path):
    tokens.write_token_files(odd_docs.limit(0), str(tmp_path / "e"), word_tokenizer)
    assert tokens.token_index(spark, str(tmp_path / "e")).count() == 0


def test_shared_and_missing_keys_count_in_file_order(spark, word_tokenizer, tmp_path):
    """Made-up rows: several texts under one key, equal rows, and rows without a key."""
    texts = ["one", "one two three", "a b", "one", "", None, "longer than all the others"]
    rows = [(k, t) for k in (None, 7, 7, 9) for t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    tokens.write_token_files(docs, str(tmp_path / "k"), word_tokenizer)
    stored, start = [], 0
    for file in sorted((tmp_path / "k").glob("*.parquet")):
        for r in pq.read_table(file).to_pylist():
            stored.append((r["doc_id"], start, zlib.crc32(np.array(r["ids"], "<u4").tobytes())))
            start += len(r["ids"])
    found = tokens.token_index(spark, str(tmp_path / "k")).select("doc_id", "start", "ids_crc32").collect()
    assert len(stored) == len(rows) and sorted(map(tuple, found), key=lambda r: r[1]) == stored
