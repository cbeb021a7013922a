"""Token ids in Parquet files that can be read in part.

A file holds documents in key order: the key, the number of tokens and the list of ids. Keys
and counts are delta-encoded, ids go through a dictionary, so an id takes as many bits as the
vocabulary needs. Row groups have a set size and every column has a page index: a reader that
asks for a range of keys, or only for the counts, skips everything else.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablegraph.operators.sampling import running_total


class WordMemory:
    """Remembers the ids of words, so that each distinct word is encoded once in a while.

    ``learn`` takes new words and returns their ids in a row and the number of each. Past
    ``most`` words the memory starts again.
    """

    def __init__(self, learn: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = 1_000_000):
        self.learn, self.most = learn, most
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids, self.ends = pa.array([], pa.string()), np.empty(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts given as lists of words, and where each text's ids begin and end."""
        coded = pc.dictionary_encode(texts.flatten())
        if len(self.words) > self.most:
            self._forget()
        place = pc.index_in(coded.dictionary, value_set=self.words)
        new, place = place.is_null().to_numpy(zero_copy_only=False), place.fill_null(0).to_numpy().copy()
        place[new] = len(self.words) + np.arange(new.sum())
        if new.any():
            words = coded.dictionary.filter(pa.array(new))
            ids, counts = self.learn(words.to_pylist())
            self.words = pa.concat_arrays([self.words, words])
            self.ids = np.concatenate([self.ids, ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
        word = place[coded.indices.to_numpy()]
        first, count = self.ends[word], self.ends[word + 1] - self.ends[word]
        done = np.r_[0, np.cumsum(count)]
        ids = self.ids[np.arange(done[-1]) + np.repeat(first - done[:-1], count)]
        return ids, done[np.r_[0, np.cumsum(texts.value_lengths().to_numpy())]]


class Encoder:
    """Encodes texts with a tokenizer, and each word only once where that is the same.

    Many tokenizers drop white space and never look past it, so a text's ids are those of its
    words in a row. Other tokenizers get the whole texts.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer, self.memory = Tokenizer.from_file(tokenizer_file), WordMemory(self._words)
        whole, *parts = self._plain(["It's  a\ttest,\n ok ", "It's", "a", "test,", "ok"])
        self.by_word = whole == [i for p in parts for i in p]

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Many words are encoded as one text; a token belongs to the word in which it starts."""
        ids, counts = [], []
        for i in range(0, len(words), 2000):
            part = words[i:i + 2000]
            starts = np.cumsum([0] + [len(w) + 1 for w in part[:-1]])
            found = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            at = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0]
            ids.append(np.array(found.ids, np.int32))
            counts.append(np.bincount(np.searchsorted(starts, at, "right") - 1, minlength=len(part)))
        return np.concatenate(ids), np.concatenate(counts)

    def encode(self, texts: pa.Array, end: list[int]) -> pa.Array:
        """Lists of ids, each followed by those of ``end``."""
        if not self.by_word:
            return pa.array([np.array(x + end, np.int32) for x in self._plain(texts.to_pylist())],
                            pa.list_(pa.int32()))
        ids, bounds = self.memory.encode(pc.ascii_split_whitespace(texts))
        ids = np.insert(ids, np.repeat(bounds[1:], len(end)), end * len(texts))
        return pa.ListArray.from_arrays((bounds + len(end) * np.arange(len(bounds))).astype(np.int32), ids)


@lru_cache(2)
def load_encoder(tokenizer_file: str) -> Encoder:
    """The tokenizer, read once in each Python worker, with the words it remembers."""
    return Encoder(tokenizer_file)


def encoded(tokenizer_file: str, end_id: int | None):
    """A column function: text to token ids, with ``end_id`` after each document."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        known, end = load_encoder(tokenizer_file), [] if end_id is None else [end_id]
        parts = [known.encode(texts.slice(i, 3000), end) for i in range(0, len(texts), 3000)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = 2,
                      key: str = "doc_id", text: str = "text", row_group_bytes: int = 32 << 20,
                      page_bytes: int = 256 << 10) -> None:
    """Write ``<key>, n_tokens, ids`` in ascending key order, one file per range of keys.

    A null text counts as empty. Rows without a key come first, rows that share a key are
    ordered by text, and an empty table gives files without rows. Texts are sorted before they are encoded, as they are
    smaller than their ids. ``tokenizer_file`` must be readable on every executor.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = encoded(tokenizer_file, end_id)
    rows = (docs.select(F.col(f"`{key}`").alias(key), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
            .repartitionByRange(parts, key).sortWithinPartitions(key, "text")
            .select(key, ids("text").alias("ids")))
    (rows.select(key, F.size("ids").cast("long").alias("n_tokens"), "ids").write
     .option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes)
     .option("parquet.writer.version", "PARQUET_2_0")
     .option(f"parquet.enable.dictionary#{key}", "false").option("parquet.enable.dictionary#n_tokens", "false")
     .option("compression", "zstd").parquet(path))


@F.arrow_udf(T.LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of a list's ids as little-endian unsigned 32-bit integers."""
    flat, ends = ids.flatten().to_numpy().astype("<u4"), np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
    return pa.array([zlib.crc32(flat[a:b].tobytes()) for a, b in zip(np.r_[0, ends[:-1]], ends)], pa.int64())


def token_index(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """``<key>, start, n_tokens, ids_crc32`` of each document in a folder of token files.

    ``start`` is the number of ids in all documents before it. Rows that share a key count in
    the order in which their file holds them.
    """
    read = spark.read.parquet(path).select(
        key, "n_tokens", ids_crc32("ids").alias("ids_crc32"), F.col("_metadata.row_index").alias("__place"))
    return running_total(read, [key, "__place"], "n_tokens", "start").select(key, "start", "n_tokens", "ids_crc32")
