"""Phrases whose words occur together more often than chance would have it.

Texts are split into pieces at punctuation and line breaks, and pieces into words. Each part of
the corpus gets an index over its word numbers: the Burrows-Wheeler transform of the words in
order and of the words in reverse. A phrase is a range in both, and a step in either one finds
every word that comes before or after it, with counts. Counts are summed over the parts.

Most phrases are rare, so a first pass counts only words and pairs, by hash. A bit for each
frequent one (equal hashes only add candidates) tells the second pass where frequent phrases can
be at all; it counts those exactly. The bits take at most 32 MB, however large the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.llm.batches import text_bytes, text_parts
from tablegraph.session import tabulate

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_WORD = ~_BREAKS & ~np.isin(np.arange(256), list(b" \t"))
_BUCKET = 1 << 15  # bits in one of Spark's bitmaps
_PART = 3 << 20  # bytes of text in one index


# ---------------------------------------------------------------------------------------
# the index of one part
# ---------------------------------------------------------------------------------------


def _sorted_places(row: np.ndarray, depth: int) -> np.ndarray:
    """Rank of each place by the ``depth`` symbols that start there (0 follows the end)."""
    rank, known = np.unique(row, return_inverse=True)[1], 1
    while known < depth:
        step = min(known, depth - known)
        ahead = np.zeros_like(rank)
        ahead[:-step] = rank[step:] + 1
        rank = np.unique(rank * (len(row) + 1) + ahead, return_inverse=True)[1]
        known += step
    return rank


class _Transform:
    """The symbol before each sorted place, and where the place of that symbol is sorted to."""

    def __init__(self, row: np.ndarray, depth: int):
        order = np.argsort(_sorted_places(row, depth), kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(row))
        self.before = np.where(order > 0, row[order - 1], 0)
        self.to = place[order - 1]


@dataclass
class Phrases:
    """Phrases of one length: their symbols, counts, and first places in both transforms."""

    symbols: np.ndarray
    counts: np.ndarray
    places: list[np.ndarray]


class PhraseIndex:
    """Finds the phrases of up to ``depth`` symbols in ``row``; no phrase holds symbol 0."""

    def __init__(self, row: np.ndarray, depth: int):
        self.row, self.depth = row, depth

    @cached_property
    def _forward(self) -> _Transform:
        return _Transform(self.row, self.depth - 1)

    @cached_property
    def _reverse(self) -> _Transform:
        return _Transform(self.row[::-1], self.depth - 1)

    def single(self) -> Phrases:
        symbols, counts = np.unique(self.row, return_counts=True)
        first = np.cumsum(counts) - counts
        some = symbols != 0
        return Phrases(symbols[some, None], counts[some], [first[some]] * 2)

    def extend(self, phrases: Phrases, left: bool) -> Phrases:
        """Every phrase with one more symbol before it (``left``) or after it."""
        side, mine, other = (self._forward, 0, 1) if left else (self._reverse, 1, 0)
        ends = np.cumsum(phrases.counts)
        owner = np.repeat(np.arange(len(ends)), phrases.counts)
        at = np.arange(len(owner)) + (phrases.places[mine] - ends + phrases.counts)[owner]
        key = owner * (int(self.row.max(initial=0)) + 1) + side.before[at]
        order = np.argsort(key, kind="stable")
        starts = np.flatnonzero(np.diff(key[order], prepend=-1))
        at, owner = at[order], owner[order[starts]]
        counts = np.diff(np.append(starts, len(order)))
        symbol = side.before[at[starts]]
        # In the other transform, the longer phrases follow each other in the order of the new symbol.
        shift = starts - (ends - phrases.counts)[owner]
        places = [None, None]
        places[mine] = np.minimum.reduceat(side.to[at], starts) if len(starts) else starts
        places[other] = phrases.places[other][owner] + shift
        some = symbol != 0
        old, new = phrases.symbols[owner], symbol[:, None]
        return Phrases(np.hstack([new, old] if left else [old, new])[some], counts[some], [p[some] for p in places])

    def all(self) -> Iterator[Phrases]:
        """Phrases of 2 symbols, of 3, and so on, grown on either side in turn."""
        found = self.single()
        for length in range(2, self.depth + 1):
            found = self.extend(found, left=length % 2 == 0)
            yield found


# ---------------------------------------------------------------------------------------
# words of texts
# ---------------------------------------------------------------------------------------


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit hash of two."""
    h = (a * np.uint64(0x9E3779B97F4A7C15) + b) * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ h >> np.uint64(29)


class Words:
    """The words of some texts in order: symbols from 1 on for each pair of group and word."""

    def __init__(self, texts: pa.StringArray, groups: pa.Array):
        data, bounds = text_bytes(texts)
        data = _LOWER[data]
        inside = _WORD[data]
        start = inside.copy()
        start[1:] &= ~inside[:-1]
        edges = bounds[:-1][bounds[:-1] < bounds[1:]]
        start[edges] = inside[edges]
        starts = np.flatnonzero(start)
        letters = np.cumsum(inside, dtype=np.int32)
        ends = np.append(letters[starts] - 1, letters[-1:] if len(letters) else [0]).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(data[inside]))
        coded = words.dictionary_encode()
        self.words = coded.dictionary
        text = np.searchsorted(bounds, starts, "right") - 1
        named = groups.dictionary_encode()
        self.groups, self.width = named.dictionary, max(len(named.dictionary), 1)
        group = named.indices.to_numpy()[text].astype(np.int64)
        self.symbols = 1 + coded.indices.to_numpy().astype(np.int64) * self.width + group
        breaks = np.union1d(np.flatnonzero(_BREAKS[data]), edges)
        piece = np.searchsorted(breaks, starts, "right")
        #: Whether each word is in the same piece as the word before it.
        self.joined = np.diff(piece, prepend=-1) == 0
        self.per_group = np.bincount(group, minlength=len(self.groups))

    @cached_property
    def _hashes(self) -> list[np.ndarray]:
        return [np.array([xxhash.xxh64_intdigest(w) for w in part.to_pylist()], np.uint64)
                for part in (self.words, self.groups)]

    def hashes(self, symbols: np.ndarray) -> np.ndarray:
        """The same hash for a group's word in every part of the corpus."""
        words, groups = self._hashes
        return _mixed(words[(symbols - 1) // self.width], groups[(symbols - 1) % self.width])

    def index(self, joined: np.ndarray, depth: int) -> PhraseIndex:
        """An index of the words that are joined to a neighbour, with 0 where they are not joined."""
        after = np.append(joined[1:], False)
        kept = np.flatnonzero(joined | after)
        first = ~joined[kept]
        row = np.zeros(len(kept) + first.sum() + 1, np.int64)
        row[np.arange(len(kept)) + np.cumsum(first)] = self.symbols[kept]
        return PhraseIndex(row, depth)

    def spelled(self, phrases: Phrases) -> pa.RecordBatch:
        """``group, phrase, n`` of phrases, words joined by a space."""
        columns = [self.words.take(pa.array((s - 1) // self.width)) for s in phrases.symbols.T]
        group = self.groups.take(pa.array((phrases.symbols[:, 0] - 1) % self.width))
        phrase = columns[0] if len(columns) == 1 else pc.binary_join_element_wise(*columns, " ")
        return pa.RecordBatch.from_arrays([group, phrase, pa.array(phrases.counts, pa.int64())],
                                          ["group", "phrase", "n"])


def _hashed_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and pairs under their hashes."""
    for batch in batches:
        for part in text_parts(batch, "text", _PART):
            words = Words(part.column("text"), part.column("group"))
            index = words.index(words.joined, 2)
            symbols, counts = np.unique(words.symbols, return_counts=True)
            pairs = index.extend(index.single(), left=True)
            found = np.append(words.hashes(symbols), _mixed(*words.hashes(pairs.symbols).T))
            yield pa.RecordBatch.from_pydict({"hash": found.view(np.int64), "n": np.append(counts, pairs.counts)})


def _exact_counts(frequent, bits: int, longest: int):
    """Counts of frequent words and of phrases in which each word and the next are a frequent pair."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequent.value

        def may_pass(hashes: np.ndarray) -> np.ndarray:
            cell = (hashes & np.uint64(bits - 1)).astype(np.int64)
            return (table[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)

        for batch in batches:
            for part in text_parts(batch, "text", _PART):
                words = Words(part.column("text"), part.column("group"))
                yield pa.RecordBatch.from_arrays(
                    [words.groups, pa.nulls(len(words.groups), pa.string()), pa.array(words.per_group, pa.int64())],
                    ["group", "phrase", "n"])
                symbols, inverse, counts = np.unique(words.symbols, return_inverse=True, return_counts=True)
                hashes = words.hashes(symbols)
                some = may_pass(hashes)
                yield words.spelled(Phrases(symbols[some, None], counts[some], []))
                joined = words.joined.copy()
                second = np.flatnonzero(joined)
                joined[second] = may_pass(_mixed(hashes[inverse[second - 1]], hashes[inverse[second]]))
                for phrases in words.index(joined, longest).all():
                    yield words.spelled(phrases)

    return run


# ---------------------------------------------------------------------------------------
# the whole corpus
# ---------------------------------------------------------------------------------------


def _frequent_bits(texts: DataFrame, least: int, most_bits: int) -> tuple[np.ndarray, int]:
    """A bit for the hash of every word and pair that occurs ``least`` times, and the number of bits."""
    frequent = tabulate(texts.mapInArrow(_hashed_counts, "hash long, n long").groupBy("hash").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least).select("hash"), "frequent-hashes")
    bits = min(max(1 << (16 * frequent.count()).bit_length(), _BUCKET), most_bits)
    cell = F.col("hash").bitwiseAND(F.lit(bits - 1))
    maps = frequent.groupBy(F.shiftright(cell, 15).alias("bucket")).agg(
        F.bitmap_construct_agg(cell.bitwiseAND(F.lit(_BUCKET - 1))).alias("bits")).collect()
    table = np.zeros((bits // _BUCKET, _BUCKET // 8), np.uint8)
    for m in maps:
        table[m["bucket"]] = np.frombuffer(m["bits"], np.uint8)
    return table.ravel(), bits


def phrase_counts(docs: DataFrame, text: str = "text", group: str = "lang", unnamed: str = "und", longest: int = 5,
                  least: int = 100, most_bits: int = 1 << 28) -> DataFrame:
    """``group, phrase, n``: every phrase of up to ``longest`` words with ``n >= least`` occurrences
    in its group, overlapping ones included. Null phrases carry the number of all words of a group.
    Rows without a group belong to ``unnamed``.

    ``most_bits`` bounds what is sent to the tasks; with fewer bits more rare phrases are counted
    before they are dropped. A task holds 3 MB of texts, or one longer text, at about 50 times its size.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
                        F.coalesce(F.col(f"`{group}`"), F.lit(unnamed)).alias("group"))
    table, bits = _frequent_bits(texts, least, most_bits)
    return texts.mapInArrow(_exact_counts(spark.sparkContext.broadcast(table), bits, longest),
                            "group string, phrase string, n long").groupBy("group", "phrase").agg(
        F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("phrase").isNull())


def _best(rows: DataFrame, group: str, order: list[Column], top: int) -> DataFrame:
    """The first ``top`` rows of each group, ranked. Slices of a group are cut down before they meet."""
    slices = rows.withColumn("__slice", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for keys in ([group, "__slice"], [group]):
        slices = slices.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(
            F.col("rank") <= top)
    return slices.drop("__slice")


def chance_score() -> Column:
    """``floor(1000 a total / (l r))`` without rounding, as the products may pass 64 bits."""
    return F.expr("(cast(a as decimal(19, 0)) * 1000 * cast(total as decimal(15, 0)))"
                  " div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")


def collocations(docs: DataFrame, text: str = "text", group: str = "lang", unnamed: str = "und", longest: int = 5,
                 least: int = 100, top: int = 2000) -> DataFrame:
    """``<group>, rank, phrase, a, l, r, n, score``: each group's ``top`` phrases of 2 to ``longest`` words.

    A-Z count as lower case. ``a`` is how often the phrase occurs, at least ``least`` times. Cut in
    two, its parts occur ``l`` and ``r`` times among the ``n`` words of the group, and
    ``floor(1000 a n / (l r))`` compares ``a`` with chance. The cut with the lowest such score
    counts, of equal ones the first. A phrase that never occurs without one certain word before or
    after it is left out, as the longer phrase says more. Order: score, then ``a``, both
    descending, then the phrase in byte order.

    Rows without a group belong to ``unnamed``. Null and empty texts add nothing, repeated rows
    count each time, other columns are ignored, and an empty table gives an empty result.
    """
    counted = tabulate(phrase_counts(docs, text, group, unnamed, longest, least), "phrase-counts")
    totals = counted.where("phrase is null").select("group", F.col("n").alias("total"))
    counts = counted.where("phrase is not null")
    words = F.split("phrase", " ")
    several = counts.withColumn("words", words).where(F.size("words") > 1)

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    # A phrase occurs as often as a longer one around it only if one more word does not change that.
    around = several.where(F.size("words") > 2).select("group", F.col("n").alias("longer"), F.explode(F.array(
        part(F.lit(1), F.size("words") - 1), part(F.lit(2), F.size("words") - 1))).alias("phrase")).groupBy(
        "group", "phrase").agg(F.max("longer").alias("longer"))
    kept = several.join(around, ["group", "phrase"], "left").where("longer is null or longer < n").drop("longer")
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "group", "phrase", F.col("n").alias("a"), "k", part(F.lit(1), F.col("k")).alias("first"),
        part(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    left = counts.select("group", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = counts.select("group", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    scored = cuts.join(left, ["group", "first"]).join(right, ["group", "rest"]).join(totals, "group").withColumn(
        "score", chance_score())
    lowest = scored.groupBy("group", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "total")).alias("cut"))
    rows = lowest.select("group", "phrase", "cut.*")
    ranked = _best(rows, "group", [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return ranked.select(F.col("group").alias(group), "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
