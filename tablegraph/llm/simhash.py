"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a text's
shingles. Documents link when their fingerprints differ in few bits; linked documents form
groups, and every group is named by its smallest document id.

How links are found without comparing all pairs:

* Documents with equal fingerprints are one candidate, however many they are.
* With ``radius + 2`` blocks of bits, two fingerprints within the radius agree on at least
  two whole blocks. Each pair of blocks gives a bucket key.
* Buckets that hold many fingerprints are cut into pieces, and each pair of pieces is
  compared on its own, so no task ever holds a whole bucket.
* Within a piece, bit planes stand side by side: one machine word has the same bit of 64
  fingerprints. Differences are added by carry-save counters, and each block of 64 is dropped
  once all its counters pass the radius.
* A comparison returns links that join what belongs together, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.operators.algorithms import component_roots
from tablegraph.session import tabulate

BITS = 64
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_FEW = 16  # buckets up to this size are compared together, larger ones one by one
_SLICE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The fingerprint of one text: A-Z lower-cased, words split at ASCII white space. A text
    with fewer words than a shingle is one shingle; one without words has fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    ends = ends[shingle_words - 1:] or ends[-1:]
    hashes = np.array([digest(joined[a:b - 1], seed) for a, b in zip(starts, ends)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), _SLICE):
        part = hashes[i:i + _SLICE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprints as signed 64-bit integers."""
    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return compute(text)


def planes(values: np.ndarray) -> np.ndarray:
    """64 bit planes of ``values``: bit j of word w in plane b is bit b of value 64 w + j."""
    padded = np.zeros(-(-len(values) // 64) * 64, "<u8")
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def near(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray | None:
    """Which lanes of two sets of planes differ in at most ``radius`` planes, as a mask; None
    when no lane does. Beyond the first, the axes of the two are matched as NumPy does.

    The counters start so far below their overflow as the radius allows, so the carry out
    of the last one marks a lane as too far. Every eighth plane looks for words in which all
    lanes are too far; once these are half of the words, the planes to come leave them out.
    """
    shape = np.broadcast_shapes(left.shape[1:], right.shape[1:])
    width = radius.bit_length()
    counters: list = [_ALL if ((1 << width) - 1 - radius) >> k & 1 else np.uint64(0) for k in range(width)]
    far, live = np.uint64(0), None
    for n, (a, b) in enumerate(zip(left, right, strict=True), 1):
        carry = a ^ b if live is None else np.broadcast_to(a, shape)[live] ^ np.broadcast_to(b, shape)[live]
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        far = far | carry
        if n % 8 == 0 and 2 * np.count_nonzero(open_words := far != _ALL) <= far.size:
            live = np.nonzero(open_words) if live is None else tuple(i[open_words] for i in live)
            counters, far = [c[open_words] for c in counters], far[open_words]
            if not len(far):
                return None
    if live is None:
        return ~far
    mask = np.zeros(shape, np.uint64)
    mask[live] = ~far
    return mask


def _members(mask: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.ascontiguousarray(mask).view(np.uint8), bitorder="little"))


def _large_bucket(prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links from the first member of each connected set to the others: the reached members
    are the queries of the next step, and what was reached is not looked at again."""
    table = planes(prints)
    left = np.zeros(table.shape[1], np.uint64)
    left.view(np.uint8)[:] = np.packbits(np.arange(len(left) * 64) < len(prints), bitorder="little")
    for first in range(len(prints)):
        if not int(left[first // 64]) >> (first % 64) & 1:
            continue
        left[first // 64] &= ~np.uint64(1 << (first % 64))
        queue = np.array([first])
        while len(queue):
            now, queue = queue[:64], queue[64:]
            words = np.flatnonzero(left)
            if not len(words):
                return
            asked = (prints[now] >> np.arange(BITS, dtype=np.uint64)[:, None] & np.uint64(1)) * _ALL
            hit = near(table[:, None, words], asked[:, :, None], radius)
            if hit is None:
                continue
            found = np.zeros_like(left)
            found[words] = np.bitwise_or.reduce(hit, axis=0) & left[words]
            left &= ~found
            reached = _members(found)
            yield from ((first, int(x)) for x in reached)
            queue = np.concatenate([queue, reached])


def _small_buckets(bucket: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links inside many small buckets at once: each row against the one ``step`` rows on."""
    table = planes(prints)
    for step in range(1, min(_FEW, len(prints))):
        same = bucket[:-step] == bucket[step:]
        if not same.any():
            return
        ahead = np.roll(prints, -step)
        hit = near(table, planes(ahead), radius)
        if hit is not None:
            rows = _members(hit)
            rows = rows[rows < len(same)]
            yield from ((int(i), int(i) + step) for i in rows[same[rows]])


def links_in_buckets(bucket: np.ndarray, prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Row pairs that connect all fingerprints within ``radius`` bits in the same bucket.
    Equal ``bucket`` values must be adjacent."""
    if len(prints) < 2:
        return []
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    starts, ends = np.r_[0, cuts], np.r_[cuts, len(bucket)]
    sizes = ends - starts
    found = []
    for a, b in zip(starts[sizes > _FEW], ends[sizes > _FEW]):
        found += [(a + i, a + j) for i, j in _large_bucket(prints[a:b], radius)]
    rows = np.flatnonzero(np.repeat(sizes <= _FEW, sizes))
    if len(rows) > 1:
        found += [(rows[i], rows[j]) for i, j in _small_buckets(bucket[rows], prints[rows], radius)]
    return found


def _compare(radius: int):
    """Compare the buckets of a partition, which arrive in order and may span batches."""
    def links(cell, prints, ids):
        pairs = links_in_buckets(cell, prints.view(np.uint64), radius)
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.RecordBatch.from_pydict({"a": ids[a], "b": ids[b]})

    def run(batches):
        kept = [np.empty(0, np.int64)] * 3
        for batch in batches:
            kept = [np.concatenate([k, batch.column(c).to_numpy()]) for c, k in enumerate(kept)]
            if not len(kept[0]):
                continue
            last = int(np.argmax(kept[0] == kept[0][-1]))  # the last bucket may go on
            if last:
                yield links(*[k[:last] for k in kept])
                kept = [k[last:] for k in kept]
        yield links(*kept)

    return run


def fingerprint_links(prints: DataFrame, radius: int = 3, piece: int = 4096) -> DataFrame:
    """``a, b``: ids whose fingerprints are connected by steps of at most ``radius`` bits.

    ``prints`` has ``id`` and ``fingerprint``, each fingerprint once. ``piece`` is about how
    many fingerprints of one bucket a comparison takes from either side.
    """
    edges = np.linspace(0, BITS, radius + 3).astype(int)
    blocks = [sum(1 << i for i in range(a, b)) for a, b in zip(edges, edges[1:])]
    signed = [int(np.uint64(x | y).view(np.int64)) for x, y in combinations(blocks, 2)]
    keyed = prints.select("id", "fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(mask))) for k, mask in enumerate(signed)
    ])).alias("bucket"))
    sizes = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    pieces = F.ceil(F.col("n") / piece).cast("int")
    mine = F.pmod(F.xxhash64("id"), F.col("pieces")).cast("int")
    cells = keyed.join(sizes, "bucket").withColumn("pieces", pieces).withColumn("mine", mine).select(
        "id", "fingerprint", F.explode(F.transform(
            F.sequence(F.lit(0), F.col("pieces") - 1),
            lambda o: F.xxhash64("bucket", F.least(o, "mine"), F.greatest(o, "mine")))).alias("cell"))
    return (cells.repartition("cell").sortWithinPartitions("cell").select("cell", "fingerprint", "id")
            .mapInArrow(_compare(radius), "a long, b long").distinct())


def _grouped(docs: DataFrame, key: str, text: str, shingle_words: int, radius: int) -> DataFrame:
    """``id, content, fingerprint, first`` for every row.

    ``content`` is a hash of the text. ``first`` is the group's row with the smallest id, nulls
    last, then the smallest content. Groups are made of fingerprints, so rows that share an id
    but not a text stay apart.
    """
    rows = tabulate(docs.select(F.col(f"`{key}`").alias("id"), F.xxhash64(F.col(f"`{text}`")).alias("content"),
                                fingerprints(F.col(f"`{text}`"), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "content")).alias(
        "first"))
    roots = component_roots(fingerprint_links(distinct.select(F.col("fingerprint").alias("id"), "fingerprint"), radius))
    linked = distinct.join(roots.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    firsts = linked.groupBy("component").agg(F.min("first").alias("first"))
    return rows.join(linked.drop("first").join(firsts, "component").drop("component"), "fingerprint")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                          radius: int = 3) -> DataFrame:
    """``<key>, fingerprint, component_id`` for every document.

    ``component_id`` is the smallest key that can be reached over links, the document's own
    included. Null and empty texts have fingerprint 0 and link like any other; repeated rows
    keep their own result rows; an empty table gives an empty result. Only a group without any
    key has a null ``component_id``.
    """
    return _grouped(docs, key, text, shingle_words, radius).select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                         radius: int = 3) -> DataFrame:
    """The rows of ``docs`` with one document of each group: the one with the smallest key.

    Of rows that agree in key and text, one stays.
    """
    rows = _grouped(docs, key, text, shingle_words, radius).groupBy("id", "content").agg(
        F.count(F.lit(1)).alias("times"),
        F.first(F.col("id").eqNullSafe(F.col("first.id")) & (F.col("content") == F.col("first.content"))).alias("stays"))
    surplus = tabulate(rows.where("not stays or times > 1").select("id", "content", "stays"), "surplus-copies")
    wrapped = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    same = F.col("row")[key].eqNullSafe(F.col("id")) & (F.xxhash64(F.col("row")[text]) == F.col("content"))
    single = wrapped.join(surplus, same, "left_anti")
    repeated = wrapped.join(surplus.where("stays"), same).dropDuplicates(["id", "content"]).select("row")
    return single.unionByName(repeated).select("row.*")
