"""SentencePiece encoding and decoding, with giant documents encoded in parallel.

The model is a pair-merging one. Its encoding of a text is the only sequence of pieces in
which every two neighbours, encoded as one string, come out as the same two pieces. So a
path over text positions is allowed (weight 0) or not (minus infinity), step by step, and a
stretch of text is summed up by a matrix in max-plus algebra: which piece across its left
boundary can be followed, through allowed steps, by which piece across its right boundary.

A document longer than a chunk is cut into chunks. Where the cut can fall before a word, no
piece crosses it: the boundary has a single state, and the chunk is encoded as it stands. In
text without such places, say a long line of base 64, the boundary has one state for every
piece that may lie across it. The matrices are combined associatively, which leaves one
state per boundary, and each chunk then traces its own pieces between its two states.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.llm.tokens import WordMemory
from tablegraph.session import scratch_path

_SPACE = "▁"  # stands for a space in pieces
_GUARD = "\n"  # no piece but its own byte holds it, so nothing merges with it
_NEVER = -np.inf


class Pieces:
    """A SentencePiece model, and the tests on neighbouring pieces that chunks need."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        known = [self.model.id_to_piece(i) for i in range(len(self.model))]
        self.known = {p for i, p in enumerate(known) if not (
            self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))}
        if any(self.model.get_score(i) % 1 for i, p in enumerate(known) if p in self.known):
            raise ValueError("the model weighs its pieces by probability; only pair-merging models are supported")
        self.longest = max(map(len, self.known), default=1)
        if any(_GUARD in p or _SPACE in p.lstrip(_SPACE) for p in self.known):
            raise ValueError("the model has pieces that go on past the end of a word")
        self._skip = len(self.model.encode(_GUARD))
        self.raw = lru_cache(1 << 17)(self._raw)
        self.fits = lru_cache(1 << 17)(self._fits)
        self.memory = WordMemory(self._words)
        self.bytes = pa.array([self._bytes_of(i, p) for i, p in enumerate(known)], pa.binary())

    def _raw(self, text: str) -> tuple[int, ...]:
        """Ids of normalised text, without the space that the model puts before a text."""
        return tuple(self.model.encode(_GUARD + text)[self._skip:])

    def _fits(self, a: str, b: str) -> bool:
        return self.raw(a + b) == self.raw(a) + self.raw(b)

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        rows = [self.model.encode(w) if w else [] for w in words]
        return np.array([i for r in rows for i in r], np.int32), np.array([len(r) for r in rows])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of whole texts. No piece crosses the start of a word, so where single spaces
        part the words, a text's ids are those of its words, which are remembered."""
        apart = pc.invert(pc.match_substring_regex(texts, f"^ |  | $|{_SPACE}")).to_numpy(zero_copy_only=False)
        ids, bounds = self.memory.encode(pc.split_pattern(texts.filter(pa.array(apart)), " "))
        rows, found = iter(np.split(ids, bounds[1:-1])), []
        for plain, text in zip(apart, texts, strict=True):
            found.append(next(rows) if plain else np.array(self.model.encode(text.as_py()), np.int32))
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate(found) if found else np.empty(0, np.int32))

    def _bytes_of(self, i: int, piece: str) -> bytes:
        if self.model.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        if self.model.is_control(i):
            return b""
        return (" \u2047 " if self.model.is_unknown(i) else piece.replace(_SPACE, " ")).encode()

    def decode(self, ids: pa.Array) -> pa.Array:
        """Texts of id lists: the pieces' bytes in a row, less the space put before each text."""
        ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()], dtype=np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(ends, self.bytes.take(ids.flatten())), b"")
        return pa.array([t.removeprefix(b" ").decode(errors="replace") for t in joined.to_pylist()], pa.string())

    def single(self, text: str) -> bool:
        """Whether the text is one piece: a character, or a piece that encodes as itself."""
        return len(text) == 1 or (text in self.known and len(self.raw(text)) == 1)

    def following(self, text: str, at: int) -> Iterator[int]:
        """Ends of the pieces that can start at a position."""
        return (e for e in range(at + 1, min(at + self.longest, len(text)) + 1) if self.single(text[at:e]))

    def across(self, text: str, cut: int) -> list[tuple[int, int]]:
        """States of a boundary: start and end of each piece that starts before ``cut`` and
        ends at or after it. Before a word, where no piece crosses, there is one state."""
        if cut in (0, len(text)) or self.between_words(text, cut):
            return [(cut, cut)]
        return [(a, e) for a in range(max(0, cut - self.longest), cut) for e in self.following(text, a) if e >= cut]

    @staticmethod
    def between_words(text: str, cut: int) -> bool:
        return text[cut] == _SPACE != text[cut - 1]

    def cuts(self, text: str, size: int) -> list[int]:
        """Chunk boundaries about ``size`` characters apart, before a word where one begins in
        the first half of the next chunk."""
        found = [0]
        while len(text) - found[-1] > size + size // 2:
            at = found[-1] + size
            word = next((i for i in range(at, at + size // 2) if self.between_words(text, i)), at)
            found.append(word)
        return [*found, len(text)] if text else [0]

    def walk(self, text: str, entries: list[tuple[int, int]], cut: int) -> dict:
        """Pieces that allowed steps reach from ``entries``, up to those that start before ``cut``.

        Each comes with the set of entries that reach it, as bits, and a piece before it. From
        one entry that piece is the only one possible.
        """
        found = {x: [1 << i, None] for i, x in enumerate(entries)}
        ending: dict[int, list] = {}
        for x in entries:
            ending.setdefault(x[1], []).append(x)
        for at in range(min(ending), cut):
            arrived = ending.pop(at, ())
            for e in self.following(text, at) if arrived else ():
                for last in arrived:
                    if last[0] == last[1] or self.fits(text[last[0]:last[1]], text[at:e]):
                        if (at, e) in found:
                            found[at, e][0] |= found[last][0]
                        else:
                            found[at, e] = [found[last][0], last]
                            ending.setdefault(e, []).append((at, e))
        for last in ending.get(cut, ()):
            found.setdefault((cut, cut), [0, last])[0] |= found[last][0]
        return found

    def transfer(self, text: str, start: int, end: int) -> np.ndarray:
        """The chunk's matrix: 0 where a state at ``end`` follows from one at ``start``."""
        entries, exits = self.across(text, start), self.across(text, end)
        if len(entries) == len(exits) == 1:
            return np.zeros((1, 1))
        found = self.walk(text, entries, end)
        reached = [found.get(x, [0])[0] for x in exits]
        return np.array([[0.0 if r >> i & 1 else _NEVER for r in reached] for i in range(len(entries))])

    def trace(self, text: str, start: int, end: int, entry: int, leave: int) -> list[int]:
        """Ids of the pieces after the entry's piece, up to and with the leaving one."""
        entries, exits = self.across(text, start), self.across(text, end)
        if len(entries) == len(exits) == 1:
            return list(self._raw(text[start:end]))
        found, at, ids = self.walk(text, [entries[entry]], end), exits[leave], []
        while at != entries[entry]:
            ids.append(self.raw(text[at[0]:at[1]]) if at[0] < at[1] else ())
            at = found[at][1]
        return [i for piece in reversed(ids) for i in piece]


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The max-plus product: the best way through two stretches in turn."""
    return (a[:, :, None] + b[None, :, :]).max(1)


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at every boundary on the best path, by a forward and a backward scan."""
    forward = [np.zeros((1, 1))]
    for m in matrices:
        forward.append(combine(forward[-1], m))
    back = np.zeros((1, 1))
    chosen = [0]
    for m, f in zip(matrices[::-1], forward[-2::-1], strict=True):
        back = combine(m, back)
        chosen.append(int(np.argmax(f[0] + back[:, 0])))
    return chosen[::-1]


@lru_cache(2)
def load_pieces(model_file: str) -> Pieces:
    """The model, read once in each Python worker."""
    return Pieces(model_file)


def _encode_whole(model_file: str):
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        pieces = load_pieces(model_file)
        return pa.concat_arrays([pieces.encode(texts.slice(i, 3000)) for i in range(0, max(len(texts), 1), 3000)])

    return encode


def _chunks(model_file: str, size: int):
    def cut(batches):
        pieces = load_pieces(model_file)
        for batch in batches:
            for row, key, text in zip(*batch.columns, strict=True):
                whole = pieces.model.normalize(text.as_py())
                bounds, margin = pieces.cuts(whole, size), pieces.longest + 1
                for part, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    left = max(0, a - margin)
                    yield pa.RecordBatch.from_pydict({
                        "row": pa.array([row.as_py()], pa.int64()), "key": pa.array([key.as_py()], key.type),
                        "part": pa.array([part], pa.int32()), "start": pa.array([a - left], pa.int32()),
                        "end": pa.array([b - left], pa.int32()), "text": [whole[left:b + margin]]})

    return cut


def _choose_states(parts: pa.Table) -> pa.Table:
    parts = parts.sort_by("part")
    flat, rows = parts.column("matrix").to_pylist(), parts.column("entries").to_pylist()
    states = boundary_states([np.array(m).reshape(n, -1) for m, n in zip(flat, rows, strict=True)])
    return pa.table({"row": parts.column("row"), "part": parts.column("part"),
                     "entry": pa.array(states[:-1], pa.int32()), "leave": pa.array(states[1:], pa.int32())})


def _encode_giants(docs: DataFrame, model_file: str, size: int) -> DataFrame:
    """``key, ids`` of documents that are cut into chunks. A group holds one document's
    matrices, a few kilobytes a chunk; Spark's limit on a string bounds their number."""
    @F.arrow_udf("struct<entries: int, matrix: array<double>>")
    def transfer(text: pa.Array, start: pa.Array, end: pa.Array) -> pa.Array:
        pieces = load_pieces(model_file)
        found = [pieces.transfer(*x) for x in zip(text.to_pylist(), start.to_pylist(), end.to_pylist(), strict=True)]
        return pa.StructArray.from_arrays([pa.array([len(m) for m in found], pa.int32()), pa.array(
            [m.ravel() for m in found], pa.list_(pa.float64()))], ["entries", "matrix"])

    @F.arrow_udf("array<int>")
    def trace(text: pa.Array, start: pa.Array, end: pa.Array, entry: pa.Array, leave: pa.Array) -> pa.Array:
        pieces = load_pieces(model_file)
        rows = zip(*(x.to_pylist() for x in (text, start, end, entry, leave)), strict=True)
        return pa.array([pieces.trace(*x) for x in rows], pa.list_(pa.int32()))

    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "text-chunks")
    kind = docs.schema["key"].dataType.simpleString()
    (docs.select(F.monotonically_increasing_id().alias("row"), "key", "text")
     .mapInArrow(_chunks(model_file, size), f"row long, key {kind}, part int, start int, end int, text string")
     .repartition("row", "part").select("*", transfer("text", "start", "end").alias("t"))
     .select("row", "key", "part", "start", "end", "text", "t.*").write.parquet(path))
    chunks = spark.read.parquet(path)
    states = chunks.select("row", "part", "entries", "matrix").groupBy("row").applyInArrow(
        _choose_states, "row long, part int, entry int, leave int")
    traced = chunks.join(states, ["row", "part"]).select(
        "row", "key", "part", trace("text", "start", "end", "entry", "leave").alias("ids"))
    inorder = F.array_sort(F.collect_list(F.struct("part", "ids")))
    return traced.groupBy("row", "key").agg(inorder.alias("parts")).select("key", F.flatten("parts.ids").alias("ids"))


def encode_pieces(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text",
                  chunk: int = 1 << 16) -> DataFrame:
    """``<key>, ids`` for every document, equal to the model's own encoding of the whole text.

    Null and empty texts have no ids. Repeated rows each keep a result row, and an empty table
    gives an empty result. Documents of more than one and a half times ``chunk`` characters are
    encoded by chunks. ``model_file`` must be readable on every executor and hold a pair-merging
    model; unigram models are refused, whatever the length of the texts.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    giant = F.length("text") > chunk + chunk // 2
    whole = rows.where(~giant).select("key", _encode_whole(model_file)("text").alias("ids"))
    return whole.unionByName(_encode_giants(rows.where(giant), model_file, chunk)).withColumnRenamed("key", key)


def decode_pieces(model_file: str):
    """A column function: ids to text."""
    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        pieces = load_pieces(model_file)
        return pa.concat_arrays([pieces.decode(ids.slice(i, 1000)) for i in range(0, max(len(ids), 1), 1000)])

    return decode
