"""Fill-in-the-middle training texts: the middle of a document moves behind its end.

A text is cut at two places that depend on its id alone. The parts are put out in a new order,
each behind a marker, so that a model learns to write a middle from what stands around it.

Texts travel as pieces of bounded length, with their place in the output. Spark deals the pieces
out by document and sorts them by place, so a task reads each output from start to end and never
needs a whole one. The way back is the same: pieces are read off the output, sorted by their
place in the text, and read again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")

#: The order of markers in each form's output. Plain texts have none.
FORMS = {"plain": (), "psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}


@dataclass(frozen=True)
class Plan:
    """What becomes of a text: its form, and where its prefix and its middle end."""

    form: str
    first: int
    second: int


def plan_text(key: object, text: str, seed: int = 1, rate: int = 90, suffix_first: int = 20) -> Plan:
    """Of 100 texts about ``rate`` are cut, and of 100 cut ones ``suffix_first`` begin with the suffix.

    Empty texts and those that hold a marker stay as they are.
    """
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    a, b, c, d = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in MARKERS) or c % 100 >= rate:
        return Plan("plain", 0, 0)
    first, second = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    return Plan("spm" if d % 100 < suffix_first else "psm", first, second)


def output_pieces(text: str, plan: Plan, longest: int) -> Iterator[str]:
    """The output in order. Each marker begins a piece, and no piece has more than ``longest`` characters of text."""
    parts = {PREFIX: (0, plan.first), MIDDLE: (plan.first, plan.second), SUFFIX: (plan.second, len(text))}
    for marker in FORMS[plan.form] or ("",):
        start, end = parts.get(marker, (0, len(text)))
        yield marker + text[start:min(start + longest, end)]
        for i in range(start + longest, end, longest):
            yield text[i:min(i + longest, end)]


def read_output(form: str, pieces: Iterable[str]) -> Iterator[tuple[int, str]]:
    """The text of an output's pieces, each with its part: 0 for the prefix, 1 the middle, 2 the suffix."""
    part = 0
    for piece in pieces:
        for marker in FORMS[form]:
            if piece.startswith(marker):
                part, piece = (PREFIX, MIDDLE, SUFFIX).index(marker), piece[len(marker):]
        yield part, piece


def _batches(rows: Iterable[tuple], types: dict[str, pa.DataType], text: int) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches that hold about four million characters in column number ``text``."""
    kept, size = [], 0

    def batch() -> pa.RecordBatch:
        columns = zip(*kept) if kept else [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))

    for row in rows:
        kept.append(row)
        size += len(row[text] or "")
        if size > 4_000_000 or len(kept) == 10_000:
            yield batch()
            kept, size = [], 0
    yield batch()


def _rows(batches: Iterator[pa.RecordBatch], at_once: int = 500) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), at_once):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, at_once).columns))


def _type(docs: DataFrame, column: str) -> str:
    return docs.schema[column].dataType.simpleString()


def infill_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", longest: int = 1 << 16,
                  **settings: int) -> DataFrame:
    """``part, key, content, form, at, piece``: the outputs in pieces of at most ``longest`` characters of text.

    Each document's pieces are in one task, in order. ``part`` and ``content`` tell documents apart
    that share a key. Rows equal in key and text have equal pieces, which stand side by side.
    ``settings`` go to ``plan_text``. Null texts count as empty.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        types = {"key": first.column("key").type, "content": pa.int64(), "form": pa.string(), "at": pa.int32(),
                 "piece": pa.string()}
        rows = ((name, content, plan.form, at, piece) for name, content, whole in _rows(chain([first], batches))
                for plan in [plan_text(name, whole, **settings)]
                for at, piece in enumerate(output_pieces(whole, plan, longest)))
        yield from _batches(rows, types, text=4)

    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    pieces = docs.select(F.col(f"`{key}`").alias("key"), F.xxhash64(whole).alias("content"), whole.alias("text"))
    # Copies of one row may be a large share of all rows; those from different parts of the input stay apart.
    schema = f"key {_type(docs, key)}, content long, form string, at int, piece string"
    return pieces.mapInArrow(cut, schema).select(F.spark_partition_id().alias("part"), "*").repartition(
        "part", "key", "content").sortWithinPartitions("part", "key", "content", "at")


def _outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, str, Iterator[str], list[int]]]:
    """Each output's key, form and pieces in order, and a list that holds its number of copies at the end."""
    for (_, key, _, form), rows in groupby(_rows(batches), key=lambda r: r[:4]):
        copies = [0]

        def pieces() -> Iterator[str]:
            for at, same in groupby(rows, key=lambda r: r[4]):
                yield next(same)[5]
                if at == 0:
                    copies[0] = 1 + sum(1 for _ in same)

        yield key, form, pieces(), copies


def infill_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", **settings: int) -> DataFrame:
    """``<key>, form, output``: the whole output of every document, ready for training.

    Null texts count as empty, and empty ones stay empty. A missing key counts as an empty one.
    Repeated rows give repeated rows, and an empty table gives an empty result. Other columns are
    ignored.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            rows = ((name, form, whole) for name, form, pieces, copies in _outputs(chain([first], batches))
                    for whole in ["".join(pieces)] for _ in range(copies[0]))
            yield from _batches(rows, {key: first.column("key").type, "form": pa.string(), "output": pa.string()}, 2)

    return infill_pieces(docs, key, text, **settings).mapInArrow(
        join, f"`{key}` {_type(docs, key)}, form string, output string")


def infill_digests(docs: DataFrame, key: str = "doc_id", text: str = "text", **settings: int) -> DataFrame:
    """``<key>, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256`` of every document.

    The restored text is put together from nothing but the output and its form; its digest equals
    that of the original text. Odd rows are treated as in ``infill_texts``.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Digest each output, and pass its pieces on with their place in the text."""
        def rows() -> Iterator[tuple]:
            for document, (name, form, pieces, copies) in enumerate(_outputs(chain([first], batches))):
                digest, chars = hashlib.sha256(), [0, 0, 0]

                def digested() -> Iterator[str]:
                    for piece in pieces:
                        digest.update(piece.encode())
                        yield piece

                for at, (part, piece) in enumerate(read_output(form, digested())):
                    chars[part] += len(piece)
                    yield document, part, at, piece, None, None, None, None, None, None
                cut = chars[:2] if form != "plain" else [None, None]
                yield document, -1, 0, None, copies[0], name, form, *cut, digest.hexdigest()

        first = next(batches, None)
        if first is not None:
            yield from _batches(rows(), {
                "document": pa.int64(), "segment": pa.int32(), "at": pa.int32(), "piece": pa.string(),
                "copies": pa.int64(), "key": first.column("key").type, "form": pa.string(),
                "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output_sha256": pa.string()}, 3)

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Digest each text, now that its pieces are in their old order behind the facts."""
        def rows() -> Iterator[tuple]:
            for _, group in groupby(_rows(chain([first], batches)), key=lambda r: r[0]):
                copies, name, form, prefix, middle, output = next(group)[4:]
                digest, n = hashlib.sha256(), 0
                for row in group:
                    digest.update(row[3].encode())
                    n += len(row[3])
                for _ in range(copies):
                    yield name, n, form, prefix, middle, output, digest.hexdigest()

        first = next(batches, None)
        if first is not None:
            yield from _batches(rows(), {
                key: first.column("key").type, "n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(),
                "middle_chars": pa.int64(), "output_sha256": pa.string(), "restored_sha256": pa.string()}, 2)

    facts = "form string, prefix_chars long, middle_chars long, output_sha256 string"
    moved = f"document long, segment int, at int, piece string, copies long, key {_type(docs, key)}, {facts}"
    # Documents are whole within a task, so the way back is a sort in place.
    return infill_pieces(docs, key, text, **settings).mapInArrow(read, moved).sortWithinPartitions(
        "document", "segment", "at").mapInArrow(restore, f"`{key}` {_type(docs, key)}, n long, {facts}, restored_sha256 string")
