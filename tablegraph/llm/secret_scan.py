"""Passwords, keys and tokens that stand in texts.

Every kind of secret is a regular expression, and trying each on every text is slow. From each
expression follows which runs of three characters a matching text must hold, as a combination of
and and or. An index of those runs over a block of texts, with the texts that hold each, answers
these queries; only the texts that remain are searched. An expression without any such run
searches all texts. Blocks are indexed where they are read, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.llm.batches import text_bytes, text_parts


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches whose group ``value`` has fewer than ``least`` characters do not count."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 0


#: Assignments of any secret, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

#: Formats that well-known services give their keys.
SERVICE_RULES = (
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("maps", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("signed", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
)


# ---------------------------------------------------------------------------------------
# which runs of three characters a match must hold
# ---------------------------------------------------------------------------------------

_MOST = 32  # different strings that one stretch of an expression may stand for

ANY = ("and",)  # holds for every text


def _needs(strings: set[bytes]) -> tuple:
    """One of ``strings`` occurs, so all of its runs do."""
    if any(len(s) < 3 for s in strings):
        return ANY
    return ("or", *sorted(("and", *sorted({s[i:i + 3] for i in range(len(s) - 2)})) for s in strings))


def _stretch(parsed) -> tuple[set[bytes] | None, tuple]:
    """For a parsed expression: the strings it stands for if they are few, and the query."""
    found, queries = {b""}, []
    for op, value in parsed:
        name, strings, query = str(op), None, ANY
        if name == "LITERAL" and value < 128:
            strings = {bytes([value]).lower()}
        elif name == "SUBPATTERN":
            strings, query = _stretch(value[-1])
        elif name == "BRANCH":
            parts = [_stretch(p) for p in value[1]]
            if all(s is not None for s, _ in parts):
                strings = set().union(*(s for s, _ in parts))
            else:
                query = ("or", *(q if s is None else _needs(s) for s, q in parts))
        elif name == "MAX_REPEAT":
            strings, query = _stretch(value[2])
            if value[:2] == (0, 1) and strings is not None:
                strings = strings | {b""}
            elif value[:2] != (1, 1):
                strings, query = None, ANY if value[0] == 0 else query if strings is None else _needs(strings)
        longer = None if strings is None else {a + b for a, b in product(found, strings)}
        if longer is not None and len(longer) <= _MOST:
            found = longer
            continue
        queries += [_needs(found), query if strings is None else ANY]
        found = {b""} if strings is None else strings
    if not queries:
        return found, ANY
    return None, ("and", *(q for q in [*queries, _needs(found)] if q != ANY))


def trigram_query(pattern: str) -> tuple:
    """What a text that matches must hold, in lower case: three bytes, or ``("and", ...)`` or
    ``("or", ...)`` of such queries. ``ANY`` when the expression demands nothing."""
    strings, query = _stretch(re._parser.parse(pattern))
    return query if strings is None else _needs(strings)


def _runs(query: tuple | bytes) -> set[bytes]:
    return {query} if isinstance(query, bytes) else set().union(*map(_runs, query[1:]))


class TrigramIndex:
    """For each of some runs of three bytes, the texts of a block that hold it in any case."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, runs: Sequence[bytes]):
        self.size = len(bounds) - 1
        low = _LOWER[data].astype(np.int32)
        codes = low[:-2] << 16 | low[1:-1] << 8 | low[2:]
        number = _numbers(tuple(runs))[codes] if len(data) > 2 else codes
        places = np.flatnonzero(number)
        pairs = np.unique(number[places].astype(np.int64) * self.size + np.searchsorted(bounds, places, "right") - 1)
        cuts = np.searchsorted(pairs, np.arange(1, len(runs) + 2) * self.size)
        self.texts = {r: pairs[a:b] % self.size for r, a, b in zip(runs, cuts, cuts[1:])}

    def matching(self, query: tuple | bytes) -> np.ndarray:
        """The numbers of texts for which ``query`` holds."""
        if isinstance(query, bytes):
            return self.texts[query]
        if query == ANY:
            return np.arange(self.size)
        return reduce(np.intersect1d if query[0] == "and" else np.union1d, map(self.matching, query[1:]))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@lru_cache(4)
def _numbers(runs: tuple[bytes, ...]) -> np.ndarray:
    """The number of each run from 1 on, looked up by its three bytes."""
    table = np.zeros(1 << 24, np.uint8 if len(runs) < 256 else np.int32)
    table[[int.from_bytes(r, "big") for r in runs]] = np.arange(1, len(runs) + 1)
    return table


# ---------------------------------------------------------------------------------------
# the search
# ---------------------------------------------------------------------------------------


def _characters(data: np.ndarray, start: int, end: int, places: np.ndarray) -> np.ndarray:
    """Byte places of the text between ``start`` and ``end`` as numbers of characters before them."""
    begins = np.flatnonzero((data[start:end] & 0xC0) != 0x80)
    return places - start if len(begins) == end - start else np.searchsorted(begins, places - start)


def scan_block(texts: pa.StringArray, rules: Sequence[Rule]) -> list[list[tuple[str, int, int]]]:
    """Kind, start and end of the secrets in each text, in characters, by start and then by rule."""
    data, bounds = text_bytes(texts)
    queries = [trigram_query(r.pattern) for r in rules]
    index = TrigramIndex(data, bounds, sorted(set().union(*map(_runs, queries))))
    found: dict[int, list[tuple[int, int, int]]] = {}
    for n, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        search = re.compile(rule.pattern.encode()).finditer
        for text in index.matching(query).tolist():
            for m in search(data, int(bounds[text]), int(bounds[text + 1])):
                if m.end(rule.value) - m.start(rule.value) >= rule.least:
                    found.setdefault(text, []).append((m.start(), n, m.end()))
    spans: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
    for text, matches in found.items():
        places = _characters(data, bounds[text], bounds[text + 1], np.array([(a, b) for a, _, b in matches]))
        spans[text] = [(rules[n].kind, a, b) for a, n, b in sorted(
            (int(a), n, int(b)) for (a, b), (_, n, _) in zip(places, matches))]
    return spans


def secret_spans(text: Column, rules: Sequence[Rule] = BASE_RULES + SERVICE_RULES) -> Column:
    """The secrets of a text as a list of ``kind, start, end``, in characters, the end excluded.

    Matches of one kind do not overlap; they are taken from left to right. The list is sorted by
    start, then by the order of ``rules``. Null and empty texts have an empty list.
    """
    rules = tuple(rules)

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))
        parts = text_parts(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
        return pa.concat_arrays([pa.array([], kind)] + [pa.array(
            [[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in scan_block(p.column("text"), rules)],
            kind) for p in parts])

    return scan(F.coalesce(text, F.lit("")))


def find_secrets(docs: DataFrame, text: str = "text", name: str = "secrets",
                 rules: Sequence[Rule] = BASE_RULES + SERVICE_RULES) -> DataFrame:
    """``docs`` with the secrets of each text in column ``name``, which replaces one of that name.

    Each row is treated alone, repeated ones too; an empty table stays empty.
    """
    return docs.withColumn(name, secret_spans(F.col(f"`{text}`"), rules))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
