"""The main text of web pages, by markup and by comparing neighbouring pages of a site.

Markup tells most of the story: scripts, menus, footers, adverts and the like are dropped
with all they hold, and where a page marks its article only the article's lines count.

What markup does not tell, neighbours do. Pages of a site whose URL paths lie next to each
other come from one template, so the lines that they share are the template's. Each page is
aligned with its nearest neighbours by the longest common subsequence of lines, and the
shared lines are deleted. Two cautions keep the text itself whole: pages side by side with
hardly a line of their own are copies of one text, and the nearest pages before and after all
of them are their neighbours; and what markup places in the article stays, whoever shares it.
Before a marked article, lines that no neighbour has are its headline or lead and stay as well.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablegraph.operators.sampling import number_rows, running_total
from tablegraph.session import tabulate

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?>\"[^\"]*\"|'[^']*'|[^'\">]+)*+)>", re.S)
_NAMED = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset(["script", "style", "title", "textarea", "noscript", "iframe", "template"])
_DROPPED = frozenset("aside button dialog footer object select svg".split())
#: Dropped as well, but when left open they run on into the article, and forms wrap whole pages.
_OPEN = frozenset("form head header menu nav".split())
_MENU_NAME = re.compile(r"(?:(?:main|page|primary|site|top)[-_]+)?(?:menu|nav|navbar|navigation|toolbar)\b.*")
_NOISE = ("ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|"
          "footer|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|search|share|sharing|sidebar|"
          "social|sponsor|sponsored|subscribe|toolbar|widget")
#: Whole names, alone or compound: ``cookie-notice``, ``main-menu``, ``ad-slot-3``; not ``has-sidebar``.
_NOISE_NAME = re.compile(rf"(?:(?:main|page|post|primary|reader|site|top|user)s?[-_]+)?(?:{_NOISE})(?:[-_]+(?:{_NOISE}|area|bar|box|buttons?|"
                         r"container|form|links|list|posts|section|slot|unit|\d+))*")
#: Inside a line only adverts are dropped: other names there mark links and found words of the text.
_ADVERT_NAME = re.compile(r"(?:ads?|adverts?|advertisement|promo|sponsor|sponsored)(?:[-_]+\w+)*")
_WHOLE = frozenset("html body main h1 h2 h3 h4 h5 h6".split())


def page_lines(page: str | None) -> tuple[bool, list[str]]:
    """Whether the page marks its article, and the article's lines, else all lines."""
    return _main_lines(placed_lines(page))


def _main_lines(lines: list[tuple[bool, str]]) -> tuple[bool, list[str]]:
    marked = any(m for m, _ in lines)
    return marked, [t for m, t in lines if m or not marked]


def placed_lines(page: str | None) -> list[tuple[bool, str]]:
    """The lines of text in page order, each with whether it stands in a marked article.

    A line is the text of one block, character references decoded and white space made one
    space. Elements left open end with the element around them; a page without text has no
    lines.

    A class, id or role can name what is dropped, but a name is weak evidence: an element so
    named stays when it holds the page's main part or first heading, or is its only article.
    """
    page = page or ""
    # Name, dropped (1: up to an article, 2: with all it holds), in an article, noise, lines before.
    stack: list[tuple[str, int, bool, int, int]] = [("", 0, False, 0, 0)]
    opened: Counter[str] = Counter()
    lines: list[tuple[bool, str, int]] = []
    parts: list[str] = []
    around = [0]  # for each element named as noise, the one around it; 0 is none
    stays = {0}
    menus: set[int] = set()
    held: list[tuple[bool, str, int]] = []  # lines of articles in menus and headers that were closed after all
    articles: list[int] = []
    seen: set[str] = set()

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append((stack[-1][2], text, stack[-1][3]))

    at = 0
    while at < len(page):
        tag = _TAG.search(page, at)
        if not stack[-1][1]:
            parts.append(page[at:tag.start() if tag else len(page)])
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name not in _INLINE:
            if name == "br":
                parts.append(" ")
                continue
            flush()
        if tag[1]:
            if opened[name]:
                while stack[-1][0] != name:
                    opened[stack.pop()[0]] -= 1
                _, dropped, _, _, before = stack.pop()
                opened[name] -= 1
                if dropped == 1 and not stack[-1][1] and name in ("header", "menu", "nav"):
                    held += lines[before:]
                    del lines[before:]
        elif name in _RAW:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in _VOID and not tag[3].endswith("/"):
            _, dropped, inside, noise, _ = stack[-1]
            if name in _DROPPED:
                dropped = 2
            elif name in _OPEN and not (name == "header" and inside):
                dropped = max(dropped, 2 if inside else 1)
            names = [x for v in _NAMED.findall(tag[3]) for x in v.strip("\"'").lower().split()] if "=" in tag[3] else []
            named = [x for x in names if _NOISE_NAME.fullmatch(x)] if name not in _WHOLE else []
            if name in _INLINE and any(map(_ADVERT_NAME.fullmatch, names)):
                dropped, named = 2, []
            if name in ("h1", "main") and name not in seen and (name == "main" or not dropped):
                seen.add(name)
                while noise not in stays:
                    stays.add(noise)
                    noise = around[noise]
                noise = stack[-1][3]
            starts = name in ("article", "main") and not named
            if starts and not inside:
                # An article ends a menu or header that was left open, but not comments or asides.
                dropped = 0 if dropped == 1 or name == "main" else dropped
                while noise in menus:
                    noise = around[noise]
            if name == "article" and not dropped and not noise:
                articles.append(len(around) if named and not inside else 0)
            if named:
                around.append(noise)
                noise = len(around) - 1
                if all(map(_MENU_NAME.fullmatch, named)):
                    menus.add(noise)
            stack.append((name, dropped, inside or starts, noise, len(lines)))
            opened[name] += 1
    flush()
    if len(articles) == 1:
        stays.add(articles[0])
    kept = [True]
    for i, outer in enumerate(around[1:], 1):
        kept.append(i in stays and kept[outer])
    return ([(inside, text) for inside, text, noise in lines if kept[noise]]
            or [(inside, text) for inside, text, noise in held if kept[noise]])


def common_lines(a: list[int], b: list[int]) -> list[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``.

    Each row of the usual table is one large integer whose zero bits mark where the length
    grows, so a row costs a few machine operations per 64 columns.
    """
    where: dict[int, int] = {}
    for j, x in enumerate(b):
        where[x] = where.get(x, 0) | 1 << j
    full = (1 << len(b)) - 1
    rows = [full]
    for x in a:
        row = rows[-1]
        hit = row & where.get(x, 0)
        rows.append(((row + hit) | (row - hit)) & full)
    found, i, j = [], len(a), len(b)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        elif not rows[i - 1] >> (j - 1) & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            found.append(i)
    return found[::-1]


def are_copies(a: list[int], a_words: list[int], b: list[int], b_words: list[int], own: float = 0.1) -> bool:
    """Whether the pages share most lines, and one has less than ``own`` of its words in lines of its own."""
    if a == b:
        return True
    shared = sum(a_words[i] for i in common_lines(a, b))
    fewer, more = sorted((sum(a_words), sum(b_words)))
    return 2 * shared > more and fewer - shared < own * fewer


def template_lines(own: list[int], words: list[int], near: list[list[int]]) -> list[int]:
    """Positions of the lines that a page shares with its neighbours.

    A neighbour that has most of the page may be a revision of its text. Of the lines shared
    with it, only those count that another neighbour has too, if there is another.
    """
    shared = [set(common_lines(own, other)) for other in near]
    found: set[int] = set()
    for k, lines in enumerate(shared):
        others = shared[:k] + shared[k + 1:]
        if others and 2 * sum(words[i] for i in lines) > sum(words):
            lines = lines & set().union(*others)
        found |= lines
    return sorted(found)


_PAGE = T.StructType([T.StructField("marked", T.BooleanType()), T.StructField("open", T.IntegerType()),
                      T.StructField("lines", T.ArrayType(T.StringType())),
                      T.StructField("hashes", T.ArrayType(T.LongType())),
                      T.StructField("words", T.ArrayType(T.IntegerType()))])


def open_lines(placed: list[tuple[bool, str]]) -> int:
    """How many of the first lines markup leaves open: those before the article, or all without one."""
    return next((i for i, (inside, _) in enumerate(placed) if inside), len(placed))


@F.arrow_udf(_PAGE)
def _read_page(pages: pa.Array) -> pa.Array:
    def read(part: pa.Array) -> pa.Array:
        placed = [placed_lines(p.as_py()) for p in part]
        firsts = [open_lines(p) for p in placed]
        # Neighbours are aligned with all lines of a page; what follows its article is not text of it.
        return pa.StructArray.from_arrays([
            pa.array([n < len(p) for n, p in zip(firsts, placed)], pa.bool_()), pa.array(firsts, pa.int32()),
            pa.array([[x if m or i < n else None for i, (m, x) in enumerate(p)] for n, p in zip(firsts, placed)],
                     pa.list_(pa.string())),
            pa.array([[xxhash.xxh64_intdigest(x) - (1 << 63) for _, x in p] for p in placed], pa.list_(pa.int64())),
            pa.array([[x.count(" ") + 1 for _, x in p] for p in placed], pa.list_(pa.int32()))],
            ["marked", "open", "lines", "hashes", "words"])

    # In small parts: the lines of a whole batch as Python objects would take much memory.
    return pa.concat_arrays([read(pages.slice(i, 200)) for i in range(0, max(len(pages), 1), 200)])


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _template(own: pa.Array, words: pa.Array, near: pa.Array, first: pa.Array) -> pa.Array:
    rows = zip(*(x.to_pylist() for x in (own, words, near, first)), strict=True)
    return pa.array([[i for i in template_lines(o, w, n) if i < k] for o, w, n, k in rows], pa.list_(pa.int32()))


@F.arrow_udf(T.BooleanType())
def _copies(a: pa.Array, a_words: pa.Array, b: pa.Array, b_words: pa.Array) -> pa.Array:
    rows = zip(*(x.to_pylist() for x in (a, a_words, b, b_words)), strict=True)
    return pa.array([b is not None and are_copies(a, v, b, w) for a, v, b, w in rows], pa.bool_())


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/ ? #``, A-Z lower-cased."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _neighbours(placed: DataFrame, block: int = 1000) -> DataFrame:
    """``row, marked, open, hashes, words, near``: the lines of the nearest pages of the site that are
    no copies, one on either side, or two on one side at its ends.

    Copies side by side form a run, and all pages of a run have the same neighbours. These are
    handed out to each ``block`` pages of a run, so that a long run is no single task.
    """
    before = placed.select((F.col("place") + 1).alias("place"), "host", F.col("hashes").alias("b"),
                           F.col("words").alias("b_words"))
    firsts = placed.join(before, ["place", "host"], "left").select(
        "place", "host", (~_copies("hashes", "words", "b", "b_words")).cast("int").alias("first"))
    in_runs = running_total(firsts, ["place"], "first", "earlier").select(
        "place", "host", (F.col("earlier") + F.col("first")).alias("run"))
    runs = in_runs.groupBy("run", "host").agg(F.min("place").alias("start"), F.max("place").alias("end"))
    sought = runs.select(
        F.col("run").alias("for"), "host", F.col("start").alias("from"), F.col("end").alias("to"),
        F.explode(F.array(*map(F.lit, (-2, -1, 1, 2)))).alias("step")).withColumn("run", F.col("for") + F.col("step"))
    edges = sought.join(runs, ["run", "host"]).select(
        "for", "from", "to", "step", F.when(F.col("step") < 0, F.col("end")).otherwise(F.col("start")).alias("place"))
    # The nearest two are chosen first, so that only their lines travel.
    nearest = edges.groupBy("for", "from", "to").agg(F.slice(F.sort_array(F.collect_list(
        F.struct(F.abs("step").alias("far"), "step", "place"))), 1, 2).alias("near")).select(
        "for", "from", "to", F.inline("near"))
    found = nearest.join(placed.select("place", "hashes"), "place").groupBy("for", "from", "to").agg(
        F.sort_array(F.collect_list(F.struct("far", "step", "hashes"))).alias("near"))
    blocks = found.select(F.col("for").alias("run"), F.col("near.hashes").alias("near"), F.explode(
        F.sequence(F.floor(F.col("from") / block), F.floor(F.col("to") / block))).alias("block"))
    pages = placed.join(in_runs.select("place", "run"), "place")
    return pages.withColumn("block", F.floor(F.col("place") / block)).join(blocks, ["run", "block"]).select(
        "row", "marked", "open", "hashes", "words", "near")


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``<key>, url, text, n_chars`` for every page, the lines of its text joined by spaces.

    Null and empty pages have empty text. Pages without a URL count as one site. Repeated
    rows each keep a result row. Only line hashes travel between pages; each text is written
    once, when it is read.
    """
    read = tabulate(pages.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{key}`").alias("key"),
                                 F.col(f"`{url}`").alias("url"), _read_page(F.col(f"`{page}`")).alias("read")).select(
        "row", "key", "url", "read.*"), "page-lines")
    sites = read.select("row", "marked", "open", "hashes", "words", host_of(F.col("url")).alias("host"),
                        path_of(F.col("url")).alias("path"))
    placed = number_rows(sites.where(F.size("hashes") > 0), ["host", "path", "row"], "place")
    shared = _neighbours(placed).select("row", (F.col("marked") & (F.col("open") > 0)).alias("lead"), _template(
        "hashes", "words", "near", "open").alias("drop")).where((F.size("drop") > 0) | F.col("lead")).drop("lead")
    # As a table of known size: when few pages have template lines, no text needs a shuffle.
    shared = tabulate(shared, "template-lines")
    # Without a neighbour to compare with, only the marked article counts.
    alone = F.when(F.col("marked"), F.expr("slice(lines, open + 1, size(lines))")).otherwise(F.col("lines"))
    kept = F.when(F.col("drop").isNull(), alone).otherwise(
        F.filter("lines", lambda x, i: ~F.array_contains("drop", i)))
    return read.join(shared, "row", "left").select(
        F.col("key").alias(key), "url", F.array_join(kept, " ").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
