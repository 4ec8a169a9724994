"""Main text of web pages by comparing pages that are neighbours by URL.

Scripts, styles and what the markup names as menus, headers, footers, sidebars, forms,
adverts, notices or reader comments are never text.  The other lines of every page are
compared with those of another page of its host.  The host's pages are put in order of
their URL path, and the nearest one beyond a run of near copies is taken.  The lines of
both are aligned by longest common subsequence, and those that they share are template.
A page that has only near copies keeps its lines.

Template lines go, except for prose inside of an ``article`` or ``main`` element: two
articles may quote the same passage or name the same licence.  There only shared lines
that are links as a whole go, such as the menu of a series.  What is left of such an
element is the page's text; a page without one keeps its other lines.

Only hashes of lines are compared and shuffled, and the order of the pages is that of
the whole table, so results don't depend on how it is partitioned.

NULL and empty pages give an empty text, an empty table an empty result.  Pages
without a URL count as one host.  Repeated rows are treated alike.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from postpulse.llm.frames import broadcast_if_small, stored
from postpulse.llm.urls import url_host, url_path
from postpulse.operators.ordering import dense_index

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
RAW = frozenset("script style textarea title noscript template iframe svg math object".split())
NEVER = frozenset("head nav footer aside form button select dialog menu".split())
MAIN = frozenset(("article", "main"))
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose end tag may be left out, with the start tags that end them and the elements that hold them.
ENDED_BY = {"li": ("li", ("ul", "ol", "menu")), "dt": ("dt dd", ("dl",)), "dd": ("dt dd", ("dl",)), "tr": ("tr tbody tfoot", ("table",)),
            "td": ("td th tr tbody tfoot", ("table",)), "th": ("td th tr tbody tfoot", ("table",))}
BOILERPLATE = frozenset("ad ads advert advertisement advertising banner sponsored promo cookie cookies consent notice alert popup modal "
                        "sidebar menu nav navbar navigation breadcrumb breadcrumbs footer header masthead comment comments disqus "
                        "share sharing social related recommended newsletter subscribe signup login search".split())
#: Words of layout that may stand beside those in a name, as in "ad-slot" or "site_footer".
LAYOUT = frozenset("site page top bottom left right main box slot unit bar list links wrapper container section block area".split())
TEXTS = "page_id bigint, url string, text string"
#: Two pages that share more of their characters than this are near copies.
COPY = 0.8


def _is_boilerplate(attributes: str) -> bool:
    """Whether a whole class, id or role names something other than the page's text."""
    names: list[str] = []
    for name, *values in ATTRIBUTE.findall(attributes):
        if name.lower() in ("class", "id", "role"):
            names += "".join(values).lower().split()
    parts = [set(re.split(r"[-_]+", name)) for name in names]
    return any(p <= BOILERPLATE | LAYOUT and p & BOILERPLATE for p in parts)


def _ends(skipped: str, name: str, closing: bool, inner: int) -> bool:
    """Whether a tag ends the ``skipped`` element, whose own end tag was left out."""
    if skipped == "p":
        return name not in INLINE and name not in EMPTY | RAW and not (closing and name == "p")
    if skipped in ENDED_BY and inner == 0:
        starts, holders = ENDED_BY[skipped]
        return name in holders if closing else name in starts.split()
    return False


class Line(NamedTuple):
    text: str
    main: bool  #: inside of the page's main element
    link: bool  #: nothing but links


def all_lines(html: str | None) -> list[Line]:
    """The text blocks of a page in order, without what is never text."""
    html = html or ""
    lines: list[Line] = []
    parts: list[str] = []
    linked, prose = False, False
    skipped, depth, inner, main, at = "", 0, 0, 0, 0

    def add(text: str) -> None:
        nonlocal prose
        parts.append(unescape(text))
        prose = prose or not linked and not parts[-1].isspace() and parts[-1] != ""

    def close() -> None:
        nonlocal prose
        if line := " ".join("".join(parts).split()):
            lines.append(Line(line, main > 0, not prose))
        parts.clear()
        prose = False

    position = 0
    while tag := TAG.search(html, position):
        position = tag.end()
        if not skipped:
            add(html[at:tag.start()])
        at = tag.end()
        if tag[2] is None:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name in ("svg", "math") and tag[3].endswith("/"):
            continue
        if name in RAW and not closing:  # its content isn't markup
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(html, position)
            position = at = end.end() if end else len(html)
            continue
        if skipped and _ends(skipped, name, closing, inner):
            skipped = ""
        elif skipped:
            if name == skipped and (skipped not in ENDED_BY or inner == 0):
                depth += -1 if closing else 1
            elif skipped in ENDED_BY and name in ENDED_BY[skipped][1]:
                inner += -1 if closing else 1
            if depth == 0:
                skipped = ""
            elif name in MAIN and not closing and skipped not in MAIN and main == 0:  # the skipped element was never closed
                skipped, depth = "", 0
            else:
                continue
        if name in MAIN and not (not closing and _is_boilerplate(tag[3])):
            close()
            main = max(0, main + (-1 if closing else 1))
        elif not closing and name not in EMPTY and (name in NEVER or name == "header" and not main or _is_boilerplate(tag[3])):
            if name not in INLINE:
                close()
            skipped, depth, inner = name, 1, 0
        elif name == "br":
            parts.append(" ")
        elif name == "a":
            linked = not closing and "href" in tag[3].lower()
        elif name not in INLINE:
            close()
    if not skipped:
        add(html[at:])
    close()
    return lines


def page_lines(html: str | None, template: Collection[int] = ()) -> tuple[list[str], list[str]]:
    """The text blocks inside and outside of a page's main element, without those at the ``template`` places."""
    left = [line for i, line in enumerate(all_lines(html)) if i not in template]
    return [line.text for line in left if line.main], [line.text for line in left if not line.main]


def shared_places(lines: list, other: list) -> list[int]:
    """The places in ``lines`` of a longest common subsequence with ``other``."""
    first, last = 0, 0
    while first < min(len(lines), len(other)) and lines[first] == other[first]:
        first += 1
    while last < min(len(lines), len(other)) - first and lines[-1 - last] == other[-1 - last]:
        last += 1
    where = defaultdict(list)
    for j in range(len(other) - last - 1, first - 1, -1):
        where[other[j]].append(j)
    # For each length, the subsequence that ends earliest in ``other``, as a chain of places.
    ends: list[int] = []
    chains: list[tuple] = []
    for i in range(first, len(lines) - last):
        for j in where.get(lines[i], ()):
            k = bisect_left(ends, j)
            ends[k:k + 1], chains[k:k + 1] = [j], [(i, chains[k - 1] if k else None)]
    middle, chain = [], chains[-1] if chains else None
    while chain:
        middle.append(chain[0])
        chain = chain[1]
    return [*range(first), *reversed(middle), *range(len(lines) - last, len(lines))]


def _outline(line: Line) -> int:
    """A line's length, kind and checksum in one number."""
    return len(line.text) << 34 | line.main << 33 | line.link << 32 | zlib.crc32(line.text.encode("utf-8", "replace"))


def _outlined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.drop(columns="html").assign(lines=[[_outline(line) for line in all_lines(html)] for html in batch["html"]])


def _shared_size(lines: list[int], shared: list[int]) -> int:
    return sum(lines[i] >> 34 for i in shared)


def _dropped(lines: list[int], shared: list[int]) -> list[int]:
    """The ``shared`` places that go; lines outside of a main element count only if nothing else is left."""
    inside = [bool(line >> 33 & 1) for line in lines]
    gone = [i for i in shared if not inside[i] or lines[i] >> 32 & 1]
    inner = [i for i in gone if inside[i]]
    return inner if sum(inside) > len(inner) else gone


def _copied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whether two pages are near copies of each other."""
    for batch in batches:
        pairs = [(list(a), list(b)) for a, b in zip(batch["lines"], batch["other"])]
        copy = [_shared_size(a, shared_places(a, b)) > COPY * max(_shared_size(x, range(len(x))) for x in (a, b)) for a, b in pairs]
        yield batch[["host", "place"]].assign(copy=copy)


def _aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The places of the lines that go because each page shares them with the ``other`` one."""
    for batch in batches:
        pairs = [(list(a), list(b)) for a, b in zip(batch["lines"], batch["other"])]
        yield batch[["host", "lines"]].assign(shared=[_dropped(a, shared_places(a, b)) for a, b in pairs])


def template_lines(outlines: DataFrame) -> DataFrame:
    """The places of template lines, ``shared``, for each host and distinct list of ``lines`` that has some.

    ``outlines`` has host, path and lines of each page.
    """
    distinct = outlines.where(F.size("lines") > 0).groupBy("host", "lines").agg(F.min("path").alias("path"))
    placed = stored(dense_index(distinct, ["host"], ["path", "lines"], "place").select("host", "place", "lines"))
    before = placed.select("host", (F.col("place") - 1).alias("place"), F.col("lines").alias("other"))
    copies = stored(placed.join(before, ["host", "place"]).select("host", "place", "lines", "other")
                    .mapInPandas(_copied, "host string, place bigint, copy boolean"))
    # From each page one step forward and back; a step onto a near copy goes on with that page's own steps.
    after = F.col("place") + 1
    steps = (copies.select("host", F.lit(1).alias("way"), "place", after.alias("to"), "copy")
             .union(copies.select("host", F.lit(-1), after, "place", "copy")))
    while not (onto_copy := steps.where("copy")).isEmpty():
        further = steps.select("host", "way", F.col("place").alias("_at"), F.col("to").alias("_to"), F.col("copy").alias("_copy"))
        moved = (onto_copy.drop("copy").join(further.withColumnRenamed("_at", "to"), ["host", "way", "to"])
                 .select("host", "way", "place", F.col("_to").alias("to"), F.col("_copy").alias("copy")))
        steps = stored(steps.where("not copy").union(moved))
    nearest = steps.groupBy("host", "place").agg(F.min_by("to", F.struct(F.abs(F.col("to") - F.col("place")), "way")).alias("_to"))
    others = placed.select("host", F.col("place").alias("_to"), F.col("lines").alias("other"))
    return (placed.join(nearest, ["host", "place"]).join(others, ["host", "_to"]).select("host", "lines", "other")
            .mapInPandas(_aligned, "host string, lines array<bigint>, shared array<int>").where(F.size("shared") > 0))


def _written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = []
        for html, shared in zip(batch["html"], batch["shared"]):
            main, other = page_lines(html, frozenset() if shared is None else frozenset(shared))
            texts.append("\n".join(main or other))
        yield batch[["page_id", "url"]].assign(text=texts).astype({"page_id": "Int64"})


def _row_key() -> Column:
    return F.xxhash64("page_id", "url", "html")


def main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as page_id, url and the main ``text``, its blocks joined by newlines."""
    pages = pages.select("page_id", "url", "html")
    placed = pages.select("html", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), _row_key().alias("key"))
    outlines = stored(placed.mapInPandas(_outlined, "host string, path string, key bigint, lines array<bigint>"))
    template = template_lines(outlines)
    gone = stored(outlines.join(template, ["host", "lines"]).select("key", "shared").dropDuplicates(["key"]))
    return (pages.withColumn("key", _row_key()).join(broadcast_if_small(gone, 20_000), "key", "left").drop("key")
            .mapInPandas(_written, TEXTS))
