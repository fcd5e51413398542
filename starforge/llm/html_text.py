"""Main text of web pages: site templates are found by counting equal subtrees per host."""

from __future__ import annotations

import html
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.runtime import map_batches, prepare
from starforge.operators.stage import materialize

# A container around the article is part of the template when this many different pages of its host
# have it. It is no share, as a section of a large host may have its own menu.
MIN_PAGES = 5
# Real paragraphs, lists and tables of articles recur as well, so lines anywhere and containers inside
# a marked article need more pages and a much higher share.
OWN_PAGES = 10
OWN_SHARE = 0.5

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*+)"
                   r"((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?][^>]*>", re.S)
ATTRIBUTE = re.compile(r"(?i)\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe svg template".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr br".split())
CONTAINERS = frozenset("div section ul ol dl nav aside header footer form table figure".split())
NEVER = frozenset("head nav footer aside form button select dialog menu".split())
# A marked article in one of these is no main text if there is another.
BESIDE = frozenset("nav footer aside dialog menu".split())
# Elements that an opening tag of the same group closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDS = frozenset("table ul ol dl select body article main section div".split())
# Words in class, id or role that name parts around an article.
AROUND = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment "
                   "comments complementary consent contentinfo cookie cookies dialog disqus footer "
                   "gdpr menu modal nav navbar navigation newsletter notice notices pagination popup "
                   "promo related search share sharing sidebar social sponsor sponsored subscribe "
                   "widget".split())
# Words that may stand beside them in such a name; any other makes it a name of content.
NEUTRAL = frozenset("area bar block bottom box buttons container form global icons inner left links "
                    "list main outer page primary right secondary section site top wrap wrapper".split())


def names_a_part_around(attributes: str) -> bool:
    """Whether one whole name, such as ``site-nav`` but not ``social-history``, is that of such a part."""
    for value in ATTRIBUTE.findall(attributes) if "=" in attributes else ():
        for name in value.strip("\"'").lower().split():
            words = set(re.findall("[a-z]+", name))
            if words & AROUND and words <= AROUND | NEUTRAL:
                return True
    return False


class Element(NamedTuple):
    """A block element; it holds the elements numbered from its own number to before ``until``."""

    number: int
    until: int
    tag: str
    around: bool  # named as a part around the article
    digest: int
    first: int  # lines, from ``first`` to before ``end``
    end: int


class Open:
    """A block element that is not closed yet."""

    __slots__ = ("tag", "number", "around", "first", "parts")

    def __init__(self, tag: str, number: int, around: bool, first: int):
        self.tag, self.number, self.around, self.first = tag, number, around, first
        self.parts = [tag.encode()]


class Page:
    """One pass over the markup: its lines of text and its block elements.

    An element's digest is made of those of its children and lines, so each is
    digested once however deep the markup is.
    """

    def __init__(self, markup: str):
        self.lines: list[str] = []
        self.elements: list[Element] = []
        stack, opened, number = [Open("", 0, False, 0)], Counter(), 1
        pieces: list[str] = []
        muted = ""  # the inline element around the article that is open, if any
        at, size = 0, len(markup)

        def end_line() -> None:
            line = " ".join("".join(pieces).split())
            pieces.clear()
            if line:
                self.lines.append(line)
                stack[-1].parts.append(xxhash.xxh64_digest(line))

        def close(until: int) -> None:
            while len(stack) > until:
                e = stack.pop()
                opened[e.tag] -= 1
                digest = xxhash.xxh64(b"".join(e.parts))
                stack[-1].parts.append(digest.digest())
                self.elements.append(Element(e.number, number, e.tag, e.around, digest.intdigest(),
                                             e.first, len(self.lines)))

        def close_last(tags: set[str], limits: frozenset[str]) -> None:
            if any(opened[t] for t in tags):
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i].tag in tags:
                        close(i)
                        break
                    if stack[i].tag in limits:
                        break

        while at < size:
            m = TOKEN.search(markup, at)
            if not muted and (m.start() if m else size) > at:
                piece = markup[at:m.start() if m else size]
                pieces.append(html.unescape(piece) if "&" in piece else piece)
            if not m:
                break
            at = m.end()
            if not m[2]:
                continue
            tag = m[2].lower()
            if tag in RAW:  # its content is no markup
                end = None if m[1] else re.compile(rf"(?i)</{tag}\s*>").search(markup, at)
                at = at if m[1] else end.end() if end else size
                continue
            if tag in INLINE:
                if tag == "br":
                    pieces.append(" ")
                elif m[1]:
                    muted = "" if tag == muted else muted
                elif not muted and tag not in VOID and names_a_part_around(m[3]):
                    muted = tag
                continue
            end_line()
            muted = ""
            if m[1]:
                close_last({tag}, frozenset())
            elif tag not in VOID and not m[3].endswith("/"):
                close_last(CLOSES.get(tag, {"p"}), HOLDS)
                stack.append(Open(tag, number, names_a_part_around(m[3]), len(self.lines)))
                opened[tag] += 1
                number += 1
        end_line()
        close(1)
        self._find_main()

    def _find_main(self) -> None:
        """Set ``kept``, the lines that tags and names leave, and ``inside``, those in a marked article."""
        ordered = sorted(self.elements)
        beside = _outermost([e for e in ordered if e.tag in BESIDE or e.around])
        starts = [e.number for e in beside]

        def is_beside(e: Element) -> bool:
            i = bisect_right(starts, e.number) - 1
            return i >= 0 and e.number < beside[i].until
        self.mains: list[Element] = []
        for tag in ("article", "main"):
            marked = _outermost([e for e in ordered if e.tag == tag])
            self.mains = [e for e in marked if not is_beside(e)] or marked
            if self.mains:
                break
        self.main_numbers = [e.number for e in self.mains]
        self.inside = _covered([(e.first, e.end) for e in self.mains], len(self.lines))
        dropped = _covered([(e.first, e.end) for e in ordered if not self.holds_main(e) and (
            e.tag in NEVER or e.around or e.tag == "header" and not self.in_main(e))], len(self.lines))
        self.kept = [not d for d in dropped]

    def holds_main(self, e: Element) -> bool:
        return bisect_left(self.main_numbers, e.number) < bisect_left(self.main_numbers, e.until)

    def in_main(self, e: Element) -> bool:
        i = bisect_right(self.main_numbers, e.number) - 1
        return i >= 0 and e.number < self.mains[i].until

    def subtrees(self) -> list[tuple[int, int, int]]:
        """Digest, first and end line of all lines and containers that could still be a template.

        Digests are signed 64-bit numbers, odd for containers around the article.
        """
        left = [0, *accumulate(self.kept)]
        found = [(xxhash.xxh64_intdigest(line) & ~1, i, i + 1)
                 for i, (line, kept) in enumerate(zip(self.lines, self.kept)) if kept]
        found += [(e.digest & ~1 | (not self.in_main(e)), e.first, e.end) for e in self.elements
                  if e.tag in CONTAINERS and left[e.end] > left[e.first] and not self.holds_main(e)]
        return [(digest - (1 << 63), first, end) for digest, first, end in found]

    def text(self, template: list[tuple[int, int]] = ()) -> str:
        """Lines of the main text without those in the ranges of ``template``."""
        cut = _covered(template, len(self.lines))
        rest = [i for i, kept in enumerate(self.kept) if kept and not cut[i]]
        return "\n".join(self.lines[i] for i in [i for i in rest if self.inside[i]] or rest)


def _outermost(ordered: list[Element]) -> list[Element]:
    found: list[Element] = []
    for e in ordered:
        if not found or e.number >= found[-1].until:
            found.append(e)
    return found


def _covered(ranges: list[tuple[int, int]], size: int) -> list[bool]:
    """Whether each of ``size`` lines is in one of the ranges."""
    steps = [0] * (size + 1)
    for first, end in ranges:
        steps[first] += 1
        steps[end] -= 1
    return [depth > 0 for depth in accumulate(steps[:size])]


SUBTREES = pa.list_(pa.struct([("subtree", pa.int64()), ("first", pa.int32()), ("end", pa.int32())]))


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [Page(h) for h in batch["html"].to_pylist()]
        own = [xxhash.xxh64_intdigest(p.text()) - (1 << 63) for p in pages]
        found = [[dict(zip(("subtree", "first", "end"), s)) for s in p.subtrees()] for p in pages]
        yield pa.RecordBatch.from_arrays(
            [batch["host"], batch["page"], pa.array(own, pa.int64()), pa.array(found, SUBTREES)],
            names=["host", "page", "own", "subtrees"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [Page(h).text([(c["first"], c["end"]) for c in cuts or ()]) for h, cuts in
                 zip(batch["html"].to_pylist(), batch["cuts"].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                         names=["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and main ``text`` of every row of ``pages`` (page_id, url, html).

    The main text is the marked article, or the whole body without one, less
    menus, headers, footers, asides, notices, adverts, forms, scripts and
    comments, as told by tags and names. What recurs on the host is taken out of
    it as template: containers around the article that are on at least 5 different
    pages, however large the host; lines, and containers inside an article, that are
    on at least 10 pages and half of all. Pages of one text, such as an article
    under several addresses, count as one. If nothing of the article is left, the
    rest of the page is the text. Null or empty html gives an empty text; a null url
    has an empty host.

    Spark counts (host, subtree) pairs. What tags and names drop anyway isn't
    counted. The html moves only if the pages with a template in their text are
    too many to be broadcast.
    """
    prepare(pages.sparkSession)
    kind = pages.schema["page_id"].dataType.simpleString()
    markup = F.coalesce("html", F.lit(""))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))
    rows = pages.select("page_id", "url", markup.alias("html"), F.xxhash64(host).alias("host"),
                        F.xxhash64(markup).alias("page"))
    found = materialize(map_batches(
        rows.select("host", "page", "html"), _subtrees,
        "host long, page long, own long, subtrees array<struct<subtree:long,first:int,end:int>>"), "subtrees")
    hosts = found.groupBy("host").agg(F.count_distinct("own").alias("pages"))
    each = found.select("host", "page", "own", F.inline("subtrees"))
    around = F.col("subtree") % 2 != 0
    recurring = (each.groupBy("host", "subtree").agg(F.count_distinct("own").alias("n"))
                 .where(F.col("n") >= F.when(around, MIN_PAGES).otherwise(OWN_PAGES)).join(hosts, "host")
                 .where(around | (F.col("n") >= OWN_SHARE * F.col("pages")))
                 .select("host", "subtree"))
    cuts = materialize(each.join(recurring, ["host", "subtree"]).groupBy("host", "page")
                       .agg(F.collect_set(F.struct("first", "end")).alias("cuts")), "template")
    return map_batches(rows.join(cuts, ["host", "page"], "left").select("page_id", "url", "html", "cuts"),
                       _texts, f"page_id {kind}, url string, text string")
