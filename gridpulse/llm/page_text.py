"""Main text of web pages, by comparing each page with its nearest neighbour on the same host.

Pages of one host are put in the order of their URL paths, so that the longest common path is that of a neighbour. The text
lines of neighbours are aligned by their longest common subsequence, and lines that both pages have are page furniture: menus,
notices, teasers. Two kinds of line are settled by the markup. Lines inside an ``article`` stay, since neighbouring
articles may quote the same passage; and lines in elements made for furniture (``nav``, ``footer``, a box of class ``ad``)
go, even where every page has other words in them.

Only hashes of lines outside articles are compared; the text of a page is shuffled only if the list of lines to delete is
too large to broadcast.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections import Counter
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.session import checkpointed
from gridpulse.sources.tables import read_table

ARTICLE, OPEN, FURNITURE = "article", "open", "furniture"

_UNSEEN = {"svg", "math", "object", "audio", "video", "canvas", "select", "button", "datalist"}
_FURNITURE_TAGS = {"nav", "footer", "aside", "form", "dialog", "menu"}
_FURNITURE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert", "form", "menu"}
_FURNITURE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                    "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "login", "masthead", "menu", "modal", "nav", "navbar",
                    "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "recommended", "related", "respond", "share",
                    "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "subscription", "toolbar", "widget"}
_BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset",
           "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "legend", "li", "main",
           "menu", "nav", "ol", "option", "p", "pre", "search", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
_IN_TEXT = {"a", "abbr", "b", "cite", "code", "em", "font", "i", "mark", "q", "s", "small", "strong", "sub", "sup", "u"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# An open element of these kinds ends where the next of its own kind begins.
_ENDED_BY_NEXT = {"li", "dt", "dd", "tr", "td", "th", "option", "p"}
_HEADLINES = {"header", "h1", "h2", "h3", "h4", "h5", "h6"}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _names_furniture(value: str) -> bool:
    for name in value.split():
        words = [w.lower() for w in _WORD.findall(name)]
        if words and words[0] not in ("has", "with", "no") and not _FURNITURE_WORDS.isdisjoint(words):
            return True
    return False


# Comments and elements whose content is no text; a tag with its slash, name and attributes; other declarations; a tag cut off.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe|template)\b.*?(?:</(?P=raw)\s*>|\Z)
      | <(/?)([a-z][^\s/<>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>
      | <[!?][^<>]*>
      | </?[a-z][^<>]*\Z""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")


def _decoded(text: str) -> str:
    return unescape(text) if "&" in text else text


@lru_cache(maxsize=4096)
def _settled(tag: str, attributes: str, state: str | None) -> str | None:
    """What lines in an element are, given what they are around it."""
    if tag in _UNSEEN or state is None:
        return None
    if state == FURNITURE or tag in ("html", "body"):
        return state
    has = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if attributes.strip() else {}
    if "hidden" in has or has.get("aria-hidden") == "true" or "display:none" in has.get("style", "").replace(" ", ""):
        return FURNITURE
    role = has.get("role")
    if tag in _FURNITURE_TAGS or role in _FURNITURE_ROLES:
        return FURNITURE
    if tag == "article" or role == "article":
        return ARTICLE
    if state == ARTICLE and tag in _HEADLINES or tag == "main":
        return state
    return FURNITURE if tag == "header" or _names_furniture(f"{has.get('class', '')} {has.get('id', '')}") else state


def text_lines(html: str | None) -> list[tuple[str, str]]:
    """The lines of a page with ``ARTICLE``, ``OPEN`` or ``FURNITURE``: what the markup settles.

    Elements that are never closed or closed twice are taken as browsers take them in the common cases.
    """
    html = html or ""
    lines: list[tuple[str, str]] = []
    text: list[str] = []
    within: list[tuple[str, str | None]] = []  # open elements that end a line or settle it, with what lines in them are
    state: str | None = OPEN  # None where text is not shown

    def end_line():
        if not text:
            return
        line = " ".join("".join(text).split())
        if line:
            lines.append((line, state))
        text.clear()

    at = 0
    for token in _MARKUP.finditer(html):
        if state is not None and at < token.start():
            text.append(_decoded(html[at : token.start()]))
        at = token.end()
        if token[3] is None:
            continue
        tag = token[3].lower()
        if tag in _IN_TEXT:
            continue
        is_block = tag in _BLOCKS
        if is_block:
            end_line()
        elif tag == "br":
            text.append(" ")
        if token[2]:
            for i in range(len(within) - 1, -1, -1):
                if within[i][0] == tag:
                    outer = within[i - 1][1] if i else OPEN
                    if outer != state:
                        end_line()
                    del within[i:]
                    state = outer
                    break
                if not is_block and within[i][0] in _BLOCKS:
                    break  # an inline element ends inside its block
            continue
        if is_block and within and (within[-1][0] == "p" or within[-1][0] == tag and tag in _ENDED_BY_NEXT):
            within.pop()
            state = within[-1][1] if within else OPEN
        if tag in _VOID:
            continue
        inner = _settled(tag, token[4], state)
        if is_block or inner != state:
            if inner != state:
                end_line()
            within.append((tag, inner))
            state = inner
        elif token[4] and within and within[-1][1] != OPEN:
            within.append((tag, state))  # so that its end tag does not end an element around it
    if state is not None:
        text.append(_decoded(html[at:]))
    end_line()
    return lines


def common_lines(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Places of the longest common subsequence in both lists.

    The second copy of a line can only pair with the second copy in the other list, and so on. Every numbered line
    then stands once, and the longest rising run of places is found in n log n steps, however long the pages are.
    """
    def numbered(lines):
        seen = Counter()
        for x in lines:
            seen[x] += 1
            yield x, seen[x]

    place = {x: j for j, x in enumerate(numbered(b))}
    pairs = [(i, place[x]) for i, x in enumerate(numbered(a)) if x in place]
    ends, last, before = [], [], []  # of the best run of each length: its last place in b and its last pair
    for k, (_, j) in enumerate(pairs):
        n = bisect_left(ends, j)
        before.append(last[n - 1] if n else -1)
        ends[n : n + 1], last[n : n + 1] = [j], [k]
    k, found = last[-1] if last else -1, []
    while k >= 0:
        found.append(pairs[k])
        k = before[k]
    return [i for i, _ in reversed(found)], [j for _, j in reversed(found)]


OUTLINE = "host string, path string, page string, lines array<long>, sizes array<int>, unsettled array<boolean>, has_article boolean"


def _outline(batches):
    for batch in batches:
        host, path, page, html = (batch.column(c) for c in ("host", "path", "page", "html"))
        lines, sizes, unsettled, has_article = [], [], [], []
        for text in html:
            found = text_lines(text.as_py())
            outside = [(x, kind) for x, kind in found if kind != ARTICLE]
            lines.append([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "big", signed=True) for x, _ in outside])
            sizes.append([len(x) for x, _ in outside])
            unsettled.append([kind == OPEN for _, kind in outside])
            has_article.append(len(outside) < len(found))
        yield pa.RecordBatch.from_arrays(
            [host, path, page, pa.array(lines, pa.list_(pa.int64())), pa.array(sizes, pa.list_(pa.int32())),
             pa.array(unsettled, pa.list_(pa.bool_())), pa.array(has_article, pa.bool_())],
            ["host", "path", "page", "lines", "sizes", "unsettled", "has_article"],
        )


def _align(versions: float):
    """Compares neighbours: per page the places of unsettled lines that the other page has, too."""
    def align(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                a, b = row["a"], row["b"]
                near = len(os.path.commonprefix([a["path"], b["path"]]))
                for page, places in zip((a, b), common_lines(a["lines"], b["lines"])):
                    shared = sum(page["sizes"][i] for i in places)
                    same = not page["has_article"] and shared > versions * sum(page["sizes"])
                    gone = [] if same else [i for i in places if page["unsettled"][i]]
                    out.append({"host": page["host"], "page": page["page"], "near": -1 if same else near, "gone": gone})
            yield pa.RecordBatch.from_pylist(
                out, pa.schema([("host", pa.string()), ("page", pa.string()), ("near", pa.int32()), ("gone", pa.list_(pa.int32()))])
            )

    return align


def shared_lines(keyed: DataFrame, versions: float = 0.9) -> DataFrame:
    """``host, page, gone``: places of the lines that a page shares with the nearest page of its host."""
    outlines = keyed.where("host IS NOT NULL").select("host", "path", "page", "html").mapInArrow(_outline, OUTLINE)
    # a page that stands under several URLs is one page
    pages = outlines.groupBy("host", "page").agg(F.min("path").alias("path"), F.any_value(F.struct("lines", "sizes", "unsettled", "has_article")).alias("o"))
    order = ["host", "path", "page"]
    placed = checkpointed(
        pages.select(*order, "o.*").repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    )
    # numbers without gaps: one row per task that sorted
    part = F.shiftright("at", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    numbered = placed.withColumn("part", part).join(F.broadcast(counts), "part").select(
        (F.col("start") + F.col("at").bitwiseAND((1 << 33) - 1)).alias("n"), F.struct(*order, "lines", "sizes", "unsettled", "has_article").alias("a")
    )
    following = numbered.select((F.col("n") - 1).alias("n"), F.col("a").alias("b"))
    open_lines = F.exists("a.unsettled", lambda x: x) | F.exists("b.unsettled", lambda x: x)
    pairs = numbered.join(following, "n").where((F.col("a.host") == F.col("b.host")) & open_lines).select("a", "b")
    found = pairs.mapInArrow(_align(versions), "host string, page string, near int, gone array<int>")
    return found.groupBy("host", "page").agg(F.max_by("gone", F.struct("near", "gone")).alias("gone")).where(F.size("gone") > 0)


def main_text(pages: DataFrame, versions: float = 0.9) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``); other columns are not read.

    ``text`` has the blocks of the main text in page order, joined by an empty line; white space inside a block is one
    space. A null or empty page has an empty text. Repeated rows and ids are handled like any others, and a page without a host
    in its URL or without a neighbour is settled by its markup alone. Without an ``article``, two pages that share more
    than ``versions`` of their text are versions of one page, and nothing is deleted for it.
    """
    url, html = F.col("url").cast("string"), F.col("html").cast("string")
    part = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)([^?#]*)"
    keyed = pages.select(
        "page_id",
        url.alias("url"),
        html.alias("html"),
        F.nullif(F.lower(F.regexp_extract(url, part, 1)), F.lit("")).alias("host"),
        F.regexp_extract(url, part, 2).alias("path"),
        F.md5(F.coalesce(html, F.lit(""))).alias("page"),
    )

    def write(batches):
        for batch in batches:
            texts = []
            for html, gone in zip(batch.column("html"), batch.column("gone")):
                left, outside = set(gone.as_py() or ()), -1
                kept = []
                for line, kind in text_lines(html.as_py()):
                    outside += kind != ARTICLE
                    if kind == ARTICLE or kind == OPEN and outside not in left:
                        kept.append(line)
                texts.append("\n\n".join(kept))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    # stored first, so that its size is known and a small table is broadcast without shuffling the pages
    shared = checkpointed(shared_lines(keyed, versions))
    joined = keyed.join(shared, ["host", "page"], "left").select("page_id", "url", "html", "gone")
    kind = pages.schema["page_id"].dataType.simpleString()
    return joined.mapInArrow(write, f"page_id {kind}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text(read_table(spark, tables_dir, "pages"))
