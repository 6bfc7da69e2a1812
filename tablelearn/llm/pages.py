"""The main text of web pages, by a style tree of each site.

The element trees of a host's pages are merged by path, menus and adverts included.  A path is
important if the pages differ there, in the text they hold and in how the elements around it are
arranged: articles have more or fewer paragraphs, while menus, notices, adverts and footers sit in
the same frame on every page.  Each page then loses the branches of low importance, along with
elements that hold no article text by their role.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from tablelearn.llm.common import free_names, settled

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>|<[!?][^>]*+>",
    re.DOTALL,
)
MARK = re.compile(r"(?:\b|_)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: Elements whose content is never shown as text, read up to their end tag.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "xmp"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
#: Elements that hold no article text by their role.
ROLES = set("nav footer aside form button select menu dialog head fieldset".split())
#: Classes, ids and roles that say the same, also joined as in ``cookie-notice``.
WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disqus footer header login menu modal nav navbar navigation newsletter "
    "notice notices pager pagination popup promo promotion related reply replies search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Names of places for reader comments.
COMMENTS = set("comment comments disqus replies reply".split())
#: Elements that hold the article, whatever their classes say about the page.
HOLDERS = {"html", "body", "main", "article"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Deeper elements are read as if they were side by side, as browsers do.
DEEPEST = 512
#: An open element of the first kind ends when one of the second starts.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Block(NamedTuple):
    """A text block: its path, the paths of the elements around it, and where it stands."""

    path: int
    above: tuple[int, ...]
    text: str
    excluded: bool
    in_article: bool


class Element(NamedTuple):
    name: str
    path: int
    above: tuple[int, ...]  # shared by all children of an element
    around: tuple[int, ...]  # the same with the element itself
    excluded: bool
    within: int  # 1 in the page's main part, 2 in an article


@lru_cache(maxsize=65536)
def _signature(name: str, attributes: str) -> tuple[str, frozenset[str], frozenset[str]]:
    """An element's name with its classes, and the words of classes and of ids that exclude it.

    A class excludes only if it has no other words: ``entry-header`` and ``has-sidebar`` do not.
    """
    names: set[str] = set()
    found: dict[bool, set[str]] = {True: set(), False: set()}
    for kind, *values in MARK.findall(attributes) if attributes else ():
        for one in "".join(values).lower().split():
            names.add(one)
            parts = re.findall(r"[^\W\d_]+", one)
            if parts and WORDS.issuperset(parts):
                found[kind.lower() == "id"].update(parts)
    return ".".join([name, *sorted(names)]), frozenset(found[False]), frozenset(found[True])


def _excluded(name: str, classes: frozenset[str], ids: frozenset[str], within: int) -> bool:
    """Whether an element holds no article text by its role.

    An article among others is a comment or a teaser if its class says so.  In an article, an id
    is mostly the target of a link, so there it only tells where the comments are.
    """
    if name in ROLES or (name == "header" and not within):
        return True
    if name in HOLDERS and not (name == "article" and within):
        return False
    return bool(classes or (name not in HEADINGS and (ids & COMMENTS if within == 2 else ids)))


def read_page(page: str | None) -> tuple[list[Block], dict[int, int]]:
    """The text blocks of a page, and a hash of the children's arrangement for each path.

    Missing end tags, unclosed comments and cut-off pages are read as browsers do, more or less.
    """
    page = page or ""
    stack = [Element("", 0, (), (0,), False, 0)]
    blocks: list[Block] = []
    children: dict[int, int] = {}
    held: list[str] = []
    at, last = 0, page.rfind(">")

    def flush() -> None:
        if held:
            text = " ".join(html.unescape("".join(held)).split())
            if text:
                inner = stack[-1]
                blocks.append(Block(inner.path, inner.above, text, inner.excluded, inner.within > 0))
            held.clear()

    def close(depth: int) -> None:
        flush()
        del stack[depth:]

    while at < len(page):
        token = TOKEN.search(page, at) if at <= last or page.find("<!--", at) >= 0 else None
        if token is None:
            held.append(page[at:])
            break
        if token.start() > at:
            held.append(page[at : token.start()])
        at = token.end()
        name = (token[2] or "").lower()
        if not name:
            continue
        if token[1]:
            if name in INLINE and stack[-1].name != name:
                continue
            depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d].name == name), 0)
            if depth:
                close(depth)
            elif name not in INLINE:
                flush()
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in VOID:
            if name == "hr":
                flush()
            else:
                held.append(" ")
            continue
        signature, classes, ids = _signature(name, token[3].rstrip("/"))
        excluded = _excluded(name, classes, ids, stack[-1].within)
        if name in INLINE and not excluded:
            continue
        flush()
        if stack[-1].name == "p" and name not in INLINE:
            close(len(stack) - 1)
        if name in CLOSES and stack[-1].name in CLOSES[name]:
            close(len(stack) - 1)
        if len(stack) > DEEPEST:
            close(DEEPEST)
        outer = stack[-1]
        path, within = _key(f"{outer.path}/{signature}"), outer.within
        children[outer.path] = hash((children.get(outer.path, 0), path))  # of numbers, so the same in every task
        excluded = excluded or outer.excluded
        if not excluded and name in ("main", "article"):
            within = max(within, 2 if name == "article" else 1)
        stack.append(Element(name, path, outer.around, (*outer.around, path), excluded, within))
    flush()
    return blocks, children


def article_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks that may hold the main text.

    These are the ones in marked articles, unless more of the text stands outside: then the marks
    are for teasers, and all blocks count.
    """
    shown = [b for b in blocks if not b.excluded]
    marked = [b for b in shown if b.in_article]
    return marked if 2 * sum(len(b.text) for b in marked) >= sum(len(b.text) for b in shown) else shown


def _key(value: str) -> int:
    return xxhash.xxh64_intdigest(value.encode("utf-8", "surrogatepass")) >> 1


def host_of(url):
    """The host: what follows ``://`` up to ``/``, ``?`` or ``#``, A-Z in small letters."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s).*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def template_paths(
    pages: DataFrame, url: str = "url", page: str = "html", limit: float = 0.3, share: float = 0.7, min_pages: int = 5
) -> DataFrame:
    """Paths of low importance of each host: ``host``, ``paths`` and ``repeated``, arrays of path hashes.

    With m pages that have a path, a text that n of them hold has an entropy of log n / log m.  The
    content of a path is worth one minus the mean entropy of its texts.  Its layout is worth the
    entropy of the most varied arrangement of children among the elements around it.  The
    importance is the mean of both.

    ``repeated`` has the paths whose content is worth less than ``limit``, ``paths`` these and all
    whose importance is less than ``share`` of the host's most important path.  Pages with the
    same article text count once, whatever adverts and menus surround it, and paths of fewer
    than ``min_pages`` pages are never low.
    """

    @F.pandas_udf("array<struct<key:long,path:long,kind:int,feature:long,above:array<long>>>")
    def features(pages: pd.Series) -> pd.Series:
        out = []
        for value in pages:
            blocks, children = read_page(value)
            same = _key("\n".join(b.text for b in article_blocks(blocks)))
            found = {(b.path, 0, 0, b.above) for b in blocks} | {(b.path, 1, _key(b.text), ()) for b in blocks}
            around = {path for b in blocks for path in b.above}
            found |= {(path, 2, children[path], ()) for path in around if path in children}
            out.append([dict(key=same, path=a, kind=b, feature=c, above=list(d)) for a, b, c, d in sorted(found)])
        return pd.Series(out)

    found = pages.select(host_of(F.col(url)).alias("host"), F.explode(features(F.col(page))).alias("f")).select("host", "f.*")
    counts = found.distinct().groupBy("host", "path", "kind", "feature").agg(F.count("*").alias("n"), F.first("above").alias("above"))
    # sums over one path need only the logarithms, so a path with many texts stays small
    n, kind = F.col("n"), F.col("kind")
    sums = counts.groupBy("host", "path").agg(
        F.max(F.when(kind == 0, n)).alias("m"),
        F.max(F.when(kind == 0, F.col("above"))).alias("above"),
        F.avg(F.when(kind == 1, F.log(n))).alias("text"),
        F.sum(F.when(kind == 2, n)).alias("styles"),
        F.sum(F.when(kind == 2, n * F.log(n))).alias("style"),
    )
    sums = settled(sums.where((F.col("m") >= min_pages) | (F.col("styles") >= min_pages)))
    varied = (F.log("styles") - F.col("style") / F.col("styles")) / F.log("styles")
    layouts = sums.where(F.col("styles") >= min_pages).select("host", F.col("path").alias("around"), varied.alias("layout"))
    worth = (
        sums.where(F.col("m") >= min_pages)
        .select("host", "path", (1 - F.col("text") / F.log("m")).alias("content"), F.explode("above").alias("around"))
        .join(layouts, ["host", "around"], "left")
        .groupBy("host", "path")
        .agg(F.first("content").alias("content"), F.greatest(F.max("layout"), F.lit(0.0)).alias("layout"))
        .withColumn("importance", (F.col("content") + F.col("layout")) / 2)
    )
    most = worth.groupBy("host").agg(F.max("importance").alias("most"))
    repeated = F.col("content") < limit
    low = worth.join(most, "host").where(repeated | (F.col("importance") < share * F.col("most")))
    return low.groupBy("host").agg(F.collect_list("path").alias("paths"), F.collect_list(F.when(repeated, F.col("path"))).alias("repeated"))


#: Low paths of all hosts together that are copied to every executor (8 bytes each).
BROADCAST_PATHS = 2_000_000


def main_text(pages: DataFrame, url: str = "url", page: str = "html", **options) -> DataFrame:
    """``pages`` with ``text``, the main text of each page (replaced if it exists).

    Blocks are joined by an empty line, in page order.  If a page marks most of its text as an
    article, only text within it counts, and there only repeated content is cut, whatever its
    layout.  A null or empty page has an empty text; a null address is a host of its own.  Repeated
    rows all stay.
    """
    low = settled(template_paths(pages, url, page, **options))
    of, paths, repeated = free_names(pages, "template_host", "template_paths", "template_repeated")
    low = low.select(F.col("host").alias(of), F.col("paths").alias(paths), F.col("repeated").alias(repeated))
    if (low.agg(F.sum(F.size(paths) + F.size(repeated) + 4)).first()[0] or 0) <= BROADCAST_PATHS:
        low = F.broadcast(low)

    @F.pandas_udf("string")
    def extract(pages: pd.Series, paths: pd.Series, repeated: pd.Series) -> pd.Series:
        out = []
        for value, low, same in zip(pages, paths, repeated):
            blocks = article_blocks(read_page(value)[0])
            if low is not None and len(low):
                low, same = set(np.asarray(low).tolist()), set(np.asarray(same).tolist())
                blocks = [b for b in blocks if b.path not in (same if b.in_article else low)]
            out.append("\n\n".join(b.text for b in blocks))
        return pd.Series(out, dtype=object)

    joined = pages.join(low, host_of(pages[url]) == F.col(of), "left")
    return joined.withColumn("text", extract(F.col(page), F.col(paths), F.col(repeated))).drop(of, paths, repeated)
