"""Boilerplate lines: drop the lines that a large share of one site's pages carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tablelearn.llm.common import free_names, let, settled

#: Boilerplate lines of all sites together that are copied to every executor (8 bytes each).
BROADCAST_LINES = 2_000_000

#: Passages that several pages of a site share and that are copied to every executor.
BROADCAST_PASSAGES = 2_000_000


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _passages(site: Column, text: Column) -> Column:
    """Two passages of three words that stand for the page: those of least and greatest hash.

    Edited copies of a page nearly always have one of them in common, other pages seldom do.
    """

    def hashes(words: Column) -> Column:
        starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(1)))
        return F.transform(starts, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))

    ends = let(let(F.array_remove(F.split(text, r"\s+"), ""), hashes), lambda h: F.array(F.array_min(h), F.array_max(h)))
    return F.transform(ends, lambda h: F.xxhash64(site, h))


def _weighted_pages(docs: DataFrame, site: str, text: str) -> DataFrame:
    """``site``, ``lines`` (hashes) and ``weight`` of each page; the copies of a page weigh one together."""
    lines = F.filter(F.split(F.col(text), "\n"), lambda x: F.trim(x) != "")
    pages = settled(
        docs.where(F.col(text).isNotNull()).select(
            F.col(site).alias("site"),
            F.array_distinct(F.transform(lines, _line_key)).alias("lines"),
            _passages(F.col(site), F.col(text)).alias("passages"),
        )
    )
    shared = pages.select(F.explode(F.array_distinct("passages")).alias("passage")).groupBy("passage").agg(F.count("*").alias("n"))
    shared = settled(shared.where("n > 1"))
    few = shared.count() <= BROADCAST_PASSAGES
    for i in range(2):
        found = shared.select(F.col("passage").alias(f"passage{i}"), F.col("n").alias(f"n{i}"))
        pages = pages.join(F.broadcast(found) if few else found, F.col("passages")[i] == F.col(f"passage{i}"), "left")
    return pages.select("site", "lines", (1 / F.greatest("n0", "n1", F.lit(1))).alias("weight"))


def boilerplate_lines(
    docs: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.01, min_pages: int = 3
) -> DataFrame:
    """The boilerplate of each site: ``site`` and ``lines``, an array of line hashes.

    A line is boilerplate if more than ``ratio`` of the site's pages, and at least
    ``min_pages`` of them, contain it.  Copies of a page, also edited ones, count as about one
    page together, so an article that was stored a thousand times does not turn its own
    content into boilerplate.  A site has at most (mean lines per page / ratio) such lines,
    which bounds each array.
    """
    # the null entry stands for the page itself, so one sum gives lines and page totals
    pages = _weighted_pages(docs, site, text).select(
        "site", "weight", F.explode(F.array_append("lines", F.lit(None).cast("long"))).alias("line")
    )
    # rounded, because the sum of n times 1/n depends on the order
    counts = pages.groupBy("site", "line").agg(F.round(F.sum("weight"), 6).alias("n"))
    counts = settled(counts.where(F.col("line").isNull() | (F.col("n") >= min_pages)))
    totals = counts.where("line is null").select(F.col("site").alias("of"), F.col("n").alias("pages"))
    return (
        counts.where("line is not null")
        .join(totals, F.col("site").eqNullSafe(F.col("of")))
        .where(F.col("n") > ratio * F.col("pages"))
        .groupBy("site")
        .agg(F.collect_set("line").alias("lines"))
    )


def drop_boilerplate(
    docs: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.01, min_pages: int = 3
) -> DataFrame:
    """``docs`` with the boilerplate lines of each site cut from ``text``.

    All rows and columns stay; ``dropped_lines`` (replaced if it exists) counts the lines
    that went.  Null texts stay null, a text of boilerplate only becomes empty, rows with a
    null site form one site, and blank lines are kept.
    """
    found = settled(boilerplate_lines(docs, site, text, ratio, min_pages))
    of, marked = free_names(docs, "boilerplate_site", "boilerplate")
    found = found.select(F.col("site").alias(of), F.col("lines").alias(marked))
    total = found.agg(F.sum(F.size(marked) + 1)).first()[0] or 0
    if total <= BROADCAST_LINES:
        found = F.broadcast(found)
    joined = docs.join(found, docs[site].eqNullSafe(F.col(of)), "left")
    lines = F.split(F.col(text), "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains(F.col(marked), _line_key(x)))
    cut = F.when(F.col(marked).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    dropped = F.when(F.col(marked).isNull() | F.col(text).isNull(), 0).otherwise(
        F.size(lines) - F.size(kept)
    )
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "dropped_lines")]
    new = joined.select(*others, cut.alias(text), dropped.cast("int").alias("dropped_lines"))
    return new.select(*[f"`{c}`" for c in docs.columns if c != "dropped_lines"], "dropped_lines")
