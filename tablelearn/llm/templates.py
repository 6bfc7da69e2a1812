"""Benchmark leaks: find benchmark questions in documents, also with other numbers or names.

Every text becomes a template: numbers, names and units turn into typed placeholders.  Windows
of template words are joined by their hash with those of the benchmark.  Where they match, the
values behind the placeholders are compared: each benchmark value must stand for one value of
the document, as in a question asked again with new parameters.  Windows of the plain words in
small letters are joined too, so capitals do not hide an item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tablelearn.llm.common import free_names, let, settled

#: Units of measure that may follow a number.
UNITS = (
    "mm cm m km inch inches ft feet yards miles mg g kg tons lb lbs oz ml l litres liters "
    "gallons s sec seconds min minutes h hours days weeks months years k w kw v a hz mph kmh "
    "percent degrees dollars euros pounds cents"
).split()

#: Items of fewer words turn up in other texts by chance.
IN_PASSING = 5

#: Windows of a text that are matched together; a match keeps the words of its part, not of the text.
PART = 500

#: Benchmark windows that are matched in one pass; more of them take more passes.
WINDOWS_PER_PASS = 500_000

#: Leaked texts whose hashes are copied to every executor when documents are filtered.
BROADCAST_TEXTS = 2_000_000


def plain_words(text: Column) -> Column:
    """``text`` as its words (letters and digits) with one space between them."""
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def template_of(plain: Column) -> Column:
    """Placeholders for the numbers (#), names (@) and units ($) among plain words.

    A name is any word that starts with a capital letter and has a small one, so the first
    word of a sentence counts too; words in capitals only are read as small letters.
    """
    out = F.regexp_replace(plain, r"(?<![^ ])\p{N}[^ ]*", "#")
    out = F.regexp_replace(out, rf"(?<=# )(?i:{'|'.join(UNITS)})(?![^ ])", "\\$")
    return F.lower(F.regexp_replace(out, r"(?<![^ ])\p{Lu}[^ ]*\p{Ll}[^ ]*", "@"))


def _window_hashes(words: Column, width: int) -> Column:
    def hashes(words: Column) -> Column:
        last = F.size(words) - width + 1
        every = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, width)))
        return F.when(last >= 1, every)

    # each word is hashed once, not once for every window that holds it
    return let(F.transform(words, lambda w: F.xxhash64(w)), hashes)


def _sentence_hashes(text: Column, longest: int) -> Column:
    """Hashes of the lines and sentences of 2 to ``longest`` words, like those of windows."""
    sentences = F.transform(F.split(text, r"[.!?\n\r]+"), lambda s: F.split(F.lower(plain_words(s)), " "))
    some = F.filter(sentences, lambda words: F.size(words).between(2, longest))
    return F.transform(some, lambda words: F.xxhash64(F.transform(words, lambda w: F.xxhash64(w))))


def benchmark_windows(items: DataFrame, item_id: str, text: str, width: int) -> DataFrame:
    """The windows of the benchmark: hash, item, place, values, and how they are to be matched.

    Each place has a window of template words and one of plain words (``plain``).  Template
    windows of which over half are placeholders say too little and are left out, with the plain
    ones beside them.  An item that has no others, or fewer than ``width`` words, is kept as
    plain words only and has to be found as a ``whole``; ``length`` is the width of its windows.
    """
    plain = items.select(F.col(item_id).alias("item"), plain_words(F.col(text)).alias("plain")).where("plain != ''")
    plain = plain.select(
        "item",
        F.split("plain", " ").alias("words"),
        F.split(F.lower("plain"), " ").alias("small"),
        F.split(template_of(F.col("plain")), " ").alias("template"),
    )
    slots = F.filter(
        F.transform(
            F.sequence(F.lit(1), F.lit(width)),
            lambda i: F.struct(
                i.alias("at"),
                F.element_at("template", F.col("place") + i).alias("kind"),
                F.lower(F.element_at("words", F.col("place") + i)).alias("value"),
            ),
        ),
        lambda s: s["kind"].isin("#", "@", "$"),
    )
    long = plain.where(F.size("words") >= width).select(
        "*", _window_hashes(F.col("small"), width).alias("others"), F.posexplode(_window_hashes(F.col("template"), width)).alias("place", "window")
    )
    long = long.select("item", "place", "window", F.get("others", F.col("place")).alias("other"), slots.alias("slots"))
    long = long.withColumn("usable", F.size("slots") * 2 <= width)
    usable = long.groupBy("item").agg((~F.max("usable")).alias("whole"))
    long = long.join(usable, "item").where(F.col("usable") | F.col("whole"))
    none = F.lit(None).cast(long.schema["slots"].dataType).alias("slots")
    template = long.where(~F.col("whole")).select("item", "place", "window", "slots", F.lit(False).alias("plain"), "whole", F.lit(width).alias("length"))
    verbatim = long.select("item", "place", F.col("other").alias("window"), none, F.lit(True).alias("plain"), "whole", F.lit(width).alias("length"))
    short = plain.where(F.size("words").between(2, width - 1)).select(
        "item",
        F.lit(0).alias("place"),
        F.xxhash64(F.transform("small", lambda w: F.xxhash64(w))).alias("window"),
        none,
        F.lit(True).alias("plain"),
        F.lit(True).alias("whole"),
        F.size("words").alias("length"),
    )
    return template.union(verbatim).union(short).distinct()


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    width: int = 8,
    min_share: float = 0.5,
    min_consistent: float = 0.8,
) -> DataFrame:
    """Texts of ``docs`` that hold a benchmark item: ``text_hash``, ``item_id``, ``share``.

    ``share`` is the part of the item's windows found in the text, and must reach ``min_share``.
    A window is found word for word, whatever its capitals, or by its template; the latter
    counts only where at least ``min_consistent`` of the placeholder values correspond one to
    one.  Items of fewer than ``width`` words, or made mostly of numbers and names, must be in
    the text as a whole, word for word; those of under ``IN_PASSING`` words must also be a whole
    line or sentence of it, and single words say nothing and never match.  ``text_hash`` is
    ``xxhash64`` of the text, so copies are judged once.  Null and empty texts and items never
    match.
    """
    bench = settled(benchmark_windows(items, item_id, item_text, width))
    sizes = bench.groupBy("item", "whole").agg(F.countDistinct("place").alias("windows"))
    lengths = sorted(r[0] for r in bench.where(F.col("length") < width).select("length").distinct().collect())
    plain = docs.select(F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"), plain_words(F.col(text)).alias("plain"))
    inside = [n for n in lengths if n >= IN_PASSING]

    def text_parts(words: Column) -> Column:
        def part(first: Column) -> Column:
            def windows(kind: str, n: int) -> Column:
                return _window_hashes(F.slice(words[kind], first + 1, PART + n - 1), n)

            kinds = [windows("template", width), *(windows("small", n) for n in (width, *inside))]
            own = F.slice(words["words"], first + 1, PART + width - 1)
            return F.struct(first.alias("first"), own.alias("words"), F.array(*kinds).alias("windows"))

        return F.transform(F.sequence(F.lit(0), F.size(words["words"]) - 1, F.lit(PART)), part)

    words = F.struct(
        F.split("plain", " ").alias("words"),
        F.split(F.lower("plain"), " ").alias("small"),
        F.split(template_of(F.col("plain")), " ").alias("template"),
    )
    parts = let(words, text_parts)
    if inside != lengths:
        sentences = F.array(_sentence_hashes(F.col("text"), IN_PASSING - 1)).alias("windows")
        no_words = F.array().cast("array<string>").alias("words")
        parts = F.concat(parts, F.array(F.struct(F.lit(0).alias("first"), no_words, sentences)))
    windows = plain.where("text is not null").select("text_hash", F.explode(parts).alias("part"))
    windows = windows.select("text_hash", "part.first", "part.words", F.explode("part.windows").alias("windows"))
    windows = windows.select("text_hash", "first", "words", F.posexplode("windows").alias("at", "window"))

    passes = max(1, -(-bench.count() // WINDOWS_PER_PASS))
    matches = None
    for turn in range(passes):
        part = bench.where(F.pmod("window", F.lit(passes)) == turn).drop("length")
        # only matched windows leave the join, each with the few values behind its placeholders
        pairs = F.transform(
            "slots",
            lambda s: F.struct(s["value"].alias("asked"), F.lower(F.element_at("words", F.col("at") + s["at"])).alias("found")),
        )
        hit = windows.join(F.broadcast(part), "window").select(
            "text_hash", "item", (F.col("first") + F.col("at") - F.col("place")).alias("shift"), "place", "plain", pairs.alias("pairs")
        )
        matches = hit if matches is None else matches.union(hit)

    # one alignment is one occurrence of the item, so its sets are no larger than the item
    aligned = matches.groupBy("text_hash", "item", "shift").agg(
        F.collect_set(F.when(F.col("plain"), F.col("place"))).alias("verbatim"),
        F.collect_set(F.when(~F.col("plain"), F.col("place"))).alias("alike"),
        F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"),
    )
    asked = F.array_distinct(F.transform("pairs", lambda p: p["asked"]))
    consistent = F.size(asked) >= min_consistent * F.size("pairs")
    places = F.when(consistent, F.array_union("verbatim", "alike")).otherwise(F.col("verbatim"))
    aligned = aligned.select("text_hash", "item", places.alias("places"))
    return (
        aligned.groupBy("text_hash", "item")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("found"),
            F.max(F.size("places")).alias("at_once"),
        )
        .join(sizes, "item")
        .withColumn("share", F.when(F.col("whole"), F.col("at_once")).otherwise(F.col("found")) / F.col("windows"))
        .where(F.col("share") >= F.when(F.col("whole"), 1.0).otherwise(min_share))
        .select("text_hash", F.col("item").alias("item_id"), "share")
    )


def leaked_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row for each document and benchmark item it holds: ``doc_id``, ``item_id``, ``share``."""
    leaks = settled(find_leaks(docs, items, text, **options))
    keys = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"))
    return keys.join(leaks, "text_hash").select("doc_id", "item_id", "share")


def drop_leaks(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; null texts stay."""
    leaks = settled(find_leaks(docs, items, text, **options).select("text_hash").distinct())
    (key,) = free_names(docs, "leaked_hash")
    leaks = leaks.withColumnRenamed("text_hash", key)
    if leaks.count() <= BROADCAST_TEXTS:
        leaks = F.broadcast(leaks)
    return docs.join(leaks, F.xxhash64(docs[text]) == F.col(key), "left_anti")
