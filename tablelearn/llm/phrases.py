"""Phrases: words that stand together more often than their parts explain.

Counting every sequence of words would shuffle mostly sequences that occur once.  So a sample of
the documents proposes phrases first.  A pass over all documents then counts exactly what was
proposed and the border around it: every word, and every sequence whose parts were proposed.  If
one on the border turns out frequent, longer phrases may have been missed; another pass counts
those that it makes possible, until the border holds nothing frequent.

What was proposed is kept as a field of bits, one for a hash of each phrase.  Two phrases that
share a bit only cost some more counting, and so do those whose counts are added up together because
their hashes start alike; the counts in the result are exact.
"""

from __future__ import annotations

import itertools
import string

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from tablelearn.llm.common import settled

#: Characters that end a piece of text; no phrase goes across them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
BREAK = b"."
LOWER = bytes.maketrans(
    string.ascii_uppercase.encode() + BREAKS, string.ascii_lowercase.encode() + BREAK * len(BREAKS)
)
#: Words counted at a time in a task.
WINDOW = 1_000_000
#: Fewest and most bits that remember what was proposed (2^27 bits are 16 MB).
LEAST_BITS, MOST_BITS = 20, 27
#: Counts are added up by the first PART_BITS + PLACE_BITS bits of a hash; the first ones choose the group.
PART_BITS, PLACE_BITS = 11, 22
#: Odd multipliers that spread the bits of a hash.
SPREAD, STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class Words(dict):
    """Numbers for the words of one language; all languages of a task share ``names``."""

    def __init__(self, lang: str, names: list[tuple[str, bytes]]):
        super().__init__({BREAK: 0})
        self.lang, self.names = lang, names

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.names)
        self.names.append((self.lang, word))
        return number


def holds(bits: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set; without ``bits``, all are."""
    if bits is None:
        return np.ones(len(hashes), bool)
    place = hashes >> np.uint64(64 - (len(bits) * 8).bit_length() + 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def sequences(ids: np.ndarray, hashes: np.ndarray, most: int, bits: np.ndarray | None, counted: np.ndarray | None):
    """For each size up to ``most``: the word numbers of the sequences to count, their hashes and counts.

    ``ids`` are the numbers of successive words (0: a break), ``hashes`` belong to the numbers.  A
    sequence is counted if those without its last and its first word are in ``bits``.  If
    ``counted`` is given, single words and what those bits allowed are left out.
    """
    unit = ids.astype(np.int64)  # the sequence that starts at each place; 0: none
    parts = np.arange(len(hashes))[:, None]
    old = np.full(len(hashes), counted is not None)
    n = np.bincount(unit, minlength=len(hashes))
    for size in range(1, most + 1):
        take = (n > 0) & ~old
        take[0] = False
        yield size, parts[take], hashes[take], n[take]
        if size == most:
            return
        usable, was_usable = holds(bits, hashes), old & holds(counted, hashes)
        usable[0] = False
        at = np.flatnonzero(usable[unit[:-1]] & usable[unit[1:]])
        pairs, place, count = np.unique(unit[at] << 32 | unit[at + 1], return_inverse=True, return_counts=True)
        a, b = pairs >> 32, pairs & 0xFFFFFFFF
        parts = np.vstack([np.zeros((1, size + 1), np.int64), np.hstack([parts[a], parts[b][:, -1:]])])
        mixed = (hashes[a] ^ hashes[a] >> np.uint64(29)) * SPREAD + (hashes[b] ^ hashes[b] >> np.uint64(31)) * STEP
        hashes, old, n = np.append(np.uint64(0), mixed), np.append(False, was_usable[a] & was_usable[b]), np.append(0, count)
        unit = np.zeros(len(unit) - 1, np.int64)
        unit[at] = place + 1


def squeeze(numbers: np.ndarray) -> bytes:
    """Numbers below 2^24 as all their lowest bytes, then the middle and the highest ones, which are mostly zeros."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].T.tobytes()


def unsqueeze(packed: bytes) -> np.ndarray:
    low, middle, high = np.frombuffer(packed, np.uint8).reshape(3, -1).astype(np.int64)
    return low | middle << 8 | high << 16


def pack_counts(words: int, hashes: np.ndarray, n: np.ndarray) -> pd.DataFrame:
    """Sequences of ``words`` words as one row for each group of hashes: the steps between them, and their counts.

    Steps are small, so most of their bytes are zeros, which a shuffle compresses.  Most sequences occur
    once.  They have rows of their own, without counts; others count as 2^24 - 1 at most.
    """
    rows, starts = [], np.arange(2**PART_BITS + 1) << PLACE_BITS
    for some in (n == 1, n > 1):
        place, counts = (hashes[some] >> np.uint64(64 - PART_BITS - PLACE_BITS)).astype(np.int64), n[some]
        order = np.argsort(place)
        place, counts = place[order], counts[order]
        ends = np.searchsorted(place, starts)
        for part in np.flatnonzero(np.diff(ends)):
            own = slice(ends[part], ends[part + 1])
            steps = np.diff(place[own], prepend=starts[part])
            rows.append((part, words, squeeze(steps), squeeze(np.minimum(counts[own], 2**24 - 1)) if counts[own.start] > 1 else b""))
    return pd.DataFrame(rows, columns=["part", "words", "hashes", "n"])


def add_counts(rows: pd.DataFrame, least: int) -> pd.DataFrame:
    """``words`` and ``hash`` of the sequences in rows of ``pack_counts`` that occur ``least`` times in all."""
    keys = np.concatenate([words << PLACE_BITS | np.cumsum(unsqueeze(steps)) for words, steps in zip(rows["words"], rows["hashes"])])
    n = np.concatenate([unsqueeze(n) if n else np.ones(len(steps) // 3, np.int64) for n, steps in zip(rows["n"], rows["hashes"])])
    keys, at = np.unique(keys, return_inverse=True)
    keys = keys[np.bincount(at, n) >= least]
    first = int(rows["part"].iloc[0]) << PLACE_BITS
    hashes = (first | keys & (2**PLACE_BITS - 1)).astype(np.uint64) << np.uint64(64 - PART_BITS - PLACE_BITS)
    return pd.DataFrame({"words": keys >> PLACE_BITS, "hash": hashes.view(np.int64)})


def count_sequences(
    docs: DataFrame, most: int, bits: np.ndarray | None = None, counted: np.ndarray | None = None, named: bool = False
) -> DataFrame:
    """Counts of word sequences in ``docs`` (``lang``, ``text``), not yet added up over tasks.

    The rows are those of ``pack_counts``; see ``sequences`` for ``bits`` and ``counted``.
    With ``named``, only sequences in ``bits`` are counted, with their ``lang`` and ``phrase``, and
    a row of 0 words has the number of all words of a language.
    """
    shared = docs.sparkSession.sparkContext.broadcast((bits, counted))  # 2^MOST_BITS bits each at most
    columns = ["words", "lang", "phrase", "n"]

    def run(frames):
        import xxhash

        bits, counted = shared.value
        names: list[tuple[str, bytes]] = [("", BREAK)]
        words: dict[str, Words] = {}
        totals: dict[str, int] = {}
        hashes, held, size = np.zeros(1, np.uint64), [], 0

        def results():
            # frequent phrases hold frequent words only, and single words come first
            text, langs = np.empty(len(names), object), np.empty(len(names), object)
            for words_in, parts, found, n in sequences(np.concatenate(held), hashes, most, bits, counted):
                if not named:
                    yield pack_counts(words_in, found, n)
                    continue
                frequent = holds(bits, found)
                parts, n = parts[frequent], n[frequent]
                if words_in == 1:
                    some = [names[i] for i in parts[:, 0]]
                    langs[parts[:, 0]], text[parts[:, 0]] = [lang for lang, _ in some], [word.decode() for _, word in some]
                for at in range(0, len(n), 50_000):
                    rows = slice(at, at + 50_000)
                    frame = pd.DataFrame({"words": words_in, "n": n[rows]})
                    first, *more = parts[rows].T
                    frame["lang"], frame["phrase"] = langs[first], sum((" " + text[word] for word in more), text[first])
                    yield frame[columns]

        for frame in itertools.chain(frames, [None]):
            for lang, text in zip(frame["lang"], frame["text"]) if frame is not None else ():
                if lang not in words:
                    words[lang] = Words(lang, names)
                pieces = text.encode().translate(LOWER).replace(BREAK, b" . ").split() + [BREAK]
                ids = np.fromiter(map(words[lang].__getitem__, pieces), np.uint32, len(pieces))
                totals[lang] = totals.get(lang, 0) + int(np.count_nonzero(ids))
                held.append(ids)
                size += len(ids)
                if size >= WINDOW:
                    hashes = hashed(names, hashes, xxhash.xxh64_intdigest)
                    yield from results()
                    held, size = [], 0
                    if len(names) > WINDOW // 2:
                        names, words, hashes = names[:1], {}, hashes[:1]
        if held:
            hashes = hashed(names, hashes, xxhash.xxh64_intdigest)
            yield from results()
        if named and totals:
            yield pd.DataFrame([(0, lang, "", n) for lang, n in totals.items()], columns=columns)

    schema = "words int, lang string, phrase string, n long" if named else "part int, words int, hashes binary, n binary"
    return docs.select("lang", "text").mapInPandas(run, schema)


def hashed(names: list[tuple[str, bytes]], hashes: np.ndarray, digest) -> np.ndarray:
    """``hashes`` with those of the names that came after."""
    new = [digest(lang.encode() + b" " + word) for lang, word in names[len(hashes) :]]
    return np.append(hashes, np.array(new, np.uint64))


def bit_field(hashes: DataFrame, bits: int) -> np.ndarray:
    """A field of 2^``bits`` bits with those of the column ``hash`` set."""
    part = max(bits - 6, 3)  # the field comes in up to 64 parts

    def mark(places: pd.DataFrame) -> pd.DataFrame:
        field = np.zeros(2**part, bool)
        field[places["place"].to_numpy(np.int64) & (2**part - 1)] = True
        return pd.DataFrame({"part": [int(places["place"].iloc[0]) >> part], "bits": [np.packbits(field, bitorder="little").tobytes()]})

    place = F.shiftrightunsigned("hash", 64 - bits).alias("place")
    field = np.zeros(2**bits // 8, np.uint8)
    for row in hashes.select(place).groupBy(F.shiftright("place", part)).applyInPandas(mark, "part long, bits binary").collect():
        field[row["part"] * 2**part // 8 :][: 2**part // 8] = np.frombuffer(row["bits"], np.uint8)
    return field


def frequent_sequences(docs: DataFrame, min_count: int, most: int, share: int = 16) -> DataFrame:
    """``lang``, ``words``, ``phrase`` and exact ``n`` of every sequence of up to ``most`` words
    that occurs ``min_count`` times in a language, and a row of 0 words with all its words.

    One document in ``share``, chosen by a hash of its text, proposes phrases.  Counts are added
    up by hash until no more phrases can be frequent; those that are get their names and their
    own counts in the last pass, where phrases with equal hashes part.
    """

    def frequent(found: DataFrame, least: int) -> DataFrame:
        return settled(found.groupBy("part").applyInPandas(lambda rows: add_counts(rows, least), "words int, hash long"))

    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0)
    proposed = frequent(count_sequences(sample, most), max(2, min_count // (2 * share)))
    size = min(max((16 * proposed.count()).bit_length(), LEAST_BITS), MOST_BITS)
    bits, counted, names = bit_field(proposed, size), None, np.zeros(2**size // 8, np.uint8)
    while True:
        found = frequent(count_sequences(docs, most, bits, counted), min_count)
        names |= bit_field(found, size)
        border = bit_field(found.where(F.col("words") < most), size)
        if not (border & ~bits).any():
            break
        bits, counted = bits | border, bits
    sums = count_sequences(docs, most, names, named=True).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))  # not shuffled with each count
    sums = sums.select("lang", words.alias("words"), "phrase", "n")
    return sums.where((F.col("n") >= min_count) | (F.col("words") == 0))


def part(first: int | F.Column, count: int | F.Column) -> F.Column:
    """``count`` words of ``phrase`` from word ``first`` (from 1)."""
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def mine_phrases(
    docs: DataFrame, min_count: int = 10, max_words: int = 3, top: int = 2000, inside: int = 50, lang: str = "lang", text: str = "text"
) -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words of each language, best first.

    A phrase of count a, cut in two parts of counts l and r, scores floor(10^6 a^2 / (l r)); its
    lowest-scoring cut counts (ties: the first).  Phrases of fewer than ``min_count`` occurrences
    are left out, and so are those that lie in a longer one with at least ``inside`` percent of
    their count.  Words are told apart by blanks and tabs, capitals A-Z count as small letters.

    Returns ``lang`` (a null counts as ``und``), ``rank`` (ties: higher a, then the phrase),
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.  Null and
    empty texts have no words; repeated rows count again; an empty table gives no rows.
    """
    docs = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text")).where("text is not null")
    found = settled(frequent_sequences(docs, min_count, max_words))
    phrases = found.where("words > 1")
    longest = phrases.where("words > 2").select(
        "lang", "n", F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
            F.sequence(F.lit(1), F.col("words") - size + 1), lambda first: part(first, size))))).alias("phrase"),
    ).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = phrases.join(longest, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {inside} * n")
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": part(1, F.col("k")), "right": part(F.col("k") + 1, F.col("words"))})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.where("words > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (exact["a"] * exact["a"]), exact["l"] * exact["r"])
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    best = best.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    for group in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):  # a language with most phrases is many tasks' work
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    totals = found.where("words = 0").select("lang", "n")
    return best.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
