"""Near-duplicates by SimHash: texts whose 64-bit fingerprints differ in few bits.

Fingerprints are cut into blocks of bits.  Two of them within the radius must agree in some of
the blocks, so only fingerprints that share those blocks are compared.  The comparison is
bit-sliced: 64 fingerprints lie side by side in the bits of one machine word per bit position,
and their distances to another fingerprint are counted together with bitwise adders.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from tablelearn.llm.common import free_names, settled
from tablelearn.llm.components import connected_components

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: Fingerprints of one bucket that one task compares with each other, or with as many others.
CHUNK = 4096
#: Word pairs that are compared side by side.
LANES = 2048
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
SHIFTS = np.arange(64, dtype=np.uint64)


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of ``text``: bit i is set if over half of its shingles' XXH64 set it.

    Words are runs without white space, A-Z lower-cased; shingles keep repeats.  With fewer
    words than ``shingle`` all of them are one shingle; with none the fingerprint is 0.
    """
    words = WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends[shingle - 1 :] - 1).tolist() or [len(line)]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[s:e], 42) for s, e in zip(starts, ends)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = np.array(hashes[at : at + 65536], np.uint64).view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints (a multiple of 64): plane b holds bit b of all, 64 to a word."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def close_lanes(planes: np.ndarray, left: np.ndarray, right: np.ndarray, lane: int, radius: int, skip: int = 0):
    """Compare fingerprint ``lane`` of each left word with the 64 of its right word.

    Adds the differing bits of all lanes at once in bitwise counters, and drops word pairs as
    soon as every lane exceeds the radius.  Returns the pairs still alive and their lanes.
    """
    alive = np.arange(len(left))
    levels = max(1, radius.bit_length())
    counters = [np.zeros(len(left), np.uint64) for _ in range(levels)]
    over = np.zeros(len(left), np.uint64)
    shift = np.uint64(lane)
    order = [b for b in range(64) if not skip >> b & 1]
    for step, plane in enumerate(order, 1):
        row = planes[plane]
        carry = row[right] ^ (np.uint64(0) - ((row[left] >> shift) & np.uint64(1)))
        for k in range(levels):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if step > radius and step % 8 == 0 or step == len(order):
            far = over | _exceeds(counters, radius)
            keep = far != ALL
            if not keep.all():
                alive, left, right, over = alive[keep], left[keep], right[keep], over[keep]
                counters = [c[keep] for c in counters]
            if not len(alive):
                break
    return alive, ~(over | _exceeds(counters, radius))


def _exceeds(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose counter is over the radius."""
    more, same = np.zeros_like(counters[0]), np.full_like(counters[0], ALL)
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            same &= counters[k]
        else:
            more |= same & counters[k]
            same &= ~counters[k]
    return more


def join_sets(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``parent`` (smallest member of each one's set) after uniting the sets of all a and b."""
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return parent
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent[parent] != parent).any():
            parent = parent[parent]


def link_buckets(prints: np.ndarray, starts: np.ndarray, radius: int, skip: int = 0) -> np.ndarray:
    """For each fingerprint the place of the smallest one it is linked to within its bucket.

    ``prints`` holds buckets one after the other, ``starts`` where each begins.
    """
    ends = np.append(starts[1:], len(prints))
    words = -(-(ends - starts) // 64)
    first = np.concatenate(([0], np.cumsum(words)))
    owner = np.repeat(np.arange(len(starts)), ends - starts)
    slot = first[owner] * 64 + np.arange(len(prints)) - starts[owner]
    place = np.full(first[-1] * 64, -1, np.int64)
    place[slot] = np.arange(len(prints))
    padded = np.zeros(first[-1] * 64, np.uint64)
    padded[slot] = prints
    planes = bit_planes(padded)
    valid = np.packbits(place >= 0, bitorder="little").view(np.uint64)
    parent = np.arange(len(prints))
    for left, right in _word_pairs(first[:-1], words):
        for lane in range(64):
            here = place[left * 64 + lane]
            use = here >= 0
            if not use.any():
                break
            alive, near = close_lanes(planes, left[use], right[use], lane, radius, skip)
            near = near & valid[right[use][alive]]
            hit = near != 0
            if not hit.any():
                continue
            rows, lanes = ((near[hit][:, None] >> SHIFTS) & np.uint64(1)).nonzero()
            a = here[use][alive][hit][rows]
            b = place[right[use][alive][hit][rows] * 64 + lanes]
            parent = join_sets(parent, a, b)
    return parent


def _word_pairs(first: np.ndarray, words: np.ndarray):
    """Pairs of words within each bucket, a word with itself included, some at a time."""
    held: list[np.ndarray] = []
    size = 0
    single = first[words == 1]
    for at in range(0, len(single), LANES):
        yield single[at : at + LANES], single[at : at + LANES]
    for start, count in zip(first[words > 1], words[words > 1]):
        for k in range(count):
            held.append(np.stack((np.full(count - k, start + k), np.arange(start + k, start + count))))
            size += count - k
            if size >= LANES:
                yield tuple(np.concatenate(held, axis=1))
                held, size = [], 0
    if held:
        yield tuple(np.concatenate(held, axis=1))


def block_masks(blocks: int) -> list[int]:
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def blocks_for(prints: int, radius: int) -> int:
    """How many blocks keep buckets small: keys get longer as fingerprints get more."""
    blocks = radius + 1
    while blocks < radius + 5 and prints > 2000 * 2 ** (64 * (blocks - radius) / blocks):
        blocks += 1
    return blocks


def close_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has distinct longs in ``fingerprint``.  Two within the radius differ in at most
    ``radius`` blocks, so they share all bits of some ``blocks - radius`` others.  A bucket
    gives a forest, not all its pairs.  Buckets of over ``CHUNK`` are split, and every two
    parts are compared in a task of their own.
    """
    blocks = blocks_for(prints.count(), radius)
    masks = [sum(c) for c in combinations(block_masks(blocks), blocks - radius)]
    keyed = prints.select(
        "fingerprint",
        F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("bits")) for i, m in enumerate(masks)])).alias("key"),
    ).select("fingerprint", "key.*")
    large = keyed.groupBy("mask", "bits").count().where(F.col("count") > CHUNK)
    large = settled(large.select("mask", "bits", F.ceil(F.col("count") / CHUNK).cast("int").alias("parts")))
    # a bucket is large only with over CHUNK fingerprints, so this is a small share of them
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    dealt = keyed.join(large, ["mask", "bits"], "left").select("mask", "bits", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    dealt = dealt.select("mask", "bits", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "fingerprint")
    group = ["mask", "bits", "x", "y"]
    dealt = dealt.repartition(*group).sortWithinPartitions(*group)

    def compare(frames):
        def links(frame):
            for mask, part in frame.groupby("mask", sort=False):
                codes = part["fingerprint"].to_numpy().view(np.uint64)
                keys = part[["bits", "x", "y"]].to_numpy()
                starts = np.concatenate(([0], (keys[1:] != keys[:-1]).any(1).nonzero()[0] + 1))
                root = link_buckets(codes, starts, radius, masks[mask])
                linked = root != np.arange(len(root))
                yield pd.DataFrame({"a": codes[linked].view(np.int64), "b": codes[root[linked]].view(np.int64)})

        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat((rest, frame), ignore_index=True)
            last = frame[group].iloc[-1] if len(frame) else None
            open_rows = (frame[group] == last).all(axis=1) if len(frame) else []
            rest = frame[open_rows]
            yield from links(frame[~open_rows])
        if rest is not None and len(rest):
            yield from links(rest)

    return dealt.mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``row_key``, ``fingerprint`` and ``component_id``.

    Documents link if their fingerprints (longs) differ in at most ``radius`` bits; the
    component is the smallest ``doc_id`` reachable over links.  Texts without words (null ones
    too) have fingerprint 0 and link like others.  A component of null ids has a null id.
    ``row_key`` is a hash of id and text, equal for repeated rows only.
    """

    @F.pandas_udf("long")
    def prints_of(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(value, shingle)) for value in texts], dtype="int64")

    marked = settled(
        docs.select(
            F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("row_key"), prints_of(F.col(text)).alias("fingerprint")
        )
    )
    smallest = settled(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")))
    members = connected_components(close_links(smallest.select("fingerprint"), radius))
    rooted = settled(
        smallest.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
            "fingerprint", "lowest", F.coalesce("component", "fingerprint").alias("root")
        )
    )
    ids = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    named = rooted.join(ids, "root").select("fingerprint", "component_id", "root")
    return marked.join(named, "fingerprint").select("doc_id", "row_key", "fingerprint", "component_id", "root")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Of rows with the same id and text one stays.  All columns stay as they are.
    """
    (key,) = free_names(docs, "row_key")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = near_duplicates(docs, doc_id, text, shingle, radius).groupBy("root").agg(F.min(order)["row_key"].alias(key))
    unique = docs.withColumn(key, F.xxhash64(doc_id, text)).dropDuplicates([key])
    return unique.join(kept, key, "left_semi").drop(key)
