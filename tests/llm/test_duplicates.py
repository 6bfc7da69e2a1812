"""SimHash groups, connected components and winnowing, against plain versions."""

import random

import numpy as np
import xxhash

from tablelearn.llm import simhash, winnowing
from tablelearn.llm.components import connected_components


def plain_simhash(text):
    """The fingerprint bit by bit."""
    small = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in small).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(codes, radius):
    """The smallest place reachable over pairs within the radius."""
    root = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(codes):
            for j, b in enumerate(codes):
                if (a ^ b).bit_count() <= radius and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_fingerprint():
    texts = [None, "", " \n\t", "One", "one two three", "a b c d", "A b c d e f g É é " * 20, "x " * 70_000]
    assert [simhash.fingerprint(t) for t in texts] == [plain_simhash(t) for t in texts]


def scattered(draw, count, radius=4):
    """Random fingerprints, near ones of some of them and chains of near ones."""
    codes = [draw.getrandbits(64) for _ in range(count // 2)]
    while len(codes) < count:
        code = draw.choice(codes[-40:])
        for bit in draw.sample(range(64), draw.randint(1, radius + 2)):
            code ^= 1 << bit
        codes.append(code)
    return codes


def test_bit_sliced_distances():
    draw = random.Random(5)
    for radius in (0, 1, 3, 4, 7):
        codes = np.array(scattered(draw, 300, radius), np.uint64)
        starts = np.array([0, 3, 70, 71])
        got = simhash.link_buckets(codes, starts, radius)
        for a, b in zip(starts, [*starts[1:], len(codes)]):
            assert (got[a:b] - a).tolist() == plain_groups(codes[a:b].tolist(), radius)


def links_of(spark, codes, radius=4):
    signed = [(simhash._signed(c),) for c in sorted(set(codes))]
    frame = spark.createDataFrame(signed, "fingerprint long")
    found = connected_components(simhash.close_links(frame, radius)).collect()
    member = {r["node"]: r["component"] for r in found}
    return [member.get(simhash._signed(c), simhash._signed(c)) for c in codes]


def same_partition(a, b):
    return len(set(zip(a, b))) == len(set(a)) == len(set(b))


def test_links_join_all_close_fingerprints(spark, monkeypatch):
    codes = scattered(random.Random(11), 500)
    want = plain_groups(codes, 4)
    assert len(set(want)) < 450
    assert same_partition(links_of(spark, codes), want)
    monkeypatch.setattr(simhash, "blocks_for", lambda prints, radius: radius + 3)
    assert same_partition(links_of(spark, codes), want)


def test_large_buckets_are_split(spark, monkeypatch):
    draw = random.Random(2)
    middle = draw.getrandbits(64)
    codes = {middle ^ 1 << a ^ 1 << b for a in range(30) for b in range(a)} | {draw.getrandbits(64) for _ in range(50)}
    codes = sorted(codes)
    want = plain_groups(codes, 4)
    monkeypatch.setattr(simhash, "CHUNK", 32)
    assert same_partition(links_of(spark, codes), want)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (9, 8), (8, 9)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]} | {8: 8, 9: 8}
    assert got == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicate_documents(spark):
    draw = random.Random(1)
    words = [f"w{i}" for i in range(500)]
    long = [draw.choice(words) for _ in range(3000)]
    edited = [*long[:1500], "changed", *long[1501:]]
    rows = [(5, " ".join(long)), (3, " ".join(edited).upper()), (9, "other text"), (9, "other text"), (2, None), (1, " "), (None, "alone"), (9, "same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as row_key", "2 as Fingerprint", "3 as component_id")
    got = {(r["doc_id"], r["fingerprint"]): r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert sorted(got.values(), key=str) == sorted([3, 3, 9, 9, 1, 1, None], key=str)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"][:5]) for r in kept.collect()), key=str) == sorted(
        [(3, "W" + " ".join(edited).upper()[1:5]), (9, "other"), (9, "same "), (1, " "), (None, "alone")], key=str
    )
    assert simhash.near_duplicates(docs.where("false")).count() == 0
    assert simhash.drop_near_duplicates(docs.where("false")).count() == 0


def plain_winnow(text, gram, window):
    codes = [ord(c) for c in text]
    if not codes:
        return []
    gram = min(gram, len(codes))
    hashes = [int(winnowing.gram_hashes(np.array(codes[i : i + gram], np.uint32), gram)[0]) for i in range(len(codes) - gram + 1)]
    window = min(window, len(hashes))
    chosen = []
    for i in range(len(hashes) - window + 1):
        part = hashes[i : i + window]
        at = i + max(j for j, h in enumerate(part) if h == min(part))
        if not chosen or chosen[-1][1] != at:
            chosen.append((hashes[at], at))
    return chosen


def test_winnowing_matches_plain_version():
    draw = random.Random(4)
    texts = ["", "a", "ab", "a" * 100, "".join(draw.choice("abcé😀") for _ in range(400)), "abc" * 60]
    for gram, window in ((16, 32), (5, 4), (3, 1), (7, 9)):
        for text in texts:
            hashes, places = winnowing.winnow(text, gram, window)
            assert list(zip(hashes.tolist(), places.tolist())) == plain_winnow(text, gram, window)


def test_shared_passages_share_a_hash():
    draw = random.Random(8)
    for _ in range(50):
        passage = "".join(draw.choice("abcdefgh ") for _ in range(winnowing.GRAM + winnowing.WINDOW - 1))
        a, b = ("".join(draw.choice("xyz ") for _ in range(draw.randint(0, 90))) for _ in range(2))
        assert set(winnowing.winnow(a + passage + b)[0]) & set(winnowing.winnow(b + passage + a)[0])


def test_fingerprint_columns(spark):
    rows = spark.createDataFrame([("same text " * 9, "same text " * 9), (None, ""), ("abcdefgh" * 9, "stuvwxyz" * 9)], "a string, b string")
    rows = rows.select(winnowing.fingerprint(rows.a)["hashes"].alias("a"), winnowing.fingerprint(rows.b)["hashes"].alias("b"))
    got = rows.select(winnowing.likeness(rows.a, rows.b), winnowing.as_string(rows.a), winnowing.as_string(rows.b)).collect()
    assert [r[0] for r in got] == [1.0, 1.0, 0.0]
    assert got[0][1] == got[0][2] != "" and got[1][1] == got[1][2] == ""
    assert len(got[2][1]) % 8 == 0
