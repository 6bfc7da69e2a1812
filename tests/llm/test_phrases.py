"""Phrase mining against plain counting, over made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tablelearn.llm import phrases
from tablelearn.llm.phrases import add_counts, frequent_sequences, mine_phrases, pack_counts

SCHEMA = "doc_id long, lang string, text string, phrase string, n long"


def plain_counts(docs, most):
    counts = defaultdict(Counter)
    for lang, text in docs:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, most + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return counts


def plain_phrases(docs, min_count, most, top, inside):
    out = []
    for lang, f in plain_counts(docs, most).items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        rows = []
        for p, a in kept.items():
            holding = [n for q, n in kept.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * n >= inside * a for n in holding):
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total, -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def texts(seed, count=300):
    rnd = random.Random(seed)
    words = ["The", "the", "über", "a\x00b", "new", "york", "city", "x y", "of"] + [f"w{i}" for i in range(40)]
    join = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"]
    return [(rnd.choice(["en", "en", "en", "de", None]), "".join(rnd.choice(words) + rnd.choice(join) for _ in range(rnd.choice([0, 3, 40, 90])))) for _ in range(count)]


@pytest.mark.parametrize("most, top, inside", [(3, 2000, 50), (4, 15, 20), (2, 5, 50)])
def test_equals_plain_mining(spark, most, top, inside):
    docs = texts(most) + [("en", "New York City again and again. new york city!")] * 50 + [("fr", None), ("fr", "")]
    rows = [(i, *d, "x", 0) for i, d in enumerate(docs)]
    got = mine_phrases(spark.createDataFrame(rows, SCHEMA).repartition(5), 10, most, top, inside)
    assert sorted(map(tuple, got.collect())) == [r for r in plain_phrases(docs, 10, most, top, inside)]
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).collect() == []


def test_counts_are_whole_when_the_sample_proposes_nothing(spark, monkeypatch):
    docs = texts(9)
    monkeypatch.setattr(phrases, "LEAST_BITS", 8)  # so few bits that many phrases share one
    frame = spark.createDataFrame([(i, lang or "und", text, "", 0) for i, (lang, text) in enumerate(docs)], SCHEMA)
    want = {(lang, " ".join(p), n) for lang, f in plain_counts(docs, 3).items() for p, n in f.items() if n >= 5}
    for share in (3, 10**9):
        found = frequent_sequences(frame, 5, 3, share).where("words > 0").collect()
        assert sorted((r["lang"], r["phrase"], r["n"]) for r in found) == sorted(want)


def test_counts_take_few_bytes():
    rnd = np.random.default_rng(5)
    hashes, n = rnd.integers(0, 2**64, 20_000, np.uint64), np.ones(20_000, np.int64)
    n[:3] = 9, 4, 70_000
    packed = [pack_counts(2, hashes, n), pack_counts(2, hashes[:2], n[:2]), pack_counts(3, hashes[:1], n[:1])]
    rows = pd.concat(packed)
    assert rows["hashes"].map(len).sum() + rows["n"].map(len).sum() < 3.01 * len(hashes)
    found = pd.concat([add_counts(part, 10) for _, part in rows.groupby("part")])
    assert sorted(zip(found["words"], found["hash"].to_numpy().view(np.uint64) >> 40)) == sorted((2, hashes[i] >> 40) for i in (0, 2))
