"""The conversation trie against a plain Python one, over made-up turns."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tablelearn.llm.prefix_trie import conversation_trie, sort_sequences, trie_report

SCHEMA = "conv_id long, turn long, role string, text string, note string"


def plain_trie(convs: dict[int, list[tuple[str, str]]]) -> dict:
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = {}
    for prefix, own in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        ends = sorted(c for c in own if len(convs[c]) == len(prefix))
        out[min(own), len(prefix)] = (
            min(members[prefix[:-1]]) if prefix else None,
            len(own),
            sum(len(p) == len(prefix) + 1 for p in below),
            sum(not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )
    return out


def report(spark, rows, more=()):
    turns = spark.createDataFrame([(*r, "") for r in rows], SCHEMA)
    found = trie_report(turns, spark.createDataFrame([(c,) for c in more], "conv_id long") if more else None)
    rows = found.collect()
    got = {(r["conv_id"], r["depth"]): tuple(r[c] for c in ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256")) for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.fixture(params=[True, False], ids=["one range", "many ranges"])
def ranges(spark, request):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, request.param)
    yield
    spark.conf.set(setting, before)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_plain_trie(spark, ranges, seed):
    rnd = random.Random(seed)
    convs = {c: [("user", "hi")] * rnd.choice([0, 1, 3, 70]) + [(rnd.choice("ua"), rnd.choice(["", "é", "abc"])) for _ in range(rnd.choice([0, 1, 2, 5]))] for c in rnd.sample(range(-50, 500), 120)}
    convs |= {1000 + i: [("user", "same"), ("assistant", "again")] for i in range(200)}  # a third and more are copies
    rows = [(c, t, *turn) for c, turns in convs.items() for t, turn in enumerate(turns)]
    rnd.shuffle(rows)
    assert report(spark, rows, list(convs)) == plain_trie(convs)


def test_odd_rows(spark, ranges):
    rows = [(1, None, "user", None), (1, 0, None, "x"), (2, 5, "user", ""), (None, 0, "user", "lost")]
    want = {1: [("user", ""), ("", "x")], 2: [("user", "")], 9: []}
    assert report(spark, rows, [1, 9, 9, None]) == plain_trie(want)
    assert report(spark, []) == {}
    assert report(spark, [], [4]) == plain_trie({4: []})


def test_endings_name_every_conversation_once(spark):
    rows = [(c, t, "user", str(c % 3)) for c in range(60) for t in range(c % 4)]
    found = conversation_trie(spark.createDataFrame([(*r, "") for r in rows], SCHEMA)).endings.collect()
    assert sorted(c for r in found for c in r["ends"]) == sorted({r[0] for r in rows})


def test_sorting_ragged_sequences():
    rnd = random.Random(4)
    rows = [[rnd.randint(1, 2) for _ in range(rnd.choice([0, 2, 31, 32, 33, 64, 90]))] for _ in range(60)]
    rows += [rows[3], rows[5], [1] * 200, [1] * 199]
    length = np.array([len(r) for r in rows])
    first = np.cumsum(length) - length
    order, shared = sort_sequences(np.array(sum(rows, [])), first, length, np.arange(len(rows)))
    assert order.tolist() == sorted(range(len(rows)), key=lambda i: (rows[i], i))
    for a, b, n in zip(order, order[1:], shared[1:]):
        assert rows[a][:n] == rows[b][:n] and (rows[a][n : n + 1] != rows[b][n : n + 1] or rows[a] == rows[b])
