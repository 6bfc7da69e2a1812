"""Which conversations start alike: the prefix trie of a table of turns.

A node stands for the first turns of one or more conversations.  Its figures tell how much a
trainer saves by computing a shared start once, and where conversations part.

Conversations become sequences of turn digests and are dealt to tasks by range, so a node's
members are neighbours.  Each task sorts its share as a matrix of turn ids, marks where columns
change, and adds up every depth.  Only nodes that go on in the next task's share are put
together afterwards: a few for each task, whatever the number of conversations.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import LongType

from tablelearn.llm.common import settled

#: Bytes of a turn's digest.
DIGEST = 16
#: Columns of turn ids that are compared at once.
BAND = 32
#: Nodes in a frame handed back to Spark.
FRAME = 20_000

NODE_SCHEMA = (
    "shard int, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_bytes long, ends array<long>"
)


class Trie(NamedTuple):
    """``nodes`` has one row per node; ``endings`` says which conversations end at which node."""

    nodes: DataFrame
    endings: DataFrame


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``seq`` (the digests of its turns in order) and ``sizes`` (bytes of each text).

    Texts are reduced to digests before anything is shuffled.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    told = turns.where("conv_id is not null").groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size")))).alias("turns")
    )
    if conversations is not None:
        told = told.join(conversations.where("conv_id is not null").select("conv_id").distinct(), "conv_id", "full")
    return told.select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.unhex(F.array_join("turns.digest", "")), F.lit(b"")).alias("seq"),
        F.coalesce("turns.size", F.array().cast("array<long>")).alias("sizes"),
    )


def turn_ids(digests: bytes) -> np.ndarray:
    """A number from 1 for each digest, equal for equal ones and in the order of their bytes."""
    halves = np.frombuffer(digests, ">u8").reshape(-1, 2).astype(np.uint64)
    order = np.lexsort((halves[:, 1], halves[:, 0]))
    halves = halves[order]
    ids = np.empty(len(order), np.int64)
    ids[order] = 1 + np.cumsum(np.append(False, (halves[1:] != halves[:-1]).any(axis=1))[: len(order)])
    return ids


def sort_sequences(ids: np.ndarray, first: np.ndarray, length: np.ndarray, conv: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the sequences, and how many leading turns each shares with the one before.

    Row r's sequence is ``ids[first[r] : first[r] + length[r]]``; equal ones are ordered by
    ``conv``.  A band of columns at a time is padded to a matrix, and rows that differ from all
    others drop out, so one very long conversation does not widen the matrix for all.
    """
    order = np.argsort(conv, kind="stable")
    shared = np.full(len(order), np.iinfo(np.int64).max)
    group = np.zeros(len(order), np.int64)  # rows that are equal so far, by place in the order
    active = np.arange(len(order))
    start = 0
    while len(active) > 1:
        rows = order[active]
        columns = start + np.arange(BAND)
        inside = columns < length[rows, None]
        band = np.where(inside, ids[np.where(inside, first[rows, None] + columns, 0)], 0)
        sort = np.lexsort((*band.T[::-1], group[active]))
        order[active], band = rows[sort], band[sort]
        changed = np.logical_or.accumulate(band[1:] != band[:-1], axis=1)
        together = group[active[1:]] == group[active[:-1]]
        parted = together & changed[:, -1]
        shared[active[1:][parted]] = start + BAND - changed[parted].sum(axis=1)
        group[active] = np.cumsum(np.append(True, ~together | parted))
        start += BAND
        # a group goes on while it has several rows and one of them has more turns
        same = group[active]
        sizes = np.bincount(same)
        longest = np.zeros(len(sizes), np.int64)
        np.maximum.at(longest, same, length[order[active]])
        active = active[(sizes[same] > 1) & (longest[same] > start)]
    shared[1:] = np.minimum(shared[1:], np.minimum(length[order[1:]], length[order[:-1]]))
    return order, shared


def shard_nodes(shard: int, frame: pd.DataFrame, before: int, after: int):
    """Frames of the nodes of one range of conversations.

    ``before`` and ``after`` are the turns that its first and last conversation share with the
    neighbours in other ranges (-1: there is none).  A node that goes on there gets a ``key``,
    and its figures count this range only; all of them can be added up.
    """
    length = frame["seq"].map(len).to_numpy(np.int64) // DIGEST
    first = np.cumsum(length) - length
    conv = frame["conv_id"].to_numpy(np.int64)
    digests = b"".join(frame["seq"])
    ids = turn_ids(digests) if digests else np.zeros(1, np.int64)
    order, shared = sort_sequences(ids, first, length, conv)
    volume = np.concatenate([[0], np.cumsum(np.concatenate([*frame["sizes"], []]))]).astype(np.int64)
    length, first, conv = length[order], first[order], conv[order]
    shared[0] = before
    is_leaf = np.append(shared[1:], after) < length  # the last conversation that ends at a leaf

    def key(row: int, depth: int) -> bytes:
        return hashlib.md5(digests[first[row] * DIGEST : (first[row] + depth) * DIGEST]).digest() + depth.to_bytes(4, "big")

    last, found, held = len(conv) - 1, [], 0
    above = {"node": np.zeros(len(conv), np.int64), "conv_id": np.array([-1]), "key": np.array([None], object)}
    for depth in range(int(length.max()) + 1):
        rows = np.flatnonzero(length >= depth)
        starts = shared[rows] < depth
        starts[0] = True
        at = np.flatnonzero(starts)
        again = shared[rows]
        saved = np.where(again >= depth, volume[first[rows] + np.maximum(again, 0)] - volume[first[rows] + max(depth - 1, 0)], 0)
        keys = np.full(len(at), None, object)
        if rows[0] == 0 and before >= depth:
            keys[0] = key(0, depth)
        if rows[-1] == last and after >= depth:
            keys[-1] = key(last, depth)
        ending = np.add.reduceat((length[rows] == depth).astype(np.int64), at)
        parent = above["node"][rows[at]]
        node = pd.DataFrame(
            {
                "shard": shard,
                "key": keys,
                "parent_key": above["key"][parent],
                "conv_id": np.minimum.reduceat(conv[rows], at),
                "depth": depth,
                "parent_conv_id": pd.array(above["conv_id"][parent], "Int64"),
                "n_convs": np.diff(np.append(at, len(rows))),
                "n_children": np.add.reduceat(((again <= depth) & (length[rows] > depth)).astype(np.int64), at),
                "n_leaves": np.add.reduceat(is_leaf[rows].astype(np.int64), at),
                "saved_bytes": np.add.reduceat(saved, at),
                # shorter sequences come first, so those that end here lead the node's rows
                "ends": [conv[rows[a : a + n]] if n else None for a, n in zip(at, ending)],
            }
        )
        if depth == 0:
            node["parent_conv_id"] = pd.array([None], "Int64")
        of_row = np.zeros(len(conv), np.int64)
        of_row[rows] = np.cumsum(starts) - 1
        above = {"node": of_row, "conv_id": node["conv_id"].to_numpy(), "key": keys}
        found.append(node)
        held += len(node)
        if held >= FRAME:
            yield pd.concat(found)
            found, held = [], 0
    if found:
        yield pd.concat(found)


@F.pandas_udf(LongType())
def common_turns(a: pd.Series, b: pd.Series) -> pd.Series:
    """How many leading turns two sequences of digests share; -1 if one is missing."""

    def common(x: bytes | None, y: bytes | None) -> int:
        if x is None or y is None:
            return -1
        n = min(len(x), len(y))
        differ = np.flatnonzero(np.frombuffer(x, np.uint8, n) != np.frombuffer(y, np.uint8, n))
        return (int(differ[0]) if len(differ) else n) // DIGEST

    return pd.Series([common(x, y) for x, y in zip(a, b)], dtype="int64")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may name further ones by ``conv_id``, which have no turns.  A null role or
    text counts as empty, a null turn comes first, turns with the same number are ordered by
    digest, and rows without ``conv_id`` are left out.  An empty table has no node.

    ``nodes``: ``conv_id`` (smallest of the members) and ``depth`` identify a node, and
    ``parent_conv_id`` with ``depth - 1`` the one above.  ``n_convs``, ``n_children`` and
    ``n_leaves`` count members, nodes right below and childless nodes at or below it.
    ``saved_bytes`` is the text at or below it that members repeat.

    ``endings``: ``ends`` lists the conversations that end at the node, ascending.  A node with
    very many has several rows, in the order of ``part``.

    One conversation's digests must fit a task (24 bytes a turn); nothing else grows with a
    conversation, a node or a start that many conversations share.
    """
    dealt = turn_sequences(turns, conversations).repartitionByRange("seq", "conv_id")
    shards = settled(dealt.withColumn("shard", F.spark_partition_id()))
    in_order = Window.orderBy("shard")  # one row for each task
    edges = shards.groupBy("shard").agg(F.min("seq").alias("low"), F.max("seq").alias("high"))
    edges = edges.select(
        "shard",
        common_turns(F.lag("high").over(in_order), "low").alias("before"),
        common_turns("high", F.lead("low").over(in_order)).alias("after"),
    )
    shares = {r["shard"]: (r["before"], r["after"]) for r in edges.collect()}  # two numbers for each task

    def run(frames):
        frames = [f for f in frames if len(f)]
        if frames:
            shard = int(frames[0]["shard"].iloc[0])
            yield from shard_nodes(shard, pd.concat(frames, ignore_index=True), *shares[shard])

    found = settled(shards.mapInPandas(run, NODE_SCHEMA))
    figures = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
    parts = found.where("key is not null")
    whole = parts.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"),
        *[F.sum(c).alias(c) for c in figures],
    )
    named = whole.select("key", F.col("conv_id").alias("whole_conv_id"))
    above = named.select(F.col("key").alias("parent_key"), F.col("whole_conv_id").alias("parent_conv_id"))
    # each task's nodes look up their parents among its own, so the root's children are no hot key
    own_above = parts.select("shard", "key").join(named, "key").withColumnRenamed("key", "parent_key")
    columns = ["conv_id", "depth", "parent_conv_id", *figures]
    closed = found.where("key is null").join(own_above, ["shard", "parent_key"], "left")
    closed = closed.withColumn("parent_conv_id", F.coalesce("whole_conv_id", "parent_conv_id"))
    nodes = closed.select(columns).union(whole.join(above, "parent_key", "left").select(columns))
    ends = found.where("ends is not null").join(named, "key", "left")
    endings = ends.select(F.coalesce("whole_conv_id", "conv_id").alias("conv_id"), "depth", F.col("shard").alias("part"), "ends")
    return Trie(nodes, endings)


def ending_digests(endings: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` and ``ends_sha256`` of the comma-joined ids that end at each node.

    The rows of a node pass through one task in order and are hashed as they come.
    """

    def run(frames):
        node, digest = None, None
        for frame in frames:
            done = []
            for conv, depth, ends in zip(frame["conv_id"], frame["depth"], frame["ends"]):
                ids = ",".join(map(str, ends)).encode()
                if (conv, depth) == node:
                    digest.update(b"," + ids)
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv, depth), hashlib.sha256(ids)
            yield pd.DataFrame(done, columns=["conv_id", "depth", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])

    dealt = endings.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
    return dealt.mapInPandas(run, "conv_id long, depth long, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie with ``ends_sha256``, a digest of the conversations that end there."""
    trie = conversation_trie(turns, conversations)
    none = hashlib.sha256(b"").hexdigest()
    found = trie.nodes.join(ending_digests(trie.endings), ["conv_id", "depth"], "left")
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(none)))
