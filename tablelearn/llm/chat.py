"""Chat formatting: turn reply trees into conversations ready for training.

Messages answer other messages, so one thread is a tree.  Joins of the reply links with
themselves, each doubling the distance they span, find the path from every last message back
to the first one.  The best-scored paths of each tree are written as conversations, with a
loss mask over what the assistant says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from tablelearn.llm.common import settled

#: What marks the start of a turn, the start of its text, and its end.
TURN, TEXT, END = "<turn>", "<text>", "</turn>\n"
#: Control strings that texts and roles may not contain as they are.
CONTROL = ("<turn>", "<text>", "</turn>")


def escape(value: Column) -> Column:
    r"""Write ``\`` as ``\b`` and the ``<`` of each control string as ``\l``."""
    out = F.replace(value, F.lit("\\"), F.lit("\\b"))
    for mark in CONTROL:
        out = F.replace(out, F.lit(mark), F.lit("\\l" + mark[1:]))
    return out


def unescape(value: Column) -> Column:
    """The exact inverse of ``escape``."""
    return F.replace(F.replace(value, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def _reply_links(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Links to the 1st, 2nd, 4th, 8th ... ancestor, and each message's score up to the root.

    Rows whose ancestors form a loop reach no root and are left out of the scores.
    """
    spans, before = [], -1
    links = settled(nodes.select("tree", "node", F.col("parent").alias("up"), "score", F.lit(1).alias("length")))
    ended = links.where("up is null")
    while True:
        links = links.where("up is not null")
        left = links.count()
        if left in (0, before):
            return spans, ended
        before = left
        spans.append(links.select("tree", "node", "up"))
        above = links.union(ended).select(
            "tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"), F.col("length").alias("longer")
        )
        # only messages that have not reached the root yet are joined again
        links = settled(
            links.join(above, ["tree", "up"]).select(
                "tree",
                "node",
                F.col("next").alias("up"),
                (F.col("score") + F.col("more")).alias("score"),
                (F.col("length") + F.col("longer")).alias("length"),
            )
        )
        ended = ended.union(links.where("up is null"))


def format_replies(messages: DataFrame, keep: int = 1, speaker: str = "assistant") -> DataFrame:
    """The ``keep`` best branches of every reply tree as conversations.

    ``messages`` has ``tree``, ``node``, ``parent`` (null at a root), ``role``, ``text`` and
    ``score``; further columns are ignored.  A branch runs from a root to a message that
    nobody answers, and its score is the mean of its messages' scores (ties: the smaller last
    node first).  Returns ``tree``, ``leaf``, ``place`` (1 for the best), ``score``,
    ``formatted`` and ``loss_spans``: start (from 1) and length, in characters of
    ``formatted``, of each text by ``speaker``.

    Null texts, roles and scores count as empty, empty and 0.  A parent that does not exist
    counts as none.  Of rows with the same tree and node, the smallest stays; rows without a
    tree or node are left out.
    """
    nodes = messages.select(
        "tree",
        "node",
        "parent",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
    ).where("tree is not null and node is not null")
    nodes = nodes.groupBy("tree", "node").agg(F.min(F.struct("parent", "role", "text", "score")).alias("row"))
    nodes = settled(nodes.select("tree", "node", "row.*"))
    known = nodes.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    shape = nodes.select("tree", "node", "parent", "score").join(known, ["tree", "parent"], "left")
    shape = shape.withColumn("parent", F.when(F.col("known"), F.col("parent")))
    spans, scored = _reply_links(shape)

    answered = nodes.select("tree", F.col("parent").alias("node")).distinct()
    best = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    leaves = (
        scored.join(answered, ["tree", "node"], "left_anti")
        .select("tree", F.col("node").alias("leaf"), (F.col("score") / F.col("length")).alias("score"))
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= keep)
    )
    paths = leaves.select("tree", "leaf", "place", "score", F.col("leaf").alias("node"), F.lit(0).alias("back"))
    # every distance is one sum of different powers of two; the rare long ones come first
    for power, links in reversed(list(enumerate(spans))):
        further = paths.join(links, ["tree", "node"]).select(
            "tree", "leaf", "place", "score", F.col("up").alias("node"), (F.col("back") + 2**power).alias("back")
        )
        paths = settled(paths.unionByName(further))

    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    turns = paths.join(nodes.select("tree", "node", "role", "text"), ["tree", "node"]).select(
        "tree", "leaf", "place", "score", "back", "role", head.alias("head"), escape(F.col("text")).alias("body")
    )
    branch = Window.partitionBy("tree", "leaf").orderBy(F.desc("back"))
    turn = F.concat("head", "body", F.lit(END))
    turns = turns.withColumn("turn", turn)
    turns = turns.withColumn("end", F.sum(F.length("turn")).over(branch))
    start = F.col("end") - F.length("turn") + F.length("head") + 1
    span = F.when(F.col("role") == speaker, F.struct(start.alias("start"), F.length("body").cast("long").alias("length")))
    return (
        turns.select("tree", "leaf", "place", "score", "end", "turn", span.alias("span"))
        .groupBy("tree", "leaf", "place", "score")
        .agg(
            F.sort_array(F.collect_list(F.struct("end", "turn"))).alias("turns"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
        .select(
            "tree", "leaf", "place", "score", F.array_join("turns.turn", "").alias("formatted"), "loss_spans"
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``, unescaped."""
    marked = F.filter(F.split(formatted, END), lambda t: t != "")
    return F.transform(
        marked,
        lambda t: F.struct(
            unescape(F.substr(F.substring_index(t, TEXT, 1), F.lit(len(TURN) + 1))).alias("role"),
            unescape(F.substr(t, F.instr(t, TEXT) + len(TEXT))).alias("text"),
        ),
    )


def read_loss(formatted: Column, spans: Column) -> Column:
    """The unescaped text under the loss mask, in order, with nothing between."""
    return unescape(F.array_join(F.transform(spans, lambda s: F.substr(formatted, s["start"].cast("int"), s["length"].cast("int"))), ""))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations stored as one row per turn, and sum up what reads back.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Every row is a turn, in order
    of ``turn`` (ties by role and text).  Returns for each conversation ``conv_id``,
    ``n_turns``, ``turns_sha256``, ``loss_chars``, ``loss_sha256`` and ``formatted_chars``,
    all taken from the formatted text and its loss mask.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    linked = turns.select("conv_id", "turn", "role", "text").withColumn("node", F.row_number().over(order))
    messages = linked.select(
        F.struct("conv_id").alias("tree"),
        "node",
        F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )
    done = format_replies(messages)
    turns_back = read_turns(F.col("formatted"))
    flat = F.array_join(F.transform(turns_back, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    done = done.select(
        F.col("tree.conv_id").alias("conv_id"),
        F.size(turns_back).cast("long").alias("n_turns"),
        F.sha2(flat, 256).alias("turns_sha256"),
        read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return done.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
