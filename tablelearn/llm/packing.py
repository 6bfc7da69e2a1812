"""Packing tokenized documents into training sequences of a fixed length.

Pieces start best-fit, longest first.  A local search then exchanges pieces between sequences
that have room left, one for one or two for one, or moves them, always raising the sum of
squared fills.  That makes full sequences fuller and empties others.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: How byte-level BPE vocabularies cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"\s{10000,}")
#: Tokens that are packed together; a task holds this many at a time.
WINDOW = 8_000_000
#: Bytes of text that a task gets at least, on average: some hundred sequences.
TASK_BYTES = 4_000_000


@lru_cache(maxsize=4)
def encoder(ranks_file: str, special: tuple[tuple[str, int], ...], pattern: str = PATTERN):
    """The byte-level BPE whose ranks ``ranks_file`` lists, with these special tokens."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens=dict(special))


def token_ids(ranks_file: str, special: tuple[tuple[str, int], ...], text: str) -> np.ndarray:
    """The ids of ``text``.

    Very long white space exceeds what the pattern can match, so it is encoded on its own: it is
    one unit, but for a last character that belongs to the text after it.
    """
    encode, found, start = encoder(ranks_file, special), [], 0
    for run in LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
        followed = run.end() < len(text) and not any(text.startswith(name, run.end()) for name, _ in special)
        end = run.end() - followed
        unit = encoder(ranks_file, (), "(?s:.+)").encode_to_numpy(text[run.start() : end])
        found += [encode.encode_to_numpy(text[start : run.start()], allowed_special="all"), unit]
        start = end
    return np.concatenate([*found, encode.encode_to_numpy(text[start:], allowed_special="all")])


class Bins:
    """Sequences being filled: sizes of the pieces in each, found by free room or by size."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.room: list[int] = []
        self.pieces: list[list[int]] = []
        self.by_room: dict[int, set[int]] = {}
        self.rooms = 0  # bit r is set if some bin has room r

    def _forget(self, b: int) -> None:
        found = self.by_room[self.room[b]]
        found.discard(b)
        if not found:
            self.rooms &= ~(1 << self.room[b])

    def _note(self, b: int) -> None:
        self.by_room.setdefault(self.room[b], set()).add(b)
        self.rooms |= 1 << self.room[b]

    def add(self, piece: int, size: int) -> None:
        """Put the piece where it leaves the least room, else in a new bin."""
        fits = self.rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            b = min(self.by_room[room])
            self._forget(b)
        else:
            b = len(self.room)
            self.room.append(self.capacity)
            self.pieces.append([])
        self.room[b] -= size
        self.pieces[b].append(piece)
        self._note(b)


def pack(sizes: np.ndarray, capacity: int, rounds: int = 20) -> list[list[int]]:
    """Indices of ``sizes`` for each sequence; none holds more than ``capacity``."""
    bins = Bins(capacity)
    size_of = sizes.tolist()
    for piece in np.argsort(-sizes, kind="stable").tolist():
        bins.add(piece, size_of[piece])
    open_bins = [b for b, room in enumerate(bins.room) if room]
    improve([bins.pieces[b] for b in open_bins], size_of, capacity, rounds)
    return [pieces for pieces in bins.pieces if pieces]


def improve(bins: list[list[int]], size_of: list[int], capacity: int, rounds: int) -> None:
    """Move and exchange pieces between ``bins`` in place while their squared fill grows."""
    fill = [sum(size_of[p] for p in pieces) for pieces in bins]
    least = -(-sum(fill) // capacity)
    where = {p: b for b, pieces in enumerate(bins) for p in pieces}
    by_size: dict[int, set[int]] = {}
    present = 0
    for p in where:
        by_size.setdefault(size_of[p], set()).add(p)
        present |= 1 << size_of[p]

    def shift(piece: int, to: int) -> None:
        source = where[piece]
        bins[source].remove(piece)
        bins[to].append(piece)
        fill[source] -= size_of[piece]
        fill[to] += size_of[piece]
        where[piece] = to

    def best_offer(b: int, out: int, room: int) -> int | None:
        """A piece larger than ``out`` that fits ``room`` and comes from an emptier bin."""
        sizes = present & ((1 << room + 1) - 1)
        while sizes and (size := sizes.bit_length() - 1) > out:
            for piece in by_size[size]:
                if where[piece] != b and fill[b] + size - out > fill[where[piece]]:
                    return piece
            sizes ^= 1 << size
        return None

    for _ in range(rounds):
        changed = False
        for b in sorted(range(len(bins)), key=lambda b: -fill[b]):
            if not bins[b]:
                continue
            while (room := capacity - fill[b]) and (piece := best_offer(b, 0, room)) is not None:
                shift(piece, b)  # a move
                changed = True
            for own in sorted(bins[b], key=lambda p: size_of[p]):
                room = capacity - fill[b]
                if not room:
                    break
                out = size_of[own]
                piece = best_offer(b, out, out + room)
                if piece is None:
                    continue
                source = where[piece]
                shift(piece, b)
                shift(own, source)
                # two for one: another piece of the same bin may fit beside the first
                spare = [p for p in bins[source] if p != own and size_of[p] <= capacity - fill[b]]
                if spare and fill[b] >= fill[source]:
                    shift(max(spare, key=lambda p: size_of[p]), b)
                changed = True
        if not changed or sum(map(bool, bins)) <= least:
            break


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece: all but the first are full."""
    first = length % capacity or capacity
    starts = [0, *range(first, length, capacity)]
    return [(s, e - s) for s, e in zip(starts, [*starts[1:], length])]


def pack_documents(
    docs: DataFrame,
    ranks_file: str,
    doc_id: str = "doc_id",
    text: str = "text",
    capacity: int = 2048,
    end_token: int = 0,
    special_tokens: dict[str, int] | None = None,
) -> DataFrame:
    """Tokenize ``docs`` and place them in sequences of at most ``capacity`` tokens.

    Every document ends with ``end_token``; a null text counts as empty.  Only documents of
    over ``capacity`` tokens are cut.  Returns one row per piece: ``doc_id``, ``piece`` (from
    0), ``start`` (tokens of the document before it), ``length``, ``tokens`` (little-endian
    unsigned 32-bit ids), ``sequence_id`` and ``offset`` (place in the sequence, without gaps).

    Each task packs the documents it reads, ``WINDOW`` tokens at a time, so no text or token
    is shuffled; a window leaves about one sequence partly filled.  Small partitions are read
    together, so that these are few.  Repeated rows are packed like any others.  ``ranks_file``
    must be readable on every executor.
    """
    special = tuple(sorted((special_tokens or {}).items()))
    id_type = docs.schema[doc_id].dataType
    schema = StructType([StructField("doc_id", id_type)])
    for name in ("piece", "start", "length"):
        schema.add(name, LongType())
    schema.add("tokens", "binary").add("sequence_id", LongType()).add("offset", LongType())

    def run(frames):
        number, rows, held = 0, [], 0

        def packed():
            nonlocal number, rows, held
            sizes = np.array([r[3] for r in rows], np.int64)
            for pieces in pack(sizes, capacity):
                offset = 0
                for p in pieces:
                    rows[p] += (task + number, offset)
                    offset += rows[p][3]
                number += 1
            for at in range(0, len(rows), 2000):
                yield pd.DataFrame(rows[at : at + 2000], columns=schema.names)
            rows, held = [], 0

        for frame in frames:
            task = int(frame["task"].iloc[0]) << 33 if len(frame) else 0
            for key, value in zip(frame["doc_id"].astype(object), frame["text"]):
                ids = np.append(token_ids(ranks_file, special, value or ""), end_token).astype("<u4")
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    rows.append((None if pd.isna(key) else key, piece, start, length, ids[start : start + length].tobytes()))
                held += len(ids)
                if held >= WINDOW:
                    yield from packed()
        if rows:
            yield from packed()

    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).coalesce(1 + size // TASK_BYTES)
    source = docs.withColumn("task", F.spark_partition_id())
    return source.mapInPandas(run, schema)
