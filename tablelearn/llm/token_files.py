"""Token files: the ids of many documents in one array, with document boundaries beside it.

A file holds the ids of a range of documents, then two ascending sequences in Elias-Fano form:
where each document ends, and the documents' own ids.  Each takes about two bits a document
more than the gaps need, and any entry is found without reading the others, so a trainer can
open a file of billions of tokens and read one document.

Layout: ids (little-endian, 2 or 4 bytes each), the arrays of both sequences, a JSON footer that
says how long everything is, the footer's length (4 bytes) and ``MAGIC``.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

MAGIC = b"TOKENS1\n"
#: Bytes of the upper bits between two counts of the ones before them.
BLOCK = 64
#: Tokens that one task reads back at a time.
PART = 16_000_000
#: Words whose ids a task remembers.
REMEMBERED = 1_000_000
#: A single space between two words; byte-level vocabularies always start a token there.
GAP = re.compile(r"(?<=\S) (?=\S)")
#: White space next to a space; texts without it can be split at every space.
WIDE = re.compile(r" \s|\s ")
#: Marks that often follow a word.
MARKS = ".,;:!?"
#: Byte-level vocabularies write printable bytes as they are and number the others from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_NAMES = {byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in PRINTABLE)}
SPACE = chr(BYTE_NAMES[32])


class EliasFano(NamedTuple):
    """Ascending integers: lower bits as they are, upper bits in unary.

    ``ranks`` counts the ones before each block of ``high``, in 32 bits.
    """

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        count = len(values)
        low_bits = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        columns = np.arange(low_bits, dtype=np.uint64)
        low = [np.packbits((values[at : at + 65536, None] >> columns & np.uint64(1)).astype(bool)) for at in range(0, count, 65536)]
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        bits = np.zeros(int(ones[-1]) + 1 if count else 0, bool)
        bits[ones] = True
        ranks = np.searchsorted(ones, np.arange(0, max(len(bits), 1), 8 * BLOCK)).astype(np.uint32)
        return cls(count, low_bits, np.concatenate([*low, []]).astype(np.uint8), np.packbits(bits), ranks)

    def values(self, start: int, stop: int) -> np.ndarray:
        """Entries ``start`` to ``stop`` (exclusive), reading only the blocks that hold them."""
        if stop <= start:
            return np.zeros(0, np.uint64)
        first, last = np.searchsorted(self.ranks, [start, stop - 1], side="right") - 1
        ones = np.flatnonzero(np.unpackbits(self.high[first * BLOCK : (last + 1) * BLOCK]))
        ones = ones[start - int(self.ranks[first]) :][: stop - start] + first * 8 * BLOCK
        upper = (ones - np.arange(start, stop)).astype(np.uint64) << np.uint64(self.low_bits)
        begin, end = start * self.low_bits, stop * self.low_bits
        bits = np.unpackbits(self.low[begin // 8 : -(-end // 8)])[begin % 8 :][: end - begin]
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return upper | (bits.reshape(stop - start, self.low_bits) * weights).sum(axis=1, dtype=np.uint64)


class Encoder:
    """Token ids of whole texts, as bytes.

    With a byte-level vocabulary every word is encoded on its own, and once only; the ids are the
    same as those of the text in one piece.
    """

    def __init__(self, vocabulary: str, width: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        parts = json.loads(vocabulary)
        self.by_word = not parts["normalizer"] and (parts["pre_tokenizer"] or {}).get("type") == "ByteLevel"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.dtype = f"<u{width}"
        self.known: dict[str, bytes] = {}
        self.marks = lru_cache(maxsize=1000)(self.ids)
        self.stored = [i.to_bytes(width, "little") for i in range(self.tokenizer.get_vocab_size())]

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def learn(self, words: list[str]) -> None:
        """Remember the ids of ``words`` that each follow a space.

        Letters are one unit of such vocabularies, and so are the marks after them.  They go
        straight to the merges; all other words are encoded in one call.
        """
        merge, known, rest = self.tokenizer.model.tokenize, self.known, []
        for word in words:
            letters = word.rstrip(MARKS)
            if not letters.isalpha():
                rest.append(word)
                continue
            if letters not in known:
                spelled = letters if letters.isascii() else letters.encode().decode("latin-1").translate(BYTE_NAMES)
                known[letters] = b"".join([self.stored[t.id] for t in merge(SPACE + spelled)])
            if len(letters) < len(word):
                known[word] = known[letters] + self.marks(word[len(letters) :])
        found = self.tokenizer.encode(" " + " ".join(rest), add_special_tokens=False) if rest else None
        if found:
            ids = np.array(found.ids, self.dtype)
            starts = np.fromiter((start for start, _ in found.offsets), np.int64, len(ids))
            places = np.cumsum([0, *[len(word) + 1 for word in rest]])
            cuts = (np.searchsorted(starts, places) * ids.itemsize).tolist()
            stored = ids.tobytes()
            known.update(zip(rest, [stored[a:b] for a, b in zip(cuts, cuts[1:])]))

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self.ids(text)
        first, *words = GAP.split(text) if text[:1] == " " or text[-1:] == " " or WIDE.search(text) else text.split(" ")
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set(words).difference(self.known))
        if new:
            self.learn(new)
        found = self.ids(first) + b"".join(map(self.known.__getitem__, words))
        for word in new:
            if len(word) > 1000:  # such as a page of line breaks
                del self.known[word]
        return found


@lru_cache(maxsize=1)
def encoder(vocabulary: str, width: int) -> Encoder:
    """One for all tasks of a Python worker, which so learns each word once."""
    return Encoder(vocabulary, width)


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def write_file(path: str, documents, width: int) -> tuple[int, int]:
    """Write ``documents`` (pairs of id and token bytes, ascending, null ids first) to ``path``.

    Returns how many documents and tokens there are.  Tokens are written as they come.
    """
    system, inside = open_folder(path)
    keys, lengths = [], []
    with system.open_output_stream(inside) as out:
        for key, ids in documents:
            out.write(ids)
            keys.append(key)
            lengths.append(len(ids) // width)
        known = np.array([k for k in keys if k is not None], np.int64)
        base = int(known[0]) if len(known) else 0
        parts = {
            "ends": EliasFano.of(np.cumsum(np.array(lengths, np.int64))),
            "keys": EliasFano.of(known.astype(np.uint64) - np.uint64(base % 2**64)),
        }
        footer = {"width": width, "tokens": sum(lengths), "documents": len(keys), "first_key": base}
        for name, part in parts.items():
            arrays = [part.low, part.high, part.ranks.astype("<u4").view(np.uint8)]
            footer[name] = [part.count, part.low_bits, *map(len, arrays)]
            for array in arrays:
                out.write(array.tobytes())
        tail = json.dumps(footer).encode()
        out.write(tail + len(tail).to_bytes(4, "little") + MAGIC)
    return len(keys), sum(lengths)


class TokenFile:
    """A token file open for reading; use it in a ``with`` statement."""

    def __init__(self, path: str):
        system, inside = open_folder(path)
        self.file = system.open_input_file(inside)
        size = self.file.size()
        tail = self.file.read_at(12, size - 12) if size >= 12 else b""
        if tail[4:] != MAGIC:
            raise ValueError(f"{path} is not a whole token file")
        length = int.from_bytes(tail[:4], "little")
        footer = json.loads(self.file.read_at(length, size - 12 - length))
        self.width, self.tokens, self.documents = footer["width"], footer["tokens"], footer["documents"]
        self.first_key = footer["first_key"]
        at, found = self.tokens * self.width, []
        for count, low_bits, *sizes in (footer["ends"], footer["keys"]):
            arrays = []
            for n in sizes:
                arrays.append(np.frombuffer(self.file.read_at(n, at), np.uint8))
                at += n
            found.append(EliasFano(count, low_bits, *arrays[:2], arrays[2].view("<u4")))
        self.ends, self.keys = found

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *failure) -> None:
        self.file.close()

    def ids_of(self, start: int, stop: int) -> list[int | None]:
        """Document ids of places ``start`` to ``stop``."""
        nulls = self.documents - self.keys.count
        known = self.keys.values(max(start - nulls, 0), max(stop - nulls, 0)) + np.uint64(self.first_key % 2**64)
        return [None] * max(min(stop, nulls) - start, 0) + known.astype(np.int64).tolist()

    def bounds(self, start: int, stop: int) -> np.ndarray:
        """Where documents ``start`` to ``stop`` begin, and where the last of them ends."""
        before = self.ends.values(start - 1, start) if start else np.zeros(1, np.uint64)
        return np.concatenate([before, self.ends.values(start, stop)]).astype(np.int64)

    def read(self, begin: int, end: int) -> np.ndarray:
        """Token ids of places ``begin`` to ``end``."""
        return np.frombuffer(self.file.read_at((end - begin) * self.width, begin * self.width), f"<u{self.width}")

    def document(self, place: int) -> np.ndarray:
        return self.read(*self.bounds(place, place + 1))


def write_token_files(docs: DataFrame, vocabulary_file: str, folder: str, end_token: int = 0) -> DataFrame:
    """Encode ``text`` of all ``docs`` and write the ids to files in ``folder``, ascending by ``doc_id``.

    ``vocabulary_file`` is a JSON file of the tokenizers library, read here and sent to all tasks
    (a few MB).  ``folder`` must be reachable from every executor, by a path or an address that
    pyarrow can open.  Every document ends with ``end_token``.  A null text counts as empty, a
    null ``doc_id`` comes first, and rows with the same ``doc_id`` all stay, ordered by a hash of
    their text.

    Returns the table of files, also stored in ``folder``: ``part`` (their order), ``file``,
    ``documents`` and ``tokens``.  A task that is repeated writes a new file, and only files in
    the table count.
    """
    with open(vocabulary_file, encoding="utf-8") as source:
        vocabulary = source.read()
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    largest = max(end_token, *json.loads(vocabulary)["model"]["vocab"].values(), *[t["id"] for t in json.loads(vocabulary)["added_tokens"]])
    width = 2 if largest < 2**16 else 4
    open_folder(folder)[0].create_dir(open_folder(folder)[1])

    def run(frames):
        encode, end = encoder(shared.value, width).encode, end_token.to_bytes(width, "little")

        def documents(frame):
            while frame is not None:
                for key, known, text in zip(frame["doc_id"].tolist(), frame["known"], frame["text"]):
                    yield key if known else None, encode(text) + end
                frame = next(frames, None)

        first = next((f for f in frames if len(f)), None)
        if first is not None:
            part = int(first["part"].iloc[0])
            name = f"{part:06d}-{uuid.uuid4().hex}.tokens"
            yield pd.DataFrame([(part, name, *write_file(f"{folder}/{name}", documents(first), width))], columns=["part", "file", "documents", "tokens"])

    text, key = F.coalesce("text", F.lit("")), F.col("doc_id").cast("long")
    dealt = docs.select(key.isNotNull().alias("known"), F.coalesce(key, F.lit(0)).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("tie"))
    order = ["known", "doc_id", "tie"]
    dealt = dealt.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    written = dealt.mapInPandas(run, "part int, file string, documents long, tokens long")
    written.write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in the token files of ``folder``.

    ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``tokens``
    (little-endian unsigned 32-bit ids).  Large files are read in several parts at once.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = spark.read.parquet(f"{folder}/files").withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    step = F.greatest(F.lit(1), F.floor(F.col("documents") * PART / F.col("tokens")))
    parts = files.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("documents") - 1, step)))
    parts = parts.select("file", "before", "first", F.least(F.col("first") + step, "documents").alias("last"))
    number = F.row_number().over(Window.orderBy("before", "first")) - 1
    tasks = max(1, min(parts.count(), 20_000))

    def run(frames):
        for frame in frames:
            for file, before, first, last in zip(*map(frame.get, ("file", "before", "first", "last"))):
                with TokenFile(f"{folder}/{file}") as source:
                    for at in range(first, last, 2000):
                        stop = min(at + 2000, last)
                        bounds = source.bounds(at, stop)
                        ids = source.read(bounds[0], bounds[-1]).astype("<u4")
                        cuts = bounds - bounds[0]
                        yield pd.DataFrame(
                            {
                                "doc_id": pd.array(source.ids_of(at, stop), "Int64"),
                                "start": before + bounds[:-1],
                                "n_tokens": np.diff(bounds),
                                "tokens": [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])],
                            }
                        )

    dealt = parts.withColumn("task", (number % tasks).cast("int")).repartitionById(tasks, "task")
    return dealt.mapInPandas(run, "doc_id long, start long, n_tokens long, tokens binary")
