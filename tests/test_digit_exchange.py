"""IDX files, pixel choice and model search against plain Python over the same rows."""

from __future__ import annotations

import math
import os
import struct

import numpy as np
import pytest
from tablelearn.plans import images
from tablelearn.sources.idx import read_idx, write_idx


def write(path: str, data: bytes) -> str:
    with open(path, "wb") as file:
        file.write(data)
    return path


def test_idx_bytes_and_parts(spark, scratch):
    rows = [(i, i % 10, [i % 256, 255, 0, 7, 8, i % 3]) for i in range(5000)]
    df = spark.createDataFrame(rows[::-1], "id long, label int, pixels array<int>").repartition(7)
    files = write_idx(df, f"{scratch}/some", "id", shape=(2, 3))
    stored = [open(f, "rb").read() for f in files]
    assert stored[0] == struct.pack(">4I", 2051, 5000, 2, 3) + bytes(v for r in rows for v in r[2])
    assert stored[1] == struct.pack(">2I", 2049, 5000) + bytes(r[1] for r in rows)
    assert sorted(os.listdir(f"{scratch}/some")) == ["images.idx", "labels.idx"]
    for part_bytes in (1, 6 * 999, 10**9):
        if part_bytes == 1:
            some = read_idx(spark, *write_idx(df.where("id < 9"), f"{scratch}/few", "id", shape=(2, 3)), part_bytes)
            assert some.rdd.getNumPartitions() == 9
        else:
            some = read_idx(spark, *files, part_bytes)
        got = sorted(map(tuple, some.collect()))
        assert got == rows[: len(got)] and len(got) in (9, 5000)
    empty = write_idx(df.limit(0), f"{scratch}/none", "id")
    assert [os.path.getsize(f) for f in empty] == [16, 8] and read_idx(spark, *empty).count() == 0
    with pytest.raises(Exception, match="images need 784 pixels"):
        write_idx(df, f"{scratch}/wrong", "id")


def test_damaged_idx_files(spark, scratch):
    # deliberately corrupted files, made up for the test
    image = write(f"{scratch}/i", struct.pack(">4I", 2051, 2, 1, 1) + b"ab")
    label = write(f"{scratch}/l", struct.pack(">2I", 2049, 2) + b"\1\2")
    assert [tuple(r) for r in read_idx(spark, image, label).collect()] == [(0, 1, [97]), (1, 2, [98])]
    bad = [
        (write(f"{scratch}/0", struct.pack(">2I", 2049, 9) + bytes(9)), label, "starts with 2049"),
        (image, write(f"{scratch}/1", struct.pack(">2I", 2049, 3) + b"\1\2\3"), "3 labels"),
        (write(f"{scratch}/2", struct.pack(">4I", 2051, 2, 1, 1) + b"a"), label, "header says 18"),
        (write(f"{scratch}/3", b"\0\0"), label, "no whole header"),
    ]
    for images_file, labels_file, message in bad:
        with pytest.raises(Exception, match=message):
            read_idx(spark, images_file, labels_file).collect()


def plain_information(rows: list[tuple[int, bool]]) -> float:
    """Mutual information of pairs, straight from its definition."""
    total, n = 0.0, len(rows)
    for pair in set(rows):
        both = rows.count(pair) / n
        first, second = (sum(r[i] == pair[i] for r in rows) / n for i in (0, 1))
        total += both * math.log(both / (first * second))
    return total
