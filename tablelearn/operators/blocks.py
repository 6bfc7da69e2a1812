"""Rows of numeric arrays packed into matrices, for work that reads all of them again and again.

A block holds a few rows as one matrix, so tasks hand it to the matrix library without touching
single values.  Whole numbers from 0 to 255 take one byte each, all others a 4-byte float.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, functions as F

#: Parts of a sum that may go to the driver at once.
AT_ONCE = 16


def tree_sum(parts: RDD) -> tuple:
    """The sum of tuples of numbers and arrays, one tuple for each partition."""
    # few parts reach the driver sooner without another shuffle
    depth = 1 if parts.getNumPartitions() <= AT_ONCE else 2
    return parts.treeReduce(lambda a, b: tuple(x + y for x, y in zip(a, b)), depth)


def matrix_blocks(df: DataFrame, values: str, label: str, rows: int) -> RDD:
    """(labels, matrix) of at most ``rows`` rows each, kept in memory or on disk.

    ``values`` is an array column, of one length and without nulls, and ``label`` a whole number.  The blocks are
    dealt evenly over as many partitions as there are cores, so a small file keeps all of them busy.
    The caller gives the blocks free with ``unpersist``.
    """

    def pack(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            matrix = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            labels = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(matrix), rows):
                part = matrix[at : at + rows]
                if part.min(initial=0) >= 0 and part.max(initial=0) <= 255 and (part == part.astype(np.uint8)).all():
                    part = part.astype(np.uint8)
                found = [labels[at : at + rows].tobytes()], [part.dtype.str], [part.tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array(found[0], pa.binary()), pa.array(found[1]), pa.array(found[2], pa.binary())], ["labels", "kind", "matrix"])

    def unpack(row):
        labels = np.frombuffer(row.labels, np.int32)
        return labels, np.frombuffer(row.matrix, row.kind).reshape(len(labels), -1)

    chosen = df.select(F.col(label).cast("int").alias("label"), F.col(values).cast("array<float>").alias("values"))
    packed = chosen.mapInArrow(pack, "labels binary, kind string, matrix binary")
    dealt = packed.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return dealt.rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)
