"""IDX files, the binary form in which digit collections are usually published.

An image file starts with four 32-bit big-endian numbers (2051, images, rows, columns) and a label
file with two (2049, labels).  One byte for each pixel or label follows.  The position in the file
pairs an image with its label.

``write_idx`` writes such a pair of files.  The format ``idx_images`` reads one, with many tasks
for a large file:

    spark.dataSource.register(IdxImages)
    spark.read.format("idx_images").option("labels", "train-labels").load("train-images")
"""

from __future__ import annotations

import re
import struct
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

IMAGES, LABELS = 2051, 2049
IMAGE_HEADER, LABEL_HEADER = struct.Struct(">4I"), struct.Struct(">2I")
#: Bytes of an image file that one task reads by default.
PART_BYTES = 64 * 2**20
#: Images in one record batch, and bytes copied at a time.
BATCH_IMAGES, COPY_BYTES = 4096, 8 * 2**20


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


@dataclass
class ImageRange(InputPartition):
    """Images ``first`` to ``last`` (exclusive) of ``pixels`` bytes each."""

    first: int
    last: int
    pixels: int


class IdxReader(DataSourceReader):
    def __init__(self, images: str, labels: str, part_bytes: int):
        self.images, self.labels, self.part_bytes = images, labels, part_bytes

    def header(self, path: str, form: struct.Struct, kind: int) -> list[int]:
        """The numbers after the first, once they fit the file."""
        system, inside = open_path(path)
        with system.open_input_file(inside) as file:
            size, head = file.size(), file.read(form.size)
        if len(head) < form.size:
            raise ValueError(f"{path} has no whole header")
        found, *numbers = form.unpack(head)
        if found != kind:
            raise ValueError(f"{path} starts with {found}, not {kind}")
        expected = form.size + int(np.prod(numbers, dtype=object))
        if size != expected:
            raise ValueError(f"{path} has {size} bytes, but its header says {expected}")
        return numbers

    def partitions(self) -> list[ImageRange]:
        count, rows, columns = self.header(self.images, IMAGE_HEADER, IMAGES)
        (labels,) = self.header(self.labels, LABEL_HEADER, LABELS)
        if count != labels:
            raise ValueError(f"{self.images} has {count} images, but {self.labels} has {labels} labels")
        step = max(1, self.part_bytes // max(1, rows * columns))
        return [ImageRange(at, min(at + step, count), rows * columns) for at in range(0, count, step)] or [ImageRange(0, 0, 0)]

    def read(self, part: ImageRange):
        (images, image_path), (labels, label_path) = open_path(self.images), open_path(self.labels)
        with images.open_input_file(image_path) as pixels, labels.open_input_file(label_path) as digits:
            for at in range(part.first, part.last, BATCH_IMAGES):
                n = min(BATCH_IMAGES, part.last - at)
                values = np.frombuffer(pixels.read_at(n * part.pixels, IMAGE_HEADER.size + at * part.pixels), np.uint8)
                label = np.frombuffer(digits.read_at(n, LABEL_HEADER.size + at), np.uint8)
                ends = pa.array(np.arange(n + 1) * part.pixels, pa.int32())
                columns = [
                    pa.array(np.arange(at, at + n)),
                    pa.array(label.astype(np.int32)),
                    pa.ListArray.from_arrays(ends, pa.array(values.astype(np.int32))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["position", "label", "pixels"])


class IdxImages(DataSource):
    """Images with their labels: ``position`` (from 0), ``label`` and ``pixels``.

    Options: ``path`` of the image file, ``labels``, and ``part_bytes``, how much of the image
    file one task reads.  Any value gives the same rows.  A wrong first number, a length that does
    not fit the header and different numbers of images and labels raise an error.
    """

    @classmethod
    def name(cls) -> str:
        return "idx_images"

    def schema(self) -> str:
        return "position long, label int, pixels array<int>"

    def reader(self, schema) -> IdxReader:
        return IdxReader(self.options["path"], self.options["labels"], int(self.options.get("part_bytes", PART_BYTES)))


def read_idx(spark: SparkSession, images: str, labels: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """The images of one pair of files; see ``IdxImages``."""
    spark.dataSource.register(IdxImages)
    return spark.read.format("idx_images").option("labels", labels).option("part_bytes", part_bytes).load(images)


def write_idx(df: DataFrame, folder: str, order: str, shape: tuple[int, int] = (28, 28)) -> tuple[str, str]:
    """Write ``pixels`` and ``label`` of ``df``, ascending by ``order``, and return both paths.

    All tasks turn a range of rows into bytes; one task for each file then puts these parts one
    behind the other, a few MB at a time.  ``folder`` must be reachable from every executor.  An
    empty table gives files of headers only.  Images of another size and values that don't fit
    a byte raise an error.
    """
    spark, width = df.sparkSession, shape[0] * shape[1]
    work = f"{folder}/parts-{uuid.uuid4().hex}"
    system, inside = open_path(work)
    system.create_dir(inside)

    def as_bytes(column: pa.Array, expected: int) -> bytes:
        values = column.to_numpy(zero_copy_only=False)
        if column.null_count or len(values) != expected or (expected and (values.min() < 0 or values.max() > 255)):
            raise ValueError(f"images need {width} pixels and a label, all from 0 to 255")
        return values.astype(np.uint8).tobytes()

    def store(batches):
        """One pair of part files for each task; a repeated task writes new ones."""
        name, part, count = uuid.uuid4().hex, None, 0
        files, at = open_path(work)
        with files.open_output_stream(f"{at}/{name}.images") as images, files.open_output_stream(f"{at}/{name}.labels") as labels:
            for batch in batches:
                n = batch.num_rows
                if n:
                    part = batch.column("part")[0].as_py()
                    images.write(as_bytes(batch.column("pixels").flatten(), n * width))
                    labels.write(as_bytes(batch.column("label"), n))
                    count += n
        if count:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "name": [name], "images": pa.array([count], pa.int64())})

    dealt = df.select(order, "label", "pixels").repartitionByRange(order).sortWithinPartitions(order)
    written = dealt.select("label", "pixels", F.spark_partition_id().alias("part")).mapInArrow(store, "part int, name string, images long")
    written.write.parquet(f"{work}/written")
    parts = spark.read.parquet(f"{work}/written").orderBy("part").collect()  # one row for each task
    names, total = [p.name for p in parts], sum(p.images for p in parts)
    if total >= 2**32:
        raise ValueError(f"{total} images are more than one file can count")
    headers = {"images": IMAGE_HEADER.pack(IMAGES, total, *shape), "labels": LABEL_HEADER.pack(LABELS, total)}

    def join(batches):
        files, at = open_path(work)
        for batch in batches:
            for kind in batch.column("kind").to_pylist():
                name = f"whole-{uuid.uuid4().hex}"
                with files.open_output_stream(f"{at}/{name}") as out:
                    out.write(headers[kind])
                    for part in names:
                        with files.open_input_stream(f"{at}/{part}.{kind}") as source:
                            while block := source.read(COPY_BYTES):
                                out.write(block)
                yield pa.RecordBatch.from_pydict({"kind": [kind], "name": [name]})

    kinds = spark.createDataFrame([(0, "images"), (1, "labels")], "task int, kind string").repartitionById(2, "task")
    for kind, name in kinds.select("kind").mapInArrow(join, "kind string, name string").collect():
        system.move(f"{inside}/{name}", f"{open_path(folder)[1]}/{kind}.idx")
    system.delete_dir(inside)
    return f"{folder}/images.idx", f"{folder}/labels.idx"
