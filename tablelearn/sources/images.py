"""Readers for the digit-scan deliveries.

A delivery is a Parquet table with six metadata columns and one integer column per pixel
(``p0`` ... ``p783`` for 28 x 28 scans).  Pixel columns are found by name, never by position,
so a label moved elsewhere in the schema can never leak into the features.  The reader packs
the pixels into one ``array<int>`` right after the scan: the wide row is read once with
column pruning, and every later shuffle moves one compact array instead of 784 separate
fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Metadata columns of a delivery; every other column is a pixel.
IMAGE_META = ("image_id", "writer_id", "captured_at", "ingested_at", "source_uri", "label")


def pixel_columns(schema: StructType, exclude: tuple[str, ...] = IMAGE_META) -> list[str]:
    """Feature columns of a delivery schema, in schema order, excluding metadata by name."""
    drop = {c.lower() for c in exclude}
    return [f.name for f in schema.fields if f.name.lower() not in drop]


def pack_pixels(df: DataFrame, pixel_cols: list[str] | None = None) -> DataFrame:
    """Replace the pixel columns with one ``pixels`` array, keeping the metadata columns."""
    cols = pixel_cols if pixel_cols is not None else pixel_columns(df.schema)
    meta = [c for c in df.columns if c not in set(cols)]
    return df.select(*meta, F.array(*[F.col(c) for c in cols]).alias("pixels"))


def read_images(spark: SparkSession, path: str, split: str | None = None) -> DataFrame:
    """Read one delivery as (metadata..., pixels array<int>), optionally tagged with ``split``."""
    raw = spark.read.parquet(path)
    df = pack_pixels(raw)
    if split is not None:
        df = df.select(F.lit(split).alias("split"), *df.columns)
    return df


def read_deliveries(spark: SparkSession, train_path: str, test_path: str) -> DataFrame:
    """Both deliveries in one relation, tagged ``split`` = 'train' or 'test'."""
    return read_images(spark, train_path, "train").unionByName(
        read_images(spark, test_path, "test")
    )
