"""Readers for raw point files and probe points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_point_lines(spark: SparkSession, path: str) -> DataFrame:
    """A delivered point file stored as a table of (line_id bigint, line string)."""
    return spark.read.parquet(path).select(
        F.col("line_id").cast("bigint"), F.col("line").cast("string")
    )


def read_probe_points(spark: SparkSession, path: str) -> DataFrame:
    """New points to place after clustering: (probe_id, x, y)."""
    return spark.read.parquet(path).select(
        F.col("probe_id").cast("bigint"), F.col("x").cast("double"), F.col("y").cast("double")
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A plain text file as (line_id, line).

    ``line_id`` is Spark's monotonically increasing id: increasing in file order, stable for
    the same files and split size, and computed inside each task with no numbering pass.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")
    )
