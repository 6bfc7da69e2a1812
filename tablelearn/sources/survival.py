"""Reader for right-censored lifetime records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_survival_records(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, duration, censor, features array<double>) as stored."""
    return spark.read.parquet(path).select(
        F.col("record_id").cast("bigint"),
        F.col("duration").cast("double"),
        F.col("censor").cast("double"),
        F.col("features").cast("array<double>"),
    )
