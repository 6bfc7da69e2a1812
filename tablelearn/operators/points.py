"""Parsing raw point lines into typed 2-D points, with every bad line kept and explained."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.parsing import line_values, reject_reason


def tag_lines(lines: DataFrame, sep: str = ",") -> DataFrame:
    """(line_id, line, reason, x, y): reason is null and x, y set for well-formed lines."""
    values = line_values(F.col("line"), sep)
    return lines.select(
        "line_id",
        "line",
        reject_reason(F.col("line"), 2, sep).alias("reason"),
        F.try_element_at(values, F.lit(1)).alias("x"),
        F.try_element_at(values, F.lit(2)).alias("y"),
    )


def parse_points(lines: DataFrame, sep: str = ",") -> DataFrame:
    """(line_id, x, y) for every well-formed line; repeated coordinates stay separate rows."""
    return tag_lines(lines, sep).where(F.col("reason").isNull()).select("line_id", "x", "y")


def point_rejects(lines: DataFrame, sep: str = ",") -> DataFrame:
    """(line_id, line exactly as stored, reason) for every malformed line."""
    return tag_lines(lines, sep).where(F.col("reason").isNotNull()).select(
        "line_id", "line", "reason"
    )
