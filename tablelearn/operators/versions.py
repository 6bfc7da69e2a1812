"""Current versions of keyed rows that arrive more than once.

Rows are upserts: a key's *current version* is its row with the latest version timestamp.
Exact copies (equal in key and timestamp, hence equal in every column) count once.

The reduction is one ``groupBy(key)`` with ``max`` over a struct that leads with the
timestamp.  Spark runs it as a partial aggregation in each map task followed by a final one
after the shuffle, so copies and superseded versions of a key collapse *before* they cross the
network: a key that holds a third of all rows still sends at most one row per map task.  The
result is the same whatever the order or batching of the input, which makes the merge
repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_versions(
    df: DataFrame, key: str | list[str] = "image_id", version: str = "ingested_at"
) -> DataFrame:
    """One row per key: the row with the greatest ``version`` (copies collapse)."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in set(keys) | {version}]
    latest = F.max(F.struct(F.col(version), *[F.col(c) for c in rest])).alias("_cur")
    out = df.groupBy(*keys).agg(latest)
    return out.select(*keys, *[F.col(f"_cur.{c}").alias(c) for c in [version, *rest]]).select(
        *df.columns
    )


def distinct_versions(
    df: DataFrame, key: str | list[str] = "image_id", version: str = "ingested_at"
) -> DataFrame:
    """One row per (key, version): exact copies collapse, every version stays."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates([*keys, version])


def version_report(
    df: DataFrame, key: str = "image_id", version: str = "ingested_at", value: str = "label"
) -> DataFrame:
    """Keys delivered more than once: versions, copies, first and current value, changed flag.

    ``relabelled`` compares the earliest and latest version's ``value`` null-safely, so a null
    differs from a non-null and two nulls are equal.  One aggregation per key; the
    per-version step collapses copies map-side first.
    """
    per_version = df.groupBy(key, version).agg(
        F.count(F.lit(1)).alias("_copies"), F.first(value, ignorenulls=False).alias("_value")
    )
    out = per_version.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("_copies").alias("copies"),
        F.min(F.struct(version, "_value")).alias("_first"),
        F.max(F.struct(version, "_value")).alias("_last"),
    )
    return out.where(F.col("copies") > 1).select(
        F.col(key),
        F.col("versions").cast("bigint"),
        F.col("copies").cast("bigint"),
        F.col("_first._value").alias(f"first_{value}"),
        F.col("_last._value").alias(f"current_{value}"),
        (~F.col("_first._value").eqNullSafe(F.col("_last._value"))).alias("relabelled"),
    )
