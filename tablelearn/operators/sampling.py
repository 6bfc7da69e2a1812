"""Repeatable samples.

``sample_by_key`` keeps a row when the key's unit hash (see ``functions.hashing``) falls below
the fraction.  The decision depends on the key alone, so the sample is identical after a
repartition, a retry or a re-read, a larger fraction keeps a superset, and the filter is a
plain column predicate that Spark evaluates inside whole-stage code generation with no
shuffle.

``bernoulli_sample`` is for callers without a stable key: it draws from a hash of the seed and
the whole row, and writes the sample once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.hashing import TWO_TO_32, unit_hash
from tablelearn.session import stored

#: Ranges of a key that are counted at once, and rows that may be sorted in one task.
RANGES, SORTED = 1000, 100_000


def key_sample_predicate(salt: str | Column, key: str | Column, fraction: float) -> Column:
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    return unit_hash(salt, key) < F.lit(float(fraction))


def sample_by_key(df: DataFrame, fraction: float, salt: str | Column, key: str = "image_id") -> DataFrame:
    """Rows whose ``unit_hash(salt, key)`` is below ``fraction``."""
    return df.where(key_sample_predicate(salt, key, fraction))


def sample_split(df: DataFrame, fraction: float, key: str = "image_id") -> DataFrame:
    """Key sample salted with each row's own ``split`` ('train' / 'test')."""
    return df.where(key_sample_predicate(F.col("split"), key, fraction))


def bernoulli_sample(
    spark: SparkSession, df: DataFrame, fraction: float, seed: int, folder: str
) -> DataFrame:
    """Seeded Bernoulli sample written to ``folder`` and read back.

    Each row's draw is a hash of the seed and its values, so the same rows stay under any
    partitioning and in later runs.  Rows that are equal in every column share one draw.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    draw = F.pmod(F.xxhash64(F.lit(int(seed)), *df.columns), F.lit(2**53)) / float(2**53)
    df.where(draw < float(fraction)).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def smallest(df: DataFrame, size: int, key: str, tie: str) -> DataFrame:
    """Exactly ``size`` rows with the smallest ``key`` (ties: lower ``tie``), or all if there are fewer.

    Nothing is sorted as a whole.  Counts in ranges of the key tell which range holds the last
    row, which is then cut into ranges itself until it is small; only that one is sorted.  ``df``
    is read several times, and ``key`` must be finite.
    """
    low, high = df.agg(F.min(key), F.max(key)).first()
    if low is None or size <= 0:
        return df.limit(0)
    below = 0
    while low < high:
        step = (high - low) / RANGES
        place = F.least(F.floor((F.col(key) - low) / step), F.lit(RANGES - 1)).alias("place")
        inside = df.where(F.col(key).between(low, high)).groupBy(place).agg(F.count("*").alias("n"), F.min(key).alias("low"), F.max(key).alias("high"))
        for row in sorted(inside.collect(), key=lambda r: r["place"]):  # at most RANGES rows
            if below + row["n"] >= size:
                break
            below += row["n"]
        else:
            return df
        done = row["n"] <= SORTED or (row["low"], row["high"]) == (low, high)
        low, high = row["low"], row["high"]
        if done:
            break
    last = df.where(F.col(key).between(low, high)).orderBy(key, tie).limit(size - below)
    return df.where(F.col(key) < low).union(last)


def balanced_sample(df: DataFrame, size: int, group: str, key: str, salt: str = "draw") -> DataFrame:
    """``size`` rows of ``df`` drawn without replacement, each group as likely as any other.

    A row's ``weight`` is 1 over the rows of its group (nulls are one group).  A hashed draw from
    ``key`` decides, so the same rows are drawn in any order and under any partitioning.
    """
    same = F.struct(F.col(group).isNull(), F.coalesce(F.col(group), F.lit(0)))
    sizes = df.groupBy(same.alias("same")).agg((F.lit(1.0) / F.count("*")).alias("weight"))
    drawn = (unit_hash(salt, key) * TWO_TO_32 + 1) / TWO_TO_32
    keyed = df.withColumn("same", same).join(sizes, "same").drop("same").withColumn("order", -F.log(drawn) / F.col("weight"))
    return smallest(stored(keyed), size, "order", key).drop("order")
