"""A keyed "latest version wins" table maintained by streaming micro-batches.

Each micro-batch writes its own folder, ``batch_id=<n>``, and no other.  Readers take all
folders and keep the latest version of each key.  A stop in the middle of a write therefore
loses nothing: the replayed batch has the same rows (Structured Streaming logs its offsets
first) and overwrites its own unfinished folder.  The order of versions does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelearn.operators.versions import current_versions

BATCH = "batch_id"


def write_batch(df: DataFrame, batch_id: int, path: str, by: str | None = None) -> None:
    """Write ``df`` as batch ``batch_id`` of the table at ``path``, split into folders ``by``."""
    writer = df.write.mode("overwrite")
    if by:
        writer = writer.partitionBy(by)
    writer.parquet(f"{path}/{BATCH}={batch_id}")


def upsert_latest(
    batch: DataFrame, batch_id: int, store: str, key: str = "image_id", version: str = "ingested_at"
) -> None:
    """Add the latest version of each key in ``batch`` to the store."""
    write_batch(current_versions(batch, key, version), batch_id, store)


def read_store(
    spark: SparkSession, store: str, key: str = "image_id", version: str = "ingested_at"
) -> DataFrame:
    """The latest version of each key over all batches."""
    return current_versions(spark.read.parquet(store).drop(BATCH), key, version)
