"""Streaming jobs over point files: parse with rejects, and assign probes to fixed centres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators import cluster as km
from tablelearn.operators import points as pts
from tablelearn.plans.points import K, MAX_ITER, point_parse
from tablelearn.session import run_folder
from tablelearn.sources.folder import table_path
from tablelearn.streaming.sources import read_stream, run_to_end
from tablelearn.streaming.store import write_batch


def parse_stream(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Append valid points to ``out/points`` and bad lines to ``out/rejects``, exactly once."""
    stream = read_stream(spark, source, max_files_per_trigger).select(
        F.col("line_id").cast("bigint"), F.col("line").cast("string")
    )

    def split(batch: DataFrame, batch_id: int) -> None:
        tagged = pts.tag_lines(batch).persist()
        try:
            points = tagged.where(F.col("reason").isNull()).select("line_id", "x", "y")
            write_batch(points, batch_id, f"{out}/points")
            write_batch(
                tagged.where(F.col("reason").isNotNull()).select("line_id", "line", "reason"),
                batch_id, f"{out}/rejects",
            )
        finally:
            tagged.unpersist()

    query = (
        stream.writeStream.foreachBatch(split)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return (
        spark.read.parquet(f"{out}/points").drop("batch_id"),
        spark.read.parquet(f"{out}/rejects").drop("batch_id"),
    )


def assign_stream(
    spark: SparkSession, source: str, fit: km.KMeansFit, out: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Assign streamed probe points to fixed centres; the file sink makes it exactly-once."""
    stream = read_stream(spark, source, max_files_per_trigger).select(
        F.col("probe_id").cast("bigint"), F.col("x").cast("double"), F.col("y").cast("double")
    )
    assigned = km.assign(stream, fit, keep=["probe_id"]).select("probe_id", "cluster_id")
    query = (
        assigned.writeStream.format("parquet")
        .option("path", f"{out}/assignments")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return spark.read.parquet(f"{out}/assignments")


def point_stream_parse(spark: SparkSession, folder: str) -> DataFrame:
    points, _ = parse_stream(spark, table_path(folder, "point_lines"), run_folder(spark, "point_stream_parse"))
    return points


def probe_stream_assign(spark: SparkSession, folder: str) -> DataFrame:
    fit = km.kmeans_fit(point_parse(spark, folder), ("x", "y"), k=K, max_iter=MAX_ITER)
    return assign_stream(
        spark, table_path(folder, "probe_points"), fit, run_folder(spark, "probe_stream_assign")
    )
