"""Cluster centres that follow a stream of points, older points counting less and less.

The stream's lines are numbered, and every thousand of them are one step of the centres, however
they are delivered.  The job stores the points and the centres after each step.  A delivery that
touches a step, be it late, repeated or the rest of an unfinished one, has this step and those
after it worked out again from the centres before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablelearn.operators.points import parse_points
from tablelearn.sources.folder import table_path
from tablelearn.streaming.digits import job_folder
from tablelearn.streaming.sources import read_stream, run_to_end
from tablelearn.streaming.store import BATCH, write_batch

STARTS = ((10.0, 10.0), (40.0, 10.0), (25.0, 40.0))
LINES = 1000
KEPT = 0.8
POINTS = f"line_id long, x double, y double, {BATCH} long"
CENTRES = "batch long, cluster_id int, x double, y double, weight double"


def moved(centres: np.ndarray, weights: np.ndarray, points: np.ndarray, kept: float) -> tuple[np.ndarray, np.ndarray]:
    """Centres and weights after one step with ``points``; equally near centres: the first."""
    nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    centres, weights = centres.copy(), weights * kept
    for i in np.unique(nearest):
        own = points[nearest == i]
        centres[i] = (weights[i] * centres[i] + len(own) * own.mean(axis=0)) / (weights[i] + len(own))
        weights[i] += len(own)
    return centres, weights


def steps(points: DataFrame, centres: np.ndarray, weights: np.ndarray, lines: int, kept: float) -> DataFrame:
    """Centres after each step of ``points`` (``line_id``, ``x``, ``y``), starting from the given ones.

    The points of a step are put together by all tasks.  The steps themselves depend on each
    other, so one task applies them in order; it holds a few steps at a time.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, heavy = centres, weights
        for frame in frames:
            rows = []
            for batch, x, y in zip(frame["batch"], frame["x"], frame["y"]):
                at, heavy = moved(at, heavy, np.column_stack([x, y]), kept)
                rows += [(batch, i, *at[i], heavy[i]) for i in range(len(at))]
            yield pd.DataFrame(rows, columns=["batch", "cluster_id", "x", "y", "weight"])

    batch = F.floor((F.col("line_id") - 1) / lines).alias("batch")
    # in line order, so that sums come out the same each time; a step has at most ``lines`` points
    found = points.groupBy(batch).agg(F.sort_array(F.collect_set(F.struct("line_id", "x", "y"))).alias("p"))
    return found.select("batch", "p.x", "p.y").repartition(1).sortWithinPartitions("batch").mapInPandas(run, CENTRES)


def follow_points(
    spark: SparkSession, source: str, out: str, starts: tuple[tuple[float, float], ...] = STARTS,
    lines: int = LINES, kept: float = KEPT, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """``batch``, ``cluster_id``, ``x``, ``y`` and ``weight`` of each centre after each step.

    A step is ``lines`` line numbers (``line_id``, from 1); one without well-formed points is left
    out.  Each point joins the nearest centre, weights shrink to ``kept`` of what they were, and a
    centre moves to the weighted mean of where it was and its new points.  ``out`` keeps points,
    centres and progress; a later run goes on from there, and a batch that was cut short is
    written again as a whole.
    """
    stream = read_stream(spark, source, max_files_per_trigger).select(F.col("line_id").cast("long"), F.col("line").cast("string"))

    def move(batch: DataFrame, batch_id: int) -> None:
        write_batch(parse_points(batch), batch_id, f"{out}/points")
        stored = spark.read.schema(POINTS).parquet(f"{out}/points").where(F.col(BATCH) <= batch_id)
        first = stored.where(F.col(BATCH) == batch_id).agg(F.floor((F.min("line_id") - 1) / lines)).first()[0]
        if first is None:
            return
        centres, weights = np.array(starts, float), np.zeros(len(starts))
        if batch_id:
            before = read_centres(spark, out, batch_id).where(F.col("batch") < first)
            last = before.groupBy("cluster_id").agg(F.max_by(F.struct("x", "y", "weight"), "batch").alias("c")).orderBy("cluster_id").collect()
            if last:  # one row for each centre
                centres, weights = np.array([[r.c.x, r.c.y] for r in last]), np.array([r.c.weight for r in last])
        write_batch(steps(stored.where(F.col("line_id") > first * lines), centres, weights, lines, kept), batch_id, f"{out}/centres")

    write_batch(spark.createDataFrame([], CENTRES), -1, f"{out}/centres")  # a table to read before any point comes
    query = (
        stream.writeStream.foreachBatch(move)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return read_centres(spark, out)


def read_centres(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The newest version of each step's centres, of those written ``before`` a micro-batch if given."""
    stored = spark.read.schema(f"{CENTRES}, {BATCH} long").parquet(f"{out}/centres")
    if before is not None:
        stored = stored.where(F.col(BATCH) < before)
    newest = F.max_by(F.struct("x", "y", "weight"), BATCH).alias("c")
    return stored.groupBy("batch", "cluster_id").agg(newest).select("batch", "cluster_id", "c.x", "c.y", "c.weight")


def point_kmeans_stream(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """Do the three groups of points move?  Centres after every thousand lines."""
    return follow_points(spark, table_path(folder, "point_lines"), job_folder(spark, "point_kmeans_stream", job))
