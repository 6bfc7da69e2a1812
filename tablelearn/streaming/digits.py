"""Streaming jobs over digit-scan deliveries.

Every job reads a delivery folder as a stream (each new Parquet file is new input), keeps its
progress in a checkpoint folder, and can be stopped and restarted at any point:

* ``ingest_images``   - upserts current versions into a keyed store, quarantines invalid rows;
                         the clean table is the valid part of the store.
* ``score_images``    - scores each arriving version with a fixed saved model and keeps one
                         prediction per image for its current version.
* ``confusion_counts``- keeps the labels and predictions of current versions in a keyed store, so
                         a later version of an image replaces its earlier contribution.
* ``arrival_lateness`` and ``daily_accuracy`` - per capture-day counts over distinct versions,
                         however late and in whatever order they arrive.

The ``*_stream_*`` functions at the end run a job to completion over a folder of tables and
return its final table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.days import utc_day
from tablelearn.functions.predictions import stand_in_prediction
from tablelearn.functions.validation import VALID, image_verdict, label_is_digit, pixels_usable
from tablelearn.operators import classify as clf
from tablelearn.session import fixed_folder, run_folder
from tablelearn.sources.folder import table_path
from tablelearn.sources.images import pack_pixels, pixel_columns
from tablelearn.streaming.sources import read_stream, run_to_end
from tablelearn.streaming.store import BATCH, read_store, upsert_latest, write_batch

LATE_AFTER = "48 hours"


def _images(stream: DataFrame) -> DataFrame:
    return pack_pixels(stream, pixel_columns(stream.schema))


def ingest_images(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream ``source`` into ``out/store`` (current versions) and ``out/quarantine``.

    Returns the clean table: one row per image whose current version is valid.
    """
    stream = _images(read_stream(spark, source, max_files_per_trigger))

    def merge(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("verdict", image_verdict(F.col("label"), F.col("pixels")))
        invalid = tagged.where(F.col("verdict") != VALID).select(
            "image_id", "ingested_at", F.col("verdict").alias("reason"), "source_uri"
        )
        write_batch(invalid, batch_id, f"{out}/quarantine")
        upsert_latest(tagged, batch_id, f"{out}/store")

    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return clean_store(spark, out)


def clean_store(spark: SparkSession, out: str) -> DataFrame:
    return read_store(spark, f"{out}/store").where(F.col("verdict") == VALID).select(
        "image_id", "writer_id", "captured_at", "ingested_at", "label", "pixels"
    )


def score_images(
    spark: SparkSession, source: str, model: PipelineModel, out: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score each arriving version with ``model``; keep the prediction of the current version.

    Returns (image_id, ingested_at, predicted_label) for images whose current version has
    usable pixels.
    """
    stream = _images(read_stream(spark, source, max_files_per_trigger))
    scorer = clf.unlabeled_model(model)

    def merge(batch: DataFrame, batch_id: int) -> None:
        slim = batch.select("image_id", "ingested_at", "pixels")
        latest = slim.withColumn("usable", pixels_usable(F.col("pixels")))
        usable = latest.where("usable")
        scored = clf.score_unlabeled(scorer, usable, keep=["image_id", "ingested_at"]).select(
            "image_id", "ingested_at", "predicted_label", F.lit(True).alias("usable")
        )
        unusable = latest.where(~F.col("usable")).select(
            "image_id", "ingested_at", F.lit(None).cast("int").alias("predicted_label"),
            F.lit(False).alias("usable"),
        )
        upsert_latest(scored.unionByName(unusable), batch_id, f"{out}/store")

    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return read_store(spark, f"{out}/store").where("usable").select(
        "image_id", "ingested_at", "predicted_label"
    )


def confusion_counts(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Confusion counts of the stand-in classifier over current versions of a test stream."""
    stream = _images(read_stream(spark, source, max_files_per_trigger))

    def merge(batch: DataFrame, batch_id: int) -> None:
        counted = pixels_usable(F.col("pixels")) & label_is_digit(F.col("label"))
        slim = batch.select(
            "image_id", "ingested_at", "label", counted.alias("counted"),
            stand_in_prediction(F.col("label"), F.col("image_id")).alias("predicted_label"),
        )
        upsert_latest(slim, batch_id, f"{out}/store")

    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return (
        read_store(spark, f"{out}/store")
        .where("counted")
        .groupBy("label", "predicted_label")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


def _count_by_day(spark: SparkSession, versions: DataFrame, flags: list[str], out: str) -> DataFrame:
    """Per capture day, how many distinct versions have each flag.

    ``versions`` streams image_id, ingested_at, capture_day and the flags.  Copies share their
    capture day, so a batch is compared only with earlier batches' versions of its own days;
    what is new adds to that batch's counts.  A replayed batch repeats the same comparison.
    """
    key = ["capture_day", "image_id", "ingested_at"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.dropDuplicates(key), batch_id, f"{out}/versions", by="capture_day")
        stored = spark.read.schema(f"{BATCH} bigint, " + layout).parquet(f"{out}/versions")
        new = stored.where(F.col(BATCH) == batch_id)
        days = [r[0] for r in new.select("capture_day").distinct().collect()]  # calendar days
        old = stored.where((F.col(BATCH) < batch_id) & F.col("capture_day").isin(days))
        counts = new.join(old, key, "left_anti").groupBy("capture_day").agg(
            *[F.count_if(f).cast("bigint").alias(f) for f in flags]
        )
        write_batch(counts, batch_id, f"{out}/counts")

    layout = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in versions.schema)
    query = (
        versions.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    counts = spark.read.parquet(f"{out}/counts")
    return counts.groupBy("capture_day").agg(*[F.sum(f).cast("bigint").alias(f) for f in flags])


def is_late(after: str = LATE_AFTER) -> F.Column:
    return F.col("ingested_at") > F.col("captured_at") + F.expr(f"INTERVAL {after}")


def arrival_lateness(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """(capture_day, on_time, late) over distinct versions of a delivery stream."""
    versions = read_stream(spark, source, max_files_per_trigger).select(
        "image_id", "ingested_at", utc_day(F.col("captured_at")).alias("capture_day"),
        (~is_late()).alias("on_time"), is_late().alias("late"),
    )
    return _count_by_day(spark, versions, ["on_time", "late"], out)


def daily_accuracy(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """(capture_day, scored, correct, accuracy) of the stand-in classifier, late rows dropped."""
    images = _images(read_stream(spark, source, max_files_per_trigger))
    scored = ~is_late() & pixels_usable(F.col("pixels")) & label_is_digit(F.col("label"))
    hit = stand_in_prediction(F.col("label"), F.col("image_id")) == F.col("label")
    versions = images.select(
        "image_id", "ingested_at", utc_day(F.col("captured_at")).alias("capture_day"),
        scored.alias("scored"), (scored & hit).alias("correct"),
    ).where("scored")
    counts = _count_by_day(spark, versions, ["scored", "correct"], out)
    return counts.select(
        "capture_day", "scored", "correct",
        (F.lit(100.0) * F.col("correct") / F.col("scored")).cast("double").alias("accuracy"),
    )


# -- whole-folder runs -------------------------------------------------------------------
# With ``job`` the progress is kept under that name, and a later run goes on from there.


def job_folder(spark: SparkSession, name: str, job: str | None) -> str:
    return fixed_folder(spark, f"{name}/{job}") if job else run_folder(spark, name)


def image_stream_ingest(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    return ingest_images(spark, table_path(folder, "digit_train"), job_folder(spark, "image_stream_ingest", job))


def image_stream_scoring(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    from tablelearn.plans.classifiers import load_saved_model

    model = load_saved_model(spark, folder)
    return score_images(
        spark, table_path(folder, "digit_test"), model, job_folder(spark, "image_stream_scoring", job)
    )


def stream_confusion_counts(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    return confusion_counts(
        spark, table_path(folder, "digit_test"), job_folder(spark, "stream_confusion_counts", job)
    )


def arrival_lateness_stream(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    return arrival_lateness(
        spark, table_path(folder, "digit_train"), job_folder(spark, "arrival_lateness_stream", job)
    )


def stream_daily_accuracy(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    return daily_accuracy(
        spark, table_path(folder, "digit_test"), job_folder(spark, "stream_daily_accuracy", job)
    )
