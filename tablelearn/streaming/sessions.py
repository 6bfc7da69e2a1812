"""Sessions of users, kept up to date while events arrive in any order.

Each micro-batch stores its events by day and works out anew what each user did on the days it
touches.  A session that runs over midnight is put together when the result is read, from one or
a few pieces a day.  So work and memory follow the days that a batch touches, a user with very
many events is many tasks' work, and no event is too late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.functions.days import utc_day
from tablelearn.sources.folder import table_path
from tablelearn.streaming.digits import job_folder
from tablelearn.streaming.sources import read_stream, run_to_end
from tablelearn.streaming.store import BATCH, write_batch

GAP = "30 minutes"


def as_utc(df: DataFrame, moment: str) -> Column:
    """A timestamp column as a moment in time; one without a zone is taken as UTC."""
    column = F.col(moment)
    if df.schema[moment].dataType.typeName() == "timestamp_ntz":
        column = F.from_utc_timestamp(column.cast("timestamp"), F.current_timezone())
    return column


def joined(pieces: DataFrame, gap: str, *within: str) -> DataFrame:
    """Pieces (``session_start``, ``session_end``, ``events``) of a user joined over gaps of at most ``gap``."""
    order = Window.partitionBy("user_id", *within).orderBy("session_start", "session_end")
    apart = F.col("session_start") > F.lag("session_end").over(order) + F.expr(f"INTERVAL {gap}")
    numbered = pieces.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("long")).withColumn("number", F.sum("apart").over(order))
    return numbered.groupBy("user_id", *within, "number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("events").alias("events")
    ).drop("number")


def user_sessions(
    spark: SparkSession, source: str, out: str, gap: str = GAP, max_files_per_trigger: int | None = None
) -> DataFrame:
    """``user_id``, ``session_start``, ``session_end`` and ``events`` over a stream of events.

    Events without a user or a time are left out, and those equal in id, user and time count once,
    also when they are delivered again.  ``out`` keeps the events, the pieces and the progress; a
    later run goes on from there, and a batch that was cut short is written again as a whole.
    """
    stream = read_stream(spark, source, max_files_per_trigger)
    events = stream.select("event_id", "user_id", as_utc(stream, "ts").alias("at")).where("user_id is not null and at is not null")

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.distinct().withColumn("day", utc_day(F.col("at"))), batch_id, f"{out}/events", by="day")
        stored = spark.read.schema(f"event_id long, user_id long, at timestamp, {BATCH} long, day date").parquet(f"{out}/events")
        days = [r[0] for r in stored.where(F.col(BATCH) == batch_id).select("day").distinct().collect()]  # calendar days
        seen = stored.where((F.col(BATCH) <= batch_id) & F.col("day").isin(days)).select("event_id", "user_id", "at", "day").distinct()
        single = seen.select("user_id", "day", F.col("at").alias("session_start"), F.col("at").alias("session_end"), F.lit(1).cast("long").alias("events"))
        write_batch(joined(single, gap, "day"), batch_id, f"{out}/pieces")

    query = (
        events.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    schema = f"user_id long, day date, session_start timestamp, session_end timestamp, events long, {BATCH} long"
    pieces = spark.read.schema(schema).parquet(f"{out}/pieces")
    latest = pieces.groupBy("day").agg(F.max(BATCH).alias(BATCH))  # one row for each calendar day
    return joined(pieces.join(F.broadcast(latest), ["day", BATCH]), gap)


def user_session_stream(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    return user_sessions(spark, table_path(folder, "events"), job_folder(spark, "user_session_stream", job))
