"""Streaming jobs: restart safety over several micro-batches, and agreement with batch jobs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from tablelearn.operators import images as img
from tablelearn.plans import evaluation, images, points
from tablelearn.sources.folder import table_path
from tablelearn.streaming import digits as ds
from tablelearn.streaming import points as ps

WIDTH = 784


def made_up_scans(n_images: int, seed: int = 5) -> list[tuple]:
    """Made-up scans for the test: versions, copies, late rows and invalid current versions."""
    rnd = random.Random(seed)
    base = dt.datetime(2025, 3, 1)
    rows = []
    for i in range(n_images):
        cap = base + dt.timedelta(hours=rnd.randint(0, 200))
        versions = 1 + (i % 4 == 0) + (i % 9 == 0)
        for v in range(versions):
            ing = cap + dt.timedelta(hours=rnd.choice([1, 5, 30, 60, 200]) + 300 * v)
            label = rnd.choice([0, 1, 2, 3, None, -1]) if i % 7 == 0 else rnd.randint(0, 9)
            pixels = [rnd.choice([0, 0, 0, 200]) for _ in range(WIDTH)]
            if i % 11 == 0 and v == versions - 1:
                pixels[5] = 300
            row = (i, i % 5, cap, ing, f"scan://s/{i}", label, *pixels)
            rows.append(row)
            if i % 6 == 0:
                rows.append(row)
    return rows


def write_deliveries(spark, rows: list[tuple], folder: str, parts: int) -> list[str]:
    """Write the rows as ``parts`` files in ingested_at order; returns the file folders."""
    cols = "image_id bigint, writer_id bigint, captured_at timestamp, ingested_at timestamp, source_uri string, label int, " + ", ".join(
        f"p{i} int" for i in range(WIDTH)
    )
    rows = sorted(rows, key=lambda r: r[3])
    step = (len(rows) + parts - 1) // parts
    chunks = [rows[i : i + step] for i in range(0, len(rows), step)]
    for k, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, cols).coalesce(1).write.mode("overwrite").parquet(f"{folder}/staging/{k}")
    return [f"{folder}/staging/{k}" for k in range(len(chunks))]


def move_in(spark, src: str, dst_folder: str, name: str) -> None:
    df = spark.read.parquet(src)
    df.coalesce(1).write.mode("append").parquet(dst_folder)


@pytest.fixture()
def deliveries(spark, scratch):
    rows = made_up_scans(120)
    return rows, write_deliveries(spark, rows, scratch, parts=4), scratch


def batch_clean(spark, folder: str):
    current = img.current_images(spark.read.parquet(folder).transform(lambda d: d))
    return current


def test_ingest_survives_restart_and_matches_batch(spark, deliveries):
    rows, parts, scratch = deliveries
    inbox = f"{scratch}/inbox"
    out = f"{scratch}/ingest"
    # first run sees two files, one per micro-batch; the restart sees the rest
    for p in parts[:2]:
        move_in(spark, p, inbox, p)
    ds.ingest_images(spark, inbox, out, max_files_per_trigger=1)
    for p in parts[2:]:
        move_in(spark, p, inbox, p)
    streamed = ds.ingest_images(spark, inbox, out, max_files_per_trigger=1)
    ds.ingest_images(spark, inbox, out)  # nothing new: no change
    from tablelearn.sources.images import pack_pixels

    batch = img.clean(img.current_images(pack_pixels(spark.read.parquet(inbox)))).select(
        "image_id", "writer_id", "captured_at", "ingested_at", "label", "pixels"
    )
    got = sorted(map(tuple, ds.clean_store(spark, out).collect()))
    assert got == sorted(map(tuple, batch.collect()))
    assert streamed.count() == len(got)


def test_counting_streams_match_batch(spark, deliveries):
    rows, parts, scratch = deliveries
    inbox = f"{scratch}/inbox2"
    for p in parts:
        move_in(spark, p, inbox, p)
    late = ds.arrival_lateness(spark, inbox, f"{scratch}/late", max_files_per_trigger=1)
    raw = spark.read.parquet(inbox).select("image_id", "captured_at", "ingested_at").distinct()
    want = raw.groupBy(F.to_date("captured_at").alias("capture_day")).agg(
        F.count_if(~ds.is_late()).alias("on_time"), F.count_if(ds.is_late()).alias("late")
    )
    assert sorted(map(tuple, late.collect())) == sorted(map(tuple, want.collect()))
    counts = ds.confusion_counts(spark, inbox, f"{scratch}/cc", max_files_per_trigger=1)
    from tablelearn.functions.predictions import stand_in_prediction
    from tablelearn.functions.validation import label_is_digit, pixels_usable
    from tablelearn.sources.images import pack_pixels

    cur = img.current_images(pack_pixels(spark.read.parquet(inbox)))
    want = (
        cur.where(pixels_usable(F.col("pixels")) & label_is_digit(F.col("label")))
        .select("label", stand_in_prediction(F.col("label"), F.col("image_id")).alias("predicted_label"))
        .groupBy("label", "predicted_label").count()
    )
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, want.collect()))


def test_stream_queries_equal_batch_queries(spark, sf001):
    assert sorted(map(tuple, ps.point_stream_parse(spark, sf001).collect())) == sorted(
        map(tuple, points.point_parse(spark, sf001).collect())
    )
    got = {r.probe_id: r.cluster_id for r in ps.probe_stream_assign(spark, sf001).collect()}
    want = {r.probe_id: r.cluster_id for r in points.kmeans_assign(spark, sf001).collect()}
    assert got == want
    acc = ds.stream_daily_accuracy(spark, sf001).collect()
    assert all(0 <= r.correct <= r.scored and r.scored > 0 for r in acc)


def test_point_stream_restart_is_exactly_once(spark, scratch, sf001):
    lines = spark.read.parquet(table_path(sf001, "point_lines"))
    inbox, out = f"{scratch}/lines", f"{scratch}/parse"
    lines.where("line_id <= 150").coalesce(1).write.mode("append").parquet(inbox)
    ps.parse_stream(spark, inbox, out)
    lines.where("line_id > 150").coalesce(1).write.mode("append").parquet(inbox)
    got, rejects = ps.parse_stream(spark, inbox, out)
    want = points.point_parse(spark, sf001)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got.count() + rejects.count() == lines.count()


@pytest.fixture()
def shuffled(spark, scratch):
    """Made-up scans in four files whose versions arrive in no order."""
    rows = made_up_scans(120)
    random.Random(3).shuffle(rows)
    columns = "image_id bigint, writer_id bigint, captured_at timestamp, ingested_at timestamp, source_uri string, label int, "
    columns += ", ".join(f"p{i} int" for i in range(WIDTH))
    for k in range(4):
        spark.createDataFrame(rows[k::4], columns).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    return f"{scratch}/in", scratch


def stopped_once(monkeypatch, module, at: int):
    """Make the ``at``-th batch write leave half its rows behind and fail, as a lost job would."""
    real, calls = module.write_batch, []

    def write(df, batch_id, path, by=None):
        calls.append(path)
        if len(calls) == at:
            real(df.limit(5), batch_id, path, by)
            raise RuntimeError("stopped")
        real(df, batch_id, path, by)

    monkeypatch.setattr(module, "write_batch", write)


@pytest.mark.parametrize("at", [2, 3, 5])
def test_counts_survive_disorder_and_a_stop(spark, shuffled, monkeypatch, at):
    inbox, scratch = shuffled
    stopped_once(monkeypatch, ds, at)
    for job, name in ((ds.arrival_lateness, "late"), (ds.daily_accuracy, "accuracy")):
        try:
            job(spark, inbox, f"{scratch}/{name}", max_files_per_trigger=1)
        except Exception as stop:
            assert "stopped" in str(stop)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        late = ds.arrival_lateness(spark, inbox, f"{scratch}/late", max_files_per_trigger=1).collect()
        accuracy = ds.daily_accuracy(spark, inbox, f"{scratch}/accuracy", max_files_per_trigger=1).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    from tablelearn.sources.images import pack_pixels

    versions = pack_pixels(spark.read.parquet(inbox)).dropDuplicates(["image_id", "ingested_at"])
    day = F.to_date("captured_at").alias("capture_day")
    want = versions.groupBy(day).agg(F.count_if(~ds.is_late()), F.count_if(ds.is_late()))
    assert sorted(map(tuple, late)) == sorted(map(tuple, want.collect()))
    usable = ds.pixels_usable(F.col("pixels")) & ds.label_is_digit(F.col("label")) & ~ds.is_late()
    hit = ds.stand_in_prediction(F.col("label"), F.col("image_id")) == F.col("label")
    want = versions.where(usable).groupBy(day).agg(F.count("*"), F.count_if(hit))
    assert sorted(tuple(r)[:3] for r in accuracy) == sorted(map(tuple, want.collect()))


def test_store_survives_disorder_and_a_stop(spark, shuffled, monkeypatch):
    from tablelearn.sources.images import pack_pixels
    from tablelearn.streaming import store

    inbox, scratch = shuffled
    stopped_once(monkeypatch, store, 3)
    with pytest.raises(Exception, match="stopped"):
        ds.ingest_images(spark, inbox, f"{scratch}/images", max_files_per_trigger=1)
    got = ds.ingest_images(spark, inbox, f"{scratch}/images", max_files_per_trigger=1)
    want = img.clean(img.current_images(pack_pixels(spark.read.parquet(inbox)))).select(got.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
