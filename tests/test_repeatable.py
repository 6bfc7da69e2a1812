"""Samples, merges, saved models and reports that must not depend on the run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tablelearn.operators.sampling import bernoulli_sample
from tablelearn.plans import classifiers, images, survival


def test_bernoulli_sample_ignores_partitioning(spark, scratch):
    rows = spark.range(20_000).withColumn("label", (F.col("id") % 10).cast("int"))
    kept = [
        {r.id for r in bernoulli_sample(spark, rows.repartition(n), 0.2, 7, f"{scratch}/{n}").collect()}
        for n in (4, 7)
    ]
    assert kept[0] == kept[1] and abs(len(kept[0]) - 4000) < 4 * (0.16 * 20_000) ** 0.5
    other = {r.id for r in bernoulli_sample(spark, rows, 0.2, 8, f"{scratch}/other").collect()}
    assert other != kept[0]


def test_upsert_merges_into_a_table(spark, scratch, sf001, odd):
    first = images.image_upsert(spark, sf001, f"{scratch}/table").count()
    both = images.image_upsert(spark, odd, f"{scratch}/table").count()
    assert images.image_upsert(spark, sf001, f"{scratch}/table").count() == both >= first


def test_jobs_count_skipped_scans_as_wrong(spark, sf01):
    report = classifiers.digit_job(spark, sf01, "tree").accuracy.first()
    assert report["skipped"] > 0
    assert report["accuracy_input"] < report["accuracy_scored"]


def test_models_and_predictions_of_two_folders_stay_apart(spark, sf001, sf01):
    one, two = (classifiers.digit_batch_scoring(spark, f) for f in (sf001, sf01))
    assert one.count() > 0 and two.count() > 0
    assert classifiers.saved_model_folder(spark, sf001) != classifiers.saved_model_folder(spark, sf01)


def test_calibration_is_close_on_right_model(spark, sf01):
    rows = survival.aft_calibration(spark, sf01).orderBy("probability").collect()
    assert [r["probability"] for r in rows] == [0.3, 0.6]
    for r in rows:
        assert 0 < r["observed"] <= r["held_out"]
        assert abs(r["share"] - r["expected_share"]) < 4 * (0.25 / r["observed"]) ** 0.5


def test_deliveries_through_one_folder_all_stay(spark, scratch, sf001):
    delivered = spark.read.parquet(f"{sf001}/digit_train.parquet")
    want = {r["image_id"]: r["at"] for r in delivered.groupBy("image_id").agg(F.max("ingested_at").alias("at")).collect()}
    half = F.pmod(F.xxhash64("image_id", "ingested_at"), F.lit(2))
    for part in (0, 1, 1, 0):
        delivered.where(half == part).write.mode("overwrite").parquet(f"{scratch}/in/digit_train.parquet")
        merged = images.image_upsert(spark, f"{scratch}/in", f"{scratch}/table")
    assert {r["image_id"]: r["ingested_at"] for r in merged.select("image_id", "ingested_at").collect()} == want
