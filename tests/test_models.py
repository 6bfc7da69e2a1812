"""Classifier workflows: wiring, scoring laws, unlabeled scoring and save/load."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tablelearn.operators import classify as clf
from tablelearn.operators import evaluate as ev
from tablelearn.plans import classifiers as plans
from tablelearn.plans.images import prepare_images


@pytest.fixture(scope="module")
def prepared(spark, sf01):
    import tempfile

    return prepare_images(spark, sf01, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


@pytest.fixture(scope="module")
def tree_model(prepared):
    train, _ = plans.train_test(prepared, sampled=True)
    return clf.fit_workflow(train, clf.tree())


def test_score_laws(spark, prepared, tree_model):
    _, test = plans.train_test(prepared, sampled=True)
    vocab = clf.vocabulary(tree_model)
    rows = clf.score(tree_model, test).collect()
    assert rows
    for r in rows:
        assert abs(sum(r.probability) - 1.0) < 1e-9
        assert all(0.0 <= p <= 1.0 for p in r.probability)
        assert r.prediction == max(range(len(vocab)), key=lambda i: r.probability[i])
        assert r.predicted_label == int(vocab[r.prediction])
    hits = sum(r.label == r.predicted_label for r in rows)
    assert hits / len(rows) > 0.5


def test_vocabulary_is_frequency_then_text(spark, prepared, tree_model):
    train, _ = plans.train_test(prepared, sampled=True)
    counts = {r.label: r.n for r in train.groupBy("label").agg(F.count("*").alias("n")).collect()}
    want = sorted(counts, key=lambda lab: (-counts[lab], str(lab)))
    assert [int(v) for v in clf.vocabulary(tree_model)] == want


def test_unlabeled_scoring_keeps_every_row_and_agrees(spark, prepared, tree_model):
    _, test = plans.train_test(prepared, sampled=True)
    odd = test.limit(3).withColumn("label", F.lit(None).cast("int"))
    unseen = test.limit(2).withColumn("label", F.lit(-1)).withColumn("image_id", F.col("image_id") + 1)
    mixed = test.unionByName(odd.withColumn("image_id", F.col("image_id") + 2)).unionByName(unseen)
    assert clf.score_unlabeled(tree_model, mixed).count() == mixed.count()
    assert clf.score(tree_model, mixed).count() == test.count()
    a = {r.image_id: r.predicted_label for r in clf.score(tree_model, test).collect()}
    b = {r.image_id: r.predicted_label for r in clf.score_unlabeled(tree_model, test).collect()}
    assert a == b
    no_label = test.drop("label")
    assert clf.score_unlabeled(tree_model, no_label, keep=["image_id"]).count() == test.count()


def test_save_and_reload_give_identical_predictions(spark, prepared, tree_model, scratch):
    _, test = plans.train_test(prepared, sampled=True)
    path = f"{scratch}/model"
    tree_model.write().overwrite().save(path)
    tree_model.write().overwrite().save(path)  # a rerun overwrites
    again = PipelineModel.load(path)
    a = {r.image_id: r.predicted_label for r in clf.score(tree_model, test).collect()}
    b = {r.image_id: r.predicted_label for r in clf.score(again, test).collect()}
    assert a == b and clf.vocabulary(again) == clf.vocabulary(tree_model)


def test_small_networks_and_forest_fit(spark, prepared):
    train, test = plans.train_test(prepared, sampled=False)
    for spec in (clf.mlp(hidden_layers=(32,), max_iter=30), clf.mlp_binarized(hidden_layers=(32,), max_iter=50),
                 clf.forest(num_trees=5, max_depth=10)):
        model = clf.fit_workflow(train, spec)
        acc = ev.accuracy_scored(clf.score(model, test)).first()
        assert acc.scored == test.count()
        assert acc.accuracy > 50.0, spec


def test_binarizer_threshold_is_strict(spark):
    from tablelearn.operators.features import binarize_features

    df = spark.createDataFrame([([127, 128, 0, 255],)], "pixels array<int>")
    row = binarize_features(df, 127.5).first()
    assert row.bin_features == [0.0, 1.0, 0.0, 1.0] and row.lit == 2
    row = binarize_features(df, 128.0).first()
    assert row.bin_features == [0.0, 0.0, 0.0, 1.0]


def test_digit_job_reports(spark, sf01):
    report = plans.digit_job(spark, sf01, "tree")
    rows = report.confusion.collect()
    assert [r.label for r in rows] == sorted(r.label for r in rows)
    for r in rows:
        cells = [r[f"pred_{d}"] for d in range(10)]
        assert sum(cells) == r.scored and cells[r.label] == r.correct
    acc = report.accuracy.first()
    assert acc.scored == sum(r.scored for r in rows)
    assert acc.correct == sum(r.correct for r in rows)
    assert acc.accuracy_input <= acc.accuracy_scored
    counts = {r.split: r.rows for r in report.counts.collect()}
    # every clean test label occurs in training; scans without a usable label are offered and skipped
    assert counts["test"] == acc.scored
    assert acc.evaluated == acc.scored + acc.skipped and acc.skipped > 0


def test_digit_job_keeps_pixels_of_the_sample_only(spark, sf01):
    from tablelearn.plans.images import SAMPLE_FRACTION, image_quarantine
    from tablelearn.operators.sampling import key_sample_predicate

    report = plans.digit_job(spark, sf01, "tree")
    current = spark.read.parquet(f"{report.folder}/current")
    sampled = key_sample_predicate(F.col("split"), "image_id", SAMPLE_FRACTION)
    assert current.where(F.col("pixels").isNotNull() & ~sampled).isEmpty()
    want = image_quarantine(spark, sf01)
    assert want.count() > 0
    assert report.quarantine.exceptAll(want).isEmpty() and want.exceptAll(report.quarantine).isEmpty()


def test_confusion_matrix_has_a_column_for_every_prediction(spark):
    scored = spark.createDataFrame([(1, 12), (1, 1), (12, 12), (12, None)], "label int, predicted_label int")
    rows = [r.asDict() for r in ev.confusion_matrix(scored, with_totals=True).collect()]
    assert rows == [
        {"label": 1, "scored": 2, "correct": 1, "pred_1": 1, "pred_12": 1},
        {"label": 12, "scored": 2, "correct": 1, "pred_1": 0, "pred_12": 1},
    ]


def test_tree_passes_take_no_task_for_each_partition(spark):
    context = spark.sparkContext
    cores = context.defaultParallelism
    rows = spark.range(0, 400, 1, 4 * cores).select((F.col("id") % 2).cast("int").alias("label"), F.array("id", F.col("id") % 7).alias("pixels"))
    context.setJobGroup("tree passes", "")
    try:
        clf.fit_workflow(rows, clf.tree(max_depth=5))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    last = tracker.getJobInfo(max(tracker.getJobIdsForGroup("tree passes")))
    ran = [stage for stage in map(tracker.getStageInfo, last.stageIds) if stage and stage.numCompletedTasks]
    assert ran and max(stage.numTasks for stage in ran) <= cores
