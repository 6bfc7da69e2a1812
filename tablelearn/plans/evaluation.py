"""Evaluation reports over the test delivery, driven by a deterministic stand-in classifier.

The stand-in (``functions.predictions``) predicts the true label for about 88% of images and a
wrong digit otherwise, from a hash of the image id, so every report below can be checked
exactly against plain SQL.  The same report operators take the output of a fitted model
(see ``plans.classifiers``).

Evaluated rows are the current test versions whose pixels are all usable, whatever their
label.  Scored rows are those whose label occurs among clean training labels; the others are
skipped (null, -1 or unseen labels).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.predictions import stand_in_prediction
from tablelearn.operators import evaluate as ev
from tablelearn.plans.images import STATUS_COLUMNS, clean_status, scorable_test
from tablelearn.plans.sql_common import CLEAN_BOTH, PIXELS_USABLE, STAND_IN, current, unit_hash


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct labels of clean training images (one row per class)."""
    return clean_status(spark, folder, "train").select("label").distinct()


def evaluated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """(image_id, label, is_scored, predicted_label) for every evaluated test row.

    Validation limits labels to the ten digits, so the class list has at most ten rows and is
    broadcast; test rows are never shuffled by label.
    """
    known = training_labels(spark, folder).withColumn("is_scored", F.lit(True))
    test = scorable_test(spark, folder).select("image_id", "label", "writer_id")
    joined = test.join(F.broadcast(known), on="label", how="left")
    is_scored = F.coalesce(F.col("is_scored"), F.lit(False))
    return joined.select(
        "image_id",
        "label",
        "writer_id",
        is_scored.alias("is_scored"),
        F.when(is_scored, stand_in_prediction(F.col("label"), F.col("image_id"))).alias(
            "predicted_label"
        ),
    )


def scored_rows(spark: SparkSession, folder: str) -> DataFrame:
    return evaluated_rows(spark, folder).where("is_scored").select(
        "image_id", "label", "predicted_label"
    )


def label_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return ev.label_pairs(scored_rows(spark, folder))


def correct_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return ev.correct_predictions(scored_rows(spark, folder)).select("image_id", "label")


def accuracy_scored(spark: SparkSession, folder: str) -> DataFrame:
    return ev.accuracy_scored(scored_rows(spark, folder))


def evaluation_report(spark: SparkSession, folder: str) -> DataFrame:
    return ev.evaluation_counts(evaluated_rows(spark, folder), F.col("is_scored"))


def accuracy_input(spark: SparkSession, folder: str) -> DataFrame:
    return ev.accuracy_input(evaluation_report(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return ev.confusion_matrix(scored_rows(spark, folder), ev.DIGITS)


def confusion_long(spark: SparkSession, folder: str) -> DataFrame:
    return ev.confusion_long(scored_rows(spark, folder))


def writer_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy per writer (null writer as its own group): scored, correct, accuracy.

    Shows whether errors concentrate on some writers.  The grouping aggregates partially in
    each task, so a writer who wrote a large share of the scans adds no skew to the shuffle.
    """
    scored = evaluated_rows(spark, folder).where("is_scored")
    return ev.accuracy_by(scored, "writer_id")


def accuracy_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Each digit's held-out accuracy with a 95% interval, as scans of one writer are alike."""
    clean = clean_status(spark, folder, "test", STATUS_COLUMNS + ("writer_id",))
    correct = stand_in_prediction(F.col("label"), F.col("image_id")) == F.col("label")
    return ev.accuracy_intervals(clean.select("label", "writer_id", correct.alias("correct")), "writer_id")


# -- reference SQL (DuckDB dialect), read by tests ---------------------------------------

_SCORED = f"""
known AS (SELECT DISTINCT label FROM ({CLEAN_BOTH}) WHERE split = 'train'),
evaluated AS (
  SELECT image_id, label, writer_id, label IN (SELECT label FROM known) AS is_scored
  FROM {current('digit_test')} WHERE {PIXELS_USABLE}),
scored AS (
  SELECT image_id, label, writer_id, {STAND_IN} AS predicted_label
  FROM evaluated WHERE is_scored)"""

LABEL_PAIRS_SQL = f"WITH {_SCORED} SELECT image_id, label, predicted_label FROM scored"

CORRECT_PREDICTIONS_SQL = (
    f"WITH {_SCORED} SELECT image_id, label FROM scored WHERE predicted_label = label"
)

ACCURACY_SCORED_SQL = f"""WITH {_SCORED}
SELECT count(*)::BIGINT AS scored,
       count(*) FILTER (WHERE predicted_label = label)::BIGINT AS correct,
       CASE WHEN count(*) > 0
            THEN 100.0 * count(*) FILTER (WHERE predicted_label = label) / count(*) END AS accuracy
FROM scored"""

EVALUATION_REPORT_SQL = f"""WITH {_SCORED},
c AS (
  SELECT (SELECT count(*) FROM evaluated) AS evaluated,
         (SELECT count(*) FROM scored) AS scored,
         (SELECT count(*) FROM scored WHERE predicted_label = label) AS correct)
SELECT evaluated::BIGINT AS evaluated, (evaluated - scored)::BIGINT AS skipped,
       scored::BIGINT AS scored, correct::BIGINT AS correct,
       CASE WHEN scored > 0 THEN 100.0 * correct / scored END AS accuracy_scored,
       CASE WHEN evaluated > 0 THEN 100.0 * correct / evaluated END AS accuracy_input
FROM c"""

ACCURACY_INPUT_SQL = f"""WITH {_SCORED},
c AS (
  SELECT (SELECT count(*) FROM evaluated) AS evaluated,
         (SELECT count(*) FROM scored WHERE predicted_label = label) AS correct)
SELECT evaluated::BIGINT AS evaluated, correct::BIGINT AS correct,
       CASE WHEN evaluated > 0 THEN 100.0 * correct / evaluated END AS accuracy
FROM c"""

CONFUSION_LONG_SQL = f"""WITH {_SCORED}
SELECT label, predicted_label, count(*)::BIGINT AS n FROM scored
GROUP BY label, predicted_label"""

WRITER_ACCURACY_SQL = f"""WITH {_SCORED}
SELECT writer_id, count(*)::BIGINT AS scored,
       count(*) FILTER (WHERE predicted_label = label)::BIGINT AS correct,
       100.0 * count(*) FILTER (WHERE predicted_label = label) / count(*) AS accuracy
FROM scored GROUP BY writer_id"""

CONFUSION_MATRIX_SQL = f"""WITH {_SCORED}
SELECT label, {", ".join(f"count(*) FILTER (WHERE predicted_label = {d})::BIGINT AS pred_{d}" for d in range(10))}
FROM scored GROUP BY label ORDER BY label"""

_DRAWN = unit_hash("CAST(r AS VARCHAR)", "coalesce(CAST(writer_id AS VARCHAR), 'null')")

ACCURACY_INTERVAL_SQL = f"""
WITH scored AS (
  SELECT label, writer_id, {STAND_IN} = label AS correct
  FROM {current('digit_test')} WHERE label BETWEEN 0 AND 9 AND {PIXELS_USABLE}),
reached AS (
  SELECT k, sum(exp(-1) / factorial(CAST(k AS INTEGER))) OVER (ORDER BY k) AS p FROM range(14) t(k)),
writers AS (
  SELECT writer_id, r, (SELECT count(*) FROM reached WHERE p <= u) AS times
  FROM (SELECT writer_id, r, {_DRAWN} AS u FROM (SELECT DISTINCT writer_id FROM scored), range(1, 1001) t(r))),
resampled AS (
  SELECT r, label, 100.0 * sum(times) FILTER (WHERE correct) / sum(times) AS accuracy
  FROM scored JOIN writers ON scored.writer_id IS NOT DISTINCT FROM writers.writer_id
  WHERE times > 0 GROUP BY r, label),
found AS (SELECT label, list_sort(list(coalesce(accuracy, 0))) AS a FROM resampled GROUP BY label)
SELECT label, count(*) AS scored, 100.0 * count(*) FILTER (WHERE correct) / count(*) AS accuracy,
       any_value(a[(len(a) * 25 + 999) // 1000]) AS lower, any_value(a[(len(a) * 975 + 999) // 1000]) AS upper
FROM scored LEFT JOIN found USING (label) GROUP BY label"""
