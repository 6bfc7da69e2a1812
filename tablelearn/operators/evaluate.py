"""Evaluation reports over scored rows: label pairs, accuracy and confusion counts.

Every report is one aggregation over (label, predicted_label) pairs: Spark computes partial
counts in each task and merges a handful of rows per task, so the reports cost one narrow
shuffle whatever the table size.  Labels and predictions compare as numbers of the same type,
never as text.

Two accuracies exist because evaluation can skip rows (null or unseen labels):

* ``accuracy_scored`` = 100 * correct / scored rows, skipped rows not counted;
* ``accuracy_input``  = 100 * correct / evaluated rows, skipped rows counted as wrong.

Each is a double in [0, 100], null when its divisor is 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.hashing import unit_hash

DIGITS = tuple(range(10))


def percent(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator as a double, null when the denominator is 0."""
    return F.when(denominator > 0, F.lit(100.0) * numerator / denominator).cast("double")


def label_pairs(
    scored: DataFrame, label: str = "label", predicted: str = "predicted_label",
    keep: Sequence[str] = ("image_id",),
) -> DataFrame:
    return scored.select(*keep, F.col(label), F.col(predicted))


def correct_predictions(
    scored: DataFrame, label: str = "label", predicted: str = "predicted_label"
) -> DataFrame:
    return scored.where(F.col(label) == F.col(predicted))


def accuracy_scored(
    scored: DataFrame, label: str = "label", predicted: str = "predicted_label"
) -> DataFrame:
    """One row: scored, correct, accuracy."""
    hit = F.col(label) == F.col(predicted)
    agg = scored.agg(
        F.count(F.lit(1)).alias("scored"), F.count_if(hit).alias("correct")
    )
    return agg.select(
        F.col("scored").cast("bigint"),
        F.col("correct").cast("bigint"),
        percent(F.col("correct"), F.col("scored")).alias("accuracy"),
    )


def accuracy_by(
    scored: DataFrame, group: str, label: str = "label", predicted: str = "predicted_label"
) -> DataFrame:
    """Per value of ``group``: scored, correct and accuracy (one partial-then-final aggregation)."""
    agg = scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col(label) == F.col(predicted)).alias("correct"),
    )
    return agg.select(
        F.col(group),
        F.col("scored").cast("bigint"),
        F.col("correct").cast("bigint"),
        percent(F.col("correct"), F.col("scored")).alias("accuracy"),
    )


def evaluation_counts(
    evaluated: DataFrame, is_scored: Column, label: str = "label",
    predicted: str = "predicted_label",
) -> DataFrame:
    """One row: evaluated, skipped, scored, correct and both accuracies.

    ``evaluated`` holds every row offered for evaluation, with ``is_scored`` true for the rows
    the model scored and ``predicted`` set on them.
    """
    hit = is_scored & (F.col(label) == F.col(predicted))
    agg = evaluated.agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.count_if(is_scored).alias("scored"),
        F.count_if(hit).alias("correct"),
    )
    return agg.select(
        F.col("evaluated").cast("bigint"),
        (F.col("evaluated") - F.col("scored")).cast("bigint").alias("skipped"),
        F.col("scored").cast("bigint"),
        F.col("correct").cast("bigint"),
        percent(F.col("correct"), F.col("scored")).alias("accuracy_scored"),
        percent(F.col("correct"), F.col("evaluated")).alias("accuracy_input"),
    )


def evaluation_totals(
    evaluated: DataFrame, scored: DataFrame, label: str = "label",
    predicted: str = "predicted_label",
) -> DataFrame:
    """The ``evaluation_counts`` row from the offered rows and the scored rows, without a join.

    ``scored`` must be the subset of ``evaluated`` that the model scored (for example the
    output of ``classify.score``, which drops unseen labels).
    """
    offered = evaluated.select(
        F.lit(1).alias("_offered"), F.lit(0).alias("_scored"), F.lit(0).alias("_correct")
    )
    kept = scored.select(
        F.lit(0).alias("_offered"),
        F.lit(1).alias("_scored"),
        (F.col(label) == F.col(predicted)).cast("int").alias("_correct"),
    )
    totals = offered.unionByName(kept).agg(
        F.coalesce(F.sum("_offered"), F.lit(0)).alias("evaluated"),
        F.coalesce(F.sum("_scored"), F.lit(0)).alias("scored"),
        F.coalesce(F.sum("_correct"), F.lit(0)).alias("correct"),
    )
    return totals.select(
        F.col("evaluated").cast("bigint"),
        (F.col("evaluated") - F.col("scored")).cast("bigint").alias("skipped"),
        F.col("scored").cast("bigint"),
        F.col("correct").cast("bigint"),
        percent(F.col("correct"), F.col("scored")).alias("accuracy_scored"),
        percent(F.col("correct"), F.col("evaluated")).alias("accuracy_input"),
    )


def accuracy_input(report: DataFrame) -> DataFrame:
    """evaluated, correct, accuracy_input from an ``evaluation_counts`` row."""
    return report.select(
        "evaluated", "correct", F.col("accuracy_input").alias("accuracy")
    )


def confusion_long(
    scored: DataFrame, label: str = "label", predicted: str = "predicted_label"
) -> DataFrame:
    """(label, predicted_label, n) for each pair that occurs; scales to any class count."""
    return scored.groupBy(label, predicted).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def confusion_matrix(
    scored: DataFrame, classes: Sequence[int] | None = None, label: str = "label",
    predicted: str = "predicted_label", with_totals: bool = False,
) -> DataFrame:
    """One row per true label, ordered by label, with ``pred_<c>`` counts (0 when none).

    ``classes`` are the columns, by default every predicted label that occurs; callers that know
    what the model can predict save the pass that looks them up.  A non-null prediction outside
    the given classes has no cell.  ``with_totals`` adds ``scored`` and ``correct`` per label.
    """
    if classes is None:
        found = scored.where(F.col(predicted).isNotNull()).select(predicted).distinct()
        classes = sorted(row[0] for row in found.collect())  # one row per class of the model
    cells = [
        F.count_if(F.col(predicted) == F.lit(c)).cast("bigint").alias(f"pred_{c}") for c in classes
    ]
    totals = []
    if with_totals:
        totals = [
            F.count(F.lit(1)).cast("bigint").alias("scored"),
            F.count_if(F.col(predicted) == F.col(label)).cast("bigint").alias("correct"),
        ]
    return scored.groupBy(label).agg(*totals, *cells).orderBy(label)


def poisson_count(u: Column) -> Column:
    """The least k for which a Poisson variable of mean 1 is at most k with a probability over ``u``."""
    reached, steps = 0.0, F.lit(0)
    for k in range(14):  # beyond, the probability is 1 to 32 bits
        reached += math.exp(-1) / math.factorial(k)
        steps = steps + (u >= F.lit(reached)).cast("int")
    return steps


def accuracy_intervals(scored: DataFrame, cluster: str, resamples: int = 1000) -> DataFrame:
    """``label``, ``scored``, ``accuracy`` and its 95% interval (``lower``, ``upper``), in percent.

    ``scored`` has ``label``, ``correct`` (boolean) and ``cluster``: rows of one cluster are alike
    and are resampled together (nulls are one cluster).  Every cluster counts a number of times in
    each resample that a hash of its id draws, so one pass makes all resamples, and reruns agree.
    """
    sums = [F.sum(c).alias(c) for c in ("scored", "correct")]
    by_label = scored.groupBy(cluster, "label").agg(F.count("*").alias("scored"), F.count_if("correct").alias("correct"))
    labels = by_label.groupBy(cluster).agg(F.collect_list(F.struct("label", "scored", "correct")).alias("labels"))
    name = F.coalesce(F.col(cluster).cast("string"), F.lit("null"))
    drawn = labels.select("labels", name.alias("name"), F.explode(F.sequence(F.lit(1), F.lit(resamples))).alias("r"))
    drawn = drawn.withColumn("times", poisson_count(unit_hash(F.col("r").cast("string"), "name"))).where("times > 0")
    drawn = drawn.select("r", "times", F.inline("labels"))
    drawn = drawn.groupBy("r", "label").agg(*[F.sum(F.col(c) * F.col("times")).alias(c) for c in ("scored", "correct")])
    share = F.lit(100.0) * F.col("correct") / F.col("scored")
    found = drawn.groupBy("label").agg(F.sort_array(F.collect_list(share)).alias("found"))  # one number a resample

    def least(per_mille: int) -> Column:
        return F.element_at("found", F.ceil(F.size("found") * per_mille / F.lit(1000)).cast("int"))

    total = by_label.groupBy("label").agg(*sums).select("label", "scored", share.alias("accuracy"))
    return total.join(found, "label", "left").select("label", "scored", "accuracy", least(25).alias("lower"), least(975).alias("upper"))
