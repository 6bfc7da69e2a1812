"""Weibull accelerated-failure-time (AFT) survival regression on right-censored lifetimes.

Model: ``ln T = b + b1 x1 + ... + s e`` with ``e`` standard minimum extreme value and
``s > 0``.  ``censor`` = 1.0 means the event was observed at ``duration``; 0.0 means the subject
was still alive then.  MLlib's ``AFTSurvivalRegression`` maximises the log-likelihood
``L = sum censor * (z - ln s) - exp(z)``, ``z = (ln duration - b - b.x) / s``, with L-BFGS; each
evaluation of L and its gradient is one distributed aggregation, and only the few parameters
live on the driver.

Scoring: ``prediction = exp(b + b.x)`` is the fitted Weibull scale - the 63.2nd percentile of
the lifetime, neither its mean nor its median - and the quantile at probability ``p`` is
``prediction * (-ln(1 - p)) ** s``.

Validation keeps one bad record from failing the whole fit: a record enters the fit only when
its duration is positive, its event flag is 0.0 or 1.0 and it has exactly the expected number
of non-null covariates; every other record is listed with the first reason it fails.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import AFTSurvivalRegression, AFTSurvivalRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

QUANTILE_PROBABILITIES = (0.3, 0.6)


def features_usable(features: Column, width: int = 2) -> Column:
    return (
        features.isNotNull()
        & (F.size(features) == F.lit(width))
        & F.forall(features, lambda v: v.isNotNull())
    )


def reject_reason(df: DataFrame, width: int = 2) -> Column:
    """First reason a lifetime record cannot enter the fit, or null."""
    d, c = F.col("duration"), F.col("censor")
    return (
        F.when(d.isNull(), F.lit("duration_missing"))
        .when(~(d > 0), F.lit("duration_not_positive"))
        .when(c.isNull() | ~c.isin(0.0, 1.0), F.lit("censor_invalid"))
        .when(~features_usable(F.col("features"), width), F.lit("features_invalid"))
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """Exact repeated records count once (copies share record_id)."""
    return records.dropDuplicates(["record_id"])


def feature_names(width: int) -> list[str]:
    return [f"x{i + 1}" for i in range(width)]


def survival_table(records: DataFrame, width: int = 2) -> DataFrame:
    """(record_id, duration, censor, x1, x2, ...) for every valid distinct record."""
    xs = [F.col("features")[i].alias(n) for i, n in enumerate(feature_names(width))]
    return (
        distinct_records(records)
        .where(reject_reason(records, width).isNull())
        .select("record_id", "duration", "censor", *xs)
    )


def survival_rejects(records: DataFrame, width: int = 2) -> DataFrame:
    """(record_id, reason) for every distinct record that cannot enter the fit."""
    return (
        distinct_records(records)
        .select("record_id", reject_reason(records, width).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def scorable_records(records: DataFrame, width: int = 2) -> DataFrame:
    """Distinct records with usable covariates, whatever their duration and event flag."""
    xs = [F.col("features")[i].alias(n) for i, n in enumerate(feature_names(width))]
    return (
        distinct_records(records)
        .where(features_usable(F.col("features"), width))
        .select("record_id", *xs)
    )


@dataclass(frozen=True)
class AFTFit:
    intercept: float
    coefficients: tuple[float, ...]
    scale: float
    names: tuple[str, ...]
    model: AFTSurvivalRegressionModel


def aft_fit(
    table: DataFrame,
    features: Sequence[str] = ("x1", "x2"),
    max_iter: int = 100,
    tol: float = 1e-6,
    aggregation_depth: int = 2,
    quantiles: Sequence[float] = QUANTILE_PROBABILITIES,
) -> AFTFit:
    """Fit the Weibull AFT model by maximum likelihood on a ``survival_table``."""
    data = table.select(
        F.col("duration").alias("label"),
        F.col("censor"),
        array_to_vector(F.array(*[F.col(c).cast("double") for c in features])).alias("features"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = AFTSurvivalRegression(
            labelCol="label", censorCol="censor", featuresCol="features", fitIntercept=True,
            maxIter=max_iter, tol=tol, aggregationDepth=aggregation_depth,
            quantileProbabilities=list(quantiles), quantilesCol="quantiles",
        ).fit(data)
    finally:
        data.unpersist()
    return AFTFit(
        float(model.intercept), tuple(float(v) for v in model.coefficients), float(model.scale),
        tuple(features), model,
    )


def linear_predictor(fit: AFTFit) -> Column:
    lp = F.lit(fit.intercept)
    for name, beta in zip(fit.names, fit.coefficients):
        lp = lp + F.lit(beta) * F.col(name)
    return lp


def aft_parameters(spark: SparkSession, fit: AFTFit) -> DataFrame:
    """(term, estimate) for each coefficient, the intercept and the scale."""
    rows = [*zip(fit.names, fit.coefficients), ("intercept", fit.intercept), ("scale", fit.scale)]
    schema = StructType(
        [StructField("term", StringType(), False), StructField("estimate", DoubleType(), False)]
    )
    return spark.createDataFrame([(t, float(v)) for t, v in rows], schema)


def aft_predict(df: DataFrame, fit: AFTFit, keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """``keep`` columns plus prediction = exp(b + b.x), the fitted Weibull scale."""
    return df.select(*keep, F.exp(linear_predictor(fit)).alias("prediction"))


def quantile(prediction: Column, fit: AFTFit, p: float) -> Column:
    return prediction * F.lit(float((-math.log1p(-p)) ** fit.scale))


def aft_quantiles(
    df: DataFrame, fit: AFTFit, probabilities: Sequence[float] = QUANTILE_PROBABILITIES,
    keep: Sequence[str] = ("record_id",),
) -> DataFrame:
    """Long form: one row per record and probability with its fitted lifetime quantile."""
    pred = F.exp(linear_predictor(fit))
    pairs = F.array(
        *[F.struct(F.lit(float(p)).alias("probability"), quantile(pred, fit, p).alias("quantile"))
          for p in probabilities]
    )
    return df.select(*keep, F.inline(pairs))


def log_likelihood(table: DataFrame, fit: AFTFit) -> DataFrame:
    """One row: records, observed, censored and L at the fitted parameters."""
    z = (F.log(F.col("duration")) - linear_predictor(fit)) / F.lit(fit.scale)
    term = F.col("censor") * (z - F.lit(math.log(fit.scale))) - F.exp(z)
    return table.agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_if(F.col("censor") == 1.0).cast("bigint").alias("observed"),
        F.count_if(F.col("censor") == 0.0).cast("bigint").alias("censored"),
        F.coalesce(F.sum(term), F.lit(0.0)).cast("double").alias("loglik"),
    )


def aft_calibration(
    held_out: DataFrame, fit: AFTFit, probabilities: Sequence[float] = (0.3, 0.6)
) -> DataFrame:
    """Share of observed held-out events below each fitted quantile, beside the expected share.

    Censoring removes late events, so the share is not the probability itself.  The expected
    share sums, over all held-out records, the cumulative hazard up to the quantile or the
    record's own end, whichever comes first, and divides by the observed events.  Each
    probability has a row, also when nothing is held out.
    """
    scored = held_out.withColumn("_scale", F.exp(linear_predictor(fit)))
    levels = F.explode(F.array(*[F.lit(float(p)) for p in probabilities])).alias("probability")
    hazard = -F.log1p(-F.col("probability"))
    event = F.col("censor") == 1.0
    below = event & (F.col("duration") < F.col("_scale") * F.pow(hazard, F.lit(fit.scale)))
    reached = F.least(F.pow(F.col("duration") / F.col("_scale"), F.lit(1 / fit.scale)), hazard)
    observed = F.count_if(event)
    found = scored.select("*", levels).groupBy("probability").agg(
        F.count(F.lit(1)).cast("bigint").alias("held_out"),
        observed.cast("bigint").alias("observed"),
        F.when(observed > 0, F.count_if(below) / observed).alias("share"),
        F.when(observed > 0, F.sum(reached) / observed).alias("expected_share"),
    )
    wanted = held_out.sparkSession.createDataFrame([(float(p),) for p in probabilities], "probability double")
    return wanted.join(found, "probability", "left").fillna(0, ["held_out", "observed"])


def survival_curve(records: DataFrame, folder: str) -> DataFrame:
    """Kaplan-Meier estimate: (duration, at_risk, events, survival) for every event time.

    Exact repeated rows count once; covariates do not matter.  Durations are dealt to sorted
    ranges and written to ``folder``.  Running totals are built within each range and carried
    over from one range to the next, so no task sees all durations.
    """
    usable = (F.col("duration") > 0) & (F.col("duration") < float("inf")) & F.col("censor").isin(0.0, 1.0)
    times = (
        records.distinct().where(usable).groupBy("duration")
        .agg(F.count("*").alias("n"), F.count_if(F.col("censor") == 1.0).alias("events"))
    )
    times.repartitionByRange("duration").withColumn("part", F.spark_partition_id()).write.parquet(f"{folder}/times")
    times = records.sparkSession.read.parquet(f"{folder}/times")

    def carried(df: DataFrame, value: str, order: Column, parts: Column) -> DataFrame:
        """``df`` with ``total``: the sum of ``value`` over all rows up to this one in ``order``."""
        sums = df.groupBy("part").agg(F.sum(value).alias("of_part"))  # one row for each range
        before = Window.orderBy(parts).rowsBetween(Window.unboundedPreceding, -1)
        sums = sums.select("part", F.coalesce(F.sum("of_part").over(before), F.lit(0)).alias("before"))
        within = Window.partitionBy("part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        return df.join(F.broadcast(sums), "part").withColumn("total", F.sum(value).over(within) + F.col("before"))

    risk = carried(times, "n", F.desc("duration"), F.desc("part")).withColumnRenamed("total", "at_risk").drop("before")
    last = F.col("events") == F.col("at_risk")
    risk = risk.withColumn("log", F.when(last, 0.0).otherwise(F.log1p(-F.col("events") / F.col("at_risk"))))
    curve = carried(risk, "log", F.asc("duration"), F.asc("part"))
    # everyone still at risk can only have the event at the last time
    survival = F.when(last, 0.0).otherwise(F.exp("total"))
    return curve.where("events > 0").select("duration", "at_risk", "events", survival.alias("survival"))
