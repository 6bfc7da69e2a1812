"""Survival jobs: validate lifetimes, fit the Weibull AFT model, report and score."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.hashing import unit_hash
from tablelearn.operators import cox
from tablelearn.operators import survival as sv
from tablelearn.session import run_folder
from tablelearn.sources.folder import table_path
from tablelearn.sources.survival import read_survival_records


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_survival_records(spark, table_path(folder, "survival_records"))


def survival_table(spark: SparkSession, folder: str) -> DataFrame:
    """Valid distinct records as (record_id, duration, censor, x1, x2).

    The others are written to a quarantine table with the reason.
    """
    out = run_folder(spark, "survival_table")
    survival_rejects(spark, folder).write.parquet(f"{out}/quarantine")
    return sv.survival_table(records(spark, folder))


def survival_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """(record_id, reason) of every distinct record that cannot enter the fit."""
    return sv.survival_rejects(records(spark, folder))


def fitted(spark: SparkSession, folder: str) -> tuple[DataFrame, sv.AFTFit]:
    table = survival_table(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    return table, sv.aft_fit(table)


def aft_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Observed and expected shares of held-out events below the fitted quantiles."""
    table = sv.survival_table(records(spark, folder)).where(cox.finite("duration"))
    held = unit_hash("aft", "record_id") >= 0.8
    return sv.aft_calibration(table.where(held), sv.aft_fit(table.where(~held)))


def survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of subjects alive after each event time, as a yardstick for the Weibull fit."""
    return sv.survival_curve(records(spark, folder), run_folder(spark, "survival_curve"))


def survival_cox_job(spark: SparkSession, folder: str) -> DataFrame:
    """How each covariate changes the risk of the event, without assuming a distribution."""
    valid = sv.survival_table(records(spark, folder)).where(cox.finite("duration", "x1", "x2"))
    return cox.cox_table(spark, cox.cox_fit(valid))


def aft_parameters(spark: SparkSession, folder: str) -> DataFrame:
    table, fit = fitted(spark, folder)
    table.unpersist()
    return sv.aft_parameters(spark, fit)


def aft_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    table, fit = fitted(spark, folder)
    return sv.log_likelihood(table, fit)


def aft_predict(spark: SparkSession, folder: str) -> DataFrame:
    table, fit = fitted(spark, folder)
    return sv.aft_predict(table, fit)


def aft_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    table, fit = fitted(spark, folder)
    return sv.aft_quantiles(table, fit)


def aft_score_all(spark: SparkSession, folder: str) -> DataFrame:
    """Scale for every record with usable covariates, whatever its duration or event flag."""
    table, fit = fitted(spark, folder)
    table.unpersist()
    return sv.aft_predict(sv.scorable_records(records(spark, folder)), fit)


def survival_aft_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, quarantine, fit, report and score; returns (record_id, prediction, q30, q60).

    The job folder holds ``valid``, ``rejects``, ``parameters``, ``likelihood`` (with the
    observed and censored counts) and ``scores``.
    """
    out = run_folder(spark, "survival_aft_job")
    raw = records(spark, folder)
    sv.survival_table(raw).write.mode("overwrite").parquet(f"{out}/valid")
    sv.survival_rejects(raw).write.mode("overwrite").parquet(f"{out}/rejects")
    table = spark.read.parquet(f"{out}/valid")
    fit = sv.aft_fit(table)
    sv.aft_parameters(spark, fit).write.mode("overwrite").parquet(f"{out}/parameters")
    sv.log_likelihood(table, fit).write.mode("overwrite").parquet(f"{out}/likelihood")
    pred = F.exp(sv.linear_predictor(fit))
    table.select(
        "record_id",
        pred.alias("prediction"),
        sv.quantile(pred, fit, 0.3).alias("q30"),
        sv.quantile(pred, fit, 0.6).alias("q60"),
    ).write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


# -- reference SQL (DuckDB dialect), read by tests ---------------------------------------

_REASONED = """
WITH d AS (SELECT DISTINCT ON (record_id) * FROM survival_records),
r AS (
  SELECT *,
    CASE WHEN duration IS NULL THEN 'duration_missing'
         WHEN NOT (duration > 0) THEN 'duration_not_positive'
         WHEN censor IS NULL OR censor NOT IN (0.0, 1.0) THEN 'censor_invalid'
         WHEN features IS NULL OR len(features) <> 2
              OR features[1] IS NULL OR features[2] IS NULL THEN 'features_invalid'
    END AS reason
  FROM d)"""

SURVIVAL_TABLE_SQL = _REASONED + """
SELECT record_id, duration, censor, features[1] AS x1, features[2] AS x2
FROM r WHERE reason IS NULL"""

SURVIVAL_REJECTS_SQL = _REASONED + """
SELECT record_id, reason FROM r WHERE reason IS NOT NULL"""

SURVIVAL_CURVE_SQL = """
WITH d AS (
  SELECT DISTINCT * FROM survival_records
  WHERE duration > 0 AND isfinite(duration) AND censor IN (0.0, 1.0)),
t AS (
  SELECT duration, count(*) AS n, count(*) FILTER (WHERE censor = 1.0) AS events
  FROM d GROUP BY duration),
r AS (SELECT duration, events, sum(n) OVER (ORDER BY duration DESC) AS at_risk FROM t),
s AS (SELECT *, product(1 - events / at_risk) OVER (ORDER BY duration) AS survival FROM r)
SELECT duration, CAST(at_risk AS BIGINT) AS at_risk, events, survival FROM s WHERE events > 0"""
