"""Weibull AFT: the fit is a stationary point of the stated likelihood; scores follow it."""

from __future__ import annotations

import math

import numpy as np

from tablelearn.operators import survival as sv
from tablelearn.plans import survival as plans


def loglik_and_grad(theta: np.ndarray, t: np.ndarray, c: np.ndarray, x: np.ndarray):
    b, b1, b2, log_s = theta
    s = math.exp(log_s)
    z = (np.log(t) - b - b1 * x[:, 0] - b2 * x[:, 1]) / s
    ll = float(np.sum(c * (z - math.log(s)) - np.exp(z)))
    dz = c - np.exp(z)  # dL/dz per row
    grad_b = -dz / s
    grad = np.array([grad_b.sum(), (grad_b * x[:, 0]).sum(), (grad_b * x[:, 1]).sum(),
                     np.sum(-c - dz * z)])  # last: dL/dlog(s)
    return ll, grad


def test_fit_is_stationary_and_likelihood_matches(spark, sf01):
    table = plans.survival_table(spark, sf01).cache()
    fit = sv.aft_fit(table)
    rows = table.collect()
    t = np.array([r.duration for r in rows])
    c = np.array([r.censor for r in rows])
    x = np.array([(r.x1, r.x2) for r in rows])
    theta = np.array([fit.intercept, *fit.coefficients, math.log(fit.scale)])
    ll, grad = loglik_and_grad(theta, t, c, x)
    assert np.all(np.abs(grad) < 1e-3 * len(rows))
    report = sv.log_likelihood(table, fit).first()
    assert report.records == len(rows)
    assert report.observed + report.censored == len(rows)
    assert abs(report.loglik - ll) < 1e-6 * abs(ll)


def test_predictions_and_quantiles(spark, sf01):
    table = plans.survival_table(spark, sf01)
    fit = sv.aft_fit(table)
    pred = {r.record_id: r.prediction for r in sv.aft_predict(table, fit).collect()}
    first = table.first()
    lam = math.exp(fit.intercept + fit.coefficients[0] * first.x1 + fit.coefficients[1] * first.x2)
    assert abs(pred[first.record_id] - lam) < 1e-9 * lam
    q = {}
    for r in sv.aft_quantiles(table, fit).collect():
        q.setdefault(r.record_id, {})[r.probability] = r.quantile
    for rid, by_p in q.items():
        assert by_p[0.3] < by_p[0.6] < pred[rid]
        want = pred[rid] * (-math.log(1 - 0.3)) ** fit.scale
        assert abs(by_p[0.3] - want) < 1e-9 * want


def test_rejects_and_scoring_coverage(spark, odd):
    records = plans.records(spark, odd)
    distinct = records.dropDuplicates(["record_id"]).count()
    valid = plans.survival_table(spark, odd).count()
    rejects = plans.survival_rejects(spark, odd).count()
    assert valid + rejects == distinct
    scored = plans.aft_score_all(spark, odd)
    assert scored.count() >= valid
    assert scored.select("record_id").distinct().count() == scored.count()


def test_all_censored_still_fits(spark):
    rows = [(i, 1.0 + i / 10, 0.0, [((i * 7) % 10) / 10 - 0.5, ((i * 3) % 10) / 10 - 0.5]) for i in range(40)]
    df = spark.createDataFrame(rows, "record_id bigint, duration double, censor double, features array<double>")
    fit = sv.aft_fit(sv.survival_table(df))
    assert fit.scale > 0


def test_calibration_has_a_row_for_each_probability(spark, sf001):
    table = plans.survival_table(spark, sf001)
    rows = sv.aft_calibration(table.where("false"), sv.aft_fit(table)).collect()
    assert sorted(map(tuple, rows)) == [(0.3, 0, 0, None, None), (0.6, 0, 0, None, None)]
