"""Cox regression against a plain NumPy fit of the same likelihood."""

from __future__ import annotations

import numpy as np
import pytest

from tablelearn.operators.cox import cox_fit
from tablelearn.plans import survival as plans

SCHEMA = "duration double, censor double, x1 double, x2 double"


def plain(rows: np.ndarray, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The log-likelihood with Efron's ties, its gradient and negated Hessian, event by event."""
    t, c, x = rows[:, 0], rows[:, 1], rows[:, 2:]
    h = np.exp(x @ beta)
    value, slope, curve = 0.0, np.zeros(2), np.zeros((2, 2))
    for time in np.unique(t[c == 1]):
        tied, risk = (t == time) & (c == 1), t >= time
        d = tied.sum()
        value, slope = value + (x[tied] @ beta).sum(), slope + x[tied].sum(axis=0)
        for j in range(d):
            w = h * (risk - tied * (j / d))
            mean = w @ x / w.sum()
            value, slope = value - np.log(w.sum()), slope - mean
            curve += (x * w[:, None]).T @ x / w.sum() - np.outer(mean, mean)
    return value, slope, curve


def agrees(fit, rows: np.ndarray) -> None:
    _, slope, curve = plain(rows, fit.estimates)
    assert np.abs(slope).max() < 1e-6 * len(rows)
    assert np.allclose(fit.std_errors, np.sqrt(np.diag(np.linalg.inv(curve))), rtol=1e-6)


@pytest.mark.parametrize("split", [True, False])
def test_equals_plain_fit_with_ties(spark, split):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 2)) * [1, 30] + [5, -100]
    t = np.ceil(rng.exponential(np.exp(-0.5 * x[:, 0] + 0.01 * x[:, 1])) * 40)
    t[:150] = np.minimum(t[:150], 3)  # many records share one duration
    rows = np.column_stack([t, (rng.random(400) < 0.7).astype(float), x])
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, not split)
    try:
        agrees(cox_fit(spark.createDataFrame(rows.tolist(), SCHEMA)), rows)
    finally:
        spark.conf.set(setting, before)


def test_job_on_the_lifetimes(spark, sf001):
    table = plans.survival_table(spark, sf001).select("duration", "censor", "x1", "x2")
    found = {r["term"]: r for r in plans.survival_cox_job(spark, sf001).collect()}
    fit = cox_fit(table)
    agrees(fit, np.array(table.collect(), float))
    for name, b, e in zip(fit.names, fit.estimates, fit.std_errors):
        assert np.allclose([found[name][c] for c in ("estimate", "std_error", "hazard_ratio")], [b, e, np.exp(b)], rtol=1e-6)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1.0, 0.0, 1.0, 2.0), (2.0, 0.0, 3.0, 1.0), (3.0, 0.0, 0.0, 1.0)],  # no events
        [(float(i), 1.0, float(i % 3), 7.0) for i in range(9)],  # x2 does not vary
        [(float(i), 1.0, float(i % 3), 2.0 * (i % 3)) for i in range(9)],  # x2 follows from x1
        [(float(i), 1.0, float(-i), float(i % 2)) for i in range(9)],  # x1 tells the order of events
    ],
)
def test_no_single_maximum(spark, rows):
    assert cox_fit(spark.createDataFrame(rows, SCHEMA)) is None
