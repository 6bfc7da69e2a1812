"""Cox regression: how covariates change the risk of an event, whatever the lifetimes' distribution.

At each event time the model asks who of those still at risk has the event.  The log-likelihood
is concave, so Newton's method finds its maximum; tied events share their time by Efron's rule.

Every event time needs sums over all records that last at least as long.  The records are sorted
into ranges of durations once.  A step then adds up each range, carries the totals over to the
ranges below on the driver (three rows for each range), and evaluates all ranges at once.  Records
with equal durations may lie in several ranges, so a common time of censoring is no hot spot.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.session import stored

#: Events that are evaluated at once.
BLOCK = 500_000
MAX_STEPS = 50


def finite(*columns: str) -> F.Column:
    """Whether all columns hold numbers, none of them infinite or NaN."""
    kept = F.lit(True)
    for c in columns:
        kept = kept & F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    return kept


def moments(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """For each row its weight, weighted covariates and their weighted products, side by side."""
    products = (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
    return np.hstack([np.ones((len(x), 1)), x, products]) * weight[:, None]


def likelihood(risk: np.ndarray, tied: np.ndarray, events: np.ndarray, width: int) -> np.ndarray:
    """What the events subtract from the log-likelihood, its gradient and its negated Hessian.

    Row by row of event times: ``risk`` and ``tied`` are the moments of those at risk and of the
    ``events`` records with an event.  Of d tied events, number j sees j/d of them gone.
    """
    last = np.cumsum(events)
    total = np.zeros(1 + width + width * width)
    for start in range(0, int(last[-1]) if len(last) else 0, BLOCK):
        number = np.arange(start, min(start + BLOCK, last[-1]))
        time = np.searchsorted(last, number, side="right")
        gone = (number - (last[time] - events[time])) / events[time]
        left = risk[time] - gone[:, None] * tied[time]
        mean = left[:, 1:] / left[:, :1]
        first = mean[:, :width]
        spread = mean[:, width:] - (first[:, :, None] * first[:, None, :]).reshape(len(first), -1)
        total += np.concatenate([[np.log(left[:, 0]).sum()], first.sum(axis=0), spread.sum(axis=0)])
    return total


def by_time(durations: np.ndarray, censor: np.ndarray, x: np.ndarray, beta: np.ndarray):
    """Distinct durations (ascending), moments of all records and of events at each, events at each."""
    order = np.argsort(durations, kind="stable")
    durations, event, x = durations[order], censor[order] == 1.0, x[order]
    at = np.flatnonzero(np.append(True, durations[1:] != durations[:-1]))
    own = moments(x, np.exp(x @ beta))
    return durations[at], np.add.reduceat(own, at), np.add.reduceat(own * event[:, None], at), np.add.reduceat(event.astype(np.int64), at)


@dataclass(frozen=True)
class CoxFit:
    names: tuple[str, ...]
    estimates: np.ndarray
    std_errors: np.ndarray


def cox_fit(table: DataFrame, features: Sequence[str] = ("x1", "x2")) -> CoxFit | None:
    """Maximise the partial likelihood over ``duration``, ``censor`` (1.0: event) and ``features``.

    None if there is no single finite maximum: no events, covariates that do not vary or depend on
    each other, or one whose order predicts the events perfectly.
    """
    width = len(features)
    scale = table.agg(*[f(c) for c in features for f in (F.avg, F.stddev_pop)]).first()
    centre, spread = np.array(scale[::2], object), np.array(scale[1::2], object)
    if None in centre or not all(s > 0 and np.isfinite(s) for s in spread):
        return None
    centre, spread = centre.astype(float), spread.astype(float)
    standard = [((F.col(c) - float(m)) / float(s)).alias(f"z{i}") for i, (c, m, s) in enumerate(zip(features, centre, spread))]
    dealt = table.select("duration", "censor", *standard).repartitionByRange("duration", F.xxhash64(*[f"z{i}" for i in range(width)]))
    ranges = stored(dealt.withColumn("part", F.spark_partition_id())).persist(StorageLevel.MEMORY_AND_DISK)
    size = 1 + width + width * width
    columns = ["part", "duration", "events", *[f"a{i}" for i in range(size)], *[f"e{i}" for i in range(size)]]

    def frames_of(frames):
        whole = pd.concat(frames, ignore_index=True) if (frames := [f for f in frames if len(f)]) else None
        if whole is not None:
            x = whole[[f"z{i}" for i in range(width)]].to_numpy(float)
            yield int(whole["part"].iloc[0]), whole["duration"].to_numpy(), whole["censor"].to_numpy(), x

    def evaluate(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def edges(frames):
            """The first and last duration of a range, which others may share, and the sum between."""
            for part, *data in frames_of(frames):
                times, own, tied, events = by_time(*data, beta)
                rows = [[part, times[i], events[i], *own[i], *tied[i]] for i in sorted({0, len(times) - 1})]
                yield pd.DataFrame([*rows, [part, None, 0, *own[1:-1].sum(axis=0), *np.zeros(size)]], columns=columns)

        schema = ", ".join(["part int", "duration double", "events long", *[f"{c} double" for c in columns[3:]]])
        found = ranges.mapInPandas(edges, schema).toPandas()
        shared = found[found["duration"].notna()].groupby("duration", sort=True).sum(numeric_only=True)
        inner = found[found["duration"].isna()].set_index("part").sort_index()
        last = found.groupby("part")["duration"].max()
        own, between = shared[columns[3 : 3 + size]].to_numpy(), inner[columns[3 : 3 + size]].to_numpy()
        # at risk at a shared time: all records of its own and later shared times, and what lies between those
        later = np.cumsum(own[::-1], axis=0)[::-1]
        beyond = np.vstack([np.cumsum(between[::-1], axis=0)[::-1], np.zeros(size)])
        first_of = found.groupby("part")["duration"].min()[inner.index].to_numpy()
        first_above = np.searchsorted(first_of, shared.index.to_numpy(), side="left")
        total = likelihood(later + beyond[first_above], shared[columns[3 + size :]].to_numpy(), shared["events"].to_numpy(np.int64), width)
        above = {p: later[shared.index.get_loc(last[p])] + beyond[i + 1] for i, p in enumerate(inner.index)}

        def inside(frames):
            for part, *data in frames_of(frames):
                times, own, tied, events = (a[1:-1] for a in by_time(*data, beta))
                risk = np.cumsum(own[::-1], axis=0)[::-1] + above[part]
                x, event = data[2], data[1] == 1.0
                gain = np.concatenate([[(x[event] @ beta).sum()], x[event].sum(axis=0), np.zeros(width * width)])
                yield pd.DataFrame([likelihood(risk, tied, events, width) * ([-1] * (1 + width) + [1] * width**2) + gain], columns=columns[3 : 3 + size])

        parts = ranges.mapInPandas(inside, ", ".join(f"{c} double" for c in columns[3 : 3 + size])).toPandas().sum().to_numpy()
        parts += total * ([-1] * (1 + width) + [1] * width**2)
        return parts[0], parts[1 : 1 + width], parts[1 + width :].reshape(width, width)

    try:
        events = table.where("censor = 1.0").count()
        if not events:
            return None
        beta = np.zeros(width)
        value, slope, curve = evaluate(beta)
        for _ in range(MAX_STEPS):
            if np.linalg.eigvalsh(curve)[0] < 1e-9 * events:
                return None
            step = np.linalg.solve(curve, slope)
            if np.abs(step).max() < 1e-10:
                error = np.sqrt(np.diag(np.linalg.inv(curve)))
                return CoxFit(tuple(features), beta / spread, error / spread)
            while True:
                new = evaluate(beta + step)
                if new[0] >= value - 1e-10 * abs(value) or np.abs(step).max() < 1e-12:
                    break
                step = step / 2
            beta, (value, slope, curve) = beta + step, new
        return None
    finally:
        ranges.unpersist()


def cox_table(spark: SparkSession, fit: CoxFit | None) -> DataFrame:
    """``term``, ``estimate``, ``std_error`` and ``hazard_ratio``; no rows without a fit."""
    rows = [] if fit is None else [(n, float(b), float(e), float(np.exp(b))) for n, b, e in zip(fit.names, fit.estimates, fit.std_errors)]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, hazard_ratio double")
