"""Dense groups of points against comparing every pair."""

from __future__ import annotations

import numpy as np
import pytest

from tablelearn.operators.density import density_clusters
from tablelearn.plans import points as plans

SCHEMA = "line_id long, x double, y double"


def plain(rows: list[tuple], radius: float, share: float) -> list[tuple]:
    spots = np.array([r[1:] for r in rows], float).reshape(-1, 2)
    far = np.sqrt(((spots[:, None] - spots) ** 2).sum(axis=2))
    dense = (far <= radius + 1e-9).sum(axis=1) >= share * len(rows) - 1e-9
    group, number = [None] * len(rows), 0
    for start in sorted(np.flatnonzero(dense), key=lambda i: tuple(spots[i])):
        if group[start] is None:
            todo = [start]
            while todo:
                i = todo.pop()
                if group[i] is None:
                    group[i] = number
                    todo += np.flatnonzero(dense & (far[i] <= radius + 1e-9)).tolist()
            number += 1
    for i in np.flatnonzero(~dense):
        near = [j for j in np.flatnonzero(dense) if far[i, j] <= radius + 1e-9]
        if near:
            least = min(far[i, j] for j in near)
            group[i] = group[min((j for j in near if far[i, j] <= least + 1e-9), key=lambda j: tuple(spots[j]))]
    return sorted((r[0], g, bool(d)) for r, g, d in zip(rows, group, dense))


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_job_equals_plain_groups(spark, request, name):
    folder = request.getfixturevalue(name)
    rows = [tuple(r) for r in plans.point_parse(spark, folder).collect()]
    got = sorted(map(tuple, plans.point_density_job(spark, folder).collect()))
    assert got == plain(rows, 2.05, 0.015) and len({g for _, g, _ in got}) > 2


def test_made_up_shapes(spark):
    rng = np.random.default_rng(5)
    ring = [(20 + 8 * np.cos(a), 8 * np.sin(a)) for a in np.linspace(0, 6.28, 120)]  # one group round another
    spots = ring + [(20.0, 0.0)] * 60 + rng.uniform(-10, 40, (60, 2)).tolist() + [(0.0, 2.0), (0.0, -2.0), (-0.0, 0.0)]
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(spots)]
    for radius, share in ((1.0, 0.012), (2.0, 0.02)):
        got = density_clusters(spark.createDataFrame([*rows, (999, None, 1.0)], SCHEMA), radius, share)
        assert sorted(map(tuple, got.collect())) == plain(rows, radius, share)
    assert density_clusters(spark.createDataFrame([], SCHEMA), 1.0, 0.1).collect() == []
