"""Perceptron fits: gradient, minimum, spread over the cores, and a small problem."""

from __future__ import annotations

import numpy as np

from tablelearn.operators import classify as clf
from tablelearn.operators import perceptron
from tablelearn.operators.blocks import matrix_blocks


def test_gradient_matches_differences():
    rng = np.random.default_rng(1)
    sizes, rows, labels = [5, 4, 3], rng.normal(size=(7, 5)), rng.integers(0, 3, 7)
    weights = rng.normal(size=5 * 4 + 4 + 4 * 3 + 3)

    def loss(w):
        gradient = np.zeros(len(w))
        return perceptron.loss_and_gradient(perceptron.layer_views(w, sizes), labels, rows, perceptron.layer_views(gradient, sizes)), gradient

    steps = np.eye(len(weights)) * 1e-5
    want = [(loss(weights + s)[0] - loss(weights - s)[0]) / 2e-5 for s in steps]
    assert np.allclose(loss(weights)[1], want, atol=1e-6)


def test_minimum_of_a_narrow_valley():
    def valley(w):
        a, b = w
        return (1 - a) ** 2 + 100 * (b - a * a) ** 2, np.array([-2 * (1 - a) - 400 * a * (b - a * a), 200 * (b - a * a)])

    assert np.allclose(perceptron.minimise(valley, np.array([-1.2, 1.0]), 200, 1e-14), 1, atol=1e-4)


def test_small_blocks_are_multiplied_together():
    rows, labels = np.arange(46, dtype=np.uint8).reshape(23, 2), np.arange(23, dtype=np.int32)
    blocks = [(labels[at : at + 4], rows[at : at + 4]) for at in range(0, 23, 4)]
    found = list(perceptron.joined(blocks, 12))
    assert [len(part) for part, _ in found] == [12, 4, 4, 3]
    assert (np.concatenate([part for part, _ in found]) == labels).all()
    assert (np.concatenate([part for _, part in found]) == rows).all()
    assert not list(perceptron.joined([], 10))


def test_one_file_is_fitted_by_all_cores(spark):
    rows = [([float(i % 256), 0.5 if i == 3 else 7.0], i % 3) for i in range(2000)]
    blocks = matrix_blocks(spark.createDataFrame(rows, "pixels array<double>, label int").coalesce(1), "pixels", "label", 10)
    found = blocks.collect()
    assert min(len(part) for part in blocks.glom().collect()) > 0
    assert blocks.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted((*row, label) for labels, part in found for row, label in zip(part.tolist(), labels.tolist())) == sorted((*p, l) for p, l in rows)
    blocks.unpersist()


def test_network_learns_what_no_line_separates(spark):
    rows = [([float(a * 255), float(b * 255)], 3 if a != b else 8) for a in (0, 1) for b in (0, 1)] * 30
    df = spark.createDataFrame([*rows, ([0.0, 0.0], None)], "pixels array<double>, label int")
    model = clf.fit_workflow(df, clf.mlp_binarized(hidden_layers=(8,), max_iter=300))
    scored = clf.score(model, df, keep=["label"]).collect()
    assert len(scored) == len(rows) and all(r.label == r.predicted_label for r in scored)
