"""Multilayer perceptrons (sigmoid layers, softmax output) fitted by L-BFGS on all rows.

Each evaluation is one pass: tasks multiply whole blocks of rows with the weights, and only their
summed gradients are added up on the way to the driver, which holds nothing but weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark import RDD

from tablelearn.operators.blocks import tree_sum

#: Steps whose change of slope the search direction is made from, and losses that progress is measured over.
MEMORY, LOSSES = 10, 20
#: Sufficient decrease of the loss and of its slope along the search direction.
DECREASE, FLATTER = 1e-4, 0.9
TRIES = 10
#: Rows that are multiplied at once, if there are as many: small products spend much of their time on adding up gradients.
ROWS_AT_ONCE = 2048


def layer_views(weights: np.ndarray, sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The (matrix, bias) of each layer as views of the flat ``weights``, in MLlib's order."""
    views, at = [], 0
    for n_in, n_out in zip(sizes, sizes[1:]):
        end = at + n_in * n_out
        views.append((weights[at:end].reshape(n_in, n_out), weights[end : end + n_out]))
        at = end + n_out
    return views


def loss_and_gradient(layers: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rows: np.ndarray, gradient: list[tuple[np.ndarray, np.ndarray]]) -> float:
    """Summed cross entropy of ``rows``; their gradient is added to ``gradient``."""
    outputs = [rows.astype(layers[0][0].dtype)]
    for matrix, bias in layers[:-1]:
        output = outputs[-1] @ matrix
        output += bias
        output *= 0.5
        np.tanh(output, out=output)
        output *= 0.5
        output += 0.5
        outputs.append(output)
    matrix, bias = layers[-1]
    scores = (outputs[-1] @ matrix + bias).astype(float)
    scores -= scores.max(axis=1, keepdims=True)
    shares, own = np.exp(scores), (np.arange(len(labels)), labels)
    total = shares.sum(axis=1)
    loss = float((np.log(total) - scores[own]).sum())
    shares /= total[:, None]
    shares[own] -= 1
    delta = shares.astype(matrix.dtype)
    for i in range(len(layers) - 1, -1, -1):
        gradient[i][0][...] += outputs[i].T @ delta
        gradient[i][1][...] += delta.sum(axis=0)
        if i:
            delta = delta @ layers[i][0].T
            delta *= outputs[i]
            delta *= 1 - outputs[i]
    return loss


def joined(blocks: Iterable[tuple[np.ndarray, np.ndarray]], rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``blocks`` (labels, matrix) put together until each has at least ``rows`` rows; those left at the end stay as they are."""
    held, n = [], 0
    for block in blocks:
        held, n = [*held, block], n + len(block[0])
        if n >= rows:
            yield tuple(map(np.concatenate, zip(*held)))
            held, n = [], 0
    yield from held


def mean_loss(blocks: RDD, sizes: list[int]) -> Callable[[np.ndarray], tuple[float, np.ndarray]]:
    """A function from weights to the mean loss over ``blocks`` (labels, matrix) and its gradient."""
    context = blocks.context

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sent = context.broadcast(weights.astype(np.float32))

        def add_up(part):
            layers, total = layer_views(sent.value, sizes), np.zeros(len(sent.value))
            gradient, loss, n = layer_views(total, sizes), 0.0, 0
            for labels, rows in joined(part, ROWS_AT_ONCE):
                loss, n = loss + loss_and_gradient(layers, labels, rows, gradient), n + len(labels)
            yield loss, n, total.astype(np.float32)

        loss, n, gradient = tree_sum(blocks.mapPartitions(add_up))
        sent.destroy()
        return loss / n, gradient.astype(float) / n

    return evaluate


def _between(low: tuple, high: tuple) -> float:
    """The least point of the cubic through two (step, loss, slope), away from both ends."""
    (a, fa, da), (b, fb, db) = low[:3], high[:3]
    first = da + db - 3 * (fa - fb) / (a - b)
    root = first * first - da * db
    step = (a + b) / 2
    if root >= 0 and db - da + 2 * root**0.5:
        step = b - (b - a) * (db + root**0.5 - first) / (db - da + 2 * root**0.5)
    ends = sorted((a + 0.1 * (b - a), a + 0.9 * (b - a)))
    return min(max(step, ends[0]), ends[1])


def line_search(at: Callable[[float], tuple], loss: float, slope: float, step: float) -> tuple | None:
    """A (step, loss, slope, ...) of ``at`` that meets the strong Wolfe conditions; None if there is none in reach."""
    low, high = (0.0, loss, slope), None
    for turn in range(2 * TRIES):
        found = at(step)
        if not np.isfinite(found[1]):
            step /= 2
            continue
        if found[1] > loss + DECREASE * step * slope or (found[1] >= low[1] and low[0]):
            high = found
        elif abs(found[2]) <= FLATTER * abs(slope):
            return found
        else:
            if found[2] * ((high[0] if high else np.inf) - low[0]) >= 0:
                high = low
            low = found
        step = _between(low, high) if high else step * 1.5
    return low if low[0] else None


def minimise(evaluate: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, max_iter: int, tol: float) -> np.ndarray:
    """The weights that L-BFGS finds from ``start`` in at most ``max_iter`` steps.

    It ends earlier when the loss falls by no more than ``tol`` of the first one over the last steps, or
    the gradient is that small beside the loss.
    """
    x, (loss, gradient) = start, evaluate(start)
    first, losses, steps, failed = loss, [loss], [], False
    for _ in range(max_iter):
        direction, shares = -gradient, []
        for moved, turned in reversed(steps):
            shares.append((moved @ direction) / (moved @ turned))
            direction = direction - shares[-1] * turned
        if steps:
            moved, turned = steps[-1]
            direction = direction * ((moved @ turned) / (turned @ turned))
        for (moved, turned), share in zip(steps, reversed(shares)):
            direction = direction + (share - (turned @ direction) / (moved @ turned)) * moved

        def at(step: float) -> tuple:
            value, slopes = evaluate(x + step * direction)
            return step, value, float(slopes @ direction), slopes

        slope = float(gradient @ direction)
        found = line_search(at, loss, slope, 1.0 if steps else 1.0 / max(np.linalg.norm(direction), 1e-300)) if slope < 0 else None
        if found is None:
            if failed or not steps:
                break
            steps, failed = [], True  # once more, straight down
            continue
        step, loss, _, slopes = found
        moved, turned = step * direction, slopes - gradient
        if moved @ turned > 0:
            steps = [*steps, (moved, turned)][-MEMORY:]
        x, gradient, losses = x + moved, slopes, [*losses, loss][-LOSSES:]
        if abs(loss - max(losses)) <= tol * first or np.linalg.norm(gradient) <= max(tol * loss, 1e-8):
            break
    return x
