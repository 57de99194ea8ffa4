"""Many linear support-vector classifiers trained together.

Each pass over the rows serves every penalty, fold and class at once: the
margins of all models are one matrix product, and so are their gradients and
second derivatives.  With the squared hinge loss, Newton's method needs about ten
passes, however many models there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALL = -1  # the fold number of models that are trained on every row


@dataclass(frozen=True)
class Models:
    """One linear model per column of ``weights``, the last row being the intercept: its penalty, left-out fold and class."""

    weights: np.ndarray
    penalty: np.ndarray
    fold: np.ndarray
    label: np.ndarray


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features with a one behind them, labels and folds."""
    x = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
    return np.hstack([x, np.ones((len(x), 1))]), batch.column("label").to_numpy(), batch.column("fold").to_numpy()


def _moments(rows: DataFrame, m: Models) -> np.ndarray:
    """For each model: rows, squared hinge loss, its gradient and the upper triangle of its second derivative."""
    d = len(m.weights)
    upper = np.triu_indices(d)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(m.fold), 2 + d + len(upper[0])))
        for batch in batches:
            x, label, fold = _arrays(batch)
            for a in range(0, len(x), 2048):
                xs, sign = x[a:a + 2048], np.where(label[a:a + 2048, None] == m.label, 1.0, -1.0)
                used = (fold[a:a + 2048, None] != m.fold).astype(float)
                short = np.maximum(1 - sign * (xs @ m.weights), 0) * used
                total[:, 0] += used.sum(0)
                total[:, 1] += (short**2).sum(0)
                total[:, 2:2 + d] -= 2 * (short * sign).T @ xs
                total[:, 2 + d:] += 2 * (short > 0).T.astype(float) @ (xs[:, upper[0]] * xs[:, upper[1]])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int64()), *map(pa.array, total.T)], ["model", *names])

    names = [f"m{i}" for i in range(2 + d + len(upper[0]))]
    sums = rows.mapInArrow(count, "model long, " + ", ".join(f"{n} double" for n in names)).groupBy("model").agg(*(F.sum(n) for n in names)).collect()
    out = np.zeros((len(m.fold), len(names)))
    for r in sums:
        out[r[0]] = r[1:]
    return out


def fit_margins(rows: DataFrame, n_features: int, classes: int, penalties: list[float], folds: int, passes: int = 40, tolerance: float = 1e-6) -> Models:
    """Classifiers of ``rows`` (features, label 0.., fold 0..), one class against the rest, for every penalty.

    For each penalty there is a set of classifiers without each fold, and one of all
    rows (fold ``ALL``).  Each minimises the mean squared hinge loss plus half the
    penalty times the squared weights; the intercept is free.  A step that makes a
    model worse is halved.
    """
    keys = [(p, f, c) for p in penalties for f in (*range(folds), ALL) for c in range(classes)]
    penalty, fold, label = (np.array(k) for k in zip(*keys))
    d = n_features + 1
    ridge = np.append(np.ones(n_features), 0.0)
    upper = np.triu_indices(d)
    weights = np.zeros((d, len(keys)))
    best, value, step = weights, np.full(len(keys), np.inf), np.zeros_like(weights)
    for _ in range(passes):
        sums = _moments(rows, Models(weights, penalty, fold, label))
        n = np.maximum(sums[:, 0], 1)
        now = sums[:, 1] / n + penalty / 2 * (ridge[:, None] * weights**2).sum(0)
        better = now <= value * (1 + 1e-12)
        gain = np.where(better & np.isfinite(value), value - now, np.inf)
        second = np.zeros((len(keys), d, d))
        second[:, upper[0], upper[1]] = second[:, upper[1], upper[0]] = sums[:, 2 + d:] / n[:, None]
        second += penalty[:, None, None] * np.diag(ridge) + 1e-9 * np.eye(d)
        slope = sums[:, 2:2 + d] / n[:, None] + penalty[:, None] * ridge * weights.T
        step = np.where(better, -np.linalg.solve(second, slope[:, :, None])[:, :, 0].T, step / 2)
        best, value = np.where(better, weights, best), np.where(better, now, value)
        if (np.where(better, gain, np.abs(step).max(0)) <= tolerance * np.maximum(value, tolerance)).all():
            break
        weights = best + step
    return Models(best, penalty, fold, label)


def predict(x: np.ndarray, m: Models, chosen: np.ndarray) -> np.ndarray:
    """The class with the greatest margin among the models ``chosen``; ``x`` ends with a column of ones."""
    return m.label[chosen][np.argmax(x @ m.weights[:, chosen], axis=1)]


def fold_accuracy(rows: DataFrame, m: Models) -> dict[float, float]:
    """For each penalty the mean, over the folds, of the share of left-out rows that are classified rightly."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, label, fold = _arrays(batch)
            out = []
            for f in np.unique(fold):
                mine = fold == f
                for p in np.unique(m.penalty):
                    right = predict(x[mine], m, np.flatnonzero((m.fold == f) & (m.penalty == p))) == label[mine]
                    out.append((float(p), int(f), int(right.sum()), int(mine.sum())))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)] if out else [pa.array([], t) for t in (pa.float64(), *[pa.int64()] * 3)],
                                             ["penalty", "fold", "hits", "n"])

    shares = (rows.mapInArrow(count, "penalty double, fold long, hits long, n long").groupBy("penalty", "fold")
              .agg((F.sum("hits") / F.sum("n")).alias("share")).groupBy("penalty").agg(F.avg("share")))
    return dict(map(tuple, shares.collect()))
