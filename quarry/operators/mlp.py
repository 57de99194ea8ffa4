"""A small dense ReLU regression network trained with data-parallel full-batch Adam.

Each epoch is one Spark job: every partition computes the loss and gradient
sums of its rows for the current weights (NumPy inside ``mapInArrow``), the
partial sums are added up, and the Spark driver applies one Adam step.  Only
the weights (about a thousand numbers) travel; rows never leave their
partitions.  Validation loss is measured in the same pass, so early stopping
costs no extra scan.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..session import ship_by_value


def init_weights(sizes: list[int], seed: int, out_bias: float) -> list[np.ndarray]:
    rng = np.random.default_rng(seed)
    ws = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        ws.append(rng.normal(0.0, np.sqrt(2.0 / a), size=(a, b)))
        ws.append(np.zeros(b))
    ws[-1][:] = out_bias
    return ws


def _flatten(ws: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([w.ravel() for w in ws])


def _unflatten(v: np.ndarray, like: list[np.ndarray]) -> list[np.ndarray]:
    out, i = [], 0
    for w in like:
        out.append(v[i:i + w.size].reshape(w.shape))
        i += w.size
    return out


def _pack(batches):
    """Rows with ``x`` as bytes, which every epoch reads much faster than arrays."""
    for batch in batches:
        x = [np.asarray(v.values, dtype=float).tobytes() for v in batch.column("x")]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()), batch.column("y"), batch.column("val")], ["x", "y", "val"])


def _partition_sums(weights: list[np.ndarray], dropout: float, seed: int):
    """A mapInArrow function of packed rows returning (train loss sum, n, gradient sums, val loss sum, val n)."""
    def run(batches):
        rng = np.random.default_rng(seed)
        grad = [np.zeros_like(w) for w in weights]
        loss = n = vloss = vn = 0.0
        for batch in batches:
            if not len(batch):
                continue
            x = np.frombuffer(b"".join(batch.column("x").to_pylist())).reshape(len(batch), -1)
            y = batch.column("y").to_numpy(zero_copy_only=False)
            val = batch.column("val").to_numpy(zero_copy_only=False).astype(bool)
            # validation loss, no dropout
            if val.any():
                h = x[val]
                for k in range(0, len(weights) - 2, 2):
                    h = np.maximum(h @ weights[k] + weights[k + 1], 0.0)
                p = (h @ weights[-2] + weights[-1]).ravel()
                vloss += float(((p - y[val]) ** 2).sum())
                vn += float(val.sum())
            tr = ~val
            if not tr.any():
                continue
            acts, masks = [x[tr]], []
            h = x[tr]
            for k in range(0, len(weights) - 2, 2):
                z = h @ weights[k] + weights[k + 1]
                m = (z > 0).astype(float)
                if dropout > 0:
                    m *= (rng.random(z.shape) >= dropout) / (1.0 - dropout)
                h = z * m
                masks.append(m)
                acts.append(h)
            p = (h @ weights[-2] + weights[-1]).ravel()
            err = p - y[tr]
            loss += float((err ** 2).sum())
            n += float(tr.sum())
            d = (2.0 * err)[:, None]
            grad[-2] += acts[-1].T @ d
            grad[-1] += d.sum(axis=0)
            for k in range(len(masks) - 1, -1, -1):
                d = (d @ weights[2 * k + 2].T) * masks[k]
                grad[2 * k] += acts[k].T @ d
                grad[2 * k + 1] += d.sum(axis=0)
        yield pa.RecordBatch.from_pydict({"loss": [loss], "n": [n], "vloss": [vloss], "vn": [vn], "grad": [_flatten(grad).tobytes()]})
    return run


def train(rows: DataFrame, sizes: list[int], l1_layers: tuple[int, ...] = (1, 2), l1: float = 1e-4,
          dropout: float = 0.001, lr: float = 0.01, epochs: int = 100, patience: int = 5,
          seed: int = 7) -> tuple[list[np.ndarray], list[tuple]]:
    """Train on ``rows`` (columns x array<double>, y double, val boolean); returns weights and history.

    History rows are (epoch, train_loss, val_loss): the mean squared error of
    training rows at the weights used for that epoch's step, and the
    validation error after the step.  Training stops after ``patience``
    epochs without a lower validation loss; the weights are those of the lowest one.
    """
    mean_y = rows.where(~F.col("val")).agg(F.avg("y")).first()[0] or 0.0
    ws = init_weights(sizes, seed, mean_y)
    m = np.zeros_like(_flatten(ws))
    v = np.zeros_like(m)
    b1, b2, eps = 0.9, 0.999, 1e-8
    history = []
    best, since = np.inf, 0
    schema = "loss double, n double, vloss double, vn double, grad binary"
    packed = rows.select("x", F.col("y").cast("double"), "val").mapInArrow(_pack, "x binary, y double, val boolean").persist()
    pending, kept = None, ws
    for epoch in range(1, epochs + 2):
        parts = packed.mapInArrow(_partition_sums(ws, dropout, seed + epoch), schema).collect()
        n = sum(p["n"] for p in parts)
        vn = sum(p["vn"] for p in parts)
        vloss = sum(p["vloss"] for p in parts) / vn if vn else float("nan")
        if pending is not None:
            history.append((pending[0], pending[1], vloss))
            if vloss < best:
                best, since, kept = vloss, 0, ws
            else:
                since += 1
            if since >= patience or epoch > epochs:
                break
        g = np.sum([np.frombuffer(p["grad"]) for p in parts], axis=0) / max(n, 1.0)
        w = _flatten(ws)
        pen = np.zeros_like(w)
        for layer in l1_layers:
            idx = _layer_slice(ws, 2 * layer)
            pen[idx] = l1 * np.sign(w[idx])
        g = g + pen
        t = epoch
        m = b1 * m + (1 - b1) * g
        v = b2 * v + (1 - b2) * g * g
        w = w - lr * (m / (1 - b1 ** t)) / (np.sqrt(v / (1 - b2 ** t)) + eps)
        ws = _unflatten(w, ws)
        pending = (epoch, sum(p["loss"] for p in parts) / max(n, 1.0))
    packed.unpersist()
    return kept if np.isfinite(best) else ws, history


def predict(weights: list[np.ndarray], x: Column) -> Column:
    """The network's output for an array column."""

    @pandas_udf("double")
    def output(rows: pd.Series) -> pd.Series:
        h = np.stack(rows.to_numpy()) if len(rows) else np.zeros((0, len(weights[0])))
        for k in range(0, len(weights) - 2, 2):
            h = np.maximum(h @ weights[k] + weights[k + 1], 0.0)
        return pd.Series((h @ weights[-2] + weights[-1]).ravel())

    return output(x)


def _layer_slice(ws: list[np.ndarray], k: int) -> slice:
    start = sum(w.size for w in ws[:k])
    return slice(start, start + ws[k].size)


ship_by_value(__import__(__name__, fromlist=["train"]))
