"""Quality of texts by a byte-level convolutional network.

A text's bytes are cut into overlapping chunks that cover it whole.  In every
chunk, learned filters slide over embedded bytes and each filter's greatest
response is kept; a hidden layer reads these responses.  The hidden units'
greatest values over all chunks are combined into one probability.  Texts of
any length are scored in pieces of bounded size.  Training is plain gradient
descent (Adam) in NumPy on a bounded, seeded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .samples import labelled_sample
from .shingles import column_bytes

CHUNK, STEP = 256, 192
WIDTH, STRIDE = 8, 2
EMBEDDING, FILTERS, HIDDEN = 6, 32, 16
GROUP = 512  # chunks worked on at once


def chunk_starts(length: int) -> np.ndarray:
    """Starts of the chunks that cover ``length`` bytes."""
    return np.arange(max(1, -(-(length - CHUNK) // STEP) + 1)) * STEP


def chunks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bytes of chunks as rows; what lies behind a text's end is 0."""
    at = starts[:, None] + np.arange(CHUNK)
    return np.where(at < ends[:, None], data[np.minimum(at, max(0, len(data) - 1))] if len(data) else 0, 0).astype(np.uint8)


@dataclass
class QualityModel:
    weights: dict[str, np.ndarray]

    @classmethod
    def start(cls, seed: int = 11) -> QualityModel:
        r = np.random.default_rng(seed)
        draw = lambda *shape: (r.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        return cls({"embed": r.standard_normal((256, EMBEDDING)).astype(np.float32) * 0.5, "filter": draw(WIDTH * EMBEDDING, FILTERS),
                    "bias": np.zeros(FILTERS, np.float32), "dense": draw(FILTERS, HIDDEN), "shift": np.zeros(HIDDEN, np.float32),
                    "out": draw(HIDDEN, 1)[:, 0], "base": np.zeros(1, np.float32)})

    def windows(self, rows: np.ndarray) -> np.ndarray:
        """Embedded bytes under every place of the filters, (chunk, place, width * embedding)."""
        x = self.weights["embed"][rows].reshape(len(rows), -1)
        return np.lib.stride_tricks.sliding_window_view(x, WIDTH * EMBEDDING, axis=1)[:, ::STRIDE * EMBEDDING]

    def responses(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's greatest response in each chunk, and its place."""
        w = self.windows(rows)
        r = (w.reshape(-1, w.shape[2]) @ self.weights["filter"]).reshape(len(rows), -1, FILTERS)
        place = r.argmax(1)
        return np.take_along_axis(r, place[:, None], 1)[:, 0] + self.weights["bias"], place

    def hidden(self, rows: np.ndarray) -> np.ndarray:
        w = self.windows(rows)
        r = (w.reshape(-1, w.shape[2]) @ self.weights["filter"]).reshape(len(rows), -1, FILTERS).max(1) + self.weights["bias"]
        return np.maximum(np.maximum(r, 0) @ self.weights["dense"] + self.weights["shift"], 0)

    def leading_chunks(self, data: np.ndarray) -> np.ndarray:
        """The chunks of a text that hold the greatest value of some hidden unit."""
        starts = chunk_starts(len(data))
        if len(starts) <= HIDDEN:
            return chunks(data, starts, np.full(len(starts), len(data)))
        value, leader = np.full(HIDDEN, -1.0, np.float32), np.zeros(HIDDEN, np.int64)
        for a in range(0, len(starts), GROUP):
            part = starts[a:a + GROUP]
            h = self.hidden(chunks(data, part, np.full(len(part), len(data))))
            first = h.argmax(0)
            most = h[first, np.arange(HIDDEN)]
            leader, value = np.where(most > value, part[first], leader), np.maximum(most, value)
        leader = np.unique(leader)
        return chunks(data, leader, np.full(len(leader), len(data)))

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability of good quality for each text of a column; a null is an empty text."""
        data, rows = column_bytes(column)
        owners = [(i, a + chunk_starts(b - a), b) for i, (a, b) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist()))]
        most = np.zeros((len(column), HIDDEN), np.float32)
        if owners:
            owner = np.concatenate([np.full(len(s), i) for i, s, _ in owners])
            starts = np.concatenate([s for _, s, _ in owners])
            ends = np.concatenate([np.full(len(s), b) for _, s, b in owners])
            for a in range(0, len(owner), GROUP):
                part = slice(a, a + GROUP)
                h = self.hidden(chunks(data, starts[part], ends[part]))
                first = np.flatnonzero(np.diff(owner[part], prepend=-1))
                own = owner[part][first]
                most[own] = np.maximum(most[own], np.maximum.reduceat(h, first))
        return 1 / (1 + np.exp(-np.clip(most.astype(float) @ self.weights["out"] + self.weights["base"], -30, 30)))

    def gradients(self, rows: np.ndarray, owner: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the weighted log loss of texts, whose chunks are ``rows``; ``owner``: each chunk's text, ascending."""
        w = self.weights
        r, place = self.responses(rows)
        active = np.maximum(r, 0)
        h = np.maximum(active @ w["dense"] + w["shift"], 0)
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        most = np.maximum.reduceat(h, first)
        p = 1 / (1 + np.exp(-(most @ w["out"] + w["base"])))
        d = ((p - label) * weight / weight.sum()).astype(np.float32)
        to_most = d[:, None] * w["out"]
        top = (h == most[owner]) & (h > 0)
        to_h = np.where(top, to_most[owner], 0)
        to_r = np.where(r > 0, to_h @ w["dense"].T, 0)
        view = self.windows(rows)
        grad_filter = np.zeros_like(w["filter"])
        grad_embed = np.zeros_like(w["embed"])
        under = np.arange(WIDTH)
        for f in range(FILTERS):
            used = np.flatnonzero(to_r[:, f])
            if len(used):
                g = to_r[used, f]
                grad_filter[:, f] = g @ view[used, place[used, f]]
                bytes_under = rows[used[:, None], place[used, f][:, None] * STRIDE + under]
                np.add.at(grad_embed, bytes_under, g[:, None, None] * w["filter"][:, f].reshape(WIDTH, EMBEDDING))
        return {"embed": grad_embed, "filter": grad_filter, "bias": to_r.sum(0), "dense": active.T @ to_h, "shift": to_h.sum(0),
                "out": most.T @ d, "base": d.sum(keepdims=True)}


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 4e-3,
          cropped: float = 0.2, seed: int = 11) -> QualityModel:
    """A network fitted to labelled texts, both labels weighing the same.

    A text's score depends only on the chunks that hold the greatest value of a hidden unit, so these alone carry
    the gradient; they are found anew, among all chunks, each time the text is used.  A share ``cropped`` of the
    texts is cut to a short passage each time.
    """
    random = np.random.default_rng(seed)
    model = QualityModel.start(seed)
    first, second = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    weight = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels != 1).sum()))
    step, steps = 0, epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for a in range(0, len(order), batch):
            picked = order[a:a + batch]
            rows, owner = [], []
            for n, i in enumerate(picked):
                data = np.frombuffer(texts[i], np.uint8)
                if random.random() < cropped:  # or short texts, being rare, would all look odd
                    size = int(random.integers(16, CHUNK))
                    at = int(random.integers(0, max(1, len(data) - size)))
                    data = data[at:at + size]
                rows.append(model.leading_chunks(data))
                owner.append(np.full(len(rows[-1]), n))
            grads = model.gradients(np.concatenate(rows), np.concatenate(owner), labels[picked], weight[picked])
            step += 1
            now = rate * (1 - 0.95 * step / steps)
            for k, g in grads.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                model.weights[k] -= (now * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, per_label: int = 1200,
                  **options) -> QualityModel:
    """A network from labelled texts (label 1: good), at most ``per_label`` of each label.

    The seeded sample is brought to the Spark driver with its whole texts.  A null text counts as an empty one, and
    repeated rows are drawn each for itself.  Without labels every text scores 0.5 or thereabouts.
    """
    rows = (labelled_sample(docs.select(id_col, text_col), labels, id_col, label_col, per_label)
            .select(id_col, F.coalesce(text_col, F.lit("")).alias("text"), F.col("label").cast("int").alias("label")).collect())
    rows.sort(key=lambda r: (r[0], r["text"]))
    return train([r["text"].encode() for r in rows], np.array([r["label"] for r in rows]), **options)


def quality(model: QualityModel, text_col: str) -> Column:
    """Probability from 0 to 1 that a text is of good quality; a null counts as an empty text, which has a score too."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return scores(F.col(text_col))
