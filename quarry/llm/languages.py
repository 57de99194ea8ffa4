"""Languages of multilingual documents by mixture inference.

Each language is a distribution over hashed letter n-grams.  A document is a
mixture of languages; expectation-maximisation finds the proportions under
which its n-grams are most likely.  The languages are then taken in order of
proportion, and the set with the best likelihood after a penalty for every
further language is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .samples import labelled_sample
from .shingles import column_bytes

BITS = 12
NGRAM = 3
UNDETERMINED = "und"
#: Bytes that letters are made of: a-z, A-Z as a-z, and all bytes of non-ASCII characters; the rest parts words.
_LETTERS = np.zeros(256, np.uint32)
_LETTERS[97:123] = np.arange(1, 27)
_LETTERS[65:91] = np.arange(1, 27)
_LETTERS[128:] = np.arange(27, 155)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed n-grams, one column per language."""

    names: tuple[str, ...]
    logs: np.ndarray


def grams(data: np.ndarray) -> np.ndarray:
    """Hashed n-grams of letters, with one place for the gap between words; runs of gaps count once."""
    code = _LETTERS[data]
    code = code[(code != 0) | np.concatenate(([True], code[:-1] != 0))]
    if len(code) < NGRAM:
        code = np.concatenate([np.zeros(1, np.uint32), code, np.zeros(NGRAM, np.uint32)])
    n = len(code) - NGRAM + 1
    value = code[:n].astype(np.uint32)
    for k in range(1, NGRAM):
        value = value * np.uint32(160) + code[k:k + n]
    return (value * np.uint32(2654435761)) >> np.uint32(32 - BITS)


def gram_counts(column: pa.Array) -> Iterator[np.ndarray]:
    data, rows = column_bytes(column)
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        yield np.bincount(grams(data[a:b]), minlength=1 << BITS)


def proportions(counts: np.ndarray, likely: np.ndarray, steps: int = 12) -> tuple[np.ndarray, float]:
    """Mixture proportions of the languages in the columns of ``likely``, and the log-likelihood."""
    share = np.full(likely.shape[1], 1 / likely.shape[1])
    for _ in range(steps if len(share) > 1 else 0):
        joint = likely * share
        share = counts @ (joint / joint.sum(1, keepdims=True)) / counts.sum()
    return share, float(counts @ np.log(likely @ share))


def infer(counts: np.ndarray, model: LanguageModel, penalty: float = 8.0) -> tuple[int, float]:
    """The main language and its proportion within the chosen set of languages."""
    present = np.flatnonzero(counts)
    counts, logs = counts[present].astype(float), model.logs[present]
    likely = np.exp(logs - logs.max(1, keepdims=True)) + 1e-12
    share, _ = proportions(counts, likely)
    order = np.argsort(-share, kind="stable")
    best = (-np.inf, int(order[0]), 1.0)
    for n in range(1, len(order) + 1):
        part, fit = proportions(counts, likely[:, order[:n]])
        fit -= penalty * n * np.log1p(counts.sum()) / 2
        if fit <= best[0]:
            break
        best = (fit, int(order[np.argmax(part)]), float(part.max()))
    return best[1], min(1.0, best[2])


def explains(counts: np.ndarray, model: LanguageModel, penalty: float = 8.0) -> bool:
    """Whether the languages, in any mixture, explain the n-grams at least as well as an unknown one.

    The unknown language holds every n-gram equally often and costs the penalty of one more language, so a few n-grams cannot decide for it.
    """
    present = np.flatnonzero(counts)
    counts = counts[present].astype(float)
    _, fit = proportions(counts, np.exp(model.logs[present]))
    return bool(fit >= -counts.sum() * BITS * np.log(2) - penalty * np.log1p(counts.sum()) / 2)


def in_known_languages(model: LanguageModel, text_col: str) -> Column:
    """Whether each text is written in the model's languages, in one or in any mixture of them; false for texts without a letter."""

    @F.arrow_udf("boolean")
    def known(texts: pa.Array) -> pa.Array:
        return pa.array([bool(model.names) and any(map(str.isalpha, text.as_py() or "")) and explains(counts, model)
                         for text, counts in zip(texts, gram_counts(texts))], pa.bool_())

    return known(F.col(text_col))


def identify(model: LanguageModel, text_col: str) -> Column:
    """Struct (language, score) of each text: its main language and that one's share of the text, from 0 to 1.

    A null text, or one without a letter, is ``und`` with score 0.
    """

    @F.arrow_udf("struct<language: string, score: double>")
    def languages(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for text, counts in zip(texts, gram_counts(texts)):
            known = bool(model.names) and any(map(str.isalpha, text.as_py() or ""))
            main, share = infer(counts, model) if known else (0, 0.0)
            names.append(model.names[main] if known else UNDETERMINED)
            scores.append(share)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    return languages(F.col(text_col))


def learn_languages(docs: DataFrame, id_col: str, text_col: str, language_col: str, per_language: int = 1000) -> LanguageModel:
    """n-gram distributions of every non-null language of ``docs``, from at most ``per_language`` documents each.

    Long documents weigh no more than the square root of their length, so one of them cannot decide a language.
    """
    sample = labelled_sample(docs.select(id_col, text_col), docs, id_col, language_col, per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, counts in zip(batch.column(1).to_pylist(), gram_counts(batch.column(0))):
                sums[name] = sums.get(name, 0) + counts / np.sqrt(max(1, counts.sum()))
        names = list(sums)
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([sums[n].tolist() for n in names], pa.list_(pa.float64()))],
                                         ["language", "counts"])

    rows = sample.select(text_col, F.col("label").cast("string")).mapInArrow(count, "language string, counts array<double>").collect()
    names = tuple(sorted({r["language"] for r in rows}))
    logs = np.zeros((1 << BITS, len(names)))
    for r in rows:
        logs[:, names.index(r["language"])] += r["counts"]
    logs += 0.02 * logs.sum(0) / len(logs) + 1e-9
    return LanguageModel(names, np.log(logs / logs.sum(0)))
