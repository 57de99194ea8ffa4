"""Naive Bayes classifiers of texts, from long tables of term weights.

A text's score for a class is a sum over its own terms plus a constant that
holds what all absent terms contribute.  Neither training nor prediction needs
dense vectors, and the vocabulary stays a table, however large it is.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.catalog import keep_table


@dataclass
class TermScores:
    """Per term and class i, the factors ``square_i`` and ``linear_i`` of a weight; per class, a constant."""

    terms: DataFrame
    classes: list[int]
    constants: list[float]

    def predict(self, rows: DataFrame, key: str, weights: DataFrame) -> DataFrame:
        """``rows`` with the likeliest class as ``predicted``, ties to the smallest; ``weights`` has (key, term, weight)."""
        x = F.col("weight")
        sums = weights.join(self.terms, "term").groupBy(key).agg(
            *(F.sum(x * x * F.col(f"square_{i}") + x * F.col(f"linear_{i}")).alias(f"score_{i}") for i in range(len(self.classes))))
        scores = F.array(*(F.coalesce(f"score_{i}", F.lit(0.0)) + c for i, c in enumerate(self.constants)))
        likeliest = F.array_position(scores, F.array_max(scores)).cast("int")
        return rows.join(sums, key, "left").select(*(rows[c] for c in rows.columns), F.element_at(F.array(*map(F.lit, self.classes)), likeliest).alias("predicted"))


def _class_sizes(labels: DataFrame) -> dict[int, int]:
    sizes = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    if not sizes:
        raise ValueError("no labelled texts to learn from")
    return dict(sorted(sizes.items()))


def _moments(weight: Column, n: int) -> tuple[Column, Column]:
    """Mean and variance over n texts, of which those without the term count as 0."""
    present, mean, variance = F.count(weight), F.coalesce(F.avg(weight), F.lit(0.0)), F.coalesce(F.var_pop(weight), F.lit(0.0))
    return mean * present / n, (variance + mean * mean * (n - present) / n) * present / n


def gaussian(labels: DataFrame, key: str, weights: DataFrame, work: str, smoothing: float = 1e-9) -> TermScores:
    """Normally distributed weights per class, learned from ``labels`` (key, label) and ``weights`` (key, term, weight).

    Every variance grows by ``smoothing`` times the largest variance of any term.  The term table is kept under ``work``.
    """
    sizes = _class_sizes(labels)
    x = F.col("weight").cast("double")
    columns = [_moments(x, sum(sizes.values()))[1].alias("variance")]
    for i, (label, n) in enumerate(sizes.items()):
        mean, variance = _moments(F.when(F.col("label") == label, x), n)
        columns += [mean.alias(f"mean_{i}"), variance.alias(f"variance_{i}")]
    moments = keep_table(weights.join(labels, key).groupBy("term").agg(*columns), work)
    extra = smoothing * (moments.agg(F.max("variance")).first()[0] or 1.0)
    spread = [F.col(f"variance_{i}") + extra for i in range(len(sizes))]
    means = [F.col(f"mean_{i}") for i in range(len(sizes))]
    absent = moments.agg(*(F.coalesce(F.sum(F.log(v) + m * m / v), F.lit(0.0)) for m, v in zip(means, spread))).first()
    factors = [c for i, (m, v) in enumerate(zip(means, spread)) for c in ((-0.5 / v).alias(f"square_{i}"), (m / v).alias(f"linear_{i}"))]
    return TermScores(moments.select("term", *factors), list(sizes),
                      [math.log(n / sum(sizes.values())) - a / 2 for n, a in zip(sizes.values(), absent)])


def multinomial(labels: DataFrame, key: str, weights: DataFrame, work: str, smoothing: float = 1.0) -> TermScores:
    """Shares of the terms in each class's weight, every class counting alike whatever its size.

    Texts weigh n / (classes x class size), so a frequent class neither gains by its prior nor by smoother shares.
    """
    sizes = _class_sizes(labels)
    n = sum(sizes.values())
    sums = keep_table(weights.join(labels, key).groupBy("term").agg(
        *(F.coalesce(F.sum(F.when(F.col("label") == label, F.col("weight"))), F.lit(0.0)).alias(f"sum_{i}") for i, label in enumerate(sizes))), work)
    sums = sums.select("term", *((F.col(f"sum_{i}") * (n / (len(sizes) * size)) + smoothing).alias(f"sum_{i}") for i, size in enumerate(sizes.values())))
    totals = sums.agg(*(F.coalesce(F.sum(f"sum_{i}"), F.lit(1.0)) for i in range(len(sizes)))).first()
    factors = [c for i, total in enumerate(totals) for c in (F.lit(0.0).alias(f"square_{i}"), F.log(F.col(f"sum_{i}") / total).alias(f"linear_{i}"))]
    return TermScores(sums.select("term", *factors), list(sizes), [0.0] * len(sizes))
