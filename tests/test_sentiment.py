"""Naive Bayes on sparse terms against dense arithmetic, and the kept results of the sentiment job."""

import os

import numpy as np

from quarry.operators import bayes


def _long(spark, dense):
    cells = [(i, f"t{j}", float(x)) for i, row in enumerate(dense) for j, x in enumerate(row) if x]
    return spark.createDataFrame(cells, "id int, term string, weight double")


def test_sparse_terms_give_the_classes_of_dense_vectors(spark, tmp_path):
    draw = np.random.default_rng(3)
    label = draw.integers(0, 3, 120) * 2
    dense = draw.poisson(0.3 + 0.5 * ((np.arange(12) % 3) * 2 == label[:, None]), (120, 12)).astype(float)
    dense[:3] = 0
    train = np.arange(120) % 4 > 0
    rows = spark.createDataFrame([(i, int(c)) for i, c in enumerate(label)], "id int, label int")
    weights = _long(spark, dense)

    extra = 1e-9 * dense[train].var(0).max()
    gaussian, shares = [], []
    for c in (0, 2, 4):
        of = dense[train & (label == c)]
        v = of.var(0) + extra
        gaussian.append(np.log(len(of) / train.sum()) - 0.5 * (np.log(v) + (dense - of.mean(0)) ** 2 / v).sum(1))
        total = of.sum(0) * train.sum() / (3 * len(of)) + 1
        shares.append(dense @ np.log(total / total.sum()))
    for fit, scores in ((bayes.gaussian, gaussian), (bayes.multinomial, shares)):
        model = fit(rows.where("id % 4 > 0"), "id", weights, str(tmp_path / fit.__name__))
        got = {r.id: r.predicted for r in model.predict(rows, "id", weights).collect()}
        assert [got[i] for i in range(120)] == (np.argmax(scores, 0) * 2).tolist()
