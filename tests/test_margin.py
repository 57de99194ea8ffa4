"""Linear support-vector classifiers that are trained together."""

import os

import numpy as np
from pyspark.sql import functions as F

from quarry.operators.margin import ALL, fit_margins, fold_accuracy
from quarry.plans import price_models


def test_every_model_is_at_its_own_minimum(spark):
    r = np.random.default_rng(3)
    label = r.integers(0, 3, 500)
    x = r.normal(size=(500, 4)) + np.array([[2, 0, 0, 0], [0, 2, 0, 0], [0, 0, 2, 0]])[label]
    fold = r.integers(0, 3, 500)
    rows = spark.createDataFrame([(a.tolist(), float(c), int(f)) for a, c, f in zip(x, label, fold)], "features array<double>, label double, fold long").repartition(4)
    models = fit_margins(rows, 4, 3, [0.01, 1.0], 3)
    ones = np.hstack([x, np.ones((500, 1))])
    for w, penalty, f, c in zip(models.weights.T, models.penalty, models.fold, models.label):
        used, sign = ones[fold != f], np.where(label[fold != f] == c, 1, -1)
        slope = -2 * ((sign * np.maximum(1 - sign * (used @ w), 0)) @ used) / len(used) + penalty * np.append(w[:-1], 0)
        assert np.abs(slope).max() < 1e-3
    for penalty, share in fold_accuracy(rows, models).items():
        shares = []
        for f in range(3):
            chosen = (models.fold == f) & (models.penalty == penalty)
            shares.append(np.mean(np.argmax(ones[fold == f] @ models.weights[:, chosen], 1) == label[fold == f]))
        assert abs(share - np.mean(shares)) < 1e-9
    assert (models.fold == ALL).sum() == 6


def test_random_search_beats_the_most_frequent_room_type(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    draws = price_models.room_type_random_search(spark, folder).collect()
    assert [d.draw for d in draws] == list(range(1, 21)) and len({d.reg_param for d in draws}) == 20
    (best,) = [d for d in draws if d.chosen]
    assert best.mean_cv_accuracy == max(d.mean_cv_accuracy for d in draws)
    rooms = price_models.model_rows(spark, folder).groupBy("room_type").pivot("split", ["train", "test"]).count().na.fill(0).orderBy(F.desc("train")).collect()
    assert best.test_accuracy > rooms[0].test / sum(r.test for r in rooms)
