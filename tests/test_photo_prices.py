"""The comparison of price models: one split for all, and saved results that agree with the scores."""

import os

import numpy as np
import pyarrow as pa
import pytest

from quarry.operators import mlp
from quarry.plans import photo_prices


def test_models_share_their_listings(spark, data_dir, tmp_path):
    folder, out = os.path.join(data_dir, "sf0.01"), str(tmp_path / "out")
    scores = {r.model: r for r in photo_prices.photo_price_job(spark, folder, out, epochs=30).collect()}
    assert set(scores) == {"features", "photo", "fused"}
    assert len({(r.train_rows, r.validation_rows, r.test_rows, round(r.mean_actual, 9)) for r in scores.values()}) == 1
    assert sum(scores["photo"][1:4]) == photo_prices.priced_photos(spark, folder).count()
    kept = spark.read.parquet(os.path.join(out, "predictions")).toPandas()
    for name, rows in kept.groupby("model"):
        assert len(rows) == rows.listing_id.nunique() == scores[name].test_rows
        assert np.sqrt(((rows.actual - rows.predicted) ** 2).mean()) == pytest.approx(scores[name].rmse)
    losses = spark.read.parquet(os.path.join(out, "losses")).toPandas().sort_values("epoch")
    assert (losses.groupby("model").validation_loss.min() < losses.groupby("model").validation_loss.first()).all()


def test_photos_of_two_sizes_are_refused(spark, data_dir, tmp_path, monkeypatch):
    pairs = photo_prices.priced_photos(spark, os.path.join(data_dir, "sf0.001"))
    monkeypatch.setattr(photo_prices, "priced_photos", lambda *_: pairs.unionByName(pairs.selectExpr("* EXCEPT (height)", "height + 1 AS height")))
    with pytest.raises(ValueError, match="size"):
        photo_prices.photo_price_job(spark, "", str(tmp_path / "out"))


def test_training_reads_packed_rows():
    rows = pa.RecordBatch.from_pydict({"x": [[1.0, 2.0], [3.0, 4.0]], "y": [5.0, 6.0], "val": [False, True]})
    packed = next(mlp._pack(iter([rows])))
    weights = [np.array([[1.0], [1.0]]), np.zeros(1)]
    sums = next(mlp._partition_sums(weights, 0.0, 1)(iter([packed]))).to_pylist()[0]
    assert (sums["loss"], sums["n"], sums["vloss"], sums["vn"]) == (4.0, 1.0, 1.0, 1.0)
    assert np.frombuffer(sums["grad"]).tolist() == [-4.0, -8.0, -4.0]
