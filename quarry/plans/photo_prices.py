"""Listing prices learned from features, from photos and from both, compared on the same listings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import mlp
from ..session import scratch_path
from ..sources.catalog import keep_table
from . import photos as PH
from . import price_models as PM

LOWEST, HIGHEST = 30, 140  # prices between which the models are compared
LAYERS = [32, 16, 8, 1]
#: An L1 penalty on every layer silences most pixels, which say nothing about the price.
TRAINING = {"lr": 0.003, "l1_layers": (0, 1, 2), "l1": 0.003, "patience": 10, "seed": PM.SEED}


def priced_photos(spark: SparkSession, folder: str) -> DataFrame:
    """Listings in the range of prices with a well-formed photo, and the side of the three-way split that each is on."""
    listings = PM.model_rows(spark, folder).drop("split").where((F.col("price") > LOWEST) & (F.col("price") < HIGHEST)).dropDuplicates(["listing_id"])
    return PH.align_assets(listings.join(PM.listings_three_way_split(spark, folder), "listing_id"),
                           PH.scale_pixels(PH.well_formed(PH.photos(spark, folder))), "listing_id")


def compare_inputs(rows: DataFrame, inputs: dict, out: str, epochs: int) -> DataFrame:
    """Train one network for each entry of ``inputs`` (name: array column with values from 0 to 1) and score it on the test rows.

    Rows have listing_id, split and label.  Validation rows decide when training
    stops.  Loss histories and test predictions are saved under ``out``.
    """
    spark = rows.sparkSession
    sides = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    if not sides.get("train"):
        raise ValueError("no training listings with a photo and a price in range")
    centre, spread = rows.where("split = 'train'").agg(F.avg("label"), F.stddev_pop("label")).first()
    spread = spread or 1.0
    scores, losses, predictions = [], [], None
    for name, x in inputs.items():
        data = rows.select("listing_id", "split", "label", F.transform(x, lambda v: v - 0.5).alias("x")).cache()
        learned = data.where("split <> 'test'").select("x", ((F.col("label") - centre) / spread).alias("y"), (F.col("split") == "validation").alias("val"))
        weights, history = mlp.train(learned, [len(data.first()["x"]), *LAYERS], epochs=epochs, **TRAINING)
        losses += [(name, epoch, train * spread ** 2, validation * spread ** 2) for epoch, train, validation in history]
        predicted = keep_table(data.where("split = 'test'").select(
            "listing_id", F.col("label").alias("actual"), (mlp.predict(weights, F.col("x")) * spread + centre).alias("predicted")),
            os.path.join(out, "predictions", f"model={name}"))
        data.unpersist()
        scores.append((name, *(sides.get(side, 0) for side in ("train", "validation", "test")),
                       *PM.metrics_of(predicted).select("rmse", "mae", "r2", "mean_actual", "mean_predicted").first()))
    spark.createDataFrame(losses, "model string, epoch int, train_loss double, validation_loss double").write.parquet(os.path.join(out, "losses"))
    return spark.createDataFrame(scores, "model string, train_rows bigint, validation_rows bigint, test_rows bigint, rmse double, mae double, r2 double, "
                                         "mean_actual double, mean_predicted double")


def photo_price_job(spark: SparkSession, folder: str, out: str | None = None, epochs: int = 100) -> DataFrame:
    """Pair listings with photos, split them once, and compare price models of features, of photos and of both.

    The pairs, each model's losses and its test predictions are saved under ``out``.
    """
    out = out or scratch_path(spark, "photo-prices")
    paired = keep_table(priced_photos(spark, folder), os.path.join(out, "paired"))
    if paired.select("height", "width", "channels").distinct().limit(2).count() > 1:
        raise ValueError("photos differ in size: bring them to one height, width and number of channels first")
    rows = PM.apply_features(paired, PM.fit_features(paired.where("split = 'train'")), "pixels")
    features = PM.unit_features(rows.where("split = 'train'"))
    return compare_inputs(rows, {"features": features, "photo": F.col("pixels"), "fused": F.concat(features, "pixels")}, out, epochs)
