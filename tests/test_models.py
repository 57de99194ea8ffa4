"""Quality bars of the fitted models on held-out rows."""

import os

import pytest
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import functions as F

from quarry.plans import price_models as PM


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _baseline_rmse(spark, sf):
    fm = PM.feature_matrix(spark, sf)
    mean = fm.where(F.col("split") == "train").agg(F.avg("label")).first()[0]
    return fm.where(F.col("split") == "test").agg(F.sqrt(F.avg((F.col("label") - mean) ** 2))).first()[0]


def _rmse(pred):
    return pred.agg(F.sqrt(F.avg((F.col("predicted") - F.col("actual")) ** 2))).first()[0]


def test_tree_leaves_cover_training_rows(spark, sf):
    rules = PM.price_decision_tree(spark, sf)
    leaves = rules.where(F.col("feature").isNull()).agg(F.sum("rows")).first()[0]
    train = PM.feature_matrix(spark, sf).where(F.col("split") == "train").count()
    assert leaves == train
    assert rules.agg(F.max("depth")).first()[0] <= 4


def test_bagged_trees_beat_the_mean(spark, sf):
    assert _rmse(PM.price_bagged_trees(spark, sf)) < _baseline_rmse(spark, sf)


def test_fused_regression_beats_the_mean(spark, sf):
    assert _rmse(PM.fused_price_regression(spark, sf)) < _baseline_rmse(spark, sf)


def test_depth_search_chooses_one(spark, sf):
    g = PM.price_depth_grid_search(spark, sf)
    chosen = g.where("chosen").collect()
    assert len(chosen) == 1 and chosen[0]["test_r2"] > 0


def test_forest_beats_the_mean_inside_the_fences(spark, sf):
    fm = PM.feature_matrix(spark, sf)
    train = fm.where("split = 'train'")
    inside = PM.within_fences(fm.where("split = 'test'"), train).select("listing_id").distinct()
    pred = PM.price_random_forest(spark, sf)
    assert pred.count() == fm.where("split = 'test'").count()
    pred = pred.join(inside, "listing_id").cache()
    mean = train.agg(F.avg("label")).first()[0]
    assert _rmse(pred) < _rmse(pred.withColumn("predicted", F.lit(mean)))


def test_forests_grown_side_by_side_become_one(spark):
    rows = PM._vectors(spark.range(200).selectExpr("id AS listing_id", "array(cast(id % 17 AS double), cast(id % 5 AS double)) AS features",
                                                   "cast(100 + id % 17 + id * 7 % 3 AS double) AS label"))
    model = PM.fit_trees(rows, 23, 6)
    assert model.getNumTrees == 23 and len({t.toDebugString.split("\n", 1)[1] for t in model.trees}) == 23
    for r in PM._predict(model, rows).collect():
        assert abs(r.predicted - r.actual) < 3


def test_trees_grow_on_few_partitions(spark, monkeypatch):
    rows = PM._vectors(spark.range(0, 1000, 1, 8).selectExpr("array(cast(id % 17 AS double)) AS features", "cast(id AS double) AS label")).select("fv", "label")
    assert [PM.in_few_partitions(rows, most).rdd.getNumPartitions() for most in (1000, 400, 10)] == [1, 3, 8]
    assert sorted(r.label for r in PM.in_few_partitions(rows, 400).collect()) == list(range(1000))
    seen = []
    monkeypatch.setattr(PM.RandomForestRegressor, "fit", lambda self, train, fit=PM.RandomForestRegressor.fit: seen.append(train.rdd.getNumPartitions()) or fit(self, train))
    PM.fit_trees(rows, 2, 3, groups=2)
    assert seen == [1, 1]


def test_passes_over_rows_have_a_task_per_core(spark):
    rows = PM.partition_per_core(spark.range(1000).repartition(500))
    assert rows.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism and rows.count() == 1000


def test_whole_price_job(spark, sf, tmp_path):
    rows = PM.listings_price_model_job(spark, sf, str(tmp_path / "job")).collect()
    assert {r.model for r in rows} == {"lasso", "decision_tree", "random_forest", "bagged_trees"}
    assert all(r.test_r2 > 0 for r in rows) and sum(r.best for r in rows) == 1
    assert RandomForestRegressionModel.load(str(tmp_path / "job" / "random_forest")).getNumTrees == 100
    train = spark.read.option("header", True).option("sep", ";").csv(str(tmp_path / "job" / "train"))
    lasso = {r.name for r in spark.read.parquet(str(tmp_path / "job" / "lasso")).collect()}
    assert {*train.columns} - {"listing_id", "price"} == lasso - {"penalty", "intercept"}


def test_feature_elimination_rounds(spark, sf):
    rows = PM.price_feature_elimination(spark, sf).orderBy("round").collect()
    assert [r["n_features"] for r in rows] == list(range(len(PM.FEATURES), 0, -1))
    assert rows[-1]["removed"] is None and sum(r["chosen"] for r in rows) == 1


def test_network_history(spark, sf):
    hist = PM.photo_price_mlp(spark, sf).collect()
    assert 1 <= len(hist) <= 100
    assert all(r["val_loss"] == r["val_loss"] for r in hist)
