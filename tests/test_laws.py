"""Invariants of queries whose exact output is not fixed, and runs over odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import houses, listings, price_models, reviews


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_correlations_and_eta_bounds(spark, sf):
    r = listings.listings_correlations(spark, sf).agg(F.min("r"), F.max("r")).first()
    assert -1 <= r[0] and r[1] <= 1
    e = listings.correlation_ratios(spark, sf).agg(F.min("eta"), F.max("eta")).first()
    assert 0 <= e[0] and e[1] <= 1


def test_tukey_matrix_is_symmetric(spark, sf):
    rows = {(r[0], r[1]): r[3] for r in listings.neighbourhood_tukey_pvalues(spark, sf).collect()}
    assert all(rows[(b, a)] == p for (a, b), p in rows.items())
    assert all(p == 1.0 for (a, b), p in rows.items() if a == b)


def test_silhouettes_in_range(spark, sf):
    vals = [r[1] for r in listings.neighbourhood_cluster_silhouette(spark, sf).collect() if r[1] is not None]
    assert all(-1 <= v <= 1 for v in vals)


def test_marginal_effect_constant(spark, sf):
    effects = {round(r["effect"], 9) for r in listings.square_meters_marginal_effect(spark, sf).collect()}
    assert len(effects) == 1


def test_pca_loadings_unit_length(spark, sf):
    rows = listings.listings_pca(spark, sf).groupBy("component").agg(F.sum(F.col("loading") ** 2).alias("s"))
    assert all(abs(r["s"] - 1) < 1e-9 for r in rows.collect())


def test_split_is_stable_and_near_share(spark, sf):
    a = price_models.listings_split(spark, sf)
    b = price_models.listings_split(spark, sf).repartition(3)
    assert a.exceptAll(b).count() == 0
    n = a.count()
    share = a.where(F.col("split") == "test").count() / n
    assert abs(share - 0.2) <= 0.005 + 3 * (0.2 * 0.8 / n) ** 0.5


def test_balanced_sample_sizes(spark, sf):
    got = {r[0]: r[1] for r in reviews.balanced_review_sample(spark, sf, n=50).groupBy("overall").count().collect()}
    full = {r[0]: r[1] for r in reviews.reviews(spark, sf).where(F.col("overall").isNotNull())
            .groupBy("overall").count().collect()}
    assert got == {k: min(50, v) for k, v in full.items()}


def test_tfidf_rows_unit_length(spark, sf):
    rows = reviews.review_tfidf(spark, sf).groupBy("review_id").agg(F.sum(F.col("weight") ** 2).alias("s"))
    assert rows.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_sequences_fixed_length(spark, sf):
    assert reviews.review_sequences(spark, sf).where(F.size("sequence") != 200).count() == 0


def test_lasso_close_to_least_squares(spark, sf):
    lasso = price_models.price_lasso_grid(spark, sf).where("chosen").first()["test_mse"]
    ols = price_models.price_regression_metrics(spark, sf).first()["mse"]
    assert lasso <= 1.01 * ols


def test_gradient_descent_rows(spark, sf):
    assert houses.house_gradient_descent(spark, sf, eta=1e-5, steps=50).count() == 51


ODD_QUERIES = [
    (listings.zipcode_clean, "listing_id"), (listings.listings_describe, None),
    (listings.neighbourhood_summary, None), (listings.listings_null_profile, None),
    (houses.yearly_price_series, None), (reviews.normalize_review_text, None),
    (listings.price_boxplot_by_room, None), (listings.nominal_associations, None),
]


@pytest.mark.parametrize("fn,_", ODD_QUERIES)
def test_runs_on_odd_tables(spark, data_dir, fn, _):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    fn(spark, odd).collect()


def test_lemmas_clean_each_text_once(spark, sf):
    assert "ArrowEvalPython" not in reviews.review_lemmas(spark, sf)._jdf.queryExecution().toString()


def test_sequences_clean_each_text_once(spark, sf):
    assert "ArrowEvalPython" not in reviews.review_sequences(spark, sf)._jdf.queryExecution().toString()
