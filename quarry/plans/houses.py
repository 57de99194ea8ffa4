"""House sales regressions, range filters and year series; recipe costs.

Least squares and gradient descent work from one pass of co-moments, so the
2,000-step descent path costs a single scan of the table.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import linear as L
from ..sources.tables import read_table

DEFAULT_BOUNDS = (("gr_liv_area", 500, 4000), ("sale_price", 50000, 600000))


def houses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "house_sales")


def least_squares_weights(df: DataFrame, label: str, features: list[str]) -> list[tuple[str, float]]:
    """(X'X)^-1 X'y with an intercept, over complete rows; fails unless n > d + 1."""
    m = L.comoments(df, features + [label])[None]
    if m.n <= len(features) + 1:
        raise ValueError(f"least squares needs more than {len(features) + 1} complete rows, got {int(m.n)}")
    fit = L.ols(m)
    return [("intercept", fit.intercept)] + [(f, float(w)) for f, w in zip(features, fit.coef)]


def house_least_squares(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of sale price on living area and year built, intercept first."""
    rows = least_squares_weights(houses(spark, folder), "sale_price", ["gr_liv_area", "year_built"])
    return spark.createDataFrame(rows, "term string, weight double")


def house_gradient_descent(spark: SparkSession, folder: str, w0: tuple[float, float] = (0.0, 0.0),
                           eta: float = 0.01, steps: int = 2000) -> DataFrame:
    """Gradient descent for price on the z-scored living area, weights and MSE before each step."""
    m = L.comoments(houses(spark, folder), ["gr_liv_area", "sale_price"])[None]
    path = descent_on_zscore(m, w0, eta, steps)
    return spark.createDataFrame(path, "iteration int, intercept double, slope double, mse double")


def descent_on_zscore(m: L.Moments, w0, eta: float, steps: int) -> list[tuple]:
    """Moments of (x, y) re-expressed for x standardised with the population deviation."""
    n = m.n
    if n == 0:
        return []
    var = m.comoment[0, 0] / n
    sd = math.sqrt(var) if var > 0 else 1.0
    z = L.Moments(n, np.array([0.0, m.mean[1]]),
                  np.array([[m.comoment[0, 0] / (sd * sd), m.comoment[0, 1] / sd],
                            [m.comoment[0, 1] / sd, m.comoment[1, 1]]]))
    return L.gradient_descent_path(z, w0, eta, steps)


def house_price_grid(spark: SparkSession, folder: str, points: int = 1000, pad: float = 500.0) -> DataFrame:
    """Fitted price line evaluated on an even grid of living areas."""
    df = houses(spark, folder)
    m = L.comoments(df, ["gr_liv_area", "sale_price"])[None]
    fit = L.ols(m)
    ext = df.where(F.col("gr_liv_area").isNotNull() & F.col("sale_price").isNotNull()) \
        .agg(F.min("gr_liv_area").alias("lo"), F.max("gr_liv_area").alias("hi")).first()
    lo, hi = float(ext["lo"]) - pad, float(ext["hi"]) + pad
    step = (hi - lo) / (points - 1)
    x = F.when(F.col("id") == points, F.lit(hi)).otherwise(F.lit(lo) + (F.col("id") - 1) * F.lit(step))
    grid = spark.range(1, points + 1).select(F.col("id").cast("int").alias("point"), x.alias("gr_liv_area"))
    return grid.select("point", "gr_liv_area",
                       (F.lit(fit.intercept) + F.lit(float(fit.coef[0])) * F.col("gr_liv_area")).alias("predicted"))


HOUSE_PRICE_GRID_SQL = """
WITH s AS (SELECT regr_intercept(sale_price, gr_liv_area) AS b, regr_slope(sale_price, gr_liv_area) AS w,
                  MIN(gr_liv_area) - 500 AS lo, MAX(gr_liv_area) + 500 AS hi
           FROM house_sales WHERE gr_liv_area IS NOT NULL AND sale_price IS NOT NULL),
g AS (SELECT range::INT AS point,
             CASE WHEN range = 1000 THEN hi ELSE lo + (range - 1) * ((hi - lo) / 999) END AS x, b, w
      FROM s, range(1, 1001))
SELECT point, x AS gr_liv_area, b + w * x AS predicted FROM g
"""


def range_filter(df: DataFrame, bounds, strict: bool = False) -> DataFrame:
    """Rows whose bounded columns are all present and within their bounds."""
    cond = None
    for col, lo, hi in bounds:
        c = F.col(col)
        ok = c.isNotNull() & ((c > lo) & (c < hi) if strict else c.between(lo, hi))
        cond = ok if cond is None else cond & ok
    return df.where(cond) if cond is not None else df


def house_range_filter(spark: SparkSession, folder: str, bounds=DEFAULT_BOUNDS, strict: bool = False) -> DataFrame:
    """House sales within the given bounds (inclusive unless ``strict``)."""
    return range_filter(houses(spark, folder), bounds, strict)


HOUSE_RANGE_FILTER_SQL = """
SELECT * FROM house_sales
WHERE gr_liv_area BETWEEN 500 AND 4000 AND sale_price BETWEEN 50000 AND 600000
"""


def yearly_price_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every year from the first to the last year built, with counts and the first sale looked up."""
    df = houses(spark, folder)
    per = df.groupBy(F.col("year_built").alias("year")).agg(
        F.count(F.lit(1)).alias("houses"), F.min("sale_id").alias("first_sale_id"),
        F.min_by("sale_price", "sale_id").alias("first_sale_price"))
    ext = df.agg(F.min("year_built").alias("lo"), F.max("year_built").alias("hi")).first()
    if ext["lo"] is None:
        return spark.createDataFrame([], "year int, houses bigint, first_sale_id bigint, first_sale_price bigint")
    years = spark.range(ext["lo"], ext["hi"] + 1).select(F.col("id").cast("int").alias("year"))
    return years.join(per, "year", "left").select(
        "year", F.coalesce("houses", F.lit(0)).cast("long").alias("houses"), "first_sale_id", "first_sale_price")


YEARLY_PRICE_SERIES_SQL = """
WITH y AS (SELECT range::INT AS year FROM range((SELECT MIN(year_built) FROM house_sales),
                                                (SELECT MAX(year_built) FROM house_sales) + 1)),
p AS (SELECT year_built AS year, COUNT(*) AS houses, MIN(sale_id) AS fid, arg_min(sale_price, sale_id) AS fp
      FROM house_sales GROUP BY 1)
SELECT y.year, COALESCE(p.houses, 0) AS houses, p.fid AS first_sale_id, p.fp AS first_sale_price
FROM y LEFT JOIN p USING (year)
"""


# ---------------------------------------------------------------- recipes

def keyed_dot(quantities: DataFrame, costs: DataFrame, key: str, by: str,
              qty: str, cost: str) -> DataFrame:
    """Per ``by``: matched lines and the sum of quantity x unit cost, paired by ``key``."""
    j = quantities.join(costs, key)
    return j.groupBy(by).agg(F.count(F.lit(1)).alias("lines"),
                             F.sum(F.col(qty).cast("double") * F.col(cost).cast("double")).alias("cost"))


def recipe_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Cost of each order's ingredients: quantities times part prices, joined by part key."""
    lines = read_table(spark, folder, "lineitem").select(
        F.col("l_orderkey").alias("recipe_id"), F.col("l_partkey").alias("ingredient"), "l_quantity")
    parts = read_table(spark, folder, "part").select(F.col("p_partkey").alias("ingredient"), "p_retailprice")
    return keyed_dot(lines, parts, "ingredient", "recipe_id", "l_quantity", "p_retailprice") \
        .select("recipe_id", "lines", "cost")


RECIPE_COST_SQL = """
SELECT l_orderkey AS recipe_id, COUNT(*) AS lines, SUM(l_quantity * p_retailprice) AS cost
FROM lineitem JOIN part ON l_partkey = p_partkey GROUP BY 1
"""
