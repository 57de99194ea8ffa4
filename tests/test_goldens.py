"""Worked examples with known answers."""

import html

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions import cleaning as C
from quarry.functions import text as X
from quarry.operators import linear as L
from quarry.plans import houses as H

PRICES = [208500, 181500, 223500, 140000, 250000, 143000, 307000, 200000, 129900, 118000]
AREAS = [1710, 1262, 1786, 1717, 2198, 1362, 1694, 2090, 1774, 1077]
YEARS = [2003, 1976, 2001, 1915, 2000, 1993, 2004, 1973, 1931, 1939]


def test_least_squares_ten_houses(spark):
    df = spark.createDataFrame(list(zip(PRICES, AREAS, YEARS)), "sale_price long, gr_liv_area long, year_built int")
    w = dict(H.least_squares_weights(df, "sale_price", ["gr_liv_area", "year_built"]))
    assert w["intercept"] == pytest.approx(-2292238.02, abs=0.01)
    assert w["gr_liv_area"] == pytest.approx(59.2536529, rel=1e-8)
    assert w["year_built"] == pytest.approx(1207.8045, rel=1e-7)


def test_least_squares_needs_enough_rows(spark):
    df = spark.createDataFrame(list(zip(PRICES[:3], AREAS[:3], YEARS[:3])),
                               "sale_price long, gr_liv_area long, year_built int")
    with pytest.raises(ValueError):
        H.least_squares_weights(df, "sale_price", ["gr_liv_area", "year_built"])


def test_gradient_descent_five_rows():
    x = np.array([0.37020659, -0.48234664, 0.51483616, 0.38352774, 1.29888065])
    y = np.array(PRICES[:5], dtype=float)
    m = L.Moments(5.0, np.array([x.mean(), y.mean()]),
                  np.cov(np.vstack([x, y]), bias=True) * 5)
    path = L.gradient_descent_path(m, (0.0, 0.0), 0.01, 2000)
    assert path[-1][1] == pytest.approx(183845.8232, abs=1e-3)
    assert path[-1][2] == pytest.approx(40415.6645, abs=1e-3)
    assert path[0][3] == pytest.approx(float((y ** 2).mean()))


def test_zipcode_examples(spark):
    raw = ["2804", "2805", "2815", "280013", "28002\n20882", "28051\n28051", "", "-", "28", "08001", None,
           "28 004"]
    df = spark.createDataFrame([(r,) for r in raw], "z string")
    got = [r[0] for r in df.select(C.clean_zipcode(F.col("z"))).collect()]
    assert got == ["28004", "28005", "28015", "28013", "28002", "28051", None, None, None, None, None, "28 004"]


def test_square_metre_bounds(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 19.9, 20.0, 199.0, 199.5]], "m double")
    got = [r[0] for r in df.select(C.null_outside(F.col("m"), 20.0, 199.0)).collect()]
    assert got == [None, None, 20.0, 199.0, None]
    feet = spark.createDataFrame([(0.0,), (1000.0,), (None,)], "f double")
    got = [r[0] for r in feet.select(C.square_meters(F.col("f"))).collect()]
    assert got[0] is None and got[1] == pytest.approx(92.903) and got[2] is None


def test_host_days_parsing(spark):
    df = spark.createDataFrame([(" 2017-12-30 ",), ("2018-01-02",), ("30/12/2017",), ("",), (None,),
                                ("2017-02-30",)], "h string")
    got = [r[0] for r in df.select(C.days_until(F.col("h"))).collect()]
    assert got == [1, -2, None, None, None, None]


def test_only_references_are_decoded_in_python(spark):
    texts = ["a &amp b &copy;&copy; &nope; & &; x", "&", "no reference", "", None, "&#65;&#x42;&#0;&#x1;|&NewLine;|&notit; &ampx;", "&amp;lt;&lt;", "end &eacute;"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", X.decode_entities(F.col("t")).alias("d"))
    assert [r.d for r in df.collect()] == [t if t is None else html.unescape(t) for t in texts]
    evaluated = [line for line in df._jdf.queryExecution().optimizedPlan().toString().split("\n") if "ArrowEvalPython" in line]
    assert len(evaluated) == 1 and "regexp_extract_all" in evaluated[0]


def test_recipe_dot_product(spark):
    from quarry.plans.houses import keyed_dot

    q = spark.createDataFrame([(1, "a", 6.0), (1, "b", 14.0), (1, "c", 7.0), (1, "d", 11.0)],
                              "recipe long, ingredient string, qty double")
    c = spark.createDataFrame([("d", 0.45), ("a", 2.5), ("c", 0.006), ("b", 1.5)],
                              "ingredient string, cost double")
    r = keyed_dot(q, c, "ingredient", "recipe", "qty", "cost").first()
    assert r["cost"] == pytest.approx(40.992)

