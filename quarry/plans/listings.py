"""Rental listings: cleaning, profiling, summaries and statistical tests.

Every function takes ``(spark, folder)`` and returns a DataFrame.  SQL
constants beside them state the same results for DuckDB.
"""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..functions import distributions as D
from ..operators import linear as L
from ..operators import profiling as P
from ..operators import quantiles as Q
from ..operators import stats as S
from ..session import scratch_path
from ..sources.delimited import read_export, write_export
from ..sources.tables import read_table, row_count_at_most

ID_COLUMNS = ("listing_id", "host_id")
NOMINAL = ["city", "neighbourhood_cleansed", "zipcode", "property_type", "room_type", "bed_type"]
NUMERIC = ["latitude", "longitude", "accommodates", "bathrooms", "bedrooms", "beds", "square_feet", "price",
           "weekly_price", "monthly_price", "security_deposit", "cleaning_fee", "guests_included",
           "extra_people", "minimum_nights", "availability_30", "availability_60", "availability_90",
           "availability_365", "number_of_reviews", "review_scores_rating"]
AREA_PREDICTORS = ["accommodates", "bathrooms", "bedrooms", "beds", "price", "guests_included",
                   "extra_people", "review_scores_rating"]
EFFECT_PREDICTORS = ["accommodates", "bathrooms", "bedrooms", "beds", "price"]
PCA_COLUMNS = ["accommodates", "bathrooms", "bedrooms", "beds", "price", "guests_included", "extra_people",
               "review_scores_rating", "latitude", "longitude", "square_meters"]
MAIN_CITY = "Ciudad Central"
ANCHOR = dt.date(2017, 12, 31)

# Bound on groups (neighbourhoods, room types) whose k x k results reach the Spark driver.
MAX_GROUPS = 5000


def listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listings")


def with_square_meters(df: DataFrame) -> DataFrame:
    return df.withColumn("square_meters", C.square_meters(F.col("square_feet")))


# ---------------------------------------------------------------- cleaning

def zipcode_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Postcodes with known typos repaired and impossible ones nulled."""
    df = listings(spark, folder)
    return df.select("listing_id", F.col("zipcode").alias("zipcode_raw"),
                     C.clean_zipcode(F.col("zipcode")).alias("zipcode"))


ZIPCODE_CLEAN_SQL = """
WITH f AS (
  SELECT listing_id, zipcode AS zipcode_raw,
         CASE zipcode WHEN '2804' THEN '28004' WHEN '2805' THEN '28005' WHEN '2815' THEN '28015'
              WHEN '280013' THEN '28013' WHEN '28002' || chr(10) || '20882' THEN '28002'
              WHEN '28051' || chr(10) || '28051' THEN '28051' ELSE zipcode END AS z
  FROM listings)
SELECT listing_id, zipcode_raw,
       CASE WHEN z IS NULL OR z = '' OR z = '-' OR length(z) = 2 OR NOT starts_with(z, '28') THEN NULL ELSE z END
FROM f
"""


def square_meters_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Floor area in square metres, blanked outside 20 to 199."""
    df = listings(spark, folder)
    return df.select("listing_id", "square_feet", C.square_meters(F.col("square_feet")).alias("square_meters"))


SQM_EXPR = "CASE WHEN square_feet * 0.092903 BETWEEN 20 AND 199 THEN square_feet * 0.092903 END"
SQUARE_METERS_CLEAN_SQL = f"SELECT listing_id, square_feet, {SQM_EXPR} AS square_meters FROM listings"


def host_days(spark: SparkSession, folder: str, anchor: dt.date = ANCHOR) -> DataFrame:
    """Signed days from each host's start date to ``anchor``."""
    df = listings(spark, folder)
    return df.select("listing_id", "host_since", C.days_until(F.col("host_since"), anchor).alias("host_days"))


HOST_DAYS_EXPR = ("CASE WHEN regexp_full_match(trim(host_since), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                  "THEN CAST(DATE '2017-12-31' - CAST(try_strptime(trim(host_since), '%Y-%m-%d') AS DATE) AS INTEGER) END")
HOST_DAYS_SQL = f"SELECT listing_id, host_since, {HOST_DAYS_EXPR} AS host_days FROM listings"


def drop_empty_groups(df: DataFrame, key: str, col: str) -> DataFrame:
    """Rows of groups (null a group) holding at least one non-null ``col``.

    The group test is an aggregate (one row per group), joined back with a
    null-safe semi join, so no group's rows are gathered in one place.
    """
    keep = df.groupBy(key).agg(F.count(col).alias("__c")).where(F.col("__c") > 0).select(F.col(key).alias("__k"))
    return df.join(keep, df[key].eqNullSafe(keep["__k"]), "left_semi")


def drop_empty_neighbourhoods(spark: SparkSession, folder: str) -> DataFrame:
    """Listings outside neighbourhoods where no listing has a usable floor area."""
    df = with_square_meters(listings(spark, folder))
    kept = drop_empty_groups(df, "neighbourhood_cleansed", "square_meters")
    return kept.select("listing_id", F.col("neighbourhood_cleansed").alias("neighbourhood"), "square_meters")


DROP_EMPTY_NEIGHBOURHOODS_SQL = f"""
WITH l AS (SELECT *, {SQM_EXPR} AS sqm FROM listings),
k AS (SELECT neighbourhood_cleansed AS nb FROM l GROUP BY 1 HAVING COUNT(sqm) > 0)
SELECT listing_id, neighbourhood_cleansed AS neighbourhood, sqm AS square_meters
FROM l WHERE EXISTS (SELECT 1 FROM k WHERE k.nb IS NOT DISTINCT FROM l.neighbourhood_cleansed)
"""


def clean_table(df: DataFrame, anchor: dt.date = ANCHOR) -> DataFrame:
    """The cleaned listings table the statistics and mining work start from."""
    df = with_square_meters(df)
    df = drop_empty_groups(df, "neighbourhood_cleansed", "square_meters")
    return df.select(
        "listing_id", F.trim("city").alias("city"), F.col("neighbourhood_cleansed").alias("neighbourhood"),
        C.clean_zipcode(F.col("zipcode")).alias("zipcode"), "room_type", "property_type", "accommodates",
        "bathrooms", "bedrooms", "beds", "price", "review_scores_rating", "square_meters",
        C.days_until(F.col("host_since"), anchor).alias("host_days"))


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Delimited text with a header row and no index column."""
    df.write.mode("overwrite").option("header", True).option("sep", sep).csv(path)


def listings_clean_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean the listings and save them as delimited text; returns the table."""
    table = clean_table(listings(spark, folder))
    write_delimited(table, out or scratch_path(spark, "listings-clean"))
    return table


LISTINGS_CLEAN_TABLE_SQL = f"""
WITH l AS (SELECT *, {SQM_EXPR} AS sqm, {HOST_DAYS_EXPR} AS hd,
         CASE zipcode WHEN '2804' THEN '28004' WHEN '2805' THEN '28005' WHEN '2815' THEN '28015'
              WHEN '280013' THEN '28013' WHEN '28002' || chr(10) || '20882' THEN '28002'
              WHEN '28051' || chr(10) || '28051' THEN '28051' ELSE zipcode END AS z
  FROM listings),
k AS (SELECT neighbourhood_cleansed AS nb FROM l GROUP BY 1 HAVING COUNT(sqm) > 0)
SELECT listing_id, trim(city) AS city, neighbourhood_cleansed AS neighbourhood,
       CASE WHEN z IS NULL OR z = '' OR z = '-' OR length(z) = 2 OR NOT starts_with(z, '28') THEN NULL ELSE z END AS zipcode,
       room_type, property_type, accommodates, bathrooms, bedrooms, beds, price, review_scores_rating,
       sqm AS square_meters, hd AS host_days
FROM l WHERE EXISTS (SELECT 1 FROM k WHERE k.nb IS NOT DISTINCT FROM l.neighbourhood_cleansed)
"""


# ---------------------------------------------------------------- profiles

def listings_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the listings table and each column's type and nominal flag."""
    return P.table_profile(listings(spark, folder))


def listings_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column, ranked by share."""
    return P.null_profile(listings(spark, folder))


def listings_describe(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, deviation, quartiles and extremes of each numeric column."""
    df = listings(spark, folder)
    return P.describe(df, P.numeric_columns(df, ID_COLUMNS))


def listings_feature_screening(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Columns to drop before modelling: mostly missing, or a single value."""
    return P.feature_screening(listings(spark, folder), threshold)


def _describe_sql(columns: list[str]) -> str:
    parts = []
    for c in columns:
        v = f"CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END"
        parts.append(f"""SELECT '{c}' AS column_name, COUNT({v}) AS count, AVG({v}) AS mean,
          CASE WHEN COUNT({v}) >= 2 THEN STDDEV_SAMP({v}) END AS stddev, MIN({v}) AS min,
          quantile_cont({v}, 0.25) AS q1, quantile_cont({v}, 0.5) AS median, quantile_cont({v}, 0.75) AS q3,
          MAX({v}) AS max FROM listings""")
    return "\nUNION ALL\n".join(parts)


LISTINGS_DESCRIBE_SQL = _describe_sql(NUMERIC)


def square_feet_zero_share(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage of stated floor areas that are zero."""
    df = listings(spark, folder)
    r = df.agg(F.count("square_feet").alias("stated"), F.count_if(F.col("square_feet") == 0).alias("zeros"))
    pct = F.when(F.col("stated") > 0, F.bround(100.0 * F.col("zeros") / F.col("stated"), 2))
    return r.select("stated", "zeros", pct.alias("zero_pct"))


SQUARE_FEET_ZERO_SHARE_SQL = """
SELECT COUNT(square_feet) AS stated, COUNT(*) FILTER (WHERE square_feet = 0) AS zeros,
       CASE WHEN COUNT(square_feet) > 0 THEN round_even(100.0 * COUNT(*) FILTER (WHERE square_feet = 0) / COUNT(square_feet), 2) END
FROM listings
"""


def property_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Listings per property type and their share of typed listings."""
    counts = P.value_counts(listings(spark, folder), "property_type", "listings")
    return P.shares(counts, "listings").select("property_type", "listings", "share")


PROPERTY_TYPE_COUNTS_SQL = """
SELECT property_type, COUNT(*) AS listings, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM listings WHERE property_type IS NOT NULL GROUP BY property_type
"""


def top_property_types(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k most and k least frequent property types."""
    counts = P.value_counts(listings(spark, folder), "property_type", "listings")
    return P.top_and_bottom(counts, "property_type", "listings", k).select("end", "rank", "property_type", "listings")


TOP_PROPERTY_TYPES_SQL = """
WITH c AS (SELECT property_type, COUNT(*) AS listings FROM listings WHERE property_type IS NOT NULL GROUP BY 1),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY listings DESC, property_type) AS rm,
             ROW_NUMBER() OVER (ORDER BY listings ASC, property_type) AS rl FROM c)
SELECT 'most' AS "end", rm::INT AS rank, property_type, listings FROM r WHERE rm <= 5
UNION ALL
SELECT 'least', rl::INT, property_type, listings FROM r WHERE rl <= 5
"""


def city_neighbourhoods(spark: SparkSession, folder: str, city: str = MAIN_CITY) -> DataFrame:
    """Neighbourhoods of the main city with their listing counts."""
    df = listings(spark, folder)
    return (df.where(C.same_text(F.col("city"), city) & F.col("neighbourhood_cleansed").isNotNull())
            .groupBy(F.col("neighbourhood_cleansed").alias("neighbourhood"))
            .agg(F.count(F.lit(1)).alias("listings")))


CITY_NEIGHBOURHOODS_SQL = """
SELECT neighbourhood_cleansed AS neighbourhood, COUNT(*) AS listings FROM listings
WHERE lower(trim(city)) = 'ciudad central' AND neighbourhood_cleansed IS NOT NULL GROUP BY 1
"""


def neighbourhood_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per neighbourhood: listings, mean price, mean area and missing counts."""
    df = listings(spark, folder)
    sqm = F.col("square_feet") * C.SQFT_TO_SQM
    return df.groupBy(F.col("neighbourhood_cleansed").alias("neighbourhood")).agg(
        F.count(F.lit(1)).alias("listings"), F.avg("price").alias("mean_price"),
        F.count_if(F.col("price").isNull()).alias("missing_price"), F.avg(sqm).alias("mean_square_meters"),
        F.count_if(F.col("square_feet").isNull()).alias("missing_area"))


NEIGHBOURHOOD_SUMMARY_SQL = """
SELECT neighbourhood_cleansed AS neighbourhood, COUNT(*) AS listings, AVG(price) AS mean_price,
       COUNT(*) FILTER (WHERE price IS NULL) AS missing_price, AVG(square_feet * 0.092903) AS mean_square_meters,
       COUNT(*) FILTER (WHERE square_feet IS NULL) AS missing_area
FROM listings GROUP BY 1
"""


def room_property_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Listings per (room type, property type) pair that occurs."""
    return listings(spark, folder).groupBy("room_type", "property_type").agg(F.count(F.lit(1)).alias("listings"))


ROOM_PROPERTY_CROSSTAB_SQL = "SELECT room_type, property_type, COUNT(*) AS listings FROM listings GROUP BY 1, 2"


def top_neighbourhoods_by_price(spark: SparkSession, folder: str, k: int = 5, min_count: int = 100) -> DataFrame:
    """The k neighbourhoods with the highest mean price among those with more than ``min_count`` listings."""
    df = with_square_meters(listings(spark, folder))
    g = (df.where(F.col("neighbourhood_cleansed").isNotNull())
         .groupBy(F.col("neighbourhood_cleansed").alias("neighbourhood"))
         .agg(F.count(F.lit(1)).alias("listings"), F.avg("price").alias("mean_price"),
              F.avg("square_meters").alias("mean_square_meters"))
         .where((F.col("listings") > min_count) & F.col("mean_price").isNotNull()))
    top = g.orderBy(F.desc("mean_price"), "neighbourhood").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("mean_price"), "neighbourhood")).cast("int").alias("rank"),
                      "neighbourhood", "listings", "mean_price", "mean_square_meters")


TOP_NEIGHBOURHOODS_BY_PRICE_SQL = f"""
WITH g AS (SELECT neighbourhood_cleansed AS neighbourhood, COUNT(*) AS listings, AVG(price) AS mean_price,
                  AVG({SQM_EXPR}) AS mean_square_meters
           FROM listings WHERE neighbourhood_cleansed IS NOT NULL GROUP BY 1
           HAVING COUNT(*) > 100 AND AVG(price) IS NOT NULL)
SELECT * FROM (SELECT ROW_NUMBER() OVER (ORDER BY mean_price DESC, neighbourhood)::INT AS rank, * FROM g) WHERE rank <= 5
"""


# ---------------------------------------------------------------- price distribution

def price_histogram(spark: SparkSession, folder: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of nightly prices."""
    return Q.histogram(listings(spark, folder), "price", bins)


PRICE_HISTOGRAM_SQL = """
WITH v AS (SELECT price AS x FROM listings WHERE price IS NOT NULL AND NOT isnan(price)),
s AS (SELECT COUNT(*) AS n, MIN(x) AS lo, MAX(x) AS hi, (MAX(x) - MIN(x)) / 30 AS step FROM v),
b AS (SELECT range::INT AS bin FROM range(1, 31)),
e AS (SELECT bin, lo + (bin - 1) * step AS l, CASE WHEN bin = 30 THEN hi ELSE lo + bin * step END AS h, n FROM b, s),
c AS (SELECT e.bin, COUNT(v.x) AS cnt FROM e LEFT JOIN v
        ON v.x >= e.l AND (v.x < e.h OR (e.bin = 30 AND v.x <= e.h)) GROUP BY e.bin)
SELECT e.bin, l AS lo, h AS hi, cnt AS count, cnt / (n * (h - l)) AS density
FROM e JOIN c USING (bin)
"""


def price_boxplot_by_room(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of price per room type."""
    return Q.boxplot_stats(listings(spark, folder), "price", "room_type")


PRICE_BOXPLOT_BY_ROOM_SQL = """
WITH v AS (SELECT room_type, price AS x FROM listings WHERE price IS NOT NULL),
q AS (SELECT room_type, COUNT(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY 1)
SELECT q.room_type, n, q1, median, q3,
       MIN(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       MAX(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       COUNT(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN v ON q.room_type IS NOT DISTINCT FROM v.room_type
GROUP BY q.room_type, n, q1, median, q3
"""


def price_density_by_room(spark: SparkSession, folder: str, points: int = 512) -> DataFrame:
    """Gaussian kernel density of price per room type on a 512-point grid."""
    return Q.kernel_density(listings(spark, folder), "price", "room_type", points)


PRICE_DENSITY_BY_ROOM_SQL = """
WITH v AS (SELECT room_type, price AS x FROM listings WHERE price IS NOT NULL AND NOT isnan(price)),
s AS (SELECT room_type, COUNT(*) AS n, STDDEV_SAMP(x) AS sd,
             (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) / 1.34 AS iq, MIN(x) AS lo, MAX(x) AS hi
      FROM v GROUP BY 1),
h AS (SELECT *, 0.9 * (CASE WHEN sd > 0 AND iq > 0 THEN least(sd, iq) WHEN sd > 0 THEN sd WHEN iq > 0 THEN iq ELSE 0 END)
                  * pow(n, -0.2) AS bw FROM s),
g AS (SELECT room_type, n, bw, p.range::INT AS point,
             (lo - 3 * bw) + (p.range - 1) * ((hi + 3 * bw) - (lo - 3 * bw)) / 511 AS gx
      FROM h, range(1, 513) p WHERE n >= 2 AND bw > 0)
SELECT g.room_type, point, gx AS x, SUM(exp(-0.5 * ((gx - x) / bw) * ((gx - x) / bw))) / (n * bw * sqrt(2 * pi())) AS density
FROM g JOIN v ON g.room_type IS NOT DISTINCT FROM v.room_type
GROUP BY g.room_type, point, gx, n, bw
"""


def price_iqr_fences(spark: SparkSession, folder: str, k: float = 1.5) -> DataFrame:
    """Price outlier fences from midpoint quartiles."""
    return Q.midpoint_fences(listings(spark, folder), "price", k)


PRICE_IQR_FENCES_SQL = """
WITH v AS (SELECT price AS x, ROW_NUMBER() OVER (ORDER BY price) - 1 AS i FROM listings WHERE price IS NOT NULL),
n AS (SELECT COUNT(*) AS n FROM v),
q AS (SELECT n,
        (SELECT AVG(x) FROM v WHERE i IN (floor((n - 1) * 0.25), ceil((n - 1) * 0.25))) AS q1,
        (SELECT AVG(x) FROM v WHERE i IN (floor((n - 1) * 0.75), ceil((n - 1) * 0.75))) AS q3 FROM n)
SELECT n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q
"""


def price_quantiles_approx(spark: SparkSession, folder: str,
                           probs: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """Approximate price quantiles per neighbourhood from a bounded sketch."""
    df = listings(spark, folder)
    out = Q.approx_quantiles(df, "price", "neighbourhood_cleansed", list(probs), accuracy=1000)
    return out.select(F.col("neighbourhood_cleansed").alias("neighbourhood"), "p", "n", "price")


# ---------------------------------------------------------------- associations

def listings_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of numeric columns, upper triangle."""
    df = listings(spark, folder)
    return S.pairwise_correlations(df, P.numeric_columns(df, ID_COLUMNS))


def _corr_sql(columns: list[str]) -> str:
    parts = []
    for i, a in enumerate(columns):
        for b in columns[i + 1:]:
            ok = f"{a} IS NOT NULL AND {b} IS NOT NULL AND NOT isnan({a}::DOUBLE) AND NOT isnan({b}::DOUBLE)"
            parts.append(f"""SELECT '{a}' AS col_a, '{b}' AS col_b, COUNT(*) FILTER (WHERE {ok}) AS n,
              CASE WHEN COUNT(*) FILTER (WHERE {ok}) >= 2 AND VAR_POP({a}) FILTER (WHERE {ok}) > 0
                        AND VAR_POP({b}) FILTER (WHERE {ok}) > 0
                   THEN greatest(-1, least(1, CORR({a}, {b}) FILTER (WHERE {ok}))) END AS r FROM listings""")
    return "SELECT col_a, col_b, n, r, abs(r) AS abs_r FROM (" + "\nUNION ALL\n".join(parts) + ")"


LISTINGS_CORRELATIONS_SQL = _corr_sql(NUMERIC)


def nominal_associations(spark: SparkSession, folder: str) -> DataFrame:
    """Bias-corrected Cramer's V between nominal columns."""
    return S.cramers_v(listings(spark, folder), NOMINAL)


def _cramers_sql(columns: list[str]) -> str:
    parts = []
    for i, a in enumerate(columns):
        for b in columns[i + 1:]:
            parts.append(f"""SELECT '{a}' AS col_a, '{b}' AS col_b, {a}::VARCHAR AS va, {b}::VARCHAR AS vb
                             FROM listings WHERE {a} IS NOT NULL AND {b} IS NOT NULL""")
    return f"""
WITH p AS ({' UNION ALL '.join(parts)}),
c AS (SELECT col_a, col_b, va, vb, COUNT(*) AS o FROM p GROUP BY ALL),
r AS (SELECT col_a, col_b, va, SUM(o) AS ra FROM c GROUP BY ALL),
k AS (SELECT col_a, col_b, vb, SUM(o) AS cb FROM c GROUP BY ALL),
s AS (SELECT c.col_a, c.col_b, SUM(o * o / (ra * cb)) AS s, SUM(o) AS n, COUNT(DISTINCT c.va) AS r,
             COUNT(DISTINCT c.vb) AS k
      FROM c JOIN r USING (col_a, col_b, va) JOIN k USING (col_a, col_b, vb) GROUP BY ALL),
m AS (SELECT *, greatest(0, n * (s - 1) / n - (k - 1) * (r - 1) / (n - 1)) AS phi2,
             least(k - (k - 1) * (k - 1) / (n - 1) - 1, r - (r - 1) * (r - 1) / (n - 1) - 1) AS mm FROM s)
SELECT col_a, col_b, n, CASE WHEN n >= 2 AND mm > 0 THEN sqrt(phi2 / mm) END AS cramers_v FROM m
"""


NOMINAL_ASSOCIATIONS_SQL = _cramers_sql(NOMINAL)


def correlation_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation ratio eta between each nominal and each numeric column."""
    df = listings(spark, folder)
    return S.correlation_ratios(df, NOMINAL, P.numeric_columns(df, ID_COLUMNS))


def _eta_sql(nominal: list[str], numeric: list[str]) -> str:
    parts = []
    for a in nominal:
        for b in numeric:
            parts.append(f"""SELECT '{a}' AS nominal, '{b}' AS numeric, {a}::VARCHAR AS lv, {b}::DOUBLE AS x
                             FROM listings WHERE {a} IS NOT NULL AND {b} IS NOT NULL AND NOT isnan({b}::DOUBLE)""")
    return f"""
WITH p AS ({' UNION ALL '.join(parts)}),
g AS (SELECT nominal, numeric, AVG(x) AS gm, COUNT(*) AS n FROM p GROUP BY ALL),
l AS (SELECT nominal, numeric, lv, COUNT(*) AS nl, AVG(x) AS ml FROM p GROUP BY ALL),
sb AS (SELECT nominal, numeric, SUM(nl * (ml - gm) * (ml - gm)) AS ssb FROM l JOIN g USING (nominal, numeric) GROUP BY ALL),
st AS (SELECT nominal, numeric, SUM((x - gm) * (x - gm)) AS sst FROM p JOIN g USING (nominal, numeric) GROUP BY ALL),
allp AS (SELECT DISTINCT a.nominal, b.numeric FROM (VALUES {', '.join(f"('{x}')" for x in nominal)}) a(nominal),
         (VALUES {', '.join(f"('{x}')" for x in numeric)}) b(numeric))
SELECT allp.nominal, allp.numeric, COALESCE(g.n, 0) AS n,
       CASE WHEN g.n > 0 AND sst > 0 THEN least(1, sqrt(ssb / sst)) END AS eta
FROM allp LEFT JOIN g USING (nominal, numeric) LEFT JOIN sb USING (nominal, numeric) LEFT JOIN st USING (nominal, numeric)
"""


CORRELATION_RATIOS_SQL = _eta_sql(NOMINAL, NUMERIC)


def association_matrix(df: DataFrame, nominal: list[str], numeric: list[str]) -> DataFrame:
    """Mixed-type associations of every column pair (a before b in table order)."""
    order = {c: i for i, c in enumerate(df.columns)}
    corr = S.pairwise_correlations(df, numeric).select("col_a", "col_b", F.col("abs_r").alias("association"))
    cv = S.cramers_v(df, nominal).select("col_a", "col_b", F.col("cramers_v").alias("association"))
    eta = S.correlation_ratios(df, nominal, numeric)
    pos = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    first = F.when(pos[F.col("nominal")] < pos[F.col("numeric")], F.col("nominal")).otherwise(F.col("numeric"))
    second = F.when(pos[F.col("nominal")] < pos[F.col("numeric")], F.col("numeric")).otherwise(F.col("nominal"))
    eta = eta.select(first.alias("col_a"), second.alias("col_b"), F.col("eta").alias("association"))
    return corr.unionByName(cv).unionByName(eta)


def strong_association_pairs(df: DataFrame, nominal: list[str], numeric: list[str],
                             threshold: float = 0.85, perfect: bool = False) -> DataFrame:
    """Pairs associated above ``threshold``; exact ones (1.0) only if ``perfect``.  Missing values count as 0."""
    filled = df.fillna(0, subset=numeric).fillna("0", subset=nominal)
    m = association_matrix(filled, nominal, numeric)
    return (m.where((F.col("association") > threshold) & (F.lit(perfect) | (F.col("association") != 1.0)))
            .select("col_a", "col_b", "association", F.col("col_b").alias("dropped")))


def strong_associations(spark: SparkSession, folder: str, threshold: float = 0.85) -> DataFrame:
    """Pairs of columns associated above ``threshold`` and the column to drop."""
    df = listings(spark, folder)
    return strong_association_pairs(df, NOMINAL, P.numeric_columns(df, ID_COLUMNS), threshold)


def columns_to_keep(train: DataFrame, pairs_path: str, nominal: list[str], protected: tuple[str, ...], sparse: float = 0.5, threshold: float = 0.85) -> list[str]:
    """Columns that are neither sparse, constant nor redundant on training rows.

    Sparse and constant columns go first; of every strongly associated pair
    among the others the later column goes.  The pairs are saved as a table.
    """
    screened = {r["column_name"] for r in P.feature_screening(train, sparse).collect()} - {*protected}
    left = [c for c in train.columns if c not in screened]
    numeric = [c for c in P.numeric_columns(train, ID_COLUMNS) if c in left]
    strong_association_pairs(train.select(left), [c for c in nominal if c in left], numeric, threshold, perfect=True).coalesce(1).write.parquet(pairs_path)
    redundant = {r["dropped"] for r in train.sparkSession.read.parquet(pairs_path).collect()} - {*protected}
    return [c for c in left if c not in redundant]


def reduce_columns(train: DataFrame, test: DataFrame, out: str, nominal: list[str], protected: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``columns_to_keep`` of the training rows, saved as delimited text under ``out`` and read back."""
    kept = columns_to_keep(train, os.path.join(out, "pairs"), nominal, protected)
    sides = []
    for name, side in (("train", train), ("test", test)):
        side = side.select(kept)
        write_export(side, os.path.join(out, name))
        sides.append(read_export(train.sparkSession, os.path.join(out, name), side.schema))
    return sides[0], sides[1]


def listings_reduced_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Columns of the reduced training and test tables, with how many values each holds."""
    df = listings(spark, folder)
    training = F.coalesce(F.pmod("listing_id", F.lit(5)) != 0, F.lit(False))
    sides = reduce_columns(df.where(training), df.where(~training), out or scratch_path(spark, "listings-reduced"), NOMINAL, (*ID_COLUMNS, "price"))
    profiles = []
    for name, side in zip(("train", "test"), sides):
        counts = side.agg(F.count(F.lit(1)).alias("n"), *(F.count_if(~P.is_missing(side, c)).alias(f"c{i}") for i, c in enumerate(side.columns)))
        lines = F.array(*(F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.col("n").alias("row_count"), F.col(f"c{i}").alias("filled"))
                          for i, c in enumerate(side.columns)))
        profiles.append(counts.select(F.lit(name).alias("split"), F.explode(lines).alias("line")).select("split", "line.*"))
    return profiles[0].unionByName(profiles[1])


# ---------------------------------------------------------------- group tests

def _anova_rows(df: DataFrame, col: str, by: str) -> list[tuple]:
    groups = S.group_moments(df, col, by)
    if len(groups) > MAX_GROUPS:
        raise ValueError(f"{len(groups)} groups exceed the bound of {MAX_GROUPS}")
    return groups


def price_anova_by_room(spark: SparkSession, folder: str, below: float = 100.0) -> DataFrame:
    """One-way ANOVA of price under ``below`` across room types."""
    df = listings(spark, folder).where(F.col("room_type").isNotNull() & (F.col("price") < below))
    rows = S.one_way_anova(_anova_rows(df, "price", "room_type"))
    return spark.createDataFrame(rows, "source string, df bigint, sum_sq double, mean_sq double, "
                                       "f_value double, p_value double")


def price_kruskal_wallis_by_room(spark: SparkSession, folder: str, below: float = 100.0) -> DataFrame:
    """Kruskal-Wallis rank test of price under ``below`` across room types."""
    df = listings(spark, folder).where(F.col("room_type").isNotNull() & (F.col("price") < below))
    n, k, h, dof, p = S.kruskal_wallis(df, "price", "room_type")
    return spark.createDataFrame([(n, k, h, dof, p)], "n bigint, groups int, statistic double, df int, p_value double")


def _area_groups(spark: SparkSession, folder: str) -> list[tuple]:
    df = with_square_meters(listings(spark, folder)).where(
        F.col("square_meters").isNotNull() & F.col("neighbourhood_cleansed").isNotNull())
    groups = _anova_rows(df, "square_meters", "neighbourhood_cleansed")
    return sorted(groups, key=lambda g: g[0].encode("utf-8"))


def tukey_table(spark: SparkSession, folder: str) -> list[tuple]:
    return S.tukey_hsd(_area_groups(spark, folder))


def neighbourhood_tukey_pvalues(spark: SparkSession, folder: str) -> DataFrame:
    """Tukey HSD p-values of floor area for every pair of neighbourhoods."""
    return spark.createDataFrame(tukey_table(spark, folder),
                                 "neighbourhood_a string, neighbourhood_b string, diff double, p_adj double")


def _cluster_inputs(spark: SparkSession, folder: str):
    table = tukey_table(spark, folder)
    names = sorted({r[0] for r in table}, key=lambda s: s.encode("utf-8"))
    idx = {n: i for i, n in enumerate(names)}
    k = len(names)
    prof = np.zeros((k, k))
    for a, b, _, p in table:
        prof[idx[a], idx[b]] = 1.0 - (p if p is not None else 0.0)
    dist = np.sqrt(((prof[:, None, :] - prof[None, :, :]) ** 2).sum(axis=2))
    return names, dist


def neighbourhood_cluster_labels(spark: SparkSession, folder: str, height: float = 1.0):
    names, dist = _cluster_inputs(spark, folder)
    labels = S.complete_linkage(names, dist, height)
    return names, dist, labels


def neighbourhood_clusters(spark: SparkSession, folder: str, height: float = 1.0) -> DataFrame:
    """Neighbourhoods grouped by complete-linkage clustering of their Tukey profiles."""
    names, _, labels = neighbourhood_cluster_labels(spark, folder, height)
    sizes = {lab: labels.count(lab) for lab in set(labels)}
    return spark.createDataFrame([(n, lab, sizes[lab]) for n, lab in zip(names, labels)],
                                 "neighbourhood string, cluster int, cluster_size int")


def label_listings(listings_df: DataFrame, clusters: DataFrame) -> DataFrame:
    """Attach each neighbourhood's cluster to its listing rows (the label table is bounded by k)."""
    lab = clusters.select(F.col("neighbourhood").alias("neighbourhood_cleansed"), "cluster")
    return listings_df.join(F.broadcast(lab), "neighbourhood_cleansed", "left")


def neighbourhood_cluster_silhouette(spark: SparkSession, folder: str, height: float = 1.0) -> DataFrame:
    """Silhouette of each neighbourhood in the floor-area clustering."""
    names, dist, labels = neighbourhood_cluster_labels(spark, folder, height)
    sil = S.silhouettes(dist, labels)
    return spark.createDataFrame(list(zip(names, sil)), "neighbourhood string, silhouette double")


def three_bedroom_binomial_test(spark: SparkSession, folder: str, neighbourhood: str | None = None,
                                p0: float = 0.5) -> DataFrame:
    """Share of three-bedroom listings in one neighbourhood with an exact binomial test."""
    df = listings(spark, folder)
    if neighbourhood is None:
        top = (df.where(F.col("neighbourhood_cleansed").isNotNull())
               .groupBy("neighbourhood_cleansed").agg(F.count(F.lit(1)).alias("c"))
               .orderBy(F.desc("c"), "neighbourhood_cleansed").first())
        neighbourhood = top["neighbourhood_cleansed"]
    r = (df.where((F.col("neighbourhood_cleansed") == neighbourhood) & F.col("bedrooms").isNotNull())
         .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("bedrooms") == 3).alias("s")).first())
    n, s = int(r["n"]), int(r["s"])
    est = s / n if n else None
    p = D.binom_test_two_sided(s, n, p0) if n else None
    lo, hi = D.clopper_pearson(s, n) if n else (None, None)
    return spark.createDataFrame([(neighbourhood, n, s, est, p, lo, hi)],
                                 "neighbourhood string, n bigint, successes bigint, estimate double, "
                                 "p_value double, ci_low double, ci_high double")


# ---------------------------------------------------------------- floor-area models

def _complete(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = None
    for c in cols:
        x = F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
        cond = x if cond is None else cond & x
    return df.where(cond)


def area_moments(spark: SparkSession, folder: str, predictors: list[str]) -> L.Moments:
    df = with_square_meters(listings(spark, folder))
    return L.comoments(df, predictors + ["square_meters"])[None]


def square_meters_regression_summary(spark: SparkSession, folder: str) -> DataFrame:
    """OLS of floor area on size and price terms with tests and 95% intervals."""
    m = area_moments(spark, folder, AREA_PREDICTORS)
    rows = L.regression_table(m, AREA_PREDICTORS)
    cols = ["term", "estimate", "std_error", "t_value", "p_value", "ci_low", "ci_high", "r_squared",
            "adj_r_squared", "f_statistic", "df_residual"]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows],
                                 "term string, estimate double, std_error double, t_value double, p_value double, "
                                 "ci_low double, ci_high double, r_squared double, adj_r_squared double, "
                                 "f_statistic double, df_residual bigint")


def square_meters_gaussian_glm(spark: SparkSession, folder: str) -> DataFrame:
    """Deviance and AIC of the Gaussian identity-link model of floor area."""
    m = area_moments(spark, folder, AREA_PREDICTORS)
    fit = L.ols(m)
    n, p = m.n, fit.rank
    null_dev = float(m.comoment[-1, -1])
    aic = L.aic_gaussian(fit.rss, n, p) if n > 0 and fit.rss > 0 else None
    return spark.createDataFrame([(int(n), fit.rss, null_dev, int(n - p), int(n - 1), aic)],
                                 "n bigint, deviance double, null_deviance double, df_residual bigint, "
                                 "df_null bigint, aic double")


def square_meters_stepwise_aic(spark: SparkSession, folder: str, max_steps: int = 10) -> DataFrame:
    """Both-direction stepwise AIC selection of floor-area terms."""
    m = area_moments(spark, folder, AREA_PREDICTORS)
    path = L.stepwise_aic(m, AREA_PREDICTORS, max_steps=max_steps)
    return spark.createDataFrame([(r["step"], r["action"], r["term"], r["aic"], r["terms"]) for r in path],
                                 "step int, action string, term string, aic double, terms int")


def effect_model(spark: SparkSession, folder: str) -> L.LinearFit:
    return L.ols(area_moments(spark, folder, EFFECT_PREDICTORS))


def square_meters_marginal_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted floor area and its change with one more bedroom, per complete row."""
    fit = effect_model(spark, folder)
    df = _complete(with_square_meters(listings(spark, folder)), EFFECT_PREDICTORS + ["square_meters"])
    cols = [F.col(c) for c in EFFECT_PREDICTORS]
    plus = [F.col(c) + 1 if c == "bedrooms" else F.col(c) for c in EFFECT_PREDICTORS]
    pred = L.predict_expr(fit, cols)
    pred1 = L.predict_expr(fit, plus)
    return df.select("listing_id", pred.alias("predicted"), pred1.alias("predicted_plus_one"),
                     (pred1 - pred).alias("effect"))


def impute_square_meters(spark: SparkSession, folder: str, lo: float = 20.0, hi: float = 199.0) -> DataFrame:
    """Missing floor areas filled by the regression, then blanked outside [lo, hi]."""
    fit = effect_model(spark, folder)
    df = with_square_meters(listings(spark, folder))
    known = None
    for c in EFFECT_PREDICTORS:
        x = F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
        known = x if known is None else known & x
    pred = L.predict_expr(fit, [F.col(c) for c in EFFECT_PREDICTORS])
    from_model = F.col("square_meters").isNull() & known
    value = F.when(F.col("square_meters").isNotNull(), F.col("square_meters")).when(known, pred)
    return df.select("listing_id", C.null_outside(value, lo, hi).alias("square_meters"),
                     from_model.alias("imputed"))


# ---------------------------------------------------------------- PCA and neighbours

def pca_frame(spark: SparkSession, folder: str) -> DataFrame:
    return _complete(with_square_meters(listings(spark, folder)), PCA_COLUMNS)


def pca_loadings(m: L.Moments, names: list[str]) -> list[tuple]:
    """Components of the correlation matrix: loadings (largest entry positive) and variances."""
    sd = np.sqrt(np.diag(m.comoment) / (m.n - 1))
    cov = m.comoment / (m.n - 1)
    corr = cov / np.outer(sd, sd)
    vals, vecs = np.linalg.eigh(corr)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    total = len(names)
    cum = 0.0
    rows = []
    for c in range(len(names)):
        v = vecs[:, c]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        share = vals[c] / total
        cum += share
        for f, name in enumerate(names):
            rows.append((c + 1, name, float(v[f]), float(vals[c]), float(share), float(cum)))
    return rows


def listings_pca(spark: SparkSession, folder: str) -> DataFrame:
    """Principal components of the standardised numeric listing features."""
    m = L.comoments(pca_frame(spark, folder), PCA_COLUMNS)[None]
    return spark.createDataFrame(pca_loadings(m, PCA_COLUMNS),
                                 "component int, feature string, loading double, variance double, "
                                 "share double, cumulative_share double")


def nearest_rows(rows: DataFrame, probes: DataFrame, key: str, columns: list[str], k: int = 5,
                 max_probes: int = 1000) -> DataFrame:
    """The k rows nearest each probe by Euclidean distance over z-scored columns.

    Probes are few (bounded, checked) and become literal expressions, so each
    row computes its distance to every probe in one projection; the top-k
    per probe is a window limit that Spark applies per partition before the
    shuffle, so only k rows per probe and partition move.
    """
    if not row_count_at_most(probes, max_probes):
        raise ValueError(f"more than {max_probes} probes")
    stats = rows.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                     *[F.stddev_samp(c).alias(f"s_{c}") for c in columns]).first()
    probe_rows = probes.collect()
    structs = []
    for p in probe_rows:
        sq = None
        for c in columns:
            s = stats[f"s_{c}"] or 1.0
            z_row = (F.col(c) - stats[f"m_{c}"]) / s
            z_probe = (p[c] - stats[f"m_{c}"]) / s
            t = F.pow(z_row - F.lit(z_probe), 2)
            sq = t if sq is None else sq + t
        structs.append(F.struct(F.lit(p["probe_id"]).cast("long").alias("probe_id"), F.sqrt(sq).alias("distance")))
    uniq = rows.dropDuplicates([key])
    cand = uniq.select(key, F.explode(F.array(*structs)).alias("s")).select("s.probe_id", key, "s.distance")
    w = Window.partitionBy("probe_id").orderBy("distance", key)
    return (cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("probe_id", F.col("rank").cast("int"), key, "distance"))


def neighbourhood_probes(df: DataFrame, columns: list[str]) -> DataFrame:
    """One probe per neighbourhood: the mean profile of its complete listings."""
    g = df.groupBy("neighbourhood_cleansed").agg(*[F.avg(c).alias(c) for c in columns])
    return g.select(F.dense_rank().over(Window.orderBy("neighbourhood_cleansed")).cast("long").alias("probe_id"),
                    *columns)


def nearest_listings(spark: SparkSession, folder: str, probes: DataFrame | None = None, k: int = 5) -> DataFrame:
    """The k listings nearest each probe (by default, each neighbourhood's mean listing)."""
    rows = pca_frame(spark, folder)
    probes = probes if probes is not None else neighbourhood_probes(rows, PCA_COLUMNS)
    return nearest_rows(rows, probes, "listing_id", PCA_COLUMNS, k)


# ---------------------------------------------------------------- whole reports

def listings_statistics_report(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics work as one long report: (section, item, value).

    Profiles the table, cleans it, summarises neighbourhoods, tests price
    across room types and fits the floor-area regression; each part is one of
    the jobs above, and only their small results are combined.
    """
    df = listings(spark, folder)
    rows: list[tuple[str, str, float | None]] = []
    clean = clean_table(df).cache()
    rows.append(("size", "rows", float(df.count())))
    rows.append(("size", "columns", float(len(df.columns))))
    rows.append(("size", "clean_rows", float(clean.count())))
    for r in P.null_profile(df).where(F.col("rank") <= 5).collect():
        rows.append(("missing_share", r["column_name"], r["missing_share"]))
    z = square_feet_zero_share(spark, folder).first()
    rows.append(("floor_area", "zero_pct", z["zero_pct"]))
    for r in top_neighbourhoods_by_price(spark, folder).collect():
        rows.append(("top_mean_price", r["neighbourhood"], r["mean_price"]))
    an = price_anova_by_room(spark, folder).where(F.col("source") == "room_type").first()
    rows += [("anova_price_by_room", "f_value", an["f_value"]), ("anova_price_by_room", "p_value", an["p_value"])]
    kw = price_kruskal_wallis_by_room(spark, folder).first()
    rows += [("kruskal_price_by_room", "statistic", kw["statistic"]),
             ("kruskal_price_by_room", "p_value", kw["p_value"])]
    bt = three_bedroom_binomial_test(spark, folder).first()
    rows += [("three_bedrooms", "estimate", bt["estimate"]), ("three_bedrooms", "p_value", bt["p_value"])]
    for r in square_meters_regression_summary(spark, folder).collect():
        rows.append(("area_regression", r["term"], r["estimate"]))
    rows.append(("area_regression", "r_squared", r["r_squared"]))
    clean.unpersist()
    return spark.createDataFrame([(a, b, None if c is None else float(c)) for a, b, c in rows],
                                 "section string, item string, value double")


def listings_mining_job(spark: SparkSession, folder: str) -> DataFrame:
    """The mining work per listing: neighbourhood cluster, imputed floor area, two principal scores.

    Clusters neighbourhoods by their Tukey profiles, attaches the label to each
    listing, imputes floor area with the regression, and projects complete rows
    on the first two components of the standardised features.
    """
    names, _, labels = neighbourhood_cluster_labels(spark, folder)
    clusters = spark.createDataFrame(list(zip(names, labels)), "neighbourhood string, cluster int")
    base = label_listings(listings(spark, folder).select("listing_id", "neighbourhood_cleansed"), clusters)
    imputed = impute_square_meters(spark, folder).dropDuplicates(["listing_id"])
    frame = pca_frame(spark, folder)
    m = L.comoments(frame, PCA_COLUMNS)[None]
    sd = np.sqrt(np.diag(m.comoment) / (m.n - 1))
    corr = (m.comoment / (m.n - 1)) / np.outer(sd, sd)
    vals, vecs = np.linalg.eigh(corr)
    order = np.argsort(vals)[::-1]
    vecs = vecs[:, order]
    scores = []
    for c in range(2):
        v = vecs[:, c] if vecs[np.argmax(np.abs(vecs[:, c])), c] >= 0 else -vecs[:, c]
        e = F.lit(0.0)
        for j, col in enumerate(PCA_COLUMNS):
            e = e + F.lit(float(v[j])) * (F.col(col) - F.lit(float(m.mean[j]))) / F.lit(float(sd[j]))
        scores.append(e.alias(f"pc{c + 1}"))
    pcs = frame.dropDuplicates(["listing_id"]).select("listing_id", *scores)
    return (base.dropDuplicates(["listing_id"]).join(imputed, "listing_id", "left").join(pcs, "listing_id", "left")
            .select("listing_id", F.col("neighbourhood_cleansed").alias("neighbourhood"), "cluster",
                    "square_meters", "imputed", "pc1", "pc2"))
