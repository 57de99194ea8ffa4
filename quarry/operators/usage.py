"""Usage metering: enrichment, windowed byte totals and quota breaches.

Totals have the long form ``(timestamp, value, ID, type)`` where
``timestamp`` is the start of a half-open, epoch-aligned tumbling window.

Scale notes
-----------
* Events are summed per (time partition, window, user, key) *before* the
  join with the user dimension, so the join sees one row per user-hour rather
  than one per event, and a hot user is collapsed map-side by partial
  aggregation instead of landing in one reduce task.
* A user id listed twice in the dimension multiplies its events; that is
  reproduced exactly by joining pre-aggregated sums to per-user row counts.
* The dimension is joined by a plain equi-join; adaptive execution turns it
  into a broadcast at run time only when its measured size is small, and
  into a skew-split sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTITION_COLUMNS = ["year", "month", "day", "hour"]
TOTAL_COLUMNS = ["timestamp", "value", "ID", "type"]


def enrich(events: DataFrame, users: DataFrame) -> DataFrame:
    """Attach name, email and quota of every user row with the event's exact id.

    Events of unknown users drop out; a user id listed twice yields two rows.
    """
    dim = users.select("id", "name", "email", "quota")
    return events.join(dim, "id", "inner")


def time_parts(df: DataFrame, col: str = "timestamp") -> DataFrame:
    """Add UTC year, month, day and hour columns of ``col`` (session zone must be UTC)."""
    c = F.col(col)
    return df.select("*", F.year(c).alias("year"), F.month(c).alias("month"),
                     F.dayofmonth(c).alias("day"), F.hour(c).alias("hour"))


def seconds(n: int) -> Column:
    return F.expr(f"INTERVAL {int(n)} SECONDS")


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ``ts``."""
    epoch = F.unix_micros(ts)
    size = seconds * 1_000_000
    return F.timestamp_micros(epoch - F.pmod(epoch, F.lit(size)))


# --------------------------------------------------------------------------
# Hourly reports over the time-partitioned archive
# --------------------------------------------------------------------------

def user_rows_per_id(users: DataFrame) -> DataFrame:
    return users.groupBy("id").agg(F.count(F.lit(1)).alias("user_rows"))


def _hourly_sums(archive: DataFrame, extra: list[str]) -> DataFrame:
    """Bytes per time partition, hour window, user id and ``extra`` keys."""
    return (archive
            .groupBy(*PARTITION_COLUMNS, window_start(F.col("timestamp"), 3600).alias("timestamp"),
                     "id", *extra)
            .agg(F.sum("bytes").alias("__bytes"), F.count(F.lit(1)).alias("__events")))


def hourly_by_antenna(archive: DataFrame, users: DataFrame) -> DataFrame:
    """Hourly bytes per antenna of events whose user is known, per time partition."""
    sums = _hourly_sums(archive, ["antenna_id"])
    joined = sums.join(user_rows_per_id(users), "id")
    return (joined.groupBy(*PARTITION_COLUMNS, "timestamp", "antenna_id")
            .agg(F.sum(F.col("__bytes") * F.col("user_rows")).alias("value"))
            .select("timestamp", "value", F.col("antenna_id").alias("ID"),
                    F.lit("TotalByAntenna_id").alias("type")))


def _hourly_by_email_groups(archive: DataFrame, users: DataFrame) -> DataFrame:
    sums = _hourly_sums(archive, [])
    joined = sums.join(users.select("id", "email", "quota"), "id")
    return (joined.groupBy(*PARTITION_COLUMNS, "timestamp", "email")
            .agg(F.sum("__bytes").alias("usage"),
                 F.sum(F.col("quota") * F.col("__events")).alias("__quota_sum"),
                 F.sum(F.when(F.col("quota").isNotNull(), F.col("__events"))).alias("__quota_n")))


def hourly_by_email(archive: DataFrame, users: DataFrame) -> DataFrame:
    """Hourly bytes per user email (exact text), per time partition."""
    g = _hourly_by_email_groups(archive, users)
    return g.select("timestamp", F.col("usage").alias("value"), F.col("email").alias("ID"),
                    F.lit("TotalByEmail").alias("type"))


def quota_breaches(archive: DataFrame, users: DataFrame) -> DataFrame:
    """User-hours whose bytes are strictly above the mean quota of the joined rows.

    The mean quota is taken over the joined (event, user) rows, as an average
    of the dimension's quota repeated once per event would be.
    """
    g = _hourly_by_email_groups(archive, users)
    quota = (F.col("__quota_sum").cast("double") / F.col("__quota_n").cast("double"))
    return (g.select("timestamp", "email", "usage", quota.alias("quota"))
            .where(F.col("usage").isNotNull() & F.col("quota").isNotNull()
                   & (F.col("usage").cast("double") > F.col("quota"))))


# --------------------------------------------------------------------------
# Lateness, record by record
# --------------------------------------------------------------------------

def arrival_watermarks(events: DataFrame, delay_seconds: int = 15, reached: int | None = None,
                       bucket_seconds: int = 10) -> DataFrame:
    """``events`` with the watermark that each one meets when it arrives.

    That is the greatest event time of all earlier records, or ``reached``
    (microseconds) if that is later, minus the delay; null before the first.
    Records arrive in order of (arrival, partition, offset).

    The running maximum is a prefix scan: one row per short span of arrival
    carries the maximum of the spans before it, and a window inside each span
    adds what came just before.  No task sees all records.
    """
    events = events.withColumn("__bucket", window_start(F.col("arrival"), bucket_seconds))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    carry = (events.groupBy("__bucket").agg(F.max("timestamp").alias("__most"))
             .select("__bucket", F.max("__most").over(before(Window.orderBy("__bucket"))).alias("__carry")))
    inside = before(Window.partitionBy("__bucket").orderBy("arrival", "partition", "offset"))
    latest = F.greatest(F.max("timestamp").over(inside), "__carry", F.timestamp_micros(F.lit(reached).cast("long")))
    return (events.join(carry, "__bucket").withColumn("watermark", latest - seconds(delay_seconds))
            .drop("__bucket", "__carry"))
