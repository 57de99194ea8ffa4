"""Usage metering: quota edge cases and the watermark rule, batch and streaming."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quarry.operators import usage as U
from quarry.streaming import usage_job as J

UTC = dt.timezone.utc
USER = "u-1"


def _archive(spark, rows):
    return spark.createDataFrame(
        [(dt.datetime(2024, 3, 1, 10, m, tzinfo=UTC), uid, "a", b, "x", 2024, 3, 1, 10) for m, uid, b in rows],
        "timestamp timestamp, id string, antenna_id string, bytes long, app string, year int, month int, "
        "day int, hour int")


def test_breach_is_strictly_above_quota(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    users = spark.createDataFrame([(USER, "N", "n@example.com", 100), ("u-2", "M", "m@example.com", 100)],
                                  "id string, name string, email string, quota long")
    arch = _archive(spark, [(1, USER, 60), (2, USER, 40), (3, "u-2", 60), (4, "u-2", 41)])
    got = {r["email"]: r["usage"] for r in U.quota_breaches(arch, users).collect()}
    assert got == {"m@example.com": 101}


def test_duplicate_user_rows_count_twice(spark):
    users = spark.createDataFrame([(USER, "N", "n@example.com", 100), (USER, "N", "n@example.com", 300)],
                                  "id string, name string, email string, quota long")
    arch = _archive(spark, [(1, USER, 10), (2, USER, None)])
    r = U.hourly_by_antenna(arch, users).first()
    assert r["value"] == 20
    q = U._hourly_by_email_groups(arch, users).first()
    assert q["usage"] == 20 and q["__quota_sum"] / q["__quota_n"] == 200.0


def _users(spark):
    return spark.createDataFrame([(USER, "N", "n@example.com", 1)], "id string, name string, email string, quota long")


SECONDS = [10, 89, 100, 80, 106, 300, 20]


def _totals_by_user(spark, path):
    return {r["timestamp"].timestamp(): r["value"]
            for r in J.metrics_table(spark, path).where(F.col("type") == "TotalById").collect()}
