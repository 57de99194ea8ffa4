"""Named Parquet tables in one folder, the layout every job reads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows, without counting further.

    Used to prove a size bound before a broadcast or a collect: only
    ``limit + 1`` rows are ever scanned.
    """
    return df.limit(limit + 1).count() <= limit
