"""A folder of Parquet tables used as the jobs' result catalogue.

Each table is ``<root>/<name>``.  Writes are idempotent by construction:
a run replaces only the partitions it produces (dynamic partition
overwrite), so retrying a run never duplicates rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .tables import row_count_at_most


def table_location(root: str, name: str) -> str:
    return os.path.join(root, name)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return _exists(spark, table_location(root, name))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has been finished."""
    return _exists(spark, os.path.join(path, "_SUCCESS"))


def create_if_absent(spark: SparkSession, root: str, name: str, schema: T.StructType | str) -> bool:
    """Create an empty table with ``schema`` unless one exists; True if created."""
    path = table_location(root, name)
    if _exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return True


def replace_table(df: DataFrame, root: str, name: str) -> None:
    """Replace a table's whole content (used for dimensions)."""
    df.write.mode("overwrite").parquet(table_location(root, name))


def replace_partitions(df: DataFrame, root: str, name: str, partition_cols: list[str]) -> None:
    """Write ``df`` replacing only the partitions present in it."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols)
     .parquet(table_location(root, name)))


def keep_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new place and read it back, so that later steps don't repeat its work."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_catalog_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table as published, without the column that only says which run wrote a row."""
    return spark.read.parquet(table_location(root, name)).drop("run_hour")


def describe_tables(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """One row per table: name, column names in order and row count."""
    rows = []
    for name in names:
        df = read_catalog_table(spark, root, name)
        rows.append((name, df.columns, df.count()))
    schema = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("column_names", T.ArrayType(T.StringType())),
        T.StructField("row_count", T.LongType()),
    ])
    return spark.createDataFrame(rows, schema)


__all__ = ["create_if_absent", "replace_table", "replace_partitions", "read_catalog_table",
           "describe_tables", "table_exists", "table_location", "row_count_at_most"]
