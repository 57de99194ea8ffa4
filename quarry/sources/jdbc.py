"""JDBC dimension reads and result appends.

Connection settings are always arguments; nothing is embedded.  A JDBC
relation has no size estimate, so joins against it are left to adaptive
execution, which measures the shuffled side at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, props: dict | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Read a whole table; optionally split the scan on a numeric column."""
    props = dict(props or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, props: dict | None = None,
               mode: str = "append", column_types: str | None = None) -> None:
    """Append (or write with ``mode``) a frame to a JDBC table.

    ``column_types`` maps to ``createTableColumnTypes``: give string columns a
    ``VARCHAR`` type on databases that otherwise create CLOB columns.
    """
    writer = df.write.mode(mode)
    props = dict(props or {})
    if column_types:
        props["createTableColumnTypes"] = column_types
    writer.jdbc(url, table, properties=props)
