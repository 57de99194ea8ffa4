"""Bounded samples of labelled rows to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .mixing import keep


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, label_col: str, per_label: int,
                    seed: int = 5) -> DataFrame:
    """``docs`` with their ``label``, at most ``per_label`` of each; the seeded choice does not depend on partitions.

    Rows are drawn by a hash.  Each label's count sets a bar that about twice as
    many rows pass as are wanted, so only those are put in order, however
    frequent the label is.  Rows with a null id or label are never drawn; an id
    that has several labels or rows is drawn with each of them.
    """
    rows = (labels.select(F.col(id_col).alias("drawn_id"), F.col(label_col).alias("label")).where("drawn_id IS NOT NULL AND label IS NOT NULL")
            .withColumn("draw", F.xxhash64(F.lit(seed), "drawn_id")))
    bars = rows.groupBy("label").agg((-(2.0**63) + 2.0**64 * (2 * per_label + 50) / F.count(F.lit(1))).alias("bar"))
    place = F.row_number().over(Window.partitionBy("label").orderBy("draw", "drawn_id"))
    chosen = rows.join(bars, "label").where(F.col("draw") <= F.col("bar")).withColumn("place", place).where(F.col("place") <= per_label)
    chosen = keep(chosen.select("drawn_id", "label"), "drawn")
    return docs.alias("docs").join(chosen.alias("drawn"), F.col(f"docs.{id_col}") == F.col("drawn.drawn_id")).select("docs.*", "drawn.label")
