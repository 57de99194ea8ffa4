"""Mixing of sources to target weights by capped water-filling.

A level is raised under all sources at once: each gets its weight times the
level, but no more than ``max_epochs`` times its own size.  Sources at their
cap are clamped and what they leave is shared out among the others by weight,
until no target is above its cap.  A source's target is then met by whole
repetitions of every document and one seeded, partial pass over the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path

WORDS = r"[^\x20\x09-\x0D]+"
BUCKETS = 1024
#: In each round, documents of at most this part of the gap fill it.
GAP_PARTS = (0.5, 1.0, 1.0)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that no later step repeats its work."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORDS)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``sources`` (source, key, source_size) with a weight from ``weights``, repeating, by source in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """``sources`` with each one's target: ``share`` times all sizes, divided by weight under the caps."""
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, total = 0.0, share * (total or 0)
    while weight:
        raised = total / weight
        if raised <= level * (1 + 1e-12):
            break
        level = raised
        clamped = cap <= F.col("weight") * level
        capped, weight = sources.agg(F.sum(F.when(clamped, cap).otherwise(0.0)), F.sum(F.when(~clamped, F.col("weight")))).first()
        total = share * sources.agg(F.sum("source_size")).first()[0] - capped
    return sources.withColumn("target", F.least(cap, F.col("weight") * level) if weight else cap)


def take_up_to(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """``rows`` (key, bucket, draw, id, size) with ``through``: the words of their source up to and with them, in drawn order, and its ``room``.

    The order is cut into buckets, so that a source of any size is summed by many tasks.
    """
    before = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        rows.groupBy("key", "bucket").agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .join(limits, "key").drop("words")
    )
    inside = Window.partitionBy("key", "bucket").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(buckets, ["key", "bucket"]).withColumn("through", F.col("before") + F.sum("size").over(inside))


def mix_sources(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: Sequence[float],
                share: float = 1.5, max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """How often every document enters the mix: (id, size, source_size, target, repeats, taken).

    Sizes are in words; a null or empty text has none.  ``weights`` go to the
    sources in code point order, repeating; documents without a source form a
    source of their own, the last.  ``target`` is that of the document's
    source, ``taken`` is ``repeats`` times the size.  The same rows and seed
    give the same mix.  Repeated rows and ids are drawn for themselves; an
    empty table gives no rows.  Other columns are not read.
    """
    draw = F.xxhash64(F.lit(seed), "id", "source")
    rows = keep(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), word_count(text_col).alias("size"))
        .withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .withColumn("draw", draw).withColumn("bucket", F.pmod("draw", F.lit(BUCKETS)).cast("int")), "mix-sizes")
    sizes = rows.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    sources = fill(keep(cycled_weights(sizes, [float(w) for w in weights]), "mix-sources"), share, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    limits = (sources.withColumn("whole", whole.cast("long"))
              .select("key", "source_size", "target", "whole",
                      F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")).alias("room")))
    drawn = keep(take_up_to(rows, limits).withColumn("drawn", F.col("through") <= F.col("room")).drop("before", "through"), "mix-drawn")
    # The first document that does not fit leaves a gap; smaller ones from behind it fill it.
    for part in GAP_PARTS:
        gaps = keep(drawn.groupBy("key").agg((F.max("room") - F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0))).alias("gap")), "mix-gaps")
        rest = drawn.join(gaps, "key")
        small = ~F.col("drawn") & (F.col("size") <= part * F.col("gap"))
        filled = take_up_to(rest.where(small).drop("gap"), gaps).withColumn("drawn", F.col("through") <= F.col("gap"))
        drawn = keep(rest.where(~small).select(drawn.columns).unionByName(filled.select(drawn.columns)), "mix-drawn")
    repeats = F.col("whole") + F.col("drawn").cast("int")
    return drawn.withColumn("repeats", repeats).select(
        F.col("id").alias(id_col), "size", "source_size", "target", "repeats", (F.col("repeats") * F.col("size")).alias("taken"))
