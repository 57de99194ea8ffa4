"""The streaming usage job: parse, enrich, 90-second totals and the raw archive.

Queries share one source definition, each with its own checkpoint:

* arrivals: events of known users, parted into those in time and those late;
* the archive of every parsed event (not enriched) as Parquet partitioned by
  year, month, day and hour;
* the quarantine of invalid records.

A further query totals the events in time per user, antenna and app, in Spark's
event-time windows with a 15-second watermark.

Lateness is decided record by record, in order of arrival, so it does not depend
on how many records a micro-batch holds.  Spark's own watermark moves once per
micro-batch and is therefore never ahead: it drops no event that was in time.
A retried micro-batch keeps what it wrote before; a restart resumes from the checkpoint.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import usage as U
from ..session import use_utc
from ..sources import catalog
from ..sources.broker import parse_records

TOTALS = {"id": "TotalById", "antenna_id": "TotalByAntenna_id", "app": "TotalByApp"}
TOTALS_SCHEMA = "timestamp timestamp, value bigint, ID string, type string"
EVENT_SCHEMA = "timestamp timestamp, value bigint, id string, antenna_id string, app string"
LATE_SCHEMA = "partition int, offset bigint, timestamp timestamp, id string, antenna_id string, value bigint, watermark timestamp"
REACHED_SCHEMA = "micros bigint"
WINDOW_SECONDS, DELAY_SECONDS = 90, 15


def arrivals_writer(users: DataFrame, root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that parts events into the tables ``on_time`` and ``late`` under ``root``.

    An event is late if its window ended before the watermark that it met.  The
    greatest event time so far passes from one micro-batch to the next in the table ``reached``.
    """
    known = U.user_rows_per_id(users)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        place = lambda table, n: os.path.join(root, table, f"batch_id={n}")

        def save(df: DataFrame, table: str) -> None:
            if not catalog.is_complete(spark, place(table, batch_id)):
                df.write.mode("overwrite").parquet(place(table, batch_id))

        reached = spark.read.schema(REACHED_SCHEMA).parquet(place("reached", batch_id - 1)).first()["micros"] if batch_id > 0 else None
        events = batch.join(known, "id").persist()
        late = F.coalesce(U.window_start(F.col("timestamp"), WINDOW_SECONDS) + U.seconds(WINDOW_SECONDS) <= F.col("watermark"), F.lit(False))
        marked = (U.arrival_watermarks(events, DELAY_SECONDS, reached)
                  .select("partition", "offset", "timestamp", "id", "antenna_id", "app", (F.col("bytes") * F.col("user_rows")).alias("value"), "watermark")
                  .persist())
        try:
            newest = events.agg(F.max(F.unix_micros("timestamp")).alias("micros")).first()["micros"]
            save(spark.createDataFrame([(max((m for m in (reached, newest) if m is not None), default=None),)], REACHED_SCHEMA), "reached")
            save(marked.where(late).select("partition", "offset", "timestamp", "id", "antenna_id", "value", "watermark"), "late")
            save(marked.where(~late).select("timestamp", "value", "id", "antenna_id", "app"), "on_time")
        finally:
            marked.unpersist()
            events.unpersist()

    return write


def window_totals(events: DataFrame) -> DataFrame:
    """Bytes per window and user, antenna or app, of a stream of events in time; each window comes once, after its end."""
    keys = F.explode(F.array(*[F.struct(F.col(key).alias("ID"), F.lit(name).alias("type")) for key, name in TOTALS.items()]))
    return (events.withWatermark("timestamp", f"{DELAY_SECONDS} seconds").select("timestamp", "value", keys.alias("key"))
            .groupBy(F.window("timestamp", f"{WINDOW_SECONDS} seconds").alias("window"), "key").agg(F.sum("value").alias("value"))
            .select(F.col("window.start").alias("timestamp"), "value", "key.ID", "key.type"))


def start_totals(spark: SparkSession, totals_path: str, checkpoint_root: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the query that totals the events in time under ``totals_path`` into its table ``metrics``."""
    use_utc(spark)
    catalog.create_if_absent(spark, totals_path, "on_time", EVENT_SCHEMA)
    events = spark.readStream.schema(EVENT_SCHEMA).option("recursiveFileLookup", True).parquet(catalog.table_location(totals_path, "on_time"))
    return (window_totals(events).writeStream.outputMode("append").queryName("totals").trigger(**trigger or {"availableNow": True})
            .option("checkpointLocation", os.path.join(checkpoint_root, "totals")).format("parquet")
            .start(catalog.table_location(totals_path, "metrics")))


def start_usage_job(spark: SparkSession, records: DataFrame, users: DataFrame, totals_path: str,
                    archive_path: str, quarantine_path: str, checkpoint_root: str,
                    trigger: dict | None = None,
                    parts: tuple[str, ...] = ("arrivals", "archive", "quarantine")) -> list[StreamingQuery]:
    """Start the arrivals, archive and quarantine queries; returns their handles.

    ``records`` is a streaming frame with the broker's columns (a Kafka source
    or landed record files), which delivers older arrivals in earlier
    micro-batches; ``users`` is the static user dimension.
    """
    use_utc(spark)
    events, bad = parse_records(records)
    trig = trigger or {"availableNow": True}

    def stream(df: DataFrame, name: str):
        return (df.writeStream.outputMode("append").queryName(name).trigger(**trig)
                .option("checkpointLocation", os.path.join(checkpoint_root, name)))

    handles = []
    if "arrivals" in parts:
        for table, schema in (("late", LATE_SCHEMA), ("reached", REACHED_SCHEMA)):
            catalog.create_if_absent(spark, totals_path, table, schema)
        handles.append(stream(events, "arrivals").foreachBatch(arrivals_writer(users, totals_path)).start())
    if "archive" in parts:
        archive = U.time_parts(events.drop("partition", "offset", "arrival"))
        handles.append(stream(archive, "archive").format("parquet").partitionBy(*U.PARTITION_COLUMNS).start(archive_path))
    if "quarantine" in parts:
        handles.append(stream(bad, "quarantine").format("parquet").start(quarantine_path))
    return handles


def drain(handles: list[StreamingQuery]) -> None:
    """Wait until every query has processed all available input, then stop it."""
    for h in handles:
        h.awaitTermination()
        if h.exception():
            raise RuntimeError(f"streaming query {h.name} failed: {h.exception()}")


def metrics_table(spark: SparkSession, totals_path: str) -> DataFrame:
    """The totals (timestamp, value, ID, type) of all windows that have closed."""
    return spark.read.schema(TOTALS_SCHEMA).parquet(catalog.table_location(totals_path, "metrics")).select(*U.TOTAL_COLUMNS)


def late_events(spark: SparkSession, totals_path: str) -> DataFrame:
    """Events left out of the totals, each with the watermark that it met."""
    return spark.read.parquet(catalog.table_location(totals_path, "late")).select(
        "partition", "offset", "timestamp", "id", "watermark").distinct()


def reconcile(spark: SparkSession, totals_path: str, archive_path: str, users: DataFrame) -> DataFrame:
    """What became of every archived byte, per antenna and clock hour of event time.

    ``archived`` comes from the raw archive; ``streamed`` was shown in the live
    totals, ``late`` left out of them, and ``pending`` waits in windows that are
    still open.  The last three come from what the stream wrote, so archived
    differs from their sum where an event was lost or counted twice.
    """
    def written(table: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(catalog.table_location(totals_path, table))

    newest = written("reached", REACHED_SCHEMA).agg(F.max("micros")).first()[0]
    closed = F.timestamp_micros(F.lit(newest).cast("long")) - U.seconds(DELAY_SECONDS)
    window_end = U.window_start(F.col("timestamp"), WINDOW_SECONDS) + U.seconds(WINDOW_SECONDS)
    by_antenna = ("timestamp", F.col("antenna_id").alias("ID"), "value")
    parts = {
        "archived": U.hourly_by_antenna(spark.read.parquet(archive_path), users),
        "streamed": metrics_table(spark, totals_path).where(F.col("type") == TOTALS["antenna_id"]),
        "late": written("late", LATE_SCHEMA).select(*by_antenna),
        "pending": written("on_time", EVENT_SCHEMA).where(window_end > closed).select(*by_antenna),
    }
    rows = reduce(DataFrame.unionAll, (df.select(U.window_start(F.col("timestamp"), 3600).alias("timestamp"), "ID", "value", F.lit(part).alias("part"))
                                       for part, df in parts.items()))
    sums = [F.coalesce(F.sum(F.when(F.col("part") == part, F.col("value"))), F.lit(0)).alias(part) for part in parts]
    return rows.groupBy("timestamp", "ID").agg(*sums)
