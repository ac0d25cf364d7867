"""Hourly arrivals of fleet archives, counted as a stream.

The listing is read as a stream of rows in any order and batching. Repeated
listing rows are dropped by a stateful ``dropDuplicates`` on ``blob_name``
(kept in the checkpoint, across batches and restarts; there is no watermark
because no late row may be dropped, so large deployments should use the
RocksDB state store). Archives are then counted per tumbling UTC hour of
upload time and device in update mode; each micro-batch's updated
``(hour, device)`` totals are written to a folder named by the batch id, so
a retried batch overwrites its own output and nothing is counted twice. The
final per-hour report reads the latest total of every ``(hour, device)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logdock.functions import naming as N
from logdock.operators.purge import register_stream
from logdock.plans.archive_sql import FLEET_ARCHIVES_CTE
from logdock.session import read_table, run_dir
from logdock.sources.listing import archive_filter

WINDOW = "1 hour"


def hourly_device_updates(listing_stream: DataFrame) -> DataFrame:
    """Streaming per (hour, device) archive and byte totals of distinct fleet archives."""
    fleet = listing_stream.where(archive_filter("blob_name")).select(
        "blob_name", "length", "last_modified"
    )
    distinct = fleet.dropDuplicates(["blob_name"])
    return distinct.groupBy(
        F.window("last_modified", WINDOW).alias("w"), N.archive_serial("blob_name").alias("sn")
    ).agg(F.count(F.lit(1)).alias("archives"), F.sum("length").alias("bytes"))


def start_arrivals(listing_stream: DataFrame, state_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the counting stream; progress in ``state_dir/checkpoint``, totals in ``state_dir/totals``."""
    totals = os.path.join(state_dir, "totals")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "sn", "archives", "bytes",
        ).write.mode("overwrite").parquet(os.path.join(totals, f"batch_id={batch_id}"))

    checkpoint = os.path.join(state_dir, "checkpoint")
    writer = (
        hourly_device_updates(listing_stream).writeStream.outputMode("update")
        .foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    register_stream(query, checkpoint)
    return query


def hourly_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per hour: distinct archives, distinct devices and bytes, from the stream's totals."""
    totals = spark.read.parquet(os.path.join(state_dir, "totals")).withColumn(
        "batch_id", F.col("batch_id").cast("bigint")
    )
    latest = totals.groupBy("window_start", "window_end", "sn").agg(
        F.max_by(F.struct("archives", "bytes"), "batch_id").alias("t")
    )
    return latest.groupBy("window_start", "window_end").agg(
        F.sum("t.archives").cast("bigint").alias("archives"),
        F.count(F.lit(1)).alias("devices"),
        F.sum("t.bytes").cast("bigint").alias("bytes"),
    )


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Table ``{folder}/{name}.parquet``, a single file or a folder of files, read as a file stream."""
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema).option("basePath", folder)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A stream takes a single file only by a pattern; this one matches nothing but the table.
    return reader.parquet(os.path.join(folder, f"{name}[.]parquet"))


def archive_arrivals_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the listing table of ``folder`` to completion and report arrivals per hour."""
    stream = table_stream(spark, folder, "archive_blobs")
    state = run_dir(spark, "arrivals")
    query = start_arrivals(stream, state)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return hourly_report(spark, state)


ARCHIVE_ARRIVALS_HOURLY_SQL = "WITH " + FLEET_ARCHIVES_CTE + """
SELECT to_timestamp(floor(epoch(last_modified) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(last_modified) / 3600) * 3600 + 3600) AS window_end,
       count(*) AS archives, count(DISTINCT sn) AS devices, sum(length)::BIGINT AS bytes
FROM fleet GROUP BY 1, 2
"""
