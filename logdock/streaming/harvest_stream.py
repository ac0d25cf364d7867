"""Continuous harvest of archives as they arrive in the source container.

Arrivals come from any streaming table of names and upload times, such as
upload notifications, or from listing the container. Each micro-batch is
harvested with the batch harvest, and its receipts are written under the batch
id, so a retried batch replaces its own. An upload with a receipt isn't
harvested again. Uploads may come in any order: a log is stored only if no
later upload has stored one under the same name, so a late archive is
harvested and a newer log stays.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logdock.operators import winners as W
from logdock.operators.purge import register_stream
from logdock.plans.harvest import harvest
from logdock.sources.listing import archive_filter, with_archive_fields
from logdock.session import io_partitions
from logdock.streaming.object_source import object_arrivals


def start_harvest_stream(spark: SparkSession, root: str, target: str, state_dir: str,
                         available_now: bool = True, grace_seconds: float = 5,
                         partitions: int | None = None, arrivals: DataFrame | None = None) -> StreamingQuery:
    """Harvest new fleet archives of ``root`` into ``target`` as they arrive.

    ``arrivals`` is a stream with ``blob_name`` and ``last_modified``; without
    one the container is listed on each trigger, up to ``grace_seconds`` before
    now and by ``partitions`` tasks.
    """
    receipts = os.path.join(state_dir, "receipts")
    if arrivals is None:
        arrivals = object_arrivals(spark, root, partitions or io_partitions(spark), grace_seconds)

    def handle(batch: DataFrame, batch_id: int) -> None:
        named = batch.where(archive_filter("blob_name")).groupBy("blob_name").agg(F.max("last_modified").alias("last_modified"))
        found, stored = with_archive_fields(named), None
        earlier = _earlier_receipts(spark, receipts, batch_id)
        if earlier is not None:
            found = found.join(earlier.select("blob_name", "last_modified"), ["blob_name", "last_modified"], "left_anti")
            stored = earlier.where(F.col("status") == W.STATUS_WRITTEN)
        harvest(found, root, target, order_cols=("last_modified", "blob_name"), stored=stored,
                receipts_path=os.path.join(receipts, f"batch_id={batch_id}"), replace_receipts=True)

    checkpoint = os.path.join(state_dir, "checkpoint")
    writer = arrivals.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    register_stream(query, checkpoint)
    return query


def _earlier_receipts(spark: SparkSession, receipts: str, batch_id: int) -> DataFrame | None:
    """Receipts of the batches before ``batch_id``, or None before the first."""
    try:
        return spark.read.parquet(receipts).where(F.col("batch_id") < batch_id)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stream_receipts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every receipt the stream wrote, with its ``batch_id``."""
    return spark.read.parquet(os.path.join(state_dir, "receipts"))


def stored_logs(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per log name in the target, the archive it came from."""
    rows = stream_receipts(spark, state_dir).where(F.col("status") == W.STATUS_WRITTEN)
    return W.last_write_per_name(
        rows, ("last_modified", "blob_name"), ("blob_name", "file_size", "log_md5")
    )
