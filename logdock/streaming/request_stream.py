"""Serve harvest requests as they arrive, exactly once.

Requests are read as a stream (any source; a folder of Parquet files by
default). Each micro-batch is validated (invalid requests are written to a
quarantine with their reason), searched and harvested with the batch request
harvest, and its receipts are stored under the batch id, so a retried batch
rewrites the same receipts and bytes. The checkpoint records which requests
were handled, so a restart never handles one twice.

Requests may arrive out of submission order, so stores are guarded by an
index of what each log name holds: a name is overwritten only by a request
that is greater by ``(requested_at, request_id)``, then ``blob_name``. The
index grows by one small table per batch, is reduced with ``max`` when read,
and is rewritten whole every few batches so reads stay short.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logdock.operators.purge import register_stream
from logdock.plans.harvest import harvest_requests
from logdock.plans.requests import DEFAULT_AS_OF

STREAM_ORDER = ("requested_at", "request_id")


# Every this many batches the store index is rewritten whole, so later batches
# read one compacted version plus the few deltas after it.
COMPACT_EVERY = 16


def _last_compacted(batch_id: int) -> int:
    """The newest batch before ``batch_id`` whose index part holds the whole index (0: none)."""
    return max(0, (batch_id - 1) // COMPACT_EVERY * COMPACT_EVERY)


def _index_between(spark: SparkSession, index_dir: str, first: int, last: int) -> DataFrame | None:
    """Keys stored by batches ``first..last``, reduced to the greatest per name."""
    try:
        parts = spark.read.parquet(index_dir)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # no batch has stored anything yet
    batch = F.col("batch_id").cast("bigint")
    parts = parts.where((batch >= first) & (batch <= last))
    return parts.groupBy("destination", "log_name").agg(F.max("key").alias("key"))


def _stored_index(spark: SparkSession, index_dir: str, before: int) -> DataFrame | None:
    """Keys stored by batches before ``before`` (a retried batch ignores its own first try)."""
    if before <= 0:
        return None
    return _index_between(spark, index_dir, _last_compacted(before), before - 1)


def _compact(spark: SparkSession, index_dir: str, batch_id: int) -> None:
    """Rewrite batch ``batch_id``'s index part as the whole index up to it."""
    whole = _index_between(spark, index_dir, _last_compacted(batch_id), batch_id)
    if whole is None:
        return
    staged = os.path.join(index_dir, f"_compacting_batch_{batch_id}")
    whole.write.mode("overwrite").parquet(staged)
    spark.read.parquet(staged).write.mode("overwrite").parquet(os.path.join(index_dir, f"batch_id={batch_id}"))


def start_request_stream(spark: SparkSession, requests_stream: DataFrame, listing: DataFrame,
                         root: str, destinations: dict[str, str], state_dir: str,
                         as_of: str = DEFAULT_AS_OF, available_now: bool = True) -> StreamingQuery:
    """Validate, search and harvest each arriving request once; state under ``state_dir``."""
    receipts = os.path.join(state_dir, "receipts")
    quarantine = os.path.join(state_dir, "quarantine")
    index_dir = os.path.join(state_dir, "index")

    def handle(batch: DataFrame, batch_id: int) -> None:
        harvest_requests(
            batch, listing, root, destinations, as_of, order_cols=STREAM_ORDER,
            stored_index=_stored_index(spark, index_dir, batch_id),
            receipts_path=os.path.join(receipts, f"batch_id={batch_id}"),
            index_path=os.path.join(index_dir, f"batch_id={batch_id}"),
            replace_outputs=True,
            quarantine_path=os.path.join(quarantine, f"batch_id={batch_id}"),
        )
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            _compact(spark, index_dir, batch_id)

    checkpoint = os.path.join(state_dir, "checkpoint")
    writer = requests_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    register_stream(query, checkpoint)
    return query


def served_requests(spark: SparkSession, state_dir: str) -> DataFrame:
    """All receipts written by the stream: one row per (request, archive found)."""
    return spark.read.parquet(os.path.join(state_dir, "receipts")).drop("batch_id")


def quarantined_requests(spark: SparkSession, state_dir: str) -> DataFrame:
    """Requests the stream rejected, with their reason."""
    return spark.read.parquet(os.path.join(state_dir, "quarantine")).drop("batch_id")
