"""Continuous harvest from upload notifications, with state per log name.

Notifications may come late, twice, in any order and in any micro-batch. Each
upload's main log is chosen and checked as soon as it is notified. For every
log name the stream's state remembers the upload whose log is stored, and only
a greater one by ``(event_time, blob_name, content_of)`` replaces it. So the
logs in the target depend on the uploads alone, never on how they arrived. The
state is kept for good, since no upload is too late.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logdock.functions import naming as N
from logdock.operators import winners as W
from logdock.operators.purge import register_stream
from logdock.session import ship_package
from logdock.sources.listing import archive_filter
from logdock.sources.objects import open_root
from logdock.sources.zips import inflate_members, main_log_check, member_lists

UPLOAD_KEY = ["event_time", "blob_name", "content_of"]
_RESULT = "blob_name string, event_time timestamp, content_of string, status string, member_index bigint, log_name string, file_size bigint, log_md5 string"


def _beside(uploads: DataFrame, root: str, work, added: str) -> DataFrame:
    """``uploads`` with the columns ``added``, which ``work`` makes on executors from a batch of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_root(root)
        for batch in batches:
            new = work(filesystem, base, batch)
            yield pa.RecordBatch.from_arrays([*batch.columns, *new.columns], names=[*batch.schema.names, *new.schema.names])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in uploads.schema)
    return uploads.mapInArrow(run, f"{fields}, {added}")


def upload_outcomes(uploads: DataFrame, root: str) -> DataFrame:
    """The main log of each upload (``blob_name``, ``event_time``, ``content_of``) named like a fleet archive.

    One row per notification with ``status`` (``ok``, ``no_date``,
    ``no_candidate`` or ``bad_archive``) and, if ok, ``log_name``,
    ``file_size`` and ``log_md5`` of the whole log. It needs no shuffle.
    Uploads without a time count as the oldest.
    """
    ship_package(uploads.sparkSession)
    time = F.coalesce("event_time", F.timestamp_seconds(F.lit(0))).alias("event_time")
    named = uploads.where(archive_filter("blob_name")).select(time, "blob_name", F.coalesce("content_of", F.lit("")).alias("content_of"))
    listed = _beside(named, root, member_lists, "readable boolean, members array<struct<member_index:bigint,member_name:string,file_size:bigint>>")
    candidates = F.filter("members", lambda m: N.is_main_log_candidate(m.member_name, m.file_size))
    largest = F.array_max(F.transform(candidates, lambda m: F.struct(m.file_size, (-m.member_index).alias("place"), m.member_name)))
    chosen = listed.withColumn("log", largest).select(
        *UPLOAD_KEY, "readable", (-F.col("log.place")).alias("member_index"), F.col("log.member_name").alias("member_name")
    )
    day = N.member_date("member_name")
    hashed = _beside(chosen, root, main_log_check, "file_size bigint, log_md5 string")
    status = (
        F.when(~F.col("readable"), F.lit(W.STATUS_BAD_ARCHIVE))
        .when(F.col("member_index").isNull(), F.lit(W.STATUS_NO_CANDIDATE))
        .when(F.col("log_md5").isNull(), F.lit(W.STATUS_BAD_ARCHIVE))
        .when(day.isNull(), F.lit(W.STATUS_NO_DATE))
        .otherwise(F.lit(W.STATUS_OK))
    )
    ok = F.col("status") == W.STATUS_OK
    return hashed.withColumn("status", status).select(
        "blob_name", "event_time", "content_of", "status", "member_index", F.when(ok, N.log_name(day, "blob_name")).alias("log_name"),
        *[F.when(ok, F.col(c)).alias(c) for c in ("file_size", "log_md5")],
    )


def changed_logs(outcomes: DataFrame) -> DataFrame:
    """Of a stream of ``outcomes``, each log name's upload when a greater one replaces it, and each failed upload once.

    The greatest upload per log name is an aggregate that Spark keeps across
    micro-batches. It also tells in which batch that upload came first, so a
    late or repeated upload changes nothing and isn't returned.
    """
    batch = -F.unix_micros(F.current_timestamp())  # one time per micro-batch; of equal uploads the first is the greatest
    failed = F.when(F.col("log_name").isNull(), F.struct(*UPLOAD_KEY, "status"))
    greatest = F.max(F.struct(*UPLOAD_KEY, "batch", "status", "member_index", "file_size", "log_md5"))
    kept = outcomes.withColumn("batch", batch).groupBy("log_name", failed.alias("failed")).agg(greatest.alias("kept"))
    return kept.where(F.col("kept.batch") == batch).select(
        "kept.blob_name", "kept.event_time", "kept.content_of", "kept.status", "kept.member_index", "log_name", "kept.file_size", "kept.log_md5"
    )


def start_upload_harvest(spark: SparkSession, uploads: DataFrame, root: str, target: str, state_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Harvest a stream of ``uploads`` (``blob_name``, ``event_time``, ``content_of``) of ``root`` into ``target``.

    Progress and state are in ``state_dir/checkpoint``, receipts of stored logs
    and failed uploads in ``state_dir/receipts``, by micro-batch. A batch that
    was cut short is repeated with the same result.
    """
    receipts = os.path.join(state_dir, "receipts")
    changes = changed_logs(upload_outcomes(uploads, root))

    def store(batch: DataFrame, batch_id: int) -> None:
        path = os.path.join(receipts, f"batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(path)
        rows = spark.read.schema(_RESULT).parquet(path).where("log_name is not null")
        written = inflate_members(rows.select("blob_name", "member_index", F.col("log_name").alias("write_to")), root, target)
        # An aggregate stores all logs in one pass; a limit would begin with a single task.
        lost = written.agg(F.min(F.when(~F.col("stored"), F.struct("blob_name", "error"))).alias("log")).first().log
        if lost:  # it was whole a moment ago, so the batch is tried again
            raise RuntimeError(f"{lost.blob_name} changed while it was harvested: {lost.error}")

    checkpoint = os.path.join(state_dir, "checkpoint")
    writer = changes.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    register_stream(query, checkpoint)
    return query


def upload_receipts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Stored logs and failed uploads of all batches so far."""
    return spark.read.schema(f"{_RESULT}, batch_id bigint").parquet(os.path.join(state_dir, "receipts"))


def logs_in_target(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per log name in the target: the upload it is from, its size and its hash."""
    stored = upload_receipts(spark, state_dir).where("log_name is not null")
    return W.last_write_per_name(stored, tuple(UPLOAD_KEY), ("blob_name", "event_time", "file_size", "log_md5"))
