"""Stored logs as a table of lines, and the recurring errors in them.

Each log is read as a stream of bytes by one task, so its size doesn't matter
and lines are numbered without sorting. Python only splits; lines are checked
and taken apart by column expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logdock.functions import naming as N
from logdock.session import run_dir, ship_package, tasks_for
from logdock.sources.objects import join_key, open_root

#: Bytes of a log that a task holds at once, besides an unfinished line.
CHUNK_BYTES = 4 << 20
# 'YYYY-MM-DD HH:MM:SS.mmm [LEVEL] component: message'; the time has 23 characters.
LINE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3} \[[A-Z]+\] [^ :]+: "
_TIME_CHARS = 23
# A whole run of letters and digits with at least one digit.
_VARYING = "(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"
LINE_SCHEMA = "log_name string, line_no bigint, event_time timestamp, level string, component string, message string, line binary, accepted boolean"


def split_lines(chunks: Iterator[bytes]) -> Iterator[list[bytes]]:
    """Lines of a log that comes in chunks: they end at LF, a CR right before it is dropped, an empty rest is none."""
    rest: list[bytes] = []
    for chunk in chunks:
        first, *others = chunk.split(b"\n")
        rest.append(first)
        if others:
            whole = [b"".join(rest), *others[:-1]]
            rest = [others[-1]]
            yield [line[:-1] if line.endswith(b"\r") else line for line in whole]
    if last := b"".join(rest):
        yield [last]


def read_lines(logs: DataFrame, root: str) -> DataFrame:
    """All lines (``log_name``, ``line_no`` from 1, ``line`` as bytes) of the ``logs`` (``log_name``, ``file_size``) stored in ``root``."""
    spark = logs.sparkSession
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_root(root)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with filesystem.open_input_stream(join_key(base, name), compression=None) as log:
                    done = 0
                    for lines in split_lines(iter(lambda: log.read(CHUNK_BYTES), b"")):
                        numbers = pa.array(range(done + 1, done + len(lines) + 1), pa.int64())
                        yield pa.record_batch([pa.repeat(pa.scalar(name), len(lines)), numbers, pa.array(lines, pa.binary())], names=["log_name", "line_no", "line"])
                        done += len(lines)

    size = logs.agg(F.count("*").alias("n"), F.sum("file_size").alias("bytes")).first()
    dealt = logs.select("log_name").repartition(tasks_for(spark, size["n"], size["bytes"] or 0))
    return dealt.mapInArrow(run, "log_name string, line_no bigint, line binary")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Take lines apart into ``event_time`` (UTC), ``level``, ``component`` and ``message``.

    ``accepted`` is false, and only ``line`` set, for a line that isn't valid
    UTF-8, has another form or states no real time.
    """
    text = F.col("line").cast("string")
    time = F.concat(F.left(text, F.lit(_TIME_CHARS)), F.lit("Z")).try_cast("timestamp")
    timed = lines.withColumn("event_time", F.when(F.is_valid_utf8(text) & text.rlike(LINE_PATTERN), time))
    after_time = F.expr(f"substring(cast(line as string), {_TIME_CHARS + 3})")
    level = F.substring_index(after_time, "]", 1)
    parts = timed.withColumn("level", level).withColumn("_rest", F.substring(after_time, F.length("level") + 3, F.length(after_time)))
    component = F.substring_index("_rest", ":", 1)
    message = F.substring(F.col("_rest"), F.length(component) + 3, F.length("_rest"))
    accepted = F.col("event_time").isNotNull()
    return parts.select(
        "log_name", "line_no", "event_time", *[F.when(accepted, c).alias(n) for n, c in (("level", F.col("level")), ("component", component), ("message", message))],
        F.when(~accepted, F.col("line")).alias("line"), accepted.alias("accepted"),
    )


def ingest_logs(logs: DataFrame, root: str, path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Store the lines of ``logs`` as a table at ``path`` (by default in a folder of this run), reading each log once.

    Returns the accepted lines, and the quarantine of all others with
    ``log_name``, ``line_no`` and their bytes. Both are partitions of the table.
    """
    spark = logs.sparkSession
    path = path or f"{run_dir(spark, 'log-lines')}/table"
    # With a writer open for each of both partitions, lines needn't be sorted by them.
    writers = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(writers)
    spark.conf.set(writers, "2")
    try:
        parse_lines(read_lines(logs, root)).write.partitionBy("accepted").parquet(path)
    finally:
        spark.conf.set(writers, before)
    table = spark.read.schema(LINE_SCHEMA).parquet(path)
    return table.where("accepted").drop("line", "accepted"), table.where("not accepted").select("log_name", "line_no", "line")


def signature(message: Column) -> Column:
    """A message with everything that varies, such as numbers and identifiers, replaced by ``#``."""
    return F.regexp_replace(message, _VARYING, "#")


def error_signatures(lines: DataFrame, level: str = "ERROR") -> DataFrame:
    """The recurring messages of a ``level``: per component and signature, how many lines, devices and logs, and since when.

    Lines are counted per log first and then per device, so neither a frequent
    message nor a busy device fills one task.
    """
    infix, end = N.LOG_NAME_INFIX, N.MAIN_LOG_EXTENSION
    named = F.substring_index(F.substring_index("log_name", infix, -1), end, 1)
    taken = lines.where(F.col("level") == level).select("log_name", "component", signature(F.col("message")).alias("signature"), "event_time")
    span = [F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]
    per_log = taken.groupBy("component", "signature", "log_name").agg(
        F.count("*").alias("lines"), F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")
    )
    per_device = per_log.groupBy("component", "signature", named.alias("device")).agg(F.sum("lines").alias("lines"), F.count("*").alias("logs"), *span)
    return per_device.groupBy("component", "signature").agg(
        F.sum("lines").alias("lines"), F.count("*").alias("devices"), F.sum("logs").alias("logs"), *span
    )
