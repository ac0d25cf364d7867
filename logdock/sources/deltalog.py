"""Transaction logs of lake tables, resolved with Spark queries.

A table's log is a sequence of numbered commits, each a file of JSON
actions (``commitInfo``, ``protocol``, ``metaData``, ``add``, ``remove``),
following the open table-log protocol described in Armbrust et al., "Delta
Lake: High-Performance ACID Table Storage over Cloud Object Stores", PVLDB
13(12), 2020. Commit lines arrive as a DataFrame ``table_path, version,
line_no, action_json`` - from a table of lines or read from ``_delta_log``
folders - and every step (parsing, replay, status, schema) is a DataFrame
job keyed by ``(table_path, path)`` or ``table_path``.

Replay rule: versions ascend, removes apply before adds within a version,
a remove deletes its path, an add inserts or replaces it. So a file is live
when its last action, ordered by ``(version, add-after-remove, line_no)``,
is an add. Where old commits were cleaned up, replay begins with the newest
complete checkpoint, which holds the state of its version. Tables with a
version gap, or whose last protocol isn't that of reader version 1, are
refused: they return no files rather than wrong ones.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logdock.session import materialize
from logdock.sources.datafiles import read_data_files

_PARTITIONS = T.MapType(T.StringType(), T.StringType())
ACTION_SCHEMA = T.StructType([
    T.StructField("commitInfo", T.StructType([
        T.StructField("timestamp", T.LongType()),
        T.StructField("operation", T.StringType()),
    ])),
    T.StructField("protocol", T.StructType([
        T.StructField("minReaderVersion", T.LongType()),
        T.StructField("minWriterVersion", T.LongType()),
        T.StructField("readerFeatures", T.ArrayType(T.StringType())),
    ])),
    T.StructField("metaData", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("schemaString", T.StringType()),
        T.StructField("partitionColumns", T.ArrayType(T.StringType())),
    ])),
    T.StructField("add", T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("partitionValues", _PARTITIONS),
        T.StructField("size", T.LongType()),
        T.StructField("modificationTime", T.LongType()),
        T.StructField("dataChange", T.BooleanType()),
        T.StructField("stats", T.StringType()),
    ])),
    T.StructField("remove", T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("deletionTimestamp", T.LongType()),
        T.StructField("dataChange", T.BooleanType()),
        T.StructField("size", T.LongType()),
        T.StructField("partitionValues", _PARTITIONS),
    ])),
])
_STATS = T.StructType([T.StructField("numRecords", T.LongType())])
SCHEMA_FIELDS = T.StructType([
    T.StructField("fields", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("nullable", T.BooleanType()),
    ]))),
])

STATUS_OK = "ok"
STATUS_VERSION_GAP = "version_gap"
STATUS_UNSUPPORTED = "unsupported_protocol"
# Highest reader protocol version this resolver implements.
SUPPORTED_READER_VERSION = 1


def decode_path(path) -> F.Column:
    """Percent-decode a log path; '+' stays a plus sign (paths are URIs, not form data)."""
    return F.coalesce(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path)


def parse_actions(commits: DataFrame) -> DataFrame:
    """One row per commit line: parsed action ``a``, its ``kind`` and an add's ``num_records``."""
    a = F.from_json("action_json", ACTION_SCHEMA)
    return typed_actions(commits.select("table_path", "version", "line_no", a.alias("a")))


def typed_actions(parsed: DataFrame) -> DataFrame:
    """Actions ``a`` of a log with their ``kind`` and an add's ``num_records``."""
    kind = (
        F.when(F.col("a.add").isNotNull(), F.lit("add"))
        .when(F.col("a.remove").isNotNull(), F.lit("remove"))
        .when(F.col("a.metaData").isNotNull(), F.lit("metaData"))
        .when(F.col("a.protocol").isNotNull(), F.lit("protocol"))
        .when(F.col("a.commitInfo").isNotNull(), F.lit("commitInfo"))
    )
    return parsed.withColumn("kind", kind).withColumn(
        "num_records", F.from_json(F.col("a.add.stats"), _STATS)["numRecords"]
    )


def replayable_actions(commits: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """The actions that make each table's latest snapshot, with the ``start_version`` of its checkpoint.

    Both inputs hold typed actions; those of checkpoints also their ``part`` and
    the number of ``parts``. A checkpoint counts only if all its parts are
    there. The newest such one comes first, then the commits after it; a table
    without one starts at its first commit.
    """
    whole = (
        checkpoints.where("part between 1 and parts").groupBy("table_path", "version", "parts")
        .agg(F.count_distinct("part").alias("found")).where("found = parts")
    )
    start = whole.groupBy("table_path").agg(F.max(F.struct("version", "parts")).alias("s")).select(
        "table_path", F.col("s.version").alias("start_version"), F.col("s.parts").alias("parts")
    )
    state = checkpoints.join(start, ["table_path", "parts"]).where("version = start_version").drop("part", "parts")
    later = commits.join(start.drop("parts"), "table_path", "left").where("start_version is null or version > start_version")
    return later.unionByName(state)


def table_status(actions: DataFrame) -> DataFrame:
    """Per table: latest version, reader version of the last protocol, status, and the checkpoint it starts from."""
    proto_key = F.when(F.col("kind") == "protocol", F.struct("version", "line_no"))
    start = F.col("start_version") if "start_version" in actions.columns else F.lit(None).cast("bigint")
    agg = actions.groupBy("table_path").agg(
        F.max("version").alias("latest_version"),
        F.min("version").alias("_first"),
        F.count_distinct("version").alias("_versions"),
        F.max_by(F.col("a.protocol.minReaderVersion"), proto_key).alias("min_reader_version"),
        F.max(start).alias("start_version"),
    )
    first = F.coalesce("start_version", F.lit(0))
    gap = (F.col("_first") != first) | (F.col("_versions") != F.col("latest_version") - first + 1)
    status = (
        F.when(gap, F.lit(STATUS_VERSION_GAP))
        .when(F.col("min_reader_version") == SUPPORTED_READER_VERSION, F.lit(STATUS_OK))
        .otherwise(F.lit(STATUS_UNSUPPORTED))
    )
    return agg.select(
        "table_path", "latest_version", "min_reader_version", status.alias("status"), "start_version"
    )


def readable_tables(actions: DataFrame) -> DataFrame:
    """Tables whose snapshot can be resolved: no version gap, supported protocol."""
    return table_status(actions).where(F.col("status") == STATUS_OK).select("table_path", "latest_version", "start_version")


def file_actions(actions: DataFrame) -> DataFrame:
    """Add and remove actions with decoded path, size, time, partitions and records."""
    is_add = F.col("kind") == "add"
    f = actions.where(F.col("kind").isin("add", "remove"))
    return f.select(
        "table_path", "version", "line_no", "kind",
        decode_path(F.when(is_add, F.col("a.add.path")).otherwise(F.col("a.remove.path"))).alias("path"),
        F.when(is_add, F.col("a.add.size")).otherwise(F.col("a.remove.size")).alias("size"),
        F.col("a.add.modificationTime").alias("modification_ms"),
        F.when(is_add, F.col("a.add.partitionValues")).otherwise(F.col("a.remove.partitionValues"))
        .alias("partition_values"),
        "num_records",
        F.when(is_add, F.col("a.add.dataChange")).otherwise(F.col("a.remove.dataChange")).alias("data_change"),
    )


def live_files(actions: DataFrame, readable_only: bool = True) -> DataFrame:
    """Files of the latest snapshot: ``table_path, path, size, modification_time, partition_values, num_records``.

    One ``max_by`` per ``(table_path, path)`` replays the log; the key is one
    file, so no table, however large, lands in one task.
    """
    files = file_actions(actions)
    order = F.struct("version", (F.col("kind") == "add").cast("int"), "line_no")
    last = files.groupBy("table_path", "path").agg(
        F.max_by(F.struct("kind", "size", "modification_ms", "partition_values", "num_records"), order)
        .alias("l")
    )
    live = last.where(F.col("l.kind") == "add").select(
        "table_path", "path",
        F.col("l.size").alias("size"),
        F.timestamp_millis(F.col("l.modification_ms")).alias("modification_time"),
        F.col("l.partition_values").alias("partition_values"),
        F.col("l.num_records").alias("num_records"),
    )
    if readable_only:
        live = live.join(readable_tables(actions).select("table_path"), "table_path", "left_semi")
    return live


def history(actions: DataFrame) -> DataFrame:
    """Per (table, version): commit time and operation, files and bytes added and removed."""
    files = file_actions(actions)
    per_version_files = files.groupBy("table_path", "version").agg(
        F.count(F.when(F.col("kind") == "add", 1)).alias("files_added"),
        F.count(F.when(F.col("kind") == "remove", 1)).alias("files_removed"),
        F.coalesce(F.sum(F.when(F.col("kind") == "add", F.col("size"))), F.lit(0)).alias("bytes_added"),
        F.coalesce(F.sum(F.when(F.col("kind") == "remove", F.col("size"))), F.lit(0)).alias("bytes_removed"),
        F.max(F.coalesce(F.col("data_change"), F.lit(False))).alias("data_change"),
    )
    info_key = F.when(F.col("kind") == "commitInfo", F.col("line_no"))
    commits = actions.groupBy("table_path", "version").agg(
        F.max_by(F.col("a.commitInfo"), info_key).alias("ci")
    )
    joined = commits.join(per_version_files, ["table_path", "version"], "left")
    return joined.select(
        "table_path", "version",
        F.timestamp_millis(F.col("ci.timestamp")).alias("committed_at"),
        F.col("ci.operation").alias("operation"),
        F.coalesce("files_added", F.lit(0)).alias("files_added"),
        F.coalesce("files_removed", F.lit(0)).alias("files_removed"),
        F.coalesce("bytes_added", F.lit(0)).cast("bigint").alias("bytes_added"),
        F.coalesce("bytes_removed", F.lit(0)).cast("bigint").alias("bytes_removed"),
        F.coalesce("data_change", F.lit(False)).alias("data_change"),
    )


def latest_metadata(actions: DataFrame) -> DataFrame:
    """Per table, the metaData action with the greatest (version, line_no)."""
    key = F.when(F.col("kind") == "metaData", F.struct("version", "line_no"))
    return actions.groupBy("table_path").agg(F.max_by(F.col("a.metaData"), key).alias("m")).where(
        F.col("m").isNotNull()
    )


def schema_columns(actions: DataFrame) -> DataFrame:
    """Top-level columns of each table's latest schema, in declared order."""
    meta = latest_metadata(actions)
    fields = meta.select(
        "table_path",
        F.posexplode(F.from_json(F.col("m.schemaString"), SCHEMA_FIELDS)["fields"]).alias("position", "f"),
        F.col("m.partitionColumns").alias("parts"),
    )
    return fields.select(
        "table_path",
        F.col("position").cast("bigint").alias("position"),
        F.col("f.name").alias("column_name"),
        F.col("f.type").alias("data_type"),
        F.col("f.nullable").alias("nullable"),
        F.coalesce(F.array_contains("parts", F.col("f.name")), F.lit(False)).alias("is_partition"),
    )


def partition_summary(live: DataFrame) -> DataFrame:
    """Per (table, partition column, value): live files, bytes and records."""
    exploded = live.select(
        "table_path", "size", "num_records",
        F.explode("partition_values").alias("partition_column", "partition_value"),
    )
    return exploded.groupBy("table_path", "partition_column", "partition_value").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size").alias("bytes"),
        F.sum(F.coalesce("num_records", F.lit(0))).alias("records"),
    )


def table_sizes(actions: DataFrame) -> DataFrame:
    """Per readable table: latest version, live files, bytes and records (zeros when empty)."""
    live = live_files(actions).groupBy("table_path").agg(
        F.count(F.lit(1)).alias("live_files"),
        F.sum("size").alias("live_bytes"),
        F.sum(F.coalesce("num_records", F.lit(0))).alias("records"),
    )
    return readable_tables(actions).join(live, "table_path", "left").select(
        "table_path", "latest_version",
        F.coalesce("live_files", F.lit(0)).cast("bigint").alias("live_files"),
        F.coalesce("live_bytes", F.lit(0)).cast("bigint").alias("live_bytes"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
    )


def stored_data_files(objects: DataFrame, tables: DataFrame) -> DataFrame:
    """Data files in storage per table: ``table_path, path, length``.

    A table's data files are ``.parquet`` objects under ``{table}/``, outside
    ``_delta_log/``, whose final segment is not hidden. Objects are matched to
    tables by exploding each name's folder prefixes and equi-joining them, so
    no object is compared with every table.
    """
    name = F.col("blob_name")
    parts = F.split(name, "/")
    prefixes = F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1), lambda i: F.array_join(F.slice(parts, 1, i), "/")
    )
    seg = F.substring_index(name, "/", -1)
    candidates = objects.where(
        name.endswith(".parquet") & ~seg.startswith(".") & ~seg.startswith("_") & (F.size(parts) > 1)
    ).select("blob_name", "length", F.explode(prefixes).alias("table_path"))
    joined = candidates.join(tables.select("table_path"), "table_path")
    rel = F.expr("substring(blob_name, length(table_path) + 2)")
    return joined.where(~rel.startswith("_delta_log/")).select("table_path", rel.alias("path"), "length")


def orphan_files(actions: DataFrame, objects: DataFrame) -> DataFrame:
    """Stored files the snapshot does not use (``removed``/``uncommitted``) and live files missing.

    Stored and live files meet in one full outer join on ``(table, path)``,
    so each input is read once.
    """
    tables = readable_tables(actions)
    live = live_files(actions).select("table_path", "path", F.lit(True).alias("_live"))
    stored = stored_data_files(objects, tables).withColumn("_stored", F.lit(True))
    removed = (
        file_actions(actions).where(F.col("kind") == "remove").select("table_path", "path")
        .distinct().withColumn("_removed", F.lit(True))
    )
    both = stored.join(live, ["table_path", "path"], "full").join(removed, ["table_path", "path"], "left")
    reason = (
        F.when(F.col("_live").isNull() & F.col("_removed"), F.lit("removed"))
        .when(F.col("_live").isNull(), F.lit("uncommitted"))
        .when(F.col("_stored").isNull(), F.lit("missing"))
    )
    return both.select("table_path", "path", "length", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


# ---------------------------------------------------------------- reading tables from storage

def _log_files(read, folders: str, pattern: str, name: str) -> DataFrame | None:
    """Rows of the files in ``folders`` that a name pattern and expression match, with ``table_path`` and ``version``; None without any.

    Spark lists each log folder once. A path pattern that reaches down to the
    files would be resolved first and then looked up again, file by file.
    """
    try:
        rows = read(folders, pathGlobFilter=pattern, recursiveFileLookup=True)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if not len(rows._jdf.inputFiles()):
        return None
    file = decode_path(F.col("_metadata.file_path"))
    return rows.select(
        "*", F.regexp_extract(file, r"([^/]+)/_delta_log/[^/]+\z", 1).alias("table_path"),
        F.regexp_extract("_metadata.file_name", name, 1).alias("version"), F.col("_metadata.file_name").alias("file"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"),
    ).where("table_path != '' and version != ''").withColumn("version", F.col("version").cast("bigint"))


def read_log(spark: SparkSession, tables: str) -> DataFrame:
    """Typed actions that make the latest snapshot of each table folder matching ``tables``.

    ``tables`` is a path in which ``*`` matches any text, such as
    ``s3://lake/*``. ``table_path`` is the folder's own name. Versions and parts
    come from the names of commit and checkpoint files.
    """
    log = f"{tables.rstrip('/')}/_delta_log"
    lines = _log_files(spark.read.text, log, "*.json", r"^([0-9]+)\.json\z")
    states = _log_files(spark.read.schema(ACTION_SCHEMA).parquet, log, "*.checkpoint*.parquet", r"^([0-9]+)\.checkpoint(?:\.[0-9]+\.[0-9]+)?\.parquet\z")
    if lines is None and states is None:
        raise FileNotFoundError(f"no table logs under {log}")
    if lines is None:
        lines = spark.createDataFrame([], "table_path string, version bigint, line_no bigint, action_json string")
    else:  # a commit file is small
        order = Window.partitionBy("table_path", "version").orderBy("place")
        lines = lines.select("table_path", "version", (F.row_number().over(order) - 1).cast("bigint").alias("line_no"), F.col("value").alias("action_json"))
    commits = parse_actions(lines)
    if states is None:
        return commits.withColumn("start_version", F.lit(None).cast("bigint"))
    part, parts = (F.coalesce(F.regexp_extract("file", r"\.([0-9]+)\.([0-9]+)\.parquet\z", k).try_cast("bigint"), F.lit(1)) for k in (1, 2))
    actions = F.struct(*ACTION_SCHEMA.names).alias("a")
    rows = typed_actions(states.select("table_path", "version", F.lit(0).cast("bigint").alias("line_no"), actions, part.alias("part"), parts.alias("parts")))
    return replayable_actions(commits, rows)


def snapshot_schema(actions: DataFrame) -> tuple[T.StructType, list[str]]:
    """Latest schema of a single table and its partition columns."""
    import json

    meta = latest_metadata(actions).first()
    if meta is None:
        raise ValueError("table has no metaData action")
    schema = T.StructType.fromJson(json.loads(meta["m"]["schemaString"]))
    return schema, list(meta["m"]["partitionColumns"] or [])


def connector_available(spark: SparkSession) -> bool:
    """True when a ``delta`` data source is installed in this session."""
    try:
        spark._jvm.org.apache.spark.sql.execution.datasources.DataSource.lookupDataSource(
            "delta", spark._jsparkSession.sessionState().conf()
        )
        return True
    except Exception:  # the data source class is not on the classpath
        return False


def read_snapshot(spark: SparkSession, table_root: str, use_connector: bool = True,
                  columns: list[str] | None = None, partitions: Column | None = None) -> DataFrame:
    """Latest snapshot of the table at ``table_root`` as a DataFrame.

    With an installed ``delta`` data source (and ``use_connector``) the
    connector reads it. Otherwise the log is resolved here: a table with a
    version gap or an unsupported reader protocol is refused (raises). Only
    live files are read, by the executors, with the latest schema; partition
    columns have the values that the log gives for the file, whatever its
    folder is called. ``columns`` limits what is read from the files, and
    ``partitions``, a condition on the map ``partition_values``, which files.
    """
    if use_connector and connector_available(spark):
        table = spark.read.format("delta").load(table_root)
        return table.select(*columns) if columns else table
    actions = materialize(read_log(spark, _glob_escape(table_root)), "log")
    status = table_status(actions).first()
    if status is None:
        raise FileNotFoundError(f"no commits under {table_root}/_delta_log")
    if status["status"] != STATUS_OK:
        raise ValueError(f"table {table_root} cannot be read: {status['status']}")
    schema, partition_columns = snapshot_schema(actions)
    if columns:
        schema = T.StructType([schema[c] for c in columns])
    files = live_files(actions, readable_only=False)
    if partitions is not None:
        files = files.where(partitions)
    return read_data_files(files.drop("table_path"), table_root, schema, partition_columns)


def _glob_escape(path: str) -> str:
    """Escape Hadoop glob characters so a literal file path is read as is."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def try_read_snapshot(spark: SparkSession, table_root: str) -> tuple[DataFrame | None, str | None]:
    """``read_snapshot`` that reports a failure instead of raising: ``(df, None)`` or ``(None, reason)``."""
    try:
        return read_snapshot(spark, table_root), None
    except Exception as exc:  # reported to the caller, who gets no DataFrame
        return None, f"{type(exc).__name__}: {exc}"


def read_tables(spark: SparkSession, lake_root: str, schema: T.StructType, partition_columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows of the latest snapshots of all tables in the folder ``lake_root``, and each table's status.

    The rows have ``table_path`` and the columns of ``schema``, null where a
    table lacks one. Tables that can't be read give no rows; the status table
    (``table_path``, ``latest_version``, ``min_reader_version``, ``status``,
    ``start_version``) says why.
    """
    actions = materialize(read_log(spark, f"{_glob_escape(lake_root.rstrip('/'))}/*"), "log")
    files = live_files(actions).withColumn("path", F.concat("table_path", F.lit("/"), "path"))
    return read_data_files(files, lake_root, schema, partition_columns, keep=["table_path"]), table_status(actions)
