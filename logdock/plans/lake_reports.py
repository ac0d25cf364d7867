"""Reports over the lake: table logs, storage listing and stream checkpoints.

Table reports read the commit lines table (``delta_commits``) and resolve
each table's snapshot with ``logdock.sources.deltalog``; storage reports read
the lake listing (``lake_objects``). Reference SQL for each sits beside it.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logdock.functions import naming as N
from logdock.operators.arrow_handoff import handoff, per_batch
from logdock.operators.ranking import ordered_rank
from logdock.session import materialize, read_table
from logdock.sources import deltalog as D


def _actions(spark: SparkSession, folder: str, stored: bool = True) -> DataFrame:
    """Commit lines parsed once and stored, so each report's branches read typed actions.

    A report derives status, live files and removes from the same actions;
    storing them parsed keeps the JSON parsing to one pass over the log.
    Reports that read the actions once skip the stored copy.
    """
    parsed = D.parse_actions(read_table(spark, folder, "delta_commits"))
    return materialize(parsed, "lake-actions") if stored else parsed


def lake_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Data files a scan of each readable table's latest snapshot must read, and only those."""
    return D.live_files(_actions(spark, folder))


def lake_table_history(spark: SparkSession, folder: str) -> DataFrame:
    """Commit history of every table: time, operation, files and bytes added and removed."""
    return D.history(_actions(spark, folder))


def lake_orphan_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stored data files outside the snapshot, and live files missing from storage (dry run)."""
    objects = read_table(spark, folder, "lake_objects").where(F.col("container") == "delta-lake")
    return D.orphan_files(_actions(spark, folder), objects)


def lake_table_size(spark: SparkSession, folder: str) -> DataFrame:
    """Live files, bytes and records of each readable table at its latest version."""
    return D.table_sizes(_actions(spark, folder))


def lake_table_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Columns each table's latest metadata declares, partition columns marked."""
    return D.schema_columns(_actions(spark, folder, stored=False))


def lake_partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Live files, bytes and records per partition value of each readable table."""
    return D.partition_summary(D.live_files(_actions(spark, folder)))


def lake_table_status(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each table's latest snapshot can be read, or why not."""
    return D.table_status(_actions(spark, folder, stored=False)).drop("start_version")


def lake_checkpoint_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Live files of tables whose old commits were cleaned up, from their newest complete checkpoint on."""
    saved = read_table(spark, folder, "lake_checkpoints")
    actions = F.from_json("action_json", D.ACTION_SCHEMA).alias("a")
    checkpoints = D.typed_actions(saved.select("table_path", "version", F.col("row_no").alias("line_no"), actions, "part", "parts"))
    replay = materialize(D.replayable_actions(D.parse_actions(read_table(spark, folder, "kept_commits")), checkpoints), "lake-actions")
    started = D.readable_tables(replay).select("table_path", "start_version")
    return D.live_files(replay, readable_only=False).join(started, "table_path").select(
        "table_path", "path", "start_version", "size", "modification_time", "partition_values", "num_records"
    )


# Commit lines parsed and replayed in DuckDB (JSON paths), for the table reports.
LAKE_LOG_CTE = r"""
k AS (
  SELECT table_path, version, line_no, j,
    CASE WHEN (j->'add') IS NOT NULL THEN 'add' WHEN (j->'remove') IS NOT NULL THEN 'remove'
         WHEN (j->'metaData') IS NOT NULL THEN 'metaData' WHEN (j->'protocol') IS NOT NULL THEN 'protocol'
         WHEN (j->'commitInfo') IS NOT NULL THEN 'commitInfo' END AS kind
  FROM (SELECT table_path, version, line_no, action_json::JSON AS j FROM delta_commits)
),
st AS (
  SELECT table_path, max(version) AS latest_version, min(version) AS first_v,
         count(DISTINCT version) AS nv,
         arg_max(CAST(j->'protocol'->>'minReaderVersion' AS BIGINT), (version, line_no))
           FILTER (WHERE kind = 'protocol') AS min_reader_version
  FROM k GROUP BY table_path
),
status AS (
  SELECT table_path, latest_version, min_reader_version,
    CASE WHEN first_v <> 0 OR nv <> latest_version + 1 THEN 'version_gap'
         WHEN min_reader_version = 1 THEN 'ok' ELSE 'unsupported_protocol' END AS status
  FROM st
),
readable AS (SELECT table_path, latest_version FROM status WHERE status = 'ok' AND min_reader_version = 1),
f AS (
  SELECT table_path, version, line_no, kind,
    url_decode(CASE WHEN kind = 'add' THEN j->'add'->>'path' ELSE j->'remove'->>'path' END) AS path,
    CAST(CASE WHEN kind = 'add' THEN j->'add'->>'size' ELSE j->'remove'->>'size' END AS BIGINT) AS size,
    CAST(j->'add'->>'modificationTime' AS BIGINT) AS mod_ms,
    CAST(CASE WHEN kind = 'add' THEN j->'add'->'partitionValues' ELSE j->'remove'->'partitionValues' END
         AS MAP(VARCHAR, VARCHAR)) AS partition_values,
    CAST(json_extract_string(j->'add'->>'stats', '$.numRecords') AS BIGINT) AS num_records,
    CAST(CASE WHEN kind = 'add' THEN j->'add'->>'dataChange' ELSE j->'remove'->>'dataChange' END AS BOOLEAN)
      AS data_change
  FROM k WHERE kind IN ('add', 'remove')
),
last AS (
  SELECT * FROM f
  QUALIFY row_number() OVER (PARTITION BY table_path, path
                             ORDER BY version DESC, (kind = 'add') DESC, line_no DESC) = 1
),
live AS (SELECT l.* FROM last l JOIN readable r USING (table_path) WHERE l.kind = 'add')
"""

LAKE_SNAPSHOT_FILES_SQL = "WITH " + LAKE_LOG_CTE + """
SELECT table_path, path, size,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(mod_ms) AS modification_time,
       partition_values, num_records
FROM live
"""

# Snapshots that begin with the newest checkpoint of which no part is missing.
CHECKPOINT_SNAPSHOT_CTE = r"""
start AS (
  SELECT table_path, max(version) AS start_version FROM (
    SELECT table_path, version FROM lake_checkpoints GROUP BY table_path, version HAVING count(DISTINCT part) = max(parts))
  GROUP BY table_path
),
log AS (
  SELECT c.table_path, c.version, row_no AS line_no, action_json::JSON AS j, s.start_version, false AS committed
  FROM lake_checkpoints c JOIN start s ON c.table_path = s.table_path AND c.version = s.start_version
  UNION ALL
  SELECT k.table_path, k.version, line_no, action_json::JSON, s.start_version, true
  FROM kept_commits k LEFT JOIN start s USING (table_path) WHERE s.start_version IS NULL OR k.version > s.start_version
),
readable AS (
  SELECT table_path, any_value(start_version) AS start_version FROM log GROUP BY table_path
  HAVING count(DISTINCT version) FILTER (WHERE committed) = max(version) - coalesce(any_value(start_version), -1)
     AND arg_max(CAST(j->'protocol'->>'minReaderVersion' AS BIGINT), (version, line_no)) FILTER (WHERE (j->'protocol') IS NOT NULL) = 1
),
files AS (
  SELECT table_path, url_decode(coalesce(j->'add'->>'path', j->'remove'->>'path')) AS path, version, line_no, j->'add' AS added
  FROM log WHERE (j->'add') IS NOT NULL OR (j->'remove') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY table_path, path ORDER BY version DESC, (j->'add') IS NOT NULL DESC, line_no DESC) = 1
),
live AS (SELECT * FROM files JOIN readable USING (table_path) WHERE added IS NOT NULL)
"""

LAKE_CHECKPOINT_SNAPSHOT_SQL = "WITH " + CHECKPOINT_SNAPSHOT_CTE + """
SELECT table_path, path, start_version, CAST(added->>'size' AS BIGINT) AS size,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(CAST(added->>'modificationTime' AS BIGINT)) AS modification_time,
       CAST(added->'partitionValues' AS MAP(VARCHAR, VARCHAR)) AS partition_values,
       CAST(json_extract_string(added->>'stats', '$.numRecords') AS BIGINT) AS num_records
FROM live
"""

LAKE_TABLE_HISTORY_SQL = "WITH " + LAKE_LOG_CTE + """,
ci AS (
  SELECT table_path, version,
         arg_max(CAST(j->'commitInfo'->>'timestamp' AS BIGINT), line_no) FILTER (WHERE kind = 'commitInfo') AS ts,
         arg_max(j->'commitInfo'->>'operation', line_no) FILTER (WHERE kind = 'commitInfo') AS operation
  FROM k GROUP BY table_path, version
),
fv AS (
  SELECT table_path, version, count(*) FILTER (WHERE kind = 'add') AS files_added,
         count(*) FILTER (WHERE kind = 'remove') AS files_removed,
         coalesce(sum(size) FILTER (WHERE kind = 'add'), 0)::BIGINT AS bytes_added,
         coalesce(sum(size) FILTER (WHERE kind = 'remove'), 0)::BIGINT AS bytes_removed,
         coalesce(bool_or(data_change), false) AS data_change
  FROM f GROUP BY table_path, version
)
SELECT ci.table_path, ci.version,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(ci.ts) AS committed_at, ci.operation,
       coalesce(files_added, 0) AS files_added, coalesce(files_removed, 0) AS files_removed,
       coalesce(bytes_added, 0) AS bytes_added, coalesce(bytes_removed, 0) AS bytes_removed,
       coalesce(fv.data_change, false) AS data_change
FROM ci LEFT JOIN fv USING (table_path, version)
"""

LAKE_TABLE_SIZE_SQL = "WITH " + LAKE_LOG_CTE + """
SELECT r.table_path, r.latest_version, count(l.path) AS live_files,
       coalesce(sum(l.size), 0)::BIGINT AS live_bytes, coalesce(sum(coalesce(l.num_records, 0)), 0)::BIGINT AS records
FROM readable r LEFT JOIN live l USING (table_path) GROUP BY r.table_path, r.latest_version
"""

LAKE_TABLE_STATUS_SQL = "WITH " + LAKE_LOG_CTE + """
SELECT table_path, latest_version, min_reader_version, status FROM status
"""

LAKE_PARTITION_SUMMARY_SQL = "WITH " + LAKE_LOG_CTE + """,
e AS (
  SELECT table_path, size, num_records, unnest(map_keys(partition_values)) AS partition_column,
         unnest(map_values(partition_values)) AS partition_value
  FROM live
)
SELECT table_path, partition_column, partition_value, count(*) AS files, sum(size)::BIGINT AS bytes,
       sum(coalesce(num_records, 0))::BIGINT AS records
FROM e GROUP BY ALL
"""

LAKE_ORPHAN_FILES_SQL = "WITH " + LAKE_LOG_CTE + r""",
stored AS (
  SELECT r.table_path, substr(o.blob_name, length(r.table_path) + 2) AS path, o.length
  FROM lake_objects o JOIN readable r ON starts_with(o.blob_name, r.table_path || '/')
  WHERE o.container = 'delta-lake' AND ends_with(o.blob_name, '.parquet')
    AND NOT starts_with(o.blob_name, r.table_path || '/_delta_log/')
    AND NOT regexp_matches(o.blob_name, '(^|/)[._][^/]*$')
),
removed AS (SELECT DISTINCT table_path, path FROM f WHERE kind = 'remove')
SELECT s.table_path, s.path, s.length,
       CASE WHEN rm.path IS NOT NULL THEN 'removed' ELSE 'uncommitted' END AS reason
FROM stored s LEFT JOIN removed rm USING (table_path, path)
WHERE NOT EXISTS (SELECT 1 FROM live l WHERE l.table_path = s.table_path AND l.path = s.path)
UNION ALL
SELECT l.table_path, l.path, NULL::BIGINT, 'missing' FROM live l
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.table_path = l.table_path AND s.path = l.path)
"""

LAKE_TABLE_SCHEMA_SQL = "WITH " + LAKE_LOG_CTE + """,
m AS (
  SELECT table_path, arg_max(j->'metaData', (version, line_no)) AS md FROM k
  WHERE kind = 'metaData' GROUP BY table_path
),
fl AS (
  SELECT table_path, md, unnest(range(CAST(json_array_length(json_extract(md->>'schemaString', '$.fields')) AS BIGINT))) AS i
  FROM m
)
SELECT table_path, i AS position,
       json_extract_string(md->>'schemaString', '$.fields[' || i || '].name') AS column_name,
       CASE WHEN json_type(json_extract(md->>'schemaString', '$.fields[' || i || '].type')) = 'VARCHAR'
            THEN json_extract_string(md->>'schemaString', '$.fields[' || i || '].type')
            ELSE json_extract(md->>'schemaString', '$.fields[' || i || '].type')::VARCHAR END AS data_type,
       CAST(json_extract(md->>'schemaString', '$.fields[' || i || '].nullable') AS BOOLEAN) AS nullable,
       coalesce(list_contains(CAST(md->'partitionColumns' AS VARCHAR[]),
                json_extract_string(md->>'schemaString', '$.fields[' || i || '].name')), false) AS is_partition
FROM fl
"""


# ---------------------------------------------------------------- storage listing

def inventory(objects: DataFrame) -> DataFrame:
    """Per (container, top-level folder): objects, bytes, empty, hidden and newest write."""
    name = F.col("blob_name")
    top = F.when(name.contains("/"), F.substring_index(name, "/", 1)).otherwise(F.lit(""))
    return objects.withColumn("top", top).groupBy("container", "top").agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("length").alias("bytes"),
        F.count(F.when(F.col("length") == 0, 1)).alias("empty"),
        F.count(F.when(N.is_hidden("blob_name"), 1)).alias("hidden"),
        F.max("last_modified").alias("newest"),
    )


def lake_inventory_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The lake account per container and top-level folder: objects, bytes, empty, hidden, newest."""
    return inventory(read_table(spark, folder, "lake_objects"))


LAKE_INVENTORY_SUMMARY_SQL = r"""
SELECT container, CASE WHEN contains(blob_name, '/') THEN split_part(blob_name, '/', 1) ELSE '' END AS top,
       count(*) AS objects, sum(length)::BIGINT AS bytes, count(*) FILTER (WHERE length = 0) AS empty,
       count(*) FILTER (WHERE regexp_matches(blob_name, '(^|/)[._][^/]*$')) AS hidden,
       max(last_modified) AS newest
FROM lake_objects GROUP BY ALL
"""


def stream_states(objects: DataFrame) -> DataFrame:
    """Per checkpoint folder: last planned and committed batch, in-flight flag, state files."""
    name = F.col("blob_name")
    stream = F.substring_index(name, "/", 1)
    rest = F.expr("substring(blob_name, length(substring_index(blob_name, '/', 1)) + 2)")
    offset_n = F.regexp_extract(rest, r"^offsets/([0-9]+)\z", 1)
    commit_n = F.regexp_extract(rest, r"^commits/([0-9]+)\z", 1)

    def number(text):
        return F.when(text != "", text.try_cast("decimal(38,0)"))

    per = objects.select(
        stream.alias("stream"),
        number(offset_n).alias("o"), number(commit_n).alias("c"),
        rest.startswith("state/").alias("s"),
    ).groupBy("stream").agg(
        F.max("o").try_cast("bigint").alias("last_offset"),
        F.max("c").try_cast("bigint").alias("last_commit"),
        F.count(F.when(F.col("s"), 1)).alias("state_files"),
    )
    in_flight = F.col("last_offset").isNotNull() & (
        F.col("last_commit").isNull() | (F.col("last_commit") < F.col("last_offset"))
    )
    return per.select("stream", "last_offset", "last_commit", in_flight.alias("in_flight"), "state_files")


def checkpoint_stream_state(spark: SparkSession, folder: str) -> DataFrame:
    """Which streaming checkpoints stopped between planning a batch and committing it."""
    objects = read_table(spark, folder, "lake_objects").where(F.col("container") == "checkpoints")
    return stream_states(objects)


CHECKPOINT_STREAM_STATE_SQL = r"""
WITH o AS (
  SELECT split_part(blob_name, '/', 1) AS stream, substr(blob_name, length(split_part(blob_name, '/', 1)) + 2) AS rest
  FROM lake_objects WHERE container = 'checkpoints'
), p AS (
  SELECT stream,
    max(CASE WHEN regexp_full_match(rest, 'offsets/[0-9]+') THEN CAST(substr(rest, 9) AS HUGEINT) END) AS lo,
    max(CASE WHEN regexp_full_match(rest, 'commits/[0-9]+') THEN CAST(substr(rest, 9) AS HUGEINT) END) AS lc,
    count(*) FILTER (WHERE starts_with(rest, 'state/')) AS state_files
  FROM o GROUP BY stream
)
SELECT stream, CAST(lo AS BIGINT) AS last_offset, CAST(lc AS BIGINT) AS last_commit,
       lo IS NOT NULL AND (lc IS NULL OR lc < lo) AS in_flight, state_files
FROM p
"""


def preview(df: DataFrame, order_col: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order_col`` order (a bounded top-k, not a full sort)."""
    return ordered_rank(df, [order_col], limit=n, rank_col="_rank").drop("_rank")


def table_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the lake listing by path, so a preview repeats exactly."""
    return preview(read_table(spark, folder, "lake_objects"), "path", n)


TABLE_PREVIEW_SQL = "SELECT * FROM lake_objects ORDER BY path LIMIT 20"


# ---------------------------------------------------------------- Arrow hand-off

def classify_objects(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Arrow code: per object, its path, whether it is hidden, and its size in KiB."""
    name = batch.column(batch.schema.get_field_index("blob_name"))
    length = batch.column(batch.schema.get_field_index("length"))
    seg = pc.replace_substring_regex(name, pattern=r"^.*/", replacement="")
    hidden = pc.or_(pc.starts_with(seg, "."), pc.starts_with(seg, "_"))
    return pa.RecordBatch.from_pydict({
        "path": batch.column(batch.schema.get_field_index("path")),
        "hidden": hidden,
        "kib": pc.divide(pc.cast(length, pa.float64()), 1024.0),
    })


def columnar_batch_handoff(spark: SparkSession, folder: str) -> DataFrame:
    """Hand the lake listing, partition by partition, to Arrow code and collect its output."""
    return handoff(
        read_table(spark, folder, "lake_objects"), per_batch(classify_objects),
        "path string, hidden boolean, kib double", columns=["path", "blob_name", "length"],
    )


COLUMNAR_BATCH_HANDOFF_SQL = r"""
SELECT path, regexp_matches(blob_name, '(^|/)[._][^/]*$') AS hidden, length / 1024.0 AS kib
FROM lake_objects
"""
