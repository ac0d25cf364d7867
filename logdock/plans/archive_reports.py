"""Reports over the archive listing and the archives' ZIP entries.

Each report has a DataFrame-level function (listing and entries in, report
out) and a ``(spark, folder)`` entry point that reads the ``archive_blobs``
and ``archive_entries`` tables of a folder. Member bodies are read only where
a checksum is needed, and then hashed for candidates only; everything else
works on names and sizes. Each report's reference SQL sits beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logdock.functions import naming as N
from logdock.operators import winners as W
from logdock.plans.archive_sql import FLEET_ARCHIVES_CTE, FLEET_OUTCOMES_CTE
from logdock.session import read_table
from logdock.sources.listing import archives


def fleet_outcomes(listing: DataFrame, entries: DataFrame, with_md5: bool = False,
                   day: str | None = None) -> DataFrame:
    """Every distinct fleet archive (of ``day``) with its harvest outcome."""
    members = W.scope_members(W.entry_members(entries, with_md5=with_md5), day=day)
    return W.archive_outcomes(archives(listing, day=day), members)


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "archive_blobs"), read_table(spark, folder, "archive_entries")


# ---------------------------------------------------------------- health report

def health_by_day(outcomes: DataFrame) -> DataFrame:
    """Archives per ``archive_day`` by outcome: ok, no_candidate, no_date, bad_archive, total."""
    def n(status: str):
        return F.count(F.when(F.col("status") == status, 1)).alias(status)

    return outcomes.groupBy("archive_day").agg(
        n(W.STATUS_OK), n(W.STATUS_NO_CANDIDATE), n(W.STATUS_NO_DATE), n(W.STATUS_BAD_ARCHIVE),
        F.count(F.lit(1)).alias("total"),
    )


def archive_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how many fleet archives would yield a main log, and why the others fail."""
    listing, entries = _tables(spark, folder)
    return health_by_day(fleet_outcomes(listing, entries))


ARCHIVE_HEALTH_BY_DAY_SQL = "WITH " + FLEET_OUTCOMES_CTE + """
SELECT archive_day,
       count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE status = 'no_candidate') AS no_candidate,
       count(*) FILTER (WHERE status = 'no_date') AS no_date,
       count(*) FILTER (WHERE status = 'bad_archive') AS bad_archive,
       count(*) AS total
FROM outcomes GROUP BY archive_day
"""


# ---------------------------------------------------------------- name collisions

def name_collisions(outcomes_md5: DataFrame) -> DataFrame:
    """Log names produced by two or more archives, the surviving archive and distinct contents."""
    ok = outcomes_md5.where(F.col("status") == W.STATUS_OK)
    return (
        ok.groupBy("log_name")
        .agg(
            F.count(F.lit(1)).alias("archives"),
            F.max("blob_name").alias("winner_blob"),
            F.count_distinct("log_md5").alias("contents"),
        )
        .where(F.col("archives") >= 2)
    )


def log_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Output names that several fleet archives would overwrite, with the archive that wins."""
    listing, entries = _tables(spark, folder)
    return name_collisions(fleet_outcomes(listing, entries, with_md5=True))


LOG_NAME_COLLISIONS_SQL = "WITH " + FLEET_OUTCOMES_CTE + """
SELECT log_name, count(*) AS archives, max(blob_name) AS winner_blob,
       count(DISTINCT log_md5) AS contents
FROM ok GROUP BY log_name HAVING count(*) >= 2
"""


# ---------------------------------------------------------------- date mismatch

def date_mismatches(outcomes: DataFrame) -> DataFrame:
    """Archives whose main log's date differs from the day in the archive name."""
    return outcomes.where(
        (F.col("status") == W.STATUS_OK) & (F.col("log_date") != N.day_as_iso("archive_day"))
    ).select("blob_name", "archive_day", "member_name", "log_date")


def member_date_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet archives whose main log is dated unlike the archive's own day."""
    listing, entries = _tables(spark, folder)
    return date_mismatches(fleet_outcomes(listing, entries))


MEMBER_DATE_MISMATCH_SQL = "WITH " + FLEET_OUTCOMES_CTE + """
SELECT blob_name, archive_day, member_name, log_date FROM ok
WHERE log_date <> '20' || substr(archive_day, 1, 2) || '-' || substr(archive_day, 3, 2)
                 || '-' || substr(archive_day, 5, 2)
"""


# ---------------------------------------------------------------- duplicate member names

def member_name_repeats(entries: DataFrame) -> DataFrame:
    """(archive, member name) pairs stored more than once, with index span and size spread."""
    return (
        entries.groupBy("blob_name", "member_name")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("member_index").alias("first_index"),
            F.max("member_index").alias("last_index"),
            (F.min("file_size") != F.max("file_size")).alias("sizes_differ"),
        )
        .where(F.col("copies") >= 2)
    )


def duplicate_member_names(spark: SparkSession, folder: str) -> DataFrame:
    """Archives holding one member name several times, where reading by name misleads."""
    return member_name_repeats(read_table(spark, folder, "archive_entries"))


DUPLICATE_MEMBER_NAMES_SQL = """
SELECT blob_name, member_name, count(*) AS copies, min(member_index) AS first_index,
       max(member_index) AS last_index, min(file_size) <> max(file_size) AS sizes_differ
FROM archive_entries GROUP BY blob_name, member_name HAVING count(*) >= 2
"""


# ---------------------------------------------------------------- member kinds

def member_kinds(entries: DataFrame) -> DataFrame:
    """Members per (extension, candidate): rows, archives, bytes and largest size."""
    return (
        entries.select(
            "blob_name", "file_size",
            N.file_extension("member_name").alias("extension"),
            N.is_main_log_candidate("member_name", "file_size").alias("candidate"),
        )
        .groupBy("extension", "candidate")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count_distinct("blob_name").alias("archives"),
            F.sum("file_size").alias("bytes"),
            F.max("file_size").alias("max_size"),
        )
    )


def member_kind_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Archive members summarised by extension and by main-log candidacy."""
    return member_kinds(read_table(spark, folder, "archive_entries"))


MEMBER_KIND_STATS_SQL = r"""
WITH k AS (
  SELECT blob_name, file_size,
         CASE WHEN contains(regexp_extract(member_name, '[^/]*$'), '.')
              THEN regexp_extract(member_name, '[^./]*$') ELSE '' END AS extension,
         contains(member_name, 'Combined') AND ends_with(member_name, '.txt') AND file_size > 0
           AS candidate
  FROM archive_entries
)
SELECT extension, candidate, count(*) AS members, count(DISTINCT blob_name) AS archives,
       sum(file_size)::BIGINT AS bytes, max(file_size) AS max_size
FROM k GROUP BY extension, candidate
"""


# ---------------------------------------------------------------- content duplicates

def shared_contents(outcomes_md5: DataFrame) -> DataFrame:
    """Main-log byte strings shared by two or more archives (dated or not)."""
    won = outcomes_md5.where(F.col("log_md5").isNotNull())
    return (
        won.groupBy("log_md5")
        .agg(
            F.max("file_size").alias("file_size"),
            F.count(F.lit(1)).alias("archives"),
            F.min("blob_name").alias("first_blob"),
        )
        .where(F.col("archives") >= 2)
    )


def content_duplicate_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Main logs whose bytes recur across archives (backups, re-uploads)."""
    listing, entries = _tables(spark, folder)
    return shared_contents(fleet_outcomes(listing, entries, with_md5=True))


CONTENT_DUPLICATE_LOGS_SQL = "WITH " + FLEET_OUTCOMES_CTE + """
SELECT log_md5, max(file_size) AS file_size, count(*) AS archives, min(blob_name) AS first_blob
FROM outcomes WHERE log_md5 IS NOT NULL GROUP BY log_md5 HAVING count(*) >= 2
"""


# ---------------------------------------------------------------- latest log per device

def latest_per_device(outcomes: DataFrame) -> DataFrame:
    """Per device, the newest day with a usable main log and the archive stored for it.

    ``max_by`` per serial is combined map-side, so a device owning a large
    share of the archives does not overload one reducer.
    """
    ok = outcomes.where(F.col("status") == W.STATUS_OK)
    best = ok.groupBy("sn").agg(
        F.max_by(
            F.struct("archive_day", "blob_name", "log_name", "file_size"),
            F.struct("archive_day", "blob_name"),
        ).alias("b")
    )
    return best.select(
        "sn", "b.archive_day", "b.blob_name", "b.log_name", "b.file_size"
    )


def device_latest_log(spark: SparkSession, folder: str) -> DataFrame:
    """For every device, its most recent harvestable day and that day's stored archive."""
    listing, entries = _tables(spark, folder)
    return latest_per_device(fleet_outcomes(listing, entries))


DEVICE_LATEST_LOG_SQL = "WITH " + FLEET_OUTCOMES_CTE + """
SELECT sn, archive_day, blob_name, log_name, file_size FROM ok
QUALIFY row_number() OVER (PARTITION BY sn ORDER BY archive_day DESC, blob_name DESC) = 1
"""


# ---------------------------------------------------------------- size quantiles

# Rank error of the quantile sketch is at most n / SIZE_QUANTILE_ACCURACY.
SIZE_QUANTILE_ACCURACY = 10_000


def size_quantiles(outcomes: DataFrame) -> DataFrame:
    """Per day: exact count and sketch-based p50, p90, p99 of main-log sizes."""
    won = outcomes.where(F.col("member_name").isNotNull())
    q = F.percentile_approx("file_size", [0.5, 0.9, 0.99], SIZE_QUANTILE_ACCURACY)
    agg = won.groupBy("archive_day").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "archive_day", "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def winner_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and upper percentiles of main-log sizes per day, to spot abnormal logging."""
    listing, entries = _tables(spark, folder)
    return size_quantiles(fleet_outcomes(listing, entries))


# ---------------------------------------------------------------- completeness

def completeness(outcomes: DataFrame, stored_logs: DataFrame) -> DataFrame:
    """Per day: distinct log names a harvest makes, how many are stored non-empty, how many not."""
    names = outcomes.where(F.col("status") == W.STATUS_OK).select("archive_day", "log_name").distinct()
    stored = stored_logs.where(F.col("length") > 0).select(F.col("blob_name").alias("log_name")).distinct()
    marked = names.join(stored.withColumn("_stored", F.lit(1)), "log_name", "left")
    return marked.groupBy("archive_day").agg(
        F.count(F.lit(1)).alias("log_names"),
        F.count("_stored").alias("stored"),
        (F.count(F.lit(1)) - F.count("_stored")).alias("missing"),
    )


def dev_logs(lake_objects: DataFrame) -> DataFrame:
    """Objects of the harvest target container."""
    return lake_objects.where(F.col("container") == "dev-logs")


def harvest_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, main logs a harvest would produce against the logs already stored."""
    listing, entries = _tables(spark, folder)
    target = dev_logs(read_table(spark, folder, "lake_objects"))
    return completeness(fleet_outcomes(listing, entries), target)


HARVEST_COMPLETENESS_SQL = "WITH " + FLEET_OUTCOMES_CTE + """,
names AS (SELECT DISTINCT archive_day, log_name FROM ok),
stored AS (SELECT DISTINCT blob_name FROM lake_objects WHERE container = 'dev-logs' AND length > 0)
SELECT archive_day, count(*) AS log_names, count(s.blob_name) AS stored,
       count(*) - count(s.blob_name) AS missing
FROM names n LEFT JOIN stored s ON s.blob_name = n.log_name GROUP BY archive_day
"""


# ---------------------------------------------------------------- repair candidates

STORED_LOG_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})_combined_h19([0-9]{4})\.txt\z"


def repair_candidates(stored_logs: DataFrame, listing: DataFrame) -> DataFrame:
    """Empty stored logs with the number of fleet archives that could re-create them."""
    name = F.col("blob_name")
    empty = stored_logs.where(name.rlike(STORED_LOG_PATTERN) & (F.col("length") == 0)).select(
        "blob_name",
        F.regexp_extract(name, STORED_LOG_PATTERN, 4).alias("sn"),
        F.concat(
            F.substring(F.regexp_extract(name, STORED_LOG_PATTERN, 1), 3, 2),
            F.regexp_extract(name, STORED_LOG_PATTERN, 2),
            F.regexp_extract(name, STORED_LOG_PATTERN, 3),
        ).alias("log_day"),
    )
    per_device_day = (
        archives(listing, keep=())
        .groupBy("sn", "archive_day")
        .agg(F.count(F.lit(1)).alias("archives"))
        .withColumnRenamed("archive_day", "log_day")
    )
    return empty.join(per_device_day, ["sn", "log_day"], "left").select(
        "blob_name", "sn", "log_day", F.coalesce("archives", F.lit(0)).alias("archives")
    )


def target_repair_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Empty logs in the harvest target and how many archives could repair each."""
    target = dev_logs(read_table(spark, folder, "lake_objects"))
    return repair_candidates(target, read_table(spark, folder, "archive_blobs"))


TARGET_REPAIR_CANDIDATES_SQL = "WITH " + FLEET_ARCHIVES_CTE + r""",
empty AS (
  SELECT blob_name,
         regexp_extract(blob_name, '^([0-9]{4})-([0-9]{2})-([0-9]{2})_combined_h19([0-9]{4})\.txt$', 4) AS sn,
         substr(regexp_extract(blob_name, '^([0-9]{4})-([0-9]{2})-([0-9]{2})_combined_h19([0-9]{4})\.txt$', 1), 3, 2)
         || regexp_extract(blob_name, '^([0-9]{4})-([0-9]{2})-([0-9]{2})_combined_h19([0-9]{4})\.txt$', 2)
         || regexp_extract(blob_name, '^([0-9]{4})-([0-9]{2})-([0-9]{2})_combined_h19([0-9]{4})\.txt$', 3) AS log_day
  FROM lake_objects
  WHERE container = 'dev-logs' AND length = 0
    AND regexp_full_match(blob_name, '([0-9]{4})-([0-9]{2})-([0-9]{2})_combined_h19([0-9]{4})\.txt')
)
SELECT e.blob_name, e.sn, e.log_day,
       (SELECT count(*) FROM fleet f WHERE f.sn = e.sn AND f.archive_day = e.log_day) AS archives
FROM empty e
"""



# ---------------------------------------------------------------- target drift

def drift(outcomes: DataFrame, stored_logs: DataFrame) -> DataFrame:
    """Stored logs against what a full harvest (every day, no cap) would leave.

    A harvest leaves, per log name, the log of the greatest archive name
    (the last write). Each name appears once: ``new`` (not stored),
    ``same_size``, ``changed`` (stored size differs) or ``orphan`` (stored,
    but no archive produces it).
    """
    ok = outcomes.where(F.col("status") == W.STATUS_OK)
    planned = W.last_write_per_name(ok, ("blob_name",), ("blob_name", "file_size"))
    stored = stored_logs.select(F.col("blob_name").alias("log_name"), F.col("length").alias("stored_length"))
    joined = planned.join(stored, "log_name", "full")
    change = (
        F.when(F.col("blob_name").isNull(), F.lit("orphan"))
        .when(F.col("stored_length").isNull(), F.lit("new"))
        .when(F.col("stored_length") == F.col("file_size"), F.lit("same_size"))
        .otherwise(F.lit("changed"))
    )
    return joined.select("log_name", "blob_name", "file_size", "stored_length", change.alias("change"))


def stored_log_names(lake_objects: DataFrame) -> DataFrame:
    """Objects of the harvest target that are named like stored logs."""
    return dev_logs(lake_objects).where(F.col("blob_name").rlike(STORED_LOG_PATTERN))


def target_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored log compared with what a harvest of all days would store now."""
    listing, entries = _tables(spark, folder)
    stored = stored_log_names(read_table(spark, folder, "lake_objects"))
    return drift(fleet_outcomes(listing, entries), stored)


TARGET_DRIFT_SQL = "WITH " + FLEET_OUTCOMES_CTE + r""",
planned AS (
  SELECT log_name, blob_name, file_size FROM ok
  QUALIFY row_number() OVER (PARTITION BY log_name ORDER BY blob_name DESC) = 1
),
stored AS (
  SELECT blob_name AS log_name, length AS stored_length FROM lake_objects
  WHERE container = 'dev-logs'
    AND regexp_full_match(blob_name, '([0-9]{4})-([0-9]{2})-([0-9]{2})_combined_h19([0-9]{4})\.txt')
)
SELECT coalesce(p.log_name, s.log_name) AS log_name, p.blob_name, p.file_size, s.stored_length,
       CASE WHEN p.blob_name IS NULL THEN 'orphan' WHEN s.stored_length IS NULL THEN 'new'
            WHEN s.stored_length = p.file_size THEN 'same_size' ELSE 'changed' END AS change
FROM planned p FULL JOIN stored s ON s.log_name = p.log_name
"""
