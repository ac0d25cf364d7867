"""Reports over the source-container listing alone (names, sizes, upload times).

Every report reads only the listing's narrow columns, de-duplicates retried
rows by ``blob_name`` after filtering, and aggregates with map-side
combining, so a device that owns a large share of the archives costs no
more than a partial aggregate per task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logdock.functions import naming as N
from logdock.operators.ranking import ordered_rank
from logdock.plans.archive_sql import FLEET_ARCHIVES_CTE
from logdock.session import read_table, run_dir
from logdock.sources.listing import archive_filter, archives, dedup_listing


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archive_blobs")


# ---------------------------------------------------------------- top devices

def top_devices(listing: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` fleet devices with the most archive bytes (ties by serial)."""
    per_sn = archives(listing, keep=("length",)).groupBy("sn").agg(
        F.count(F.lit(1)).alias("archives"), F.sum("length").alias("bytes")
    )
    ranked = ordered_rank(per_sn.withColumn("_neg", -F.col("bytes")), ["_neg", "sn"], limit=k)
    return ranked.select("rank", "sn", "archives", "bytes")


def top_devices_by_bytes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top ``k`` devices ranked by the archive bytes they uploaded."""
    return top_devices(_listing(spark, folder), k)


TOP_DEVICES_BY_BYTES_SQL = "WITH " + FLEET_ARCHIVES_CTE + """,
per AS (SELECT sn, count(*) AS archives, sum(length)::BIGINT AS bytes FROM fleet GROUP BY sn)
SELECT row_number() OVER (ORDER BY bytes DESC, sn) AS rank, sn, archives, bytes
FROM per ORDER BY bytes DESC, sn LIMIT 10
"""


# ---------------------------------------------------------------- nonconforming names

def name_problems(listing: DataFrame) -> DataFrame:
    """Objects that are not clean fleet archives, with the reason."""
    names = listing.select("blob_name").distinct()
    sn = N.archive_serial("blob_name")
    reason = (
        F.when(sn.isNull(), F.lit("no_match"))
        .when(~N.is_fleet_serial(sn), F.lit("outside_fleet"))
        .when(~F.col("blob_name").endswith(".zip"), F.lit("trailing_text"))
    )
    return names.select("blob_name", reason.alias("reason")).where(F.col("reason").isNotNull())


def nonconforming_names(spark: SparkSession, folder: str) -> DataFrame:
    """Objects a fleet search would skip, or that only look like archives."""
    return name_problems(_listing(spark, folder))


NONCONFORMING_NAMES_SQL = "WITH " + FLEET_ARCHIVES_CTE + """
SELECT p.blob_name,
       CASE WHEN m.blob_name IS NULL THEN 'no_match'
            WHEN NOT m.fleet THEN 'outside_fleet'
            ELSE 'trailing_text' END AS reason
FROM parsed p LEFT JOIN matching m USING (blob_name)
WHERE m.blob_name IS NULL OR NOT m.fleet OR NOT ends_with(p.blob_name, '.zip')
"""


# ---------------------------------------------------------------- listing dedup

def listing_dedup(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the retried listing cleaned to one row per object, with its copy count.

    The cleaned listing is stored as a Parquet table (in a fresh folder of
    this run unless ``out_path`` is given, which must not exist yet) and read
    back, so later jobs start from the clean table instead of the raw listing.
    """
    cleaned = dedup_listing(_listing(spark, folder))
    target = out_path or os.path.join(run_dir(spark, "listing"), "archive_listing")
    cleaned.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


LISTING_DEDUP_SQL = """
SELECT blob_name, max(length) AS length, max(last_modified) AS last_modified, max(etag) AS etag,
       max(content_md5) AS content_md5, max(content_type) AS content_type,
       max(access_tier) AS access_tier, count(*) AS copies
FROM archive_blobs GROUP BY blob_name
"""


# ---------------------------------------------------------------- late uploads

def late_archives(listing: DataFrame, hours: float = 24) -> DataFrame:
    """Fleet archives uploaded more than ``hours`` after the end of their day (UTC)."""
    arch = archives(listing, keep=("last_modified",))
    day = N.day_as_date("archive_day")
    end_micros = (F.unix_date(day) + 1).cast("bigint") * F.lit(86_400_000_000)
    delay = (F.unix_micros("last_modified") - end_micros) / F.lit(3_600_000_000.0)
    return (
        arch.where(day.isNotNull())
        .withColumn("delay_hours", delay)
        .where(F.col("delay_hours") > F.lit(float(hours)))
        .select("blob_name", "sn", "archive_day", "last_modified", "delay_hours")
    )


def late_uploads(spark: SparkSession, folder: str, hours: float = 24) -> DataFrame:
    """Fleet archives that reached the container long after the day they cover."""
    return late_archives(_listing(spark, folder), hours)


LATE_UPLOADS_SQL = "WITH " + FLEET_ARCHIVES_CTE + """,
d AS (
  SELECT *, try_strptime('20' || archive_day, '%Y%m%d') AS day_start FROM fleet
)
SELECT blob_name, sn, archive_day, last_modified,
       (epoch_us(last_modified) - epoch_us(day_start + INTERVAL 1 DAY)) / 3600000000.0 AS delay_hours
FROM d
WHERE day_start IS NOT NULL
  AND (epoch_us(last_modified) - epoch_us(day_start + INTERVAL 1 DAY)) / 3600000000.0 > 24
"""


# ---------------------------------------------------------------- missing devices

def fleet_roster(spark: SparkSession) -> DataFrame:
    """The fleet serials as four-digit text, one row each."""
    return spark.range(N.FLEET_FIRST_SN, N.FLEET_LAST_SN + 1).select(
        F.col("id").cast("string").alias("sn")
    )


def devices_without_archive(listing: DataFrame, day: str) -> DataFrame:
    """Fleet serials that uploaded no archive (of any state) for ``day``."""
    present = archives(listing, day=day, keep=()).select("sn").distinct()
    return fleet_roster(listing.sparkSession).join(present, "sn", "left_anti")


def missing_devices(spark: SparkSession, folder: str, day: str = "240214") -> DataFrame:
    """Fleet devices with no archive for the given day."""
    return devices_without_archive(_listing(spark, folder), day)


MISSING_DEVICES_SQL = "WITH " + FLEET_ARCHIVES_CTE + """
SELECT CAST(s AS VARCHAR) AS sn FROM range(2001, 7001) t(s)
WHERE CAST(s AS VARCHAR) NOT IN (SELECT sn FROM fleet WHERE archive_day = '240214')
"""


# ---------------------------------------------------------------- day coverage

def day_coverage(listing: DataFrame) -> DataFrame:
    """Per archive day: archives, distinct devices, bytes and devices missing."""
    return (
        archives(listing, keep=("length",))
        .groupBy("archive_day")
        .agg(
            F.count(F.lit(1)).alias("archives"),
            F.count_distinct("sn").alias("devices"),
            F.sum("length").alias("bytes"),
        )
        .withColumn("missing", F.lit(N.FLEET_SIZE) - F.col("devices"))
    )


def fleet_day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many devices uploaded per day, with archives, bytes and devices missing."""
    return day_coverage(_listing(spark, folder))


FLEET_DAY_COVERAGE_SQL = "WITH " + FLEET_ARCHIVES_CTE + """
SELECT archive_day, count(*) AS archives, count(DISTINCT sn) AS devices,
       sum(length)::BIGINT AS bytes, 5000 - count(DISTINCT sn) AS missing
FROM fleet GROUP BY archive_day
"""


# ---------------------------------------------------------------- device day archives

def device_days(listing: DataFrame) -> DataFrame:
    """Per (device, day): archives, bytes, first and last upload time."""
    return (
        archives(listing)
        .groupBy("sn", "archive_day")
        .agg(
            F.count(F.lit(1)).alias("archives"),
            F.sum("length").alias("bytes"),
            F.min("last_modified").alias("first_upload"),
            F.max("last_modified").alias("last_upload"),
        )
    )


def device_day_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archives uploaded per device and day, with bytes and upload span."""
    return device_days(_listing(spark, folder))


DEVICE_DAY_ARCHIVES_SQL = "WITH " + FLEET_ARCHIVES_CTE + """
SELECT sn, archive_day, count(*) AS archives, sum(length)::BIGINT AS bytes,
       min(last_modified) AS first_upload, max(last_modified) AS last_upload
FROM fleet GROUP BY sn, archive_day
"""


# ---------------------------------------------------------------- approximate devices

# Relative standard deviation of the HyperLogLog++ sketch behind the estimate.
DEVICE_COUNT_RSD = 0.01


def approx_devices_by_day(listing: DataFrame) -> DataFrame:
    """Per day, a HyperLogLog++ estimate of distinct fleet devices.

    The sketch is merged map-side and never needs the listing de-duplicated:
    repeated rows cannot change a distinct count.
    """
    scoped = listing.where(archive_filter("blob_name"))
    return (
        scoped.select(N.archive_day("blob_name").alias("archive_day"),
                      N.archive_serial("blob_name").alias("sn"))
        .groupBy("archive_day")
        .agg(F.approx_count_distinct("sn", DEVICE_COUNT_RSD).cast("double").alias("devices"))
    )


def distinct_devices_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Cheap per-day estimate of how many devices uploaded archives."""
    return approx_devices_by_day(_listing(spark, folder))


# ---------------------------------------------------------------- upload gaps

def upload_gaps(listing: DataFrame) -> DataFrame:
    """Per fleet device: first and last day, active days and its longest silent stretch.

    Days are the calendar days in archive names (off-calendar names are left
    out). Rows are first reduced to distinct (device, day) pairs, so the
    per-device window holds at most one row per calendar day, however many
    archives a device uploads.
    """
    from pyspark.sql import Window

    days = (
        archives(listing, keep=())
        .select("sn", N.day_as_date("archive_day").alias("d"))
        .where(F.col("d").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("sn").orderBy("d")
    steps = days.withColumn("prev", F.lag("d").over(w)).withColumn(
        "gap", F.when(F.col("prev").isNotNull(), F.datediff("d", "prev") - 1)
    )
    gap_key = F.when(F.col("gap") > 0, F.struct(F.col("gap"), F.negative(F.unix_date("prev"))))
    agg = steps.groupBy("sn").agg(
        F.min("d").alias("first"), F.max("d").alias("last"), F.count(F.lit(1)).alias("active_days"),
        F.max_by(F.col("prev"), gap_key).alias("gap_after"),
        F.coalesce(F.max(F.when(F.col("gap") > 0, F.col("gap"))), F.lit(0)).alias("longest_gap"),
    )
    fmt = "yyMMdd"
    return agg.select(
        "sn", F.date_format("first", fmt).alias("first_day"), F.date_format("last", fmt).alias("last_day"),
        "active_days", F.col("longest_gap").cast("bigint").alias("longest_gap"),
        F.date_format("gap_after", fmt).alias("gap_after"),
    )


def device_upload_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Devices that went silent: each device's longest run of days without any archive."""
    return upload_gaps(_listing(spark, folder))


DEVICE_UPLOAD_GAPS_SQL = "WITH " + FLEET_ARCHIVES_CTE + """,
days AS (
  SELECT DISTINCT sn, try_strptime('20' || archive_day, '%Y%m%d')::DATE AS d FROM fleet
  WHERE try_strptime('20' || archive_day, '%Y%m%d') IS NOT NULL
),
steps AS (
  SELECT sn, d, lag(d) OVER (PARTITION BY sn ORDER BY d) AS prev FROM days
),
gaps AS (SELECT *, CASE WHEN prev IS NOT NULL THEN date_diff('day', prev, d) - 1 END AS gap FROM steps),
best AS (
  SELECT sn, prev AS gap_after, gap FROM gaps WHERE gap > 0
  QUALIFY row_number() OVER (PARTITION BY sn ORDER BY gap DESC, prev) = 1
)
SELECT g.sn, strftime(min(g.d), '%y%m%d') AS first_day, strftime(max(g.d), '%y%m%d') AS last_day,
       count(*) AS active_days, coalesce(max(b.gap), 0)::BIGINT AS longest_gap,
       strftime(max(b.gap_after), '%y%m%d') AS gap_after
FROM gaps g LEFT JOIN best b USING (sn) GROUP BY g.sn
"""
