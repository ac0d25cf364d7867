"""Archive search and harvest-request handling.

``find_archives`` is the search of one device or the fleet for a day, with an
optional cap in name order. Requests typed by operators are validated into a
``valid``/``reject_reason`` pair and resolved to a day and cap; invalid ones
stay in the output as a quarantine with their reason. Per-request searches
are answered with equi-joins on ``(sn, day)`` or ``day``, never a loop over
serials, and capped with the distributed ranking operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logdock.functions import naming as N
from logdock.functions import requests as R
from logdock.operators.ranking import ordered_rank
from logdock.plans.archive_sql import FLEET_ARCHIVES_CTE
from logdock.session import materialize, read_table
from logdock.sources.listing import archive_filter, with_archive_fields

DEFAULT_AS_OF = "2024-03-15"


# ---------------------------------------------------------------- find archives

def search(listing: DataFrame, sn: str | None, day: str | None, cap: int | None,
           as_of: str = DEFAULT_AS_OF, ranked: bool = True) -> DataFrame:
    """Archives of one device (``sn`` text, compared exactly) or of the fleet for one day.

    A NULL or empty ``day`` becomes ``as_of`` minus 30 days. Rows are ranked
    by ``blob_name`` (code-point order) and the first ``cap`` are kept.
    Listing rows with an ``error`` (a failed prefix listing) are skipped; see
    ``listing_errors`` to report them. With ``ranked`` false and no cap, no
    order is imposed and no ``rank`` column is returned.
    """
    if cap is not None and cap < 0:
        raise ValueError("cap must be 0 or more")
    resolved = N.resolve_day(day, as_of)
    rows = listing
    if "error" in listing.columns:
        rows = rows.where(F.col("error").isNull())
    scoped = rows.where(archive_filter("blob_name", day=resolved, sn=sn, fleet=sn is None))
    found = with_archive_fields(scoped.select("blob_name").distinct())
    if cap is None and not ranked:
        return found.select("blob_name", "sn", "archive_day")
    return ordered_rank(found, ["blob_name"], limit=cap).select("blob_name", "sn", "archive_day", "rank")


def listing_errors(listing: DataFrame) -> DataFrame:
    """Prefixes whose listing failed, as reported by the container listing."""
    if "error" not in listing.columns:
        return listing.sparkSession.createDataFrame([], "prefix string, error string")
    return listing.where(F.col("error").isNotNull()).select("prefix", "error")


def find_archives(spark: SparkSession, folder: str, sn: str | None = None, day: str | None = None,
                  cap: int | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Search the listing for one device's or the fleet's archives of a day, capped, ranked."""
    return search(read_table(spark, folder, "archive_blobs"), sn, day, cap, as_of)


FIND_ARCHIVES_SQL = "WITH " + FLEET_ARCHIVES_CTE + """
SELECT blob_name, sn, archive_day, row_number() OVER (ORDER BY blob_name) AS rank
FROM fleet WHERE archive_day = '240214'
"""


# ---------------------------------------------------------------- request validation

def validate(requests: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each request with ``valid``, ``reject_reason``, ``day_resolved`` and ``cap``."""
    reason = R.reject_reason(F.col("sn"), F.col("day"), F.col("max_results"))
    return (
        requests.withColumn("reject_reason", reason)
        .withColumn("valid", F.col("reject_reason").isNull())
        .withColumn("day_resolved", F.when(F.col("valid"), N.default_day("day", as_of)))
        .withColumn("cap", F.when(F.col("valid"), R.cap_value(F.col("max_results"))))
    )


def request_validate(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Validate typed harvest requests; quarantine the invalid ones with their reason."""
    checked = validate(read_table(spark, folder, "harvest_requests"), as_of)
    return checked.select("request_id", "valid", "reject_reason", "day_resolved", "cap")


REQUEST_CHECKS_CTE = r"""
checked AS (
  SELECT *,
    CASE
      WHEN NOT (sn IS NULL OR (regexp_full_match(sn, '[0-9]+')
                AND length(ltrim(sn, '0')) BETWEEN 1 AND 4
                AND TRY_CAST(ltrim(sn, '0') AS INTEGER) BETWEEN 2001 AND 7000)) THEN 'invalid_serial'
      WHEN NOT (day IS NULL OR day = '' OR regexp_full_match(day, '[0-9]{6}')) THEN 'invalid_day'
      WHEN NOT (max_results IS NULL OR (regexp_full_match(max_results, '[0-9]+')
                AND length(ltrim(max_results, '0')) <= 19
                AND (ltrim(max_results, '0') = '' OR TRY_CAST(ltrim(max_results, '0') AS BIGINT) IS NOT NULL)))
        THEN 'invalid_cap'
    END AS reject_reason
  FROM harvest_requests
),
resolved AS (
  SELECT *, reject_reason IS NULL AS valid,
    CASE WHEN reject_reason IS NULL THEN coalesce(nullif(day, ''), '240214') END AS day_resolved,
    CASE WHEN reject_reason IS NULL AND max_results IS NOT NULL
         THEN coalesce(TRY_CAST(nullif(ltrim(max_results, '0'), '') AS BIGINT), 0) END AS cap
  FROM checked
)
"""

REQUEST_VALIDATE_SQL = "WITH " + REQUEST_CHECKS_CTE + """
SELECT request_id, valid, reject_reason, day_resolved, cap FROM resolved
"""


# ---------------------------------------------------------------- per-request matches

def matching_archives_all(listing: DataFrame) -> DataFrame:
    """Distinct archives matching the name convention (any serial), with serial and day."""
    return with_archive_fields(
        listing.where(archive_filter("blob_name", fleet=False)).select("blob_name").distinct()
    )


# Key of the fleet-wide counts; no valid request has an empty serial.
_FLEET_KEY = ""


def match_counts(requests: DataFrame, listing: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per valid request, how many archives its capped search returns.

    One ``rollup`` counts archives per ``(day, sn)`` and fleet archives per
    day in a single pass. Each request then joins one count row (device
    requests by serial and day, fleet requests by day), so neither table is
    read twice and no request meets its archives row by row.
    """
    valid = validate(requests, as_of).where("valid")
    # one rollup gives both levels: per (day, serial) all archives, per day the fleet's
    rolled = matching_archives_all(listing).rollup("archive_day", "sn").agg(
        F.count(F.lit(1)).alias("_all"),
        F.count(F.when(N.is_fleet_serial("sn"), 1)).alias("_fleet"),
        F.grouping_id().alias("_level"),
    )
    counts = rolled.where(F.col("_level") < 3).select(
        F.when(F.col("_level") == 0, F.col("sn")).otherwise(F.lit(_FLEET_KEY)).alias("_key"),
        "archive_day",
        F.when(F.col("_level") == 0, F.col("_all")).otherwise(F.col("_fleet")).alias("n"),
    )
    keyed = valid.withColumn("_key", F.coalesce(F.col("sn"), F.lit(_FLEET_KEY)))
    joined = keyed.join(
        counts, (keyed["_key"] == counts["_key"]) & (keyed["day_resolved"] == counts["archive_day"]), "left"
    )
    found = F.coalesce(F.col("n"), F.lit(0))
    matches = F.when(F.col("cap").isNull(), found).otherwise(F.least(found, F.col("cap")))
    return joined.select("request_id", "sn", "day_resolved", matches.cast("bigint").alias("matches"))


def request_match_counts(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Number of archives each valid request's search returns after its cap."""
    return match_counts(
        read_table(spark, folder, "harvest_requests"), read_table(spark, folder, "archive_blobs"), as_of
    )


REQUEST_MATCH_COUNTS_SQL = "WITH " + FLEET_ARCHIVES_CTE + "," + REQUEST_CHECKS_CTE + """,
counts AS (
  SELECT r.request_id, r.sn, r.day_resolved, r.cap,
    CASE WHEN r.sn IS NULL
         THEN (SELECT count(*) FROM fleet f WHERE f.archive_day = r.day_resolved)
         ELSE (SELECT count(*) FROM matching m WHERE m.sn = r.sn AND m.archive_day = r.day_resolved)
    END AS n
  FROM resolved r WHERE r.valid
)
SELECT request_id, sn, day_resolved,
       CASE WHEN cap IS NULL THEN n ELSE least(n, cap) END AS matches
FROM counts
"""


def request_archives(requests: DataFrame, listing: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per (valid request, archive its capped search finds).

    Archives are ranked once per device and day and once per day, and requests
    join only ranks up to their cap, so none is expanded beyond it.
    """
    valid = validate(requests, as_of).where("valid").select(
        "request_id", F.col("sn").alias("req_sn"), "day_resolved", "cap", *[
            c for c in ("requested_at", "destination") if c in requests.columns
        ]
    )
    arch = materialize(matching_archives_all(listing), "archives")
    capped = F.col("cap").isNull() | (F.col("_rank") <= F.col("cap"))
    per_device = ordered_rank(arch, ["blob_name"], group_cols=["archive_day", "sn"], rank_col="_rank")
    device = valid.where(F.col("req_sn").isNotNull()).join(
        per_device, (F.col("req_sn") == per_device.sn) & (F.col("day_resolved") == per_device.archive_day) & capped
    )
    per_day = ordered_rank(arch.where(N.is_fleet_serial("sn")), ["blob_name"], group_cols=["archive_day"], rank_col="_rank")
    fleet = valid.where(F.col("req_sn").isNull()).join(per_day, (F.col("day_resolved") == per_day.archive_day) & capped)
    return device.unionByName(fleet).drop("_rank", "req_sn")


def requested_prefixes(requests: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The name prefixes (``prefix``) under which the archives of valid device requests lie."""
    valid = validate(requests, as_of).where("valid and sn is not null")
    return valid.select(N.archive_prefix("sn", "day_resolved").alias("prefix")).distinct()


# ---------------------------------------------------------------- duplicate requests

REQUEST_CONTENT = ("sn", "day", "max_results", "mode", "destination", "requested_by")


def repeated_requests(requests: DataFrame) -> DataFrame:
    """Groups of requests with identical content (NULL equals NULL), first copy and time span."""
    return (
        requests.groupBy(*REQUEST_CONTENT)
        .agg(
            F.min_by("request_id", F.struct("requested_at", "request_id")).alias("first_request_id"),
            F.count(F.lit(1)).alias("copies"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("requested_at").alias("last_requested_at"),
        )
        .where(F.col("copies") >= 2)
        .select("first_request_id", "copies", "first_requested_at", "last_requested_at")
    )


def duplicate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Harvest requests submitted more than once with the same content."""
    return repeated_requests(read_table(spark, folder, "harvest_requests"))


DUPLICATE_REQUESTS_SQL = """
SELECT arg_min(request_id, (requested_at, request_id)) AS first_request_id, count(*) AS copies,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM harvest_requests
GROUP BY sn, day, max_results, mode, destination, requested_by
HAVING count(*) >= 2
"""


# ---------------------------------------------------------------- outcomes per operator

def outcomes_by_operator(requests: DataFrame) -> DataFrame:
    """Per operator: requests, valid ones and failures of each check."""
    checked = validate(requests)

    def n(reason: str):
        return F.count(F.when(F.col("reject_reason") == reason, 1)).alias(reason)

    return checked.groupBy("requested_by").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("valid"), 1)).alias("valid"),
        n(R.INVALID_SERIAL), n(R.INVALID_DAY), n(R.INVALID_CAP),
    )


def request_outcomes_by_operator(spark: SparkSession, folder: str) -> DataFrame:
    """How many requests each operator submitted and how many failed each check."""
    return outcomes_by_operator(read_table(spark, folder, "harvest_requests"))


REQUEST_OUTCOMES_BY_OPERATOR_SQL = "WITH " + REQUEST_CHECKS_CTE + """
SELECT requested_by, count(*) AS requests, count(*) FILTER (WHERE valid) AS valid,
       count(*) FILTER (WHERE reject_reason = 'invalid_serial') AS invalid_serial,
       count(*) FILTER (WHERE reject_reason = 'invalid_day') AS invalid_day,
       count(*) FILTER (WHERE reject_reason = 'invalid_cap') AS invalid_cap
FROM resolved GROUP BY requested_by
"""
