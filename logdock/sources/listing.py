"""Listings of the source container: clean copies and find device archives.

A listing is a DataFrame with at least ``blob_name`` and usually ``length``
and ``last_modified``. Retried listings repeat rows; every job here counts an
object once by grouping on ``blob_name``, which never skews (one key per
object) and is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logdock.functions import naming as N

LISTING_COLUMNS = (
    "length",
    "last_modified",
    "etag",
    "content_md5",
    "content_type",
    "access_tier",
)


def dedup_listing(listing: DataFrame, columns: tuple[str, ...] = LISTING_COLUMNS) -> DataFrame:
    """One row per ``blob_name`` with its attributes and ``copies``, the rows that carried it.

    Copies of an object are identical, so ``max`` returns the shared value
    (and NULL only when the value is NULL everywhere).
    """
    present = [c for c in columns if c in listing.columns]
    return listing.groupBy("blob_name").agg(
        *[F.max(c).alias(c) for c in present], F.count(F.lit(1)).alias("copies")
    )


def with_archive_fields(df: DataFrame, name_col: str = "blob_name") -> DataFrame:
    """Add ``sn`` and ``archive_day`` parsed from the archive name (NULL when it does not match)."""
    return df.withColumn("sn", N.archive_serial(name_col)).withColumn(
        "archive_day", N.archive_day(name_col)
    )


def archive_filter(
    name_col: str = "blob_name",
    day: str | None = None,
    sn: str | None = None,
    fleet: bool = True,
):
    """Predicate on an object name: matches the archive convention and the scope.

    ``sn`` compares the serial text exactly; otherwise ``fleet`` keeps the
    fleet serials. ``day`` compares the ``YYMMDD`` text. The whole test is
    one regular expression, evaluated once per object.
    """
    return F.col(name_col).rlike(N.archive_pattern(sn=sn, day=day, fleet=fleet))


def archives(
    listing: DataFrame,
    day: str | None = None,
    sn: str | None = None,
    fleet: bool = True,
    keep: tuple[str, ...] = ("length", "last_modified"),
) -> DataFrame:
    """Distinct archives of a listing: ``blob_name, sn, archive_day`` and ``keep`` columns.

    The name filter runs before the de-duplicating aggregation, so look-alike
    objects never reach the shuffle.
    """
    present = [c for c in keep if c in listing.columns]
    scoped = listing.where(archive_filter("blob_name", day=day, sn=sn, fleet=fleet))
    if present:
        distinct = scoped.groupBy("blob_name").agg(*[F.max(c).alias(c) for c in present])
    else:
        distinct = scoped.select("blob_name").distinct()
    return with_archive_fields(distinct).select("blob_name", "sn", "archive_day", *present)
