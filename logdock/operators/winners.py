"""Choose the main log of each archive and decide the archive's harvest outcome.

Members are rows ``blob_name, member_index, member_name, file_size`` (plus an
optional ``readable`` flag and ``member_md5``), coming either from the ZIP
directories of a container or from a table of entries. The winner of an
archive is its largest main-log candidate; a tie goes to the lowest
``member_index``. It is found with one ``max_by`` aggregation keyed by
``blob_name``: partial aggregation keeps one row per archive per task before
the shuffle and no member body is moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logdock.functions import naming as N

STATUS_OK = "ok"
STATUS_NO_CANDIDATE = "no_candidate"
STATUS_NO_DATE = "no_date"
STATUS_BAD_ARCHIVE = "bad_archive"
STATUS_READ_ERROR = "read_error"
STATUS_WRITTEN = "written"
STATUS_SUPERSEDED = "superseded"


def choose_winners(members: DataFrame) -> DataFrame:
    """Per archive: ``readable`` and the winning member's index, name, size (and md5).

    An archive with no candidate gets NULL winner columns; an unreadable one
    (``readable`` false) gets ``readable`` false. ``unread`` tells that storage
    failed (``error``), so nothing is known of the archive.
    """
    has_md5 = "member_md5" in members.columns
    readable = F.col("readable") if "readable" in members.columns else F.lit(True)
    fields = [F.col("member_index"), F.col("member_name"), F.col("file_size")]
    if has_md5:
        fields.append(F.col("member_md5"))
    candidate = readable & N.is_main_log_candidate("member_name", "file_size")
    rank_key = F.when(candidate, F.struct(F.col("file_size"), -F.col("member_index")))
    agg = members.groupBy("blob_name").agg(
        F.max(readable).alias("readable"),
        F.max(F.col("error").isNotNull() if "error" in members.columns else F.lit(False)).alias("unread"),
        F.max_by(F.struct(*fields), rank_key).alias("w"),
    )
    out = [
        "blob_name",
        "readable",
        "unread",
        F.col("w.member_index").alias("member_index"),
        F.col("w.member_name").alias("member_name"),
        F.col("w.file_size").alias("file_size"),
    ]
    if has_md5:
        out.append(F.col("w.member_md5").alias("log_md5"))
    return agg.select(*out)


def archive_outcomes(archives: DataFrame, members: DataFrame) -> DataFrame:
    """Every archive with ``status``, winner columns, ``log_date`` and ``log_name``.

    ``status`` is ``read_error`` (storage failed), ``bad_archive`` (no readable directory), ``no_candidate``,
    ``no_date`` (the winner's path has no date; there is no fallback) or ``ok``.
    ``log_name`` is set for ``ok`` archives only.
    """
    winners = choose_winners(members)
    joined = archives.join(winners, "blob_name", "left")
    log_date = N.member_date("member_name")
    status = (
        F.when(F.col("unread"), F.lit(STATUS_READ_ERROR))
        .when(F.col("readable").isNull() | ~F.col("readable"), F.lit(STATUS_BAD_ARCHIVE))
        .when(F.col("member_name").isNull(), F.lit(STATUS_NO_CANDIDATE))
        .when(log_date.isNull(), F.lit(STATUS_NO_DATE))
        .otherwise(F.lit(STATUS_OK))
    )
    return (
        joined.withColumn("status", status)
        .withColumn("log_date", F.when(F.col("status") == STATUS_OK, log_date))
        .withColumn("log_name", N.log_name("log_date", "blob_name"))
        .drop("readable", "unread")
    )


def entry_members(entries: DataFrame, with_md5: bool = False) -> DataFrame:
    """Members from a table of ZIP entries; ``member_md5`` is hashed for candidates only."""
    cols = [F.col(c) for c in ("blob_name", "member_index", "member_name", "file_size")]
    if with_md5:
        candidate = N.is_main_log_candidate("member_name", "file_size")
        cols.append(F.when(candidate, F.md5("body")).alias("member_md5"))
    return entries.select(*cols)


def scope_members(members: DataFrame, day: str | None = None) -> DataFrame:
    """Keep members of fleet archives (of one day), so nothing else is shuffled."""
    from logdock.sources.listing import archive_filter

    return members.where(archive_filter("blob_name", day=day))


def mark_superseded(
    outcomes: DataFrame,
    order_cols: tuple[str, ...] = ("blob_name",),
    ok_status: str = STATUS_OK,
    written: str = STATUS_WRITTEN,
    superseded: str = STATUS_SUPERSEDED,
    name_cols: tuple[str, ...] = ("log_name",),
) -> DataFrame:
    """Among ``ok`` rows sharing a ``log_name``, the greatest ``order_cols`` is written.

    The last write of a name wins, so every other producer is superseded.
    ``name_cols`` widens the name, for example to one name per day.
    The survivor per name is found with an aggregation (combined map-side, so
    a very common name does not overload one task) and joined back on
    ``log_name``; adaptive execution splits a skewed join partition. Rows that
    failed have no name and skip the join.
    """
    ok = outcomes.where(F.col("status") == ok_status)
    key = F.struct(*[F.col(c) for c in order_cols])
    best = ok.groupBy(*name_cols).agg(F.max(key).alias("_best"))
    status = F.when(key == F.col("_best"), F.lit(written)).otherwise(F.lit(superseded))
    marked = ok.join(best, list(name_cols)).withColumn("status", status).drop("_best")
    return marked.unionByName(outcomes.where(F.col("status") != ok_status))


def last_write_per_name(rows: DataFrame, order_cols: tuple[str, ...], keep: tuple[str, ...]) -> DataFrame:
    """One row per ``log_name``: the values of the row with the greatest ``order_cols``."""
    key = F.struct(*[F.col(c) for c in order_cols])
    payload = F.struct(*[F.col(c) for c in keep])
    agg = rows.groupBy("log_name").agg(F.max_by(payload, key).alias("_p"))
    return agg.select("log_name", *[F.col(f"_p.{c}").alias(c) for c in keep])

