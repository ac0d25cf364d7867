"""Harvest jobs: extract the main log of device archives and store it.

The source is a container root holding the archives, the listing a
DataFrame of its objects. A harvest is planned on metadata only:

1. search the listing (name convention, device or fleet, day, cap);
2. read each archive's ZIP directory on executors (no member bodies);
3. choose the main log per archive and decide its outcome;
4. resolve name collisions (the last write of a name wins) before any I/O;
5. inflate the chosen members on executors, hashing them and storing the
   survivors under their log names.

Only names and sizes are shuffled. The run is executed once, eagerly, by
writing its receipts to a table in the session's shared folder; the returned
DataFrame reads those receipts, so the writes are never repeated by later
actions and a lost executor only re-runs idempotent writes.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logdock.operators import winners as W
from logdock.plans.requests import DEFAULT_AS_OF, request_archives, search
from logdock.session import materialize, run_dir, tasks_for
from logdock.sources.listing import archives, with_archive_fields
from logdock.sources.objects import open_root
from logdock.sources.zips import DEFAULT_TARGET, inflate_members, zip_directories

HARVEST_COLUMNS = ("blob_name", "status", "member_name", "log_name", "file_size", "log_md5")


def container_outcomes(found: DataFrame, root: str, report_unread: bool = False) -> DataFrame:
    """Outcome of each archive in ``found`` (``blob_name, sn, archive_day, ...``), read from ``root``.

    With ``report_unread``, an archive that storage doesn't deliver gets the
    status ``read_error`` instead of failing the run.

    ``found`` feeds both the directory reads and the join back, and the
    outcomes feed the collision check, the inflation and the receipts; both
    are stored once (one metadata row per archive), so the listing and the
    archive directories are each read exactly once per run and every branch
    sees the same archives even if the container changes meanwhile.
    """
    found = materialize(found, "archives")
    tasks = tasks_for(found.sparkSession, found.count(), 0)
    members = zip_directories(found, root, tasks, report_unread=report_unread)
    return materialize(W.archive_outcomes(found, members), "outcomes")


def persist(df: DataFrame, path: str | None = None, purpose: str = "harvest",
            replace: bool = False) -> DataFrame:
    """Run ``df`` once by writing it as a table, and return the stored table.

    Without ``path`` the table goes to a fresh folder of this run. A given
    ``path`` must not exist yet, unless ``replace`` says the caller owns it
    (a stream rewriting its own micro-batch output on a retry).
    """
    spark = df.sparkSession
    target = path or os.path.join(run_dir(spark, purpose), "receipts")
    df.write.mode("overwrite" if replace else "errorifexists").parquet(target)
    return spark.read.parquet(target)


def _hash_and_store(marked: DataFrame, root: str, target, skip_identical: bool,
                    hash_statuses: tuple[str, ...], write_status: str, report_unread: bool = False) -> DataFrame:
    """Inflate members of rows in ``hash_statuses``; store those in ``write_status``.

    A member that fails to inflate turns its row into ``bad_archive``, or
    ``read_error`` if storage failed, with no log name, and nothing is stored
    under that name.
    """
    todo = marked.where(F.col("status").isin(*hash_statuses))
    cols = [
        "blob_name", "member_index",
        F.when(F.col("status") == write_status, F.col("log_name")).alias("write_to"),
    ]
    size = todo.agg(F.count("*").alias("n"), F.sum("file_size").alias("bytes")).first()
    tasks = tasks_for(todo.sparkSession, size["n"], size["bytes"] or 0)
    inflated = inflate_members(todo.select(*cols), root, target, skip_identical, tasks, report_unread=report_unread).select(
        "blob_name", "member_index",
        F.col("member_md5").alias("log_md5"), F.col("error").alias("_error"), "skipped", "unread",
    )
    joined = marked.join(inflated, ["blob_name", "member_index"], "left")
    failed = F.col("_error").isNotNull()
    return (
        joined.withColumn(
            "status", F.when(F.col("unread"), F.lit(W.STATUS_READ_ERROR)).when(failed, F.lit(W.STATUS_BAD_ARCHIVE)).otherwise(F.col("status"))
        )
        .withColumn("log_name", F.when(failed, F.lit(None)).otherwise(F.col("log_name")))
        .withColumn("skipped", F.coalesce(F.col("skipped"), F.lit(False)))
        .drop("_error", "unread")
    )


def _finish(rows: DataFrame, keep_name: tuple[str, ...]) -> DataFrame:
    """Harvest row layout: log name only where written/superseded, NULL winner columns otherwise."""
    return rows.withColumn(
        "log_name", F.when(F.col("status").isin(*keep_name), F.col("log_name"))
    )


# ---------------------------------------------------------------- main-log winners

def name_main_logs(listing: DataFrame, root: str, day: str) -> DataFrame:
    """For one day, name the main log of every fleet archive, with size and md5; store nothing."""
    out = container_outcomes(archives(listing, day=day, keep=()), root).where(
        F.col("status") == W.STATUS_OK
    )
    hashed = inflate_members(out.select("blob_name", "member_index"), root).select(
        "blob_name", "member_index", F.col("member_md5").alias("log_md5")
    )
    return out.join(hashed, ["blob_name", "member_index"]).where(F.col("log_md5").isNotNull()).select(
        "blob_name", "member_name", "log_name", "file_size", "log_md5"
    )


# ---------------------------------------------------------------- one day

class HarvestFailed(RuntimeError):
    """A harvest run with ``on_error="fail"`` met an archive it could not harvest."""


FAILED_STATUSES = (W.STATUS_READ_ERROR, W.STATUS_BAD_ARCHIVE, W.STATUS_NO_CANDIDATE, W.STATUS_NO_DATE)


def harvest(found: DataFrame, root: str, target: str, skip_identical: bool = False,
            order_cols: tuple[str, ...] = ("blob_name",), receipts_path: str | None = None,
            on_error: str = "report", replace_receipts: bool = False,
            stored: DataFrame | None = None, report_unread: bool = False) -> DataFrame:
    """Harvest the archives in ``found`` into ``target`` and return one receipt per archive.

    ``status`` is ``written``, ``superseded`` (another archive with the same
    log name and a greater ``order_cols`` is written), ``no_candidate``,
    ``no_date`` or ``bad_archive``. ``skipped`` tells that the target already
    held identical bytes (with ``skip_identical``). With ``on_error="fail"``
    the run raises ``HarvestFailed`` after storing what it could, naming the
    failed archives, instead of only reporting them. ``stored`` names the logs
    that the target already has (``log_name`` and ``order_cols`` of their
    archives); an archive that comes before those never replaces them. An
    archive that storage doesn't deliver fails the run, or with
    ``report_unread`` gets the status ``read_error`` for :func:`harvest_unread`.
    """
    if on_error not in ("report", "fail"):
        raise ValueError("on_error must be 'report' or 'fail'")
    out = container_outcomes(found, root, report_unread)
    marked = W.mark_superseded(out, order_cols=order_cols)
    if stored is not None:
        newest = stored.groupBy("log_name").agg(F.max(F.struct(*order_cols)).alias("_newest"))
        older = (F.col("status") == W.STATUS_WRITTEN) & (F.col("_newest") > F.struct(*order_cols))
        marked = marked.join(newest, "log_name", "left").withColumn(
            "status", F.when(older, F.lit(W.STATUS_SUPERSEDED)).otherwise(F.col("status"))
        ).drop("_newest")
    stored = _hash_and_store(
        marked, root, target, skip_identical,
        hash_statuses=(W.STATUS_WRITTEN, W.STATUS_SUPERSEDED, W.STATUS_NO_DATE),
        write_status=W.STATUS_WRITTEN,
        report_unread=report_unread,
    )
    rows = _finish(stored, (W.STATUS_WRITTEN, W.STATUS_SUPERSEDED))
    extra = [c for c in ("last_modified", "archive_day") if c in found.columns]
    receipts = persist(rows.select(*HARVEST_COLUMNS, "skipped", *extra), receipts_path,
                       replace=replace_receipts)
    if on_error == "fail":
        failed = receipts.where(F.col("status").isin(*FAILED_STATUSES)).select("blob_name", "status").limit(20)
        examples = [f"{r['blob_name']} ({r['status']})" for r in failed.collect()]
        if examples:
            raise HarvestFailed("archives without a usable main log: " + ", ".join(examples))
    return receipts


def harvest_day(listing: DataFrame, root: str, target: str, day: str, cap: int | None = None,
                skip_identical: bool = False, receipts_path: str | None = None,
                on_error: str = "report") -> DataFrame:
    """Extract and store the main log of the first ``cap`` fleet archives of ``day``.

    Archives that storage doesn't deliver are reported as ``read_error``; pass
    the receipts to :func:`harvest_unread` once they can be read.
    """
    found = search(listing, None, day, cap, ranked=False)
    return harvest(found, root, target, skip_identical, receipts_path=receipts_path, on_error=on_error, report_unread=True)


def harvest_unread(receipts: DataFrame, root: str, target: str, receipts_path: str | None = None) -> DataFrame:
    """Harvest the archives that earlier runs couldn't read, and open no others.

    ``receipts`` are those of all earlier runs into ``target``; an archive that
    one of them has read is done. A log of an archive with a smaller
    ``(archive_day, blob_name)`` than that of the stored log isn't stored.
    """
    unread = F.col("status") == W.STATUS_READ_ERROR
    done = receipts.where(~unread).select("blob_name")
    todo = receipts.where(unread).select("blob_name").distinct().join(done, "blob_name", "left_anti")
    stored = with_archive_fields(receipts.where(F.col("status") == W.STATUS_WRITTEN).select("log_name", "blob_name"))
    return harvest(with_archive_fields(todo), root, target, order_cols=("archive_day", "blob_name"), stored=stored,
                   receipts_path=receipts_path, report_unread=True)


def retry_report(first: DataFrame, second: DataFrame) -> DataFrame:
    """What became of each archive of a run and its retry, from the receipts of both.

    ``first_status`` and ``final_status`` have ``ok`` for every archive with a
    main log; ``stored`` tells whether the target holds its log in the end.
    """
    ok = F.col("status").isin(W.STATUS_WRITTEN, W.STATUS_SUPERSEDED)
    status = F.when(ok, F.lit(W.STATUS_OK)).otherwise(F.col("status"))
    columns = ["blob_name", status.alias("status"), "log_name", "file_size", "log_md5"]
    late = second.select(*columns, F.lit(W.STATUS_READ_ERROR).alias("first_status"))
    read = first.join(second, "blob_name", "left_anti").select(*columns, status.alias("first_status"))
    final = W.mark_superseded(with_archive_fields(read.unionByName(late)), order_cols=("archive_day", "blob_name"))
    good = F.col("status").isin(W.STATUS_WRITTEN, W.STATUS_SUPERSEDED)
    return final.select(
        "blob_name", "first_status", F.when(good, F.lit(W.STATUS_OK)).otherwise(F.col("status")).alias("final_status"),
        *[F.when(good, F.col(c)).alias(c) for c in ("log_name", "file_size", "log_md5")],
        (F.col("status") == W.STATUS_WRITTEN).alias("stored"),
    )


def harvest_day_resume(listing: DataFrame, root: str, target: str, day: str,
                       cap: int | None = None) -> DataFrame:
    """Re-run a day's harvest after a stop; identical stored logs are left untouched.

    Every written log is stored through a temporary object and moved into
    place, so a truncated object from the stopped run is replaced, an object
    already holding the right bytes is skipped, and unrelated objects are
    never touched. Running it again changes nothing.
    """
    return harvest_day(listing, root, target, day, cap, skip_identical=True)


# ---------------------------------------------------------------- operator's pick

# Number of archives offered to an operator picking single-device logs.
OFFER_SIZE = 15


def harvest_selected(listing: DataFrame, root: str, destination: str, sn: str, day: str,
                     picked: DataFrame) -> DataFrame:
    """Offer a device's first 15 archives of a day and harvest the picked ones.

    ``picked`` is a one-column DataFrame of chosen names; names outside the
    offer are ignored and repeats count once.
    """
    offer = search(listing, sn, day, OFFER_SIZE, ranked=False)
    chosen = picked.select(F.col(picked.columns[0]).alias("blob_name")).distinct()
    found = offer.join(chosen, "blob_name", "left_semi")
    return harvest(found, root, destination)


# ---------------------------------------------------------------- request batch

def harvest_requests(requests: DataFrame, listing: DataFrame, root: str,
                     destinations: dict[str, str], as_of: str = DEFAULT_AS_OF,
                     order_cols: tuple[str, ...] = ("request_id",),
                     stored_index: DataFrame | None = None,
                     receipts_path: str | None = None,
                     index_path: str | None = None,
                     replace_outputs: bool = False,
                     quarantine_path: str | None = None) -> DataFrame:
    """Run every valid request: search, extract and store in the request's destination.

    Each archive is read once however many requests find it; requests
    without a ``destination`` go to the ``target`` root. In every
    destination a log name finally holds the log of the request that is
    greatest by ``order_cols``, then the greatest ``blob_name``. With
    ``stored_index`` (what earlier runs stored: ``destination, log_name,
    key``) a name is written only when this run's request is greater, and the
    new keys are saved to ``index_path``. Invalid requests are stored with
    their reject reason as a quarantine table (``quarantine_path``, or a
    folder of this run); they produce no receipts.
    """
    quarantine(requests, as_of, quarantine_path, replace_outputs)
    if "destination" not in requests.columns:
        requests = requests.withColumn("destination", F.lit(DEFAULT_TARGET))
    wanted = ["request_id", "blob_name", "destination"]
    pairs = request_archives(requests, listing, as_of)
    pairs = materialize(pairs.select(*wanted, *[c for c in order_cols if c not in wanted]), "pairs")
    found = pairs.select("blob_name").distinct()
    per_archive = container_outcomes(found, root)
    ok = pairs.join(per_archive.where(F.col("status") == W.STATUS_OK).select("blob_name", "log_name"), "blob_name")
    key = F.struct(*[F.col(c) for c in order_cols], F.col("blob_name"))
    best = ok.groupBy("destination", "log_name").agg(F.max(key).alias("key")).where("destination is not null")
    if stored_index is not None:
        best = best.join(stored_index.withColumnRenamed("key", "_stored"), ["destination", "log_name"], "left")
        best = best.where(F.col("_stored").isNull() | (F.col("key") > F.col("_stored"))).drop("_stored")
    best = materialize(best, "best")
    # Archives whose log isn't stored anywhere are read for its hash alone.
    writes = best.select("key.blob_name", "destination", F.col("log_name").alias("write_to"))
    logs = per_archive.where(F.col("status").isin(W.STATUS_OK, W.STATUS_NO_DATE)).select("blob_name", "member_index")
    inflated = materialize(inflate_members(logs.join(writes, "blob_name", "left"), root, destinations), "inflated")
    md5 = inflated.groupBy("blob_name").agg(
        F.max("member_md5").alias("log_md5"), F.max("error").alias("_error")
    )
    read = per_archive.join(md5, "blob_name", "left").withColumn(
        "status", F.when(F.col("_error").isNotNull(), F.lit(W.STATUS_BAD_ARCHIVE)).otherwise(F.col("status"))
    ).withColumn("log_name", F.when(F.col("status") == W.STATUS_OK, F.col("log_name")))
    final = pairs.join(read, "blob_name")
    out = persist(final.select("request_id", *HARVEST_COLUMNS, "destination"), receipts_path,
                  purpose="requests", replace=replace_outputs)
    if index_path is not None:
        # Only logs that were really stored may hold back later requests.
        done = inflated.where("stored or skipped").select("blob_name").distinct()
        best.join(done, F.col("key.blob_name") == done.blob_name, "left_semi").select("destination", "log_name", "key").write.mode(
            "overwrite" if replace_outputs else "errorifexists"
        ).parquet(index_path)
    return out


def quarantine(requests: DataFrame, as_of: str = DEFAULT_AS_OF, path: str | None = None,
               replace: bool = False) -> DataFrame:
    """Store the invalid requests with their reject reason and return that table."""
    from logdock.plans.requests import validate

    kept = [c for c in requests.columns if c != "batch_id"] + ["reject_reason"]
    rejected = validate(requests, as_of).where(~F.col("valid")).select(*kept)
    return persist(rejected, path, purpose="quarantine", replace=replace)


# ---------------------------------------------------------------- backfill

def harvest_backfill(listing: DataFrame, root: str, target: str, first_day: str = "000000",
                     last_day: str = "999999", receipts_path: str | None = None) -> DataFrame:
    """Harvest the days ``first_day..last_day`` (text order, all by default) as if run one after another.

    The target's final state is what sequential runs leave: for each log
    name, the log of the ok archive with the greatest ``(archive_day,
    blob_name)``. Only that survivor is written, in one distributed pass.
    Returns one row per stored log name; every archive's status row, failed
    ones included, is kept in the receipts table (at ``receipts_path`` when
    given, which must not exist yet).
    """
    day = F.col("archive_day")
    found = archives(listing, keep=()).where((day >= first_day) & (day <= last_day))
    receipts = harvest(found, root, target, order_cols=("archive_day", "blob_name"),
                       receipts_path=receipts_path, report_unread=True)
    return receipts.where(F.col("status") == W.STATUS_WRITTEN).select(
        "log_name", "blob_name", "archive_day", "file_size", "log_md5"
    )


# ---------------------------------------------------------------- incremental

def read_mark(state_path: str) -> str | None:
    """The stored high-water mark (ISO timestamp text), or None before the first run."""
    filesystem, base = open_root(state_path)
    try:
        with filesystem.open_input_stream(base) as f:
            return json.loads(f.read().decode())["mark"]
    except FileNotFoundError:
        return None


def write_mark(state_path: str, mark: str) -> None:
    """Store the high-water mark atomically (write aside, then move)."""
    import posixpath

    filesystem, base = open_root(state_path)
    parent = posixpath.dirname(base)
    if parent:
        filesystem.create_dir(parent, recursive=True)
    tmp = f"{base}.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(tmp) as out:
        out.write(json.dumps({"mark": mark}).encode())
    filesystem.move(tmp, base)


def utc_instant(text: str) -> dt.datetime:
    """An ISO timestamp as an aware instant; text without an offset is read as UTC."""
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo is not None else value.replace(tzinfo=dt.timezone.utc)


def harvest_incremental(listing: DataFrame, root: str, target: str, mark: str,
                        state_path: str | None = None) -> DataFrame:
    """Harvest fleet archives uploaded strictly after ``mark`` and advance the mark.

    ``mark`` is ISO text; without an offset it is read as UTC, whatever the
    session's time zone.

    Collisions within the run are won by the greatest ``(last_modified,
    blob_name)``. The new mark (greatest ``last_modified`` processed, or
    ``mark`` when nothing is new) is stored at ``state_path``.
    """
    since = utc_instant(mark)
    found = archives(listing, keep=("last_modified",)).where(F.col("last_modified") > F.lit(since))
    receipts = harvest(found, root, target, order_cols=("last_modified", "blob_name"))
    if state_path:
        newest = receipts.agg(F.unix_micros(F.max("last_modified")).alias("m")).first()["m"]
        new_mark = since if newest is None else dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(
            microseconds=newest
        )
        write_mark(state_path, new_mark.isoformat())
    return receipts.select(
        "blob_name", "last_modified", "status", "member_name", "log_name", "file_size", "log_md5"
    )


# ---------------------------------------------------------------- log index

def index_updates(listing: DataFrame, root: str, days: list[str]) -> DataFrame:
    """Rows a sequence of day harvests (no cap) would merge into a log index.

    The archives of all listed days are read in one pass; each day's written
    rows are tagged with the 1-based positions at which that day runs.
    """
    spark = listing.sparkSession
    runs = spark.createDataFrame([(d, i + 1) for i, d in enumerate(days)], "archive_day string, run_seq bigint")
    found = archives(listing, keep=()).join(F.broadcast(runs.select("archive_day").distinct()), "archive_day", "left_semi")
    out = W.mark_superseded(container_outcomes(found, root), name_cols=("archive_day", "log_name"))
    written = out.where(F.col("status") == W.STATUS_WRITTEN)
    hashed = inflate_members(written.select("blob_name", "member_index"), root).select(
        "blob_name", F.col("member_md5").alias("log_md5")
    )
    rows = written.join(hashed.where("log_md5 is not null"), "blob_name").join(F.broadcast(runs), "archive_day")
    return rows.select("log_name", "blob_name", "archive_day", "file_size", "log_md5", "run_seq")


def merge_index(index: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert by ``log_name``: the update with the greatest ``run_seq`` replaces the row."""
    latest = W.last_write_per_name(
        updates, ("run_seq",), ("blob_name", "archive_day", "file_size", "log_md5", "run_seq")
    )
    if index is None:
        return latest
    kept = index.join(latest.select("log_name"), "log_name", "left_anti")
    return kept.unionByName(latest)


def current_index(spark: SparkSession, index_root: str) -> DataFrame | None:
    """The index table's current version, or None before the first merge."""
    pointer = read_mark(f"{index_root}/_current.json")
    return spark.read.parquet(pointer) if pointer else None


def upsert_log_index(listing: DataFrame, root: str, days: list[str], index_root: str) -> DataFrame:
    """Merge each day's harvest into a persistent index table keyed by log name.

    Each merge writes a new version of the table and then moves a pointer to
    it, so readers always see a complete version.
    """
    spark = listing.sparkSession
    merged = merge_index(current_index(spark, index_root), index_updates(listing, root, days))
    version = f"{index_root}/v-{uuid.uuid4().hex}"
    merged.write.parquet(version)
    write_mark(f"{index_root}/_current.json", version)
    return spark.read.parquet(version)


# ---------------------------------------------------------------- store diff

def planned_writes(listing: DataFrame, root: str, day: str) -> DataFrame:
    """Logs a day's harvest (no cap) would write, with their sizes, without writing."""
    out = W.mark_superseded(container_outcomes(archives(listing, day=day, keep=()), root))
    written = out.where(F.col("status") == W.STATUS_WRITTEN)
    whole = inflate_members(written.select("blob_name", "member_index"), root).where("error is null").select("blob_name")
    return written.join(whole, "blob_name", "left_semi").select("log_name", "file_size")


def store_diff(planned: DataFrame, stored_logs: DataFrame) -> DataFrame:
    """Compare planned logs with the target's objects: ``new``, ``same_size`` or ``changed``."""
    stored = stored_logs.select(F.col("blob_name").alias("log_name"), F.col("length").alias("stored_length"))
    joined = planned.join(stored, "log_name", "left")
    change = (
        F.when(F.col("stored_length").isNull(), F.lit("new"))
        .when(F.col("stored_length") == F.col("file_size"), F.lit("same_size"))
        .otherwise(F.lit("changed"))
    )
    return joined.select("log_name", "file_size", "stored_length", change.alias("change"))
