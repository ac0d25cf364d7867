"""Empty a storage container (a lake, or the checkpoints of streams).

A confirmed purge empties only folders this process created itself (with
``logdock.session.run_dir``: scratch lakes, stream checkpoints, harvest
targets of the same run); any other root gets the dry run only. The
container is listed with the distributed listing (which, unlike Spark's
file sources, sees empty and hidden objects and transaction logs); deletes
then run in executor tasks, one receipt per object. Without ``confirm`` the
job is a dry run that changes nothing. The root itself is kept, and folders
emptied by the purge are removed on local filesystems. Receipts are written
once to the shared folder and read back, so a later action never repeats a
delete; a retried task finds objects already gone and reports them deleted.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logdock.session import created_here, run_dir, ship_package
from logdock.sources.objects import join_key, list_objects, local_path, open_root, storage_key

RECEIPT_SCHEMA = "blob_name string, length bigint, status string, error string"
WOULD_DELETE = "would_delete"
DELETED = "deleted"
FAILED = "failed"


class PurgeRefused(RuntimeError):
    """The purge was refused before touching anything."""


def check_root(root: str) -> None:
    """Refuse an empty path or a filesystem root."""
    if not root or not root.strip():
        raise PurgeRefused("refusing to purge an empty path")
    plain = local_path(root)
    if plain is not None:
        if os.path.dirname(plain) == plain:
            raise PurgeRefused(f"refusing to purge the filesystem root {root!r}")
        return
    scheme, _, rest = root.partition("://")
    if not rest.strip("/"):
        raise PurgeRefused(f"refusing to purge the root of {scheme!r}")


def _delete_one(filesystem, base: str, plain: str | None, name: str) -> tuple[str, str | None]:
    from pyarrow import fs as pafs

    try:
        path = join_key(base, name)
        if plain is not None and not _inside(plain, os.path.join(plain, storage_key(name))):
            raise PurgeRefused(f"{name!r} leads outside the root through a link")
        if filesystem.get_file_info(path).type == pafs.FileType.File:
            filesystem.delete_file(path)
        if plain is not None:
            _prune_empty_parents(plain, name)
        return DELETED, None
    except Exception as exc:  # the object stays; its receipt says why
        return FAILED, f"{type(exc).__name__}: {exc}"


def _deleter(root: str, threads: int = 8):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from concurrent.futures import ThreadPoolExecutor

        filesystem, base = open_root(root)
        plain = local_path(root)
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for batch in batches:
                d = batch.to_pydict()
                results = list(pool.map(lambda n: _delete_one(filesystem, base, plain, n), d["blob_name"]))
                yield pa.RecordBatch.from_pydict(
                    {"blob_name": d["blob_name"], "length": d["length"],
                     "status": [r[0] for r in results], "error": [r[1] for r in results]},
                    schema=pa.schema([("blob_name", pa.string()), ("length", pa.int64()),
                                      ("status", pa.string()), ("error", pa.string())]),
                )

    return run


def _inside(root: str, path: str) -> bool:
    """True when ``path``'s folder resolves inside ``root`` (a link itself may be removed)."""
    real_root = os.path.realpath(root)
    real_parent = os.path.realpath(os.path.dirname(path))
    return real_parent == real_root or real_parent.startswith(real_root + os.sep)


def _prune_empty_parents(base: str, name: str) -> None:
    """Remove folders of ``name`` below ``base`` that are now empty (never ``base``)."""
    key = storage_key(name)
    parent = os.path.dirname(key)
    while parent:
        try:
            os.rmdir(os.path.join(base, parent))
        except OSError:
            return
        parent = os.path.dirname(parent)


def purge_container(spark: SparkSession, root: str, confirm: bool = False,
                    receipts_path: str | None = None) -> DataFrame:
    """Delete every object under ``root`` (only with ``confirm``); one receipt per object.

    ``status`` is ``would_delete`` in a dry run, else ``deleted`` or
    ``failed`` (with ``error``). Listing failures become ``failed`` receipts.
    """
    check_root(root)
    if confirm and not created_here(root):
        raise PurgeRefused(
            f"{root!r} was not created by this run; only a dry run is allowed there"
        )
    ship_package(spark)
    listing = list_objects(spark, root)
    listed = listing.where(F.col("error").isNull()).select("blob_name", "length")
    broken = listing.where(F.col("error").isNotNull()).select(
        F.col("prefix").alias("blob_name"), F.lit(None).cast("bigint").alias("length"),
        F.lit(FAILED).alias("status"), "error",
    )
    if confirm:
        done = listed.mapInArrow(_deleter(root), RECEIPT_SCHEMA)
    else:
        done = listed.select("blob_name", "length", F.lit(WOULD_DELETE).alias("status"),
                             F.lit(None).cast("string").alias("error"))
    receipts = done.unionByName(broken)
    target = receipts_path or os.path.join(run_dir(spark, "purge"), "receipts")
    receipts.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# Checkpoint roots of streams started by this package, by query id.
ACTIVE_CHECKPOINTS: dict[str, str] = {}


def register_stream(query, checkpoint: str) -> None:
    """Record that ``query`` keeps its progress under ``checkpoint``."""
    ACTIVE_CHECKPOINTS[str(query.id)] = checkpoint


def streams_using(spark: SparkSession, root: str) -> list[str]:
    """Ids of active streams whose checkpoint lies under ``root``."""
    active = {str(q.id) for q in spark.streams.active}
    for query in spark.streams.active:  # also streams that were started elsewhere
        execution = query._jsq.streamingQuery() if hasattr(query, "_jsq") else None
        if execution is not None and str(query.id) not in ACTIVE_CHECKPOINTS:
            ACTIVE_CHECKPOINTS[str(query.id)] = execution.resolvedCheckpointRoot()
    want = (local_path(root) or root).rstrip("/") + "/"
    found = []
    for qid, checkpoint in list(ACTIVE_CHECKPOINTS.items()):
        if qid not in active:
            ACTIVE_CHECKPOINTS.pop(qid, None)
            continue
        cp = (local_path(checkpoint) or checkpoint).rstrip("/") + "/"
        if cp.startswith(want) or want.startswith(cp):
            found.append(qid)
    return found


def reset_checkpoints(spark: SparkSession, root: str, confirm: bool = False,
                      receipts_path: str | None = None) -> DataFrame:
    """Empty a streaming checkpoint container so stopped streams replay their input.

    Refuses while an active stream keeps its checkpoint under ``root``.
    """
    users = streams_using(spark, root)
    if users:
        raise PurgeRefused(f"streams {users} still use checkpoints under {root!r}; stop them first")
    return purge_container(spark, root, confirm, receipts_path)
