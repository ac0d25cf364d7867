"""Session helpers: shared work folders and shipping the package to executors."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHIPPED: set[str] = set()
# Folders this process created with ``run_dir``; only these may be emptied by a purge.
_OWNED: set[str] = set()


def is_local(spark: SparkSession) -> bool:
    """True when the session runs in local mode (one JVM on this machine)."""
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Folder that every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster the folder must be configured by the caller; only a local
    session without one gets a fresh private folder (as tests do).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return _plain(current.rstrip("/"))
    if not is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="logdock-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return _plain(sc.getCheckpointDir().rstrip("/"))


def _plain(uri: str) -> str:
    """Local ``file:`` URIs as plain paths; other URIs unchanged."""
    if uri.startswith("file:"):
        rest = uri[5:]
        return "/" + rest.lstrip("/")
    return uri


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    path = f"{shared_dir(spark)}/logdock-{purpose}-{uuid.uuid4().hex[:12]}"
    _OWNED.add(_plain(path).rstrip("/"))
    return path


def created_here(path: str) -> bool:
    """True when ``path`` lies inside a folder this process created with ``run_dir``."""
    plain = _plain(path).rstrip("/")
    if "://" not in plain:
        plain = os.path.abspath(plain)
    return any(plain == root or plain.startswith(root + "/") for root in _OWNED)


def package_zip() -> bytes:
    """The package's Python sources as a ZIP archive, built in memory."""
    import io
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Make ``logdock`` importable in Python workers.

    Workers of a local session don't share this interpreter's path either, so
    the package is always zipped and handed to ``addPyFile``, which sends it
    from the driver to every executor, once per application.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    target = os.path.join(tempfile.mkdtemp(prefix="logdock-"), "logdock.zip")
    with open(target, "wb") as out:
        out.write(package_zip())
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def io_partitions(spark: SparkSession) -> int:
    """Tasks for an I/O-bound stage: one per core of the cluster.

    Reading archives and writing objects is bound by storage latency, not by
    bytes shuffled, so the task count follows the cores available rather than
    the shuffle partition count or data size; each task overlaps its own
    requests with a small thread pool.
    """
    return max(1, spark.sparkContext.defaultParallelism)


#: What one task of an I/O-bound stage reads at most, if the data can be dealt that finely.
TASK_OBJECTS, TASK_BYTES = 10_000, 1 << 30


def tasks_for(spark: SparkSession, objects: int, size: int) -> int:
    """Tasks for reading ``objects`` of ``size`` bytes together: as many as volume demands, one per core at least."""
    return max(io_partitions(spark), -(-objects // TASK_OBJECTS), -(-size // TASK_BYTES))


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Compute ``df`` once into a table in the shared folder and return the stored table.

    This cuts the lineage like a reliable checkpoint (a lost executor never
    recomputes the inputs) but runs the plan only once, and the stored
    columns (such as generated ids) stay fixed for every later reader. Spark
    frees the shuffle files of the plan as soon as the table is complete.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, purpose)}/table"
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
