"""Object storage access from executors: listing, reading and writing objects.

Roots are URIs that ``pyarrow.fs`` understands (plain paths, ``file://``,
``s3://``, ``gs://``, ``abfs://``, ``hdfs://``); credentials come from the
executors' environment and never enter a column. Each executor task builds
its own filesystem handle from the root, so only names and sizes travel
through Spark. Spark's ``binaryFile`` source is not used for listing: it
hides empty objects and names starting with ``_`` or ``.``, which a
container inventory or purge must see.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_SCHEMA = (
    "prefix string, blob_name string, length bigint, last_modified timestamp, error string"
)


# Local filesystems cap a path segment at 255 bytes while object stores allow
# long keys; over-long segments are stored as chunks ending in this marker.
_SEGMENT_BYTES = 240
_CONTINUED = "\x1e"


def local_path(root: str) -> str | None:
    """Plain path of a local root (``/x``, ``file:/x``, ``file:///x``), else None."""
    import os

    if root.startswith("file:"):
        rest = root[5:]
        if rest.startswith("//"):
            rest = rest[2:]
        return os.path.abspath(rest).rstrip("/") or "/"
    if "://" not in root:
        return os.path.abspath(root).rstrip("/") or "/"
    return None


def open_root(root: str):
    """``(filesystem, base path)`` for a root URI or local path."""
    from pyarrow import fs as pafs

    plain = local_path(root)
    if plain is not None:
        return _LocalStore(), plain
    filesystem, base = pafs.FileSystem.from_uri(arrow_uri(root))
    return filesystem, base.rstrip("/")


# Hadoop connector schemes that name the same stores as pyarrow's schemes.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3", "gcs": "gs"}


def arrow_uri(root: str) -> str:
    """The same location in the URI form ``pyarrow.fs`` understands (``s3a://`` -> ``s3://``)."""
    scheme, sep, rest = root.partition("://")
    return f"{_SCHEME_ALIASES.get(scheme, scheme)}{sep}{rest}" if sep else root


def storage_key(name: str) -> str:
    """Key of object ``name`` on a local filesystem (over-long segments chunked)."""
    parts = []
    for seg in name.split("/"):
        raw = seg.encode("utf-8")
        while len(raw) > _SEGMENT_BYTES:
            cut = _SEGMENT_BYTES
            while cut > 0 and (raw[cut] & 0xC0) == 0x80:
                cut -= 1
            parts.append(raw[:cut].decode("utf-8") + _CONTINUED)
            raw = raw[cut:]
        parts.append(raw.decode("utf-8"))
    return "/".join(parts)


def object_name(key: str) -> str:
    """Inverse of ``storage_key``."""
    return key.replace(_CONTINUED + "/", "")


class _LocalStore:
    """Local filesystem with object-store names (see ``storage_key``)."""

    def __init__(self):
        from pyarrow import fs as pafs

        self._fs = pafs.LocalFileSystem()

    def _p(self, path: str) -> str:
        return storage_key(path)

    def get_file_info(self, what):
        from pyarrow import fs as pafs

        if isinstance(what, pafs.FileSelector):
            sel = pafs.FileSelector(self._p(what.base_dir), allow_not_found=what.allow_not_found,
                                    recursive=what.recursive)
            infos = self._fs.get_file_info(sel)
            if not what.recursive:  # chunked names lie deeper but belong to this level
                chunked = [i for i in infos if i.path.endswith(_CONTINUED)]
                infos = [i for i in infos if not i.path.endswith(_CONTINUED)] + [
                    j for i in chunked for j in self._fs.get_file_info(pafs.FileSelector(i.path, recursive=True))
                ]
            return [_renamed(i) for i in infos if i.type == pafs.FileType.File or not i.path.endswith(_CONTINUED)]
        return _renamed(self._fs.get_file_info(self._p(what)))

    def open_input_file(self, path: str):
        return self._fs.open_input_file(self._p(path))

    def open_input_stream(self, path: str, compression: str | None = None):
        return self._fs.open_input_stream(self._p(path), compression=compression)

    def open_output_stream(self, path: str, compression: str | None = None):
        return self._fs.open_output_stream(self._p(path), compression=compression)

    def create_dir(self, path: str, recursive: bool = True):
        return self._fs.create_dir(self._p(path), recursive=recursive)

    def move(self, src: str, dest: str):
        import os

        target = self._p(dest)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        return self._fs.move(self._p(src), target)

    def delete_file(self, path: str):
        return self._fs.delete_file(self._p(path))

    def delete_dir(self, path: str):
        return self._fs.delete_dir(self._p(path))

    def delete_dir_contents(self, path: str, missing_dir_ok: bool = False):
        return self._fs.delete_dir_contents(self._p(path), missing_dir_ok=missing_dir_ok)


def _renamed(info):
    """A FileInfo-like record with the object name instead of the storage key."""
    from types import SimpleNamespace

    return SimpleNamespace(path=object_name(info.path), type=info.type, size=info.size,
                           mtime=info.mtime)


def join_key(base: str, name: str) -> str:
    """Path of object ``name`` under ``base``."""
    return f"{base}/{name}" if base else name


def safe_name(name: str | None) -> bool:
    """A relative object name that cannot escape its root."""
    if not name or name.startswith("/") or "\x00" in name:
        return False
    return all(part not in ("", ".", "..") for part in name.split("/"))


def _list_prefixes(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        filesystem, base = open_root(root)
        for batch in batches:
            out = {k: [] for k in ("prefix", "blob_name", "length", "last_modified", "error")}
            for prefix in batch.column(0).to_pylist():
                start = join_key(base, prefix) if prefix else base
                try:
                    info = filesystem.get_file_info(start)
                    if info.type == pafs.FileType.File:
                        found = [info]
                    elif info.type == pafs.FileType.Directory:
                        found = filesystem.get_file_info(pafs.FileSelector(start, recursive=True))
                    else:
                        found = []
                    for item in found:
                        if item.type != pafs.FileType.File:
                            continue
                        out["prefix"].append(prefix)
                        out["blob_name"].append(item.path[len(base) + 1:] if base else item.path)
                        out["length"].append(item.size)
                        out["last_modified"].append(item.mtime)
                        out["error"].append(None)
                except Exception as exc:  # a failed listing is reported, the others go on
                    for k in ("blob_name", "length", "last_modified"):
                        out[k].append(None)
                    out["prefix"].append(prefix)
                    out["error"].append(f"{type(exc).__name__}: {exc}")
            yield pa.RecordBatch.from_pydict(
                out,
                schema=pa.schema([
                    ("prefix", pa.string()), ("blob_name", pa.string()), ("length", pa.int64()),
                    ("last_modified", pa.timestamp("us", tz="UTC")), ("error", pa.string()),
                ]),
            )

    return run


def _top_level(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        filesystem, base = open_root(root)
        for _ in batches:
            names = [
                posixpath.basename(i.path)
                for i in filesystem.get_file_info(pafs.FileSelector(base, allow_not_found=True))
            ]
            yield pa.RecordBatch.from_pydict({"prefix": names}, schema=pa.schema([("prefix", pa.string())]))

    return run


def list_objects(spark: SparkSession, root: str, prefixes: DataFrame | None = None,
                 partitions: int | None = None) -> DataFrame:
    """Every object under ``root``: ``prefix, blob_name, length, last_modified, error``.

    ``prefixes`` (a one-column DataFrame of top-level names, such as device
    folders) defaults to the root's top level, found by one task. Prefixes are
    spread over tasks and listed recursively; a prefix whose listing fails
    yields one row with ``error`` set and the others go on.

    One prefix is listed by one task, so a folder holding a large share of
    the objects makes that task long. For very large containers pass the
    storage inventory (a table of names, sizes and times) as the listing of
    the harvest and report jobs instead; they only need this listing for
    containers small enough to list live.
    """
    from logdock.session import io_partitions, ship_package

    ship_package(spark)
    if prefixes is None:
        prefixes = spark.range(1).mapInArrow(_top_level(root), "prefix string")
    n = partitions or io_partitions(spark)
    return prefixes.select(F.col(prefixes.columns[0]).alias("prefix")).repartition(n).mapInArrow(
        _list_prefixes(root), LISTING_SCHEMA
    )


def container_listing(spark: SparkSession, root: str) -> DataFrame:
    """Objects under ``root`` as a listing (``blob_name, length, last_modified``); a folder that can't be listed fails the job."""
    failed = F.raise_error(F.concat(F.lit("cannot list "), "prefix", F.lit(": "), "error"))
    return list_objects(spark, root).select(
        F.when(F.col("error").isNull(), F.col("blob_name")).otherwise(failed).alias("blob_name"), "length", "last_modified"
    )


def read_objects(spark: SparkSession, root: str, names: DataFrame) -> DataFrame:
    """Whole objects as bytes (``blob_name, content, error``) for a DataFrame of names.

    An object that can't be read has no content but the ``error``. Bodies are read by the task that needs them; use only for objects that
    fit comfortably in a task's memory.
    """
    from logdock.session import ship_package

    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_root(root)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                body = error = None
                try:
                    with filesystem.open_input_stream(join_key(base, name)) as f:
                        body = f.read()
                except Exception as exc:
                    error = f"{type(exc).__name__}: {exc}"
                columns = [pa.array([name], pa.string()), pa.array([body], pa.binary()), pa.array([error], pa.string())]
                yield pa.record_batch(columns, names=["blob_name", "content", "error"])

    return names.select("blob_name").mapInArrow(run, "blob_name string, content binary, error string")
