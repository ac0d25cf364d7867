"""ZIP archives in object storage, read by executor tasks.

``zip_directories`` reads only the central directory of each archive (one
row per member, no member body); ``inflate_members`` inflates chosen members
by directory position, hashing the exact bytes while streaming them and,
when asked, storing them as objects of a target root. An archive cannot be
split across tasks, so work is spread per archive; bytes never enter a
Spark column or cross a shuffle.
"""

from __future__ import annotations

import hashlib
import io
import posixpath
import struct
import time
import uuid
import zipfile
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logdock.sources.objects import join_key, open_root, safe_name

MEMBER_SCHEMA = (
    "blob_name string, member_index bigint, member_name string, file_size bigint, "
    "crc32 bigint, readable boolean, error string"
)
INFLATE_SCHEMA = (
    "blob_name string, member_index bigint, file_size bigint, member_md5 string, "
    "stored boolean, skipped boolean, error string, unread boolean"
)
_CHUNK = 1 << 20
DEFAULT_TARGET = "target"
# Archives a task reads at once; I/O waits overlap, CPU work stays bounded.
IO_THREADS = 8


class ReadFailed(OSError):
    """The storage of an archive, not its content or the target, failed."""


class _Source:
    """A file whose read errors can be told from those of the target."""

    def __init__(self, file):
        self.file = file

    def read(self, size: int) -> bytes:
        try:
            return self.file.read(size)
        except OSError as exc:
            raise ReadFailed(str(exc)) from exc


def _open_member(archive: zipfile.ZipFile, info: zipfile.ZipInfo):
    """The member's bytes as a stream; opening it already reads from storage."""
    try:
        return archive.open(info)
    except OSError as exc:
        raise ReadFailed(str(exc)) from exc


def _retried(work, attempts: int = 3):
    """``work()``, repeated after storage errors with growing pauses; the last error is raised."""
    for attempt in range(attempts):
        try:
            return work()
        except OSError:
            if attempt == attempts - 1:
                raise
            time.sleep(0.2 * 4**attempt)


def _read_directory(filesystem, base: str, report: bool, name: str) -> list[tuple]:
    """Rows of one archive's central directory; one row without member if it has none or is no ZIP.

    Only content decides that an object is no ZIP. An object that can't be
    read is tried again and then fails the task, or is reported as unread.
    """

    def read() -> list[tuple]:
        with filesystem.open_input_file(join_key(base, name)) as f:
            f.seek(0)
            # Storage that can't be read fails here, outside the ZIP reader. That one seeks before
            # the start of very small files, which only some file objects take, so these are read whole.
            start = f.read(_CHUNK if f.size() < _CHUNK else 1)
            try:
                with zipfile.ZipFile(io.BytesIO(start) if f.size() < _CHUNK else f) as zf:
                    infos = zf.infolist()
            except (zipfile.BadZipFile, EOFError, NotImplementedError, ValueError, struct.error):
                return [(name, None, None, None, None, False, None)]
        return [(name, i, z.filename, z.file_size, z.CRC, True, None) for i, z in enumerate(infos)] or [(name, None, None, None, None, True, None)]

    try:
        return _retried(read)
    except OSError as exc:
        if not report:
            raise
        return [(name, None, None, None, None, None, f"{type(exc).__name__}: {exc}")]


def _directories(root: str, threads: int, report: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from concurrent.futures import ThreadPoolExecutor

        filesystem, base = open_root(root)
        schema = _arrow_schema(MEMBER_SCHEMA)
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for batch in batches:
                names = batch.column(0).to_pylist()
                rows = [r for rs in pool.map(partial(_read_directory, filesystem, base, report), names) for r in rs]
                cols = list(zip(*rows)) if rows else [[] for _ in schema.names]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), type=t) for c, t in zip(cols, schema.types)], schema=schema
                )

    return run


def zip_directories(archives: DataFrame, root: str, partitions: int | None = None,
                    threads: int = IO_THREADS, report_unread: bool = False) -> DataFrame:
    """One row per member of each archive named in ``archives.blob_name`` (repeats count once).

    An object that is not a ZIP yields one row with ``readable`` false and NULL
    member columns, a ZIP without members one with ``readable`` true. Storage
    errors are retried and then fail the job; with ``report_unread`` they give
    one row with ``readable`` NULL and the ``error`` instead. Names are hash-spread over ``partitions``
    tasks, and each task reads ``threads`` archives at a time, so object-store
    latency overlaps instead of adding up.
    """
    from logdock.session import io_partitions, ship_package

    spark = archives.sparkSession
    ship_package(spark)
    n = partitions or io_partitions(spark)
    names = archives.select("blob_name").distinct().repartition(n, "blob_name")
    return names.mapInArrow(_directories(root, threads, report_unread), MEMBER_SCHEMA)


def member_lists(filesystem, base: str, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Per archive in ``batch.blob_name``: whether it is a ZIP, and its directory as a list."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=IO_THREADS) as pool:
        found = list(pool.map(partial(_read_directory, filesystem, base, False), batch.column("blob_name").to_pylist()))
    kind = pa.list_(pa.struct([("member_index", pa.int64()), ("member_name", pa.string()), ("file_size", pa.int64())]))
    members = [[{"member_index": i, "member_name": n, "file_size": s} for _, i, n, s, *_ in rows if i is not None] for rows in found]
    return pa.record_batch([pa.array([rows[0][5] for rows in found], pa.bool_()), pa.array(members, kind)], names=["readable", "members"])


def main_log_check(filesystem, base: str, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Size and MD5 of each row's member (``blob_name``, ``member_index``), NULL where there is none or it is damaged."""
    from concurrent.futures import ThreadPoolExecutor

    def check(name: str, index: int | None) -> tuple:
        if index is None:
            return None, None
        _, _, size, md5, *_ = _retried(partial(_inflate_archive, filesystem, base, {}, False, name, [(index, None, None)]))[0]
        return size if md5 else None, md5

    with ThreadPoolExecutor(max_workers=IO_THREADS) as pool:
        found = list(pool.map(check, batch.column("blob_name").to_pylist(), batch.column("member_index").to_pylist()))
    return pa.record_batch([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string())], names=["file_size", "log_md5"])


def _arrow_schema(ddl: str) -> pa.Schema:
    types = {"string": pa.string(), "bigint": pa.int64(), "boolean": pa.bool_()}
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append((name, types[typ]))
    return pa.schema(fields)


def _store(filesystem, target_base: str, name: str, source) -> tuple[int, str]:
    """Stream ``source`` into object ``name``; returns (size, md5)."""
    final = join_key(target_base, name)
    parent = posixpath.dirname(final)
    if parent:
        filesystem.create_dir(parent, recursive=True)
    tmp = join_key(parent, f".logdock-tmp-{uuid.uuid4().hex}") if parent else f".logdock-tmp-{uuid.uuid4().hex}"
    digest, size = hashlib.md5(), 0
    try:
        with filesystem.open_output_stream(tmp, compression=None) as out:
            while chunk := source.read(_CHUNK):
                digest.update(chunk)
                size += len(chunk)
                out.write(chunk)
        filesystem.move(tmp, final)
        return size, digest.hexdigest()
    except BaseException:
        try:
            filesystem.delete_file(tmp)
        except Exception:
            pass
        raise


def _hash(source) -> tuple[int, str]:
    """Size and MD5 of what ``source`` holds."""
    digest, size = hashlib.md5(), 0
    while chunk := source.read(_CHUNK):
        digest.update(chunk)
        size += len(chunk)
    return size, digest.hexdigest()


def _already_stored(archive: zipfile.ZipFile, info: zipfile.ZipInfo, filesystem, path: str) -> tuple[int, str] | None:
    """Size and MD5 of a member if the object at ``path`` has the same bytes; objects of another size aren't read."""
    from pyarrow import fs as pafs

    found = filesystem.get_file_info(path)
    if found.type != pafs.FileType.File or found.size != info.file_size:
        return None
    with _open_member(archive, info) as member:
        wanted = _hash(_Source(member))
    with filesystem.open_input_stream(path, compression=None) as stored:
        return wanted if _hash(stored) == wanted else None


class _OpenArchive:
    """The one archive a task is reading; rows arrive grouped by archive."""

    def __init__(self, filesystem, base: str):
        self.filesystem, self.base = filesystem, base
        self.name, self.file, self.zip, self.error = None, None, None, None

    def get(self, name: str) -> zipfile.ZipFile:
        if name != self.name:
            self.close()
            self.name = name
            try:
                self.file = self.filesystem.open_input_file(join_key(self.base, name))
                self.zip = zipfile.ZipFile(self.file)
            except OSError as exc:
                self.error = ReadFailed(str(exc))
            except Exception as exc:
                self.error = exc
        if self.error is not None:
            raise self.error
        return self.zip

    def close(self) -> None:
        if self.zip is not None:
            self.zip.close()
        if self.file is not None:
            self.file.close()
        self.file, self.zip, self.error = None, None, None


def _inflate_archive(filesystem, base: str, roots: dict, skip_identical: bool,
                     name: str, items: list[tuple]) -> list[tuple]:
    """Inflate the listed members of one archive; one result row per item, in order."""
    out = []
    opened = _OpenArchive(filesystem, base)
    try:
        for idx, dest, key in items:
            size = md5 = err = None
            stored = False
            try:
                archive = opened.get(name)
                infos = archive.infolist()
                if idx is None or not 0 <= idx < len(infos):
                    raise IndexError(f"no member at position {idx}")
                if dest is not None:
                    if not safe_name(dest):
                        raise ValueError(f"unsafe output name {dest!r}")
                    if key not in roots:
                        raise KeyError(f"no target root for destination {key!r}")
                    target_fs, target_base = roots[key]
                    same = skip_identical and _already_stored(archive, infos[idx], target_fs, join_key(target_base, dest))
                    if same:
                        out.append((name, idx, *same, False, True, None, False))
                        continue
                with _open_member(archive, infos[idx]) as member:
                    size, md5 = _hash(_Source(member)) if dest is None else _store(target_fs, target_base, dest, _Source(member))
                stored = dest is not None
            except OSError:  # storage, not content
                raise
            except Exception as exc:  # a member that cannot be inflated is reported
                err = f"{type(exc).__name__}: {exc}"
            out.append((name, idx, size, md5, stored, False, err, False))
    finally:
        opened.close()
    return out


def _inflate(root: str, targets: dict[str, str], skip_identical: bool, threads: int, report: bool):
    def work(filesystem, base: str, roots: dict, name: str, items: list[tuple]) -> list[tuple]:
        try:
            return _retried(partial(_inflate_archive, filesystem, base, roots, skip_identical, name, items))
        except ReadFailed as exc:
            if not report:
                raise
            return [(name, idx, None, None, False, False, f"{type(exc).__name__}: {exc}", True) for idx, *_ in items]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from concurrent.futures import ThreadPoolExecutor

        filesystem, base = open_root(root)
        roots = {key: open_root(uri) for key, uri in targets.items()}
        schema = _arrow_schema(INFLATE_SCHEMA)
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for batch in batches:
                d = batch.to_pydict()
                n = batch.num_rows
                write_to = d.get("write_to") or [None] * n
                where = d.get("destination") or [DEFAULT_TARGET] * n
                groups: dict[str, list[tuple]] = {}
                for name, idx, dest, key in zip(d["blob_name"], d["member_index"], write_to, where):
                    groups.setdefault(name, []).append((idx, dest, key))
                futures = [
                    pool.submit(work, filesystem, base, roots, name, items)
                    for name, items in groups.items()
                ]
                rows = [r for f in futures for r in f.result()]
                cols = list(zip(*rows)) if rows else [[] for _ in schema.names]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), type=t) for c, t in zip(cols, schema.types)], schema=schema
                )

    return run


def inflate_members(pairs: DataFrame, root: str, target: str | dict[str, str] | None = None,
                    skip_identical: bool = False, partitions: int | None = None,
                    threads: int = IO_THREADS, report_unread: bool = False) -> DataFrame:
    """Inflate ``(blob_name, member_index)`` pairs; hash and optionally store the bytes.

    With ``target`` and a non-NULL ``write_to`` column, the member is stored
    under that name in the target root, overwriting (``target`` may map a
    ``destination`` column's values to roots), through a temporary
    object that is moved into place only after the whole member inflated, so
    a failed member never leaves a partial log. ``skip_identical`` leaves an
    object alone, without writing anything, when it already holds the same
    bytes. A storage error of an archive fails the job, or with
    ``report_unread`` gives ``unread`` rows with the ``error``. Rows are grouped per
    archive inside each task so an archive is opened once, and up to
    ``threads`` archives are worked on at a time.
    """
    from logdock.session import io_partitions, ship_package

    spark = pairs.sparkSession
    ship_package(spark)
    n = partitions or io_partitions(spark)
    cols = ["blob_name", F.col("member_index").cast("bigint").alias("member_index")]
    for extra in ("write_to", "destination"):
        if extra in pairs.columns:
            cols.append(extra)
    targets = target if isinstance(target, dict) else ({DEFAULT_TARGET: target} if target else {})
    arranged = (
        pairs.select(*cols)
        .repartition(n, "blob_name")
        .sortWithinPartitions("blob_name", "member_index")
    )
    return arranged.mapInArrow(_inflate(root, targets, skip_identical, threads, report_unread), INFLATE_SCHEMA)
