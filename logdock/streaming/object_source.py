"""A streaming source of objects arriving in a container, listed by executors.

Offsets are times: a micro-batch holds every object whose ``last_modified``
is not after its ``end``, which trails the clock by a grace period. Stores may
stamp an object long before it becomes visible, so objects of earlier batches
are listed again and the reader tells new ones by name. Planning a batch
lists only the container's top level on the driver and spreads the folders
over input partitions; each task lists its folders recursively with
``pyarrow.fs`` and keeps the objects of the time range. Unlike a file stream
source this sees empty objects and hidden names, never re-checks the batch's
files on the driver. It suits containers small enough to list; others send
notifications, which any streaming table of names and times can hold.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SOURCE_NAME = "logdock_objects"
SCHEMA = "blob_name string, length bigint, last_modified timestamp"


class FolderGroup(InputPartition):
    """Top-level folders listed by one task, for one time range."""

    def __init__(self, root: str, prefixes: list[str], start_us: int, end_us: int):
        self.root, self.prefixes, self.start_us, self.end_us = root, prefixes, start_us, end_us


class ObjectArrivals(DataSource):
    """``spark.readStream.format("logdock_objects").option("root", uri).load()``."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _ArrivalReader(self.options)


def _micros(mtime) -> int:
    import datetime as dt

    if mtime.tzinfo is None:
        mtime = mtime.replace(tzinfo=dt.timezone.utc)
    return int(mtime.timestamp() * 1_000_000) if mtime.microsecond == 0 else (
        int(mtime.replace(microsecond=0).timestamp()) * 1_000_000 + mtime.microsecond
    )


class _ArrivalReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.root = options["root"]
        self.grace_us = int(float(options.get("graceSeconds", "5")) * 1_000_000)
        self.groups = int(options.get("partitions", "8"))

    def initialOffset(self) -> dict:
        return {"until_us": -1}

    def latestOffset(self) -> dict:
        return {"until_us": int(time.time() * 1_000_000) - self.grace_us}

    def partitions(self, start: dict, end: dict):
        from pyarrow import fs as pafs

        from logdock.sources.objects import open_root

        lo, hi = int(start["until_us"]), int(end["until_us"])
        if hi <= lo:
            return []
        filesystem, base = open_root(self.root)
        names = sorted(
            info.path[len(base) + 1:] if base else info.path
            for info in filesystem.get_file_info(pafs.FileSelector(base, allow_not_found=True))
        )
        groups = [names[i::self.groups] for i in range(self.groups)]
        return [FolderGroup(self.root, g, lo, hi) for g in groups if g]

    def read(self, partition: FolderGroup) -> Iterator[tuple]:
        import datetime as dt

        from pyarrow import fs as pafs

        from logdock.sources.objects import join_key, open_root

        filesystem, base = open_root(partition.root)
        for prefix in partition.prefixes:
            start = join_key(base, prefix)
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
                us = _micros(item.mtime)
                if us <= partition.end_us:
                    name = item.path[len(base) + 1:] if base else item.path
                    stamp = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)
                    yield (name, item.size, stamp)

    def commit(self, end: dict) -> None:
        return None


def object_arrivals(spark: SparkSession, root: str, partitions: int = 8, grace_seconds: float = 5) -> DataFrame:
    """Objects of ``root`` as a stream of ``blob_name, length, last_modified``."""
    from logdock.session import ship_package

    ship_package(spark)
    spark.dataSource.register(ObjectArrivals)
    return (
        spark.readStream.format(SOURCE_NAME).option("root", root)
        .option("partitions", str(partitions)).option("graceSeconds", str(grace_seconds)).load()
    )
