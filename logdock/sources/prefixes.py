"""Objects under many name prefixes at once.

A prefix is plain text that may end anywhere in a name. Names meet prefixes in
an equi-join on the text they share, so no name is compared with every prefix.
Names come from an inventory table, or from listing only the folders that the
prefixes lead to, each folder once however many prefixes share it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logdock.functions import naming as N
from logdock.session import io_partitions, materialize, ship_package
from logdock.sources.objects import join_key, list_objects, open_root, safe_name

_CHILD_SCHEMA = "folder string, name string, is_folder boolean, error string"


def match_prefixes(names: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Each ``prefix`` with every ``blob_name`` that starts with it, both distinct.

    Only prefix lengths that occur are tried on a name. Case and white space
    count and no character is a wildcard. Null names and prefixes match nothing.
    """
    wanted = prefixes.where("prefix is not null").select("prefix").distinct()
    # One number per length, and no name is longer than what the store allows.
    lengths = sorted(r[0] for r in wanted.select(F.length("prefix")).distinct().collect())
    possible = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("blob_name"))
    starts = names.select("blob_name").distinct().select("blob_name", F.explode(possible).alias("_n"))
    return starts.select(F.expr("substring(blob_name, 1, _n)").alias("prefix"), "blob_name").join(wanted, "prefix")


def _children(root: str):
    """Executor code: the objects and folders directly in each folder; a folder that can't be listed gives its error."""

    def list_one(filesystem, base: str, folder: str) -> list[tuple]:
        from pyarrow import fs as pafs

        if folder and not safe_name(folder):  # no object has such a name
            return []
        start = join_key(base, folder) if folder else base
        try:
            if filesystem.get_file_info(start).type != pafs.FileType.Directory:
                return []
            found = filesystem.get_file_info(pafs.FileSelector(start, allow_not_found=True))
            cut = len(base) + 1 if base else 0
            return [(folder, i.path[cut:], i.type == pafs.FileType.Directory, None) for i in found]
        except Exception as exc:  # reported, the others go on
            return [(folder, None, None, f"{type(exc).__name__}: {exc}")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from concurrent.futures import ThreadPoolExecutor

        filesystem, base = open_root(root)
        kinds = [pa.string(), pa.string(), pa.bool_(), pa.string()]
        with ThreadPoolExecutor(max_workers=8) as pool:
            for batch in batches:
                rows = [r for rs in pool.map(lambda f: list_one(filesystem, base, f), batch.column(0).to_pylist()) for r in rs]
                columns = list(zip(*rows)) or [[]] * 4
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["folder", "name", "is_folder", "error"])

    return run


def list_by_prefix(spark: SparkSession, root: str, prefixes: DataFrame) -> DataFrame:
    """The objects of the container ``root`` under each of ``prefixes`` (a column ``prefix``).

    One row per distinct prefix and object: ``prefix``, ``blob_name``,
    ``is_archive`` (whether the name follows the archive convention) and
    ``error``. A prefix without objects has one row with a null name. If a
    folder can't be listed, the prefixes that lead to it have a row with a null
    name and the ``error``, beside what was found in other folders.

    First each folder named by a prefix is listed on its own level, then the
    subfolders that match one, all spread over tasks. A single flat folder is
    one request after another in any store; for folders too large for that,
    join the storage inventory with :func:`match_prefixes`.
    """
    ship_package(spark)
    wanted = prefixes.where("prefix is not null").select("prefix").distinct()
    parent = F.regexp_extract("prefix", r"(?s)\A(.*)/", 1)
    folders = wanted.select(parent.alias("folder")).distinct().repartition(io_partitions(spark))
    near = materialize(folders.mapInArrow(_children(root), _CHILD_SCHEMA), "folders")
    inside = near.where("is_folder").select(F.concat("name", F.lit("/")).alias("blob_name"))
    # A folder is of use if its path starts with a prefix, or the prefix goes on inside it (then it is listed as a parent).
    deep = match_prefixes(inside, wanted).select(F.expr("left(blob_name, length(blob_name) - 1)").alias("prefix")).distinct()
    far = materialize(list_objects(spark, root, deep), "subfolders")
    names = near.where("not is_folder").select(F.col("name").alias("blob_name")).unionAll(far.where("error is null").select("blob_name"))
    failed_parents = near.where("error is not null").select("folder", "error").join(wanted.withColumn("folder", parent), "folder")
    failed_inside = match_prefixes(far.where("error is not null").select(F.col("prefix").alias("blob_name")), wanted).join(
        far.where("error is not null").select(F.col("prefix").alias("blob_name"), "error"), "blob_name"
    )
    failed = failed_parents.select("prefix", "error").unionAll(failed_inside.select("prefix", "error")).groupBy("prefix").agg(F.min("error").alias("error"))
    found = match_prefixes(names, wanted).select("prefix", "blob_name", F.lit(None).cast("string").alias("error"))
    reported = found.unionAll(failed.select("prefix", F.lit(None).cast("string"), "error"))
    return wanted.join(reported, "prefix", "left").select(
        "prefix", "blob_name", F.col("blob_name").rlike(N.ARCHIVE_PATTERN).alias("is_archive"), "error"
    )
