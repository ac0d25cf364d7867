"""Parquet data files named by a table, read on executors.

The list of files stays a DataFrame: tasks open the files of their own rows,
and what the table knows of a file, such as its partition values, travels
beside its rows. So neither the driver nor the folder names are asked.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logdock.session import materialize, ship_package, tasks_for
from logdock.sources.objects import join_key, open_root


def _typed(column: pa.Array, kind: pa.DataType) -> pa.Array:
    """The column as ``kind``; as it is if the file has that type already."""
    return column if column.type == kind else column.cast(kind)


def read_data_files(files: DataFrame, root: str, schema: T.StructType, partition_columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Rows of all ``files`` (``path`` below ``root``, ``size``, ``partition_values``), with the columns of ``schema``.

    ``partition_columns`` take their value from the file's map, null if it is
    absent or empty; all others come from the file, null if it lacks them. Only
    these are read. ``keep`` names string columns of ``files`` that each row
    repeats. A missing file fails the job. Work is dealt by number and size of
    files.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark, keep = files.sparkSession, keep or []
    ship_package(spark)
    from_map = [f.name for f in schema if f.name in partition_columns]
    from_file = T.StructType([f for f in schema if f.name not in partition_columns])
    # Partition values are text in the log; Spark turns them into their type afterwards.
    raw = T.StructType([*[T.StructField(n, T.StringType()) for n in [*keep, *from_map]], *from_file])
    arrow = to_arrow_schema(raw)
    values = [F.nullif(F.col("partition_values")[n], F.lit("")).alias(f"_p{k}") for k, n in enumerate(from_map)]
    listed = materialize(files.select("path", "size", *[F.col(n).alias(f"_k{k}") for k, n in enumerate(keep)], *values), "data-files")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq

        filesystem, base = open_root(root)
        for batch in batches:
            for path, _, *constants in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with filesystem.open_input_file(join_key(base, path)) as source:
                    file = pq.ParquetFile(source)
                    stored = file.schema_arrow.names
                    present = [f.name for f in from_file if f.name in stored]
                    # The task has one core; handing each column of a small file to a thread costs more than decoding it.
                    for rows in file.iter_batches(columns=present, use_threads=False):
                        same = [pa.repeat(pa.scalar(c, pa.string()), rows.num_rows) for c in constants]
                        own = [_typed(rows.column(f.name), f.type) if f.name in present else pa.nulls(rows.num_rows, f.type) for f in list(arrow)[len(constants):]]
                        yield pa.RecordBatch.from_arrays([*same, *own], schema=arrow)

    size = listed.agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).first()
    rows = listed.repartition(tasks_for(spark, size["n"], size["bytes"] or 0)).mapInArrow(read, raw)
    return rows.select(*keep, *[F.col(f.name).cast(f.dataType) for f in schema])
