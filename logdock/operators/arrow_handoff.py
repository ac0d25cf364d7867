"""Hand a table to Arrow-based code on the executors.

Code written for in-process columnar tables receives each partition as a
stream of ``pyarrow.RecordBatch`` and yields batches back; Spark runs it where
the data already is, so nothing is gathered into one process. The callback
sees a bounded number of rows per batch (``spark.sql.execution.arrow.
maxRecordsPerBatch``), never a whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

BatchFn = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def handoff(df: DataFrame, fn: BatchFn, schema: str, columns: list[str] | None = None) -> DataFrame:
    """Run ``fn`` over every partition of ``df`` as Arrow batches; its output is the result.

    ``columns`` selects what the callback needs first, so only those columns
    are read and transferred.
    """
    from logdock.session import ship_package

    ship_package(df.sparkSession)
    source = df.select(*columns) if columns else df
    return source.mapInArrow(fn, schema)


def per_batch(fn: Callable[[pa.RecordBatch], pa.RecordBatch]) -> BatchFn:
    """Lift a batch-to-batch function to the iterator form ``handoff`` expects."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield fn(batch)

    return run
