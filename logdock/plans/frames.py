"""Generate, project and sum a numeric range: the smallest Spark smoke job.

``sample_range`` makes the integers ``[start, end)`` as a column ``number``,
``with_square`` appends ``number * number`` (integer arithmetic; ``pow``
would return a double) and ``column_sums`` sums both in one pass with
partial aggregation. Overflow raises under ANSI mode instead of wrapping;
cast to ``decimal(19,0)`` first when sums may exceed a bigint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sample_range(spark: SparkSession, start: int = 1, end: int = 6, name: str = "number") -> DataFrame:
    """Integers ``start <= n < end`` in one column named ``name``."""
    return spark.range(start, end).toDF(name)


def with_square(df: DataFrame, column: str = "number", name: str = "square") -> DataFrame:
    """Append ``name = column * column``."""
    return df.withColumn(name, F.col(column) * F.col(column))


def column_sums(df: DataFrame, columns: tuple[str, ...] = ("number", "square")) -> DataFrame:
    """One row with ``sum_{c}`` for each column; NULL sums for an empty input."""
    return df.agg(*[F.sum(c).alias(f"sum_{c}") for c in columns])
