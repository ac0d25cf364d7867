"""Distributed 1-based ranking in a total order, optionally within groups.

``row_number()`` over a window without ``partitionBy`` moves every row into
one task, and a window partitioned by a hot key does the same for that key.
Here rows are range-partitioned on ``(groups..., order)`` so a large group is
spread over many tasks, sorted inside each partition, numbered with
``monotonically_increasing_id`` and materialized with a reliable checkpoint
(so the numbering is fixed even if executors are lost). A small table of
per-partition group spans then supplies each group's offset; without groups
it has one row per partition and becomes a literal map.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logdock.session import materialize

# Top-k with at most this many rows is done with a bounded ``TakeOrderedAndProject``.
SMALL_LIMIT = 10_000
# Span tables up to this many rows are broadcast; larger ones are shuffle-joined.
SPAN_BROADCAST_ROWS = 200_000


def ordered_rank(
    df: DataFrame,
    order_cols: list[str],
    group_cols: list[str] | None = None,
    rank_col: str = "rank",
    limit: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: position of each row in ``order_cols`` order within ``group_cols``.

    ``limit`` keeps only ranks up to it. Order columns must make the order
    total (ties get distinct, arbitrary ranks otherwise).
    """
    group_cols = list(group_cols or [])
    if limit is not None and limit <= 0:
        return df.withColumn(rank_col, F.lit(None).cast("bigint")).limit(0)
    if not group_cols and limit is not None and limit <= SMALL_LIMIT:
        top = df.orderBy(*order_cols).limit(limit)
        w = Window.orderBy(*order_cols)
        return top.withColumn(rank_col, F.row_number().over(w).cast("bigint"))

    keys = group_cols + order_cols
    # without an explicit count adaptive execution may merge neighbouring ranges,
    # which keeps every partition a contiguous, ordered run of keys
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    tagged = (
        ranged
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    tagged = materialize(tagged)
    spans = tagged.groupBy("_pid", *group_cols).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    if not group_cols:
        # One span per partition: their offsets form a map with at most ``n`` entries.
        sizes = sorted((r["_pid"], r["_first"], r["_n"]) for r in spans.collect())
        firsts, befores, total = {}, {}, 0
        for pid, first, count in sizes:
            firsts[pid], befores[pid], total = first, total, total + count
        first_of = F.create_map(*[x for p, v in firsts.items() for x in (F.lit(p), F.lit(v))]).cast(
            "map<int,bigint>")
        before_of = F.create_map(*[x for p, v in befores.items() for x in (F.lit(p), F.lit(v))]).cast(
            "map<int,bigint>")
        ranked = tagged.withColumn(
            rank_col,
            (before_of[F.col("_pid")] + F.col("_mid") - first_of[F.col("_pid")] + 1).cast("bigint"),
        )
        if limit is not None:
            ranked = ranked.where(F.col(rank_col) <= limit)
        return ranked.drop("_pid", "_mid")
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    spans = spans.select(
        *[F.col(c).alias(f"_s_{c}") for c in ["_pid", *group_cols]], "_first", "_before"
    )
    if spans.count() <= SPAN_BROADCAST_ROWS:
        spans = F.broadcast(spans)
    cond = reduce(
        lambda a, b: a & b,
        [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in ["_pid", *group_cols]],
    )
    ranked = tagged.join(spans, cond).withColumn(
        rank_col, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("bigint")
    )
    if limit is not None:
        ranked = ranked.where(F.col(rank_col) <= limit)
    return ranked.drop("_pid", "_mid", "_first", "_before", *[f"_s_{c}" for c in ["_pid", *group_cols]])
