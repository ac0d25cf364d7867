"""Nearest neighbours by inner product, searched along shifted Hilbert curves.

All vectors are projected onto a few random axes and put in the order of a
Hilbert curve, several times over with other axes and shifts. Each order is
cut into blocks of equal size. A query is compared with the vectors in the
blocks around its own place in every order, and the best of all are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logdock.llm.vectors import lists, matrix, projections, usable
from logdock.session import materialize, read_table, ship_package

#: Orders, axes of each, and bits per axis.
CURVES, AXES, BITS = 8, 4, 12
#: Share of an order that is searched on either side of a query's block. Recall of the 20 nearest is over 0.93 with
#: it even for vectors without any structure; vectors in clusters do with less.
REACH = 0.08
#: Vectors that a task compares with queries at once.
BLOCK = 4096


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of grid cells along the Hilbert curve; one row of ``cells`` per axis."""
    x = cells.astype(np.int64).copy()
    step = 1 << (bits - 1)
    while step > 1:
        low = step - 1
        for axis in range(len(x)):
            upper = (x[axis] & step) > 0
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[axis] ^= swap
        step >>= 1
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn, step = np.zeros_like(x[0]), 1 << (bits - 1)
    while step > 1:
        turn = np.where((x[-1] & step) > 0, turn ^ (step - 1), turn)
        step >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> bit) & 1)
    return key


def _curve_keys(vectors: np.ndarray, seed: int = 3) -> np.ndarray:
    """Keys of each vector's direction in all orders."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    shifts = np.random.default_rng(seed).random((CURVES, AXES))
    keys = []
    for axes, shift in zip(projections(vectors.shape[1], AXES, CURVES, seed), shifts, strict=True):
        # Four standard deviations of a random direction span half the grid; the shift moves it within the rest.
        place = np.clip((unit @ axes) * np.sqrt(AXES) / 8 + 0.5, 0, 1) / 2 + shift / 2
        keys.append(hilbert_keys(np.minimum(place * (1 << BITS), (1 << BITS) - 1).T, BITS))
    return np.stack(keys, axis=1)


def best_columns(scores: np.ndarray, count: int) -> np.ndarray:
    """Columns of the ``count`` largest scores of each row, best first; ties go to the earlier column, NaN comes last."""
    if scores.shape[1] <= count:
        return np.argsort(-scores, axis=1, kind="stable")
    best = []
    for row in -scores:
        # Sorting is left to the few scores that are not below the last one wanted.
        near = np.flatnonzero(~(row > np.partition(row, count - 1)[count - 1]))
        best.append(near[np.argsort(row[near], kind="stable")[:count]])
    return np.stack(best)


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """The ``count`` rows of ``vectors`` with the largest inner product with each query found along the curves.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` says which rows
    are queries. Every row but the query's own is a candidate. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (in double
    precision), ties to the smaller ``vec_id``. Rows without a ``vec_id`` and
    vectors that are null, zero or hold null or non-finite components take no
    part. Of rows that share a ``vec_id`` the best counts. Other columns are
    ignored.
    """
    ship_package(vectors.sparkSession)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, lists(_curve_keys(matrix(batch.column("embedding"))), pa.int64())], names=[*batch.schema.names, "keys"])

    good = vectors.where(usable() & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    placed = good.mapInArrow(place, "vec_id long, embedding array<double>, asks boolean, keys array<long>")
    # Of equal vectors, only those with the smallest ids can be among the nearest; the rest are only searched for.
    copies = Window.partitionBy("keys", "embedding").orderBy("vec_id")
    stored = materialize(placed.withColumn("copy", F.row_number().over(copies)).withColumn("found", F.col("copy") <= count + 1), "vectors")

    candidates, asking = stored.where("found"), stored.where("asks")
    total, queries = (row.first()[0] for row in (candidates.agg(F.count("*")), asking.agg(F.count("*"))))
    blocks = max(1, -(-total // BLOCK))
    reach = max(1, int(np.ceil(REACH * blocks)))
    edges = [[] for _ in range(CURVES)]
    if blocks > 1:
        shares = [k / blocks for k in range(1, blocks)]
        edges = candidates.agg(*(F.percentile_approx(F.col("keys")[c], shares, 20 * blocks) for c in range(CURVES))).first()
    parts = max(1, -(-queries * (2 * reach + 1) // (blocks * BLOCK)))
    shared = vectors.sparkSession.sparkContext.broadcast([np.array(e, np.int64) for e in edges])

    def spread(ask: bool):
        """Copies of each row for the blocks where it is searched for, or searches."""

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = matrix_of_longs(batch.column("keys"))
                ids = batch.column("vec_id").to_numpy()
                for curve in range(CURVES):
                    home = np.searchsorted(shared.value[curve], keys[:, curve], side="right")
                    for step in range(-reach, reach + 1) if ask else range(parts):
                        block = home + step if ask else home
                        part = ids % parts if ask else np.full(len(ids), step)
                        inside = pa.array((block >= 0) & (block < blocks))
                        group = (curve * blocks + block) * parts + part
                        yield pa.record_batch([group, batch.column("vec_id"), batch.column("embedding"), np.full(len(ids), ask)], names=["group", "vec_id", "embedding", "asks"]).filter(inside)

        return scan

    # The many copies are shuffled in the precision that the vectors came in; the arithmetic is in double precision.
    kind = "array<float>" if vectors.select("embedding").dtypes[0][1] == "array<float>" else "array<double>"
    columns = ["vec_id", F.col("embedding").cast(kind), "keys"]
    schema = f"group long, vec_id long, embedding {kind}, asks boolean"
    rows = candidates.select(*columns).mapInArrow(spread(False), schema).unionAll(asking.select(*columns).mapInArrow(spread(True), schema))

    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids, points = table["vec_id"].to_numpy(), matrix(table["embedding"].combine_chunks())
        order = np.argsort(ids[~asks], kind="stable")
        found, known = ids[~asks][order], points[~asks][order]
        out = {"query_id": [], "vec_id": [], "score": []}
        for begin in range(0, int(asks.sum()), 512):
            who = ids[asks][begin : begin + 512]
            scores = points[asks][begin : begin + 512] @ known.T
            scores[who[:, None] == found] = -np.inf
            best = best_columns(scores, count)
            out["query_id"].append(np.repeat(who, best.shape[1]))
            out["vec_id"].append(found[best].ravel())
            out["score"].append(np.take_along_axis(scores, best, axis=1).ravel())
        kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({k: np.concatenate([np.zeros(0, kinds[k]), *v]) for k, v in out.items()})

    scored = rows.groupBy("group").applyInArrow(search, "query_id long, vec_id long, score double").where("score > double('-infinity')")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    merged = scored.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best))
    return merged.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def matrix_of_longs(column: pa.Array) -> np.ndarray:
    """A column of equally long lists of integers as rows."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for every one whose id is divisible by 20."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
