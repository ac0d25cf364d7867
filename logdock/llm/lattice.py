"""Near-duplicate vectors by hashing to points of the E8 lattice.

Vectors are projected onto eight random axes, several times over, and each
projection is decoded to the nearest point of E8, the densest lattice in
eight dimensions, and to the lattice points next to it. Two vectors that share
a point in any table are compared by cosine in double precision.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logdock.llm.components import connected_components
from logdock.llm.textscan import mix
from logdock.llm.vectors import lists, matrix, projections, usable, without_repeats
from logdock.llm.within import compare_within
from logdock.session import materialize, read_table, ship_package

#: Tables, and lattice points that a vector takes in each. With cells of CELL chords, a pair just at
#: the threshold shares a point in one table with probability 0.994, and in none of them once in four million.
TABLES, POINTS, CELL = 3, 4, 2.5


def _shortest() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of 1 or -1, or eight halves with an even number of minus signs."""
    pairs = [(i, j, a, b) for i, j in itertools.combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, j, a, b) in zip(whole, pairs, strict=True):
        row[i], row[j] = a, b
    halves = np.array([s for s in itertools.product((0.5, -0.5), repeat=8) if sum(v < 0 for v in s) % 2 == 0])
    return np.concatenate([whole, halves])


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum."""
    point = np.rint(x)
    off = x - point
    odd = np.flatnonzero(point.sum(axis=1) % 2 != 0)
    worst = np.abs(off[odd]).argmax(axis=1)
    point[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return point


def nearest_points(x: np.ndarray, count: int) -> np.ndarray:
    """The nearest lattice point of each row of ``x`` and its ``count - 1`` neighbours closest to the row."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    point = np.where(nearer[:, None], whole, half)
    steps = _shortest()
    towards = np.argsort(-((x - point) @ steps.T), axis=1, kind="stable")[:, : count - 1]
    return np.concatenate([point[:, None], point[:, None] + steps[towards]], axis=1)


def lattice_cells(vectors: np.ndarray, min_cosine: float, seed: int = 5) -> np.ndarray:
    """The hashed lattice points of each vector in all tables."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cell = CELL * np.sqrt(2 - 2 * min_cosine)
    shift = np.random.default_rng(seed).random((TABLES, 8))
    out = []
    for table, axes in enumerate(projections(vectors.shape[1], 8, TABLES, seed)):
        twice = (2 * nearest_points(unit @ axes / cell + shift[table], POINTS)).astype(np.int64)
        key = np.full(twice.shape[:2], table, np.uint64)
        for k in range(8):
            key = mix(key * np.uint64(31) + twice[:, :, k].astype(np.uint64))
        out.append(key)
    return np.concatenate(out, axis=1).view(np.int64)


def spanning_links(a: np.ndarray, b: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The few of the links between ``a`` and ``b`` (numbers below ``count``) that connect what all of them connect."""
    label, by = np.arange(count), np.full(count, -1)
    while True:
        one, other = label[a], label[b]
        apart = np.flatnonzero(one != other)
        if not len(apart):
            break
        low = np.minimum(one, other)[apart]
        source, target = (np.where((one < other)[apart], x[apart], y[apart]) for x, y in ((a, b), (b, a)))
        order = np.lexsort((low, target))
        first = order[np.append(True, target[order][1:] != target[order][:-1])]
        label[target[first]], by[target[first]] = low[first], source[first]
    reached = np.flatnonzero(by >= 0)
    return by[reached], reached


def _linked(min_cosine: float):
    """Pair comparison by cosine, for :func:`compare_within`.

    Of each batch of pairs it returns how many links every vector has (``a``
    and ``b`` are the vector, ``n`` the number), and only the links that hold
    its groups together (``n`` is 0). So a large group of near copies makes no
    row per pair. A pair counts in the first cell that both have.
    """

    def prepare(table: pa.Table):
        ids, unit = table["id"].to_numpy(), matrix(table["embedding"].combine_chunks())
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        cell, copies = table["cell"].to_numpy(), table["copies"].to_numpy()
        cells = table["cells"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)

        def compare(i: np.ndarray, j: np.ndarray) -> pa.RecordBatch:
            near = np.einsum("ij,ij->i", unit[i], unit[j]) >= min_cosine
            i, j = i[near], j[near]
            shared = (cells[i][:, :, None] == cells[j][:, None, :]).any(axis=2)
            first = np.where(shared, cells[i], np.iinfo(np.int64).max).min(axis=1) == cell[i]
            i, j = i[first], j[first]
            place, number = np.unique(np.concatenate([i, j]), return_inverse=True)
            links = np.bincount(number, np.concatenate([copies[j], copies[i]]), len(place)).astype(np.int64)
            a, b = spanning_links(number[: len(i)], number[len(i) :], len(place))
            own = ids[place]
            return pa.record_batch([np.append(own, own[a]), np.append(own, own[b]), np.append(links, np.zeros(len(a), np.int64))], names=["a", "b", "n"])

        return compare

    return prepare


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``min_cosine``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns one row
    per row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable) and ``kept``
    (``vec_id`` is its component's). Null labels, and vectors that are null,
    zero or hold null or non-finite components, link with nothing, and vectors
    of different length never link. Rows that share a ``vec_id`` form one
    component; other columns are ignored. Equal vectors are compared once and
    counted with their copies.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select("vec_id", "embedding", "label").withColumn("good", usable() & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    distinct = materialize(without_repeats(rows.where("good"), "label"), "vectors")

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([batch.column("first"), lists(lattice_cells(matrix(batch.column("embedding")), min_cosine), pa.int64())], names=["first", "cells"])

    hashed = distinct.select("first", "embedding").mapInArrow(cells, "first long, cells array<long>").withColumnRenamed("first", "id")
    labelled = distinct.withColumn("width", F.size("embedding")).withColumnRenamed("first", "id").join(hashed, "id")
    own = F.transform("cells", lambda cell: F.xxhash64("label", "width", cell))
    placed = materialize(labelled.select("id", "embedding", "copies", own.alias("cells")), "cells")
    points = placed.select("id", F.explode(F.array_distinct("cells")).alias("cell"))
    found = materialize(compare_within(points, placed, _linked(min_cosine), "a long, b long, n long"), "links")
    others = found.where("a = b").groupBy("a").agg(F.sum("n").alias("others"))
    groups = connected_components(found.where("a <> b").select("a", "b"))
    summary = (
        distinct.join(others, distinct["first"] == others.a, "left")
        .join(groups, distinct["first"] == groups.node, "left")
        .select("label", "embedding", F.expr("copies - 1 + coalesce(others, 0)").alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    linked = rows.where("good").join(summary, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not good").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionAll(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all ``embeddings`` of the same label, at cosine 0.98."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
