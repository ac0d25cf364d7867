"""Comparing all pairs of rows within groups of any size, in bounded memory."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one group that a task compares at once; larger groups are compared tile by tile.
TILE = 1024
#: Rows of each tile that the others are compared with when only likely partners are wanted.
HUBS = 16
_PORTION = 50_000

Compare = Callable[[pa.Table, np.ndarray, np.ndarray], pa.RecordBatch | None]


def _pairs(first: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each row with the rows from place ``first`` to before ``end``, in portions of bounded size."""
    counts = np.maximum(end - first, 0)
    done, begin = np.append(0, np.cumsum(counts)), 0
    while begin < len(counts):
        stop = max(begin + 1, int(np.searchsorted(done, done[begin] + _PORTION, side="right")) - 1)
        left = np.repeat(np.arange(begin, stop), counts[begin:stop])
        if len(left):
            yield left, first[left] + np.arange(len(left)) - (done[left] - done[begin])
        begin = stop


def _scan(prepare: Callable[[pa.Table], Compare], hubs: bool, apart: bool):
    """Task code: rows sorted by group in, results of comparisons out. A group may span batches."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in itertools.chain(batches, [None]):
            held = [*rest, *([batch] if batch is not None else [])]
            table = pa.Table.from_batches(held) if held else None
            if not table:
                continue
            group = np.stack([table[c].to_numpy() for c in ("cell", "low", "high")])
            starts = np.flatnonzero(np.append(True, (group[:, 1:] != group[:, :-1]).any(axis=0)))
            done = table.num_rows if batch is None else int(starts[-1])
            rest = table.slice(done).combine_chunks().to_batches()
            if not done:
                continue
            ready = table.slice(0, done).combine_chunks()
            starts = starts[starts < done]
            tile, whole = ready["tile"].to_numpy(), group[1, :done] == group[2, :done]
            compare = prepare(ready)
            sizes = np.diff(np.append(starts, done))
            first, end = np.arange(1, done + 1), np.repeat(starts + sizes, sizes)
            if hubs:
                first = np.where(first <= np.repeat(starts, sizes) + HUBS, first, end)
            elif apart:
                part = ready["part"].to_numpy()
                new = np.append(part[1:] != part[:-1], True)
                new[starts + sizes - 1] = True
                ends = np.flatnonzero(new) + 1
                first = np.repeat(ends, np.diff(np.append(0, ends)))
            for i, j in _pairs(first, end):
                once = whole[i] | (tile[i] != tile[j])
                found = compare(i[once], j[once])
                if found is not None and found.num_rows:
                    yield found

    return scan


def compare_within(
    members: DataFrame, rows: DataFrame, prepare: Callable[[pa.Table], Compare], schema: str, hubs: int | None = None
) -> DataFrame:
    """Compare every pair of ``rows`` that shares a cell.

    ``members`` says which ``id`` lies in which ``cell`` (both long, no
    repeats) and ``rows`` has what is compared, one row per ``id``.
    ``prepare`` gets a table of such rows and returns a function that, given
    the places of the left and the right rows of many pairs, returns the
    findings in ``schema``.

    If ``rows`` have a column ``part``, only rows of different parts are
    compared, and cells within one part are left out early. With ``hubs``,
    rows are compared with a few rows of their cell only (of their tile in a
    large cell), the left ones of the pairs; the number decides which.
    """
    apart = "part" in rows.columns
    size = [F.count("*").alias("n")]
    if apart:
        counted = members.join(rows.select("id", "part"), "id").groupBy("cell").agg(*size, F.min("part").alias("least"), F.max("part").alias("most")).where("least <> most")
    else:
        counted = members.groupBy("cell").agg(*size).where("n > 1")
    tiled = members.join(counted.select("cell", F.ceil(F.col("n") / TILE).cast("int").alias("tiles")), "cell")
    tiled = tiled.withColumn("tile", F.expr(f"cast(pmod(xxhash64(id, {hubs or 0}), tiles) as int)"))
    others = F.array("tile") if hubs is not None else F.sequence(F.lit(0), F.col("tiles") - 1)
    groups = tiled.select("*", F.explode(others).alias("other")).select(
        "id", "cell", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")
    )
    keys = ("cell", "low", "high")
    order = [F.xxhash64(F.lit(hubs), "id")] if hubs is not None else ["part"] if apart else []
    return groups.join(rows, "id").repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(_scan(prepare, hubs is not None, apart), schema)
