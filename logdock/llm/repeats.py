"""Removal of passages that earlier documents already have, by sorting suffixes.

Every 50-byte string is looked up in the bucket of its anchor, the substring of
20 bytes with the lowest hash in it, so equal strings always meet. Only strings
whose anchor occurs in several documents, in different surroundings, are sorted. The order is found
deep-shallow: a multikey sort compares the first bytes, eight at a time, and
suffixes that are still equal go into blind tries, which store only how far
their strings agree and the byte at which they part.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logdock.llm.textscan import hash_strings, mix, pieces, returning_memory, utf8
from logdock.session import materialize, read_table, run_dir, ship_package
from logdock.sources.objects import open_root

WINDOW, ANCHOR = 50, 20
#: Bytes compared by the multikey sort before the tries take over.
SHALLOW = 16
_BASE = 0x9E3779B97F4A7C15
_LAST = np.iinfo(np.int64).max
# Marks of an anchor: several documents have it, and it stands in different surroundings.
_SEVERAL, _DIFFERS, _MARKS = np.uint64(1), np.uint64(2), np.uint64(3)
# Anchors, and stretches of text, that one task handles at once.
_BUCKET_ANCHORS, _BUCKET_STRETCHES = 2_000_000, 60_000
# Bytes of text, and windows, for which a task makes its large arrays at once.
_SLICE_BYTES, _TRIE_WINDOWS = 1 << 20, 100_000
_OWNERS = "anchor long, key long, runs array<struct<place: long, count: long, owner: long>>"


def _stretches(text: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """:func:`_text_stretches` of all texts, a few texts at a time."""
    found, first = [], 0
    while first < len(offsets) - 1:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _SLICE_BYTES, side="right")) - 1)
        anchor, key, start, count, doc = _text_stretches(text[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first], window)
        found.append((anchor, key, start + offsets[first], count, doc + first))
        first = end
    return tuple(map(np.concatenate, zip(*found))) if found else _text_stretches(text, offsets, window)


def _text_stretches(text: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same anchor: its hash, a hash of all their bytes, first window, number of windows, and text number.

    The two lowest bits of an anchor's hash are free for marks.
    """
    n, span = len(text), window - ANCHOR + 1
    if n < window:
        return *(np.zeros(0, np.uint64),) * 2, *(np.zeros(0, np.int64),) * 3
    up = np.cumprod(np.full(n, _BASE, np.uint64))
    down = np.cumprod(np.full(n, pow(_BASE, -1, 1 << 64), np.uint64))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * up, out=sums[1:])
    lowest = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: n - ANCHOR + 1])
    width = 1
    while 2 * width <= span:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    if width < span:
        lowest = np.minimum(lowest[: width - span], lowest[span - width :])
    long_enough = np.flatnonzero(np.diff(offsets) >= window)
    first, last = offsets[:-1][long_enough], offsets[1:][long_enough] - window
    new = np.zeros(len(lowest), bool)
    new[1:] = lowest[1:] != lowest[:-1]
    new[first] = True
    start = np.flatnonzero(new)
    home = np.searchsorted(first, start, side="right") - 1
    end = np.minimum(np.append(start[1:], len(lowest)), last[np.maximum(home, 0)] + 1) if len(first) else start
    real = (home >= 0) & (start < end)
    start, home = start[real], home[real]
    end = end[real]
    key = mix((sums[end + window - 1] - sums[start]) * down[start])
    return lowest[start] & ~_MARKS, key, start, end - start, long_enough[home]


def _blind_tries(strings: np.ndarray, group: np.ndarray, depth: int) -> np.ndarray:
    """Split groups of strings that agree up to ``depth`` into groups of equal strings.

    All tries grow together, one branching per round. A node skips the bytes
    that all its strings share and parts them by the byte that follows.
    """
    final = np.full(len(strings), -1)
    order, done = np.arange(len(strings)), 0
    while len(order):
        sort = np.argsort(group, kind="stable")
        order, group = order[sort], group[sort]
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        sizes = np.diff(np.append(starts, len(group)))
        differ = strings[order] != strings[np.repeat(order[starts], sizes)]
        agree = np.where(differ.any(axis=1), differ.argmax(axis=1), strings.shape[1])
        skip = np.minimum.reduceat(agree, starts)
        node = np.repeat(np.arange(len(starts)), sizes)
        leaf = (skip == strings.shape[1])[node]
        final[order[leaf]] = done + node[leaf]
        done += len(starts)
        order, node = order[~leaf], node[~leaf]
        group = node * 256 + strings[order, skip[node]]
    return final


def equal_windows(text: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    """A number for each window of ``text`` that starts in ``at``; equal windows, and only they, share it."""
    padded = np.append(text, np.zeros(8, np.uint8))
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    group = np.zeros(len(at), np.int64)
    result, live, done = np.full(len(at), -1), np.arange(len(at)), 0
    for depth in range(0, min(SHALLOW, window - window % 8), 8):
        key = words[at[live] + depth].copy().view(">u8").ravel().astype(np.uint64)
        order = np.lexsort((key, group[live])) if depth else np.argsort(key, kind="stable")
        live, key = live[order], key[order]
        new = np.append(True, (key[1:] != key[:-1]) | (group[live[1:]] != group[live[:-1]])) if len(live) else np.zeros(0, bool)
        number = np.cumsum(new) - 1
        group[live] = number
        alone = np.bincount(number, minlength=1)[number] == 1
        result[live[alone]] = done + np.arange(int(alone.sum()))
        done += int(alone.sum())
        live = live[~alone]
    # Groups are in order; tries for some of them at a time need little memory.
    edges = np.flatnonzero(np.append(True, group[live[1:]] != group[live[:-1]])) if len(live) else np.zeros(0, np.int64)
    edges = np.append(edges[np.append(True, edges[1:] // _TRIE_WINDOWS != edges[:-1] // _TRIE_WINDOWS)], len(live)) if len(live) else edges
    for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        own = live[begin:end]
        strings = np.lib.stride_tricks.sliding_window_view(text, window)[at[own]]
        result[own] = done + _blind_tries(strings, group[own], SHALLOW)
        done = int(result[own].max()) + 1
    return result


def _windows(column: pa.ChunkedArray | pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all stretches, where each of their windows starts, and how many windows each stretch has."""
    data = pa.chunked_array([column] if isinstance(column, pa.Array) else column.chunks, column.type).combine_chunks().cast(pa.large_binary())
    _, offsets, raw = data.buffers()
    bounds = np.frombuffer(offsets, np.int64)[data.offset : data.offset + len(data) + 1]
    count = np.diff(bounds) - window + 1
    ends = np.cumsum(count)
    at = np.arange(ends[-1]) + np.repeat(bounds[:-1] - bounds[0] - ends + count, count)
    return np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]], at, count


def _lowest(same: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The smallest document of each group of equal windows."""
    owner = np.full(int(same.max()) + 1, _LAST)
    np.minimum.at(owner, same, low)
    return owner


def _runs(owner: np.ndarray, count: np.ndarray) -> pa.ListArray:
    """Per stretch, its windows' owners as runs of equal ones."""
    stretch = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(stretch)) - np.repeat(np.cumsum(count) - count, count)
    first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (stretch[1:] != stretch[:-1])))
    parts = np.searchsorted(stretch[first], np.arange(len(count) + 1)).astype(np.int32)
    run = pa.StructArray.from_arrays([place[first], np.diff(np.append(first, len(place))), owner[first]], ["place", "count", "owner"])
    return pa.ListArray.from_arrays(pa.array(parts), run)


def _owners(window: int):
    """Task code: distinct stretches of a bucket in, the smallest document that has each of their windows out."""

    def sort(table: pa.Table) -> pa.Table:
        text, at, count = _windows(table["text"], window)
        same = equal_windows(text, at, window)
        owner = _lowest(same, np.repeat(table["low"].to_numpy(), count))[same]
        return pa.table({"anchor": table["anchor"], "key": table["key"], "runs": _runs(owner, count)})

    return sort


def _hot_owners(distinct: DataFrame, window: int) -> DataFrame:
    """The same as :func:`_owners` for anchors with too many stretches for one task.

    Lots of stretches are sorted first, which leaves one of each lot's equal
    windows. Those are dealt by a hash of their bytes, so equal ones of all
    lots meet, and sorted again; the owners then go back to their lots.
    """
    limit = _BUCKET_STRETCHES

    def sort_lots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lot in (batch.slice(k, limit) for batch in batches for k in range(0, batch.num_rows, limit)):
            text, at, count = _windows(lot.column("text"), window)
            same = equal_windows(text, at, window)
            low = _lowest(same, np.repeat(lot.column("low").to_numpy(), count))
            one = np.zeros(len(low), np.int64)
            one[same] = at
            strings = np.lib.stride_tricks.sliding_window_view(text, window)[one]
            arrays = [lot.column("anchor").to_numpy(), lot.column("key").to_numpy(), count, same, low, strings]
            yield pa.record_batch(
                [[uuid.uuid4().int >> 65], [len(low)], *(pa.array([x.tobytes()], pa.binary()) for x in arrays)],
                names=["lot", "size", "anchors", "keys", "counts", "same", "low", "strings"],
            )

    lots = materialize(distinct.mapInArrow(sort_lots, "lot long, size long, anchors binary, keys binary, counts binary, same binary, low binary, strings binary"), "lots")
    parts = lots.agg(F.sum("size")).first()[0] // (limit * (window - ANCHOR + 1)) + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (x for batch in batches for x in batch.to_pylist()):
            low = np.frombuffer(row["low"], np.int64)
            ends = np.arange(len(low) + 1) * window
            texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(low), [None, pa.py_buffer(ends), pa.py_buffer(row["strings"])])
            part = (hash_strings(texts) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            which, starts = np.unique(part[order], return_index=True)
            strings = np.frombuffer(row["strings"], np.uint8).reshape(-1, window)
            for k, own in zip(which.tolist(), np.split(order, starts[1:]), strict=True):
                yield pa.record_batch([[k], [row["lot"]], *(pa.array([x.tobytes()], pa.binary()) for x in (own, low[own], strings[own]))], names=["part", "lot", "number", "low", "strings"])

    def sort_parts(table: pa.Table) -> pa.Table:
        text = np.frombuffer(b"".join(table["strings"].to_pylist()), np.uint8)
        low = np.frombuffer(b"".join(table["low"].to_pylist()), np.int64)
        same = equal_windows(text, np.arange(len(low)) * window, window)
        ends = np.cumsum([len(x) // 8 for x in table["number"].to_pylist()])
        owner = [x.tobytes() for x in np.split(_lowest(same, low)[same], ends[:-1])]
        return pa.table({"lot": table["lot"], "number": table["number"], "owner": pa.array(owner, pa.binary())})

    def give_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (x for batch in batches for x in batch.to_pylist()):
            anchor, key, count, same = (np.frombuffer(row[c], np.int64) for c in ("anchors", "keys", "counts", "same"))
            owner = np.zeros(row["size"], np.int64)
            for found in row["found"]:
                owner[np.frombuffer(found["number"], np.int64)] = np.frombuffer(found["owner"], np.int64)
            yield pa.record_batch([anchor, key, _runs(owner[same], count)], names=["anchor", "key", "runs"])

    dealt = lots.select("lot", "low", "strings").mapInArrow(deal, "part long, lot long, number binary, low binary, strings binary")
    found = dealt.groupBy("part").applyInArrow(sort_parts, "lot long, number binary, owner binary").groupBy("lot").agg(F.collect_list(F.struct("number", "owner")).alias("found"))
    return lots.drop("low", "strings").join(found, "lot").mapInArrow(give_back, _OWNERS)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut every byte covered by a ``window``-byte string that also starts in a document with a smaller ``doc_id``.

    Texts are UTF-8 bytes and null is empty. Returns the rows of ``docs``
    without ``text`` and with ``kept`` (the remaining bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (stretches cut out). Matches are judged on
    the input, overlaps count, and no match crosses documents. Rows that share
    a ``doc_id`` count as one document and lose nothing to each other; rows
    without one come after all others. Existing columns with the new names are
    replaced.

    Texts are first stored in blocks in the shared folder, which tasks then
    open as they need them, so texts are never shuffled.
    """
    spark = docs.sparkSession
    ship_package(spark)
    root = run_dir(spark, "texts")
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    others = [c for c in docs.columns if c != "text"]

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_root(root)
        filesystem.create_dir(base, recursive=True)
        for batch in batches:
            for piece in pieces(batch, "text"):
                name = uuid.uuid4().int >> 65
                with filesystem.open_output_stream(f"{base}/{name}", compression=None) as out, pa.ipc.new_stream(out, piece.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                    writer.write_batch(piece)
                yield pa.record_batch([[name], [piece.column("text").nbytes]], names=["block", "size"])

    def load(name: int) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]:
        filesystem, base = open_root(root)
        with filesystem.open_input_file(f"{base}/{name}") as file, pa.ipc.open_stream(file) as reader:
            batch = reader.read_next_batch()
        return batch, *utf8(batch.column("text")), batch.column("doc_id").cast(pa.int64()).fill_null(_LAST).to_numpy()

    blocks = materialize(docs.mapInArrow(store, "block long, size long"), "blocks")
    total = blocks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    buckets = max(1, total // 16 // _BUCKET_ANCHORS + 1)
    tasks = max(spark.sparkContext.defaultParallelism, total >> 25)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (x for batch in batches for x in batch.column("block").to_pylist()):
            _, text, offsets, ids = load(name)
            anchor, key, _, _, doc = _stretches(text, offsets, window)
            order = np.argsort(anchor, kind="stable")
            anchor, key, doc = anchor[order], key[order], ids[doc[order]]
            if not len(anchor):
                continue
            first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
            several, differs = (np.minimum.reduceat(x, first) != np.maximum.reduceat(x, first) for x in (doc, key))
            found = np.zeros(len(first), [("anchor", np.uint64), ("key", np.uint32)])
            found["anchor"], found["key"] = anchor[first] | several * _SEVERAL | differs * _DIFFERS, key[first] >> np.uint64(32)
            bucket = (mix(anchor[first]) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            which, starts = np.unique(bucket[order], return_index=True)
            parts = np.split(found[order], starts[1:])
            yield pa.record_batch([which, np.full(len(which), name), pa.array([p.tobytes() for p in parts], pa.binary())], names=["bucket", "block", "anchors"])

    def shared(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(x, [("anchor", np.uint64), ("key", np.uint32)]) for x in table["anchors"].to_pylist()]
        every = np.concatenate(lists)
        every = every[np.argsort(every["anchor"], kind="stable")]
        bare, marks = every["anchor"] & ~_MARKS, every["anchor"] & _MARKS
        first = np.flatnonzero(np.append(True, bare[1:] != bare[:-1]))
        marks = np.bitwise_or.reduceat(marks, first)
        common = (np.diff(np.append(first, len(bare))) > 1) | (marks & _SEVERAL > 0)
        differs = (marks & _DIFFERS > 0) | (np.minimum.reduceat(every["key"], first) != np.maximum.reduceat(every["key"], first))
        common, differs = bare[first][common], differs[common]
        own = []
        for x in lists:
            x = x["anchor"] & ~_MARKS
            at = np.minimum(np.searchsorted(common, x), max(len(common) - 1, 0))
            hit = common[at] == x if len(common) else np.zeros(len(x), bool)
            own.append((x[hit] | differs[at[hit]] * _DIFFERS).tobytes())
        return pa.table({"block": table["block"], "anchors": pa.array(own, pa.binary())})

    marked = blocks.repartition(tasks, "block").mapInArrow(returning_memory(anchors), "bucket long, block long, anchors binary")
    common = marked.groupBy("bucket").applyInArrow(shared, "block long, anchors binary").where("octet_length(anchors) > 0")
    wanted = materialize(common.groupBy("block").agg(F.collect_list("anchors").alias("anchors")), "anchors")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (x for batch in batches for x in batch.to_pylist()):
            _, text, offsets, ids = load(row["block"])
            anchor, key, start, count, doc = _stretches(text, offsets, window)
            want = np.sort(np.frombuffer(b"".join(row["anchors"]), np.uint64))
            at = np.minimum(np.searchsorted(want, anchor), len(want) - 1)
            keep = want[at] & ~_MARKS == anchor
            order = np.flatnonzero(keep)
            order = order[np.lexsort((ids[doc[order]], key[order], anchor[order]))]
            differs, anchor, key, start, count, doc = want[at[order]] & _DIFFERS > 0, anchor[order], key[order], start[order], count[order], ids[doc[order]]
            first = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (anchor[1:] != anchor[:-1])))
            place = pa.StructArray.from_arrays([doc, start], ["doc", "start"])
            raw = text.tobytes()
            for k in range(0, len(first), 20_000):
                part = first[k : k + 20_000]
                bounds = np.append(part, first[k + 20_000] if k + 20_000 < len(first) else len(key))
                places = pa.ListArray.from_arrays(pa.array((bounds - bounds[0]).astype(np.int32)), place.slice(bounds[0], bounds[-1] - bounds[0]))
                ends = start[part] + count[part] + window - 1
                texts = [raw[a:b] if d else None for a, b, d in zip(start[part].tolist(), ends.tolist(), differs[part].tolist(), strict=True)]
                columns = [np.full(len(part), row["block"]), anchor[part].view(np.int64), key[part].view(np.int64), count[part], pa.array(texts, pa.binary()), doc[part], places]
                yield pa.record_batch(columns, names=["block", "anchor", "key", "count", "text", "low", "places"])

    schema = "block long, anchor long, key long, count long, text binary, low long, places array<struct<doc: long, start: long>>"
    stretches = materialize(wanted.repartition(tasks, "block").mapInArrow(returning_memory(cut), schema), "stretches")
    # An anchor that always has the same surroundings needs no sorting: its first document has all of them.
    plain = stretches.where("text is null").groupBy("anchor", "key", "count").agg(F.min("low").alias("owner"))
    plain = plain.select("anchor", "key", F.array(F.struct(F.lit(0).cast("long").alias("place"), "count", "owner")).alias("runs"))
    mixed = stretches.where("text is not null")
    hot = materialize(mixed.groupBy("anchor").count().where(F.col("count") > _BUCKET_STRETCHES).select("anchor"), "hot")
    groups = max(1, mixed.count() // _BUCKET_STRETCHES + 1)
    crowded = None
    if not hot.isEmpty():
        few = mixed.join(F.broadcast(hot), "anchor", "left_semi").groupBy("anchor", "key").agg(F.first("text").alias("text"), F.min("low").alias("low"))
        crowded = _hot_owners(few, window)
        mixed = mixed.join(F.broadcast(hot), "anchor", "left_anti")
    # Dealt by bucket at once, strings are shuffled a single time.
    dealt = mixed.select("anchor", "key", "text", "low", F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("bucket")).repartition("bucket")
    distinct = dealt.groupBy("bucket", "anchor", "key").agg(F.first("text").alias("text"), F.min("low").alias("low"))
    sorted_ = distinct.groupBy("bucket").applyInArrow(_owners(window), _OWNERS)
    owners = plain.unionAll(sorted_)
    owners = materialize(owners.unionAll(crowded) if crowded else owners, "owners")
    gone = (
        stretches.select("block", "anchor", "key", "places").join(owners, ["anchor", "key"])
        .select("block", "places", F.explode("runs").alias("run"))
        .select("block", "run", F.explode("places").alias("at"))
        .where("run.owner < at.doc")
        .select("block", F.expr("at.start + run.place").alias("start"), F.expr(f"at.start + run.place + run.count + {window - 1}").alias("end"))
    )
    removed = gone.groupBy("block").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(k, 1) for batch in batches for k in range(batch.num_rows)):
            batch, text, offsets, _ = load(row.column("block")[0].as_py())
            change = np.zeros(len(text) + 1, np.int32)
            for name, step in (("starts", 1), ("ends", -1)):
                np.add.at(change, row.column(name).flatten().to_numpy(zero_copy_only=False).astype(np.int64), step)
            cut = np.cumsum(change[:-1], out=change[:-1]) > 0
            begins = cut.copy()
            begins[1:] &= ~cut[:-1]
            inner = offsets[:-1][offsets[:-1] < offsets[1:]]
            begins[inner] = cut[inner]
            change[0] = 0
            counted = []
            for marked in (cut, begins):
                np.cumsum(marked, out=change[1:])
                counted.append(np.diff(change[offsets]).astype(np.int64))
            lost, spans = counted
            ends = np.append(0, np.cumsum(np.diff(offsets) - lost))
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(text[~cut])])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), kept.cast(pa.binary()), np.diff(offsets), lost, spans], names=[*others, "kept", "n_bytes", "n_removed", "n_spans"]
            )

    fields = docs.select(*(F.col(f"`{c}`") for c in others), F.lit(b"").alias("kept"), *(F.lit(0).cast("long").alias(c) for c in ("n_bytes", "n_removed", "n_spans"))).schema
    return blocks.join(removed, "block", "left").select("block", "starts", "ends").repartition(tasks, "block").mapInArrow(returning_memory(finish), fields)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What all ``documents`` lose when repeats of 50 bytes are removed, and a digest of what is left."""
    cut = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
