"""Scores of texts under a class-based bigram language model.

The exchange algorithm puts words into classes so that the classes of
neighbouring words predict each other best. A word's probability is that of
its class after the previous word's class, times that of the word in its
class. Counts cover all training texts, and every training word has a class of
its own choice. The most frequent words are exchanged one by one, while the
others are grouped by ending; then all others move at once, a few times over,
each to the class that makes its neighbours most likely. Words that training lacks
take the class of their ending.

Texts are numbered once and stored in blocks in the shared folder. What is
known of a word is gathered in the bucket of its hash and handed back to the
blocks that have it, so no task holds the whole vocabulary.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from logdock.llm.textscan import Words, hash_strings, mix, pieces, returning_memory
from logdock.session import materialize, read_table, run_dir, ship_package
from logdock.sources.objects import open_root

#: Words exchanged one by one, groups of endings that stand for all others meanwhile, and classes.
FIRST_WORDS, ENDINGS, CLASSES = 1000, 500, 64
_SWEEPS = 4
#: How often all other words move.
_MOVES = 2
#: Words of blocks that one task gathers at once.
_BUCKET_WORDS = 1_000_000
_PIECE = 16 << 20
# The end of a text counts as the empty word.
_END = int(hash_strings(pa.array([b""], pa.large_binary())).view(np.int64)[0])


@dataclass
class _Units:
    """What the clustering puts into classes: the end (0), the first words (1 ...), then the groups of endings."""

    words: np.ndarray  # hashes of the first words, ascending

    def of(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return 1 + endings
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, 1 + at, 1 + len(self.words) + endings)

    @property
    def count(self) -> int:
        return 1 + len(self.words) + ENDINGS


def _distinct(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a batch's distinct words and the groups of their endings (last three bytes)."""
    if not len(words.distinct):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    _, offsets, data = words.distinct.buffers()
    ends = np.frombuffer(offsets, np.int64)[1 : len(words.distinct) + 1]
    starts = np.frombuffer(offsets, np.int64)[: len(words.distinct)]
    text = np.frombuffer(data, np.uint8)
    ending = np.zeros(len(ends), np.int64)
    for back in (3, 2, 1):
        ending = ending * 257 + np.where(ends - back >= starts, text[np.maximum(ends - back, 0)] + 1, 0)
    return words.hashes().view(np.int64), ending % 100_003 % ENDINGS


def _save(root: str, name: str, batch: pa.RecordBatch) -> None:
    filesystem, base = open_root(root)
    with filesystem.open_output_stream(f"{base}/{name}", compression=None) as out, pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)


def _load(root: str, name: str) -> pa.RecordBatch:
    filesystem, base = open_root(root)
    with filesystem.open_input_file(f"{base}/{name}") as file, pa.ipc.open_stream(file) as reader:
        return reader.read_next_batch()


def _number(root: str):
    """Task code: texts in, blocks of numbered words out; ``n_known`` says which texts are for training."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_root(root)
        filesystem.create_dir(base, recursive=True)
        for batch in batches:
            for piece in pieces(batch, "text", _PIECE):
                words = Words(piece.column("text"))
                hashes, endings = _distinct(words)
                end = len(hashes)
                code = np.insert(words.codes.astype(np.int64), words.bounds[1:], end)
                tokens = np.diff(words.bounds) + 1
                learn = np.repeat(piece.column("n_known").to_numpy(zero_copy_only=False).astype(bool), tokens)
                pair, n = np.unique((np.append(end, code[:-1]) * (end + 1) + code)[learn], return_counts=True)
                name = uuid.uuid4().int >> 65
                _save(root, f"{name}-texts", piece.drop_columns(["text", "n_known"]).append_column("n_tokens", pa.array(tokens)))
                _save(root, f"{name}-codes", pa.record_batch([code.astype(np.int32)], names=["code"]))
                count = np.bincount(code[learn], minlength=end + 1)
                _save(root, f"{name}-words", pa.record_batch([np.append(hashes, _END), np.append(endings, -1), count], names=["word", "ending", "n"]))
                _save(root, f"{name}-pairs", pa.record_batch([(pair // (end + 1)).astype(np.int32), (pair % (end + 1)).astype(np.int32), n], names=["before", "after", "n"]))
                yield pa.record_batch([[name], [end + 1]], names=["block", "words"])

    return number


def _columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [c.to_numpy(zero_copy_only=False) for c in batch.columns]


def _by_bucket(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words in order of their buckets, the buckets that occur, and where each begins (and the last ends)."""
    bucket = (mix(hashes.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    which, starts = np.unique(bucket[order], return_index=True)
    return order, which, np.append(starts, len(order))


def _handed_back(parts: list[dict], hashes: np.ndarray, buckets: int, name: str, kind: type) -> np.ndarray:
    """One value per word of a block, from what the buckets return."""
    values = np.zeros(len(hashes), kind)
    values[_by_bucket(hashes, buckets)[0]] = np.frombuffer(b"".join(p[name] for p in sorted(parts, key=lambda p: p["bucket"])), kind)
    return values


def _unit_of(units: _Units, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
    return np.where(hashes == _END, 0, units.of(hashes, endings))


def _summed(cells: DataFrame, size: int) -> np.ndarray:
    """Counts ``n`` by ``cell`` as a square table."""
    found = cells.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size**2)
    out[found["cell"].to_numpy()] = found["n"].to_numpy()
    return out.reshape(size, size)


def _cells(before: np.ndarray, after: np.ndarray, n: np.ndarray, size: int) -> pa.RecordBatch:
    count = np.bincount(before * size + after, n, size**2).astype(np.int64)
    cell = np.flatnonzero(count)
    return pa.record_batch([cell, count[cell]], names=["cell", "n"])


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = _SWEEPS) -> np.ndarray:
    """The class of each unit; unit 0 keeps class 0 for itself.

    Starting from classes dealt by frequency, each unit in turn moves to the
    class that makes the text most likely, until a sweep moves none.
    """

    def gain(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    size = pairs.sum(axis=0) + pairs.sum(axis=1)
    order = np.argsort(-size, kind="stable")
    order = order[(order > 0) & (size[order] > 0)]
    of = np.zeros(len(pairs), np.int64)
    of[1:] = classes - 1
    of[order] = 1 + np.arange(len(order)) % (classes - 1)
    member = np.eye(classes)[of]
    after, before = pairs @ member, pairs.T @ member  # unit by class: what follows it, what it follows
    table = member.T @ after
    diagonal = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for u in order:
            own, old = pairs[u, u], of[u]
            right, left = after[u].copy(), before[u].copy()
            right[old] -= own
            left[old] -= own
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= own
            rows, columns = gain(table + right) - gain(table), gain(table.T + left) - gain(table.T)
            change = rows.sum(axis=1) - rows[diagonal, diagonal] + columns.sum(axis=1) - columns[diagonal, diagonal]
            change += gain(table[diagonal, diagonal] + right + left + own) - gain(table[diagonal, diagonal])
            out, into = table.sum(axis=1), table.sum(axis=0)
            change -= gain(out + right.sum() + own) - gain(out) + gain(into + left.sum() + own) - gain(into)
            new = 1 + int(np.argmax(change[1:]))
            table[new] += right
            table[:, new] += left
            table[new, new] += own
            if new != old:
                moved += 1
                of[u] = new
                for side, counts in ((after, pairs[:, u]), (before, pairs[u])):
                    side[:, old] -= counts
                    side[:, new] += counts
        if not moved:
            break
    return of


def best_classes(word: np.ndarray, side: np.ndarray, n: np.ndarray, old: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class that makes each word's neighbours most likely.

    ``word`` (ascending, from 0), ``side`` and ``n`` say how often a word has a
    class after it (``side`` is the class) or before it (the class plus the
    number of classes). ``table`` counts how often each class follows each
    other one. It stays fixed while words move, so that many can move at once
    without crowding into an empty class. Words without neighbours keep their
    ``old`` class.
    """

    def likely(counts: np.ndarray) -> np.ndarray:
        share = (counts.sum(axis=0) + 1) / (counts.sum() + len(counts))
        return np.log((counts + share) / (counts.sum(axis=1, keepdims=True) + 1)).T

    fit = np.vstack([likely(table), likely(table.T)])
    new = old.copy()
    for begin in range(0, len(old), 2000):
        a, b = np.searchsorted(word, (begin, begin + 2000))
        if a < b:
            first = np.flatnonzero(np.append(True, word[a + 1 : b] != word[a : b - 1]))
            total = np.add.reduceat(fit[side[a:b]] * n[a:b, None], first)
            new[word[a:b][first]] = 1 + np.argmax(total[:, 1:], axis=1)
    return new


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score the column ``text`` of all ``docs``, learning from the rows where ``learn`` holds.

    Adds ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under
    single-word counts with one added) and ``score`` (log10 probability under
    the class model). Null text is empty and has only its end; a null
    ``learn`` is false. Existing columns of these names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    root = run_dir(spark, "texts")
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text" and c not in added]
    numbered = docs.select(*others, "text", F.coalesce(learn, F.lit(False)).alias("n_known"))
    blocks = materialize(numbered.mapInArrow(returning_memory(_number(root)), "block long, words long"), "blocks")
    entries = blocks.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    tasks = spark.sparkContext.defaultParallelism
    buckets = max(tasks, entries // _BUCKET_WORDS + 1)
    tasks = max(tasks, entries // _BUCKET_WORDS)
    spread = blocks.select("block").repartition(tasks, "block")

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (x for batch in batches for x in batch.column("block").to_pylist()):
            hashes, _, n = _columns(_load(root, f"{name}-words"))
            order, which, at = _by_bucket(hashes, buckets)
            lists = [pa.array([x[order[a:b]].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary()) for x in (hashes, n)]
            yield pa.record_batch([which, np.full(len(which), name), *lists], names=["bucket", "block", "words", "n"])

    def add_up(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(x, np.int64) for x in table["words"].to_pylist()]
        word, at = np.unique(np.concatenate(lists), return_inverse=True)
        n = np.bincount(at, np.concatenate([np.frombuffer(x, np.int64) for x in table["n"].to_pylist()])).astype(np.int64)
        back = [x.tobytes() for x in np.split(n[at], np.cumsum([len(x) for x in lists])[:-1])]
        top = np.argsort(-n, kind="stable")[: FIRST_WORDS + 1]
        top = top[n[top] > 0]
        frequent = pa.array([None] * len(back) + [[{"word": w, "n": c} for w, c in zip(word[top].tolist(), n[top].tolist(), strict=True)]], pa.list_(pa.struct({"word": pa.int64(), "n": pa.int64()})))
        bucket = table["bucket"].to_pylist()
        return pa.table(
            {
                "bucket": [*bucket, bucket[0]], "block": [*table["block"].to_pylist(), None], "n": pa.array([*back, None], pa.binary()),
                "total": pa.array([None] * len(back) + [int(n.sum())], pa.int64()), "kinds": pa.array([None] * len(back) + [int((n > 0).sum())], pa.int64()), "frequent": frequent,
            }
        )

    known = spread.mapInArrow(returning_memory(counts), "bucket long, block long, words binary, n binary").groupBy("bucket")
    known = materialize(known.applyInArrow(add_up, "bucket long, block long, n binary, total long, kinds long, frequent array<struct<word: long, n: long>>"), "counts")
    total, distinct = known.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    frequent = known.select(F.explode("frequent").alias("f")).select("f.*").where(F.col("word") != _END).orderBy(F.desc("n"), "word").limit(FIRST_WORDS)
    units = _Units(np.sort(frequent.toArrow()["word"].to_numpy()))

    def unit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (x for batch in batches for x in batch.column("block").to_pylist()):
            hashes, endings, _ = _columns(_load(root, f"{name}-words"))
            before, after, n = _columns(_load(root, f"{name}-pairs"))
            unit = _unit_of(units, hashes, endings)
            yield _cells(unit[before], unit[after], n, units.count)

    pairs = _summed(spread.mapInArrow(returning_memory(unit_pairs), "cell long, n long"), units.count)
    of = exchange_classes(pairs)
    member = np.eye(CLASSES)[of]
    table = member.T @ pairs @ member

    def class_of(row: dict, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        if "classes" in row:
            return _handed_back(row["classes"], hashes, buckets, "class", np.uint8).astype(np.int64)
        return of[_unit_of(units, hashes, endings)]

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (x for batch in batches for x in batch.to_pylist()):
            hashes, endings, _ = _columns(_load(root, f"{row['block']}-words"))
            before, after, n = _columns(_load(root, f"{row['block']}-pairs"))
            kind = class_of(row, hashes, endings)
            order, which, at = _by_bucket(hashes, buckets)
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            moves = (_unit_of(units, hashes, endings) > len(units.words))[order]
            found = []
            for side, (word, other) in enumerate(((before, after), (after, before))):
                cell = place[word] * CLASSES + kind[other]
                order_of = np.argsort(cell, kind="stable")
                cell = cell[order_of]
                first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])) if len(cell) else np.zeros(0, np.int64)
                cell, count = cell[first], np.add.reduceat(n[order_of], first) if len(first) else n[:0]
                own = moves[cell // CLASSES]
                cell, count = cell[own], count[own]
                part = np.zeros(len(cell), [("word", np.uint32), ("side", np.uint8), ("n", np.uint32)])
                part["word"], part["side"], part["n"] = cell // CLASSES, cell % CLASSES + side * CLASSES, count
                found.append((part, np.searchsorted(part["word"], at)))
            for k, bucket in enumerate(which.tolist()):
                own = np.concatenate([part[ends[k] : ends[k + 1]] for part, ends in found])
                own["word"] -= np.uint32(at[k])
                words = order[at[k] : at[k + 1]]
                yield pa.record_batch(
                    [[bucket], [row["block"]], *(pa.array([x.tobytes()], pa.binary()) for x in (hashes[words], kind[words].astype(np.uint8), own))],
                    names=["bucket", "block", "words", "class", "near"],
                )

    def mover(classes: np.ndarray):
        def move(table: pa.Table) -> pa.Table:
            lists = [np.frombuffer(x, np.int64) for x in table["words"].to_pylist()]
            word, first, at = np.unique(np.concatenate(lists), return_index=True, return_inverse=True)
            old = np.frombuffer(b"".join(table["class"].to_pylist()), np.uint8)[first].astype(np.int64)
            starts = np.cumsum([0, *map(len, lists)])
            near = [np.frombuffer(x, [("word", np.uint32), ("side", np.uint8), ("n", np.uint32)]) for x in table["near"].to_pylist()]
            cell = np.concatenate([at[x["word"] + a] * 2 * CLASSES + x["side"] for x, a in zip(near, starts[:-1], strict=True)])
            cell, inverse = np.unique(cell, return_inverse=True)
            n = np.bincount(inverse, np.concatenate([x["n"] for x in near]), len(cell))
            new = best_classes(cell // (2 * CLASSES), cell % (2 * CLASSES), n, old, classes)
            back = [x.tobytes() for x in np.split(new[at].astype(np.uint8), starts[1:-1])]
            kinds = np.bincount(new[np.unique(cell // (2 * CLASSES))], minlength=CLASSES).tolist()
            bucket = table["bucket"].to_pylist()
            return pa.table(
                {
                    "bucket": [*bucket, bucket[0]], "block": [*table["block"].to_pylist(), None], "class": pa.array([*back, None], pa.binary()),
                    "kinds": pa.array([None] * len(back) + [kinds], pa.list_(pa.int64())),
                }
            )

        return move

    def class_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (x for batch in batches for x in batch.to_pylist()):
            hashes, endings, _ = _columns(_load(root, f"{row['block']}-words"))
            before, after, n = _columns(_load(root, f"{row['block']}-pairs"))
            kind = class_of(row, hashes, endings)
            yield _cells(kind[before], kind[after], n, CLASSES)

    classed = spread
    for _ in range(_MOVES):
        near = classed.mapInArrow(returning_memory(neighbours), "bucket long, block long, words binary, class binary, near binary")
        moved = materialize(near.groupBy("bucket").applyInArrow(mover(table), "bucket long, block long, class binary, kinds array<long>"), "classes")
        classed = moved.where("block is not null").groupBy("block").agg(F.collect_list(F.struct("bucket", "class")).alias("classes"))
        table = _summed(classed.mapInArrow(returning_memory(class_pairs), "cell long, n long"), CLASSES)

    share = (table.sum(axis=0) + 1) / (table.sum() + CLASSES)
    follows = np.log10((table + share) / (table.sum(axis=1, keepdims=True) + 1))
    kinds = np.bincount(of[: 1 + len(units.words)], minlength=CLASSES)
    for row in moved.select(F.posexplode("kinds").alias("class", "n")).groupBy("class").agg(F.sum("n").alias("n")).collect():
        kinds[row["class"]] += row["n"]
    room = np.log10(table.sum(axis=0) + kinds + 1)
    base = float(np.log10(total + distinct + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (x for batch in batches for x in batch.to_pylist()):
            hashes, endings, _ = _columns(_load(root, f"{row['block']}-words"))
            n = _handed_back(row["counts"], hashes, buckets, "n", np.int64)
            texts = _load(root, f"{row['block']}-texts")
            code = _load(root, f"{row['block']}-codes").column("code").to_numpy()
            tokens = texts.column("n_tokens").to_numpy()
            starts = np.cumsum(tokens) - tokens
            kind = class_of(row, hashes, endings)
            seen, kind = np.log10(n + 1.0)[code], kind[code]
            yield pa.RecordBatch.from_arrays(
                [
                    *texts.columns,
                    pa.array(np.add.reduceat((n > 0)[code], starts, dtype=np.int64)),
                    pa.array(np.full(len(tokens), total)),
                    pa.array(np.add.reduceat(seen, starts) - tokens * base),
                    pa.array(np.add.reduceat(seen + follows[np.append(0, kind[:-1]), kind] - room[kind], starts)),
                ],
                names=[*texts.schema.names, *added[1:]],
            )

    fields = docs.select(*others).schema
    for name in added:
        fields = fields.add(name, DoubleType() if name.endswith("score") else LongType())
    counted = known.where("block is not null").groupBy("block").agg(F.collect_list(F.struct("bucket", "n")).alias("counts"))
    return classed.join(counted, "block").repartition(tasks, "block").mapInArrow(returning_memory(score), fields)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents``; every seventh by hash of its id is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs.withColumn("held_out", held_out), ~F.col("held_out"))
