"""Near-duplicate documents by circulant MinHash.

Two random permutations make all coordinates of a signature: the first
scatters the shingles over a ring of slots, the second ranks the slots, and
coordinate ``k`` is the lowest rank after turning the ring by ``k`` places.
Documents that agree in a whole band of coordinates are candidates, and each
link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logdock.llm.components import connected_components
from logdock.llm.textscan import Words, mix, pieces
from logdock.llm.vectors import lists
from logdock.llm.within import compare_within
from logdock.session import materialize, read_table, ship_package

SHINGLE_WORDS = 5
#: Bands and coordinates in each: pairs with similarity 0.85 share no band once in two million times, with 0.8 once in 40,000.
BANDS, BAND_ROWS = 20, 4
#: Candidates also get a longer signature, kept as a byte per coordinate. A pair is compared in full unless its share of
#: equal coordinates lies so many standard deviations below the wanted similarity.
SKETCH, SLACK = 512, 5
#: Sets up to this size travel with the sketch, as 32 bits of each shingle, so that pairs close to the wanted similarity are told apart at once.
SMALL_SET = 1024
#: Rounds in which each document is compared with one likely partner, before all pairs that are left.
ROUNDS = 3
_RING = 1 << 18
_PAIR_PIECE = 4 << 20


def shingle_hashes(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text: their hashes in ascending order, and where each text's begin.

    A text with fewer than ``size`` words has its whole sequence as one
    shingle; a text without words has none.
    """
    counts = np.diff(words.bounds)
    hashes = words.hashes()[words.codes]
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.repeat(words.bounds[:-1], made) + _ramp(made)
    length = np.repeat(np.minimum(counts, size), made)
    value = length.astype(np.uint64)
    for k in range(size):
        inside = length > k
        step = mix(value ^ hashes[np.minimum(first + k, max(len(hashes) - 1, 0))]) if len(hashes) else value
        value = np.where(inside, step + np.uint64(k + 1), value)
    text = np.repeat(np.arange(len(counts)), made)
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[new], np.concatenate(([0], np.cumsum(np.bincount(text[new], minlength=len(counts)))))


def _ramp(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... count - 1 for each count in turn."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def circulant_signatures(shingles: np.ndarray, bounds: np.ndarray, coordinates: int, seed: int = 7) -> np.ndarray:
    """One row of ``coordinates`` ranks per set; empty sets get the highest rank throughout."""
    rank = np.random.default_rng(seed).permutation(_RING).astype(np.uint32)
    ring = np.concatenate([rank, rank[:coordinates]])
    slot = (mix(shingles ^ np.uint64(seed)) % np.uint64(_RING)).astype(np.int64)
    out = np.full((len(bounds) - 1, coordinates), _RING, dtype=np.uint32)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        for k in range(coordinates):
            out[full, k] = np.minimum.reduceat(ring[k : k + _RING].take(slot), bounds[full])
    return out


def signature_table(docs: DataFrame, bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): the set's size, a 128-bit key of the whole set, and its band keys."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", 1 << 20):
                shingles, bounds = shingle_hashes(Words(piece.column("text")))
                sizes, full = np.diff(bounds), np.flatnonzero(np.diff(bounds))
                keys = np.zeros((2, len(sizes)), np.uint64)
                for key, salt in zip(keys, (3, 11), strict=True):
                    if len(full):
                        key[full] = np.add.reduceat(mix(shingles + np.uint64(salt)), bounds[full])
                signatures = circulant_signatures(shingles, bounds, bands * rows).reshape(len(sizes), bands, rows)
                band = np.tile(np.arange(bands, dtype=np.uint64), (len(sizes), 1))
                for k in range(rows):
                    band = mix(band * np.uint64(31) + signatures[:, :, k])
                yield pa.record_batch(
                    [
                        piece.column("doc_id").cast(pa.int64()),
                        pa.array(sizes),
                        pa.array(keys[0].view(np.int64)),
                        pa.array(keys[1].view(np.int64)),
                        lists(band.view(np.int64), pa.int64()),
                    ],
                    names=["doc_id", "n_shingles", "key_1", "key_2", "bands"],
                )

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, n_shingles long, key_1 long, key_2 long, bands array<long>")


def confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets overlap by ``percent`` of their union at least."""
    left, right = (docs.select(F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for outer in pieces(batch, "text_a", _PAIR_PIECE):
                for piece in pieces(outer, "text_b", _PAIR_PIECE):
                    n = piece.num_rows
                    both = pa.concat_arrays([piece.column("text_a").cast(pa.large_string()), piece.column("text_b").cast(pa.large_string())])
                    shingles, bounds = shingle_hashes(Words(both))
                    sizes = np.diff(bounds)
                    pair = np.repeat(np.arange(2 * n) % n, sizes)
                    order = np.lexsort((shingles, pair))
                    shingles, pair = shingles[order], pair[order]
                    twice = (shingles[1:] == shingles[:-1]) & (pair[1:] == pair[:-1])
                    common = np.bincount(pair[1:][twice], minlength=n)
                    linked = (common > 0) & (100 * common >= percent * (sizes[:n] + sizes[n:] - common))
                    yield piece.select(["a", "b"]).filter(pa.array(linked))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long").distinct()


def sketch_table(texts: DataFrame) -> DataFrame:
    """Per text: ``id``, ``size`` of its shingle set, the lowest byte of each coordinate of a long signature, and a small set's shingles."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", 1 << 20):
                shingles, bounds = shingle_hashes(Words(piece.column("text")))
                ranks = circulant_signatures(shingles, bounds, SKETCH, seed=13).astype(np.uint8)
                short, sizes = shingles.astype(np.uint32), np.diff(bounds)
                sets = [short[i:j].tobytes() if j - i <= SMALL_SET else None for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
                columns = [piece.column("doc_id"), pa.array(sizes), pa.array([r.tobytes() for r in ranks], pa.binary()), pa.array(sets, pa.binary())]
                yield pa.record_batch(columns, names=["id", "size", "sketch", "shingles"])

    return texts.select("doc_id", "text").mapInArrow(scan, "id long, size long, sketch binary, shingles binary")


def _overlaps(sets: list[bytes | None]):
    """A function that counts, for pairs of places sorted by the left one, the right set's members that the left set has; -1 where a set is missing."""
    sizes = np.array([len(x or b"") // 4 for x in sets], np.int64)
    ends = np.cumsum(sizes)
    distinct, codes = np.unique(np.frombuffer(b"".join(x or b"" for x in sets), np.uint32), return_inverse=True)

    def count(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        found, given = np.full(len(i), -1), np.flatnonzero((sizes[i] > 0) & (sizes[j] > 0))
        inside = np.zeros(len(distinct), bool)
        for pairs in np.split(given, np.flatnonzero(np.diff(i[given])) + 1) if len(given) else []:
            left, right = i[pairs[0]], j[pairs]
            own = codes[ends[left] - sizes[left] : ends[left]]
            inside[own] = True
            at = np.repeat(ends[right] - sizes[right], sizes[right]) + _ramp(sizes[right])
            found[pairs] = np.add.reduceat(inside[codes[at]], np.cumsum(sizes[right]) - sizes[right], dtype=np.int64)
            inside[own] = False
        return found

    return count


def _alike(share: float, percent: int, single: bool = False):
    """Pair comparison for :func:`compare_within`: documents of different parts whose sketches agree in a ``share`` of places.

    A pair that shares several bands is found in the first of them only. With
    ``single``, the right document of the pairs in a cell gets one partner;
    without it, small sets are also compared by their shingles.
    """

    def prepare(table: pa.Table):
        ids, parts, sizes = (table[c].to_numpy() for c in ("id", "part", "size"))
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(ids), -1)
        bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        cells, enough = table["cell"].to_numpy(), share * sketch.shape[1]
        overlaps = None if single else _overlaps(table["shingles"].to_pylist())

        def compare(i: np.ndarray, j: np.ndarray) -> pa.RecordBatch:
            open_ = (parts[i] != parts[j]) & (100 * np.minimum(sizes[i], sizes[j]) >= percent * np.maximum(sizes[i], sizes[j]))
            i, j = i[open_], j[open_]
            common = bands[i] == bands[j]
            here = ~common.any(axis=1) | (bands[i, common.argmax(axis=1)] == cells[i])
            i, j = i[here], j[here]
            close = (sketch[i] == sketch[j]).sum(axis=1) >= enough
            i, j = i[close], j[close]
            if single:
                j, first = np.unique(j, return_index=True)
                i = i[first]
            else:
                both = overlaps(i, j)
                linked = (both < 0) | (100 * both >= percent * (sizes[i] + sizes[j] - both))
                i, j = i[linked], j[linked]
            return pa.record_batch([ids[i], ids[j]], names=["a", "b"])

        return compare

    return prepare


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose sets of five-word shingles overlap by ``percent`` of their union at least.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable over links) and ``kept`` (whether that is the
    document itself), one row per row of ``docs``. Rows that share a
    ``doc_id`` count as one document. Null and empty texts, and texts of
    white space, link with nothing; so do rows without a ``doc_id``, whose
    component is null and which are kept. Other columns are ignored.

    Documents with equal sets are joined first, and only one of each group
    goes on. In a few rounds, each is then compared in full with one document
    of another group that shares a band and looks linked by its sketch. Of the
    pairs that still lie in different groups, all that may be linked are
    compared. So a large group costs few comparisons, and no link between
    groups is lost.
    """
    ship_package(docs.sparkSession)
    signatures = materialize(signature_table(docs), "signatures")
    filled = signatures.where("n_shingles > 0 and doc_id is not null")
    keys = ["n_shingles", "key_1", "key_2"]
    classes = materialize(filled.groupBy(*keys).agg(F.min_by(F.struct("doc_id", "bands"), "doc_id").alias("first")).select(*keys, "first.*"), "classes")
    equal = filled.join(classes.select(*keys, F.col("doc_id").alias("first")), keys).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))

    bands = classes.select(F.col("doc_id").alias("id"), F.explode("bands").alias("cell")).distinct()
    shared = bands.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell")
    members = materialize(bands.join(shared, "cell"), "bands")
    rivals = members.select("id").distinct()
    texts = materialize(docs.select("doc_id", "text").join(rivals, docs.doc_id == rivals.id, "left_semi"), "texts")
    own = classes.select(F.col("doc_id").alias("id"), "bands").dropDuplicates(["id"])
    sketches = materialize(sketch_table(texts).dropDuplicates(["id"]).join(own, "id"), "sketches")

    found, likely = "a long, b long", percent / 100
    possible = likely - SLACK * (likely * (1 - likely) / SKETCH) ** 0.5
    links, parts = None, sketches.withColumn("part", F.col("id"))
    for choice in range(ROUNDS):
        partners = compare_within(members, parts.drop("shingles"), _alike(likely, percent, single=True), found, hubs=choice)
        partners = partners.groupBy("b").agg(F.min_by("a", F.xxhash64(F.lit(choice), "a")).alias("a"))
        fresh = confirmed(materialize(partners.select("a", "b"), "pairs"), texts, percent)
        groups = connected_components(links.unionAll(fresh) if links else fresh)
        links = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        parts = sketches.join(groups, sketches.id == groups.node, "left").select(*sketches.columns, F.coalesce("component", "id").alias("part"))
    rest = compare_within(members, parts, _alike(possible, percent), found).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    groups = connected_components(equal.unionAll(links).unionAll(confirmed(materialize(rest, "pairs"), texts, percent)))
    return (
        signatures.join(groups, signatures.doc_id == groups.node, "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all ``documents`` at 85 % shingle overlap."""
    return near_duplicates(read_table(spark, folder, "documents"))
