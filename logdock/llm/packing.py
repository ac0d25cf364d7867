"""Packing tokenized documents into training sequences of fixed length.

Documents longer than a sequence are cut into full windows first. What is left
of each document is packed best-fit decreasing: the longest piece goes first,
always into the open sequence with the least room that still takes it, which a
segment tree over the remaining room finds.
"""

from __future__ import annotations

import itertools
import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logdock.llm.textscan import Words, pieces, returning_memory
from logdock.session import read_table, ship_package

SEQUENCE_TOKENS = 4096
END_TOKEN = 2
#: Tokens that a task packs together; each such group leaves a sequence or two partly empty.
GROUP_TOKENS = 1 << 22

# Letters and marks of ASCII, between which the word tokenizer always splits. Digits and the
# apostrophe (contractions) are left out, and so is all beyond ASCII.
_CUT = np.zeros(256, np.uint8)
_CUT[[c for c in range(33, 127) if chr(c).isalpha()]] = 1
_CUT[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'"]] = 2


class WordTokenizer:
    """A tokenizer that drops white space and never joins words, applied once to each distinct word of a batch."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.full = Tokenizer.from_str(definition)
        # For one lower-case word of letters, normalizing and splitting change nothing and are left out.
        self.plain = Tokenizer(self.full.model)
        self.plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.special = [t.content for t in self.full.get_added_tokens_decoder().values()]

    def _words(self, words: list[str]) -> list[list[int]]:
        plain = [w.isalpha() and w.islower() and (w.isascii() or unicodedata.is_normalized("NFC", w)) for w in words]
        simple = iter(self.plain.encode_batch_fast([w for w, p in zip(words, plain, strict=True) if p], add_special_tokens=False))
        others = iter(self.full.encode_batch_fast([w for w, p in zip(words, plain, strict=True) if not p], add_special_tokens=False))
        return [next(simple if p else others).ids for p in plain]

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end``, and where each text's ids begin."""
        words = Words(texts, _CUT)
        ids = [*self._words(words.distinct.cast(pa.large_string()).to_pylist()), [end]]
        special = np.zeros(len(texts), bool)
        for token in self.special:
            special |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        codes = words.codes
        if special.any():  # a control string is one token, though it isn't one word
            codes, bounds = [], words.bounds
            for k in range(len(texts)):
                if special[k]:
                    codes.append([len(ids)])
                    ids.append(self.full.encode(texts[k].as_py(), add_special_tokens=False).ids)
                else:
                    codes.append(words.codes[bounds[k] : bounds[k + 1]])
            ends = np.cumsum([len(c) for c in codes])
            codes = np.concatenate(codes).astype(np.int64)
        else:
            ends = words.bounds[1:]
        codes = np.insert(codes.astype(np.int64), ends, len(words.distinct))
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for word in ids for i in word), np.uint32, int(lengths.sum()))
        begins = np.cumsum(lengths) - lengths
        counts = lengths[codes]
        after = np.cumsum(counts)
        out = flat[np.arange(after[-1]) + np.repeat(begins[codes] - after + counts, counts)]
        return out, np.concatenate(([0], after[ends + np.arange(len(ends))]))


def _pieces_of(definition: Broadcast, length: int, end: int, ids: bool):
    """Task code: documents in, their tokens in pieces of at most ``length`` out: full windows, then the rest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = WordTokenizer(definition.value)  # its caches grow, so it doesn't outlive the task
        for batch in batches:
            for part in pieces(batch, "text", 16 << 20):
                tokens, bounds = tokenizer.encode(part.column("text").fill_null(""), end)
                sizes = np.diff(bounds)
                made = -(-sizes // length)
                doc = np.repeat(np.arange(len(sizes)), made)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(made) - made, made)) * length
                size = np.minimum(sizes[doc] - start, length)
                at = bounds[doc] + start
                raw = tokens.astype("<u4", copy=False)
                crc = np.fromiter((zlib.crc32(raw[a : a + n]) for a, n in zip(at.tolist(), size.tolist(), strict=True)), np.int64, len(at))
                columns = [part.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(size), pa.array(crc), pa.array(sizes[doc])]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                if ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(at, at[-1:] + size[-1:]).astype(np.int32)), pa.array(tokens.astype(np.int32))))
                    names.append("ids")
                yield pa.record_batch(columns, names=names)

    return cut


def best_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset there, for items no longer than ``room``."""
    leaves = 1 << room.bit_length()
    tree = bytearray(2 * leaves)  # a node is 1 if a bin with room in its range is open
    bins: list[list[int]] = [[] for _ in range(room + 1)]
    into, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        node = leaves + size
        if not tree[node]:
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            node = node + 1 if node > 1 else 0
            while 0 < node < leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
        if node:
            left = node - leaves
            chosen = bins[left].pop()
            if not bins[left]:
                tree[node] = 0
                while node > 1 and not tree[node ^ 1]:
                    node >>= 1
                    tree[node] = 0
        else:
            left, chosen = room, opened
            opened += 1
        into[item], offset[item] = chosen, room - left
        left -= size
        if left:
            bins[left].append(chosen)
            node = leaves + left
            while node and not tree[node]:
                tree[node] = 1
                node >>= 1
    return into, offset


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS, end: int = END_TOKEN, ids: bool = False) -> DataFrame:
    """Place every token of every document in a sequence of at most ``length`` tokens.

    Returns the pieces that documents are cut into: ``doc_id``, ``start`` (the
    document's tokens before it), ``length``, ``ids_crc32``, ``doc_tokens``,
    ``ids`` if asked for, ``sequence_id`` and ``offset``, the piece's first
    place in the sequence. Pieces of a sequence follow each other without gaps
    from 0. A null or empty text is the end token alone; repeated rows are
    packed as often as they occur; a null ``doc_id`` stays null; other columns
    are ignored.

    ``tokenizer_file`` is a definition for the tokenizers library, read by the
    driver. It must put words in lower case, drop white space and split letters
    from punctuation. Tasks pack the documents they read, so no token is
    shuffled or stored on the way.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        cut = _pieces_of(docs.sparkSession.sparkContext.broadcast(file.read()), length, end, ids)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held, tokens = TaskContext.get().partitionId() << 40, [], 0
        for part in itertools.chain(cut(batches), [None]):
            if part is not None:
                held.append(part)
                tokens += int(part.column("length").to_numpy().sum())
            if held and (part is None or tokens >= GROUP_TOKENS):
                table = pa.Table.from_batches(held)
                sizes = table["length"].to_numpy()
                rest, whole = np.flatnonzero(sizes < length), np.flatnonzero(sizes == length)
                sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
                sequence[rest], offset[rest] = best_fit_decreasing(sizes[rest], length)
                opened = int(sequence[rest].max(initial=-1)) + 1
                sequence[whole] = opened + np.arange(len(whole))
                yield from table.append_column("sequence_id", pa.array(first + sequence)).append_column("offset", pa.array(offset)).to_batches(10_000)
                first, held, tokens = first + opened + len(whole), [], 0

    listed = ", ids array<int>" if ids else ""
    schema = f"doc_id long, start long, length long, ids_crc32 long, doc_tokens long{listed}, sequence_id long, offset long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(returning_memory(pack), schema)


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences of 4096 tokens, by default with the word tokenizer of TOKENIZER_DIR."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file)
