"""Training texts for filling in the middle: a text is cut twice and its parts are put in another order.

Cuts fall between units: words of ASCII letters, and all other characters one
by one. Where units end is kept as a compressed set of positions, in which the
n-th one is found without walking over the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logdock.llm.textscan import pieces
from logdock.session import read_table, ship_package

#: Marks of the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
_SPAN = 1 << 16
_ONES = np.array([k.bit_count() for k in range(256)], np.uint8)


class PositionSet:
    """A set of positions in containers of 65,536 each: an array, a bitmap or runs, whichever is smallest.

    ``upto`` counts the members up to the end of each container.
    """

    def __init__(self, member: np.ndarray) -> None:
        """``member``: for each position, whether it is in the set."""
        self.containers = []
        counts = []
        for begin in range(0, len(member), _SPAN):
            part = member[begin : begin + _SPAN]
            at = np.flatnonzero(part)
            counts.append(len(at))
            starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            if 4 * len(starts) < min(2 * len(at), _SPAN // 8):
                self.containers.append(("runs", at[starts], starts))
            elif 2 * len(at) <= _SPAN // 8:
                self.containers.append(("array", at.astype(np.uint16), None))
            else:
                bits = np.packbits(part)
                self.containers.append(("bitmap", bits, np.cumsum(_ONES[bits], dtype=np.int64)))
        self.upto = np.cumsum(counts, dtype=np.int64)

    def __len__(self) -> int:
        return int(self.upto[-1]) if len(self.upto) else 0

    def select(self, n: int) -> int:
        """The position of member ``n``, counted from 0 in ascending order."""
        k = int(np.searchsorted(self.upto, n, side="right"))
        n -= int(self.upto[k - 1]) if k else 0
        kind, values, before = self.containers[k]
        if kind == "array":
            place = int(values[n])
        elif kind == "runs":
            run = int(np.searchsorted(before, n, side="right")) - 1
            place = int(values[run]) + n - int(before[run])
        else:
            byte = int(np.searchsorted(before, n, side="right"))
            inside = n - (int(before[byte - 1]) if byte else 0)
            place = 8 * byte + int(np.flatnonzero(np.unpackbits(values[byte : byte + 1]))[inside])
        return k * _SPAN + place


def unit_ends(text: str) -> PositionSet:
    """The last character of each unit of ``text``."""
    letter = ((np.frombuffer(text.encode("utf-32-le"), np.uint32) | 32) - np.uint32(97)) < 26
    ends = np.ones(len(letter), bool)
    ends[:-1] = ~(letter[:-1] & letter[1:])
    return PositionSet(ends)


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Cut the texts of ``docs`` (``doc_id``, ``text``) at two units drawn by a hash of ``seed`` and the id.

    Returns ``doc_id``, ``units``, ``form``, ``output``, and ``prefix_chars``
    and ``middle_chars`` (null if plain). ``form`` is ``psm`` (prefix, suffix,
    middle), for ``suffix_first_percent`` of them ``spm`` (suffix, prefix,
    middle), or ``plain``: the text as it is. Plain are ``plain_percent`` of
    all texts, the empty ones and those that contain a mark. Null texts are
    empty, a null id counts as an empty one, repeated rows give equal rows, and
    other columns are ignored. :func:`restore` undoes it.
    """
    ship_package(docs.sparkSession)
    prefix_mark, suffix_mark, middle_mark = marks
    names = ["doc_id", "units", "form", "prefix_chars", "middle_chars", "output"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def one(doc: int | None, text: str) -> tuple:
        ends = unit_ends(text)
        digest = hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()
        one_cut, other_cut, plain, order = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
        if not text or plain % 100 >= 100 - plain_percent or any(mark in text for mark in marks):
            return doc, len(ends), "plain", None, None, text
        low, high = sorted((one_cut % (len(ends) + 1), other_cut % (len(ends) + 1)))
        a, b = (ends.select(n - 1) + 1 if n else 0 for n in (low, high))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if order % 100 < suffix_first_percent:
            return doc, len(ends), "spm", a, b - a, f"{suffix_mark}{suffix}{prefix_mark}{prefix}{middle_mark}{middle}"
        return doc, len(ends), "psm", a, b - a, f"{prefix_mark}{prefix}{suffix_mark}{suffix}{middle_mark}{middle}"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                rows = [one(d, t or "") for d, t in zip(piece.column("doc_id").to_pylist(), piece.column("text").to_pylist(), strict=True)]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names=names)

    schema = "doc_id long, units long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def restore(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    parts = F.split(output, "|".join(map(re.escape, marks)), -1)
    suffix_first = F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1)))
    prefix_first = F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2)))
    return F.when(form == "spm", suffix_first).when(form == "psm", prefix_first).otherwise(output)


def documents_to_fill_in(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` cut for filling in the middle, with hashes of the output and of the text read back from it."""
    cut = fill_in_middle(read_table(spark, folder, "documents"))
    return cut.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
