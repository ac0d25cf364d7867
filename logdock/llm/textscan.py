"""Vectorized scanning of text columns inside Arrow tasks.

The operators that read whole texts share these helpers. They work on the
UTF-8 bytes of a record batch at once, so no Python code runs per row or per
word. Large batches are cut into pieces of bounded size first; a single text
is never cut.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text forms a piece of its own.
PIECE_BYTES = 8 << 20

# Word separators: space and the control characters from tab to carriage return.
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_MIX_1, _MIX_2, _BASE = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0x9E3779B97F4A7C15)


def returning_memory(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The task code ``run``, after which a worker gives unused memory back, since it lives on and serves other jobs."""

    @functools.wraps(run)
    def tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
            if trim:
                trim(0)

    return tidy


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= _MIX_1
    x ^= x >> np.uint64(27)
    x *= _MIX_2
    x ^= x >> np.uint64(31)
    return x


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose ``column`` holds about ``limit`` bytes of text each."""
    if not batch.num_rows:
        return
    _, offsets = utf8(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[begin] + limit, side="right")) - 1
        end = min(max(end, begin + 1), batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins (one entry more than texts); null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    text = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return text, offsets - offsets[0]


class Words:
    """The words of a column of texts, lower-cased in A-Z and numbered by distinct word.

    ``codes`` has the number of each word in reading order, ``bounds`` where
    each text's words begin in it (one entry more than texts), and
    ``distinct`` the distinct words as an Arrow string array.
    """

    def __init__(self, column: pa.Array, cut: np.ndarray | None = None) -> None:
        """``cut``: classes of bytes (0: none); a word also ends between bytes of two different classes over 0."""
        text, offsets = utf8(column)
        inside = ~_SEPARATOR[text]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        if cut is not None and len(text):
            kind = np.where(inside, cut[text], 0)
            starts[1:] |= (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
        first = offsets[:-1][offsets[:-1] < offsets[1:]]
        starts[first] |= inside[first]
        # Without the separators the words lie side by side, as Arrow stores strings.
        packed = _LOWER[text[inside]]
        word_at = np.flatnonzero(starts[inside])
        ends = np.append(word_at, len(packed)).astype(np.int64)
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(word_at), [None, pa.py_buffer(ends), pa.py_buffer(packed)])
        encoded = words.dictionary_encode()
        self.codes = encoded.indices.to_numpy(zero_copy_only=False)
        self.distinct = encoded.dictionary
        before = np.concatenate(([0], np.cumsum(np.add.reduceat(starts, first, dtype=np.int64)))) if len(first) else np.zeros(1, np.int64)
        self.bounds = before[np.searchsorted(first, offsets, side="left")]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, the same in every task and run."""
        return hash_strings(self.distinct)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """64-bit hashes of the strings of a large binary array: polynomials of the bytes, then mixed."""
    n = len(strings)
    if not n:
        return np.zeros(0, np.uint64)
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[strings.offset : strings.offset + n + 1]
    lengths = np.diff(offsets)
    out = np.zeros(n, np.uint64)
    if offsets[-1] > offsets[0]:
        text = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]]
        at = np.arange(len(text), dtype=np.int64) - np.repeat(offsets[:-1] - offsets[0], lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64), dtype=np.uint64)
        terms = (text.astype(np.uint64) + np.uint64(1)) * powers[at]
        full = lengths > 0
        out[full] = np.add.reduceat(terms, (offsets[:-1] - offsets[0])[full])
    return mix(out + lengths.astype(np.uint64))
