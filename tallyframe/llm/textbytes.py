"""Array operations on the UTF-8 bytes of many texts at once, for use inside Arrow tasks.

A text column arrives as one byte buffer plus row offsets. The functions here find words,
hash them and combine neighbours without a Python loop over characters or words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes handled at once, which take up to 40 times as much memory; a longer text is still handled whole.
CHUNK_BYTES = 1 << 18

# White space: blank, tab, newline, vertical tab, form feed, carriage return.
BLANKS = b" \t\n\v\f\r"

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def release_memory() -> None:
    """Gives memory that this process has freed back to the system, where the C library can do so."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def lean(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` for ``mapInArrow``, releasing memory when a task ends.

    Spark keeps Python processes for later tasks. What they hold meanwhile is missing elsewhere in
    the executor, also in stages that run no Python.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        release_memory()

    return run


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its ``n + 1`` row offsets into them; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(data: np.ndarray, bounds: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: first row, end row, bytes, offsets."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        yield first, end, data[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        first = end


def member_table(members: bytes) -> np.ndarray:
    """A 256-entry lookup that is true for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


def spans(member: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true values that stay inside one text."""
    starts, ends = member.copy(), member.copy()
    starts[1:] &= ~member[:-1]
    ends[:-1] &= ~member[1:]
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(member))]
    starts[inner] = member[inner]
    ends[inner - 1] = member[inner - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly; different values stay different."""
    v = values ^ (values >> np.uint64(30))
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of the bytes, from which ``span_hash`` reads any span's."""
    size = 1 << max(18, int(len(data)).bit_length())
    terms = _powers(size)[0][: len(data)] * (data.astype(np.uint64) + np.uint64(1))
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(terms, out=running[1:])
    return running


def span_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes; equal bytes hash alike wherever they lie."""
    size = 1 << max(18, int(len(running) - 1).bit_length())
    return mix((running[ends] - running[starts]) * _powers(size)[1][starts])


def rows_of(starts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text, the first of the sorted ``starts`` at or after its beginning, and the end."""
    return np.searchsorted(starts, bounds, side="left")


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` neighbouring words, and offsets of each text's shingles in them.

    ``first`` holds the ``n + 1`` offsets of the texts' words. A text with fewer words than
    ``size`` has one shingle, its whole word sequence; a text without words has none.
    """
    counts = np.diff(first)
    made = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    offsets = np.concatenate([[0], np.cumsum(made)])
    begin = np.repeat(first[:-1], made) + np.arange(offsets[-1]) - np.repeat(offsets[:-1], made)
    stop = np.minimum(begin + size, np.repeat(first[1:], made))
    out = np.zeros(len(begin), dtype=np.uint64)
    for k in range(size):
        at = begin + k
        inside = at < stop
        step = np.where(inside, words[np.minimum(at, len(words) - 1)] if len(words) else 0, np.uint64(k + 1))
        out = mix(out * np.uint64(_BASE) + step.astype(np.uint64))
    return out, offsets
