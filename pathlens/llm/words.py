"""Words of whole batches of texts as arrays of positions and hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 1 << 20
#: Rows in a slice at most, so that a row number fits in 12 bits.
SLICE_ROWS = 4096

_BYTES = np.arange(256)
WHITE_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
#: Everything in ASCII but letters and digits.
PUNCTUATION = (_BYTES < 128) & ~np.array([chr(b).isalnum() for b in range(256)])

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers evenly."""
    x = x ^ (x >> np.uint64(31))
    x = x * _ODD
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _letters() -> np.ndarray:
    folded = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
    return mixed(folded.astype(np.uint64) + np.uint64(1))


_LETTERS = _letters()


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p))
    return out[0], out[1]


class Slice(NamedTuple):
    """Texts ``first`` to ``last`` (exclusive) of a column, end to end, and where each begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def slices(texts: pa.Array) -> Iterator[Slice]:
    """Cut a string column into slices of bounded size; one longer text is a slice of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + SLICE_ROWS, n)
        yield Slice(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    """Per word of a slice: its row in the slice, first and last byte (exclusive), and hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def words(part: Slice, separators: np.ndarray = WHITE_SPACE, stem: int | None = None) -> Words:
    """All words of a slice; A-Z hash like a-z. With ``stem``, only that many bytes are hashed."""
    data, offsets = part.data, part.offsets
    inside = np.take(~separators, data, mode="clip")
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | begins[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:-1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    out = np.empty(len(start), np.uint64)
    k = 0
    while k < len(start):
        low = start[k]
        stop = max(k + 1, int(np.searchsorted(end, low + SLICE_BYTES, "right")))
        size = int(end[stop - 1] - low)
        powers, inverses = _powers(1 << max(20, (size - 1).bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(np.take(_LETTERS, data[low : low + size], mode="clip") * powers[:size], out=sums[1:])
        a, b = start[k:stop] - low, end[k:stop] - low
        if stem:
            b = np.minimum(b, a + stem)
        out[k:stop] = (sums[b] - sums[a]) * inverses[a]
        k = stop
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(row, start, end, mixed(out))


def shingles(found: Words, rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``size`` words of each row, as sorted 52-bit hashes.

    A row with fewer words has all of them as its only run; a row without words has none. Returns
    the hashes, row after row, and where each row begins.
    """
    count = np.bincount(found.row, minlength=rows)
    first = np.concatenate([[0], np.cumsum(count)])
    runs = np.maximum(count - size + 1, np.minimum(count, 1))
    row = np.repeat(np.arange(rows), runs)
    at = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs)
    hashes, left = np.zeros(len(row), np.uint64), first[row + 1] - at
    for k in range(size):
        there = left > k
        word = found.hash[np.minimum(at + k, max(len(found.hash) - 1, 0))] if len(row) else hashes
        hashes = np.where(there, mixed(hashes + word), hashes)
    tagged = (row.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12))
    tagged.sort()
    if len(tagged):
        tagged = tagged[np.concatenate([[True], tagged[1:] != tagged[:-1]])]
    starts = np.searchsorted(tagged, np.arange(rows + 1, dtype=np.uint64) << np.uint64(52))
    if rows == SLICE_ROWS:
        starts[-1] = len(tagged)
    return tagged & np.uint64((1 << 52) - 1), starts
