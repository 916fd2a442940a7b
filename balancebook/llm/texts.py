"""Vectorised text kernels shared by the corpus operators.

A block of texts is one UTF-8 byte array plus row offsets, exactly as Arrow
holds a string column.  Words are maximal runs of bytes other than the ASCII
blanks (space, tab, line feed, vertical tab, form feed, carriage return), with
A-Z lower-cased.  Their 64-bit hashes come from one running sum over the block,
so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_U = np.uint64
_CLOSING = np.frombuffer(b".,;:!?", np.uint8)

_byte_codes = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, BLOCK_BYTES + (BLOCK_BYTES >> 2))
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = _BASE_INVERSE
        _inverses = np.cumprod(steps, dtype=np.uint64)
    return _powers[:n], _inverses[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into (first row, bytes, row offsets) of about ``max_bytes``; a longer text stands alone.

    NULL texts count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per word its hash, first byte and end byte, and per text the index of its first word (one more at the end)."""
    starts, ends, sums, inverses = _bounds(data, offsets)
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def words_and_stems(data: np.ndarray, offsets: np.ndarray, lengths: tuple[int, ...]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Hashes of the words without closing punctuation, of their first bytes for each length, and first words as in ``words``.

    A word of at most that many bytes is no stem of that length; its entry repeats the word's hash.
    """
    starts, ends, sums, inverses = _bounds(data, offsets)
    for _ in range(2):
        closed = (ends - starts > 1) & np.isin(data[ends - 1], _CLOSING)
        ends = ends - closed
    whole = mix((sums[ends] - sums[starts]) * inverses[starts])
    stems = [np.where(ends - starts > n, mix((sums[np.minimum(starts + n, ends)] - sums[starts]) * inverses[starts] + _U(n)), whole)
             for n in lengths]
    return whole, stems, np.searchsorted(starts, offsets)


def _bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and end bytes of the words, running sums of the weighted bytes, and the inverse weights."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.uint64), np.ones(1, np.uint64)
    lower = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.empty(n, bool)
    before[0] = False
    before[1:] = inside[:-1]
    after = np.empty(n, bool)
    after[-1] = False
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    powers, inverses = _power_tables(n)
    sums = np.empty(n + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_byte_codes[lower] * powers, out=sums[1:])
    return starts, ends, sums, inverses


def shingles(hashes: np.ndarray, first_word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and per text the index of its first one (one more at the end).

    A text with fewer words, but at least one, has its whole word sequence as its single shingle.
    """
    counts = np.diff(first_word)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.zeros(len(first_word), np.int64)
    np.cumsum(runs, out=first[1:])
    total = int(first[-1])
    out = np.zeros(total, np.uint64)
    if not total:
        return out, first
    at = np.arange(total) + np.repeat(first_word[:-1] - first[:-1], runs)
    length = np.repeat(np.minimum(counts, size), runs)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        out = mix(out * _U(_BASE) + np.where(k < length, padded[at + k], _U(k + 1)))
    return out, first


def sequence_hashes(hashes: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash per run ``first`` to ``end`` of word hashes, for runs of any length."""
    powers, inverses = _power_tables(len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=sums[1:])
    return mix((sums[end] - sums[first]) * inverses[first] + (end - first).astype(np.uint64))
