"""Vectorised word splitting and hashing of Arrow text columns.

Texts are handled as the UTF-8 bytes Arrow already holds. Words are hashed with
a polynomial over a table of mixed byte values, so one cumulative sum serves
every word of a chunk, and windows of words are hashed from their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; a longer document is handled alone.
CHUNK_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WORD_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: close inputs give unrelated outputs."""
    x = x + _BASE
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64))


def byte_class(members: bytes) -> np.ndarray:
    """A lookup table telling which byte values belong to ``members``."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


#: Space and the ASCII controls from tab to carriage return separate words; all else is text.
NON_SPACE = ~byte_class(b" \t\n\x0b\x0c\r")
#: Lower-cases A-Z and leaves every other byte, so UTF-8 stays intact.
ASCII_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(max(n, CHUNK_BYTES), base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that results larger than their texts don't pile up in memory."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def text_chunks(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields ``(first row, bytes, offsets)`` for runs of rows of about ``CHUNK_BYTES``; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        after = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        chunk = data[offsets[row]:offsets[after]]
        yield row, ASCII_LOWER[chunk] if lower else chunk, offsets[row:after + 1] - offsets[row]
        row = after


def split_words(data: np.ndarray, offsets: np.ndarray,
                word_byte: np.ndarray = NON_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, word_offsets)``: byte ranges of all words, and where each text's words begin."""
    inside = word_byte[data]
    edges = offsets[offsets < len(data)]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] = inside[edges]
    closes[:-1] &= ~inside[1:]
    last = offsets[offsets > 0] - 1
    closes[last] = inside[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` hashes, texts' borders ignored; see ``whole_windows``."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64)
    count = len(words) - size + 1
    result, done, block, width = np.zeros_like(words[:count]), 0, words, 1
    while size:
        factor = np.uint64(pow(_WORD_BASE, width, 1 << 64))
        if size & 1:
            result = result * factor + block[done:done + count]
            done += width
        size >>= 1
        if size:
            block = block[:-width] * factor + block[width:]
            width *= 2
    return mix(result)


def whole_windows(word_offsets: np.ndarray, size: int) -> np.ndarray:
    """Which of ``window_hashes`` lie within one text."""
    total = int(word_offsets[-1])
    text_end = np.repeat(word_offsets[1:], np.diff(word_offsets))
    return (np.arange(total) + size <= text_end)[:max(0, total - size + 1)]
