"""Arrow string columns as NumPy byte arrays, and hashes of their words and word shingles.

Everything works on slices of a batch, so memory follows the slice and the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
LOWER_CODES = BYTE_CODES[LOWER]

_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def power_table(kind: str, size: int) -> np.ndarray:
    """``base**i`` (up) or its inverse (down) modulo 2**64 for ``i < size``."""
    table = _powers[kind]
    if len(table) < size:
        base = _BASE if kind == "up" else pow(_BASE, -1, 2**64)
        steps = np.full(max(size, 2 * SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        table = _powers[kind] = np.cumprod(steps)
    return table[:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` for runs of rows of about ``slice_bytes``; null reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + slice_bytes, "right")) - 1)
        yield first, raw[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (ASCII lower-cased, split at white space) and each text's first word index.

    The second array has one entry more than there are texts, like ``offsets``.
    """
    n = len(data)
    inside = np.zeros(n + 1, bool)
    np.logical_not(WHITE_SPACE[data], out=inside[:n])
    begins, ends = inside[:n].copy(), inside[:n].copy()
    begins[1:] &= ~inside[: n - 1] if n else begins[1:]
    ends &= ~inside[1:]
    edges = offsets[(offsets < n)]
    begins[edges] = inside[edges]
    cuts = offsets[(offsets > 0)] - 1
    ends[cuts] = inside[cuts]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(LOWER_CODES[data] * power_table("up", n), out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * power_table("down", n + 1)[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole word sequence as its one shingle; a text without
    words has an empty set.
    """
    words, first = word_hashes(data, offsets)
    joined = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        joined = joined * np.uint64(_BASE) + words[k : k + len(joined)]
    joined = mix(joined)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            found = np.sort(joined[a : b - width + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif b > a:
            whole = np.uint64(b - a)
            for h in words[a:b]:
                whole = mix(np.array([whole]) * np.uint64(_BASE) + h)[0]
            yield np.array([whole], np.uint64)
        else:
            yield np.zeros(0, np.uint64)
