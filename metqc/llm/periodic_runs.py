"""Passages that repeat one stretch of words again and again, found by multi-scale minimizers.

A run keeps a period q: words q apart are equal, over two periods or more. Short periods are
scanned for directly. For periods from w to 2w, the smallest hash in a window of w words marks
a position. The window that opens a run and the one a period later hold the same words, so they
mark positions one period apart. Hence the distances between marks with equal hashes contain
the period of every run, and each distance found is extended by comparing words at that lag.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metqc.llm.text_bytes import BYTE_CODES, WHITE_SPACE, mix, power_table, text_slices

MIN_WORDS = 12
FIRST_SCALE = 8
PAIRS_AT_ONCE = 1 << 20

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word between ASCII white space, and each text's first word."""
    inside = ~WHITE_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_codes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's exact bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * power_table("up", len(data)), out=sums[1:])
    return mix((sums[stops] - sums[starts]) * power_table("down", len(data) + 1)[starts])


def _stretches(words: np.ndarray, lag: int, shortest: int) -> list[tuple[int, int]]:
    """Longest stretches ``[start, end)`` of at least ``shortest`` words with equal words ``lag`` apart."""
    equal = np.flatnonzero(words[lag:] == words[:-lag])
    cuts = np.flatnonzero(np.diff(equal) > 1)
    starts, ends = np.append(equal[:1], equal[cuts + 1]), np.append(equal[cuts], equal[-1:]) + 1 + lag
    long = ends - starts >= shortest
    return list(zip(starts[long].tolist(), ends[long].tolist()))


def _over_windows(better: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The best value of each window of ``size`` values, a power of two."""
    step = 1
    while step < size:
        values = better(values[:-step], values[step:])
        step *= 2
    return values


def _marks(hashes: np.ndarray, size: int) -> np.ndarray:
    """Positions whose hash is the smallest of some window of ``size`` positions."""
    ranks = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.pad(_over_windows(np.minimum, ranks, size), size - 1)
    return np.flatnonzero(_over_windows(np.maximum, least, size) == ranks)


def _lags(hashes: np.ndarray, text_of: np.ndarray, scale: int, reach: np.ndarray) -> np.ndarray:
    """Distinct ``(text, lag)`` of marks with equal hashes, ``scale`` to ``2 * scale - 1`` words apart.

    Hashes cover half a scale's words. ``reach`` is the furthest end of any run with a period of
    that size or less that covers a position. Two marks inside one such run can only show a
    multiple of its period.
    """
    marks = _marks(hashes, scale // 2)
    marks = marks[np.argsort(hashes[marks], kind="stable")]
    group = np.cumsum(np.append(0, np.diff(hashes[marks]) != 0)) * (3 * len(text_of))
    low = np.searchsorted(group + marks, group + np.maximum(marks + scale, reach[marks] - scale // 2 + 1))
    high = np.searchsorted(group + marks, group + marks + 2 * scale)
    counts = np.maximum(high - low, 0)
    found = [np.zeros(0, np.int64)]
    rows = np.flatnonzero(counts)
    parts = np.cumsum(counts[rows]) // PAIRS_AT_ONCE
    for part in np.unique(parts):
        one = rows[parts == part]
        n = counts[one]
        other = np.arange(n.sum()) + np.repeat(low[one] - np.cumsum(n) + n, n)
        first = np.repeat(marks[one], n)
        found.append(np.unique(text_of[first] * (2 * scale) + marks[other] - first))
    return np.stack(np.divmod(np.unique(np.concatenate(found)), 2 * scale), axis=1)


def _reach(runs: dict[tuple[int, int], int], period: int, size: int) -> np.ndarray:
    reach = np.zeros(size, np.int64)
    short = [span for span, lag in runs.items() if lag <= period]
    if short:
        starts, ends = np.array(short).T
        np.maximum.at(reach, starts, ends)
    return np.maximum.accumulate(reach)


def find_runs(words: np.ndarray, first: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """For each text all runs ``(start, length, period)`` by start and period.

    ``words`` holds the word hashes of all texts, text ``t`` from ``first[t]`` to
    ``first[t + 1]``. A run has its smallest period, at least ``MIN_WORDS`` words and two
    periods, and no neighbouring word continues it.
    """
    # Texts go from long to short, so those that a scale concerns come first. A word of its own
    # after each text keeps runs within one text.
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    begins = np.append(0, np.cumsum(sizes + 1))
    own = mix(np.arange(1, len(order) + 1, dtype=np.uint64) * _SPREAD)
    joined = np.concatenate([part for t, end in zip(order, own) for part in (words[first[t] : first[t + 1]], [end])] or [words])
    text_of = np.repeat(np.arange(len(order)), sizes + 1)

    runs: dict[tuple[int, int], int] = {}
    for lag in range(1, min(FIRST_SCALE, len(joined))):
        for span in _stretches(joined, lag, max(MIN_WORDS, 2 * lag)):
            runs.setdefault(span, lag)
    scale, size, hashes = FIRST_SCALE, 1, joined
    while texts := int(np.searchsorted(-sizes, -2 * scale, "right")):
        while size < scale // 2:
            hashes = hashes[: begins[texts]]
            hashes = mix(hashes[:-size] * _SPREAD + hashes[size:])
            size *= 2
        for text, lag in _lags(hashes, text_of, scale, _reach(runs, size, len(joined))).tolist():
            begin = int(begins[text])
            for a, b in _stretches(joined[begin : begins[text + 1]], lag, max(MIN_WORDS, 2 * lag)):
                runs.setdefault((begin + a, begin + b), lag)
        scale *= 2
    found: list[list[tuple[int, int, int]]] = [[] for _ in order]
    for (a, b), lag in sorted(runs.items(), key=lambda run: (run[0][0], run[1])):
        text = text_of[a]
        found[order[text]].append((a - int(begins[text]), b - a, lag))
    return found


def _collapsed(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, runs: list[tuple[int, int, int]]) -> bytes:
    """The words outside runs and those of each run's first period, joined by single spaces."""
    dropped = np.zeros(len(starts) + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    kept = np.cumsum(dropped[:-1]) == 0
    starts, sizes = starts[kept], stops[kept] - starts[kept] + 1
    ends = np.cumsum(sizes)
    places = np.arange(sizes.sum()) + np.repeat(starts - ends + sizes, sizes)
    out = np.append(data, np.uint8(0x20))[places]
    out[ends - 1] = 0x20
    return out[:-1].tobytes()


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            starts, stops, first = split_words(data, offsets)
            runs = find_runs(word_codes(data, starts, stops), first)
            texts = [_collapsed(data, starts[a:b], stops[a:b], r).decode("utf-8") for a, b, r in zip(first[:-1], first[1:], runs)]
            spans = [[dict(zip(("start", "length", "period"), run)) for run in r] for r in runs]
            keys = batch.column("doc_id").slice(row, len(runs))
            yield pa.RecordBatch.from_arrays([keys, pa.array(spans, _RUNS), pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed``: every run of each whole text, and the text with one period of each.

    ``runs`` holds ``start, length, period`` in words, by start and then period. Words lie
    between ASCII white space and are compared exactly. In ``collapsed`` they are joined by
    single spaces, without those that follow the first period of a run. A null or empty text
    has no runs and collapses to an empty one. Repeated rows stay, other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_found, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, n_runs``, the longest run and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs)
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length as length, r.start, r.period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    rows = found.select("doc_id", "runs", "collapsed", longest.alias("longest"), lines.alias("lines"))
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.length")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
