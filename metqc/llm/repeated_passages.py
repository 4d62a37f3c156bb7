"""Byte strings of a minimum length that occur more than once in a corpus.

A string of full length is a window. Of all strings of half the length within a window, the one
with the smallest hash is its anchor. Equal windows have equal anchors, and neighbouring windows
mostly share theirs, so a text is described by few runs of windows, each with the hashes of its
anchor and of its whole content. An anchor that occurs once rules out its windows, and runs with
equal content repeat as a whole. Only runs that meet their anchor in different surroundings are
compared window by window, one run for each content.

Hashes are refined as in bucket-pointer refinement: those of longer strings come from pairs of
hashes of shorter ones, so that each step doubles the length and reuses the last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metqc.llm.storage import materialise
from metqc.llm.text_bytes import BYTE_CODES, mix, power_table, text_slices

LENGTH = 200
_SLICE = 1 << 17


def _refine(near: np.ndarray, far: np.ndarray) -> np.ndarray:
    """Identifiers of the buckets given by two identifiers, the second of a later offset."""
    joined = near * np.uint64(0x9E3779B97F4A7C15) + far
    joined ^= joined >> np.uint64(32)
    return joined * np.uint64(0xD6E8FEB86659FD93)


def _first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest value in each stretch of ``width`` values."""
    at = np.arange(len(values), dtype=np.int32)
    span = 1
    while span < width:
        step = min(span, width - span)
        low, far = values[:-step], values[step:]
        later = far < low
        values, at = np.where(later, far, low), np.where(later, at[step:], at[:-step])
        span += step
    return at


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows with one anchor: text row, start, size, anchor and content."""
    names = ("row", "start", "size", "anchor", "content")
    if len(data) < length:
        return dict.fromkeys(names, np.zeros(0, np.int64))
    depth = length // 8
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * power_table("up", len(data)), out=sums[1:])
    bucket = mix((sums[depth:] - sums[:-depth]) * power_table("down", len(data))[: len(data) - depth + 1])
    quarter = _refine(bucket[:-depth], bucket[depth:])
    anchors = _refine(quarter[: -2 * depth], quarter[2 * depth :])
    windows = _refine(anchors[: -4 * depth], anchors[4 * depth :])
    at = _first_smallest(anchors, 4 * depth + 1)
    place = np.arange(len(windows))
    row = np.searchsorted(offsets, place, "right") - 1
    inside = np.flatnonzero(place + length <= offsets[row + 1])
    if not len(inside):
        return window_runs(data[:0], offsets, length)
    new = np.ones(len(inside), bool)
    new[1:] = (at[inside][1:] != at[inside][:-1]) | (row[inside][1:] != row[inside][:-1])
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(inside)))
    begin = inside[first]
    content = mix(_refine(windows[begin], windows[begin + size - 1]) + (size * length + at[begin] - begin).astype(np.uint64))
    return dict(zip(names, (row[begin], begin - offsets[row[begin]], size, anchors[at[begin]].view(np.int64), content.view(np.int64))))


def _anchored_runs(docs: DataFrame, length: int) -> DataFrame:
    """``doc_key, start, size, anchor, content`` of all runs of windows."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("doc_key").to_numpy(zero_copy_only=False)
            for first, data, offsets in text_slices(batch.column("text"), _SLICE):
                run = window_runs(data, offsets, length)
                columns = [keys[first + run["row"]], run["start"].astype(np.int32), run["size"].astype(np.int32), run["anchor"], run["content"]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_key", "start", "size", "anchor", "content"])

    return docs.select("doc_key", "text").mapInArrow(runs, "doc_key long, start int, size int, anchor long, content long")


def _shared_runs(runs: DataFrame) -> DataFrame:
    """``doc_key, start, size, anchor``: runs that may hold repeated windows.

    ``anchor`` is null where the whole run is repeated and given where its windows have to be
    compared with those of other runs. A run can be listed for both.
    """
    near = Window.partitionBy("anchor").orderBy("content")
    group = near.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before, after = F.lag("content").over(near), F.lead("content").over(near)
    runs = runs.select("*", before.alias("before"), after.alias("after"), (F.first("content").over(group) != F.last("content").over(group)).alias("mixed"))
    same = F.coalesce(F.col("content") == F.col("before"), F.lit(False))
    uses = F.array_compact(
        F.array(
            F.when(same | (F.col("content") == F.col("after")), F.struct(F.lit(None).cast("long").alias("anchor"))),
            F.when(~same & F.col("mixed"), F.struct("anchor")),
        )
    )
    return runs.select("doc_key", "start", "size", F.inline(uses))


def repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_key, starts, sizes``: runs of windows of ``length`` bytes that also start elsewhere.

    ``docs`` has ``doc_key`` and ``text``. There is one row for each key with such runs.
    ``starts`` count bytes, ``sizes`` windows; runs may repeat. ``length`` is a multiple of 8.
    """
    shared = materialise(_shared_runs(_anchored_runs(docs, length)), "shared-runs")
    compared = shared.where("anchor is not null").groupBy("doc_key").agg(F.collect_set(F.struct("start", "size", "anchor")).alias("runs"))
    text = F.col("text").cast("binary")
    passages = F.transform("runs", lambda r: F.struct(r["anchor"].alias("anchor"), r["start"].alias("start"), F.substring(text, r["start"] + 1, r["size"] + length - 1).alias("passage")))
    passages = docs.join(compared, "doc_key", "left").select("doc_key", F.inline(passages)).repartition("anchor")
    # Passages are split into windows after they were brought together, as windows take far more room.
    windows = passages.select("doc_key", "anchor", "start", "passage", F.explode(F.sequence(F.lit(0), F.octet_length("passage") - length)).alias("step"))
    windows = windows.select("doc_key", "anchor", (F.col("start") + F.col("step")).alias("start"), F.xxhash64(F.substring("passage", F.col("step") + 1, F.lit(length))).alias("window"))
    single = windows.withColumn("n", F.count("*").over(Window.partitionBy("anchor", "window"))).where("n > 1")
    found = shared.where("anchor is null").select("doc_key", "start", "size").union(single.select("doc_key", "start", F.lit(1)))
    return found.groupBy("doc_key").agg(F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes"))


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` for each row; ``kept`` are the
    remaining bytes, which may end within a character. Texts are read as UTF-8, null as empty;
    shorter texts stay whole. Repeated rows count as separate places, so both lose the text.
    Matches never cross rows, and strings are judged on the input. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("doc_key", F.xxhash64("doc_id", "text"))
    rows = docs.join(repeated_windows(docs, length), "doc_key", "left").select("doc_id", "text", "starts", "sizes")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, starts, sizes in zip(*(batch.column(c) for c in ("text", "starts", "sizes"))):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                if not starts.is_valid:
                    out.append((len(data), 0, 0, data.tobytes()))
                    continue
                begin = np.asarray(starts.values)
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, begin, 1)
                np.add.at(edges, begin + np.asarray(sizes.values) - 1 + length, -1)
                gone = np.cumsum(edges)[:-1] > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                out.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            values = [pa.array([r[k] for r in out], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *values], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
