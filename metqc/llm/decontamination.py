"""Benchmark passages in documents, found through a random-walk embedding of edit distance.

The embedding walks over a string and repeats or advances by a shared random bit for each step
and character. Strings a few edits apart fall back into step, so edit distance becomes Hamming
distance. Sampled positions of several such walks are hash keys: a window of the size of a
benchmark item that shares a key with an item is a candidate, confirmed by its exact edit distance.

An item of n bytes may differ by n // 16 - 1 edits. Some 16 bytes of it then stand unchanged in
the document, so windows are placed only where 16 bytes agree with an item, which skips no match.
Letter case and the kind of white space do not count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metqc.llm.edit_distance import closest_end
from metqc.llm.text_bytes import BYTE_CODES, LOWER, WHITE_SPACE, mix, power_table, text_slices

GRAM = 16
WALKS = 6
KEYS_PER_WALK = 8
SAMPLED = 3
ITEM_BLOCK_BYTES = 16 << 20
_FILTER_BITS = 22

_PLAIN = np.where(WHITE_SPACE, 32, LOWER).astype(np.uint8)
_CODES = BYTE_CODES[_PLAIN]
_MATCH = "array<struct<item_id:bigint,start:int,end:int,edits:int>>"


def max_edits(size: int) -> int:
    """Edits at which an item of ``size`` bytes still counts as found; negative: not searched for."""
    return size // GRAM - 1


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    if len(data) < GRAM:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * power_table("up", len(data)), out=sums[1:])
    return (sums[GRAM:] - sums[:-GRAM]) * power_table("down", len(data))[: len(data) - GRAM + 1] * np.uint64(0x9E3779B97F4A7C15)


def walk_keys(windows: list[bytes], seed: int = 5) -> np.ndarray:
    """Hash keys of strings, one row each: sampled steps of ``WALKS`` random walks.

    Sampled steps are fractions of twice the string's size, so equal sizes sample equal steps.
    """
    size = np.array([len(w) for w in windows])
    longest = int(size.max(initial=1))
    text = np.zeros((len(windows), longest + 1), np.uint8)
    for row, window in enumerate(windows):
        text[row, : len(window)] = np.frombuffer(window, np.uint8)
    random = np.random.default_rng(seed)
    rows = np.arange(len(windows))
    keys = np.zeros((len(windows), WALKS * KEYS_PER_WALK), np.uint64)
    for walk in range(WALKS):
        fractions = random.random((KEYS_PER_WALK, SAMPLED))
        bits = np.random.default_rng((seed, walk)).integers(0, 2, (1 << 12, 256), dtype=np.uint8)
        at = np.zeros(len(windows), np.int64)
        seen = np.zeros((len(windows), 2 * longest), np.uint8)
        for step in range(2 * longest):
            seen[:, step] = text[rows, at]
            at = np.minimum(at + bits[step & 4095, seen[:, step]], longest)
        for k in range(KEYS_PER_WALK):
            key = np.full(len(windows), walk * KEYS_PER_WALK + k, np.uint64) * np.uint64(1 << 40) + size.astype(np.uint64)
            for fraction in fractions[k]:
                key = mix(key) + seen[rows, (fraction * 2 * size).astype(np.int64)]
            keys[:, walk * KEYS_PER_WALK + k] = mix(key)
    return keys


class _Items:
    """Benchmark items with their grams and walk keys."""

    def __init__(self, items: list[tuple[int, str]]):
        plain = [(i, _PLAIN[np.frombuffer((t or "").encode("utf-8"), np.uint8)].tobytes().strip()) for i, t in items]
        self.items = [(i, t) for i, t in plain if max_edits(len(t)) >= 0]
        grams, owner, offset = [np.zeros(0, np.uint64)], [], []
        for k, (_, text) in enumerate(self.items):
            grams.append(_gram_hashes(np.frombuffer(text, np.uint8)))
            owner += [k] * len(grams[-1])
            offset += range(len(grams[-1]))
        grams = np.concatenate(grams)
        order = np.argsort(grams, kind="stable")
        self.grams, self.owner, self.offset = grams[order], np.array(owner, np.int64)[order], np.array(offset, np.int64)[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.grams >> np.uint64(64 - _FILTER_BITS)] = True
        keys = walk_keys([t for _, t in self.items]) if self.items else np.zeros((0, 1), np.uint64)
        self.by_key: dict[int, list[int]] = {}
        for k, row in enumerate(keys.tolist()):
            for key in row:
                self.by_key.setdefault(key, []).append(k)

    def windows(self, column: pa.Array) -> Iterator[tuple[int, int, int, bytes]]:
        """``(row, start, size, plain text)`` of item-sized windows where a gram agrees."""
        for first, data, offsets in text_slices(column):
            hashes = _gram_hashes(data)
            hits = np.flatnonzero(self.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
            low, high = (np.searchsorted(self.grams, hashes[hits], side) for side in ("left", "right"))
            hits, low, high = hits[high > low], low[high > low], high[high > low]
            rows = np.searchsorted(offsets, hits, "right") - 1
            inside = hits + GRAM <= offsets[rows + 1]
            seen, current, text = set(), -1, b""
            for hit, row, a, b in zip(hits[inside].tolist(), rows[inside].tolist(), low[inside].tolist(), high[inside].tolist()):
                begin = int(offsets[row])
                if row != current:
                    current, text = row, _PLAIN[data[begin : offsets[row + 1]]].tobytes()
                for k in range(a, b):
                    size = len(self.items[self.owner[k]][1])
                    start = max(0, hit - begin - int(self.offset[k]))
                    if (row, start, size) not in seen:
                        seen.add((row, start, size))
                        yield first + row, start, size, text

    def matches(self, column: pa.Array) -> list[list[tuple[int, int, int, int]]]:
        found: list[list[tuple[int, int, int, int]]] = [[] for _ in range(len(column))]
        windows = list(self.windows(column))
        if not windows:
            return found
        keys = walk_keys([text[start : start + size].ljust(size, b"\0") for _, start, size, text in windows])
        for (row, start, size, text), own in zip(windows, keys.tolist()):
            for k in sorted({k for key in own for k in self.by_key.get(key, ())}):
                item_id, item = self.items[k]
                limit = max_edits(len(item))
                if any(i == item_id and a <= start < b for i, a, b, _ in found[row]):
                    continue
                if text.startswith(item, start):
                    found[row].append((item_id, start, start + len(item), 0))
                    continue
                low = max(0, start - limit)
                region = text[low : start + len(item) + 2 * limit]
                edits, end = closest_end(item, region)
                if edits <= limit:
                    back = closest_end(item[::-1], region[:end][::-1], free_start=False)[1]
                    found[row].append((item_id, low + end - back, low + end, edits))
        return found


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of about ``ITEM_BLOCK_BYTES``, each small enough to send to all tasks."""
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // ITEM_BLOCK_BYTES + 1
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield [tuple(r) for r in own.orderBy("item_id", "text").collect()]


def _matcher(df: DataFrame, items: list[tuple[int, str]], text: str) -> Column:
    shared = df.sparkSession.sparkContext.broadcast(items)
    built: list[_Items] = []

    @F.arrow_udf(_MATCH)
    def find(column: pa.Array) -> pa.Array:
        if not built:
            built.append(_Items(shared.value))
        rows = [[dict(zip(("item_id", "start", "end", "edits"), m)) for m in row] for row in built[0].matches(column)]
        kind = pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())])
        return pa.array(rows, pa.list_(kind))

    return find(F.col(text).cast("string"))


def find_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, start, end, edits``: where documents hold benchmark items.

    ``start`` and ``end`` count bytes of the text in UTF-8. Null texts hold nothing, and items
    under 16 bytes are not searched for. Repeated document rows give repeated results. Items go
    to the tasks in blocks of bounded size.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = None
    for block in _blocks(items):
        own = docs.select("doc_id", F.inline(_matcher(docs, block, "text")))
        found = own if found is None else found.unionByName(own)
    return found


def remove_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with every benchmark passage cut from its text; all columns and rows stay.

    All blocks of items are searched in the original text, so overlapping passages are cut whole.
    """
    shared = [docs.sparkSession.sparkContext.broadcast(block) for block in _blocks(items)]
    built: list[_Items] = []

    # Search and cut share one function, so a task needs one Python process.
    @F.arrow_udf(docs.schema["text"].dataType)
    def cut(texts: pa.Array) -> pa.Array:
        if not built:
            built.extend(_Items(block.value) for block in shared)
        out = texts.to_pylist()
        for row, found in enumerate(zip(*(block.matches(texts) for block in built))):
            spans = sorted((start, end) for matches in found for _, start, end, _ in matches)
            if spans:
                data, keep, at = out[row].encode("utf-8"), [], 0
                for start, end in spans:
                    keep.append(data[at : max(at, start)])
                    at = max(at, end)
                out[row] = b"".join([*keep, data[at:]]).decode("utf-8", "ignore")
        return pa.array(out, texts.type)

    return docs.withColumn("text", cut(F.col("text")))
