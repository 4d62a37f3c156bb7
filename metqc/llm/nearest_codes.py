"""Exact top-k search in Hamming distance by incremental multi-index hashing.

A binary code of 64 bits is cut into four segments of 16. If two codes differ in fewer than
4 * (r + 1) bits, at least one segment differs in r bits or fewer. So the search looks up, for
growing r, all segment values at exactly r bits from the query's, and a query is finished once
its k-th verified distance is below that bound. Equal codes are one index entry with its
smallest ids, which keeps large groups of equal vectors small without losing a result.

The index is dealt into blocks of codes and the queries into blocks as well. Every pair of blocks is
searched in one task and returns the nearest codes of that block only, so rows grow with queries
times blocks and never with the codes that share a segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metqc.llm.storage import materialise

BITS = 64
SEGMENTS = 4
_SEGMENT_BITS = BITS // SEGMENTS
INDEX_BLOCK = 1 << 18
QUERY_BLOCK = 1 << 14

_VALUES = np.arange(1 << _SEGMENT_BITS)
_QUERIES_AT_ONCE = 32


def binary_codes(vectors: DataFrame, id_column: str, vector_column: str, seed: int = 11) -> DataFrame:
    """``id, code``: the signs of 64 fixed random projections of each vector.

    Rows with a null id, a null or empty vector, or a null or infinite component have no code and are
    left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            codes = []
            for vector in batch.column("vector").to_pylist():
                x = np.array(vector, np.float64)
                if len(x) not in planes:
                    planes[len(x)] = np.random.default_rng(seed).standard_normal((len(x), BITS))
                codes.append(np.packbits(x @ planes[len(x)] > 0).view(np.int64)[0] if len(x) and np.isfinite(x).all() else None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(codes, pa.int64())], ["id", "code"])

    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    return rows.where("id is not null and vector is not null").mapInArrow(encode, "id long, code long").where("code is not null")


def _segments(codes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(codes).view(np.uint16).reshape(-1, SEGMENTS)


def search_block(codes: np.ndarray, low: np.ndarray, n_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, code, distance)``: the places of the ``k + 1`` nearest codes of each query.

    ``low`` is the smallest id of a code and settles ties; ``n_ids`` says how many ids it stands for.
    """
    codes, queries = codes.view(np.uint64), queries.view(np.uint64)
    parts, wanted = _segments(codes), _segments(queries)
    sizes = [np.bincount(parts[:, s], minlength=len(_VALUES)) for s in range(SEGMENTS)]
    starts = [np.cumsum(n) - n for n in sizes]
    orders = [np.argsort(parts[:, s], kind="stable") for s in range(SEGMENTS)]
    occurring = [np.flatnonzero(n) for n in sizes]
    results = [np.zeros((3, 0), np.int64)]
    for begin in range(0, len(queries), _QUERIES_AT_ONCE):
        unfinished = np.arange(begin, min(begin + _QUERIES_AT_ONCE, len(queries)))
        best, furthest = results[0], np.full(_QUERIES_AT_ONCE, BITS)
        for radius in range(_SEGMENT_BITS + 1):
            flips = _VALUES[np.bitwise_count(_VALUES) == radius]
            found = [best]
            for s in range(SEGMENTS):
                own = wanted[unfinished, s].astype(np.int64)[:, None]
                if len(flips) < len(occurring[s]):
                    value = own ^ flips
                    row, at = np.nonzero(sizes[s][value])
                    value = value[row, at]
                else:
                    row, at = np.nonzero(np.bitwise_count(own ^ occurring[s]) == radius)
                    value = occurring[s][at]
                size = sizes[s][value]
                place = np.arange(size.sum()) + np.repeat(starts[s][value] - np.cumsum(size) + size, size)
                query, code = np.repeat(unfinished[row], size), orders[s][place]
                distance = np.bitwise_count(queries[query] ^ codes[code])
                near = distance <= furthest[query - begin]
                query, code, distance = query[near], code[near], distance[near]
                differs = np.bitwise_count(wanted[query] ^ parts[code])
                # A code counts at the first segment that is nearest, so it is found exactly once.
                new = (differs.argmin(axis=1) == s) & (differs[:, s] == radius)
                found.append(np.stack([query[new], code[new], distance[new].astype(np.int64)]))
            best = np.concatenate(found, axis=1)
            best = best[:, np.lexsort((low[best[1]], best[2], best[0]))]
            rank = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
            furthest[best[0, rank == k] - begin] = best[2, rank == k]
            best = best[:, rank <= k]
            # One id may be the query's own, so k + 1 ids must lie within the covered distance.
            covered = best[2] < SEGMENTS * (radius + 1)
            sure = np.bincount(best[0] - begin, covered * n_ids[best[1]], _QUERIES_AT_ONCE)
            seen = np.bincount(best[0] - begin, minlength=_QUERIES_AT_ONCE)
            unfinished = unfinished[(sure <= k)[unfinished - begin] & (seen < len(codes))[unfinished - begin]]
            if not len(unfinished):
                break
        results.append(best)
    return tuple(np.concatenate(results, axis=1))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest other ids of each query: ``query_id, rank, neighbour_id, distance``.

    Both inputs have ``id`` and ``code``. Ties go to the smaller id; a query's own id is not a
    result. Fewer than ``k`` other rows give fewer results. Repeated rows count once.
    """
    by_code = Window.partitionBy("code").orderBy("id")
    # k + 1 ids of one code are all that any query can need of it.
    index = codes.select("id", "code").distinct().withColumn("n", F.row_number().over(by_code)).where(f"n <= {k + 1}")
    index = materialise(index.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")), "code-index")
    wanted = materialise(queries.select(F.col("code").alias("query")).distinct(), "query-codes")
    index_blocks, query_blocks = -(-index.count() // INDEX_BLOCK), -(-wanted.count() // QUERY_BLOCK)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        code, low, n_ids, query = (t.column(c).to_numpy() for t, c in ((left, "code"), (left, "low"), (left, "n_ids"), (right, "query")))
        q, c, distance = search_block(code, low, n_ids, query, k)
        return pa.table({"query": query[q], "code": code[c], "low": low[c], "distance": distance})

    def every(block: str, blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))).alias(block)

    def own(column: str, block: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(max(blocks, 1))).cast("int").alias(block)

    entries = index.select("code", F.col("ids")[0].alias("low"), F.size("ids").cast("long").alias("n_ids"), own("code", "index_block", index_blocks), every("query_block", query_blocks))
    asked = wanted.select("query", own("query", "query_block", query_blocks), every("index_block", index_blocks))
    blocks = ["index_block", "query_block"]
    found = entries.groupBy(*blocks).cogroup(asked.groupBy(*blocks)).applyInArrow(search, "query long, code long, low long, distance long")
    ranked = Window.partitionBy("query").orderBy("distance", "low")
    found = materialise(found.withColumn("n", F.row_number().over(ranked)).where(f"n <= {k + 1}").select("query", "code", "distance"), "nearest")

    pairs = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).distinct().join(found.join(index, "code").drop("code"), "query")
    pairs = pairs.select("query_id", F.col("distance").cast("int").alias("distance"), F.explode("ids").alias("neighbour_id")).where("neighbour_id <> query_id")
    order = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(f"rank <= {k}").select("query_id", "rank", "neighbour_id", "distance")
