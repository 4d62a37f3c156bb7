"""Documents in Hilbert-curve order, cut into runs of equal row counts.

Several metadata columns are quantised by their own distribution. The position of each cell on
a Hilbert curve then orders the rows, so that a run of files covers a small box in all columns
and a filter on any of them can skip most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metqc.session import work_path

BITS = 5


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Curve positions of integer points, one per row, with ``bits`` bits per dimension.

    Undoes the rotations and reflections of the curve from the highest bit down (Skilling's
    transform), then interleaves the bits.
    """
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        p = q - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & p)
            x[0] = np.where(high, x[0] ^ p, x[0] ^ swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip = np.where(x[n - 1] & q, flip ^ (q - 1), flip)
        q >>= 1
    x ^= flip
    out = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            out = (out << 1) | ((x[i] >> bit) & 1)
    return out


def _number(df: DataFrame, name: str) -> Column:
    """A column as a number that keeps its order; of strings the first six bytes count."""
    if dict(df.dtypes)[name] == "string":
        head = F.substring(F.hex(F.encode(F.substring(name, 1, 6), "UTF-8")), 1, 12)
        return F.conv(F.rpad(head, 12, "0"), 16, 10).cast("double")
    return F.col(name).cast("double")


def write_in_curve_order(docs: DataFrame, dimensions: list[str], shards: int, path: str | None = None, bits: int = BITS) -> DataFrame:
    """Write ``docs`` in curve order and return them with ``shard`` (from 0) and ``slot``.

    Row counts of the shards differ by one at most, and slots run without gaps from 0 in each.
    Null metadata sorts first. Rows in one cell are ordered by text and id, so equal texts lie
    together, and a cell or text with very many rows is still split over tasks. Repeated rows
    keep their places of their own. The files go to ``path`` or to a new folder below the
    checkpoint folder; ``run_file`` and ``run_row`` give the place of a row in the order.
    """
    numbers = [_number(docs, c) for c in dimensions]
    shares = [k / 2**bits for k in range(1, 2**bits)]
    cuts = docs.agg(*(F.percentile_approx(x, shares).alias(f"c{i}") for i, x in enumerate(numbers))).first()
    cuts = [np.unique(c or []) for c in cuts]

    @F.pandas_udf("long")
    def position(*columns: pd.Series) -> pd.Series:
        cells = [np.searchsorted(c, x.fillna(-np.inf), "left") for c, x in zip(cuts, columns)]
        return pd.Series(hilbert_index(np.stack(cells, axis=1), bits))

    keys = ["_curve", "_text", "_id"]
    keyed = docs.select("*", position(*numbers).alias("_curve"), F.xxhash64("text").alias("_text"), F.xxhash64("doc_id", F.monotonically_increasing_id()).alias("_id"))
    ordered = keyed.repartitionByRange(*keys).sortWithinPartitions(*keys).drop(*keys)
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    path = path or work_path(docs.sparkSession, "curve-order")
    placed = ordered.select("*", F.spark_partition_id().alias("run_file"), row.alias("run_row"))
    placed.write.parquet(path)
    stored = docs.sparkSession.read.schema(placed.schema).parquet(path)

    # One row per file: a few thousand at most, whatever the number of documents.
    counts = stored.groupBy("run_file").count().orderBy("run_file").collect()
    total, before = sum(r["count"] for r in counts), 0
    starts = []
    for r in counts:
        starts.append((r["run_file"], before))
        before += r["count"]
    starts = docs.sparkSession.createDataFrame(starts, "run_file int, before long")
    place = stored.join(F.broadcast(starts), "run_file").withColumn("_place", F.col("before") + F.col("run_row"))
    place = place.withColumn("shard", F.expr(f"cast(_place * {shards} div {max(total, 1)} as int)"))
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return place.withColumn("slot", F.col("_place") - first).drop("_place", "before")
