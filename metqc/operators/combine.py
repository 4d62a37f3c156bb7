"""Combining record sets: upserts that keep whole records from one side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metqc.operators.timeseries import dedupe


def upsert(stored: DataFrame, batch: DataFrame, keys: Sequence[str], prefer: str = "new") -> DataFrame:
    """One whole record per key from ``stored`` or ``batch``; ``prefer`` ('new' or 'stored') wins ties.

    Both sides are unioned with a side rank and reduced with one ``max_by`` aggregation, so cells
    are never mixed across sides and applying the same batch twice gives the same result.
    """
    if prefer not in ("new", "stored"):
        raise ValueError("prefer must be 'new' or 'stored'")
    s = stored.withColumn("side", F.lit("stored")).withColumn("_p", F.lit(1 if prefer == "stored" else 0))
    b = batch.withColumn("side", F.lit("new")).withColumn("_p", F.lit(1 if prefer == "new" else 0))
    return dedupe(s.unionByName(b), keys, F.col("_p")).drop("_p")
