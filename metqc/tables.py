"""Access to the input tables of a station network, stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metqc.session import ensure_utc


class Tables:
    """Reads ``<root>/<name>.parquet`` lazily; column pruning and filters reach the scan."""

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
