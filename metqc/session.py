"""Session helpers: time zone, scratch locations under the checkpoint folder, size-checked broadcast."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Broadcast a side only when it holds at most this many rows (each side is a narrow
# metadata table: file headers, station configuration, fit coefficients).
DEFAULT_BROADCAST_ROWS = 200_000


def ensure_utc(spark: SparkSession) -> None:
    """All record times are UTC; pin the session zone so parsing and day boundaries agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session (tests, local runs) without a setting gets its own folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="metqc-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; metqc writes intermediate tables and job "
            "outputs below it, so it must name a folder every executor can reach"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/metqc/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` below the shared checkpoint folder and restart its lineage there.

    The rows are kept as Parquet: long levels repeat their keys in every row, which columns
    store in a fraction of the space, and later steps read only the columns they use.
    """
    path = work_path(df.sparkSession, "steps")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast join only after counting the side; otherwise leave it to a shuffle join.

    The count is a cheap narrow scan of a metadata table. Beyond the bound the plain DataFrame
    is returned and Spark (with AQE) picks a shuffled join, so nothing of unproven size is
    shipped to every executor.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
