"""A table partitioned by station and year, or finer, that jobs can update while they and others read it.

Files are never changed. An update writes the partitions it replaces below a new version
folder and then creates one small marker file, which makes them current. Until the marker is
there, readers see the earlier version, so a job that stops half-way leaves the store as it was.
Versions that are no longer current stay on disk for readers that opened them.

Layout: ``<store>/version=<n>/station=<s>/year=<y>/*.parquet`` and ``<store>/_commits/<n>``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metqc.session import cut_lineage
from metqc.sinks.files import _fs, list_part_files
from metqc.sinks.level_store import LEVEL_SCHEMA

PARTS = ["station", "year"]
LOOKUP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_PLACE = re.compile(r"/version=(\d+)/(.*)/[^/]*$")


class VersionedStore:
    """Opens the store at ``path``, which may not exist yet. ``schema`` covers the partition columns ``parts`` too."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType = LEVEL_SCHEMA, parts: list[str] = PARTS):
        self.spark, self.path, self.schema, self.parts = spark, path.rstrip("/"), schema, parts

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        return sorted(int(p.rsplit("/", 1)[1]) for p in list_part_files(self.spark, f"{self.path}/_commits/[0-9]*"))

    def _files(self, version: int | None) -> list[str]:
        """Files of the newest version of each partition, as of ``version``."""
        usable = {v for v in self.versions() if version is None or v <= version}
        newest: dict[str, tuple[int, list[str]]] = {}
        for file in list_part_files(self.spark, f"{self.path}/version=*/{'=*/'.join(self.parts)}=*/*.parquet"):
            found = _PLACE.search(file)
            number, place = int(found[1]), found[2]
            if number in usable and number >= newest.get(place, (0,))[0]:
                if number > newest.get(place, (0,))[0]:
                    newest[place] = (number, [])
                newest[place][1].append(file)
        return [file for _, files in newest.values() for file in files]

    def read(self, version: int | None = None) -> DataFrame:
        """The current rows, or those of an earlier version. Later updates do not affect the result."""
        files = self._files(version)
        if not files:
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema, T.StructField("version", T.IntegerType())])
        # Left alone, Spark looks up each file in a task of its own.
        usual = self.spark.conf.get(LOOKUP_TASKS)
        self.spark.conf.set(LOOKUP_TASKS, str(self.spark.sparkContext.defaultParallelism))
        try:
            return self.spark.read.schema(stored).option("basePath", self.path).parquet(*files).drop("version")
        finally:
            self.spark.conf.set(LOOKUP_TASKS, usual)

    def replace(self, rows: DataFrame) -> int:
        """Make ``rows`` the whole content of each partition they belong to; returns the new version."""
        folders = list_part_files(self.spark, f"{self.path}/version=*")
        version = max([0, *self.versions(), *(int(f.rsplit("=", 1)[1]) for f in folders)]) + 1
        columns = [f.name for f in self.schema if f.name not in self.parts]
        rows = rows.select(*columns, *self.parts).repartition(*self.parts).sortWithinPartitions(*self.parts, *[c for c in ("variable", "ts") if c in columns])
        rows.write.partitionBy(*self.parts).parquet(f"{self.path}/version={version}")
        fs, Path = _fs(self.spark, self.path)
        if not fs.createNewFile(Path(f"{self.path}/_commits/{version}")):
            raise OSError(f"another job committed version {version} of {self.path}")
        return version

    def replace_changed(self, rows: DataFrame, content: list[str | Column], touched: DataFrame | None = None) -> int | None:
        """Like ``replace``, but leave out partitions whose ``content`` is stored already.

        Rows are compared by the columns and expressions in ``content``, in any order. The
        partitions in ``touched`` are written in any case. Returns None if nothing was written.
        ``rows`` are worked out twice, at first only as far as ``content`` needs it.
        """

        def digests(df: DataFrame, name: str) -> DataFrame:
            row = F.xxhash64(*content)
            return df.groupBy(*self.parts).agg(F.struct(F.count("*"), F.bit_xor(row), F.sum(F.shiftright(row, 32))).alias(name))

        places = digests(rows, "new").join(digests(self.read(), "old"), self.parts, "left")
        places = cut_lineage(places.select(*self.parts, F.expr("new <=> old").alias("same")))
        same = places.where("same").select(*self.parts)
        if touched is not None:
            same = same.join(touched, self.parts, "left_anti")
        same = cut_lineage(same)
        return None if same.count() == places.count() else self.replace(rows.join(same, self.parts, "left_anti"))


def update_half_hours(store: VersionedStore, new: DataFrame) -> DataFrame:
    """Fold ``new`` level rows into a stored level and return the store with ``side``.

    Where ``new`` has a station's half-hour, all its variables replace the stored ones, missing
    values included; everything else stays. Station-years without any change are not rewritten,
    so the same update can be repeated. ``side`` tells ``new`` half-hours from ``stored`` ones.
    """
    new = cut_lineage(new.withColumn("year", F.year("ts")))
    half_hours = cut_lineage(new.select(*PARTS, "ts").distinct())
    old = store.read().join(half_hours.select(*PARTS).distinct(), PARTS, "left_semi")
    kept = old.join(half_hours, [*PARTS, "ts"], "left_anti")
    columns = [f.name for f in store.schema]
    store.replace_changed(cut_lineage(kept.select(columns).unionByName(new.select(columns))), [c for c in columns if c not in PARTS])
    merged = store.read().join(half_hours.withColumn("side", F.lit("new")), [*PARTS, "ts"], "left")
    return merged.select(*[c for c in columns if c != "year"], F.coalesce("side", F.lit("stored")).alias("side"))
