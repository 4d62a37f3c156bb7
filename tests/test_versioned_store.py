"""Stores that are updated while they are read. All rows are made up for the test."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from metqc.sinks.versioned_store import VersionedStore, update_half_hours

SCHEMA = "station string, variable string, ts timestamp, value double, qc int, validator string"
NEW_YEAR = datetime(2024, 1, 1)


def at(half_hours):
    return NEW_YEAR + timedelta(minutes=30 * half_hours)


def cells(station, half_hours, value, variables=("TA", "RH")):
    return [(station, v, at(k), value, 0 if value is not None else 1, "auto") for k in half_hours for v in variables]


def content(df):
    return sorted((r.station, r.variable, r.ts, r.value, r.qc) for r in df.collect())


def files(path):
    return {str(p): p.read_bytes() for p in Path(path).rglob("*.parquet")}


@pytest.fixture
def store(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "store"))
    first = spark.createDataFrame(cells("007", range(-3, 4), 1.0) + cells("B", range(2), 2.0), SCHEMA)
    assert store.read().count() == 0
    update_half_hours(store, first)
    return store


def test_new_half_hours_replace_stored_ones_whole(spark, store):
    before = store.read()
    old_files = files(store.path)
    new = spark.createDataFrame(cells("007", [2, 5], None, ("TA",)) + cells("C Ü/x", [0], 3.0), SCHEMA)
    merged = update_half_hours(store, new).collect()
    want = [c for c in cells("007", [-3, -2, -1, 0, 1, 3], 1.0) + cells("B", range(2), 2.0)] + cells("007", [2, 5], None, ("TA",)) + cells("C Ü/x", [0], 3.0)
    assert sorted(map(str, content(store.read()))) == sorted(str(c[:5]) for c in want)
    assert {(r.station, r.ts) for r in merged if r.side == "new"} == {("007", at(2)), ("007", at(5)), ("C Ü/x", at(0))}
    # Nothing stored is touched, and only two station-years are written anew.
    assert old_files.items() <= files(store.path).items()
    assert {p.split("version=2/")[1].rsplit("/", 1)[0] for p in files(store.path) if "version=2" in p} == {"station=007/year=2024", "station=C Ü%2Fx/year=2024"}
    # A reader that opened the store before still sees its rows.
    assert before.count() == store.read(1).count() == 18


def test_repeating_an_update_changes_nothing(spark, store):
    new = spark.createDataFrame(cells("007", [-1, 0], 9.0), SCHEMA)
    first = content(update_half_hours(store, new))
    written = files(store.path)
    assert content(update_half_hours(store, new)) == first
    assert files(store.path) == written and store.versions() == [1, 2]


def test_an_update_that_stops_half_way_is_not_seen(spark, store, monkeypatch):
    before = content(store.read())
    new = spark.createDataFrame(cells("007", [0], 9.0), SCHEMA)
    with monkeypatch.context() as m:
        m.setattr("metqc.sinks.versioned_store._fs", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            update_half_hours(store, new)
    assert any("version=2" in p for p in files(store.path))
    assert content(store.read()) == before
    update_half_hours(store, new)
    assert store.versions() == [1, 3] and content(store.read()) != before


def test_reading_many_partitions_needs_few_lookup_tasks(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "wide"))
    rows = spark.createDataFrame([row for k in range(60) for row in cells(f"S{k}", [0], float(k), ("TA",))], SCHEMA)
    update_half_hours(store, rows)
    spark.sparkContext.setJobGroup("wide store", "look up files")
    try:
        stored = store.read()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup("wide store") for s in status.getJobInfo(job).stageIds]
    assert stages and sum(s.numTasks for s in stages) <= spark.sparkContext.defaultParallelism
    assert stored.count() == 60
