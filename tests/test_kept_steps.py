"""Steps are kept once, in columns, and long series are never broadcast. All rows are made up."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from metqc.jobs import reports
from metqc.operators import smooth
from metqc.operators.fill import FillContext, fill_stage
from metqc.profile import FillStep
from metqc.session import cut_lineage

START = datetime(2024, 1, 1)
NAMES = ['"TOA5","x"', '"TIMESTAMP","RECORD","TA_4_1_1_Avg"', '"TS","RN","C"', '"","","Avg"']


def joins(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_kept_steps_are_stored_in_columns(spark):
    df = spark.createDataFrame([("A", START, None), ("A", START, 1.5)], "station string, ts timestamp, `WS_WVc(1)` double")
    kept = cut_lineage(df)
    assert kept.schema == df.schema and sorted(kept.collect(), key=str) == sorted(df.collect(), key=str)
    assert kept.inputFiles() and all(f.endswith(".parquet") for f in kept.inputFiles())


def test_reanalysis_is_not_broadcast(spark):
    times = [START + timedelta(minutes=30 * i) for i in range(40)]
    level = spark.createDataFrame([("A", "TA", t, None if i % 4 == 0 else 2.0 * i, int(i % 4 == 0)) for i, t in enumerate(times)], "station string, variable string, ts timestamp, value double, qc int")
    series = spark.createDataFrame([("A", "TA", t, float(i)) for i, t in enumerate(times)], "station string, variable string, ts timestamp, value double")
    filled = fill_stage(level, [FillStep(1, "TA", "era5", "TA", True, None, (0,))], FillContext(reanalysis=series))
    assert "SortMergeJoin" in joins(filled)
    assert {r.ts: r.value for r in filled.collect()} == pytest.approx({t: 2.0 * i for i, t in enumerate(times)})


def test_reanalysis_scores_do_not_broadcast_it(spark, sf001):
    assert "SortMergeJoin [station" in joins(reports.reanalysis_bias(spark, sf001))


def jobs_of(spark, group, run):
    spark.sparkContext.setJobGroup(group, group)
    try:
        run()
    finally:
        spark.sparkContext.setJobGroup("", "")
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_quality_counts_come_from_one_pass_over_the_filled_level(spark, sf001):
    plan = reports.qc_breakdown(spark, sf001)
    assert "Window" in joins(plan)
    totals = plan.groupBy("station", "variable").agg(F.sum("n").alias("n"), F.count_distinct("missing_after").alias("k")).collect()
    assert totals and all(r.k == 1 for r in totals)


def stream_lines(station, day, n):
    name = f"{station}_L02_F01_{day:%Y%m%d}_000000.dat"
    data = [f'"{day + timedelta(minutes=10 * i):%Y-%m-%d %H:%M:%S}",{i},{i}.5' for i in range(n)]
    return [(day.day * 10_000 + k, station, "L02_F01", name, k + 1, text) for k, text in enumerate(NAMES + data)]


def test_values_are_shuffled_once_for_a_smooth_fit(spark):
    rows = [("A", START + timedelta(minutes=30 * i), i / 10) for i in range(96)] + [("B", START, 1.0)]
    fitted = smooth.fit(spark.createDataFrame(rows, "station string, ts timestamp, value double"), ["station"])
    assert joins(fitted).count("Exchange hashpartitioning(") == 1 and "Aggregate" not in joins(fitted)
    assert [(r.station, r._t1 - r._t0, r._k, len(r.coefs)) for r in fitted.collect()] == [("A", 95 * 1800, 20, 28)]
