"""Hand-made inputs with known answers, including odd rows."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from metqc.functions.solar import solar_elevation
from metqc.jobs.reports import calendar_week
from metqc.operators import smooth
from metqc.operators.combine import upsert
from metqc.operators.fill import fill_stage, plan_stages
from metqc.operators.qc import init_qc, range_check
from metqc.operators.timeseries import assign_day, infer_interval, pad_grid, steps
from metqc.plans.level0 import half_hourly_means
from metqc.profile import FillStep
from metqc.sources import logger as logger_src

# A made-up logger file: a NAN value, a repeated timestamp, a line cut off at the front,
# an impossible date and a CRLF ending.
HEADER = [
    '"TOA5","site_a","logger","1","os","program","1","table_1"',
    '"TIMESTAMP","RECORD","TA_2_1_1_Avg","TA_IU_2_1_1","RH_2_1_1","RH_2_1_1_Std"',
    '"TS","RN","degC","mV","%","%"',
    '"","","Avg","Smp","Smp","Std"',
]
DATA = [
    '"2024-01-01 23:59:00",1,4.0,440,91,0.2',
    '"2024-01-02 00:00:00",2,"NAN",441,104,0.1',
    '"2024-01-02 00:00:00",3,9.9,441,92,0.1',
    '2 00:01:00",4,4.1',
    '"2024-01-02 00:02:00",5,4.2,442,90,0.3\r',
    '"2024-13-45 00:03:00",6,4.3,442,90,0.3',
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        (i, "S1", "T1", "S1_T1_20240102_000000.dat", i + 1, text)
        for i, text in enumerate(HEADER + DATA)
    ]
    return spark.createDataFrame(rows, "line_id long, station string, logger_table string, file_name string, line_no int, line string")


def test_screen_keeps_shape_only(lines):
    kept = {r.line_no: r.kept for r in logger_src.screen_lines(lines).collect()}
    assert kept == {5: True, 6: True, 7: True, 8: False, 9: True, 10: True}


def test_read_rejects_bad_lines_and_nan(lines):
    recs = logger_src.read_logger(lines)
    assert sorted({r.line_no for r in recs.collect()}) == [5, 6, 7, 9]
    nan = recs.filter((F.col("line_no") == 6) & (F.col("variable") == "TA_2_1_1_Avg")).first()
    assert nan.value is None and nan.record == 2
    rejected = {r.line_no for r in logger_src.rejected_lines(lines).collect()}
    assert rejected == {8, 10}


def test_dedupe_keeps_first_line_and_means(lines):
    m = half_hourly_means(lines).filter(F.col("variable") == "TA_2_1_1_Avg")
    got = {r.ts.strftime("%H:%M"): (r.value, r.n) for r in m.collect()}
    # 23:59 (4.0) -> 23:30 bin; 00:00 keeps the first line (NAN) and 00:02 (4.2) -> 00:00 bin.
    assert got == {"23:30": (4.0, 1), "00:00": (4.2, 1)}


def test_assign_day_midnight_closes_previous_day(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2, 0, 0, 0),), (dt.datetime(2024, 1, 2, 0, 0, 1),)], "ts timestamp"
    )
    days = [r.d for r in df.select(assign_day(F.col("ts")).alias("d")).collect()]
    assert days == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]


def test_range_check_humidity_band(spark):
    rows = [("S", "RH_4_1_1", dt.datetime(2024, 1, 1, i), v) for i, v in enumerate([29.0, 30.0, 100.0, 110.0, 120.0, None])]
    level = spark.createDataFrame(rows, "station string, variable string, ts timestamp, value double")
    bounds = spark.createDataFrame(
        [("pipeline", "RH_4_1_1", "RH", 30.0, 100.0, 120.0)],
        "rule_set string, variable string, symbol string, lo double, hi double, clamp_below double",
    )
    out = init_qc(range_check(level, bounds)).orderBy("ts").collect()
    assert [r.value for r in out] == [None, 30.0, 100.0, 100.0, None, None]
    assert [r.qc for r in out] == [1, 0, 0, 0, 1, 1]


def test_pad_grid_marks_padding(spark):
    rows = [("S", dt.datetime(2024, 1, 1, 0, 0), 1.0), ("S", dt.datetime(2024, 1, 1, 1, 30), 2.0), ("S", dt.datetime(2024, 1, 1, 0, 10), 9.0)]
    df = spark.createDataFrame(rows, "station string, ts timestamp, value double")
    out = pad_grid(df, ["station"]).orderBy("ts").collect()
    assert [(r.ts.strftime("%H:%M"), r.value, r.padded) for r in out] == [
        ("00:00", 1.0, False), ("00:30", None, True), ("01:00", None, True), ("01:30", 2.0, False)
    ]


def test_infer_interval_smallest_on_ties(spark):
    base = dt.datetime(2024, 1, 1)
    ts = [base + dt.timedelta(minutes=m) for m in (0, 10, 20, 50, 80)]
    df = spark.createDataFrame([("S", "T", t) for t in ts], "station string, logger_table string, ts timestamp")
    r = infer_interval(df, ["station", "logger_table"]).first()
    assert (r.interval_seconds, r.n_steps) == (600, 2)


def test_calendar_week_edges(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2023, 1, 1),), (dt.date(2024, 6, 3),)], "d date")
    assert [r.w for r in df.select(calendar_week(F.col("d")).alias("w")).collect()] == [53, 0, 23]


def test_solar_elevation_noon_and_polar(spark):
    rows = [
        (dt.datetime(2024, 6, 21, 12, 0), 0.0, 0.0),
        (dt.datetime(2024, 12, 21, 12, 0), 80.0, 0.0),
        (dt.datetime(2024, 6, 21, 0, 0), 80.0, 0.0),
    ]
    df = spark.createDataFrame(rows, "ts timestamp, lat double, lon double")
    el = [r.e for r in df.select(solar_elevation(F.col("ts"), F.col("lat"), F.col("lon")).alias("e")).collect()]
    assert abs(el[0] - (90 - 23.44)) < 0.5  # equator at June solstice noon
    assert el[1] < 0  # polar night
    assert el[2] > 0  # midnight sun


def test_upsert_keeps_whole_records(spark):
    stored = spark.createDataFrame([("S", 1, "a"), ("S", 2, "b")], "station string, k int, v string")
    batch = spark.createDataFrame([("S", 2, None), ("S", 3, "c")], "station string, k int, v string")
    new = {(r.k, r.v, r.side) for r in upsert(stored, batch, ["station", "k"], "new").collect()}
    assert new == {(1, "a", "stored"), (2, None, "new"), (3, "c", "new")}
    old = {(r.k, r.v, r.side) for r in upsert(stored, batch, ["station", "k"], "stored").collect()}
    assert old == {(1, "a", "stored"), (2, "b", "stored"), (3, "c", "new")}
    twice = upsert(upsert(stored, batch, ["station", "k"], "new").drop("side"), batch, ["station", "k"], "new")
    assert {(r.k, r.v) for r in twice.collect()} == {(k, v) for k, v, _ in new}


def test_plan_stages_respect_dependencies():
    steps = [
        FillStep(1, "A", "era5", "A", True, None, (0,)),
        FillStep(2, "B", "regn", "A", True, None, (0,)),
        FillStep(3, "C", "time", None, None, 20, (0,)),
        FillStep(4, "A", "time", None, None, 20, (0,)),
    ]
    stages = plan_stages(steps)
    # Step 2 reads A after step 1 wrote it; step 4 writes A after step 2 has read it.
    assert [[s.step for s in st] for st in stages] == [[1], [2, 3, 4]]
    for st in stages:
        assert len({s.variable for s in st}) == len(st)


def _series(spark, n_days=10, gap_every=7):
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n_days * 48):
        t = base + dt.timedelta(minutes=30 * i)
        h = t.hour + t.minute / 60
        v = 5 + 0.2 * i / 48 + 3 * math.sin(2 * math.pi * (h - 9) / 24)
        rows.append(("S", "X", t, None if i % gap_every == 0 else v, 1 if i % gap_every == 0 else 0, v))
    return spark.createDataFrame(rows, "station string, variable string, ts timestamp, value double, qc int, truth double")


def test_time_smoother_refills_a_known_signal(spark):
    df = _series(spark)
    out = fill_stage(df, [FillStep(1, "X", "time", None, None, 20, (0,))]).toPandas()
    gaps = out[out["truth"].notna() & (out["qc"] == 2)]
    assert len(gaps) == int((out["qc"] != 0).sum()) and len(gaps) > 0
    rmse = float(np.sqrt(np.mean((gaps["value"] - gaps["truth"]) ** 2)))
    assert rmse < 0.2 * float(out["truth"].std())
    kept = out[out["qc"] == 0]
    assert (kept["value"] == kept["truth"]).all()


def test_time_smoother_needs_more_than_ten_values(spark):
    rows = [("S", "X", dt.datetime(2024, 1, 1, 0, 30 * (i % 2)) + dt.timedelta(hours=i), float(i) if i < 10 else None, 0 if i < 10 else 1) for i in range(20)]
    df = spark.createDataFrame(rows, "station string, variable string, ts timestamp, value double, qc int")
    out = fill_stage(df, [FillStep(1, "X", "time", None, None, 20, (0,))]).collect()
    assert all(r.qc in (0, 1) for r in out)


def test_regression_fill_on_covariate(spark):
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(40):
        t = base + dt.timedelta(minutes=30 * i)
        rows.append(("S", "X", t, float(i), 0))
        y = 2.0 + 3.0 * i
        rows.append(("S", "Y", t, None if i % 5 == 0 else y, 1 if i % 5 == 0 else 0))
    df = spark.createDataFrame(rows, "station string, variable string, ts timestamp, value double, qc int")
    out = fill_stage(df, [FillStep(1, "Y", "regn", "X", True, None, (0,))]).filter(F.col("variable") == "Y").collect()
    for r in out:
        i = int((r.ts - base).total_seconds() // 1800)
        assert r.value == pytest.approx(2.0 + 3.0 * i)
        assert r.qc == (3 if i % 5 == 0 else 0)


def test_smoother_penalty_is_symmetric():
    p = smooth._penalty(8, cyclic=True)
    assert np.allclose(p, p.T) and np.allclose(p.sum(axis=1), 0)


def test_steps_cross_days_and_longer_gaps(spark):
    start = dt.datetime(2024, 1, 1, 23, 40)
    minutes = [0, 10, 10, 20, 30, 3000, 3010]
    rows = [("S", start + dt.timedelta(minutes=m)) for m in minutes] + [("lone", start)]
    found = steps(spark.createDataFrame(rows, "s string, ts timestamp"), ["s"]).collect()
    got = sorted(((r.prev_ts - start).total_seconds() / 60, r.step_seconds / 60) for r in found)
    assert got == [(0, 10), (10, 10), (20, 10), (30, 2970), (3000, 10)] and {r.s for r in found} == {"S"}
