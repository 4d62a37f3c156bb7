"""Reviews, change lists and level 1 kept current. Readings and picks are made up for the test."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from metqc.operators.review import apply_picks, idle_picks
from metqc.operators.smooth import holdout_scores
from metqc.plans.level0 import validated_level0
from metqc.profile import FillStep

LEVEL = "station string, variable string, ts timestamp, value double, qc int, validator string"
PICK = "pick_id long, station string, variable string, ts_from timestamp, ts_to timestamp, reviewer string, method string, picked_at timestamp"
DAY = datetime(2024, 6, 3)


def at(half_hours):
    return DAY + timedelta(minutes=30 * half_hours)


@pytest.fixture(scope="module")
def reviewed(spark):
    """Level 2 of one station at the equator, where it is night from about 18:00 to 6:00 UTC."""
    level = [("S", v, at(k), value, 0, "auto") for k in range(96) for v, value in (("X", float(k)), ("Y", 2.0 * k + 1), ("Z", 7.0))]
    level[3 * 40 + 1] = ("S", "Y", at(40), 999.0, 0, "auto")  # an outlier that a pick covers
    picks = [
        (1, "S", "Y", at(40), at(41), "ann", "regn", at(100)),
        (2, "S", "X", at(10), at(12), "ann", "zero", at(100)),
        (3, "S", "X", at(12), at(13), "bob", "missing", at(101)),  # later than 2, so it wins at 12
        (4, "S", "X", at(13), at(14), "cat", "zero", at(101)),  # as late as 3, greater id
        (5, "S", "X", at(0), at(24), "dan", "nightzero", at(99)),  # by day only the reviewer changes
        (6, "S", "Z", at(50), at(50), "eve", "time", at(100)),
        (7, "S", "Z", at(51), at(51), "eve", "regn", at(100)),  # no covariate
        (8, "S", "x", at(10), at(12), "fay", "zero", at(200)),
        (9, "S", "X", at(10), at(12), "fay", "Zero ", at(200)),
        (10, "S", "X", at(500), at(600), "fay", "zero", at(200)),
    ]
    level, picks = spark.createDataFrame(level, LEVEL), spark.createDataFrame(picks, PICK)
    stations = spark.createDataFrame([("S", 0.0, 0.0)], "station string, lat double, lon double")
    smoother = [FillStep(1, "Z", "time", None, None, 20, (0,))]
    links = [FillStep(1, "Y", "regn", "X", True, None, (0,))]
    level2 = apply_picks(level, picks, stations, smoother, links).collect()
    idle = {r.pick_id for r in idle_picks(level, picks).collect()}
    return {(r.variable, r.ts): (None if r.value is None else round(r.value, 6), r.qc, r.validator, r.pick_id) for r in level2}, idle


def test_each_pick_applies_its_method(reviewed):
    cells, _ = reviewed
    assert len(cells) == 3 * 96
    assert cells["Y", at(40)] == (81.0, 3, "ann", 1) and cells["Y", at(41)] == (83.0, 3, "ann", 1)
    assert cells["X", at(11)] == (0.0, 6, "ann", 2)
    assert cells["X", at(12)] == (12.0, 1, "bob", 3)
    assert cells["X", at(13)] == (0.0, 6, "cat", 4)
    assert cells["X", at(2)] == (0.0, 4, "dan", 5) and cells["X", at(24)] == (24.0, 0, "dan", 5)
    assert cells["Z", at(50)] == (pytest.approx(7.0, abs=1e-3), 2, "eve", 6)
    assert cells["Z", at(51)] == (7.0, 0, "eve", 7)
    assert cells["X", at(60)] == (60.0, 0, "auto", None)


def test_picks_without_cells_are_listed(reviewed):
    assert reviewed[1] == {8, 9, 10}


def logger_file(station, fetched, times, first_id):
    name = f"{station}_L01_F01_{fetched}_000000.dat"
    texts = ['"TOA5"', '"TIMESTAMP","RECORD","TA_4_1_1_Avg"', '"TS","RN","C"', '"","","Avg"']
    texts += [f'"{t:%Y-%m-%d %H:%M:%S}",{k},{k % 7}.5' for k, t in enumerate(times)]
    return [(first_id + k, station, "L01_F01", name, k + 1, text) for k, text in enumerate(texts)]


def test_sensors_are_checked_before_they_are_averaged(spark):
    noon = datetime(2023, 12, 31, 12)
    tables = {
        "L01_F01": ("WS_6_1_1_WVc(1),SW_IN_5_1_1_Avg,SW_IN_5_1_2_Avg", ["3,100,2000", "4,100,300", "5,100,300"]),
        "L02_F01": ("TA_4_1_1_Avg", ["1", "1", "1"]),
        "L03_F02": ("P_12_1_1_Tot", ["0.1", "0.1", "9"]),
        "L04_F01": ("TS_4_1_1_Avg,TS_4_2_1_Avg", ["6,8", "4,8", "-20,8"]),
    }
    rows = []
    for table, (names, values) in tables.items():
        # The second half-hour lacks a record of the last table, so it is padding.
        times = [noon, noon + timedelta(minutes=30), noon + timedelta(hours=12)]
        texts = ['"TOA5"', f'"TIMESTAMP","RECORD",{names}', '""', '""']
        texts += [f'"{t:%Y-%m-%d %H:%M:%S}",1,{v}' for k, (t, v) in enumerate(zip(times, values)) if (table, k) != ("L04_F01", 1)]
        rows += [("S", table, f"S_{table}_20240102_000000.dat", k + 1, text) for k, text in enumerate(texts)]
        rows += [("lacks tables", table, f"lacks tables_{table}_20240102_000000.dat", k + 1, text) for k, text in enumerate(texts) if table == "L01_F01"]
    lines = spark.createDataFrame(rows, "station string, logger_table string, file_name string, line_no int, line string")
    sonic = spark.createDataFrame([("S", noon, 9.0, 180.0)], "station string, ts timestamp, wind_speed double, wind_dir double")
    limits = [("TS", -10.0, 40.0), ("TS_4_1_1", 0.0, 5.0), ("SW_IN", 0.0, 1000.0), ("P_12_1_1", 0.0, 50.0), ("WS_6_1_1", 0.0, 20.0)]
    bounds = spark.createDataFrame([("report", n, n, lo, hi) for n, lo, hi in limits], "rule_set string, variable string, symbol string, lo double, hi double")
    canonical = ["TS", "SW_IN", "P_12_1_1", "WS_6_1_1", "WD_6_1_1", "TA_4_1_1"]
    got = validated_level0(lines, sonic, bounds, canonical, "2024-01-01 00:00:00").collect()
    cells = {(r.variable, r.ts): r.value for r in got}
    assert len(got) == len(canonical) * 25 and {r.station for r in got} == {"S"}
    # TS_4_1_1 has its own limits, TS_4_2_1 those of its symbol; SW_IN loses one of two sensors.
    assert [cells[v, noon] for v in canonical] == [8.0, 100.0, 3.0, 9.0, 180.0, 1.0]
    assert [cells[v, noon + timedelta(minutes=30)] for v in canonical] == [None] * 6
    assert [cells[v, noon + timedelta(hours=12)] for v in canonical] == [8.0, 200.0, None, 5.0, None, 1.0]


def test_smoother_is_scored_on_hidden_values(spark):
    rows = [("wave", at(k), 10 + 5 * math.sin(2 * math.pi * k / 48)) for k in range(480)]
    rows += [("flat", at(k), 3.0) for k in range(30)] + [("short", at(k), 1.0) for k in range(11)]
    scores = {r.s: r for r in holdout_scores(spark.createDataFrame(rows, "s string, ts timestamp, value double"), ["s"]).collect()}
    assert set(scores) == {"wave", "flat"}
    wave, flat = scores["wave"], scores["flat"]
    assert (wave.n_fitted, wave.n_hidden) == (432, 48) and wave.skill > 0.99
    hidden = [v for k, (s, _, v) in enumerate(rows[:480], 1) if k % 10 == 0]
    fitted = [v for k, (s, _, v) in enumerate(rows[:480], 1) if k % 10]
    assert wave.rmse_mean == pytest.approx(np.sqrt(np.mean((np.array(hidden) - np.mean(fitted)) ** 2)))
    assert (flat.n_fitted, flat.n_hidden, flat.skill) == (27, 3, None) and flat.rmse < 1e-3
