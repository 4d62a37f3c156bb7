"""Gap causes, fills from neighbours and weather, and corrected deliveries. All readings are made up for the test."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from metqc.operators.flux_fill import fill_by_weather
from metqc.operators.gap_causes import gap_causes

DAY = datetime(2024, 3, 4)
LINES = "line_id long, station string, logger_table string, file_name string, line_no int, line string"


def at(half_hours):
    return DAY + timedelta(minutes=30 * half_hours)


def logger_file(station, table, names, records, fetched="20240401_000000"):
    texts = ['"TOA5"', f'"TIMESTAMP","RECORD",{names}', '""', '""'] + [f'"{t:%Y-%m-%d %H:%M:%S}",{values}' for t, values in records]
    return [(k, station, table, f"{station}_{table}_{fetched}.dat", k + 1, text) for k, text in enumerate(texts)]


def test_every_gap_has_its_first_cause(spark):
    names = '"SW_IN_5_1_1_Avg","SW_OUT_5_1_1_Avg","LW_IN_5_1_1_Avg","LW_OUT_5_1_1_Avg"'
    rows = logger_file("S", "L01_F01", names, [(at(0), "1,5,1,300,300"), (at(1), '2,"NAN",1,300,300'), (at(3), "3,9999,1,300,300"), (at(4), "4,5,1,300,300")])
    rows += logger_file("S", "L04_F01", '"G_4_1_1_Avg","G_ISCAL_4_1_1","TS_4_1_1_Avg"', [(at(0), "1,7,1,4"), (at(1), "2,7,0,NAN"), (at(2), "3,7,0,4"), (at(4), "4,7,0,4")])
    bounds = spark.createDataFrame([("pipeline", "SW_IN", "SW_IN", 0.0, 1000.0, None)], "rule_set string, variable string, symbol string, lo double, hi double, clamp_below double")
    got = gap_causes(spark.createDataFrame(rows, LINES), bounds, ["SW_IN", "RN_5_1_1", "G", "TS", "PA_4_1_1"]).collect()
    causes = {(r.variable, (r.ts - DAY).seconds // 1800): r.cause for r in got}
    expected = {("PA_4_1_1", k): "absent" for k in range(5)}
    expected |= {("SW_IN", 1): "sensor", ("SW_IN", 2): "logger", ("SW_IN", 3): "range", ("RN_5_1_1", 1): "sensor", ("RN_5_1_1", 2): "logger"}
    expected |= {("G", 0): "calibration", ("G", 2): "unjoined", ("G", 3): "logger", ("TS", 1): "sensor", ("TS", 2): "unjoined", ("TS", 3): "logger"}
    assert causes == expected
    assert [r.value for r in got if r.cause == "range"] == [9999.0] and all(r.value is None for r in got if r.cause != "range")


def distance(a, b):
    (lat, lon), (lat2, lon2) = np.radians(a), np.radians(b)
    return np.sin((lat2 - lat) / 2) ** 2 + np.cos(lat) * np.cos(lat2) * np.sin((lon2 - lon) / 2) ** 2


def test_flux_gaps_equal_brute_force(spark):
    rng = random.Random(7)
    flux, weather = {}, {}
    for k in range(48 * 20):
        if k % 7 or k in (0, 48 * 20 - 1):
            flux[k] = None if rng.random() < 0.3 or 400 < k < 420 else round(rng.uniform(-9, 9), 3)
        if rng.random() < 0.9:
            weather[k] = (float(rng.choice([0, 50, 100, 500, 2000])), rng.choice([-2.5, 0.0, 2.5, 9.0, 30.0]) if k != 405 else 99.0)
    frames = [
        spark.createDataFrame([("S", at(k), v) for k, v in flux.items()] + [("lone", at(0), None)], "station string, ts timestamp, value double"),
        spark.createDataFrame([("S", at(k), *v) for k, v in weather.items()], "station string, ts timestamp, light double, warmth double"),
    ]
    got = {(r.station, r.ts): r for r in fill_by_weather(*frames).collect()}
    assert len(got) == 48 * 20 + 1
    assert (got["lone", at(0)].value, got["lone", at(0)].method, got["lone", at(0)].n) == (None, "none", 0)
    seen = {k: v for k, v in flux.items() if v is not None}
    methods = set()
    for k in range(48 * 20):
        near = [j for j in seen if abs(j - k) <= 7 * 48]
        alike = [j for j in near if k in weather and j in weather and abs(weather[j][0] - weather[k][0]) <= 50 and abs(weather[j][1] - weather[k][1]) <= 2.5]
        same_time = [j for j in near if (j - k) % 48 == 0]
        method, used = ("observed", [k]) if k in seen else ("weather", alike) if alike else ("time", same_time) if same_time else ("none", [])
        row = got["S", at(k)]
        assert (row.method, row.n) == (method, len(used))
        assert row.value == (pytest.approx(np.mean([seen[j] for j in used])) if used else None)
        methods.add(method)
    assert methods >= {"observed", "weather", "time"}
