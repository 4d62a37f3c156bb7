"""Stores keep what they are given, and streams survive any first batch. All rows are made up."""

from datetime import datetime
from metqc.sources.flux import FLUX_COLUMNS, read_flux_summaries
from metqc.sources.reanalysis import latest_hours
from metqc.operators.review import picked_cells

NAMES = ['"TOA5","x"', '"TIMESTAMP","RECORD","TA_4_1_1_Avg"', '"TS","RN","C"', '"","","Avg"']


def lines(station, texts, first_no=1, first_id=0):
    name = f"{station}_L02_F01_20240101_000000.dat"
    return [(first_id + k, station, "L02_F01", name, first_no + k, t) for k, t in enumerate(texts)]


def test_short_flux_lines_are_padded(spark):
    names = "\t".join(["date", "time", *FLUX_COLUMNS])
    rows = [("a", 1, "S", names), ("a", 2, "S", "units"), ("a", 3, "S", "2024-01-01\t24:00\t1.5")]
    got = read_flux_summaries(spark.createDataFrame(rows, "file_name string, line_no int, station string, line string")).collect()
    assert [(r.ts, r.H, r.LE) for r in got] == [(datetime(2024, 1, 2), 1.5, None)]


def test_latest_reanalysis_row_is_the_last_line(spark):
    rows = [("c", "TA", datetime(2024, 1, 1), "f", n, float(n)) for n in (1, 2)]
    long = spark.createDataFrame(rows, "grid_cell string, variable string, time timestamp, file_name string, line_no int, value double")
    assert latest_hours(long).first().value == 2.0


def test_picks_off_the_grid_and_reversed(spark):
    at = lambda h, m: datetime(2024, 1, 1, h, m)
    rows = [(1, "S", "TA", at(10, 10), at(11, 10), "r", "zero", at(12, 0)), (2, "S", "TA", at(9, 0), at(8, 0), "r", "zero", at(12, 0))]
    picks = spark.createDataFrame(rows, "pick_id long, station string, variable string, ts_from timestamp, ts_to timestamp, reviewer string, method string, picked_at timestamp")
    assert sorted(r.ts for r in picked_cells(picks, ["zero"]).collect()) == [at(10, 30), at(11, 0)]
