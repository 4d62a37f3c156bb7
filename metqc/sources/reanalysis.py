"""Hourly reanalysis downloads per grid cell, mapped onto station variables.

Input: ``grid_cell, time, file_name, line_no`` and one double column per reanalysis field.
A mapping table ``(era5_name, mainmet_name, scale, offset)`` says which field feeds which
station variable (``value * scale + offset``); one field may feed several variables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metqc.operators.timeseries import dedupe, grid_points
from metqc.session import broadcast_if_small

HOUR = 3600


def read_reanalysis(reanalysis: DataFrame, names: DataFrame) -> DataFrame:
    """Long rows ``grid_cell, time, file_name, line_no, variable, value`` for every mapped field."""
    mapping = names.filter(F.col("mainmet_name").isNotNull()).dropDuplicates().collect()
    cells = [
        F.struct(
            F.lit(r.mainmet_name).alias("variable"),
            (F.col(r.era5_name) * F.lit(r.scale) + F.lit(r.offset)).alias("value"),
        )
        for r in mapping
        if r.era5_name in reanalysis.columns
    ]
    return reanalysis.select("grid_cell", "time", "file_name", "line_no", F.inline(F.array(*cells)))


def latest_hours(long: DataFrame) -> DataFrame:
    """One value per grid cell, variable and hour: the row of the greatest file, then line."""
    return dedupe(
        long.select("grid_cell", "variable", "time", "file_name", "line_no", "value"),
        ["grid_cell", "variable", "time"],
        F.struct("file_name", "line_no"),
    ).select("grid_cell", "variable", "time", "value")


def upsample_hold(long: DataFrame) -> DataFrame:
    """Half-hourly series: dedupe, pad the hours, and hold each hour's value for the next half-hour."""
    hourly = latest_hours(long)
    bounds = hourly.groupBy("grid_cell", "variable").agg(F.min("time").alias("_s"), F.max("time").alias("_e"))
    grid = grid_points(bounds, ["grid_cell", "variable"], "_s", "_e", HOUR, "time")
    padded = grid.join(hourly.hint("merge"), ["grid_cell", "variable", "time"], "left")
    return padded.select(
        "grid_cell",
        "variable",
        F.explode(F.array(F.col("time"), F.col("time") + F.expr("INTERVAL 30 MINUTES"))).alias("ts"),
        "value",
    )


def station_series(held: DataFrame, stations: DataFrame) -> DataFrame:
    """The half-hourly reanalysis of each station's grid cell: ``station, variable, ts, value``."""
    cells = broadcast_if_small(stations.select("station", "grid_cell"))
    return held.join(cells, "grid_cell").select("station", "variable", "ts", "value")
