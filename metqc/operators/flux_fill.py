"""Gaps in a flux record filled from half-hours with similar weather, else from the same time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metqc.operators.timeseries import HALF_HOUR, grid_points
from metqc.session import cut_lineage

DAYS = 7
LIGHT_LIMIT = 50.0  # W m-2
WARMTH_LIMIT = 2.5  # degrees Celsius
TOLERANCE = 1e-6
DAY = 86_400


def fill_by_weather(flux: DataFrame, weather: DataFrame) -> DataFrame:
    """``station, ts, value, method, n`` for every half-hour between a station's first and last flux row.

    ``flux`` has ``station, ts, value`` and ``weather`` has ``station, ts, light, warmth``, one row
    per half-hour. A missing value is the mean of the observed ones at most ``DAYS`` days away
    with similar light and warmth (method ``weather``), else of those at the same time of day
    (``time``), else null (``none``). ``n`` counts the values averaged.
    """
    ends = flux.groupBy("station").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    cells = grid_points(ends, ["station"], "first", "last", HALF_HOUR).join(flux, ["station", "ts"], "left")
    seconds = F.unix_seconds("ts")
    near_days = Window.partitionBy("station", seconds % DAY).orderBy(F.floor(seconds / DAY)).rangeBetween(-DAYS, DAYS)
    cells = cells.withColumn("by_time", F.struct(F.avg("value").over(near_days).alias("mean"), F.count("value").over(near_days).alias("n")))
    cells = cut_lineage(cells.join(weather, ["station", "ts"], "left"))

    # Similar half-hours lie in the same or an adjacent period and band of warmth.
    period, band = F.floor(seconds / (DAYS * DAY)), F.floor(F.col("warmth") / (WARMTH_LIMIT + 0.1))
    known = cells.filter("value is not null and light is not null and warmth is not null")
    known = known.select("station", period.alias("period"), band.alias("band"), F.col("ts").alias("ts2"), F.col("value").alias("seen"), F.col("light").alias("light2"), F.col("warmth").alias("warmth2"))
    gaps = cells.filter("value is null and light is not null and warmth is not null").select("station", "ts", "light", "warmth")
    gaps = gaps.withColumn("period", F.explode(F.sequence(period - 1, period + 1))).withColumn("band", F.explode(F.sequence(band - 1, band + 1)))
    alike = (
        (F.abs(F.unix_seconds("ts2") - seconds) <= DAYS * DAY)
        & (F.abs(F.col("light2") - F.col("light")) <= LIGHT_LIMIT + TOLERANCE)
        & (F.abs(F.col("warmth2") - F.col("warmth")) <= WARMTH_LIMIT + TOLERANCE)
    )
    by_weather = gaps.join(known, ["station", "period", "band"]).filter(alike).groupBy("station", "ts").agg(
        F.struct(F.avg("seen").alias("mean"), F.count("*").alias("n")).alias("by_weather")
    )
    rows = cells.join(by_weather, ["station", "ts"], "left")
    method = (
        F.when(F.col("value").isNotNull(), "observed")
        .when(F.col("by_weather").isNotNull(), "weather")
        .when(F.col("by_time.n") > 0, "time")
        .otherwise("none")
    )
    filled = F.coalesce("value", "by_weather.mean", "by_time.mean")
    n = F.when(F.col("value").isNotNull(), 1).otherwise(F.coalesce("by_weather.n", "by_time.n")).cast("long")
    return rows.select("station", "ts", filled.alias("value"), method.alias("method"), n.alias("n"))
