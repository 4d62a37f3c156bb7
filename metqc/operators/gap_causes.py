"""Why half-hours are missing: the logger, the sensor, its calibration, the range check or the join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metqc.functions.names import strip_first_avg
from metqc.operators.qc import range_check
from metqc.plans.level0 import level0_of_means, logger_sources, station_means
from metqc.profile import LOGGER_TABLE_ORDER
from metqc.session import cut_lineage
from metqc.sources.logger import strip_cr, unquote_fields

CALIBRATED = ["G", "G_4_1_1", "G_4_1_2"]


def source_tables(lines: DataFrame, names: list[str], canonical: list[str]) -> DataFrame:
    """``station, variable, tables, sources``: where each station's file headers name a variable's sources."""
    pairs = [(v, n) for v in canonical for n in logger_sources(v, names)]
    sources = lines.sparkSession.createDataFrame(pairs, "variable string, source string")
    heads = lines.filter(F.col("line_no") == 2).select("station", "logger_table", strip_cr(F.col("line")).alias("line")).distinct()
    columns = heads.select("station", "logger_table", F.explode(unquote_fields(F.col("line"))).alias("source"))
    columns = columns.withColumn("source", strip_first_avg(F.col("source")))
    return columns.join(sources, "source").groupBy("station", "variable").agg(
        F.collect_set("logger_table").alias("tables"), F.collect_set("source").alias("sources")
    )


def gap_causes(lines: DataFrame, bounds: DataFrame, canonical: list[str]) -> DataFrame:
    """``station, variable, ts, cause, value`` for every cell that is missing after the range check.

    ``cause`` is the first that holds:

    * ``range``: the range check removed a value, which ``value`` shows
    * ``absent``: no file of the station has a column for the variable
    * ``logger``: no logger table with such a column has a record
    * ``sensor``: the records hold no reading
    * ``unjoined``: there is a reading, but no record of the first table, which sets the rows
    * ``calibration``: the heat-flux plate was calibrating
    * ``sensor``: some of several readings that are needed together are missing
    """
    means, names = station_means(lines)
    means = cut_lineage(means)
    level0 = level0_of_means(means, names, canonical)
    checked = range_check(level0.select("station", "variable", "ts", "value", F.col("value").alias("removed")), bounds)
    # Both sets are small: a station has a few logger tables and some dozens of columns.
    half_hours = means.groupBy("station", "ts").agg(
        F.collect_set("logger_table").alias("recorded"),
        F.collect_set(F.when(F.col("value").isNotNull(), F.col("variable"))).alias("read"),
    )
    gaps = checked.filter(F.col("value").isNull())
    gaps = gaps.join(source_tables(lines, names, canonical), ["station", "variable"], "left").join(half_hours, ["station", "ts"], "left")

    def none_of(wanted: str, found: str) -> Column:
        return ~F.coalesce(F.arrays_overlap(wanted, found), F.lit(False))

    cause = (
        F.when(F.col("removed").isNotNull(), "range")
        .when(F.col("tables").isNull(), "absent")
        .when(none_of("tables", "recorded"), "logger")
        .when(none_of("sources", "read"), "sensor")
        .when(~F.array_contains("recorded", LOGGER_TABLE_ORDER[0]), "unjoined")
        .when(F.col("variable").isin(CALIBRATED), "calibration")
        .otherwise("sensor")
    )
    return gaps.select("station", "variable", "ts", cause.alias("cause"), F.col("removed").alias("value"))
