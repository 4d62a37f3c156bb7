"""Level 0: raw logger or archive records on the half-hourly grid, each cell coded observed or missing.

Logger path: parse each file by its own header, keep one record per station, table and
timestamp (greatest file name, first line), average into half-hours, join the station's
tables (the first table sets the rows, the leftmost non-missing value wins), derive net
radiation, mask calibrating heat-flux plates, convert units, unpack the wind vector, average
replicate sensors, pad the grid and code every cell.

The heavy steps are the dedupe on ``(station, table, ts)``, the half-hour mean on ``(station,
table, variable, bin)`` and one pivot per ``(station, bin)``. Lines are dealt by station and
half-hour first, so all three run where the lines are and single readings are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from metqc.functions.names import (
    REPLICATE_SYMBOLS,
    replicate_members,
    strip_first_avg,
    strip_first_avg_py,
)
from metqc.operators.timeseries import HALF_HOUR, bin_start, dedupe, grid_points
from metqc.profile import LOGGER_TABLE_ORDER, bounds_rules
from metqc.session import cut_lineage
from metqc.sources.logger import data_lines, explode_values, split_fields, with_record_number

LEVEL_KEYS = ["station", "variable", "ts"]
# Time column of wide tables; variable names such as TS would clash with "ts" (names are case-insensitive).
WIDE_TS = "DATECT"


def null_double() -> Column:
    return F.lit(None).cast("double")

RADIATION_TERMS = ("SW_IN_5_1_1", "LW_IN_5_1_1", "SW_OUT_5_1_1", "LW_OUT_5_1_1")
WIND_VECTOR = ("WS_6_1_1_WVc(1)", "WS_6_1_1_WVc(2)")
_MARK = "__first_table__"


def deduped_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid records, one per station, logger table and timestamp, and the header layouts."""
    # Lines are split only after the repeated ones are gone.
    rec, layouts = data_lines(lines)
    return split_fields(dedupe(rec, ["station", "logger_table", "ts"])), layouts


def deduped_values(lines: DataFrame) -> DataFrame:
    """Long values of the deduplicated records: ``station, logger_table, file_name, line_no, ts, record, variable, value``."""
    rec, layouts = deduped_records(lines)
    return explode_values(with_record_number(rec, layouts))


def half_hour_values(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Long values of the deduplicated records with their ``half_hour``, and the header layouts.

    All lines of a station's half-hour are in one task, as the steps after this need them.
    """
    rec, layouts = data_lines(lines)
    rec = rec.drop("line_id").withColumn("half_hour", bin_start(F.col("ts"))).repartition("station", "half_hour")
    rec = split_fields(dedupe(rec, ["station", "logger_table", "half_hour", "ts"]))
    return explode_values(with_record_number(rec, layouts)), layouts


def _half_hour_means(values: DataFrame) -> DataFrame:
    means = values.groupBy("station", "logger_table", "variable", "half_hour").agg(F.avg("value").alias("value"), F.count("value").alias("n"))
    return means.select("station", "logger_table", "variable", F.col("half_hour").alias("ts"), "value", "n")


def half_hourly_means(lines: DataFrame) -> DataFrame:
    """Half-hour means per station, logger table and raw column name, with the count of values."""
    return _half_hour_means(half_hour_values(lines)[0])


def layout_names(lines: DataFrame) -> list[str]:
    """Distinct column names over all header layouts (metadata only, a few dozen names)."""
    from metqc.sources.logger import file_layouts

    _, layouts = file_layouts(lines)
    rows = layouts.select(F.explode("names").alias("n")).distinct().collect()
    return sorted(r.n for r in rows if r.n not in ("TIMESTAMP", "RECORD"))


def _table_rank(order: list[str]) -> Column:
    pos = F.array_position(F.array(*[F.lit(t) for t in order]), F.col("logger_table"))
    return F.when(pos > 0, pos).otherwise(F.lit(len(order) + 1))


def joined_tables(means: DataFrame, names: list[str], order: list[str] = LOGGER_TABLE_ORDER) -> DataFrame:
    """Wide half-hours of each station: one column per name, leftmost non-null table winning.

    Includes a marker column that is non-null where the first table has a row. Names are the
    pivot values; ``means.variable`` must already be in the same naming.
    """
    rank = _table_rank(order)
    # Non-null values rank before any null, so min(struct(rank, value)) is the leftmost non-null.
    ranked = F.struct((F.when(F.col("value").isNull(), 100).otherwise(0) + rank).cast("long").alias("r"), F.col("value").alias("v"))
    cell = F.struct("variable", ranked.alias("rv"))
    marker = F.struct(F.lit(_MARK).alias("variable"), F.struct(F.lit(0).cast("long").alias("r"), F.lit(1.0).alias("v")).alias("rv"))
    cells = F.when(F.col("logger_table") == order[0], F.array(cell, marker)).otherwise(F.array(cell))
    pivoted = (
        means.select("station", F.col("ts").alias(WIDE_TS), F.inline(cells))
        .groupBy("station", WIDE_TS)
        .pivot("variable", [*names, _MARK])
        .agg(F.min("rv"))
    )
    return pivoted.select(
        "station", WIDE_TS, *[F.col(f"`{n}`")["v"].alias(n) for n in names], F.col(_MARK)["v"].alias(_MARK)
    )


def sensor_columns(names: list[str]) -> dict[str, Column]:
    """Each sensor of a wide table by name: net radiation, calibration mask, unit conversions, wind unpacking."""
    cols: dict[str, Column] = {n: F.col(f"`{n}`") for n in names}

    def get(n: str) -> Column:
        return cols.get(n, null_double())

    sw_in, lw_in, sw_out, lw_out = (get(n) for n in RADIATION_TERMS)
    cols["RN_5_1_1"] = sw_in + lw_in - sw_out - lw_out
    for k in (1, 2):
        flag = get(f"G_ISCAL_4_1_{k}")
        g = f"G_4_1_{k}"
        if g in cols:
            cols[g] = F.when(flag.isNotNull() & (flag != 0), null_double()).otherwise(cols[g])
    for n in list(cols):
        if re.fullmatch(r"SWC_4_[0-9]+_1", n):
            cols[n] = cols[n] * 100.0
    if "WTD_4_1_1" in cols:
        cols["WTD_4_1_1"] = cols["WTD_4_1_1"] * 0.01 - 0.6
    cols["WS_6_1_1"] = get(WIND_VECTOR[0])
    cols["WD_6_1_1"] = get(WIND_VECTOR[1])
    return cols


def average_replicates(cols: dict[str, Column]) -> dict[str, Column]:
    """The sensors with the mean of each quantity's replicates under its bare symbol."""
    cols = dict(cols)
    for sym in REPLICATE_SYMBOLS:
        members = replicate_members(sym, [n for n in cols if n != sym])
        cols[sym] = mean_of_present([cols[m] for m in members])
    return cols


def derive_logger_variables(wide: DataFrame, names: list[str], canonical: list[str]) -> DataFrame:
    """The canonical variables of a wide table, with replicates averaged."""
    cols = average_replicates(sensor_columns(names))
    mark = F.col(_MARK)
    values = [F.when(mark.isNotNull(), cols.get(v, null_double())).alias(v) for v in canonical]
    return wide.select("station", WIDE_TS, *values, mark.alias(_MARK))


def mean_of_present(values: list[Column]) -> Column:
    """Row-wise mean of the non-null columns; null when none is present."""
    if not values:
        return null_double()
    present = F.filter(F.array(*values), lambda x: x.isNotNull())
    total = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(present) > 0, total / F.size(present)).otherwise(null_double())


def pad_station_grid(wide: DataFrame, mark: str | None = None) -> DataFrame:
    """Every half-hour between each station's first and last row, joined to the wide rows."""
    rows = wide if mark is None else wide.filter(F.col(mark).isNotNull())
    bounds = rows.groupBy("station").agg(F.min(WIDE_TS).alias("_first"), F.max(WIDE_TS).alias("_last"))
    grid = grid_points(bounds, ["station"], "_first", "_last", HALF_HOUR, WIDE_TS)
    return grid.join(wide.hint("merge"), ["station", WIDE_TS], "left")


def to_level(wide: DataFrame, variables: list[str]) -> DataFrame:
    """Long level rows ``station, variable, ts, value, qc`` (qc 1 where the value is null)."""
    cells = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(f"`{v}`").cast("double").alias("value")) for v in variables])
    long = wide.select("station", F.col(WIDE_TS).alias("ts"), F.inline(cells))
    return long.select(
        "station", "variable", "ts", "value", F.when(F.col("value").isNull(), 1).otherwise(0).alias("qc")
    )


def station_means(lines: DataFrame) -> tuple[DataFrame, list[str]]:
    """Half-hour means of every logger column under its standard name, and all these names."""
    values, layouts = half_hour_values(lines)
    raw = layouts.select(F.explode("names").alias("n")).distinct().collect()
    names = sorted({strip_first_avg_py(r.n) for r in raw if r.n not in ("TIMESTAMP", "RECORD")})
    return _half_hour_means(values).withColumn("variable", strip_first_avg(F.col("variable"))), names


def level0_of_means(means: DataFrame, names: list[str], canonical: list[str]) -> DataFrame:
    """Join, derive, pad and code the half-hour means of ``station_means``."""
    # The wide rows feed both the grid bounds and the grid join: materialise them once.
    derived = cut_lineage(derive_logger_variables(joined_tables(means, names), names, canonical))
    return to_level(pad_station_grid(derived, _MARK), canonical)


def logger_level0(lines: DataFrame, canonical: list[str]) -> DataFrame:
    """Half-hourly level 0 of every station from raw logger lines."""
    return level0_of_means(*station_means(lines), canonical)


def logger_sources(variable: str, names: Iterable[str]) -> list[str]:
    """The logger columns among ``names`` that a level 0 variable is made from."""
    derived = {"RN_5_1_1": list(RADIATION_TERMS), "WS_6_1_1": [WIND_VECTOR[0]], "WD_6_1_1": [WIND_VECTOR[1]]}
    if variable in REPLICATE_SYMBOLS:
        return replicate_members(variable, names)
    return [n for n in derived.get(variable, [variable]) if n in names]


def sensor_limits(names: Iterable[str], rules: Iterable[Row]) -> dict[str, tuple[float, float]]:
    """``(lo, hi)`` of each sensor: those of its own name, else those of its bare symbol."""
    known = {r.variable: (r.lo, r.hi) for r in rules}
    found = {n: known.get(n) or known.get(re.sub(r"(_[0-9]+){3}$", "", n)) for n in names}
    return {n: limits for n, limits in found.items() if limits}


def validated_level0(lines: DataFrame, sonic: DataFrame, bounds: DataFrame, canonical: list[str], sonic_until: str) -> DataFrame:
    """Stricter level 0: single sensors are checked before their replicates are averaged.

    Only half-hours with records in every logger table count. Until ``sonic_until`` the wind of
    the mast is replaced by ``sonic`` (``station, ts, wind_speed, wind_dir``). Sensor values
    outside the report limits become null, and the means of what is left are not checked again.
    Precipitation is the mean minute times 30.
    """
    means, names = station_means(lines)
    means = cut_lineage(means)
    tables = F.count_distinct(F.when(F.col("logger_table").isin(LOGGER_TABLE_ORDER), F.col("logger_table")))
    complete = means.groupBy("station", F.col("ts").alias(WIDE_TS)).agg(tables.alias("n")).filter(F.col("n") == len(LOGGER_TABLE_ORDER))
    wide = joined_tables(means, names).join(complete.drop("n"), ["station", WIDE_TS], "left_semi")
    wide = wide.join(sonic.withColumnRenamed("ts", WIDE_TS), ["station", WIDE_TS], "left")

    cols = sensor_columns(names)
    cols["P_12_1_1"] = (F.col("P_12_1_1_Tot") if "P_12_1_1_Tot" in names else cols.get("P_12_1_1", null_double())) * 30
    early = F.col(WIDE_TS) < F.to_timestamp(F.lit(sonic_until))
    for sensor, backup in (("WS_6_1_1", "wind_speed"), ("WD_6_1_1", "wind_dir")):
        cols[sensor] = F.when(early, F.col(backup)).otherwise(cols[sensor])
    # Sensors, checks and means each refer to columns of the step before, which keeps the expressions short.
    sensors = wide.select("station", WIDE_TS, *[c.alias(n) for n, c in cols.items()])
    limits = sensor_limits(cols, bounds_rules(bounds, "report").collect())
    cols = {n: F.col(f"`{n}`") for n in cols}
    inside = {n: F.when(c.between(*limits[n]), c) if n in limits else c for n, c in cols.items()}
    sensors = cut_lineage(sensors.select("station", WIDE_TS, *[c.alias(n) for n, c in inside.items()]))
    cols = average_replicates(cols)
    checked = cut_lineage(sensors.select("station", WIDE_TS, *[cols.get(v, null_double()).alias(v) for v in canonical]))
    return to_level(pad_station_grid(checked), canonical)


def archive_level0(archive_lines: DataFrame, archive_columns: DataFrame, canonical: list[str]) -> DataFrame:
    """Half-hourly level 0 of every station from yearly archive files, units converted."""
    from metqc.sources.archive import archive_wide

    wide = archive_wide(archive_lines, archive_columns, canonical, convert_units=True)
    on_grid = wide.filter(F.pmod(F.unix_seconds(WIDE_TS), F.lit(HALF_HOUR)) == 0)
    return to_level(pad_station_grid(on_grid), canonical)
