"""Level 1: range-checked, coded and gap-filled levels, and merging of levels.

``level1``: pipeline range check, first codes, then the ``level1`` fill plan (night zero for
light variables, the time smoother for most, constant zero for snow).
``cascade``: the archive's ordered plan of reanalysis, covariate and time fills, where earlier
fills feed later steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metqc.operators.fill import FillContext, apply_plan
from metqc.operators.qc import init_qc, range_check
from metqc.profile import fill_steps
from metqc.sources.reanalysis import read_reanalysis, station_series, upsample_hold


def coded_level(level0: DataFrame, bounds: DataFrame) -> DataFrame:
    """Range-checked level with first codes and the automatic validator."""
    return init_qc(range_check(level0.select("station", "variable", "ts", "value"), bounds, "pipeline"))


def level1(level0: DataFrame, bounds: DataFrame, fill_plan: DataFrame, stations: DataFrame, plan: str = "level1") -> DataFrame:
    """Range check, code and fill a level by a plan; output ``station, variable, ts, value, qc, validator``."""
    coded = coded_level(level0, bounds)
    ctx = FillContext(stations=stations)
    return apply_plan(coded, fill_steps(fill_plan, plan), ctx)


def station_reanalysis(reanalysis: DataFrame, names: DataFrame, stations: DataFrame) -> DataFrame:
    """Half-hourly reanalysis of every station's grid cell, in station variable names."""
    return station_series(upsample_hold(read_reanalysis(reanalysis, names)), stations)


def cascade(
    level0: DataFrame,
    bounds: DataFrame,
    fill_plan: DataFrame,
    stations: DataFrame,
    reanalysis: DataFrame,
    names: DataFrame,
    plan: str = "cascade",
) -> DataFrame:
    """Range check and code, then run the ordered cascade where filled variables feed later steps."""
    coded = coded_level(level0, bounds)
    ctx = FillContext(stations=stations, reanalysis=station_reanalysis(reanalysis, names, stations))
    return apply_plan(coded, fill_steps(fill_plan, plan), ctx)


def merge_levels(older: DataFrame, newer: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Full outer merge on ``(station, variable, ts)``: value and codes move together.

    The newer row wins when its value is non-null; else the older row if there is one; else the
    newer row. ``side`` names the level the row came from.
    """
    carry = carry if carry is not None else [c for c in newer.columns if c not in ("station", "variable", "ts")]
    keys = ["station", "variable", "ts"]
    o = older.select(*keys, F.struct(*[F.col(c) for c in carry]).alias("_o"))
    n = newer.select(*keys, F.struct(*[F.col(c) for c in carry]).alias("_n"))
    j = o.join(n, keys, "full")
    use_new = F.col("_n").isNotNull() & (F.col("_n")["value"].isNotNull() | F.col("_o").isNull())
    return j.select(
        *keys,
        *[F.when(use_new, F.col("_n")[c]).otherwise(F.col("_o")[c]).alias(c) for c in carry],
        F.when(use_new, F.lit("newer")).otherwise(F.lit("older")).alias("side"),
    )
