"""Level jobs: raw inputs to level 0, level 0 to level 1, cascades, merges and level stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metqc.operators.fill import FillContext, apply_plan, fill_stage
from metqc.operators.qc import init_qc, range_check
from metqc.plans import level0 as l0
from metqc.plans import level1 as l1
from metqc.profile import FillStep, canonical_variables, fill_steps
from metqc.session import cut_lineage, work_path
from metqc.sinks.level_store import read_level, write_level
from metqc.sources.logger import rejected_lines
from metqc.tables import Tables

LEVEL0_COLUMNS = ["station", "variable", "ts", "value", "qc"]


def build_logger_level0(t: Tables) -> DataFrame:
    return l0.logger_level0(t.logger_lines, canonical_variables(t.fill_plan))


def build_archive_level0(t: Tables) -> DataFrame:
    return l0.archive_level0(t.archive_lines, t.archive_columns, canonical_variables(t.fill_plan))


def stored_logger_level0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level 0 from logger files, written to a level store (station/year) and read back.

    Rejected lines go to a quarantine table beside the store.
    """
    t = Tables(spark, data_dir)
    out = work_path(spark, "level0")
    rejected_lines(t.logger_lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    write_level(build_logger_level0(t), f"{out}/level0")
    return read_level(spark, f"{out}/level0").select(*LEVEL0_COLUMNS)


def logger_to_level0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw logger files of every station to the half-hourly level 0 of the canonical variables."""
    return stored_logger_level0(spark, data_dir)


def archive_to_level0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly archive CSVs to the same half-hourly level 0, units converted, stored by station/year."""
    t = Tables(spark, data_dir)
    out = work_path(spark, "archive-level0")
    write_level(build_archive_level0(t), out)
    return read_level(spark, out).select(*LEVEL0_COLUMNS)


def _level1_from(spark: SparkSession, t: Tables, level0: DataFrame) -> DataFrame:
    return l1.level1(level0, t.bounds, t.fill_plan, t.stations)


def level0_to_level1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range check and fill level 0 by the level-1 plan for all stations; stored by station/year."""
    t = Tables(spark, data_dir)
    lvl1 = _level1_from(spark, t, stored_logger_level0(spark, data_dir))
    out = work_path(spark, "level1")
    write_level(lvl1, out)
    return read_level(spark, out).select("station", "variable", "ts", "value", "qc", "validator")


def covariate_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the archive record by the ordered cascade of reanalysis, covariate and time fills."""
    t = Tables(spark, data_dir)
    return l1.cascade(
        build_archive_level0(t), t.bounds, t.fill_plan, t.stations, t.reanalysis, t.reanalysis_names
    ).select("station", "variable", "ts", "value", "qc", "validator")


def range_check_level0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level 0 with values outside the pipeline bounds blanked (humidity clamped near saturation)."""
    t = Tables(spark, data_dir)
    return range_check(build_logger_level0(t).select("station", "variable", "ts", "value"), t.bounds)


def coded_level0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-checked level 0 with first quality codes and the automatic validator."""
    t = Tables(spark, data_dir)
    return l1.coded_level(build_logger_level0(t), t.bounds)


def _one_step(spark: SparkSession, data_dir: str, step: FillStep, ctx: FillContext | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    coded = l1.coded_level(build_logger_level0(t), t.bounds)
    return fill_stage(coded, [step], ctx)


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snow depth: cells not observed become 0 with the constant-zero code."""
    out = _one_step(spark, data_dir, FillStep(1, "D_SNOW", "zero", None, None, None, (0,)))
    return out.filter(F.col("variable") == "D_SNOW").select("station", "ts", "value", "qc", "validator")


def fill_night_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Light variables: unobserved night-time cells become 0 with the night-zero code."""
    t = Tables(spark, data_dir)
    steps = [s for s in fill_steps(t.fill_plan, "level1") if s.method == "nightzero"]
    coded = l1.coded_level(build_logger_level0(t), t.bounds)
    out = fill_stage(coded, steps, FillContext(stations=t.stations))
    names = [s.variable for s in steps]
    return out.filter(F.col("variable").isin(names)).select("station", "variable", "ts", "value", "qc")


LIGHT_VARIABLES = ["SW_IN", "SW_OUT", "PPFD_IN_4_1_1", "PPFD_OUT", "PPFD_DIF", "RG_4_1_0"]


def fill_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Light variables of level 0: negative values raised to 0 with the non-negative code."""
    t = Tables(spark, data_dir)
    lvl0 = build_logger_level0(t).filter(F.col("variable").isin(LIGHT_VARIABLES))
    steps = [FillStep(i, v, "noneg", None, None, None, ()) for i, v in enumerate(LIGHT_VARIABLES)]
    return fill_stage(lvl0, steps).select("station", "variable", "ts", "value", "qc")


def fill_time_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every variable: unobserved cells from the time-plus-daily-cycle smoother (k = 20)."""
    t = Tables(spark, data_dir)
    # The curves are fitted and then evaluated: both read the coded level.
    coded = cut_lineage(l1.coded_level(build_logger_level0(t), t.bounds))
    steps = [FillStep(i, v, "time", None, None, 20, (0,)) for i, v in enumerate(canonical_variables(t.fill_plan))]
    return fill_stage(coded, steps).select("station", "variable", "ts", "value", "qc")


def fill_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing long-wave from a line fitted on incoming long-wave."""
    out = _one_step(spark, data_dir, FillStep(1, "LW_OUT", "regn", "LW_IN", True, None, (0,)))
    return out.filter(F.col("variable") == "LW_OUT").select("station", "ts", "value", "qc")


def fill_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean soil temperature copied from the first probe where it is missing."""
    out = _one_step(spark, data_dir, FillStep(1, "TS", "regn", "TS_4_1_1", False, None, (0,)))
    return out.filter(F.col("variable") == "TS").select("station", "ts", "value", "qc")


def fill_reanalysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air temperature from reanalysis through a line fitted on overlapping observations."""
    t = Tables(spark, data_dir)
    ctx = FillContext(reanalysis=l1.station_reanalysis(t.reanalysis, t.reanalysis_names, t.stations))
    out = _one_step(spark, data_dir, FillStep(1, "TA_4_1_1", "era5", "TA_4_1_1", True, None, (0,)), ctx)
    return out.filter(F.col("variable") == "TA_4_1_1").select("station", "ts", "value", "qc")


def merge_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive level 0 (older) merged with logger level 0 (newer), newer non-missing cells winning."""
    t = Tables(spark, data_dir)
    return l1.merge_levels(build_archive_level0(t), build_logger_level0(t), ["value", "qc"])


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One level-1 history per station from archive and logger records, newer data winning.

    Writes the merged level partitioned by station and year and the yearly data and QC files.
    """
    from metqc.sinks.csv_export import export_yearly

    t = Tables(spark, data_dir)
    older = _level1_from(spark, t, cut_lineage(build_archive_level0(t)))
    newer = _level1_from(spark, t, stored_logger_level0(spark, data_dir))
    merged = l1.merge_levels(older, newer, ["value", "qc", "validator"]).drop("side")
    out = work_path(spark, "history")
    write_level(merged, f"{out}/level1")
    stored = read_level(spark, f"{out}/level1").select("station", "variable", "ts", "value", "qc", "validator")
    export_yearly(stored, f"{out}/yearly", "level1")
    return stored


def apply_plan_job(level: DataFrame, steps: list[FillStep], ctx: FillContext) -> DataFrame:
    return apply_plan(level, steps, ctx)


def init_qc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-checked level 0 with first codes (1 missing, 0 observed) and validator 'auto'."""
    t = Tables(spark, data_dir)
    return init_qc(range_check(build_logger_level0(t).select("station", "variable", "ts", "value"), t.bounds))
