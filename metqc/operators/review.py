"""Reviewers' picks applied to level 1: each picked cell is filled by the method of its pick.

All methods read level 1 as it is, never each other's results. Curves and lines are fitted only
for the series that some pick needs them for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metqc.functions.solar import is_daylight
from metqc.operators import smooth
from metqc.operators.fill import KEYS, line_fit
from metqc.operators.timeseries import HALF_HOUR, grid_points
from metqc.profile import QC_CODE, FillStep
from metqc.session import broadcast_if_small, cut_lineage

METHODS = ["missing", "zero", "nightzero", "time", "regn"]


def covered_cells(picks: DataFrame, methods: Sequence[str]) -> DataFrame:
    """Every half-hour inside the closed range of every pick with one of ``methods``."""
    first = F.timestamp_seconds(F.ceil(F.unix_micros("ts_from") / (HALF_HOUR * 1_000_000)) * HALF_HOUR)
    p = picks.filter(F.col("method").isin(*methods)).withColumn("ts_from", first).filter("ts_from <= ts_to")
    keys = ["pick_id", "station", "variable", "method", "reviewer", "picked_at"]
    return grid_points(p.select(*keys, "ts_from", "ts_to"), keys, "ts_from", "ts_to", HALF_HOUR)


def picked_cells(picks: DataFrame, methods: Sequence[str]) -> DataFrame:
    """The covered half-hours, the latest pick winning where picks overlap."""
    pick = F.struct("picked_at", "pick_id", "method", "reviewer")
    best = covered_cells(picks, methods).groupBy(*KEYS).agg(F.max(pick).alias("_p"))
    return best.select(*KEYS, *[F.col("_p")[c].alias(c) for c in ("pick_id", "method", "reviewer")])


def idle_picks(level1: DataFrame, picks: DataFrame) -> DataFrame:
    """Picks that cover no cell: mistyped variables, unknown methods or times outside the record."""
    used = covered_cells(picks, METHODS).join(level1.select(*KEYS), KEYS, "left_semi").select("pick_id").distinct()
    return picks.join(used, "pick_id", "left_anti")


def _smoothed(marked: DataFrame, smoother: Sequence[FillStep]) -> DataFrame:
    """Coefficients of the level-1 smoother for each series with a ``time`` pick."""
    spark = marked.sparkSession
    sizes = F.broadcast(spark.createDataFrame([(s.variable, s.k) for s in smoother], "variable string, _size int"))
    wanted = marked.filter(F.col("method") == "time").select("station", "variable").distinct()
    # Level 1 was fitted to what it did not fill by the curve itself.
    known = marked.filter(F.col("value").isNotNull() & (F.col("qc") != QC_CODE["time"]))
    fitted_to = known.join(sizes, "variable").join(wanted, ["station", "variable"], "left_semi")
    coefs = smooth.fit(fitted_to.select("station", "variable", "ts", "value", "_size"), ["station", "variable"], F.col("_size"))
    return cut_lineage(coefs)


def _from_covariates(marked: DataFrame, links: Sequence[FillStep]) -> DataFrame:
    """Predictions ``station, variable, ts, _line`` for the cells with a ``regn`` pick."""
    spark = marked.sparkSession
    rows = [(s.variable, s.covariate, bool(s.fit)) for s in links]
    link = F.broadcast(spark.createDataFrame(rows, "variable string, covariate string, fit boolean"))
    wanted = marked.filter(F.col("method") == "regn").select("station", "variable").distinct()
    target = marked.join(wanted, ["station", "variable"], "left_semi").join(link, "variable")
    covariate = marked.select("station", F.col("variable").alias("covariate"), "ts", F.col("value").alias("_x"))
    pairs = cut_lineage(target.join(covariate, ["station", "covariate", "ts"]).select(*KEYS, "value", "_x", "fit", "method", "pick_id"))
    lines = line_fit(pairs.filter(F.col("fit") & F.col("pick_id").isNull() & F.col("value").isNotNull() & F.col("_x").isNotNull()), ["station", "variable"])
    fitted = pairs.filter(F.col("method") == "regn").join(lines, ["station", "variable"], "left")
    return fitted.select(*KEYS, F.when(F.col("fit"), F.col("_a") + F.col("_b") * F.col("_x")).otherwise(F.col("_x")).alias("_line"))


def apply_picks(level1: DataFrame, picks: DataFrame, stations: DataFrame, smoother: Sequence[FillStep], links: Sequence[FillStep]) -> DataFrame:
    """Level 2: every cell of ``level1``, those with a pick changed by its method, and ``pick_id``.

    ``missing`` codes the cell missing and keeps its value, ``zero`` and ``nightzero`` set zero,
    ``time`` predicts from the curve of ``smoother`` and ``regn`` from the covariate of ``links``,
    whose lines are fitted on cells without a pick. Without a prediction, or by day for
    ``nightzero``, value and code stay. The reviewer becomes the validator in any case.
    """
    marked = cut_lineage(level1.join(picked_cells(picks, METHODS), KEYS, "left"))
    places = broadcast_if_small(stations.select("station", "lat", "lon"))
    j = marked.join(places, "station", "left")
    j = j.join(_smoothed(marked, smoother), ["station", "variable"], "left").join(_from_covariates(marked, links), KEYS, "left")
    method = F.col("method")
    night = (method == "nightzero") & ~is_daylight(F.col("ts"), F.col("lat"), F.col("lon"))
    j = smooth.with_prediction(j, "_curve", method == "time")
    value = F.when((method == "zero") | night, F.lit(0.0)).when(method == "time", F.col("_curve")).when(method == "regn", F.col("_line"))
    code = F.when(method == "nightzero", QC_CODE["nightzero"]).when(method == "zero", QC_CODE["zero"]).when(method == "time", QC_CODE["time"]).otherwise(QC_CODE["regn"])
    return j.withColumn("_new", value).select(
        *KEYS,
        F.coalesce("_new", "value").alias("value"),
        F.when(method == "missing", QC_CODE["missing"]).when(F.col("_new").isNotNull(), code).otherwise(F.col("qc")).alias("qc"),
        F.coalesce("reviewer", "validator").alias("validator"),
        "pick_id",
    )
