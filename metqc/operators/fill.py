"""Gap-filling of long coded levels ``(station, variable, ts, value, qc, validator)``.

A fill step names a variable, a method and the codes it keeps. A cell is *selected* when its
code is not kept; selected cells get the method's prediction and code, all other cells never
change. A selected cell without a prediction keeps its value and code.

Steps that touch different variables and read no variable changed earlier in the same stage
run together in one pass over the level, so a plan of dozens of steps costs a handful of
passes. Stages are checkpointed to keep the plan short.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metqc.functions.solar import is_daylight
from metqc.operators import smooth
from metqc.profile import QC_CODE, FillStep
from metqc.session import broadcast_if_small, cut_lineage

KEYS = ["station", "variable", "ts"]
N_MIN = 10

STEP_SCHEMA = T.StructType(
    [
        T.StructField("variable", T.StringType()),
        T.StructField("_method", T.StringType()),
        T.StructField("_covariate", T.StringType()),
        T.StructField("_fit", T.BooleanType()),
        T.StructField("_kmax", T.IntegerType()),
        T.StructField("_keep", T.ArrayType(T.IntegerType())),
    ]
)


@dataclass
class FillContext:
    """Inputs some methods need: station positions (night zero) and reanalysis (era5).

    ``stations``: ``station, lat, lon``. ``reanalysis``: ``station, variable, ts, value`` on the
    level's grid, already mapped to station variables.
    """

    stations: DataFrame | None = None
    reanalysis: DataFrame | None = None


def plan_stages(steps: Sequence[FillStep]) -> list[list[FillStep]]:
    """Split ordered steps into stages of independent steps, keeping every dependency's order."""
    stages: list[list[FillStep]] = []
    current: list[FillStep] = []
    written: set[str] = set()
    for s in steps:
        reads = {s.variable} | ({s.covariate} if s.method == "regn" and s.covariate else set())
        if reads & written:
            stages.append(current)
            current, written = [], set()
        current.append(s)
        written.add(s.variable)
    if current:
        stages.append(current)
    return stages


def _spec(spark: SparkSession, steps: Sequence[FillStep]) -> DataFrame:
    rows = [(s.variable, s.method, s.covariate, s.fit, s.k, list(s.keep)) for s in steps]
    return F.broadcast(spark.createDataFrame(rows, STEP_SCHEMA))


def selected() -> Column:
    """A cell is selected by the step of its variable when its code is not kept."""
    return F.col("_method").isNotNull() & ~F.coalesce(F.array_contains(F.col("_keep"), F.col("qc")), F.lit(False))


def line_fit(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Least-squares line ``_a + _b * _x`` of ``value`` per series, with more than 10 pairs and varying ``_x``."""
    return (
        pairs.groupBy(*keys)
        .agg(
            F.regr_count("value", "_x").alias("_np"),
            F.regr_sxx("value", "_x").alias("_sxx"),
            F.regr_slope("value", "_x").alias("_b"),
            F.regr_intercept("value", "_x").alias("_a"),
        )
        .filter((F.col("_np") > N_MIN) & (F.col("_sxx") > 0))
        .select(*keys, "_a", "_b")
    )


def fill_stage(level: DataFrame, steps: Sequence[FillStep], ctx: FillContext | None = None) -> DataFrame:
    """Apply one stage of independent steps to the level in a single pass."""
    ctx = ctx or FillContext()
    spark = level.sparkSession
    cols = level.columns
    methods = {s.method for s in steps}
    j = level.join(_spec(spark, steps), "variable", "left")
    pred = F.lit(None).cast("double")
    code = F.lit(None).cast("int")

    if "nightzero" in methods:
        if ctx.stations is None:
            raise ValueError("night-zero filling needs station positions")
        pos = broadcast_if_small(ctx.stations.select("station", F.col("lat").alias("_lat"), F.col("lon").alias("_lon")))
        j = j.join(pos, "station", "left")
        night = ~is_daylight(F.col("ts"), F.col("_lat"), F.col("_lon"))
        j = j.withColumn("_night", F.when((F.col("_method") == "nightzero") & selected(), night))
        pred = F.when(F.col("_night"), F.lit(0.0)).otherwise(pred)
        code = F.when(F.col("_night"), F.lit(QC_CODE["nightzero"])).otherwise(code)
    if "zero" in methods:
        is_m = F.col("_method") == "zero"
        pred = F.when(is_m, F.lit(0.0)).otherwise(pred)
        code = F.when(is_m, F.lit(QC_CODE["zero"])).otherwise(code)
    if "noneg" in methods:
        is_m = (F.col("_method") == "noneg") & (F.col("value") < 0)
        pred = F.when(is_m, F.lit(0.0)).otherwise(pred)
        code = F.when(is_m, F.lit(QC_CODE["noneg"])).otherwise(code)
    if methods & {"regn", "era5"}:
        covs = []
        regn = [s for s in steps if s.method == "regn"]
        if regn:
            links = spark.createDataFrame(
                [(s.variable, s.covariate) for s in regn], "target string, covariate string"
            )
            covs.append(
                level.join(F.broadcast(links), level["variable"] == links["covariate"])
                .select("station", F.col("target").alias("variable"), "ts", F.col("value").alias("_x"))
            )
        era5 = [s for s in steps if s.method == "era5"]
        if era5:
            if ctx.reanalysis is None:
                raise ValueError("reanalysis filling needs a reanalysis series")
            names = [s.variable for s in era5]
            covs.append(
                ctx.reanalysis.filter(F.col("variable").isin(names)).select(
                    "station", "variable", "ts", F.col("value").alias("_x")
                )
            )
        cov = covs[0] if len(covs) == 1 else covs[0].unionByName(covs[1])
        # The files of a series are far smaller than its half-hours, which must not be broadcast.
        j = j.join(cov.hint("merge"), KEYS, "left")
        pairs = j.filter(F.col("_method").isin("regn", "era5") & F.col("_fit") & ~selected())
        lines = line_fit(pairs.filter(F.col("value").isNotNull() & F.col("_x").isNotNull()), ["station", "variable"])
        j = j.join(broadcast_if_small(cut_lineage(lines)), ["station", "variable"], "left")
        for m in ("regn", "era5"):
            if m not in methods:
                continue
            is_m = (F.col("_method") == m) & F.col("_x").isNotNull()
            fitted = F.when(F.col("_fit"), F.col("_a") + F.col("_b") * F.col("_x")).otherwise(F.col("_x"))
            pred = F.when(is_m & fitted.isNotNull(), fitted).otherwise(pred)
            code = F.when(is_m & fitted.isNotNull(), F.lit(QC_CODE[m])).otherwise(code)
    if "time" in methods:
        names = [s.variable for s in steps if s.method == "time"]
        obs = j.filter(F.col("variable").isin(names) & F.col("value").isNotNull()).select(
            "station", "variable", "ts", "value", "_kmax"
        )
        coefs = smooth.fit(obs, ["station", "variable"], F.col("_kmax"))
        j = j.join(broadcast_if_small(cut_lineage(coefs)), ["station", "variable"], "left")
        is_m = (F.col("_method") == "time") & F.col("coefs").isNotNull()
        j = smooth.with_prediction(j, "_curve", is_m & selected())
        pred = F.when(is_m, F.col("_curve")).otherwise(pred)
        code = F.when(is_m, F.lit(QC_CODE["time"])).otherwise(code)

    # Worked out once a cell, and then used for both its value and its code.
    j = j.withColumns({"_pred": F.when(selected(), pred), "_code": code})
    do = F.col("_pred").isNotNull()
    return j.select(
        *[
            F.when(do, F.col("_pred")).otherwise(F.col("value")).alias("value")
            if c == "value"
            else F.when(do, F.col("_code")).otherwise(F.col("qc")).alias("qc")
            if c == "qc"
            else F.col(c)
            for c in cols
        ]
    )


def apply_plan(
    level: DataFrame,
    steps: Sequence[FillStep],
    ctx: FillContext | None = None,
    checkpoint_between: bool = True,
) -> DataFrame:
    """Run fill steps in order, one pass per stage of independent steps."""
    stages = plan_stages(steps)
    out = level
    for i, stage in enumerate(stages):
        out = fill_stage(out, stage, ctx)
        if checkpoint_between and i < len(stages) - 1:
            out = cut_lineage(out)
    return out
