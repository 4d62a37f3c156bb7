"""Report jobs: subsets, calendars, summaries, comparisons with reanalysis and fill skill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metqc.functions.solar import is_daylight
from metqc.jobs.levels import build_logger_level0
from metqc.operators.fill import FillContext, apply_plan, fill_stage
from metqc.operators.review import picked_cells
from metqc.operators.smooth import holdout_scores
from metqc.operators.timeseries import bin_start
from metqc.plans import level1 as l1
from metqc.profile import QC_LABELS, FillStep, canonical_variables, fill_steps
from metqc.session import broadcast_if_small, cut_lineage, work_path
from metqc.sinks.level_store import read_level, write_level
from metqc.sources import flux as flux_src
from metqc.sources import reanalysis as rean_src
from metqc.tables import Tables

WEEK = 7 * 86400
MONDAY_OFFSET = 4 * 86400  # the epoch is a Thursday; weeks start on Monday


def _ts(value: str) -> Column:
    return F.to_timestamp(F.lit(value))


def subset_by_date(spark: SparkSession, data_dir: str, start: str = "2023-12-31 00:00:00", end: str = "2024-01-02 00:00:00") -> DataFrame:
    """Level-0 rows inside the closed range ``[start, end]``, values and codes together."""
    lvl = build_logger_level0(Tables(spark, data_dir))
    return lvl.filter(F.col("ts").between(_ts(start), _ts(end)))


def trailing_days(spark: SparkSession, data_dir: str, as_of: str = "2024-01-01", n_days: int = 7) -> DataFrame:
    """Level-0 rows of the ``n_days`` up to the end of ``as_of``, both midnights included."""
    lvl = build_logger_level0(Tables(spark, data_dir))
    end = F.to_timestamp(F.date_add(F.to_date(F.lit(as_of)), 1))
    start = end - F.make_dt_interval(F.lit(n_days))
    return lvl.filter(F.col("ts").between(start, end))


def substitute_period(spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """Mast wind replaced by the sonic's before ``cutoff``: speed from wind_speed, direction from wind_dir."""
    t = Tables(spark, data_dir)
    lvl = build_logger_level0(t).filter(F.col("variable").isin("WS_6_1_1", "WD_6_1_1"))
    flux = flux_src.latest_flux(flux_src.read_flux_summaries(t.flux_lines)).select(
        "station", "ts", "wind_speed", "wind_dir"
    )
    j = lvl.join(flux, ["station", "ts"], "left")
    backup = F.when(F.col("variable") == "WS_6_1_1", F.col("wind_speed")).otherwise(F.col("wind_dir"))
    return j.select(
        "station", "variable", "ts", F.when(F.col("ts") < _ts(cutoff), backup).otherwise(F.col("value")).alias("value")
    )


def daylight_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day or night of every station half-hour of level 0, from the sun's position."""
    t = Tables(spark, data_dir)
    rows = build_logger_level0(t).select("station", "ts").distinct()
    pos = broadcast_if_small(t.stations.select("station", "lat", "lon"))
    return rows.join(pos, "station").select("station", "ts", is_daylight(F.col("ts"), F.col("lat"), F.col("lon")).alias("daylight"))


def _level1(spark: SparkSession, t: Tables) -> DataFrame:
    return l1.level1(cut_lineage(build_logger_level0(t)), t.bounds, t.fill_plan, t.stations)


def calendar_week(d: Column) -> Column:
    """ISO week, with week 1 in December as 53 and weeks 52/53 in January as 0."""
    w = F.weekofyear(d)
    m = F.month(d)
    return F.when((m == 12) & (w == 1), 53).when((m == 1) & (w >= 52), 0).otherwise(w)


def calendar_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level-1 rows per station, day and validator with the calendar fields."""
    lvl = _level1(spark, Tables(spark, data_dir))
    g = lvl.groupBy("station", F.to_date("ts").alias("date"), "validator").agg(F.count("*").alias("n"))
    return g.select(
        "station",
        "date",
        "validator",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        ((F.dayofweek("date") + 5) % 7 + 1).alias("weekday"),
        calendar_week(F.col("date")).alias("week"),
        "n",
    )


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time span, exact quartiles, mean, extremes and missing count of every level-0 series."""
    lvl = build_logger_level0(Tables(spark, data_dir))
    return lvl.groupBy("station", "variable").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("value").alias("min"),
        F.percentile("value", 0.25).alias("q1"),
        F.percentile("value", 0.5).alias("median"),
        F.avg("value").alias("mean"),
        F.percentile("value", 0.75).alias("q3"),
        F.max("value").alias("max"),
        F.count_if(F.col("value").isNull()).alias("n_missing"),
    )


def approx_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles (rank error <= 1/1000) and distinct counts (rsd 2%) per series."""
    lvl = build_logger_level0(Tables(spark, data_dir))
    g = lvl.groupBy("station", "variable").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], 10000).alias("_q"),
        F.when(F.count("value") > 0, F.approx_count_distinct("value", 0.02)).alias("distinct"),
    )
    return g.select("station", "variable", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "distinct")


def qc_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells per quality code after filling, with missing counts before and after."""
    t = Tables(spark, data_dir)
    coded = cut_lineage(l1.coded_level(build_logger_level0(t), t.bounds))
    lvl = apply_plan(coded, fill_steps(t.fill_plan, "level1"), FillContext(stations=t.stations))
    before = coded.groupBy("station", "variable").agg(F.count_if(F.col("qc") == 1).alias("missing_before"))
    counts = lvl.groupBy("station", "variable", "qc").agg(F.count("*").alias("n"), F.count_if(F.col("value").isNull()).alias("_null"))
    labels = spark.createDataFrame(list(QC_LABELS.items()), "qc int, label string")
    after = F.sum("_null").over(Window.partitionBy("station", "variable"))
    return (
        counts.withColumn("missing_after", after)
        .join(F.broadcast(labels), "qc", "left")
        .join(before, ["station", "variable"], "left")
        .select("station", "variable", "qc", "label", "n", "missing_before", "missing_after")
    )


def _wide_pair(lvl: DataFrame, a: str, b: str) -> DataFrame:
    return lvl.filter(F.col("variable").isin(a, b)).groupBy("station", "ts").agg(
        F.first(F.when(F.col("variable") == a, F.col("value")), ignorenulls=True).alias("_a"),
        F.first(F.when(F.col("variable") == b, F.col("value")), ignorenulls=True).alias("_b"),
    )


def wind_rose(spark: SparkSession, data_dir: str, sector_deg: int = 30, class_ms: float = 2.0) -> DataFrame:
    """Frequency of wind by direction sector and speed class per station, calms apart."""
    lvl = build_logger_level0(Tables(spark, data_dir))
    w = _wide_pair(lvl, "WS_6_1_1", "WD_6_1_1").filter(F.col("_a").isNotNull() & F.col("_b").isNotNull())
    n_sectors = 360 // sector_deg
    calm = F.col("_a") == 0
    sector = (F.pmod(F.floor((F.pmod(F.col("_b"), F.lit(360.0)) + sector_deg / 2) / sector_deg), F.lit(n_sectors)) * sector_deg).cast("int")
    g = w.groupBy(
        "station",
        F.when(calm, F.lit(None).cast("int")).otherwise(sector).alias("sector"),
        F.when(calm, F.lit(None).cast("int")).otherwise(F.floor(F.col("_a") / class_ms).cast("int")).alias("speed_class"),
    ).agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy("station"))
    return g.withColumn("share", F.col("n") / total)


def _station_reanalysis_hours(t: Tables) -> DataFrame:
    hours = rean_src.latest_hours(rean_src.read_reanalysis(t.reanalysis, t.reanalysis_names))
    cells = broadcast_if_small(t.stations.select("station", "grid_cell"))
    return hours.join(cells, "grid_cell").select("station", "variable", "time", "value")


def compare_reanalysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly means of observations and of the matching reanalysis, clipped to the observed span."""
    t = Tables(spark, data_dir)
    obs = build_logger_level0(t).filter(F.col("value").isNotNull())
    span = obs.groupBy("station", "variable").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    rean = (
        _station_reanalysis_hours(t)
        .join(span, ["station", "variable"])
        .filter((F.col("time") > F.col("_first")) & (F.col("time") < F.col("_last")) & F.col("value").isNotNull())
    )
    o = obs.groupBy("station", "variable", bin_start(F.col("ts"), WEEK, MONDAY_OFFSET).alias("week")).agg(
        F.avg("value").alias("obs_mean"), F.count("*").alias("obs_n")
    )
    r = rean.groupBy("station", "variable", bin_start(F.col("time"), WEEK, MONDAY_OFFSET).alias("week")).agg(
        F.avg("value").alias("rean_mean"), F.count("*").alias("rean_n")
    )
    return o.join(r, ["station", "variable", "week"]).select(
        "station", "variable", "week", "obs_mean", "rean_mean", "obs_n", "rean_n"
    )


def reanalysis_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias, RMSE and correlation of reanalysis against observed half-hours per station variable."""
    t = Tables(spark, data_dir)
    obs = build_logger_level0(t).filter(F.col("qc") == 0)
    rean = l1.station_reanalysis(t.reanalysis, t.reanalysis_names, t.stations).filter(F.col("value").isNotNull())
    # The files of a series are far smaller than its half-hours, which must not be broadcast.
    pairs = obs.join(rean.withColumnRenamed("value", "_r").hint("merge"), ["station", "variable", "ts"])
    d = F.col("value") - F.col("_r")
    g = pairs.groupBy("station", "variable").agg(
        F.count("*").alias("n"),
        F.avg(d).alias("bias"),
        F.sqrt(F.avg(d * d)).alias("rmse"),
        F.covar_pop("value", "_r").alias("_c"),
        F.var_pop("value").alias("_vx"),
        F.var_pop("_r").alias("_vy"),
    )
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    corr = F.when(ok, F.try_divide(F.col("_c"), F.sqrt(F.col("_vx") * F.col("_vy"))))
    return g.select("station", "variable", "n", "bias", "rmse", corr.alias("corr"))


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each station variable's level-0 half-hours that were observed."""
    t = Tables(spark, data_dir)
    g = build_logger_level0(t).groupBy("station", "variable").agg(
        F.count("*").alias("expected"), F.count_if(F.col("qc") == 0).alias("observed")
    )
    net = broadcast_if_small(t.stations.select("station", "network"))
    return g.join(net, "station", "left").select(
        "station", "variable", "network", "expected", "observed", (F.col("observed") / F.col("expected")).alias("fraction")
    )


def network_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per network and day: stations reporting and the share of expected level-0 cells observed."""
    t = Tables(spark, data_dir)
    net = broadcast_if_small(t.stations.select("station", "network"))
    lvl = build_logger_level0(t).join(net, "station", "left")
    obs = F.col("qc") == 0
    # Pre-aggregate per station and day, then roll up to the network (no distinct over raw rows).
    per_station = lvl.groupBy("network", "station", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("_cells"), F.count_if(obs).alias("_obs")
    )
    g = per_station.groupBy("network", "day").agg(
        F.count("*").alias("stations"),
        F.count_if(F.col("_obs") > 0).alias("reporting"),
        F.sum("_cells").alias("cells"),
        F.sum("_obs").alias("observed"),
    )
    return g.withColumn("share", F.col("observed") / F.col("cells"))


def energy_balance_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily turbulent flux (H + LE) against available energy (RN - G) per station."""
    t = Tables(spark, data_dir)
    mast = _wide_pair(build_logger_level0(t), "RN_5_1_1", "G").withColumnRenamed("_a", "rn").withColumnRenamed("_b", "g")
    flux = flux_src.latest_flux(flux_src.read_flux_summaries(t.flux_lines)).select("station", "ts", "H", "LE")
    j = mast.join(flux, ["station", "ts"]).filter(
        F.col("H").isNotNull() & F.col("LE").isNotNull() & F.col("rn").isNotNull() & F.col("g").isNotNull()
    )
    g = j.groupBy("station", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("n"),
        F.sum(F.col("H") + F.col("LE")).alias("turbulent"),
        F.sum(F.col("rn") - F.col("g")).alias("available"),
    )
    return g.withColumn(
        "closure", F.when(F.col("available") != 0, F.try_divide(F.col("turbulent"), F.col("available")))
    )


def refill_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers' picks applied to level 1: 'missing' recodes, 'zero' sets 0; the reviewer becomes validator."""
    t = Tables(spark, data_dir)
    lvl = _level1(spark, t)
    picks = picked_cells(t.review_picks, ["missing", "zero"])
    j = lvl.join(picks, ["station", "variable", "ts"])
    zero = F.col("method") == "zero"
    return j.select(
        "station",
        "variable",
        "ts",
        F.when(zero, F.lit(0.0)).otherwise(F.col("value")).alias("value"),
        F.when(zero, F.lit(6)).otherwise(F.lit(1)).alias("qc"),
        F.col("reviewer").alias("validator"),
        "pick_id",
    )


def fill_method_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hide every 10th observed cell per series and score each method's refill against it."""
    t = Tables(spark, data_dir)
    coded = l1.coded_level(build_logger_level0(t), t.bounds)
    obs_rank = F.row_number().over(Window.partitionBy("station", "variable", "qc").orderBy("ts"))
    ranked = coded.withColumn("_hide", (F.col("qc") == 0) & (obs_rank % 10 == 0))
    hidden = cut_lineage(
        ranked.withColumn("_truth", F.when(F.col("_hide"), F.col("value")))
        .withColumn("value", F.when(F.col("_hide"), F.lit(None).cast("double")).otherwise(F.col("value")))
        .withColumn("qc", F.when(F.col("_hide"), F.lit(1)).otherwise(F.col("qc")))
    )
    variables = canonical_variables(t.fill_plan)
    rean_vars = sorted({r.mainmet_name for r in t.reanalysis_names.filter(F.col("mainmet_name").isNotNull()).collect()} & set(variables))
    ctx = FillContext(reanalysis=l1.station_reanalysis(t.reanalysis, t.reanalysis_names, t.stations))
    runs = {
        "time": [FillStep(i, v, "time", None, None, 20, (0,)) for i, v in enumerate(variables)],
        "era5": [FillStep(i, v, "era5", v, True, None, (0,)) for i, v in enumerate(rean_vars)],
        "regn": [FillStep(1, "LW_OUT", "regn", "LW_IN", True, None, (0,))],
    }
    out = None
    for method, steps in runs.items():
        names = [s.variable for s in steps]
        filled = fill_stage(hidden, steps, ctx).filter(F.col("_hide") & F.col("variable").isin(names))
        ok = F.col("qc") != 1
        err = F.col("value") - F.col("_truth")
        score = filled.groupBy("station", "variable").agg(
            F.count("*").alias("n_hidden"),
            F.count_if(ok).alias("n_filled"),
            F.sqrt(F.avg(F.when(ok, err * err))).alias("rmse"),
        ).withColumn("method", F.lit(method))
        out = score if out is None else out.unionByName(score)
    return out.select("station", "variable", "method", "n_hidden", "n_filled", "rmse")


def smoother_holdout(spark: SparkSession, data_dir: str, version: str = "current", store: str | None = None) -> DataFrame:
    """Score the time smoother on hidden observations of every series.

    The scores are kept at ``store`` under the label ``version``, beside those of other versions.
    """
    t = Tables(spark, data_dir)
    coded = l1.coded_level(build_logger_level0(t), t.bounds).filter(F.col("qc") == 0)
    scores = holdout_scores(coded, ["station", "variable"]).withColumn("version", F.lit(version))
    out = store or work_path(spark, "smoother-scores")
    scores.write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy("version").parquet(out)
    kept = spark.read.schema(scores.schema).parquet(out)
    return kept.filter(F.col("version") == version).drop("version")


def level_store(spark: SparkSession, data_dir: str, batch_year: int = 2024) -> DataFrame:
    """Write level 0 by station and year, rewrite the ``batch_year`` partitions as a second batch, read back."""
    lvl = cut_lineage(build_logger_level0(Tables(spark, data_dir)))
    out = work_path(spark, "level-store")
    write_level(lvl, out)
    write_level(lvl.filter(F.year("ts") == batch_year), out)
    return read_level(spark, out).select("station", "variable", "ts", "value", "qc")
