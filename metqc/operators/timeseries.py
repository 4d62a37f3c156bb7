"""Time-series operators on long tables: dedupe, fixed-bin resampling, regular grids, steps.

All of them take their series keys as a parameter, so any number of stations, logger tables
and variables run in one pass. Grouping uses partial (map-side) aggregation wherever the
semantics allow it; only the step operators need ordered windows, partitioned by series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metqc.session import cut_lineage

HALF_HOUR = 1800
DAY = 86_400
GRID_CHUNK = 4096  # grid points generated per row before the second explode


def latest_file_first_line() -> Column:
    """Preference of duplicates: greatest file name, then smallest line number."""
    return F.struct(F.col("file_name"), -F.col("line_no"))


def first_arrival() -> Column:
    """Preference of duplicates in arrival order: smallest line id."""
    return -F.col("line_id")


def dedupe(df: DataFrame, keys: Sequence[str], prefer: Column | None = None) -> DataFrame:
    """One row per key, the row with the greatest ``prefer`` value.

    Written as an aggregate (``max_by``) rather than a ranking window: each task sorts and
    collapses its own repeated snapshots before the shuffle, so hot keys stay small there.
    """
    prefer = latest_file_first_line() if prefer is None else prefer
    payload = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*payload), prefer).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in payload])


def bin_start(ts: Column, width_seconds: int = HALF_HOUR, offset_seconds: int = 0) -> Column:
    """Start of the fixed bin ``[t, t + width)`` holding ``ts``, aligned to the epoch plus offset."""
    s = F.unix_seconds(ts) - F.lit(offset_seconds)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(width_seconds)) + F.lit(offset_seconds))


def resample_mean(
    long: DataFrame, keys: Sequence[str], width_seconds: int = HALF_HOUR, ts: str = "ts"
) -> DataFrame:
    """Mean and count of non-null ``value`` per key and bin, the bin labelled by its start."""
    return long.groupBy(*keys, bin_start(F.col(ts), width_seconds).alias("ts")).agg(
        F.avg("value").alias("value"), F.count("value").alias("n")
    )


def resample_total(
    long: DataFrame, keys: Sequence[str], expected: int, width_seconds: int = HALF_HOUR
) -> DataFrame:
    """Per bin, the plain sum and the mean scaled by the expected number of samples."""
    return long.groupBy(*keys, bin_start(F.col("ts"), width_seconds).alias("ts")).agg(
        F.sum("value").alias("total"),
        (F.avg("value") * F.lit(float(expected))).alias("scaled"),
        F.count("value").alias("n"),
    )


def grid_points(
    bounds: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    step_seconds: Column | int,
    ts_name: str = "ts",
) -> DataFrame:
    """Every ``start + i * step`` up to ``end`` per key, generated in bounded chunks.

    One wild timestamp must not create a single enormous array, so the steps are split into
    chunks of ``GRID_CHUNK`` and exploded twice.
    """
    step = step_seconds if isinstance(step_seconds, Column) else F.lit(step_seconds)
    b = bounds.select(
        *keys,
        F.unix_seconds(start).alias("_s"),
        F.unix_seconds(end).alias("_e"),
        step.cast("long").alias("_step"),
    ).withColumn("_n", F.floor((F.col("_e") - F.col("_s")) / F.col("_step")))
    chunks = b.withColumn("_c", F.explode(F.sequence(F.lit(0), F.floor(F.col("_n") / GRID_CHUNK))))
    points = chunks.withColumn(
        "_i",
        F.explode(
            F.sequence(
                F.col("_c") * GRID_CHUNK,
                F.least(F.col("_n"), F.col("_c") * GRID_CHUNK + GRID_CHUNK - 1),
            )
        ),
    )
    return points.select(
        *keys, F.timestamp_seconds(F.col("_s") + F.col("_i") * F.col("_step")).alias(ts_name)
    )


def pad_grid(
    df: DataFrame, keys: Sequence[str], step_seconds: int = HALF_HOUR, ts: str = "ts"
) -> DataFrame:
    """Rows on the regular grid from each series' first to last timestamp.

    Grid points without an input row get nulls and ``padded = true``; off-grid input rows are
    dropped. Timestamps are expected on whole steps since the epoch.
    """
    on_grid = df.filter(F.pmod(F.unix_seconds(F.col(ts)), F.lit(step_seconds)) == 0)
    bounds = on_grid.groupBy(*keys).agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    grid = grid_points(bounds, keys, "_first", "_last", step_seconds)
    data = on_grid.withColumnRenamed(ts, "ts").withColumn("_present", F.lit(True))
    out = grid.join(data, [*keys, "ts"], "left")
    return out.withColumn("padded", F.col("_present").isNull()).drop("_present")


def steps(df: DataFrame, keys: Sequence[str], ts: str = "ts") -> DataFrame:
    """Consecutive distinct timestamps per series: ``prev_ts``, ``ts``, ``step_seconds``.

    Times are sorted within each day. Only the first and last time of each day are then put in
    order over the whole series, so no task sorts a long history.
    """
    day = F.floor(F.unix_seconds(ts) / DAY).alias("_day")
    days = cut_lineage(df.groupBy(*keys, day).agg(F.array_sort(F.collect_set(ts)).alias("_times")).filter(F.size("_times") > 0))
    n = F.size("_times") - 1
    pairs = F.arrays_zip(F.slice("_times", 1, n).alias("prev_ts"), F.slice("_times", 2, n).alias(ts))
    within = days.select(*keys, F.inline(pairs))
    by_day = Window.partitionBy(*keys).orderBy("_day")
    across = days.select(*keys, F.lag(F.element_at("_times", -1)).over(by_day).alias("prev_ts"), F.element_at("_times", 1).alias(ts))
    both = within.unionByName(across.filter(F.col("prev_ts").isNotNull()))
    return both.select(*keys, ts, "prev_ts", (F.unix_seconds(ts) - F.unix_seconds("prev_ts")).alias("step_seconds"))


def detect_gaps(df: DataFrame, keys: Sequence[str], expected_seconds: Column) -> DataFrame:
    """Pairs of consecutive records whose step differs from the expected interval."""
    s = steps(df.withColumn("_expected", expected_seconds), [*keys, "_expected"])
    return (
        s.filter(F.col("step_seconds") != F.col("_expected"))
        .withColumn("kind", F.when(F.col("step_seconds") > F.col("_expected"), "long").otherwise("short"))
        .select(*keys, "prev_ts", "ts", "step_seconds", "kind")
    )


def infer_interval(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Most common positive step per series (smallest on ties) and how often it occurs."""
    counts = (
        steps(df, keys)
        .filter(F.col("step_seconds") > 0)
        .groupBy(*keys, "step_seconds")
        .agg(F.count("*").alias("n_steps"))
    )
    best = counts.groupBy(*keys).agg(
        F.max(F.struct(F.col("n_steps").alias("n"), (-F.col("step_seconds")).alias("neg_step"))).alias("_b")
    )
    return best.select(
        *keys, (-F.col("_b")["neg_step"]).alias("interval_seconds"), F.col("_b")["n"].alias("n_steps")
    )


def assign_day(ts: Column) -> Column:
    """Delivery day: the UTC date of ``ts`` minus one microsecond, so midnight closes the day before."""
    return F.to_date(ts - F.expr("INTERVAL 1 MICROSECOND"))
