"""Range checks and quality codes on long level tables ``(station, variable, ts, value[, qc])``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metqc.profile import bounds_rules
from metqc.session import broadcast_if_small

AUTO_VALIDATOR = "auto"


def range_check(level: DataFrame, bounds: DataFrame, rule_set: str = "pipeline") -> DataFrame:
    """Blank values outside inclusive ``[lo, hi]``; with ``clamp_below`` values in ``(hi, clamp_below)`` become ``hi``.

    Variables without a bounds row and null values are unchanged. The bounds table is a small
    configuration table, broadcast after a size check.
    """
    b = bounds_rules(bounds, rule_set).select(
        "variable", F.col("lo").alias("_lo"), F.col("hi").alias("_hi"), F.col("clamp_below").alias("_clamp")
    )
    j = level.join(broadcast_if_small(b), "variable", "left")
    v, lo, hi, clamp = F.col("value"), F.col("_lo"), F.col("_hi"), F.col("_clamp")
    checked = (
        F.when(v.isNull() | lo.isNull(), v)
        .when((v >= lo) & (v <= hi), v)
        .when(clamp.isNotNull() & (v > hi) & (v < clamp), hi)
        .otherwise(F.lit(None).cast("double"))
    )
    return j.withColumn("value", checked).select(*level.columns)


def init_qc(level: DataFrame, validator: str = AUTO_VALIDATOR) -> DataFrame:
    """First quality code of every cell: 1 when missing, else 0, with the validator stamped."""
    return level.withColumn("qc", F.when(F.col("value").isNull(), 1).otherwise(0)).withColumn(
        "validator", F.lit(validator)
    )


def mask_calibration(values: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Blank a measurement in records whose calibration flag is non-null and non-zero; drop ``G_SF*``.

    ``values`` is long per record (``file_name, line_no, variable, value``); ``pairs`` maps a
    measurement name to its flag name. The flag is attached with a grouped max over the record,
    computed as a window partitioned by the record so no self-join is needed.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("file_name", "line_no")
    out = values
    for measure, flag in pairs:
        f = F.max(F.when(F.col("variable") == flag, F.col("value"))).over(w)
        out = out.withColumn(
            "value",
            F.when(
                (F.col("variable") == measure) & f.isNotNull() & (f != 0), F.lit(None).cast("double")
            ).otherwise(F.col("value")),
        )
    return out.filter(~F.col("variable").startswith("G_SF"))
