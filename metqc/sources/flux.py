"""Daily eddy-covariance summary files stored one row per line (tab-separated).

Line 1 names the columns, line 2 gives units, then one half-hourly row per line with ``date``
(``yyyy-mm-dd``) and ``time`` (``HH:MM``, end of the half-hour; midnight is ``24:00`` of the day
before). Missing values are ``NaN``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metqc.operators.timeseries import dedupe
from metqc.session import broadcast_if_small

# Summary columns delivered as doubles, in output order; 'u*' is renamed u_star.
FLUX_COLUMNS = [
    "H", "LE", "L", "u*", "co2_mixing_ratio", "h2o_mixing_ratio", "co2_flux", "h2o_flux",
    "sonic_temperature", "air_temperature", "RH", "air_pressure", "wind_dir", "wind_speed", "max_wind_speed",
]


def output_name(name: str) -> str:
    return "u_star" if name == "u*" else name


def _number(field: Column) -> Column:
    num = F.trim(field).try_cast("double")
    return F.when(F.isnan(num), None).otherwise(num)


def flux_timestamp(date: Column, time: Column) -> Column:
    """``date`` plus ``HH:MM``; ``24:00`` is midnight of the next day. Null when either does not parse."""
    d = F.try_to_timestamp(F.trim(date), F.lit("yyyy-MM-dd"))
    t = F.trim(time)
    ok = t.rlike(r"^[0-9]{2}:[0-9]{2}$")
    h = F.substring(t, 1, 2).try_cast("int")
    m = F.substring(t, 4, 2).try_cast("int")
    valid = ok & (m < 60) & ((h < 24) | ((h == 24) & (m == 0))) & F.trim(date).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    secs = F.unix_seconds(d) + h * 3600 + m * 60
    return F.when(valid & d.isNotNull(), F.timestamp_seconds(secs))


def read_flux_summaries(flux_lines: DataFrame) -> DataFrame:
    """One typed row per data line (repeats kept): ``station, file_name, line_no, ts`` and the flux columns."""
    lines = flux_lines.dropDuplicates(["file_name", "line_no"]).withColumn(
        "fields", F.split(F.regexp_replace("line", "\r$", ""), "\t")
    )
    headers = lines.filter(F.col("line_no") == 1).select("file_name", F.col("fields").alias("names"))
    data = lines.filter(F.col("line_no") > 2).join(broadcast_if_small(headers), "file_name")
    # A short line lacks its last fields; what goes beyond the names has no column.
    missing = F.array_repeat(F.lit(None).cast("string"), F.size("names"))
    data = data.withColumn("m", F.map_from_arrays("names", F.slice(F.concat("fields", missing), 1, F.size("names"))))
    out = data.select(
        "station",
        "file_name",
        "line_no",
        flux_timestamp(F.col("m")["date"], F.col("m")["time"]).alias("ts"),
        *[_number(F.col("m")[c]).alias(output_name(c)) for c in FLUX_COLUMNS],
    )
    return out.filter(F.col("ts").isNotNull())


def latest_flux(flux: DataFrame) -> DataFrame:
    """One flux row per station and timestamp: the greatest (file_name, line_no)."""
    return dedupe(flux, ["station", "ts"], F.struct(F.col("file_name"), F.col("line_no")))
