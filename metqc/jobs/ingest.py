"""Ingest jobs: screening, parsing, deduplication, resampling and reshaping of raw logger data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metqc.functions.names import REPLICATE_EXCLUDE, REPLICATE_SYMBOLS, is_excess, standard_name
from metqc.operators import timeseries as ts_ops
from metqc.operators.qc import mask_calibration as mask_calibration_op
from metqc.plans import level0 as l0
from metqc.profile import EXPECTED_INTERVAL_SECONDS, LOGGER_TABLE_ORDER
from metqc.session import broadcast_if_small, cut_lineage, work_path
from metqc.sources import archive as archive_src
from metqc.sources import flux as flux_src
from metqc.sources import logger as logger_src
from metqc.sources import reanalysis as rean_src
from metqc.tables import Tables

RECORD_KEYS = ["station", "logger_table", "ts"]


def screen_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape screen of every data line; lines that fail are written to a quarantine table."""
    lines = Tables(spark, data_dir).logger_lines
    logger_src.quarantined_lines(lines).write.mode("overwrite").parquet(work_path(spark, "quarantine"))
    return logger_src.screen_lines(lines)


def read_logger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed long records of every logger file, parsed by the file's own header.

    Lines that do not parse are written, with file name and line number, to a reject table.
    """
    lines = Tables(spark, data_dir).logger_lines
    logger_src.rejected_lines(lines).write.mode("overwrite").parquet(work_path(spark, "rejected"))
    return logger_src.read_logger(lines)


def logger_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue of the four header lines of every logger file, by position."""
    return logger_src.logger_headers(Tables(spark, data_dir).logger_lines)


def dedupe_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per station, table and timestamp: from the greatest file, its first line."""
    rec, layouts = l0.deduped_records(Tables(spark, data_dir).logger_lines)
    return logger_src.with_record_number(rec, layouts).select(
        "station", "logger_table", "ts", "file_name", "line_no", "record"
    )


def resample_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-hour means of every column of the deduplicated records."""
    return l0.half_hourly_means(Tables(spark, data_dir).logger_lines).select(
        "station", "logger_table", "variable", "ts", "value", "n"
    )


def precipitation_values(lines: DataFrame) -> DataFrame:
    """Deduplicated one-minute precipitation values of the rain gauge table."""
    lines = lines.filter(F.col("logger_table") == "L03_F02")
    return l0.deduped_values(lines).filter(F.col("variable") == "P_12_1_1")


def resample_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-hourly precipitation as a plain sum and as the mean times 30 expected samples."""
    p = precipitation_values(Tables(spark, data_dir).logger_lines)
    return ts_ops.resample_total(p, ["station"], expected=30).select("station", "ts", "total", "scaled", "n")


def daily_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily precipitation totals per station (delivery day), with completeness of the minute record."""
    p = precipitation_values(Tables(spark, data_dir).logger_lines)
    return (
        p.groupBy("station", ts_ops.assign_day(F.col("ts")).alias("day"))
        .agg(F.sum("value").alias("total"), F.count("value").alias("n"))
        .withColumn("complete", F.col("n") == 1440)
    )


def union_by_name(spark: SparkSession, data_dir: str, logger_table: str = "L02_F01") -> DataFrame:
    """Records of one logger table stacked by column name across header layouts.

    Each record is turned into a name -> field map and every column of the union is looked up
    by name, so no shuffle is needed beyond the parse.
    """
    lines = Tables(spark, data_dir).logger_lines.filter(F.col("logger_table") == logger_table)
    rec, layouts = logger_src.data_records(lines)
    names = l0.layout_names(lines)
    r = logger_src.with_record_number(rec, layouts).withColumn("m", F.map_from_arrays("names", "fields"))
    return r.select(
        "station",
        "file_name",
        "line_no",
        "ts",
        "record",
        *[logger_src.parse_value(F.col("m")[n]).alias(n) for n in names],
    )


def drop_excess_columns(spark: SparkSession, data_dir: str, remove_std: bool = True) -> DataFrame:
    """Records without signal, scratch and (optionally) standard-deviation columns."""
    recs = logger_src.read_logger(Tables(spark, data_dir).logger_lines)
    return recs.filter(~is_excess(F.col("variable"), remove_std))


def standardise_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard name of every raw column name per logger table, flagging collisions."""
    lines = Tables(spark, data_dir).logger_lines
    h = lines.filter(F.col("line_no") == 2).select(
        "logger_table", F.explode(logger_src.unquote_fields(logger_src.strip_cr(F.col("line")))).alias("name")
    )
    names = h.filter(~F.col("name").isin(*logger_src.RESERVED)).distinct().withColumn("standard_name", standard_name(F.col("name")))
    w = Window.partitionBy("logger_table", "standard_name")
    return names.withColumn("collision", F.count("*").over(w) > 1)


def mask_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat-flux records with calibrating readings blanked and sensitivity columns dropped."""
    lines = Tables(spark, data_dir).logger_lines.filter(F.col("logger_table") == "L04_F01")
    recs = logger_src.read_logger(lines)
    pairs = [(f"G_4_1_{k}_Avg", f"G_ISCAL_4_1_{k}") for k in (1, 2)]
    return mask_calibration_op(recs, pairs)


def _pick(name: str) -> Column:
    return F.first(F.when(F.col("variable") == name, F.col("value")), ignorenulls=True)


def net_radiation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net radiation per station and half-hour from the four radiation components."""
    m = l0.half_hourly_means(Tables(spark, data_dir).logger_lines.filter(F.col("logger_table") == "L01_F01"))
    terms = ["SW_IN_5_1_1_Avg", "LW_IN_5_1_1_Avg", "SW_OUT_5_1_1_Avg", "LW_OUT_5_1_1_Avg"]
    g = m.groupBy("station", "ts").agg(*[_pick(t).alias(t) for t in terms])
    return g.select(
        "station", "ts", (F.col(terms[0]) + F.col(terms[1]) - F.col(terms[2]) - F.col(terms[3])).alias("RN_5_1_1")
    )


def unpack_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind speed and direction from the logger's wind vector output."""
    m = l0.half_hourly_means(Tables(spark, data_dir).logger_lines.filter(F.col("logger_table") == "L01_F01"))
    return m.groupBy("station", "ts").agg(
        _pick("WS_6_1_1_WVc(1)").alias("WS_6_1_1"), _pick("WS_6_1_1_WVc(2)").alias("WD_6_1_1")
    )


def member_of(symbol: str, name: Column) -> Column:
    """Whether a standardised name is a replicate of ``symbol``."""
    cond = name.startswith(symbol + "_")
    for x in REPLICATE_EXCLUDE:
        cond = cond & ~F.contains(name, F.lit(x))
    return cond


def replicate_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the non-null replicate sensors of each symbol per station and half-hour.

    One conditional aggregation per ``(station, ts)`` computes all symbols at once.
    """
    m = l0.half_hourly_means(Tables(spark, data_dir).logger_lines).withColumn("variable", standard_name(F.col("variable")))
    g = m.groupBy("station", "ts").agg(
        *[F.avg(F.when(member_of(s, F.col("variable")), F.col("value"))).alias(f"_s{i}") for i, s in enumerate(REPLICATE_SYMBOLS)]
    )
    cells = F.array(*[F.struct(F.lit(s).alias("symbol"), F.col(f"_s{i}").alias("value")) for i, s in enumerate(REPLICATE_SYMBOLS)])
    return g.select("station", "ts", F.inline(cells))


# Unit conversions by source: (source, variable pattern, scale, offset).
CONVERSIONS = [
    ("logger", r"^SWC_4_[0-9]+_1_Avg$", 100.0, 0.0),
    ("logger", r"^WTD_4_1_1_Avg$", 0.01, -0.6),
    ("archive", r"^PA_4_1_1$", 0.1, 0.0),
    ("archive", r"^D_SNOW$", 0.1, 0.0),
    ("flux", r"^air_temperature$", 1.0, -273.15),
    ("flux", r"^sonic_temperature$", 1.0, -273.15),
    ("flux", r"^air_pressure$", 0.001, 0.0),
]


def _convert(df: DataFrame, source: str) -> DataFrame:
    rules = [(p, s, o) for src, p, s, o in CONVERSIONS if src == source]
    cond = F.lit(False)
    out = F.lit(None).cast("double")
    for p, s, o in rules:
        hit = F.col("variable").rlike(p)
        cond = cond | hit
        out = F.when(hit, F.col("value") * s + o).otherwise(out)
    return df.filter(cond).select(
        F.lit(source).alias("source"), "station", "ts", "variable", F.col("value").alias("value_in"), out.alias("value_out")
    )


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale-and-offset corrections of logger, archive and flux values, input and output side by side."""
    t = Tables(spark, data_dir)
    logger = l0.half_hourly_means(t.logger_lines)
    arch = archive_src.read_archive(t.archive_lines, t.archive_columns)
    flux = flux_src.read_flux_summaries(t.flux_lines)
    flux_long = flux.select(
        "station", "ts", F.inline(F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).alias("value")) for c in ("air_temperature", "sonic_temperature", "air_pressure")]))
    )
    return _convert(logger, "logger").unionByName(_convert(arch, "archive")).unionByName(_convert(flux_long, "flux"))


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive values and flags by variable, as written."""
    t = Tables(spark, data_dir)
    return archive_src.read_archive(t.archive_lines, t.archive_columns)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive records projected onto the canonical variables (absent ones null), no unit conversion."""
    from metqc.profile import canonical_variables

    t = Tables(spark, data_dir)
    canon = canonical_variables(t.fill_plan)
    wide = archive_src.archive_wide(t.archive_lines, t.archive_columns, canon, convert_units=False)
    cells = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(f"`{v}`").alias("value")) for v in canon])
    return wide.select("station", F.col("DATECT").alias("ts"), F.inline(cells))


def read_reanalysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reanalysis fields projected onto station variable names, units converted."""
    t = Tables(spark, data_dir)
    return rean_src.read_reanalysis(t.reanalysis, t.reanalysis_names)


def upsample_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-hourly reanalysis: latest download per hour, hours padded, each value held for 30 minutes."""
    t = Tables(spark, data_dir)
    return rean_src.upsample_hold(rean_src.read_reanalysis(t.reanalysis, t.reanalysis_names))


def read_flux_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed half-hourly rows of every eddy-covariance summary file."""
    return flux_src.read_flux_summaries(Tables(spark, data_dir).flux_lines)


def join_loggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's logger tables joined on the first table's half-hours, leftmost non-null winning."""
    lines = Tables(spark, data_dir).logger_lines
    m = cut_lineage(l0.half_hourly_means(lines))
    rank = l0._table_rank(LOGGER_TABLE_ORDER)
    best = m.groupBy("station", "ts", "variable").agg(
        F.min(F.struct((F.when(F.col("value").isNull(), 100).otherwise(0) + rank).alias("r"), F.col("value").alias("v")))["v"].alias("value")
    )
    rows = m.filter(F.col("logger_table") == LOGGER_TABLE_ORDER[0]).select("station", "ts").distinct()
    names = broadcast_if_small(m.select("station", "variable").distinct())
    return rows.join(names, "station").join(best, ["station", "ts", "variable"], "left").select(
        "station", "ts", "variable", "value"
    )


def align_loggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-hours present in all four logger tables, side by side with the flux summary row."""
    t = Tables(spark, data_dir)
    m = cut_lineage(l0.half_hourly_means(t.logger_lines))
    kept = (
        m.groupBy("station", "ts")
        .agg(F.countDistinct("logger_table").alias("_nt"))
        .filter(F.col("_nt") == len(LOGGER_TABLE_ORDER))
        .select("station", "ts")
    )
    rank = l0._table_rank(LOGGER_TABLE_ORDER)
    logger_vals = m.groupBy("station", "ts", "variable").agg(
        F.min(F.struct((F.when(F.col("value").isNull(), 100).otherwise(0) + rank).alias("r"), F.col("value").alias("v")))["v"].alias("value")
    )
    logger_names = broadcast_if_small(m.select("station", "variable").distinct())
    logger = kept.join(logger_names, "station").join(logger_vals, ["station", "ts", "variable"], "left")
    flux = flux_src.latest_flux(flux_src.read_flux_summaries(t.flux_lines))
    flux_cols = [flux_src.output_name(c) for c in flux_src.FLUX_COLUMNS]
    flux_long = flux.select(
        "station", "ts", F.inline(F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).alias("value")) for c in flux_cols]))
    )
    flux_rows = (
        kept.withColumn("variable", F.explode(F.array(*[F.lit(c) for c in flux_cols])))
        .join(logger_names, ["station", "variable"], "left_anti")
        .join(flux_long, ["station", "ts", "variable"], "left")
    )
    return logger.select("station", "ts", F.lit("logger").alias("source"), "variable", "value").unionByName(
        flux_rows.select("station", "ts", F.lit("flux").alias("source"), "variable", "value")
    )


def pad_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-hour means of every series padded to a regular grid from first to last bin."""
    m = l0.half_hourly_means(Tables(spark, data_dir).logger_lines).select("station", "logger_table", "variable", "ts", "value")
    return ts_ops.pad_grid(m, ["station", "logger_table", "variable"]).select(
        "station", "logger_table", "variable", "ts", "value", "padded"
    )


def _deduped_ts(lines: DataFrame) -> DataFrame:
    rec, _ = l0.deduped_records(lines)
    return rec.select(*RECORD_KEYS)


def assign_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery day of every deduplicated record (midnight closes the previous day)."""
    d = _deduped_ts(Tables(spark, data_dir).logger_lines)
    return d.withColumn("day", ts_ops.assign_day(F.col("ts")))


def expected_interval(table: Column) -> Column:
    out = F.lit(None).cast("long")
    for name, secs in EXPECTED_INTERVAL_SECONDS.items():
        out = F.when(table == name, F.lit(secs)).otherwise(out)
    return out


def detect_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps between consecutive records longer or shorter than the table's expected interval."""
    d = _deduped_ts(Tables(spark, data_dir).logger_lines)
    return ts_ops.detect_gaps(d, ["station", "logger_table"], expected_interval(F.col("logger_table")))


def infer_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common step between consecutive records of each station's logger table."""
    d = _deduped_ts(Tables(spark, data_dir).logger_lines)
    return ts_ops.infer_interval(d, ["station", "logger_table"])


def fetch_stamp(file_name: Column) -> Column:
    """Fetch time from a logger file name ``<station>_<table>_<YYYYMMDD>_<hhmmss>.dat``."""
    stamp = F.regexp_extract(file_name, r"_([0-9]{8}_[0-9]{6})\.dat$", 1)
    return F.try_to_timestamp(stamp, F.lit("yyyyMMdd_HHmmss"))


def upsert_rows(spark: SparkSession, data_dir: str, cutoff: str = "2024-01-04 00:00:00", prefer: str = "new") -> DataFrame:
    """Stored records (fetched up to ``cutoff``) upserted with the later batch, whole records winning."""
    from metqc.operators.combine import upsert

    lines = Tables(spark, data_dir).logger_lines
    rec, layouts = logger_src.data_records(lines)
    rec = logger_src.with_record_number(rec, layouts).select("station", "logger_table", "ts", "file_name", "line_no", "record")
    # A file without a fetch time in its name counts as newly arrived.
    is_stored = F.coalesce(fetch_stamp(F.col("file_name")) <= F.to_timestamp(F.lit(cutoff)), F.lit(False))
    stored = ts_ops.dedupe(rec.filter(is_stored), RECORD_KEYS)
    batch = ts_ops.dedupe(rec.filter(~is_stored), RECORD_KEYS)
    return upsert(stored, batch, RECORD_KEYS, prefer)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often records repeat across and within files, and how many repeated timestamps disagree."""
    lines = Tables(spark, data_dir).logger_lines
    rec, _ = logger_src.data_records(lines)
    text = lines.select("file_name", "line_no", logger_src.strip_cr(F.col("line")).alias("text"))
    r = rec.select("station", "logger_table", "file_name", "line_no", "ts").join(text, ["file_name", "line_no"])
    # Per (station, table, ts, text): copies beyond the first are identical repeats.
    per_text = r.groupBy("station", "logger_table", "ts", "text").agg(F.count("*").alias("c"))
    per_ts = per_text.groupBy("station", "logger_table", "ts").agg(
        F.sum("c").alias("lines"), F.sum(F.col("c") - 1).alias("identical"), F.count("*").alias("texts")
    )
    summary = per_ts.groupBy("station", "logger_table").agg(
        F.sum("lines").alias("lines"),
        F.count("*").alias("distinct_ts"),
        F.sum("identical").alias("identical"),
        F.count_if(F.col("texts") > 1).alias("conflicting"),
    )
    files = r.groupBy("station", "logger_table").agg(F.countDistinct("file_name").alias("files"))
    return summary.join(files, ["station", "logger_table"]).select(
        "station", "logger_table", F.col("lines").cast("long"), "distinct_ts", F.col("identical").cast("long"), "conflicting", "files"
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names). Each states
# what its query returns and is used by the tests to check the Spark plan.

VALID_RECORDS_CTE = r"""
WITH lines AS (
    SELECT *, regexp_replace(line, '\r$', '') AS text FROM logger_lines
), names AS (
    SELECT file_name,
           list_transform(string_split(text, ','), lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS names
    FROM lines WHERE line_no = 2
), data AS (
    SELECT l.station, l.logger_table, l.file_name, l.line_no,
           list_transform(string_split(l.text, ','), lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS fields,
           try_strptime(substr(l.text, 2, 19), '%Y-%m-%d %H:%M:%S') AS ts
    FROM lines l
    WHERE l.line_no >= 5
      AND regexp_matches(l.text, '^"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"')
), valid AS (
    SELECT d.*, n.names,
           TRY_CAST(TRY_CAST(d.fields[list_position(n.names, 'RECORD')] AS DOUBLE) AS BIGINT) AS record
    FROM data d JOIN names n USING (file_name)
    WHERE d.ts IS NOT NULL AND len(d.fields) = len(n.names)
), deduped AS (
    SELECT * FROM (
        SELECT v.*, row_number() OVER (
            PARTITION BY station, logger_table, ts ORDER BY file_name DESC, line_no ASC) AS rn
        FROM valid v) WHERE rn = 1
), deduped_values AS (
    SELECT station, logger_table, file_name, line_no, ts, record, variable,
           CASE WHEN field IN ('NAN', '') OR isnan(TRY_CAST(field AS DOUBLE)) THEN NULL
                ELSE TRY_CAST(field AS DOUBLE) END AS value
    FROM (SELECT *, unnest(names) AS variable, unnest(fields) AS field FROM deduped)
    WHERE variable NOT IN ('TIMESTAMP', 'RECORD')
)
"""

SCREEN_LINES_SQL = r"""
SELECT file_name, line_no,
       regexp_matches(regexp_replace(line, '\r$', ''),
                      '^"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"') AS kept
FROM logger_lines WHERE line_no >= 5
"""

DEDUPED_RECORDS_SQL = VALID_RECORDS_CTE + """
SELECT station, logger_table, ts, file_name, line_no, record FROM deduped
"""

HALF_HOUR_MEANS_SQL = VALID_RECORDS_CTE + """
SELECT station, logger_table, variable, time_bucket(INTERVAL 30 MINUTE, ts) AS ts,
       avg(value) AS value, count(value) AS n
FROM deduped_values GROUP BY ALL
"""

HALF_HOUR_PRECIPITATION_SQL = VALID_RECORDS_CTE + """
SELECT station, time_bucket(INTERVAL 30 MINUTE, ts) AS ts,
       sum(value) AS total, avg(value) * 30 AS scaled, count(value) AS n
FROM deduped_values WHERE logger_table = 'L03_F02' AND variable = 'P_12_1_1' GROUP BY ALL
"""

DAILY_PRECIPITATION_SQL = VALID_RECORDS_CTE + """
SELECT station, CAST(ts - INTERVAL 1 MICROSECOND AS DATE) AS day,
       sum(value) AS total, count(value) AS n, count(value) = 1440 AS complete
FROM deduped_values WHERE logger_table = 'L03_F02' AND variable = 'P_12_1_1' GROUP BY ALL
"""

DELIVERY_DAY_SQL = VALID_RECORDS_CTE + """
SELECT station, logger_table, ts, CAST(ts - INTERVAL 1 MICROSECOND AS DATE) AS day FROM deduped
"""

INTERVAL_SQL = VALID_RECORDS_CTE + """
, steps AS (
    SELECT station, logger_table,
           epoch(ts) - epoch(lag(ts) OVER (PARTITION BY station, logger_table ORDER BY ts)) AS step
    FROM deduped
), counts AS (
    SELECT station, logger_table, CAST(step AS BIGINT) AS step, count(*) AS n
    FROM steps WHERE step > 0 GROUP BY ALL
)
SELECT station, logger_table, step AS interval_seconds, n AS n_steps FROM (
    SELECT *, row_number() OVER (PARTITION BY station, logger_table ORDER BY n DESC, step ASC) AS rn
    FROM counts) WHERE rn = 1
"""

GAPS_SQL = VALID_RECORDS_CTE + """
, steps AS (
    SELECT station, logger_table, lag(ts) OVER (PARTITION BY station, logger_table ORDER BY ts) AS prev_ts, ts,
           CASE logger_table WHEN 'L01_F01' THEN 600 WHEN 'L02_F01' THEN 600
                             WHEN 'L03_F02' THEN 60 WHEN 'L04_F01' THEN 1800 END AS expected
    FROM deduped
)
SELECT station, logger_table, prev_ts, ts, CAST(epoch(ts) - epoch(prev_ts) AS BIGINT) AS step_seconds,
       CASE WHEN epoch(ts) - epoch(prev_ts) > expected THEN 'long' ELSE 'short' END AS kind
FROM steps WHERE prev_ts IS NOT NULL AND epoch(ts) - epoch(prev_ts) <> expected
"""

READ_ARCHIVE_VALUES_SQL = r"""
WITH lines AS (
    SELECT DISTINCT file_name, line_no, station, line FROM archive_lines
), data AS (
    SELECT station, file_name, line_no, string_split(line, ',') AS f,
           try_strptime(trim(string_split(line, ',')[1]), '%d/%m/%Y %H:%M') AS ts
    FROM lines
), firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, ts ORDER BY line_no) AS rn
                   FROM data WHERE ts IS NOT NULL) WHERE rn = 1
), cols AS (
    SELECT v.position, v.name, fl.position AS flag_position
    FROM archive_columns v LEFT JOIN archive_columns fl ON fl.name = v.name || '_flag'
    WHERE v.position > 1 AND v.name NOT LIKE '%\_flag' ESCAPE '\'
)
SELECT station, file_name, ts, name AS variable,
       CASE WHEN isnan(TRY_CAST(regexp_replace(trim(f[position]), '^0+([-+.0-9])', '\1') AS DOUBLE)) THEN NULL
            ELSE TRY_CAST(regexp_replace(trim(f[position]), '^0+([-+.0-9])', '\1') AS DOUBLE) END AS value,
       TRY_CAST(f[flag_position] AS INTEGER) AS flag
FROM firsts CROSS JOIN cols
"""

NET_RADIATION_SQL = VALID_RECORDS_CTE + """
, means AS (
    SELECT station, variable, time_bucket(INTERVAL 30 MINUTE, ts) AS ts, avg(value) AS value
    FROM deduped_values WHERE logger_table = 'L01_F01' GROUP BY ALL
)
SELECT station, ts,
       max(value) FILTER (WHERE variable = 'SW_IN_5_1_1_Avg') + max(value) FILTER (WHERE variable = 'LW_IN_5_1_1_Avg')
       - max(value) FILTER (WHERE variable = 'SW_OUT_5_1_1_Avg') - max(value) FILTER (WHERE variable = 'LW_OUT_5_1_1_Avg')
       AS RN_5_1_1
FROM means GROUP BY station, ts
"""

WIND_SQL = VALID_RECORDS_CTE + """
, means AS (
    SELECT station, variable, time_bucket(INTERVAL 30 MINUTE, ts) AS ts, avg(value) AS value
    FROM deduped_values WHERE logger_table = 'L01_F01' GROUP BY ALL
)
SELECT station, ts,
       max(value) FILTER (WHERE variable = 'WS_6_1_1_WVc(1)') AS WS_6_1_1,
       max(value) FILTER (WHERE variable = 'WS_6_1_1_WVc(2)') AS WD_6_1_1
FROM means GROUP BY station, ts
"""
