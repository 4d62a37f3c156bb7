"""Data-logger (TOA5) text files stored one row per line.

Input schema: ``station, logger_table, file_name, line_no, line`` (plus an optional ``line_id``).
Lines 1-4 of a file are its header; line 2 names the columns. Data lines start with a quoted
``"YYYY-MM-DD hh:mm:ss"`` timestamp followed by ``RECORD`` and the values; ``"NAN"`` is missing.

Each file is parsed with its own header, so files of one logger table may differ in width and
column order. Header layouts are few (one per logger program), so lines carry a layout id and
the layout table, whose size is checked, is broadcast to the parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metqc.session import broadcast_if_small

# Shape of a data line: a double quote, YYYY-MM-DD hh:mm:ss and a closing double quote.
DATA_LINE_SHAPE = r'^"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"'
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
RESERVED = ("TIMESTAMP", "RECORD")


def strip_cr(c: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(F.endswith(c, F.lit("\r")), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def unquote_fields(c: Column) -> Column:
    """Split a comma-separated header or data line and drop the quotes around each field."""
    quote = F.lit('"')
    quoted = lambda x: (F.length(x) > 1) & F.startswith(x, quote) & F.endswith(x, quote)
    return F.transform(F.split(c, ","), lambda x: F.when(quoted(x), F.substring(x, F.lit(2), F.length(x) - 2)).otherwise(x))


def screen_lines(lines: DataFrame) -> DataFrame:
    """Flag data lines (line_no >= 5) by shape only: ``kept`` when they start with a quoted timestamp."""
    return lines.filter(F.col("line_no") >= 5).select(
        "file_name",
        "line_no",
        strip_cr(F.col("line")).rlike(DATA_LINE_SHAPE).alias("kept"),
    )


def lines_from(lines: DataFrame, time: str) -> DataFrame:
    """Headers, and the data lines whose record is from ``time`` or later."""
    ts = F.try_to_timestamp(F.substring("line", 2, 19), F.lit(TIME_FORMAT))
    return lines.filter((F.col("line_no") <= 4) | (ts >= F.to_timestamp(F.lit(time))))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Data lines that fail the shape screen, with their file, position and text."""
    return (
        lines.filter(F.col("line_no") >= 5)
        .withColumn("text", strip_cr(F.col("line")))
        .filter(~F.col("text").rlike(DATA_LINE_SHAPE))
        .select("station", "logger_table", "file_name", "line_no", "text")
    )


def header_lines(lines: DataFrame) -> DataFrame:
    """One row per file with its four header lines split into unquoted fields (null if absent)."""
    head = lines.filter(F.col("line_no") <= 4).withColumn("text", strip_cr(F.col("line")))
    by_file = head.groupBy("file_name", "station", "logger_table").agg(
        *[F.max(F.when(F.col("line_no") == i, F.col("text"))).alias(f"h{i}") for i in range(1, 5)]
    )
    return by_file.select(
        "file_name",
        "station",
        "logger_table",
        *[F.when(F.col(f"h{i}").isNotNull(), unquote_fields(F.col(f"h{i}"))).alias(f"h{i}") for i in range(1, 5)],
        F.col("h2").alias("layout_text"),
    )


def logger_headers(lines: DataFrame) -> DataFrame:
    """Catalogue of header fields: one row per file and position of the names line."""
    h = header_lines(lines)
    return h.select(
        "file_name",
        "station",
        "logger_table",
        F.posexplode("h2").alias("pos", "name"),
        "h1",
        "h3",
        "h4",
    ).select(
        "file_name",
        "station",
        "logger_table",
        (F.col("pos") + 1).cast("int").alias("position"),
        "name",
        F.try_element_at("h3", F.col("pos") + 1).alias("unit"),
        F.try_element_at("h4", F.col("pos") + 1).alias("process"),
        F.try_element_at("h1", F.lit(3)).alias("logger_model"),
        F.try_element_at("h1", F.lit(6)).alias("program"),
        F.try_element_at("h1", F.lit(8)).alias("table_name"),
    )


def file_layouts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split headers into ``(file -> layout id)`` and ``(layout id -> names)``.

    The first table has one row per file; the second one row per distinct names line.
    """
    h = (
        lines.filter(F.col("line_no") == 2)
        .select("file_name", strip_cr(F.col("line")).alias("layout_text"))
        .dropDuplicates(["file_name"])
        .withColumn("layout_id", F.xxhash64("layout_text"))
    )
    # One row per file: keep it cached so size checks and joins do not rescan the lines
    # (a lost block is recomputed from the scan).
    h = h.persist()
    files = h.select("file_name", "layout_id")
    layouts = (
        h.select("layout_id", "layout_text")
        .dropDuplicates(["layout_id"])
        .select("layout_id", unquote_fields(F.col("layout_text")).alias("names"))
        .withColumn("n_names", F.size("names"))
    )
    return files, layouts


def parse_value(field: Column) -> Column:
    """A logger field as a number: ``NAN``, empty and NaN become null."""
    num = field.try_cast("double")
    return F.when(field.isin("NAN", "") | F.isnan(num), None).otherwise(num)


def data_lines(lines: DataFrame, max_layout_rows: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """Valid data lines as ``text``, one row each, and the layouts that name their fields.

    A line is valid when its first field is a quoted real calendar time and it has as many
    fields as its file's names line. Rows carry ``station, logger_table, file_name, line_no, ts,
    layout_id, text`` (+ ``line_id`` when present).
    """
    files, layouts = file_layouts(lines)
    layouts = broadcast_if_small(layouts, max_layout_rows)
    n_by_file = files.join(layouts.select("layout_id", "n_names"), "layout_id")
    data = (
        lines.filter(F.col("line_no") >= 5)
        .withColumn("text", strip_cr(F.col("line")))
        .filter(F.col("text").rlike(DATA_LINE_SHAPE))
        .withColumn("ts", F.substring("text", 2, 19).try_cast("timestamp"))
        .filter(F.col("ts").isNotNull())
    )
    keep = [c for c in ("line_id",) if c in lines.columns]
    commas = F.length("text") - F.length(F.replace("text", F.lit(",")))
    rec = (
        data.join(broadcast_if_small(n_by_file), "file_name")
        .filter(commas + 1 == F.col("n_names"))
        .select("station", "logger_table", "file_name", "line_no", "ts", "layout_id", "text", *keep)
    )
    return rec, layouts


def split_fields(records: DataFrame) -> DataFrame:
    """Replace ``text`` by ``fields``, whose positions match ``layouts.names``."""
    return records.withColumn("fields", unquote_fields(F.col("text"))).drop("text")


def data_records(lines: DataFrame, max_layout_rows: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """``data_lines`` with each line split into ``fields``."""
    rec, layouts = data_lines(lines, max_layout_rows)
    return split_fields(rec), layouts


def with_record_number(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Attach ``record`` (the RECORD field as a long, null if the layout lacks it) and ``names``."""
    return records.join(layouts.select("layout_id", "names"), "layout_id").withColumn(
        "record",
        F.when(
            F.array_position("names", "RECORD") > 0,
            F.try_element_at("fields", F.array_position("names", "RECORD").cast("int")),
        )
        .try_cast("double")
        .cast("long"),
    )


def explode_values(records: DataFrame) -> DataFrame:
    """Long form: one row per record and named column other than TIMESTAMP and RECORD."""
    z = records.select(
        *[c for c in records.columns if c not in ("fields", "names", "layout_id")],
        F.explode(F.arrays_zip(F.col("names").alias("variable"), F.col("fields").alias("field"))).alias("z"),
    )
    return (
        z.filter(~F.col("z.variable").isin(*RESERVED))
        .withColumn("variable", F.col("z.variable"))
        .withColumn("value", parse_value(F.col("z.field")))
        .drop("z")
    )


def read_logger(lines: DataFrame) -> DataFrame:
    """Typed records in long form: one row per valid data line and column, nulls for missing."""
    rec, layouts = data_records(lines)
    out = explode_values(with_record_number(rec, layouts))
    return out.select(
        "station", "logger_table", "file_name", "line_no", "ts", "record", "variable", "value"
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Data lines (line_no >= 5) that ``read_logger`` does not accept, with their text."""
    files, layouts = file_layouts(lines)
    n_by_file = files.join(layouts.select("layout_id", "n_names"), "layout_id").select("file_name", "n_names")
    text = strip_cr(F.col("line"))
    data = lines.filter(F.col("line_no") >= 5).select("station", "logger_table", "file_name", "line_no", text.alias("text"))
    time = F.substring("text", 2, 19).try_cast("timestamp")
    fields = F.length("text") - F.length(F.replace("text", F.lit(","))) + 1
    valid = F.col("text").rlike(DATA_LINE_SHAPE) & time.isNotNull() & (fields == F.col("n_names"))
    return data.join(broadcast_if_small(n_by_file), "file_name", "left").filter(~F.coalesce(valid, F.lit(False))).drop("n_names").select("station", "logger_table", "file_name", "line_no", "text")
