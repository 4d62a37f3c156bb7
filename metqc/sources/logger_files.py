"""Raw logger text files in a folder, as the table of numbered lines that all other steps read.

Large files are read in blocks by several tasks. Line numbers follow from the line counts of a
file's earlier blocks, so no file passes through one task as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# <station>_<logger table, two parts>_<YYYYMMDD>_<hhmmss>.<extension>
FILE_NAME = r"^(.+)_([^_]+_[^_]+)_[0-9]{8}_[0-9]{6}\.[^.]+$"


def read_logger_files(spark: SparkSession, folder: str, pattern: str = "*.dat") -> DataFrame:
    """``station, logger_table, file_name, line_no, line`` of the files whose names match ``pattern``.

    Lines end with a line feed; a carriage return before it stays part of the line. Empty lines
    and headers are numbered like all others, empty files have no rows. Station and logger table
    come from the file name and are null where it has another form. The files must not change
    while the result is in use.
    """
    text = spark.read.option("pathGlobFilter", pattern).option("lineSep", "\n").text(folder)
    block = [F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block")]
    lines = text.select(*block, F.col("_metadata.file_name").alias("file_name"), F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    counts = lines.groupBy("path", "block").agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = counts.select("path", "block", "first_id", (F.sum("n").over(earlier) - F.col("n")).alias("before"))
    numbered = lines.join(starts, ["path", "block"])
    return numbered.select(
        F.regexp_extract("file_name", FILE_NAME, 1).alias("station"),
        F.regexp_extract("file_name", FILE_NAME, 2).alias("logger_table"),
        "file_name",
        (F.col("id") - F.col("first_id") + F.col("before") + 1).cast("int").alias("line_no"),
        "line",
    ).replace("", None, ["station", "logger_table"])
