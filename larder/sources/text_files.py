"""Text files in a landing folder: what lies there, and their lines with line numbers.

A large file is read by many tasks. Each of them only knows the lines of its own stretch, so a line's
number is its place there plus the number of lines in all stretches before.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def list_files(spark: SparkSession, folder: str, pattern: str = "*", since: datetime | None = None) -> DataFrame:
    """``file_path``, ``landed_at`` and ``length`` of every file under ``folder`` whose name matches
    ``pattern``, changed at or after ``since`` if given. The files themselves are not read; empty ones are left out."""
    reader = spark.read.format("binaryFile").options(recursiveFileLookup="true", pathGlobFilter=pattern)
    files = reader.load(folder).select(F.col("path").alias("file_path"), F.col("modificationTime").alias("landed_at"), "length")
    return files if since is None else files.where(F.col("landed_at") >= F.lit(since))


def numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``file_path``, ``line_no`` (from 0) and ``line`` of every line of the files."""
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("stretch"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    stretches = raw.groupBy("file_path", "stretch").agg(F.min("at").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("file_path").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    shifts = stretches.select("file_path", "stretch", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return raw.join(shifts, ["file_path", "stretch"]).select("file_path", (F.col("at") + F.col("shift")).alias("line_no"), "line")
