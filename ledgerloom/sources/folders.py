"""Folders of delivered files: CSV exports as lines, and small files read whole.

Spark cuts large CSV files into byte ranges that are read in parallel. Lines keep their range
and their place in it, so that quotes that span lines, and even ranges, are resolved later from
the ordered lines of a file (see ``csv_records``). How files are cut or packed changes no result.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.prefix import CHUNK
from ledgerloom.session import scratch_path

#: Tasks a core in which small files are read.
TASKS_A_CORE = 4


def decoded(uri: Column) -> Column:
    """A file's path or name without percent signs for special characters."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, "([^/]*)$", 1)


def _listed(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)


def land_lines(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Store the lines of all files that match, as ``export_id`` (the file's path), ``chunk``, ``line_no`` and ``raw_line``.

    ``line_no`` orders a file's lines and ``chunk`` cuts them into short runs; both are structs that start with the
    byte range. One carriage return at the end of a line is dropped. Fails if no file matches.
    """
    if not _listed(spark, folder, pattern).inputFiles():
        raise FileNotFoundError(f"no file in {folder} matches {pattern}")
    lines = spark.read.text(folder, lineSep="\n", pathGlobFilter=pattern).select(
        decoded(F.col("_metadata.file_path")).alias("export_id"), F.col("_metadata.file_block_start").alias("range"),
        F.monotonically_increasing_id().alias("at"), F.regexp_replace("value", "\r$", "").alias("raw_line"))
    path = scratch_path(spark, "lines")  # read once, so that every later step sees the same ranges
    lines.write.parquet(path)
    return spark.read.parquet(path).select(
        "export_id", F.struct("range", F.floor(F.col("at") / CHUNK).alias("run")).alias("chunk"),
        F.struct("range", "at").alias("line_no"), "raw_line")


def read_whole_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """One row per file that matches, empty ones included: ``path``, ``source_file`` (its name) and ``text``, read as UTF-8.

    Files are packed into tasks by their bytes alone, a few tasks a core, so a million small files don't make
    tens of thousands of tasks, and their names stay out of the Python process.
    """
    # A comma in the folder's own name doesn't separate two folders.
    found = f"{folder.rstrip('/')}/{pattern}".replace(",", r"{\,}")
    files = spark.sparkContext.wholeTextFiles(found, TASKS_A_CORE * spark.sparkContext.defaultParallelism)
    try:
        files.getNumPartitions()
    except Py4JJavaError:  # no file matches; a missing folder fails in the next line
        if not _listed(spark, folder, pattern).isEmpty():
            raise
        return spark.createDataFrame([], "path string, source_file string, text string")
    return spark.createDataFrame(files, "path string, text string").select("path", base_name(F.col("path")).alias("source_file"), "text")
