"""Lines of text files with the number each has in its file, though files are read in pieces.

Spark cuts large files into pieces for different tasks, and no task knows how many lines lie before its
piece.  So the lines of each piece are counted, the counts of a file's earlier pieces are added up,
and a line's number is that sum plus its place in the piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.session import new_work_dir


def _plain_path(path: Column) -> Column:
    """A path as written, from the form in which Spark reports it."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _qualified(spark: SparkSession, folder: str) -> str:
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()


def _file_name(spark: SparkSession, folder: str, path: Column) -> Column:
    """The path below the folder."""
    root = _qualified(spark, folder).rstrip("/")
    bare = lambda c: F.regexp_replace(c, "^([a-z0-9]+):/+", "$1:/")
    return F.substr(bare(_plain_path(path)), F.length(bare(F.lit(root))) + 2)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """file_name of every file below the folder, empty ones too, from the list that Spark plans its reading by."""
    paths = spark.read.option("recursiveFileLookup", "true").text(folder).inputFiles()
    return spark.createDataFrame([(path,) for path in paths], "path string").select(_file_name(spark, folder, F.col("path")).alias("file_name"))


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """file_name, line_no (from 1), line: every line of every file below the folder.

    Only a line feed ends a line; a byte-order mark at the start of a file is left out.  The
    lines are stored once in the shared folder, so numbers and lines come from the same reading.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    lines = text.select(
        _file_name(spark, folder, F.col("_metadata.file_path")).alias("file_name"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    stored = new_work_dir(spark, "lines")
    lines.write.mode("overwrite").parquet(stored)
    lines = spark.read.schema(lines.schema).parquet(stored)
    pieces = lines.groupBy("file_name", "piece").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
    number = F.col("before") + F.col("place") - F.col("first") + 1
    return lines.join(pieces, ["file_name", "piece"]).select("file_name", number.alias("line_no"), "line")
