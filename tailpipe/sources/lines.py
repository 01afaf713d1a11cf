"""Newline-delimited text files as a table of numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of non-zero length in a folder's text files, with its file and its number in it.

    Only a line feed ends a line.  Lines are numbered from 1, empty ones
    included, and are otherwise unchanged.  ``file_name`` is the file's own
    name, or that of its subfolder if the folder is partitioned by
    ``file_name``.  A missing folder is an error.

    Large files are read in splits.  Each split's lines are counted, and the
    counts of the splits before it give its lines their numbers, so no file has
    to pass through one task.
    """
    text = spark.read.option("lineSep", "\n").text(folder)
    if "file_name" in text.columns:
        # As text, where the type would else be guessed from the names.
        text = spark.read.option("lineSep", "\n").schema("value string, file_name string").text(folder)
    name = F.col("file_name") if "file_name" in text.columns else F.col("_metadata.file_name")
    lines = text.select(
        name.alias("file_name"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("nth"),
        F.col("value").alias("line"),
    )
    splits = lines.groupBy("file", "split").agg(F.count("*").alias("n"), F.min("nth").alias("first"))
    earlier = F.sum("n").over(Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.select("file", "split", "first", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    numbered = lines.join(splits, ["file", "split"])
    number = F.col("earlier") + F.col("nth") - F.col("first") + 1
    return numbered.select("file_name", number.alias("line_no"), "line").filter(F.length("line") > 0)
