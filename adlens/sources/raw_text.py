"""Raw text files as the tables of lines that the parsers take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def log_lines(spark: SparkSession, path: str) -> DataFrame:
    """(value): the lines of all text files at ``path``, in no particular order."""
    return spark.read.text(path)


def numbered_lines(spark: SparkSession, path: str | list[str], line_end: str | None = None) -> DataFrame:
    """(file_name, line_no, value) of all text files at ``path``, numbered from 1 within each file.

    Lines end in LF, CR or both, or only in ``line_end`` if given. Each file is numbered by one task:
    use it where the order of lines counts.
    """
    lines = spark.read.text(path, lineSep=line_end).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), "value")
    in_file = Window.partitionBy("file_name").orderBy("block", "row")
    return lines.select("file_name", F.row_number().over(in_file).cast("long").alias("line_no"), "value")
