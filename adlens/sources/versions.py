"""Stored tables as folders of finished versions.

Every write goes to a new folder, and Spark marks it with ``_SUCCESS`` once all its files
are there. Readers use marked folders only, so a write that stopped midway is never read
and loses nothing: the version before it stays current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VERSION_COLUMN = "version"


def folders(spark: SparkSession, root: str) -> list[str]:
    """The folders under ``root`` in name order, with unfinished ones; none if there is no such folder."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(entry.getPath().toString() for entry in fs.listStatus(path) if entry.isDirectory())


def finished(spark: SparkSession, root: str) -> list[str]:
    """The folders under ``root`` whose write was finished, in name order."""
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f for f in folders(spark, root) if fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS"))]


def write_parts(df: DataFrame, root: str, part: str, label: str) -> None:
    """Store new contents for every value of the column ``part`` that occurs in ``df``; other parts stay."""
    df.write.partitionBy(part).parquet(f"{root.rstrip('/')}/{VERSION_COLUMN}={label}")


def read_parts(spark: SparkSession, root: str, schema: str) -> DataFrame | None:
    """The newest finished contents of every part, or None before the first finished write."""
    versions = finished(spark, root)
    if not versions:
        return None
    newest = {folder.rsplit("/", 1)[1]: folder for version in versions for folder in folders(spark, version)}
    if not newest:
        return spark.createDataFrame([], schema)
    table = spark.read.schema(schema).option("basePath", root).parquet(*newest.values())
    return table.drop(VERSION_COLUMN)
