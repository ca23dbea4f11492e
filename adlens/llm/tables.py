"""Reading the corpus tables, and small DataFrame helpers the jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.session import run_folder

# The most ids (of some 16 bytes each) that are sent to every executor.
BROADCAST_IDS = 500_000


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def free_name(df: DataFrame, wanted: str) -> str:
    """A column name that ``df`` does not have yet, whatever the case of its letters."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder under the shared checkpoint folder and read back.

    Later steps read the files, so a lost executor never repeats the work before them.
    """
    path = run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_few(ids: DataFrame) -> DataFrame:
    """``ids`` for a join with wide rows: few are sent to the wide rows, many meet them in a shuffle."""
    return F.broadcast(ids) if ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else ids


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model is fitted on."""
    return F.crc32(doc_id.cast("string")) % 5 == 0
