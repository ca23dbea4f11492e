"""Named Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ADLOG = "adlog"
ADLOG_LINES = "adlog_lines"
APP_DICT_LINES = "app_dict_lines"
APP_REGISTRY = "app_registry"
STOPWORD_LINES = "stopword_lines"
GEO_CACHE = "geo_cache"
GEOCODE_RESPONSES = "geocode_responses"
PROFILE_HISTORY = "profile_history"
MEMBER_LINES = "member_lines"
MEMBER_LINKS = "member_links"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one table; Spark prunes columns and pushes filters into the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))
