"""Small hand-built inputs. Every value here is made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.schema import LOG_FIELDS, LOG_SCHEMA

_DEFAULTS = {"string": "", "int": 0, "double": 0.0}


def log_rows(spark: SparkSession, *rows: dict) -> DataFrame:
    """A typed log with one row per dict; unlisted columns take '' / 0 / 0.0."""
    data = [tuple(r.get(n, _DEFAULTS[t]) for n, t in LOG_FIELDS) for r in rows]
    return spark.createDataFrame(data, LOG_SCHEMA)
