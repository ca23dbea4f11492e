"""Point-of-interest counts from reverse-geocoder answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.sources.geocode import poi_items

# The text an empty JSON array reads as; it marks a point without a business area.
NO_AREA = "[]"


def area_counts(responses: DataFrame) -> DataFrame:
    """Points of interest per business area, ascending by count.

    The [] placeholder is left out; a missing or null area counts under null.
    """
    items = poi_items(responses).select(F.explode("items").alias("p"))
    areas = items.select(F.col("p.businessarea").alias("businessarea"))
    counts = (areas.where(~F.col("businessarea").eqNullSafe(F.lit(NO_AREA)))
              .groupBy("businessarea").agg(F.count(F.lit(1)).alias("ct")))
    return counts.orderBy(F.col("ct").asc(), F.col("businessarea").asc_nulls_first())


def _type_tokens(joined):
    """Split on ';' dropping empty tokens at the end; an empty text gives one empty token."""
    stripped = F.regexp_replace(joined, ";+\\z", "")
    return (F.when(joined == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, ";", -1)))


def type_counts(responses: DataFrame) -> DataFrame:
    """Point-of-interest categories, each prefixed 'type:', ascending by count.

    Per response the type texts of its points are joined with ';' (a missing type
    written 'null') and split again, so empty tokens count as 'type:' except at
    the end of the joined text.
    """
    items = poi_items(responses)
    joined = F.array_join(F.transform("items", lambda p: F.coalesce(p["type"], F.lit("null"))), ";")
    tokens = items.select(F.explode(_type_tokens(joined)).alias("t"))
    counts = (tokens.select(F.concat(F.lit("type:"), F.col("t")).alias("type"))
              .groupBy("type").agg(F.count(F.lit(1)).alias("ct")))
    return counts.orderBy(F.col("ct").asc(), F.col("type").asc())
