"""Geo enrichment: geohash cells of log coordinates and the business-area cache.

Work is done per distinct cell wherever the answer depends only on the cell:
rows are first counted per cell next to the scan, and only the distinct cells
meet the cache in a join. The cache has one row per cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.geo import geohash
from adlens.operators.tagging import with_cell
from adlens.sources.geocode import business_areas

HIT = "hit"
EMPTY = "empty"
MISS = "miss"


def in_box_points(log: DataFrame) -> DataFrame:
    """In-box log rows as (lon, lat, geohash)."""
    return (with_cell(log).where(F.col("_cell").isNotNull())
            .select(F.col("_lon").alias("lon"), F.col("_lat").alias("lat"), F.col("_cell").alias("geohash")))


def geo_cells(log: DataFrame) -> DataFrame:
    """One row per distinct in-box point with its cell and the number of rows there."""
    return in_box_points(log).groupBy("lon", "lat", "geohash").agg(F.count(F.lit(1)).alias("rows"))


def point_areas(log: DataFrame, geo_cache: DataFrame) -> DataFrame:
    """One row per distinct in-box point with the cached areas of its cell (null when absent)."""
    points = in_box_points(log).select("lon", "lat", "geohash").distinct()
    cache = geo_cache.select("geohash", "areas")
    return points.join(cache, "geohash", "left").select("lon", "lat", "geohash", "areas")


def cache_coverage(log: DataFrame, geo_cache: DataFrame) -> DataFrame:
    """Rows and distinct cells of in-box points per cache status: hit, empty or miss."""
    per_cell = in_box_points(log).groupBy("geohash").agg(F.count(F.lit(1)).alias("rows"))
    cache = geo_cache.select("geohash", "areas", F.lit(True).alias("_cached"))
    j = per_cell.join(cache, "geohash", "left")
    status = (F.when(F.col("_cached").isNull(), F.lit(MISS))
              .when(F.coalesce(F.size("areas") > 0, F.lit(False)), F.lit(HIT))
              .otherwise(F.lit(EMPTY)))
    return (j.groupBy(status.alias("status"))
            .agg(F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("cells")))


def area_tag_counts(log: DataFrame, geo_cache: DataFrame) -> DataFrame:
    """Business-area tag emissions over the log, worked out once per cell."""
    per_cell = in_box_points(log).groupBy("geohash").agg(F.count(F.lit(1)).alias("rows"))
    j = per_cell.join(geo_cache.select("geohash", "areas"), "geohash")
    names = j.select("rows", F.explode("areas").alias("tag")).where(F.col("tag").isNotNull())
    return names.groupBy("tag").agg(F.sum("rows").cast("bigint").alias("emissions"))


def refresh_cache(log: DataFrame, geo_cache: DataFrame, responses: DataFrame) -> DataFrame:
    """The area cache after filling the open cells that the log needs.

    A needed cell is open when the cache lacks it or holds null or no areas. Each
    open cell takes the areas of the response in that cell with the smallest
    (lon, lat, request_id) among those with areas. All other entries are kept as
    stored, so refreshing again changes nothing.
    """
    needed = in_box_points(log).select("geohash").distinct()
    filled_cache = geo_cache.where(F.coalesce(F.size("areas") > 0, F.lit(False))).select("geohash")
    open_cells = needed.join(filled_cache, "geohash", "left_anti")
    answers = business_areas(responses).where(
        F.col("lon").isNotNull() & F.col("lat").isNotNull()
        & F.col("lon").between(-180.0, 180.0) & F.col("lat").between(-90.0, 90.0)
        & (F.size("areas") > 0))
    best = (answers.withColumn("geohash", geohash("lon", "lat"))
            .join(open_cells, "geohash", "left_semi")
            .groupBy("geohash")
            .agg(F.min_by("areas", F.struct("lon", "lat", "request_id")).alias("areas")))
    kept = geo_cache.select("geohash", "areas").join(best.select("geohash"), "geohash", "left_anti")
    return kept.unionByName(best)
