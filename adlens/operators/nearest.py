"""Nearest cached business areas: for every point the closest geohash cell that has any.

Geohash cells form a tree: each cell holds up to 32 cells with one more character. All points go down
that tree together, one character per step. A point keeps a cell only while the cell's nearest corner is
no farther away than a cached cell that the point has already seen. So a point meets a handful of cells
per step and never the whole cache, and the answer is exact, across cell borders and at any distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.geo import GEOHASH_ALPHABET, cell_steps
from adlens.operators.geo import in_box_points

EARTH_RADIUS_M = 6371000.0
PRECISION = 8
# Levels of the tree that hold at most 32 and 1,024 cells, whatever the size of the cache.
SMALL_LEVELS = 2


def _half_chord(a: Column, b: Column) -> Column:
    """The squared sine of half the angle between two longitudes or latitudes in degrees."""
    return F.pow(F.sin(F.radians(a - b) / 2), 2)


def _apart(lon: Column, lat: Column, lon2: Column, lat2: Column) -> Column:
    """The squared sine of half the angle between two points, which grows with their distance."""
    return _half_chord(lat, lat2) + F.cos(F.radians(lat)) * F.cos(F.radians(lat2)) * _half_chord(lon, lon2)


def _at_least_apart(lon: Column, lat: Column, box: Column) -> Column:
    """A lower bound of ``_apart`` for all points of a box of longitudes and latitudes."""
    off = lambda v, lo, hi: F.when(v.between(lo, hi), F.lit(0.0)).otherwise(F.least(_half_chord(v, lo), _half_chord(v, hi)))
    narrow = F.least(F.cos(F.radians(box["south"])), F.cos(F.radians(box["north"])))
    return (off(lat, box["south"], box["north"])
            + F.cos(F.radians(lat)) * F.greatest(narrow, F.lit(0.0)) * off(lon, box["west"], box["east"]))


def _cells(candidates: DataFrame, length: int) -> DataFrame:
    """The cells of ``length`` characters that hold candidates: their box and the centre of one candidate."""
    lon_bits, lat_bits = (5 * length + 1) // 2, 5 * length // 2
    column, row = (F.shiftright(c, 5 * PRECISION // 2 - bits) for c, bits in (("x", lon_bits), ("y", lat_bits)))
    edge = lambda step, bits, span: step * (span / (1 << bits)) - span / 2
    box = F.struct(edge(column, lon_bits, 360.0).alias("west"), edge(column + 1, lon_bits, 360.0).alias("east"),
                   edge(row, lat_bits, 180.0).alias("south"), edge(row + 1, lat_bits, 180.0).alias("north"))
    return (candidates.groupBy(F.substring("geohash", 1, length).alias("cell"))
            .agg(F.min(F.struct("geohash", "at")).alias("one"), F.first(box).alias("box"))
            .select("cell", F.substring("cell", 1, length - 1).alias("within"), "box", F.col("one.at").alias("one")))


def nearest_areas(log: DataFrame, geo_cache: DataFrame) -> DataFrame:
    """(lon, lat, geohash, distance_m, areas): every distinct in-box point with the nearest cached cell that has areas.

    Distances are great-circle distances in metres to the centre of the cell; of cells equally far away the smallest
    geohash counts. Cached cells without areas, or whose key is no geohash of 8 characters, are ignored. Without any
    usable cell, points have nulls.
    """
    points = in_box_points(log).select("lon", "lat").distinct()
    usable = geo_cache.where((F.size("areas") > 0) & F.col("geohash").rlike(rf"\A[{GEOHASH_ALPHABET}]{{{PRECISION}}}\z"))
    x, y = cell_steps("geohash", PRECISION)
    half = 1 << (5 * PRECISION // 2)
    candidates = (usable.select("geohash", x.alias("x"), y.alias("y"))
                  .withColumn("at", F.struct(((F.col("x") + 0.5) * (360.0 / half) - 180.0).alias("lon"),
                                             ((F.col("y") + 0.5) * (180.0 / half) - 90.0).alias("lat"))))
    lon, lat = F.col("lon"), F.col("lat")
    # Every point starts with the 32 cells of one character.
    found = points.withColumn("cell", F.explode(F.split(F.lit(GEOHASH_ALPHABET), "")))
    for length in range(1, PRECISION + 1):
        cells = _cells(candidates, length)
        if length <= SMALL_LEVELS:
            cells = F.broadcast(cells)
        near = found.join(cells, "cell") if length == 1 else found.withColumnRenamed("cell", "within").join(cells, "within")
        seen = near.select("lon", "lat", "cell", _apart(lon, lat, F.col("one.lon"), F.col("one.lat")).alias("apart"),
                           _at_least_apart(lon, lat, F.col("box")).alias("at_least"))
        # Rounding must not drop the cell of the nearest candidate, so the bound gets a little slack.
        nearest = F.min("apart").over(Window.partitionBy("lon", "lat"))
        found = seen.withColumn("nearest", nearest).where(F.col("at_least") <= F.col("nearest") * (1 + 1e-9) + 1e-18)
        found = found.select("lon", "lat", "cell", *(["apart"] if length == PRECISION else []))
    distance = 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least("apart", F.lit(1.0))))
    best = (found.groupBy("lon", "lat").agg(F.min(F.struct(distance.alias("distance_m"), F.col("cell").alias("geohash"))).alias("best"))
            .select("lon", "lat", "best.geohash", "best.distance_m")
            .join(usable.select("geohash", "areas"), "geohash"))
    return points.join(best, ["lon", "lat"], "left").select("lon", "lat", "geohash", "distance_m", "areas")
