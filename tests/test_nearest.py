import math
import random

from adlens.functions.geo import geohash
from adlens.operators.nearest import nearest_areas
from tests.rows import log_rows


def _cache(spark, places):
    cells = spark.createDataFrame(places, "lon double, lat double, areas array<string>")
    return cells.select(geohash("lon", "lat").alias("geohash"), "areas", "lon", "lat")


def test_nearest_cells_across_borders_and_far_away(spark):
    # Made-up places: dense ones, some beyond the date line, and points around a border between large cells.
    rng = random.Random(5)
    places = [(rng.uniform(-180, 180), rng.uniform(-89, 89), ["far"]) for _ in range(60)]
    places += [(rng.gauss(90, 0.01), rng.gauss(45, 0.01), ["near"]) for _ in range(300)]
    cache = _cache(spark, places)
    points = [(rng.uniform(73, 135), rng.uniform(3, 54)) for _ in range(80)] + [(90 + a, 45 + b) for a in (-1e-4, 0, 1e-4) for b in (-1e-4, 0, 1e-4)]
    log = log_rows(spark, *[{"long": repr(x), "lat": repr(y)} for x, y in points])
    got = {(r.lon, r.lat): r for r in nearest_areas(log, cache.select("geohash", "areas")).collect()}
    assert got.keys() == set(points)

    def distance(x, y, cell):
        # The centre of a cell is within 20 m of the place that it was made from.
        a = math.sin(math.radians(y - cell.lat) / 2) ** 2 + math.cos(math.radians(y)) * math.cos(math.radians(cell.lat)) * math.sin(math.radians(x - cell.lon) / 2) ** 2
        return 2 * 6371000 * math.asin(math.sqrt(a))

    cells = cache.collect()
    for (x, y), r in got.items():
        assert abs(r.distance_m - min(distance(x, y, c) for c in cells)) < 25


def test_unusable_cells_count_as_no_cells(spark):
    log = log_rows(spark, {"long": "100.0", "lat": "30.0"}, {"long": "100.0", "lat": "30.0"}, {"long": "10.0", "lat": "30.0"})
    own = log.select(geohash(log["long"].cast("double"), log["lat"].cast("double")).alias("g")).first().g
    cache = spark.createDataFrame([(own, []), (own[:7], ["short"]), ("aaaaaaaa", ["no geohash"]), ("wm000000", None)], "geohash string, areas array<string>")
    assert [tuple(r) for r in nearest_areas(log, cache).collect()] == [(100.0, 30.0, None, None, None)]
    far = spark.createDataFrame([("s0000000", ["b", "a", None])], "geohash string, areas array<string>")
    (row,) = nearest_areas(log, cache.unionByName(far)).collect()
    assert row.geohash == "s0000000" and row.areas == ["b", "a", None] and row.distance_m > 9e6
