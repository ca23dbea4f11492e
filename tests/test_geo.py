import random

import pytest
from pyspark.sql import functions as F

from adlens.functions.geo import GEOHASH_ALPHABET, geohash, in_box
from adlens.functions.hashing import java_string_hash
from adlens.functions.text import parse_coordinate
from adlens.operators import geo
from tests.rows import log_rows


def _bisect_geohash(lat: float, lon: float, precision: int = 8) -> str:
    """Textbook geohash by interval bisection, longitude first."""
    lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
    bits, out, even = [], [], True
    while len(out) < precision:
        if even:
            mid = (lon_lo + lon_hi) / 2
            bits.append(1 if lon >= mid else 0)
            lon_lo, lon_hi = (mid, lon_hi) if lon >= mid else (lon_lo, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            bits.append(1 if lat >= mid else 0)
            lat_lo, lat_hi = (mid, lat_hi) if lat >= mid else (lat_lo, mid)
        even = not even
        if len(bits) == 5:
            out.append(GEOHASH_ALPHABET[int("".join(map(str, bits)), 2)])
            bits = []
    return "".join(out)


def test_known_cells(spark):
    df = spark.createDataFrame([(90.0, 45.0), (180.0, 90.0), (-180.0, -90.0)],
                               "lon double, lat double")
    got = [r[0] for r in df.select(geohash("lon", "lat")).collect()]
    assert got == ["y0000000", "zzzzzzzz", "00000000"]


def test_cells_match_bisection_on_random_points(spark):
    rnd = random.Random(3)
    pts = [(rnd.uniform(73, 135), rnd.uniform(3, 54)) for _ in range(500)]
    pts += [(lon, lat) for lon in (73.0, 90.0, 112.5, 135.0) for lat in (3.0, 22.5, 45.0, 54.0)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    for r in df.select("lon", "lat", geohash("lon", "lat").alias("g")).collect():
        assert r.g == _bisect_geohash(r.lat, r.lon), (r.lon, r.lat)


@pytest.mark.parametrize("lon,lat,inside", [
    ("73", "3", True), ("135", "54", True), ("72.999", "30", False), ("bad", "30", False),
    (" 116.3 ", "39.9", True), ("116.3d", "39.9f", True), ("1.163e2", "3.99E1", True), ("", "", False),
    (None, "30", False), ("39.9", "116.3", False),
])
def test_bounding_box(spark, lon, lat, inside):
    df = spark.createDataFrame([(lon, lat)], "long string, lat string")
    r = df.select(in_box(parse_coordinate("long"), parse_coordinate("lat")).alias("b")).first()
    assert r.b is inside


def test_same_point_written_differently_is_one_point(spark):
    log = log_rows(spark, {"long": "116.5", "lat": "39.5"}, {"long": " 116.50 ", "lat": "3.95e1"},
                   {"long": "0", "lat": "0"})
    cells = geo.geo_cells(log).collect()
    assert [(c.lon, c.lat, c.rows) for c in cells] == [(116.5, 39.5, 2)]


def test_cache_coverage_statuses(spark):
    log = log_rows(spark, {"long": "90", "lat": "45"}, {"long": "90.0", "lat": "45.0"},
                   {"long": "112.5", "lat": "22.5"}, {"long": "100", "lat": "30"})
    cache = spark.createDataFrame([("y0000000", ["A"]), ("ws000000", [])], "geohash string, areas array<string>")
    got = {r.status: (r.rows, r.cells) for r in geo.cache_coverage(log, cache).collect()}
    assert got == {"hit": (2, 1), "empty": (1, 1), "miss": (1, 1)}


def _java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_string_hash_matches_the_jvm_rule(spark):
    rnd = random.Random(5)
    words = ["IM: Aa", "IM: BB", "", "a", "IM: 860075644711751", "移动联通", "emoji \U0001F600 x"]
    words += ["".join(rnd.choice("abcXYZ09: 中\U0001F601") for _ in range(rnd.randint(1, 40))) for _ in range(200)]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(java_string_hash(F.col("w"))).collect()]
    assert got == [_java_hash(w) for w in words]
    assert got[0] == got[1] == -2132167414
