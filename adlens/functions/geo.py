"""Coordinate box tests and geohash cells as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import col_of

# Base-32 alphabet of geohash cells.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# Longitude and latitude limits of the country box used by the geo jobs.
CHINA_BOX = (73.0, 135.0, 3.0, 54.0)


def in_box(lon: Column | str, lat: Column | str, box: tuple[float, float, float, float] = CHINA_BOX) -> Column:
    lon_lo, lon_hi, lat_lo, lat_hi = box
    lon, lat = col_of(lon), col_of(lat)
    return lon.between(lon_lo, lon_hi) & lat.between(lat_lo, lat_hi)


def geohash(lon: Column | str, lat: Column | str, precision: int = 8) -> Column:
    """The geohash cell of a point, ``precision`` characters of 5 bits each.

    Longitude and latitude are quantised to ``5 * precision / 2`` bits by flooring,
    so a point on a cell border belongs to the upper cell; the top edge (longitude
    180, latitude 90) is clamped into the last cell. Bits are interleaved from the
    top, longitude first.
    """
    if precision % 2:
        raise ValueError("precision must be even")
    bits = 5 * precision // 2
    top = (1 << bits) - 1
    scale = float(1 << bits)
    lon, lat = col_of(lon), col_of(lat)
    x = F.least(F.floor((lon + 180.0) / 360.0 * scale).cast("bigint"), F.lit(top).cast("bigint"))
    y = F.least(F.floor((lat + 90.0) / 180.0 * scale).cast("bigint"), F.lit(top).cast("bigint"))

    def bit(k: int) -> Column:
        src = x if k % 2 == 0 else y
        return F.shiftright(src, bits - 1 - k // 2).bitwiseAND(F.lit(1))

    chars = []
    for c in range(precision):
        idx = None
        for j in range(5):
            term = F.shiftleft(bit(5 * c + j), 4 - j)
            idx = term if idx is None else idx + term
        chars.append(F.substr(F.lit(GEOHASH_ALPHABET), (idx + 1).cast("int"), F.lit(1)))
    return F.concat(*chars)


def cell_steps(cell: Column | str, precision: int = 8) -> tuple[Column, Column]:
    """The column and row (x, y) of a geohash cell in the grid of ``precision`` characters, counted from the south-west."""
    cell = col_of(cell)
    digits = [F.instr(F.lit(GEOHASH_ALPHABET), F.substring(cell, c + 1, 1)) - 1 for c in range(precision)]
    steps = []
    for first in (0, 1):  # bits alternate, longitude first
        bits = [F.shiftright(digits[k // 5], 4 - k % 5).bitwiseAND(F.lit(1)) for k in range(first, 5 * precision, 2)]
        steps.append(sum((F.shiftleft(b.cast("bigint"), len(bits) - 1 - n) for n, b in enumerate(bits)), F.lit(0).cast("bigint")))
    return steps[0], steps[1]
