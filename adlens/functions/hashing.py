"""The 32-bit string hash of the JVM's String.hashCode as a Column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import col_of

_MOD = 1 << 32


def java_string_hash(c: Column | str) -> Column:
    """sum(u_i * 31^(n-1-i)) over the UTF-16 code units of the text, as a signed int.

    The text is encoded as UTF-16BE and read four hex digits per code unit; the
    running value is kept modulo 2^32 so the 64-bit arithmetic never overflows.
    """
    hx = F.hex(F.encode(col_of(c), "UTF-16BE"))
    n = (F.length(hx) / 4).cast("int")

    def unit(i: Column) -> Column:
        return F.conv(F.substr(hx, i * 4 + 1, F.lit(4)), 16, 10).cast("bigint")

    folded = F.aggregate(
        F.sequence(F.lit(0), n - 1),
        F.lit(0).cast("bigint"),
        lambda acc, i: F.pmod(acc * 31 + unit(i), F.lit(_MOD)),
    )
    unsigned = F.when(n > 0, folded).otherwise(F.lit(0).cast("bigint"))
    return F.when(unsigned >= (1 << 31), unsigned - _MOD).otherwise(unsigned).cast("int")
