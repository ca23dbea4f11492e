"""Doubles written as text the way the JVM writes them, with shortest digits.

The notation is the JVM's: plain decimals with at least one fractional digit for
magnitudes from 10^-3 up to 10^7, otherwise one digit, a point, more digits and
an exponent ('1.0E7', '5.0E-4'). The digits are the shortest that read back to
the same double, which older JVMs do not always produce, so the text is built
from Python's shortest representation instead. This runs on report output (one
row per group), never per log row.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _build_formatter():
    # Built as a closure over standard-library modules only, so Spark ships it to
    # the Python workers by value and they need not import this package.
    import decimal
    import math

    def jvm_double_text(v: float) -> str:
        """One double in JVM notation with the shortest digits that read back to it."""
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "Infinity" if v > 0 else "-Infinity"
        if v == 0:
            return "-0.0" if math.copysign(1.0, v) < 0 else "0.0"
        sign = "-" if v < 0 else ""
        t = decimal.Decimal(repr(abs(v))).as_tuple()
        digits = "".join(map(str, t.digits))
        exp = t.exponent
        stripped = digits.rstrip("0")
        exp += len(digits) - len(stripped)
        digits = stripped or "0"
        sci = len(digits) - 1 + exp
        if 1e-3 <= abs(v) < 1e7:
            if sci >= 0:
                whole = digits[:sci + 1].ljust(sci + 1, "0")
                frac = digits[sci + 1:] or "0"
            else:
                whole, frac = "0", "0" * (-sci - 1) + digits
            return f"{sign}{whole}.{frac}"
        return f"{sign}{digits[0]}.{digits[1:] or '0'}E{sci}"

    return jvm_double_text


jvm_double_text = _build_formatter()


def double_text(c: Column) -> Column:
    """A double column as JVM-notation text with shortest digits (Arrow-batched)."""
    fmt = jvm_double_text

    def texts(s: pd.Series) -> pd.Series:
        return s.map(lambda v: None if v is None else fmt(float(v)))

    return F.pandas_udf(texts, "string")(c.cast("double"))
