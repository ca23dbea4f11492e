import math

import pytest

from adlens.functions.text import parse_double_lenient, parse_int_strict
from adlens.schema import LOG_FIELDS


@pytest.mark.parametrize("text,value", [("+7", 7), ("-3", -3), (" 12", 0), ("1.5", 0), ("1e3", 0),
                                        ("2147483648", 0), ("", 0), ("١٢", 0), (None, 0), ("2147483647", 2147483647)])
def test_int_rules(spark, text, value):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(parse_int_strict("v")).first()[0] == value


@pytest.mark.parametrize("text,value", [(" 12", 12.0), ("1e3", 1000.0), ("1d", 1.0), ("NaN", math.nan),
                                        ("Infinity", math.inf), ("nan", 0.0), ("inf", 0.0), ("abc", 0.0),
                                        ("", 0.0), ("-2.5", -2.5)])
def test_double_rules(spark, text, value):
    df = spark.createDataFrame([(text,)], "v string")
    got = df.select(parse_double_lenient("v")).first()[0]
    assert (math.isnan(got) and math.isnan(value)) or got == value


def _line(n: int) -> str:
    # Field i holds a value that depends on its position, so swapped columns would show.
    vals = []
    for i, (_, kind) in enumerate(LOG_FIELDS[:n] if n <= 85 else LOG_FIELDS + [("x", "string")] * (n - 85)):
        vals.append(str(i) if kind != "string" else f"f{i}")
    return ",".join(vals)
