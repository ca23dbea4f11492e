"""Person vertex lines 'id name age'."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The single white-space characters that separate fields of a person line.
_SEP = "[ \\t\\n\\x0B\\f\\r]"
_INT_TEXT = r"\A[+-]?[0-9]+\z"


def parse_member_lines(lines: DataFrame) -> DataFrame:
    """Typed vertices (id, name, age) from lines split on each single white-space character.

    A run of two separators gives an empty field; empty fields at the end are
    removed. Lines need three or more fields, a 64-bit integer id and a 32-bit
    integer age; all other lines are dropped. Repeated lines stay repeated.
    """
    trimmed = F.regexp_replace(F.col("value"), _SEP + "+\\z", "")
    f = F.split(trimmed, _SEP, -1)
    id_txt, age_txt = F.get(f, 0), F.get(f, 2)
    parsed = lines.select(
        F.size(f).alias("n"),
        F.when(id_txt.rlike(_INT_TEXT), id_txt.try_cast("bigint")).alias("id"),
        F.get(f, 1).alias("name"),
        F.when(age_txt.rlike(_INT_TEXT), age_txt.try_cast("int")).alias("age"),
    )
    return (parsed.where((F.col("n") >= 3) & F.col("id").isNotNull() & F.col("age").isNotNull())
            .select("id", "name", "age"))
