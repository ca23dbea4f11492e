"""Prefixed device ids of a log row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import not_blank
from adlens.schema import USER_ID_PRIORITY


def _prefixed(column: str, prefix: str) -> Column:
    return F.when(not_blank(column), F.concat(F.lit(prefix + ": "), F.col(column)))


def all_user_ids(priority: list[tuple[str, str]] = USER_ID_PRIORITY) -> Column:
    """All non-blank ids of the row in priority order, each as 'PREFIX: value'."""
    return F.array_compact(F.array(*[_prefixed(c, p) for c, p in priority]))


def primary_user_id(priority: list[tuple[str, str]] = USER_ID_PRIORITY) -> Column:
    """The first non-blank id of the row, prefixed, or null when every id is blank."""
    return F.coalesce(*[_prefixed(c, p) for c, p in priority])


def has_any_id_text(priority: list[tuple[str, str]] = USER_ID_PRIORITY) -> Column:
    """The loose id filter: some id column is neither null nor ''.

    White-space-only ids pass this filter although they give no usable key.
    """
    conds = [F.coalesce(F.col(c) != F.lit(""), F.lit(False)) for c, _ in priority]
    out = conds[0]
    for cond in conds[1:]:
        out = out | cond
    return out
