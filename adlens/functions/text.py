"""Text tests and number parsing with Java's rules, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's notion of white space: tab to carriage return, U+001C to U+001F, and the
# Unicode space, line and paragraph separators except the no-break spaces.
_NON_SPACE = r"\P{javaWhitespace}"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_blank(c: Column | str) -> Column:
    """True when the text holds at least one non-white-space character; null is blank."""
    return F.coalesce(col_of(c).rlike(_NON_SPACE), F.lit(False))


def key_text(c: Column | str) -> Column:
    """A grouping key as exact text, with null read as the empty string."""
    return F.coalesce(col_of(c), F.lit(""))


def int_or_null(c: Column | str) -> Column:
    """Text to a 32-bit int the way Integer.parseInt reads it, null when that fails.

    Only an optional sign and ASCII digits are accepted: padding, fractions,
    exponents and values outside the int range all give null.
    """
    c = col_of(c)
    return F.when(c.rlike(r"\A[+-]?[0-9]+\z"), c.try_cast("int"))


def parse_int_strict(c: Column | str) -> Column:
    """As ``int_or_null``, with 0 for text that is not an int."""
    return F.coalesce(int_or_null(c), F.lit(0))


# Non-finite spellings that Spark's cast accepts but Double.parseDouble rejects: any
# case of nan, inf and infinity other than exactly NaN and Infinity.
_SPARK_ONLY_NON_FINITE = r"\A[\x00-\x20]*[+-]?(?!(?:NaN|Infinity)[\x00-\x20]*\z)(?i:nan|inf|infinity)[\x00-\x20]*\z"


def double_or_null(c: Column | str) -> Column:
    """Text to a double the way Double.parseDouble reads it, null when that fails.

    Surrounding white space, exponents and a trailing d or f are accepted, as are
    the spellings NaN and Infinity; Spark's extra spellings (inf, nan in other
    cases) are rejected so that only what Java accepts parses.
    """
    c = col_of(c)
    return F.when(~c.rlike(_SPARK_ONLY_NON_FINITE), c.try_cast("double"))


def parse_double_lenient(c: Column | str) -> Column:
    """As ``double_or_null``, with 0.0 for text that is not a double."""
    return F.coalesce(double_or_null(c), F.lit(0.0))


def parse_coordinate(c: Column | str) -> Column:
    """A coordinate text as a double; unparsable or null text reads as 0."""
    return F.coalesce(col_of(c).try_cast("double"), F.lit(0.0))


# Join keys given to rows that need no lookup start with this character, which no
# real key holds, so they never match.
NO_LOOKUP_PREFIX = "\u0000"


def lookup_key(key: Column, needed: Column) -> Column:
    """``key`` where a row needs the lookup, else a never-matching key that spreads the rows.

    In a left join this keeps the same rows and matches, but rows that cannot or
    need not match (a null key, or a row whose value is already present) no longer
    share one key, so they cannot pile into one partition of a shuffle join. They are
    spread by the partition they were read in, which takes no further column.
    """
    return F.when(needed & key.isNotNull(), key).otherwise(
        F.concat(F.lit(NO_LOOKUP_PREFIX), F.spark_partition_id().cast("string")))
