"""Request times as timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def event_time(requestdate: str = "requestdate") -> Column:
    """Request time 'yyyy-MM-dd HH:mm:ss' read as UTC; any other form gives null."""
    c = F.col(requestdate)
    parsed = F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return F.when(c.rlike(_TIME_TEXT), parsed)
