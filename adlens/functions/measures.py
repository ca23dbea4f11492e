"""The nine request, engagement and auction measures of the ad log.

Two rule sets exist. The core rules are the default; the SQL rules count raw and
valid requests for any processnode of at least 1 or 2, and count wins and money
without requiring the bid flag.

Counts are 0/1 flags summed as bigint. Prices are summed as decimals, so the result
does not depend on the order of the rows; what a decimal cannot hold of a price (all of
a price of 10^10 or more, digits beyond the 18th after the point) is summed as a double
beside them. Null, NaN and infinite prices contribute nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURE_NAMES = ["raw_requests", "valid_requests", "ad_requests", "impressions", "clicks",
                 "bids", "wins", "spend", "cost"]
COUNT_NAMES = MEASURE_NAMES[:7]
CORE = "core"
SQL = "sql"


def _i(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def _finite(name: str) -> Column:
    c = F.col(name)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def measure_conditions(rules: str = CORE) -> dict[str, Column]:
    """One boolean condition per measure; spend and cost share the money condition."""
    mode, node = _i("requestmode"), _i("processnode")
    eff, bill, bid, win, order = (_i("iseffective"), _i("isbilling"), _i("isbid"),
                                  _i("iswin"), _i("adorderid"))
    billed = (eff == 1) & (bill == 1)
    if rules == CORE:
        raw = (mode == 1) & node.isin(1, 2, 3)
        valid = (mode == 1) & node.isin(2, 3)
        wins = billed & (bid == 1) & (win == 1) & (order != 0)
        money = wins
    elif rules == SQL:
        raw = (mode == 1) & (node >= 1)
        valid = (mode == 1) & (node >= 2)
        wins = billed & (win == 1) & (order != 0)
        money = billed & (win == 1)
    else:
        raise ValueError(f"unknown rule set {rules!r}")
    return {
        "raw_requests": raw,
        "valid_requests": valid,
        "ad_requests": (mode == 1) & (node == 3),
        "impressions": (mode == 2) & (eff == 1),
        "clicks": (mode == 3) & (eff == 1),
        "bids": billed & (bid == 1),
        "wins": wins,
        "money": money,
    }


def row_measures(rules: str = CORE) -> list[Column]:
    """The nine measures of a single row: seven 0/1 bigint flags, then spend and cost."""
    cond = measure_conditions(rules)
    out = [F.when(cond[n], F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias(n)
           for n in COUNT_NAMES]
    for name, price in (("spend", "winprice"), ("cost", "adpayment")):
        out.append(
            F.when(cond["money"] & _finite(price), F.col(price) / F.lit(1000.0))
            .otherwise(F.lit(0.0)).alias(name)
        )
    return out


def _price_sum(price: str, cond: Column) -> Column:
    """The sum of all finite prices where ``cond`` holds, divided by 1000 and rounded to a double once."""
    counted = cond & _finite(price)
    exact = F.when(F.abs(price) < 1e10, F.col(price).try_cast("decimal(28,18)"))
    rest = F.col(price) - F.coalesce(exact.cast("double"), F.lit(0.0))
    total = lambda x: F.coalesce(F.sum(F.when(counted, x)).cast("double"), F.lit(0.0))
    return total(exact * F.expr("0.001BD")) + total(rest) / 1000


def measure_aggregates(rules: str = CORE) -> list[Column]:
    """Aggregate expressions for the nine measures of a group."""
    cond = measure_conditions(rules)
    out = [F.coalesce(F.sum(F.when(cond[n], F.lit(1)).otherwise(F.lit(0))), F.lit(0))
           .cast("bigint").alias(n) for n in COUNT_NAMES]
    for name, price in (("spend", "winprice"), ("cost", "adpayment")):
        out.append(_price_sum(price, cond["money"]).alias(name))
    return out
