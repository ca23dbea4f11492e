import decimal

import pytest

from adlens.operators import kpi
from tests.rows import log_rows


def _line(session: str, price: str = "1") -> str:
    """A made-up log line of 85 fields."""
    fields = ["0"] * 85
    fields[0], fields[9] = session, price
    return ",".join(fields)


def test_money_is_rounded_once(spark):
    prices = [0.1, 0.7, 49979.84, 1234.567891, 3.3, 1e-7, 99.99] * 5
    rows = [{"provincename": str(k % 9), "requestmode": 2, "iseffective": 1, "isbilling": 1, "isbid": 1, "iswin": 1, "adorderid": 1,
             "winprice": p * (k + 1), "adpayment": 1e22 if k == 0 else 0.0} for k, p in enumerate(prices)]
    exact = {}
    for r in rows:
        exact[r["provincename"]] = exact.get(r["provincename"], 0) + decimal.Decimal(repr(r["winprice"]))
    got = kpi.region_kpis(log_rows(spark, *rows)).collect()
    assert {r.provincename: r.spend for r in got} == {p: float(x / 1000) for p, x in exact.items()}
    assert {r.cost for r in got} == {0.0, 1e19}
