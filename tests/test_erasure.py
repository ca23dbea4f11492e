import pytest

from adlens.operators import erasure
from adlens.operators.erasure import ErasureIncomplete, erase_users
from tests.rows import log_rows

TAGS = "user_key string, day string, tags array<struct<tag:string,weight:int>>"


def _tables(spark):
    # Made-up users: a shared row, a repeated row, a row without ids and one with a null id.
    log = log_rows(spark, {"imei": "1", "mac": "2", "client": 1}, {"imei": "1", "mac": "2", "client": 1}, {"mac": "3", "client": 2},
                   {"client": 3}, {"imei": None, "mac": "2", "client": 4})
    profiles = spark.createDataFrame([("IM: 1", "d1", [("t", 1)]), ("IM: 1", "d2", None), ("MC: 3", "d1", [("t", 2)]), (None, "d1", [])], TAGS)
    return log, profiles


def test_a_user_left_behind_is_reported(spark, scratch, monkeypatch):
    log, profiles = _tables(spark)
    monkeypatch.setattr(erasure, "USER_ID_PRIORITY", [("imei", "IM")])
    with pytest.raises(ErasureIncomplete):
        erase_users(log, profiles, spark.createDataFrame([("MC: 2",)], "user_key string"), scratch)
