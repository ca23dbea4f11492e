import pytest

from adlens.functions import tags as R
from adlens.operators import tagging
from tests.rows import log_rows


def _tags(spark, rows, rules, **side):
    em = tagging.tag_emissions(log_rows(spark, *rows), ["sessionid"], rules, **side)
    out = {}
    for r in em.collect():
        out.setdefault(r.sessionid, []).append(r.tag)
    return out


def test_slot_type_codes(spark):
    rows = [{"sessionid": str(i), "adspacetype": t} for i, t in enumerate([3, 12, 123, 0, -1, None, 9, 10])]
    got = _tags(spark, rows, [R.SLOT_TYPE])
    assert got == {"0": ["LC03"], "1": ["LC12"], "2": ["LC123"], "6": ["LC09"], "7": ["LC10"]}


def test_slot_name_and_channel(spark):
    rows = [{"sessionid": "a", "adspacetypename": "banner", "adplatformproviderid": 100002},
            {"sessionid": "b", "adspacetypename": "\u3000", "adplatformproviderid": None}]
    assert _tags(spark, rows, [R.SLOT_NAME, R.CHANNEL]) == {"a": ["LNbanner", "CN100002"], "b": ["CN0"]}


def test_app_names_fall_back_to_the_dictionary_then_the_id(spark):
    app_dict = spark.createDataFrame([("a1", "Dict One"), ("a2", "")], "appid string, appname string")
    rows = [{"sessionid": "named", "appname": "Mine", "appid": "a1"},
            {"sessionid": "known", "appname": "", "appid": "a1"},
            {"sessionid": "tabbed", "appname": "\t", "appid": "a1"},
            {"sessionid": "unknown", "appname": " ", "appid": "x"},
            {"sessionid": "blankdict", "appname": None, "appid": "a2"},
            {"sessionid": "none", "appname": "", "appid": "\u3000"}]
    got = _tags(spark, rows, [R.APP], app_dict=app_dict)
    assert got == {"named": ["APPMine"], "known": ["APPDict One"], "tabbed": ["APPDict One"],
                   "unknown": ["APPx"], "blankdict": ["APP"]}


def test_keywords_keep_three_to_eight_characters_and_drop_stop_words(spark):
    stop = spark.createDataFrame([("促销品",), ("样例词",)], "word string")
    rows = [{"sessionid": "k", "keywords": "ab|abc|abc|12345678|123456789|促销品||样例词 |x"},
            {"sessionid": "n", "keywords": None}]
    assert _tags(spark, rows, [R.KEYWORDS], stopwords=stop) == {"k": ["Kabc", "Kabc", "K12345678", "K样例词 "]}


def test_device_codes_match_exactly(spark):
    rows = [{"sessionid": "1", "client": 1, "networkmannername": "Wifi", "ispname": "移动"},
            {"sessionid": "2", "client": 4, "networkmannername": "WIFI", "ispname": "电信"},
            {"sessionid": "3", "client": None, "networkmannername": None, "ispname": None},
            {"sessionid": "4", "client": 3, "networkmannername": "2G", "ispname": "联通"}]
    got = _tags(spark, rows, [R.CLIENT, R.NETWORK, R.CARRIER])
    assert got == {"1": ["D00010001", "D00020001", "D00030001"], "2": ["D00010004", "D00020005", "D00030003"],
                   "3": ["D00010004", "D00020005", "D00030004"], "4": ["D00010003", "D00020004", "D00030002"]}


@pytest.mark.parametrize("province,city,expected", [
    ("P", "C", ["ZPP", "ZCC"]), ("", "C", ["ZCC"]), ("\t", "\u3000", []), ("未知", " ", ["ZP未知"]),
    (None, "\u00a0", ["ZC\u00a0"]),
])
def test_location_tags_skip_blank_names(spark, province, city, expected):
    got = _tags(spark, [{"sessionid": "r", "provincename": province, "cityname": city}], [R.LOCATION])
    assert got.get("r", []) == expected


def test_row_tags_follow_rule_order(spark):
    app_dict = spark.createDataFrame([("a1", "One")], "appid string, appname string")
    stop = spark.createDataFrame([("stop",)], "word string")
    cache = spark.createDataFrame([("y0000000", ["Harbor", "Market"])], "geohash string, areas array<string>")
    row = {"sessionid": "r", "adspacetype": 2, "adspacetypename": "n", "adplatformproviderid": 7,
           "appid": "a1", "keywords": "stop|word", "client": 2, "networkmannername": "4G", "ispname": "x",
           "provincename": "P", "cityname": "C", "long": "90.0", "lat": "45.0"}
    out = tagging.row_tags(log_rows(spark, row), app_dict, stop, cache).first()
    assert [t.tag for t in out.tags] == ["LC02", "LNn", "CN7", "APPOne", "Kword", "D00010002", "D00020002",
                                         "D00030004", "ZPP", "ZCC", "Harbor", "Market"]
    assert {t.weight for t in out.tags} == {1}


def test_custom_rule_lists_run_in_order(spark):
    from pyspark.sql import functions as F
    log = log_rows(spark, {"sessionid": "r", "provincename": "P", "keywords": "a|b"},
                   {"sessionid": "q", "provincename": None, "keywords": None})
    rules = [F.array(F.concat(F.lit("X"), F.col("provincename"))), F.split("keywords", r"\|")]
    got = [(r.sessionid, r.tag, r.weight) for r in tagging.apply_tag_rules(log, rules, ["sessionid"]).collect()]
    assert got == [("r", "XP", 1), ("r", "a", 1), ("r", "b", 1)]


def test_identity_vertices_put_the_tags_on_the_first_id(spark):
    from adlens.operators.identity import identity_vertices
    app_dict = spark.createDataFrame([], "appid string, appname string")
    stop = spark.createDataFrame([], "word string")
    log = log_rows(spark, {"imei": "1", "mac": "2", "client": 1}, {"imei": "1", "client": 2}, {"client": 3})
    rows = sorted((r.id, tuple(t.tag for t in r.tags)) for r in identity_vertices(log, app_dict, stop).collect())
    assert rows == [("IM: 1", ("CN0", "D00010001", "D00020005", "D00030004")),
                    ("IM: 1", ("CN0", "D00010002", "D00020005", "D00030004")), ("MC: 2", ())]
