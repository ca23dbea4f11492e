from pyspark.sql import functions as F

from adlens.functions.ids import all_user_ids, has_any_id_text, primary_user_id
from adlens.operators import stats
from tests.rows import log_rows


def _ids(spark, **cols):
    df = log_rows(spark, cols)
    return df.select(primary_user_id().alias("k"), all_user_ids().alias("ids"),
                     has_any_id_text().alias("passes")).first()


def test_priority_puts_openudid_before_idfa(spark):
    r = _ids(spark, idfa="a", openudid="b")
    assert r.k == "OD: b" and r.ids == ["OD: b", "ID: a"]


def test_white_space_id_passes_the_filter_but_gives_no_key(spark):
    r = _ids(spark, imei=" ")
    assert r.passes and r.k is None and r.ids == []
    r = _ids(spark, mac="\u3000", imeimd5="\t")
    assert r.passes and r.k is None


def test_values_are_kept_untrimmed_and_repeated_values_give_two_ids(spark):
    r = _ids(spark, imei=" 86 ", imeisha1=" 86 ", androididmd5="z")
    assert r.ids == ["IM:  86 ", "ADM: z", "IMS:  86 "]


def test_no_break_space_is_a_value(spark):
    assert _ids(spark, mac="\u00a0").k == "MC: \u00a0"


def test_id_coverage_counts(spark):
    log = log_rows(spark, {"imei": "1"}, {"imei": " "}, {}, {"idfasha1": "x"}, {"mac": None})
    r = stats.id_coverage(log).first()
    assert (r.total_rows, r.filtered_rows, r.keyed_rows) == (5, 3, 2)


def test_raw_ids_are_not_hashed_to_match_digests(spark):
    log = log_rows(spark, {"imei": "abc", "imeimd5": "900150983cd24fb0d6963f7d28e17f72"})
    assert log.select(F.size(all_user_ids())).first()[0] == 2
