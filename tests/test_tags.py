import pytest

from adlens.operators import tagging_sql as S
from adlens.plans import jobs
from tests.compare import assert_same_rows
from tests.conftest import tables

CASES = [
    (jobs.tag_ad_slot_counts, S.AD_SLOT_COUNTS),
    (jobs.tag_channel_counts, S.CHANNEL_COUNTS),
    (jobs.tag_app_counts, S.APP_COUNTS),
    (jobs.tag_keyword_counts, S.KEYWORD_COUNTS),
    (jobs.tag_device_os_counts, S.DEVICE_OS_COUNTS),
    (jobs.tag_device_network_counts, S.DEVICE_NETWORK_COUNTS),
    (jobs.tag_device_carrier_counts, S.DEVICE_CARRIER_COUNTS),
    (jobs.tag_location_counts, S.LOCATION_COUNTS),
    (jobs.business_area_tags, S.BUSINESS_AREA_COUNTS),
    (jobs.log_row_tags, S.ROW_TAGS),
    (jobs.keyword_top_tags, S.TOP_KEYWORDS),
    (jobs.profile_user_tags, S.USER_TAG_WEIGHTS),
    (jobs.profile_from_stored_dict, S.USER_TAG_WEIGHTS_FROM_REGISTRY),
    (jobs.profile_tag_strings, S.PROFILE_TAG_STRINGS),
    (jobs.profile_daily_upsert, S.DAILY_UPSERT),
    (jobs.user_primary_id, S.PRIMARY_USER_ID),
    (jobs.user_all_ids, S.ALL_USER_IDS),
    (jobs.user_id_coverage, S.ID_COVERAGE),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_tag_job_matches_oracle_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, tables(folder)), sql, tables(folder))
