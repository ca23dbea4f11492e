import pytest

from adlens.operators import dictionaries_sql, geo_sql, geocode_sql, identity_sql, lines_sql, profiles_sql, tagging_sql
from adlens.plans import jobs
from tests.compare import assert_same_rows
from tests.conftest import tables

CASES = [
    (jobs.log_geo_cells, geo_sql.GEO_CELLS),
    (jobs.geo_point_areas, geo_sql.POINT_AREAS),
    (jobs.geo_nearest_areas, geo_sql.NEAREST_AREAS),
    (jobs.geo_cache_coverage, geo_sql.CACHE_COVERAGE),
    (jobs.app_dict_parsed, dictionaries_sql.APP_DICT_PARSED),
    (jobs.app_dict_conflicts, dictionaries_sql.APP_DICT_CONFLICTS),
    (jobs.stopword_set, dictionaries_sql.STOPWORD_SET),
    (jobs.dict_publish_upsert, dictionaries_sql.PUBLISHED_REGISTRY),
    (jobs.scan_log_fields, lines_sql.LOG_FIELDS),
    (jobs.etl_rejected_lines, lines_sql.REJECTED_LINES),
    (jobs.member_vertices, lines_sql.MEMBER_VERTICES),
    (jobs.profile_history_rollup, profiles_sql.HISTORY_ROLLUP),
    (jobs.profile_day_diff, profiles_sql.DAY_DIFF),
    (jobs.identity_edges, identity_sql.EDGES),
    (jobs.identity_vertices, identity_sql.IDENTITY_VERTICES),
    (jobs.identity_components, identity_sql.IDENTITY_COMPONENTS),
    (jobs.component_size_histogram, identity_sql.SIZE_HISTOGRAM),
    (jobs.identity_numeric_keys, identity_sql.NUMERIC_KEYS),
    (jobs.identity_hot_ids, identity_sql.HOT_IDS),
    (jobs.profile_unified, identity_sql.UNIFIED_PROFILES),
    (jobs.profile_unified_tag_strings, identity_sql.UNIFIED_TAG_STRINGS),
    (jobs.person_profile_history, identity_sql.PERSON_HISTORY),
    (jobs.profile_custom_rules, tagging_sql.CUSTOM_RULE_WEIGHTS),
    (jobs.profile_unified_preview, identity_sql.UNIFIED_PREVIEW),
    (jobs.member_components, identity_sql.MEMBER_COMPONENTS),
    (jobs.member_component_attrs, identity_sql.MEMBER_COMPONENT_ATTRS),
    (jobs.component_members, identity_sql.COMPONENT_MEMBERS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_oracle_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, tables(folder)), sql, tables(folder))




MORE = [
    (jobs.geocode_business_areas, geocode_sql.BUSINESS_AREAS),
    (jobs.geocode_response_status, geocode_sql.RESPONSE_STATUS),
    (jobs.poi_area_counts, geocode_sql.POI_AREA_COUNTS),
    (jobs.poi_type_counts, geocode_sql.POI_TYPE_COUNTS),
    (jobs.geo_cache_refresh, geocode_sql.REFRESHED_CACHE),
    (jobs.log_duplicate_rows, lines_sql.DUPLICATE_ROWS),
    (jobs.etl_typed_log, lines_sql.TYPED_LOG),
    (jobs.components_sql_export, identity_sql.COMPONENTS_EXPORT),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_more_jobs_match_oracle_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, tables(folder)), sql, tables(folder))
