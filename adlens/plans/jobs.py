"""One function per named job, each taking ``(spark, tables_dir)`` and returning a DataFrame.

``tables_dir`` holds the input tables as ``<name>.parquet``. Jobs that write
(SQL sinks aside) write into a fresh run folder under the session's shared
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import tags as R
from adlens.functions.ids import all_user_ids, primary_user_id
from adlens.functions.measures import CORE, SQL
from adlens.functions.text import not_blank
from adlens.operators import audience, click_rates, clicks, geo, identity, kpi, members, nearest, persons, poi, profiles, segments, stats, tagging
from adlens.plans import inputs as I
from adlens.session import run_folder
from adlens.sources import landing, sinks
from adlens.sources.dictionaries import app_dict_conflicts as _dict_conflicts
from adlens.sources.dictionaries import publish_app_registry
from adlens.sources.geocode import business_areas, response_status
from adlens.sources.log_text import rejected_lines, typed_log, write_typed_log
from adlens.sources.log_text import scan_log_fields as _scan_fields
from adlens.sources.tables import ADLOG, APP_DICT_LINES, read_table, table_path
from adlens.streaming import clicks as click_streams
from adlens.streaming import jobs as streams

# Day parameters of the profile-history jobs when run without arguments.
UPSERT_DAY = "2026-06-07"
ROLLUP_FIRST_DAY = "2026-06-01"
ROLLUP_LAST_DAY = "2026-06-07"
DIFF_DAY_A = "2026-06-06"
DIFF_DAY_B = "2026-06-07"
# Impressions from this day on are scored with what was learnt from earlier days.
SCORE_FROM = "2026-06-05"


# Reports ------------------------------------------------------------------------------

def report_region_kpis(spark: SparkSession, d: str) -> DataFrame:
    """The nine measures per province and city (core rules), the flagship report."""
    return kpi.region_kpis(I.log(spark, d), CORE)


def report_region_kpis_sql(spark: SparkSession, d: str) -> DataFrame:
    """The nine measures per province and city under the looser SQL rule set."""
    return kpi.region_kpis(I.log(spark, d), SQL)


def report_carrier_kpis(spark: SparkSession, d: str) -> DataFrame:
    """The nine measures per mobile carrier name (exact text, null as '')."""
    return kpi.column_kpis(I.log(spark, d), "ispname")


def report_network_kpis(spark: SparkSession, d: str) -> DataFrame:
    """The nine measures per network type name (exact text, null as '')."""
    return kpi.column_kpis(I.log(spark, d), "networkmannername")


def report_os_kpis(spark: SparkSession, d: str) -> DataFrame:
    """The nine measures per operating-system version (exact text, null as '')."""
    return kpi.column_kpis(I.log(spark, d), "osversion")


def report_client_kpis(spark: SparkSession, d: str) -> DataFrame:
    """The nine measures per platform code (null as 0)."""
    return kpi.client_kpis(I.log(spark, d))


def report_media_kpis(spark: SparkSession, d: str) -> DataFrame:
    """The nine measures per app name, blank names filled from the app dictionary."""
    return kpi.media_kpis(I.log(spark, d), I.app_dict(spark, d))


def report_region_app_kpis(spark: SparkSession, d: str) -> DataFrame:
    """The nine measures per province and app name, blank names filled from the dictionary."""
    return kpi.region_app_kpis(I.log(spark, d), I.app_dict(spark, d))


def report_app_daily_kpis(spark: SparkSession, d: str) -> DataFrame:
    """Measures per app name and calendar day: the media report over time."""
    return kpi.app_daily_kpis(I.log(spark, d), I.app_dict(spark, d))


def report_daily_kpis(spark: SparkSession, d: str) -> DataFrame:
    """The nine measures per calendar day of the request time (null for unreadable days)."""
    return kpi.daily_kpis(I.log(spark, d))


def report_region_counts(spark: SparkSession, d: str, jdbc_url: str | None = None,
                         jdbc_table: str = "region_counts", jdbc_properties: dict | None = None) -> DataFrame:
    """Rows per province and city; with ``jdbc_url`` also appended to a SQL table."""
    counts = kpi.region_counts(I.log(spark, d))
    if jdbc_url:
        sinks.append_jdbc(counts, jdbc_url, jdbc_table, jdbc_properties)
    return counts


def report_region_json(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Rows per province and city, also written as JSON with one folder per province and city."""
    counts = kpi.region_counts(I.log(spark, d))
    out = out or run_folder(spark, "report_region_json")
    sinks.write_partitioned_json(counts, out, kpi.REGION_KEYS)
    return counts


def report_region_lines(spark: SparkSession, d: str) -> DataFrame:
    """The region report as text lines '(province,city),v1,...,v9'."""
    return kpi.report_lines(kpi.region_kpis(I.log(spark, d)))


def kpi_row_measures(spark: SparkSession, d: str) -> DataFrame:
    """The nine core measures of every single log row."""
    return kpi.row_kpis(I.log(spark, d), CORE)


def kpi_row_measures_sql(spark: SparkSession, d: str) -> DataFrame:
    """The nine measures of every single log row under the SQL rule set."""
    return kpi.row_kpis(I.log(spark, d), SQL)


# Streams ------------------------------------------------------------------------------

def report_kpis_stream(spark: SparkSession, d: str) -> DataFrame:
    """The region report kept current while the log is read as a stream."""
    run = run_folder(spark, "report_kpis_stream")
    return streams.region_kpis_stream(spark, table_path(d, ADLOG), f"{run}/table", f"{run}/checkpoint")


def report_hourly_kpis_stream(spark: SparkSession, d: str) -> DataFrame:
    """The nine measures per event-time hour from the log read as a stream."""
    run = run_folder(spark, "report_hourly_kpis_stream")
    return streams.hourly_kpis_stream(spark, table_path(d, ADLOG), f"{run}/table", f"{run}/checkpoint")


def profile_stream_upsert(spark: SparkSession, d: str) -> DataFrame:
    """Daily (user, day, tag, weight) profiles merged batch by batch from the log as a stream."""
    run = run_folder(spark, "profile_stream_upsert")
    return streams.profile_stream(spark, table_path(d, ADLOG), f"{run}/table", f"{run}/checkpoint",
                                  I.app_dict(spark, d), I.stopwords(spark, d), I.geo_cache(spark, d))


# Tags ---------------------------------------------------------------------------------

def _rule_counts(spark: SparkSession, d: str, rules, **side) -> DataFrame:
    return tagging.tag_counts(tagging.tag_emissions(I.log(spark, d), [], rules, **side))


def tag_ad_slot_counts(spark: SparkSession, d: str) -> DataFrame:
    """Emissions of the slot type (LC) and slot name (LN) tags."""
    return _rule_counts(spark, d, [R.SLOT_TYPE, R.SLOT_NAME])


def tag_channel_counts(spark: SparkSession, d: str) -> DataFrame:
    """Emissions of the ad channel (CN) tags."""
    return _rule_counts(spark, d, [R.CHANNEL])


def tag_app_counts(spark: SparkSession, d: str) -> DataFrame:
    """Emissions of the app (APP) tags, names filled from the dictionary."""
    return _rule_counts(spark, d, [R.APP], app_dict=I.app_dict(spark, d))


def tag_keyword_counts(spark: SparkSession, d: str) -> DataFrame:
    """Emissions of the keyword (K) tags after length and stop-word filtering."""
    return tagging.keyword_counts(I.log(spark, d), I.stopwords(spark, d))


def tag_device_os_counts(spark: SparkSession, d: str) -> DataFrame:
    """Emissions of the platform (D0001000n) tags."""
    return _rule_counts(spark, d, [R.CLIENT])


def tag_device_network_counts(spark: SparkSession, d: str) -> DataFrame:
    """Emissions of the network (D0002000n) tags."""
    return _rule_counts(spark, d, [R.NETWORK])


def tag_device_carrier_counts(spark: SparkSession, d: str) -> DataFrame:
    """Emissions of the carrier (D0003000n) tags."""
    return _rule_counts(spark, d, [R.CARRIER])


def tag_location_counts(spark: SparkSession, d: str) -> DataFrame:
    """Emissions of the province (ZP) and city (ZC) tags."""
    return _rule_counts(spark, d, [R.LOCATION])


def business_area_tags(spark: SparkSession, d: str) -> DataFrame:
    """Emissions of business-area tags of in-box points, looked up per geohash cell."""
    return geo.area_tag_counts(I.log(spark, d), I.geo_cache(spark, d))


def log_row_tags(spark: SparkSession, d: str) -> DataFrame:
    """Every log row's tags in rule order."""
    return tagging.row_tags(I.log(spark, d), I.app_dict(spark, d), I.stopwords(spark, d),
                            I.geo_cache(spark, d))


def keyword_top_tags(spark: SparkSession, d: str) -> DataFrame:
    """The 100 keyword tags with most emissions, ranked."""
    return tagging.top_keywords(I.log(spark, d), I.stopwords(spark, d))


def keyword_heavy_hitters_approx(spark: SparkSession, d: str) -> DataFrame:
    """Keyword tags with at least 0.1% of all keyword emissions."""
    return tagging.keyword_heavy_hitters(I.log(spark, d), I.stopwords(spark, d))


# Users and profiles -------------------------------------------------------------------

def user_primary_id(spark: SparkSession, d: str) -> DataFrame:
    """Each row's primary user key: its first non-blank device id, prefixed."""
    return I.log(spark, d).select("sessionid", primary_user_id().alias("user_key"))


def user_all_ids(spark: SparkSession, d: str) -> DataFrame:
    """Each row's prefixed device ids in priority order."""
    return I.log(spark, d).select("sessionid", all_user_ids().alias("ids"))


def user_id_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Rows in total, rows passing the loose id filter and rows with a usable id."""
    return stats.id_coverage(I.log(spark, d))


def profile_user_tags(spark: SparkSession, d: str) -> DataFrame:
    """Weighted tag profile per primary user key, all rules applied."""
    return tagging.user_tag_weights(I.log(spark, d), I.app_dict(spark, d), I.stopwords(spark, d),
                                    I.geo_cache(spark, d))


def profile_from_stored_dict(spark: SparkSession, d: str) -> DataFrame:
    """User profiles without business areas, app names from the published registry."""
    registry = I.app_registry(spark, d).select("appid", "appname")
    return tagging.user_tag_weights(I.log(spark, d), registry, I.stopwords(spark, d))


def device_rule() -> Column:
    """'DV' + the device model, at weight 1."""
    return F.array(F.when(not_blank("device"), F.concat(F.lit("DV"), F.col("device"))))


def clicked_keyword_rule() -> Column:
    """'Q' + each keyword, at weight 3 on effective clicks and 1 elsewhere."""
    clicked = F.coalesce((F.col("requestmode") == 3) & (F.col("iseffective") == 1), F.lit(False))
    tokens = F.filter(F.split("keywords", r"\|", -1), lambda t: t != "")
    return F.transform(tokens, lambda t: F.struct(F.concat(F.lit("Q"), t).alias("tag"),
                                                  F.when(clicked, 3).otherwise(1).cast("bigint").alias("weight")))


def profile_custom_rules(spark: SparkSession, d: str, rules: list[Column] | None = None) -> DataFrame:
    """User profiles from the caller's own rules; by default devices and clicked keywords."""
    return tagging.rule_weights(tagging.keyed_log(I.log(spark, d)), rules or [device_rule(), clicked_keyword_rule()])


def profile_tag_strings(spark: SparkSession, d: str) -> DataFrame:
    """Each user's profile as the stored text 'tag,weight,tag,weight'."""
    return profiles.tag_strings(profile_user_tags(spark, d))


def user_segment_clusters(spark: SparkSession, d: str, k: int = segments.DEFAULT_SEGMENTS) -> DataFrame:
    """Audience segments by k-means over the users' tag profiles."""
    return segments.segment_users(profile_user_tags(spark, d), k=k)


def profile_history_rollup(spark: SparkSession, d: str, first_day: str = ROLLUP_FIRST_DAY,
                           last_day: str = ROLLUP_LAST_DAY) -> DataFrame:
    """Stored daily tag weights summed per user and tag over a range of days."""
    return profiles.history_rollup(I.history(spark, d), first_day, last_day)


def profile_day_diff(spark: SparkSession, d: str, day_a: str = DIFF_DAY_A,
                     day_b: str = DIFF_DAY_B) -> DataFrame:
    """Tags whose summed weight differs for a user between two stored days."""
    return profiles.day_diff(I.history(spark, d), day_a, day_b)


def profile_daily_upsert(spark: SparkSession, d: str, day: str = UPSERT_DAY,
                         table: str | None = None) -> DataFrame:
    """The stored profile table after writing today's profiles under ``day``."""
    table = table or f"{run_folder(spark, 'profile_daily_upsert')}/profiles"
    seed = I.history(spark, d).select("user_key", "day", "tags")
    return profiles.upsert_daily_profiles(spark, table, profile_user_tags(spark, d), day, seed=seed)


# Clicks and audiences -----------------------------------------------------------------

def click_last_impression(spark: SparkSession, d: str) -> DataFrame:
    """Each click with the last impression of the same advertiser that the user had seen by then."""
    return clicks.last_impressions(I.log(spark, d))


def click_impressions_stream(spark: SparkSession, d: str) -> DataFrame:
    """Each click with the impressions its user had seen within the day before, kept current from the log as a stream."""
    run = run_folder(spark, "click_impressions_stream")
    return click_streams.click_impressions_stream(spark, table_path(d, ADLOG), f"{run}/table", f"{run}/checkpoint")


def click_rate_model(spark: SparkSession, d: str, first_day: str = SCORE_FROM) -> DataFrame:
    """How likely each impression from ``first_day`` on is to be clicked, learnt from earlier days."""
    return click_rates.click_rates(I.log(spark, d), first_day)


def advertiser_person_reach(spark: SparkSession, d: str) -> DataFrame:
    """Impressions, clicks and exact numbers of persons reached and clicking, per advertiser."""
    return clicks.person_reach(I.log(spark, d), identity_components(spark, d))


def advertiser_reach_any_days(spark: SparkSession, d: str, ranges: DataFrame | None = None, table: str | None = None) -> DataFrame:
    """Estimated distinct users per advertiser over ranges of days (first_day, last_day), from stored daily sketches.

    The sketches are made from the log unless ``table`` holds a snapshot of them. Without
    ``ranges`` each stored day gives the seven days that end with it.
    """
    table = table or f"{run_folder(spark, 'advertiser_reach_any_days')}/summaries"
    summaries = sinks.latest_snapshot(spark, table)
    if summaries is None:
        sinks.write_snapshot(clicks.daily_reach(I.log(spark, d)), table)
        summaries = sinks.latest_snapshot(spark, table)
    if ranges is None:
        ranges = summaries.select(F.date_sub("day", 6).alias("first_day"), F.col("day").alias("last_day")).distinct()
    return clicks.reach_over(summaries, ranges).select("advertisersid", "last_day", "users")


def _stored_profiles(spark: SparkSession, d: str) -> DataFrame:
    """The user profiles, written once for jobs that read them several times."""
    path = run_folder(spark, "user_profiles")
    profile_user_tags(spark, d).write.parquet(path)
    return spark.read.parquet(path)


def audience_lookalike(spark: SparkSession, d: str) -> DataFrame:
    """How much every other user's profile resembles those of the users who clicked."""
    return audience.lookalikes(_stored_profiles(spark, d), audience.clickers(I.log(spark, d)))


def audience_tag_index(spark: SparkSession, d: str) -> DataFrame:
    """Which tags the users who clicked carry more or less often than users in general."""
    return audience.tag_index(_stored_profiles(spark, d), audience.clickers(I.log(spark, d)))


# Identity -----------------------------------------------------------------------------

def identity_edges(spark: SparkSession, d: str) -> DataFrame:
    """Links from each row's first device id to each of its ids."""
    return identity.identity_edges(I.log(spark, d))


def identity_vertices(spark: SparkSession, d: str) -> DataFrame:
    """One row per id per log row; the first id of a row carries the row's tags."""
    return identity.identity_vertices(I.log(spark, d), I.app_dict(spark, d), I.stopwords(spark, d))


def identity_components(spark: SparkSession, d: str) -> DataFrame:
    """Each device id with its person: the smallest id connected to it."""
    return identity.identity_components(I.log(spark, d))


def identity_split_persons(spark: SparkSession, d: str) -> DataFrame:
    """Each device id with its component and, within it, its person: weakly tied strangers come apart."""
    log = I.log(spark, d)
    return persons.split_persons(log, identity.identity_components(log))


def profile_unified(spark: SparkSession, d: str) -> DataFrame:
    """One tag profile per resolved person, each of their ids added at weight 0."""
    return identity.unified_profiles(I.log(spark, d), I.app_dict(spark, d), I.stopwords(spark, d))


def profile_unified_preview(spark: SparkSession, d: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the unified profiles by (component, tag)."""
    return profile_unified(spark, d).orderBy("component", "tag").limit(n)


def identity_numeric_keys(spark: SparkSession, d: str) -> DataFrame:
    """The smallest 32-bit string hash among each person's ids."""
    return identity.numeric_keys(identity_components(spark, d))


def profile_unified_tag_strings(spark: SparkSession, d: str, table: str | None = None) -> DataFrame:
    """Unified profiles as stored text 'tag,weight,tag,weight', one row per numeric person key.

    Persons whose keys collide share a row, since the store holds one record per key.
    The rows are written as a new snapshot of the store and read back.
    """
    table = table or f"{run_folder(spark, 'profile_unified_tag_strings')}/profiles"
    labels = identity_components(spark, d)
    unified = identity.unified_profiles(I.log(spark, d), I.app_dict(spark, d), I.stopwords(spark, d), labels)
    sinks.write_snapshot(identity.keyed_tag_strings(unified, labels), table)
    return sinks.latest_snapshot(spark, table)


def person_profile_history(spark: SparkSession, d: str) -> DataFrame:
    """Stored daily profiles merged per resolved person and day."""
    return identity.person_history(I.history(spark, d), identity_components(spark, d))


def identity_hot_ids(spark: SparkSession, d: str) -> DataFrame:
    """The 50 ids on most rows with their distinct partner ids (placeholder detection)."""
    return identity.hot_ids(I.log(spark, d))


def component_size_histogram(spark: SparkSession, d: str) -> DataFrame:
    """How many persons have each number of device ids."""
    return identity.size_histogram(identity_components(spark, d))


def identity_components_incremental(spark: SparkSession, d: str, state: str | None = None) -> DataFrame:
    """Components maintained day by day, with each id's first day."""
    state = state or run_folder(spark, "identity_components_incremental")
    return identity.incremental_components(I.log(spark, d), state)


def person_key_history(spark: SparkSession, d: str) -> DataFrame:
    """Which person each person key stood for on any day, as persons merge over time."""
    return identity.person_key_history(I.log(spark, d))


# Person graph -------------------------------------------------------------------------

def member_vertices(spark: SparkSession, d: str) -> DataFrame:
    """Typed person vertices parsed from 'id name age' lines."""
    return I.members(spark, d)


def member_components(spark: SparkSession, d: str) -> DataFrame:
    """Each person id with the smallest id linked to it."""
    return members.member_components(I.members(spark, d), I.member_links(spark, d))


def member_component_attrs(spark: SparkSession, d: str) -> DataFrame:
    """Each parsed person row with its component, name and age."""
    v = I.members(spark, d)
    return members.component_attrs(v, members.member_components(v, I.member_links(spark, d)))


def component_members(spark: SparkSession, d: str) -> DataFrame:
    """The (name, age) list of the persons in each component."""
    return members.component_members(member_component_attrs(spark, d))


def components_sql_export(spark: SparkSession, d: str, jdbc_url: str | None = None,
                          jdbc_table: str = "components", jdbc_properties: dict | None = None) -> DataFrame:
    """Each component with its member list as JSON text; with ``jdbc_url`` also inserted into a SQL table."""
    rows = members.members_as_json(component_members(spark, d))
    if jdbc_url:
        sinks.insert_jdbc_batched(rows, jdbc_url, jdbc_table, properties=jdbc_properties)
    return rows


# Raw text and dictionaries ------------------------------------------------------------

def scan_log_fields(spark: SparkSession, d: str) -> DataFrame:
    """Every raw log line split into its comma-separated fields."""
    return _scan_fields(I.log_lines(spark, d))


def log_landing_load(spark: SparkSession, d: str, store: str | None = None) -> DataFrame:
    """Take up the raw log files that ``store`` does not hold yet; returns what happened to each file."""
    store = store or run_folder(spark, "log_landing_load")
    landing.load_lines(I.log_lines(spark, d), store)
    return landing.loaded_files(spark, store)


def etl_rejected_lines(spark: SparkSession, d: str) -> DataFrame:
    """Raw lines dropped by the conversion for having fewer than 85 fields."""
    return rejected_lines(I.log_lines(spark, d))


def etl_typed_log(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """The typed log converted from the raw lines, written as Snappy Parquet and read back."""
    out = out or f"{run_folder(spark, 'etl_typed_log')}/adlog"
    write_typed_log(typed_log(I.log_lines(spark, d)), out)
    return spark.read.parquet(out)


def log_duplicate_rows(spark: SparkSession, d: str) -> DataFrame:
    """Typed log rows occurring more than once, with their number of copies."""
    return stats.duplicate_rows(I.log(spark, d))


def app_dict_parsed(spark: SparkSession, d: str) -> DataFrame:
    """The app dictionary text parsed into one name per app id (last line wins)."""
    return I.app_dict(spark, d)


def app_dict_conflicts(spark: SparkSession, d: str) -> DataFrame:
    """App ids mapped to several names, with the winning name."""
    return _dict_conflicts(read_table(spark, d, APP_DICT_LINES))


def stopword_set(spark: SparkSession, d: str) -> DataFrame:
    """The distinct stop words."""
    return I.stopwords(spark, d)


def dict_publish_upsert(spark: SparkSession, d: str, store: str | None = None) -> DataFrame:
    """Publish the parsed dictionary into the registry store, as a new snapshot."""
    if store is None:
        store = f"{run_folder(spark, 'dict_publish_upsert')}/registry"
        sinks.write_snapshot(I.app_registry(spark, d).select("appid", "appname"), store)
    current = sinks.latest_snapshot(spark, store)
    sinks.write_snapshot(publish_app_registry(current, I.app_dict(spark, d)), store)
    return sinks.latest_snapshot(spark, store)


# Geo ----------------------------------------------------------------------------------

def log_geo_cells(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct in-box point with its geohash cell and row count."""
    return geo.geo_cells(I.log(spark, d))


def geo_point_areas(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct in-box point with the cached areas of its cell."""
    return geo.point_areas(I.log(spark, d), I.geo_cache(spark, d))


def geo_nearest_areas(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct in-box point with the nearest cached cell that has business areas."""
    return nearest.nearest_areas(I.log(spark, d), I.geo_cache(spark, d))


def geo_cache_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Rows and cells of in-box points per cache status: hit, empty or miss."""
    return geo.cache_coverage(I.log(spark, d), I.geo_cache(spark, d))


def geo_cache_refresh(spark: SparkSession, d: str, store: str | None = None) -> DataFrame:
    """Fill open cells from the geocoder answers and store the cache as a new snapshot."""
    if store is None:
        store = f"{run_folder(spark, 'geo_cache_refresh')}/cache"
        sinks.write_snapshot(I.geo_cache(spark, d).select("geohash", "areas"), store)
    current = sinks.latest_snapshot(spark, store)
    sinks.write_snapshot(geo.refresh_cache(I.log(spark, d), current, I.responses(spark, d)), store)
    return sinks.latest_snapshot(spark, store)


def geocode_business_areas(spark: SparkSession, d: str) -> DataFrame:
    """The business-area names of each geocoder answer (never null)."""
    return business_areas(I.responses(spark, d)).select("request_id", "areas")


def geocode_response_status(spark: SparkSession, d: str) -> DataFrame:
    """Geocoder answers per outcome: malformed, failed, no_regeocode, no_pois or ok."""
    return (response_status(I.responses(spark, d)).groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("responses")))


def poi_area_counts(spark: SparkSession, d: str) -> DataFrame:
    """Points of interest per business area, ascending by count."""
    return poi.area_counts(I.responses(spark, d))


def poi_type_counts(spark: SparkSession, d: str) -> DataFrame:
    """Point-of-interest categories ('type:'+name), ascending by count."""
    return poi.type_counts(I.responses(spark, d))


# Approximate statistics ---------------------------------------------------------------

def region_unique_users_approx(spark: SparkSession, d: str) -> DataFrame:
    """Distinct users per province and city (estimated with a sketch)."""
    return stats.unique_users(I.log(spark, d), ["provincename", "cityname"])


def app_unique_users_approx(spark: SparkSession, d: str) -> DataFrame:
    """Distinct users per app id (estimated with a sketch)."""
    return stats.unique_users(I.log(spark, d), ["appid"])


def winprice_quantiles_approx(spark: SparkSession, d: str) -> DataFrame:
    """Count, median, 90th and 99th percentile of winning prices per ad platform."""
    return stats.winprice_quantiles(I.log(spark, d))
