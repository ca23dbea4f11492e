"""Reports of the nine request, engagement and auction measures by any dimensions.

Every report is one ``groupBy().agg()``: Spark computes partial sums next to the
scan and shuffles only one row per group and partition, so a hot key (an empty
province, a dominant carrier) costs no more than any other. Rows are never
filtered before grouping, so all-zero groups appear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.formatting import double_text
from adlens.functions.measures import CORE, MEASURE_NAMES, measure_aggregates, row_measures
from adlens.functions.text import key_text, lookup_key, not_blank

REGION_KEYS = ["provincename", "cityname"]


def kpi_report(log: DataFrame, keys: list[Column], rules: str = CORE) -> DataFrame:
    """One row per distinct key combination with the nine measures."""
    return log.groupBy(*keys).agg(*measure_aggregates(rules))


def text_key(name: str) -> Column:
    return key_text(name).alias(name)


def region_kpis(log: DataFrame, rules: str = CORE) -> DataFrame:
    return kpi_report(log, [text_key(k) for k in REGION_KEYS], rules)


def region_counts(log: DataFrame) -> DataFrame:
    return log.groupBy(*[text_key(k) for k in REGION_KEYS]).agg(F.count(F.lit(1)).alias("ct"))


def column_kpis(log: DataFrame, column: str, rules: str = CORE) -> DataFrame:
    """Measures per value of one text column (exact text, null read as '')."""
    return kpi_report(log, [text_key(column)], rules)


def client_kpis(log: DataFrame, rules: str = CORE) -> DataFrame:
    """Measures per platform code; a null code reads as 0."""
    return kpi_report(log, [F.coalesce(F.col("client"), F.lit(0)).alias("client")], rules)


def request_day(requestdate: Column | str = "requestdate") -> Column:
    """The calendar day of a request time: its first 10 characters when they form a
    valid yyyy-MM-dd date, else null."""
    c = F.col(requestdate) if isinstance(requestdate, str) else requestdate
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), head.try_cast("date"))


def daily_kpis(log: DataFrame, rules: str = CORE) -> DataFrame:
    return kpi_report(log, [request_day().alias("day")], rules)


def with_filled_appname(log: DataFrame, app_dict: DataFrame) -> DataFrame:
    """Replace a blank app name by the dictionary name of the row's app id.

    Blank names with no dictionary entry become null. The dictionary has one row
    per app id, so the left join neither adds nor drops log rows; Spark broadcasts
    it when its measured size is under the broadcast threshold. Rows that keep
    their own name join on spread, never-matching keys (see ``lookup_key``).
    """
    d = app_dict.select(F.col("appid").alias("_dict_appid"), F.col("appname").alias("_dict_appname"))
    keyed = log.withColumn("_app_key", lookup_key(F.col("appid"), ~not_blank("appname")))
    joined = keyed.join(d, keyed["_app_key"] == d["_dict_appid"], "left")
    filled = F.when(not_blank("appname"), F.col("appname")).otherwise(F.col("_dict_appname"))
    return joined.withColumn("appname", filled).drop("_app_key", "_dict_appid", "_dict_appname")


def media_kpis(log: DataFrame, app_dict: DataFrame, rules: str = CORE) -> DataFrame:
    filled = with_filled_appname(log, app_dict)
    return kpi_report(filled, [F.col("appname")], rules)


def region_app_kpis(log: DataFrame, app_dict: DataFrame, rules: str = CORE) -> DataFrame:
    filled = with_filled_appname(log, app_dict)
    return kpi_report(filled, [text_key("provincename"), F.col("appname")], rules)


def app_daily_kpis(log: DataFrame, app_dict: DataFrame, rules: str = CORE) -> DataFrame:
    """Measures per app name (blank names filled from the dictionary) and calendar day."""
    filled = with_filled_appname(log, app_dict)
    return kpi_report(filled, [F.col("appname"), request_day().alias("day")], rules)


def row_kpis(log: DataFrame, rules: str = CORE) -> DataFrame:
    """The nine measures of every single row, with its session id and request time."""
    return log.select("sessionid", "requestdate", *row_measures(rules))


def report_lines(report: DataFrame) -> DataFrame:
    """Render a region report as '(province,city),v1,...,v9', every value as a double.

    Doubles are written in the JVM's notation: the shortest decimal that reads
    back to the same value, at least one fractional digit, and E-notation at or
    above 10^7 and below 10^-3. The formatting runs on the report's rows, one per
    group.
    """
    values = [double_text(F.col(m)) for m in MEASURE_NAMES]
    line = F.concat(F.lit("("), F.col("provincename"), F.lit(","), F.col("cityname"), F.lit("),"),
                    F.concat_ws(",", *values))
    return report.select(line.alias("line"))
