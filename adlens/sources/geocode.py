"""Reverse-geocoder answers: one JSON document per request.

Documents are read field by field with Spark's JSON functions, so a malformed
body, a non-object ``regeocode`` or non-object items inside arrays never fail a
job or null out their neighbours: nested values are taken as raw JSON text and
tested one level at a time.

A response *counts* when its body is a JSON object, its ``status`` read as an
integer (a number or numeric text; absent reads as 0) is not 0, and its
``regeocode`` is a non-empty object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MALFORMED = "malformed"
FAILED = "failed"
NO_REGEOCODE = "no_regeocode"
NO_POIS = "no_pois"
OK = "ok"


def _is_object(text: Column) -> Column:
    return F.json_object_keys(text).isNotNull()


def _non_empty_object(text: Column) -> Column:
    return F.coalesce(F.size(F.json_object_keys(text)) > 0, F.lit(False))


def _objects(array_text: Column) -> Column:
    """Items of a JSON array that are objects, each as raw JSON text.

    A text item may itself spell an object, so the items' own types are looked up. They are unknown
    where an object repeats a name; its array is then judged by the text of the items alone.
    """
    items = F.from_json(array_text, "array<string>")
    variants = F.try_variant_get(F.try_parse_json(array_text), "$", "array<variant>")
    kinds = F.coalesce(F.transform(variants, F.schema_of_variant), F.array().cast("array<string>"))
    is_one = lambda x, kind: (F.coalesce(x.startswith("{"), F.lit(False)) & _is_object(x)
                              & F.coalesce(kind.startswith("OBJECT"), F.lit(True)))
    found = F.array_compact(F.zip_with(items, kinds, lambda x, kind: F.when(is_one(x, kind), x)))
    return F.coalesce(found, F.array().cast("array<string>"))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Adds ``is_object``, ``status_code``, ``regeocode``, ``counts`` and ``pois_text``."""
    body = F.col("body")
    status_txt = F.get_json_object(body, "$.status")
    status = F.when(status_txt.isNull(), F.lit(0)).otherwise(status_txt.try_cast("int"))
    regeo = F.get_json_object(body, "$.regeocode")
    df = responses.select(
        "*",
        _is_object(body).alias("is_object"),
        status.alias("status_code"),
        regeo.alias("regeocode"),
    )
    counts = (F.col("is_object") & F.coalesce(F.col("status_code") != 0, F.lit(False))
              & _non_empty_object(F.col("regeocode")))
    pois = F.get_json_object(F.col("regeocode"), "$.pois")
    return df.select("*", counts.alias("counts"), pois.alias("pois_text"))


def _has_pois(pois_text: Column) -> Column:
    return F.coalesce(F.json_array_length(pois_text) > 0, F.lit(False))


def response_status(responses: DataFrame) -> DataFrame:
    """Each response with the first outcome that applies to it."""
    p = parse_responses(responses)
    outcome = (F.when(~F.col("is_object"), F.lit(MALFORMED))
               .when(F.coalesce(F.col("status_code") == 0, F.lit(True)), F.lit(FAILED))
               .when(~_non_empty_object(F.col("regeocode")), F.lit(NO_REGEOCODE))
               .when(~_has_pois(F.col("pois_text")), F.lit(NO_POIS))
               .otherwise(F.lit(OK)))
    return p.select("request_id", outcome.alias("outcome"))


def business_areas(responses: DataFrame) -> DataFrame:
    """``areas``: the business-area names of each response, never null.

    Names are taken from object items of ``regeocode.addressComponent.businessAreas``
    in order; other items and objects without a name are skipped. Responses that
    do not count, or lack a non-empty component object or area array, get [].
    """
    p = parse_responses(responses)
    comp = F.get_json_object(F.col("regeocode"), "$.addressComponent")
    arr = F.get_json_object(comp, "$.businessAreas")
    names = F.filter(F.transform(_objects(arr), lambda o: F.get_json_object(o, "$.name")),
                     lambda n: n.isNotNull())
    usable = (F.col("counts") & _non_empty_object(comp)
              & F.coalesce(F.json_array_length(arr) > 0, F.lit(False)))
    empty = F.array().cast("array<string>")
    return p.select("*", F.when(usable, names).otherwise(empty).alias("areas")) \
        .drop("is_object", "status_code", "regeocode", "counts", "pois_text")


def poi_items(responses: DataFrame) -> DataFrame:
    """Responses that count and have a non-empty ``pois`` array, with their object items.

    Returns ``request_id`` and ``items``: an array of (businessarea, type) structs
    in document order, both fields as raw text (an array value such as [] as its
    JSON text, a missing or null value as null).
    """
    p = parse_responses(responses).where(F.col("counts") & _has_pois(F.col("pois_text")))
    items = F.transform(_objects(F.col("pois_text")),
                        lambda o: F.from_json(o, "struct<businessarea:string,type:string>"))
    return p.select("request_id", items.alias("items"))
