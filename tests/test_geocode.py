from adlens.operators import poi
from adlens.sources.geocode import business_areas, response_status

# Made-up geocoder answers in the documented shape, some deliberately broken.
BODIES = [
    '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"Harbor"},{"name":"Market"}]},'
    '"pois":[{"businessarea":"Harbor","type":"food;cafe"},{"businessarea":[],"type":"food"}]}}',
    '{"status":"0"}',
    '{"status":1,"regeocode":{"addressComponent":{"businessAreas":[[]]},"pois":[3,{"businessarea":"Harbor","type":"shop"}]}}',
    '{"status":"1","regeocode":{"pois":[{"a":1}',
    '{"status":1,"regeocode":[]}',
    '{"status":1,"regeocode":{"addressComponent":{},"pois":[]}}',
    '{"regeocode":{"pois":[{"type":"x"}]}}',
    '{"status":"1","regeocode":{"pois":[{"type":"a;;b;"},{"businessarea":null},{"type":""}]}}',
]


def _responses(spark):
    return spark.createDataFrame([(i, 116.0, 39.0, b) for i, b in enumerate(BODIES)],
                                 "request_id bigint, lon double, lat double, body string")


def test_business_areas_are_never_null(spark):
    got = {r.request_id: r.areas for r in business_areas(_responses(spark)).collect()}
    assert got == {0: ["Harbor", "Market"], 1: [], 2: [], 3: [], 4: [], 5: [], 6: [], 7: []}


def test_response_outcomes(spark):
    got = {r.request_id: r.outcome for r in response_status(_responses(spark)).collect()}
    assert got == {0: "ok", 1: "failed", 2: "ok", 3: "malformed", 4: "no_regeocode", 5: "no_pois",
                   6: "failed", 7: "ok"}


def test_area_counts_leave_out_the_placeholder_and_sort_ascending(spark):
    rows = [tuple(r) for r in poi.area_counts(_responses(spark)).collect()]
    assert sorted(rows, key=lambda r: (r[1], str(r[0]))) == sorted([("Harbor", 2), (None, 3)], key=lambda r: (r[1], str(r[0])))
    assert [r[1] for r in rows] == sorted(r[1] for r in rows)


def test_type_counts_split_the_joined_types(spark):
    got = {r.type: r.ct for r in poi.type_counts(_responses(spark)).collect()}
    # Response 7 joins to 'a;;b;;null;' and splits to a, '', b, '', null.
    assert got == {"type:food": 2, "type:cafe": 1, "type:shop": 1, "type:a": 1, "type:b": 1, "type:": 2,
                   "type:null": 1}
    cts = [r.ct for r in poi.type_counts(_responses(spark)).collect()]
    assert cts == sorted(cts)


def test_text_items_that_spell_an_object_are_not_objects(spark):
    # Made-up items: a text that looks like an object, next to a real one; then one that repeats a name.
    items = [r'["{\"businessarea\":\"no\",\"type\":\"no\",\"name\":\"no\"}",{"businessarea":"yes","type":"t","name":"n"}]',
             '[{"businessarea":"yes","businessarea":"yes","type":"t","name":"n"}]']
    rows = [(k, 116.0, 39.0, f'{{"status":1,"regeocode":{{"pois":{x},"addressComponent":{{"businessAreas":{x}}}}}}}') for k, x in enumerate(items)]
    responses = spark.createDataFrame(rows, "request_id bigint, lon double, lat double, body string")
    assert [tuple(r) for r in poi.area_counts(responses).collect()] == [("yes", 2)]
    assert {r.type: r.ct for r in poi.type_counts(responses).collect()} == {"type:t": 2}
    assert [r.areas for r in business_areas(responses).orderBy("request_id").collect()] == [["n"], ["n"]]
