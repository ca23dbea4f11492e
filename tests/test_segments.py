from pyspark.sql import functions as F

from adlens.operators.segments import profile_vectors, segment_users
from adlens.plans import jobs
from tests.conftest import tables


def _made_up_profiles(spark):
    # Made-up profiles: two audiences with disjoint interests, uneven weights inside each.
    rows = []
    for u in range(30):
        group = "sport" if u % 2 else "cook"
        for t in range(6):
            rows.append((f"user{u}", f"K{group}{t}", 1 + (u * t) % 7))
    rows.append(("user0", "Kcook0", 100000))
    return spark.createDataFrame(rows, "user_key string, tag string, weight bigint")


def test_disjoint_audiences_fall_into_separate_segments(spark):
    seg = {r.user_key: r.segment for r in segment_users(_made_up_profiles(spark), k=2).collect()}
    odd = {seg[f"user{u}"] for u in range(1, 30, 2)}
    even = {seg[f"user{u}"] for u in range(0, 30, 2)}
    assert len(odd) == 1 and len(even) == 1 and odd != even


def test_vectors_have_unit_length(spark):
    v = profile_vectors(_made_up_profiles(spark), dims=32)
    norms = [float(r.features.norm(2)) for r in v.collect()]
    assert all(abs(n - 1.0) < 1e-9 for n in norms)


def test_every_user_gets_exactly_one_segment(spark):
    d = tables("sf0.01")
    seg = jobs.user_segment_clusters(spark, d)
    users = jobs.profile_user_tags(spark, d).select("user_key").distinct()
    assert seg.count() == users.count() == seg.select("user_key").distinct().count()
    assert seg.where(F.col("segment").isNull()).isEmpty()
