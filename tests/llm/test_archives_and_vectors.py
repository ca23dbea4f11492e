import hashlib
import math
import random

from adlens.llm import vector_join, warc
from tests.llm.made_up import odd_texts, words


def test_archives_hold_every_page_and_repeat_no_payload(spark, scratch):
    big = "<p>" + " ".join(words(1, 400)) + "\r\n\r\nWARC/1.1\r\n\r\n</p>\r\n"
    small = "x" * 999
    html = [*odd_texts(), big, big, big + "\r\n", small, small, "é" * 500, "é" * 500]
    rows = [(k, None if k % 5 == 0 else f"https://a.example/{k} \n" + "q" * 200, h) for k, h in enumerate(html)] + [(3, "u", html[4])]
    warc.written(warc.resolved(spark.createDataFrame(rows, "page_id long, url string, html string")), f"{scratch}/w")
    payload = [(i, u, (h or "").encode()) for i, u, h in rows]
    latest = {}
    for i, _, p in payload:
        latest[p] = max(i, latest.get(p, i))
    expected = []
    for i, u, p in payload:
        to = latest[p] if len(p) >= 1000 and latest[p] != i else None
        expected.append((i, u or "", len(p), hashlib.sha1(p).hexdigest(), "revisit" if to is not None else "response", to or -1))
    got = [(r.page_id, r.url or "", r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or -1)
           for r in warc.captures(spark, f"{scratch}/w").collect()]
    assert sorted(got) == sorted(expected)
    stored = {bytes(r.payload) for r in warc.records(spark, f"{scratch}/w").collect() if r.payload is not None}
    assert stored == {p for _, _, p in payload}


def test_the_last_page_of_a_file_may_end_in_line_ends(spark, scratch):
    for k, end in enumerate(("\r\n", "\r", "\n\r\n", "\r\n" * 2, "\r\n" * 3)):
        pages = spark.createDataFrame([(1, "u", "<p>one</p>" + end)], "page_id long, url string, html string")
        warc.written(warc.resolved(pages).coalesce(1), f"{scratch}/last{k}")
        assert [bytes(r.payload).decode() for r in warc.records(spark, f"{scratch}/last{k}").collect()] == ["<p>one</p>" + end]


def test_no_pages(spark, scratch):
    warc.written(warc.resolved(spark.createDataFrame([], "page_id long, url string, html string")), f"{scratch}/w")
    assert warc.captures(spark, f"{scratch}/w").count() == 0


def _vectors():
    draw = random.Random(6)
    rows = []
    for k in range(260):
        base = rows[draw.randrange(len(rows))][1] if k % 3 == 1 else [draw.gauss(0, 1) for _ in range(6)]
        rows.append((k, [x + draw.gauss(0, 0.08) for x in base] if k % 3 == 1 else base, draw.randrange(3)))
    rows += [(300, rows[0][1], rows[0][2]), (301, [2 * x for x in rows[0][1]], rows[0][2]), (302, rows[0][1], None), (303, None, 1),
             (304, [], 1), (305, [0.0] * 6, 1), (306, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (307, [math.nan] * 6, 1), (308, [1.0, 2.0], 1)]
    return rows


def test_links_match_all_pairs_with_small_cells_and_blocks(spark, monkeypatch):
    for name, value in (("CELL", 20), ("BLOCK", 16)):
        monkeypatch.setattr(vector_join, name, value)
    rows = _vectors()
    usable = {i: (v, lab) for i, v, lab in rows if lab is not None and v and None not in v and any(v) and not math.isnan(v[0])}
    links = {i: set() for i, _, _ in rows}
    for a, (x, la) in usable.items():
        for b, (y, lb) in usable.items():
            if a != b and la == lb and len(x) == len(y):
                cosine = sum(p * q for p, q in zip(x, y)) / math.sqrt(sum(p * p for p in x) * sum(q * q for q in y))
                if cosine >= 0.98:
                    links[a].add(b)
    label = {i: i for i in links}
    for _ in links:
        label = {i: min([label[i], *(label[j] for j in near)]) for i, near in links.items()}
    got = vector_join.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (len(n), label[i], label[i] == i) for i, n in links.items()}
    assert len(got) == len(rows)


def test_no_vectors(spark):
    assert vector_join.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
