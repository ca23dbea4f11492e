"""Persons from weighted ties keep their laws, checked one id and one pair of persons at a time."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from adlens.operators import identity, persons
from adlens.operators.identity_sql import IDENTITY_COMPONENTS
from adlens.operators.tagging_sql import ALL_USER_IDS
from adlens.plans import jobs
from tests.compare import duck_rows
from tests.conftest import tables
from tests.rows import log_rows


def _ties(id_lists):
    """tie[a][b] for ids that share a row."""
    seen, both = Counter(), Counter()
    for ids in id_lists:
        seen.update(ids)
        both.update(combinations(sorted(ids), 2))
    tie = defaultdict(dict)
    for (a, b), n in both.items():
        tie[a][b] = tie[b][a] = n / (seen[a] + seen[b] - n)
    return tie


def _check_laws(person, tie, least=0.1):
    members = defaultdict(set)
    for i, p in person.items():
        members[p].add(i)
    between = defaultdict(float)
    for i, p in person.items():
        to = defaultdict(float)
        for j, t in tie[i].items():
            to[person[j]] += t
            between[p, person[j]] += t
        stay = to[p] - least * (len(members[p]) - 1)
        assert stay >= -1e-9, f"{i} should leave {p}"
        assert all(t - least * len(members[q]) - stay <= 1e-9 for q, t in to.items() if q != p), f"{i} should move"
    assert all(w - least * len(members[p]) * len(members[q]) <= 1e-9 for (p, q), w in between.items() if p != q)
    for p, ids in members.items():
        assert p == min(ids)
        reached, todo = {p}, [p]
        while todo:
            new = {j for j, t in tie[todo.pop()].items() if t > least and j in ids} - reached
            reached |= new
            todo += new
        assert reached == ids


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_no_single_change_raises_the_score(spark, folder):
    found = jobs.identity_split_persons(spark, tables(folder)).collect()
    cols, rows = duck_rows(ALL_USER_IDS, tables(folder))
    tie = _ties([r[cols.index("ids")] for r in rows if r[cols.index("ids")]])
    assert {r.id: r.component for r in found} == dict(duck_rows(IDENTITY_COMPONENTS, tables(folder))[1])
    assert len(found) == len({r.id for r in found})
    _check_laws({r.id: r.person for r in found}, tie)


def test_strangers_with_a_placeholder_in_common_come_apart(spark):
    """Made-up devices: twenty people whose phones all report the same placeholder as imei."""
    log = log_rows(spark, *[{"imei": "000000000000000", "mac": f"m{n}", "idfa": f"f{n}"} for n in range(20) for _ in range(3)])
    found = persons.split_persons(log, identity.identity_components(log)).collect()
    assert {r.component for r in found} == {"ID: f0"}
    person = {r.id: r.person for r in found}
    assert all(person[f"MC: m{n}"] == person[f"ID: f{n}"] == f"ID: f{n}" for n in range(20))
    assert person["IM: 000000000000000"] == "IM: 000000000000000"
    assert persons.split_persons(log.limit(0), identity.identity_components(log.limit(0))).count() == 0


def test_rounds_pass_on_numbers_and_the_result_names_ids(spark, scratch, monkeypatch):
    """Made-up devices: a phone whose mac changed once, and another one."""
    monkeypatch.setattr(persons, "run_folder", lambda *_: f"{scratch}/persons")
    log = log_rows(spark, *[{"imei": "i1", "mac": "m1"}] * 3, {"imei": "i1", "mac": "m2"}, {"imei": "i2", "idfa": "f2"})
    found = persons.split_persons(log, identity.identity_components(log)).collect()
    assert {r.id: r.person for r in found} == {"IM: i1": "IM: i1", "MC: m1": "IM: i1", "MC: m2": "IM: i1", "IM: i2": "ID: f2", "ID: f2": "ID: f2"}
    for table in ("ties", "pass=1/round=1/near", "pass=1/round=1/taken", "pass=1/round=1/persons"):
        assert "string" not in dict(spark.read.parquet(f"{scratch}/persons/{table}").dtypes).values()
