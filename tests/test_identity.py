"""People matched across ids; all records are made up for the tests."""

import datetime as dt
import itertools
import random

from cohortlens.plans.identity import unify
from person_rows import address


def differ_by_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    cut = [b[:i] + b[i + 1 :] for i in range(len(b))]
    return a == b or a in cut or len(a) == len(b) and any(a[:i] + a[i + 1 :] == c for i, c in enumerate(cut))


def same_person(a, b):
    if a["id"] == b["id"] != 1:
        return True

    def text(r, f):
        return (r[f] or "").strip().lower()

    fields = ["email", "birthday"]
    agree = sum(text(a, f) == text(b, f) != "" for f in fields)
    agree += sum((x or "").strip().lower() == (y or "").strip().lower() != "" for x, y in zip(a["address"][0:3:2], b["address"][0:3:2]))
    names = [[text(r, "firstname"), text(r, "lastname")] for r in (a, b)]
    return agree + (all(itertools.chain(*names)) and differ_by_one(*map(" ".join, names))) >= 3


def test_against_all_pairs(raw_rows):
    pick = random.Random(3)
    first, last = ["Ann", "Anne", "Anna", "Bo", " ann ", None, "Ána"], ["Lee", "Leo", "Lea ", "", "Le"]
    rows = [
        {
            "id": pick.choice([1, 1, 1, i + 10, pick.randrange(10, 200)]),
            "firstname": pick.choice(first),
            "lastname": pick.choice(last),
            "email": pick.choice([None, " ", *(f"p{k}@X.com" for k in range(25))]),
            "birthday": pick.choice([None, *(f"19{k}-01-01" for k in range(60, 80))]),
            "address": address(street=pick.choice([None, *(f"{k} Road" for k in range(15))]), zipcode=pick.choice(["", *"abcdefgh"])),
            "batch_id": i // 7,
            "pos": i % 7,
        }
        for i in range(250)
    ]
    person = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if same_person(rows[i], rows[j]) and person[i] != person[j]:
            old, new = max(person[i], person[j]), min(person[i], person[j])
            person = [new if p == old else p for p in person]
    wanted = []
    for p in sorted(set(person)):
        own = [r for r, q in zip(rows, person) if q == p]
        ids = {r["id"] for r in own} - {1}
        wanted.append((own[0]["batch_id"], own[0]["pos"], min(ids, default=None), len(ids), len(own)))
    found = unify(raw_rows(rows + rows[:40]).repartition(5)).select("batch_id", "pos", "id", "ids", "records").collect()
    assert sorted(map(tuple, found)) == wanted
    assert len(wanted) < 200  # the records do hold matches


def test_misspelled_people_are_one(raw_rows):
    """Names are off by a letter and everybody has the fallback id, as in a common address."""
    common = {"birthday": "1980-05-05", "address": address(zipcode="99999"), "email": None}
    names = ["Maria Sol", "Marta Sol", "Mara Sol", "Peter Sol", "Petra Solo"]
    rows = [{**common, "firstname": n.split()[0], "lastname": n.split()[1], "pos": i} for i, n in enumerate(names)]
    for r, street in zip(rows, ["A", "A", "A", "B", "C"]):
        r["address"] = address(zipcode="99999", street=street)
    found = unify(raw_rows(rows)).collect()
    assert sorted((r.pos, r.id, r.ids, r.records, r.masked_name) for r in found) == [(0, None, 0, 3, "****"), (3, None, 0, 1, "****"), (4, None, 0, 1, "****")]


def test_no_records(raw_rows):
    assert unify(raw_rows([]), dt.date(2027, 1, 1)).count() == 0


def test_keys_move_between_tasks_once(spark):
    from cohortlens.operators.linkage import meetings

    rows = [(3, (1, 1), None), (5, (1, 1), None), (1, (2, 2), "Ann"), (2, (2, 2), "Anne"), (4, (2, 2), "Anne"), (6, (3, 3), "Bo"), (7, (4, 4), None)]
    met = meetings(spark.createDataFrame(rows, "node long, block struct<a: long, b: long>, text string"))
    assert sorted(map(tuple, met.select("node", "hub", "block.a", "text").collect())) == [(1, 1, 2, "Ann"), (2, 2, 2, "Anne"), (4, 2, None, None), (5, 3, None, None)]
    plan = met._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[-1].count("Exchange") == 1 and "Join" not in plan
