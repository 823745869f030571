"""Private counts, erasure, mending and live runs; all people are made up for the tests."""

import pytest

from cohortlens.__main__ import main
from cohortlens.plans import audits, sharing, upkeep
from cohortlens.schemas import FETCH_RUN
from test_pages_http import T0
from transports import FlakyService

service = FlakyService()


def test_noise_is_small_and_budgeted(spark, persons_rows, scratch):
    folder, ledger = f"{scratch}/in", f"{scratch}/ledger"
    persons_rows([(30, "gmail.com", "Germany")] * 500 + [(30, "a.com", None)] * 90).write.parquet(f"{folder}/persons_loaded.parquet")
    release = sharing.private_counts(spark, folder, budget=2.0, ledger=ledger)
    rows = {(r.country, r.age_group): r for r in release.collect()}
    assert len(rows) == 12 and release.collect() == release.collect()
    assert abs(rows["Germany", "[21-30]"].gmail_users - 500) <= 30 and abs(rows[None, "[21-30]"].other_users - 90) <= 30
    sharing.private_counts(spark, folder, budget=2.0, ledger=ledger)
    with pytest.raises(sharing.BudgetExceeded):
        sharing.private_counts(spark, folder, epsilon=0.1, budget=2.0, ledger=ledger)
    assert spark.read.parquet(ledger).count() == 2


def test_noise_has_the_promised_spread():
    drawn = [sharing.whole_noise(1.0) for _ in range(20_000)]
    # P(0) = (1 - e^-1) / (1 + e^-1), and each further step is e times rarer.
    assert drawn.count(0) / len(drawn) == pytest.approx(0.462, abs=0.02)
    assert drawn.count(1) / len(drawn) == pytest.approx(0.170, abs=0.02)
    assert drawn.count(-1) / len(drawn) == pytest.approx(0.170, abs=0.02)


def test_erasure(spark, raw_rows, persons_rows, scratch):
    raw, table = f"{scratch}/raw", f"{scratch}/persons"
    people = [(1, "a@x.com"), (1, "b@x.com"), (2, " A@X.com "), (2, "other@x.com"), (3, "other@x.com"), (4, None), (5, " ")]
    raw_rows([{"id": i, "email": e, "pos": n} for n, (i, e) in enumerate(people)]).write.parquet(raw)
    persons_rows([{"id": i} for i in (1, 2, 3, 9)]).write.parquet(table)
    asked = spark.createDataFrame([("A@x.com",), ("",), (None,)], "email string")
    found = upkeep.erase_persons(spark, raw, table, asked).collect()
    assert sorted(map(tuple, found)) == [(1, 1, False), (2, 2, True)]
    assert sorted((r.id, r.email) for r in spark.read.parquet(raw).collect() if r.email) == [(1, "b@x.com"), (3, "other@x.com"), (5, " ")]
    assert sorted(r.id for r in spark.read.parquet(table).collect()) == [1, 3, 9]
    assert upkeep.erase_persons(spark, raw, table, asked).count() == 0


def test_mended_tables_pass_the_audits(spark, persons_rows, scratch):
    table = f"{scratch}/persons_loaded.parquet"
    rows = [
        {"id": 1, "age": 37, "age_group": "[37-46]", "masked_name": "Ann Lee", "masked_zipcode": "10115"},
        {"id": 2, "age": None, "age_group": "[0-9]", "masked_zipcode": None, "location_masked": None, "masked_city": None},
        {"id": 3, "age": 37, "age_group": "[30-39]", "masked_zipcode": "1***"},
    ]
    persons_rows(rows).write.parquet(table)
    found = {r.id: (r.age_group, r.masked_zipcode) for r in upkeep.repair_stored_persons(spark, table).collect()}
    assert found == {1: ("[30-39]", "10***"), 2: (None, "***"), 3: ("[30-39]", "1***")}
    assert audits.masking_audit(spark, scratch).count() == audits.age_label_audit(spark, scratch).count() == 0


def test_live_run_from_the_command_line(spark, scratch, monkeypatch):
    spark.createDataFrame([(1, T0, "male", 2, 6)], FETCH_RUN).write.parquet(f"{scratch}/in/fetch_runs.parquet")
    monkeypatch.setattr("cohortlens.session.local_session", lambda **_: spark)
    params = ["--param", "transport=test_upkeep:service", "--param", "url=http://service.test", "--param", f"workspace={scratch}/ws"]
    assert main(["run", "run_live", f"{scratch}/in", "--out", f"{scratch}/out", *params]) == 0
    found = {(r.metric, r.subject): r.value for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert (found["requests", None], found["pages_fetched", None], found["records_landed", None]) == (7, 2, 4)
    assert found["top_country_1", "Germany"] == 4
    assert spark.newSession().table("persons_location").count() == 1
    # Nobody answers: the command says so and fails.
    params[1] = "transport=test_upkeep:silence"
    assert main(["run", "run_live", f"{scratch}/in", "--out", f"{scratch}/none", *params]) == 1


def silence(url, params, timeout):
    raise TimeoutError("no answer")
