"""Streaming jobs: arrival out of order, late survivors, restarts from a checkpoint."""

import glob
import os
import shutil

from cohortlens.plans import marts as M
from cohortlens.plans.audits import split_quarantine
from cohortlens.plans.fetch import fetch_report_of
from cohortlens.plans.persons import anonymize_records, stage
from cohortlens.schemas import FETCH_RUN
from cohortlens.streaming import pages as SG
from cohortlens.streaming import persons as SP
from cohortlens.streaming.common import current_rows, folding_sink, last_fold
from person_rows import address
from test_pages_http import T0, attempts_df
from transports import page_body


class Arrivals:
    """A table folder that receives one Parquet file at a time, in a chosen order."""

    def __init__(self, root, name):
        self.folder = os.path.join(root, "tables")
        self.dir = os.path.join(self.folder, f"{name}.parquet")
        os.makedirs(self.dir, exist_ok=True)
        self.n = 0
        self.staging = os.path.join(root, "staging")

    def add(self, df):
        out = f"{self.staging}/{self.n}"
        df.coalesce(1).write.parquet(out)
        (part,) = glob.glob(f"{out}/part-*.parquet")
        target = os.path.join(self.dir, f"part-{self.n:04d}.parquet")
        shutil.copyfile(part, target)
        os.utime(target, (1_700_000_000 + self.n, 1_700_000_000 + self.n))
        self.n += 1


def rows_of(df):
    return sorted(df.collect(), key=repr)


def test_late_survivor_replaces_earlier_record(spark, scratch, raw_rows):
    src = Arrivals(scratch, "raw_persons")
    first = raw_rows([
        {"id": 1, "run_id": 2, "pos": 0, "email": "x@gmail.com", "address": address("France")},
        {"id": 2, "run_id": 2, "pos": 1, "birthday": "2015-01-01"},
    ])
    late = raw_rows([
        {"id": 1, "run_id": 1, "pos": 5, "email": "x@yahoo.com", "address": address("Spain")},
        {"id": 1, "run_id": 1, "pos": 5, "email": "x@yahoo.com", "address": address("Spain")},
    ])
    src.add(first)
    src.add(late)
    everything = first.unionByName(late)

    loaded = SP.stream_load_persons(spark, src.folder, workspace=f"{scratch}/load", max_files_per_trigger=1)
    assert rows_of(loaded) == rows_of(anonymize_records(everything))

    by_country = SP.stream_gmail_by_country(spark, src.folder, workspace=f"{scratch}/gmail", max_files_per_trigger=1)
    want = M.shares_by(stage(anonymize_records(everything)), ["country"])
    assert rows_of(by_country) == rows_of(want)
    assert [r["country"] for r in by_country.collect()] == ["Spain"]

    quarantined = SP.stream_quarantine_records(spark, src.folder, workspace=f"{scratch}/q", max_files_per_trigger=1)
    assert [(r["id"], list(r["reasons"])) for r in quarantined.collect()] == [(2, ["country_missing"])]


def test_restart_resumes_without_loss_or_repeats(spark, scratch, raw_rows):
    src = Arrivals(scratch, "raw_persons")
    batches = [raw_rows([{"id": i, "run_id": 1, "batch_id": b, "pos": i, "email": None if i % 3 == 0 else f"u{i}@gmail.com",
                          "address": address("Germany")} for i in range(b * 4, b * 4 + 4)]) for b in range(3)]
    src.add(batches[0])
    src.add(batches[1])
    ws = f"{scratch}/load"
    qws = f"{scratch}/q"
    SP.stream_load_persons(spark, src.folder, workspace=ws)
    SP.stream_quarantine_records(spark, src.folder, workspace=qws)
    src.add(batches[2])
    src.add(batches[1])  # the same records landed twice
    loaded = SP.stream_load_persons(spark, src.folder, workspace=ws)
    quarantined = SP.stream_quarantine_records(spark, src.folder, workspace=qws)
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    assert rows_of(loaded) == rows_of(anonymize_records(everything))
    assert quarantined.count() == 4  # ids 0, 3, 6, 9 have no email; the repeated file adds nothing
    assert rows_of(quarantined) == rows_of(split_quarantine(everything)[0])


def test_smaller_good_attempt_arriving_later_wins(spark, scratch):
    src = Arrivals(scratch, "person_pages")
    src.add(attempts_df(spark, [(1, 0, 2, 200, page_body(9, 3), None), (1, 1, 1, 200, page_body(1, 2), None)]))
    src.add(attempts_df(spark, [(1, 0, 1, 200, page_body(0, 2), None)]))
    src.add(attempts_df(spark, [(1, 0, 3, None, None, "ReadTimeout: no response")]))
    records = SG.stream_unpack_pages(spark, src.folder, workspace=f"{scratch}/u", max_files_per_trigger=1)
    got = sorted((r["batch_id"], r["pos"], r["id"]) for r in records.collect())
    assert got == [(0, 0, 1000), (0, 1, 1001), (1, 0, 1002), (1, 1, 1003)]


def test_monitor_equals_batch_report(spark, scratch):
    src = Arrivals(scratch, "person_pages")
    a1 = attempts_df(spark, [(1, 0, 2, 200, page_body(0, 3), None), (1, 1, 1, 500, "busy", None)])
    a2 = attempts_df(spark, [(1, 0, 1, 200, page_body(0, 2), None), (1, 1, 2, 200, page_body(1, 4), None),
                             (2, 0, 1, None, None, "reset")])
    src.add(a1)
    src.add(a2)
    runs = spark.createDataFrame([(1, T0, "male", 10, 5), (2, T0, "Male", 10, 5)], FETCH_RUN)
    runs.write.parquet(os.path.join(src.folder, "fetch_runs.parquet"))
    live = SG.stream_fetch_monitor(spark, src.folder, workspace=f"{scratch}/m", max_files_per_trigger=1)
    batch = fetch_report_of(runs, a1.unionByName(a2))
    assert rows_of(live) == rows_of(batch)


def test_continuous_load_picks_up_new_files(spark, scratch, raw_rows):
    src = Arrivals(scratch, "raw_persons")
    first = raw_rows([{"id": i, "pos": i, "email": f"u{i}@gmail.com"} for i in range(5)])
    later = raw_rows([{"id": i, "run_id": 0, "pos": i, "email": f"v{i}@yahoo.com"} for i in range(3, 8)])
    src.add(first)
    ws = f"{scratch}/load"
    SP.stream_load_persons(spark, src.folder, workspace=ws, interval="1 second")
    (query,) = [q for q in spark.streams.active if q.lastProgress is not None or q.isActive]
    try:
        query.processAllAvailable()
        src.add(later)
        query.processAllAvailable()
        got = rows_of(SP.persons_table(spark, ws))
    finally:
        query.stop()
    assert got == rows_of(anonymize_records(first.unionByName(later)))


def test_monitor_resumes_without_double_counting(spark, scratch):
    src = Arrivals(scratch, "person_pages")
    a1 = attempts_df(spark, [(1, 0, 1, 500, "busy", None), (1, 1, 1, 200, page_body(1, 3), None)])
    a2 = attempts_df(spark, [(1, 0, 2, 200, page_body(0, 2), None), (1, 2, 1, None, None, "reset")])
    runs = spark.createDataFrame([(1, T0, "male", 10, 4)], FETCH_RUN)
    runs.write.parquet(os.path.join(src.folder, "fetch_runs.parquet"))
    ws = f"{scratch}/m"
    src.add(a1)
    SG.stream_fetch_monitor(spark, src.folder, workspace=ws)
    src.add(a2)
    live = SG.stream_fetch_monitor(spark, src.folder, workspace=ws)
    assert rows_of(live) == rows_of(fetch_report_of(runs, a1.unionByName(a2)))
    row = live.first()
    assert (row["attempted"], row["ok_pages"], row["failed_pages"], row["attempts"], row["records"], row["kept"]) == (3, 2, 1, 4, 5, 4)


def test_folding_keeps_the_latest_row_per_key(spark, scratch):
    schema = "k long, v string"
    typed = spark.createDataFrame([], schema).schema
    sink = folding_sink(f"{scratch}/s", typed, ["k"], every=2)
    batches = [[(1, "a"), (2, "a")], [(1, "b")], [(3, "c")], [(2, None)], [(1, "e")]]
    for epoch, rows in enumerate(batches):
        sink(spark.createDataFrame(rows, schema), epoch)
    want = [(1, "e"), (2, None), (3, "c")]
    assert last_fold(spark, f"{scratch}/s") == 3
    assert sorted(map(tuple, current_rows(spark, f"{scratch}/s", typed, ["k"]).collect())) == want
    # A batch repeated after a restart replaces its own rows, in the folded table too.
    sink(spark.createDataFrame([(2, "d")], schema), 3)
    assert sorted(map(tuple, current_rows(spark, f"{scratch}/s", typed, ["k"]).collect())) == [(1, "e"), (2, "d"), (3, "c")]


def test_live_reports_run_without_python(spark, raw_rows):
    plans = [
        SP.adoption_updates(raw_rows([{"id": 1}]), "gmail.com"),
        SG.page_updates(attempts_df(spark, [(1, 0, 1, 500, "busy", None)])),
    ]
    for df in plans:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Pandas" not in plan and "Python" not in plan
        assert plan.count("Aggregate") >= 2  # combined before the shuffle
