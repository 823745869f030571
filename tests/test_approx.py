"""The approximate queries stay within 5% of their exact counterparts, and small runs
are counted exactly."""

import os

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import audits, quality


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_approx_profile_within_five_percent(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    exact = {r["field"]: r for r in quality.quality_profile(spark, folder).collect()}
    approx = {r["field"]: r for r in quality.approx_quality_profile(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for field, e in exact.items():
        a = approx[field]
        assert a["completeness"] == e["completeness"]
        assert a["format_validity"] == e["format_validity"]
        if e["uniqueness"] == 0.0:
            assert a["uniqueness"] == 0.0
        else:
            assert abs(a["uniqueness"] - e["uniqueness"]) <= 0.05 * e["uniqueness"]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_distinct_ids_within_five_percent(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    raw = spark.read.parquet(os.path.join(folder, "raw_persons.parquet"))
    exact = {r["run_id"]: (r["landed"], r["n"]) for r in raw.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("landed"), F.count_distinct("id").alias("n")).collect()}
    approx = {r["run_id"]: (r["landed"], r["distinct_ids"]) for r in audits.approx_distinct_ids_per_run(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for run, (landed, n) in exact.items():
        assert approx[run][0] == landed
        assert abs(approx[run][1] - n) <= 0.05 * n


def test_small_runs_are_exact(spark, scratch, raw_rows):
    rows = [{"run_id": r, "id": i % (r * 300), "pos": i} for r in (1, 2, 3) for i in range(r * 400)]
    folder = f"{scratch}/tables"
    raw_rows(rows).write.parquet(f"{folder}/raw_persons.parquet")
    got = {r["run_id"]: r["distinct_ids"] for r in audits.approx_distinct_ids_per_run(spark, folder).collect()}
    assert got == {1: 300.0, 2: 600.0, 3: 900.0}


def test_response_latency_against_brute_force(spark, scratch):
    import numpy as np

    from cohortlens.plans.fetch import response_latency
    from test_pages_http import attempts_df

    waits = [0.25 * k for k in range(1, 201)]
    rows = [(1, k, 1, 200, "{}", None) for k in range(200)] + [(1, k, 2, None, None, "ReadTimeout") for k in range(50)]
    df = attempts_df(spark, rows)
    from pyspark.sql import functions as F

    df = df.withColumn(
        "received_at",
        F.when(F.col("error").isNull(), F.col("requested_at") + F.make_dt_interval(secs=(F.col("batch_id") + 1) * 0.25)),
    )
    folder = f"{scratch}/tables"
    df.write.parquet(f"{folder}/person_pages.parquet")
    got = {r["attempt"]: r for r in response_latency(spark, folder).collect()}
    assert (got[1]["attempts"], got[1]["responses"]) == (200, 200)
    assert (got[2]["attempts"], got[2]["responses"], got[2]["mean_s"]) == (50, 0, None)
    assert got[1]["mean_s"] == pytest.approx(np.mean(waits))
    assert got[1]["max_s"] == pytest.approx(max(waits))
    assert abs(got[1]["p95_s"] - np.percentile(waits, 95)) <= 0.5
