"""Physical plans: work stays in the JVM, filters and column pruning reach the scan,
and the one-pass jobs read their table once."""

import contextlib
import io
import os
import re

import pytest

from cohortlens.plans import audits, fetch, marts, persons, quality

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

BATCH_JOBS = [
    persons.anonymize_persons, persons.stage_persons,
    marts.provider_share_in_country, marts.provider_share_in_band, marts.top_countries, marts.leaderboard,
    marts.analytics_summary, marts.provider_share_by_country, marts.cohort_counts, marts.top_providers_per_country,
    quality.quality_profile, quality.quality_summary, quality.profile_raw_fields,
    audits.duplicate_ids, audits.changed_payloads, audits.fetch_vs_load_counts, audits.gender_mismatches,
    audits.masking_audit, audits.provider_variants,
    fetch.page_outcomes, fetch.unpack_pages, fetch.bad_page_bodies, fetch.run_fetch_report, fetch.pages_to_refetch,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scans(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M))


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, folder, job):
    text = plan_text(job(spark, folder))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "job",
    [marts.provider_share_in_country, marts.provider_share_in_band, marts.analytics_summary,
     quality.quality_profile, quality.quality_summary, persons.anonymize_persons, audits.duplicate_ids],
    ids=lambda f: f.__name__,
)
def test_one_scan(spark, folder, job):
    assert scans(plan_text(job(spark, folder))) == 1


def test_filters_and_columns_reach_the_scan(spark, folder):
    text = plan_text(marts.provider_share_in_country(spark, folder))
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert set(re.findall(r"(\w+):", read_schema)) == {"age", "email_provider", "country"}
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", text).group(1)
    assert "country" in pushed and "age" in pushed


def test_masking_happens_before_the_shuffle(spark, folder):
    text = plan_text(persons.anonymize_persons(spark, folder))
    read_schema = re.search(r"ReadSchema: struct<(.*)>\n", text).group(1)
    assert "firstname" not in read_schema and "phone" not in read_schema and "street" not in read_schema
    exchange_inputs = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", text, flags=re.M)
    assert exchange_inputs
    for columns in exchange_inputs:
        assert not re.search(r"\b(email|birthday|address|firstname|lastname|phone)#", columns)


@pytest.mark.parametrize("job", [marts.top_countries, marts.leaderboard, marts.provider_counts], ids=lambda f: f.__name__)
def test_ranked_marts_scan_the_stored_table_once(spark, folder, job):
    # The group counts were written once; the returned plan reads only them.
    assert "persons_loaded" not in plan_text(job(spark, folder))


def test_survivor_choice_combines_before_the_shuffle(spark, folder):
    text = plan_text(persons.anonymize_persons(spark, folder))
    tree = text.split("\n\n")[0]
    exchange_at = tree.index("Exchange")
    assert "SortAggregate" in tree[exchange_at:] or "HashAggregate" in tree[exchange_at:]
    assert re.search(r"partial_min", text)
