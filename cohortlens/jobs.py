"""Every job by name, for the command line and for schedulers that call jobs by name.

Each job takes ``(spark, folder)`` plus optional keyword parameters (an output
``table`` for the appends) and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans import (
    audits, cohorts, drift, fetch, history, identity, ingest, marts, persons, publish, quality, release, reports, runs, sharing,
)
from cohortlens.streaming import pages as stream_pages
from cohortlens.streaming import persons as stream_persons

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    f.__name__: f
    for f in [
        persons.anonymize_persons, persons.anonymize_persons_compat, persons.anonymize_by_composite_key, persons.stage_persons,
        marts.provider_share_in_country, marts.provider_share_in_band, marts.top_countries, marts.leaderboard,
        marts.analytics_summary, marts.provider_share_by_country, marts.provider_share_by_band,
        marts.provider_share_by_country_band, marts.provider_counts, marts.top_countries_per_provider,
        marts.top_providers_per_country, marts.band_sizes, marts.cohort_counts,
        quality.quality_profile, quality.quality_profile_compat, quality.approx_quality_profile,
        quality.quality_summary, quality.quality_summary_compat, quality.profile_stored_fields,
        quality.profile_raw_fields,
        audits.duplicate_ids, audits.changed_payloads, audits.quarantine_records, audits.invalid_countries,
        audits.fetch_vs_load_counts, audits.approx_distinct_ids_per_run, audits.gender_mismatches,
        audits.masking_audit, audits.age_label_audit, audits.stored_band_counts, audits.age_histogram,
        audits.zip_prefix_counts, audits.provider_variants, audits.late_arrivals, audits.country_code_mismatches,
        audits.stored_vs_rebuilt, audits.provider_misspellings,
        fetch.plan_batches, fetch.invalid_run_requests, fetch.fetch_pages_http, fetch.page_outcomes,
        fetch.failed_pages, fetch.unpack_pages, fetch.bad_page_bodies, fetch.profile_record_schema,
        fetch.run_fetch_report, fetch.retry_stats, fetch.response_latency, fetch.pages_to_refetch,
        ingest.land_raw_records, ingest.ingest_persons, ingest.combine_pulls, ingest.refresh_persons,
        ingest.cluster_persons, ingest.find_key_conflicts, ingest.append_persons, ingest.append_new_persons,
        history.person_history, reports.load_valid_persons, release.release_persons, runs.fetch_and_report, runs.refetch_and_merge, runs.run_live,
        identity.unify_persons, cohorts.cohort_history, cohorts.update_marts, publish.publish_marts,
        drift.run_drift, drift.profile_across_runs, sharing.private_counts, sharing.identifying_columns,
        reports.model_persons, reports.report_persons, reports.persons_from_landing_report, reports.run_all,
        stream_pages.stream_unpack_pages, stream_pages.stream_fetch_monitor,
        stream_persons.stream_load_persons, stream_persons.stream_gmail_by_country,
        stream_persons.stream_quarantine_records,
    ]
}


def run(spark: SparkSession, name: str, folder: str, **params) -> DataFrame:
    """Run the job called ``name`` over the tables in ``folder`` with ``params``."""
    if name not in JOBS:
        raise KeyError(f"unknown job {name!r}; known: {', '.join(sorted(JOBS))}")
    return JOBS[name](spark, folder, **params)
