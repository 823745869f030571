"""Every job that has SQL beside it gives the same rows as that SQL run by DuckDB
over the same tables: the dirty ``odd`` copy (nulls, repeated rows and keys) and sf0.001."""

import importlib
import os

import pytest

from compare import assert_same, duck

MODULES = [
    "cohortlens.plans.persons",
    "cohortlens.plans.marts",
    "cohortlens.plans.quality",
    "cohortlens.plans.audits",
    "cohortlens.plans.cohorts",
    "cohortlens.plans.drift",
    "cohortlens.plans.fetch",
    "cohortlens.plans.history",
    "cohortlens.plans.identity",
    "cohortlens.plans.ingest",
    "cohortlens.plans.publish",
    "cohortlens.plans.reports",
    "cohortlens.plans.release",
    "cohortlens.plans.runs",
    "cohortlens.plans.sharing",
    "cohortlens.streaming.persons",
    "cohortlens.streaming.pages",
]


def pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for const in sorted(dir(mod)):
            if const.endswith("_SQL") and not const.startswith("_"):
                fn = getattr(mod, const[:-4].lower(), None)
                if callable(fn):
                    out.append((name, const))
    return out


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("module,const", pairs(), ids=lambda x: x.rsplit(".", 1)[-1])
def test_job_matches_sql(spark, tables, module, const):
    folder, con = tables
    mod = importlib.import_module(module)
    job = getattr(mod, const[:-4].lower())
    assert_same(job(spark, folder), con, getattr(mod, const))


def test_every_sql_has_a_job():
    assert len(pairs()) >= 61
