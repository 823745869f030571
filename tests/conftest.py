import datetime as dt
import os
import sys
import tempfile

import pytest

TESTS = os.path.dirname(os.path.abspath(__file__))
ROOT = os.path.dirname(TESTS)
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
# Python workers started by Spark must find the package and the test helpers too.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [ROOT, TESTS, os.environ.get("PYTHONPATH", "")] if p)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    s = (
        SparkSession.builder.master("local[*]")
        .appName("cohortlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="cohortlens-tests-"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="cohortlens-test-")


RAW_DEFAULTS = {
    "id": 1,
    "firstname": "Ann",
    "lastname": "Example",
    "email": "ann@gmail.com",
    "phone": "+1 000 000000",
    "birthday": "1990-01-01",
    "gender": "female",
    "address": None,
    "website": None,
    "run_id": 1,
    "batch_id": 0,
    "pos": 0,
    "fetched_at": dt.datetime(2026, 1, 1),
}


@pytest.fixture
def raw_rows(spark):
    """Build raw person records from dicts; unspecified fields take harmless defaults.

    All names, emails and phone numbers built here are made up for the tests.
    """
    from cohortlens.schemas import RAW_PERSON

    def build(rows):
        full = []
        for r in rows:
            d = dict(RAW_DEFAULTS)
            d.update(r)
            full.append(tuple(d[f.name] for f in RAW_PERSON.fields))
        return spark.createDataFrame(full, RAW_PERSON)

    return build


@pytest.fixture
def persons_rows(spark):
    """Stored persons rows from (age, provider, country) or full dicts."""
    from cohortlens.schemas import PERSONS

    def build(rows):
        full = []
        for i, r in enumerate(rows):
            if isinstance(r, tuple):
                age, provider, country = r
                r = {"age": age, "email_provider": provider, "country": country}
            d = {
                "id": i + 1,
                "age": None,
                "age_group": None,
                "email_provider": None,
                "masked_name": "****",
                "masked_contact": "****",
                "country": None,
                "masked_city": "****",
                "masked_address": "****",
                "masked_zipcode": "10***",
                "location_masked": True,
            }
            d.update(r)
            full.append(tuple(d[f.name] for f in PERSONS.fields))
        return spark.createDataFrame(full, PERSONS)

    return build


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
