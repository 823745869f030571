"""Schemas of the tables this package reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

ADDRESS = T.StructType(
    [
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zipcode", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

# Members of one person record as the service delivers it.
PERSON_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("firstname", T.StringType()),
    T.StructField("lastname", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("birthday", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("address", ADDRESS),
    T.StructField("website", T.StringType()),
]

# One unpacked record with its page position: the raw landing layout.
LANDED_RECORD = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
    ]
    + PERSON_FIELDS
)

# The stored, masked persons table. Column order matters: appends match by position.
PERSONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("email_provider", T.StringType()),
        T.StructField("masked_name", T.StringType()),
        T.StructField("masked_contact", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("masked_city", T.StringType()),
        T.StructField("masked_address", T.StringType()),
        T.StructField("masked_zipcode", T.StringType()),
        T.StructField("location_masked", T.BooleanType()),
    ]
)

PERSON_COLUMNS = [f.name for f in PERSONS.fields]

# One HTTP attempt for one page, as captured.
PAGE_ATTEMPT = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

FETCH_RUN = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("gender", T.StringType()),
        T.StructField("batch_size", T.IntegerType()),
        T.StructField("total", T.IntegerType()),
    ]
)

RAW_PERSON = T.StructType(
    PERSON_FIELDS
    + [
        T.StructField("run_id", T.LongType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

# Staged adults: the input of every mart.
STAGING = T.StructType(
    [
        T.StructField("age_group", T.StringType()),
        T.StructField("email_provider", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

METRICS = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)
