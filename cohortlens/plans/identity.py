"""One row per real person, whatever ids the service gave their records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import persons as P
from cohortlens.operators.linkage import link_records
from cohortlens.plans.persons import MASKED_VALUES, RECORD_ORDER, anonymize_ctes, masked_rows, masked_values
from cohortlens.schemas import PERSON_COLUMNS
from cohortlens.sources.tables import materialize, read_table

# The id that the service gives to people it cannot tell apart.
FALLBACK_ID = 1
MATCH_FIELDS = ["m_email", "m_birthday", "m_street", "m_zipcode"]
MATCH_NAME = "m_name"
UNIFIED_COLUMNS = [*RECORD_ORDER, "id", "ids", "records", *PERSON_COLUMNS[1:]]


def comparable(value: Column | str) -> Column:
    """A value trimmed and in lower case; NULL if nothing is left."""
    return F.nullif(F.lower(F.trim(value)), F.lit(""))


def unify(raw: DataFrame, as_of: dt.date | str | None = P.DEFAULT_AS_OF) -> DataFrame:
    """Masked rows of ``raw``, one per person, from each person's first record.

    Records are of one person if they share an id other than the fallback id, or agree in
    three of name, email, birthday, street and postcode; a name may differ by one character.
    ``id`` is the person's smallest own id, ``ids`` how many they have, ``records`` how many
    records. Exact copies of a record count once.
    """
    matching = {
        MATCH_NAME: F.concat(comparable("firstname"), F.lit(" "), comparable("lastname")),
        "m_email": comparable("email"),
        "m_birthday": comparable("birthday"),
        "m_street": comparable("address.street"),
        "m_zipcode": comparable("address.zipcode"),
        "m_id": F.when(F.col("id") != FALLBACK_ID, F.col("id")),
    }
    values = masked_values(raw.withColumns(matching), as_of, list(matching)).dropDuplicates(RECORD_ORDER)
    records = materialize(values.withColumn("node", F.monotonically_increasing_id()), "person-records")
    groups = link_records(records, "m_id", MATCH_FIELDS, MATCH_NAME)
    grouped = records.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    # First per id, so that a person with many records is combined before the shuffle.
    first = F.min(F.struct(*RECORD_ORDER, *MASKED_VALUES)).alias("first")
    per_id = grouped.groupBy("group", "m_id").agg(first, F.count(F.lit(1)).alias("records"))
    people = per_id.groupBy("group").agg(
        F.min("first").alias("first"), F.min("m_id").alias("id"), F.count("m_id").alias("ids"), F.sum("records").alias("records")
    )
    return masked_rows(people.select("first.*", "id", "ids", "records"), carry=[*RECORD_ORDER, "ids", "records"]).select(*UNIFIED_COLUMNS)


def unify_persons(spark: SparkSession, folder: str, as_of: dt.date | str | None = P.DEFAULT_AS_OF) -> DataFrame:
    """Masked persons of ``raw_persons``, matched across ids and despite misspelled names."""
    return unify(read_table(spark, folder, "raw_persons"), as_of)


# ---------------------------------------------------------------------------
# SQL cross-check: pairs that share two fields are compared, and links are followed.

_FIELDS = ["email", "birthday", "street", "zipcode"]
_PAIRS = [(a, b) for i, a in enumerate(_FIELDS) for b in _FIELDS[i + 1 :]]
_CANDIDATES = "\n  UNION ".join(f"SELECT a.n AS a, b.n AS b FROM r a JOIN r b ON a.{x} = b.{x} AND a.{y} = b.{y}" for x, y in _PAIRS)
_AGREE = " + ".join(f"coalesce(CAST(x.{f} = y.{f} AS INT), 0)" for f in _FIELDS)
_UNIFY_CTE, _UNIFY_SELECT = anonymize_ctes("firsts")
UNIFY_PERSONS_SQL = f"""
WITH RECURSIVE records AS (SELECT DISTINCT ON (run_id, batch_id, pos) * FROM raw_persons),
r AS (
  SELECT row_number() OVER (ORDER BY run_id, batch_id, pos) AS n, run_id, batch_id, pos, nullif(id, {FALLBACK_ID}) AS own,
         nullif(lower(trim(firstname)), '') || ' ' || nullif(lower(trim(lastname)), '') AS name,
         nullif(lower(trim(email)), '') AS email, nullif(lower(trim(birthday)), '') AS birthday,
         nullif(lower(trim(address.street)), '') AS street, nullif(lower(trim(address.zipcode)), '') AS zipcode
  FROM records
), candidates AS (
  {_CANDIDATES}
), links AS (
  SELECT a, b FROM candidates JOIN r x ON x.n = a JOIN r y ON y.n = b
  WHERE {_AGREE} + coalesce(CAST(levenshtein(x.name, y.name) <= 1 AS INT), 0) >= 3
  UNION SELECT a.n, b.n FROM r a JOIN r b ON a.own = b.own
), reach AS (
  SELECT n AS a, n AS b FROM r
  UNION
  SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
), people AS (SELECT a AS n, min(b) AS person FROM reach GROUP BY a),
counted AS (
  SELECT person, min(own) AS own_id, count(DISTINCT own) AS ids, count(*) AS records FROM people JOIN r USING (n) GROUP BY person
), firsts AS (
  SELECT records.* REPLACE (person AS id) FROM counted JOIN r ON person = n JOIN records USING (run_id, batch_id, pos)
), {_UNIFY_CTE}, masked_people AS ({_UNIFY_SELECT})
SELECT r.run_id, r.batch_id, r.pos, own_id AS id, ids, c.records, {", ".join(f"p.{c}" for c in PERSON_COLUMNS[1:])}
FROM masked_people p JOIN counted c ON c.person = p.id JOIN r ON r.n = p.id
"""
