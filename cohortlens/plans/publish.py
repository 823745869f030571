"""Staging and marts under lasting names, for SQL in later sessions.

The views are stored in the session's catalog and read the persons table by its path, so
they show its new content whenever it is replaced. They last as long as the catalog: with a
metastore, until they are dropped; with Spark's own in-memory catalog, until the application
ends, for all of its sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlens.plans.marts import PROVIDER_SHARE_IN_BAND_SQL, PROVIDER_SHARE_IN_COUNTRY_SQL, TOP_COUNTRIES_SQL
from cohortlens.plans.persons import STAGE_PERSONS_SQL
from cohortlens.sources.tables import absolute_path, table_path

_PERCENTAGE = "CAST(gmail_percentage AS DOUBLE) AS gmail_percentage"
#: Per view: its columns, and what they are selected from.
VIEWS = {
    "stg_persons": ("age_group, email_provider, country", STAGE_PERSONS_SQL),
    "persons_email_usage": (f"country, gmail_users, total_users, {_PERCENTAGE}", PROVIDER_SHARE_IN_COUNTRY_SQL),
    "persons_age_groups": (f"age_group, total_seniors, gmail_users, {_PERCENTAGE}", PROVIDER_SHARE_IN_BAND_SQL),
    "persons_location": ("country, gmail_users, rank", TOP_COUNTRIES_SQL),
}
PUBLISHED = T.StructType(
    [
        T.StructField("relation", T.StringType()),
        T.StructField("column_names", T.ArrayType(T.StringType())),
        T.StructField("row_count", T.LongType()),
    ]
)


def publish(spark: SparkSession, table: str, database: str = "default") -> DataFrame:
    """Create or replace the four views over the persons table at ``table``.

    Returns a row per view as another session finds it.
    """
    source = "parquet.`" + absolute_path(spark, table).replace("`", "``") + "`"
    later = spark.newSession()
    rows = []
    for name, (columns, sql) in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT {columns} FROM ({sql.replace('persons_loaded', source)}) AS q")
        view = later.table(f"{database}.{name}")
        rows.append((f"{name}", view.columns, view.count()))
    return spark.createDataFrame(rows, PUBLISHED)


def publish_marts(spark: SparkSession, folder: str, table: str = "", database: str = "default") -> DataFrame:
    """Publish the views over ``table``, or over ``<folder>/persons_loaded``."""
    return publish(spark, table or table_path(folder, "persons_loaded"), database)


PUBLISH_MARTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS relation, {[c.split(' AS ')[-1] for c in columns.split(', ')]} AS column_names, (SELECT count(*) FROM ({sql})) AS row_count"
    for name, (columns, sql) in VIEWS.items()
)
