"""Person records as JSON lines, and the stored table in the session catalog.

Records exported one JSON object per line (from another system, or a service
dump) are read with an explicit schema by default: a member missing from every
record then reads as NULL instead of failing the load, and the column types do not
depend on which records happen to be present. Schema inference is available for
exploring unfamiliar exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlens.schemas import LANDED_RECORD, PERSON_FIELDS, PERSONS


def read_json_records(spark: SparkSession, path: str, infer: bool = False, with_position: bool = True) -> DataFrame:
    """Read JSON-lines person records; with ``with_position`` the rows carry
    ``run_id, batch_id, pos`` (the landing layout), else the bare person members."""
    reader = spark.read.option("mode", "PERMISSIVE")
    if infer:
        return reader.json(path)
    schema = LANDED_RECORD if with_position else T.StructType(PERSON_FIELDS)
    return reader.schema(schema).json(path)


def write_json_records(df: DataFrame, path: str) -> None:
    """Write records as JSON lines, replacing what the folder held."""
    df.write.mode("overwrite").json(path)


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Expose the stored table at ``path`` as catalog table ``name`` (created if absent),
    so SQL can query it by name."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet", schema=PERSONS)
    return spark.table(name)
