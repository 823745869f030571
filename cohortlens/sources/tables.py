"""Reading the input tables and keeping the stored persons table.

Tables live as Parquet under one folder, ``<folder>/<name>.parquet`` (a file or a
directory of part files). The stored persons table is a Parquet directory managed
here: created when absent, replaced whole, or appended to after a key check.
"""

from __future__ import annotations

import tempfile
import uuid
from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.schemas import PERSON_COLUMNS, PERSONS

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``; filters and column pruning reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def absolute_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, so that it means the same in every session."""
    fs, hpath = _fs_and_path(spark, path)
    return fs.makeQualified(hpath).toString()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs: ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop), a new
    temporary folder is made and set as the checkpoint folder. On a cluster the
    setting is required, since a machine-local folder is not visible to executors.
    """
    conf = spark.sparkContext.getConf()
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or conf.get(CHECKPOINT_DIR_CONF, None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
        if folder:
            # getCheckpointDir() appends a per-application folder; use its parent.
            folder = folder.rstrip("/").rsplit("/", 1)[0]
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="cohortlens-")
        spark.conf.set(CHECKPOINT_DIR_CONF, folder)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder.rstrip("/") + "/checkpoints")
    return folder.rstrip("/")


def materialize(df: DataFrame, kind: str = "intermediate") -> DataFrame:
    """Compute ``df`` once, write it as a table in the shared work folder and read it
    back, cutting its lineage. Meant for small intermediate results read by several
    branches. (An eager ``checkpoint()`` would compute its input twice: once to count
    it and once to write it.)"""
    spark = df.sparkSession
    path = new_location(spark, kind)
    df.write.parquet(path)
    return spark.read.parquet(path)


def new_location(spark: SparkSession, kind: str) -> str:
    """A fresh folder name under the work folder for one job's output: the job kind,
    the application and a random suffix, so concurrent jobs never collide."""
    return f"{work_dir(spark)}/{kind}-{spark.sparkContext.applicationId}-{uuid.uuid4().hex[:12]}"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match columns to ``schema`` by position, casting to its types."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    return df.select(*[F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])


def ensure_table(spark: SparkSession, path: str, schema: T.StructType = PERSONS) -> bool:
    """Create an empty table at ``path`` unless one exists; True when created."""
    if path_exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return True


def read_stored(spark: SparkSession, path: str, schema: T.StructType = PERSONS) -> DataFrame:
    """Read a stored persons table with its declared schema."""
    return spark.read.schema(schema).parquet(path)


def replace_table(df: DataFrame, path: str, schema: T.StructType = PERSONS) -> None:
    """Replace the whole content of the table at ``path`` with ``df``.

    ``df`` must not read from ``path`` itself.
    """
    conform(df, schema).write.mode("overwrite").parquet(path)


class KeyConflictError(RuntimeError):
    """An append would store a NULL or repeated key; nothing was written."""

    def __init__(self, conflicts: int):
        super().__init__(f"append refused: {conflicts} key conflict(s); the table is unchanged")
        self.conflicts = conflicts


def key_conflicts(new_rows: DataFrame, stored: DataFrame, key: str = "id") -> DataFrame:
    """Keys of ``new_rows`` that would break the stored key: ``(key, reason)`` rows.

    'stored' for a key already stored, 'repeated' for a key given twice in the new
    rows, and one row with a NULL key and 'null' when any new row lacks a key. Only
    the key column is read, so the check is cheap next to the append itself.
    """
    ids = new_rows.select(key)
    per_key = ids.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    stored_hits = per_key.join(stored.select(key), on=key, how="left_semi").select(
        key, F.lit("stored").alias("reason")
    )
    repeated = per_key.filter(F.col("_n") > 1).select(key, F.lit("repeated").alias("reason"))
    nulls = (
        ids.filter(F.col(key).isNull())
        .limit(1)
        .select(F.lit(None).cast(new_rows.schema[key].dataType).alias(key), F.lit("null").alias("reason"))
    )
    return stored_hits.unionByName(repeated).unionByName(nulls)


def append_keyed(spark: SparkSession, new_rows: DataFrame, path: str, key: str = "id") -> None:
    """All-or-nothing append: check every key first, then write; on any conflict
    raise ``KeyConflictError`` and leave the table untouched.

    Safe for one writer at a time; two concurrent appenders can both pass the check.
    """
    ensure_table(spark, path)
    rows = conform(new_rows, PERSONS)
    conflicts = key_conflicts(rows, read_stored(spark, path), key).count()
    if conflicts:
        raise KeyConflictError(conflicts)
    rows.write.mode("append").parquet(path)


def append_new_keys(spark: SparkSession, new_rows: DataFrame, path: str, key: str = "id") -> None:
    """Restart-safe append: write only rows whose key is not stored yet.

    Stored rows are never rewritten, so a stopped job can simply run again.
    """
    ensure_table(spark, path)
    rows = conform(new_rows, PERSONS).filter(F.col(key).isNotNull())
    fresh = rows.join(read_stored(spark, path).select(key), on=key, how="left_anti").select(*PERSON_COLUMNS)
    fresh.write.mode("append").parquet(path)


# Columns the stored table is laid out by, so filtered reads can skip row groups.
CLUSTER_COLUMNS = ["email_provider", "country", "age_group"]
# Bits per column in the interleaved (Z-order) key: each column is cut into 64 equal shares.
ZORDER_BITS = 6
# Leading bytes of a text that decide its place in the order; they fit in a long.
ORDER_BYTES = 7


def text_order(c: str) -> Column:
    """The first bytes of a text as a number, so that numbers sort as the texts do."""
    digits = F.rpad(F.hex(F.encode(F.col(c), "utf-8")), 2 * ORDER_BYTES, "0")
    return F.conv(digits, 16, 10).cast("long")


def by_limits_reached(value: Column, limits: list[int], results: list[int]) -> Column:
    """``results[n]``, where n is how many of the sorted ``limits`` the value reaches; 0 for NULL.

    Halves the limits at each step, so that a row costs a few comparisons.
    """
    if not limits:
        return F.lit(results[0]).cast("long")
    # Equal limits are reached together.
    middle = limits[len(limits) // 2]
    low, high = bisect_left(limits, middle), bisect_right(limits, middle)
    reached = by_limits_reached(value, limits[high:], results[high:])
    return F.when(value >= middle, reached).otherwise(by_limits_reached(value, limits[:low], results[: low + 1]))


def zorder_key(rows: DataFrame, orders: list[str], bits: int = ZORDER_BITS) -> Column:
    """Interleave the bits of each column's share number into one long (a Z-order key).

    ``orders`` are number columns (of ``text_order``). Shares follow the order of the values:
    their limits are quantiles over all rows, so a frequent value takes up as many share
    numbers as its rows deserve. Rows close on the key are then close in every column, and the
    smallest and largest value that Parquet keeps per file and row group rule out most of
    them. NULL counts as the lowest value.
    """
    cuts = [i / 2**bits for i in range(1, 2**bits)]
    limits = rows.agg(*[F.percentile_approx(c, cuts).alias(c) for c in orders]).first()
    key = F.lit(0).cast("long")
    for j, c in enumerate(orders):
        spread = [sum((share >> bit & 1) << (bit * len(orders) + j) for bit in range(bits)) for share in range(2**bits)]
        key = key.bitwiseOR(by_limits_reached(F.col(c), limits[c] or [], spread))
    return key


def write_clustered(
    df: DataFrame, path: str, columns: list[str] = CLUSTER_COLUMNS, key: str = "id", layout: str = "zorder"
) -> None:
    """Write ``df`` laid out for reads filtered on ``columns``.

    ``layout="zorder"`` (default) range-partitions and sorts by an interleaved key
    over the columns, so equality filters on any one of them can skip files and row
    groups. ``layout="sorted"`` orders by the columns in turn, which serves the first
    column best. The row key breaks ties, so one very common value still spreads over
    several files. No directory partitioning is used: it would read an empty country
    back as NULL.
    """
    rows = conform(df, PERSONS)
    if layout == "zorder":
        orders = {f"_order_{i}": text_order(c) for i, c in enumerate(columns)}
        rows = materialize(rows.withColumns(orders))  # read for the quantiles, the range limits and the write
        rows = rows.withColumn("_z", zorder_key(rows, list(orders))).drop(*orders)
        ordered = rows.repartitionByRange(F.col("_z"), F.col(key)).sortWithinPartitions("_z", key).drop("_z")
    elif layout == "sorted":
        cols = [*columns, key]
        ordered = rows.repartitionByRange(*[F.col(c).asc_nulls_first() for c in cols]).sortWithinPartitions(*cols)
    else:
        raise ValueError(f"unknown layout {layout!r}")
    ordered.write.mode("overwrite").parquet(path)
