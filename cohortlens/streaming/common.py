"""Shared pieces of the streaming jobs: file sources, idempotent sinks, compaction.

Sinks are written per micro-batch into ``<sink>/epoch=<batch id>`` with overwrite,
so a batch replayed after a restart replaces its own output instead of adding to
it; together with the query checkpoint this gives exactly-once output. Readers
reduce a sink to the latest value per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortlens.sources.tables import _fs_and_path, new_location, table_path

EPOCH = "epoch"
#: Micro-batches between two foldings of a sink into one table.
FOLD_EVERY = 50


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a stream of files (a single file or a
    directory of files that keeps receiving new ones)."""
    path = table_path(folder, name)
    fs, hpath = _fs_and_path(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def folding_sink(
    path: str, schema: T.StructType, keys: list[str], every: int = FOLD_EVERY
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer for the latest row per key.

    Each batch replaces its own folder on replay. After every ``every`` batches the
    latest rows so far are folded into one table, so that readers merge it with fewer
    than ``every`` batches however long the stream has run.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{EPOCH}={epoch_id}")
        if (epoch_id + 1) % every == 0:
            rows = current_rows(batch.sparkSession, path, schema, keys, before=epoch_id)
            rows.write.mode("overwrite").parquet(f"{path}-folded/{EPOCH}={epoch_id}")

    return write


def last_fold(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The batch up to which the newest complete folded table reaches (below ``before``)."""
    fs, pattern = _fs_and_path(spark, f"{path}-folded/{EPOCH}=*/_SUCCESS")
    done = [int(f.getPath().getParent().getName().split("=")[1]) for f in fs.globStatus(pattern) or []]
    return max((e for e in done if before is None or e < before), default=None)


def current_rows(
    spark: SparkSession, path: str, schema: T.StructType, keys: list[str], before: int | None = None
) -> DataFrame:
    """The latest row per key of a ``folding_sink``: its newest folded table (below batch
    ``before``, if given) and the batches after it."""
    log = read_sink(spark, path, schema)
    fold = last_fold(spark, path, before)
    if fold is not None:
        folded = spark.read.schema(schema).parquet(f"{path}-folded/{EPOCH}={fold}").withColumn(EPOCH, F.lit(fold).cast("long"))
        log = log.filter(F.col(EPOCH) > fold).unionByName(folded)
    return latest_per_key(log, keys)


def read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All epochs of a sink; empty with ``schema`` (plus ``epoch``) when nothing was written."""
    full = T.StructType([*schema.fields, T.StructField(EPOCH, T.LongType())])
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest epoch for each key (map-side combined aggregation)."""
    values = [c for c in df.columns if c not in keys and c != EPOCH]
    latest = F.max_by(F.struct(*values), F.col(EPOCH)).alias("_v")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run(df: DataFrame, mode: str, sink, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Run a ``foreachBatch`` query until the input is drained (``availableNow``), or,
    with ``interval`` such as ``"1 minute"``, start it on that trigger and leave it
    running (manage it through ``spark.streams``)."""
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if interval:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    run_to_end(query)
    return query


def stream_workspace(spark: SparkSession, kind: str, workspace: str | None) -> str:
    """The given workspace, or a fresh folder for this stream under the work folder."""
    return workspace or new_location(spark, kind)
