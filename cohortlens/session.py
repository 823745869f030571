"""Session helpers.

``ship_code`` makes the few jobs that run Python on executors (the HTTP page reader
and the stateful streaming functions) work on executors that do not have this
package installed: its functions are then pickled by value with the task.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import SparkSession

import cohortlens

_SHIPPED = False


def ship_code(spark: SparkSession | None = None) -> None:
    """Serialize this package's functions by value in Python UDFs (idempotent)."""
    global _SHIPPED
    if not _SHIPPED:
        cloudpickle.register_pickle_by_value(cohortlens)
        _SHIPPED = True


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "cohortlens") -> SparkSession:
    """A local session with the settings this package is tested with.

    On a cluster build the session from the cluster's own configuration instead, and
    set ``spark.checkpoint.dir`` to a folder all executors share.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )
