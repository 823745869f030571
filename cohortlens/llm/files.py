"""Output files that tasks write themselves, on any storage that all executors share.

A task writes under a temporary name and renames the file once it is whole. A repeated
or speculative attempt replaces the file with an equal one. Readers open only files
listed in the manifest, which Spark commits after all tasks have ended.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def storage(location: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path within it that ``location`` names."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", location))


class NewFile:
    """A file that appears under its name only when ``commit`` is called."""

    def __init__(self, folder: str, name: str):
        self.files, root = storage(folder)
        self.files.create_dir(root, recursive=True)
        self.name = name
        self.final = f"{root}/{name}"
        self.temporary = f"{root}/.{name}.{uuid.uuid4().hex}.tmp"
        self.stream = self.files.open_output_stream(self.temporary, compression=None)
        self.size = 0

    def write(self, data: bytes) -> int:
        """Append ``data``; returns where it starts in the file."""
        at = self.size
        self.stream.write(data)
        self.size += len(data)
        return at

    def commit(self) -> None:
        self.stream.close()
        self.files.move(self.temporary, self.final)


def open_input(folder: str, name: str):
    """A file of ``folder`` for reading at any position."""
    files, root = storage(folder)
    return files.open_input_file(f"{root}/{name}")


def manifest_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/_manifest"


def commit_manifest(files: DataFrame, folder: str) -> DataFrame:
    """Run the writing tasks behind ``files`` and keep their rows as the manifest."""
    files.write.mode("errorifexists").parquet(manifest_path(folder))
    return read_manifest(files.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(manifest_path(folder))


def one_task_per_file(manifest: DataFrame) -> DataFrame:
    """Spread manifest rows over tasks: each row stands for a whole file to read."""
    return manifest.repartition(max(1, min(manifest.count(), 100_000)), "file")
