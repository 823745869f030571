"""Token ids of documents in compact binary files with direct access to each document.

A file holds one zstandard frame per document, compressed alone with a dictionary that
all files share, then an index and a trailer::

    frame ... frame | ids, frame offsets, token counts (int64 each) | trailer

The trailer (``TRAILER``) gives the number of documents, how many of them, at the start,
have a null id, where the index starts, and the first 16 bytes of the dictionary's SHA-256,
so that a reader never decodes with another dictionary. Short documents compress well
through the dictionary and can be read alone.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.llm.blocks import row_blocks
from cohortlens.llm.files import NewFile, commit_manifest, one_task_per_file, open_input, read_manifest
from cohortlens.llm.word_ids import word_ids

TRAILER = "<qqq16s"
FILE_BYTES = 64 << 20
#: The dictionary is trained on about so many documents of at most so many bytes.
SAMPLED_DOCUMENTS, SAMPLED_BYTES, DICTIONARY_BYTES = 2_000, 8_192, 64 << 10
DICTIONARY_NAME = "dictionary.zstd"

FILES = pa.schema([("file", pa.string()), ("part", pa.int64()), ("number", pa.int64()), ("documents", pa.int64()), ("tokens", pa.int64())])


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary for serialized ids; with too few samples, the samples themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _sample(rows: DataFrame, definition: str, end: bytes) -> list[bytes]:
    """Serialized ids of a bounded sample of short documents, chosen by a hash."""
    short = rows.filter(F.length("text") <= SAMPLED_BYTES)
    every = max(1, rows.count() // SAMPLED_DOCUMENTS)
    chosen = short.filter(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).select("text").limit(2 * SAMPLED_DOCUMENTS)
    return [ids + end for ids in word_ids(definition).encode([bytes(r.text) for r in chosen.collect()])]


class _TokenFile:
    def __init__(self, folder: str, part: int, number: int, dictionary: bytes):
        self.out = NewFile(folder, f"tokens-{part:06d}-{number:04d}.bin")
        self.part, self.number, self.digest = part, number, hashlib.sha256(dictionary).digest()[:16]
        self.index: list[tuple[int, int, int]] = []
        self.nulls = 0

    def add(self, doc: int | None, frame: bytes, tokens: int) -> None:
        self.nulls += doc is None
        self.index.append((doc or 0, self.out.write(frame), tokens))

    def close(self) -> dict:
        columns = np.array(self.index, "<i8").T
        at = self.out.write(columns.tobytes())
        self.out.write(struct.pack(TRAILER, len(self.index), self.nulls, at, self.digest))
        self.out.commit()
        return {"file": self.out.name, "part": self.part, "number": self.number, "documents": len(self.index), "tokens": int(columns[2].sum())}


def _write(batches: Iterator[pa.RecordBatch], folder: str, definition: str, end: bytes, dictionary: bytes, file_bytes: int) -> Iterator[pa.RecordBatch]:
    encoder = word_ids(definition)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
    part, number, current = TaskContext.get().partitionId(), 0, None
    for block in row_blocks(batches, "text"):
        for doc, ids in zip(block.column("id").to_pylist(), encoder.encode(block.column("text").to_pylist())):
            current = current or _TokenFile(folder, part, number, dictionary)
            current.add(doc, compressor.compress(ids + end), len(ids) // 4 + 1)
            if current.out.size >= file_bytes:
                yield pa.RecordBatch.from_pylist([current.close()], FILES)
                number, current = number + 1, None
    if current:
        yield pa.RecordBatch.from_pylist([current.close()], FILES)


def write_token_files(docs: DataFrame, folder: str, definition: str, id_column: str = "doc_id", text_column: str = "text", end_id: int = 2, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write the token ids of all documents to ``folder`` in ascending order of their ids.

    Returns the manifest, a row per file. ``id_column`` must be an integer. A null or
    empty text is stored as its end id. Rows with a null id come first, and repeated ids are
    all stored. ``folder`` must be new.
    """
    end = np.array([end_id], "<u4").tobytes()
    key = F.col(id_column).cast("long")
    rows = docs.select(key.alias("id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    dictionary = train_dictionary(_sample(rows, definition, end))
    shared = NewFile(folder, DICTIONARY_NAME)
    shared.write(dictionary)
    shared.commit()
    write = partial(_write, folder=folder, definition=definition, end=end, dictionary=dictionary, file_bytes=file_bytes)
    schema = "file string, part long, number long, documents long, tokens long"
    # The text's hash spreads an id with many rows, such as null, over several tasks.
    return commit_manifest(rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id").mapInArrow(write, schema), folder)


class TokenReader:
    """Reads documents of one file, all or by position."""

    def __init__(self, folder: str, name: str):
        with open_input(folder, DICTIONARY_NAME) as file:
            dictionary = file.read()
        self.file = open_input(folder, name)
        length = struct.calcsize(TRAILER)
        count, self.nulls, self.end, digest = struct.unpack(TRAILER, self.file.read_at(length, self.file.size() - length))
        if digest != hashlib.sha256(dictionary).digest()[:16]:
            raise ValueError(f"{name} was written with another dictionary")
        self.ids, self.offsets, self.tokens = np.frombuffer(self.file.read_at(24 * count, self.end), "<i8").reshape(3, count)
        self.decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))

    def read(self, position: int) -> bytes:
        """The serialized ids of the document at ``position`` in the file."""
        at = int(self.offsets[position])
        after = int(self.offsets[position + 1]) if position + 1 < len(self.offsets) else self.end
        return self.decompressor.decompress(self.file.read_at(after - at, at))

    def find(self, doc: int) -> list[bytes]:
        """The serialized ids of every document with this id."""
        first, last = self.nulls + np.searchsorted(self.ids[self.nulls :], [doc, doc + 1])
        return [self.read(i) for i in range(first, last)]


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
            reader = TokenReader(folder, name)
            starts = start + np.cumsum(reader.tokens) - reader.tokens
            for first in range(0, len(starts), 256):
                rows = slice(first, first + 256)
                ids = [reader.read(i) for i in range(*rows.indices(len(starts)))]
                yield pa.record_batch([pa.array(reader.ids[rows], mask=np.arange(*rows.indices(len(starts))) < reader.nulls), pa.array(starts[rows]), pa.array(reader.tokens[rows]), pa.array(ids, pa.binary())], names=["id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document: ``id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    files = read_manifest(spark, folder)
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    placed = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    return one_task_per_file(placed).mapInArrow(partial(_read, folder=folder), "id long, start long, n_tokens long, ids binary")
