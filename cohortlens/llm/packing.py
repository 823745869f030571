"""Pack documents into training sequences of equal length with hardly any padding.

Harmonic packing: class ``k`` takes pieces of at most ``capacity / k`` tokens, and ``k``
of them fill a sequence. Each task fills its own sequences from the documents it reads,
so nothing is shuffled and memory stays at one open sequence per class.

Documents may be cut. A document gives whole sequences first; the rest is cut at class
limits until what is left nearly fills its own class. Sequences still open at the end of
a task are joined and cut anew; the last of them is split into lengths that are powers
of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cohortlens.llm.blocks import row_blocks
from cohortlens.llm.word_ids import word_ids

CAPACITY = 4096
#: A piece stays whole if ``k`` pieces of its length fill at least this share of a sequence.
FULL_ENOUGH = 0.98
SEQUENCES_PER_TASK = 1 << 40

Piece = tuple[object, int, int, bytes]  # document id, start, tokens of the document, ids


@lru_cache(maxsize=None)
def cuts(length: int, capacity: int) -> tuple[tuple[int, int], ...]:
    """How a rest shorter than a sequence is cut: ``(length, class)`` of each piece."""
    pieces = []
    while length:
        k = capacity // length
        if k * length < FULL_ENOUGH * capacity and capacity // (k + 1):
            pieces.append((capacity // (k + 1), k + 1))
        else:
            pieces.append((length, k))
        length -= pieces[-1][0]
    return tuple(pieces)


class Sequences:
    """The open sequences of one task and the rows of the finished ones."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[Piece]] = {}
        self.rows: list[tuple] = []

    def finish(self, pieces: list[Piece]) -> None:
        offset = 0
        for doc, start, total, ids in pieces:
            self.rows.append((doc, start, len(ids) // 4, total, self.next_id, offset, ids))
            offset += len(ids) // 4
        self.next_id += 1

    def add(self, doc: object, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        for length, k in [(self.capacity, 1)] * (total // self.capacity) + list(cuts(total % self.capacity, self.capacity)):
            pieces = self.open.setdefault(k, [])
            pieces.append((doc, start, total, ids[4 * start : 4 * (start + length)]))
            start += length
            if len(pieces) == k:
                self.finish(self.open.pop(k))

    def close(self) -> None:
        """Join the pieces of open sequences and cut them into full ones."""
        rest = [piece for k in sorted(self.open) for piece in self.open.pop(k)]
        left = sum(len(piece[3]) // 4 for piece in rest)
        while rest:
            room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            left -= room
            taken = []
            while room:
                doc, start, total, ids = rest.pop(0)
                fits = min(room, len(ids) // 4)
                taken.append((doc, start, total, ids[: 4 * fits]))
                if 4 * fits < len(ids):
                    rest.insert(0, (doc, start + fits, total, ids[4 * fits :]))
                room -= fits
            self.finish(taken)


def _pack(batches: Iterator[pa.RecordBatch], definition: str, end_id: int, capacity: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    encoder, end = word_ids(definition), np.array([end_id], "<u4").tobytes()
    sequences = Sequences(capacity, TaskContext.get().partitionId() * SEQUENCES_PER_TASK)

    def ready() -> pa.RecordBatch:
        columns = list(zip(*sequences.rows)) or [()] * len(schema)
        sequences.rows = []
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    for block in row_blocks(batches, "text"):
        texts = encoder.encode(block.column("text").to_pylist())
        for doc, ids in zip(block.column("id").to_pylist(), texts):
            sequences.add(doc, ids + end)
        yield ready()
    sequences.close()
    yield ready()


def pack(docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text", end_id: int = 2, capacity: int = CAPACITY) -> DataFrame:
    """Encode documents and pack them into sequences of ``capacity`` tokens.

    ``definition`` is the content of a tokenizer file that drops white space. ``end_id``
    closes each document. Returns a row per piece: the id, ``start`` and ``length`` (in
    tokens of the document), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence
    and ``ids`` (little-endian unsigned 32-bit). A null or empty text is packed as its
    end id alone; repeated and null document ids are kept; other columns are ignored.
    """
    id_type = docs.schema[id_column].dataType
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    names = ["start", "length", "doc_tokens", "sequence_id", "offset"]
    schema = pa.schema([(id_column, to_arrow_type(id_type)), *((n, pa.int64()) for n in names), ("ids", pa.binary())])
    spark_schema = f"`{id_column}` {id_type.simpleString()}, " + ", ".join(f"{n} long" for n in names) + ", ids binary"
    return rows.mapInArrow(partial(_pack, definition=definition, end_id=end_id, capacity=capacity, schema=schema), spark_schema)
