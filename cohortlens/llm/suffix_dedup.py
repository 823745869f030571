"""Remove passages that occur more than once anywhere in a corpus, to the byte.

Sorting every suffix of a large corpus would move each text many times over, so only
*anchors* are sorted at first: a position is an anchor if the hash of its eight bytes is
the lowest in some window of positions. Equal strings of ``min_bytes`` bytes have the same
anchors, so a repeated string always shows up as two anchors with equal leading bytes.

1. Suffixes at anchors are range-partitioned by their leading bytes with sampled
   splitters, sorted, and compared with their neighbours. Where all that surrounds an
   anchor is equal too, the whole stretch is repeated.
2. Where only part of the surroundings may be equal, every string of ``min_bytes`` bytes
   around the anchor is sorted by its 128-bit hash and compared with its neighbours.

Equal leading bytes never straddle partitions. Copies that a task finds itself are marked
there, and one of them stands for all in the sort, so frequent passages stay spread out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.llm.blocks import flat_bytes, row_blocks
from cohortlens.sources.tables import materialize

MIN_BYTES = 200
GRAM = 8
SETTLE_ROWS = 400_000

ANCHOR_COLUMNS = "lead long, key long, around long, id long, text_hash int, first int, last int, repeated boolean"
STRING_COLUMNS = "key long, check long, id long, text_hash int, first int, repeated boolean"
CUT_COLUMNS = "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
SPANS = "array<struct<first: int, last: int>>"
CUT = pa.schema([("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])
Columns = dict[str, np.ndarray]


def grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes at each position, read as one integer."""
    found = np.empty(max(0, len(data) - GRAM + 1), np.uint64)
    for shift in range(min(GRAM, len(found))):
        part = data[shift : shift + (len(data) - shift) // GRAM * GRAM].view("<u8")
        found[shift::GRAM] = part[: len(found[shift::GRAM])]
    return found


def lowest_in_window(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each start, the position of the lowest of ``window`` hashes, the first of equal ones."""
    ranked = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    starts = len(hashes) - window + 1
    padded = np.full(-(-len(hashes) // window) * window, np.iinfo(np.uint64).max)
    padded[: len(hashes)] = ranked
    rows = padded.reshape(-1, window)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    lowest = np.minimum(after[:starts], before[window - 1 : window - 1 + starts])
    return (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)


def anchors(data: np.ndarray, starts: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of texts that lie one after the other, and for each the first and last
    start of the ``min_bytes`` long strings that it stands for."""
    none = np.zeros(0, np.int64)
    long = np.diff(starts) >= min_bytes
    if not long.any():
        return none, none, none
    mixed = grams(data) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    lowest = lowest_in_window(mixed, min_bytes // 2)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts[:-1][long]] += 1
    inside[starts[1:][long] - min_bytes + 1] -= 1
    strings = np.flatnonzero(np.cumsum(inside, dtype=np.int8)[: len(lowest)])
    at = lowest[strings]
    new = np.flatnonzero(np.r_[True, (np.diff(at) != 0) | (np.diff(strings) != 1)])
    return at[new], strings[new], strings[np.r_[new[1:], len(strings)] - 1]


def settle(rows: Columns, by: tuple[str, ...]) -> pa.RecordBatch:
    """Mark rows that agree in ``by``, and give all but one of them keys of their own."""
    order = np.lexsort([rows[c] for c in by])
    same = np.logical_and.reduce([rows[c][order][1:] == rows[c][order][:-1] for c in by])
    later = np.r_[False, same]
    rows["repeated"] = np.zeros(len(order), bool)
    rows["repeated"][order] = later | np.r_[same, False]
    moved = order[later]
    own = rows["id"][moved].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ rows["first"][moved].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    for column in by:
        rows[column][moved] = own.view(np.int64)
    return pa.record_batch([pa.array(c) for c in rows.values()], names=list(rows))


def _settled(parts: Iterator[Columns], by: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part["id"])
        if size >= SETTLE_ROWS:
            yield settle({c: np.concatenate([h[c] for h in held]) for c in part}, by)
            held, size = [], 0
    if size:
        yield settle({c: np.concatenate([h[c] for h in held]) for c in held[0]}, by)


def _find_anchors(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    ahead = min_bytes - min_bytes // 2 + 1  # bytes after an anchor that all its strings hold
    digest = xxhash.xxh3_64_intdigest

    def parts() -> Iterator[Columns]:
        for block in row_blocks(batches, "text"):
            data, starts = flat_bytes(block.column("text"))
            at, first, last = anchors(data, starts, min_bytes)
            if not len(at):
                continue
            row = np.searchsorted(starts, first, side="right") - 1
            raw = memoryview(data)
            # The place of the anchor is part of what must agree around it.
            around = [digest(raw[a : b + min_bytes], p - a) for p, a, b in zip(at.tolist(), first.tolist(), last.tolist())]
            yield {
                "lead": grams(data)[at].byteswap().view(np.int64),
                "key": np.array([digest(raw[p : p + ahead]) for p in at.tolist()], np.uint64).view(np.int64),
                "around": np.array(around, np.uint64).view(np.int64),
                "id": block.column("id").to_numpy()[row],
                "text_hash": block.column("text_hash").to_numpy()[row],
                "first": (first - starts[row]).astype(np.int32),
                "last": (last - starts[row]).astype(np.int32),
            }

    return _settled(parts(), ("key", "around"))


def _find_strings(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    def parts() -> Iterator[Columns]:
        for block in row_blocks(batches, "text"):
            for text, doc, text_hash, spans in zip(*(block.column(c) for c in ("text", "id", "text_hash", "spans"))):
                raw = memoryview(text.as_buffer())
                starts = covered(spans, 1)
                digests = b"".join([xxhash.xxh3_128_digest(raw[i : i + min_bytes]) for i in starts.tolist()])
                keys = np.frombuffer(digests, np.int64).reshape(-1, 2)
                yield {
                    "key": keys[:, 0],
                    "check": keys[:, 1],
                    "id": np.full(len(keys), doc.as_py()),
                    "text_hash": np.full(len(keys), text_hash.as_py(), np.int32),
                    "first": starts.astype(np.int32),
                }

    return _settled(parts(), ("key", "check"))


def covered(spans: pa.ListScalar, length: int) -> np.ndarray:
    """Sorted positions that strings of ``length`` bytes cover, given their first and last starts."""
    bounds = merged(spans, length)
    return np.concatenate([np.arange(a, b) for a, b in bounds.tolist()]) if len(bounds) else np.zeros(0, np.int64)


def merged(spans: pa.ListScalar, length: int) -> np.ndarray:
    """The maximal runs, as rows of start and end, that these strings cover."""
    if spans.values is None or not len(spans.values):
        return np.zeros((0, 2), np.int64)
    first, last = (spans.values.field(i).to_numpy().astype(np.int64) for i in (0, 1))
    order = np.argsort(first, kind="stable")
    first, end = first[order], np.maximum.accumulate(last[order] + length)
    new = np.flatnonzero(np.r_[True, first[1:] > end[:-1]])
    return np.stack([first[new], end[np.r_[new[1:], len(end)] - 1]], axis=1)


def _cut(batches: Iterator[pa.RecordBatch], min_bytes: int, whole_characters: bool) -> Iterator[pa.RecordBatch]:
    for block in row_blocks(batches, "text"):
        rows = {"n_bytes": [], "spans": [], "kept": []}
        for text, spans in zip(block.column("text"), block.column("spans")):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            bounds = merged(spans, min_bytes)
            if whole_characters:
                bounds = at_characters(data, bounds)
            keep = np.ones(len(data), bool)
            for start, end in bounds.tolist():
                keep[start:end] = False
            rows["n_bytes"].append(len(data))
            rows["spans"].append([{"start": a, "end": b} for a, b in bounds.tolist()])
            rows["kept"].append(data[keep].tobytes())
        yield pa.record_batch([block.column("row"), *(pa.array(rows[f.name], f.type) for f in CUT)], names=["row", *CUT.names])


def at_characters(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Shrink runs of bytes so that they neither start nor end within a UTF-8 character."""
    inside = np.append(data & 0xC0 == 0x80, False)
    shrunk = []
    for start, end in bounds.tolist():
        while start < end and inside[start]:
            start += 1
        while start < end and inside[end]:
            end -= 1
        if start < end:
            shrunk.append((start, end))
    return np.array(shrunk, np.int64).reshape(-1, 2)


def remove_repeated(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", carry: tuple[str, ...] = (), min_bytes: int = MIN_BYTES, whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` long string that also starts elsewhere.

    Texts are compared as UTF-8 bytes, within a document too but never across the end of
    one; all copies of a passage go. ``id_column`` must be an integer. Returns a row per
    document: the id, the columns named in ``carry``, ``n_bytes``, ``spans`` (``start``,
    ``end`` of each removed run) and ``kept``, the remaining bytes. With
    ``whole_characters``, characters cut by a run are kept, so that ``kept`` is valid UTF-8.
    Null texts count as empty; rows that repeat both id and text are copies of each other,
    and null ids are told apart by text alone.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    key = F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63)))
    texts = docs.select(F.struct(id_column, *carry).alias("row"), key.alias("id"), text.alias("text"))
    texts = texts.select("row", "id", F.hash("text").alias("text_hash"), "text")

    found = texts.drop("row").mapInArrow(partial(_find_anchors, min_bytes=min_bytes), ANCHOR_COLUMNS)
    neighbours = Window.partitionBy("lead", "key").orderBy("around")
    compared = found.repartitionByRange("lead", "key").select(
        "id", "text_hash", "first", "last", "repeated", "around", F.lag("around").over(neighbours).alias("before"), F.lead("around").over(neighbours).alias("after")
    )
    whole = F.expr("repeated OR around <=> before OR around <=> after").alias("whole")
    partly = F.expr("coalesce(around <> before, false) OR coalesce(around <> after, false)").alias("partly")
    suffixes = materialize(compared.select("id", "text_hash", "first", "last", whole, partly).filter("whole OR partly"), "repeated-suffixes")

    # Both joins below take the texts by id and share one shuffle of them.
    spans = F.collect_list(F.struct("first", "last")).alias("spans")
    by_text = ["id", "text_hash"]
    open_texts = texts.join(suffixes.filter("partly").groupBy(by_text).agg(spans), by_text)
    strings = open_texts.mapInArrow(partial(_find_strings, min_bytes=min_bytes), STRING_COLUMNS)
    copies = strings.withColumn("copies", F.count("*").over(Window.partitionBy("key", "check"))).filter("repeated OR copies > 1")
    removed = suffixes.filter("whole").select(*by_text, "first", "last").unionByName(copies.select(*by_text, "first", F.col("first").alias("last")))
    marked = texts.join(removed.groupBy(by_text).agg(spans), by_text, "left").withColumn("spans", F.coalesce("spans", F.array().cast(SPANS)))
    row_type = texts.schema["row"].dataType.simpleString()
    cut = marked.mapInArrow(partial(_cut, min_bytes=min_bytes, whole_characters=whole_characters), f"row {row_type}, {CUT_COLUMNS}")
    return cut.select("row.*", *CUT.names)
