"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Two fingerprints that differ in at most ``r`` bits agree on all but ``r`` of any ``m``
slices of the 64 bits. So fingerprints meet in groups that share ``m - r`` slices, and a
group is compared tile by tile: exclusive-or and bit counts of two tiles at once, except
for tiles whose population counts alone differ by more than ``r``. No pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cohortlens.llm.blocks import row_blocks
from cohortlens.operators.components import connected_components
from cohortlens.llm.tiles import deal_pairs, whole_groups
from cohortlens.sources.tables import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
TILE = 1024


def shingle_hashes(text: bytes, shingle_words: int) -> list[int]:
    """XXH64 of every run of ``shingle_words`` words, or of all words where there are fewer."""
    words = text.lower().split()  # on bytes, both concern ASCII only
    if not words:
        return []
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    last = min(shingle_words, len(words)) - 1
    return [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[last:].tolist())]


def majority(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A fingerprint per run of hashes: the bits set in over half of them; no run is empty."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
    sizes = np.diff(np.r_[starts, len(hashes)])
    counts = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
    return np.packbits(2 * counts > sizes[:, None], axis=1, bitorder="little").view("<u8")[:, 0]


def _fingerprint(batches: Iterator[pa.RecordBatch], shingle_words: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for block in row_blocks(batches, "text"):
        hashes = [shingle_hashes(t, shingle_words) for t in block.column("text").to_pylist()]
        sizes = np.array([len(h) for h in hashes])
        prints, some = np.zeros(len(hashes), np.uint64), sizes > 0
        if some.any():
            flat = np.fromiter((h for own in hashes for h in own), np.uint64, int(sizes.sum()))
            prints[some] = majority(flat, (np.cumsum(sizes) - sizes)[some])
        yield pa.record_batch([block.column(0), pa.array(prints.view(np.int64))], schema=schema)


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The id column and ``fingerprint``, a bigint; zero where a text has no word."""
    id_type = docs.schema[id_column].dataType
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    schema = pa.schema([(id_column, to_arrow_type(id_type)), ("fingerprint", pa.int64())])
    run = partial(_fingerprint, shingle_words=shingle_words, schema=schema)
    return docs.select(id_column, text.alias("text")).mapInArrow(run, f"`{id_column}` {id_type.simpleString()}, fingerprint long")


def slice_masks(count: int, max_bits: int) -> list[int]:
    """Bit masks such that fingerprints within ``max_bits`` agree under at least one.

    The more fingerprints there are, the more slices are cut, so that a group of
    unrelated ones stays at a few thousand.
    """
    slices = max_bits + 1
    while count >> (64 * (slices - max_bits) // slices) > 4096:
        slices += 1
    edges = [64 * i // slices for i in range(slices + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, slices - max_bits)]


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


class Links:
    """Which of a group's members hang together."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (self.root != self.root[self.root]).any():
                self.root = self.root[self.root]


def link_group(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint, the position of one that it hangs together with."""
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    prints = prints[order]
    weights = np.bitwise_count(prints).astype(int)
    links = Links(len(prints))
    for i in range(0, len(prints), TILE):
        tile = prints[i : i + TILE]
        for j in range(i, len(prints), TILE):
            if weights[j] - weights[min(i + TILE, len(prints)) - 1] > max_bits:
                break
            a, b = np.nonzero(np.bitwise_count(tile[:, None] ^ prints[None, j : j + TILE]) <= max_bits)
            links.join(a + i, b + j)
    result = np.empty(len(prints), np.int64)
    result[order] = order[links.root]
    return result


def _compare(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    for table, groups in whole_groups(batches, "key"):
        prints, ids = table.column("fingerprint").to_numpy().view(np.uint64), table.column("id").to_numpy()
        a, b = [ids[:0]], [ids[:0]]
        for start, end in groups:
            if end - start > 1:
                root = link_group(prints[start:end], max_bits) + start
                moved = np.flatnonzero(root != np.arange(start, end))
                a.append(ids[start + moved])
                b.append(ids[root[moved]])
        yield pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])


def similar_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has distinct ``fingerprint`` values, each with a bigint ``id``. Returns id
    pairs ``a``, ``b``: not every close pair, but enough that close ones are connected.
    """
    masks = slice_masks(prints.count(), max_bits)
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(_signed(m))) for i, m in enumerate(masks)))
    keyed = prints.select("id", "fingerprint", F.explode(keys).alias("key"))
    return deal_pairs(keyed, "key").mapInArrow(partial(_compare, max_bits=max_bits), "a long, b long")


def fingerprint_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``fingerprint`` and ``group`` of every distinct fingerprint in ``prints``.

    Fingerprints have the same group if links of at most ``max_bits`` differing bits lead
    from one to the other.
    """
    distinct = materialize(prints.select("fingerprint", F.col("fingerprint").alias("id")).distinct(), "distinct-fingerprints")
    groups = connected_components(similar_fingerprints(distinct, max_bits))
    return distinct.join(groups, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("group"))


def simhash_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document.

    Returns the id column (which must be an integer), ``fingerprint`` (a bigint) and
    ``component_id``, the smallest id that links of at most ``max_bits`` differing bits
    reach. Null and wordless texts all have fingerprint zero and are linked like others.
    Repeated ids are kept; a null id gets the group of its fingerprint.
    """
    prints = materialize(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(F.col(id_column).cast("long")).alias("id")), "distinct-fingerprints")
    groups = connected_components(similar_fingerprints(distinct.filter("id IS NOT NULL"), max_bits))
    named = distinct.join(groups, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fingerprint").select(id_column, "fingerprint", "component_id")
