"""Near-duplicate vectors by NN-descent.

Every vector keeps a short list of its nearest neighbours so far. The lists start from a
few random projections: vectors are sorted by projection and compared with those beside
them. Then, in rounds, the neighbours of each vector are compared with one another, since
neighbours of a neighbour are likely neighbours too.

Edges at or above the threshold connect groups. Where such edges fill a whole list, links
to other groups may have found no place in it, so these vectors search again among
themselves, now for neighbours outside their groups only, until no groups are joined any
more. Then every link lies inside a group, and groups are compared in full, tile by tile.
At last the recall is audited against a full comparison for a sample of vectors; while it
falls short, more projections and rounds follow.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.operators.components import connected_components
from cohortlens.llm.tiles import deal_pairs, whole_groups
from cohortlens.sources.tables import materialize

MIN_COSINE = 0.95
NEIGHBOURS = 8
PROJECTIONS = 8
BESIDE = 256  # vectors compared with each other in a projection
ROUNDS = 2
AUDITED, MOST_AUDITED = 400, 6_400  # sampled vectors, at first and at most
AUDITED_FEW = 50  # vectors with few links that a sample should hold
MIN_RECALL = 0.98
ATTEMPTS = 5

EDGES = "a long, b long, cosine double"


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Vectors of equal length, stored as bytes of doubles, scaled to length one."""
    found = np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)
    found = found / np.abs(found).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _edges(a: np.ndarray, b: np.ndarray, cosine: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(a), pa.array(b), pa.array(cosine)], names=["a", "b", "cosine"])


def _project(batches: Iterator[pa.RecordBatch], seed: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Per projection, the sides of random planes as bits, then the place along a line."""
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = unit_vectors(batch.column("vector"))
        for number in range(PROJECTIONS):
            random = np.random.default_rng([seed, number])
            places = vectors @ random.standard_normal((vectors.shape[1], bits + 1))
            code = (places[:, :bits] > 0) @ (1 << np.arange(bits, dtype=np.int64))
            yield pa.record_batch([pa.array(np.full(len(code), number)), pa.array(code), pa.array(places[:, bits]), batch.column("id"), batch.column("component"), batch.column("vector")], names=["number", "code", "place", "id", "component", "vector"])


def _compare_beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best neighbours in other groups among the vectors that lie side by side."""
    for batch in batches:
        for first in range(0, batch.num_rows, BESIDE):
            rows = batch.slice(first, BESIDE)
            ids, groups, vectors = rows.column("id").to_numpy(), rows.column("component").to_numpy(), unit_vectors(rows.column("vector"))
            cosine = vectors @ vectors.T
            cosine[groups[:, None] == groups] = -2
            best = np.argpartition(-cosine, min(NEIGHBOURS, len(ids)) - 1, axis=1)[:, :NEIGHBOURS]
            a = np.repeat(np.arange(len(ids)), best.shape[1])
            kept = cosine[a, best.ravel()] > -2
            a, b = a[kept], best.ravel()[kept]
            yield _edges(ids[a], ids[b], cosine[a, b])


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the neighbours of each vector; keep what would enter one of their lists."""
    for batch in batches:
        found = [_edges(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        lists = batch.column("around")
        ids, groups, worst = (lists.flatten().field(name).to_numpy() for name in ("id", "component", "worst"))
        if len(ids):
            vectors, offsets = unit_vectors(lists.flatten().field("vector")), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                own, group, limit = ids[start:end], groups[start:end], worst[start:end]
                cosine = vectors[start:end] @ vectors[start:end].T
                a, b = np.nonzero((cosine > limit[:, None]) & (group[:, None] != group))
                found.append(_edges(own[a], own[b], cosine[a, b]))
        yield from pa.Table.from_batches(found).combine_chunks().to_batches()


def nearest(edges: DataFrame) -> DataFrame:
    """The best neighbours of each vector ``a``, repeated edges once."""
    once = edges.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    ranked = once.withColumn("rank", F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b")))
    return ranked.filter(F.col("rank") <= NEIGHBOURS).drop("rank")


def descend(edges: DataFrame, vectors: DataFrame, known: DataFrame) -> DataFrame:
    """One round: join every vector's neighbours, in either direction, with one another.

    ``known`` are neighbours from earlier searches. They may be of the vector's own group and
    lead from there to the other groups near it.
    """
    worst = edges.groupBy("a").agg(F.min("cosine").alias("worst"), F.count("*").alias("n"))
    worst = worst.select(F.col("a").alias("id"), F.when(F.col("n") >= NEIGHBOURS, F.col("worst")).otherwise(-2.0).alias("worst"))
    limited = vectors.join(worst, "id", "left").select("id", "component", "vector", F.coalesce("worst", F.lit(-2.0)).alias("worst"))
    # A popular vector is a neighbour of many; it meets the closest of them.
    back = nearest(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine"))
    around = edges.select("a", "b").unionByName(back.select("a", "b")).unionByName(known.select("a", "b")).distinct()
    members = around.join(limited.withColumnRenamed("id", "b"), "b").groupBy("a").agg(F.collect_list(F.struct(F.col("b").alias("id"), "component", "vector", "worst")).alias("around"))
    return materialize(nearest(edges.unionByName(members.mapInArrow(_compare_neighbours, EDGES))), "neighbours")


def search(vectors: DataFrame, known: DataFrame, seed: int) -> DataFrame:
    """The nearest neighbours that each vector has in other groups than its own."""
    bits = max(1, int(vectors.count() // (BESIDE // 4)).bit_length())
    projected = vectors.mapInArrow(partial(_project, seed=seed, bits=bits), "number long, code long, place double, id long, component long, vector binary")
    sorted_rows = projected.repartitionByRange("number", "code", "place").sortWithinPartitions("number", "code", "place")
    edges = materialize(nearest(sorted_rows.mapInArrow(_compare_beside, EDGES)), "neighbours")
    for _ in range(ROUNDS):
        edges = descend(edges, vectors, known)
    return edges


def join_groups(vectors: DataFrame, groups: DataFrame, known: DataFrame, min_cosine: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """Join ``groups`` by all links found between them; also returns the neighbours known now.

    Two vectors that were compared miss each other only if closer ones fill both their lists.
    If all of those are links, they are in the vector's own group by then, so that the next
    search, among the vectors with such lists, leaves them out and has room for others.
    """
    searching = vectors
    while True:
        grouped = searching.join(groups, "id", "left").select("id", F.coalesce("component", "id").alias("component"), "vector")
        edges = search(grouped, known, seed)
        known = materialize(nearest(known.unionByName(edges)), "neighbours")
        links = edges.filter(F.col("cosine") >= min_cosine)
        if links.isEmpty():
            return groups, known
        joined = groups.select(F.col("id").alias("a"), F.col("component").alias("b"))
        groups = materialize(connected_components(links.select("a", "b").unionByName(joined)), "groups")
        full = links.groupBy(F.col("a").alias("id")).count().filter(F.col("count") >= NEIGHBOURS)
        searching = materialize(searching.join(full, "id", "left_semi"), "vectors")
        if searching.isEmpty():
            return groups, known


def _count_links(batches: Iterator[pa.RecordBatch], min_cosine: float) -> Iterator[pa.RecordBatch]:
    for table, groups in whole_groups(batches, "component"):
        table = table.combine_chunks()
        ids, copies, own = (table.column(c).to_numpy() for c in ("id", "copies", "own"))
        vectors = unit_vectors(table.column("vector").chunk(0))
        links = np.zeros(len(ids), np.int64)
        for start, end in groups:
            split = own[start] != own[start:end].max() or own[start] != own[start:end].min()
            for first in range(start, end, 1024):
                rows = slice(first, min(first + 1024, end))
                close = vectors[rows] @ vectors[start:end].T >= min_cosine
                close[np.arange(rows.stop - first), np.arange(first, rows.stop) - start] = False
                if split:  # each part is compared with itself in a group of its own
                    close &= own[rows, None] != own[start:end]
                links[rows] = close @ copies[start:end]
        yield pa.record_batch([pa.array(ids), pa.array(links)], names=["id", "n"])


def _true_links(batches: Iterator[pa.RecordBatch], ids: np.ndarray, sample: np.ndarray, min_cosine: float) -> Iterator[pa.RecordBatch]:
    """Links of each sampled vector: ``n`` with copies, ``near`` to different vectors."""
    links, near = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
    for batch in batches:
        for first in range(0, batch.num_rows, 1024):
            rows = batch.slice(first, 1024)
            close = sample @ unit_vectors(rows.column("vector")).T >= min_cosine
            close &= ids[:, None] != rows.column("id").to_numpy()
            links += close @ rows.column("copies").to_numpy()
            near += close.sum(axis=1)
    some = near > 0
    yield pa.record_batch([pa.array(ids[some]), pa.array(links[some]), pa.array(near[some])], names=["id", "n", "near"])


def audit(vectors: DataFrame, links: DataFrame, min_cosine: float) -> float:
    """The share of its links that were found for a vector, on average over a sample.

    Vectors with few links and those with many are averaged apart, and the lower figure
    counts, so that large groups do not hide missing pairs. The sample, which is compared
    with all vectors, grows until it holds enough vectors with few links, or to its limit.
    """
    total, size = vectors.count(), AUDITED
    while True:
        every = max(1, total // size)
        chosen = vectors.filter(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).select("id", "vector")
        sample = chosen.limit(2 * size).toArrow().combine_chunks()
        if not sample.num_rows:
            return 1.0
        compare = partial(_true_links, ids=sample.column("id").to_numpy(), sample=unit_vectors(sample.column("vector").chunk(0)), min_cosine=min_cosine)
        true = vectors.mapInArrow(compare, "id long, n long, near long").groupBy("id").agg(F.sum("n").alias("true"), F.sum("near").alias("near"))
        share = F.least("true", F.coalesce("n", F.lit(0))) / F.col("true")
        found = true.join(links, "id", "left").groupBy((F.col("near") <= NEIGHBOURS).alias("few")).agg(F.avg(share).alias("share"), F.count("*").alias("n")).collect()
        if every == 1 or size >= MOST_AUDITED or any(r.few and r.n >= AUDITED_FEW for r in found):
            return min((r.share for r in found), default=1.0)
        size *= 4


def link_vectors(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links between vectors whose cosine is at least ``min_cosine``, as counts and groups.

    Returns a row per input row: the id (an integer), ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id that links reach) and ``kept`` (whether
    that is the row itself). Vectors that are null, empty, all zero or hold null or
    non-finite components link with nothing, as do vectors of another length than most.
    Equal vectors are compared once and counted as often as they occur.
    """
    values = F.col(vector_column).cast("array<double>")
    whole = F.coalesce(F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0), F.lit(False))
    listed = rows.select(F.col(id_column).cast("long").alias("id"), F.when(whole, values).alias("values"))
    usual = listed.groupBy(F.size("values").alias("n")).count().filter("n > 0").orderBy(F.desc("count"), "n").first()
    listed = listed.select("id", F.when(F.size("values") == (usual.n if usual else 0), F.col("values")).alias("values"))
    distinct = listed.filter("values IS NOT NULL AND id IS NOT NULL").groupBy("values").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    vectors = materialize(distinct.mapInArrow(_to_bytes, "id long, copies long, vector binary, values array<double>"), "vectors")
    single = vectors.select("id", "copies", "vector")

    groups = single.limit(0).select("id", F.col("id").alias("component"))
    known = single.limit(0).select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(0.0).alias("cosine"))
    for seed in range(ATTEMPTS):
        groups, known = join_groups(single, groups, known, min_cosine, seed)
        members = deal_pairs(single.join(groups, "id"), "component")
        links = materialize(members.mapInArrow(partial(_count_links, min_cosine=min_cosine), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")), "link-counts")
        recall = audit(single, links, min_cosine)
        if recall >= MIN_RECALL:
            break
    else:
        raise RuntimeError(f"only {recall:.1%} of the links in a sample were found after {ATTEMPTS} searches")

    found = vectors.join(groups, "id", "left").join(links, "id", "left")
    found = found.select("values", F.coalesce("component", "id").alias("component"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"))
    joined = listed.join(found, "values", "left")
    component = F.coalesce("component", "id").alias("component_id")
    return joined.select(F.col("id").alias(id_column), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component, F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"))


def _to_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw = [np.array(v, np.float64).tobytes() for v in batch.column("values").to_pylist()]
        yield pa.record_batch([batch.column("id"), batch.column("copies"), pa.array(raw, pa.binary()), batch.column("values")], names=["id", "copies", "vector", "values"])
