"""Linked vectors against a full comparison; all vectors are made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from cohortlens.llm import embedding_links


def test_links_against_all_pairs(spark):
    random = np.random.default_rng(6)
    centres = random.standard_normal((300, 16))
    vectors = [*centres, *(centres[:100] + 0.1 * random.standard_normal((100, 16))), *(centres[0] + 0.05 * random.standard_normal((40, 16))), *[centres[5]] * 6]
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, v if v is None or isinstance(v, list) else v.tolist(), "clash") for i, v in enumerate([*vectors, *odd])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string").repartition(3)
    found = {r.vec_id: r for r in embedding_links.link_vectors(docs).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    group = np.arange(len(unit))
    for _ in range(20):
        group = np.array([group[row].min() for row in close])
    assert len(found) == len(rows)
    assert [found[i].n_links for i in range(len(unit))] == (close.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(unit))] == group.tolist()
    for i in range(len(unit), len(rows)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)


def test_links_between_tight_groups(spark):
    """Every vector has more neighbours in its own group than a list holds, and links to the other group."""
    random = np.random.default_rng(3)
    first, second = np.linalg.qr(random.standard_normal((64, 2)))[0].T
    centres = [first, 0.97 * first + (1 - 0.97**2) ** 0.5 * second]
    vectors = np.concatenate([c + 0.002 * random.standard_normal((20, 64)) for c in centres])
    docs = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = embedding_links.link_vectors(docs).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(39, 0)}
    assert [r.vec_id for r in found if r.kept] == [0]


def test_a_large_group_does_not_hide_missing_pairs(spark):
    random = np.random.default_rng(4)
    pairs = np.repeat(random.standard_normal((30, 64)), 2, axis=0)
    vectors = np.concatenate([random.standard_normal(64) + np.zeros((300, 1)), pairs]) + 0.01 * random.standard_normal((360, 64))
    rows = [(i, 1, bytearray(v.tobytes())) for i, v in enumerate(vectors)]
    docs = spark.createDataFrame(rows, "id long, copies long, vector binary")
    links = docs.select("id", F.when(F.col("id") < 300, 299).otherwise(1).cast("long").alias("n"))
    assert embedding_links.audit(docs, links, 0.95) == 1
    assert embedding_links.audit(docs, links.filter("id < 330"), 0.95) == 0.5


def test_no_vectors(spark):
    assert embedding_links.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
