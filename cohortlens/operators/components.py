"""Connected components of a graph whose edges are rows.

Each round, every node joins the neighbour that ranks first (itself included), and the
graph shrinks to the nodes that were joined. Ranks are ids at first, which settles stars
at once, and then fresh hashes, which shorten long chains by a constant share per round
(local contraction). No node's neighbours are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node on an edge.

    ``edges`` has the bigint columns ``a`` and ``b``; direction, repeats and loops do not
    matter.
    """
    links = materialize(edges.select("a", "b").filter("a <> b").distinct(), "links")
    joined: list[DataFrame] = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = (lambda c: F.col(c)) if not joined else (lambda c: F.xxhash64(F.lit(len(joined)), c))
        nearest = F.min(F.struct(rank("b").alias("rank"), F.col("b").alias("id")))
        first = both.groupBy("a").agg(nearest.alias("other"))
        own = F.struct(rank("a").alias("rank"), F.col("a").alias("id"))
        joined.append(materialize(first.select(F.col("a").alias("id"), F.least("other", own)["id"].alias("root")), "roots"))
        left = joined[-1].select(F.col("id").alias("a"), F.col("root").alias("root_a"))
        right = joined[-1].select(F.col("id").alias("b"), F.col("root").alias("root_b"))
        moved = links.join(left, "a").join(right, "b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
        links = materialize(moved.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    if not joined:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = joined[0]
    for later in joined[1:]:
        step = later.select(F.col("id").alias("root"), F.col("root").alias("next"))
        found = found.join(step, "root", "left").select("id", F.coalesce("next", "root").alias("root"))
    smallest = found.groupBy("root").agg(F.min("id").alias("component"))
    return found.join(smallest, "root").select("id", "component")
