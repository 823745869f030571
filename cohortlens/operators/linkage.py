"""Record linkage: find records that agree in enough fields, without comparing pairs.

Each record is linked to the first record that shares one of its keys, and chains of links
make a group. A key is a combination of values that is enough for a match, so rows meet by
sorting on keys. A key shared by many records gives each of them one link.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.components import connected_components
from cohortlens.sources.tables import materialize


def match_key(kind: int, columns: Sequence[str]) -> Column:
    """A 128-bit key of the values in ``columns``; NULL where any of them is NULL."""
    present = F.lit(True)
    for c in columns:
        present = present & F.col(c).isNotNull()
    return F.when(present, F.struct(F.xxhash64(F.lit(kind), *columns).alias("a"), F.xxhash64(*reversed(columns), F.lit(kind)).alias("b")))


def links_by_key(keyed: DataFrame) -> DataFrame:
    """From rows of ``node`` and ``key``, a link from each node to the smallest one with its key."""
    hubs = keyed.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).filter("hub < last")
    return keyed.join(hubs, "key").filter("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))


def links_of_close_texts(texts: DataFrame) -> DataFrame:
    """Links between rows of a ``block`` whose ``text`` differs by one character.

    ``texts`` has a row with a ``node`` for each different ``text`` of a ``block``. One
    character may be replaced, added or removed. Texts that differ in one place are equal
    without the character at that place; a text with one character more becomes the other
    when it is removed.
    """
    places = texts.select("node", "block", "text", F.explode(F.sequence(F.lit(1), F.length("text"))).alias("place"))
    rest = F.concat(F.expr("left(text, place - 1)"), F.expr("substring(text, place + 1)"))
    shorter = places.select("node", "block", "place", rest.alias("text"))
    replaced = links_by_key(shorter.select("node", F.struct("block", "place", "text").alias("key")))
    added = shorter.select(F.col("node").alias("a"), "block", "text").join(texts.select(F.col("node").alias("b"), "block", "text"), ["block", "text"])
    return replaced.unionByName(added.select("a", "b")).distinct()


def meetings(keyed: DataFrame) -> DataFrame:
    """Where rows of ``node``, ``block`` and ``text`` (may be NULL) meet in a block.

    ``hub`` is the smallest node with the same block and text. Kept are the rows of other
    nodes, and one row for each text of a block that has several, with ``block`` and
    ``text``. Keys are sorted once, so they move between tasks once and never to be joined.
    """
    rows = keyed.select("node", "block.a", "block.b", "text")
    whole = Window.partitionBy("a", "b").orderBy("text", "node").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = rows.withColumns({"first": F.first("text", ignorenulls=True).over(whole), "last": F.last("text", ignorenulls=True).over(whole)})
    found = ends.withColumn("hub", F.first("node").over(Window.partitionBy("a", "b", "text").orderBy("node")))
    several = F.coalesce(F.col("first") < F.col("last"), F.lit(False)) & (F.col("node") == F.col("hub"))
    kept = found.filter((F.col("node") != F.col("hub")) | several)
    return kept.select("node", "hub", F.when(several, F.struct("a", "b")).alias("block"), F.when(several, F.col("text")).alias("text"))


def link_records(records: DataFrame, identity: str, fields: Sequence[str], close: str, agreeing: int = 3) -> DataFrame:
    """``node`` and ``group`` (the smallest node reachable) of every record with a link.

    Records match if they share the value of ``identity``, or agree in at least ``agreeing``
    of ``fields`` and ``close``; the latter also agrees when it differs by one character.
    NULL agrees with nothing. ``records`` has a unique bigint ``node``.
    """
    # Enough for a match alone, or together with an equal or close text.
    alone = [[identity], *combinations(fields, agreeing)]
    with_text = list(combinations(fields, agreeing - 1))
    keys = [F.struct(match_key(i, c).alias("block"), F.lit(None).cast("string").alias("text")) for i, c in enumerate(alone)]
    keys += [F.struct(match_key(i, c).alias("block"), F.col(close).alias("text")) for i, c in enumerate(with_text, len(alone))]
    usable = F.filter(F.array(*keys[: len(alone)]), lambda k: k["block"].isNotNull())
    named = F.filter(F.array(*keys[len(alone) :]), lambda k: k["block"].isNotNull() & k["text"].isNotNull())
    keyed = records.select("node", F.inline(F.concat(usable, named)))
    met = materialize(meetings(keyed), "meetings")
    exact = met.filter("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    groups = connected_components(exact.unionByName(links_of_close_texts(met.filter("block IS NOT NULL").select("node", "block", "text"))))
    return groups.select(F.col("id").alias("node"), F.col("component").alias("group"))
