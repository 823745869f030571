"""The cheapest repair of conversations whose turns are missing, repeated, empty or out of order.

A repaired conversation is an optional system message and then pairs of user and assistant
messages, or nothing. Each edit has a letter and a cost:

* ``K`` keep a message: free
* ``R`` give it the role user or assistant: 2
* ``D`` delete it, which blank and repeated ones always are: 3
* ``I`` insert an empty message of the user or the assistant, anywhere: 2

A truncated message that stays costs 1 more. The audit is the edits' letters in order; among
the cheapest repairs, the one whose audit comes first in ASCII order is made.

Dynamic programming from the last message back gives each node (a place in a conversation
and what the repair said last) its cost. The edits that keep to it lead from node to node.
Ranks of the nodes by their next letters double in length each round, with pointers that
double too: equal ranks then mean equal audits, and each audit is read out only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType
from pyspark.sql import types as T

# ASCII white space, and what ends a whole message.
NOT_BLANK = r"[^\x20\x09-\x0D]"
WHOLE_ENDING = r"[.!?][\x20\x09-\x0D]*\z"

# What a repair said last. Nothing and the assistant are where it may end.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ENDS = np.array([0, np.inf, np.inf, 0])
# Who an added or renamed message speaks for, after each of these.
NEXT = np.array([USER, USER, ASSISTANT, USER])
SPEAKER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
LETTERS = np.frombuffer(b"DIKR", np.uint8)
DELETE, INSERT, KEEP, RENAME = range(4)
DELETE_COST, INSERT_COST, RENAME_COST, TRUNCATED_COST = 3, 2, 2, 1

REPORT = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
    + [
        T.StructField("audit", T.StringType()),
        T.StructField("repaired", T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))),
    ]
)


def repeated(groups: np.ndarray, roles: pa.Array, texts: pa.Array) -> np.ndarray:
    """Which messages have the role and text of an earlier one of their group."""
    codes = [c.dictionary_encode().indices.to_numpy() for c in (roles, texts)]
    order = np.lexsort((*codes, groups))
    same = np.ones(max(len(order) - 1, 0), bool)
    for column in (groups, *codes):
        same &= column[order[1:]] == column[order[:-1]]
    result = np.zeros(len(order), bool)
    result[order[1:]] = same
    return result


def cheapest_edits(speakers: np.ndarray, must_go: np.ndarray, truncated: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node the cost from there on, the letter of the first edit and where it leads.

    A conversation of ``n`` messages has ``n + 1`` places with four nodes each. Letters are
    positions in ``LETTERS``; the least of equally cheap ones is taken. No two edits of a
    node share a letter. At the end, nodes lead to themselves, with the letter -1.
    """
    order = np.argsort(-sizes, kind="stable")
    first_row = (np.cumsum(sizes) - sizes)[order]
    first_place = first_row + order
    sizes = sizes[order]
    places = int((sizes + 1).sum())
    costs, letters, targets = np.empty((places, 4)), np.full((places, 4), -1), np.arange(places * 4).reshape(-1, 4)
    longest = int(sizes[0]) if len(sizes) else -1
    for left in range(longest + 1):
        # Conversations with this many messages or more; the longest come first.
        some = int(np.searchsorted(-sizes, -left, side="right"))
        place = first_place[:some] + sizes[:some] - left
        options = np.full((4, some, 4), np.inf)
        leads = np.zeros((4, some, 4), np.int64)
        if left:
            row = first_row[:some] + sizes[:some] - left
            after, speaker = costs[place + 1], speakers[row][:, None]
            options[DELETE] = DELETE_COST + after
            leads[DELETE] = (place[:, None] + 1) * 4 + np.arange(4)
            stays = np.where(must_go[row], np.inf, truncated[row] * TRUNCATED_COST)[:, None]
            fits = (speaker == NEXT) | ((speaker == SYSTEM) & (np.arange(4) == NOTHING))
            options[KEEP] = np.where(fits, stays + np.take_along_axis(after, speaker, 1), np.inf)
            leads[KEEP] = (place[:, None] + 1) * 4 + speaker
            options[RENAME] = RENAME_COST + stays + after[:, NEXT]
            leads[RENAME] = (place[:, None] + 1) * 4 + NEXT
            least = options.min(axis=0)
        else:
            least = np.tile(ENDS, (some, 1))
        for _ in range(3):  # a repair inserts at most two messages in a row
            least = np.minimum(least, INSERT_COST + least[:, NEXT])
        options[INSERT] = INSERT_COST + least[:, NEXT]
        leads[INSERT] = place[:, None] * 4 + NEXT
        costs[place] = least
        chosen = (options == least).argmax(axis=0)
        going = (options == least).any(axis=0)
        letters[place] = np.where(going, chosen, -1)
        targets[place] = np.where(going, np.take_along_axis(leads, chosen[None], 0)[0], place[:, None] * 4 + np.arange(4))
    return costs.ravel(), letters.ravel(), targets.ravel()


def read_audits(letters: np.ndarray, targets: np.ndarray, starts: np.ndarray, longest: int) -> list[np.ndarray]:
    """The nodes that the least path visits from each of ``starts``, without its last.

    Ranks compare nodes by their next 1, 2, 4 and so on letters. Starts of equal rank have
    equal audits, so one of them is followed through the doubled pointers for all.
    """
    ranks, pointers = letters + 1, [targets]
    while 2 ** (len(pointers) - 1) < longest:
        jump = pointers[-1]
        ranks = np.unique(ranks * (int(ranks.max()) + 1) + ranks[jump], return_inverse=True)[1]
        pointers.append(jump[jump])
    _, first, group = np.unique(ranks[starts], return_index=True, return_inverse=True)
    followed = []
    for start in starts[first]:
        path = np.array([start])
        for jump in pointers:
            path = np.concatenate([path, jump[path]])
            if letters[path[-1]] < 0:
                break
        followed.append(letters[path[: int((letters[path] >= 0).sum())]])
    return [followed[g] for g in group]


def _repair(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows of a key and its messages in order, as arrays, to rows of ``schema``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(1).value_lengths().to_numpy()
        roles, texts, blank, whole = batch.column(1).flatten().flatten()
        groups = np.repeat(np.arange(len(sizes)), sizes)
        starts = np.cumsum(sizes) - sizes

        initials = pc.utf8_slice_codeunits(roles, 0, 1).to_pylist()
        speakers = np.array([SPEAKER.get(i, NOTHING) for i in initials], np.int64)
        blank = blank.to_numpy(zero_copy_only=False).astype(bool)
        duplicate = repeated(groups, roles, texts) & ~blank
        truncated = ~(blank | duplicate | whole.to_numpy(zero_copy_only=False).astype(bool))
        meet = groups[1:] == groups[:-1]
        follows = (speakers[1:] == NEXT[speakers[:-1]]) & (speakers[:-1] != NOTHING)

        costs, letters, targets = cheapest_edits(speakers, blank | duplicate, truncated, sizes)
        first_nodes = (starts + np.arange(len(sizes))) * 4
        audits = read_audits(letters, targets, first_nodes, 2 * int(sizes.max()) + 2)
        lengths = np.array([len(a) for a in audits])
        edits = np.concatenate(audits).astype(np.int64)
        owner = np.repeat(np.arange(len(sizes)), lengths)

        # The message that each edit is about, and the place of what it leaves in the repair.
        row = np.cumsum(edits != INSERT) - 1
        said = edits != DELETE
        edits, row, owner = edits[said], row[said], owner[said]
        kept = np.bincount(owner, minlength=len(sizes))
        place = np.arange(len(owner)) - np.repeat(np.cumsum(kept) - kept, kept)
        opened = np.zeros(len(sizes), np.int64)
        openers = (place == 0) & (edits == KEEP)
        opened[owner[openers]] = speakers[row[openers]] == SYSTEM
        turn = len(roles) + (place - opened[owner]) % 2
        repaired = pa.StructArray.from_arrays(
            [
                pa.concat_arrays([roles, pa.array(["user", "assistant"], roles.type)]).take(pa.array(np.where(edits == KEEP, row, turn))),
                pa.concat_arrays([texts, pa.array([""], texts.type)]).take(pa.array(np.where(edits == INSERT, len(texts), row))),
            ],
            names=["role", "text"],
        )

        def count(where: np.ndarray, within: np.ndarray = groups) -> pa.Array:
            return pa.array(np.bincount(within[where], minlength=len(sizes)))

        columns = [
            batch.column(0), count(blank), count(duplicate), count(truncated), count(meet & ~follows, groups[1:]),
            pa.array(costs[first_nodes].astype(np.int64)), pa.array([LETTERS[a].tobytes().decode() for a in audits]),
            pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(kept)], pa.int32()), repaired),
        ]
        yield pa.record_batch([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)


def repair(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Faults and the cheapest repair of every conversation in ``turns``, one row each.

    ``turns`` has the columns ``turn`` (an integer), ``role`` and ``text``. A conversation's
    messages are taken by turn, nulls first, and by role and text within a turn; a null role
    or text counts as empty. Each message has its first fault only: ``blank``, ``duplicate``
    (role and text as in an earlier message) or ``truncated`` (no sentence ends it). ``gaps``
    are turn numbers that are missing, ``illegal`` neighbours whose roles do not follow each
    other. Then come ``cost``, ``audit`` and ``repaired``, the messages after the repair.

    Roles go by their first letter. Rows with a null id make one conversation. All messages
    of a conversation come together in one row, which may hold up to 2 GB.
    """
    key = StructType([StructField("id", turns.schema[id_column].dataType), StructField("gaps", T.LongType())])
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    message = F.struct(F.col("turn").alias("turn"), role.alias("role"), text.alias("text"))
    together = turns.groupBy(F.col(id_column).alias("id")).agg(F.sort_array(F.collect_list(message)).alias("messages"))
    numbers = F.array_distinct(F.filter("messages.turn", lambda t: t.isNotNull()))
    # As decimals, since the distance of two bigints may exceed one.
    span = F.array_max(numbers).cast("decimal(20,0)") - F.array_min(numbers).cast("decimal(20,0)") + 1 - F.size(numbers)
    judged = F.transform(
        "messages",
        lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text"), (~m["text"].rlike(NOT_BLANK)).alias("blank"), m["text"].rlike(WHOLE_ENDING).alias("whole")),
    )
    gaps = F.coalesce(span.try_cast("bigint"), F.when(span.isNull(), 0))
    rows = together.select(F.struct("id", gaps.alias("gaps")).alias("key"), judged.alias("messages"))
    schema = StructType([StructField("key", key), *REPORT.fields])
    found = rows.mapInArrow(partial(_repair, schema=to_arrow_schema(schema)), schema)
    return found.select(F.col("key.id").alias(id_column), "key.gaps", *REPORT.names)
