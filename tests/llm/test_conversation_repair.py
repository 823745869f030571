"""Repairs against a search over all edits; all conversations are made up for the test."""

import heapq
import random
import re

import pytest

from cohortlens.llm.conversation_repair import repair

TEXTS = ["Hello.", "What now?", "It ends in the mid", " \t", "", "Yes! ", None, "No", "é."]
ROLES = ["user", "assistant", "system", "tool", None, "", "User"]


def searched(messages):
    """The cheapest repair with the least audit, by trying edits in the order of their cost."""
    seen, rows = set(), []
    for role, text in messages:
        blank = not re.search(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if blank else "duplicate" if (role, text) in seen else "" if re.search(r"[.!?][\x20\x09-\x0D]*\Z", text) else "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))
    queue = [(0, "", 0, ())]
    while queue:
        cost, audit, at, said = heapq.heappop(queue)
        letters = "".join(role[:1] if role else "-" for role, _ in said)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", letters):
            return rows, cost, audit, said
        if not re.fullmatch("s?(ua)*u?", letters):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, audit + "I", at, (*said, (role, ""))))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, said))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, (*said, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 2 + more, audit + "R", at + 1, (*said, (new, text))))


@pytest.fixture(scope="module")
def conversations():
    pick = random.Random(4)
    made = {None: [(1, "user", "Null id."), (0, "system", "Be kind.")]}
    for i in range(300):
        length = i % 7 + 1
        turns = [pick.choice([None, t, t, t, t + 1, 2 * t]) for t in range(length)]
        usual = [("user", "assistant")[t % 2] for t in range(length)]
        made[i] = [(t, pick.choice([role] * 3 + ROLES), pick.choice(TEXTS)) for t, role in zip(turns, usual)]
    made[1000] = [(-(2**63), "user", "First."), (2**63 - 1, "assistant", "Last.")]
    return made


def test_against_search(spark, conversations):
    rows = [(i, *m, "clash", 1) for i, messages in conversations.items() for m in messages]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string, id int")
    found = {r.conv_id: r for r in repair(turns.repartition(6)).collect()}
    assert found.keys() == conversations.keys()
    for i, messages in conversations.items():
        ordered = sorted(((t is not None, t or 0, (r or "").encode(), (x or "").encode()) for t, r, x in messages))
        plain = [(r.decode(), x.decode()) for _, _, r, x in ordered]
        judged, cost, audit, said = searched(plain)
        got = found[i]
        assert (got.cost, got.audit, [tuple(m) for m in got.repaired]) == (cost, audit, list(said)), plain
        for fault in ("blank", "duplicate", "truncated"):
            assert got[fault] == sum(f == fault for _, _, f in judged)
        pairs = [a[:1] + "," + b[:1] for (a, _), (b, _) in zip(plain, plain[1:])]
        assert got.illegal == sum(p not in ("s,u", "u,a", "a,u") for p in pairs)
        numbers = {t for t, _, _ in messages if t is not None}
        if i != 1000:
            assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_a_long_conversation(spark):
    """A lost answer in the middle and one at the end cost one empty message each."""
    rows = [(1, t, ("user", "assistant")[t % 2], f"Message {t}.") for t in range(5001) if t != 2501]
    found = repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert (found.gaps, found.illegal, found.cost, len(found.repaired)) == (1, 1, 4, 5002)
    assert found.audit == "K" * 2501 + "I" + "K" * 2499 + "I"


def test_no_turns(spark):
    assert repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
