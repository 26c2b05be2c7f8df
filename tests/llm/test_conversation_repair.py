import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from voltlake.llm import conversation_repair
from voltlake.llm.conversation_repair import Repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string, chunk int"
PATTERN = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
FAULTS = ("blank", "duplicate", "truncated")


def first_faults(turns):
    seen, found = set(), []
    for role, text in turns:
        bare = (text or "").strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(turns):
    """The first result of a search over (cost, edits): the cheapest, of equal ones the least in ASCII."""
    faults = first_faults(turns)
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, audit, "\n".join(out)
        if (at, last) in done:
            continue
        done.add((at, last))
        for name in "ua":
            if name in PATTERN[last]:
                heapq.heappush(heap, (cost + 2, audit + "I", at, name, (*out, NAMES[name] + ":")))
        if at < len(turns):
            (role, text), fault = turns[at], faults[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, last, out))
            if fault in ("blank", "duplicate"):
                continue
            extra = fault == "truncated"
            if role and role[0] in PATTERN[last]:
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, role[0], (*out, f"{role}:{text}")))
            for name in "ua":
                if name in PATTERN[last]:
                    heapq.heappush(heap, (cost + 2 + extra, audit + "R", at + 1, name, (*out, f"{NAMES[name]}:{text}")))


def made_conversations():
    """Made-up chat turns with deliberate damage: gaps, repeats, blanks, cut-off texts and odd roles."""
    rng, rows = random.Random(3), []
    for conversation in [None, *range(60)]:
        for turn in range(rng.choice([1, 2, 5, 9, 40]) if conversation != 7 else 700):
            role = rng.choice(["user", "assistant", "system", None, "tool", ""]) if rng.random() < 0.3 else ["user", "assistant"][turn % 2]
            text = rng.choice(["", None, " \t", "Yes.", "é" * 5, "no end", "Why?\n"]) if rng.random() < 0.4 else f"Answer {rng.random()}."
            number = None if rng.random() < 0.03 else turn + (turn > 3)
            rows += [(conversation, number, role, text, "x", 1)] * (1 + (rng.random() < 0.05))
    return rows


@pytest.mark.parametrize("bits", [10, 2])
def test_equals_a_plain_search(spark, monkeypatch, bits):
    """With tiny chunks most conversations are spread over several of them."""
    monkeypatch.setattr(conversation_repair, "CHUNK_BITS", bits)
    rows = made_conversations()
    report = {r.conv_id: r for r in Repair(spark.createDataFrame(rows, SCHEMA).coalesce(1)).report().collect()}
    assert set(report) == {r[0] for r in rows}
    for conversation, got in report.items():
        own = sorted((r for r in rows if r[0] == conversation), key=lambda r: -1 if r[1] is None else r[1])
        turns = [(r[2], r[3]) for r in own]
        cost, audit, text = cheapest(turns)
        assert (got.cost, got.audit) == (cost, audit)
        assert got.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert [got[f] for f in FAULTS] == [first_faults(turns).count(f) for f in FAULTS]
        numbers = {r[1] for r in own} - {None}
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        pairs = [(a or "x")[0] + (b or "x")[0] for (a, _), (b, _) in zip(turns, turns[1:], strict=False)]
        assert got.illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_repaired_turns_are_well_formed(spark):
    turns = Repair(spark.createDataFrame(made_conversations(), SCHEMA)).repaired_turns()
    initials = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "step", "role"))), lambda t: F.substring(t["role"], 1, 1)), "")
    for row in turns.groupBy("conv_id").agg(initials.alias("roles")).collect():
        assert re.fullmatch("(s?(ua)+)?", row.roles)


def test_no_turns(spark):
    assert Repair(spark.createDataFrame([], SCHEMA)).report().count() == 0
