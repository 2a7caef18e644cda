"""All conversations here are made up for the tests, faults included."""

import heapq
import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from pairwatch.llm import turn_repair

LINES = ["", " \t", "Yes.", "No", "What?\n", "é!  ", "Well, no.", "so on,", None]
ROLES = ["system", "user", "user", "assistant", "assistant", "tool", "", None]


def by_search(turns):
    """The cheapest edits by trying them all in order of (cost, edits), and the turns they leave."""
    fault_of, seen = [], set()
    for role, text in turns:
        solid = re.sub("[ \t-\r]+$", "", text)
        fault_of.append("blank" if not solid else "duplicate" if (role, text) in seen else
                        "truncated" if solid[-1] not in ".!?" else None)
        seen.add((role, text))
    queue = [(0, "", 0, ())]
    done = set()
    while queue:
        cost, edits, at, out = heapq.heappop(queue)
        initials = "".join(role[:1] or " " for role, _ in out)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return fault_of, cost, edits, out
        state = (at, initials[-1:], len(initials) == 0)
        if (state, cost, edits) in done or not re.fullmatch("s?(ua)*u?", initials):
            continue
        done.add((state, cost, edits))
        for role in ("user", "assistant"):
            if edits.count("I") < len(turns) + 2:
                heapq.heappush(queue, (cost + 5, edits + "I", at, (*out, (role, ""))))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, out))
            if fault_of[at] in (None, "truncated"):
                more = 5 if fault_of[at] else 0
                heapq.heappush(queue, (cost + more, edits + "K", at + 1, (*out, turns[at])))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 1, edits + "R", at + 1, (*out, (other, text))))


def check(spark, rows):
    table = spark.createDataFrame([(c, t, r, x, "kept") for c, t, r, x in rows],
                                  "conv_id long, turn long, role string, text string, part string").repartition(3)
    found, turns = turn_repair.repair(table)
    digest = {r.conv_id: r.sha256 for r in turn_repair.digests(turns).collect()}
    conversations = defaultdict(list)
    for conv, turn, role, text in rows:
        conversations[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    reports = {r.conv_id: r for r in found.collect()}
    assert set(reports) == set(conversations)
    for conv, r in reports.items():
        ordered = sorted(conversations[conv])
        pairs = [t[2:] for t in ordered]
        faults, cost, edits, out = by_search(pairs)
        numbers = {t[1] for t in ordered if t[0]}
        initials = [role[:1] for role, _ in pairs]
        assert (r.cost, r.audit) == (cost, edits), pairs
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        joined = "\n".join(f"{role}:{text}" for role, text in out)
        assert digest.get(conv, sha256(b"").hexdigest()) == sha256(joined.encode()).hexdigest()


@pytest.mark.parametrize("limit", [1024, 2])
def test_repairs_are_the_cheapest(spark, monkeypatch, limit):
    """Also where each conversation is cut into many segments."""
    monkeypatch.setattr(turn_repair, "SEGMENT_TURNS", limit)
    rng = random.Random(12)
    rows = [(conv or None, rng.choice([None, 0, 1, 2, 3, 4, 6, 9]), rng.choice(ROLES), rng.choice(LINES))
            for conv in range(150) for _ in range(rng.randint(1, 6))]
    check(spark, rows)


def test_long_conversations_and_empty_tables(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(5000) if i != 2501]
    found, turns = turn_repair.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    report = found.first()
    # The user turn that nobody answered goes.
    assert (report.gaps, report.illegal, report.cost, report.audit) == (1, 1, 2, "K" * 2500 + "D" + "K" * 2498)
    assert turns.count() == 4998
    found, turns = turn_repair.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.count() == turns.count() == turn_repair.digests(turns).count() == 0
