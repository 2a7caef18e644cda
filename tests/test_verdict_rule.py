"""The verdict rule against a brute-force computation on small tables built here.

The records are made up for the test: each key exercises one edge of the rule
(a lone message, a follow-up exactly on the deadline or one microsecond after it,
copies of one record, two messages at the same instant, null keys and values, keys
that differ only in case or white space, a key holding most rows), plus a seeded
random table with many ties and copies.  Every case runs both with and without the
heavy-key path.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pairwatch.operators import verdicts
from pairwatch.operators.skew import detect_heavy_groups
from pairwatch.sources.topic import TOPIC_RECORD_SCHEMA, messages

T0 = dt.datetime(2026, 11, 2, 8, 0, 0)
TIMEOUT = 300
S = dt.timedelta(seconds=1)
US = dt.timedelta(microseconds=1)


def _edge_records() -> list[tuple]:
    """(partition, offset, ts, key, value) rows; offsets are unique per partition except copies."""
    rows: list[tuple] = []
    nxt = {0: 0, 1: 0}

    def send(key, ts, value="v", partition=0, offset=None):
        if offset is None:
            offset = nxt[partition]
            nxt[partition] += 1
        rows.append((partition, offset, ts, key, value))
        return offset

    send("alone", T0)
    send("pair", T0)
    send("pair", T0 + 60 * S, partition=1)
    send("on-deadline", T0)
    send("on-deadline", T0 + TIMEOUT * S)
    send("just-late", T0)
    send("just-late", T0 + TIMEOUT * S + US)
    off = send("copied", T0)
    send("copied", T0, offset=off)          # the same record loaded twice
    send("tie", T0 + 5 * S)
    send("tie", T0 + 5 * S, partition=1)    # two sends at the same instant
    for i in range(3):
        send("three", T0 + i * 10 * S)
    send("null-value", T0)
    send("null-value", T0 + 10 * S, value=None)
    send(None, T0)
    send(None, T0 + 10 * S)
    send("revived", T0)
    send("revived", T0 + 30 * S)
    send("revived", T0 + 3600 * S)
    send("late-first-order", T0 + 100 * S)
    send("late-first-order", T0 + 20 * S, partition=1)   # earlier time at a later offset
    send("Case", T0)
    send("case", T0 + 1 * S)
    send(" case", T0 + 2 * S)
    send("", T0)
    send("", T0 + 1 * S)
    send("ключ", T0)
    send("pending", T0 + 7200 * S)
    for i in range(400):
        send("hot", T0 + i * 7 * S, partition=i % 2)
    return rows


def _random_records(seed: int, n_keys: int = 300) -> list[tuple]:
    rng = random.Random(seed)
    rows, offsets = [], [0, 0, 0]
    for k in range(n_keys):
        start = T0 + rng.randrange(0, 86400) * S
        for _ in range(rng.choice([1, 1, 2, 2, 2, 3, 5])):
            p = rng.randrange(3)
            ts = start + rng.choice([0, 0, 1, 299, 300, 301, 2000]) * S
            row = (p, offsets[p], ts, f"k{k}", rng.choice(["v", "v", "v", None]))
            offsets[p] += 1
            rows.append(row)
            if rng.random() < 0.1:
                rows.append(row)
    return rows


def brute_force(rows: list[tuple], timeout_s: int, as_of: dt.datetime | None) -> dict:
    """Each key's facts, computed directly from the rule."""
    seen, per_key = set(), {}
    for p, o, ts, key, value in rows:
        if key is None or value is None or (as_of is not None and ts > as_of):
            continue
        if (p, o, key, ts) in seen:
            continue
        seen.add((p, o, key, ts))
        per_key.setdefault(key, []).append((ts, p, o))
    out = {}
    for key, msgs in per_key.items():
        msgs.sort()
        first = msgs[0][0]
        deadline = first + timeout_s * S
        n_total = len(msgs)
        n_due = sum(1 for m in msgs if m[0] <= deadline)
        if as_of is not None and deadline > as_of:
            status = "pending"
        else:
            status = "alert" if n_due == 1 else "complete"
        out[key] = dict(first_ts=first, deadline=deadline, n_total=n_total, n_due=n_due,
                        second_ts=msgs[1][0] if n_total > 1 else None, status=status,
                        tracked=not (status == "complete" and n_total == n_due))
    return out


def _facts(spark, rows, as_of, heavy_rows):
    records = spark.createDataFrame(
        [(p, o, ts, 0, "t", k, v) for p, o, ts, k, v in rows], TOPIC_RECORD_SCHEMA)
    msgs = messages(records)
    heavy = detect_heavy_groups(msgs, ["key"], min_rows=heavy_rows) if heavy_rows else None
    if heavy_rows:
        assert heavy, "the heavy path was not taken"
    got = verdicts.key_facts(msgs, TIMEOUT, as_of, heavy=heavy).select(
        "key", "first_ts", "deadline", "n_total", "n_due", "second_ts", "status", "tracked").collect()
    return {r.key: {c: r[c] for c in r.__fields__ if c != "key"} for r in got}


CASES = [("edge", None), ("edge", T0 + 3000 * S), ("random", None), ("random", T0 + 43200 * S)]


@pytest.mark.parametrize("heavy_rows", [0, 3])
@pytest.mark.parametrize("table,as_of", CASES)
def test_key_facts_match_brute_force(spark, table, as_of, heavy_rows):
    rows = _edge_records() if table == "edge" else _random_records(7)
    assert _facts(spark, rows, as_of, heavy_rows) == brute_force(rows, TIMEOUT, as_of)


def test_edge_verdicts(spark):
    facts = _facts(spark, _edge_records(), None, 0)
    status = {k: v["status"] for k, v in facts.items()}
    assert status["alone"] == "alert"
    assert status["pair"] == "complete"
    assert status["on-deadline"] == "complete"
    assert status["just-late"] == "alert"
    assert status["copied"] == "alert"
    assert status["tie"] == "complete" and facts["tie"]["second_ts"] == facts["tie"]["first_ts"]
    assert status["null-value"] == "alert"
    assert None not in facts
    assert facts["revived"]["tracked"] and status["revived"] == "complete"
    assert facts["late-first-order"]["first_ts"] == T0 + 20 * S
    assert {status[k] for k in ("Case", "case", " case")} == {"alert"}
    assert status[""] == "complete"
    assert facts["hot"]["n_total"] == 400


def test_alerts_are_the_alert_status(spark):
    rows = _random_records(11)
    records = spark.createDataFrame(
        [(p, o, ts, 0, "t", k, v) for p, o, ts, k, v in rows], TOPIC_RECORD_SCHEMA)
    got = {r.key for r in verdicts.missing_followup_alerts(messages(records), TIMEOUT).collect()}
    want = {k for k, v in brute_force(rows, TIMEOUT, None).items() if v["status"] == "alert"}
    assert got == want


def test_late_messages_match_brute_force(spark):
    rows = _random_records(5)
    records = spark.createDataFrame(
        [(p, o, ts, 0, "t", k, v) for p, o, ts, k, v in rows], TOPIC_RECORD_SCHEMA)
    got = sorted((r.key, r.n) for r in verdicts.late_messages(messages(records), TIMEOUT).collect())
    facts = brute_force(rows, TIMEOUT, None)
    want = []
    seen = set()
    per_key: dict = {}
    for p, o, ts, key, value in rows:
        if key is None or value is None or (p, o, key, ts) in seen:
            continue
        seen.add((p, o, key, ts))
        per_key.setdefault(key, []).append((ts, p, o))
    for key, msgs in per_key.items():
        for n, m in enumerate(sorted(msgs), start=1):
            if m[0] > facts[key]["deadline"]:
                want.append((key, n))
    assert got == sorted(want)


@pytest.mark.parametrize("heavy_rows", [0, 3])
@pytest.mark.parametrize("table", ["edge", "random"])
def test_changelog_dropping_copies_matches_brute_force(spark, table, heavy_rows):
    from pairwatch.operators.counts import count_changelog
    from pairwatch.sources.topic import message_rows

    rows = _edge_records() if table == "edge" else _random_records(13)
    records = spark.createDataFrame(
        [(p, o, ts, 0, "t", k, v) for p, o, ts, k, v in rows], TOPIC_RECORD_SCHEMA)
    with_copies = message_rows(records)
    heavy = detect_heavy_groups(with_copies, ["key"], min_rows=heavy_rows) if heavy_rows else None
    got = sorted((r.partition_id, r.record_offset, r.key, r.n)
                 for r in count_changelog(with_copies, heavy=heavy, drop_copies=True).collect())
    seen, per_key = set(), {}
    for p, o, ts, key, value in rows:
        if key is None or value is None or (p, o, key, ts) in seen:
            continue
        seen.add((p, o, key, ts))
        per_key.setdefault(key, []).append((ts, p, o))
    want = sorted((p, o, key, n) for key, msgs in per_key.items()
                  for n, (_, p, o) in enumerate(sorted(msgs), start=1))
    assert got == want


def _without_times(spark):
    """Messages made up for the test: some have no key or no time, and two come twice."""
    return spark.createDataFrame(
        [("a", None, 0, 1), ("a", None, 0, 1), ("a", T0, 0, 2), ("a", T0, 0, 2), ("a", T0 + 400 * S, 0, 3), ("b", None, 0, 4), (None, T0, 0, 5)],
        "key string, ts timestamp, partition_id int, record_offset long")


@pytest.mark.parametrize("min_rows", [0, 100])
def test_messages_without_a_time_count_but_are_never_due(spark, min_rows):
    msgs = _without_times(spark)
    heavy = detect_heavy_groups(msgs.where("key IS NOT NULL"), ["key"], min_rows=min_rows)
    assert bool(heavy) == (min_rows == 0)
    found = {r.key: (r.first_ts, r.n_total, r.n_due, r.first_late_ts, r.status) for r in verdicts.key_facts(msgs, TIMEOUT, heavy=heavy).collect()}
    assert found == {"a": (T0, 3, 1, T0 + 400 * S, "alert"), "b": (None, 1, 0, None, "complete")}


def test_messages_are_read_and_shuffled_once(spark, tmp_path):
    _without_times(spark).write.parquet(str(tmp_path / "messages"))
    msgs = spark.read.parquet(str(tmp_path / "messages"))
    heavy = detect_heavy_groups(msgs, ["key"], min_rows=100)
    for wanted in (["status"], ["status", "n_total", "second_ts"]):
        plan = verdicts.key_facts(msgs, TIMEOUT, heavy=heavy).select("key", *wanted)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1 and plan.count("Exchange hashpartitioning") == 1
        # Copies are dropped in order, not by a table of all records.
        assert not [line for line in plan.splitlines() if "Aggregate(keys=" in line and "record_offset" in line]
