"""Coverage and previous-launch lookups against brute force, on launches built here.

The launch history is made up for the test: two launches on one day, a launch that
runs over midnight, a gap of several days, a still-running last launch, and
messages before the first launch, exactly on a start or stop, and inside gaps.
"""

from __future__ import annotations

import datetime as dt

import pytest

from pairwatch.operators import launches as L
from pairwatch.plans import launch_jobs
from pairwatch.plans.sql import reference_sql
from pairwatch.sources.logs import LAUNCH_SCHEMA
from tests.compare import assert_same

D0 = dt.datetime(2026, 11, 2)
H = dt.timedelta(hours=1)

LAUNCHES = [
    (1, "app-1", "h", D0 + 2 * H, D0 + 4 * H),
    (2, "app-2", "h", D0 + 6 * H, D0 + 7 * H),
    (3, "app-3", "h", D0 + 22 * H, D0 + 26 * H),       # over midnight
    (4, "app-4", "h", D0 + 5 * 24 * H, D0 + 5 * 24 * H + 2 * H),
    (5, "app-5", "h", D0 + 8 * 24 * H, None),          # still running
]

MESSAGE_TIMES = [
    D0 + 1 * H,                   # before any launch
    D0 + 2 * H,                   # exactly on a start: not covered
    D0 + 4 * H,                   # exactly on a stop: covered
    D0 + 5 * H,                   # gap after launch 1, same day
    D0 + 8 * H,                   # gap after launch 2, same day
    D0 + 25 * H,                  # covered by the launch over midnight
    D0 + 3 * 24 * H,              # gap days later
    D0 + 5 * 24 * H + H,          # covered
    D0 + 6 * 24 * H,              # gap after launch 4
    D0 + 9 * 24 * H,              # covered by the open launch
]


def brute_force(times):
    out = {}
    for ts in times:
        covered = any(s < ts and (e is None or ts <= e) for _, _, _, s, e in LAUNCHES)
        if covered:
            continue
        before = [(s, lid) for lid, _, _, s, _ in LAUNCHES if s < ts]
        out[ts] = max(before)[1] if before else None
    return out


@pytest.fixture(params=["broadcast", "salted"])
def day_join(request, monkeypatch):
    """Run each test with the day tables broadcast and with the salted shuffle join."""
    if request.param == "salted":
        monkeypatch.setattr(L, "MAX_BROADCAST_LAUNCHES", 0)
    return request.param


def test_restart_gap_records_match_brute_force(spark, day_join):
    launches = spark.createDataFrame(LAUNCHES, LAUNCH_SCHEMA)
    msgs = spark.createDataFrame([(0, i, f"k{i}", ts) for i, ts in enumerate(MESSAGE_TIMES)],
                                 "partition_id int, record_offset long, key string, ts timestamp")
    got = {r.ts: r.prev_launch_id for r in L.restart_gap_records(msgs, launches).collect()}
    assert got == brute_force(MESSAGE_TIMES)
    assert None in got.values()


def test_coverage_matches_brute_force(spark, day_join):
    launches = spark.createDataFrame(LAUNCHES, LAUNCH_SCHEMA)
    msgs = spark.createDataFrame([(0, i, f"k{i}", ts) for i, ts in enumerate(MESSAGE_TIMES)],
                                 "partition_id int, record_offset long, key string, ts timestamp")
    got = {r.ts: r.covered for r in L.mark_covered(msgs, launches).collect()}
    uncovered = brute_force(MESSAGE_TIMES)
    assert got == {ts: ts not in uncovered for ts in MESSAGE_TIMES}


@pytest.mark.parametrize("name", ["launch_coverage_daily", "restart_gap_records", "launch_replay_alerts"])
def test_salted_day_join_matches_sql(spark, odd, monkeypatch, name):
    monkeypatch.setattr(L, "MAX_BROADCAST_LAUNCHES", 0)
    assert_same(getattr(launch_jobs, name)(spark, odd), reference_sql(name), odd)


def test_open_launch_reads_messages_of_all_later_days(spark, day_join):
    """Messages on, right after and years after the day on which the last launch started."""
    launches = spark.createDataFrame(LAUNCHES, LAUNCH_SCHEMA)
    times = [D0 + 8 * 24 * H, D0 + 8 * 24 * H + H, D0 + 9 * 24 * H, D0 + 4000 * 24 * H, None]
    msgs = spark.createDataFrame([(0, i, f"k{i}", ts) for i, ts in enumerate(times)],
                                 "partition_id int, record_offset long, key string, ts timestamp")
    assert sorted((r.launch_id, r.key) for r in L.launch_messages(msgs, launches).collect()) == [(5, "k1"), (5, "k2"), (5, "k3")]
    assert {r.key for r in L.mark_covered(msgs, launches).where("covered").collect()} == {"k1", "k2", "k3"}


def test_messages_are_read_once_to_match_launches(spark, tmp_path):
    launches = spark.createDataFrame(LAUNCHES, LAUNCH_SCHEMA)
    spark.createDataFrame([(0, 1, "k", D0 + 3 * H)], "partition_id int, record_offset long, key string, ts timestamp").write.parquet(
        str(tmp_path / "messages"))
    msgs = spark.read.parquet(str(tmp_path / "messages"))
    for matched in (L.launch_messages(msgs, launches), L.mark_covered(msgs, launches)):
        assert matched._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
