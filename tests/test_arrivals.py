"""Arrival reports on small tables with known answers.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pairwatch.operators import arrivals, verdicts
from pairwatch.operators.skew import detect_heavy_groups
from pairwatch.plans import arrival_jobs

T0 = dt.datetime(2026, 11, 2, 8, 0)
HOUR = 3600
T0_HOUR = int(T0.replace(tzinfo=dt.timezone.utc).timestamp()) // HOUR


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


# key, time sent, time of arrival (None: not known), in seconds
ROWS = [
    ("late pair", 0, 0), ("late pair", 100, 2 * HOUR + 10),   # an alert until the second message comes in
    ("lone", 10, 10),
    ("pair", 20, 20), ("pair", 30, None),
    ("early", 3 * HOUR, 3 * HOUR), ("early", 3 * HOUR - 400, 4 * HOUR + 5), ("early", 3 * HOUR + 5, 3 * HOUR + 5),
    ("split", 4 * HOUR, 4 * HOUR), ("split", 4 * HOUR + 20, 5 * HOUR + 1),
    ("end", 5 * HOUR, 5 * HOUR),
]


@pytest.fixture
def msgs(spark):
    rows = [(0, i, key, at(sent)) for i, (key, sent, _) in enumerate(ROWS)]
    came = [(0, i, at(arrival)) for i, (*_, arrival) in enumerate(ROWS) if arrival is not None]
    messages = spark.createDataFrame(rows + rows[:2], "partition_id int, record_offset long, key string, ts timestamp")
    times = spark.createDataFrame(came + came[:3], "partition_id long, record_offset long, arrived_at timestamp")
    return arrivals.with_arrival(messages, times)


def test_each_message_has_one_arrival(msgs):
    got = sorted((r.record_offset, r.arrived_at) for r in msgs.collect())
    assert got == [(i, at(sent if arrival is None else arrival)) for i, (_, sent, arrival) in enumerate(ROWS)]


def test_latency_waits_for_the_watermark(msgs):
    alerts = verdicts.missing_followup_alerts(msgs)
    got = {r.key: (r.written_at, r.latency_s) for r in arrivals.alert_latency(msgs, alerts, HOUR).collect()}
    # The first message sent an hour or more after the deadline of "lone" is one of "early".
    assert got == {"lone": (at(3 * HOUR), 3.0 * HOUR - 310), "early": (at(4 * HOUR), 1.0 * HOUR + 100), "end": (None, None)}


@pytest.mark.parametrize("heavy_rows", [1, 1000])
def test_delays_drop_late_messages(msgs, heavy_rows):
    heavy = detect_heavy_groups(msgs, ["key"], heavy_rows)
    assert bool(heavy) == (heavy_rows == 1)
    got = sorted(tuple(r) for r in arrivals.watermark_delay_sensitivity(msgs, (0, 300, 4 * HOUR), heavy=heavy).collect())
    # "early" loses its first message, 405 s behind, and looks complete; "split" loses its second
    # and looks like an alert.  When "late pair" was completed, nothing newer had come.
    assert got == [(0, 2, 3, 1, 1), (300, 2, 3, 1, 1), (4 * HOUR, 0, 3, 0, 0)]


def test_corrections_follow_late_messages(msgs):
    states = arrivals.hourly_states(msgs, T0_HOUR + 5)
    got = sorted((r.key, r.load_hour, r.old_status, r.new_status, r.deadline) for r in arrivals.corrections(states).collect())
    assert got == [("early", at(4 * HOUR), "complete", "alert", at(3 * HOUR - 100)),
                   ("late pair", at(2 * HOUR), "alert", "complete", at(300)),
                   ("split", at(5 * HOUR), "alert", "complete", at(4 * HOUR + 300))]
    published = {r.key: r.status for r in arrivals.published(states, T0_HOUR + 5).collect()}
    assert published == {"late pair": "complete", "lone": "alert", "pair": "complete", "early": "alert", "split": "complete",
                         "end": "alert"}
    before = arrivals.hourly_states(msgs, T0_HOUR + 1)
    assert arrivals.corrections(before).count() == 0
    assert {r.key: r.status for r in arrivals.published(before, T0_HOUR + 1).collect()}["late pair"] == "alert"


@pytest.mark.parametrize("hours", [(0, 1, 2, 3, 4, 5), (1, 4, 5)])
def test_loads_go_on_from_carried_state(spark, msgs, hours):
    """Loads taken one by one, or some together, give what all of them give at once."""
    rows, carried, after = [], None, -1
    for hour in hours:
        new = arrivals.with_load(msgs).where(F.col("load").between(T0_HOUR + after + 1, T0_HOUR + hour)).drop("load")
        found = arrivals.hourly_states(new, T0_HOUR + hour, carried=carried)
        rows += found.collect()
        everything = spark.createDataFrame(rows, found.schema)
        latest = Window.partitionBy("key").orderBy(F.desc("load_hour"))
        carried = everything.withColumn("n", F.row_number().over(latest)).where("n = 1").drop("n")
        after = hour
    assert sorted(rows, key=str) == sorted(arrivals.hourly_states(msgs, T0_HOUR + 5).collect(), key=str)


def test_hourly_runs_append_only_their_own_corrections(spark, sf0001):
    """Half a month is loaded first, then the rest; a repeated run writes nothing."""
    middle = "2026-11-15 12:30:00"
    first = arrival_jobs.hourly_verdict_corrections(spark, sf0001, until=middle)
    before = set(first.inputFiles())
    early = first.collect()
    both = arrival_jobs.hourly_verdict_corrections(spark, sf0001)
    files = set(both.inputFiles())
    assert before < files and set(early) < set(both.collect())
    assert set(arrival_jobs.hourly_verdict_corrections(spark, sf0001).inputFiles()) == files
    assert arrival_jobs.hourly_verdict_corrections(spark, sf0001, until=middle).collect() == early
    at_once = arrivals.hourly_states(arrival_jobs.load_arrived(spark, sf0001), 10 ** 6)
    assert sorted(both.collect()) == sorted(arrivals.corrections(at_once).collect())


def test_no_messages(msgs):
    none = msgs.limit(0)
    assert [tuple(r) for r in arrivals.watermark_delay_sensitivity(none, (60,)).collect()] == [(60, 0, 0, 0, 0)]
    assert arrivals.alert_latency(none, verdicts.missing_followup_alerts(none), 60).count() == 0
    assert arrivals.corrections(arrivals.hourly_states(none, T0_HOUR)).count() == 0
