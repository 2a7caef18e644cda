"""What streaming jobs report and when they stop, on a few records with known arrivals."""

import datetime as dt

import pytest

from pairwatch.sources.topic import TOPIC_RECORD_SCHEMA
from pairwatch.streaming import wallclock

NOON = dt.datetime(2024, 3, 1, 12)


def deliver(spark, folder, number, rows):
    """Write (key, minutes after noon) as records in a file of their own."""
    records = [(0, 100 * number + i, NOON + dt.timedelta(minutes=m), 0, "t", key, "v") for i, (key, m) in enumerate(rows)]
    columns = "partition_id int, record_offset long, record_ts timestamp, timestamp_type int, topic string, key string, value string"
    df = spark.createDataFrame(records, columns).select(*TOPIC_RECORD_SCHEMA.names).coalesce(1)
    df.write.parquet(f"{folder}/{number:04d}")
    return df


def test_wall_clock_keys_wait_and_count_across_batches(spark, tmp_path):
    """Made-up sightings: one key stays single, one comes again while it waits, one after its alert."""
    batches = [[("single", 0, 1), ("again", 0, 1), ("alerted", -60_000_000_000_000, 1)], [("again", 0, 2), ("alerted", -60_000_000_000_000, 2)]]
    now = 4_000_000_000_000
    for number, rows in enumerate(batches):
        seen = spark.createDataFrame([(key, now + at, n) for key, at, n in rows], "key string, first_seen_ms long, n_at_deadline long")
        wallclock.write_due_alerts(seen, number, str(tmp_path), 1000)
    found = spark.read.schema(f"{wallclock.WALLCLOCK_SCHEMA}, batch long").parquet(str(tmp_path))
    assert sorted((r.batch, r.kind, r.key) for r in found.collect()) == [
        (0, "alert", "alerted"), (0, "waiting", "again"), (0, "waiting", "single"), (1, "waiting", "single")]
