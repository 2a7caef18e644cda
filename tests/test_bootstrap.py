"""A verdict stream's state taken over from history; all messages are made up for the test."""

import datetime as dt

from pairwatch.streaming import bootstrap
from pairwatch.streaming.timeline import Timeline

T0 = dt.datetime(2026, 11, 2, 8)
S = dt.timedelta(seconds=1)
MESSAGES = [
    ("alerted", T0, 1), ("completed", T0, 2), ("completed", T0 + 9 * S, 3), ("open", T0 + 900 * S, 4),
    ("open pair", T0 + 900 * S, 5), ("open pair", T0 + 901 * S, 6), ("open pair", T0 + 902 * S, 7), ("no time", None, 8)]


def test_stream_takes_over_each_key_from_one_read_of_its_history(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def noted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    msgs = spark.createDataFrame([(key, ts, 0, offset) for key, ts, offset in MESSAGES],
                                 "key string, ts timestamp, partition_id int, record_offset long")
    bootstrap.state_of(msgs, T0 + 600 * S).write.parquet(f"{tmp_path}/state")
    state = spark.read.parquet(f"{tmp_path}/state")
    timeline = Timeline(f"{tmp_path}/events", "1 hour", 300_000_000, only_alerts=True, from_history=True)
    timeline.start_from(state.mapInArrow(noted, state.schema))
    assert read.value == 5

    start = int(T0.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    settled = {(r.key, r.deadline_us - start, r.n_due, r.n) for r in timeline.events(spark, -1, "settled").collect()}
    assert settled == {("alerted", 300_000_000, 1, 1), ("completed", 300_000_000, 2, 2)}
    held = sorted((r.key, r.ts_us - start, r.partition_id, r.record_offset) for r in timeline.events(spark, -1, "held").collect())
    assert held == [("open", 900_000_000, -1, 0), ("open pair", 900_000_000, -1, 0), ("open pair", 901_000_000, -1, 1)]
