"""Alerts on the processor's wall clock, as the original processor did.

A key's deadline starts when the job first sees it, not at the time on the record;
when the deadline passes, the key alerts if exactly one message was counted by then.
A key gets at most one verdict: the count is never reset, so it cannot be "first
seen" again.  Results depend on when records arrive, so replays are not repeatable;
the event-time rule in ``timeline`` is the repeatable form.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairwatch.streaming.sinks import BatchTable

WALLCLOCK_SCHEMA = "kind string, key string, first_seen_ms long, deadline_ms long, n_at_deadline long"


def seen_keys(records: DataFrame, ignore_key: str | None = None) -> DataFrame:
    """Each key's first sighting and count, as a stream that also moves on while no records come."""
    msgs = records.where("key IS NOT NULL AND value IS NOT NULL").select("key")
    if ignore_key is not None:
        msgs = msgs.where(F.col("key") != ignore_key)
    ticks = records.sparkSession.readStream.format("rate").load().select(F.lit(None).cast("string").alias("key"))
    return (msgs.unionByName(ticks).withColumn("seen_ms", F.unix_millis(F.current_timestamp()))
            .groupBy("key").agg(F.min("seen_ms").alias("first_seen_ms"), F.count(F.lit(1)).alias("n_at_deadline")))


def write_due_alerts(seen: DataFrame, batch_id: int, sink: str, timeout_ms: int) -> None:
    """Write the alerts that are due, and the keys that can still alert, given the keys seen in a micro-batch.

    Only keys with one message wait.  A key that comes again has two or more, so it needs no look at its verdict.
    """
    spark = seen.sparkSession
    table = BatchTable(sink, WALLCLOCK_SCHEMA, ("key",), lambda rows: rows)
    columns = ["key", "first_seen_ms", "n_at_deadline"]
    keys = seen.where("key IS NOT NULL").select(*columns)
    if batch_id:
        waiting = table.rows(spark, range(batch_id - 1, batch_id)).where("kind = 'waiting'")
        keys = keys.unionByName(waiting.select(*columns))
    deadline = F.col("first_seen_ms") + timeout_ms
    single = (keys.groupBy("key").agg(F.min("first_seen_ms").alias("first_seen_ms"), F.max("n_at_deadline").alias("n_at_deadline"))
              .where("n_at_deadline = 1").withColumn("deadline_ms", deadline)
              .withColumn("kind", F.when(deadline <= int(time.time() * 1000), "alert").otherwise("waiting")))
    table.write(single, batch_id, partition_by=["kind"])
