"""A per-key counter in arrival order: the count table's changelog, one row per message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairwatch.streaming.clock import Clock, on_time
from pairwatch.streaming.sinks import BatchTable

#: ``counted`` rows are the changelog; ``recent`` ones are records whose copies the watermark would still let in.
CHANGELOG_SCHEMA = "kind string, partition_id int, record_offset long, key string, ts_us long, n long"

_MESSAGE = ("key", "ts_us", "partition_id", "record_offset")


def count_arrivals(msgs: DataFrame, batch_id: int, clock: Clock, ignore_key: str | None = None) -> None:
    """Add the running counts of one micro-batch of ``msgs`` to the changelog in the clock's folder.

    Within a micro-batch a key's messages are taken in (partition, offset) order, so
    within a partition the count rises with the offset, as in the topic.  The counts go on
    from those of earlier micro-batches in the changelog.
    """
    spark = msgs.sparkSession
    table = BatchTable(clock.path, CHANGELOG_SCHEMA, ("key", "n"), lambda rows: rows.groupBy("key").agg(F.max("n").alias("n")),
                       "kind = 'counted'")
    reading = clock.advance(msgs, batch_id)
    rows = on_time(msgs, reading).select(*_MESSAGE, F.lit(True).alias("fresh"))
    if ignore_key is not None:
        rows = rows.where(F.col("key") != ignore_key)
    if batch_id:
        recent = table.rows(spark, range(batch_id - 1, batch_id)).where("kind = 'recent'")
        rows = rows.unionByName(recent.select(*_MESSAGE, F.lit(False).alias("fresh")))
    seen = table.before(spark, batch_id).select("key", F.col("n").alias("_seen"))
    arrival = "(PARTITION BY key ORDER BY partition_id, record_offset, fresh)"
    record = "struct(partition_id, record_offset)"
    still_open = "false" if reading.now is None else f"ts_us > {reading.now}L"
    counted = (rows.join(seen, "key", "left")
               .selectExpr("*", f"lag({record}) OVER {arrival} <=> {record} AS _copy").where("NOT _copy")
               .selectExpr(*_MESSAGE, f"coalesce(_seen, 0L) + count_if(fresh) OVER {arrival} AS n",
                           f"array(IF(fresh, 'counted', NULL), IF({still_open}, 'recent', NULL)) AS kinds"))
    events = counted.selectExpr("explode(kinds) AS kind", "partition_id", "record_offset", "key", "ts_us", "n").where("kind IS NOT NULL")
    table.write(events, batch_id, partition_by=["kind"])
