"""The heavy-key paths give the same answers as the plain ones.

With a low threshold, the stuck sender's key (and other busy keys) take the
broadcast-facts and sorted-parts paths; results must not change.
"""

import pytest
from pyspark.sql import functions as F

from pairwatch.operators import skew
from pairwatch.session import HEAVY_ROWS_CONF

JOBS = ["count_changelog", "key_verdict_batch", "late_messages", "message_roles",
        "completed_keys", "timeout_sensitivity", "pending_deadlines", "alerts_by_partition",
        "revived_keys", "late_followup_keys", "tracked_counts", "processor_activity_log"]


@pytest.fixture()
def low_heavy_threshold(spark):
    spark.conf.set(HEAVY_ROWS_CONF, "3")
    yield
    spark.conf.unset(HEAVY_ROWS_CONF)


@pytest.mark.parametrize("spread_s", [0, 30 * 86400])
def test_heavy_rows_at_one_time_or_over_a_month_are_numbered(spark, spread_s):
    """A key with all rows at one timestamp is cut into parts like one spread over a month."""
    n = 5000
    rows = spark.range(n).select(
        F.when(F.col("id") % 50 == 0, F.concat(F.lit("k"), F.col("id"))).otherwise(F.lit("hot")).alias("key"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.floor(F.col("id") * 7919 % n * spread_s / n)).alias("ts"),
        (F.col("id") % 4).cast("int").alias("partition_id"), F.col("id").alias("record_offset"))
    heavy = skew.detect_heavy_groups(rows, ["key"], min_rows=300)
    assert [r[0] for r in heavy.rows] == ["hot"] and heavy.parts() == 17
    order = ["ts", "partition_id", "record_offset"]
    found = skew.ordered_rank(rows.union(rows), ["key"], order, first_col="first", second_col="second", heavy=heavy,
                              drop_copies=True).collect()
    hot = sorted((r for r in found if r.key == "hot"), key=lambda r: tuple(r[c] for c in order))
    assert [r.n for r in hot] == list(range(1, 4901)) and {(r.first, r.second) for r in hot} == {(hot[0].ts, hot[1].ts)}
    assert len(found) == n and all((r.n, r.second) == (1, None) for r in found if r.key != "hot")


@pytest.mark.parametrize("columns", [["key"], ["launch_id", "key"]])
def test_heavy_groups_are_those_above_both_limits(spark, columns):
    """Made-up rows: 20,000 keys with one each, three with 700, 500 and 300, and 900 without a key."""
    busy = F.when(F.col("id") < 700, "a").when(F.col("id") < 1200, "b").when(F.col("id") < 1500, "c")
    rows = spark.range(22_400).select(
        F.lit(7).alias("launch_id"), F.when(F.col("id") >= 2400, F.concat(F.lit("k"), F.col("id"))).otherwise(busy).alias("key"))
    found = {r[-2:] for r in skew.detect_heavy_groups(rows, columns, min_rows=300).rows}
    assert found == {("a", 700), ("b", 500)}
    assert not skew.detect_heavy_groups(rows, columns, min_rows=900)
    assert not skew.detect_heavy_groups(rows.limit(0), columns, min_rows=0)


def test_rows_without_heavy_groups_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def noted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.range(3000).selectExpr("concat('k', id) AS key").mapInArrow(noted, "key string")
    assert not skew.detect_heavy_groups(rows, ["key"], min_rows=300)
    assert read.value == 3000
