"""The keyed count table, its changelog, and reports built on the counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairwatch.operators.skew import HeavyGroups
from pairwatch.operators.verdicts import ranked_messages


def count_by_key(msgs: DataFrame) -> DataFrame:
    """Messages per key over the whole history, repeated sends included: key, n."""
    return msgs.groupBy("key").agg(F.count(F.lit(1)).alias("n"))


def first_seen_keys(msgs: DataFrame) -> DataFrame:
    """Every key once with the time of its first message: key, first_ts."""
    return msgs.groupBy("key").agg(F.min("ts").alias("first_ts"))


def count_changelog(msgs: DataFrame, heavy: HeavyGroups | None = None,
                    drop_copies: bool = False) -> DataFrame:
    """The count table's stream of updates: one row per message with the key's running count.

    Messages are numbered in (ts, partition, offset) order, so a pair yields 1 then 2.
    With ``drop_copies``, ``msgs`` may still hold copies of a record, dropped while numbering.
    """
    ranked = ranked_messages(msgs.select("partition_id", "record_offset", "key", "ts"), heavy, drop_copies)
    return ranked.select("partition_id", "record_offset", "key", "ts", "n")


def message_count_histogram(msgs: DataFrame) -> DataFrame:
    """Keys per message count: n_messages, n_keys."""
    return (count_by_key(msgs).groupBy(F.col("n").alias("n_messages"))
            .agg(F.count(F.lit(1)).alias("n_keys")))


def top_keys_by_count(msgs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most messages (ties by key in byte order): rank, key, n.

    A top-k: each partition keeps its best ``k`` before the single final merge.
    """
    order = [F.col("n").desc(), F.col("key").asc()]
    top = count_by_key(msgs).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "key", "n")


def heavy_key_report(msgs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all messages, exactly: key, n, share.

    The exact counterpart of the sketch-based heavy-key estimate.  The total is one
    scalar aggregate over the per-key counts, so no row is paired with another.
    """
    per_key = count_by_key(msgs)
    total = per_key.agg(F.sum("n")).first()[0] or 0
    return (per_key.filter(F.col("n") >= F.lit(min_share * total))
            .select("key", "n", (F.col("n") / F.lit(float(total))).alias("share")))
