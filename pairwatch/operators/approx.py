"""Approximate key statistics built on mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairwatch.functions.timecols import utc_day


def approx_distinct_keys_daily(msgs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys per UTC day: day, n_keys_est.

    HyperLogLog++ sketches are built per partition and merged; with a relative
    standard deviation of 1% an error above 5% is a five-sigma event, and small days
    are counted nearly exactly by the sketch's sparse mode.
    """
    return (msgs.groupBy(utc_day(F.col("ts")).alias("day"))
            .agg(F.approx_count_distinct("key", rsd).cast("double").alias("n_keys_est")))


def approx_top_keys(msgs: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all messages: key, n_est.

    A frequent-items pass (``stat.freqItems`` at half the share) proposes at most
    ``2/share`` candidates and misses no key above it; one aggregation then counts
    those candidates and the total together, and keys at or above the share are
    reported.  Only the small candidate list reaches the driver.
    """
    candidates = msgs.stat.freqItems(["key"], share / 2).first()[0] or []
    is_candidate = F.col("key").isin(candidates) if candidates else F.lit(False)
    per_key = (msgs.groupBy(F.when(is_candidate, F.col("key")).alias("key"))
               .agg(F.count(F.lit(1)).alias("n")))
    total = per_key.agg(F.sum("n")).scalar()
    return (per_key.filter(F.col("key").isNotNull() & (F.col("n") >= total * F.lit(share)))
            .select("key", F.col("n").cast("double").alias("n_est")))
