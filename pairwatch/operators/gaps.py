"""How long follow-ups take: the gap between a key's first and second message.

A key's gap is its second-smallest message time minus its smallest (repeats counted,
so two sends at the same time give a gap of zero); keys with one message have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairwatch.operators.skew import HeavyGroups
from pairwatch.operators.verdicts import key_facts

MICROS = 1_000_000


def key_gaps(msgs: DataFrame, heavy: HeavyGroups | None = None) -> DataFrame:
    """key, gap_us for every key with at least two messages."""
    return (key_facts(msgs, heavy=heavy).filter(F.col("second_ts").isNotNull())
            .select("key", (F.unix_micros("second_ts") - F.unix_micros("first_ts")).alias("gap_us")))


def followup_gap_histogram(msgs: DataFrame, heavy: HeavyGroups | None = None,
                           bucket_s: int = 10) -> DataFrame:
    """Keys per gap bucket of ``bucket_s`` seconds: bucket_s (bucket start), n_keys."""
    start = (F.floor(F.col("gap_us") / F.lit(bucket_s * MICROS)) * F.lit(bucket_s)).cast("long")
    return (key_gaps(msgs, heavy).groupBy(start.alias("bucket_s"))
            .agg(F.count(F.lit(1)).alias("n_keys")))


def suggested_timeout(msgs: DataFrame, heavy: HeavyGroups | None = None,
                      share: float = 0.99) -> DataFrame:
    """The shortest whole-second timeout that ``share`` of the follow-ups meet: n_keys, timeout_s.

    Exact: gaps are counted per whole second (a gap meets timeout ``s`` when its
    ceiling in seconds is at most ``s``), and a running sum over that histogram, whose
    size is bounded by the longest gap in seconds, finds the first second that
    reaches the share.
    """
    secs = F.ceil(F.col("gap_us") / F.lit(MICROS)).cast("long")
    hist = key_gaps(msgs, heavy).groupBy(secs.alias("s")).agg(F.count(F.lit(1)).alias("c"))
    running = Window.orderBy("s").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy(F.lit(1))
    ranked = (hist.withColumn("cum", F.sum("c").over(running))
              .withColumn("k", F.sum("c").over(everything)))
    return (ranked.agg(F.max("k").alias("n_keys"),
                       F.min(F.when(F.col("cum") >= F.col("k") * F.lit(share), F.col("s"))).alias("timeout_s"))
            .select(F.coalesce(F.col("n_keys"), F.lit(0).cast("long")).alias("n_keys"), "timeout_s"))


def approx_gap_quantiles(msgs: DataFrame, heavy: HeavyGroups | None = None,
                         quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                         accuracy: int = 10_000) -> DataFrame:
    """Estimated gap quantiles in seconds: q, gap_s_est.

    ``percentile_approx`` merges per-partition sketches; its rank error is at most
    ``1/accuracy`` of the number of gaps.
    """
    gap_s = F.col("gap_us") / F.lit(float(MICROS))
    est = key_gaps(msgs, heavy).agg(F.percentile_approx(gap_s, list(quantiles), accuracy).alias("est"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (est.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("est").alias("gap_s_est"))).alias("z"))
            .select(F.col("z.q").alias("q"), F.col("z.gap_s_est").cast("double").alias("gap_s_est")))
