"""Reproducible paired traffic and fault injection.

Random draws come from ``md5`` of the seed and a name, read as an integer from the
first eight hex digits: the same value on every executor, every partitioning and any
engine that has md5, so a seeded run can be repeated and checked exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwatch.functions.timecols import to_utc_micros
from pairwatch.functions.values import encode_value

TWO_32 = float(2**32)
# The sender draws each delay uniformly from [0, 2 minutes).
MAX_DELAY_MS = 120_000
# The sender withholds a key's second message with probability one in three.
DEFAULT_LOSS = 1.0 / 3.0


def uniform_draw(seed: int, *parts: Column) -> Column:
    """A number in [0, 1) fixed by the seed and the given columns."""
    text = F.concat_ws(":", F.lit(str(seed)), *parts)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") / F.lit(TWO_32)


def lost_key(seed: int, probability: float = DEFAULT_LOSS) -> Column:
    """True for the keys whose follow-ups are withheld; a function of (seed, key) only."""
    return uniform_draw(seed, F.col("key")) < F.lit(probability)


def inject_loss(msgs: DataFrame, probability: float = DEFAULT_LOSS, seed: int = 42) -> DataFrame:
    """Keep every message of kept keys and only the first message of lost keys.

    The first message of a lost key (by ts, partition, offset) is found with a
    min-aggregate per lost key and fetched back by its record identity, a join key
    without skew, so no key's messages are ever gathered in one place.
    """
    lost = lost_key(seed, probability)
    kept = msgs.filter(~lost)
    firsts = (msgs.filter(lost).groupBy("key")
              .agg(F.min(F.struct("ts", "partition_id", "record_offset")).alias("_f"))
              .select(F.col("_f.partition_id").alias("partition_id"),
                      F.col("_f.record_offset").alias("record_offset")))
    heads = msgs.join(firsts, ["partition_id", "record_offset"], "left_semi")
    return kept.unionByName(heads).select(
        "partition_id", "record_offset", "key", "value", F.col("ts").alias("record_ts"))


def generate_pairs(spark: SparkSession, n_keys: int, start: dt.datetime | str, seed: int = 7,
                   loss: float = DEFAULT_LOSS, partitions: int | None = None) -> DataFrame:
    """Paired messages for ``n_keys`` ids, as topic records, like the sender makes them.

    Each id gets a first message after a delay in [0, 2 min) from ``start`` and, unless
    its draw marks it lost, a second one a further delay in [0, 2 min) later.  Ids are
    lower-case UUID-shaped text derived from md5; values are ``id,epoch_ms,content``.
    Columns: partition_id, record_offset, key, value, record_ts, lost.
    """
    base_ms = to_utc_micros(start) // 1000
    ids = spark.range(0, n_keys, numPartitions=partitions or spark.sparkContext.defaultParallelism)
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("id"), F.col("id").cast("string")))
    key = F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                      F.substring(h, 17, 4), F.substring(h, 21, 12))
    name = F.col("id").cast("string")
    delay1 = F.floor(uniform_draw(seed, F.lit("d1"), name) * MAX_DELAY_MS).cast("long")
    delay2 = F.floor(uniform_draw(seed, F.lit("d2"), name) * MAX_DELAY_MS).cast("long")
    is_lost = uniform_draw(seed, F.lit("loss"), name) < F.lit(loss)
    keyed = ids.select("id", key.alias("key"), delay1.alias("d1"), delay2.alias("d2"), is_lost.alias("lost"))
    sends = F.array(
        F.struct(F.lit("0").alias("content"), F.col("d1").alias("at_ms"), F.lit(0).alias("ord")),
        F.struct(F.lit("1").alias("content"), (F.col("d1") + F.col("d2")).alias("at_ms"), F.lit(1).alias("ord")))
    rows = (keyed.select("id", "key", "lost", F.explode(sends).alias("s"))
            .filter((F.col("s.ord") == 0) | ~F.col("lost")))
    created = F.timestamp_millis(F.lit(base_ms) + F.col("s.at_ms"))
    return rows.select(
        F.lit(0).alias("partition_id"),
        (F.col("id") * 2 + F.col("s.ord")).alias("record_offset"),
        F.col("key"),
        encode_value(F.col("key"), created, F.col("s.content")).alias("value"),
        created.alias("record_ts"),
        F.col("lost"))
