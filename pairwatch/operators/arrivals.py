"""What the order of arrival does to verdicts: alert latency, dropped messages, corrections.

All functions take messages with ``arrived_at``, the time a record could first be read (see
``with_arrival``).  Questions such as "the latest record time among all that came before"
run over the whole topic.  They are answered in one-minute slices: each slice is a task's
work of bounded size, and only one row per slice is looked at in sequence.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairwatch import DEFAULT_TIMEOUT_SECONDS
from pairwatch.functions.timecols import MICROS_PER_HOUR, MICROS_PER_SECOND, plus_seconds, seconds_between
from pairwatch.operators.skew import HeavyGroups, attach_group_facts

_SLICE = 60 * MICROS_PER_SECOND
_START = Window.unboundedPreceding


def with_arrival(rows: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Each message of ``rows`` once, with ``arrived_at``; its own time where ``arrivals`` lacks it.

    Both sides may hold copies.  They are dropped within the shuffle that the join needs.
    """
    record = ["partition_id", "record_offset"]
    times = (arrivals.select(F.col("partition_id").cast("int").alias("partition_id"), "record_offset", "arrived_at")
             .groupBy(*record).agg(F.min("arrived_at").alias("arrived_at")))
    return (rows.repartition(*record).distinct().join(times, record, "left")
            .withColumn("arrived_at", F.coalesce("arrived_at", "ts")))


def _best_so_far(rows: DataFrame, position: Column, value: str, best: Callable[[str], Column],
                 better: Callable[..., Column], last: int) -> DataFrame:
    """``rows`` with ``_best``, the best ``value`` of all rows whose position is at most ``last`` past their own."""
    placed = rows.withColumn("_at", position).withColumn("_slice", F.floor(F.col("_at") / F.lit(_SLICE)))
    within = Window.partitionBy("_slice").orderBy("_at").rangeBetween(_START, last)
    before = Window.orderBy("_slice").rowsBetween(_START, -1)
    slices = (placed.groupBy("_slice").agg(best(value).alias("_best_of_slice"))
              .select("_slice", best("_best_of_slice").over(before).alias("_carried")))
    return (placed.withColumn("_within", best(value).over(within)).join(slices, "_slice")
            .withColumn("_best", better("_within", "_carried")).drop("_at", "_slice", "_within", "_carried"))


def alert_latency(msgs: DataFrame, alerts: DataFrame, lateness_s: float) -> DataFrame:
    """When a stream that waits ``lateness_s`` for late records could write each alert.

    The watermark is the latest record time so far minus the lateness.  It reaches a
    deadline with the first arrival among the messages from ``deadline + lateness_s`` on.
    ``written_at`` and ``latency_s`` are null if there is none.
    """
    reached = msgs.groupBy("ts").agg(F.min("arrived_at").alias("arrived_at"))
    waiting = alerts.select("key", "deadline", plus_seconds(F.col("deadline"), lateness_s).alias("ts"))
    both = waiting.unionByName(reached, allowMissingColumns=True)
    found = _best_so_far(both, -F.unix_micros("ts"), "arrived_at", F.min, F.least, last=0)
    return (found.where("deadline IS NOT NULL")
            .select("key", "deadline", F.col("_best").alias("written_at"),
                    seconds_between(F.col("_best"), F.col("deadline")).alias("latency_s")))


def watermark_delay_sensitivity(msgs: DataFrame, delays_s: Sequence[int], timeout_s: float = DEFAULT_TIMEOUT_SECONDS,
                                heavy: HeavyGroups | None = None) -> DataFrame:
    """What each watermark delay costs: messages dropped, and alerts made false or missed by that.

    A message is dropped if its time is at or before the latest time among all earlier
    arrivals, minus the delay.  All delays are computed in the same pass over the messages.
    """
    times = msgs.groupBy("arrived_at").agg(F.max("ts").alias("_top"))
    latest = _best_so_far(times, F.unix_micros("arrived_at"), "_top", F.max, F.greatest, last=-1)
    rows = (msgs.select("key", "ts", "arrived_at").join(latest.select("arrived_at", "_best"), "arrived_at")
            .select("key", "ts", (F.unix_micros("_best") - F.unix_micros("ts")).alias("_behind")))
    delays = dict(enumerate(delays_s))
    kept = {i: F.coalesce(F.col("_behind") < F.lit(int(d) * MICROS_PER_SECOND), F.lit(True)) for i, d in delays.items()}
    kept["all"] = F.lit(True)
    first = rows.groupBy("key").agg(*[F.min(F.when(k, F.col("ts"))).alias(f"first_{i}") for i, k in kept.items()])
    due = attach_group_facts(rows, first, ["key"], heavy).groupBy("key").agg(
        *[F.count_if(k & (F.col("ts") <= plus_seconds(F.col(f"first_{i}"), timeout_s))).alias(f"due_{i}")
          for i, k in kept.items()],
        *[F.count_if(~kept[i]).alias(f"dropped_{i}") for i in delays])
    truly = F.col("due_all") == 1
    reports = due.agg(F.array(*[
        F.struct(F.lit(int(d)).alias("delay_s"),
                 F.coalesce(F.sum(f"dropped_{i}"), F.lit(0)).alias("n_dropped"),
                 F.count_if(F.col(f"due_{i}") == 1).alias("n_alert"),
                 F.count_if((F.col(f"due_{i}") == 1) & ~truly).alias("n_false"),
                 F.count_if((F.col(f"due_{i}") != 1) & truly).alias("n_missed"))
        for i, d in delays.items()]).alias("reports"))
    return reports.select(F.inline("reports"))


def _hour_start(hour: Column) -> Column:
    return F.timestamp_micros(hour * F.lit(MICROS_PER_HOUR))


def with_load(msgs: DataFrame) -> DataFrame:
    """``msgs`` with ``load``, the hourly load that each counts from, in hours since 1970.

    A load holds what arrived in a UTC hour; a message counts from the first load whose end
    is not before its own time.
    """
    arrived = F.floor(F.unix_micros("arrived_at") / F.lit(MICROS_PER_HOUR))
    reached = F.ceil(F.unix_micros("ts") / F.lit(MICROS_PER_HOUR)) - 1
    return msgs.withColumn("load", F.greatest(arrived, reached))


def hourly_states(msgs: DataFrame, until_hour: int, timeout_s: float = DEFAULT_TIMEOUT_SECONDS,
                  carried: DataFrame | None = None) -> DataFrame:
    """Each key's verdict after every hourly load that brought it messages, and the one published before.

    ``until_hour``, in hours since 1970, is the last load.  ``carried`` is the latest row of each
    key from earlier loads; ``msgs`` then need only hold later ones, and only keys that
    they touch are looked at.
    Columns: key, load_hour, first_ts, deadline, second_ts, status, old_status.

    A verdict needs a key's two earliest messages only.  So at most two messages of a key
    and load are kept, before the shuffle, and a key that never stops sending stays small.
    """
    in_load = Window.partitionBy("key", "load").orderBy("ts", "partition_id", "record_offset")
    loads = (with_load(msgs).where(F.col("load") <= until_hour)
             .withColumn("_n", F.row_number().over(in_load)).where("_n <= 2")
             .groupBy("key", "load").agg(F.min("ts").alias("_least"), F.min(F.when(F.col("_n") == 2, F.col("ts"))).alias("_next"))
             .withColumn("_new", F.lit(True)))
    if carried is not None:
        known = carried.join(loads.select("key").distinct(), "key", "left_semi")
        loads = loads.unionByName(known.select(
            "key", F.floor(F.unix_micros("load_hour") / F.lit(MICROS_PER_HOUR)).alias("load"), F.col("first_ts").alias("_least"),
            F.col("second_ts").alias("_next"), F.lit(False).alias("_new")))
    by_load = Window.partitionBy("key").orderBy("load")
    before, so_far = by_load.rowsBetween(_START, -1), by_load.rowsBetween(_START, 0)
    # Of the earliest messages of two loads, the later one may be the key's second.
    outrun = F.when(F.col("_old_first").isNotNull(), F.greatest("_least", "_old_first"))
    states = (loads.withColumn("_old_first", F.min("_least").over(before))
              .withColumn("first_ts", F.least("_least", "_old_first"))
              .withColumn("_seconds", F.least("_next", outrun))
              .withColumn("second_ts", F.min("_seconds").over(so_far))
              .withColumn("_old_second", F.min("_seconds").over(before))
              .withColumn("deadline", plus_seconds(F.col("first_ts"), timeout_s)))

    def status(first: str, second: str, as_of: Column) -> Column:
        deadline = plus_seconds(F.col(first), timeout_s)
        return (F.when(deadline > as_of, "pending").when(F.col(second) <= deadline, "complete")
                .when(deadline.isNotNull(), "alert"))

    return states.where("_new").select("key", _hour_start(F.col("load")).alias("load_hour"), "first_ts", "deadline", "second_ts",
                         status("first_ts", "second_ts", _hour_start(F.col("load") + 1)).alias("status"),
                         status("_old_first", "_old_second", _hour_start(F.col("load"))).alias("old_status"))


def corrections(states: DataFrame) -> DataFrame:
    """The published verdicts that a later load changed; a first verdict is no correction."""
    return (states.where("old_status != 'pending' AND old_status != status")
            .select("key", "load_hour", "old_status", F.col("status").alias("new_status"), "first_ts", "deadline"))


def published(states: DataFrame, until_hour: int) -> DataFrame:
    """Each key's verdict as published after the load ``until_hour``."""
    latest = Window.partitionBy("key").orderBy(F.col("load_hour").desc())
    verdict = F.when(F.col("second_ts") <= F.col("deadline"), "complete").otherwise("alert")
    return (states.withColumn("_n", F.row_number().over(latest)).where("_n = 1")
            .select("key", "first_ts", "deadline",
                    F.when(F.col("deadline") > _hour_start(F.lit(until_hour + 1)), "pending").otherwise(verdict).alias("status")))
