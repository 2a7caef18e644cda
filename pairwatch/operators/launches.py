"""The processor's launch history set against the messages it should have seen.

A launch that started at ``s`` and stopped at ``e`` reads the records with
``s < ts <= e`` (``e`` null: everything after ``s``), starting with empty state.

Matching messages to launch intervals is a range join.  It is done as an equi-join
on the UTC day: each launch is expanded to the days it spans and broadcast, and the
exact interval test runs after the join.  The launch table is a small dimension;
the row count of each table derived from it is checked before it is broadcast.
Above ``MAX_BROADCAST_LAUNCHES`` rows the join becomes a shuffle join on the day and
a salt: each message gets one of ``DAY_JOIN_SALTS`` salts from a hash of its record
identity and the day table is copied once per salt, so one day's messages spread
over that many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairwatch import DEFAULT_TIMEOUT_SECONDS
from pairwatch.functions.timecols import MICROS_PER_DAY, utc_day
from pairwatch.operators.skew import HeavyGroups, detect_heavy_groups, split_heavy
from pairwatch.operators.verdicts import key_facts

MAX_BROADCAST_LAUNCHES = 200_000
DAY_JOIN_SALTS = 256


def _day_number(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("long")


def _day_join(msgs: DataFrame, day_table: DataFrame, rows: int, how: str = "inner") -> DataFrame:
    """Join messages (with ``_day``) to a table keyed by ``_day``: broadcast when it has at
    most ``MAX_BROADCAST_LAUNCHES`` rows, else a shuffle join on the day and a salt."""
    if rows <= MAX_BROADCAST_LAUNCHES:
        return msgs.join(F.broadcast(day_table), "_day", how)
    salt = F.pmod(F.xxhash64("partition_id", "record_offset"), F.lit(DAY_JOIN_SALTS))
    salted = day_table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(DAY_JOIN_SALTS - 1))))
    return msgs.withColumn("_salt", salt.cast("int")).join(salted, ["_day", "_salt"], how).drop("_salt")


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= MAX_BROADCAST_LAUNCHES else df


def _last_day(intervals: DataFrame) -> Column:
    """The day after the last start or stop.  The same intervals are open on it and on all later
    days, so it stands for these, and the messages need not be read to find the last of them."""
    return intervals.agg(F.max(F.greatest(_day_number(F.col("started_at")), _day_number(F.col("stopped_at")))) + 1).scalar()


def _expand_days(intervals: DataFrame, last_day: Column) -> DataFrame:
    """One row per interval and UTC day it touches; open intervals run to ``last_day``."""
    start, stop = _day_number(F.col("started_at")), _day_number(F.col("stopped_at"))
    return intervals.withColumn("_day", F.explode(F.sequence(start, F.greatest(F.coalesce(stop, last_day), start))))


def _inside(ts: Column) -> Column:
    return (F.col("started_at") < ts) & (F.col("stopped_at").isNull() | (ts <= F.col("stopped_at")))


def coverage_intervals(launches: DataFrame) -> DataFrame:
    """Launch intervals merged into disjoint covered spans: started_at, stopped_at (null: open).

    A window over the whole launch table, which is a small dimension.
    """
    by_start = Window.orderBy("started_at", "launch_id")
    end_key = F.coalesce(F.unix_micros("stopped_at"), F.lit(2**62))
    prior_end = F.max(end_key).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    spans = (launches.select("launch_id", "started_at", "stopped_at")
             .withColumn("_new", F.when(prior_end.isNull() | (F.unix_micros("started_at") > prior_end), 1)
                         .otherwise(0))
             .withColumn("_span", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0))))
    merged = spans.groupBy("_span").agg(F.min("started_at").alias("started_at"),
                                        F.max(end_key).alias("_end"))
    return merged.select("started_at", F.when(F.col("_end") < 2**62, F.timestamp_micros("_end"))
                         .alias("stopped_at"))


def mark_covered(msgs: DataFrame, launches: DataFrame) -> DataFrame:
    """Messages with ``covered``: true when some launch was running at their time.

    The merged spans are gathered per UTC day into a table of one row per day (day ->
    spans touching it); each message looks up its day and tests the spans with
    ``exists``.  When that table is broadcast, messages are neither shuffled nor
    duplicated; above the limit the salted join of ``_day_join`` is used.
    """
    last_day = _last_day(launches)
    per_day = (_expand_days(coverage_intervals(launches), last_day)
               .groupBy("_day").agg(F.collect_list(F.struct("started_at", "stopped_at")).alias("_spans")))
    n = per_day.count()
    ts = F.col("ts")
    inside = F.exists(F.col("_spans"), lambda sp: (sp["started_at"] < ts)
                      & (sp["stopped_at"].isNull() | (ts <= sp["stopped_at"])))
    return (_day_join(msgs.withColumn("_day", F.least(_day_number(ts), last_day)), per_day, n, "left")
            .withColumn("covered", F.coalesce(inside, F.lit(False)))
            .drop("_day", "_spans"))


def launch_coverage_daily(msgs: DataFrame, launches: DataFrame) -> DataFrame:
    """Per UTC day: messages, messages when no processor ran, and the covered share."""
    marked = mark_covered(msgs, launches)
    return (marked.groupBy(utc_day(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_messages"), F.count_if(~F.col("covered")).alias("n_uncovered"))
            .withColumn("covered_share", (F.col("n_messages") - F.col("n_uncovered")) / F.col("n_messages")))


def _starts_by_day(launches: DataFrame, last_ts) -> DataFrame:
    """Per UTC day from the first launch to ``last_ts``: the launches started that day
    (``_today``, as (started_at, launch_id) structs) and the latest start on an
    earlier day (``_carry``).

    The running maximum runs over this table of days, whose size is the number of
    days spanned, never over the messages.
    """
    start = F.struct("started_at", "launch_id")
    day = _day_number(F.col("started_at"))
    by_day = (launches.groupBy(day.alias("_day"))
              .agg(F.collect_list(start).alias("_today"), F.max(start).alias("_last")))
    last_day = _day_number(F.lit(last_ts).cast("timestamp")) if last_ts is not None else F.max(day)
    days = launches.agg(F.explode(F.sequence(F.min(day), F.greatest(last_day, F.min(day)))).alias("_day"))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    return (days.join(by_day, "_day", "left")
            .withColumn("_carry", F.max("_last").over(earlier))
            .drop("_last"))


def restart_gap_records(msgs: DataFrame, launches: DataFrame) -> DataFrame:
    """Messages no launch covered, with the launch that last started before each.

    Each uncovered message looks up its UTC day in a size-checked broadcast table of
    days (``_starts_by_day``): the latest launch before it is the latest one started
    earlier that same day, else the latest started on an earlier day.  No message is
    paired with more than one row.
    """
    gaps = mark_covered(msgs, launches).filter(~F.col("covered")).drop("covered")
    days = _starts_by_day(launches.select("launch_id", "started_at"), msgs.agg(F.max("ts")).scalar())
    n = days.count()
    ts = F.col("ts")
    earlier_today = F.array_max(F.filter(F.col("_today"), lambda st: st["started_at"] < ts))
    prev = F.coalesce(earlier_today, F.col("_carry"))
    return (_day_join(gaps.withColumn("_day", _day_number(ts)), days, n, "left")
            .select("partition_id", "record_offset", "key", "ts", prev["launch_id"].alias("prev_launch_id")))


def launch_messages(msgs: DataFrame, launches: DataFrame) -> DataFrame:
    """One row per (launch, message the launch read), with the launch's interval.

    The broadcast side is the launches expanded to the days they span, so its own
    row count is what is checked against the broadcast limit.
    """
    last_day = _last_day(launches)
    expanded = _expand_days(launches.select("launch_id", "started_at", "stopped_at"), last_day)
    return (_day_join(msgs.withColumn("_day", F.least(_day_number(F.col("ts")), last_day)), expanded, expanded.count())
            .filter(_inside(F.col("ts")))
            .drop("_day"))


def _heavy_replays(seen: DataFrame, heavy: HeavyGroups) -> HeavyGroups:
    """The heavy (launch, key) groups of ``seen``, looked for among ``heavy`` keys only."""
    by = ["launch_id", "key"]
    if heavy:
        return detect_heavy_groups(split_heavy(seen, ["key"], heavy)[1], by)
    return HeavyGroups(by, StructType([seen.schema[c] for c in by]), [], heavy.min_rows)


def launch_replay_alerts(msgs: DataFrame, launches: DataFrame, timeout_s: float = DEFAULT_TIMEOUT_SECONDS,
                         heavy: HeavyGroups | None = None) -> DataFrame:
    """The alerts each launch raised, replaying history as that launch saw it.

    Verdicts are computed per (launch, key) with the same skew-aware per-group
    machinery as the overall verdicts; a launch alerts when it was still running at
    the deadline and had seen exactly one message of the key by then.  ``msgs`` may hold
    copies of a record.  ``heavy`` are the heavy keys of all messages.
    """
    seen = launch_messages(msgs.select("partition_id", "record_offset", "key", "ts"), launches)
    heavy = detect_heavy_groups(msgs, ["key"]) if heavy is None else heavy
    facts = key_facts(seen, timeout_s, group_cols=["launch_id", "key"], heavy=_heavy_replays(seen, heavy))
    stops = _maybe_broadcast(launches.select("launch_id", "stopped_at"), launches.count())
    return (facts.join(stops, "launch_id")
            .filter((F.col("n_due") == 1)
                    & (F.col("stopped_at").isNull() | (F.col("deadline") <= F.col("stopped_at"))))
            .select("launch_id", "key", "first_ts", "deadline"))


def overlapping_launch_alerts(launch_alerts: DataFrame) -> DataFrame:
    """Keys alerted by two or more launches, with the launch ids in ascending order.

    The id list per key is bounded by the number of launches.
    """
    return (launch_alerts.groupBy("key")
            .agg(F.count(F.lit(1)).alias("n_launches"),
                 F.sort_array(F.collect_set("launch_id")).alias("launch_ids"))
            .filter(F.col("n_launches") >= 2))


def launch_straddle_false_alerts(launch_alerts: DataFrame, msgs: DataFrame,
                                 timeout_s: float = DEFAULT_TIMEOUT_SECONDS,
                                 heavy: HeavyGroups | None = None) -> DataFrame:
    """Launch alerts for keys whose overall verdict is complete: restarts' false alarms."""
    overall = (key_facts(msgs, timeout_s, heavy=heavy).filter(F.col("status") == "complete")
               .select("key", F.col("first_ts").alias("true_first_ts"), F.col("n_due").alias("true_n_due")))
    return (launch_alerts.join(overall, "key")
            .select("launch_id", "key", "first_ts", "true_first_ts", "true_n_due"))
