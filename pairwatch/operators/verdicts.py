"""Per-key deadlines and verdicts: the alert query and its companions.

Rules, for messages with ``ts <= as_of`` (``as_of=None``: the input is finished):

- ``first_ts`` is a key's earliest message time and ``deadline = first_ts + T``.
- ``n_due`` counts the key's messages with ``ts <= deadline`` (a message exactly on
  the deadline is on time); ``n_total`` counts all of them.
- status is ``pending`` while ``deadline > as_of``; then ``alert`` if ``n_due = 1``,
  else ``complete``.  Only the number of messages matters: two identical sends make a
  pair and a lone second message alerts.  A later message never changes a verdict.
- a key stays *tracked* (in the processor's tracking table) unless it is complete
  and nothing came after its deadline.

``key_facts`` computes everything per key after a single shuffle by key, heavy keys apart
(see ``skew``); every verdict query is a projection of it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairwatch import DEFAULT_TIMEOUT_SECONDS
from pairwatch.functions.timecols import plus_seconds, seconds_between, ts_literal
from pairwatch.operators.skew import HeavyGroups, attach_group_facts, detect_heavy_groups, ordered_rank, split_heavy

AsOf = dt.datetime | str | None


def counted(msgs: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Messages that count at ``as_of``."""
    cutoff = ts_literal(as_of)
    return msgs if cutoff is None else msgs.filter(F.col("ts") <= cutoff)


def first_messages(msgs: DataFrame, group_cols: Sequence[str] = ("key",),
                   timeout_s: float = DEFAULT_TIMEOUT_SECONDS, with_first_record: bool = False,
                   also: Sequence[Column] = ()) -> DataFrame:
    """Per group: first time, count, last time and deadline, and the named aggregates ``also``.

    Only min/max/count aggregates, which Spark runs as hash aggregates with map-side
    partial results, so the hot keys collapse before the shuffle and no rows are
    sorted.  ``with_first_record`` adds the first message's identity (ties on time
    broken by partition, then offset) as ``first_partition`` and ``first_offset``;
    that minimum over a struct needs a sort-based aggregate, so it is opt-in.
    """
    aggs = [F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("n_total"), F.max("ts").alias("last_ts")]
    if with_first_record:
        aggs.append(F.min(F.struct("ts", "partition_id", "record_offset")).alias("_first"))
    first = msgs.groupBy(*group_cols).agg(*aggs, *also)
    if with_first_record:
        first = first.withColumns({"first_partition": F.col("_first.partition_id"),
                                   "first_offset": F.col("_first.record_offset")}).drop("_first")
    return first.withColumn("deadline", plus_seconds(F.col("first_ts"), timeout_s))


def status_col(deadline: Column, n_due: Column, as_of: AsOf) -> Column:
    cutoff = ts_literal(as_of)
    verdict = F.when(n_due == 1, F.lit("alert")).otherwise(F.lit("complete"))
    if cutoff is None:
        return verdict
    return F.when(deadline > cutoff, F.lit("pending")).otherwise(verdict)


def key_facts(msgs: DataFrame, timeout_s: float = DEFAULT_TIMEOUT_SECONDS, as_of: AsOf = None,
              group_cols: Sequence[str] = ("key",), heavy: HeavyGroups | None = None,
              with_first_record: bool = False) -> DataFrame:
    """One row per group with every fact the verdict queries need.

    Columns: group columns, first_ts, deadline, n_total, n_due, n_late, second_ts,
    first_late_ts, last_ts, status, tracked; with ``with_first_record`` also
    first_partition and first_offset (see ``first_messages``).

    ``second_ts`` is the time of the group's second message in (ts, partition,
    offset) order: ``first_ts`` itself when two messages share the first time, else
    the earliest later time.

    ``msgs`` may hold copies of a record, and rows without a group are left out.  Rows are read
    and shuffled by group once.  There one sort serves to find the first times and the copies,
    which follow each other, so no task keeps a table of its records.  Heavy groups are never
    brought together: their copies go in a shuffle over all columns and their few first times
    are broadcast.
    """
    group_cols = list(group_cols)
    m = counted(msgs, as_of).select(*group_cols, "ts", "partition_id", "record_offset").dropna(subset=group_cols)
    heavy = detect_heavy_groups(m, group_cols) if heavy is None else heavy
    ts, start = F.col("ts"), F.col("_start")
    end = plus_seconds(start, timeout_s)
    since_start = [F.count_if(ts <= end).alias("n_due"), F.count_if(ts == start).alias("_n_at_first"),
                   F.min(F.when(ts > start, ts)).alias("_after_first"), F.min(F.when(ts > end, ts)).alias("first_late_ts")]

    def facts_of(rows: DataFrame) -> DataFrame:
        return first_messages(rows, group_cols, timeout_s, with_first_record, since_start)

    light, hot = split_heavy(m, group_cols, heavy) if heavy else (m, None)
    in_order = Window.partitionBy(*group_cols).orderBy("ts", "partition_id", "record_offset")
    record = F.struct("ts", "partition_id", "record_offset")
    light = light.repartition(*group_cols).withColumns({
        "_start": F.min("ts").over(in_order), "_copy": record.eqNullSafe(F.lag(record).over(in_order))})
    facts = facts_of(light.where(~F.col("_copy")))
    if hot is not None:
        starts = first_messages(hot, group_cols, timeout_s).select(*group_cols, F.col("first_ts").alias("_start"))
        facts = facts.unionByName(facts_of(hot.distinct().join(F.broadcast(starts), group_cols)))
    second = F.when(F.col("_n_at_first") >= 2, F.col("first_ts")).otherwise(F.col("_after_first"))
    status = status_col(F.col("deadline"), F.col("n_due"), as_of)
    return (facts
            .withColumn("second_ts", second)
            .drop("_n_at_first", "_after_first")
            .withColumn("n_late", F.col("n_total") - F.col("n_due"))
            .withColumn("status", status)
            .withColumn("tracked", ~((status == "complete") & (F.col("n_total") == F.col("n_due")))))


VERDICT_COLUMNS = ["key", "first_ts", "deadline", "n_total", "n_due", "status", "tracked"]


def key_verdicts(msgs: DataFrame, timeout_s: float = DEFAULT_TIMEOUT_SECONDS,
                 as_of: AsOf = None, heavy: HeavyGroups | None = None) -> DataFrame:
    """Every key's verdict: key, first_ts, deadline, n_total, n_due, status, tracked."""
    return key_facts(msgs, timeout_s, as_of, heavy=heavy).select(*VERDICT_COLUMNS)


def missing_followup_alerts(msgs: DataFrame, timeout_s: float = DEFAULT_TIMEOUT_SECONDS,
                            as_of: AsOf = None, heavy: HeavyGroups | None = None) -> DataFrame:
    """Keys whose first message got no second one by the deadline: key, first_ts, deadline, n_total."""
    return (key_facts(msgs, timeout_s, as_of, heavy=heavy).filter(F.col("status") == "alert")
            .select("key", "first_ts", "deadline", "n_total"))


def completed_keys(msgs: DataFrame, timeout_s: float = DEFAULT_TIMEOUT_SECONDS,
                   as_of: AsOf = None, heavy: HeavyGroups | None = None) -> DataFrame:
    """Keys whose follow-up came in time, once the deadline has passed."""
    return (key_facts(msgs, timeout_s, as_of, heavy=heavy).filter(F.col("status") == "complete")
            .select("key", "first_ts", "second_ts", "deadline", "n_due"))


def pending_deadlines(msgs: DataFrame, as_of: AsOf, timeout_s: float = DEFAULT_TIMEOUT_SECONDS,
                      heavy: HeavyGroups | None = None) -> DataFrame:
    """Keys still waiting for their deadline at ``as_of``: key, first_ts, deadline, n_total."""
    if as_of is None:
        raise ValueError("pending_deadlines needs an evaluation time")
    return (key_facts(msgs, timeout_s, as_of, heavy=heavy).filter(F.col("status") == "pending")
            .select("key", "first_ts", "deadline", "n_total"))


def tracked_counts(msgs: DataFrame, timeout_s: float = DEFAULT_TIMEOUT_SECONDS,
                   as_of: AsOf = None, heavy: HeavyGroups | None = None) -> DataFrame:
    """The processor's tracking table at ``as_of``: key, n_total, status."""
    return (key_facts(msgs, timeout_s, as_of, heavy=heavy).filter(F.col("tracked"))
            .select("key", "n_total", "status"))


def verdict_summary(msgs: DataFrame, timeout_s: float = DEFAULT_TIMEOUT_SECONDS,
                    as_of: AsOf = None, heavy: HeavyGroups | None = None) -> DataFrame:
    """Keys, messages and tracked keys per status."""
    return (key_facts(msgs, timeout_s, as_of, heavy=heavy).groupBy("status")
            .agg(F.count(F.lit(1)).alias("n_keys"), F.sum("n_total").alias("n_messages"),
                 F.count_if("tracked").alias("n_tracked")))


def late_followup_keys(msgs: DataFrame, timeout_s: float = DEFAULT_TIMEOUT_SECONDS,
                       heavy: HeavyGroups | None = None) -> DataFrame:
    """Alerted keys whose follow-up came after the deadline after all."""
    return (key_facts(msgs, timeout_s, heavy=heavy)
            .filter((F.col("status") == "alert") & (F.col("n_late") > 0))
            .select("key", "first_ts", "deadline",
                    F.col("first_late_ts"),
                    seconds_between(F.col("first_late_ts"), F.col("deadline")).alias("lateness_s"),
                    F.col("n_late")))


def revived_keys(msgs: DataFrame, timeout_s: float = DEFAULT_TIMEOUT_SECONDS,
                 heavy: HeavyGroups | None = None) -> DataFrame:
    """Complete keys that got more messages after the deadline, which never get a second verdict."""
    return (key_facts(msgs, timeout_s, heavy=heavy)
            .filter((F.col("status") == "complete") & (F.col("n_late") > 0))
            .select("key", "first_ts", "deadline", "n_late", "last_ts"))


def ranked_messages(msgs: DataFrame, heavy: HeavyGroups | None = None,
                    drop_copies: bool = False, with_second: bool = False) -> DataFrame:
    """Every message with ``n``, its 1-based position in its key by (ts, partition, offset),
    and ``first_ts``, its key's earliest time.

    ``with_second`` adds ``second_ts``, the time of the key's second message.  It decides the
    key's verdict, so a job on messages needs no further pass for that.

    ``drop_copies``: ``msgs`` may still hold copies of a record (see
    ``sources.topic.message_rows``); they are dropped inside the keyed numbering.
    """
    return ordered_rank(msgs, ["key"], ["ts", "partition_id", "record_offset"],
                        rank_col="n", first_col="first_ts", second_col="second_ts" if with_second else None,
                        heavy=heavy, drop_copies=drop_copies)


def late_messages(msgs: DataFrame, timeout_s: float = DEFAULT_TIMEOUT_SECONDS,
                  as_of: AsOf = None, heavy: HeavyGroups | None = None, drop_copies: bool = False) -> DataFrame:
    """Messages after their key's deadline, with their position and the key's verdict.

    A key with a late message has its verdict: an alert if the second message was late, too.
    """
    m = counted(msgs, as_of).select("partition_id", "record_offset", "key", "ts")
    ranked = ranked_messages(m, heavy, drop_copies, with_second=True)
    status = F.when(F.col("second_ts") > F.col("deadline"), F.lit("alert")).otherwise(F.lit("complete"))
    return (ranked.withColumn("deadline", plus_seconds(F.col("first_ts"), timeout_s))
            .filter(F.col("ts") > F.col("deadline"))
            .select("partition_id", "record_offset", "key", "ts", "deadline", "n", status.alias("status")))


def message_roles(msgs: DataFrame, timeout_s: float = DEFAULT_TIMEOUT_SECONDS,
                  heavy: HeavyGroups | None = None, drop_copies: bool = False) -> DataFrame:
    """Every message labelled first, on_time or late within its key's timeline."""
    ranked = ranked_messages(msgs.select("partition_id", "record_offset", "key", "ts"), heavy, drop_copies)
    role = (F.when(F.col("n") == 1, F.lit("first"))
            .when(F.col("ts") <= plus_seconds(F.col("first_ts"), timeout_s), F.lit("on_time"))
            .otherwise(F.lit("late")))
    return ranked.select("partition_id", "record_offset", "key", "ts", "n", role.alias("role"))


def timeout_sensitivity(msgs: DataFrame, timeouts_s: Sequence[int],
                        heavy: HeavyGroups | None = None) -> DataFrame:
    """Alerts and completions per candidate timeout, over finished input.

    One pass: each message's distance from its key's first message is compared with
    every timeout inside a single aggregation, instead of one job per timeout.
    """
    m = msgs.select("key", "ts", "partition_id", "record_offset")
    first = first_messages(m)
    rows = attach_group_facts(m, first, ["key"], heavy)
    since_first = F.unix_micros("ts") - F.unix_micros("first_ts")
    per_key = rows.groupBy("key").agg(
        *[F.count_if(since_first <= F.lit(int(t) * 1_000_000)).alias(f"d{i}")
          for i, t in enumerate(timeouts_s)])
    totals = per_key.agg(*[F.count_if(F.col(f"d{i}") == 1).alias(f"a{i}") for i in range(len(timeouts_s))],
                         F.count(F.lit(1)).alias("keys"))
    stack = ", ".join(f"{int(t)}, a{i}" for i, t in enumerate(timeouts_s))
    return totals.selectExpr(f"stack({len(timeouts_s)}, {stack}) AS (timeout_s, n_alert)", "keys").select(
        F.col("timeout_s").cast("int"), F.col("n_alert"), (F.col("keys") - F.col("n_alert")).alias("n_complete"))


def resend_masked_losses(msgs: DataFrame, timeout_s: float = DEFAULT_TIMEOUT_SECONDS,
                         heavy: HeavyGroups | None = None) -> DataFrame:
    """Complete keys whose messages by the deadline are all the same one, sent again.

    The verdict only counts messages, so a resent first message hides that the second one
    was lost.  ``msgs`` need their ``value``; values that differ in any byte are different
    messages.  Columns: key, first_ts, deadline, n_due, value.
    """
    m = msgs.select("key", "ts", "partition_id", "record_offset", "value")
    first = first_messages(m, ["key"], timeout_s, False).select("key", "first_ts", "deadline")
    due = attach_group_facts(m.select("key", "ts", "value"), first, ["key"], heavy).where("ts <= deadline")
    return (due.groupBy("key", "first_ts", "deadline")
            .agg(F.count(F.lit(1)).alias("n_due"), F.min("value").alias("value"), F.max("value").alias("_other"))
            .where("n_due > 1 AND value = _other").drop("_other"))
