"""Starting the verdict stream from history, so that a new job replays nothing.

Messages that arrived up to a cutover are history.  A batch job decides the keys whose
deadlines lie so far back that no message can change them any more, and writes their
alerts.  The stream takes over all other keys with the times of their first two messages, which
is all that an alert depends on, and remembers the decided ones, so that their later messages start no new timeline.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairwatch import DEFAULT_TIMEOUT_SECONDS
from pairwatch.functions.timecols import ts_literal
from pairwatch.operators.skew import HeavyGroups
from pairwatch.operators.verdicts import key_facts
from pairwatch.streaming.sinks import KeyedLog


def state_of(history: DataFrame, settled_until: dt.datetime | str, timeout_s: float = DEFAULT_TIMEOUT_SECONDS,
             heavy: HeavyGroups | None = None) -> DataFrame:
    """One row per key of ``history``: what the verdict processor would hold of it.

    Keys with deadlines up to ``settled_until``, the cutover minus the allowed lateness, are
    decided.  The others carry ``held_ts_us``, one time or two.  Store the result before a
    stream uses it.
    """
    settled = F.col("deadline") <= ts_literal(settled_until)
    facts = key_facts(history, timeout_s, heavy=heavy)
    first, second = F.unix_micros("first_ts"), F.unix_micros("second_ts")
    none = F.array().cast("array<long>")
    return facts.select(
        "key", F.when(settled, first).alias("first_us"), F.when(settled, second).alias("second_us"),
        F.when(settled, F.unix_micros("deadline")).alias("deadline_us"),
        F.when(settled, F.col("n_total")).otherwise(0).alias("n_final"), F.when(settled, F.col("n_due")).otherwise(0).alias("n_due"),
        F.col("n_total").alias("n_seen"), first.alias("min_seen_us"), F.when(settled, F.col("status")).alias("status"),
        first.alias("born_us"), F.when(settled, none).otherwise(F.array_compact(F.array(first, second))).alias("held_ts_us"))


def write_settled_alerts(state: DataFrame, table: str) -> None:
    """Begin the alert table with the alerts that history settles; repeating it changes nothing."""
    alerts = state.where("status = 'alert'").select(
        "key", F.timestamp_micros("first_us").alias("first_ts"), F.timestamp_micros("deadline_us").alias("deadline"),
        F.lit("history").alias("source"))
    KeyedLog(table, ["key"], []).write_batch(alerts, -1)
