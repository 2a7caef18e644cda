"""The processor's console log, rebuilt as a table.

The original processor prints one line per count update, one when it starts a
deadline for a new key, and one per alert.  The three line formats are reproduced
exactly (including the four spaces around ``=>`` and the trailing space of the
deadline line); keys are inserted verbatim.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwatch import DEFAULT_TIMEOUT_SECONDS
from pairwatch.functions.timecols import plus_seconds
from pairwatch.operators.skew import HeavyGroups
from pairwatch.operators.verdicts import ranked_messages

# The processor's console line formats: count update, deadline started, alert.
COUNT_LINE = "key: %s    =>    count: %d"
DEADLINE_LINE = "//// A scheduler is launching for the log with key: %s "
ALERT_LINE = "ALERT : %d Minutes passed for the log with key: %s and there are no successive messages."

ACTIVITY_COLUMNS = ["kind", "key", "n", "at", "line"]


def _count_line() -> Column:
    return _line("count", F.col("n"), F.col("ts"), F.format_string(COUNT_LINE, F.col("key"), F.col("n")))


def _deadline_line() -> Column:
    return _line("deadline", F.lit(1), F.col("ts"), F.format_string(DEADLINE_LINE, F.col("key")))


def _alert_line(timeout_s: float) -> Column:
    return _line("alert", F.lit(1), F.col("deadline"),
                 F.format_string(ALERT_LINE, F.lit(int(timeout_s // 60)), F.col("key")))


def _line(kind: str, n: Column, at: Column, line: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), F.col("key").alias("key"), n.cast("long").alias("n"), at.alias("at"),
                    line.alias("line"))


def _exploded(rows: DataFrame, *lines: Column) -> DataFrame:
    """The lines of each row, without those that are null."""
    return rows.select(F.explode(F.array_compact(F.array(*lines))).alias("_line")).select("_line.*")


def activity_lines(counts: DataFrame, alerts: DataFrame,
                   timeout_s: float = DEFAULT_TIMEOUT_SECONDS) -> DataFrame:
    """The console lines from a count changelog and the alerts.

    ``counts`` has one row per message (key, n, ts), ``alerts`` one row per alert
    (key, deadline).  A key's deadline line is written with its count of 1, as the
    processor starts the deadline when it first sees the key.
    """
    return (_exploded(counts, _count_line(), F.when(F.col("n") == 1, _deadline_line()))
            .unionByName(_exploded(alerts, _alert_line(timeout_s))))


def processor_activity_log(msgs: DataFrame, timeout_s: float = DEFAULT_TIMEOUT_SECONDS,
                           heavy: HeavyGroups | None = None, drop_copies: bool = False) -> DataFrame:
    """kind ('count' | 'deadline' | 'alert'), key, n, at, line — one row per console line.

    Each message gives all of its lines at once; a key's first message also gives its alert.
    """
    m = msgs.select("partition_id", "record_offset", "key", "ts")
    ranked = ranked_messages(m, heavy, drop_copies, with_second=True)
    ranked = ranked.withColumn("deadline", plus_seconds(F.col("first_ts"), timeout_s))
    first = F.col("n") == 1
    alone = F.col("second_ts").isNull() | (F.col("second_ts") > F.col("deadline"))
    return _exploded(ranked, _count_line(), F.when(first, _deadline_line()), F.when(first & alone, _alert_line(timeout_s)))
