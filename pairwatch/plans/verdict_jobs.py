"""Ready-to-run verdict and count jobs over a folder holding ``topic_records``.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; the jobs whose result is
a maintained table also write it under the output folder (see ``session.output_dir``).
The timeout is five minutes and the input is treated as finished unless stated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwatch.functions.timecols import to_utc_micros, utc_day, utc_hour
from pairwatch.operators import activity, counts, verdicts
from pairwatch.plans.io import heavy_keys, load_message_rows, load_messages, table_location, write_table
from pairwatch.streaming.sinks import KeyedLog


def _as_of_label(as_of: dt.datetime | str | None) -> str:
    return "final" if as_of is None else str(to_utc_micros(as_of))


def key_verdict_batch(spark: SparkSession, data_dir: str,
                      as_of: dt.datetime | str | None = None) -> DataFrame:
    """Write the per-key verdict table for ``as_of`` (replacing an earlier one) and return it."""
    table = verdicts.key_verdicts(load_message_rows(spark, data_dir), as_of=as_of,
                                  heavy=heavy_keys(spark, data_dir))
    return write_table(table, f"key_verdicts/as_of={_as_of_label(as_of)}", data_dir)


def missing_followup_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert query over finished input; writes the alert table."""
    return write_table(verdicts.missing_followup_alerts(
        load_message_rows(spark, data_dir), heavy=heavy_keys(spark, data_dir)), "alerts", data_dir)


def completed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.completed_keys(load_message_rows(spark, data_dir), heavy=heavy_keys(spark, data_dir))


def last_first_sighting(msgs: DataFrame) -> dt.datetime:
    """The latest time at which a key was first seen: an evaluation time that leaves keys pending."""
    return msgs.groupBy("key").agg(F.min("ts").alias("f")).agg(F.max("f")).first()[0]


def pending_deadlines(spark: SparkSession, data_dir: str,
                      as_of: dt.datetime | str | None = None) -> DataFrame:
    """Keys awaiting their verdict at ``as_of`` (default: when the last new key appeared)."""
    msgs = load_message_rows(spark, data_dir)
    if as_of is None:
        as_of = last_first_sighting(msgs)
    return verdicts.pending_deadlines(msgs, as_of, heavy=heavy_keys(spark, data_dir))


def tracked_counts(spark: SparkSession, data_dir: str,
                   as_of: dt.datetime | str | None = None) -> DataFrame:
    """Bring the tracking table, which is keyed by key, to its state at ``as_of`` and return it."""
    table = verdicts.tracked_counts(load_message_rows(spark, data_dir), as_of=as_of,
                                    heavy=heavy_keys(spark, data_dir))
    return KeyedLog(table_location(spark, "tracked_counts", data_dir), ["key"], [], "deleted").replace_rows(table)


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.late_messages(load_message_rows(spark, data_dir), heavy=heavy_keys(spark, data_dir),
                                  drop_copies=True)


def verdict_summary(spark: SparkSession, data_dir: str,
                    as_of: dt.datetime | str | None = None) -> DataFrame:
    return verdicts.verdict_summary(load_message_rows(spark, data_dir), as_of=as_of,
                                    heavy=heavy_keys(spark, data_dir))


def late_followup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.late_followup_keys(load_message_rows(spark, data_dir), heavy=heavy_keys(spark, data_dir))


def resend_masked_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys judged complete only because one message was sent repeatedly."""
    return verdicts.resend_masked_losses(load_messages(spark, data_dir, with_value=True), heavy=heavy_keys(spark, data_dir))


def revived_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.revived_keys(load_message_rows(spark, data_dir), heavy=heavy_keys(spark, data_dir))


def message_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.message_roles(load_message_rows(spark, data_dir), heavy=heavy_keys(spark, data_dir),
                                  drop_copies=True)


def daily_verdict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of a key's first message: keys, their messages, alerts, completions and alert rate.

    A daily health report over finished input; each key counts on the day it first appeared.
    """
    facts = verdicts.key_facts(load_message_rows(spark, data_dir), heavy=heavy_keys(spark, data_dir))
    return (facts.groupBy(utc_day(F.col("first_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_keys"), F.sum("n_total").alias("n_messages"),
                 F.count_if(F.col("status") == "alert").alias("n_alerts"),
                 F.count_if(F.col("status") == "complete").alias("n_complete"))
            .withColumn("alert_rate", F.col("n_alerts") / F.col("n_keys")))


def alerts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decided keys and alerts per UTC hour of the deadline."""
    facts = verdicts.key_facts(load_message_rows(spark, data_dir), heavy=heavy_keys(spark, data_dir))
    return (facts.groupBy(utc_hour(F.col("deadline")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_decided"),
                 F.count_if(F.col("status") == "alert").alias("n_alerts"))
            .withColumn("alert_rate", F.col("n_alerts") / F.col("n_decided")))


def alerts_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and alerts per topic partition, a key belonging to its first message's partition."""
    facts = verdicts.key_facts(load_message_rows(spark, data_dir), heavy=heavy_keys(spark, data_dir),
                               with_first_record=True)
    return (facts.groupBy(F.col("first_partition").alias("partition_id"))
            .agg(F.count(F.lit(1)).alias("n_keys"),
                 F.count_if(F.col("status") == "alert").alias("n_alerts")))


def timeout_sensitivity(spark: SparkSession, data_dir: str,
                        timeouts_s: tuple[int, ...] = tuple(range(60, 601, 60))) -> DataFrame:
    """Alerts and completions for each candidate timeout (60 s to 600 s)."""
    return verdicts.timeout_sensitivity(load_messages(spark, data_dir), timeouts_s,
                                        heavy=heavy_keys(spark, data_dir))


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_by_key(load_messages(spark, data_dir))


def first_seen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.first_seen_keys(load_messages(spark, data_dir))


def count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_changelog(load_message_rows(spark, data_dir), heavy=heavy_keys(spark, data_dir),
                                  drop_copies=True)


def heavy_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys holding at least one percent of all messages, with exact counts and shares."""
    return counts.heavy_key_report(load_messages(spark, data_dir))


def message_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.message_count_histogram(load_messages(spark, data_dir))


def top_keys_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.top_keys_by_count(load_messages(spark, data_dir))


def processor_activity_log(spark: SparkSession, data_dir: str, show: bool = False) -> DataFrame:
    """The processor's console lines as a table (written), optionally also shown on the console."""
    log = activity.processor_activity_log(load_message_rows(spark, data_dir), heavy=heavy_keys(spark, data_dir),
                                          drop_copies=True)
    table = write_table(log, "processor_activity_log", data_dir)
    if show:
        table.orderBy("at", "kind", "key").show(truncate=False)
    return table
