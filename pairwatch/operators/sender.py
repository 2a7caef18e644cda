"""The sender's plan, parsed from its console log, set against what the topic shows.

A plan row is one parsed line ``Will send <1st|2nd> message of Id=<id> / State=<s>
after <d> milliseconds.``.  Shipped copies of a line (same run and line number) count
once; one trailing carriage return is removed before parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairwatch.functions import plan_lines as P
from pairwatch.functions.timecols import millis_between, utc_day
from pairwatch.operators.skew import HeavyGroups
from pairwatch.operators.verdicts import key_facts


def log_lines(log: DataFrame) -> DataFrame:
    """Each (run_id, line_no) once, with the trailing carriage return removed."""
    return (log.select("run_id", "line_no", "collected_at", "line").distinct()
            .withColumn("line", P.strip_trailing_cr(F.col("line"))))


def send_plans(log: DataFrame) -> DataFrame:
    """One row per plan line: run_id, line_no, ordinal, id, state, delay_ms, collected_at."""
    line = F.col("line")
    return (log_lines(log).filter(P.is_plan_line(line))
            .select("run_id", "line_no",
                    P.plan_ordinal(line).cast("int").alias("ordinal"),
                    P.plan_id(line).alias("id"),
                    P.plan_state(line).alias("state"),
                    P.plan_delay_ms(line).alias("delay_ms"),
                    "collected_at"))


def plan_delay_validation(log: DataFrame) -> DataFrame:
    """Broken plan lines ('unparsed') and plan delays outside [0, 120000) ms ('delay_range')."""
    line = F.col("line")
    delay = P.plan_delay_ms(line)
    reason = (F.when(~P.is_plan_line(line), F.lit("unparsed"))
              .when((delay < 0) | (delay >= P.MAX_DELAY_MS), F.lit("delay_range")))
    return (log_lines(log).filter(line.startswith(P.PLAN_PREFIX))
            .select("run_id", "line_no", reason.alias("reason"), "line")
            .filter(F.col("reason").isNotNull()))


def planned_loss_rate(plans: DataFrame) -> DataFrame:
    """Per UTC day of collection: planned ids, those meant to be lost, and their share."""
    firsts = (plans.filter(F.col("ordinal") == 1)
              .groupBy("run_id", "id")
              .agg(F.min_by(F.struct("state", "collected_at"), F.col("line_no")).alias("_first")))
    return (firsts.groupBy(utc_day(F.col("_first.collected_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_ids"),
                 F.count_if(F.col("_first.state") == P.LOST_STATE).alias("n_lost"))
            .withColumn("loss_rate", F.col("n_lost") / F.col("n_ids")))


def planned_ids_per_run(plans: DataFrame) -> DataFrame:
    """Per (run_id, id): the state of its first plan row, the plan row count and intended loss."""
    return (plans.groupBy("run_id", "id")
            .agg(F.min_by("state", "line_no").alias("state"),
                 F.count(F.lit(1)).alias("n_plan_rows"),
                 F.max((F.col("state") == P.LOST_STATE).cast("int")).cast("boolean").alias("lost")))


def undelivered_planned_keys(plans: DataFrame, msgs: DataFrame) -> DataFrame:
    """Planned (id, run_id) pairs whose id never appears, byte for byte, as a message key."""
    keys = msgs.select(F.col("key").alias("id")).distinct()
    return (planned_ids_per_run(plans).join(keys, "id", "left_anti")
            .select("id", "run_id", "state", "n_plan_rows"))


def plan_alert_reconciliation(plans: DataFrame, msgs: DataFrame,
                              heavy: HeavyGroups | None = None) -> DataFrame:
    """Each planned id's intended fate against its observed verdict."""
    planned = (plans.groupBy("id")
               .agg(F.max((F.col("state") == P.LOST_STATE).cast("int")).alias("_lost"))
               .select("id", F.when(F.col("_lost") == 1, F.lit("lost")).otherwise(F.lit("paired")).alias("planned")))
    verdicts = key_facts(msgs, heavy=heavy).select(F.col("key").alias("id"), F.col("status").alias("observed"))
    joined = planned.join(verdicts, "id", "left").withColumn(
        "observed", F.coalesce(F.col("observed"), F.lit("missing")))
    outcome = (F.when(F.col("observed") == "missing", F.lit("never_seen"))
               .when((F.col("planned") == "lost") & (F.col("observed") == "alert"), F.lit("expected"))
               .when((F.col("planned") == "paired") & (F.col("observed") == "complete"), F.lit("expected"))
               .when(F.col("planned") == "paired", F.lit("false_alert"))
               .otherwise(F.lit("unexpected_pair")))
    return joined.select("id", "planned", "observed", outcome.alias("outcome"))


def sender_run_summary(plans: DataFrame, msgs: DataFrame,
                       heavy: HeavyGroups | None = None) -> DataFrame:
    """Per sender run: ids planned, losses intended, and the verdicts its ids got."""
    ids = planned_ids_per_run(plans)
    verdicts = key_facts(msgs, heavy=heavy).select(F.col("key").alias("id"), "status")
    return (ids.join(verdicts, "id", "left").groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("n_ids"),
                 F.count_if("lost").alias("n_planned_lost"),
                 F.count_if(F.col("status") == "alert").alias("n_alert"),
                 F.count_if(F.col("status") == "complete").alias("n_complete"),
                 F.count_if(F.col("status").isNull()).alias("n_missing")))


def planned_vs_observed_gap(plans: DataFrame, msgs: DataFrame,
                            heavy: HeavyGroups | None = None) -> DataFrame:
    """Per paired id: planned gap (whole ms of the 2nd-message delay) against the topic's gap."""
    planned = (plans.filter(F.col("ordinal") == 2).groupBy("id")
               .agg(F.min_by("delay_ms", F.struct("run_id", "line_no")).alias("_delay"))
               .select("id", F.floor("_delay").cast("long").alias("planned_gap_ms")))
    observed = (key_facts(msgs, heavy=heavy).filter(F.col("second_ts").isNotNull())
                .select(F.col("key").alias("id"),
                        millis_between(F.col("second_ts"), F.col("first_ts")).alias("observed_gap_ms")))
    return (planned.join(observed, "id")
            .withColumn("diff_ms", F.col("observed_gap_ms") - F.col("planned_gap_ms")))
