"""Ready-to-run jobs over the sender's console log (and the topic), taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairwatch.operators import sender
from pairwatch.plans.io import heavy_keys, load_messages, load_producer_log, write_table


def send_plan_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sender logs into the plan table, write it, and return it."""
    return write_table(sender.send_plans(load_producer_log(spark, data_dir)), "send_plans", data_dir)


def plan_delay_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return sender.plan_delay_validation(load_producer_log(spark, data_dir))


def planned_loss_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return sender.planned_loss_rate(sender.send_plans(load_producer_log(spark, data_dir)))


def undelivered_planned_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    plans = sender.send_plans(load_producer_log(spark, data_dir))
    return sender.undelivered_planned_keys(plans, load_messages(spark, data_dir))


def plan_alert_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    plans = sender.send_plans(load_producer_log(spark, data_dir))
    return sender.plan_alert_reconciliation(plans, load_messages(spark, data_dir),
                                            heavy=heavy_keys(spark, data_dir))


def sender_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    plans = sender.send_plans(load_producer_log(spark, data_dir))
    return sender.sender_run_summary(plans, load_messages(spark, data_dir),
                                     heavy=heavy_keys(spark, data_dir))


def planned_vs_observed_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    plans = sender.send_plans(load_producer_log(spark, data_dir))
    return sender.planned_vs_observed_gap(plans, load_messages(spark, data_dir),
                                          heavy=heavy_keys(spark, data_dir))
