"""Ready-to-run jobs over the processor's launch history and the topic, taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairwatch.operators import launches as L
from pairwatch.plans.io import heavy_keys, load_launches, load_message_rows, load_messages


def launch_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.launch_coverage_daily(load_messages(spark, data_dir), load_launches(spark, data_dir))


def restart_gap_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.restart_gap_records(load_messages(spark, data_dir), load_launches(spark, data_dir))


def launch_replay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.launch_replay_alerts(load_message_rows(spark, data_dir), load_launches(spark, data_dir),
                                  heavy=heavy_keys(spark, data_dir))


def overlapping_launch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.overlapping_launch_alerts(launch_replay_alerts(spark, data_dir))


def launch_straddle_false_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs, heavy = load_message_rows(spark, data_dir), heavy_keys(spark, data_dir)
    alerts = L.launch_replay_alerts(msgs, load_launches(spark, data_dir), heavy=heavy)
    return L.launch_straddle_false_alerts(alerts, msgs, heavy=heavy)
