"""Ready-to-run statistics and day-by-day jobs over ``topic_records``, taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwatch.operators import approx, gaps, incremental
from pairwatch.plans.io import heavy_keys, load_messages, table_location


def approx_distinct_keys_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_keys_daily(load_messages(spark, data_dir))


def approx_top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_keys(load_messages(spark, data_dir))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return gaps.approx_gap_quantiles(load_messages(spark, data_dir), heavy=heavy_keys(spark, data_dir))


def followup_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return gaps.followup_gap_histogram(load_messages(spark, data_dir), heavy=heavy_keys(spark, data_dir))


def suggested_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    return gaps.suggested_timeout(load_messages(spark, data_dir), heavy=heavy_keys(spark, data_dir))


def incremental_count_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new and late messages into the per-key count table, day by day."""
    root = table_location(spark, "incremental_counts", data_dir)
    state, _ = incremental.run_daily(spark, load_messages(spark, data_dir), root, incremental.count_step)
    return state.select("key", F.col("n").cast("long").alias("n"))


def incremental_key_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each day into the per-key verdict state; return the verdict table after the last day."""
    root = table_location(spark, "incremental_verdicts", data_dir)
    step = incremental.verdict_step(heavy=heavy_keys(spark, data_dir))
    state, last_day = incremental.run_daily(spark, load_messages(spark, data_dir), root, step)
    return incremental.verdicts_at(state, incremental.end_of_day(last_day))
