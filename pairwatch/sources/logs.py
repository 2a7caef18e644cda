"""The sender's shipped console log and the processor's launch history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRODUCER_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("host", T.StringType()),
    T.StructField("line", T.StringType()),
])

LAUNCH_SCHEMA = T.StructType([
    T.StructField("launch_id", T.LongType()),
    T.StructField("application_id", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("stopped_at", T.TimestampType()),
])


def read_producer_log(spark: SparkSession, path: str) -> DataFrame:
    """Sender console lines, one row per (run_id, line_no); shipped copies are repeated rows."""
    return spark.read.schema(PRODUCER_LOG_SCHEMA).parquet(path)


def read_launches(spark: SparkSession, path: str) -> DataFrame:
    """One row per start of the alerting processor; ``stopped_at`` is null when unknown."""
    return spark.read.schema(LAUNCH_SCHEMA).parquet(path)
