"""Loading the input tables from a data folder and writing result tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwatch.operators.skew import HeavyGroups, detect_heavy_groups
from pairwatch.session import apply_conf, output_dir
from pairwatch.sources.logs import read_launches, read_producer_log
from pairwatch.sources.topic import message_rows, messages, read_topic_records, table_path


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw topic dump, all rows, with the fixed record schema."""
    apply_conf(spark)
    return read_topic_records(spark, table_path(data_dir, "topic_records"))


def load_messages(spark: SparkSession, data_dir: str, with_value: bool = False) -> DataFrame:
    """Messages: each record once, non-null key and value, ``ts = record_ts``."""
    return messages(load_records(spark, data_dir), with_value=with_value)


def load_message_rows(spark: SparkSession, data_dir: str, with_value: bool = False) -> DataFrame:
    """Messages with copies of a record still in, for jobs that drop them themselves."""
    return message_rows(load_records(spark, data_dir), with_value=with_value)


def heavy_keys(spark: SparkSession, data_dir: str) -> HeavyGroups:
    """Keys too big for one task, counted on the raw key column (a cheap, map-side combined scan).

    Copies and null values are counted too; that can only flag extra keys as heavy,
    which changes the plan, never the result.
    """
    records = load_records(spark, data_dir)
    return detect_heavy_groups(records.select("key").filter(F.col("key").isNotNull()), ["key"])


def load_producer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_conf(spark)
    return read_producer_log(spark, table_path(data_dir, "producer_log"))


def load_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_conf(spark)
    return read_launches(spark, table_path(data_dir, "processor_launches"))


def table_location(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where a job keeps its table ``name`` for the input in ``data_dir``; inputs never share one."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_dir(spark)}/{name}/{tag}"


def write_table(df: DataFrame, name: str, data_dir: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace table ``name`` of the input in ``data_dir`` with ``df`` and return the table read back.

    Reading back cuts the lineage: callers see exactly what was written.
    """
    spark = df.sparkSession
    path = table_location(spark, name, data_dir)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
