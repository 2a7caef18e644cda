"""Ready-to-run jobs that load, export or alter the topic's records, taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairwatch.operators import generate, ingest
from pairwatch.plans.io import load_messages, load_records, table_location


def topic_ingest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic dump into the record table keyed by (topic, partition, offset); return the table.

    Loading is idempotent: running the job again over the same dump adds nothing.
    """
    path = table_location(spark, "record_table", data_dir)
    ingest.upsert_records(spark, path, load_records(spark, data_dir))
    return ingest.read_record_table(spark, path)


def export_messages_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the messages grouped by key into folders and return what was written."""
    path = table_location(spark, "messages_by_key", data_dir)
    msgs = load_messages(spark, data_dir, with_value=True)
    return ingest.export_by_key(msgs, path)


def inject_loss(spark: SparkSession, data_dir: str, probability: float = generate.DEFAULT_LOSS,
                seed: int = 42) -> DataFrame:
    """Withhold every message after the first for a seeded third of the keys."""
    return generate.inject_loss(load_messages(spark, data_dir, with_value=True), probability, seed)
