"""The message topic: fixed-schema readers, the record table and the message view.

A topic record is identified by ``(partition_id, record_offset)`` within its topic.
Dumps of a topic may hold the same record more than once (a chunk loaded twice);
those rows are identical copies, so every job first reduces them to one row per
identity.  ``messages`` further drops records with a null key or value, which the
counting processor never sees, and names the record time ``ts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_NAME = "timed-messages"

TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

RECORD_COLUMNS = [f.name for f in TOPIC_RECORD_SCHEMA.fields]
RECORD_ID = ["partition_id", "record_offset"]
MESSAGE_COLUMNS = ["partition_id", "record_offset", "key", "value", "ts"]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of one-file-per-table Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_topic_records(spark: SparkSession, path: str, fmt: str = "parquet",
                       options: dict[str, str] | None = None) -> DataFrame:
    """Read a topic dump with the fixed record schema (no inference)."""
    reader = spark.read.schema(TOPIC_RECORD_SCHEMA).format(fmt)
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def kafka_to_records(df: DataFrame) -> DataFrame:
    """Map the Kafka source's columns onto the record schema, decoding key and value as UTF-8."""
    return df.select(
        F.col("partition").cast("int").alias("partition_id"),
        F.col("offset").cast("long").alias("record_offset"),
        F.col("timestamp").alias("record_ts"),
        F.col("timestampType").cast("int").alias("timestamp_type"),
        F.col("topic"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def read_messages(spark: SparkSession, fmt: str, options: dict[str, str],
                  path: str | None = None) -> DataFrame:
    """Read topic records from Kafka (``fmt="kafka"``) or from files, as a batch.

    For Kafka, ``options`` carries ``kafka.bootstrap.servers`` and ``subscribe``; the
    whole retained log is read (``startingOffsets=earliest``) unless overridden.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", **options}
        return kafka_to_records(spark.read.format("kafka").options(**opts).load())
    return read_topic_records(spark, path, fmt, options)


def distinct_records(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per record identity, with ``columns`` (default: all record columns).

    Rows sharing an identity are identical copies, so a ``distinct`` over the wanted
    columns keeps exactly one row per record.  It compiles to a hash aggregate on the
    projected columns (no sort, no string aggregation buffers), copies collapse
    map-side before the shuffle, and columns a report does not need never reach it.
    """
    return records.select(*(columns or RECORD_COLUMNS)).distinct()


def messages(records: DataFrame, with_value: bool = False) -> DataFrame:
    """Records with a non-null key and value, each record once, with ``ts = record_ts``.

    Keys are compared byte for byte; case, white space and Unicode are kept as sent.
    The null filter sits under the de-duplication so it is pushed into the scan; the
    value itself is carried only when ``with_value`` is set.
    """
    cols = ["partition_id", "record_offset", "key"] + (["value"] if with_value else [])
    return (records
            .filter(F.col("key").isNotNull() & F.col("value").isNotNull())
            .select(*cols, F.col("record_ts").alias("ts"))
            .distinct())


def message_rows(records: DataFrame, with_value: bool = False) -> DataFrame:
    """``messages`` without dropping copies of a record, for operators that drop them
    inside a shuffle they already make (``ranked_messages(..., drop_copies=True)``)."""
    cols = ["partition_id", "record_offset", "key"] + (["value"] if with_value else [])
    return (records
            .filter(F.col("key").isNotNull() & F.col("value").isNotNull())
            .select(*cols, F.col("record_ts").alias("ts")))


def message_order() -> list[Column]:
    """The order of a key's messages: by time, then partition, then offset."""
    return [F.col("ts"), F.col("partition_id"), F.col("record_offset")]


def write_records(df: DataFrame, path: str, fmt: str = "parquet",
                  options: dict[str, str] | None = None, mode: str = "overwrite") -> None:
    """Write records to files, or to Kafka with ``fmt="kafka"`` (``options`` names the topic)."""
    if fmt == "kafka":
        (df.select(F.col("key").cast("binary").alias("key"),
                   F.col("value").cast("binary").alias("value"))
         .write.format("kafka").options(**(options or {})).save())
        return
    writer = df.write.mode(mode).format(fmt)
    if options:
        writer = writer.options(**options)
    writer.save(path)
