"""Ready-to-run reports on arrival times, each taking ``(spark, data_dir)``.

They read ``record_arrivals`` beside ``topic_records``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pairwatch.functions.timecols import MICROS_PER_HOUR, to_utc_micros
from pairwatch.operators import arrivals, verdicts
from pairwatch.plans.io import heavy_keys, load_message_rows, table_location, write_table
from pairwatch.session import scratch_path
from pairwatch.sources.topic import table_path
from pairwatch.streaming.sinks import KeyedLog

LATENESS_S = 4 * 3600
DELAYS_S = (0, 60, 300, 900, 3600, 10800, 14400)


def load_arrived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with the time each could first be read."""
    times = spark.read.schema("partition_id long, record_offset long, arrived_at timestamp").parquet(
        table_path(data_dir, "record_arrivals"))
    return arrivals.with_arrival(load_message_rows(spark, data_dir), times)


def stream_alert_latency(spark: SparkSession, data_dir: str, lateness_s: float = LATENESS_S) -> DataFrame:
    """How long after its deadline a stream that allows this lateness writes each alert."""
    alerts = verdicts.missing_followup_alerts(load_message_rows(spark, data_dir), heavy=heavy_keys(spark, data_dir))
    return arrivals.alert_latency(load_arrived(spark, data_dir), alerts, lateness_s)


def watermark_delay_sensitivity(spark: SparkSession, data_dir: str, delays_s: tuple[int, ...] = DELAYS_S) -> DataFrame:
    """Messages dropped and alerts falsified or missed for each watermark delay."""
    return arrivals.watermark_delay_sensitivity(load_arrived(spark, data_dir), delays_s, heavy=heavy_keys(spark, data_dir))


def hourly_verdict_corrections(spark: SparkSession, data_dir: str, until: dt.datetime | str | None = None) -> DataFrame:
    """Load the hours that are still missing, and return the corrections of all loads up to ``until``.

    ``until`` is a time in the last hour to load (default: that of the last arrival).  Each run
    takes the per-key state of the one before, so it computes only the new loads and the keys
    that they touch.  It appends their corrections, brings the published verdicts up to date, and
    changes nothing if it has nothing to load.  If messages of earlier loads have changed, all loads
    are computed anew, in tables of their own.
    """
    msgs = arrivals.with_load(load_arrived(spark, data_dir))
    if until is None:
        until_us = msgs.agg(F.max(F.unix_micros("arrived_at"))).first()[0] or 0
    else:
        until_us = to_utc_micros(until)
    hour = until_us // MICROS_PER_HOUR
    root = table_location(spark, "hourly_verdicts", data_dir)
    number, loaded, mark = _last_run(spark, root)
    if mark != _mark(msgs, loaded):
        number, loaded = number + 1, None
    corrections = f"{root}/{number}/corrections"
    if loaded is None or hour > loaded:
        state = KeyedLog(f"{root}/{number}/state", ["key"], ["load_hour"])
        new = msgs if loaded is None else msgs.where(F.col("load") > loaded)
        path = scratch_path(spark, "hourly-states")
        arrivals.hourly_states(new.drop("load"), hour, carried=state.read(spark)).write.parquet(path)
        states = spark.read.parquet(path)
        arrivals.corrections(states).write.mode("overwrite").parquet(f"{corrections}/until={hour}")
        state.write_batch(states, hour)
        write_table(arrivals.published(state.read(spark), hour), "published_verdicts", data_dir)
        # A run counts once it is listed; one that stopped earlier is repeated with the same result.
        done = spark.createDataFrame([(number, hour, _mark(msgs, hour))], _RUNS)
        done.coalesce(1).write.mode("append").parquet(f"{root}/runs")
    return spark.read.parquet(corrections).drop("until").where(F.unix_micros("load_hour") <= until_us)


_RUNS = "number long, loaded long, mark string"


def _last_run(spark: SparkSession, root: str) -> tuple[int, int | None, str | None]:
    """The number of the tables in use, their last load, and a digest of all messages loaded."""
    try:
        return max((tuple(row) for row in spark.read.schema(_RUNS).parquet(f"{root}/runs").collect()), default=(0, None, None))
    except AnalysisException:
        return 0, None, None


def _mark(msgs: DataFrame, loaded: int | None) -> str | None:
    """A digest of the messages in loads up to ``loaded``, whatever their order."""
    if loaded is None:
        return None
    row = msgs.where(F.col("load") <= loaded).agg(F.count("*"), F.bit_xor(F.xxhash64(*msgs.columns))).first()
    return f"{row[0]} {row[1]}"
