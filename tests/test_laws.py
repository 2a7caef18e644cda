"""Properties that reference SQL cannot state: error bounds, idempotence, file layout, draws."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from pairwatch.operators import generate, verdicts
from pairwatch.plans import stats_jobs, table_jobs
from pairwatch.plans.io import load_messages
from tests.compare import duckdb_rows


def test_approx_distinct_keys_within_five_percent(spark, sf001):
    est = {r.day: r.n_keys_est for r in stats_jobs.approx_distinct_keys_daily(spark, sf001).collect()}
    _, exact = duckdb_rows("""
        SELECT CAST(timezone('UTC', ts) AS DATE), count(DISTINCT key) FROM (
          SELECT DISTINCT partition_id, record_offset, key, record_ts AS ts FROM topic_records
          WHERE key IS NOT NULL AND value IS NOT NULL) GROUP BY 1""", sf001)
    assert set(est) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(est[day] - n) <= 0.05 * n


def test_approx_top_keys_bounds(spark, odd):
    got = {r.key: r.n_est for r in stats_jobs.approx_top_keys(spark, odd).collect()}
    _, rows = duckdb_rows("""
        SELECT key, count(*) FROM (SELECT DISTINCT partition_id, record_offset, key FROM topic_records
        WHERE key IS NOT NULL AND value IS NOT NULL) GROUP BY key""", odd)
    counts = dict(rows)
    total = sum(counts.values())
    for k, n in counts.items():
        if n >= 0.01 * total:
            assert k in got
        if n < 0.005 * total:
            assert k not in got
    for k, n in got.items():
        assert abs(n - counts[k]) <= 0.001 * total


def test_approx_gap_quantiles_rank_bounds(spark, sf001):
    got = {r.q: r.gap_s_est for r in stats_jobs.approx_gap_quantiles(spark, sf001).collect()}
    _, rows = duckdb_rows("""
        WITH m AS (SELECT DISTINCT partition_id, record_offset, key, record_ts AS ts FROM topic_records
                   WHERE key IS NOT NULL AND value IS NOT NULL),
        r AS (SELECT key, ts, row_number() OVER (PARTITION BY key ORDER BY ts, partition_id, record_offset) n FROM m)
        SELECT (epoch_us(max(ts) FILTER (WHERE n = 2)) - epoch_us(min(ts))) / 1e6 FROM r
        GROUP BY key HAVING count(*) >= 2""", sf001)
    gaps = sorted(g for (g,) in rows)
    k = len(gaps)
    assert set(got) == {0.5, 0.9, 0.99}
    for q, est in got.items():
        lo = min(max(math.ceil((q - 0.01) * k), 1), k)
        hi = min(max(math.ceil((q + 0.01) * k), 1), k)
        assert gaps[lo - 1] - 1e-6 <= est <= gaps[hi - 1] + 1e-6


def test_export_keeps_each_key_in_one_folder(spark, odd):
    out = table_jobs.export_messages_by_key(spark, odd)
    folders = (out.withColumn("f", F.regexp_extract(F.input_file_name(), "key_group=([0-9]+)", 1))
               .groupBy("key").agg(F.countDistinct("f").alias("nf")))
    assert folders.filter("nf != 1").count() == 0
    assert out.count() == load_messages(spark, odd).count()


def test_inject_loss_laws(spark, sf001):
    msgs = load_messages(spark, sf001, with_value=True)
    a = generate.inject_loss(msgs, seed=5)
    b = generate.inject_loss(msgs, seed=5)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    firsts = msgs.groupBy("key").agg(F.min(F.struct("ts", "partition_id", "record_offset")).alias("f"))
    kept = a.select("partition_id", "record_offset")
    missing = firsts.select("f.partition_id", "f.record_offset").join(kept, ["partition_id", "record_offset"], "left_anti")
    assert missing.count() == 0
    per_key = msgs.groupBy("key").count().filter("count >= 2")
    after = a.groupBy("key").count().withColumnRenamed("count", "after")
    joined = per_key.join(after, "key")
    k = joined.count()
    lost = joined.filter("after < count").count()
    p = 1 / 3
    assert abs(lost / k - p) <= 4 * math.sqrt(p * (1 - p) / k)


def test_generated_pairs_alert_exactly_on_losses(spark):
    gen = generate.generate_pairs(spark, 2000, dt.datetime(2026, 11, 1), seed=3)
    msgs = gen.select("partition_id", "record_offset", "key", "value", F.col("record_ts").alias("ts"))
    alerts = {r.key for r in verdicts.missing_followup_alerts(msgs).collect()}
    lost = {r.key for r in gen.filter("lost").select("key").distinct().collect()}
    assert alerts == lost
    assert 0.25 < len(lost) / 2000 < 0.42
