"""The keyed stream table: replayed batches land once, later versions win, deletes remove.

The rows are made up for the test.
"""

from __future__ import annotations

import re

from pairwatch.streaming import sinks
from pairwatch.streaming.sinks import KeyedLog


def _table(spark, log):
    return sorted(tuple(r) for r in log.read(spark).select("key", "n").collect())


def test_replayed_batch_replaces_itself(spark, tmp_path):
    log = KeyedLog(str(tmp_path / "counts"), ["key"], [])
    assert log.read(spark) is None
    log.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], "key string, n long"), 0)
    log.write_batch(spark.createDataFrame([("a", 2)], "key string, n long"), 1)
    # The same batch delivered again after a failure, with the same content.
    log.write_batch(spark.createDataFrame([("a", 2)], "key string, n long"), 1)
    assert _table(spark, log) == [("a", 2), ("b", 1)]


def test_order_columns_and_deletes(spark, tmp_path):
    log = KeyedLog(str(tmp_path / "tracked"), ["key"], ["version"], deleted_col="deleted")
    schema = "key string, n long, version long, deleted boolean"
    log.write_batch(spark.createDataFrame([("a", 1, 1, False), ("a", 2, 2, False), ("b", 1, 1, False)], schema), 0)
    log.write_batch(spark.createDataFrame([("b", 2, 2, True), ("c", 1, 1, False)], schema), 1)
    assert _table(spark, log) == [("a", 2), ("c", 1)]


def test_reads_start_at_the_last_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "SNAPSHOT_EVERY", 3)
    log = KeyedLog(str(tmp_path / "counts"), ["key"], ["version"], deleted_col="deleted")
    schema = "key string, n long, version long, deleted boolean"
    want = {}
    for batch in range(8):
        rows = [(f"k{batch % 5}", batch, 10 - batch, batch == 6), ("all", batch, 1, False)]
        log.write_batch(spark.createDataFrame(rows, schema), batch)
        want |= {key: n for key, n, _, _ in rows}
        if batch == 6:
            del want["k1"]
        assert _table(spark, log) == sorted(want.items())
    opened = {re.search(r"counts/([^/]+(/batch=\d+)?)", file)[1] for file in log.read(spark).inputFiles()}
    assert opened == {"snapshot-2", "log-2/batch=6", "log-2/batch=7"}
    # A batch that a restarted stream delivers again changes nothing, whether the snapshot holds it or not.
    log.write_batch(spark.createDataFrame([("k0", 5, 5, False), ("all", 5, 1, False)], schema), 5)
    log.write_batch(spark.createDataFrame(rows, schema), 7)
    assert _table(spark, log) == sorted(want.items())


def test_replacing_rows_writes_only_changes(spark, tmp_path):
    log = KeyedLog(str(tmp_path / "t"), ["key"], [], "deleted")

    def rows(*values):
        return spark.createDataFrame(list(values), "key string, n long, status string")

    def written(batch):
        return sorted((r.key, r.deleted) for r in spark.read.parquet(f"{log.path}/log/batch={batch}").collect())

    first = log.replace_rows(rows(("a", 1, "alert"), ("b", 2, None), ("c", 3, "pending")))
    assert first.count() == 3
    want = [("a", 1, "alert"), ("b", 5, None), ("d", 1, "alert")]
    assert sorted(map(tuple, log.replace_rows(rows(*want)).collect())) == want
    assert written(1) == [("b", False), ("c", True), ("d", False)]
    assert sorted(map(tuple, log.replace_rows(rows(*want)).collect())) == want
    assert written(2) == []
    back = [("c", 3, "pending")]
    assert sorted(map(tuple, log.replace_rows(rows(*back)).collect())) == back
    assert log.replace_rows(rows()).count() == 0
    assert sorted(map(tuple, log.replace_rows(rows(*back)).collect())) == back
    # Over many runs the table is read from a snapshot too.
    for run in range(sinks.SNAPSHOT_EVERY):
        want = [("a", run, "alert"), ("b", 1, None)]
        assert sorted(map(tuple, log.replace_rows(rows(*want)).collect())) == want
    assert any("/snapshot-1/" in file for file in log.read(spark).inputFiles())
