"""The streaming verdict rule: per-key deadlines on event time, kept in tables.

Each micro-batch joins its messages, and those still held, to the keys decided so far.  Messages
that the watermark had passed before it are dropped as too late, and copies of a record by comparing
them with the held ones, so the stream needs no state store.  A message is *final* once the
watermark has passed it: no earlier one of its key can still arrive.  When the watermark passes a
key's deadline, all messages that count are final, and the verdict is decided by comparing times,
so a follow-up that arrived late cannot hide an alert.  A key gets one verdict; later messages are
reported as late but change nothing.
Everything comes out as typed events:

- ``alert`` / ``complete``: the verdict, once, at the deadline, with the number of the key's final messages;
- ``late``: each message after its key's deadline, with its position and the verdict;
- ``track``: the key's row in the processor's tracking table changed (upsert or delete);
- ``held``: the state's messages that are not final or belong to an undecided key;
- ``settled``: that number of an earlier decided key changed.  These and the verdicts are the state's decided keys.

A micro-batch writes its events into a folder of its own and reads only those of earlier ones.  So
a batch that is repeated after a failure replaces itself, and nothing is lost or written twice.
After every ``SNAPSHOT_EVERY`` batches the decided keys are gathered, so that a batch opens few folders.

By default a decided key is remembered for ever, as the original processor did: its next message is
late, never the start of a new timeline.  With a retention, a decided key is forgotten once the
watermark passes its deadline plus the retention, and a message later than that starts a new timeline
with its own deadline and verdict, wherever micro-batches begin and end.

A new job can start from state computed over history (see ``bootstrap``) instead of
reading all of it again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pairwatch.streaming.clock import Clock, on_time
from pairwatch.streaming.sinks import BatchTable
from pairwatch.streaming.source import earliest_of_each_key

EVENT_SCHEMA = (
    "kind string, key string, partition_id int, record_offset long, ts_us long, first_us long, "
    "second_us long, deadline_us long, n long, n_due long, n_total long, status string, "
    "deleted boolean, version long, born_us long"
)

_FIELDS = dict(field.split() for field in EVENT_SCHEMA.split(", "))
_MESSAGE = ("key", "ts_us", "partition_id", "record_offset")
_SETTLED = ("key", "deadline_us", "n_due", "n")


def _events(rows: DataFrame, *events: tuple[str, dict[str, str]]) -> DataFrame:
    """A row for each event whose condition holds, for each of the rows.

    Only the numbers of these events are exploded; the fields are then filled in for what is left."""
    numbers = ", ".join(f"IF({when}, {number}, NULL)" for number, (when, _) in enumerate(events))
    found = rows.selectExpr("*", f"explode(array({numbers})) AS _event").where("_event IS NOT NULL")

    def filled(name: str) -> str:
        uses = defaultdict(list)
        for number, (_, values) in enumerate(events):
            uses[values.get(name, "NULL")].append(str(number))
        if len(uses) == 1:
            return next(iter(uses))
        return f"CASE {' '.join(f'WHEN _event IN ({', '.join(of)}) THEN {value}' for value, of in uses.items() if value != 'NULL')} END"

    return found.selectExpr(*[f"CAST({filled(name)} AS {type_}) AS {name}" for name, type_ in _FIELDS.items()])


def _event(when: str, kind: str, **fields: str) -> tuple[str, dict[str, str]]:
    """An event with the given fields for rows where ``when`` holds, all as SQL."""
    return when, {"kind": kind, "key": "key", **fields}


def _spells(msgs: DataFrame, length_us: int) -> DataFrame:
    """Number each key's timelines: one takes the messages up to ``length_us`` after its first, the next one begins another.

    Where a timeline begins depends on the one before, so each task goes through its keys' messages in order."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, begun, spell = None, 0, 0
        for batch in batches:
            spells = []
            for key, ts in zip(batch["key"].cast(pa.binary()).to_pylist(), batch["ts_us"].to_pylist()):
                if key != current:
                    current, begun, spell = key, ts, 0
                elif ts > begun + length_us:
                    begun, spell = ts, spell + 1
                spells.append(spell)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spells, pa.int64())], names=[*batch.schema.names, "spell"])

    schema = StructType([*msgs.schema, StructField("spell", LongType())])
    return msgs.repartition("key").sortWithinPartitions("key", "ts_us").mapInArrow(number, schema)


@dataclass(frozen=True)
class Timeline:
    """The verdict rule with its parameters, and the folder of its events.

    ``ignore_key``: its messages only advance the watermark.  ``only_alerts``: write no events but
    alerts and the state.  ``from_history``: the state begins with ``start_from``."""

    sink: str
    lateness: str
    timeout_us: int
    ignore_key: str | None = None
    retention_us: int | None = None
    only_alerts: bool = False
    from_history: bool = False

    @property
    def table(self) -> BatchTable:
        return BatchTable(self.sink, EVENT_SCHEMA, _SETTLED, self._merged, "kind IN ('settled', 'alert', 'complete')", -1 if self.from_history else 0)

    @cached_property
    def clock(self) -> Clock:
        return Clock(self.sink, self.lateness)

    def events(self, spark: SparkSession, batch_id: int, kind: str, part: str = "") -> DataFrame:
        """The events of one kind that a micro-batch gave."""
        return self.table.rows(spark, range(batch_id, batch_id + 1), part).where(F.col("kind") == kind)

    def _merged(self, rows: DataFrame) -> DataFrame:
        """One row for each decided key: its last deadline and its counts."""
        if self.retention_us is None:
            return rows.groupBy("key").agg(*[F.max(name).alias(name) for name in _SETTLED[1:]])
        # A key can have several timelines; the last one counts.
        last = rows.groupBy("key").agg(F.max(F.struct("deadline_us", "n", "n_due")).alias("last"))
        return last.select("key", "last.deadline_us", "last.n_due", "last.n")

    def start_from(self, history: DataFrame) -> None:
        """Take over the keys of ``bootstrap.state_of`` before the first micro-batch."""
        # A settled key holds no times, so it stays one row.
        keys = history.selectExpr("*", "posexplode_outer(held_ts_us) AS (pos, ts_us)")
        self._write(_events(
            keys, _event("status IS NOT NULL", "'settled'", deadline_us="deadline_us", n_due="n_due", n="n_final"),
            _event("pos IS NOT NULL", "'held'", ts_us="ts_us", partition_id="-1", record_offset="pos")), -1, 0)

    def _write(self, events: DataFrame, batch_id: int, part: int) -> None:
        self.table.write(events, batch_id, f"/part={part}", ["kind"])

    def take(self, msgs: DataFrame, batch_id: int) -> None:
        """Write the events of one micro-batch of ``msgs`` (key, ts_us, partition_id, record_offset)."""
        spark = msgs.sparkSession
        reading = self.clock.advance(msgs, batch_id)
        watermark = reading.now
        settled = self.table.before(spark, batch_id)
        if self.retention_us is not None and reading.before is not None:
            settled = settled.where(F.col("deadline_us") + self.retention_us >= reading.before)
        msgs = on_time(msgs, reading).select(*_MESSAGE, F.lit(False).alias("waited"))
        if batch_id > self.table.first:
            msgs = msgs.unionByName(self.events(spark, batch_id - 1, "held").select(*_MESSAGE, F.lit(True).alias("waited")))
        if self.only_alerts:
            msgs = earliest_of_each_key(msgs)
        events = self._place(msgs, settled, watermark, batch_id)
        if self.retention_us is not None and watermark is not None:
            events = events.unionByName(self._forgotten(settled, watermark, batch_id))
        self._write(events, batch_id, 0)
        if self.retention_us is not None:
            # Messages after a timeline that the watermark has left behind start others.
            rest = self.events(spark, batch_id, "rest", "/part=0").select(*_MESSAGE, F.lit(True).alias("waited"))
            if any("/kind=rest/" in file for file in rest.inputFiles()):
                self._write(self._place(_spells(rest, self.timeout_us + self.retention_us), settled.limit(0), watermark, batch_id), batch_id, 1)

    def _forgotten(self, settled: DataFrame, watermark: int, batch_id: int) -> DataFrame:
        """Deletes from the tracking table for keys whose retention passed with this micro-batch."""
        return _events(settled.where(F.col("deadline_us") + self.retention_us < watermark), _event(
            "true", "'track'", deleted="true", version=f"{batch_id}", born_us=f"deadline_us - {self.timeout_us}"))

    def _place(self, msgs: DataFrame, settled: DataFrame, watermark: int | None, batch_id: int) -> DataFrame:
        """The events of messages, given the decided keys."""
        now = f"{watermark if watermark is not None else -(1 << 62)}L"

        def kept(end: str) -> str:
            return "true" if self.retention_us is None else f"ts_us <= {end} + {self.retention_us}"

        # Two windows over one sort: positions first, then the counts that depend on them.  Copies of a record share a
        # position and aren't counted.
        keys = "key, old, spell" if "spell" in msgs.columns else "key, old"
        timeline = f"(PARTITION BY {keys})"
        order = f"PARTITION BY {keys} ORDER BY ts_us, partition_id, record_offset"
        whole = f"({order} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        record = "struct(ts_us, partition_id, record_offset)"
        known = settled.selectExpr("key", "deadline_us AS _deadline", "n_due AS _due", "n AS _n")
        rows = (msgs.join(known, "key", "left")
                .selectExpr("*", f"_deadline IS NOT NULL AND {kept('_deadline')} AS old")
                .selectExpr("*", "IF(old, _n, 0) AS before", f"dense_rank() OVER ({order}) AS rank",
                            f"NOT (lag({record}) OVER ({order}) <=> {record}) AS _new",
                            f"IF(old, _deadline, min(ts_us) OVER {whole} + {self.timeout_us}) AS deadline_us")
                .selectExpr("*", f"old OR deadline_us < {now} AS decided")
                .selectExpr("*", f"decided AND ts_us < {now} AS final")
                .selectExpr("*", f"min(IF(rank = 2, ts_us, NULL)) OVER {timeline} AS second_us",
                            f"IF(old, _due, count_if(_new AND ts_us <= deadline_us) OVER {timeline}) AS n_due",
                            f"before + count_if(_new AND final AND {kept('deadline_us')}) OVER {timeline} AS n_final",
                            f"before + count_if(_new AND {kept('deadline_us')}) OVER {timeline} AS n_total",
                            f"_deadline IS NOT NULL OR bool_or(waited) OVER {timeline} AS tracked")
                .where("_new"))
        first_us = f"deadline_us - {self.timeout_us}"
        verdict = "IF(n_due = 1, 'alert', 'complete')"
        message = {name: name for name in _MESSAGE[1:]}
        events = [
            _event("NOT final", "'held'", deadline_us="deadline_us", first_us=first_us, **message),
            _event("rank = 1 AND final AND " + ("(old OR n_due > 1)" if self.only_alerts else "old"), "'settled'",
                   deadline_us="deadline_us", n_due="n_due", n="n_final"),
            _event("rank = 1 AND decided AND NOT old" + " AND n_due = 1" * self.only_alerts, verdict, first_us=first_us,
                   second_us="IF(n_due > 1, second_us, NULL)", deadline_us="deadline_us", n_due="n_due", n="n_final")]
        if not self.only_alerts:
            gone = "decided AND n_due > 1 AND n_total = n_due"
            # A key that comes and goes within a micro-batch was never in the tracking table.
            changed = f"rank = 1 AND (tracked OR NOT ({gone}))"
            if self.retention_us is not None:
                gone += f" OR decided AND deadline_us + {self.retention_us} < {now}"
                changed = "rank = 1"
            events += [
                _event(f"final AND {kept('deadline_us')} AND ts_us > deadline_us", "'late'", deadline_us="deadline_us", status=verdict,
                       n="before + rank", **message),
                _event(changed, "'track'", n_total="n_total", status=f"IF(decided, {verdict}, 'pending')", deleted=gone,
                       first_us=first_us, version=f"{batch_id}", born_us=first_us)]
        if self.retention_us is not None:
            events.append(_event(f"final AND NOT ({kept('deadline_us')})", "'rest'", **message))
        found = _events(rows, *events)
        return found if self.ignore_key is None else found.where((F.col("kind") == "held") | (F.col("key") != self.ignore_key))
