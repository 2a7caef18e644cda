"""Keyed tables maintained from a stream or by repeated batch runs.

A keyed table is a snapshot plus a log of row versions: each micro-batch writes its upserts
and deletes into its own ``batch=<id>`` folder, replacing that folder if the batch is
replayed after a failure, so a batch lands exactly once.  The current table is the latest
version of each key that is not a delete, computed with one aggregation (``max_by``), which
combines map-side so even a hot key costs one row per task.

After every ``SNAPSHOT_EVERY`` batches the current table is written as a new snapshot and the
log goes on in a folder of its own.  A read opens the last snapshot and the batches since, so
it costs the same however long the table has been kept.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


#: Batches after which a new snapshot is written.
SNAPSHOT_EVERY = 20

_SNAPSHOTS = "number long, last_batch long"


class KeyedLog:
    """A table keyed by ``key_cols`` whose rows are versioned by ``order_cols``."""

    def __init__(self, path: str, key_cols: Sequence[str], order_cols: Sequence[str],
                 deleted_col: str | None = None):
        self.path = path.rstrip("/")
        self.key_cols = list(key_cols)
        self.order_cols = list(order_cols)
        self.deleted_col = deleted_col

    def _latest(self, spark: SparkSession) -> tuple[int, int | None]:
        """The number of the last snapshot (0: none yet) and the last batch that it holds."""
        try:
            rows = spark.read.schema(_SNAPSHOTS).parquet(f"{self.path}/snapshots").collect()
        except AnalysisException:
            return 0, None
        return max((tuple(row) for row in rows), default=(0, None))

    def _log(self, number: int) -> str:
        """Where the batches after a snapshot lie."""
        return f"{self.path}/log" + (f"-{number}" if number else "")

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Add one micro-batch of row versions; a batch that is already there is replaced or left out."""
        number, held = self._latest(df.sparkSession)
        if held is None or batch_id > held:
            df.write.mode("overwrite").parquet(f"{self._log(number)}/batch={batch_id}")
            if (batch_id + 1) % SNAPSHOT_EVERY == 0:
                self.compact(df.sparkSession, batch_id)

    def _versions(self, spark: SparkSession) -> DataFrame | None:
        """All rows of the last snapshot and of the batches since, with their ``batch``."""
        number, held = self._latest(spark)
        found = None
        if number:
            found = spark.read.parquet(f"{self.path}/snapshot-{number}").withColumn("batch", F.lit(held).cast("long"))
        try:
            log = spark.read.parquet(self._log(number)).withColumn("batch", F.col("batch").cast("long"))
        except AnalysisException:
            return found
        return log if found is None else found.unionByName(log)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The current table: the latest version of each key, deletes removed."""
        log = self._versions(spark)
        if log is None:
            return None
        value_cols = [c for c in log.columns if c not in self.key_cols and c != "batch"]
        order = F.struct("batch", *self.order_cols)
        latest = log.groupBy(*self.key_cols).agg(F.max_by(F.struct(*value_cols), order).alias("_v"))
        out = latest.select(*self.key_cols, "_v.*")
        if self.deleted_col:
            out = out.filter(~F.coalesce(F.col(self.deleted_col), F.lit(False)))
        return out

    def compact(self, spark: SparkSession, last_batch: int) -> None:
        """Write the current table, which holds all batches up to ``last_batch``, as a new snapshot.

        Reads and later batches use it once it is listed; what a stopped attempt left is
        written over.
        """
        number = self._latest(spark)[0] + 1
        self.read(spark).write.mode("overwrite").parquet(f"{self.path}/snapshot-{number}")
        spark.createDataFrame([(number, last_batch)], _SNAPSHOTS).coalesce(1).write.mode("append").parquet(f"{self.path}/snapshots")

    def replace_rows(self, rows: DataFrame) -> DataFrame:
        """Bring the table to ``rows`` (one per key) by a batch of its own, and return it.

        Only rows that are new, changed or gone are written, so ``deleted_col`` must be set.
        """
        spark = rows.sparkSession
        values = [c for c in rows.columns if c not in self.key_cols]
        current = self.read(spark)
        if current is None:
            self.write_batch(rows.withColumn(self.deleted_col, F.lit(False)), 0)
        else:
            new = rows.select(*self.key_cols, F.struct(*values).alias("_new"))
            old = current.select(*self.key_cols, F.struct(*values).alias("_old"))
            changes = (new.join(old, self.key_cols, "full_outer").where(~F.col("_new").eqNullSafe(F.col("_old")))
                       .select(*self.key_cols, F.coalesce("_new", "_old").alias("_v"),
                               F.col("_new").isNull().alias(self.deleted_col))
                       .select(*self.key_cols, "_v.*", self.deleted_col))
            self.write_batch(changes, self._next_batch(spark))
        return self.read(spark).select(*rows.columns)

    def _next_batch(self, spark: SparkSession) -> int:
        """A number after all batches; the files tell it, as the last batch may have no rows."""
        number, held = self._latest(spark)
        try:
            files = spark.read.parquet(self._log(number)).inputFiles()
        except AnalysisException:
            files = []
        return 1 + max([-1 if held is None else held, *(int(re.search(r"/batch=(-?\d+)/", file)[1]) for file in files)])


@dataclass(frozen=True)
class BatchTable:
    """Rows that micro-batches add, each in a folder of its own, and a summary of those of earlier batches.

    A batch that is repeated after a failure replaces its folder and reads only earlier ones.
    ``merge`` makes the summary, one row for each key, from ``columns`` of the rows where ``kept``
    holds, or from summaries.  It is stored after every ``SNAPSHOT_EVERY`` batches, so that a
    batch opens few folders.
    """

    path: str
    schema: str
    columns: tuple[str, ...]
    merge: Callable[[DataFrame], DataFrame]
    kept: str = "true"
    first: int = 0

    def rows(self, spark: SparkSession, batches: range, part: str = "") -> DataFrame:
        if not batches:
            return spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/batch={number}{part}" for number in batches]
        return spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths)

    def write(self, rows: DataFrame, batch_id: int, part: str = "", partition_by: Sequence[str] = ()) -> None:
        # Few keys and times repeat within a batch, so dictionaries of them would be built and thrown away.
        rows.write.mode("overwrite").option("parquet.enable.dictionary", "false").partitionBy(*partition_by).parquet(f"{self.path}/batch={batch_id}{part}")

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The summary of all batches before this one."""
        base = batch_id // SNAPSHOT_EVERY * SNAPSHOT_EVERY
        if batch_id == base > 0:
            self._gather(spark, base - SNAPSHOT_EVERY, base).write.mode("overwrite").parquet(self._snapshot(base))
        return self._gather(spark, base, batch_id)

    def _snapshot(self, batch_id: int) -> str:
        return f"{self.path}/_summaries/{batch_id}"

    def _gather(self, spark: SparkSession, base: int, end: int) -> DataFrame:
        rows = self.rows(spark, range(base or self.first, end)).where(self.kept).select(*self.columns)
        if base:
            rows = rows.unionByName(spark.read.parquet(self._snapshot(base)).select(*self.columns))
        return self.merge(rows)
