"""Per-group work that stays balanced when one group holds a large share of the rows.

A topic can carry a stuck sender that repeats one key all month, so a plain
``Window.partitionBy("key")`` or a shuffle join on ``key`` would put that key's rows in
a single task.  The helpers here split such *heavy* groups off:

- ``detect_heavy_groups`` finds the groups above a row threshold.  Rows are counted by a
  hash of their group, and only groups whose hash has enough rows are counted themselves,
  so hardly any others are shuffled.  Counting raw records (before de-duplication) only over-counts, which is
  safe: a group wrongly taken as heavy is still computed exactly.
- ``attach_group_facts`` joins one-row-per-group facts onto rows: light groups through
  an ordinary join, heavy groups through a broadcast of their (bounded) facts, so
  heavy rows are never shuffled by group.
- ``ordered_rank`` numbers each group's rows in order: light groups with a window, heavy
  groups by cutting all their rows into sorted parts of about ``min_rows`` rows, numbering
  rows within a part and adding the sizes of the group's earlier parts.  Parts are cut by
  the whole order, so a single time shared by many rows is divided as well.  They are
  written before they are counted, so counts and positions see the same parts.

When no group is heavy, both helpers produce the plain plan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairwatch.session import heavy_rows, scratch_path

_HOT = "_hot_group"
# The least share of all rows that makes a group heavy, so there are 10,000 of them at most.
LEAST_SHARE = 1e-4
# Values of the hash that rows are counted by: more than 1 / LEAST_SHARE, so that small groups don't add up to a heavy one.
HASHES = 1 << 14


class HeavyGroups:
    """A bounded list of heavy groups: their columns, values and row counts."""

    def __init__(self, cols: Sequence[str], schema: T.StructType, rows: list[tuple], min_rows: int):
        self.cols = list(cols)
        self.schema = schema
        self.rows = rows
        self.min_rows = min_rows

    def __bool__(self) -> bool:
        return bool(self.rows)

    def frame(self, spark) -> DataFrame:
        """The heavy groups as a small DataFrame, flagged with ``_hot_group``."""
        values = [tuple(r[:len(self.cols)]) for r in self.rows]
        return spark.createDataFrame(values, self.schema).withColumn(_HOT, F.lit(True))

    def parts(self) -> int:
        """Parts to cut the groups' rows into, for about ``min_rows`` rows each."""
        return max(2, math.ceil(sum(r[-1] for r in self.rows) / max(1, self.min_rows)))


def detect_heavy_groups(rows: DataFrame, group_cols: Sequence[str], min_rows: int | None = None) -> HeavyGroups:
    """The groups of ``rows`` with more than ``min_rows`` rows and ``LEAST_SHARE`` of all rows."""
    min_rows = heavy_rows(rows.sparkSession) if min_rows is None else min_rows
    group_cols = list(group_cols)
    schema = T.StructType([rows.schema[c] for c in group_cols])
    hashed = F.pmod(F.xxhash64(*group_cols), F.lit(HASHES))
    sizes = dict(rows.groupBy(hashed).agg(F.count(F.lit(1))).collect())
    least = max(min_rows, sum(sizes.values()) * LEAST_SHARE)
    large = [value for value, size in sizes.items() if size > least]
    if not large:
        return HeavyGroups(group_cols, schema, [], min_rows)
    groups = rows.where(hashed.isin(large)).dropna(subset=group_cols).groupBy(*group_cols)
    found = groups.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > F.lit(least)).collect()
    return HeavyGroups(group_cols, schema, [tuple(r) for r in found], min_rows)


def split_heavy(rows: DataFrame, group_cols: Sequence[str], heavy: HeavyGroups) -> tuple[DataFrame, DataFrame]:
    """The rows of all other groups, and the rows of the heavy ones."""
    tagged = rows.join(F.broadcast(heavy.frame(rows.sparkSession)), list(group_cols), "left")
    return tagged.filter(F.col(_HOT).isNull()).drop(_HOT), tagged.filter(F.col(_HOT)).drop(_HOT)


def attach_group_facts(rows: DataFrame, facts: DataFrame, group_cols: Sequence[str],
                       heavy: HeavyGroups | None = None) -> DataFrame:
    """Inner-join ``facts`` (one row per group) onto ``rows``, heavy groups by broadcast."""
    group_cols = list(group_cols)
    if heavy is None:
        heavy = detect_heavy_groups(rows, group_cols)
    if not heavy:
        return rows.join(facts, group_cols)
    light, hot = split_heavy(rows, group_cols, heavy)
    hot_facts = facts.join(F.broadcast(heavy.frame(rows.sparkSession)), group_cols).drop(_HOT)
    return light.join(facts, group_cols).unionByName(hot.join(F.broadcast(hot_facts), group_cols))


def ordered_rank(rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                 rank_col: str = "n", first_col: str | None = None, second_col: str | None = None,
                 heavy: HeavyGroups | None = None, drop_copies: bool = False) -> DataFrame:
    """Add the 1-based position of each row within its group, in ``order_cols`` order.

    The first order column must be a timestamp or number and the full order must be
    unique within a group.  With ``first_col``, the group's smallest value of the
    first order column is added too, and with ``second_col`` the value that the group's
    second row has there (null for a single row).

    With ``drop_copies``, ``rows`` may hold identical copies of a row; each is kept
    once and positions count distinct rows.  Light groups are numbered with
    ``dense_rank`` (copies share a number) and the copies then dropped within the
    same partitioning, so removing copies costs no shuffle of its own; heavy groups
    drop their copies first, in a shuffle balanced over all columns.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    lead = order_cols[0]
    if heavy is None:
        heavy = detect_heavy_groups(rows, group_cols)
    by_group = Window.partitionBy(*group_cols)

    def plain(df: DataFrame) -> DataFrame:
        number = F.dense_rank() if drop_copies else F.row_number()
        out = df.withColumn(rank_col, number.over(by_group.orderBy(*order_cols)).cast("long"))
        if first_col:
            out = out.withColumn(first_col, F.min(lead).over(by_group))
        if second_col:
            out = out.withColumn(second_col, F.min(F.when(F.col(rank_col) == 2, F.col(lead))).over(by_group))
        return out.distinct() if drop_copies else out

    if not heavy:
        return plain(rows)

    others, hot = split_heavy(rows, group_cols, heavy)
    light = plain(others)
    if drop_copies:
        hot = hot.distinct()
    path = scratch_path(rows.sparkSession, "ordered-parts")
    cut = hot.repartitionByRange(heavy.parts(), *group_cols, *order_cols).withColumn("_part", F.spark_partition_id())
    cut.write.parquet(path)
    placed = rows.sparkSession.read.schema(cut.schema).parquet(path)
    sizes = placed.groupBy(*group_cols, "_part").agg(F.count(F.lit(1)).alias("_size"), F.min(lead).alias("_least"))
    before = by_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group_cols, "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
                           F.min("_least").over(by_group).alias("_first"))
    in_part = Window.partitionBy(*group_cols, "_part").orderBy(*order_cols)

    def numbered(parts: DataFrame) -> DataFrame:
        return (placed.join(parts, [*group_cols, "_part"])
                .withColumn(rank_col, (F.row_number().over(in_part) + F.col("_offset")).cast("long")))

    hot_ranked = numbered(offsets)
    if second_col:
        # A group's second row lies in a part with one row before it at most.
        second = numbered(offsets.where("_offset < 2")).where(F.col(rank_col) == 2)
        second = second.select(*group_cols, F.col(lead).alias(second_col))
        hot_ranked = hot_ranked.join(F.broadcast(second), group_cols, "left")
    if first_col:
        hot_ranked = hot_ranked.withColumnRenamed("_first", first_col)
    return light.unionByName(hot_ranked.drop("_offset", "_part", "_first"))
