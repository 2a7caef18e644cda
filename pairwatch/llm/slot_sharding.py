"""Sharding through fixed virtual slots.

A record's slot is a hash of its doc_id and never changes.  A small versioned table maps slots
to shards.  It is made from the bytes that each slot holds; to rebalance, a new version
moves a few slots and leaves all others where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pairwatch.llm.stored import stored
from pairwatch.operators.skew import detect_heavy_groups

#: Enough slots that each is a small part of a shard, few enough that their map is always small.
SLOTS = 8192


def slot_of(*key: Column, slots: int = SLOTS) -> Column:
    """The slot of a key of one or more columns; nulls add nothing to it."""
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def with_slots(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``records`` with their ``vslot``, stored.

    Records without a doc_id, or with one that many share, are told apart by their row as well,
    so that no slot grows with them; they have no slot of their own to keep.
    """
    rows = stored(records.withColumn("_row", F.monotonically_increasing_id()), "records")
    common = detect_heavy_groups(rows.select("doc_id").where("doc_id IS NOT NULL"), ["doc_id"], min_rows=1)
    marked = rows.join(F.broadcast(common.frame(rows.sparkSession)), "doc_id", "left")
    row = F.when(F.col("doc_id").isNull() | F.col("_hot_group"), F.col("_row"))
    return marked.withColumn("vslot", slot_of(F.col("doc_id"), row, slots=slots)).drop("_hot_group", "_row")


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``vslot``, ``rows`` and ``bytes`` of all slots, from records with ``vslot`` and ``size``."""
    sums = records.groupBy("vslot").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("vslot"))
    return every.join(sums, "vslot", "left").fillna(0, ["rows", "bytes"])


def _placed(slots: DataFrame, loads: Column) -> DataFrame:
    """``vslot`` and ``shard`` for slots given with ``bytes``: largest first, each to the lightest shard.

    ``loads`` is the array of bytes that the shards hold already.
    """
    queue = F.reverse(F.array_sort(F.collect_list(F.struct("bytes", "vslot"))))
    start = F.struct(loads.alias("loads"), F.array().cast("array<int>").alias("shards"))

    def place(state: Column, slot: Column) -> Column:
        lightest = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        return F.struct(
            F.transform(state["loads"], lambda load, i: load + F.when(i == lightest, slot["bytes"]).otherwise(0)).alias("loads"),
            F.concat(state["shards"], F.array(lightest)).alias("shards"))

    packed = slots.agg(queue.alias("queue")).select("queue", F.aggregate("queue", start, place)["shards"].alias("shards"))
    return (packed.select(F.explode(F.arrays_zip("queue", "shards")).alias("s"))
            .select(F.col("s.queue.vslot").alias("vslot"), F.col("s.shards").alias("shard")))


def new_map(sizes: DataFrame, shards: int) -> DataFrame:
    """A map of all slots to shards 0 to ``shards`` - 1 with nearly equal bytes."""
    return _placed(sizes, F.array_repeat(F.lit(0).cast("long"), shards))


def rebalanced_map(old: DataFrame, sizes: DataFrame, shards: int, tolerance: float = 0.01) -> DataFrame:
    """``old`` edited for the present ``sizes`` and number of shards.

    Slots leave a shard only while it holds more than its share plus ``tolerance``, the
    smallest first to stay; slots of shards that no longer exist leave as well.
    """
    at = Window.partitionBy("shard").orderBy("bytes", "vslot")
    share = sizes.agg((F.sum("bytes") / shards * (1 + tolerance)).alias("share"))
    held = (old.join(sizes, "vslot").withColumn("upto", F.sum("bytes").over(at)).join(F.broadcast(share))
            .withColumn("stays", (F.col("shard") < shards) & (F.col("upto") <= F.col("share"))))
    staying = held.where("stays")
    loads = staying.groupBy("shard").agg(F.sum("bytes").alias("load"))
    every = old.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    load = (every.join(loads, "shard", "left").agg(F.array_sort(F.collect_list(F.struct("shard", "load"))).alias("all"))
            .select(F.transform("all", lambda s: F.coalesce(s["load"], F.lit(0).cast("long"))).alias("loads")).first()["loads"])
    moved = _placed(held.where("NOT stays"), F.array(*(F.lit(n).cast("long") for n in load)))
    return staying.select("vslot", "shard").unionByName(moved)


def save_map(slot_map: DataFrame, path: str, version: int) -> None:
    """Store a version of the map; earlier ones stay as they are."""
    slot_map.coalesce(1).write.parquet(f"{path}/version={version}")


def read_map(spark, path: str, version: int | None = None) -> DataFrame:
    """A stored version of the map, the latest one by default."""
    versions = spark.read.schema("vslot int, shard int, version int").parquet(path)
    if version is None:
        version = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == version).select("vslot", "shard")


def kept_map(spark, sizes: DataFrame, shards: int, path: str) -> DataFrame:
    """The map stored at ``path``, made or edited for the present sizes; a new version only if slots move."""
    try:
        latest = spark.read.schema("vslot int, shard int, version int").parquet(path).agg(F.max("version")).first()[0] or 0
    except AnalysisException:
        latest = 0
    old = read_map(spark, path, latest) if latest else None
    new = rebalanced_map(old, sizes, shards) if latest else new_map(sizes, shards)
    if not latest or not new.exceptAll(old).isEmpty():
        save_map(new, path, latest + 1)
    return read_map(spark, path)


def assign(records: DataFrame, slot_map: DataFrame, sizes: DataFrame) -> DataFrame:
    """Records with their ``shard`` and their ``position`` in it, from 0 without gaps.

    ``records`` have ``doc_id``, ``vslot`` and ``size``; other columns are kept.  Positions
    are counted inside slots and moved by what the shard's earlier slots hold, so no task
    has to see a whole shard.  The map has a fixed number of rows and is broadcast.
    """
    earlier = Window.partitionBy("shard").orderBy("vslot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slot_map.join(sizes, "vslot")
              .select("vslot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first")))
    inside = F.row_number().over(Window.partitionBy("vslot").orderBy("doc_id", "size"))
    return (records.withColumn("inside", inside - 1).join(F.broadcast(starts), "vslot")
            .withColumn("position", F.col("first") + F.col("inside")).drop("first", "inside"))
