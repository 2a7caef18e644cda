from collections import Counter, defaultdict
from zlib import crc32

from pyspark.sql import functions as F

from pairwatch.llm import jobs, slot_sharding


def test_every_document_has_a_place_and_shards_are_even(spark, sf001):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = jobs.shards(spark, sf001).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t) + 8, crc32(t)) for i, t in texts.items()}
    places, load = defaultdict(list), Counter()
    for r in rows:
        places[r.shard].append(r.slot)
        load[r.shard] += r.size
    assert set(places) == set(range(24))
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(load.values()) < 1.05 * min(load.values())


def test_rebalancing_moves_few_slots(spark, tmp_path):
    records = spark.range(20_000).select("id", slot_sharding.slot_of(F.col("id"), slots=512).alias("vslot"), (F.col("id") % 90 + 8).alias("size"))
    sizes = slot_sharding.slot_sizes(records, 512).cache()
    path = str(tmp_path / "map")
    slot_sharding.save_map(slot_sharding.new_map(sizes, 8), path, 1)
    first = {r.vslot: r.shard for r in slot_sharding.read_map(spark, path).collect()}
    assert len(first) == 512
    slot_sharding.save_map(slot_sharding.rebalanced_map(slot_sharding.read_map(spark, path), sizes, 9), path, 2)
    second = {r.vslot: r.shard for r in slot_sharding.read_map(spark, path).collect()}
    assert {r.vslot: r.shard for r in slot_sharding.read_map(spark, path, 1).collect()} == first
    size = {r.vslot: r.bytes for r in sizes.collect()}
    load = Counter()
    for slot, shard in second.items():
        load[shard] += size[slot]
    assert set(load) == set(range(9)) and max(load.values()) < 1.1 * min(load.values())
    assert sum(first[s] != second[s] for s in first) < 512 / 9 * 1.4


def test_odd_records(spark):
    records = spark.createDataFrame([(None, 8), (None, 8), (1, 9), (1, 9)], "doc_id long, size long").withColumn("vslot", slot_sharding.slot_of(F.col("doc_id")))
    sizes = slot_sharding.slot_sizes(records)
    placed = slot_sharding.assign(records, slot_sharding.new_map(sizes, 3), sizes).collect()
    assert sorted(Counter((r.shard, r.position) for r in placed).values()) == [1] * 4
    nothing = slot_sharding.slot_sizes(records.limit(0))
    assert slot_sharding.assign(records.limit(0), slot_sharding.new_map(nothing, 3), nothing).count() == 0


def test_missing_and_common_ids_spread_over_all_shards(spark, tmp_path):
    """Half of the records have no id and a quarter share one; a second run keeps the map, a larger input edits it."""
    def records(n):
        number = F.col("id")
        return spark.range(n).select(F.when(number % 4 == 0, number).when(number % 4 == 1, -1).alias("doc_id"),
                                     (number % 90 + 8).alias("size"))

    path, maps = str(tmp_path / "map"), []
    for n in (20_000, 20_000, 50_000):
        rows = slot_sharding.with_slots(records(n))
        sizes = slot_sharding.slot_sizes(rows).cache()
        slot_map = slot_sharding.kept_map(spark, sizes, 8, path)
        load = {r.shard: r.load for r in slot_map.join(sizes, "vslot").groupBy("shard").agg(F.sum("bytes").alias("load")).collect()}
        assert len(load) == 8 and max(load.values()) < 1.05 * min(load.values())
        maps.append({r.vslot: r.shard for r in slot_map.collect()})
    assert maps[0] == maps[1] != maps[2]
    assert sum(maps[1][slot] != shard for slot, shard in maps[2].items()) < slot_sharding.SLOTS / 3
