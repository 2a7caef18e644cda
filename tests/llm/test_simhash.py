import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pairwatch.llm import simhash
from pairwatch.llm.components import smallest_reachable


def by_hand(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text)
    words = [w for w in words.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(points: dict[int, int], distance: int) -> dict[int, int]:
    label = {i: i for i in points}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(points, 2):
            if (points[a] ^ points[b]).bit_count() <= distance and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_documents_are_grouped_like_all_pairs_are(odd_docs, odd_texts):
    prints = {i: by_hand(t or "") for i, t in enumerate(odd_texts)}
    rows = simhash.near_duplicates(odd_docs).collect()
    assert {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == groups_by_hand(prints, 4)
    kept = simhash.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in rows})


@pytest.mark.parametrize(("distance", "shared"), [(4, 2), (4, 1), (3, 3)])
def test_close_pairs_finds_each_pair_once(spark, distance, shared):
    rng = random.Random(distance)
    points = {rng.getrandbits(64) for _ in range(30)}
    for p in list(points):
        points |= {p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for _ in range(8)}
    points = dict(enumerate(points))
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in points.items()]
    table = spark.createDataFrame(signed, "node long, fingerprint long")
    wanted = {(a, b) for a, b in combinations(points, 2) if (points[a] ^ points[b]).bit_count() <= distance}
    found = simhash.close_pairs(table.withColumn("label", F.col("node")), distance, shared).collect()
    assert sorted((r.a, r.b) for r in found) == sorted(wanted)
    halves = simhash.close_pairs(table.withColumn("label", F.col("node") % 2), distance, shared).collect()
    assert sorted((r.a, r.b) for r in halves) == sorted((a % 2, b % 2) for a, b in wanted if (a - b) % 2)
    assert {(r.b, r.a) for r in simhash.hub_links(table, distance, shared).collect()} <= wanted


def test_more_fingerprints_share_more_blocks():
    chosen = [simhash.shared_blocks(10 ** power) for power in range(12)]
    assert chosen == sorted(chosen) and chosen[0] == simhash.SHARED_BLOCKS < chosen[-1]


@pytest.mark.parametrize("shared", [3, 4])
def test_groups_are_the_same_for_any_number_of_shared_blocks(monkeypatch, odd_docs, shared):
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(odd_docs).collect()}
    monkeypatch.setattr(simhash, "shared_blocks", lambda n, distance: shared)
    assert {(r.doc_id, r.component_id) for r in simhash.near_duplicates(odd_docs).collect()} == groups


def test_repeated_rows_and_empty_tables(spark, odd_docs):
    twice = odd_docs.union(odd_docs)
    assert simhash.keep_one_of_each(twice).count() == simhash.keep_one_of_each(odd_docs).count()
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_rows_without_or_with_shared_ids_are_kept_by_text(spark):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    rows = [(None, one), (None, two), (None, two), (None, three), (5, three), (7, three), (9, four), (9, one + " x " + four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in simhash.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([(None, one), (None, two), (5, three), *rows[-2:]], key=str)


def test_long_chains_have_one_label(spark):
    order = list(range(300))
    random.Random(2).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:], strict=False), (900, 901)], "a long, b long")
    labels = smallest_reachable(links).groupBy("label").agg(F.count("*").alias("n")).collect()
    assert {(r.label, r.n) for r in labels} == {(0, 300), (900, 2)}


def test_documents_that_share_an_id_do_not_join_groups(spark):
    texts = [(3, "one two three four five six"), (9, "one two three four five six"), (9, "all other words stand in this text"),
             (12, "all other words stand in this text"), (None, "a text without any id")]
    found = simhash.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (3, 3), (9, 3), (9, 9), (12, 9)]
