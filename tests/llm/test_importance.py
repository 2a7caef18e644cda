import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from pairwatch.llm import importance

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def runs(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_draw_equals_a_count_by_hand(spark, odd_texts):
    """Ids are missing for one text and shared by two; a column has the name of a new one."""
    ids = [None, *range(1, len(odd_texts) - 1), 1]
    docs = spark.createDataFrame([(i, t, "kept", -1) for i, t in zip(ids, odd_texts, strict=True)],
                                 "doc_id long, text string, source string, weight long").repartition(3)
    target = ["the RIVER in a stone", "über, été", None, "", "42 x1 the river"]
    table = spark.createDataFrame([(t,) for t in target], "text string")
    found = {i: runs(t) for i, t in enumerate(odd_texts)}
    s, t = Counter(), Counter()
    for _, buckets in found.values():
        s.update(buckets)
    for text in target:
        t.update(runs(text)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    want = []
    for i, (words, buckets) in found.items():
        h = int(hashlib.sha256(f"42:{'' if ids[i] is None else ids[i]}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append([ids[i], len(buckets), weight, score, None, words])
    able = sorted((w for w in want if w[5] >= 20), key=lambda w: (-w[3], w[0] is None, w[0]))
    for rank, w in enumerate(able[:30 * len(able) // 100], 1):
        w[4] = rank
    rows = importance.resample(docs, table, percent=30)
    assert rows.columns == ["doc_id", "source", "n_words", "n_features", "weight", "score", "rank"]
    got = [(r.doc_id, r.n_features, r.weight, r.score, r.rank, r.n_words) for r in rows.collect()]
    assert sorted(got, key=str) == sorted(map(tuple, want), key=str)


def test_ranks_go_on_from_part_to_part(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(importance, "_PART_ROWS", 16)
    rows = importance.resample(odd_docs, odd_docs.limit(3), percent=100).where("rank IS NOT NULL").orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) > 100
    assert all((-a.score, a.doc_id) <= (-b.score, b.doc_id) for a, b in zip(rows, rows[1:]))


def test_empty_tables(spark, odd_docs):
    assert importance.resample(odd_docs.limit(0), odd_docs).count() == 0
    assert importance.resample(odd_docs, odd_docs.limit(0)).count() == odd_docs.count()
