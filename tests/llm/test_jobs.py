"""The columns that jobs derive from their operators, against plain Python on odd texts."""

import hashlib
import re

import pytest

from pairwatch.llm import jobs
from tests.llm.test_rule_ledger import by_hand
from tests.llm.test_secret_scan import by_regex

NORMAL_WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, odd_texts, tmp_path_factory):
    """Documents with odd texts, some with a made-up credential or a benchmark passage, and their benchmark."""
    passage = " ".join(f"w{i}" for i in range(40))
    texts = [*odd_texts, "my token = abcdefgh12 and AKIAABCDEFGHIJKL", "é " + "0f" * 20, f"x {passage.upper()} y",
             "short item", "Short, ITEM!", " ".join(f"w{i}" for i in range(12)), "汉 " + " ".join(f"n{i}" for i in range(48))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    root = str(tmp_path_factory.mktemp("texts"))
    docs.write.parquet(f"{root}/documents.parquet")
    items = [("b", passage), ("a", passage[:60]), ("c", "short item"), ("d", None), ("e", "...")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, dict(enumerate(texts)), items


def test_secrets(spark, folder):
    root, texts, _ = folder
    rows = jobs.secrets(spark, root).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        found = by_regex(texts[r.doc_id] or "")
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(
            sum(1 for kind, _, _ in found if kind == k) for k in ("assign", "access", "hex"))
        assert r.base_sha256 == sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in found))


def test_quality_rules(spark, folder):
    root, texts, _ = folder
    rows = jobs.quality_rules(spark, root).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        measures = by_hand(texts[r.doc_id] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_benchmark_passages(spark, folder):
    root, texts, items = folder

    def words(text):
        return NORMAL_WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item_id, text in items:
        found = words(text)
        size = min(13, len(found))
        for i in range(len(found) - size + 1 if found else 0):
            windows.setdefault(tuple(found[i:i + size]), set()).add(item_id)
    rows = jobs.benchmark_passages(spark, root).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        found, hit, ids = words(texts[r.doc_id]), set(), set()
        if len(found) < 1000:
            for size in {len(w) for w in windows}:
                for i in range(len(found) - size + 1):
                    if owners := windows.get(tuple(found[i:i + size])):
                        hit.update(range(i, i + size))
                        ids |= owners
        assert (r.n_words, r.n_hit, r.n_items) == (len(found), len(hit), len(ids))
        assert r.items_sha256 == sha256(",".join(sorted(ids)))
        assert r.contaminated == (bool(hit) and 20 * len(hit) >= len(found))


def test_near_duplicates(spark, folder):
    root, texts, _ = folder
    rows = {r.doc_id: r for r in jobs.near_duplicates(spark, root).collect()}
    assert set(rows) == set(texts)
    groups = {i: i for i in rows}
    prints = {i: int(r.fingerprint, 16) for i, r in rows.items()}
    changed = True
    while changed:
        changed = False
        for a in rows:
            for b in rows:
                if groups[b] < groups[a] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    groups[a], changed = groups[b], True
    assert {i: r.component_id for i, r in rows.items()} == groups
    assert rows[1].fingerprint == "0" * 16 and all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in rows.values())
