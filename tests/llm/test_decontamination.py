import random
import re

import pytest
from pyspark.sql import functions as F

from pairwatch.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text)


def by_hand(text: str, items: dict[str, str]) -> tuple[int, int, list[str]]:
    words = WORD.findall(lower(text))
    hit, owners = set(), set()
    for item, content in items.items():
        own = WORD.findall(lower(content))
        size = min(13, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                owners.add(item)
    return len(words), len(hit), sorted(owners)


@pytest.fixture(scope="module")
def tables(spark):
    long = " ".join(f"w{i}" for i in range(40))
    items = {"1": long, "2": "Was ist das? Über-all!", "10": "..", "3": "w5 W6 w7", "4": long + " tail"}
    texts = [None, "", "!!", long, f"Intro é, {long[30:120].upper()} and more", "so: was IST das über all", "w4 w5 w6 w7 w8",
             "w5 w6 w7 " * 3000, "x " * 90 + "w5-w6-w7", "nothing here", "w55 w6 w7"]
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, n_hit string")
    rows = [*((int(k), v) for k, v in items.items()), (1, long), (7, None)]
    return docs, texts, spark.createDataFrame(rows, "item_id long, text string"), items


@pytest.mark.parametrize("max_bytes", [1 << 20, 100])
def test_hits_equal_a_search_by_hand_in_one_block_and_in_many(tables, max_bytes):
    docs, texts, benchmark, items = tables
    for r in decontamination.mark_passages(docs, benchmark, "found", max_bytes=max_bytes).collect():
        assert (r.found.n_words, r.found.n_hit, list(r.found.items)) == by_hand(texts[r.doc_id] or "", items)
        for span in r.found.spans:
            passage = texts[r.doc_id][span.start:span.end]
            assert WORD.match(passage.lower()) and len(WORD.findall(lower(passage))) <= r.found.n_hit


def test_further_blocks_leave_rows_and_columns_as_they_are(tables):
    docs, texts, benchmark, _ = tables
    twice = docs.union(docs)
    marked = decontamination.mark_passages(twice, benchmark, "found", max_bytes=100)
    assert marked.columns == [*docs.columns, "found"]
    one = decontamination.mark_passages(twice, benchmark, "found")
    assert sorted(map(str, marked.collect())) == sorted(map(str, one.collect()))


def test_blocks_bound_the_nodes_of_their_automata(spark):
    rng = random.Random(9)
    words = [f"w{rng.randrange(5000)}" for _ in range(30_000)]
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, "one two")], "item_id long, text string")
    limit = 5 << 20
    blocks = list(decontamination.blocks(benchmark, limit))
    assert len(blocks) > 1
    sizes = [decontamination._automaton(items, 13)[0].get_stats()["total_size"] for items in blocks]
    assert max(sizes) <= limit
    windows = {tuple(part[i:i + 13]) for items in blocks for _, text in items
               for part in [text.decode().split()] for i in range(len(part) - 12)}
    assert windows == {tuple(words[i:i + 13]) for i in range(len(words) - 12)}


def test_contaminated_documents_go(tables):
    docs, texts, benchmark, items = tables
    kept = decontamination.drop_contaminated(docs, benchmark)
    wanted = []
    for i, text in enumerate(texts):
        n_words, n_hit, _ = by_hand(text or "", items)
        if not (n_hit and 20 * n_hit >= n_words):
            wanted.append(i)
    assert sorted(r.doc_id for r in kept.collect()) == wanted
    assert kept.columns == docs.columns
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)
    assert decontamination.mark_passages(docs.limit(0), benchmark, "found").select(F.col("found.n_hit")).count() == 0
