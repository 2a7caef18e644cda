import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pairwatch.llm import jobs, packing
from pairwatch.llm.tokens import token_pieces

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), jobs.TOKENIZER)


def test_pieces_hold_the_ids_of_whole_texts(odd_docs, odd_texts):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    found = defaultdict(list)
    for r in token_pieces(odd_docs, TOKENIZER, 64).collect():
        found[r.doc_id].append((r.piece, r.start, r.length, np.frombuffer(r.ids, "<u4").tolist()))
    for i, text in enumerate(odd_texts):
        pieces = sorted(found[i])
        ids = [n for *_, part in pieces for n in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p[0] for p in pieces] == list(range(len(pieces)))
        assert all(length == len(part) and ids[start:start + length] == part for _, start, length, part in pieces)
        assert all(p[2] == 64 for p in pieces[1:]) and pieces[0][2] <= 64


def test_a_text_with_millions_of_spaces_is_encoded(spark):
    text = "a" + " " * 2_000_000 + "b"
    docs = spark.createDataFrame([(0, text), (1, "a b")], "doc_id long, text string")
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in token_pieces(docs, TOKENIZER, 1 << 22).collect()}
    tokenizer = Tokenizer.from_file(TOKENIZER)
    assert found == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate([text, "a b"])}


def check(placed, capacity: int) -> int:
    """Sequences used, after checking that pieces fill each from its start without gaps."""
    sequences = defaultdict(list)
    for sequence, offset, length in placed:
        sequences[sequence].append((offset, length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


@pytest.mark.parametrize("capacity", [1, 7, 300, 2048])
def test_plans_place_every_piece(capacity):
    rng = random.Random(capacity)
    lengths = [min(capacity, 1 + int(rng.expovariate(3 / capacity))) for _ in range(20_000)] + [capacity] * 50
    histogram = {n: lengths.count(n) for n in set(lengths)}
    placed, ranks = [], defaultdict(list)
    for run in packing.plan(histogram, capacity):
        placed += [(run.first_sequence + i, run.offset, run.length) for i in range(run.count)]
        ranks[run.length] += range(run.first_rank, run.first_rank + run.count)
    assert {n: len(r) for n, r in ranks.items()} == histogram and all(r == list(range(len(r))) for r in ranks.values())
    assert check(placed, capacity) <= 1.005 * sum(lengths) / capacity + 1


def test_least_squares_finds_a_known_solution():
    rng = np.random.default_rng(1)
    a, x = rng.random((30, 12)), np.maximum(rng.normal(size=12), 0)
    assert packing.nonnegative_least_squares(a, a @ x) == pytest.approx(x, abs=1e-6)
    assert packing.nonnegative_least_squares(a, -a.sum(axis=1)).max() == 0


@pytest.mark.parametrize("seed", [2, 3])
def test_patterns_cost_no_sequence(monkeypatch, seed):
    """They are used only as far as best fit alone wouldn't need fewer sequences."""
    rng = np.random.default_rng(seed)
    lengths, counts = np.unique(np.minimum(2048, 1 + rng.lognormal(5.5, 0.9, 50_000).astype(int)), return_counts=True)
    histogram = dict(zip(lengths.tolist(), counts.tolist(), strict=True))

    def sequences() -> int:
        return max(run.first_sequence + run.count for run in packing.plan(histogram, 2048))

    found = sequences()
    monkeypatch.setattr(packing, "FITTED", (0.0,))
    assert -(-int(lengths @ counts) // 2048) <= found <= sequences()


def test_documents_are_packed(odd_docs, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 5)
    placed = jobs.pack_documents(odd_docs, TOKENIZER).collect()
    check([(r.sequence_id, r.offset, r.length) for r in placed], jobs.SEQUENCE_TOKENS)
    assert len({(r.doc_id, r.piece) for r in placed}) == len(placed)
    assert jobs.pack_documents(odd_docs.limit(0), TOKENIZER).agg(F.count("*")).first()[0] == 0
