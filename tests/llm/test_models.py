import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairwatch.llm import jobs, language_model, quality_model


def cost_by_hand(samples: list[bytes], text: bytes) -> float:
    """Code length in bits by the definition: the longest context that knows the byte, with escapes."""
    lead = b"   "
    seen: dict[bytes, dict[int, int]] = {}
    for sample in samples:
        data = lead + sample
        for i in range(3, len(data)):
            for order in range(4):
                after = seen.setdefault(data[i - order:i], {})
                after[data[i]] = after.get(data[i], 0) + 1
    bits, data = 0.0, lead + text
    for i in range(3, len(data)):
        for order in (3, 2, 1, 0):
            after = seen.get(data[i - order:i])
            if after is None:
                continue
            total = sum(after.values()) + len(after)
            if data[i] in after:
                bits += math.log2(total / after[data[i]])
                break
            bits += math.log2(total / len(after))
        else:
            bits += 8
    return bits


def test_code_lengths_follow_the_definition():
    rng = random.Random(4)
    make = lambda letters, n: "".join(rng.choices(letters, k=n)).encode()
    samples = {"aa": [make("abc é", 200), b""], "bb": [make("abxyz ", 300), make("xyz", 5)]}
    model = language_model.learn(samples)
    for text in [b"", make("abcxyz é", 50), "qéß".encode(), b"abc"]:
        wanted = [cost_by_hand(samples[name], text) for name in model.languages]
        assert model.code_lengths(text) == pytest.approx(wanted, rel=1e-4)


def test_long_texts_cost_the_same_in_parts(monkeypatch):
    model = language_model.learn({"aa": [b"the cat sat"], "bb": [b"der hund sitzt"]})
    text = b"the hund sat der cat " * 50
    whole = model.code_lengths(text)
    monkeypatch.setattr(language_model, "_CHUNK", 7)
    assert model.code_lengths(text) == pytest.approx(whole, rel=1e-4)


def test_statistics_counted_in_tasks_equal_those_of_whole_texts(spark):
    rng = random.Random(6)
    rows = [(i, "".join(rng.choices("abc é", k=rng.randrange(90))), f"l{i % 3}") for i in range(60)] + [(60, "", "empty")]
    samples: dict[str, list[bytes]] = {}
    for _, text, lang in rows:
        samples.setdefault(lang, []).append(text.encode())
    learned = language_model.learn_from(spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(7))
    wanted = language_model.learn(samples)
    assert learned.languages == wanted.languages
    assert learned.code_lengths(b"abc xyz") == pytest.approx(wanted.code_lengths(b"abc xyz"), rel=1e-6)
    assert learned.code_lengths(b"abc")[0] == 24


def test_a_language_takes_no_more_room_beside_others():
    alphabets = ["".join(chr(0x400 * i + j) for j in range(40)) for i in range(1, 9)]
    samples = {a[0]: ["".join(random.Random(1).choices(a, k=3000)).encode()] for a in alphabets}

    def sizes(model):
        return {name: tree.cost.nbytes + tree.context.nbytes for name, tree in zip(model.languages, model.trees, strict=True)}

    together = sizes(language_model.learn(samples))
    assert all(sizes(language_model.learn({name: samples[name]})) == {name: together[name]} for name in samples)


def test_texts_without_letters_or_known_languages_are_undetermined(spark):
    docs = spark.createDataFrame([(0, None), (1, ""), (2, "12 ... ²"), (3, "the cat"), (4, "ж")], "doc_id long, text string")
    model = language_model.learn({"aa": [b"the cat sat"], "bb": [b"xyz zyx"]})
    found = {r.doc_id: r.r for r in docs.select("doc_id", language_model.identify(F.col("text"), model).alias("r")).collect()}
    assert [found[i].lang_pred for i in range(4)] == ["und", "und", "und", "aa"]
    assert found[4].lang_pred in ("aa", "bb") and all(0 <= r.score <= 1 for r in found.values())
    nothing = language_model.learn_from(docs.selectExpr("doc_id", "text", "cast(null as string) lang"))
    assert docs.select(language_model.identify(F.col("text"), nothing)["lang_pred"]).distinct().count() == 1


def test_languages_of_held_out_documents(spark, sf001):
    found = jobs.languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    share = found.where("held_out AND lang IS NOT NULL").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert share > 0.97


def test_quality_depends_on_the_order_of_words():
    good, bad = b"dog bites man", b"man bites dog"
    weights = quality_model.learn([(good, 1), (bad, 0)] * 50)
    high, low = (values @ weights[places] for places, values in (
        quality_model.features(text, quality_model._Words()) for text in (good, bad)))
    assert high > 0 > low


def test_quality_of_held_out_documents(spark, sf001):
    found = jobs.quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    rows = found.where("held_out").select("score", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    ranked = np.mean([(a > b) + (a == b) / 2 for a in good for b in bad])
    assert ranked > 0.9
    assert found.where("score < 0 OR score > 1 OR score IS NULL").count() == 0


def test_quality_scores_of_odd_texts(odd_docs, odd_texts):
    weights = quality_model.learn([(b"*** $$$ ***", 0), (b"plain words here", 1)] * 20)
    scores = odd_docs.select("doc_id", quality_model.quality_score(F.col("text"), weights).alias("s")).collect()
    assert len(scores) == len(odd_texts) and all(0 <= r.s <= 1 for r in scores)
    assert len({r.s for r in scores if not (odd_texts[r.doc_id] or "").strip()}) == 1


def test_weights_equal_plain_updates():
    """Each update as its formula has it, place by place; the texts are made up for the test."""
    rng = random.Random(9)
    rows = [(" ".join(rng.choices("Good plain words make BAD $$ 99 lines".split(), k=rng.randint(0, 12))).encode(), rng.randint(0, 1))
            for _ in range(60)]
    rate, smooth, l1, l2 = 0.5, 1.0, 0.02, 0.1
    z, n = defaultdict(float), defaultdict(float)

    def weight(place):
        if abs(z[place]) <= l1:
            return 0.0
        return -(z[place] - math.copysign(l1, z[place])) / ((smooth + math.sqrt(n[place])) / rate + l2)

    words = quality_model._Words()
    for text, label in rows * quality_model.EPOCHS:
        found = [(int(place), float(value)) for place, value in zip(*quality_model.features(text, words), strict=True)]
        weights = {place: weight(place) for place, _ in found}
        error = 1 / (1 + math.exp(-sum(weights[place] * value for place, value in found))) - label
        for place, value in found:
            gradient = error * value
            z[place] += gradient - (math.sqrt(n[place] + gradient ** 2) - math.sqrt(n[place])) / rate * weights[place]
            n[place] += gradient ** 2
    learned = quality_model.learn(rows)
    assert {int(i): pytest.approx(learned[i], abs=1e-6) for i in np.flatnonzero(learned)} == {i: weight(i) for i in z if weight(i)}
