"""All credentials in these texts are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from pairwatch.llm import byte_automaton as automaton
from pairwatch.llm.secret_scan import RULES, redact_secrets, secret_spans

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
PIECES = ["password", "passwd", "Secret", "TOKEN", "api_key", "apikey", "=", ":", " ", '"', "'", "abc", "AKIA", "ABCD1234",
          "0123456789abcdef", "deadbeef", "é", "x", "-", "\n", "zzzzzzzz", "gh"]


def by_regex(text: str) -> list[tuple[str, int, int]]:
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(RULES[i].kind, start, end) for start, i, end in sorted(found)]


@pytest.mark.parametrize("pattern", ["a(b|cd)*e?", "[^a-c]{2,3}x", "a{2}b+|\\x61c", "(ab?){1,2}", "[a\\-]+"])
def test_automaton_accepts_what_the_pattern_matches(pattern):
    rng = random.Random(3)
    row = automaton.build(automaton.parse(pattern)).linked()
    back = automaton.build(automaton.reverse(automaton.parse(pattern))).linked()
    for _ in range(3000):
        text = "".join(rng.choice("abcdex-") for _ in range(rng.randint(0, 6)))
        lengths = [n for n in range(len(text) + 1) if re.fullmatch(pattern, text[:n])]
        assert automaton.longest(row, text.encode()) == max(lengths, default=-1)
        tails = [n for n in range(len(text) + 1) if re.fullmatch(pattern, text[len(text) - n:])]
        assert automaton.longest(back, reversed(text.encode())) == max(tails, default=-1)


def test_spans_equal_a_search_rule_by_rule(spark):
    rng = random.Random(5)
    texts = [None, "", "a" * 300_000 + " token = 'abcdefgh12'"]
    texts += ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = docs.select("doc_id", secret_spans(F.col("text"))["spans"].alias("found")).collect()
    base = {"assign", "access", "hex"}
    for row in rows:
        found = [(s.kind, s.start, s.end) for s in row.found if s.kind in base]
        assert found == by_regex(texts[row.doc_id] or "")


def test_nothing_of_a_private_key_is_left(spark):
    rng = random.Random(8)
    lines = ["".join(rng.choices("ABCDEFghijkl0123+/", k=64)) for _ in range(12)] + ["Zz9+kQ=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    header = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B2C3D\n\n"
    body = "\n".join(lines)
    texts = {f"é {begin}\n{body}\n{end} ok": "é [SECRET] ok",
             f"{begin}\r\n{header}{body}\n{end}\nand\n{begin}\n{body}\n{end}\n": "[SECRET]\nand\n[SECRET]\n",
             f'key = "{begin}\\n' + "\\n".join(lines) + f'\\n{end}\\n"': 'key = "[SECRET]\\n"',
             f"cut off: {begin}\n{header}{body}": "cut off: [SECRET]",
             f"A key starts with {begin} in its first line.": "A key starts with [SECRET] in its first line."}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", redact_secrets(F.col("text")).alias("t")).orderBy("doc_id").collect()
    assert [r.t for r in rows] == list(texts.values())


def test_prose_between_the_lines_of_a_key_stays(spark):
    begin, end = "-----BEGIN PRIVATE KEY-----", "-----END PRIVATE KEY-----"
    prose = " A file of this kind says what it holds in its first line and ends with another one " * 100
    docs = spark.createDataFrame([(0, begin + prose + end)], "doc_id long, text string")
    assert docs.select(redact_secrets(F.col("text"))).first()[0] == "[SECRET]" + prose + end


def test_redaction_covers_overlapping_secrets_once(spark):
    key = "ghp_" + "a1" * 18
    texts = [f"é token={key}; ok", "clean text", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", redact_secrets(F.col("text")).alias("t")).orderBy("doc_id").collect()
    assert [r.t for r in rows] == ["é [SECRET]; ok", "clean text", ""]
    assert docs.limit(0).select(redact_secrets(F.col("text"))).count() == 0
