import random
import re
from collections import Counter

from pyspark.sql import functions as F

from pairwatch.llm import rule_ledger
from pairwatch.llm.rule_ledger import BASE_POLICY, DEFAULT_POLICY, RULES, Policy

WORD = re.compile("[^\\x20\\x09-\\x0D]+")


def by_hand(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 3)}
    lines = text.split("\n")
    doubles = sum(1 for i, line in enumerate(lines[:500]) if WORD.search(line) and line in lines[:i])
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), doubles, len(repeated))


def test_measures_equal_a_count_by_hand(odd_docs, odd_texts):
    rows = rule_ledger.ledger(odd_docs).collect()
    assert len(rows) == len(odd_texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == by_hand(odd_texts[r.doc_id] or "")
        assert bool(r.failed & 1) == (r.n_words < 50)
        assert bool(r.failed & 2) == (100 * r.n_repeat_words > 50 * r.n_words)


def test_clean_texts_pass_in_every_script(spark):
    """The texts are random letters, made up for the test, with spaces where the script has them."""
    rng = random.Random(6)

    def prose(letters: str, length: int, n: int, end: str = " ") -> str:
        return "".join("".join(rng.choices(letters, k=length)) + end for _ in range(n))

    russian, greek, arabic = "абвгдежзиклмнопрстуфхцчшэюя", "αβγδεζηθικλμνξοπρστυφχψω", "ابتثجحخدذرزسشصضطظعغفقكلمنهوي"
    chinese, thai = "".join(map(chr, range(0x4E00, 0x4E65))), "กขคงจฉชซญฐณดตถทธนบปผฝพฟภมยรลวศสหอฮ"
    clean = [prose(letters, 6, 90) + "NASA" for letters in (russian, greek, arabic, "ᎠᎡᎢᎣᎤᎥᎦᎧᎨᎩᎪᎫᎬᎭ")]
    clean += [prose(chinese, 35, 60, "。 "), prose(chinese, 35, 8, "。\n"), prose(thai, 40, 60)]
    faulty = [prose(russian.upper(), 6, 90), prose("abcdefghijklmnopqrstuvw", 30, 60), prose(chinese, 20, 2)]
    docs = spark.createDataFrame(list(enumerate(clean + faulty)), "doc_id long, text string")
    assert sorted(r.doc_id for r in rule_ledger.keep_passing(docs).collect()) == list(range(len(clean)))


def test_policies_and_ablations_combine_the_stored_bits(odd_docs):
    ledger = rule_ledger.ledger(odd_docs).cache()
    failed = [r.failed for r in ledger.collect()]
    kept = ledger.where(rule_ledger.passes(F.col("failed"), DEFAULT_POLICY)).count()
    assert kept == sum(1 for f in failed if not f & DEFAULT_POLICY.mask) == rule_ledger.keep_passing(odd_docs).count()
    assert rule_ledger.keep_passing(odd_docs).columns == odd_docs.columns
    for row in rule_ledger.ablation(ledger, DEFAULT_POLICY).collect():
        bit = Policy("", (row.rule,)).mask
        assert row.n_failed == sum(1 for f in failed if f & bit)
        assert row.n_only == sum(1 for f in failed if f & DEFAULT_POLICY.mask == bit)
    assert rule_ledger.ablation(ledger, BASE_POLICY).count() == 2
    assert rule_ledger.ledger(odd_docs.limit(0)).count() == 0
    assert DEFAULT_POLICY.mask == (1 << len(RULES)) - 2
