"""Quality rules recorded once in a ledger, then applied as versioned policies.

``ledger`` measures each document and evaluates every rule a single time, and keeps one
bit per failed rule beside the measurements.  A policy is a set of rules.  Applying one, or
asking what each of its rules removes, only combines bits and never reads a text again.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwatch.llm.texts import by_document, text_function

MEASURES = ("n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
            "n_repeat_words long, n_letters long, n_capitals long, n_unspaced_words long, unspaced_chars long")


def _little_text(m) -> Column:
    # Two characters stand for a word in scripts that put no spaces between words.
    return (m.n_words < 50) & (2 * (m.n_words - m.n_unspaced_words) + m.unspaced_chars < 100)


def _word_length(m) -> Column:
    words, chars = m.n_words - m.n_unspaced_words, m.word_chars - m.unspaced_chars
    return (chars < 2 * words) | (chars > 20 * words)


#: When each rule finds fault with a document's measurements, in the order of the ledger's
#: bits.  New rules go last, so that stored ledgers keep their meaning.
RULES = {
    "few_words": lambda m: m.n_words < 50,
    "repeated_windows": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "word_length": _word_length,
    "symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 50 * m.n_lines,
    "capitals": lambda m: 100 * m.n_capitals > 30 * m.n_letters,
    "little_text": _little_text,
}


@dataclass(frozen=True)
class Policy:
    """A named version of what is rejected: documents that fail any of ``rules``."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE_POLICY = Policy("base", ("few_words", "repeated_windows"))
#: For prose of all scripts: ``little_text`` takes the place of ``few_words``, which counts spaces.
DEFAULT_POLICY = Policy("prose-2", ("little_text", "repeated_windows", "word_length", "symbols", "repeated_lines", "capitals"))

_SPACES = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_SMALL = bytes(range(ord("a"), ord("z") + 1))
_ASCII = bytes(range(128))
# Thai, Lao, Tibetan, Burmese, Khmer, Tai, Balinese, Batak, Japanese, Chinese, Yi and Javanese.
_UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\u1b00-\u1b7f\u1bc0-\u1bff"
                       "\u2e80-\u2fdf\u3005-\u3007\u3040-\u312f\u31a0-\u31ff\u3400-\u4dbf\u4e00-\ua4cf\ua980-\ua9ff"
                       "\uaa60-\uaadf\uf900-\ufaff\uff66-\uff9f\U0001b000-\U0001b16f\U00020000-\U0003ffff]")


def _repeated(words: list[bytes]) -> int:
    """Words that lie in a window of three words found more than once."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = end = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def _is_capital(char: str) -> bool:
    """Whether a letter is a capital; Cherokee is mostly written in its capitals alone, so they don't count."""
    return char.isupper() and not "\u13a0" <= char <= "\u13f5"


def _measure(text: bytes) -> tuple[int, ...]:
    words = text.split()
    solid = text.translate(None, _SPACES)
    points = len(solid.decode("utf-8"))
    lines = [line for line in text.split(b"\n") if line.strip()]
    capitals = len(solid) - len(solid.translate(None, _SMALL.upper()))
    letters = capitals + len(solid) - len(solid.translate(None, _SMALL))
    unspaced = []
    if beyond := solid.translate(None, _ASCII).decode("utf-8"):
        counts = {char: n for char, n in Counter(beyond).items() if char.isalpha()}
        letters += sum(counts.values())
        capitals += sum(n for char, n in counts.items() if _is_capital(char))
        if _UNSPACED.search(beyond):
            unspaced = [len(word) for word in (w.decode("utf-8") for w in words) if _UNSPACED.search(word)]
    return (len(words), points, len(solid) - len(solid.translate(None, _SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), _repeated(words), letters, capitals,
            len(unspaced), sum(unspaced))


def measure(text: Column) -> Column:
    """Struct of counts over a whole text; words are runs without ASCII white space.

    ``word_chars`` counts code points in words, ``n_dup_lines`` lines with a word that equal
    an earlier line, and ``n_repeat_words`` words in three-word windows that occur more than
    once.  Letters and capitals are those of all scripts.  ``n_unspaced_words`` counts the words
    with characters of scripts written without spaces, such as Chinese or Thai, and
    ``unspaced_chars`` the code points in them.  A null or empty text has zero of all.
    """
    return text_function(lambda: _measure, MEASURES)(text)


def failed_rules(measures: Column) -> Column:
    """The ledger's bits for a struct of measurements: bit i is set if rule i finds fault."""
    bits = [F.when(rule(measures), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    return reduce(Column.bitwiseOR, bits).cast("long")


def passes(failed: Column, policy: Policy) -> Column:
    """Whether a document with these bits is kept under ``policy``."""
    return failed.bitwiseAND(F.lit(policy.mask)) == 0


def ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failed``, the bits of all rules; a row per document."""
    measured = by_document(docs, measure(F.col("text")))
    names = [name for name in measured.columns if name != "doc_id"]
    return measured.withColumn("failed", failed_rules(F.struct(*names)))


def keep_passing(docs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The documents that ``policy`` keeps, with all their columns."""
    return docs.where(passes(failed_rules(measure(docs["text"])), policy))


def ablation(records: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy removes from a ledger.

    Per rule: ``n_failed`` documents that fail it, and ``n_only`` that would be kept without
    it.  The ledger is first summed by its bits, so only a few counts per task are shuffled.
    """
    sums = records.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("failed")).count()
    bits = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(Policy("", (rule,)).mask).alias("bit"))
                               for rule in policy.rules)))
    return (sums.select("failed", "count", bits.alias("r"))
            .groupBy(F.lit(policy.version).alias("policy"), F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only")))
