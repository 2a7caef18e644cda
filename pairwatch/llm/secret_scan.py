"""Finding credentials in texts with one automaton for all rules.

Each rule is compiled by subset construction and minimisation, and all of them are joined
in one byte automaton.  A text is read once, whatever the number of rules; only where a rule reports a
match do small automata of that rule settle its first and last byte.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import length_hint

import numpy as np
from pyspark.sql import Column

from pairwatch.llm import byte_automaton as automaton
from pairwatch.llm.texts import text_function


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``lead`` followed by ``value``, which has ``least`` bytes or more.

    Matches are the leftmost ones that do not overlap, each as long as it can be.  A match
    with too short a value is dropped and still uses up its text.  No match may hold
    another match of its rule that is complete before the outer one is.  Text after a match
    belongs to it as far as ``rest`` matches there, if at all.
    """

    kind: str
    value: str
    lead: str = ""
    least: int = 0
    any_case: bool = False
    rest: str = ""


# A private key is its headers, long runs of Base64 and a short last one, and its END line if it has
# one.  Quotes, signs and escapes of source code may lie between lines.
_KEY_GAP = r"""(\\[nrt]|[\x09\x0A\x0D\x20\\"',>|#])"""
_KEY_REST = (rf"({_KEY_GAP}+(Proc-Type|DEK-Info):[^\x0A\\]*)*({_KEY_GAP}*[A-Za-z0-9+/=]{{16,}})+"
             rf"({_KEY_GAP}+[A-Za-z0-9+/=]+)?({_KEY_GAP}*-----END [A-Z ]*PRIVATE KEY-----)?")

RULES = (
    Rule("assign", value="[A-Za-z0-9+/_.=-]+", least=8, any_case=True,
         lead="""(password|passwd|secret|token|api_?key)["']?\\x20*[:=]\\x20*["']?"""),
    Rule("access", value="AKIA[A-Z0-9]{12,}"),
    Rule("hex", value="[0-9a-f]{32,}"),
    Rule("github", value="gh[pousr]_[A-Za-z0-9]+", least=40),
    Rule("private_key", value="-----BEGIN [A-Z ]*PRIVATE KEY-----", rest=_KEY_REST),
)

SPANS = "spans array<struct<kind string, start long, end long>>"


@dataclass(frozen=True)
class _Compiled:
    all_rules: automaton.Automaton
    whole: list[automaton.Automaton]
    lead: list[automaton.Automaton]
    backwards: list[automaton.Automaton]
    rest: list[automaton.Automaton]


def _compile(rules: tuple[Rule, ...]) -> _Compiled:
    leads = [automaton.parse(rule.lead, rule.any_case) for rule in rules]
    trees = [("cat", [lead, automaton.parse(rule.value, rule.any_case)])
             for rule, lead in zip(rules, leads, strict=True)]
    return _Compiled(automaton.together([automaton.build(tree, anywhere=True) for tree in trees]),
                     [automaton.build(tree) for tree in trees], [automaton.build(lead) for lead in leads],
                     [automaton.build(automaton.reverse(tree)) for tree in trees],
                     [automaton.build(automaton.parse(rule.rest)) for rule in rules])


def _scanner(rules: tuple[Rule, ...], compiled: _Compiled) -> Callable[[bytes], list[tuple[int, int, int]]]:
    """A function that gives the matches in a text as (start, rule number, end), in bytes, in order."""
    first = compiled.all_rules.linked()
    whole, lead, backwards, more = ([a.linked() for a in part] for part in (
        compiled.whole, compiled.lead, compiled.backwards, compiled.rest))
    accepts = automaton.ACCEPTS

    def scan(data: bytes) -> list[tuple[int, int, int]]:
        found = []
        used = [0] * len(rules)
        row, rest = first, iter(data)
        for byte in rest:
            row = row[byte]
            if row[accepts]:
                end = len(data) - length_hint(rest)
                for i, rule in enumerate(rules):
                    if row[accepts] >> i & 1 and end > used[i]:
                        length = automaton.longest(backwards[i], reversed(memoryview(data)[used[i]:end]))
                        if length < 0:
                            continue
                        start = end - length
                        view = memoryview(data)[start:]
                        used[i] = start + automaton.longest(whole[i], view)
                        long_enough = used[i] - start - automaton.longest(lead[i], view) >= rule.least
                        used[i] += max(automaton.longest(more[i], memoryview(data)[used[i]:]), 0)
                        if long_enough:
                            found.append((start, i, used[i]))
        return sorted(found)

    return scan


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Struct with ``spans``: kind, start and end (exclusive) of every secret, in code points.

    Spans come by start, then in the order of ``rules``.  Null and empty texts have none.
    """
    compiled = _compile(rules)

    def make():
        scan = _scanner(rules, compiled)

        def spans(data: bytes):
            if not (found := scan(data)):
                return ([],)
            # A code point begins at each byte that does not continue another one.
            points = np.concatenate([[0], np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)])
            return ([{"kind": rules[i].kind, "start": int(points[start]), "end": int(points[end])}
                     for start, i, end in found],)

        return spans

    return text_function(make, SPANS)(text)


def redact_secrets(text: Column, rules: tuple[Rule, ...] = RULES, mask: str = "[SECRET]") -> Column:
    """The text with each stretch covered by secrets replaced by ``mask``; null becomes empty."""
    compiled = _compile(rules)

    def make():
        scan = _scanner(rules, compiled)

        def redact(data: bytes):
            parts, at = [], 0
            for start, _, end in scan(data):
                if start >= at:
                    parts += [data[at:start], mask.encode()]
                at = max(at, end)
            return (b"".join([*parts, data[at:]]).decode(),)

        return redact

    return text_function(make, "text string")(text)["text"]
