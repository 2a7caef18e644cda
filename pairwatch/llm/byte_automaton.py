"""Regular expressions compiled to minimal byte automata.

The accepted syntax is literals, ``\\xHH`` and escaped characters, classes with ranges,
groups, ``|``, ``?``, ``*``, ``+`` and ``{m}``, ``{m,}``, ``{m,n}``, all over single bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# Places in a linked row: the patterns accepted there, and whether no byte leads elsewhere.
ACCEPTS, STUCK = 256, 257

_TOKEN = re.compile(r"\\x([0-9A-Fa-f]{2})|\\(.)|\{(\d+)(,?)(\d*)\}|(.)", re.S)


class _Parser:
    """Recursive descent over one pattern; nodes are ('set', bytes), ('cat' | 'alt', parts)
    and ('repeat', part, least, most or None)."""

    def __init__(self, pattern: str, any_case: bool):
        self.tokens = list(_TOKEN.finditer(pattern))
        self.at = 0
        self.any_case = any_case

    def peek(self) -> str | None:
        """The next token's text if it is an unescaped character."""
        return self.tokens[self.at][6] if self.at < len(self.tokens) else None

    def take(self) -> re.Match:
        self.at += 1
        return self.tokens[self.at - 1]

    def alternatives(self):
        parts = [self.sequence()]
        while self.peek() == "|":
            self.take()
            parts.append(self.sequence())
        return parts[0] if len(parts) == 1 else ("alt", parts)

    def sequence(self):
        parts = []
        while self.at < len(self.tokens) and self.peek() not in ("|", ")"):
            part = self.single()
            while self.at < len(self.tokens):
                token = self.tokens[self.at]
                if token[3]:
                    least = int(token[3])
                    most = int(token[5]) if token[5] else None if token[4] else least
                elif token[6] and token[6] in "?*+":
                    least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}[token[6]]
                else:
                    break
                self.take()
                part = ("repeat", part, least, most)
            parts.append(part)
        return ("cat", parts)

    def single(self):
        token = self.take()
        if token[6] == "(":
            inner = self.alternatives()
            self.take()
            return inner
        if token[6] == "[":
            return ("set", self.members())
        return ("set", self.cased({self.code(token)}))

    def members(self) -> frozenset[int]:
        negated = self.peek() == "^"
        if negated:
            self.take()
        found: set[int] = set()
        while self.peek() != "]":
            low = self.code(self.take())
            if self.peek() == "-" and self.tokens[self.at + 1][6] != "]":
                self.take()
                found.update(range(low, self.code(self.take()) + 1))
            else:
                found.add(low)
        self.take()
        return frozenset(range(256)) - found if negated else self.cased(found)

    @staticmethod
    def code(token: re.Match) -> int:
        return int(token[1], 16) if token[1] else ord(token[2] or token[6])

    def cased(self, codes: set[int]) -> frozenset[int]:
        if self.any_case:
            codes = codes | {c ^ 32 for c in codes if chr(c).isascii() and chr(c).isalpha()}
        return frozenset(codes)


def parse(pattern: str, any_case: bool = False):
    """The syntax tree of ``pattern``; ``any_case`` lets ASCII letters match in either case."""
    return _Parser(pattern, any_case).alternatives()


def reverse(node):
    """The tree that matches the same strings back to front."""
    kind = node[0]
    if kind == "set":
        return node
    if kind == "repeat":
        return (kind, reverse(node[1]), *node[2:])
    parts = [reverse(part) for part in node[1]]
    return (kind, parts[::-1] if kind == "cat" else parts)


class _Nfa:
    def __init__(self):
        self.free: list[set[int]] = []
        self.moves: list[tuple[frozenset[int], int] | None] = []

    def state(self, free: set[int] | None = None, move: tuple[frozenset[int], int] | None = None) -> int:
        self.free.append(free or set())
        self.moves.append(move)
        return len(self.free) - 1

    def add(self, node, then: int) -> int:
        """States that match ``node`` and go on to ``then``; returns their first one."""
        kind = node[0]
        if kind == "set":
            return self.state(move=(node[1], then))
        if kind == "cat":
            for part in reversed(node[1]):
                then = self.add(part, then)
            return then
        if kind == "alt":
            return self.state({self.add(part, then) for part in node[1]})
        _, part, least, most = node
        if most is None:
            first = self.state({then})
            self.free[first].add(self.add(part, first))
        else:
            first = then
            for _ in range(most - least):
                first = self.state({then, self.add(part, first)})
        for _ in range(least):
            first = self.add(part, first)
        return first

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        found, todo = set(), list(states)
        while todo:
            if (state := todo.pop()) not in found:
                found.add(state)
                todo.extend(self.free[state])
        return frozenset(found)


@dataclass(frozen=True)
class Automaton:
    """A minimal deterministic automaton; state 0 is the start.

    ``moves[state, byte]`` is the next state.  ``accepts[state]`` holds one bit for each
    pattern that a string ending there matches.
    """

    moves: np.ndarray
    accepts: np.ndarray

    def linked(self) -> list:
        """The start as a row that holds the next row by byte, then what ``ACCEPTS`` and ``STUCK`` say.

        Following references is the fastest walk that plain Python has.
        """
        rows: list[list] = [[] for _ in self.accepts]
        for row, moves, accepts in zip(rows, self.moves.tolist(), self.accepts.tolist(), strict=True):
            row.extend([rows[m] for m in moves])
            row += [accepts, all(after is row for after in row)]
        return rows[0]


def build(node, anywhere: bool = False) -> Automaton:
    """The automaton of a tree, by subset construction and minimisation.

    With ``anywhere`` a match may begin at any byte, so that one pass over a text finds
    where matches end.
    """
    nfa = _Nfa()
    end = nfa.state()
    first = nfa.add(node, end)
    # Only states that read a byte or accept tell sets of states apart.
    reach = [frozenset(s for s in nfa.closure([state]) if nfa.moves[s] or s == end) for state in range(len(nfa.free))]
    always = reach[first] if anywhere else frozenset()

    # Bytes that no class tells apart share their moves.
    classes = list({move[0] for move in nfa.moves if move})
    kind_of, samples = _kinds(tuple(b in c for c in classes) for b in range(256))
    leads = [[reach[move[1]] if move and byte in move[0] else () for move in nfa.moves] for byte in samples]
    moves, states = _explore(reach[first], lambda found: [always.union(*(lead[s] for s in found)) for lead in leads])

    # States are merged while no byte leads two of a group into different groups.
    groups = np.array([end in found for found in states], dtype=np.int64)
    count = 0
    while count < (count := groups.max() + 1):
        groups = np.array(_kinds(row.tobytes() for row in np.column_stack([groups, groups[moves]]))[0])
    members = np.unique(groups, return_index=True)[1]
    accepts = np.array([end in states[member] for member in members], dtype=np.int64)
    return Automaton(groups[moves[members]][:, kind_of], accepts)


def together(automata: list[Automaton]) -> Automaton:
    """One automaton that steps through all of them at once; bit i tells what number i accepts.

    It is minimal if they are, since their bits tell its states apart.
    """
    kind_of, samples = _kinds(zip(*(column for a in automata for column in a.moves.tolist()), strict=True))
    steps = [a.moves[:, samples].tolist() for a in automata]
    moves, states = _explore((0,) * len(automata), lambda at: list(
        zip(*(step[s] for step, s in zip(steps, at, strict=True)), strict=True)))
    accepts = [sum(int(a.accepts[s]) << i for i, (a, s) in enumerate(zip(automata, at, strict=True))) for at in states]
    return Automaton(moves[:, kind_of], np.array(accepts, dtype=np.int64))


def _kinds(signatures: Iterable) -> tuple[list[int], list[int]]:
    """Numbers for equal signatures, by first appearance, and where each number appears first."""
    numbers: dict = {}
    first = []
    kinds = []
    for i, signature in enumerate(signatures):
        if signature not in numbers:
            numbers[signature] = len(numbers)
            first.append(i)
        kinds.append(numbers[signature])
    return kinds, first


def _explore(start, after) -> tuple[np.ndarray, list]:
    """Moves between all states reachable from ``start``, where ``after`` lists the next ones."""
    numbers, states, moves = {start: 0}, [start], []
    while len(moves) < len(states):
        row = []
        for state in after(states[len(moves)]):
            if state not in numbers:
                numbers[state] = len(states)
                states.append(state)
            row.append(numbers[state])
        moves.append(row)
    return np.array(moves, dtype=np.int64), states


def longest(row: list, data: Iterable[int]) -> int:
    """How many of the first bytes of ``data`` a linked automaton accepts at most, or -1."""
    found = 0 if row[ACCEPTS] else -1
    for length, byte in enumerate(data, 1):
        row = row[byte]
        if row[ACCEPTS]:
            found = length
        elif row[STUCK]:
            break
    return found
