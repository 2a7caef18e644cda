"""Repairing conversations whose turns are missing, empty, repeated, cut short or mislabelled.

A sound conversation is an optional system turn and then pairs of user and assistant turns,
or nothing.  The cheapest edits that lead there are found by interval parsing (CYK).  In the
grammar's normal form a symbol says from which point of such a conversation to which other one
a span of turns leads, and every rule joins two symbols that meet in the same point.  A cell
holds the least (cost, edits) of each symbol for one span.  Cells of single turns, closed under
insertions, are combined to those of longer and longer spans.

Long conversations are cut into segments, whose cells are combined like those of any other
span.  So no task has to hold a whole conversation's texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwatch.llm.stored import stored
from pairwatch.llm.texts import map_rows

#: What each edit costs, by its initial: keep, rerole to user or assistant, delete, insert an empty turn.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
#: Added for a truncated turn that is not deleted.
TRUNCATED_COST = 5

SEGMENT_TURNS = 1024
SEGMENT_CHARS = 1 << 22

# Points of a sound conversation: its start, after the system turn, after a user turn, after a pair.
_START, _SYSTEM, _USER, _PAIR = _POINTS = range(4)
_NEXT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _PAIR, (_PAIR, "u"): _USER}
_ENDS = (_START, _PAIR)
_SOUND_NEIGHBOURS = {"su", "ua", "au"}
_NAMES = {"u": "user", "a": "assistant"}
_SPACES = " \t\n\v\f\r"

Cell = dict[tuple[int, int], tuple[int, str]]

_TURN = "struct<turn long, role string, text string, fault string>"
_SEGMENT = f"conv_id long, part int, number int, turns array<{_TURN}>"
_REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "pieces array<struct<part int, number int, point int, edits string>>")
_REPAIRED = "conv_id long, part int, number int, place int, role string, text string"
_DIGEST = "conv_id long, sha256 string"


def _least(found: Iterable[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for symbol, edits in found:
        if symbol not in cell or edits < cell[symbol]:
            cell[symbol] = edits
    return cell


def combined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans taken as one."""
    return _least(((p, q), (cost + more, edits + then)) for (p, r), (cost, edits) in left.items()
                  for (r2, q), (more, then) in right.items() if r == r2)


@cache
def _insertions() -> Cell:
    """The cell of a span without turns: any number of inserted ones."""
    none = {(p, p): (0, "") for p in _POINTS}
    one = {(p, q): (COSTS["I"], "I") for (p, initial), q in _NEXT.items() if initial in _NAMES}
    step = none | one
    return reduce(lambda cell, _: combined(cell, step), _POINTS, none)


@cache
def turn_cell(initial: str, fault: str | None) -> Cell:
    """The cell of one turn, by the initial of its role and its fault, closed under insertions."""
    found = [((p, p), (COSTS["D"], "D")) for p in _POINTS]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        found += [((p, q), (COSTS["K"] + extra, "K")) for (p, i), q in _NEXT.items() if i == initial]
        found += [((p, q), (COSTS["R"] + extra, "R")) for (p, i), q in _NEXT.items() if i in _NAMES]
    return combined(combined(_insertions(), _least(found)), _insertions())


def parsed(turns: list[dict]) -> Cell:
    """The cell of a run of turns, bottom-up by the length of spans."""
    cells = [turn_cell(turn["role"][:1], turn["fault"]) for turn in turns]
    while len(cells) > 1:
        pairs = [combined(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(pairs) * 2:]
    return cells[0] if cells else _insertions()


def applied(turns: list[dict], point: int, edits: str) -> list[tuple[str, str]]:
    """The roles and texts that ``edits`` make of ``turns``, from a point of the conversation on."""
    out, rest = [], iter(turns)
    for edit in edits:
        turn = next(rest) if edit != "I" else None
        if edit == "D":
            continue
        initial = turn["role"][:1] if edit == "K" else "a" if point == _USER else "u"
        out.append((turn["role"] if edit == "K" else _NAMES[initial], turn["text"] if turn else ""))
        point = _NEXT[point, initial]
    return out


def _fault(text: Column, repeated: Column) -> Column:
    solid = F.rtrim(text, F.lit(_SPACES))
    return (F.when(solid == "", "blank").when(repeated, "duplicate")
            .when(~F.right(solid, F.lit(1)).isin(".", "!", "?"), "truncated"))


def segments(rows: DataFrame) -> DataFrame:
    """The turns of ``rows`` in order and with their faults, in segments of bounded size; stored."""
    filled = rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")))
    # A missing turn number comes before all others.
    placed = (filled.withColumn("_at", F.coalesce("turn", F.lit(-(1 << 63)).cast("long")))
              .withColumn("_same", F.md5(F.to_json(F.struct("conv_id", "role", "text")).cast("binary"))))
    copies = placed.groupBy("_same").agg(F.min("_at").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    repeated = F.coalesce(F.col("_at") > F.col("_first"), F.lit(False))
    ordered = (placed.join(copies, "_same", "left").withColumn("fault", _fault(F.col("text"), repeated)).drop("_first")
               .repartitionByRange("conv_id", "_at").withColumn("part", F.spark_partition_id())
               .sortWithinPartitions("conv_id", "_at", "role", "text"))

    def cut(rows: Iterator[dict]) -> Iterator[tuple]:
        held: list[dict] = []
        conv, before, chars, number, part = None, None, 0, 0, 0
        for row in rows:
            part = row.pop("part")
            here, this = row.pop("conv_id"), (row.pop("_same"), row.pop("_at"))
            # Copies with the number of the first one stand next to it.
            if this == before and row["fault"] != "blank":
                row["fault"] = "duplicate"
            before = this
            if held and (here != conv or len(held) == SEGMENT_TURNS or chars > SEGMENT_CHARS):
                yield conv, part, number, held
                held, chars, number = [], 0, number + 1
            conv = here
            held.append(row)
            chars += len(row["text"])
        if held:
            yield conv, part, number, held

    return stored(map_rows(ordered, cut, _SEGMENT, 64), "segments")


def reports(cut: DataFrame) -> DataFrame:
    """What is wrong with each conversation of a table of segments and how to repair it.

    ``gaps`` counts the turn numbers missing between the first and the last.  ``blank``,
    ``duplicate`` and ``truncated`` count turns by their first fault, ``illegal`` neighbours whose
    roles can't follow each other.  ``cost`` and ``audit`` are the cheapest edits; of equally cheap
    ones, the first in ASCII order.  ``pieces`` hold the edits of each segment.
    """
    faults = ("blank", "duplicate", "truncated")
    cells = "cells array<struct<p int, q int, cost long, edits string>>"
    facts = "first string, last string, low long, high long, numbers long, illegal long, blank long, duplicate long, truncated long"
    narrow = f"conv_id long, part int, number int, {facts}, {cells}"

    def measure(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            turns = row["turns"]
            initials = [t["role"][:1] for t in turns]
            numbers = {t["turn"] for t in turns} - {None}
            yield (row["conv_id"], row["part"], row["number"], initials[0], initials[-1], min(numbers, default=None),
                   max(numbers, default=None), len(numbers),
                   sum(a + b not in _SOUND_NEIGHBOURS for a, b in zip(initials, initials[1:])),
                   *(sum(t["fault"] == fault for t in turns) for fault in faults),
                   [{"p": p, "q": q, "cost": cost, "edits": edits} for (p, q), (cost, edits) in parsed(turns).items()])

    def combine(rows: Iterator[dict]) -> Iterator[tuple]:
        def report(conv: int | None, sums: dict, ways: dict) -> tuple:
            cost, audit, way = min((ways[q] for q in _ENDS if q in ways), key=lambda w: w[:2])
            pieces = []
            while way:
                way, piece = way
                pieces.append(piece)
            gaps = sums["high"] - sums["low"] + 1 - sums["numbers"] if sums["numbers"] else 0
            return conv, gaps, *(sums[fault] for fault in faults), sums["illegal"], cost, audit, pieces[::-1]

        conv, sums, ways = None, None, {}
        for row in rows:
            if sums and row["conv_id"] != conv:
                yield report(conv, sums, ways)
                sums = None
            if not sums:
                conv, sums, ways = row["conv_id"], row, {_START: (0, "", None)}
            else:
                sums["illegal"] += row["illegal"] + (sums["last"] + row["first"] not in _SOUND_NEIGHBOURS)
                # Segments come in order, so only the numbers at their border can be the same.
                sums["numbers"] += row["numbers"] - (row["low"] is not None and row["low"] == sums["high"])
                sums |= {"last": row["last"], "low": row["low"] if sums["low"] is None else sums["low"],
                         "high": sums["high"] if row["high"] is None else row["high"]}
                for fault in faults:
                    sums[fault] += row[fault]
            further: dict[int, tuple] = {}
            for cell in row["cells"]:
                if cell["p"] in ways:
                    cost, audit, way = ways[cell["p"]]
                    piece = {"part": row["part"], "number": row["number"], "point": cell["p"], "edits": cell["edits"]}
                    one = (cost + cell["cost"], audit + cell["edits"], (way, piece))
                    if cell["q"] not in further or one[:2] < further[cell["q"]][:2]:
                        further[cell["q"]] = one
            ways = further
        if sums:
            yield report(conv, sums, ways)

    measured = map_rows(cut, measure, narrow, 64).repartition("conv_id").sortWithinPartitions("conv_id", "part", "number")
    return map_rows(measured, combine, _REPORT, 64)


def repaired_turns(cut: DataFrame, found: DataFrame) -> DataFrame:
    """``conv_id``, ``role`` and ``text`` of all repaired turns; they stand in the order of ``part``, ``number``, ``place``."""
    pieces = found.select(F.explode("pieces").alias("piece")).select("piece.*")

    def edit(rows: Iterator[dict]) -> Iterator[tuple]:
        return ((row["conv_id"], row["part"], row["number"], place, role, text) for row in rows
                for place, (role, text) in enumerate(applied(row["turns"], row["point"], row["edits"])))

    return map_rows(cut.join(pieces, ["part", "number"]), edit, _REPAIRED)


def digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's repaired turns, one ``role:text`` a line.

    Turns are read in order and not held, so a conversation may have any length.
    """

    def digest(rows: Iterator[dict]) -> Iterator[tuple]:
        conv, running = None, None
        for row in rows:
            if running and row["conv_id"] != conv:
                yield conv, running.hexdigest()
                running = None
            if running:
                running.update(b"\n")
            else:
                conv, running = row["conv_id"], sha256()
            running.update(f"{row['role']}:{row['text']}".encode())
        if running:
            yield conv, running.hexdigest()

    return map_rows(turns.repartition("conv_id").sortWithinPartitions("conv_id", "part", "number", "place"), digest, _DIGEST)


def repair(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The report on every conversation of ``rows`` (conv_id, turn, role, text) and the repaired turns.

    Turns are taken by number, null first, and those with the same number by role and text.  A
    null role or text reads as one space, rows without a conv_id as one conversation.  Turns are
    alike if both role and text are.  An empty table gives empty results.
    """
    cut = segments(rows)
    found = stored(reports(cut), "repair-reports")
    return found.drop("pieces"), repaired_turns(cut, found)
