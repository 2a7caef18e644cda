"""Packing pieces of documents into training sequences of a fixed capacity.

Only the histogram of lengths decides how pieces are combined.  Patterns of up to three
lengths that fill a sequence are enumerated, and non-negative least squares finds how often
to repeat each so that together they use up the histogram.  Repeats are rounded down, and a
pattern is used only while it fills sequences to the last id; the pieces left over go where
the least room that takes them is.  Of several shares of the repeats, the largest that needs the
fewest sequences is taken.  The plan is a small table of
runs, whatever the number of pieces, and Spark joins the pieces to it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Lengths are fitted in so many steps of equal width.
STEPS = 128
#: Parts of the fitted repeats that patterns may use up; the rest keeps lengths at hand to fill gaps.
FITTED = (1.0, 0.9, 0.75, 0.5, 0.25, 0.1, 0.05, 0.0)
#: Pieces of one length are numbered in groups of about so many, so that a common length is shared out.
GROUP_PIECES = 1 << 20


class Run(NamedTuple):
    """Pieces ``first_rank`` on of a length go to sequences ``first_sequence`` on, one each."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


def patterns(steps: int) -> list[tuple[int, ...]]:
    """All ways to fill ``steps`` with one to three lengths, the longest first."""
    found = [(steps,)]
    found += [(steps - b, b) for b in range(1, steps // 2 + 1)]
    found += [(steps - b - c, b, c) for c in range(1, steps // 3 + 1) for b in range(c, (steps - c) // 2 + 1)]
    return found


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |ax - b|, by the active-set method of Lawson and Hanson."""
    x = np.zeros(a.shape[1])
    active: list[int] = []
    slack = 1e-9 * max(np.abs(a.T @ b).max(initial=0), 1)
    for _ in range(3 * a.shape[1]):
        gradient = a.T @ (b - a @ x)
        gradient[active] = 0
        if gradient.max(initial=0) <= slack:
            break
        active.append(int(gradient.argmax()))
        while active:
            solved = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            if solved.min() > 0:
                break
            # Go towards the solution until the first value reaches zero, and let that one go.
            now, down = x[active], solved <= 0
            step = (now[down] / np.maximum(now[down] - solved[down], 1e-300)).min()
            x[active] = now + step * (solved - now)
            active = [i for i in active if x[i] > slack * 1e-3]
            x[np.setdiff1d(np.arange(len(x)), active)] = 0
        x[:] = 0
        if active:
            x[active] = solved
    return x


def plan(histogram: dict[int, int], capacity: int, steps: int = STEPS) -> list[Run]:
    """Runs that place every piece of a histogram {length: count} in a sequence."""
    width = -(-capacity // steps)
    wanted = np.zeros(steps)
    for length, count in histogram.items():
        wanted[-(-length // width) - 1] += count
    choices = patterns(steps)
    matrix = np.zeros((steps, len(choices)))
    for column, choice in enumerate(choices):
        for part in choice:
            matrix[part - 1, column] += 1
    repeats = nonnegative_least_squares(matrix, wanted)
    used = [(choices[column], repeats[column]) for column in np.argsort(-repeats, kind="stable") if repeats[column] > 0]
    least = -(-sum(length * count for length, count in histogram.items()) // capacity)
    best: tuple[int, list[Run]] | None = None
    for share in FITTED:
        found = _placed(histogram, capacity, width, [(parts, int(times * share + 1e-6)) for parts, times in used])
        if best is None or found[0] < best[0]:
            best = found
        if best[0] == least:
            break
    return best[1]


def _placed(histogram: dict[int, int], capacity: int, width: int,
            repeats: list[tuple[tuple[int, ...], int]]) -> tuple[int, list[Run]]:
    """How many sequences the pieces need if patterns are repeated so often at most, and the runs."""
    left = dict(histogram)
    used: dict[int, int] = defaultdict(int)
    runs: list[Run] = []
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free ids: [(first sequence, count)]
    rooms: list[int] = []  # the keys of room that hold sequences, in order
    sequences = 0

    def put(length: int, count: int, sequence: int, free: int) -> None:
        runs.append(Run(length, used[length], count, sequence, capacity - free))
        used[length] += count
        left[length] -= count

    def open_room(free: int, sequence: int, count: int) -> None:
        if free and count:
            if not room[free]:
                insort(rooms, free)
            room[free].append((sequence, count))

    lengths = sorted(left)
    for choice, rest in repeats:
        while rest > 0:
            # Each part takes the longest piece of its step, and the last one the longest that
            # fits the room left.  A run lasts until one of the lengths is used up.
            parts: list[int] = []
            for i, part in enumerate(choice):
                highest = capacity - sum(parts) if i and i == len(choice) - 1 else part * width
                fits = (n for n in reversed(lengths[:bisect_right(lengths, highest)]) if left[n] > parts.count(n))
                parts.append(next(fits, 0))
            if not all(parts) or sum(parts) < capacity:
                break
            count = min(rest, *(left[n] // parts.count(n) for n in parts))
            free = capacity
            for length in parts:
                put(length, count, sequences, free)
                free -= length
            open_room(free, sequences, count)
            sequences += count
            rest -= count

    for length in reversed(lengths):
        while left[length]:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                count, each = (left[length] // each, each) if left[length] >= each else (1, left[length])
                for i in range(each):
                    put(length, count, sequences, capacity - i * length)
                open_room(capacity - each * length, sequences, count)
                sequences += count
                continue
            free = rooms[at]
            sequence, there = room[free].pop()
            if not room[free]:
                rooms.pop(at)
            count = min(there, left[length])
            put(length, count, sequence, free)
            open_room(free, sequence + count, there - count)
            open_room(free - length, sequence, count)
    return sequences, runs


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each in a sequence.

    ``pieces`` have ``doc_id``, ``piece`` and ``length`` from 1 to ``capacity``; it is read
    several times, so it should be a stored table.  Offsets leave no gaps.  The plan and the
    offsets of groups are broadcast: their size depends on ``capacity``, and grows by one row
    for each ``GROUP_PIECES`` pieces.
    """
    spark = pieces.sparkSession
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    groups = np.array([max(1, -(-histogram.get(length, 0) // GROUP_PIECES)) for length in range(capacity + 1)])
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)[F.col("length")]))
    counts = grouped.groupBy("length", "_group").count()
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select(F.col("length").alias("_length"), F.col("_group").alias("_in"),
                           F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    runs = spark.createDataFrame(plan(histogram, capacity) if histogram else [],
                                 "run_length int, first_rank long, count long, first_sequence long, offset long")
    inside = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece")) - 1
    ranked = (grouped.withColumn("_inside", inside)
              .join(F.broadcast(firsts), (F.col("length") == F.col("_length")) & (F.col("_group") == F.col("_in")))
              .withColumn("_rank", F.col("_first") + F.col("_inside")))
    place = ((F.col("length") == F.col("run_length")) & (F.col("_rank") >= F.col("first_rank"))
             & (F.col("_rank") < F.col("first_rank") + F.col("count")))
    return ranked.join(F.broadcast(runs), place).select(
        *(ranked[name] for name in pieces.columns),
        (F.col("first_sequence") + F.col("_rank") - F.col("first_rank")).alias("sequence_id"), "offset")
