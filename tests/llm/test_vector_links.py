import numpy as np
import pytest

from pairwatch.llm.vector_links import link_vectors


def by_hand(rows):
    """Links between all pairs, and the smallest id that they lead to."""
    def unit(vector):
        x = np.array([np.nan if v is None else v for v in vector or ()], float)
        if not (x.size and np.isfinite(x).all() and x.any()):
            return None
        x = x / np.abs(x).max()
        return x / np.linalg.norm(x)

    units = [unit(v) if label is not None else None for _, v, label in rows]
    near = [[b for b in range(len(rows)) if a != b and units[a] is not None and units[b] is not None and rows[a][2] == rows[b][2]
             and len(units[a]) == len(units[b]) and units[a] @ units[b] >= 0.98] for a in range(len(rows))]
    lowest = [row[0] for row in rows]
    changed = True
    while changed:
        changed = False
        for a, others in enumerate(near):
            for b in others:
                if lowest[b] is not None and (lowest[a] is None or lowest[b] < lowest[a]):
                    lowest[a], changed = lowest[b], True
    return sorted(((row[0], len(others), low, row[0] == low) for row, others, low in zip(rows, near, lowest)), key=str)


@pytest.mark.parametrize("tile_rows", [2048, 40])
def test_links_equal_a_comparison_of_all_pairs(spark, tile_rows):
    """Groups of near copies, exact and scaled copies, chains, odd vectors, repeated and missing ids; also in many tiles."""
    rng = np.random.default_rng(4)
    rows = []
    for size in (1, 2, 5, 150):
        for label in (0, 1, None):
            centre = rng.normal(size=20)
            rows += [(centre + rng.normal(size=20) * 0.1, label) for _ in range(size)]
            rows += [(centre * scale, label) for scale in (1, 1, 3)]
    for step in range(40):
        rows.append((np.array([np.cos(step / 8), np.sin(step / 8), *np.zeros(18)]), 1))
    rows += [(rng.normal(size=20), 0) for _ in range(100)]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(rows)]
    odd = [None, [], [0.0] * 20, [None, *[1.0] * 19], [float("nan"), *[1.0] * 19], [float("inf"), *[1.0] * 19], [1.0], [2.0],
           [1e300] * 3, [1e-300] * 3]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)]
    rows += [(5, rows[40][1], rows[40][2]), (None, rows[60][1], rows[60][2]), (None, [1.0, 5.0], 1)]
    table = spark.createDataFrame([(*row, 7) for row in rows], "vec_id long, embedding array<double>, label int, node int")
    found = sorted(map(tuple, link_vectors(table.repartition(3), tile_rows=tile_rows).collect()), key=str)
    want = by_hand(rows)
    assert [pair for pair in zip(found, want, strict=True) if pair[0] != pair[1]] == []


def test_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
