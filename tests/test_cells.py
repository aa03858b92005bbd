import numpy as np
import pytest

from vectorlane.operators import cells
from vectorlane.operators.cells import cells_in_reach, neighbouring_cells
from vectorlane.operators.pairs import similar_pairs_exact

REACH = 0.5


def points(count=400, dim=6):
    rng = np.random.default_rng(11)
    middles = rng.standard_normal((20, dim)) * 3
    found = middles[rng.integers(0, 20, count)] + 0.3 * rng.standard_normal((count, dim))
    found[: count // 3] = middles[0] + 0.05 * rng.standard_normal((count // 3, dim))
    return found.astype(np.float32)


def close_pairs(vectors):
    wide = vectors.astype(np.float64)
    apart = np.sqrt(((wide[:, None] - wide[None]) ** 2).sum(axis=2))
    return {(f"k{a:03d}", f"k{b:03d}") for a, b in zip(*np.nonzero(apart <= REACH)) if a < b}


def table(spark, vectors):
    return spark.createDataFrame([(f"k{i:03d}", v.tolist()) for i, v in enumerate(vectors)], "id string, v array<float>")


def test_cells_in_reach_leave_out_no_neighbour():
    vectors = points().astype(np.float64)
    home, near = cells_in_reach(vectors, vectors[::15], REACH)
    for a, b in close_pairs(points()):
        assert near[int(a[1:]), home[int(b[1:])]]
    assert near.mean() < 0.5


def test_close_rows_share_one_cell(spark, monkeypatch):
    monkeypatch.setattr(cells, "TASK_ROWS", 50)
    vectors = points()
    placed = neighbouring_cells(table(spark, vectors), "id", "v", REACH).select("id", "_cell", "_home").collect()
    homes = {row.id: row._cell for row in placed if row._home}
    visits = {(row.id, row._cell) for row in placed if not row._home}
    assert len(homes) == len(vectors) == sum(row._home for row in placed)
    for a, b in close_pairs(vectors):
        assert (homes[a] == homes[b]) + ((a, homes[b]) in visits) + ((b, homes[a]) in visits) == 1


@pytest.mark.parametrize("block_rows", [20, 4096])
def test_pairs_equal_brute_force_with_a_crowded_cell(spark, block_rows):
    vectors = points()
    found = similar_pairs_exact(table(spark, vectors), "id", "v", REACH, block_rows=block_rows).collect()
    assert len(found) == len({(row.key_a, row.key_b) for row in found})
    assert {(row.key_a, row.key_b) for row in found} == close_pairs(vectors)


def test_rows_moved_per_vector_stay_flat(spark):
    rng = np.random.default_rng(2)
    moved = []
    for count in (400, 1600):
        vectors = (rng.integers(0, count // 10, (count, 1)) * 5 + rng.standard_normal((count, 4)) * 0.2).astype(np.float32)
        moved.append(neighbouring_cells(table(spark, vectors), "id", "v", 0.1).count() / count)
    assert moved[1] < 1.5 * moved[0] < 4


def test_no_rows(spark):
    rows = spark.createDataFrame([("a", None), ("b", [float("nan"), 1.0])], "id string, v array<float>")
    assert similar_pairs_exact(rows, "id", "v", REACH).collect() == []
