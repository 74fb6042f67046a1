"""Nearest neighbours against a comparison with every row."""

from __future__ import annotations

import numpy as np
import pytest

from marketlens.llm import vector_search
from marketlens.llm.vector_search import chi_square_quantile, nearest_neighbours

VECTORS = "vec_id long, embedding array<double>, v string, cell int, id string"


def vectors(seed: int = 1) -> list[tuple]:
    """Clusters, a third of all rows alike, and odd rows, made up for the test."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((12, 16))
    rows = [list(map(float, centres[i % 12] + 0.3 * rng.standard_normal(16))) for i in range(600)]
    rows += [rows[0]] * 300 + [[3 * x for x in rows[1]], [1e200 * x for x in rows[2]], [1e-200 * x for x in rows[3]]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16, [1.0] * 15, rows[4][:15] + [None]]
    return [(i, row, "x", 7, None) for i, row in enumerate(rows + odd)] + [(None, rows[5], "x", 7, None), (20, rows[20], "x", 7, None)]


def plain_neighbours(rows: list[tuple], every: int, k: int) -> dict:
    usable = {i: np.array(v, float) for i, v, *_ in rows
              if i is not None and v and len(v) == 16 and None not in v and np.isfinite(v).all() and np.any(v)}
    unit = {i: (v / np.abs(v).max()) / np.linalg.norm(v / np.abs(v).max()) for i, v in usable.items()}
    score = lambda q, i: float((unit[i] * unit[q]).sum())
    return {q: sorted(((-score(q, i), i) for i in unit if i != q))[:k] for q in unit if q % every == 0}


@pytest.mark.parametrize("block_values", [4_000_000, 1_000])
def test_finds_what_a_full_comparison_finds(spark, monkeypatch, block_values):
    monkeypatch.setattr(vector_search, "BLOCK_VALUES", block_values)
    table = spark.createDataFrame(vectors(), VECTORS)
    found = nearest_neighbours(table, table.where("vec_id % 5 = 0"), k=4).collect()
    truth = plain_neighbours(vectors(), 5, 4)
    assert len(found) == sum(map(len, truth.values())) and [r.rank for r in found if r.query_id == 10] == [1, 2, 3, 4]
    hits = sum(r.vec_id in [i for _, i in truth[r.query_id]] for r in found)
    assert hits >= 0.98 * len(found)
    alike = [(r.vec_id, round(r.score, 12)) for r in sorted(found, key=lambda r: r.rank) if r.query_id == 700]
    assert alike == [(0, 1), (600, 1), (601, 1), (602, 1)]  # of equal vectors, those with the smallest ids
    for r in found:
        assert abs(r.score + truth[r.query_id][r.rank - 1][0]) < 0.2


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    rows = [(r.query_id, r.rank, r.vec_id) for r in nearest_neighbours(table, table.where("vec_id = 1")).collect()]
    assert sorted(rows) == [(1, 1, 2), (1, 2, 3)]
    assert nearest_neighbours(table.limit(0), table).count() == 0
    assert nearest_neighbours(table, table.limit(0)).count() == 0


def test_chi_square_quantiles():
    assert chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=1e-3)
    assert chi_square_quantile(0.5, 2) == pytest.approx(1.386, abs=1e-3)
