from __future__ import annotations

import numpy as np

from cohortlens.llm import vectors
from cohortlens.llm.links import local_roots


def test_links_and_groups_match_all_pairs(corpus, spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 40)  # many blocks and two levels of intervals
    random = np.random.default_rng(3)
    base = random.normal(size=(60, 8)) * [9, 5, 3, 1, 1, 1, 1, 1]
    near = [base[random.integers(60)] * random.uniform(0.1, 9) + random.normal(size=8) * random.choice([0, 0.5, 1.5]) for _ in range(700)]
    matrix = np.vstack([base, near])
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0], [float("inf")] * 8]
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)] + [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    root = local_roots(len(matrix), *np.nonzero(linked))
    assert got == {i: (int(linked[i].sum()), int(root[i])) for i in range(len(matrix))} | {1000 + i: (0, 1000 + i) for i in range(len(odd))}


def test_empty_table(corpus, spark):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_each_length_is_compared(corpus, spark):
    rows = [(n, [1.0, float(n % 2)]) for n in range(4)] + [(10, [1.0, 0.0, 0.0]), (11, [1.0, 0.0, 0.0]), (12, [2.0, 0.1, 0.0]), (13, [5.0])]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    expected = [(0, 1, 0), (1, 1, 1), (2, 1, 0), (3, 1, 1), (10, 2, 10), (11, 2, 10), (12, 2, 10), (13, 0, 13)]
    assert sorted(tuple(r) for r in found) == expected
