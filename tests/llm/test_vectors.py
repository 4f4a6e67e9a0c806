"""Recall of the vector search against brute force."""

import numpy as np
import pytest

from gridlens.llm import vectors


@pytest.mark.parametrize("recall", [0.999, 1])
def test_links_of_scattered_vectors(spark, monkeypatch, recall):
    monkeypatch.setattr(vectors, "CELL", 30)
    make = np.random.default_rng(8)
    points = make.normal(size=(900, 32))
    # Near copies without any clusters around them, at all similarities near the limit.
    near = points + make.normal(size=(900, 32)) * make.uniform(0.05, 0.3, size=(900, 1))
    every = np.concatenate((points, near))
    unit = every / np.linalg.norm(every, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98)
    np.fill_diagonal(links, False)
    rows = spark.createDataFrame([(i, p.tolist(), 1, None) for i, p in enumerate(every)], "vec_id long, embedding array<double>, label int, id int")
    found = {r.vec_id: r.n_links for r in vectors.near_duplicates(rows, recall=recall).collect()}
    n_links = links.sum(axis=1)
    met = sum(found.values())
    assert all(found[i] <= n_links[i] for i in range(1800)) and n_links.sum() > 800
    assert met == n_links.sum() if recall == 1 else met >= 0.99 * n_links.sum()


def test_a_search_with_a_target_recall_visits_fewer_cells():
    make = np.random.default_rng(9)
    points = make.normal(size=(4000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    index = vectors.MultiIndex(points, 10)
    visited = [np.mean([len(cells) for cells in index.search(points[:500], index.reach(points, 0.98, recall))[1]]) for recall in (0.999, 1)]
    assert visited[0] * 4 < visited[1] <= 100
