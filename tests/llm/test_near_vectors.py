"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from itemweave.llm.near_vectors import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def test_links_and_groups_equal_a_comparison_of_all_pairs(spark, scratch):
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((60, 24))
    vectors = np.repeat(centres, 12, axis=0) + draw.standard_normal((720, 24)) * np.repeat(draw.uniform(0, 0.25, 60), 12)[:, None]
    vectors[5] = vectors[4]
    vectors = vectors.astype(np.float32)
    labels = draw.integers(0, 2, 720)
    ids = draw.permutation(720)
    rows = [(int(i), v.tolist(), int(k), "own") for i, v, k in zip(ids, vectors, labels)]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, SCHEMA), scratch).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    group = ids.copy()
    while not np.array_equal(group, lower := np.where(near, group, 9999).min(axis=1)):
        group = lower
    assert {i: (r.n_links, r.component_id) for i, r in found.items()} == {int(i): (int(n) - 1, int(g)) for i, n, g in zip(ids, near.sum(axis=1), group)}


def test_odd_rows_link_with_nothing(spark, scratch):
    odd = [None, [], [0.0, 0.0], [1.0, None], [1.0, float("nan")], [float("inf"), 1.0], [1.0, 2.0, 3.0]]
    rows = [(i, v, 1, None) for i, v in enumerate(odd)] + [(20, [1.0, 2.0], None, None), (None, [1.0, 2.0], 1, None)]
    rows += [(30, [1e-30, 2e-30], 1, None), (31, [1e30, 2e30], 1, None), (32, [1.0, 2.0], 1, None), (32, [1.0, 2.0], 1, None)]
    found = near_vectors(spark.createDataFrame(rows, SCHEMA), scratch).collect()
    assert len(found) == len(rows)
    assert all(r.n_links == 0 and r.component_id == r.vec_id for r in found if r.vec_id is None or r.vec_id < 30)
    assert {(r.n_links, r.component_id) for r in found if r.vec_id is not None and r.vec_id >= 30} == {(3, 30)}
    assert near_vectors(spark.createDataFrame([], SCHEMA), type(scratch)(spark, "test")).count() == 0


def test_pairs_in_a_large_tight_cluster_are_found(spark, scratch):
    draw = np.random.default_rng(2)
    spread = draw.standard_normal((20_000, 64)) / 8
    spread[1::2][:1000] = spread[::2][:1000] + draw.standard_normal((1000, 64)) * 0.06
    vectors = (spread + 3 * np.eye(64)[0]).astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    near = [np.flatnonzero(unit[at : at + 2000] @ unit.T >= 0.98) for at in range(0, 20_000, 2000)]
    links = sum(map(len, near)) - 20_000
    rows = [(i, v, 1, None) for i, v in enumerate(vectors.tolist())]
    found = near_vectors(spark.createDataFrame(rows, SCHEMA), scratch, window=2).agg({"n_links": "sum"}).first()[0]
    assert links > 1500 and found > 0.99 * links
