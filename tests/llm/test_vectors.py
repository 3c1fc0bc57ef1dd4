"""Codes and whitening of embedding vectors, against direct computations. All vectors are drawn for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from itemweave.llm import char_polynomial, vector_codes, whitening
from itemweave.llm.vectors import is_finite

TABLE = "vec_id long, embedding array<float>, label int, codes string, deviation string"


@pytest.fixture
def vectors_of(spark):
    def build(vectors, ids=None):
        rows = [(i if ids is None else ids[i], vector, i % 3 or None, "own", "own") for i, vector in enumerate(vectors)]
        return spark.createDataFrame(rows, TABLE)

    return build


@pytest.fixture
def odd_vectors(vectors_of):
    """Null, empty, short, equal, zero and non-finite vectors, and repeated or missing ids."""
    good = np.random.default_rng(1).normal(0, 0.3, (20, 20)).tolist()
    nan, infinite = [float("nan")] * 20, [float("inf")] + [0.0] * 19
    odd = [None, [], [0.5], [None] * 20, nan, infinite, [0.0] * 20, good[0], good[0], [1e30] * 20]
    return vectors_of(good + odd, [*range(20), 20, 21, 22, 23, 24, 25, 26, 0, 0, None])


def direct_codes(points, parts=16, entries=64, rounds=2):
    """Every part compared with every entry."""
    points = points.reshape(len(points), parts, -1)
    books = points[:entries].copy()
    for turn in range(rounds + 1):
        apart = ((points[:, None] - books) ** 2).sum(axis=3)
        codes = apart.argmin(axis=1)
        if turn == rounds:
            return books.transpose(1, 0, 2), codes, apart.min(axis=1)
        for part in range(parts):
            for entry in range(len(books)):
                if (own := codes[:, part] == entry).any():
                    books[entry, part] = points[own, part].sum(axis=0) // own.sum()


@pytest.mark.parametrize("step", [1 / 512, 1 / 4])
def test_codes_equal_a_full_search(vectors_of, step):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(0, 0.2, (700, 32)) // step * step).astype(np.float32)  # coarse steps give many ties
    table = vectors_of(vectors.tolist()).repartition(5)
    books = vector_codes.learn_codebooks(table)
    points = np.floor(256 * vectors.astype(float)).astype(np.int64)
    entries, codes, errors = direct_codes(points)
    assert (books.entries == entries).all()
    rows = vector_codes.encode_vectors(table, books).orderBy("vec_id").collect()
    assert [list(row.codes) for row in rows] == codes.tolist()
    assert [row.error for row in rows] == errors.sum(axis=1).tolist()
    assert (((books.decode(codes) - points) ** 2).sum(axis=1) == errors.sum(axis=1)).all()


def test_codes_of_odd_vectors(odd_vectors):
    books = vector_codes.learn_codebooks(odd_vectors)
    rows = vector_codes.encode_vectors(odd_vectors, books).collect()
    assert len(rows) == 26 and all(row.error == 0 for row in rows)  # fewer vectors than entries
    none = odd_vectors.limit(0)
    assert vector_codes.encode_vectors(none, vector_codes.learn_codebooks(none)).collect() == []


def test_primes_and_polynomial(spark):
    assert char_polynomial.primes_below(30, 10) == [29, 23, 19, 17, 13, 11, 7, 5, 3, 2]
    matrix = np.diag([5, 5, 5, 2, 0]).tolist()
    polynomial = char_polynomial.characteristic_polynomial(spark, matrix)
    assert polynomial == [int(value) for value in np.poly([5, 5, 5, 2, 0])[::-1]]
    assert np.allclose([float(root) for root in char_polynomial.largest_roots(polynomial, 9)], [5, 5, 5, 2, 0])


def test_whitening_equals_a_direct_computation(vectors_of):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(0, 0.2, (400, 12)) @ draw.normal(0, 1, (12, 12)) + 3).astype(np.float32)
    table = vectors_of(vectors.tolist()).repartition(3)
    found = whitening.fit_whitening(table)
    points = np.floor(1024 * vectors.astype(float))
    values, directions = np.linalg.eigh(np.cov(points.T, bias=True))
    assert np.allclose([float(value) for value in found.variances], values[::-1][:8], rtol=1e-12)
    assert np.allclose(found.explained, values[::-1][:8] / values.sum())
    rows = whitening.whiten(table, found).orderBy("vec_id").collect()
    direct = (points - points.mean(axis=0)) @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert np.allclose(np.abs([row.whitened for row in rows]), np.abs(direct), atol=1e-8)
    exact = [sum((400 * int(x) - int(total)) ** 2 for x, total in zip(point, points.sum(axis=0))) for point in points]
    assert [int(row.deviation) for row in rows] == exact
    assert whitening.identity_error(whitening.whiten(table, found), 8) < 1e-9


def test_whitening_of_odd_vectors(spark, odd_vectors, vectors_of):
    found = whitening.fit_whitening(odd_vectors)
    assert found.moments.count == 26
    assert whitening.whiten(odd_vectors, found).count() == 26
    none = odd_vectors.limit(0)
    assert whitening.whiten(none, whitening.fit_whitening(none)).collect() == []
    same = vectors_of([[0.5, 1.0]] * 4)
    found = whitening.fit_whitening(same)
    rows = whitening.whiten(same, found).collect()
    assert found.explained == [0, 0] and [row.whitened for row in rows] == [[None, None]] * 4
    assert whitening.identity_error(whitening.whiten(same, found), 2) == 0


def test_vectors_without_odd_components(odd_vectors):
    assert odd_vectors.where(is_finite(odd_vectors["embedding"])).count() == 26
