"""The nine-rating example: known cosines, predictions and metrics, with and without the cap."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from itemweave.operators import predict, similarity

# Training ratings (user, movie, rating); user ids have gaps on purpose.
TRAIN = [
    (1, 10, 3.0), (2, 10, 4.0),
    (1, 20, 4.0), (2, 20, 3.0),
    (7, 30, 5.0),
    (2, 40, 3.0), (7, 40, 4.0),
    (9, 50, 2.0),
    (9, 60, 5.0),
]
# Held-out rows (user, movie, actual rating).
TEST = [(1, 40, 4.0), (7, 10, 3.0), (2, 30, 3.5), (1, 30, 2.0), (99, 10, 5.0), (1, 70, 3.0)]

COSINES = {(10, 20): 0.96, (10, 40): 0.48, (20, 40): 0.36, (30, 40): 0.80, (50, 60): 1.00}


@pytest.fixture(scope="module")
def frames(spark):
    schema = "user_id long, movie_id long, rating double"
    return spark.createDataFrame(TRAIN, schema), spark.createDataFrame(TEST, schema)


def _scored(train, test, k):
    pairs = similarity.exact_item_pairs(train, 1.2)
    graph = similarity.top_k_edges(similarity.symmetric_edges(pairs), k)
    return predict.score_targets(test, predict.target_evidence(test, graph, train))


def test_cosines_and_distances(frames):
    train, _ = frames
    got = {(r.movie_i, r.movie_j): (r.cosine_sim, r.distance)
           for r in similarity.exact_item_pairs(train, 1.2).collect()}
    assert set(got) == set(COSINES)
    for pair, cos in COSINES.items():
        assert got[pair][0] == pytest.approx(cos, abs=1e-12)
        assert got[pair][1] == pytest.approx(math.sqrt(max(0.0, 2 - 2 * cos)), abs=1e-12)


@pytest.mark.parametrize("k, expected", [
    (None, {(1, 40): 3.428571, (7, 10): 4.0, (2, 30): 3.0}),
    (2, {(1, 40): 3.0, (7, 10): 4.0, (2, 30): 3.0}),
])
def test_predictions_and_fallbacks(frames, k, expected):
    train, test = frames
    rows = {(r.user_id, r.movie_id): r for r in _scored(train, test, k).collect()}
    assert len(rows) == len(TEST)
    for key, pred in expected.items():
        assert not rows[key].is_fallback
        assert rows[key].pred_rating == pytest.approx(pred, abs=1e-6)
    for key in [(1, 30), (99, 10), (1, 70)]:
        assert rows[key].is_fallback and rows[key].pred_rating == 3.0


@pytest.mark.parametrize("k, all_rows, covered", [
    (None, (1.046942, 0.845238), (0.724921, 0.690476)),
    (2, (1.099242, 0.916667), (0.866025, 0.833333)),
])
def test_metrics_over_all_and_covered_rows(frames, k, all_rows, covered):
    train, test = frames
    scored = _scored(train, test, k)
    m = predict.error_metrics(scored).first()
    assert (m.rmse, m.mae) == pytest.approx(all_rows, abs=1e-6)
    c = predict.error_metrics(predict.covered_only(scored)).first()
    assert (c.rmse, c.mae) == pytest.approx(covered, abs=1e-6)


def test_cap_applies_before_history(frames):
    train, _ = frames
    pairs = similarity.exact_item_pairs(train, 1.2)
    graph = similarity.top_k_edges(similarity.symmetric_edges(pairs), 2)
    kept = [r.neighbor_id for r in graph.where(F.col("movie_id") == 40).orderBy("rank").collect()]
    assert kept == [30, 10]


def test_coverage_reasons(frames):
    train, test = frames
    pairs = similarity.exact_item_pairs(train, 1.2)
    graph = similarity.top_k_edges(similarity.symmetric_edges(pairs), None)
    cov = {r.reason: r.test_rows for r in predict.prediction_coverage(_scored(train, test, None), train,
                                                                      graph).collect()}
    assert cov == {"covered": 3, "unseen_user": 1, "unseen_movie": 1, "no_neighbors": 0, "no_rated_neighbor": 1}
