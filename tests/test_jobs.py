"""Jobs that write results, resume, or need a graph with many edges: recomputed from what they write."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from itemweave.config import LshConfig, min_cosine
from itemweave.functions import text
from itemweave.operators import cleaning, predict, similarity
from itemweave.plans import backtest, holdout, ratings

DENSE = LshConfig(threshold=1.4)


def _new_folder(spark, job: str, before: set[str]) -> str:
    (folder,) = _folders(spark, job) - before
    return folder


def _folders(spark, job: str) -> set[str]:
    import glob

    return set(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/itemweave/{job}/*"))


def _predict_by_hand(spark, folder: str) -> dict:
    """Predictions from the written split and edges, one target at a time."""
    split = spark.read.schema(holdout.SPLIT_SCHEMA).parquet(f"{folder}/split").collect()
    edges = {}
    for e in spark.read.parquet(f"{folder}/edges").collect():
        edges.setdefault(e.movie_id, []).append((e.neighbor_id, e.cosine_sim))
    rated = {(r.user_id, r.movie_id): r.rating for r in split if not r.is_test}
    out = {}
    for r in (r for r in split if r.is_test):
        found = [(c, rated[r.user_id, j]) for j, c in edges.get(r.movie_id, []) if (r.user_id, j) in rated]
        out[r.user_id, r.movie_id] = sum(c * x for c, x in found) / sum(c for c, _ in found) if found else None
    return out


def test_equal_cosines_tie_and_do_not_pass_their_own_threshold(spark):
    # 1000 made-up pairs whose cosine is 1/2, from different products and lengths.
    rows = [(float(k * n), float(2 * k * k), float(2 * n * n)) for k in range(1, 11) for n in range(1, 101)]
    cosine = similarity.cosine(F.col("dot"), F.col("a"), F.col("b"))
    (value,) = spark.createDataFrame(rows, "dot double, a double, b double").select(cosine).distinct().collect()
    assert value[0] == min_cosine(1.0) == 0.5
    exact = spark.createDataFrame([(7.0 * k, 25.0 * k, 25.0 * k) for k in range(1, 200)], "dot double, a double, b double")
    assert exact.where(cosine > min_cosine(1.2)).count() == 0


def test_prototype_scores_only_covered_rows(spark, small_dir):
    before = _folders(spark, "prototype_eval")
    rows = holdout.prototype_eval(spark, small_dir, DENSE.with_(top_k=None, num_hash_tables=3)).collect()
    expected = {k: p for k, p in _predict_by_hand(spark, _new_folder(spark, "prototype_eval", before)).items() if p is not None}
    assert len(rows) == len(expected) > 50
    assert all(math.isclose(r.pred_rating, expected[r.user_id, r.movie_id]) for r in rows)


def test_both_ways_to_find_evidence_agree(spark):
    draw = random.Random(1)
    # Movie 0 is rated by everyone and is everyone's neighbour.
    train = [(u, m, draw.randrange(1, 10) / 2) for u in range(40) for m in {0, *draw.sample(range(1, 30), 5)}]
    targets = [(u, m) for u in range(40) for m in draw.sample(range(30), 3)]
    graph = [(a, b, draw.random()) for a in range(30) for b in range(30) if a != b and (0 in (a, b) or draw.random() < 0.3)]
    frames = (spark.createDataFrame(targets, "user_id long, movie_id long"), spark.createDataFrame(graph, "movie_id long, neighbor_id long, cosine_sim double"),
              spark.createDataFrame(train, "user_id long, movie_id long, rating double"))
    expected = sorted(predict.target_evidence(*frames).collect())
    assert sorted(predict.history_evidence(*frames).collect()) == expected
    assert sorted(predict.history_evidence(*frames, ratings_per_key=2).collect()) == expected
    whole, split = (predict.recommend_top_n(frames[2], frames[1], 5, raters_per_key=n) for n in (1000, 7))
    assert sorted((r.user_id, r.rank, r.movie_id, r.evidence) for r in split.collect()) == sorted(
        (r.user_id, r.rank, r.movie_id, r.evidence) for r in whole.collect())


def test_unit_vectors_have_length_one_in_index_order(spark, small_dir):
    for row in ratings.unit_vectors(spark, small_dir).limit(200).collect():
        assert math.isclose(sum(x * x for x in row.unit_values), 1.0) and row.indices == sorted(row.indices)


def _ratings_folder(spark, path, rows):
    """A data folder with made-up ratings (user, movie, rating) and their catalog."""
    spark.createDataFrame(rows, "user_id long, movie_id long, rating double").withColumn(
        "rated_at", F.timestamp_seconds(F.lit(1_700_000_000) + F.col("movie_id"))).write.parquet(f"{path}/movie_ratings.parquet")
    spark.createDataFrame([(m, "made up", "Drama") for m in {r[1] for r in rows}], "movie_id long, title string, genres string").write.parquet(
        f"{path}/movies.parquet")
    return str(path)


def test_user_profile_and_fallback_rules_agree_with_coverage(spark, small_dir):
    users = backtest.user_history_profile(spark, small_dir, threshold=1.4).agg(
        F.sum("test_rows"), F.sum("fallback_rows"), F.sum("rating_count"), F.count_if(F.col("fallback_rows") > F.col("test_rows"))).first()
    rules = {r.rule: r for r in backtest.compare_fallback_rules(spark, small_dir, threshold=1.4).collect()}
    metrics = holdout.metrics_table(spark, small_dir, threshold=1.4).first()
    assert set(rules) == {"constant", "global_mean", "movie_mean", "user_mean"}
    assert {(r.test_rows, r.fallback_rows) for r in rules.values()} == {(users[0], users[1])} == {(metrics.scored_rows, metrics.scored_rows - metrics.covered)}
    assert math.isclose(rules["constant"].rmse, metrics.rmse) and rules["global_mean"].rmse < rules["constant"].rmse
    assert users[0] + users[2] == holdout.clean_input(spark, small_dir).count() and users[3] == 0


def test_backtest_ranks_equal_lists_made_by_hand(spark, tmp_path):
    draw = random.Random(2)
    rows = [(u, m, draw.randrange(1, 10) / 2) for u in range(60) for m in draw.sample(range(1, 40), draw.randrange(1, 15))]
    found = {r.user_id: r for r in backtest.next_movie_backtest(spark, _ratings_folder(spark, tmp_path, rows), threshold=1.4).collect()}
    seen = {u: {m for v, m, _ in rows if v == u} for u in range(60)}
    hidden = {u: max(movies) for u, movies in seen.items() if len(movies) > 1}  # later movies are rated later here
    train = [m for u, movies in seen.items() for m in movies if hidden.get(u) != m]
    order = sorted(set(train), key=lambda m: (-train.count(m), m))
    assert {u: r.movie_id for u, r in found.items()} == hidden
    for user, movie in hidden.items():
        top = [m for m in order if m not in seen[user] - {movie}][:10]
        assert found[user].popular_rank == (top.index(movie) + 1 if movie in top else None)
    assert any(r.neighbor_rank for r in found.values())


def test_rating_columns_are_selected_and_stamps_written(spark):
    source = spark.createDataFrame([("7", 3, "4.5", "2026-01-02 03:04:05", "x")], "who string, what int, stars string, at string, more string")
    (row,) = cleaning.select_ratings(source, "who", "what", "stars", "at").withColumn("stamp", text.format_run_stamp(F.col("rated_at"))).collect()
    assert (row.user_id, row.movie_id, row.rating, row.stamp) == (7, 3, 4.5, "20260102_030405")
    assert cleaning.select_ratings(source, "who", "what", "stars").columns == ["user_id", "movie_id", "rating"]
