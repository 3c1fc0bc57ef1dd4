"""Edge cases of cleaning, similarity, indexing, scoring and the report operators."""

from __future__ import annotations

import datetime as dt

import pytest

from itemweave.operators import cleaning, predict, reports, similarity, vectors

RATING_SCHEMA = "user_id long, movie_id long, rating double, rated_at timestamp"


def _ts(day: int) -> dt.datetime:
    return dt.datetime(2020, 1, day)


def test_clean_keeps_latest_valid_row(spark):
    movies = spark.createDataFrame([(1, "A", "x"), (2, "B", "x")], "movie_id long, title string, genres string")
    rows = [
        (1, 1, 3.0, _ts(1)), (1, 1, 4.0, _ts(2)),            # later row wins
        (1, 2, 2.0, _ts(5)), (1, 2, 4.5, _ts(5)),            # same time: larger rating
        (2, 1, 3.0, None), (2, 1, 1.0, _ts(1)),              # null time counts as earliest
        (3, 1, 4.0, _ts(1)), (3, 1, 9.0, _ts(9)),            # an invalid later row never hides a valid one
        (3, 2, 4.0, _ts(1)), (3, 2, 4.0, _ts(1)),            # exact repeats count once
        (4, 99, 4.0, _ts(1)), (4, None, 4.0, _ts(1)),        # unknown and null movies
        (5, 1, float("nan"), _ts(1)), (5, 2, None, _ts(1)),
    ]
    ratings = spark.createDataFrame(rows, RATING_SCHEMA)
    got = {(r.user_id, r.movie_id): (r.rating, r.rated_at) for r in cleaning.clean_ratings(ratings, movies).collect()}
    assert got == {
        (1, 1): (4.0, _ts(2)), (1, 2): (4.5, _ts(5)), (2, 1): (1.0, _ts(1)), (3, 1): (4.0, _ts(1)),
        (3, 2): (4.0, _ts(1)),
    }
    reasons = {(r.user_id, r.movie_id): (r.reason, r.copies)
               for r in cleaning.validate_ratings(ratings, movies).collect()}
    assert reasons == {(3, 1): ("rating_out_of_range", 1), (4, 99): ("movie_unknown", 1),
                       (4, None): ("movie_null", 1), (5, 1): ("rating_nan", 1), (5, 2): ("rating_null", 1)}
    summary = {r.metric: r.row_count for r in cleaning.rating_quality_summary(ratings, movies).collect()}
    assert summary["total"] == len(rows)
    assert summary["repeat"] == 1 and summary["conflict"] == 1 and summary["kept"] == 5
    assert summary["total"] == sum(v for k, v in summary.items() if k not in ("total", "conflict"))


def test_distance_exactly_at_threshold_is_excluded(spark):
    # Vectors (1, 1, 0) and (1, 0, 1): cosine exactly 0.5, distance exactly 1.0.
    ratings = spark.createDataFrame([(1, 1, 1.0), (2, 1, 1.0), (1, 2, 1.0), (3, 2, 1.0)],
                                    "user_id long, movie_id long, rating double")
    assert similarity.exact_item_pairs(ratings, 1.0).count() == 0
    assert similarity.exact_item_pairs(ratings, 1.0000001).count() == 1


def test_thresholds_beyond_sqrt2_are_refused(spark):
    ratings = spark.createDataFrame([(1, 1, 1.0)], "user_id long, movie_id long, rating double")
    with pytest.raises(ValueError):
        similarity.exact_item_pairs(ratings, 1.5)


def test_equal_cosines_at_cap_keep_smaller_neighbor(spark):
    edges = spark.createDataFrame([(1, 5, 0.5), (1, 3, 0.5), (1, 4, 0.9)],
                                  "movie_id long, neighbor_id long, cosine_sim double")
    kept = [r.neighbor_id for r in similarity.top_k_edges(edges, 2).orderBy("rank").collect()]
    assert kept == [4, 3]


def test_zero_weight_gives_null_prediction(spark):
    evidence = spark.createDataFrame([(1, 2, 3, 0.0, 4.0)],
                                     "user_id long, target_id long, neighbor_id long, cosine_sim double, "
                                     "neighbor_rating double")
    assert predict.weighted_predictions(evidence).first().pred_rating is None


def test_empty_test_set_gives_null_metrics(spark):
    scored = spark.createDataFrame([], "user_id long, movie_id long, pred_rating double, is_fallback boolean, "
                                       "actual_rating double")
    m = predict.error_metrics(scored).first()
    assert m.scored_rows == 0 and m.rmse is None and m.mae is None


def test_dense_index_orders_extreme_ids(spark):
    ids = [0, -5, 2 ** 40, 7, 2 ** 31 + 1, -(2 ** 50)]
    ratings = spark.createDataFrame([(u, 1, 1.0) for u in ids], "user_id long, movie_id long, rating double")
    for per_range in (vectors.USERS_PER_RANGE, 2):
        got = {r.user_id: r.user_idx for r in vectors.user_dense_index(ratings, per_range).collect()}
        assert got == {u: i for i, u in enumerate(sorted(ids))}


def test_dataset_labels_and_names(spark):
    runs = spark.createDataFrame(
        [("data/100K.csv", "20250101_000000"), ("./data/10M.csv", "bad"), ("/scratch/x/sample", "20250101_010203")],
        "input_file string, run_stamp string")
    got = {r.input_file: (r.dataset, r.dataset_name, r.run_at) for r in reports.names_and_labels(runs).collect()}
    assert got["data/100K.csv"][0] is None and got["data/100K.csv"][1] == "100K"
    assert got["./data/10M.csv"][:2] == ("10M", "10M") and got["./data/10M.csv"][2] is None
    assert got["/scratch/x/sample"] == (None, "sample", dt.datetime(2025, 1, 1, 1, 2, 3))


def test_box_plot_numbers(spark):
    runs = spark.createDataFrame([("data/1M.csv", float(v), "8") for v in (1, 2, 3, 4, 5, 100)],
                                 "input_file string, rmse double, repartitions string")
    r = reports.rmse_box_stats(runs).first()
    assert (r.q1, r.median, r.q3) == (2.25, 3.5, 4.75)
    assert (r.whisker_low, r.whisker_high, r.outliers) == (1.0, 5.0, 1)


def test_partitioning_modes_cover_every_row_once(spark):
    runs = spark.createDataFrame(
        [("a", 1.0, 1.0, 1.0, 2.0, 1, 1.2, "spark_choice", "s"), ("b", 1.0, 1.0, 1.0, 2.0, 1, 1.2, None, "s"),
         ("c", 1.0, 1.0, 1.0, 2.0, 1, 1.2, "8", "s")],
        "input_file string, elapsed_s double, rmse double, mae double, bucket_length double, num_hash_tables int, "
        "threshold double, repartitions string, run_stamp string")
    auto = [r.input_file for r in reports.runs_by_partitioning(runs, "spark_choice").collect()]
    manual = sorted(r.input_file for r in reports.runs_by_partitioning(runs, "manual").collect())
    assert auto == ["a"] and manual == ["b", "c"]
