"""Properties over the real test tables: invariance, LSH guarantees, batched CV, and model quality."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from itemweave.operators import lsh, predict, similarity, splits
from itemweave.plans import holdout


@pytest.fixture(scope="module")
def clean(spark, small_dir):
    return holdout.clean_input(spark, small_dir).cache()


def test_split_and_folds_do_not_depend_on_partitioning(clean):
    def keyed(df):
        return sorted(tuple(r) for r in df.collect())

    base = keyed(splits.holdout_split(clean))
    for n in (1, 7, 50):
        assert keyed(splits.holdout_split(clean.repartition(n))) == base
    folds = keyed(splits.assign_folds(clean).select("user_id", "movie_id", "fold"))
    assert keyed(splits.assign_folds(clean.repartition(3)).select("user_id", "movie_id", "fold")) == folds


def test_split_sizes_within_bounds(clean):
    n = clean.count()
    test_rows = splits.holdout_split(clean).where("is_test").count()
    assert abs(test_rows - 0.1 * n) <= 4 * (0.09 * n) ** 0.5
    sizes = {r.fold: r["count"] for r in splits.assign_folds(clean).groupBy("fold").count().collect()}
    assert set(sizes) == set(range(10)) and sum(sizes.values()) == n
    for size in sizes.values():
        assert abs(size - 0.1 * n) <= 4 * (0.09 * n) ** 0.5


def test_pairs_do_not_depend_on_heavy_user_blocking(clean):
    base = sorted(tuple(r) for r in similarity.exact_item_pairs(clean, 1.2, user_block=10_000).collect())
    blocked = sorted(tuple(r) for r in similarity.exact_item_pairs(clean, 1.2, user_block=7).collect())
    assert blocked == base and base


def test_lsh_pairs_are_exact_pairs_and_tables_only_add(clean):
    exact = {(r.movie_i, r.movie_j): r.cosine_sim for r in similarity.exact_item_pairs(clean, 1.2).collect()}
    found = {}
    for tables in (1, 2, 3):
        buckets = lsh.lsh_item_buckets(clean, 2.0, tables, 42)
        found[tables] = {(r.movie_i, r.movie_j): r.cosine_sim
                         for r in lsh.lsh_item_pairs(clean, buckets, 1.2).collect()}
        assert found[tables].items() <= exact.items()
    assert set(found[1]) <= set(found[2]) <= set(found[3])


@pytest.mark.parametrize("tables", [1, 3])
def test_lsh_recall_meets_the_sign_hash_expectation(spark, clean, tables):
    exact = similarity.exact_item_pairs(clean, 1.2)
    expected = lsh.expected_found_share(exact, tables).first().expected_found
    found = lsh.lsh_item_pairs(clean, lsh.lsh_item_buckets(clean, 2.0, tables, 42), 1.2).count()
    assert found >= 0.9 * expected


def test_buckets_follow_from_written_directions(spark, clean):
    from itemweave.operators import vectors

    dirs = lsh.lsh_directions(vectors.user_dense_index(clean), 2, 42)
    x = clean.join(similarity.item_norms(clean), "movie_id").select(
        "movie_id", "user_id", (F.col("rating") / F.sqrt("norm2")).alias("x"))
    proj = x.join(dirs, "user_id").groupBy("movie_id", "table_no").agg(F.sum(F.col("x") * F.col("weight")).alias("p"))
    recomputed = {(r.movie_id, r.table_no): int(r.p // 2.0) for r in proj.collect() if abs(r.p) > 1e-12}
    buckets = {(r.movie_id, r.table_no): r.bucket for r in lsh.lsh_item_buckets(clean, 2.0, 2, 42).collect()}
    assert recomputed and all(buckets[k] == v for k, v in recomputed.items())
    assert set(buckets.values()) <= {-1, 0}


def _per_fold_reference(spark, folded, threshold, cfg=None):
    """Straightforward per-fold evaluation, one fold at a time, for comparison with the batched path."""
    out = {}
    for v in range(5):
        train = folded.where(~F.col("fold").isin(v, 9)).select("user_id", "movie_id", "rating")
        test = folded.where(F.col("fold") == v).select("user_id", "movie_id", "rating")
        if cfg is None:
            pairs = similarity.exact_item_pairs(train, threshold)
        else:
            buckets = lsh.lsh_item_buckets(train, cfg.bucket_length, cfg.num_hash_tables, cfg.seed)
            pairs = lsh.lsh_item_pairs(train, buckets, threshold)
        graph = similarity.top_k_edges(similarity.symmetric_edges(pairs), None)
        scored = predict.score_targets(test, predict.target_evidence(test, graph, train))
        m = predict.error_metrics(scored).first()
        out[v] = (m.covered, m.rmse, m.mae)
    return out


def test_covered_prediction_lies_within_used_ratings(spark, clean):
    split = splits.with_test_flag(clean)
    train = split.where(~F.col("is_test")).select("user_id", "movie_id", "rating")
    test = split.where(F.col("is_test")).select("user_id", "movie_id", "rating")
    graph = similarity.neighbor_graph(train, 1.35, 100)
    evidence = predict.target_evidence(test, graph, train)
    bounds = evidence.groupBy("user_id", "target_id").agg(F.min("neighbor_rating").alias("lo"),
                                                          F.max("neighbor_rating").alias("hi"))
    pred = predict.weighted_predictions(evidence).join(bounds, ["user_id", "target_id"])
    assert pred.count() > 0
    assert pred.where((F.col("pred_rating") < F.col("lo") - 1e-9) | (F.col("pred_rating") > F.col("hi") + 1e-9)
                      ).count() == 0
    # Changing the held-out ratings changes no prediction.
    shifted = test.withColumn("rating", F.lit(0.5))
    a = predict.score_targets(test, predict.target_evidence(test, graph, train)).select("user_id", "movie_id",
                                                                                          "pred_rating")
    b = predict.score_targets(shifted, predict.target_evidence(shifted, graph, train)).select(
        "user_id", "movie_id", "pred_rating")
    assert a.exceptAll(b).count() == 0 and a.count() == test.count()


def test_planted_taste_beats_the_constant(spark):
    # Made-up ratings: two user groups rate two movie groups oppositely, with noise.
    rnd = random.Random(7)
    rows = []
    for u in range(60):
        group = u % 2
        for m in range(30):
            if rnd.random() < 0.5:
                likes = (m < 15) == (group == 0)
                base = 4.5 if likes else 1.5
                rows.append((u, m, min(5.0, max(0.5, base + rnd.choice([-0.5, 0.0, 0.5])))))
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    split = splits.with_test_flag(ratings, 0.2, 3)
    train = split.where(~F.col("is_test")).select("user_id", "movie_id", "rating")
    test = split.where(F.col("is_test")).select("user_id", "movie_id", "rating")
    graph = similarity.neighbor_graph(train, 1.4, 100)
    scored = predict.score_targets(test, predict.target_evidence(test, graph, train))
    model = predict.error_metrics(scored).first().rmse
    constant = predict.constant_baseline(test).first().rmse
    assert model < constant
