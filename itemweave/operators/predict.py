"""Neighbourhood prediction, scoring and recommendation.

A prediction for user u and target movie i is the similarity-weighted mean of
u's ratings of i's kept neighbours:

    pred(u, i) = sum_j cos(i, j) * r_uj / sum_j cos(i, j)

with no bias, shrinkage or clipping, and a constant fallback when u rated none
of the neighbours. The graph is capped per movie before any user history is
looked at, so the neighbour lists are the same for every user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RATING = 3.0

COVERAGE_REASONS = ["covered", "unseen_user", "unseen_movie", "no_neighbors", "no_rated_neighbor"]


def target_evidence(targets: DataFrame, graph: DataFrame, train: DataFrame) -> DataFrame:
    """For each target (u, i): i's neighbours j that u rated in training, with cos and r_uj.

    ``targets`` has user_id, movie_id; ``graph`` has movie_id, neighbor_id,
    cosine_sim; ``train`` has user_id, movie_id, rating. Each target fans out
    to at most its movie's neighbour count; the graph side is per movie and
    bounded by the cap, so adaptive execution can broadcast it.
    """
    t = targets.select("user_id", F.col("movie_id").alias("target_id"))
    g = graph.select(F.col("movie_id").alias("target_id"), "neighbor_id", "cosine_sim")
    h = train.select("user_id", F.col("movie_id").alias("neighbor_id"), F.col("rating").alias("neighbor_rating"))
    return t.join(g, "target_id").join(h, ["user_id", "neighbor_id"]).select(
        "user_id", "target_id", "neighbor_id", "cosine_sim", "neighbor_rating"
    )


# Training ratings of one user that meet all of that user's targets under one join key.
RATINGS_PER_KEY = 1000


def history_evidence(targets: DataFrame, graph: DataFrame, train: DataFrame,
                     ratings_per_key: int = RATINGS_PER_KEY) -> DataFrame:
    """The rows of :func:`target_evidence` for graphs without a neighbour cap.

    Each target meets its own user's training ratings first, and the graph is
    only looked up for those pairs. A popular movie's whole neighbour list is
    thus never crossed with all its targets. The ratings of users with more than
    ``ratings_per_key`` are split by a hash of the movie, and their targets
    repeated for each part.
    """
    active = train.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(ratings_per_key)).alias("parts")).where(F.col("parts") > 1)
    parts = F.coalesce("parts", F.lit(1))
    t = targets.select("user_id", F.col("movie_id").alias("target_id")).join(active, "user_id", "left").withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    h = train.select("user_id", F.col("movie_id").alias("neighbor_id"), F.col("rating").alias("neighbor_rating")).join(
        active, "user_id", "left").withColumn("part", F.pmod(F.xxhash64("neighbor_id"), parts))
    g = graph.select(F.col("movie_id").alias("target_id"), "neighbor_id", "cosine_sim")
    return t.join(h, ["user_id", "part"]).join(g, ["target_id", "neighbor_id"]).select(
        "user_id", "target_id", "neighbor_id", "cosine_sim", "neighbor_rating"
    )


def _weighted(cos, rating):
    return (
        F.sum(cos * rating).alias("_num"),
        F.sum(cos).alias("weight"),
        F.count(cos).alias("neighbors"),
    )


def weighted_predictions(evidence: DataFrame) -> DataFrame:
    """Per (user, target) with evidence: pred_rating, neighbors, weight; null pred when weight is 0."""
    return (
        evidence.groupBy("user_id", "target_id")
        .agg(*_weighted(F.col("cosine_sim"), F.col("neighbor_rating")))
        .select(
            "user_id",
            "target_id",
            F.try_divide(F.col("_num"), F.when(F.col("weight") != 0, F.col("weight"))).alias("pred_rating"),
            "neighbors",
            "weight",
        )
    )


def score_targets(targets: DataFrame, evidence: DataFrame, default_rating: float | None = DEFAULT_RATING) -> DataFrame:
    """Every target with its prediction: user_id, movie_id, pred_rating, is_fallback, actual_rating.

    Evidence and targets meet in one aggregate keyed by (user, movie) (a union,
    not a join), so the outer join to the targets costs no extra shuffle.
    With ``default_rating=None`` uncovered targets are dropped instead.
    """
    ev = evidence.select(
        "user_id", F.col("target_id").alias("movie_id"), "cosine_sim", "neighbor_rating",
        F.lit(None).cast("double").alias("actual"), F.lit(False).alias("is_target"),
    )
    tg = targets.select(
        "user_id", "movie_id", F.lit(None).cast("double").alias("cosine_sim"),
        F.lit(None).cast("double").alias("neighbor_rating"), F.col("rating").alias("actual"),
        F.lit(True).alias("is_target"),
    )
    agg = ev.unionByName(tg).groupBy("user_id", "movie_id").agg(
        *_weighted(F.col("cosine_sim"), F.col("neighbor_rating")),
        F.max("actual").alias("actual_rating"),
        F.max("is_target").alias("is_target"),
    )
    pred = F.try_divide(F.col("_num"), F.when(F.col("weight") != 0, F.col("weight")))
    scored = agg.where(F.col("is_target")).withColumn("pred", pred)
    if default_rating is None:
        return scored.where(F.col("pred").isNotNull()).select(
            "user_id", "movie_id", F.col("pred").alias("pred_rating"), "actual_rating"
        )
    return scored.select(
        "user_id",
        "movie_id",
        F.coalesce(F.col("pred"), F.lit(float(default_rating))).alias("pred_rating"),
        F.col("pred").isNull().alias("is_fallback"),
        "actual_rating",
    )


def covered_only(scored: DataFrame) -> DataFrame:
    """Scored rows with a real prediction, without the fallback flag."""
    return scored.where(~F.col("is_fallback")).select("user_id", "movie_id", "pred_rating", "actual_rating")


def prediction_coverage(scored: DataFrame, train: DataFrame, graph: DataFrame) -> DataFrame:
    """Per reason (all five listed): test_rows and share of all test rows.

    Reasons, first match: unseen_user, unseen_movie, no_neighbors,
    no_rated_neighbor, else covered.
    """
    users = train.select("user_id").distinct().withColumn("seen_user", F.lit(True))
    movies = train.select("movie_id").distinct().withColumn("seen_movie", F.lit(True))
    sources = graph.select("movie_id").distinct().withColumn("has_edges", F.lit(True))
    flagged = (
        scored.select("user_id", "movie_id", "is_fallback")
        .join(users, "user_id", "left")
        .join(movies, "movie_id", "left")
        .join(sources, "movie_id", "left")
    )
    reason = (
        F.when(F.col("seen_user").isNull(), "unseen_user")
        .when(F.col("seen_movie").isNull(), "unseen_movie")
        .when(F.col("has_edges").isNull(), "no_neighbors")
        .when(F.col("is_fallback"), "no_rated_neighbor")
        .otherwise("covered")
    )
    counts = flagged.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("n"))
    spark = scored.sparkSession
    spine = spark.createDataFrame([(r, i) for i, r in enumerate(COVERAGE_REASONS)], "reason string, pos int")
    total = F.sum("test_rows").over(Window.partitionBy())
    return (
        spine.join(counts, "reason", "left")
        .select("reason", "pos", F.coalesce("n", F.lit(0)).cast("long").alias("test_rows"))
        .withColumn("share", F.try_divide(F.col("test_rows").cast("double"),
                                          F.when(total > 0, total.cast("double"))))
        .orderBy("pos")
        .drop("pos")
    )


def error_metrics(scored: DataFrame) -> DataFrame:
    """scored_rows, covered, rmse and mae over all scored rows (null when there are none)."""
    err = F.col("pred_rating") - F.col("actual_rating")
    aggs = [
        F.count(F.lit(1)).alias("scored_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    ]
    if "is_fallback" in scored.columns:
        aggs.insert(1, F.count_if(~F.col("is_fallback")).alias("covered"))
    return scored.agg(*aggs)


def constant_baseline(test: DataFrame, constant: float = DEFAULT_RATING) -> DataFrame:
    """test_rows, rmse, mae and mean_rating of always predicting ``constant``."""
    err = F.lit(float(constant)) - F.col("rating")
    return test.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg("rating").alias("mean_rating"),
    )


# Ratings of one movie that meet its graph rows under one join key.
RATERS_PER_KEY = 50_000


def recommend_top_n(history: DataFrame, graph: DataFrame, n: int = 10,
                    raters_per_key: int = RATERS_PER_KEY) -> DataFrame:
    """Each user's n best unrated movies by neighbourhood score: user_id, rank, movie_id, score, evidence.

    Each rating (u, j, r) reaches every movie i that keeps j as a neighbour.
    Rated movies enter the same aggregate as markers, so excluding them needs
    no anti-join; the per-user rank filter is cut to n rows before its shuffle.
    Movies with more than ``raters_per_key`` ratings are split by a hash of the
    user, and their few graph rows repeated for each part.
    """
    popular = history.groupBy(F.col("movie_id").alias("neighbor_id")).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(raters_per_key)).alias("parts")).where(F.col("parts") > 1)
    parts = F.coalesce("parts", F.lit(1))
    h = history.select("user_id", F.col("movie_id").alias("neighbor_id"), "rating").join(
        popular, "neighbor_id", "left").withColumn("part", F.pmod(F.xxhash64("user_id"), parts))
    reach = graph.select("movie_id", "neighbor_id", "cosine_sim").join(popular, "neighbor_id", "left").withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    evidence = h.join(reach, ["neighbor_id", "part"]).select(
        "user_id", "movie_id", "cosine_sim", "rating", F.lit(False).alias("rated"))
    rated = history.select("user_id", "movie_id", F.lit(None).cast("double").alias("cosine_sim"),
                           F.lit(None).cast("double").alias("rating"), F.lit(True).alias("rated"))
    cand = (
        evidence.unionByName(rated)
        .groupBy("user_id", "movie_id")
        .agg(*_weighted(F.col("cosine_sim"), F.col("rating")), F.max("rated").alias("rated"))
        .where(~F.col("rated") & (F.col("neighbors") > 0) & (F.col("weight") > 0))
        .select("user_id", "movie_id", (F.col("_num") / F.col("weight")).alias("score"),
                F.col("neighbors").alias("evidence"))
    )
    # Scores equal in exact arithmetic can differ in the last bits with the
    # summation order, so the order compares them at 9 decimal places.
    w = Window.partitionBy("user_id").orderBy(F.round("score", 9).desc(), F.col("evidence").desc(),
                                              F.col("movie_id").asc())
    return (
        cand.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("user_id", F.col("rank").cast("int"), "movie_id", "score", "evidence")
    )
