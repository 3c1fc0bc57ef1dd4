"""Jobs that explain and challenge the predictions: who gets the fallback, what else it could be, and how
recommendations do against a plain most-rated list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemweave.operators import predict, similarity
from itemweave.plans.holdout import DEFAULT, build_graph, clean_input, new_split, score, write_edges
from itemweave.session import brief_shuffles, run_folder

TOP_N = 10


def _scored_split(spark: SparkSession, data_dir: str, job: str, threshold: float, top_k: int):
    """A written split, and its written test rows with predictions and fallback flags."""
    split = new_split(spark, data_dir, job)
    graph = build_graph(spark, split, DEFAULT.with_(threshold=threshold, top_k=top_k), "exact")
    path = f"{split.folder}/scored"
    with brief_shuffles(spark):
        score(split, graph).write.mode("overwrite").parquet(path)
    return split, spark.read.parquet(path)


def user_history_profile(spark: SparkSession, data_dir: str, threshold: float = 1.2, top_k: int = 100) -> DataFrame:
    """Per user: training ratings, their mean and spread, test rows, and how many of those got the fallback."""
    split, scored = _scored_split(spark, data_dir, "user_history_profile", threshold, top_k)
    rating = F.when(~F.col("is_test"), F.col("rating"))
    history = split.all_rows.groupBy("user_id").agg(
        F.count(rating).alias("rating_count"),
        F.avg(rating).alias("mean_rating"),
        F.stddev_pop(rating).alias("rating_spread"),
        F.count_if("is_test").alias("test_rows"),
    )
    fallbacks = scored.where("is_fallback").groupBy("user_id").agg(F.count(F.lit(1)).alias("fallback_rows"))
    return history.join(fallbacks, "user_id", "left").withColumn("fallback_rows", F.coalesce("fallback_rows", F.lit(0)))


def compare_fallback_rules(spark: SparkSession, data_dir: str, threshold: float = 1.2, top_k: int = 100) -> DataFrame:
    """Errors over the same test rows when uncovered ones get 3.0, the overall, the movie's or the user's mean."""
    split, scored = _scored_split(spark, data_dir, "compare_fallback_rules", threshold, top_k)
    overall = split.train.agg(F.avg("rating")).first()[0]
    overall = F.lit(predict.DEFAULT_RATING if overall is None else overall)
    movies = split.train.groupBy("movie_id").agg(F.avg("rating").alias("movie_mean"))
    users = split.train.groupBy("user_id").agg(F.avg("rating").alias("user_mean"))
    rules = {
        "constant": F.lit(predict.DEFAULT_RATING),
        "global_mean": overall,
        "movie_mean": F.coalesce("movie_mean", overall),
        "user_mean": F.coalesce("user_mean", overall),
    }
    rows = scored.join(movies, "movie_id", "left").join(users, "user_id", "left")
    each = rows.select(
        "is_fallback", "pred_rating", "actual_rating",
        F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), value.alias("value")) for name, value in rules.items()])).alias("r"),
    )
    err = F.when(F.col("is_fallback"), F.col("r.value")).otherwise(F.col("pred_rating")) - F.col("actual_rating")
    found = each.groupBy("r.rule").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if("is_fallback").alias("fallback_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(F.when(F.col("is_fallback"), err * err))).alias("fallback_rmse"),
    )
    spine = spark.createDataFrame([(name,) for name in rules], "rule string")
    zero = F.lit(0).cast("long")
    return spine.join(found, "rule", "left").select(
        "rule", F.coalesce("test_rows", zero).alias("test_rows"), F.coalesce("fallback_rows", zero).alias("fallback_rows"),
        "rmse", "mae", "fallback_rmse")


def next_movie_backtest(spark: SparkSession, data_dir: str, threshold: float = 1.2, top_k: int = 100) -> DataFrame:
    """Hide each user's latest rating and look for its movie in their recommendations and in the most-rated list.

    ``popular_rank`` needs no list per user: it is the movie's overall place, less
    the better-placed movies that the user had already rated. The share of hidden
    movies that each list finds is written as ``shares``.
    """
    folder = run_folder(spark, "next_movie_backtest")
    latest = Window.partitionBy("user_id").orderBy(F.col("rated_at").desc_nulls_last(), F.col("movie_id").desc())
    ranked = clean_input(spark, data_dir).select(
        "user_id", "movie_id", "rating", F.row_number().over(latest).alias("place"),
        F.count(F.lit(1)).over(Window.partitionBy("user_id")).alias("ratings"))
    with brief_shuffles(spark):
        ranked.select("user_id", "movie_id", "rating", ((F.col("place") == 1) & (F.col("ratings") > 1)).alias("hidden")).write.mode(
            "overwrite").parquet(f"{folder}/ratings")
    rows = spark.read.parquet(f"{folder}/ratings")
    hidden, train = rows.where("hidden").drop("hidden"), rows.where("not hidden").drop("hidden")
    graph = write_edges(spark, similarity.neighbor_graph(train, threshold, top_k), f"{folder}/edges")
    listed = predict.recommend_top_n(train, graph, TOP_N).select("user_id", "movie_id", F.col("rank").alias("neighbor_rank"))

    # One row per movie of the catalog, so a single ordering is small.
    popular = train.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).select(
        "movie_id", F.row_number().over(Window.orderBy(F.desc("n"), "movie_id")).alias("overall"))
    target = hidden.join(popular, "movie_id").select("user_id", "movie_id", "overall")
    known = train.join(popular, "movie_id").select("user_id", F.col("overall").alias("known"))
    better = target.join(known, "user_id", "left").groupBy("user_id", "movie_id", "overall").agg(
        F.count_if(F.col("known") < F.col("overall")).alias("better"))
    places = better.select("user_id", "movie_id", (F.col("overall") - F.col("better")).cast("int").alias("popular_rank")).where(
        F.col("popular_rank") <= TOP_N)
    hidden.join(listed, ["user_id", "movie_id"], "left").join(places, ["user_id", "movie_id"], "left").select(
        "user_id", "movie_id", "rating", "neighbor_rank", "popular_rank").write.mode("overwrite").parquet(f"{folder}/hits")
    hits = spark.read.parquet(f"{folder}/hits")
    hits.agg(F.avg(F.col("neighbor_rank").isNotNull().cast("int")).alias("neighbor_share"),
             F.avg(F.col("popular_rank").isNotNull().cast("int")).alias("popular_share")).write.mode(
        "overwrite").parquet(f"{folder}/shares")
    return hits
