"""Jobs over the ratings table: quality, splits, folds, index and vectors.

Each job takes a session and the folder holding the input tables and returns
a DataFrame; jobs that must leave an artefact (test rows, folds) write it to a
fresh folder under the session's work root first and read it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemweave.operators import cleaning, predict, splits, vectors
from itemweave.plans.holdout import clean_input, new_split
from itemweave.session import run_folder
from itemweave.sources import tables


def clean_ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current, valid rating per (user, movie); invalid rows go to a quarantine table."""
    ratings, movies = tables.movie_ratings(spark, data_dir), tables.movies(spark, data_dir)
    folder = run_folder(spark, "clean_ratings")
    cleaning.validate_ratings(ratings, movies).write.mode("overwrite").parquet(f"{folder}/quarantine")
    return cleaning.clean_ratings(ratings, movies)


def quarantined_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct invalid rating row with its first failing check and its number of copies."""
    return cleaning.validate_ratings(tables.movie_ratings(spark, data_dir), tables.movies(spark, data_dir))


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts by fate: total, repeat, each invalid reason, superseded, conflict, kept."""
    return cleaning.rating_quality_summary(tables.movie_ratings(spark, data_dir), tables.movies(spark, data_dir))


def ratings_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n cleaned ratings with the smallest (user_id, movie_id)."""
    return clean_input(spark, data_dir).orderBy("user_id", "movie_id").limit(n)


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, distinct users, distinct movies and density of the cleaned rating matrix."""
    return vectors.rating_matrix_shape(clean_input(spark, data_dir))


def dense_user_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of the cleaned ratings numbered 0..n-1 in ascending id order."""
    path = f"{run_folder(spark, 'user_dense_index')}/users"
    clean_input(spark, data_dir).select("user_id").distinct().write.mode("overwrite").parquet(path)
    return vectors.user_dense_index(spark.read.parquet(path))


def indexed_training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training ratings (seed-42 split) with their user's dense training index."""
    split = new_split(spark, data_dir, "attach_user_index")
    train = split.train
    return vectors.attach_user_index(train, vectors.user_dense_index(train)).select(
        "user_id", "movie_id", "rating", "user_idx")


def _indexed_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_input(spark, data_dir)
    folder = run_folder(spark, "indexed_ratings")
    clean.write.mode("overwrite").parquet(f"{folder}/clean")
    clean = spark.read.parquet(f"{folder}/clean")
    return vectors.attach_user_index(clean, vectors.user_dense_index(clean))


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, its raters' (user_idx, rating) list ascending by index."""
    return vectors.item_profiles(_indexed_clean(spark, data_dir))


def unit_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, its sparse rating vector over all users scaled to unit length."""
    indexed = _indexed_clean(spark, data_dir)
    n_users = indexed.agg(F.max("user_idx") + 1).first()[0] or 0
    return vectors.item_unit_vectors(indexed, int(n_users))


def holdout_split_table(spark: SparkSession, data_dir: str, test_fraction: float = 0.1,
                        seed: int = 42) -> DataFrame:
    """Each cleaned rating flagged as test (probability 0.1, seeded per key) or training."""
    split = new_split(spark, data_dir, "holdout_split", test_fraction, seed)
    return split.all_rows.select("user_id", "movie_id", "is_test")


def write_folds(spark: SparkSession, data_dir: str, job: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Assign every cleaned rating a fold, write the assignment, read it back."""
    path = f"{run_folder(spark, job)}/folds"
    splits.assign_folds(clean_input(spark, data_dir), k, seed).select(
        "user_id", "movie_id", "rating", "fold").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def folds_table(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Each cleaned rating's cross-validation fold, 0..k-1."""
    return write_folds(spark, data_dir, "assign_folds", k, seed).select("user_id", "movie_id", "fold")


def cv_split_sizes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training, validation and reserved sizes for validation folds 0..4 (fold 9 reserved)."""
    return splits.cv_split_sizes(write_folds(spark, data_dir, "cv_split_sizes"))


def test_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies with held-out rows: how many, and whether the movie has training rows."""
    split = new_split(spark, data_dir, "distinct_test_movies")
    per_movie = split.all_rows.groupBy("movie_id").agg(
        F.count_if(F.col("is_test")).alias("test_rows"),
        F.max(~F.col("is_test")).alias("in_training"),
    )
    return per_movie.where(F.col("test_rows") > 0)


def constant_baseline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of always predicting 3.0 on the seed-42 test rows."""
    split = new_split(spark, data_dir, "constant_baseline")
    return predict.constant_baseline(split.test)
