"""Seeded holdout splits and cross-validation folds.

Both are decided per row from the seed and the (user, movie) key alone, so a
split is the same at any partitioning, row order or cluster size, and needs no
shuffle: it is a projection over the ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemweave.functions.keys import fold_of, row_uniform

KEY = ["user_id", "movie_id"]


def with_test_flag(ratings: DataFrame, test_fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Adds ``is_test``: true with probability ``test_fraction``, independently per row."""
    return ratings.withColumn("is_test", row_uniform(seed, *KEY) < F.lit(float(test_fraction)))


def holdout_split(ratings: DataFrame, test_fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """One row per rating: user_id, movie_id, is_test."""
    return with_test_flag(ratings, test_fraction, seed).select(*KEY, "is_test")


def assign_folds(ratings: DataFrame, k: int = 10, seed: int = 42) -> DataFrame:
    """Adds ``fold`` in 0..k-1, uniform and independent per row."""
    return ratings.withColumn("fold", fold_of(seed, k, *KEY))


def cv_split_sizes(folded: DataFrame, n_validations: int = 5, reserved_fold: int = 9) -> DataFrame:
    """Training, validation and reserved row counts for each validation fold.

    One global aggregate of per-fold counts; every validation fold's sizes
    follow from it, so the ratings are scanned once, not once per fold.
    """
    fold = F.col("fold")
    counts = folded.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(fold == reserved_fold).alias("reserved"),
        *[F.count_if(fold == v).alias(f"v{v}") for v in range(n_validations)],
    )
    rows = ", ".join(
        f"{v}, total - v{v} - reserved, v{v}, reserved" for v in range(n_validations)
    )
    return counts.selectExpr(
        f"stack({n_validations}, {rows}) as (validation_fold, training_rows, validation_rows, reserved_rows)"
    ).select(
        F.col("validation_fold").cast("int"),
        F.col("training_rows").cast("long"),
        F.col("validation_rows").cast("long"),
        F.col("reserved_rows").cast("long"),
    )


def repartition_ratings(ratings: DataFrame, n: int | None = None) -> DataFrame:
    """Redistribute rows into ``n`` partitions by (user, movie); ``None`` leaves the layout to adaptive execution."""
    return ratings if n is None else ratings.repartition(n, *KEY)
