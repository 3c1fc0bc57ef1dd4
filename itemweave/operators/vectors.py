"""Dense user index and item vectors, for callers who want the vectors themselves.

The recommender itself works on long-form (user, movie, rating) rows and needs
neither; these operators place ratings at vector positions and build the
sparse unit vectors that MLlib-style code expects.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Users per range when numbering: each range is ranked by one task.
USERS_PER_RANGE = 2_000_000


def user_dense_index(ratings: DataFrame, users_per_range: int = USERS_PER_RANGE) -> DataFrame:
    """Number the distinct users 0..n-1 in ascending id order: user_id, user_idx.

    No single task sees all users: ids are cut into value ranges at sampled
    quantiles, each range is ranked on its own, and a range's offset is the
    running total of the (few) per-range counts before it.
    """
    users = ratings.select("user_id").distinct()
    n_users = users.count()
    ranges = max(1, math.ceil(n_users / users_per_range))
    if ranges == 1:
        range_no = F.lit(0)
    else:
        probs = [i / ranges for i in range(1, ranges)]
        bounds = sorted(set(int(b) for b in users.approxQuantile("user_id", probs, 0.001)))
        bound_arr = F.array(*[F.lit(b).cast("long") for b in bounds])
        range_no = F.size(F.filter(bound_arr, lambda b: b <= F.col("user_id")))
    ranged = users.withColumn("range_no", range_no)
    offsets = ranged.groupBy("range_no").agg(F.count(F.lit(1)).alias("n")).select(
        "range_no",
        (F.sum("n").over(Window.orderBy("range_no")) - F.col("n")).alias("offset"),
    )
    local = F.row_number().over(Window.partitionBy("range_no").orderBy("user_id")) - 1
    return (
        ranged.withColumn("local_idx", local)
        .join(F.broadcast(offsets), "range_no")
        .select("user_id", (F.col("offset") + F.col("local_idx")).cast("int").alias("user_idx"))
    )


def attach_user_index(ratings: DataFrame, index: DataFrame) -> DataFrame:
    """Inner join adding ``user_idx``; users missing from the index drop out."""
    return ratings.join(index, "user_id")


def rating_matrix_shape(ratings: DataFrame) -> DataFrame:
    """rating_count, user_count, movie_count and density of the user-by-movie matrix."""
    return ratings.agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("movie_id").alias("movie_count"),
    ).withColumn(
        "density",
        F.when(
            F.col("user_count") * F.col("movie_count") > 0,
            F.col("rating_count").cast("double")
            / (F.col("user_count").cast("double") * F.col("movie_count").cast("double")),
        ),
    )


def item_profiles(indexed: DataFrame) -> DataFrame:
    """Per movie: raters and the (user_idx, rating) list ascending by index.

    Each movie's list is one row, so its length is that movie's rater count.
    """
    return indexed.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("raters"),
        F.array_sort(F.collect_list(F.struct("user_idx", "rating"))).alias("user_ratings"),
    )


def item_unit_vectors(indexed: DataFrame, vector_size) -> DataFrame:
    """Per movie: vector_size, norm, ascending indices and the ratings scaled to unit length.

    Zero ratings are not stored; a movie whose ratings are all zero has no row.
    """
    profiles = indexed.where(F.col("rating") != 0).groupBy("movie_id").agg(
        F.array_sort(F.collect_list(F.struct("user_idx", "rating"))).alias("entries"),
        F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("norm"),
    )
    size = vector_size if not isinstance(vector_size, int) else F.lit(vector_size)
    return profiles.select(
        "movie_id",
        size.cast("int").alias("vector_size"),
        "norm",
        F.transform("entries", lambda e: e["user_idx"]).alias("indices"),
        F.transform("entries", lambda e: e["rating"] / F.col("norm")).alias("unit_values"),
    )
