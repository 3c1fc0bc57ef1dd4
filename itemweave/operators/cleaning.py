"""Validation, quarantine and deduplication of raw ratings.

A rating row is valid when its movie is in the catalog and its rating is a
number from 0.5 to 5.0. Invalid rows are quarantined with the first failing
check; valid rows are reduced to one current rating per (user, movie).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemweave.functions.latest import latest_key

MIN_RATING = 0.5
MAX_RATING = 5.0

# Validation checks in the order they are applied; the first failure is the reason.
REASONS = ["movie_null", "movie_unknown", "rating_null", "rating_nan", "rating_out_of_range"]

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def catalog_ids(movies: DataFrame) -> DataFrame:
    """Distinct catalog movie ids, flagged for a left join."""
    return movies.select("movie_id").where(F.col("movie_id").isNotNull()).distinct().withColumn(
        "in_catalog", F.lit(True)
    )


def rating_out_of_range(rating) -> "F.Column":
    return (rating < F.lit(MIN_RATING)) | (rating > F.lit(MAX_RATING))


def with_reason(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Adds ``reason``: the first failing check, null for a valid row.

    The catalog is a dimension table; adaptive execution broadcasts it once its
    measured size allows, so the one very popular movie never lands in a
    single join task.
    """
    flagged = ratings.join(catalog_ids(movies), "movie_id", "left")
    r = F.col("rating")
    reason = (
        F.when(F.col("movie_id").isNull(), "movie_null")
        .when(F.col("in_catalog").isNull(), "movie_unknown")
        .when(r.isNull(), "rating_null")
        .when(F.isnan(r), "rating_nan")
        .when(rating_out_of_range(r), "rating_out_of_range")
    )
    return flagged.select(*RATING_COLUMNS, reason.alias("reason"))


def validate_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Quarantine: each distinct invalid row with its reason and number of copies."""
    return (
        with_reason(ratings, movies)
        .where(F.col("reason").isNotNull())
        .groupBy(*RATING_COLUMNS, "reason")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def valid_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Valid rows only, repeats kept."""
    return with_reason(ratings, movies).where(F.col("reason").isNull()).select(*RATING_COLUMNS)


def latest_per_key(rows: DataFrame, keys: list[str], value_cols: list[str], *order: Column) -> DataFrame:
    """One row per key: the value columns of the row that comes last by the ``order`` columns (nulls first).

    Few rows share a key, so combining them before the shuffle would save nothing and take
    memory for every row of a file split. Rows are shuffled as they are, then sorted.
    """
    last = Window.partitionBy(*keys).orderBy(*[column.desc() for column in order])
    together = rows.repartition(*keys)
    return together.withColumn("_place", F.row_number().over(last)).where(F.col("_place") == 1).select(*keys, *value_cols)


def clean_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One current, valid rating per (user, movie).

    The valid row with the latest ``rated_at`` wins (null counts as earliest),
    ties to the larger rating. Every output row is an input row.
    """
    valid = valid_ratings(ratings, movies)
    return latest_per_key(
        valid, ["user_id", "movie_id"], ["rating", "rated_at"], F.col("rated_at"), F.col("rating")
    ).select(*RATING_COLUMNS)


def rating_quality_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Counts of total, repeated, invalid-by-reason, superseded, conflicting and kept rows.

    One aggregate over distinct rows gives repeats and reasons; one aggregate per
    (user, movie) over the valid distinct rows gives kept, superseded and
    conflicting keys. Two order keys (latest time then largest rating, latest
    time then smallest rating) expose a conflict without a join: they pick
    different ratings exactly when the latest time carries two ratings.
    """
    distinct_rows = (
        with_reason(ratings, movies)
        .groupBy(*RATING_COLUMNS, "reason")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    row_stats = distinct_rows.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeat"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS],
    )
    at, r = F.col("rated_at"), F.col("rating")
    per_key = (
        distinct_rows.where(F.col("reason").isNull())
        .groupBy("user_id", "movie_id")
        .agg(
            F.count(F.lit(1)).alias("distinct_valid"),
            F.max_by(r, latest_key(at, r)).alias("high"),
            F.max_by(r, latest_key(at, -r)).alias("low"),
        )
    )
    key_stats = per_key.agg(
        F.coalesce(F.sum(F.col("distinct_valid") - 1), F.lit(0)).alias("superseded"),
        F.count_if(F.col("high") != F.col("low")).alias("conflict"),
        F.count(F.lit(1)).alias("kept"),
    )
    return _as_metric_rows(row_stats, ["total", "repeat", *REASONS]).unionByName(
        _as_metric_rows(key_stats, ["superseded", "conflict", "kept"])
    )


def _as_metric_rows(one_row: DataFrame, metrics: list[str]) -> DataFrame:
    stack = ", ".join(f"'{m}', cast(`{m}` as bigint)" for m in metrics)
    return one_row.selectExpr(f"stack({len(metrics)}, {stack}) as (metric, row_count)")


def select_ratings(df: DataFrame, user: str = "userId", item: str = "movieId", rating: str = "rating",
                   rated_at: str | None = None) -> DataFrame:
    """The rating columns of ``df`` under the library's names and types: user_id, movie_id, rating[, rated_at]."""
    cols = [F.col(user).cast("long").alias("user_id"), F.col(item).cast("long").alias("movie_id"),
            F.col(rating).cast("double").alias("rating")]
    if rated_at is not None:
        cols.append(F.col(rated_at).cast("timestamp").alias("rated_at"))
    return df.select(*cols)
