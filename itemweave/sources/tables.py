"""Declared schemas of the input tables and their Parquet readers.

Every reader passes its schema to Spark, so nothing is inferred and a scan
reads only the columns a query asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MOVIE_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
])

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATING_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

JOB_RUNS = T.StructType([
    T.StructField("input_file", T.StringType()),
    T.StructField("elapsed_s", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("bucket_length", T.DoubleType()),
    T.StructField("num_hash_tables", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("repartitions", T.StringType()),
    T.StructField("run_stamp", T.StringType()),
])

SEARCH_TRIALS = T.StructType([
    T.StructField("store", T.StringType()),
    T.StructField("config_key", T.StringType()),
    T.StructField("bucket_length", T.DoubleType()),
    T.StructField("num_hash_tables", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("n_validations", T.IntegerType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("seconds", T.DoubleType()),
])

FOLD_RUNS = T.StructType([
    T.StructField("store", T.StringType()),
    T.StructField("config_key", T.StringType()),
    T.StructField("bucket_length", T.DoubleType()),
    T.StructField("num_hash_tables", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("error", T.StringType()),
    T.StructField("finished_at", T.TimestampType()),
])

CONFIG_DRAWS = T.StructType([
    T.StructField("draw_id", T.LongType()),
    T.StructField("store", T.StringType()),
    T.StructField("bucket_length", T.DoubleType()),
    T.StructField("num_hash_tables", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
])

SCHEMAS = {
    "movie_ratings": MOVIE_RATINGS,
    "movies": MOVIES,
    "rating_lines": RATING_LINES,
    "job_runs": JOB_RUNS,
    "search_trials": SEARCH_TRIALS,
    "fold_runs": FOLD_RUNS,
    "config_draws": CONFIG_DRAWS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_ratings")


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines")


def job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_runs")


def search_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_trials")


def fold_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fold_runs")


def config_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "config_draws")
