"""Blocks of movie pairs: the same sums as through a shuffle, and none of the ratings or products shuffled."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from itemweave.config import min_cosine
from itemweave.operators import lsh, similarity


@pytest.fixture(scope="module")
def ratings(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("ratings") / "rows")
    rows = [(u, m, (u * m % 10 + 1) / 2) for u in range(40) for m in range(1, 30) if (u * 7 + m * 3) % 5 < 2]
    # A user and a movie without a partner, and rows without a user or a movie.
    rows += [(99, 500, 4.0), (None, 1, 3.0), (None, 2, 3.0), (1, None, 2.0)]
    spark.createDataFrame(rows, "user_id long, movie_id long, rating double").write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("groups", [1, 4])
def test_blocks_give_the_sums_of_the_shuffled_pairs(ratings, groups):
    expected = sorted(similarity.pair_dots(ratings).collect())
    assert expected and sorted(similarity.block_dots(ratings, groups).collect()) == expected


def test_each_block_of_pairs_has_a_task_of_its_own(ratings):
    tasks = similarity.block_dots(ratings, 4).select(F.spark_partition_id().alias("task"), "movie_i", "movie_j").collect()
    group = {row.movie_id: row.part for row in ratings.dropna().select("movie_id", F.pmod(F.xxhash64("movie_id"), F.lit(4)).alias("part")).distinct().collect()}
    blocks = {(row.task, *sorted((group[row.movie_i], group[row.movie_j]))) for row in tasks}
    assert len(blocks) == len({block[0] for block in blocks}) == len({block[1:] for block in blocks}) > 4


def test_tasks_leave_out_distant_pairs_only(ratings):
    near = {row[:2] for row in similarity.exact_item_pairs(ratings, 1.0).collect()}
    kept = {row[:2] for row in similarity.block_dots(ratings, 3, min_cosine(1.0)).collect()}
    assert near and near <= kept and len(kept) < similarity.pair_dots(ratings).count()


def test_a_few_million_co_rating_rows_already_go_without_a_shuffle(spark):
    # 60 made-up users with 600 movies each: 10.8 million products.
    many = spark.range(36_000).selectExpr("id % 60 user_id", "id div 60 movie_id", "1D rating")
    assert similarity.movie_groups(many) == 1


def test_many_co_rating_rows_are_summed_without_a_shuffle(ratings, monkeypatch):
    monkeypatch.setattr(similarity, "movie_groups", lambda _: 3)
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        similarity.pair_dots(ratings).explain()
    assert "SortMergeJoin" in text.getvalue() and "Exchange" not in text.getvalue()


def test_lsh_finds_the_same_pairs_in_blocks(ratings, monkeypatch):
    for bucket_length in (0.1, 2.0):
        buckets = lsh.lsh_item_buckets(ratings.dropna(), bucket_length, 1, 42)
        expected = sorted(lsh.lsh_item_pairs(ratings, buckets, 1.2).collect())
        with monkeypatch.context() as m:
            m.setattr(similarity, "movie_groups", lambda _: 2)
            assert expected and sorted(lsh.lsh_item_pairs(ratings, buckets, 1.2).collect()) == expected


def test_only_many_co_rating_rows_need_groups(ratings):
    assert similarity.movie_groups(ratings) == 0
    assert similarity.movie_groups(ratings, shuffled_rows=10) == 1


def test_groups_of_a_large_table_are_not_shuffled(spark, tmp_path):
    path = tmp_path / "large"
    spark.range(60_000).selectExpr("id % 3000 user_id", "id * 7919 % 1009 movie_id", "id % 10 / 2D + 0.5D rating").coalesce(1).write.parquet(str(path))
    size = sum(file.stat().st_size for file in path.glob("*.parquet"))
    spark.conf.set("spark.sql.maxSinglePartitionBytes", str(size // 2))
    text = io.StringIO()
    try:
        with contextlib.redirect_stdout(text):
            similarity.block_dots(spark.read.parquet(str(path)), 8).explain()
    finally:
        spark.conf.unset("spark.sql.maxSinglePartitionBytes")
    assert "SortMergeJoin" in text.getvalue() and "Exchange" not in text.getvalue()
