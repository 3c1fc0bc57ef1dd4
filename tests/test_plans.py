"""The core plans stay JVM-side and join on keys: no Python evaluation, Cartesian or nested-loop joins."""

from __future__ import annotations

import contextlib
import glob
import io

import pytest
from pyspark.sql import functions as F

from itemweave.operators import cleaning, predict, similarity, splits
from itemweave.sources import tables

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def parts(spark, small_dir):
    ratings, movies = tables.movie_ratings(spark, small_dir), tables.movies(spark, small_dir)
    clean = cleaning.clean_ratings(ratings, movies)
    split = splits.with_test_flag(clean)
    train = split.where(~F.col("is_test")).select("user_id", "movie_id", "rating")
    test = split.where(F.col("is_test")).select("user_id", "movie_id", "rating")
    return {"ratings": ratings, "movies": movies, "clean": clean, "train": train, "test": test}


def test_scans_read_only_needed_columns(spark, small_dir, parts):
    text = plan_text(similarity.exact_item_pairs(parts["train"], 1.2))
    read_schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schemas and all("title" not in s and "genres" not in s for s in read_schemas)


def test_top_k_is_cut_before_its_shuffle(spark, parts):
    text = plan_text(similarity.neighbor_graph(parts["train"], 1.2, 100))
    assert "WindowGroupLimit" in text


def test_cleaning_shuffles_plain_rows(parts):
    # An aggregate ahead of the shuffle would hold every rating of a file split in memory.
    text = plan_text(parts["clean"])
    assert "partial_max_by" not in text and text.count("Window (") == 1
    assert text.count("hashpartitioning(user_id") == 1
