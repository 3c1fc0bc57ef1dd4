"""Exact item-item cosine similarities and the neighbour graph.

Cosines are computed in long form, never as vectors:

    dot(i, j) = sum over shared raters u of r_ui * r_uj
    cos(i, j) = dot(i, j) / sqrt(|r_i|^2 * |r_j|^2)

The dot products come from a self-join of the ratings on the user: the work is
the sum over users of degree(u)^2 / 2, and only pairs with a shared rater are
ever produced. Sums are taken before the single division, so with half-star
ratings they are exact in doubles and a pair's cosine (and hence whether it
passes a threshold, and how ties rank) never depends on summation order. The
cosine is the root of its exact square, so pairs with equal cosines tie.

Up to ``SHUFFLED_ROWS`` co-rating rows are joined and summed through shuffles. More
would fill the disks, so each task then sums a block of movie pairs in memory, from the
ratings of these movies alone, and nothing but finished sums leaves it.

Heavy users are split: a user with n ratings above ``user_block`` is cut into
c = ceil(n / user_block) chunks by a hash of the movie, and the pair work for
that user is spread over c * c join keys (one per chunk pair), each holding at
most about ``user_block**2`` pairs. Light users (c = 1) are not replicated.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from itemweave.config import check_threshold, min_cosine
from itemweave.operators import block_sums
from itemweave.session import brief_shuffles, run_folder

DEFAULT_USER_BLOCK = 1000

# Co-rating rows that are summed through a shuffle, at most.
SHUFFLED_ROWS = 10_000_000

# A task holds the sums of all pairs of two groups of movies in memory, and sorts the cells
# of both. Groups have about this many movies and ratings at most.
MOVIES_PER_GROUP = 4000
RATINGS_PER_GROUP = 15_000_000

# Ratings of one set of users, about.
RATINGS_PER_SET = 500_000


def item_norms(ratings: DataFrame) -> DataFrame:
    """Per movie: the squared length of its rating vector and its rater count."""
    return ratings.groupBy("movie_id").agg(
        F.sum(F.col("rating") * F.col("rating")).alias("norm2"),
        F.count(F.lit(1)).alias("raters"),
    )


def _chunked(ratings: DataFrame, user_block: int) -> DataFrame:
    """Adds ``chunks`` (per user) and ``chunk`` (per rating) for heavy-user splitting.

    Only users above the block size are listed in the heavy table; it holds at
    most rows / user_block users, and adaptive execution broadcasts it when its
    measured size is small.
    """
    heavy = (
        ratings.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > user_block)
        .select("user_id", F.ceil(F.col("n") / F.lit(user_block)).cast("int").alias("chunks"))
    )
    return (
        ratings.join(heavy, "user_id", "left")
        .withColumn("chunks", F.coalesce(F.col("chunks"), F.lit(1)))
        .withColumn("chunk", F.pmod(F.xxhash64("movie_id"), F.col("chunks")).cast("int"))
    )


# Movie ids in [0, 2**31) let a pair travel as one long key (i << 32 | j): the
# pair aggregate then hashes and shuffles one 8-byte key instead of two, which
# halves its cost. Other ids use the two-column key; results are identical.
_PACKABLE = 2 ** 31


def ids_fit_one_key(ratings: DataFrame) -> bool:
    """Whether every movie id lies in [0, 2**31), read from one min/max aggregate."""
    lo, hi = ratings.agg(F.min("movie_id"), F.max("movie_id")).first()
    return lo is not None and lo >= 0 and hi < _PACKABLE


def pair_join(ratings: DataFrame, user_block: int = DEFAULT_USER_BLOCK, carry: tuple[str, ...] = ()) -> DataFrame:
    """Co-rating rows: for each user and each two movies i < j they rated, r_i and r_j.

    ``carry`` names per-rating columns copied to both sides as ``<name>_i``
    and ``<name>_j``. Heavy users are spread over chunk-pair join keys.
    """
    rows = _chunked(ratings.select("user_id", "movie_id", "rating", *carry), user_block)
    all_chunks = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    left = rows.select(
        "user_id",
        F.col("chunk").alias("cell_a"),
        all_chunks.alias("cell_b"),
        F.col("movie_id").alias("movie_i"),
        F.col("rating").alias("r_i"),
        *[F.col(c).alias(f"{c}_i") for c in carry],
    )
    right = rows.select(
        "user_id",
        all_chunks.alias("cell_a"),
        F.col("chunk").alias("cell_b"),
        F.col("movie_id").alias("movie_j"),
        F.col("rating").alias("r_j"),
        *[F.col(c).alias(f"{c}_j") for c in carry],
    )
    return left.join(right, ["user_id", "cell_a", "cell_b"]).where(F.col("movie_i") < F.col("movie_j"))


def sum_by_pair(joined: DataFrame, aggs: list[Column], packed: bool) -> DataFrame:
    """``groupBy(movie_i, movie_j).agg(*aggs)``, over one packed long key when ``packed``."""
    if not packed:
        return joined.groupBy("movie_i", "movie_j").agg(*aggs)
    key = F.shiftleft(F.col("movie_i"), 32).bitwiseOR(F.col("movie_j")).alias("_pair")
    grouped = joined.groupBy(key).agg(*aggs)
    names = [c for c in grouped.columns if c != "_pair"]
    return grouped.select(
        F.shiftright(F.col("_pair"), 32).alias("movie_i"),
        F.col("_pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("movie_j"),
        *names,
    )


def movie_groups(ratings: DataFrame, shuffled_rows: int = SHUFFLED_ROWS) -> int:
    """How many groups of movies :func:`block_dots` needs, or 0 if the co-rating rows are few enough to be shuffled."""
    counts = ratings.where("user_id is not null").groupBy("user_id").agg(F.count("movie_id").alias("n"))
    with brief_shuffles(ratings.sparkSession):
        rows, size = counts.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2), F.sum("n")).first()
    if (rows or 0) <= shuffled_rows:
        return 0
    movies = ratings.select("movie_id").distinct().count()
    return max(math.ceil(movies / MOVIES_PER_GROUP), math.ceil(size / RATINGS_PER_GROUP))


def block_dots(ratings: DataFrame, parts: int, least: float = 0.0) -> DataFrame:
    """The rows of :func:`pair_dots` whose ``dot`` is not 0, from one task for each two of ``parts`` groups of movies.

    Ratings are packed into cells, one for each group of movies and set of users, and
    written by group. A task reads the cells of its two groups and sums their products in
    memory, so neither ratings nor products are shuffled for the pairs.
    """
    spark, folder = ratings.sparkSession, run_folder(ratings.sparkSession, "movie_groups")
    rows = ratings.select("user_id", "movie_id", F.col("rating").cast("double")).where("user_id is not null and movie_id is not null and rating is not null")
    place = F.row_number().over(Window.partitionBy("part").orderBy("movie_id")) - 1
    places = item_norms(rows).drop("raters").withColumn("part", F.pmod(F.xxhash64("movie_id"), F.lit(parts)).cast("int")).withColumn("place", place)
    sets = math.ceil(rows.count() / RATINGS_PER_SET) or 1
    # Ratings are moved to their user set before they get their places, for fewer bytes.
    by_set = rows.withColumn("user_set", F.pmod(F.xxhash64("user_id"), F.lit(sets)).cast("int")).repartition("user_set")
    with brief_shuffles(spark):
        by_set.join(F.broadcast(places), "movie_id").groupBy("user_set").applyInArrow(block_sums.pack_cells, block_sums.CELLS).write.partitionBy("part").parquet(folder)

    sizes = {row.part: row["count"] for row in places.groupBy("part").count().collect()}
    cells = spark.createDataFrame([], block_sums.CELLS).drop("part")
    groups = [(size, spark.read.schema(cells.schema).parquet(f"{folder}/part={part}").coalesce(1)) for part, size in sorted(sizes.items())]
    blocks = []
    for a, (height, one) in enumerate(groups):
        for width, other in groups[a:]:
            # A merge join, for Spark would run a union of other single partitions as one task.
            met = one.select("user_set", *[F.col(c).alias(f"{c}_i") for c in cells.columns[1:]]).join(
                other.select("user_set", *[F.col(c).alias(f"{c}_j") for c in cells.columns[1:]]).hint("merge"), "user_set")
            blocks.append(met.mapInArrow(block_sums.block_summer(height, width, one is other, least), block_sums.DOTS))
    return reduce(DataFrame.union, blocks) if blocks else spark.createDataFrame([], block_sums.DOTS)


def pair_dots(
    ratings: DataFrame,
    user_block: int = DEFAULT_USER_BLOCK,
    collide: Column | None = None,
    carry: tuple[str, ...] = (),
    least: float = 0.0,
) -> DataFrame:
    """Per movie pair i < j with a shared rater: ``dot``, the sum of r_i * r_j over shared raters.

    The caller keeps only pairs with a cosine above ``least``; others may be missing.

    ``collide`` is a condition on carried columns that a pair must meet; it
    must depend on the pair only, so filtering before the sum is exact and
    saves aggregating pairs that are dropped anyway.
    """
    if collide is None and (groups := movie_groups(ratings)):
        return block_dots(ratings, groups, least)
    joined = pair_join(ratings, user_block, carry)
    if collide is not None:
        joined = joined.where(collide)
    return sum_by_pair(joined, [F.sum(F.col("r_i") * F.col("r_j")).alias("dot")], ids_fit_one_key(ratings))


def cosine(dot: Column, norm2_i: Column, norm2_j: Column) -> Column:
    """Cosine in [0, 1] from a dot product and two squared lengths; negative products count as 0.

    Dividing the squares first rounds equal cosines of different pairs to the same double.
    """
    positive = F.greatest(dot, F.lit(0.0))
    return F.least(F.sqrt(positive * positive / (norm2_i * norm2_j)), F.lit(1.0))


def pair_cosines(dots: DataFrame, norms: DataFrame) -> DataFrame:
    """Adds ``cosine_sim`` (clamped to [0, 1]) and ``distance`` to pair dot products.

    The norms, one row per movie, are broadcast: the pairs are far too many to be shuffled for them.
    """
    ni = F.broadcast(norms.select(F.col("movie_id").alias("movie_i"), F.col("norm2").alias("n2_i")))
    nj = F.broadcast(norms.select(F.col("movie_id").alias("movie_j"), F.col("norm2").alias("n2_j")))
    return (
        dots.join(ni, "movie_i")
        .join(nj, "movie_j")
        .where((F.col("n2_i") > 0) & (F.col("n2_j") > 0))
        .select("movie_i", "movie_j", cosine(F.col("dot"), F.col("n2_i"), F.col("n2_j")).alias("cosine_sim"))
        .withColumn("distance", cosine_to_distance(F.col("cosine_sim")))
    )


def cosine_to_distance(cos: Column) -> Column:
    """Euclidean distance between unit vectors with this cosine."""
    return F.sqrt(F.greatest(F.lit(0.0), F.lit(2.0) - F.lit(2.0) * cos))


def all_pair_cosines(ratings: DataFrame, user_block: int = DEFAULT_USER_BLOCK, least: float = 0.0) -> DataFrame:
    """Every pair i < j with a cosine above ``least``, and maybe others, with its exact cosine and distance."""
    return pair_cosines(pair_dots(ratings, user_block, least=least), item_norms(ratings))


def close_pairs(cosines: DataFrame, threshold: float) -> DataFrame:
    """Pairs at distance strictly below ``threshold`` (cosine above 1 - t^2 / 2)."""
    check_threshold(threshold)
    return cosines.where(F.col("cosine_sim") > F.lit(min_cosine(threshold)))


def exact_item_pairs(ratings: DataFrame, threshold: float = 1.2,
                     user_block: int = DEFAULT_USER_BLOCK) -> DataFrame:
    """movie_i < movie_j with cosine above the threshold's bound: movie_i, movie_j, cosine_sim, distance."""
    return close_pairs(all_pair_cosines(ratings, user_block, min_cosine(threshold)), threshold).select(
        "movie_i", "movie_j", "cosine_sim", "distance"
    )


def symmetric_edges(pairs: DataFrame) -> DataFrame:
    """Each pair as two directed edges (movie_id, neighbor_id, cosine_sim), in one pass."""
    both = F.array(
        F.struct(F.col("movie_i").alias("movie_id"), F.col("movie_j").alias("neighbor_id"),
                 F.col("cosine_sim")),
        F.struct(F.col("movie_j").alias("movie_id"), F.col("movie_i").alias("neighbor_id"),
                 F.col("cosine_sim")),
    )
    return pairs.select(F.inline(both))


def top_k_edges(edges: DataFrame, k: int | None = 100) -> DataFrame:
    """Each movie's k highest-cosine edges (ties to the smaller neighbour) with rank 1..k.

    The rank filter lets Spark cut each group to k rows before the shuffle
    (a group limit), so a movie with very many edges never ships them all.
    ``k=None`` keeps every edge without ranking (rank is null), so an uncapped
    graph never sorts a movie's whole edge list in one task.
    """
    if k is None:
        return edges.select("movie_id", F.lit(None).cast("int").alias("rank"), "neighbor_id", "cosine_sim")
    w = Window.partitionBy("movie_id").orderBy(F.col("cosine_sim").desc(), F.col("neighbor_id").asc())
    return (
        edges.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("movie_id", F.col("rank").cast("int"), "neighbor_id", "cosine_sim")
    )


def neighbor_graph(ratings: DataFrame, threshold: float = 1.2, k: int | None = 100,
                   user_block: int = DEFAULT_USER_BLOCK) -> DataFrame:
    """Exact pairs, both directions, capped at k per movie: movie_id, rank, neighbor_id, cosine_sim."""
    return top_k_edges(symmetric_edges(exact_item_pairs(ratings, threshold, user_block)), k)


def restrict_to_movies(graph: DataFrame, movies: DataFrame) -> DataFrame:
    """Edges whose source movie is in ``movies`` (a semi-join; repeats in ``movies`` do not repeat edges)."""
    return graph.join(movies.select("movie_id"), "movie_id", "left_semi")


def smallest_passing(cos: Column, thresholds: list[float]) -> Column:
    """The smallest of the ascending ``thresholds`` that a cosine passes, or null."""
    passed = F.lit(None).cast("double")
    for t in reversed(thresholds):
        passed = F.when(cos > F.lit(min_cosine(t)), F.lit(t)).otherwise(passed)
    return passed


def pair_counts_by_threshold(cosines: DataFrame, thresholds: list[float]) -> DataFrame:
    """Per threshold: pair count and number of movies in at least one pair.

    One pass: each movie counts its pairs at every threshold. A pair counts for both its movies.
    """
    ts = sorted(float(t) for t in thresholds)
    for t in ts:
        check_threshold(t)
    close = [F.count_if(F.col("cosine_sim") > F.lit(min_cosine(t))).alias(f"n{i}") for i, t in enumerate(ts)]
    per_movie = symmetric_edges(cosines.select("movie_i", "movie_j", "cosine_sim")).groupBy("movie_id").agg(*close)
    counts = F.inline(F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.lit(min_cosine(t)).alias("min_cosine"),
                 F.coalesce(F.col(f"ends{i}") / 2, F.lit(0)).cast("long").alias("pairs"), F.col(f"movies{i}").alias("movies_with_pairs"))
        for i, t in enumerate(ts)]))
    return per_movie.agg(
        *[F.sum(f"n{i}").alias(f"ends{i}") for i in range(len(ts))],
        *[F.count_if(F.col(f"n{i}") > 0).alias(f"movies{i}") for i in range(len(ts))],
    ).select(counts)
