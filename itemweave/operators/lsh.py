"""Random-projection LSH over item rating vectors.

Each hash table t has a random direction g_t over all users (a Gaussian draw
per user, scaled to unit length); movie i's bucket in table t is
``floor((x_i . g_t) / bucket_length)`` for its unit vector x_i.

Directions are never shipped: a weight is a pure function of (seed, table,
user) and every task regenerates the weights it needs. Weights are integers
(a normal draw times 2**20), so ``sum(r_ui * g_t(u))`` is exact and a bucket
follows exactly from the written directions whatever the summation order.

A unit vector's projection lies in [-1, 1], so any bucket length of 1 or more
gives a sign hash with two buckets, and bucketing first would compare about
half of all pairs per table. The pair search therefore runs shared raters
first: only pairs with a common rater can be closer than sqrt(2), and the
collision test is applied to those pairs inside the dot-product join, before
anything is summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemweave.config import check_threshold, min_cosine
from itemweave.functions.keys import gaussian_weight
from itemweave.operators import similarity as sim

_BUCKET_OFFSET = 2 ** 31


def _tables(num_hash_tables: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_hash_tables - 1))).alias("table_no")


def direction_weights(users: DataFrame, num_hash_tables: int, seed: int) -> DataFrame:
    """Integer weights g_t(u) for each user and table: table_no, user_id, g."""
    return users.select(*users.columns, _tables(num_hash_tables)).withColumn(
        "g", gaussian_weight(seed, F.col("table_no"), F.col("user_id"))
    )


def direction_norms(users: DataFrame, num_hash_tables: int, seed: int) -> DataFrame:
    """Per table, the squared length of the integer direction over ``users``: table_no, g2."""
    return direction_weights(users, num_hash_tables, seed).groupBy("table_no").agg(
        F.sum(F.col("g").cast("double") * F.col("g").cast("double")).alias("g2")
    )


def lsh_directions(user_index: DataFrame, num_hash_tables: int = 1, seed: int = 42) -> DataFrame:
    """The fitted model: one unit direction per table, as rows (table_no, user_idx, user_id, weight).

    ``user_index`` holds (user_id, user_idx) for the users spanning the vector space.
    """
    weights = direction_weights(user_index, num_hash_tables, seed)
    norms = direction_norms(user_index, num_hash_tables, seed)
    return weights.join(norms, "table_no").select(
        F.col("table_no").cast("int"),
        "user_idx",
        "user_id",
        (F.col("g") / F.sqrt("g2")).alias("weight"),
    )


def item_projections(ratings: DataFrame, num_hash_tables: int = 1, seed: int = 42) -> DataFrame:
    """Per (movie, table): ``projection`` = x_i . g_t, of unit vector and unit direction.

    One aggregate by (movie, table) with map-side combining; the weights are
    computed in place, so the ratings are never shuffled by user.
    """
    users = ratings.select("user_id").distinct()
    g2 = direction_norms(users, num_hash_tables, seed)
    proj = (
        ratings.select("movie_id", "user_id", "rating", _tables(num_hash_tables))
        .withColumn("g", gaussian_weight(seed, F.col("table_no"), F.col("user_id")))
        .groupBy("movie_id", "table_no")
        .agg(F.sum(F.col("rating") * F.col("g")).alias("proj"))
    )
    norms = sim.item_norms(ratings).select("movie_id", "norm2")
    unit_proj = F.col("proj") / (F.sqrt("norm2") * F.sqrt("g2"))
    return proj.join(norms, "movie_id").join(g2, "table_no").select(
        "movie_id", F.col("table_no").cast("int"),
        F.when(F.col("norm2") > 0, unit_proj).otherwise(F.lit(0.0)).alias("projection"),
    )


def lsh_item_buckets(ratings: DataFrame, bucket_length: float = 2.0, num_hash_tables: int = 1,
                     seed: int = 42) -> DataFrame:
    """Per (movie, table): bucket = floor(x_i . g_t / bucket_length)."""
    if bucket_length <= 0:
        raise ValueError("bucket_length must be positive")
    return item_projections(ratings, num_hash_tables, seed).select(
        "movie_id", "table_no", F.floor(F.col("projection") / F.lit(float(bucket_length))).cast("long").alias("bucket"))


def grid_counts(cosines: DataFrame, projections: DataFrame, bucket_lengths: list[float], num_hash_tables: int,
                thresholds: list[float]) -> DataFrame:
    """Pairs that LSH finds for every combination of bucket length, number of tables and threshold.

    ``cosines`` holds the pairs, ``projections`` those of :func:`item_projections`.
    Bucket lengths are 0.5 or more, so a movie's bucket is one of -2..2 and takes
    three bits; a movie has one long per bucket length with its buckets in all tables.
    Two such longs give the first table in which a pair collides. A pair is found
    with L tables if that is one of the first L, so one count of pairs by threshold
    and first tables serves the whole grid.
    """
    if min(bucket_lengths) < 0.5 or len(bucket_lengths) > 16 or num_hash_tables > 14:
        raise ValueError("the grid takes up to 16 bucket lengths of 0.5 or more, and up to 14 tables")
    steps = range(len(bucket_lengths))
    place = F.col("table_no") * 3
    codes = projections.groupBy("movie_id").agg(*[
        F.sum(F.call_function("shiftleft", F.floor(F.col("projection") / F.lit(b)).cast("long") + 2, place)).alias(f"code{n}")
        for n, b in enumerate(bucket_lengths)])
    pairs = cosines.select("movie_i", "movie_j", sim.smallest_passing(F.col("cosine_sim"), thresholds).alias("level")).where("level is not null")
    for side in ("i", "j"):
        pairs = pairs.join(codes.select(F.col("movie_id").alias(f"movie_{side}"), *[F.col(f"code{n}").alias(f"{side}{n}") for n in steps]), f"movie_{side}")
    lowest_bits = sum(1 << 3 * t for t in range(num_hash_tables))

    def first_table(n: int) -> Column:
        differ = F.col(f"i{n}").bitwiseXOR(F.col(f"j{n}"))
        any_bit = differ.bitwiseOR(F.shiftright(differ, 1)).bitwiseOR(F.shiftright(differ, 2))
        # A set bit for each table with equal buckets, and one behind the last table.
        equal = F.bitwise_not(any_bit).bitwiseAND(F.lit(lowest_bits)).bitwiseOR(F.lit(1 << 3 * num_hash_tables))
        return F.bit_count(equal.bitwiseAND(-equal) - 1) / 3

    packed = F.lit(0).cast("long")
    for n in steps:
        packed = packed.bitwiseOR(F.shiftleft(first_table(n).cast("long"), 4 * n))
    counts = pairs.groupBy("level", packed.alias("firsts")).agg(F.count("*").alias("pairs"))
    firsts = F.inline(F.array(*[
        F.struct(F.lit(b).alias("bucket_length"), F.shiftright("firsts", 4 * n).bitwiseAND(F.lit(15)).alias("first"))
        for n, b in enumerate(bucket_lengths)]))
    found = counts.select("level", "pairs", firsts).groupBy("bucket_length", "level", "first").agg(F.sum("pairs").alias("pairs"))
    grid = (
        cosines.sparkSession.createDataFrame([(b,) for b in bucket_lengths], "length double")
        .withColumn("num_hash_tables", F.explode(F.sequence(F.lit(1), F.lit(num_hash_tables))))
        .withColumn("threshold", F.explode(F.array(*map(F.lit, thresholds))))
    )
    return (
        grid.join(found, (F.col("length") == F.col("bucket_length")) & (F.col("level") <= F.col("threshold")), "left")
        .groupBy(F.col("length").alias("bucket_length"), "num_hash_tables", "threshold")
        .agg(F.coalesce(F.sum("pairs"), F.lit(0)).alias("exact_pairs"),
             F.coalesce(F.sum(F.when(F.col("first") < F.col("num_hash_tables"), F.col("pairs"))), F.lit(0)).alias("found_pairs"))
        .withColumn("recall", F.try_divide("found_pairs", "exact_pairs"))
    )


def signatures(buckets: DataFrame) -> DataFrame:
    """Per movie, its buckets coded as one long per table: movie_id, sig array<long>.

    Two movies collide in some table exactly when their code arrays overlap.
    """
    code = F.col("table_no").cast("long") * F.lit(2 ** 32) + (F.col("bucket") + F.lit(_BUCKET_OFFSET))
    return buckets.groupBy("movie_id").agg(F.collect_list(code).alias("sig"))


def sign_signatures(buckets: DataFrame, num_hash_tables: int) -> DataFrame | None:
    """Per movie, a one-long signature (bit t set when its table-t bucket is 0), when every bucket is -1 or 0.

    That is the case for any bucket length of 1 or more (a sign hash). Two
    movies then collide exactly when some bit agrees: ``(a ^ b) & full != full``.
    Returns None when buckets take other values; use :func:`signatures` then.
    """
    if num_hash_tables > 62:
        return None
    lo, hi = buckets.agg(F.min("bucket"), F.max("bucket")).first()
    if lo is None or lo < -1 or hi > 0:
        return None
    bit = F.when(F.col("bucket") == 0, F.expr("shiftleft(cast(1 as bigint), table_no)")).otherwise(F.lit(0))
    return buckets.groupBy("movie_id").agg(F.sum(bit).cast("long").alias("sig"))


def lsh_pair_cosines(ratings: DataFrame, buckets: DataFrame,
                     user_block: int = sim.DEFAULT_USER_BLOCK, least: float = 0.0) -> DataFrame:
    """Colliding pairs with a shared rater, with exact cosine and distance (not yet thresholded).

    The caller keeps only pairs with a cosine above ``least``; others may be missing.

    Each rating carries its movie's signature into the co-rating join, and
    the collision test drops non-colliding pairs before they are summed. Where
    blocks of movie pairs are summed without a shuffle, it follows the sums.
    """
    tables = buckets.select("table_no").distinct().count()
    packed = sign_signatures(buckets, tables)
    if packed is not None:
        full = F.lit((1 << tables) - 1).cast("long")
        collide = F.col("sig_i").bitwiseXOR(F.col("sig_j")).bitwiseAND(full) != full
        sigs = packed
    else:
        collide = F.arrays_overlap(F.col("sig_i"), F.col("sig_j"))
        sigs = signatures(buckets)
    if groups := sim.movie_groups(ratings):
        pairs = sim.pair_cosines(sim.block_dots(ratings, groups, least), sim.item_norms(ratings))
        for side in "ij":
            pairs = pairs.join(F.broadcast(sigs.select(F.col("movie_id").alias(f"movie_{side}"), F.col("sig").alias(f"sig_{side}"))), f"movie_{side}")
        return pairs.where(collide).select("movie_i", "movie_j", "cosine_sim", "distance")
    dots = sim.pair_dots(ratings.join(sigs, "movie_id"), user_block, collide=collide, carry=("sig",))
    return sim.pair_cosines(dots, sim.item_norms(ratings))


def lsh_item_pairs(ratings: DataFrame, buckets: DataFrame, threshold: float = 1.2,
                   user_block: int = sim.DEFAULT_USER_BLOCK) -> DataFrame:
    """Pairs i < j sharing a bucket in at least one table, at distance below ``threshold``."""
    check_threshold(threshold)
    return (
        lsh_pair_cosines(ratings, buckets, user_block, min_cosine(threshold))
        .where(F.col("cosine_sim") > F.lit(min_cosine(threshold)))
        .select("movie_i", "movie_j", "cosine_sim", "distance")
    )


def lsh_bucket_sizes(buckets: DataFrame) -> DataFrame:
    """Movies per (table, bucket) and the candidate pairs that bucket would compare."""
    return buckets.groupBy("table_no", "bucket").agg(F.count(F.lit(1)).alias("movie_count")).select(
        "table_no",
        "bucket",
        "movie_count",
        (F.col("movie_count") * (F.col("movie_count") - 1) / 2).cast("long").alias("candidate_pairs"),
    )


def expected_found_share(exact_pairs: DataFrame, num_hash_tables: int) -> DataFrame:
    """Sum over exact pairs of 1 - (angle/pi)^L: the expected number a sign-hash LSH finds."""
    angle = F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("cosine_sim"))))
    return exact_pairs.agg(
        F.sum(F.lit(1.0) - F.pow(angle / F.lit(3.141592653589793), F.lit(float(num_hash_tables))))
        .alias("expected_found")
    )
