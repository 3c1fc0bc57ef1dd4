"""Near-duplicate embedding vectors by sorted projection passes.

In each pass, every vector gets a hash of one bit per random hyperplane (its side
of it). Vectors are ordered by hash, bit by bit, and each is compared with the
next few in that order. Close vectors agree on most bits, so they are neighbours
in some pass. The pairs that pass the cosine check are united over all passes.
Large or tightly clustered tables need more passes, so rounds of passes with new
hyperplanes follow until a whole round joins no groups that were apart.

Windows are bounded, but links are not: within each connected group all pairs are
then compared, in blocks of bounded size, to count every link. Equal vectors are
merged first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemweave.llm.components import connected_components
from itemweave.llm.store import Scratch, read_table

MIN_COSINE = 0.98
#: Passes of a round. The search ends when so many in a row have joined nothing new.
PASSES = 16
WINDOW = 32
#: Vectors of a connected group that are compared with each other at once.
BLOCK = 1024
#: Vectors of small groups that one task compares in one call.
BUNDLE = 20_000


def projection_hashes(vectors: np.ndarray, passes: int, turn: int = 0) -> np.ndarray:
    """One 63-bit hash for each vector and pass; the first hyperplane gives the highest bit.

    Each ``turn`` has its own hyperplanes.
    """
    planes = np.random.default_rng([11, vectors.shape[1], turn]).standard_normal((vectors.shape[1], passes * 63))
    sides = (vectors @ planes > 0).reshape(len(vectors), passes, 63)
    return sides @ (1 << np.arange(62, -1, -1, dtype=np.int64))


def _unit(vectors: pd.Series) -> np.ndarray:
    """Vectors of equal length as rows of norm 1, in double precision."""
    table = np.stack(vectors.to_list()).astype(np.float64)
    table /= np.abs(table).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return table / np.linalg.norm(table, axis=1, keepdims=True)


def _forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Those of the links that join parts which were not joined before."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (above := parent.get(node, node)) != node:
            parent[node] = parent.get(above, above)
            node = above
        return node

    joined = []
    for one, other in zip(a.tolist(), b.tolist()):
        first, second = root(one), root(other)
        if first != second:
            parent[second] = first
            joined.append((one, other))
    return joined


def _window_links(frames: Iterator[pd.DataFrame], window: int, min_cosine: float) -> Iterator[pd.DataFrame]:
    """Links between each row and the next ``window`` rows of the same pass, label and length."""
    tail = pd.DataFrame()
    for frame in frames:
        rows = pd.concat([tail, frame], ignore_index=True) if len(tail) else frame
        found_a, found_b = [], []
        for _, part in rows.groupby(["pass", "label", "length"], sort=False):
            ids, vectors = part["id"].to_numpy(), _unit(part["vector"])
            for at in range(0, len(ids), 256):
                near = vectors[at : at + 256] @ vectors[at : at + 256 + window].T >= min_cosine
                i, j = np.nonzero(near)
                inside = (j > i) & (j - i <= window)
                found_a.append(ids[at + i[inside]])
                found_b.append(ids[at + j[inside]])
        if found_a:
            yield pd.DataFrame(_forest(np.concatenate(found_a), np.concatenate(found_b)), columns=["src", "dst"], dtype="int64")
        tail = rows.tail(window)


def _count_links(cell: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Per vector of the cell: how many vectors it links with there. See ``near_vectors``."""
    counts = []
    for (_, first, second), part in cell.groupby(["component", "first", "second"], sort=False):
        vectors, copies, block = _unit(part["vector"]), part["copies"].to_numpy(), part["block"].to_numpy()
        links = np.zeros(len(part), np.int64)
        for at in range(0, len(part), BLOCK):
            near = vectors[at : at + BLOCK] @ vectors.T >= min_cosine
            if first != second:
                near &= block[at : at + BLOCK, None] != block
            else:
                near[np.arange(len(near)), at + np.arange(len(near))] = False
            links[at : at + BLOCK] = near @ copies
        counts.append(pd.DataFrame({"id": part["id"].to_numpy(), "links": links}))
    return pd.concat(counts)


def _round_links(classes: DataFrame, turn: int, min_cosine: float, passes: int, window: int) -> DataFrame:
    """Links (src, dst) that one round of passes finds."""

    @F.pandas_udf("array<long>")
    def hashes(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype=object)
        for _, part in vectors.groupby(vectors.map(len)):
            for place, row in zip(part.index, projection_hashes(_unit(part), passes, turn)):
                out[place] = row
        return out

    order = ["pass", "label", "length", "hash", "id"]
    sorted_passes = (
        classes.select("id", "label", "vector", F.size("vector").alias("length"), F.posexplode(hashes("vector")).alias("pass", "hash"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    return sorted_passes.mapInPandas(lambda frames: _window_links(frames, window, min_cosine), "src long, dst long")


def _search_groups(classes: DataFrame, scratch: Scratch, min_cosine: float, passes: int, window: int) -> DataFrame:
    """(node, component) of all linked vectors, from rounds of passes until one joins no groups."""
    merged = scratch.write(connected_components(_round_links(classes, 0, min_cosine, passes, window), Scratch(scratch.spark, "near_groups")), "components_0")
    turn = 0
    while not merged.isEmpty():
        turn += 1
        links = _round_links(classes, turn, min_cosine, passes, window)
        for end in ("src", "dst"):
            group = merged.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group"))
            links = links.join(group, end, "left").withColumn(f"{end}_group", F.coalesce(f"{end}_group", end))
        new = scratch.write(links.where("src_group <> dst_group").select("src_group", "dst_group").distinct(), f"joins_{turn}")
        if new.isEmpty():
            break
        known = merged.select(F.col("node").alias("src"), F.col("component").alias("dst"))
        merged = scratch.write(connected_components(known.union(new), Scratch(scratch.spark, "near_groups")), f"components_{turn}")
    return merged


def near_vectors(
    table: DataFrame, scratch: Scratch, min_cosine: float = MIN_COSINE, passes: int = PASSES, window: int = WINDOW
) -> DataFrame:
    """Per row of ``table`` (vec_id, embedding, label): vec_id, n_links and component_id.

    Vectors link if their labels are equal and their cosine is at least
    ``min_cosine``. ``n_links`` counts the other vectors linked directly, and
    ``component_id`` is the smallest vec_id that links reach. Rows with a null label,
    and null, empty or zero vectors or such with a null or non-finite component, link
    with nothing; neither do vectors of different length. Rows without a vec_id have
    no links either and a null component.
    """
    rows = table.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), F.col("label"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & ~odd & F.exists("vector", lambda x: x != 0), F.lit(False))
    classes = scratch.write(
        rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "classes"
    )

    merged = _search_groups(classes, scratch, min_cosine, passes, window)

    # Large groups are cut into blocks, and each cell compares two blocks.
    sizes = merged.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    # Several bundles for each partition, so that small groups spread over all tasks.
    bundles = max(merged.count() // BUNDLE + 1, 4 * int(scratch.spark.conf.get("spark.sql.shuffle.partitions")))
    members = (
        classes.join(merged, classes["id"] == merged["node"])
        .join(sizes, "component")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
        .withColumn("bundle", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bundles))).otherwise(F.col("component")))
    )
    counted = (
        members.select("bundle", "component", "first", "second", "block", "id", "vector", "copies")
        .groupBy("bundle", "first", "second")
        .applyInPandas(lambda cell: _count_links(cell, min_cosine), "id long, links long")
        .groupBy("id")
        .agg(F.sum("links").alias("links"))
    )
    result = classes.join(merged.withColumnRenamed("node", "id"), "id", "left").join(counted, "id", "left").select(
        F.col("label").alias("own_label"),
        F.col("vector").alias("own_vector"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    found = scratch.write(result, "classes_found")
    joined = rows.where(usable).join(found, (F.col("label") == F.col("own_label")) & (F.col("vector") == F.col("own_vector")))
    alone = rows.where(~usable).select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return joined.select(F.col("id").alias("vec_id"), "n_links", "component_id").union(alone)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings of the same label, and which one of each group stays."""
    found = near_vectors(read_table(spark, data_dir, "embeddings"), Scratch(spark, "near_vectors"))
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
