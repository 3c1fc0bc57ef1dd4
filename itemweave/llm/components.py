"""Connected components of an undirected graph, by alternating star contractions.

Both contractions only take a minimum per node and join it back, so Spark
pre-aggregates popular nodes and can split them in the join. The number of
edges never grows, and the number of rounds grows with the logarithm of the
longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemweave.llm.store import Scratch


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select("src", "dst").union(edges.select("dst", "src"))
    least = both.groupBy("src").agg(F.min("dst").alias("least"))
    return (
        both.where("dst > src")
        .join(least, "src")
        .select(F.col("dst").alias("src"), F.least("src", "least").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    moved = edges.join(least, "src").where("dst > least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return moved.union(least.select("src", F.col("least").alias("dst"))).distinct()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node that ``edges`` (src, dst: long) mentions.

    ``component`` is the smallest node reachable. Repeated edges, self-links and
    edges in both directions are allowed; edges with a null end are ignored. An
    empty graph gives an empty table.
    """
    named = edges.toDF("src", "dst")
    current = scratch.write(
        named.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(),
        "links_0",
    )
    state, step = None, 0
    while True:
        seen = current.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst")), F.sum(F.xxhash64("src", "dst") % 1_000_003)).first()
        if seen == state or not seen[0]:
            break
        state, step = seen, step + 1
        following = scratch.write(_small_star(_large_star(current)), f"links_{step}")
        scratch.remove(f"links_{step - 1}")
        current = following
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return current.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(roots)
