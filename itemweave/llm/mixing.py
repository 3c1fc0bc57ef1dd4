"""Mixing document sources to target weights by Poisson replication.

Each source has a mean repetition rate that brings it to its target share of the
text. Every document is repeated a Poisson-distributed number of times with that
mean. The number comes from inverting the distribution at a uniform value hashed
from a seed and the document's id, so it does not depend on partitioning or on
other documents. Copies are then shuffled over all partitions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemweave.llm.store import Scratch, free_name, read_table

#: Without given weights, a source's share grows with its size to this power: 1 keeps the shares, 0 makes them equal.
TEMPER = 0.7
SEED = 20


def _steps(rate: F.Column) -> F.Column:
    """The Poisson distribution function at 0, 1, 2, ... until nothing that a double can tell from 1 is left."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 25).cast("int")
    start = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: F.Column, k: F.Column) -> F.Column:
        log = state["log"] + F.log(rate) - F.log(k.cast("double"))
        total = state["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(state["steps"], F.array(total)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["steps"])


def source_rates(docs: DataFrame, weights: Mapping[str | None, float] | None = None, temper: float = TEMPER) -> DataFrame:
    """Per source: source, n_docs, size (characters, and one for each document), target share and mean repetition rate.

    ``weights`` are relative target shares of the text; sources without one get none.
    Documents without a source form a source of their own (``None``). The total size
    stays the same on average.
    """
    sizes = docs.groupBy(docs["source"]).agg(
        F.count("*").alias("n_docs"), F.sum(F.coalesce(F.length(docs["text"]), F.lit(0)) + 1).cast("double").alias("size")
    )
    weight = F.pow("size", F.lit(temper))
    if weights is not None:
        weight = F.lit(0.0)
        for source, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(value))).otherwise(weight)
    weighed = sizes.withColumn("weight", weight)
    totals = weighed.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") / F.lit(totals["weight"] or 1.0)
    return weighed.select("source", "n_docs", "size", share.alias("share"), (share * F.lit(totals["size"] or 0.0) / F.col("size")).alias("rate"))


def mix_sources(
    docs: DataFrame, scratch: Scratch, weights: Mapping[str | None, float] | None = None, temper: float = TEMPER, seed: int = SEED, copy_column: str | None = None
) -> DataFrame:
    """``docs`` (doc_id, text, source and any other columns) with each row repeated as often as drawn, in random order.

    ``copy_column`` adds a column that numbers the copies of a row from 1. Rows that
    repeat a doc_id are repeated equally often; rows without one are drawn by their text.
    """
    rates = source_rates(docs, weights, temper)
    source, steps, key, copy = (free_name(docs, f"mixing_{name}") for name in ("source", "steps", "key", "copy"))
    # Written first, so that Spark knows its size and broadcasts it if it is small.
    table = scratch.write(
        rates.select(F.col("source").alias(source), F.when(F.col("rate") > 0, _steps(F.col("rate"))).otherwise(F.array(F.lit(1.0))).alias(steps)), "rates"
    )
    identity = F.coalesce(docs["doc_id"].cast("string"), F.concat(F.lit("text "), F.xxhash64(docs["text"]).cast("string")))
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) * F.lit(2.0**-53)
    times = F.size(F.filter(F.col(steps), lambda step: step <= uniform))
    order = F.xxhash64(F.lit(seed + 1), F.col(key), F.col(copy))
    repeated = (
        docs.withColumn(key, identity)
        .join(table, docs["source"].eqNullSafe(table[source]))
        .withColumn(copy, F.explode(F.sequence(F.lit(0), times)))
        .where(F.col(copy) > 0)
    )
    shuffled = repeated.repartition(order).sortWithinPartitions(order, key, copy)
    kept = [shuffled[name] for name in docs.columns]
    return shuffled.select(*kept, *([F.col(copy).cast("long").alias(copy_column)] if copy_column else []))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, repeated to bring sources closer in size, with the number of each copy."""
    return mix_sources(read_table(spark, data_dir, "documents"), Scratch(spark, "mixing"), copy_column="copy_no")
