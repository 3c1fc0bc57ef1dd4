"""Prepares a document corpus for language-model training, in five stages.

Poor documents go first, then near duplicates and documents with benchmark passages.
The rest is mixed to balance the sources and written as token shards. Each stage takes
(spark, docs, data_dir) and returns what the next one works on; all but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from itemweave.llm.decontaminate import keep_clean
from itemweave.llm.mixing import mix_sources
from itemweave.llm.near_text import keep_one_of_each
from itemweave.llm.quality import keep_good
from itemweave.llm.store import Scratch, read_table
from itemweave.llm.token_shards import tokenized


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the folder's ``labels``, does not reject."""
    return keep_good(docs, read_table(spark, data_dir, "labels"), Scratch(spark, "quality"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most three bits."""
    return keep_one_of_each(docs, Scratch(spark, "near_text"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the folder's ``benchmark``."""
    return keep_clean(docs, read_table(spark, data_dir, "benchmark"), Scratch(spark, "decontaminate"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out at random, so that sources come closer in size."""
    return mix_sources(docs, Scratch(spark, "mixing"))


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token shards of the documents, and where each document lies in them."""
    return tokenized(docs, Scratch(spark, "tokens"))


STAGES = [
    ("quality classifier", drop_poor),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("token output", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder, with a written table between them."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.write(stage(spark, docs, data_dir), f"stage_{number}")
        if number:
            scratch.remove(f"stage_{number - 1}")
    return docs
