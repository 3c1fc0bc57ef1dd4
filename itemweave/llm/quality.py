"""Document quality by pairwise ranking, after Bradley and Terry.

A document's score is linear in features of its text. The weights are learned
from preference pairs, one good and one poor document each: the better one's
score should be higher, with logistic loss on the difference of their features.
All labelled documents take part. They are dealt into blocks by a hash, and each
good document of a block is compared with each poor one, so that work grows with
the number of documents and not with its square. The cut between good and poor is
the score quantile that matches the share of poor documents among the labelled ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemweave.llm.store import Scratch, read_table

#: Labelled documents that are compared with each other, about.
BLOCK = 1000

_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_GROUPS = [
    np.isin(np.arange(256), list(group))
    for group in (bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b" ", b"\n", bytes(range(128, 256)), *(_PUNCTUATION[i : i + 1] for i in range(32)))
]
_BYTE_GROUPS = np.array(_GROUPS, np.float64).T
_LOWER = bytes(range(256)).lower()


def text_features(text: str | None) -> np.ndarray:
    """Features of a whole text: shares of byte groups, and how words and lines are shaped and repeated.

    All are zero for null and empty texts.
    """
    data = (text or "").encode()
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _BYTE_GROUPS / max(len(data), 1)
    words, lines = data.split(), [line for line in data.split(b"\n") if line]
    distinct_words, distinct_lines = set(words), set(lines)
    shape = [
        np.log1p(len(words)) / 10,
        sum(map(len, words)) / max(len(words), 1) / 10,
        1 - len(distinct_words) / max(len(words), 1),
        1 - len(distinct_lines) / max(len(lines), 1),
        np.log1p(sum(map(len, lines)) / max(len(lines), 1)) / 10,
    ]
    return np.concatenate([np.sqrt(shares), shares > 0, shape])


def _feature_rows(texts: pd.Series) -> np.ndarray:
    return np.array([text_features(text) for text in texts]).reshape(len(texts), -1)


class QualityModel(NamedTuple):
    """Linear score, and the score that parts good from poor documents."""

    weights: np.ndarray
    cut: float
    scale: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Chance-like scores from 0 to 1; good documents have 0.5 or more."""
        return 1 / (1 + np.exp(-np.clip((features @ self.weights - self.cut) / self.scale, -500, 500)))


def _pair_sums(features: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Number of preference pairs, slope and curvature of their logistic loss, in one array."""
    better, worse = features[good], features[~good]
    doubt = 1 / (1 + np.exp(np.clip((better @ weights)[:, None] - worse @ weights, -500, 500)))
    bend = doubt * (1 - doubt)
    slope = doubt.sum(1) @ better - doubt.sum(0) @ worse
    mixed = better.T @ bend @ worse
    curve = (better.T * bend.sum(1)) @ better + (worse.T * bend.sum(0)) @ worse - mixed - mixed.T
    return np.concatenate([[doubt.size], slope, curve.ravel()])


def fit_ranking(blocks: DataFrame, penalty: float = 1e-4, steps: int = 30) -> np.ndarray:
    """Learn the weights from all preference pairs within ``blocks`` by Newton steps, one pass over them each.

    A block has ``features``, one array per document, and ``good``.
    """
    size = len(text_features(""))
    weights = np.zeros(size)
    for _ in range(steps):

        def sums(batches: Iterator[pd.DataFrame], weights: np.ndarray = weights) -> Iterator[pd.DataFrame]:
            total = np.zeros(1 + size + size * size)
            for batch in batches:
                for features, good in zip(batch["features"], batch["good"]):
                    total += _pair_sums(np.stack(features), np.asarray(good, bool), weights)
            yield pd.DataFrame({"place": np.arange(len(total)), "value": total})

        found = blocks.mapInPandas(sums, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
        total = found.sort_values("place")["value"].to_numpy()
        if not len(total) or not total[0]:
            break
        slope, curve = total[1 : size + 1] / total[0], total[size + 1 :].reshape(size, size) / total[0]
        move = np.linalg.solve(curve + penalty * np.eye(size), slope - penalty * weights)
        weights = weights + move
        if np.abs(move).max() < 1e-6:
            break
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame, scratch: Scratch, block: int = BLOCK) -> QualityModel:
    """Fit on the texts of all labelled documents: ``labels`` has doc_id and quality (1 good, 0 poor).

    Rows without a label or a doc_id are passed over. With no good or no poor document
    there is nothing to prefer: every text is then scored as the one kind present (good
    if there are no labels at all).
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    known = scratch.write(known.toDF("labelled_id", "good"), "labelled")

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_feature_rows(texts)))

    # Features come before the join, which may shuffle them; whole texts would be larger.
    described = docs.select(docs["doc_id"], features(docs["text"]).alias("features"))
    block_no = F.pmod(F.xxhash64("labelled_id"), F.lit(math.ceil(known.count() / block) or 1))
    blocks = scratch.write(
        described.join(known, described["doc_id"] == known["labelled_id"])
        .groupBy(block_no.alias("block"))
        .agg(F.collect_list(F.struct("features", "good")).alias("rows"))
        .select(F.col("rows.features").alias("features"), F.col("rows.good").alias("good")),
        "blocks",
    )
    counts = blocks.select(F.explode("good").alias("good")).agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("poor")).first()
    if not counts.good or not counts.poor:
        return QualityModel(np.zeros(len(text_features(""))), -1.0 if not counts.poor else 1.0, 1.0)
    weights = fit_ranking(blocks)

    @F.pandas_udf("array<double>")
    def raw_scores(rows: pd.Series) -> pd.Series:
        return rows.map(lambda each: np.stack(each) @ weights)

    scores = scratch.write(blocks.select(F.explode(raw_scores("features")).alias("score")), "scores")
    share = (counts.poor - 0.5) / (counts.good + counts.poor)
    below, spread = scores.agg(F.percentile_approx("score", share, 1_000_000), F.stddev_pop("score")).first()
    above = scores.where(F.col("score") > below).agg(F.min("score")).first()[0]
    return QualityModel(weights, (below + (below if above is None else above)) / 2, max(spread / 4, 1e-9))


def quality_score(model: QualityModel, text: F.Column) -> F.Column:
    """Column with the score of each whole text; null and empty texts are scored too."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(_feature_rows(texts)))

    return score(text)


def held_out(doc_id: F.Column) -> F.Column:
    """Whether a document's label is kept from learning, to measure the scores: a third of all."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision for every document, learned from two thirds of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_quality(docs, labels.where(~held_out(F.col("doc_id"))), Scratch(spark, "quality"))
    scored = docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), quality_score(model, docs["text"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, scratch: Scratch) -> DataFrame:
    """``docs`` without the documents that the model fitted on ``labels`` rejects. All columns stay."""
    model = fit_quality(docs, labels, scratch)
    return docs.where(quality_score(model, docs["text"]) >= 0.5)
