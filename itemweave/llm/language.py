"""Language identification with a string kernel.

Two texts are as similar as the character n-grams (n = 1 to 3) that both contain:
the blended-spectrum presence kernel, scaled to 1 for a text with itself. A text
is described by its kernel values with a few hundred landmark texts (Nyström's
approximation), and one ridge regression per language, against all others, turns
these into scores. Whole batches of texts are scored with two matrix products.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemweave.llm.store import Scratch, in_share, read_table

#: Texts used for fitting, at most, for each language: those with the smallest hash of their doc_id.
MAX_PER_LANGUAGE = 500
#: Landmark texts among them, for each language.
LANDMARKS_PER_LANGUAGE = 40
#: Bits of the hash that stands for an n-gram, whatever its script.
HASH_BITS = 20
#: Odd factors of an n-gram's last, second and third character from the right.
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)

UNKNOWN = "und"


def _hashes(text: str) -> np.ndarray:
    """Hashes of all n-grams of a text, repeats included."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32) + np.uint32(1)
    last, second, third = (points * factor for factor in _FACTORS)
    two = second[:-1] + last[1:]
    sums = np.concatenate([last, two, third[:-2] + two[1:]])
    return (sums ^ sums >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - HASH_BITS)


class Spectrum(NamedTuple):
    """Hashes of the n-grams that the landmarks contain."""

    grams: np.ndarray

    def presence(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Which n-grams each whole text contains (texts x n-grams), and how many different ones it has in all."""
        found = np.zeros((len(texts), len(self.grams)), np.float32)
        totals = np.zeros(len(texts))
        seen = np.zeros(1 << HASH_BITS, bool)
        for row, text in enumerate(texts):
            if text:
                seen[:] = False
                seen[_hashes(text)] = True
                found[row] = seen[self.grams]
                totals[row] = np.count_nonzero(seen)
        return found, totals


def learn_spectrum(landmarks: list[str]) -> Spectrum:
    """The n-grams of the landmark texts."""
    held = np.zeros(1 << HASH_BITS, bool)
    for text in landmarks:
        held[_hashes(text)] = True
    return Spectrum(np.flatnonzero(held))


class LanguageModel(NamedTuple):
    """Landmarks and regression weights. ``languages`` is empty if nothing could be learned."""

    languages: list[str]
    spectrum: Spectrum
    landmarks: np.ndarray  # n-grams x landmarks, scaled
    weights: np.ndarray  # landmarks x languages

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each whole text, and its share of the scores.

        ``und`` with score 0 for null, for texts without a letter, and if no
        language was learned.
        """
        lettered = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], bool)
        if not self.languages or not lettered.any():
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        scores = self.kernel([t if known else "" for t, known in zip(texts, lettered)]) @ self.weights
        chance = np.exp(8 * (scores - scores.max(axis=1, keepdims=True)))
        chance /= chance.sum(axis=1, keepdims=True)
        best = chance.argmax(axis=1)
        names = [self.languages[b] if known else UNKNOWN for b, known in zip(best, lettered)]
        return names, np.where(lettered, chance.max(axis=1), 0.0)

    def kernel(self, texts: list[str], block: int = 128) -> np.ndarray:
        """Kernel values of texts with the landmarks."""
        parts = []
        for at in range(0, len(texts), block):
            found, totals = self.spectrum.presence(texts[at : at + block])
            parts.append(found @ self.landmarks / np.sqrt(np.maximum(totals, 1))[:, None])
        return np.concatenate(parts)


def fit_language(texts: list[str], languages: list[str], landmarks: int = LANDMARKS_PER_LANGUAGE, ridge: float = 1e-3) -> LanguageModel:
    """Kernel ridge regression on texts of known language, one language against the rest each."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], learn_spectrum([]), np.zeros((0, 0), np.float32), np.zeros((0, 0)))
    own = np.array(languages)
    chosen = [texts[i] for name in names for i in np.flatnonzero(own == name)[:landmarks]]
    spectrum = learn_spectrum(chosen)
    found, totals = spectrum.presence(chosen)
    scaled = (found / np.sqrt(np.maximum(totals, 1))[:, None]).T.astype(np.float32)
    model = LanguageModel(names, spectrum, scaled, np.zeros((len(chosen), len(names))))
    # Nyström: regress on K(x, L) K(L, L)^(-1/2), then fold that root into the weights.
    values, vectors = np.linalg.eigh(scaled.T.astype(np.float64) @ scaled)
    kept = values > 1e-6 * values.max() if len(values) else values > 0
    root = vectors[:, kept] / np.sqrt(values[kept])
    mapped = model.kernel(texts) @ root
    share = np.array([np.mean(own == name) for name in names])
    target = np.where(own[:, None] == np.array(names), 1.0, 0.0)
    weigh = 1 / (len(names) * share[np.searchsorted(names, own)])[:, None]
    solved = np.linalg.solve((mapped * weigh).T @ mapped / len(own) + ridge * np.eye(mapped.shape[1]), (mapped * weigh).T @ target / len(own))
    return model._replace(weights=root @ solved)


def fit_documents(docs: DataFrame, scratch: Scratch, per_language: int = MAX_PER_LANGUAGE) -> LanguageModel:
    """Fit on ``docs`` (doc_id, text, lang), with at most ``per_language`` documents of each language.

    Rows without a doc_id or language, and null or blank texts, are passed over.
    """
    order = Window.partitionBy("language").orderBy(F.xxhash64("chosen_id"), "chosen_id")
    known = docs.where("doc_id is not null and lang is not null and trim(text) <> ''")
    # The documents are chosen by their ids alone, so that only the chosen texts travel.
    ids = scratch.write(known.select(F.col("doc_id").alias("chosen_id"), F.col("lang").alias("language")).distinct(), "ids")
    totals = scratch.write(ids.groupBy("language").agg(F.count("*").alias("total")), "totals")
    chosen = scratch.write(
        ids.join(totals, "language")
        .where(in_share("chosen_id", per_language, F.col("total")))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= per_language)
        .drop("total"),
        "chosen",
    )
    rows = known.join(chosen, (known["doc_id"] == chosen["chosen_id"]) & (known["lang"] == chosen["language"])).select("language", "place", known["text"]).collect()
    rows.sort()
    return fit_language([row["text"] for row in rows], [row["language"] for row in rows])


def detect_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, lang_pred and score. See ``LanguageModel.predict``."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.predict(texts.tolist())
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return docs.select(docs["doc_id"], predict(docs["text"]).alias("found")).select("doc_id", "found.lang_pred", "found.score")


def held_out(doc_id: F.Column) -> F.Column:
    """Whether a document's language is kept from learning, to measure the predictions: a fifth of all."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_documents(docs.where(~held_out(F.col("doc_id"))), Scratch(spark, "language"))
    return detect_language(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
