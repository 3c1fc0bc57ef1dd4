"""Rules that tell poor texts from usable ones.

A text fails if it has fewer than ten words, or if more than a fifth of its words lie in
passages that it repeats. Others are judged by their perplexity: each language has a
band of usual values, and texts above or below it go.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemweave.llm.ngram_perplexity import add_perplexity, perplexity_bands
from itemweave.llm.store import Scratch, read_table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Words in a passage that counts as repeated.
WINDOW = 5
#: How far a band reaches beyond the quartiles, in distances between these.
REACH = 8.0
_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
#: Characters whose words are compared at once.
_CHUNK = 4_000_000

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _repeated_words(texts: list[list[bytes]]) -> np.ndarray:
    """Per text: how many of its words lie in windows that it has twice or more."""
    sizes = np.array([len(words) for words in texts], np.int64)
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    if total < WINDOW:
        return np.zeros(len(texts), np.int64)
    words = np.fromiter((hash(word) for text in texts for word in text), np.int64, total).view(np.uint64)
    document = np.repeat(np.arange(len(texts)), sizes)
    starts = total - WINDOW + 1
    windows = document[:starts].astype(np.uint64)
    for place in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + words[place : place + starts]
    inside = np.flatnonzero(document[:starts] == document[WINDOW - 1 :])
    ordered = np.sort(windows[inside])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(texts), np.int64)
    near = np.minimum(np.searchsorted(twice, windows[inside]), len(twice) - 1)
    found = inside[twice[near] == windows[inside]]
    covered = np.zeros(total, bool)
    for place in range(WINDOW):
        covered[found + place] = True
    return np.bincount(document[covered], minlength=len(texts))


def measure_texts(texts: list[str | None]) -> pd.DataFrame:
    """``MEASURES`` of each whole text.

    Words part at ASCII white space. ``n_dup_lines`` counts lines with a word that equal
    an earlier one. Null counts as an empty text.
    """
    rows, repeated, pending, size = [], [], [], 0
    for text in texts:
        text = text or ""
        words = text.encode().split()
        lines = [line for line in text.split("\n") if line.strip(_SPACES)]
        rows.append((len(words), len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, _SYMBOLS)), len(lines) - len(set(lines))))
        pending.append(words)
        size += len(text)
        if size > _CHUNK:
            repeated.append(_repeated_words(pending))
            pending, size = [], 0
    repeated.append(_repeated_words(pending))
    found = pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines"])
    return found.assign(n_repeat_words=np.concatenate(repeated))


def judge_documents(docs: DataFrame, scratch: Scratch, reach: float = REACH) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, lang): doc_id, ``MEASURES``, log_perplexity, base_failed and kept.

    ``base_failed`` tells whether a text is too short or repeats itself, and ``kept``
    whether it passed that and lies in the band of its language. Bands are drawn from the
    texts that passed. A null language is one of its own, like an empty one. Null and
    empty texts fail.
    """

    @F.pandas_udf(MEASURES)
    def measure(texts: pd.Series) -> pd.DataFrame:
        return measure_texts(texts.tolist())

    texts = docs.select(docs["doc_id"], docs["text"], F.coalesce(docs["lang"], F.lit("")).alias("language"))
    measured = add_perplexity(texts, scratch).withColumn("measures", measure("text"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    scored = scratch.write(
        measured.select("doc_id", "language", "measures.*", "log_perplexity").withColumn("base_failed", failed), "scored"
    )
    bands = perplexity_bands(scored.where("not base_failed"), reach)
    usual = F.coalesce(F.col("log_perplexity").between(F.col("lowest"), F.col("highest")), F.lit(False))
    return scored.join(bands, "language", "left").withColumn("kept", ~F.col("base_failed") & usual).drop("language", "lowest", "highest")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the measures that decide."""
    found = judge_documents(read_table(spark, data_dir, "documents"), Scratch(spark, "text_rules"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *measures, "base_failed", "kept", "log_perplexity")
