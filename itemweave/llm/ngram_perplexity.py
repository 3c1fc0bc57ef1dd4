"""Perplexity of documents under a character n-gram model of their language.

Fluent text has a typical perplexity in each language. Noise and foreign text lie far
above it, and endless repetition far below. The model is an interpolated modified
Kneser-Ney model over five characters. It works the same for scripts that have no spaces
between words, and stays much smaller than one over words.

Tasks count the n-grams of their documents before anything is shuffled, and Spark sums
them up and estimates the probabilities. To score documents, the n-grams are sent to the
tasks as arrays sorted by hash. A model that is too large to be sent at once is sent in
parts, each of which adds the log-probabilities of its own n-grams.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemweave.llm.store import Scratch

ORDER = 5
#: N-grams sent to the tasks at once, 12 bytes each.
PART_GRAMS = 4_000_000
#: Characters that a task handles at once.
CHUNK = 2_000_000
#: Different n-grams of a language that a task counts before it passes them on.
MAX_COUNTED = 1_000_000
#: Different characters that a key of five can tell apart.
_BASE = 6208
_POINTS = 0x110000
#: What precedes a text: its first characters are predicted like those of a line.
_BEFORE = "\n" * (ORDER - 1)


def _chunks(texts: list[str | None]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Whole texts in lower case as code points with ``_BEFORE`` in front, about ``CHUNK`` characters at once.

    Yields which texts, their code points, and where each text ends. Null and empty texts
    are left out.
    """
    rows, parts, size = [], [], 0
    for row, text in enumerate([*texts, None]):
        if text:
            rows.append(row)
            parts.append(_BEFORE + text.lower())
            size += len(parts[-1])
        if rows and (size > CHUNK or row == len(texts)):
            yield rows, np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32), np.cumsum([len(part) for part in parts])
            rows, parts, size = [], [], 0


def _last_places(ends: np.ndarray) -> np.ndarray:
    """Marks the places whose character is predicted: all but those of ``_BEFORE``."""
    marks = np.ones(ends[-1], bool)
    starts = np.concatenate([[0], ends[:-1]])
    for place in range(ORDER - 1):
        marks[starts + place] = False
    return marks


class GramCounter:
    """Counts of five characters in a row, as sorted keys.

    Characters are numbered as they are met. When numbers or room run out, the counts so
    far are passed on.
    """

    def __init__(self) -> None:
        self._number = np.zeros(_POINTS, np.int64)
        self._reset()

    def _reset(self) -> None:
        self._number[:] = -1
        self._symbols = np.zeros(0, np.int64)
        self._keys, self._counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, points: np.ndarray, counted: np.ndarray) -> Iterator[pd.DataFrame]:
        """Count the n-grams that end at marked places. Yields counts that are passed on."""
        present = np.flatnonzero(np.bincount(points))
        new = present[self._number[present] < 0]
        if len(self._symbols) + len(new) > _BASE or len(self._keys) > MAX_COUNTED:
            yield self.take()
            new = present
        if len(new) > _BASE:
            half = len(points) // 2
            second = counted[half - ORDER + 1 :].copy()
            second[: ORDER - 1] = False
            yield from self.add(points[:half], counted[:half])
            yield from self.add(points[half - ORDER + 1 :], second)
            return
        self._number[new] = np.arange(len(new)) + len(self._symbols)
        self._symbols = np.concatenate([self._symbols, new])
        numbers = self._number[points]
        key = numbers[: len(numbers) - ORDER + 1].copy()
        for place in range(1, ORDER):
            key *= _BASE
            key += numbers[place : len(numbers) - ORDER + 1 + place]
        keys, counts = np.unique(key[counted[ORDER - 1 :]], return_counts=True)
        self._keys, where = np.unique(np.concatenate([self._keys, keys]), return_inverse=True)
        self._counts = np.bincount(where, np.concatenate([self._counts, counts]), len(self._keys)).astype(np.int64)

    def take(self) -> pd.DataFrame:
        """The counts so far (high, low, count), which start again from nothing."""
        rest, letters = self._keys, []
        for _ in range(ORDER):
            rest, last = np.divmod(rest, _BASE)
            letters.append(self._symbols[last] if len(last) else last)
        found = pd.DataFrame({"high": letters[4] << 21 | letters[3], "low": letters[2] << 42 | letters[1] << 21 | letters[0], "count": self._counts})
        self._reset()
        return found


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each five characters in a row occur in ``docs`` (language, text), in each language.

    Characters take 21 bits each: the last three are in ``low``, those before in ``high``.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[str, GramCounter] = {}
        for frame in frames:
            for language, texts in frame.groupby("language")["text"]:
                counter = counters.setdefault(language, GramCounter())
                for _, points, ends in _chunks(texts.tolist()):
                    for found in counter.add(points, _last_places(ends)):
                        yield found.assign(language=language)
        for language, counter in counters.items():
            yield counter.take().assign(language=language)

    grams = docs.select("language", "text").mapInPandas(count, "high long, low long, count long, language string")
    return grams.groupBy("language", "high", "low").agg(F.sum("count").alias("count"))


def _ending(size: int) -> tuple[Column, Column]:
    """The last ``size`` characters of an n-gram."""
    high, low = max(size - 3, 0), min(size, 3)
    return F.col("high").bitwiseAND(F.lit((1 << 21 * high) - 1)).alias("high"), F.col("low").bitwiseAND(F.lit((1 << 21 * low) - 1)).alias("low")


def _discounts(grams: DataFrame) -> list[float]:
    """What is taken from counts of 1, 2, and 3 or more, from how many n-grams occur one to four times."""
    row = grams.agg(*(F.count_if(F.col("count") == times).alias(f"n{times}") for times in range(1, 5))).first()
    if not all(row):
        return [0.5, 1.0, 1.5]  # too little text to tell
    share = row[0] / (row[0] + 2 * row[1])
    return [min(max(times - (times + 1) * share * row[times] / row[times - 1], 0.0), float(times)) for times in range(1, 4)]


def estimate(counts: DataFrame, scratch: Scratch) -> DataFrame:
    """Modified Kneser-Ney probabilities (language, high, low, chance) of n-grams from their counts.

    Shorter n-grams count once for each different character before them.
    """
    levels = {ORDER: counts}
    for size in range(ORDER - 1, 0, -1):
        levels[size] = scratch.write(levels[size + 1].groupBy("language", *_ending(size)).agg(F.count("*").alias("count")), f"grams_{size}")
    symbols = levels[1].groupBy("language").agg((1 / F.count("*")).alias("shorter"))
    for size in range(1, ORDER + 1):
        grams = levels[size]
        once, twice, more = _discounts(grams)
        cut = F.when(F.col("count") == 1, once).when(F.col("count") == 2, twice).otherwise(more)
        before = [F.col("language"), F.col("high"), F.shiftright("low", 21).alias("before")]
        contexts = grams.groupBy(*before).agg(F.sum("count").alias("total"), F.sum(cut).alias("spared"))
        if size == 1:
            shorter, keys = symbols, ["language"]
        else:
            shorter = chances.select("language", F.col("high").alias("short_high"), F.col("low").alias("short_low"), F.col("chance").alias("shorter"))
            keys = ["language", "short_high", "short_low"]
        short_high, short_low = _ending(size - 1)
        chances = (
            grams.withColumns({"before": F.shiftright("low", 21), "short_high": short_high, "short_low": short_low})
            .join(contexts, ["language", "high", "before"])
            .join(shorter, keys)
            .select("language", "high", "low", ((F.col("count") - cut + F.col("spared") * F.col("shorter")) / F.col("total")).alias("chance"))
        )
        chances = scratch.write(chances, f"chances_{size}")
    return chances


def _hashes(high: np.ndarray, low: np.ndarray, language: str) -> np.ndarray:
    """One 64-bit key for each n-gram of a language."""
    mixed = (high.astype(np.uint64) + np.uint64(zlib.crc32(language.encode()) << 21)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= low.astype(np.uint64)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _hashed(chances: DataFrame) -> GramTable:
    """The table of some n-grams (language, high, low, chance)."""

    def hashes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for language, rows in frame.groupby("language"):
                keys = _hashes(rows["high"].to_numpy(), rows["low"].to_numpy(), language)
                yield pd.DataFrame({"key": keys.view(np.int64), "log": np.log(rows["chance"].to_numpy()).astype(np.float32)})

    found = chances.mapInPandas(hashes, "key long, log float").toArrow()
    return GramTable(found["key"].to_numpy().view(np.uint64), found["log"].to_numpy())


class GramTable:
    """Log-probabilities of n-grams, sorted by hash."""

    def __init__(self, keys: np.ndarray, logs: np.ndarray) -> None:
        order = np.argsort(keys)
        self._keys, self._logs = keys[order], logs[order]

    def add_logs(self, texts: list[str | None], language: str) -> tuple[np.ndarray, np.ndarray]:
        """Per whole text: its characters, and the sum of the log-probabilities of its n-grams in this table."""
        sizes, sums = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for rows, points, ends in _chunks(texts):
            wide = points.astype(np.int64)
            high = np.zeros(len(wide), np.int64)
            low = wide.copy()
            low[1:] |= wide[:-1] << 21
            low[2:] |= wide[:-2] << 42
            high[3:] = wide[:-3]
            high[4:] |= wide[:-4] << 21
            keys = _hashes(high, low, language)
            place = np.minimum(np.searchsorted(self._keys, keys), max(len(self._keys) - 1, 0))
            known = _last_places(ends)
            logs = np.where(known & (self._keys[place] == keys), self._logs[place], 0) if len(self._keys) else np.zeros(len(keys))
            totals = np.concatenate([[0.0], np.cumsum(logs, dtype=np.float64)])
            starts = np.concatenate([[0], ends[:-1]])
            sizes[rows], sums[rows] = ends - starts - ORDER + 1, totals[ends] - totals[starts]
        return sizes, sums


def _add_table(table: Broadcast) -> Callable[..., Column]:
    """A function of text, language and what earlier tables found (size, total), which adds what this one finds."""

    @F.pandas_udf("size long, total double")
    def add(texts: pd.Series, languages: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        size, total = np.zeros(len(texts), np.int64), before["total"].fillna(0.0).to_numpy(np.float64, copy=True)
        for language, rows in languages.groupby(languages).indices.items():
            size[rows], found = table.value.add_logs(texts.iloc[rows].tolist(), language)
            total[rows] += found
        return pd.DataFrame({"size": size, "total": total})

    return add


def add_perplexity(docs: DataFrame, scratch: Scratch, part_grams: int = PART_GRAMS) -> DataFrame:
    """``docs`` (language, text) with ``log_perplexity``: the mean surprise of a character, in nats.

    The model counts these same documents. Null and empty texts have none.
    """
    chances = estimate(scratch.write(count_grams(docs), "counts"), scratch)
    parts = -(-chances.count() // part_grams) or 1
    docs = docs.withColumn("found", F.lit(None).cast("struct<size:long,total:double>"))
    for part in range(parts):
        own = chances.where(F.pmod(F.xxhash64("language", "high", "low"), F.lit(parts)) == part)
        table = docs.sparkSession.sparkContext.broadcast(_hashed(own))
        docs = docs.withColumn("found", _add_table(table)("text", "language", "found"))
        if part < parts - 1:
            docs = scratch.write(docs, f"part_{part}")
            table.unpersist()
    surprise = F.when(F.col("found.size") > 0, -F.col("found.total") / F.col("found.size"))
    return docs.withColumn("log_perplexity", surprise).drop("found")


def perplexity_bands(scored: DataFrame, reach: float) -> DataFrame:
    """Per language of ``scored`` (language, log_perplexity): the ``lowest`` and ``highest`` usual values.

    They lie ``reach`` times the distance between the quartiles beyond these. Values are
    counted in steps of 0.01 first, so quartiles take no sorting of all documents.
    """
    counted = scored.where("log_perplexity is not null").groupBy("language", F.round("log_perplexity", 2).alias("value")).agg(F.count("*").alias("times"))
    quartiles = counted.groupBy("language").agg(F.percentile("value", [0.25, 0.75], F.col("times")).alias("at"))
    low, high = F.col("at")[0], F.col("at")[1]
    margin = reach * F.greatest(high - low, F.lit(0.02))
    return quartiles.select("language", (low - margin).alias("lowest"), (high + margin).alias("highest"))
