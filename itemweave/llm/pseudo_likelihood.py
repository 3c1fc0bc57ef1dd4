"""Document scores from a masked language model.

A small network predicts each token from the tokens on both sides of it, and a
document's score is the sum of the log-probabilities of its tokens (its
pseudo-likelihood). Fluent text scores higher for its length than shuffled words,
lists and noise.

Words with similar endings form classes, and the commonest words of each class have a
place of their own in the network. It predicts a word's class first, and then which of
the class's words it is, so many words cost little more than a few. Rarer words share a
place; such a word's probability is that of the place times the word's share of it, so
every word has its own. Words are counted over all documents. The network learns from
every token of all documents, too: each task trains a copy on its own, and the copies are
averaged after each round.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemweave.llm.decontaminate import split_words
from itemweave.llm.store import Scratch, read_table

CLASSES = 64
#: Places in a class: the first is for its rarer words.
PLACES = 16
#: Tokens seen on either side, and the size of the hidden layer.
REACH = 2
HIDDEN = 24
ROUNDS = 1
#: Tokens of one training step, at most.
BATCH = 8192
#: Texts whose tokens are shuffled together for training.
SHUFFLED = 1024
#: Different words that a task counts before it passes them on.
MAX_COUNTED = 500_000
#: Rarer words whose token a process remembers.
MAX_REMEMBERED = 300_000
#: Words whose counts are sent to the tasks, at most; the counts of rarer ones are joined.
MAX_SENT = 300_000


class Vocabulary(dict):
    """Token of each word. Words that are not ``common`` get the first place of their class when they are first met."""

    def __init__(self, common: dict[bytes, int]) -> None:
        self.common = common
        super().__init__(common)

    def __missing__(self, word: bytes) -> int:
        if len(self) > MAX_REMEMBERED:
            self.clear()
            self.update(self.common)
        self[word] = token = zlib.crc32(word[-2:]) % CLASSES * PLACES
        return token

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.common,)

    def tokens(self, words: list[bytes]) -> np.ndarray:
        """The words of a text as tokens."""
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


_SIZE = CLASSES * PLACES


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities of each row, in place."""
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


class Network(NamedTuple):
    """Weights: one embedding table per neighbour (with a row for 'beyond the text'), then the output layers."""

    inputs: np.ndarray  # neighbours x (tokens + 1) x hidden
    classes: np.ndarray  # hidden x classes
    class_bias: np.ndarray
    places: np.ndarray  # classes x hidden x places
    place_bias: np.ndarray  # classes x places

    @classmethod
    def start(cls, counts: np.ndarray) -> Network:
        """Small random weights, and biases that predict each token by its frequency."""
        draw = np.random.default_rng(3)
        table = (counts + 1).reshape(CLASSES, PLACES)
        parts = (
            draw.normal(0, 0.1, (2 * REACH, _SIZE + 1, HIDDEN)),
            draw.normal(0, 0.1, (HIDDEN, CLASSES)),
            np.log(table.sum(axis=1) / table.sum()),
            draw.normal(0, 0.1, (CLASSES, HIDDEN, PLACES)),
            np.log(table / table.sum(axis=1, keepdims=True)),
        )
        return cls(*(part.astype(np.float32) for part in parts))

    def flat(self) -> np.ndarray:
        """All weights in a row."""
        return np.concatenate([part.ravel() for part in self])

    def like(self, flat: np.ndarray) -> Network:
        """A network of this shape from weights in a row."""
        parts = np.split(flat.astype(np.float32), np.cumsum([part.size for part in self])[:-1])
        return Network(*(new.reshape(old.shape) for new, old in zip(parts, self)))

    def hidden(self, around: np.ndarray) -> np.ndarray:
        """Hidden layer for rows of neighbours."""
        total = self.inputs[0].take(around[:, 0], axis=0)
        for place in range(1, 2 * REACH):
            total += self.inputs[place].take(around[:, place], axis=0)
        return np.tanh(total, out=total)

    def log_chances(self, around: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Log-probability of each token, given its neighbours."""
        out = np.empty(len(token), np.float32)
        for at in range(0, len(token), BATCH):
            order, groups = _by_class(token[at : at + BATCH])
            hidden, own = self.hidden(around[at + order]), token[at + order] % PLACES
            chances = np.empty(len(order), np.float32)
            among = _softmax(hidden @ self.classes + self.class_bias)
            for number, group in groups:
                within = _softmax(hidden[group] @ self.places[number] + self.place_bias[number])
                chances[group] = among[group, number] * within[np.arange(len(within)), own[group]]
            out[at + order] = np.log(np.maximum(chances, np.finfo(np.float32).tiny))
        return out


def _by_class(token: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order that brings tokens of a class together, and each class's range in it."""
    number = (token // PLACES).astype(np.int16)
    order = np.argsort(number, kind="stable")
    ends = np.cumsum(np.bincount(number, minlength=CLASSES)).tolist()
    return order, [(n, slice(start, end)) for n, (start, end) in enumerate(zip([0, *ends], ends)) if end > start]


def neighbours(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(neighbours, token) for every token of the texts; text ends count as a token of their own."""
    gap = np.full(REACH, _SIZE, np.int32)
    line = np.concatenate([gap, *(part for text in texts for part in (text, gap))])
    places = np.flatnonzero(line != _SIZE)
    return np.stack([line[places + shift] for shift in range(-REACH, REACH + 1) if shift], axis=1), line[places]


class Trainer:
    """Trains a network by gradient steps whose size adapts to each weight."""

    def __init__(self, network: Network, rate: float = 0.05) -> None:
        self.network = Network(*(part.copy() for part in network))
        self._squares = Network(*(np.full_like(part, 1e-6) for part in network))
        self._rate = rate

    def step(self, around: np.ndarray, token: np.ndarray) -> None:
        """Learn from one batch."""
        network, share = self.network, np.float32(1 / len(token))
        order, groups = _by_class(token)
        around, own = around[order], token[order] % PLACES
        hidden = network.hidden(around)
        wrong = _softmax(hidden @ network.classes + network.class_bias)
        for number, group in groups:
            wrong[group, number] -= 1
        wrong *= share
        back = wrong @ network.classes.T
        places, place_bias = np.zeros_like(network.places), np.zeros_like(network.place_bias)
        for number, group in groups:
            within = _softmax(hidden[group] @ network.places[number] + network.place_bias[number])
            within[np.arange(len(within)), own[group]] -= 1
            within *= share
            back[group] += within @ network.places[number].T
            np.matmul(hidden[group].T, within, out=places[number])
            place_bias[number] = within.sum(axis=0)
        back *= 1 - hidden * hidden
        # The slope of a neighbour's weights is the sum over the examples that have it.
        rows = (around + np.arange(2 * REACH, dtype=np.int32) * (_SIZE + 1)).T.ravel().astype(np.int16)
        sort = np.argsort(rows, kind="stable")
        rows = rows[sort]
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        inputs = np.add.reduceat(back.take(sort % len(back), axis=0), starts, axis=0)
        self._move(network.inputs.reshape(-1, HIDDEN), self._squares.inputs.reshape(-1, HIDDEN), inputs, rows[starts])
        for weights, squares, slope in zip(network[1:], self._squares[1:], (hidden.T @ wrong, wrong.sum(axis=0), places, place_bias)):
            self._move(weights, squares, slope)

    def _move(self, weights: np.ndarray, squares: np.ndarray, slope: np.ndarray, rows: object = slice(None)) -> None:
        total = squares[rows] + slope * slope
        squares[rows] = total
        slope *= self._rate
        slope /= np.sqrt(total, out=total)
        weights[rows] -= slope


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word (word: binary, count) occurs in all texts."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for frame in frames:
            for text in frame["text"]:
                counts.update(split_words(text))
                if len(counts) > MAX_COUNTED:
                    yield pd.DataFrame({"word": [*counts], "count": [*counts.values()]})
                    counts.clear()
        yield pd.DataFrame({"word": [*counts], "count": [*counts.values()]})

    return docs.select(docs["text"].alias("text")).mapInPandas(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


class Shares(NamedTuple):
    """What each word adds to the log-probability of its token.

    That is log(count) less log(count of all words that share its place + 1). New words
    count as one, so the shares of a place and of a new word in it add up to 1.
    """

    sent: dict[bytes, float]  # log(count) of frequent words, 0 for those with a token of their own
    place_sizes: np.ndarray  # log(count + 1) of each token that rarer words share, 0 for tokens that are one word

    def add(self, words: list[bytes], tokens: np.ndarray) -> tuple[float, list[bytes]]:
        """The sum over a text, without log(count) of the words that are returned with it."""
        logs = np.fromiter(map(self.sent.get, words, repeat(np.nan)), np.float64, len(words))
        return np.nansum(logs) - self.place_sizes[tokens].sum(), [words[place] for place in np.flatnonzero(np.isnan(logs))]


def _train_round(texts: DataFrame, words: Vocabulary, network: Network) -> Network:
    """Train copies of the network on the texts of each task, and average them by the examples they saw."""

    def train(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trainer, seen = Trainer(network), 0
        for frame in frames:
            for start in range(0, len(frame), SHUFFLED):
                around, token = neighbours([words.tokens(split_words(text)) for text in frame["text"].iloc[start : start + SHUFFLED]])
                order = np.random.default_rng(len(token)).permutation(len(token))
                at = 0
                while at < len(order):  # small steps at first, so that little text is enough
                    step = order[at : at + min(BATCH, 512 + seen // 16)]
                    trainer.step(around[step], token[step])
                    at += len(step)
                    seen += len(step)
        if seen:
            weights = trainer.network.flat().astype(np.float64)
            yield pd.DataFrame({"place": np.arange(len(weights)), "weight": weights * seen, "seen": seen})

    sums = (
        texts.mapInPandas(train, "place int, weight double, seen long")
        .groupBy("place")
        .agg((F.sum("weight") / F.sum("seen")).alias("weight"))
        .toPandas()
        .sort_values("place")
    )
    return network.like(sums["weight"].to_numpy()) if len(sums) else network


def _token_counts(counts: DataFrame, words: Vocabulary) -> np.ndarray:
    """How often each token occurs, from the counts of all words."""

    @F.pandas_udf("int")
    def token(found: pd.Series) -> pd.Series:
        return pd.Series(words.tokens([*map(bytes, found)]))

    frequency = np.zeros(_SIZE)
    for row in counts.groupBy(token("word").alias("token")).agg(F.sum("count").alias("count")).collect():
        frequency[row["token"]] = row["count"]
    return frequency


def _word_shares(counts: DataFrame, words: Vocabulary) -> tuple[Shares, DataFrame]:
    """The shares that are sent to the tasks, and (word, log_count) of the other words that occur more than once."""
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent = F.col("count") * MAX_SENT >= total
    sent = {bytes(row["word"]): math.log(row["count"]) for row in counts.where(frequent).toLocalIterator()}
    sizes = np.log1p(_token_counts(counts, words))
    sizes[np.arange(_SIZE) % PLACES > 0] = 0
    rest = counts.where(~frequent & (F.col("count") > 1)).select("word", F.log("count").alias("log_count"))
    return Shares(sent | dict.fromkeys(words.common, 0.0), sizes), rest


def fit_network(docs: DataFrame, scratch: Scratch, rounds: int = ROUNDS) -> tuple[Vocabulary, Network, DataFrame]:
    """Count the words of ``docs`` (text) and train a network on all of them.

    The word counts (word, count) are returned, too. Without any words, all tokens are
    equally likely.
    """
    counts = scratch.write(count_words(docs), "words")
    number = (F.crc32(F.substring("word", -2, 2)) % CLASSES).cast("int").alias("class")
    place = F.row_number().over(Window.partitionBy("class").orderBy(F.desc("count"), "word"))
    top = counts.select("word", "count", number).withColumn("place", place).where(F.col("place") < PLACES).collect()
    words = Vocabulary({bytes(row["word"]): row["class"] * PLACES + row["place"] for row in top})
    network = Network.start(_token_counts(counts, words))
    for _ in range(rounds):
        network = _train_round(docs.select(docs["text"].alias("text")), words, network)
    return words, network, counts


def score_documents(docs: DataFrame, words: Vocabulary, network: Network, counts: DataFrame, scratch: Scratch) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_tokens, log_likelihood and its mean for each token.

    ``counts`` has the words (word, count) that the network has learned from. Null texts
    and those without words have 0 tokens, a sum of 0 and a null mean.
    """
    shares, rest = _word_shares(counts, words)

    @F.pandas_udf("n_tokens long, sent_part double, others array<binary>")
    def score(texts: pd.Series) -> pd.DataFrame:
        sizes, sums, others = [], [], []
        for at in range(0, len(texts), 256):
            part = [split_words(text) for text in texts.iloc[at : at + 256]]
            tokens = [words.tokens(text) for text in part]
            chances = network.log_chances(*neighbours(tokens)).astype(np.float64)
            size = np.array([len(text) for text in part])
            total = np.concatenate([[0.0], np.cumsum(chances)])
            end = np.cumsum(size)
            added = [shares.add(*both) for both in zip(part, tokens)]
            sizes.append(size)
            sums.append(total[end] - total[end - size] + [share for share, _ in added])
            others += [left for _, left in added]
        return pd.DataFrame({"n_tokens": np.concatenate(sizes), "sent_part": np.concatenate(sums), "others": others})

    scored = scratch.write(
        docs.select(docs["doc_id"], score(docs["text"]).alias("found")).select(F.monotonically_increasing_id().alias("row"), "doc_id", "found.*"),
        "scored",
    )
    joined = scored.select("row", F.explode("others").alias("word")).join(rest, "word").groupBy("row").agg(F.sum("log_count").alias("joined_part"))
    likelihood = F.col("sent_part") + F.coalesce("joined_part", F.lit(0.0))
    summed = scored.drop("others").join(joined, "row", "left").select("doc_id", "n_tokens", likelihood.alias("log_likelihood"))
    return summed.withColumn("mean_log_likelihood", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    docs = read_table(spark, data_dir, "documents")
    scratch = Scratch(spark, "pseudo_likelihood")
    words, network, counts = fit_network(docs, scratch)
    return score_documents(docs, words, network, counts, scratch)
