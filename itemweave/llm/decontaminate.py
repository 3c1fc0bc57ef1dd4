"""Benchmark passages in training documents, found with suffix arrays over the documents.

Each task takes its documents in shards and sorts the suffixes of a shard's word
sequence by prefix doubling. Every suffix of every benchmark item is then located
by binary search. Suffixes that agree on a whole window (ten words, or a shorter
item's full length) are verbatim copies; where a copy is longer, its length and
place are found by comparing with the neighbouring benchmark suffixes.

Only words of the benchmark matter. Stretches of documents that are too short to
hold a window of such words are left out before sorting, so ordinary prose costs
little more than splitting it into words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemweave.llm.store import Scratch, read_table

WINDOW_WORDS = 10
#: Benchmark text that is sent to the tasks at once. A larger benchmark takes several passes over the documents.
MAX_BENCHMARK_CHARS = 4_000_000

# Lower-cases A-Z and turns every other ASCII byte than a-z and 0-9 into a space.
_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

FOUND = "struct<n_words:long,hits:array<long>,items:array<string>,longest:long,longest_at:long>"


def split_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    return text.encode().translate(_WORDS).split() if text else []


class Benchmark(NamedTuple):
    """Benchmark items as one sequence of word numbers, a zero after each item."""

    vocabulary: dict[bytes, int]
    ids: np.ndarray
    item: np.ndarray  # which item each place belongs to
    names: list[str | None]
    windows: dict[int, np.ndarray]  # window length -> places where such a window starts
    longest: int  # words in the longest item

    def number(self, text: str | None) -> np.ndarray:
        """The words of a text as numbers, 0 for words that no item has."""
        words = split_words(text)
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))


def prepare(items: list[tuple[object, str | None]], window: int = WINDOW_WORDS) -> Benchmark:
    """Number the words of the items (item_id, text). Items without words have no window."""
    vocabulary: dict[bytes, int] = {}
    ids, item, windows, longest = [], [], {}, 0
    for number, (_, text) in enumerate(items):
        words = split_words(text)
        if words:
            size = min(window, len(words))
            windows.setdefault(size, []).extend(range(len(ids), len(ids) + len(words) - size + 1))
            ids += [vocabulary.setdefault(word, len(vocabulary) + 1) for word in words] + [0]
            item += [number] * (len(words) + 1)
            longest = max(longest, len(words))
    names = [None if name is None else str(name) for name, _ in items]
    places = {size: np.array(starts) for size, starts in windows.items()}
    return Benchmark(vocabulary, np.array(ids, np.int64), np.array(item, np.int64), names, places, longest)


class Suffixes:
    """Word sequences ordered by their first words, for any number of words, by prefix doubling.

    The sequence ends with a zero, and zeros part its texts.
    """

    def __init__(self, ids: np.ndarray) -> None:
        self._ranks = {1: np.unique(ids, return_inverse=True)[1].ravel()}

    def rank(self, length: int) -> np.ndarray:
        """A number for each suffix: equal for equal first ``length`` words, and ordered like them."""
        if length not in self._ranks:
            half = 1 << (length - 1).bit_length() - 1
            first = self.rank(half)
            second = np.concatenate([first[length - half :], np.zeros(length - half, np.int64)])[: len(first)]
            self._ranks[length] = np.unique(first * (first.max() + 1) + second, return_inverse=True)[1].ravel()
        return self._ranks[length]


def _in_long_runs(ids: np.ndarray, least: int) -> np.ndarray:
    """Marks runs of at least ``least`` non-zero numbers, each with the zero behind it."""
    edges = np.flatnonzero(np.diff((ids != 0).astype(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    change = np.zeros(len(ids) + 2, np.int8)
    change[starts[long]] += 1
    change[ends[long] + 1] -= 1
    return np.cumsum(change[: len(ids)], dtype=np.int8) > 0


def _longest_copies(text: np.ndarray, places: np.ndarray, rank: np.ndarray, bench: Benchmark) -> np.ndarray:
    """Words that the text has in common, from each place, with the benchmark suffix that sorts next to it."""
    order = np.argsort(rank[len(text) :], kind="stable")
    spot = np.searchsorted(rank[len(text) :][order], rank[places])
    best = np.zeros(len(places), np.int64)
    for side in (spot - 1, spot):
        other = order[np.clip(side, 0, len(order) - 1)]
        length, going = np.zeros(len(places), np.int64), np.arange(len(places))
        while len(going):
            word = text[places[going] + length[going]]
            going = going[(word != 0) & (word == bench.ids[other[going] + length[going]])]
            length[going] += 1
        best = np.maximum(best, length)
    return best


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, joined."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def search_shard(documents: list[np.ndarray], bench: Benchmark) -> Iterator[tuple[int, np.ndarray, list[str], int, int]]:
    """Yield (document, hit ranges, items, longest copy, its place) for the documents with benchmark windows.

    ``documents`` are numbered words. Ranges are start, end, start, end, ... in words.
    """
    starts = np.concatenate([[0], np.cumsum([len(words) + 1 for words in documents])]).astype(np.int64)
    ids = np.zeros(starts[-1], np.int64)
    for start, words in zip(starts, documents):
        ids[start : start + len(words)] = words
    kept = np.flatnonzero(_in_long_runs(ids, min(bench.windows, default=0))) if bench.windows else []
    if not len(kept):
        return
    text, document = ids[kept], np.searchsorted(starts, kept, side="right") - 1
    suffixes = Suffixes(np.concatenate([text, bench.ids]))
    cover, begins, pairs = np.zeros(len(text) + 1, np.int64), [], []
    for size, places in bench.windows.items():
        rank = suffixes.rank(size)
        array = np.argsort(rank[: len(text)], kind="stable")
        ranked = rank[: len(text)][array]
        wanted, window = np.unique(rank[len(text) + places], return_inverse=True)
        low = np.searchsorted(ranked, wanted, "left")
        counts = np.searchsorted(ranked, wanted, "right") - low
        found = array[_ranges(low, counts)]
        np.add.at(cover, found, 1)
        np.add.at(cover, found + size, -1)
        begins.append(found)
        holders = pd.DataFrame({"window": np.repeat(np.arange(len(wanted)), counts), "doc": document[found]}).drop_duplicates()
        owners = pd.DataFrame({"window": window.ravel(), "item": bench.item[places]}).drop_duplicates()
        pairs.append(holders.merge(owners, on="window")[["doc", "item"]].drop_duplicates())
    begin = np.unique(np.concatenate(begins))
    if not len(begin):
        return
    copies = pd.DataFrame({
        "doc": document[begin],
        "words": _longest_copies(text, begin, suffixes.rank(bench.longest), bench),
        "at": kept[begin] - starts[document[begin]],
    })
    longest = copies.sort_values(["doc", "words", "at"], ascending=[True, False, True]).drop_duplicates("doc").set_index("doc")
    edges = np.flatnonzero(np.diff((np.cumsum(cover[:-1]) > 0).astype(np.int8), prepend=0, append=0))
    spans = np.column_stack([kept[edges[::2]], kept[edges[1::2] - 1] + 1])
    spans_of = np.searchsorted(starts, spans[:, 0], side="right") - 1
    for doc, numbers in pd.concat(pairs).groupby("doc")["item"]:
        names = {bench.names[i] for i in numbers.unique()} - {None}
        own = spans[np.searchsorted(spans_of, doc, "left") : np.searchsorted(spans_of, doc, "right")] - starts[doc]
        yield doc, own.ravel(), sorted(names), int(longest["words"][doc]), int(longest["at"][doc])


def _joined(old: list[int], new: np.ndarray) -> list[int]:
    """Union of two lists of ranges."""
    out: list[int] = []
    for start, end in sorted([*zip(old[::2], old[1::2]), *zip(new[::2].tolist(), new[1::2].tolist())]):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def benchmark_copies(text: F.Column, earlier: F.Column, bench: Benchmark) -> F.Column:
    """Column of type ``FOUND``: what each whole text shares with the benchmark, joined with what an earlier pass found."""

    @F.pandas_udf(FOUND)
    def search(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        documents = [bench.number(text) for text in texts]
        sizes = [len(words) for words in documents]
        old = before["n_words"].notna()
        rows = [
            [size, list(row.hits), list(row.items), row.longest, row.longest_at] if known else [size, [], [], 0, -1]
            for size, known, row in zip(sizes, old, before.itertuples())
        ]
        for doc, hits, items, longest, at in search_shard(documents, bench):
            row = rows[doc]
            row[1], row[2] = _joined(row[1], hits), sorted({*row[2], *items})
            if longest > row[3]:
                row[3], row[4] = longest, at
        return pd.DataFrame(rows, columns=["n_words", "hits", "items", "longest", "longest_at"])

    return search(text, earlier)


def benchmark_blocks(benchmark: DataFrame, max_chars: int = MAX_BENCHMARK_CHARS) -> Iterator[Benchmark]:
    """The benchmark (item_id, text) in parts of about ``max_chars`` at most, normally one."""
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 if size <= max_chars else 2 * size // max_chars + 1
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        yield prepare(sorted(map(tuple, rows), key=repr))


def find_contamination(docs: DataFrame, benchmark: DataFrame, scratch: Scratch, max_chars: int = MAX_BENCHMARK_CHARS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and the fields of ``FOUND``.

    A window is ten words in a row of a benchmark item, or all words of a shorter
    one. ``hits`` are the ranges of document words inside any window that occurs,
    ``items`` the ids of the items with such windows (as strings, sorted; items
    without an id mark words but are not listed), and ``longest`` the words of the
    longest copy, which starts at word ``longest_at`` (-1 if there is none). Null
    texts have no words. Repeated rows each get a result.
    """
    found = docs.select(docs["doc_id"], docs["text"], F.lit(None).cast(FOUND).alias("found"))
    for number, bench in enumerate(benchmark_blocks(benchmark, max_chars)):
        if number:
            found = scratch.write(found, f"pass_{number}")
        found = found.withColumn("found", benchmark_copies(F.col("text"), F.col("found"), bench))
    return found.select("doc_id", "found.*")


def keep_clean(docs: DataFrame, benchmark: DataFrame, scratch: Scratch, max_chars: int = MAX_BENCHMARK_CHARS) -> DataFrame:
    """``docs`` without the documents that contain a benchmark window. All columns stay."""
    for number, bench in enumerate(benchmark_blocks(benchmark, max_chars)):
        if number:
            docs = scratch.write(docs, f"clean_{number}")
        docs = docs.where(F.size(benchmark_copies(docs["text"], F.lit(None).cast(FOUND), bench)["hits"]) == 0)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with the benchmark: words hit, and the items they come from."""
    found = find_contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), Scratch(spark, "decontaminate")
    )
    n_hit = F.aggregate(
        F.sequence(F.lit(0), F.size("hits") - 1), F.lit(0).cast("long"),
        lambda total, i: total + F.when(i % 2 == 1, F.get("hits", i)).otherwise(-F.get("hits", i)),
    )
    return found.select(
        "doc_id",
        "n_words",
        F.when(F.size("hits") > 0, n_hit).otherwise(F.lit(0).cast("long")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        "longest",
        "longest_at",
    )
