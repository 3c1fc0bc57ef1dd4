"""Short codes for embedding vectors.

A vector is cut into equal parts, and each part is replaced by the number of the most
similar entry in that part's codebook, so 64 floats become 16 bytes. The codebooks are
learned from all vectors, by assigning parts to entries and moving entries to the middle
of their parts in turn.

The nearest entry is found by Orchard's search. Every entry has a list of the other
entries, nearest first. From a current entry, its list is tried in order. A closer entry
becomes the current one, and the search goes on in that entry's list. Entries seen
before are skipped, and the search ends where the list is more than twice as far from
the current entry as the vector is: nothing behind can be closer. All arithmetic is on
integers, so codes do not depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemweave.llm.store import Scratch, read_table
from itemweave.llm.vectors import common_width, is_finite, to_grid

#: Steps for each unit of a component.
SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2


class Codebooks:
    """Entries of each part (parts x entries x components), with each entry's neighbours in order of distance."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        gaps = ((entries[:, :, None] - entries[:, None]) ** 2).sum(axis=3)
        self._neighbours = np.argsort(gaps, axis=2, kind="stable")
        ends = np.full((*gaps.shape[:2], 1), np.iinfo(np.int64).max)
        self._gaps = np.concatenate([np.take_along_axis(gaps, self._neighbours, axis=2), ends], axis=2)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry to each part of each vector (ties: the first), and its squared distance."""
        parts, size, width = self.entries.shape
        points = vectors.reshape(-1, width)
        part = np.tile(np.arange(parts), len(vectors))
        best = np.zeros(len(points), np.int64)
        distance = ((points - self.entries[part, 0]) ** 2).sum(axis=1)
        seen = np.zeros((len(points), size), bool)
        seen[:, 0] = True
        place = np.zeros(len(points), np.int64)  # in the current entry's list
        going = np.arange(len(points))
        while len(going):  # all searches take a step together
            near = self._gaps[part[going], best[going], place[going]] <= 4 * distance[going]
            going = going[near]
            entry = self._neighbours[part[going], best[going], place[going]]
            place[going] += 1
            new = ~seen[going, entry]
            tried, entry = going[new], entry[new]
            seen[tried, entry] = True
            apart = ((points[tried] - self.entries[part[tried], entry]) ** 2).sum(axis=1)
            better = (apart < distance[tried]) | (apart == distance[tried]) & (entry < best[tried])
            moved = tried[better]
            best[moved], distance[moved], place[moved] = entry[better], apart[better], 0
        return best.reshape(-1, parts), distance.reshape(-1, parts)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The vectors that the codes stand for, in steps of 1 / ``SCALE``."""
        return self.entries[np.arange(len(self.entries)), codes].reshape(len(codes), -1)

    def digest(self) -> str:
        """SHA-256 of all entries' components in order, as comma-joined decimal numbers."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _move_entries(vectors: DataFrame, books: Codebooks, width: int) -> Codebooks:
    """Each entry moved to the mean of the parts nearest to it, rounded down. Entries without parts stay."""
    shape = books.entries.shape

    def total(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
        for frame in frames:
            points = to_grid(frame["vector"], SCALE, width)
            codes, _ = books.encode(points)
            where = (np.arange(shape[0]), codes)
            np.add.at(sums, where, points.reshape(len(points), shape[0], shape[2]))
            np.add.at(counts, where, 1)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"place": used, "total": sums.ravel()[used], "count": counts.ravel()[used]})

    sums = vectors.mapInPandas(total, "place long, total long, count long").groupBy("place").agg(F.sum("total").alias("total"), F.sum("count").alias("count"))
    entries = books.entries.copy()
    for row in sums.collect():  # one row at most for each component of the codebooks
        entries.flat[row["place"]] = row["total"] // row["count"]
    return Codebooks(entries)


def learn_codebooks(table: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Learn codebooks from all vectors of ``table`` (vec_id, embedding).

    They start as the vectors with the smallest vec_ids (ties by vector, null ids last);
    a table with fewer vectors gets as many entries as it has. Vectors that are null or
    have a null or non-finite component are passed over. If the vectors' lengths differ
    or do not divide into equal parts, zeros are added behind.
    """
    vectors = table.where(is_finite(table["embedding"])).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    width = -(-max(common_width(vectors, "vector"), 1) // parts) * parts
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toPandas()["vector"]
    start = to_grid(first, SCALE, width).reshape(len(first), parts, width // parts)
    books = Codebooks(start.transpose(1, 0, 2))
    for _ in range(rounds if len(first) else 0):
        books = _move_entries(vectors.select("vector"), books, width)
    return books


def encode_vectors(table: DataFrame, books: Codebooks) -> DataFrame:
    """Per usable vector of ``table`` (vec_id, embedding, label): vec_id, label, codes (one byte a part) and error.

    ``error`` is the squared distance between the vector and what its codes stand for,
    in steps of 1 / ``SCALE``. Null vectors and those with a null or non-finite component
    have no row.
    """
    parts, _, part_width = books.entries.shape

    @F.pandas_udf("codes binary, error long")
    def encode(vectors: pd.Series) -> pd.DataFrame:
        codes, distances = books.encode(to_grid(vectors, SCALE, parts * part_width))
        return pd.DataFrame({"codes": [row.tobytes() for row in codes.astype(np.uint8)], "error": distances.sum(axis=1)})

    usable = table.where(is_finite(table["embedding"]))
    return usable.select("vec_id", "label", encode("embedding").alias("found")).select("vec_id", "label", "found.*")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with how much each vector and each label loses by them."""
    table = read_table(spark, data_dir, "embeddings")
    books = learn_codebooks(table)
    coded = Scratch(spark, "vector_codes").write(encode_vectors(table, books), "codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
