"""Sums over the users of two groups of movies, taken in memory by one task.

Ratings travel in cells. A cell holds the ratings that one set of users gave to one group
of movies, as arrays: few rows to join, and numpy sums them without a row for each product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# ``movie_ids`` and ``norms`` have one entry for each place that occurs in the cell.
CELLS = "part int, user_set int, users array<int>, places array<int>, ratings array<double>, movie_ids array<long>, norms array<double>"
DOTS = "movie_i long, movie_j long, dot double"

# Products that are formed at once (few enough for a processor's cache), and sums that are looked through at once.
PRODUCTS = 50_000
SUMS = 1_000_000


def pack_cells(rows: pa.Table) -> pa.Table:
    """Cells of one user set, from rows (part, place, user_set, user_id, movie_id, rating, norm2).

    Users are numbered within the set. A cell's ratings go by place.
    """
    column = {name: rows[name].to_numpy() for name in rows.column_names}
    user = np.unique(column["user_id"], return_inverse=True)[1]
    place = column["part"].astype("int64") << 32 | column["place"]
    order = np.argsort(place, kind="stable")
    movie = np.unique(place[order], return_index=True)[1]
    parts, starts = np.unique(column["part"][order], return_index=True)
    ends = np.append(starts, len(order))

    def lists(values: np.ndarray, kind: str, offsets: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(offsets.astype("int32")), pa.array(values.astype(kind)))

    of_movie = np.searchsorted(movie, ends)
    return pa.table({
        "part": parts.astype("int32"),
        "user_set": np.full(len(parts), column["user_set"][0], "int32"),
        "users": lists(user[order], "int32", ends),
        "places": lists(column["place"][order], "int32", ends),
        "ratings": lists(column["rating"][order], "float64", ends),
        "movie_ids": lists(column["movie_id"][order][movie], "int64", of_movie),
        "norms": lists(column["norm2"][order][movie], "float64", of_movie),
    })


def _add_products(sums: np.ndarray, one: dict, other: dict) -> None:
    """Add each product of two ratings by the same user to ``sums``, at the places of their movies."""
    order = np.argsort(other["users"], kind="stable")
    places, ratings = other["places"][order], other["ratings"][order]
    counts = np.bincount(other["users"], minlength=one["users"].max() + 1)
    partners, first = counts[one["users"]], (np.cumsum(counts) - counts)[one["users"]]
    ends = np.cumsum(partners)
    start = 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + PRODUCTS, "right")))
        n = partners[start:stop]
        at = np.arange(ends[stop - 1] - done) + np.repeat(first[start:stop] - (ends[start:stop] - n - done), n)
        cell = np.repeat(one["places"][start:stop].astype("int64") * sums.shape[1], n) + places[at]
        np.add.at(sums.reshape(-1), cell, np.repeat(one["ratings"][start:stop], n) * ratings[at])
        start = stop


def block_summer(height: int, width: int, same: bool, least: float = 0.0) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` over joined cells of two groups with ``height`` and ``width`` movies.

    It returns each pair's sum once. Pairs whose products add up to 0, and those whose cosine
    is clearly below ``least``, are left out. ``same`` says that both groups are one.
    """

    def sum_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((height, width))
        ids, norms = ([np.zeros(n, kind) for n in sums.shape] for kind in ("int64", "float64"))
        for batch in batches:
            for row in range(batch.num_rows):
                cells = [{name: batch.column(f"{name}_{side}")[row].values.to_numpy() for name in ("users", "places", "ratings", "movie_ids", "norms")} for side in "ij"]
                for side, cell in enumerate(cells):
                    known = np.unique(cell["places"])
                    ids[side][known], norms[side][known] = cell["movie_ids"], cell["norms"]
                _add_products(sums, *cells)
        if same:
            sums = np.triu(sums, 1)
        step = max(1, SUMS // max(1, width))
        for top in range(0, height, step):
            some = sums[top:top + step]
            i, j = np.nonzero(some * some > least * least * (1 - 1e-9) * np.outer(norms[0][top:top + step], norms[1]))
            one, other = ids[0][top + i], ids[1][j]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.minimum(one, other)), pa.array(np.maximum(one, other)), pa.array(some[i, j])], names=["movie_i", "movie_j", "dot"])

    return sum_block
