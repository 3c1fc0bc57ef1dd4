"""Whitening of embedding vectors: uncorrelated components of unit variance.

Components are put on an integer grid, so sums and products over all vectors are exact,
whatever the number of rows and their order. The eigenvalues of the resulting scatter
matrix come from its exact characteristic polynomial, and their eigenvectors from inverse
iteration. Each vector is then projected on the directions of greatest variance and
divided by the standard deviation there.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemweave.llm.char_polynomial import characteristic_polynomial, eigenvectors, largest_roots
from itemweave.llm.store import Scratch, read_table
from itemweave.llm.vectors import common_width, is_finite, to_grid

#: Steps for each unit of a component.
SCALE = 1024
COMPONENTS = 8


class Moments(NamedTuple):
    """Exact number, sums and scatter (number squared times the covariance) of vectors on the grid."""

    count: int
    sums: list[int]
    scatter: list[list[int]]


class Whitening(NamedTuple):
    """What a vector is projected on: the greatest eigenvalues of the covariance, and a unit eigenvector each."""

    moments: Moments
    variances: list[Fraction]
    directions: np.ndarray

    @property
    def explained(self) -> list[float]:
        """Share of the whole variance that lies in each direction, 0 if there is none."""
        whole = Fraction(sum(row[i] for i, row in enumerate(self.moments.scatter)), max(self.moments.count, 1) ** 2)
        return [float(variance / whole) if whole else 0.0 for variance in self.variances]

    def deviations(self, points: np.ndarray) -> list[Decimal]:
        """Squared distance of each vector from the mean, times the squared number of vectors: a whole number."""
        count = self.moments.count
        centre = np.array([total // count for total in self.moments.sums])
        rest = [total % count for total in self.moments.sums]
        near = points - centre
        squares = (near * near).sum(axis=1).tolist()
        mixed = (near.astype(object) @ np.array(rest, object)).tolist()
        own = sum(value * value for value in rest)
        return [Decimal(count * count * square - 2 * count * product + own) for square, product in zip(squares, mixed)]

    def project(self, points: np.ndarray) -> np.ndarray:
        """Whitened vectors. Directions without variance give NaN."""
        mean = np.array([float(Fraction(total, self.moments.count)) for total in self.moments.sums])
        spread = np.sqrt([float(variance) or np.nan for variance in self.variances])
        return (points - mean) @ self.directions.T / spread


def measure_moments(vectors: DataFrame, width: int) -> Moments:
    """Moments of all vectors (vector), summed up in every task first."""

    def total(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        products = np.zeros((width + 1, width + 1), object)
        for frame in frames:
            points = to_grid(frame["vector"], SCALE, width)
            points = np.column_stack([points, np.ones(len(points), np.int64)])
            # So many rows at a time that doubles hold every sum exactly.
            rows = max(1, (1 << 53) // max(int(np.abs(points).max()), 1) ** 2)
            for at in range(0, len(points), rows):
                part = points[at : at + rows].astype(np.float64)
                products += (part.T @ part).astype(np.int64).astype(object)
        yield pd.DataFrame({"place": np.arange(products.size), "total": [Decimal(int(value)) for value in products.ravel()]})

    sums = np.zeros((width + 1) ** 2, object)
    for row in vectors.mapInPandas(total, "place int, total decimal(38, 0)").groupBy("place").agg(F.sum("total").alias("total")).collect():
        sums[row["place"]] = int(row["total"])
    table = sums.reshape(width + 1, width + 1).tolist()
    count, means = table[-1][-1], table[-1][:-1]
    return Moments(count, means, [[count * table[i][j] - means[i] * means[j] for j in range(width)] for i in range(width)])


def fit_whitening(table: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn the directions from all vectors of ``table`` (embedding).

    Null vectors and those with a null or non-finite component are passed over. Shorter
    vectors than the longest count as ending in zeros.
    """
    vectors = table.where(is_finite(table["embedding"])).select(F.col("embedding").alias("vector"))
    width = common_width(vectors, "vector")
    moments = measure_moments(vectors, width)
    scatter = largest_roots(characteristic_polynomial(table.sparkSession, moments.scatter), components)
    directions = eigenvectors(moments.scatter, scatter)
    return Whitening(moments, [value / max(moments.count, 1) ** 2 for value in scatter], directions)


def whiten(table: DataFrame, whitening: Whitening) -> DataFrame:
    """Per usable vector of ``table`` (vec_id, embedding): vec_id, its deviation and the whitened components.

    ``deviation`` is the squared distance from the mean on the grid, times the squared
    number of vectors. A direction in which all vectors agree gives null. Vectors that
    ``fit_whitening`` passes over have no row.
    """
    width = whitening.directions.shape[1]

    @F.pandas_udf("deviation decimal(38, 0), whitened array<double>")
    def project(vectors: pd.Series) -> pd.DataFrame:
        points = to_grid(vectors, SCALE, width)
        return pd.DataFrame({"deviation": whitening.deviations(points), "whitened": list(whitening.project(points))})

    found = table.where(is_finite(table["embedding"])).select("vec_id", project("embedding").alias("found"))
    known = F.transform("found.whitened", lambda value: F.when(~F.isnan(value), value))
    return found.select("vec_id", "found.deviation", known.alias("whitened"))


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest difference between the covariance of the whitened components and the identity matrix."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    value = [F.get("whitened", i) for i in range(components)]
    found = whitened.agg(*(F.abs(F.covar_pop(value[i], value[j]) - int(i == j)).alias(f"error_{i}_{j}") for i, j in pairs)).first() if pairs else []
    return max((error for error in found if error is not None), default=0.0)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first whitened components of all embeddings, one a row, with how well the whitening fits."""
    table = read_table(spark, data_dir, "embeddings")
    whitening = fit_whitening(table)
    rows = Scratch(spark, "whitening").write(whiten(table, whitening), "whitened")
    error = identity_error(rows, len(whitening.variances))
    explained = F.get(F.lit(whitening.explained or [0.0]), F.col("place"))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(whitening.moments.count).cast("long").alias("n"),
        F.expr("try_cast(deviation as bigint)").alias("deviation"),
        "whitened",
        explained.alias("explained"),
        F.lit(error).alias("identity_error"),
    )
