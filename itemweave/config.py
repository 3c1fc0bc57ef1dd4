"""Parameters of the recommender jobs."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from fractions import Fraction

# Largest distance threshold the pair search accepts. Beyond sqrt(2) every
# pair of rated movies qualifies (cosine 0 passes), which is an all-pairs
# product with no shared-rater structure to exploit.
MAX_THRESHOLD = math.sqrt(2.0)


@dataclass(frozen=True)
class LshConfig:
    """Locality-sensitive hashing and prediction settings of a holdout run.

    ``threshold`` is a Euclidean distance between unit vectors, not a
    similarity: a pair qualifies when ``distance < threshold``, that is when
    ``cosine > 1 - threshold**2 / 2``.
    """

    bucket_length: float = 2.0
    num_hash_tables: int = 1
    threshold: float = 1.2
    top_k: int | None = 100
    default_rating: float = 3.0
    seed: int = 42

    def with_(self, **changes) -> "LshConfig":
        return replace(self, **changes)


def min_cosine(threshold: float) -> float:
    """Cosine bound equivalent to a distance threshold between unit vectors.

    ``1 - threshold**2 / 2`` for the threshold as written in decimals, rounded as
    :func:`itemweave.operators.similarity.cosine` rounds a pair's cosine. A pair
    exactly at the threshold therefore equals the bound and does not exceed it.
    """
    bound = max(1 - Fraction(repr(float(threshold))) ** 2 / 2, Fraction(0))
    return math.sqrt(float(bound * bound))


def check_threshold(threshold: float) -> None:
    if not (0.0 < threshold <= MAX_THRESHOLD):
        raise ValueError(
            f"distance threshold {threshold} must lie in (0, sqrt(2)]; larger values "
            "select every pair of movies"
        )
