"""Seeded, partition-independent random draws and configuration keys.

Every random choice in the jobs (test rows, folds, hash directions) is a pure
function of a seed and the row's own key, computed from an MD5 digest. The same
seed therefore gives the same split at any partitioning, row order or cluster
size, and any SQL engine with ``md5`` can reproduce it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0

# Scale of the integer direction weights: a standard normal draw times 2**20,
# rounded. Half-star ratings times these integers sum exactly in doubles, so a
# projection's sign never depends on summation order.
DIRECTION_SCALE = float(2 ** 20)


def _as_text(c) -> Column:
    if isinstance(c, Column):
        return c.cast("string")
    if isinstance(c, str):
        return F.col(c).cast("string")
    return F.lit(str(c))


def digest_hex(*parts) -> Column:
    """MD5 hex digest of the parts joined by ':'; literals are passed as-is."""
    return F.md5(F.concat_ws(":", *[_as_text(p) for p in parts]))


def hex_bits(digest: Column, position: int, digits: int = 8) -> Column:
    """``digits`` hex digits of ``digest`` from 1-based ``position`` as a non-negative long."""
    return F.conv(F.substring(digest, position, digits), 16, 10).cast("long")


def row_hash32(seed: int, *key_cols) -> Column:
    """A 32-bit unsigned hash of (seed, key columns), uniform over [0, 2**32)."""
    return hex_bits(digest_hex(F.lit(str(seed)), *[F.col(c) if isinstance(c, str) else c for c in key_cols]), 1, 8)


def row_uniform(seed: int, *key_cols) -> Column:
    """A uniform draw in [0, 1) from (seed, key columns)."""
    return row_hash32(seed, *key_cols) / F.lit(TWO_POW_32)


def fold_of(seed: int, k: int, *key_cols) -> Column:
    """Fold number 0..k-1, uniform, from (seed, key columns): floor(k * uniform)."""
    return F.floor(row_hash32(seed, *key_cols) * F.lit(k) / F.lit(TWO_POW_32)).cast("int")


def gaussian_weight(seed: int, table_no: Column, user_id: Column) -> Column:
    """Integer direction weight: round(N(0, 1) * 2**20) by Box-Muller from MD5 bits.

    Depends only on (seed, table, user), so every task draws the same direction
    without shipping it, and a direction can be regenerated for any user.
    """
    d = digest_hex(F.lit("lsh"), F.lit(str(seed)), table_no, user_id)
    u1 = (hex_bits(d, 1, 8) + F.lit(0.5)) / F.lit(TWO_POW_32)
    u2 = hex_bits(d, 9, 8) / F.lit(TWO_POW_32)
    normal = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return F.floor(normal * F.lit(DIRECTION_SCALE) + F.lit(0.5)).cast("long")


def config_key(bucket_length: Column, num_hash_tables: Column, threshold: Column) -> Column:
    """Trial-store key text '(b, L, t)', numbers in their shortest decimal form, e.g. '(0.5, 7, 1.2)'."""
    return F.format_string(
        "(%s, %s, %s)",
        bucket_length.cast("double").cast("string"),
        num_hash_tables.cast("int").cast("string"),
        threshold.cast("double").cast("string"),
    )


def config_key_text(bucket_length: float, num_hash_tables: int, threshold: float) -> str:
    """Python twin of :func:`config_key` for keys chosen on the driver."""
    return f"({float(bucket_length)!r}, {int(num_hash_tables)}, {float(threshold)!r})"
