"""Near-duplicate documents by SimHash and Golay-code fuzzy hashing.

A 64-bit SimHash fingerprint summarises a document's word shingles, and
documents whose fingerprints differ in at most three bits are linked. Candidate
pairs are found without comparing everything with everything:

* Three errors cannot touch all four 16-bit blocks, so one block agrees.
* Of the two 23-bit segments cut from the other 48 bits, one has at most one
  error. The binary Golay code [23, 12, 7] is perfect: every 23-bit word lies
  within distance 3 of exactly one codeword. A word one bit away therefore has
  that codeword within distance 4, and no word has more than six such.
* Each fingerprint is filed under its own codeword (8 keys) and looks under all
  codewords within distance 4 (8 to 48 keys). A key is the exact block together
  with the 12-bit codeword index.

The join on those keys verifies the bit distance itself, so no link is missed
and none is false. Equal fingerprints are merged first, so that copies never
meet pair by pair.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemweave.llm.components import connected_components
from itemweave.llm.store import Scratch, free_name, read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

_LOWER = bytes(range(256)).lower()
_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the Golay code
_LANES = np.uint64(0x0101010101010101)


def _shingle_hashes(text: str, size: int) -> list[int]:
    """XXH64 of every shingle of a text; the whole word sequence if it is shorter."""
    words = text.encode().translate(_LOWER).split()
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)] if words else []
    digest, joined = xxhash.xxh64_intdigest, b" ".join([b"%b"] * size)
    return [digest(joined % shingle, HASH_SEED) for shingle in zip(*(words[i:] for i in range(size)))]


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per document (``counts`` consecutive hashes each, none empty): the bits set in over half its hashes."""
    runs = -(-counts // 255)  # a byte-wide counter holds 255 rows
    first_run = np.concatenate([[0], np.cumsum(runs)[:-1]])
    first_hash = np.concatenate([[0], np.cumsum(counts)[:-1]])
    starts = np.repeat(first_hash, runs) + 255 * (np.arange(runs.sum()) - np.repeat(first_run, runs))
    out = np.zeros(len(counts), np.uint64)
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, starts)
        sums = np.add.reduceat(lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), first_run, axis=0)
        for lane in range(8):
            out |= (2 * sums[:, lane] > counts).astype(np.uint64) << np.uint64(8 * lane + shift)
    return out


def fingerprint_texts(texts: list[str | None], size: int = SHINGLE_WORDS, block: int = 1_000_000) -> np.ndarray:
    """SimHash of each text as a signed 64-bit integer; 0 for null and texts without words."""
    out = np.zeros(len(texts), np.uint64)
    hashes: list[np.ndarray] = []
    places: list[int] = []

    def settle() -> None:
        if places:
            out[places] = _majority_bits(np.concatenate(hashes), np.array([len(h) for h in hashes]))
            hashes.clear()
            places.clear()

    waiting = 0
    for place, text in enumerate(texts):
        own = _shingle_hashes(text, size) if text else []
        if own:
            hashes.append(np.fromiter(own, np.uint64, len(own)))
            places.append(place)
            waiting += len(own)
            if waiting > block:
                settle()
                waiting = 0
    settle()
    return out.view(np.int64)


@cache
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the 12 information bits, and per syndrome the error patterns of weight 4 or less, lightest first."""

    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= _GENERATOR << (bit - 11)
        return word

    high = np.array([remainder(i << 11) for i in range(4096)], np.int64)
    errors = np.full((2048, 6), -1, np.int64)
    filled = np.zeros(2048, int)
    for weight in range(5):
        for bits in combinations(range(23), weight):
            error = sum(1 << bit for bit in bits)
            syndrome = high[error >> 11] ^ (error & 2047)
            errors[syndrome, filled[syndrome]] = error
            filled[syndrome] += 1
    return high, errors


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Indices of the codewords within distance 4 of each 23-bit word: six columns, nearest first, -1 where there is none."""
    high, errors = _golay()
    found = errors[high[words >> 11] ^ (words & 2047)]
    return np.where(found >= 0, (words[:, None] ^ found) >> 11, -1)


def fuzzy_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Keys of each fingerprint, shaped (fingerprints, 8, 6).

    Column 0 of the last axis is the key that a fingerprint is filed under; all
    six are those it looks under. Absent ones are -1.
    """
    bits = fingerprints.view(np.uint64)
    blocks = [((bits >> np.uint64(16 * b)) & np.uint64(0xFFFF)).astype(np.int64) for b in range(4)]
    keys = []
    for exact in range(4):
        others = [blocks[b] for b in range(4) if b != exact]
        rest = others[0] | others[1] << 16 | others[2] << 32
        for half in range(2):
            index = nearby_codewords((rest >> (23 * half)) & 0x7FFFFF)
            keys.append(np.where(index >= 0, ((2 * exact + half) << 28) | (blocks[exact][:, None] << 12) | index, -1))
    return np.stack(keys, axis=1)


def near_duplicates(
    docs: DataFrame, scratch: Scratch, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, fingerprint, component_id.

    ``component_id`` is the smallest doc_id that links of at most ``max_bits``
    (0 to 3) differing bits reach. Null and empty texts have fingerprint zero and
    link like any other. Rows that repeat a doc_id each get a row. A row without a
    doc_id gets the smallest doc_id of its own fingerprint's group, or null.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the keys find differences of 0 to 3 bits")

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprint_texts(texts.tolist(), shingle_words))

    @F.pandas_udf("array<long>")
    def filed_under(prints: pd.Series) -> pd.Series:
        return pd.Series(list(fuzzy_keys(prints.to_numpy(np.int64))[:, :, 0]))

    @F.pandas_udf("array<long>")
    def looks_under(prints: pd.Series) -> pd.Series:
        keys = fuzzy_keys(prints.to_numpy(np.int64)).reshape(len(prints), -1)
        return pd.Series([row[row >= 0] for row in keys])

    prints = scratch.write(docs.select(docs["doc_id"], fingerprint(docs["text"]).alias("bits")), "fingerprints")
    groups = scratch.write(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "groups")
    named = groups.where("first_id is not null")
    filed = named.select(F.explode(filed_under("bits")).alias("key"), F.col("bits").alias("bits_b"), F.col("first_id").alias("id_b"))
    looking = named.select(F.explode(looks_under("bits")).alias("key"), F.col("bits").alias("bits_a"), F.col("first_id").alias("id_a"))
    near = (F.col("bits_a") != F.col("bits_b")) & (F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b"))) <= max_bits)
    links = looking.join(filed, "key").where(near).select("id_a", "id_b")
    merged = connected_components(links, scratch)
    member = groups.join(merged, groups["first_id"] == merged["node"], "left").select(
        "bits", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(member, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, scratch: Scratch, **settings: int) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest doc_id.

    All columns stay. Different texts that share a doc_id, or have none, are documents of
    their own. Those without a doc_id stay only if no document of their group has one.
    """
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64(docs["doc_id"], docs["text"]))
    found = near_duplicates(keyed.select(F.col(key).alias("doc_id"), keyed["text"]), scratch, **settings)
    groups = found.select(F.col("doc_id").alias("_key"), "component_id").distinct()
    names = keyed.select(F.col(key).alias("_key"), keyed["doc_id"]).distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key")).alias("first")
    kept = groups.join(names, "_key").groupBy("component_id").agg(first).select(F.col("first._key").alias("_kept"))
    return keyed.join(kept, keyed[key] == kept["_kept"], "left_semi").dropDuplicates([key]).drop(key)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, at most three differing bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"), Scratch(spark, "near_text"))
