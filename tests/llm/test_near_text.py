"""Near-duplicate texts against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from itemweave.llm.components import connected_components
from itemweave.llm.near_text import fingerprint_texts, fuzzy_keys, keep_one_of_each, near_duplicates


def plain_fingerprint(text: str | None) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids: list[int], linked) -> dict[int, int]:
    group = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if group[a] != group[b] and linked(a, b):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_fingerprints_equal_a_plain_count():
    draw = random.Random(1)
    texts = [" ".join(draw.choices(["Aa", "b", "É", "d\n", "e,"], k=draw.randrange(700))) for _ in range(40)] + [None, "", "one", "one two"]
    assert [int(f) & (1 << 64) - 1 for f in fingerprint_texts(texts, block=500)] == [plain_fingerprint(t) for t in texts]


def test_prints_up_to_three_bits_apart_share_a_key():
    draw = np.random.default_rng(2)
    prints = draw.integers(-(2**63), 2**63 - 1, 3000)
    other = prints.copy()
    for place in range(len(other)):
        for bit in draw.choice(64, draw.integers(0, 4), replace=False):
            other[place] ^= np.uint64(1 << int(bit)).astype(np.int64)
    filed, looked = fuzzy_keys(prints)[:, :, 0], fuzzy_keys(other).reshape(len(other), -1)
    assert all(set(a.tolist()) & set(b[b >= 0].tolist()) for a, b in zip(filed, looked))


def test_groups_equal_a_comparison_of_all_pairs(docs_of, scratch):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for group in range(12):
        base = draw.choices(words, k=400)
        for _ in range(draw.randrange(1, 8)):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(400)] = draw.choice(words)
            rows.append((1000 - len(rows), " ".join(copy)))
    found = {r.doc_id: r for r in near_duplicates(docs_of(rows), scratch).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    expected = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert len(set(expected.values())) < len(expected)


def test_odd_rows_and_one_of_each(odd_docs, scratch, spark):
    found = near_duplicates(odd_docs, scratch).collect()
    assert len(found) == odd_docs.count()
    assert {(r.doc_id, r.component_id) for r in found if r.fingerprint == "0" * 16} == {(1, 1), (2, 1), (3, 1), (None, 1)}
    kept = keep_one_of_each(odd_docs, type(scratch)(spark, "test"))
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [1, 4, 5, 9]
    assert [r.text for r in kept.where("doc_id is null").collect()] == ["no id"]
    assert near_duplicates(odd_docs.limit(0), type(scratch)(spark, "test")).count() == 0


def test_components_of_a_long_chain_and_a_star(spark, scratch):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (100, 101), (None, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), scratch)
    assert {r.node: r.component for r in found.collect()} == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 140)}}


def test_different_texts_with_one_id_both_stay(docs_of, scratch):
    one, other = "the ship sailed out of the harbour at dawn", "seven green apples lay in an old wooden bowl"
    docs = docs_of([(1, one), (1, other), (2, one), (None, "no number here but words"), (None, "no number here but words")])
    kept = keep_one_of_each(docs, scratch).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (1, other), (None, "no number here but words")], key=str)
