"""Benchmark passages against a plain comparison of all windows."""

from __future__ import annotations

import random
import re

from itemweave.llm.decontaminate import find_contamination, keep_clean, prepare, search_shard

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORDS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(text: str | None, items: list[tuple[object, str | None]]) -> tuple[int, int, list[str]]:
    words = words_of(text)
    hit, found = set(), set()
    for name, item in items:
        wanted = words_of(item)
        size = min(10, len(wanted))
        for a in range(len(wanted) - size + 1 if wanted else 0):
            for b in range(len(words) - size + 1):
                if words[b : b + size] == wanted[a : a + size]:
                    hit.update(range(b, b + size))
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


def made_up_case(draw: random.Random) -> tuple[list[str | None], list[tuple[int, str]]]:
    words = ["a", "b", "cé", "D2", "e", *(["f", "g", "h"] if draw.random() < 0.5 else [])]

    def text(size: int) -> str:
        return "".join(draw.choice(words) + draw.choice([" ", ". ", "-"]) for _ in range(size))

    items = [(number, text(draw.choice([0, 3, 9, 10, 12, 25]))) for number in range(draw.randrange(4))]
    texts = [text(draw.randrange(40)) + (draw.choice(items)[1] if items else "") + text(draw.randrange(9)) for _ in range(5)]
    return [*texts, None, ""], items


def test_shards_equal_a_plain_search():
    draw = random.Random(6)
    for _ in range(150):
        texts, items = made_up_case(draw)
        bench = prepare(items)
        numbered = [bench.number(text) for text in texts]
        found = [(len(words), 0, []) for words in numbered]
        for doc, hits, names, longest, at in search_shard(numbered, bench):
            found[doc] = (len(numbered[doc]), int(hits[1::2].sum() - hits[::2].sum()), names)
            assert 0 <= at <= len(numbered[doc]) - longest
        assert found == [plain_search(text, items) for text in texts]


def test_large_benchmarks_take_several_passes(spark, docs_of, scratch):
    passage = " ".join(f"w{i}" for i in range(30))
    items = spark.createDataFrame([(i, f"x{i} " + passage + f" y{i}") for i in range(6)] + [(None, passage), (7, None)], "item_id long, text string")
    docs = docs_of([(1, "before " + passage + " after"), (2, "w1 w2 w3"), (3, None)])
    once = find_contamination(docs, items, scratch).orderBy("doc_id").collect()
    split = find_contamination(docs, items, type(scratch)(spark, "test"), max_chars=300).orderBy("doc_id").collect()
    assert once == split
    assert (once[0].hits, once[0]["items"], once[0].longest, once[0].longest_at) == ([1, 31], [str(i) for i in range(6)], 30, 1)
    for chars in (300, 10_000):
        kept = keep_clean(docs, items, type(scratch)(spark, "test"), max_chars=chars)
        assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3]


def test_odd_rows(spark, odd_docs, scratch):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(odd_docs, nothing, scratch).where("size(hits) = 0").count() == odd_docs.count()
    one = spark.createDataFrame([(1, "9")], "item_id long, text string")
    assert [r.doc_id for r in find_contamination(odd_docs, one, scratch).where("size(hits) > 0").collect()] == [9]
    assert keep_clean(odd_docs.limit(0), one, scratch).count() == 0
