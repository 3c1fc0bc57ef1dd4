"""Quality rules and the n-gram model behind them, against direct computations. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from itemweave.llm import ngram_perplexity, text_rules
from itemweave.llm.store import Scratch


def direct_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    covered = {i + j for i, window in enumerate(windows) if times[window] > 1 for j in range(5)}
    lines, dup = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in lines
            lines.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(covered)


def test_measures_equal_a_direct_count():
    draw = random.Random(5)
    pieces = ["a", "b", "cé", "漢字", "#x", "<&>", " ", " ", " ", "\n", "\t", " ", "\x1c", "\r\n", "\x0b"]
    texts = ["".join(draw.choices(pieces, k=draw.choice([0, 3, 20, 200]))) for _ in range(300)] + [None, "", "a b c d e " * 3]
    found = text_rules.measure_texts(texts)
    assert [tuple(row) for row in found.itertuples(index=False)] == [direct_measures(text) for text in texts]


def direct_surprise(texts, order=5):
    """Modified Kneser-Ney probabilities from the definitions, over all texts of a language."""
    padded = ["\n" * (order - 1) + text.lower() for text in texts]
    levels = {order: Counter(text[i - order : i] for text in padded for i in range(order, len(text) + 1))}
    for size in range(order - 1, 0, -1):
        levels[size] = Counter(gram[1:] for gram in levels[size + 1])
    cuts = {}
    for size, grams in levels.items():
        times = Counter(grams.values())
        n1, n2, n3, n4 = (times[i] for i in range(1, 5))
        share = n1 / (n1 + 2 * n2) if n1 and n2 and n3 and n4 else None
        cuts[size] = [0.5, 1, 1.5] if share is None else [
            min(max(value, 0), i + 1) for i, value in enumerate([1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3])
        ]

    def chance(gram):
        size = len(gram)
        if not size:
            return 1 / len(levels[1])
        after = {g: c for g, c in levels[size].items() if g[:-1] == gram[:-1]}
        cut = lambda count: cuts[size][min(count, 3) - 1]
        return (after[gram] - cut(after[gram]) + sum(map(cut, after.values())) * chance(gram[1:])) / sum(after.values())

    known = {gram: math.log(chance(gram)) for gram in levels[order]}
    return [-sum(known[text[i - order : i]] for i in range(order, len(text) + 1)) / (len(text) - order + 1) for text in padded]


@pytest.mark.parametrize("part_grams, chunk, base", [(4_000_000, 2_000_000, 6208), (150, 100, 9)])
def test_perplexity_equals_the_definition(spark, scratch, monkeypatch, part_grams, chunk, base):
    monkeypatch.setattr(ngram_perplexity, "CHUNK", chunk)
    monkeypatch.setattr(ngram_perplexity, "_BASE", base)  # few characters at once, so that counts are passed on
    draw = random.Random(6)
    texts = ["".join(draw.choices("ab bcAd\n漢😀e", k=draw.randint(1, 80))) for _ in range(60)]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)] + [(90, None, "x"), (91, "", "y")], "doc_id long, text string, language string")
    rows = ngram_perplexity.add_perplexity(docs.repartition(3), scratch, part_grams).orderBy("doc_id").collect()
    assert np.allclose([row.log_perplexity for row in rows[:60]], direct_surprise(texts), atol=1e-5)
    assert [row.log_perplexity for row in rows[60:]] == [None, None]


def test_rules_take_odd_rows(odd_docs, scratch):
    found = text_rules.judge_documents(odd_docs, scratch).collect()
    assert len(found) == 9 and all(row.base_failed and not row.kept for row in found)
    assert text_rules.judge_documents(odd_docs.limit(0), Scratch(odd_docs.sparkSession, "test")).collect() == []
