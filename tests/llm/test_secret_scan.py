"""The secret scanner against Python's regular expressions. All credentials are made up for the test."""

from __future__ import annotations

import random
import re

from itemweave.llm.automaton import compile_patterns
from itemweave.llm.secret_scan import RULES, find_secrets, scanner

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain_scan(text: str) -> list[tuple[int, int, int]]:
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_spans_equal_regular_expressions():
    draw = random.Random(4)
    parts = ["token", "Password", "api_key", "passwd", "SECRET", "=", ":", '"', "'", " ", "AKIA", "ABCDEFGH01234567", "abc", "deadbeefdeadbeef", "é", "\n", "ſecret", "-", "x_"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randrange(14)))
        assert [span for span in scanner().scan(text) if span[1] < 3] == plain_scan(text), text


def test_further_kinds_and_odd_rows(docs_of, odd_docs):
    text = "-----BEGIN RSA PRIVATE KEY-----\né ghp_" + "aB3" * 12 + " xoxb-1234567890-x"
    rows = find_secrets(docs_of([(1, text), (2, None)])).collect()
    assert [(s.kind, text[s.start : s.end][:4]) for s in rows[0].secrets] == [("private_key", "----"), ("forge_token", "ghp_"), ("chat_token", "xoxb")]
    assert rows[1].secrets == []
    assert find_secrets(odd_docs).where("size(secrets) = 0").count() == odd_docs.count()
    assert find_secrets(odd_docs.limit(0)).count() == 0


def test_signs_stand_in_every_secret():
    texts = ["token=abcdef", "AKIA" + "Z" * 16, "0f" * 12, "-----BEGIN PRIVATE KEY-----", "gho_" + "x" * 36, "xoxa--123456789"]
    for number, text in enumerate(texts):
        assert scanner().scan(text) == [(0, number, len(text))]
    assert len(texts) == len(RULES)


def test_automaton_is_minimal_and_matches():
    patterns = ["ab*c", "(a|b)?[0-9]{2,3}", "a.c"]
    machine = compile_patterns(patterns, anywhere=False)
    draw = random.Random(5)
    for _ in range(5000):
        text = "".join(draw.choices("abc12", k=draw.randrange(5)))
        state = 0
        for byte in text.encode():
            state = machine.moves[state, byte]
        assert machine.accepts[state] == sum(1 << i for i, p in enumerate(patterns) if re.fullmatch(p, text))
    assert len(compile_patterns(["a|b|c"], anywhere=False).moves) == 3
