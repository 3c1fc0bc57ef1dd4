"""Secrets in texts, found by one automaton for all rules.

All rules are compiled into a single minimal automaton that reads every byte of
a text once and stops at the first sign of any secret, line by line (no rule
crosses a line break). Lines with a sign are then read rule by rule with small
automata that give the exact spans: leftmost first, as long as possible, without
overlaps within a rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemweave.llm.automaton import compile_patterns
from itemweave.llm.store import read_table


class Rule(NamedTuple):
    """A kind of secret.

    ``sign`` matches within every secret of the kind and hardly anywhere else
    (short ones keep the shared automaton small); ``prefix`` and ``body``
    make up the whole match, and matches whose body (or, with ``whole``, whose
    whole length) is under ``least`` characters are passed over.
    """

    kind: str
    sign: str
    prefix: str
    body: str
    least: int
    whole: bool = False


def _either_case(word: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)


_NAMES = "(" + "|".join(map(_either_case, ["password", "passwd", "secret", "token", "api_?key"])) + ")"
_ASSIGNED = _NAMES + "[\"']?\\x20*[:=]\\x20*[\"']?"
_VALUE = "[A-Za-z0-9+/_.=-]"

#: assign, access and hex come first, in the order in which spans that start together are listed.
RULES = (
    Rule("assign", _ASSIGNED + _VALUE, _ASSIGNED, f"{_VALUE}+", 6),
    Rule("access", "AKIA[A-Z0-9]{4}", "AKIA", "[A-Z0-9]+", 20, whole=True),
    Rule("hex", "[0-9a-f]{24}", "", "[0-9a-f]+", 24),
    Rule("private_key", "-----BEGIN [A-Z]", "-----BEGIN [A-Z ]*PRIVATE KEY-----", "", 0),
    Rule("forge_token", "gh[pousr]_[A-Za-z0-9]{4}", "gh[pousr]_", "[A-Za-z0-9]+", 36),
    Rule("chat_token", "xox[abprs]-", "xox[abprs]-", "[A-Za-z0-9-]+", 10),
)
BASE_KINDS = ("assign", "access", "hex")


def _linked(moves, accepts, stop_at_match: bool) -> list:
    """Transition rows that refer to each other directly: following a byte is one look-up."""
    rows = [[] for _ in moves]
    for row, targets in zip(rows, moves.tolist()):
        row.extend(None if stop_at_match and accepts[t] else rows[t] for t in targets)
    return rows


class Scanner:
    """The compiled rules. Build once per process; see ``scanner``."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.rules = rules
        signs = compile_patterns([rule.sign for rule in rules], anywhere=True)
        if signs.moves[signs.accepts == 0, 10].any():
            raise ValueError("a rule's match may not cross a line break")
        self.start = _linked(signs.moves, signs.accepts, stop_at_match=True)[0]
        self.exact = []
        for rule in rules:
            whole = compile_patterns([rule.prefix + rule.body], anywhere=False)
            head = compile_patterns([rule.prefix], anywhere=False)
            self.exact.append((whole.moves.tolist(), whole.accepts.tolist(), whole.dead, head.moves.tolist(), head.accepts.tolist(), head.dead))

    def has_sign(self, line: bytes) -> bool:
        """Whether any rule's sign occurs: one pass, one step a byte."""
        row = self.start
        try:
            for byte in line:
                row = row[byte]
        except TypeError:  # the row after a match is None
            return True
        return row is None

    def spans(self, line: bytes) -> Iterator[tuple[int, int, int]]:
        """(start, rule number, end) in bytes of every secret of a line."""
        for number, rule in enumerate(self.rules):
            moves, accepts, dead, *head = self.exact[number]
            first = moves[0]
            at, size = 0, len(line)
            while at < size:
                if first[line[at]] == dead:
                    at += 1
                    continue
                state, end = 0, 0
                for place in range(at, size):
                    state = moves[state][line[place]]
                    if state == dead:
                        break
                    if accepts[state]:
                        end = place + 1
                if not end:
                    at += 1
                    continue
                body = end - at if rule.whole else end - self._body_start(line, at, end, *head)
                if body >= rule.least:
                    yield at, number, end
                at = end

    @staticmethod
    def _body_start(line: bytes, at: int, end: int, moves: list, accepts: list, dead: int) -> int:
        """Where the longest prefix ends that still leaves a body."""
        state, found = 0, at
        for place in range(at, end):
            state = moves[state][line[place]]
            if state == dead:
                break
            if accepts[state]:
                found = place + 1
        return found

    def scan(self, text: str) -> list[tuple[int, int, int]]:
        """(start, rule number, end) in code points of every secret, in order."""
        found, offset = [], 0
        for line in text.encode().split(b"\n"):
            if self.has_sign(line):
                place = len if line.isascii() else lambda part: len(part.decode())
                found += [(offset + place(line[:a]), rule, offset + place(line[:b])) for a, rule, b in self.spans(line)]
            offset += (len(line) if line.isascii() else len(line.decode())) + 1
        return sorted(found)


@cache
def scanner(rules: tuple[Rule, ...] = RULES) -> Scanner:
    """The compiled rules of this process."""
    return Scanner(rules)



def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and ``secrets``, an array of (kind, start, end).

    Offsets are code points, the end exclusive, ordered by start. Null and empty
    texts have an empty array; repeated rows each get their own.
    """

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def secrets(texts: pd.Series) -> pd.Series:
        scan = scanner(rules).scan
        return pd.Series([[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in scan(t)] if t else [] for t in texts])

    return docs.select(docs["doc_id"], secrets(docs["text"]).alias("secrets"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts, all spans, and a digest of the spans of the three base kinds."""
    found = find_secrets(read_table(spark, data_dir, "documents"))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> F.Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
