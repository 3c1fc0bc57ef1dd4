"""Regular expressions compiled to one minimal deterministic automaton over bytes.

Supported syntax: literals, ``.``, escapes, ``[...]`` classes with ranges and
``^``, groups, ``|``, and the repeats ``? * + {m} {m,} {m,n}``. That covers
secret rules, which have no anchors or look-around.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

import numpy as np

Edge = tuple[frozenset[int] | None, int]  # the bytes that lead on (None: no byte is read), and the next state


class _Builder:
    """A non-deterministic automaton built while a pattern is read from left to right."""

    def __init__(self) -> None:
        self.edges: list[list[Edge]] = []

    def state(self) -> int:
        self.edges.append([])
        return len(self.edges) - 1

    def add(self, pattern: str, start: int) -> int:
        """Append the pattern behind ``start`` and return the state after it."""
        self.text, self.at = pattern, 0
        tree = self._alternatives()
        if self.at < len(pattern):
            raise ValueError(f"unbalanced ')' in {pattern!r}")
        return self._build(tree, start)

    def _peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def _next(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def _alternatives(self) -> tuple:
        options = [self._sequence()]
        while self._peek() == "|":
            self.at += 1
            options.append(self._sequence())
        return ("any", options)

    def _sequence(self) -> tuple:
        parts = []
        while self._peek() not in ("", "|", ")"):
            atom = self._atom()
            while self._peek() and self._peek() in "?*+{":
                atom = ("repeat", atom, *self._bounds())
            parts.append(atom)
        return ("all", parts)

    def _bounds(self) -> tuple[int, int | None]:
        sign = self._next()
        if sign != "{":
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[sign]
        end = self.text.index("}", self.at)
        low, comma, high = self.text[self.at : end].partition(",")
        self.at = end + 1
        return int(low), (int(high) if high else None) if comma else int(low)

    def _atom(self) -> tuple:
        char = self._next()
        if char == "(":
            inner = self._alternatives()
            if self._peek() != ")":
                raise ValueError(f"unclosed '(' in {self.text!r}")
            self.at += 1
            return inner
        if char == "[":
            return ("byte", self._class())
        if char == ".":
            return ("byte", frozenset(range(256)) - {10})
        return ("byte", frozenset([self._code(char)]))

    def _code(self, char: str) -> int:
        if char == "\\":
            char = self._next()
            if char == "x":
                self.at += 2
                return int(self.text[self.at - 2 : self.at], 16)
        if ord(char) > 127:
            raise ValueError("patterns are ASCII")
        return ord(char)

    def _class(self) -> frozenset[int]:
        negated = self._peek() == "^"
        self.at += negated
        found: set[int] = set()
        while self._peek() != "]" or not found:
            low = high = self._code(self._next())
            if self._peek() == "-" and self.text[self.at + 1] != "]":
                self.at += 1
                high = self._code(self._next())
            found.update(range(low, high + 1))
        self.at += 1
        return frozenset(range(256)) - found if negated else frozenset(found)

    def _build(self, node: tuple, start: int) -> int:
        kind = node[0]
        if kind == "byte":
            end = self.state()
            self.edges[start].append((node[1], end))
            return end
        if kind == "all":
            for part in node[1]:
                start = self._build(part, start)
            return start
        if kind == "any":
            end = self.state()
            for option in node[1]:
                self.edges[self._build(option, start)].append((None, end))
            return end
        _, inner, low, high = node
        for _ in range(low):
            start = self._build(inner, start)
        if high is None:
            loop, end = self.state(), self.state()
            self.edges[start].append((None, loop))
            self.edges[self._build(inner, loop)].append((None, loop))
            self.edges[loop].append((None, end))
            return end
        end = self.state()
        for _ in range(high - low):
            self.edges[start].append((None, end))
            start = self._build(inner, start)
        self.edges[start].append((None, end))
        return end


class Automaton:
    """Transition array ``moves[state, byte]`` and ``accepts[state]``, the bit set of patterns that end there.

    State 0 is the start. ``dead`` is the state that no match leaves, or -1.
    """

    def __init__(self, moves: np.ndarray, accepts: np.ndarray) -> None:
        self.moves, self.accepts = moves, accepts
        lost = (moves == np.arange(len(moves))[:, None]).all(axis=1) & (accepts == 0)
        self.dead = int(np.flatnonzero(lost)[0]) if lost.any() else -1


def compile_patterns(patterns: Iterable[str], anywhere: bool) -> Automaton:
    """One minimal automaton for all patterns: subset construction, then partition refinement.

    ``anywhere`` searches: matches may begin at any byte, and the first one found
    is never left. Otherwise matches begin at the first byte.
    """
    nfa = _Builder()
    start = nfa.state()
    finals = {}
    for number, pattern in enumerate(patterns):
        own = nfa.state()
        nfa.edges[start].append((None, own))
        finals[nfa.add(pattern, own)] = 1 << number

    def closure(state: int) -> int:
        """The states reachable without reading, as a bit set: those that read a byte or end a pattern."""
        seen, stack = {state}, [state]
        while stack:
            for label, target in nfa.edges[stack.pop()]:
                if label is None and target not in seen:
                    seen.add(target)
                    stack.append(target)
        return sum(1 << s for s in seen if s in finals or any(label is not None for label, _ in nfa.edges[s]))

    # Bytes that no pattern tells apart share a column while states are built.
    labels = list({label for edges in nfa.edges for label, _ in edges if label is not None})
    kinds, columns = np.unique([[byte in label for label in labels] for byte in range(256)], axis=0, return_inverse=True)
    columns = columns.ravel()
    sample = [int(np.flatnonzero(columns == kind)[0]) for kind in range(len(kinds))]
    first = closure(start)
    leads = [[(label, closure(target)) for label, target in edges if label is not None] for edges in nfa.edges]
    steps = [[reduce(or_, (to for label, to in own if byte in label), 0) for byte in sample] for own in leads]

    ends = sum(1 << state for state in finals)
    number, queue, moves = {first: 0}, [first], []
    for states in queue:
        if anywhere and states & ends:
            moves.append([number[states]] * len(sample))
            continue
        row = [first if anywhere else 0] * len(sample)
        while states:
            lowest = states & -states
            states ^= lowest
            row = [a | b for a, b in zip(row, steps[lowest.bit_length() - 1])]
        for target in row:
            if target not in number:
                number[target] = len(queue)
                queue.append(target)
        moves.append([number[target] for target in row])
    table = np.array(moves)
    accepts = np.array([sum(bit for state, bit in finals.items() if states >> state & 1) for states in queue])

    _, group = np.unique(accepts, return_inverse=True)
    while True:
        _, finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)
        finer = finer.ravel()
        if finer.max() == group.max():
            break
        group = finer
    _, member, group = np.unique(group, return_index=True, return_inverse=True)
    order = np.argsort(member)  # the start state, seen first, stays number 0
    rank = np.argsort(order)
    small = rank[group][table[member[order]]]
    return Automaton(small[:, columns], accepts[member[order]])
