"""Token ids of texts, from a tokenizer file, as bytes ready to be stored.

Texts have few different words, so for tokenizers that drop white space the ids of
each word are kept and looked up again. Words that the cache has not seen go through
the tokenizer's own model.
"""

from __future__ import annotations

import json
from array import array
from functools import cache

import regex
from tokenizers import Tokenizer

#: Words kept, at most; the cache starts afresh when it is full.
MAX_CACHED = 400_000


def _visible_bytes() -> dict[int, int]:
    """Byte-level tokenizers write each byte as a visible character: itself, or one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in shown]
    return {byte: 256 + place for place, byte in enumerate(hidden)}


class _Pieces(dict):
    """Ids of the parts that a tokenizer's pattern cuts words into, found when first asked for."""

    def __init__(self, tokenizer: Tokenizer, code: str) -> None:
        super().__init__()
        self._tokenize, self._code, self._visible = tokenizer.model.tokenize, code, _visible_bytes()

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MAX_CACHED:
            self.clear()
        shown = piece
        if not (piece.isascii() and piece.isprintable()):
            shown = piece.encode().decode("latin-1").translate(self._visible)
        self[piece] = ids = array(self._code, [token.id for token in self._tokenize(shown)]).tobytes()
        return ids


class _Words(dict):
    """Ids of words as they stand between spaces, found when first asked for."""

    def __init__(self, tokenizer: Tokenizer, pattern: str, code: str) -> None:
        super().__init__()
        self._tokenizer, self._code = tokenizer, code
        self._cut, self._pieces = regex.compile(pattern).findall, _Pieces(tokenizer, code)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_CACHED:
            self.clear()
        lower = word.lower()
        if lower.isascii() and lower.isalpha():
            ids = self._pieces[lower]
        # Below U+0300 nothing composes and letters are lower-cased one by one. "<|" may start a special token.
        elif word and max(word) < "\u0300" and "<|" not in word:
            ids = b"".join([self._pieces[piece] for piece in self._cut(lower)])
        else:
            ids = array(self._code, self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids


class Encoder:
    """Encodes texts without special tokens. ``width`` is the bytes of an id: 2 if all ids fit, else 4."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._code = "H" if self.width == 2 else "I"
        with open(path, encoding="utf-8") as file:
            pattern = _word_pattern(json.load(file))
        self._words = _Words(self.tokenizer, pattern, self._code) if pattern else None

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as unsigned integers of ``width`` bytes; nothing for null."""
        if not text:
            return b""
        if self._words is None:
            return array(self._code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self._words.__getitem__, text.replace("\n", " ").split(" ")))

    def one(self, token: int) -> bytes:
        """A single id as bytes."""
        return array(self._code, [token]).tobytes()


def _word_pattern(config: dict) -> str | None:
    """The pattern of a tokenizer's words, if it lower-cases text, drops white space and treats words alone."""
    normalizers = [step["type"] for step in (config.get("normalizer") or {}).get("normalizers", [])]
    split, *rest = (config.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
    alone = (
        normalizers == ["NFC", "Replace", "Lowercase"]
        and config["normalizer"]["normalizers"][1]["pattern"] == {"Regex": "\\s+"}
        and split.get("type") == "Split" and split["behavior"] == "Removed" and split["invert"]
        and "[^\\s" in split["pattern"].get("Regex", "")
        and [(step["type"], step["add_prefix_space"], step["use_regex"]) for step in rest] == [("ByteLevel", False, False)]
        and not config["model"].get("dropout")
    )
    return split["pattern"]["Regex"] if alone else None


@cache
def encoder(path: str) -> Encoder:
    """The encoder of this process for a tokenizer file."""
    return Encoder(path)
