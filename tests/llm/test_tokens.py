"""Token shards: exact round trips, and access by key."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from itemweave.llm.key_index import build_index
from itemweave.llm.store import Scratch
from itemweave.llm.token_shards import END_ID, Shard, read_shards, write_shards
from itemweave.llm.tokens import Encoder


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library(name):
    encoder = Encoder(tokenizer_file(name))
    draw = random.Random(9)
    parts = ["a", "B", "é", "'s", "it's", "12", ",", "--", "\t", "\r\n", " ", "  ", "\x1c", "\x85", "\xa0", "ß", "İ", "ΟΔΟΣ", "́", "<|endoftext|>", "<|", "字", "😀", " ", "²"]
    for _ in range(4000):
        text = "".join(draw.choices(parts, k=draw.randrange(8)))
        assert np.frombuffer(encoder.encode(text), np.uint16).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_index_finds_every_key_and_no_other():
    keys = np.sort(np.random.default_rng(1).choice(2**62, 20_000) - 2**61)
    keys = np.concatenate([[-(2**63), -5, -5, -5], keys[keys > -5], [2**63 - 1]])
    index = build_index(keys)
    first, count = index.find(np.unique(keys))
    assert np.array_equal(first, np.unique(keys, return_index=True)[1]) and count.sum() == len(keys)
    assert sorted(index.slots(np.unique(keys)).tolist()) == list(range(len(np.unique(keys))))
    assert index.find(np.arange(3, 5000))[1].sum() == 0
    assert build_index(np.zeros(0, np.int64)).find(np.array([1]))[1].tolist() == [0]


def test_shards_give_every_document_back(docs_of, spark, scratch):
    draw = random.Random(10)
    rows = [(2**60 + i * 7, " ".join(draw.choices(["one", "Two", "drei", "été", "5!"], k=draw.randrange(50)))) for i in range(200)]
    rows += [(3, None), (4, ""), (8, "same"), (8, "same"), (8, "other"), (None, "no id"), (None, None)]
    shards = write_shards(docs_of(rows).repartition(5), f"{scratch.folder}/tokens", scratch, tokenizer_file("word_bpe_49k.json"))
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    ids = {(key, text): [*library.encode(text or "", add_special_tokens=False).ids, END_ID] for key, text in rows}
    table = shards.collect()
    opened = [Shard.open(row.path) for row in table]
    for key in {key for key, _ in rows} - {None}:
        found = [ids.tolist() for shard in opened for ids in shard.get(key)]
        assert sorted(found) == sorted(ids[row] for row in rows if row[0] == key)
    assert sum(len(shard.payload) for shard in opened) == sum(row.n_tokens for row in table) == sum(len(ids[row]) for row in rows)
    read = read_shards(shards).orderBy("start").collect()
    assert [r.doc_id for r in read] == sorted((k for k, _ in rows), key=lambda k: (k is not None, k))
    assert [r.start for r in read] == [sum(r.n_tokens for r in read[:i]) for i in range(len(read))]
    expected = sorted(zlib.crc32(np.array(ids[row], "<u4").tobytes()) for row in rows)
    assert sorted(r.ids_crc32 for r in read) == expected


def test_an_empty_table_gives_no_shards(docs_of, spark):
    scratch = Scratch(spark, "test")
    shards = write_shards(docs_of([(1, "x")]).limit(0), f"{scratch.folder}/tokens", scratch, tokenizer_file("word_bpe_49k.json"))
    assert read_shards(shards).count() == 0
