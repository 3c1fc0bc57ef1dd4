"""Token ids of documents in binary shards, with constant-time access by document.

Documents are laid out in ascending doc_id order over shards. A shard is two files:

* ``*.ids``: the raw ids of its documents one after the other, little-endian unsigned
  integers of 2 or 4 bytes, ready to be mapped into memory for training.
* ``*.index``: a JSON line that names the arrays that follow, then the arrays: where
  each document's ids start, the documents' keys, and a minimal perfect hash index
  from keys to documents.

Every task writes files of its own name, and only the shard table lists those of the
tasks that succeeded; a task that is repeated after a lost executor does no harm.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemweave.llm.key_index import KeyIndex, build_index
from itemweave.llm.store import Scratch, read_table
from itemweave.llm.tokens import encoder

END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"


def _write_arrays(system: FileSystem, path: str, arrays: dict[str, np.ndarray]) -> None:
    head = json.dumps({name: [values.dtype.str, len(values)] for name, values in arrays.items()})
    with system.open_output_stream(path) as out:
        out.write(head.encode() + b"\n")
        for values in arrays.values():
            out.write(values.tobytes())


def _read_arrays(system: FileSystem, path: str) -> dict[str, np.ndarray]:
    with system.open_input_file(path) as file:
        data = file.read()
    at = data.index(b"\n") + 1
    arrays = {}
    for name, (kind, size) in json.loads(data[:at]).items():
        arrays[name] = np.frombuffer(data, kind, size, at)
        at += arrays[name].nbytes
    return arrays


class Shard(NamedTuple):
    """A shard opened for reading."""

    payload: np.ndarray
    offsets: np.ndarray  # of each document's ids, and the end
    keys: np.ndarray  # of the documents that have one; those without come first
    index: KeyIndex

    @classmethod
    def open(cls, path: str) -> Shard:
        """Open the files ``path.ids`` and ``path.index``."""
        system, place = FileSystem.from_uri(path)
        arrays = _read_arrays(system, f"{place}.index")
        with system.open_input_file(f"{place}.ids") as file:
            payload = np.frombuffer(file.read(), f"<u{int(arrays.pop('width')[0])}")
        return cls(payload, arrays.pop("offsets"), arrays.pop("keys"), KeyIndex(**arrays))

    def ids(self, record: int) -> np.ndarray:
        """Token ids of the document at a place of the shard."""
        return self.payload[self.offsets[record] : self.offsets[record + 1]]

    def get(self, key: int) -> list[np.ndarray]:
        """Token ids of every document with this key; none if there is no such key."""
        first, count = self.index.find(np.array([key]))
        return [self.ids(first[0] + i) for i in range(count[0])]


def write_shards(docs: DataFrame, folder: str, scratch: Scratch, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into shards in ``folder`` and return the shard table.

    The shard table has a row for each shard: shard, path (without ending), n_docs,
    n_tokens, and start, the number of ids in all shards before it. ``end_id`` follows each
    document; null and empty texts consist of it alone. Documents without a doc_id come
    first. Those that repeat one lie together, ordered by a hash of their text. An empty
    table gives no shards. ``folder`` must be reachable from all executors.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, keys, sizes, out = encoder(tokenizer), [], [], None
        end = texts.one(end_id)
        for frame in frames:
            if out is None:
                path = f"{folder}/shard-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"
                system, place = FileSystem.from_uri(path)
                system.create_dir(os.path.dirname(place))
                out = system.open_output_stream(f"{place}.ids")
            for text in frame["text"]:
                ids = texts.encode(text) + end
                sizes.append(len(ids) // texts.width)
                out.write(ids)
            keys.append(frame["key"].to_numpy()[frame["named"]])
        if out is None:
            return
        out.close()
        own = np.concatenate(keys)
        nameless = len(sizes) - len(own)
        index = build_index(own)
        index = index._replace(first=index.first + nameless)
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        _write_arrays(system, f"{place}.index", {"width": np.array([texts.width]), "offsets": offsets, "keys": own, **index._asdict()})
        yield pd.DataFrame({"shard": [TaskContext.get().partitionId()], "path": [path], "n_docs": [len(sizes)], "n_tokens": [offsets[-1]]})

    key = docs["doc_id"].cast("long")
    rows = docs.select(key.isNotNull().alias("named"), F.coalesce(key, F.lit(0)).alias("key"), docs["text"].alias("text"))
    ordered = rows.repartitionByRange("named", "key").sortWithinPartitions("named", "key", F.xxhash64("text"))
    shards = scratch.write(ordered.mapInPandas(write, "shard long, path string, n_docs long, n_tokens long"), "shards")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a few rows: one for each shard
    return shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_shards(shards: DataFrame) -> DataFrame:
    """Per document in the shards: doc_id, start (ids of all documents before it), n_tokens, and the CRC-32 of its ids.

    Documents are looked up by their keys. The checksum is that of the ids as
    little-endian 32-bit integers.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, start in zip(frame["path"], frame["start"]):
                shard = Shard.open(path)
                keys = np.unique(shard.keys)
                first, count = shard.index.find(keys)
                nameless = len(shard.offsets) - 1 - len(shard.keys)
                record = np.concatenate([np.arange(nameless), np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())])
                yield pd.DataFrame({
                    "doc_id": pd.array([None] * nameless + np.repeat(keys, count).tolist(), "Int64"),
                    "start": start + shard.offsets[record],
                    "n_tokens": shard.offsets[record + 1] - shard.offsets[record],
                    "ids_crc32": [zlib.crc32(shard.ids(r).astype("<u4").tobytes()) for r in record.tolist()],
                })

    return shards.repartition(max(shards.count(), 1), "shard").mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized(docs: DataFrame, scratch: Scratch, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` as token shards in the run's folder and return what ``read_shards`` finds there.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    shards = scratch.write(write_shards(docs, f"{scratch.folder}/tokens", scratch, path), "shard_table")
    return read_shards(shards)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents, written in binary shards and read back."""
    return tokenized(read_table(spark, data_dir, "documents"), Scratch(spark, "tokens"))
