"""All stages of the corpus pipeline on small folders. Texts and labels are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.conftest import DOCS


def _folder(spark, path, docs, labels, benchmark):
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, score string").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string, doc_id long").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_poor_copied_and_contaminated_documents_go(spark, docs_of, odd_docs, tmp_path):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randrange(3, 9))) for _ in range(900)]

    def good():
        return " ".join(" ".join(draw.choices(words, k=12)).capitalize() + "." for _ in range(12))

    passage = " ".join(draw.choices(words, k=25))
    texts = {i: good() for i in range(100, 260)}
    poor = {i: " ".join(draw.choices(["$$$", "###", "BUY", "now", "1234", "|"], k=120)) for i in range(300, 420)}
    copies = {i + 1000: texts[i] for i in range(100, 140)}
    leaked = {i: f"{good()} {passage} {good()}" for i in range(500, 510)}
    rows = [(i, text, "en", "web" if i % 2 else "books") for i, text in {**texts, **poor, **copies, **leaked}.items()]
    labels = [(i, 1, "own") for i in texts if i % 3] + [(i, 0, "own") for i in poor if i % 3] + [(None, 1, None), (100_000, None, None)]
    folder = _folder(spark, tmp_path, docs_of(rows).union(odd_docs), labels, [(1, passage, 100), (2, None, None), (None, "", 101)])
    ids = [r.doc_id for r in corpus_pipeline.run(spark, folder).collect()]
    kept = {i for i in ids if i is not None and i >= 100}
    assert kept <= set(texts) and len(kept) > 70  # mixing leaves some out by chance
    docs = corpus_pipeline.read_table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [part.split()[0] for part in DOCS.split(", ")]
    assert {r.doc_id for r in docs.where("doc_id >= 100").collect()} == set(texts)


def test_no_documents_give_no_tokens(spark, docs_of, tmp_path):
    folder = _folder(spark, tmp_path, docs_of([(1, "x")]).limit(0), [], [])
    assert corpus_pipeline.run(spark, folder).count() == 0
