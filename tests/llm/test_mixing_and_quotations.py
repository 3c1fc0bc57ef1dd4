"""Source mixing and quotation linking. The messages are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from itemweave.llm.mixing import mix_sources, source_rates
from itemweave.llm.quotations import link_quotations
from itemweave.llm.store import Scratch


def test_sources_reach_their_target_shares(spark, docs_of, scratch):
    rows = [(i, "x" * 9, "en", "large" if i % 10 else "small") for i in range(6000)]
    mixed = mix_sources(docs_of(rows), scratch, {"large": 1, "small": 1}, copy_column="copy_no")
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["large"] - 3000) < 250 and abs(counts["small"] - 3000) < 250
    copies = {r["doc_id"]: r["n"] for r in mixed.where("source = 'small'").groupBy("doc_id").agg({"copy_no": "max"}).toDF("doc_id", "n").collect()}
    drawn = np.array([copies.get(i, 0) for i in range(0, 6000, 10)])
    assert abs(drawn.mean() - 5) < 0.4 and abs(drawn.var() - 5) < 1.2  # as a Poisson distribution has it
    again = mix_sources(docs_of(rows).repartition(7), Scratch(spark, "test"), {"large": 1, "small": 1}, copy_column="copy_no")
    assert again.exceptAll(mixed).isEmpty() and mixed.exceptAll(again).isEmpty()


def test_mixing_odd_rows(spark, odd_docs, docs_of):
    mixed = mix_sources(odd_docs, Scratch(spark, "test"), {None: 1})
    assert mixed.columns == odd_docs.columns and set(mixed.collect()) <= set(odd_docs.collect())
    assert mix_sources(odd_docs, Scratch(spark, "test"), {"other": 1}).count() == 0
    assert mix_sources(odd_docs.limit(0), Scratch(spark, "test")).count() == 0
    many = mix_sources(docs_of([(1, "", "en", "tiny"), (2, "x" * 4000, "en", "huge")]), Scratch(spark, "test"), {"tiny": 1, "huge": 1})
    assert abs(many.where("source = 'tiny'").count() - 2001) < 250
    assert source_rates(odd_docs, temper=1).first().rate == 1


MESSAGES = "message_id long, channel string, sent_at long, role string, text string"


def test_replies_follow_what_they_quote(spark, scratch):
    rows = [
        (1, "a", 1, "ann", "Shall we meet?\nOn Monday?"),
        (2, "a", 2, "bob", "Yes.\nAnn wrote:\n> shall  we meet?\n> On Monday?"),
        (3, "a", 3, "cat", "Me too.\n> Yes.\n>> Shall we meet?\n> > On Monday?"),
        (4, "a", 4, "dan", "> On Monday?\nNo, on Tuesday.\n> Shall we meet?\nGladly."),
        (5, "a", 5, "eve", "> lost message\n>> No, on Tuesday.\nFine."),
        (6, "b", 6, "fay", "> Shall we meet?\nAnother mailbox."),
        (7, "a", 7, None, None),
        (8, "a", 8, "gus", ""),
        (8, "a", 8, "gus", ""),
        (None, None, None, None, "> Yes."),
    ]
    found = link_quotations(spark.createDataFrame(rows, MESSAGES), scratch).collect()
    assert len(found) == len(rows)
    place = {r.message_id: (r.conversation_id, r.parent_id, r.depth, r.text) for r in found}
    assert place[1] == (1, None, 0, "Shall we meet?\nOn Monday?")
    assert place[2] == (1, 1, 1, "Yes.")
    assert place[3] == (1, 2, 2, "Me too.")
    assert place[4] == (1, 1, 1, "No, on Tuesday.\nGladly.")
    assert place[5] == (1, 4, 2, "Fine.")
    assert place[6] == (6, None, 0, "Another mailbox.")
    assert place[7] == (7, None, 0, "") and place[None] == (None, None, 0, "")
    assert [r.message_id for r in found if r.conversation_id == 1] == [1, 2, 3, 4, 5]


def test_long_threads_and_empty_tables(spark, scratch):
    rows = [(i, None, i, "x", f"line {i}" + (f"\n> line {i - 1}" if i else "")) for i in range(70)]
    found = link_quotations(spark.createDataFrame(rows, MESSAGES), scratch).collect()
    assert [(r.conversation_id, r.depth) for r in found] == [(0, i) for i in range(70)]
    assert link_quotations(spark.createDataFrame([], MESSAGES), Scratch(spark, "test")).count() == 0


def test_deeper_quotations_tell_equal_replies_apart(spark, scratch):
    rows = [
        (1, "a", 1, "ann", "Lunch at noon?"),
        (2, "a", 2, "bob", "Yes.\n> Lunch at noon?"),
        (3, "a", 3, "cat", "Is it raining?"),
        (4, "a", 4, "dan", "Yes.\n> Is it raining?"),
        (5, "a", 5, "eve", "Great.\n> Yes.\n>> Lunch at noon?"),
        (6, "a", 6, "fay", "Which one?\n> Yes."),
    ]
    found = {r.message_id: r.parent_id for r in link_quotations(spark.createDataFrame(rows, MESSAGES), scratch).collect()}
    assert found == {1: None, 2: 1, 3: None, 4: 3, 5: 2, 6: 4}


def direct_parent(stacks, number):
    """The message replied to, from the rule: nearest level known, deepest match, most text, latest."""
    mine = stacks[number]
    for level in range(1, len(mine)):
        votes = {}
        for depth, size in ((0, 1), (1, 1), (2, 2), (3, 99)):
            wanted = mine[level : level + size]
            earlier = [n for n in range(number) if (stacks[n][:size] == wanted and (size != 2 or len(stacks[n][:2]) == len(wanted)))]
            if earlier:
                old = votes.get(earlier[-1], (0, 0))
                votes[earlier[-1]] = (max(old[0], depth), old[1] + sum(map(len, wanted)) + (2 * (len(wanted) - 1) if depth == 3 else 0))
        if votes:
            return max(votes, key=lambda n: (*votes[n], n))
    return None


def test_random_threads_with_repeated_replies_follow_the_rule(spark):
    draw = random.Random(12)
    stacks = []  # what each message says, then what it quotes, level by level
    for _ in range(300):
        quoted = draw.choice(stacks)[: draw.randint(1, 4)] if stacks and draw.random() < 0.8 else []
        stacks.append([draw.choice(["yes", "no", "maybe", "thanks", f"is it {draw.randrange(30)}?"]), *quoted])
    texts = ["\n".join("> " * level + line for level, line in enumerate(stack)) for stack in stacks]
    rows = [(i, None, i // 3, "x", text) for i, text in enumerate(texts)]
    found = link_quotations(spark.createDataFrame(rows, MESSAGES).repartition(5), Scratch(spark, "test")).collect()
    assert {r.message_id: r.parent_id for r in found} == {i: direct_parent(stacks, i) for i in range(300)}


def test_quotations_in_long_texts_and_beside_clashing_columns(spark, scratch):
    long = "\n".join(f"line {i}" for i in range(20_000))
    rows = [(1, "a", 1, "x", long, "own", 7), (2, "a", 2, "x", "Agreed.\n> " + long.replace("\n", "\n> "), "own", 7), (3, "a", None, "x", "> Agreed.", "own", 7)]
    found = link_quotations(spark.createDataFrame(rows, MESSAGES + ", lines string, level int"), scratch).collect()
    assert {r.message_id: (r.parent_id, r.text[:7]) for r in found} == {1: (None, "line 0\n"), 2: (1, "Agreed."), 3: (None, "")}
