"""Quality, language and likelihood models: accuracy on texts kept from learning, and odd rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from itemweave.llm import language, pseudo_likelihood, quality
from itemweave.llm.store import Scratch, read_table


def test_quality_ranks_held_out_labels(spark, mid_dir):
    scored = quality.document_quality(spark, mid_dir)
    rows = scored.join(read_table(spark, mid_dir, "labels"), "doc_id").where("held_out").collect()
    good = [r.score for r in rows if r.quality == 1]
    poor = [r.score for r in rows if r.quality == 0]
    assert len(poor) > 5 and np.mean([g > p for g in good for p in poor]) > 0.97
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.93


def test_quality_learns_from_every_labelled_document(docs_of, spark):
    # Texts made up for the test. Only one document tells that digits are poor, whatever its id.
    texts = ["plain words in a row"] * 60 + ["WORDS IN CAPITALS"] * 60
    rows = [(i, text, "en", "s") for i, text in enumerate(texts)]
    labels = [(i, int(i < 60)) for i in range(120)]
    seen = []
    for extra in range(200, 206):
        frame = spark.createDataFrame([*labels, (extra, 0)], "doc_id long, quality int")
        docs = docs_of([*rows, (extra, "12345 67890", "en", "s")])
        model = quality.fit_quality(docs, frame, Scratch(spark, "test"), block=40)
        seen.append(model.weights @ quality.text_features("12345 67890") < model.cut)
    assert all(seen)


def test_pair_sums_are_those_of_all_pairs():
    draw = np.random.default_rng(3)
    features, good, weights = draw.random((9, 4)), np.arange(9) % 3 == 0, draw.random(4)
    gaps = np.array([one - other for one in features[good] for other in features[~good]])
    doubt = 1 / (1 + np.exp(gaps @ weights))
    expected = [[len(gaps)], gaps.T @ doubt, ((gaps.T * doubt * (1 - doubt)) @ gaps).ravel()]
    assert np.allclose(quality._pair_sums(features, good, weights), np.concatenate(expected))


def test_quality_of_odd_rows(spark, odd_docs, docs_of, scratch):
    labels = spark.createDataFrame([(5, 1, None), (4, 0, 0), (4, 0, 0), (None, 1, 1), (9, None, 1)], "doc_id long, quality int, toxic int")
    model = quality.fit_quality(odd_docs, labels, scratch)
    scores = [r.score for r in odd_docs.select(quality.quality_score(model, odd_docs["text"]).alias("score")).collect()]
    assert len(scores) == 9 and all(0 <= s <= 1 for s in scores)
    kept = quality.keep_good(odd_docs, labels.limit(0), Scratch(spark, "test"))
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()


def test_language_of_held_out_documents(spark, mid_dir):
    found = language.document_languages(spark, mid_dir).join(read_table(spark, mid_dir, "documents"), "doc_id")
    rows = found.where("held_out and lang is not null").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_languages_with_thousands_of_characters_are_told_apart():
    # Two made-up languages that share a script of 3,000 characters, and two with an alphabet.
    draw = random.Random(5)
    letters = {"one": range(0x4E00, 0x5998), "two": range(0x4E00, 0x5998), "three": range(0x61, 0x7B), "four": range(0x430, 0x450)}
    words = {name: ["".join(map(chr, draw.choices(points, k=draw.randint(1, 3)))) for _ in range(1500)] for name, points in letters.items()}

    def texts(count):
        return [(" ".join(draw.choices(own, k=80)), name) for name, own in words.items() for _ in range(count)]

    model = language.fit_language(*zip(*texts(200)))
    test = texts(50)
    found, _ = model.predict([text for text, _ in test])
    for name in words:
        assert np.mean([guess == name for guess, (_, own) in zip(found, test) if own == name]) > 0.95


def direct_kernel(one, other):
    """Share of the n-grams that two texts have in common, from sets."""
    sets = [{text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)} for text in (one, other)]
    return len(sets[0] & sets[1]) / np.sqrt(len(sets[0]) * len(sets[1]))


def test_kernel_equals_a_comparison_of_sets():
    draw = random.Random(6)
    texts = ["".join(draw.choices("abc dé漢字", k=draw.randint(1, 60))) for _ in range(30)]
    model = language.fit_language(texts, ["x", "y"] * 15, landmarks=15)
    landmarks = texts[::2] + texts[1::2]
    expected = [[direct_kernel(text, landmark) for landmark in landmarks] for text in texts]
    assert np.allclose(model.kernel(texts), expected, atol=0.02)


def test_language_of_odd_rows(spark, odd_docs, docs_of):
    known = docs_of([(i, text, lang, "s") for i, (text, lang) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr"), ("x", None)] * 5)])
    model = language.fit_documents(known, Scratch(spark, "test"))
    assert model.languages == ["de", "en"]
    found = {(r.doc_id, r.lang_pred) for r in language.detect_language(odd_docs, model).collect()}
    assert {(1, "und"), (2, "und"), (3, "und"), (9, "und")} <= found and (5, "und") not in found
    nothing = language.fit_documents(known.limit(0), Scratch(spark, "test"))
    assert {r.lang_pred for r in language.detect_language(odd_docs, nothing).collect()} == {"und"}


def test_likelihood_prefers_word_order_it_has_seen(spark, docs_of, scratch):
    draw = random.Random(8)
    cycle = "red green blue white black".split()
    texts = [" ".join(cycle[(start + i) % 5] for i in range(80)) for start in range(5) for _ in range(40)]
    docs = docs_of([*enumerate(texts)])
    words, network, counts = pseudo_likelihood.fit_network(docs, scratch)
    test = docs_of([(1, texts[0]), (2, " ".join(draw.sample(texts[0].split(), 80))), (3, None), (4, "...")])
    ordered, shuffled, null, empty = pseudo_likelihood.score_documents(test, words, network, counts, scratch).orderBy("doc_id").collect()
    assert ordered.n_tokens == 80 and ordered.log_likelihood > shuffled.log_likelihood + 20
    assert (null.n_tokens, null.log_likelihood, null.mean_log_likelihood) == (0, 0.0, None) == (empty.n_tokens, empty.log_likelihood, empty.mean_log_likelihood)


def test_likelihood_is_a_distribution_and_takes_odd_rows(odd_docs, spark):
    scratch = Scratch(spark, "test")
    words, network, counts = pseudo_likelihood.fit_network(odd_docs, scratch)
    size = pseudo_likelihood.CLASSES * pseudo_likelihood.PLACES
    around = np.zeros((size, 2 * pseudo_likelihood.REACH), int)
    assert abs(np.exp(network.log_chances(around, np.arange(size)).astype(float)).sum() - 1) < 1e-3
    assert pseudo_likelihood.score_documents(odd_docs, words, network, counts, scratch).count() == odd_docs.count()
    words, network, _ = pseudo_likelihood.fit_network(odd_docs.limit(0), Scratch(spark, "test"))
    assert len(words) == 0


@pytest.mark.parametrize("sent", [1, 300_000])
def test_rare_words_have_their_own_likelihood(spark, docs_of, scratch, monkeypatch, sent):
    monkeypatch.setattr(pseudo_likelihood, "MAX_SENT", sent)
    common = " ".join(f"w{i}ng" for i in range(pseudo_likelihood.PLACES))  # of one class with the rarer words
    docs = docs_of([*enumerate([common] * 30 + ["sailing"] * 20 + ["mooring"] * 2)])
    words, network, counts = pseudo_likelihood.fit_network(docs, scratch)
    test = docs_of([(1, "sailing"), (2, "mooring"), (4, "nobodying"), (5, "sailing")])
    found = {r.doc_id: r.log_likelihood for r in pseudo_likelihood.score_documents(test, words, network, counts, scratch).collect()}
    assert np.isclose(found[1] - found[2], np.log(10)) and np.isclose(found[2] - found[4], np.log(2)) and found[5] == found[1]


def test_likelihood_learns_from_every_token(spark, docs_of, scratch):
    cycle = " ".join(f"word{i}" for i in range(16))
    docs = docs_of([(i, " ".join([cycle] * 40)) for i in range(40)]).coalesce(1)
    words, network, counts = pseudo_likelihood.fit_network(docs, scratch)
    found = pseudo_likelihood.score_documents(docs.limit(1), words, network, counts, scratch).first()
    assert found.mean_log_likelihood > np.log(0.5)


def direct_chance(network, around, token):
    """A token's probability from the definition, one number at a time."""
    hidden = np.tanh(sum(network.inputs[place][word].astype(float) for place, word in enumerate(around)))
    group, place = divmod(token, pseudo_likelihood.PLACES)
    among = np.exp(hidden @ network.classes + network.class_bias)
    within = np.exp(hidden @ network.places[group] + network.place_bias[group])
    return among[group] / among.sum() * within[place] / within.sum()


def test_document_scores_equal_the_definition(spark, docs_of, scratch):
    draw = random.Random(6)
    texts = [" ".join(draw.choices([f"w{i}{end}" for i in range(40) for end in ("ng", "ed")], k=draw.randrange(30))) for _ in range(40)]
    words, network, counts = pseudo_likelihood.fit_network(docs_of([*enumerate(texts)]), scratch)
    times = Counter(word for text in texts for word in text.encode().split())
    shared = Counter()
    for word, count in times.items():
        shared[words[word]] += count if word not in words.common else 0
    gap = [pseudo_likelihood.CLASSES * pseudo_likelihood.PLACES] * pseudo_likelihood.REACH
    for row in pseudo_likelihood.score_documents(docs_of([*enumerate(texts)]), words, network, counts, scratch).collect():
        found = texts[row.doc_id].encode().split()
        line, total = gap + [words[word] for word in found] + gap, 0.0
        for at, word in enumerate(found):
            token = words[word]
            total += np.log(direct_chance(network, line[at : at + 2] + line[at + 3 : at + 5], token))
            total += 0 if word in words.common else np.log(times[word] / (shared[token] + 1))
        assert np.isclose(row.log_likelihood, total, rtol=1e-4) and row.n_tokens == len(found)


def test_training_step_follows_the_slope_of_the_likelihood():
    draw = np.random.default_rng(4)
    network = pseudo_likelihood.Network.start(np.ones(pseudo_likelihood.CLASSES * pseudo_likelihood.PLACES))
    around, token = draw.integers(0, 40, (64, 2 * pseudo_likelihood.REACH)), draw.integers(0, 60, 64)
    trainer = pseudo_likelihood.Trainer(network, rate=1e-3)
    trainer.step(around, token)
    group, place = divmod(token[0], pseudo_likelihood.PLACES)
    for part, at in enumerate([(1, around[5, 1], 3), (4, group), (group,), (group, 7, place), (group, place)]):
        slopes = []
        for change in (0.05, -0.05):
            moved = [weights.copy() for weights in network]
            moved[part][at] += change
            slopes.append(-pseudo_likelihood.Network(*moved).log_chances(around, token).astype(float).mean())
        slope = (slopes[0] - slopes[1]) / 0.1
        expected = -1e-3 * slope / np.sqrt(1e-6 + slope * slope)
        assert np.isclose(trainer.network[part][at] - network[part][at], expected, rtol=0.05, atol=2e-5)
