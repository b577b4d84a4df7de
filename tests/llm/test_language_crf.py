"""Forward-backward against enumeration, switching texts, and documents kept from learning."""

from __future__ import annotations

import itertools
import os
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from forumlake.llm import language_crf


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    transitions = rng.normal(size=(3, 3))
    emissions = rng.normal(size=(11, 3)) * 3
    first = np.zeros(11, dtype=bool)
    first[[0, 1, 6]] = True
    chances, pairs = language_crf.marginals(emissions, transitions, first)
    want, want_pairs = np.zeros((11, 3)), np.zeros((3, 3))
    for low, high in ((0, 1), (1, 6), (6, 11)):
        own, own_pairs, total = np.zeros((high - low, 3)), np.zeros((3, 3)), 0.0
        for path in itertools.product(range(3), repeat=high - low):
            steps = list(zip(path, path[1:]))
            weight = np.exp(sum(emissions[low + k, y] for k, y in enumerate(path)) + sum(transitions[s] for s in steps))
            own[np.arange(high - low), path] += weight
            for s in steps:
                own_pairs[s] += weight
            total += weight
        want[low:high] = own / total
        want_pairs += own_pairs / total
    assert np.allclose(chances, want) and np.allclose(pairs, want_pairs)


def test_blocks_hand_their_last_vector_on(monkeypatch):
    rng = np.random.default_rng(1)
    chain = rng.normal(size=(500, 4)), rng.normal(size=(4, 4)), rng.random(500) < 0.02
    whole = language_crf.marginals(*chain)
    monkeypatch.setattr(language_crf, "BLOCK_NUMBERS", 16 * 7)
    assert all(np.allclose(a, b) for a, b in zip(language_crf.marginals(*chain), whole))


def test_forty_languages_are_all_learnt_in_bounded_memory(spark):
    """Made-up languages, each with words of its own; one occurs in long documents only."""
    rng = np.random.default_rng(2)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))
    words = [["".join(rng.choice(letters, rng.integers(3, 9))) for _ in range(30)] for _ in range(40)]
    text = lambda k, size: " ".join(rng.choice(words[k], size))
    rows = [(text(k, 3_000 if k == 3 else 20), f"l{k}") for k in range(40) for _ in range(2 if k == 3 else 12)]
    model = language_crf.learn_languages(spark.createDataFrame(rows + [(None, "l0"), ("x", None)], "text string, lang string"))
    assert len(model.languages) == 40
    long = " ".join(text(k, 5_000) for k in (3, 30))
    tracemalloc.start()
    chunks = [model.word_probabilities(chunk).argmax(axis=1) for chunk in language_crf.letter_words([long])]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6
    found = [model.languages[k] for k in np.concatenate(chunks)]
    assert np.mean([a == b for a, b in zip(found, ["l3"] * 5_000 + ["l30"] * 5_000)]) > 0.95


def test_a_text_may_switch():
    english = "the ship was late and the people on the pier had waited for it since the morning with their children"
    german = "das schiff kam zu spät und die leute auf dem steg warteten schon seit dem morgen mit ihren kindern darauf"
    model = language_crf.fit([english, german] * 4, ["en", "de"] * 4)
    labels = dict(language_crf.label_words("The people had waited, und die Leute kamen zu spät.", model))
    assert labels["people"] == labels["waited"] == "en" and labels["leute"] == labels["spät"] == "de"
    assert language_crf.label_words("12 !?", model) == []
    assert language_crf.fit([], []).languages == ["und"]


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = language_crf.document_languages(spark, folder)
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.head()[0] > 0.97


def test_odd_texts(spark, odd_texts):
    model = language_crf.fit(["abc def the", "xyz éé thing"], ["a", "b"])
    df = spark.createDataFrame([(k, t) for k, t in enumerate(odd_texts)], "doc_id long, text string")
    for row in df.select("text", language_crf.detect_language(F.col("text"), model).alias("found")).collect():
        letters = any(c.isalpha() for c in row.text or "")
        assert (row.found.lang != "und") == letters and 0 <= row.found.score <= 1
