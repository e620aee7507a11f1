"""Toxicity and quality scores: held-out accuracy on made-up labelled text, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vectorbay.llm import quality, toxicity, training

WORDS = "river stone garden window letter morning table cloud paper forest bridge market".split()


def sentence(rnd: random.Random, n: int) -> str:
    return " ".join(rnd.choice(WORDS) for _ in range(n)).capitalize() + "."


def toxic_corpus(n: int) -> tuple[list[str], np.ndarray]:
    """Made-up sentences; half of them insult, sometimes in disguise."""
    rnd, texts, labels = random.Random(5), [], []
    for i in range(n):
        words = sentence(rnd, rnd.randint(5, 60)).split()
        if i % 2:
            words.insert(rnd.randrange(len(words)), rnd.choice(["idiot", "IDIOT!", "1d10t", "moron", "mоrоn,"]))
        texts.append(" ".join(words))
        labels.append(i % 2)
    return texts, np.array(labels, float)


def test_lexicon_separates_held_out_texts():
    texts, labels = toxic_corpus(600)
    matcher = toxicity.Matcher(toxicity.learn_lexicon(texts[:400], labels[:400]))
    predicted = np.array([matcher.score(t)[0] >= 0.5 for t in texts[400:]])
    assert (predicted == labels[400:]).mean() > 0.98


def test_exception_phrases_excuse_their_matches():
    lexicon = toxicity.Lexicon({" trash ": 5.0}, exceptions=["trash can"])
    matcher = toxicity.Matcher(lexicon)
    assert matcher.evidence("The trash can is full")[1] == 0
    assert matcher.evidence("You are trash, and the trash can is full")[1] == 1


@pytest.mark.parametrize("word", ["ïdìot", "ｉｄｉｏｔ", "𝐈𝐝𝐢𝐨𝐭", "“Idiot”…", "idi\u200bot", "i\u0308diot", "іdіоt"])
def test_disguised_letters_are_read_as_plain_ones(word):
    assert toxicity.Matcher(toxicity.Lexicon({" idiot ": 5.0})).evidence(f"You {word} there")[1] == 1


def test_accents_still_tell_words_apart():
    matcher = toxicity.Matcher(toxicity.Lexicon({" péché ": 5.0}))
    assert matcher.evidence("un péché")[1] == 1 and matcher.evidence("un peche")[1] == 0


def test_exceptions_match_brute_force():
    rnd = random.Random(7)
    matcher = toxicity.Matcher(toxicity.Lexicon({" a ": 1.0, " b": 1.0}, exceptions=["a b", "c a c", "b b b"]))
    for _ in range(200):
        folded = toxicity.fold(" ".join(rnd.choice("abc") for _ in range(12)))
        excused = [(i, i + len(p)) for p in map(toxicity.fold, matcher.lexicon.exceptions)
                   for i in range(len(folded)) if folded.startswith(p, i)]
        want = [(i, e) for e in matcher.lexicon.weights for i in range(len(folded)) if folded.startswith(e, i)
                and not any(a <= i and i + len(e) <= b for a, b in excused)]
        assert sorted(want) == sorted((i, e) for i, e, _ in matcher.matches(folded))


def test_dictionary_draws_on_all_texts():
    rnd = random.Random(8)
    early = [sentence(rnd, 60).encode() for _ in range(400)]
    late = [sentence(rnd, 60).upper().encode() for _ in range(400)]
    found = quality._dictionary([t for pair in zip(early, late) for t in pair])
    assert len(found) <= quality.DICTIONARY_BYTES and b"river" in found and b"RIVER" in found


def test_copies_of_one_text_make_no_entries():
    texts = ["peculiar wording here"] * 50 + [sentence(random.Random(i), 8) for i in range(50)]
    assert not toxicity.learn_lexicon(texts, np.array([1.0] * 50 + [0.0] * 50)).weights


@pytest.mark.parametrize("labels", [[], [0.0] * 4, [1.0] * 4])
def test_models_of_one_class_or_none_still_score(labels):
    texts = ["a b c"] * len(labels)
    score, _ = toxicity.Matcher(toxicity.learn_lexicon(texts, np.array(labels))).score("a b")
    assert 0 <= score <= 1
    assert 0 <= quality.Scorer(quality.learn_quality(texts, np.array(labels))).score("a b") <= 1


def test_quality_separates_held_out_texts():
    rnd, texts, labels = random.Random(6), [], []
    for i in range(800):
        s = sentence(rnd, rnd.randint(20, 80))
        texts.append(s if i % 2 else s.upper().replace(" ", "!! "))
        labels.append(i % 2)
    labels = np.array(labels, float)
    scorer = quality.Scorer(quality.learn_quality(texts[:500], labels[:500]))
    predicted = np.array([scorer.score(t) >= 0.5 for t in texts[500:]])
    assert (predicted == labels[500:]).mean() > 0.95


def test_every_row_is_scored_whatever_it_holds(spark):
    rows = [(1, "an idiot", "x"), (1, "an idiot", "x"), (2, "", None), (3, None, "y"), (None, "word " * 50_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    lexicon = toxicity.Lexicon({" idiot ": 9.0}, intercept=-2.0, slope=9.0)
    got = toxicity.score_toxicity(docs, lexicon)
    assert sorted((str(r.doc_id), r.n_matches) for r in got.collect()) == [
        ("1", 1), ("1", 1), ("2", 0), ("3", 0), ("None", 0)]
    again = quality.score_quality(docs, quality.QualityModel(b"", b""))
    assert again.columns == ["doc_id", "text", "score", "quality_score"] and again.count() == 5
    assert toxicity.score_toxicity(docs.limit(0), lexicon).count() == 0


def test_training_leaves_the_held_out_fifth_alone(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    out = {r[0] for r in docs.where(training.held_out()).select("text").collect()}
    texts, y = training.training_texts(docs, labels.unionByName(labels), "toxic", 1000)
    assert 50 < len(out) < 150 and sorted([*texts, *out]) == sorted(map(str, range(500)))
    assert [int(t) % 2 for t in texts] == y.tolist()
    assert len(training.training_texts(docs, labels, "toxic", 10)[0]) == 10
