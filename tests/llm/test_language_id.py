"""The forward algorithm against enumerated segmentations; predictions against held-out labels."""

import math
import os
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from callgrid.llm.language_id import (PieceModel, _hashes, document_languages, learn, log_likelihoods, predict,
                                      with_known_language)

PIECES = ["▁", "▁t", "t", "h", "th", "the", "he", "e", "▁the"]


def model():
    order = np.argsort(_hashes(PIECES))
    chances = np.array([[0.1, 0.05], [0.1, 0.1], [0.2, 0.1], [0.1, 0.2], [0.1, 0.1], [0.1, 0.05], [0.1, 0.2], [0.1, 0.1], [0.1, 0.1]])
    return PieceModel(("aa", "bb"), np.sort(_hashes(PIECES)), chances[order], np.array([0.01, 0.02])), dict(zip(PIECES, chances))


def summed(word, chances, floor):
    if not word:
        return np.ones(2)
    total = np.zeros(2)
    for size in range(1, len(word) + 1):
        chance = chances.get(word[:size], floor if size == 1 else None)
        if chance is not None:
            total += chance * summed(word[size:], chances, floor)
    return total


def test_likelihood_sums_all_segmentations():
    fitted, chances = model()
    words = ["▁the", "▁hethe", "▁x", "▁", "▁thexthe"]
    assert np.allclose(np.exp(log_likelihoods(words, fitted)), [summed(w, chances, fitted.floor) for w in words])


def test_long_runs_score_like_the_plain_recursion():
    """No cut anywhere: probabilities far below the smallest number of a float, in plain exact fractions."""
    fitted, chances = model()
    words = ["▁" + "thexhe" * 120, "▁" + "the" * 11, "▁th", "▁" + "x" * 400, "▁" + "the" * 12]
    for word, got in zip(words, log_likelihoods(words, fitted)):
        for language in range(2):
            forward = [Fraction(1)]
            for end in range(1, len(word) + 1):
                own = {size: chances.get(word[end - size:end]) for size in range(1, min(4, end) + 1)}
                forward.append(sum(forward[end - size] * Fraction(float(c[language])) for size, c in own.items() if c is not None)
                               + (forward[-1] * Fraction(float(fitted.floor[language])) if own[1] is None else 0))
            assert np.isclose(got[language], math.log(forward[-1].numerator) - math.log(forward[-1].denominator), rtol=1e-9)


def test_text_in_no_known_language_goes(spark):
    rng = np.random.default_rng(0)
    noise = " ".join("".join(rng.choice(list("qxzjkwvyphg"), 9)) for _ in range(40))  # made up for the test
    rows = [(i, "the cat sat on the mat and the dog sat on the cat", "en") for i in range(50)] + [(90, noise, None), (91, "語学 " * 30, None), (92, "The mat and the dog", None), (93, "the cat and the dog " + "QZXJKWVP" * 9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    fitted = learn(docs, [*"abcdefghijklmnopqrstuvwxyz▁", "▁the", "▁cat", "▁dog", "▁and", "at", "▁on", "▁sat", "▁mat"])
    assert {r.doc_id for r in with_known_language(docs.where("doc_id >= 90"), fitted).collect()} == {92, 93}


def test_odd_texts(spark):
    rows = [(1, "the cat sat on the mat", "en"), (2, "der hund und die katze", "de"), (3, None, "en"), (4, "", None), (5, "12 --", "de"),
            (6, "THE CAT", None), (7, "und die " * 30_000, None), (8, "x" * 5000, None), (None, "the mat", "en")]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")
    fitted = learn(docs, ["▁the", "▁cat", "▁die", "▁und", "a", "t", "d", "e"])
    assert fitted.languages == ("de", "en")
    got = {r.doc_id: (r.lang_pred, r.score) for r in predict(docs, fitted).collect()}
    assert {k: v[0] for k, v in got.items()} | {8: ""} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und", 6: "en", 7: "de", 8: "", None: "en"}
    assert all(0 <= score <= 1 for _, score in got.values())
    kept = with_known_language(docs, fitted)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 6, 7, None}
    nothing = docs.limit(0)
    assert predict(nothing, learn(nothing, PIECES)).count() == 0
    assert {r.lang_pred for r in predict(docs, learn(nothing, PIECES)).collect()} == {"und"}


def test_unlabelled_texts_with_letters_stay(spark):
    docs = spark.createDataFrame([(1, "the cat", None), (2, "12 --", None), (3, None, None), (4, "", None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in with_known_language(docs, learn(docs, PIECES)).collect()] == [1]


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    right, rows = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 250 and right > 0.97
