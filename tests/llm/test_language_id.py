"""Language identification: held-out accuracy, rejection and odd texts, on rows made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from polarity.llm import language_id
from polarity.llm.language_id import fit_language_model, gram_counts, identify_language

SYLLABLES = {"aa": "ka lo mi tu ren sa", "bb": "schu ver ung ein ch ö", "cc": "что при ла ны ост е"}


def _text(draw, language, words):
    parts = SYLLABLES[language].split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    draw = random.Random(1)
    rows = [(i, _text(draw, lang, draw.randint(20, 80)), lang, "x")
            for i, lang in enumerate(sorted(SYLLABLES) * 30)]
    rows += [(900, None, "aa", "x"), (901, "some text", None, "x"), (902, "123", "bb", "x"), rows[0]]
    return fit_language_model(spark.createDataFrame(
        rows, "doc_id long, text string, lang string, grams string"))


def _identify(spark, texts, model):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    return [row.found for row in
            rows.select("id", identify_language(F.col("text"), model).alias("found"))
            .orderBy("id").collect()]


def test_unseen_texts_are_told_apart(spark, model):
    draw = random.Random(2)
    wanted = sorted(SYLLABLES) * 40
    found = _identify(spark, [_text(draw, lang, 60).upper() for lang in wanted], model)
    assert [row.lang for row in found] == wanted
    assert all(0 < row.score <= 1 for row in found)
    assert sum(row.rejected for row in found) < 6


def test_foreign_and_odd_texts(spark, model):
    long = "kalomi tu " * 200_000
    found = _identify(spark, [None, "", " 12 !?", "qwxz qqwz zzxq", "ka", long, long], model)
    assert [row.lang for row in found[:3]] == ["und"] * 3
    assert [row.score for row in found[:3]] == [0.0] * 3
    assert found[3].lang in SYLLABLES and found[3].rejected
    assert found[4].lang == found[5].lang == "aa" and found[5] == found[6]


def test_nothing_to_learn_from(spark):
    empty = fit_language_model(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert _identify(spark, ["some text"], empty)[0].lang == "und"


def test_long_texts_are_counted_whole(monkeypatch):
    text = _text(random.Random(3), "bb", 500)
    whole = gram_counts(text)
    letters = len(text) + 2
    assert whole.sum() == letters + (letters - 1) + (letters - 2)
    monkeypatch.setattr(language_id, "PIECE", 7)
    assert np.array_equal(gram_counts(text), whole)
