"""Text jobs against the SQL of their expected results and the documented cases."""

from __future__ import annotations

import pytest

from polarity.functions import text


CASES = [
    ("@sam loved it #win http://x.co/a?b=1 sooooo GOOD", ["loved", "soo", "good"]),
    ("mail bob@example.com", ["mail", "bob", "com"]),
    ("HTTP://A.B httpd http", ["http", "b", "http"]),
    ("http://a.b/#frag/rest", ["rest"]),
    ("good<br /><br />bad<br />end", ["good", "end"]),
    ("I <3 u > all", []),
    ("1000 www zzz!!!", ["100", "ww", "zz"]),
    ("AAaa", ["aaaa"]),
    ("aaa aaaa", ["aa", "aa"]),
    ("not cool, no way, against it", ["not", "cool", "no", "way", "against"]),
    ("I don't like it", ["like"]),
    ("didn't work", ["didn", "work"]),
    ("café naïve", ["caf", "na", "ve"]),
    ("", []),
    (None, []),
]


def test_documented_term_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "id int, text string")
    got = {r.id: r.t for r in df.select("id", text.terms("text").alias("t")).collect()}
    for i, (_, expected) in enumerate(CASES):
        assert got[i] == expected, CASES[i]


def test_single_steps(spark):
    df = spark.createDataFrame([("mail bob@example.com", "HTTP://A.B httpd http",
                                 "good<br /><br />bad<br />end", "sooooo GOOOD aaa aaaa !!!!")],
                               "a string, b string, c string, d string")
    r = df.select(text.strip_mentions_hashtags("a"), text.strip_links("b"),
                  text.strip_markup("c"), text.squeeze_repeats("d")).collect()[0]
    assert tuple(r) == ("mail bob .com", "HTTP://A.B   http", "good end", "soo GOOD aa aa !!!!")


def test_stop_word_list_is_sparks(spark):
    from pyspark.ml.feature import StopWordsRemover

    assert text.SPARK_ENGLISH_STOP_WORDS.split() == StopWordsRemover.loadDefaultStopWords("english")
    assert {"against", "no", "not"}.isdisjoint(text.stop_words())
    assert len(text.stop_words()) == 178
