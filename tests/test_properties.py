"""Property tests over generated text, each example checked in one Spark job."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from polarity.functions import text

WORDY = st.text(alphabet=st.sampled_from(list("aaabbB1_ !é\n\t<>@#http:/")), max_size=40)
ANY_TEXT = st.text(max_size=30).filter(lambda s: "\x00" not in s)
RUN = re.compile(r"([A-Za-z0-9_])\1{2,}")

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(WORDY, min_size=1, max_size=20))
def test_squeeze_is_idempotent_and_leaves_short_runs(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, t string")
    once = df.select("id", text.squeeze_repeats("t").alias("a"))
    twice = once.select("id", "a", text.squeeze_repeats("a").alias("b"))
    for r in twice.collect():
        assert r.a == r.b
        assert RUN.search(r.a) is None


@SETTINGS
@given(st.lists(st.one_of(st.none(), WORDY), min_size=1, max_size=20))
def test_terms_are_never_null_and_lower_case(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, t string")
    for r in df.select(text.terms("t").alias("x")).collect():
        assert r.x is not None
        assert all(t == t.lower() and re.fullmatch(r"[a-z0-9_]+", t) for t in r.x)
