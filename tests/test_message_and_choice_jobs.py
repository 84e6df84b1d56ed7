"""Jobs over messages and over the choice of train rows, against reference SQL and small rows."""

from __future__ import annotations

import pytest

from polarity.operators.models import UnknownModel, score_with_models
from polarity.plans import message_jobs
from polarity.session import read_table

NAMES = ["logreg"]  # the quickest to fit
BLANKS = "".join(map(chr, range(33)))


def test_completed_log(spark, sf0001, store, tmp_path):
    names = ["svc", "logreg"]
    out = str(tmp_path / "log")
    rows = message_jobs.backfill_prediction_log(spark, sf0001, store, names, out).collect()
    lines = {r.msg_seq: r.line.strip(BLANKS) or None
             for r in read_table(spark, sf0001, "stream_lines").collect()}
    log: dict[tuple, list] = {}
    for r in read_table(spark, sf0001, "prediction_log").collect():
        log.setdefault((r.model, r.original_text), []).append((r.scored_at, r.prediction))
    assert sorted((r.msg_seq, r.model) for r in rows) == sorted((m, n) for m in lines for n in names)
    given = {}
    for r in rows:
        assert r.original_text == lines[r.msg_seq]
        key = (r.model, r.original_text)
        assert r.backfilled == (key not in log)
        assert r.prediction == (max(log[key])[1] if key in log else given.setdefault(key, r.prediction))
    new = [r for r in rows if r.backfilled]
    texts = spark.createDataFrame([(r.original_text, r.original_text) for r in new],
                                  "text string, original_text string").distinct()
    wanted = {(r.model, r.original_text): r.prediction
              for r in score_with_models(texts, store.load(names), ["original_text"]).collect()}
    assert new and all(r.prediction == wanted[r.model, r.original_text] for r in new)
    with pytest.raises(UnknownModel):
        message_jobs.backfill_prediction_log(spark, sf0001, store, ["bayes"], str(tmp_path / "x"))
    assert not (tmp_path / "x").exists()
