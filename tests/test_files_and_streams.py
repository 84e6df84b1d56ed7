"""CSV round trips, log compaction and stream scoring against batch scoring."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from polarity.operators.models import MODEL_NAMES, score_with_models
from polarity.operators.training import labelled_rows
from polarity.plans import model_jobs, stream_jobs
from polarity.session import read_table, work_dir
from polarity.sources.prediction_log import (
    compact_prediction_log,
    read_prediction_log,
    write_prediction_log,
)
from polarity.streaming import scoring
from polarity.streaming.lines import read_line_stream
from polarity.streaming.scoring import LogPaths, run_stream_for, score_lines, start_scoring

# Rows made up for the test: quotes, commas, line breaks, blanks and empties.
ODD_CORPUS = [
    ("train", "0", 'he said "no", twice', "0"),
    ("train", "1", "a\nb", "1"),
    ("train", "2", "  padded  ", " 1"),
    ("test", "0", "", "1.0"),
    ("test", "1", None, None),
    ("test", "2", "cr\r\ninside", "positive"),
]


def test_log_round_trip_and_compaction(spark, sf001):
    log = read_table(spark, sf001, "prediction_log")
    odd = spark.createDataFrame(
        # Made-up log rows: empty text, null text, quotes and commas, blanks.
        [("svc", "2026-03-02 00:00:01.123456", "", 1.0),
         ("svc", "2026-03-02 00:00:01.123456", None, 0.0),
         ("svc", "2026-03-02 00:00:02", ' "q", , ', 1.0)],
        "model string, scored_at string, original_text string, prediction double") \
        .withColumn("scored_at", F.to_timestamp("scored_at"))
    source = log.unionByName(odd)
    root = work_dir(spark, "log-test")
    write_prediction_log(source.repartition(7), f"{root}/log")
    back = read_prediction_log(spark, f"{root}/log").drop("hand_label")
    truncated = source.withColumn("scored_at", F.date_trunc("millisecond", "scored_at"))
    assert _bag(back) == _bag(truncated)
    compacted = compact_prediction_log(spark, f"{root}/log", f"{root}/one", ["svc", "logreg"])
    assert _bag(compacted) == _bag(truncated.where(F.col("model").isin("svc", "logreg")))
    for model in ("svc", "logreg"):
        files = glob.glob(f"{root.removeprefix('file:')}/one/model={model}/*.csv")
        assert len(files) == 1
    with pytest.raises(Exception):
        compact_prediction_log(spark, f"{root}/log", f"{root}/one", ["svc"])
    assert compact_prediction_log(spark, f"{root}/absent", f"{root}/none", ["svc"]).count() == 0


def _bag(df):
    from collections import Counter
    return Counter(tuple(r) for r in df.collect())


def _write_lines(spark, lines, folder):
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1) \
        .write.mode("append").option("lineSep", "\n").text(folder)


def test_stream_equals_batch_and_restart_adds_nothing(spark, sf001, store):
    models = store.load(MODEL_NAMES)
    lines = [r.line for r in read_table(spark, sf001, "stream_lines").orderBy("msg_seq").collect()]
    lines = lines[:600] + ["", "   ", "  padded  "]
    root = work_dir(spark, "stream-test")
    paths = LogPaths(f"{root}/stream")
    chunks = [lines[:200], lines[200:450], lines[450:]]
    for chunk in chunks:
        _write_lines(spark, chunk, f"{root}/in")
        q = start_scoring(read_line_stream(spark, folder=f"{root}/in"), models, paths,
                          available_now=True)
        q.awaitTermination()
        assert q.exception() is None
    streamed = read_prediction_log(spark, paths.log).drop("hand_label")
    assert streamed.count() == len(lines) * len(MODEL_NAMES)
    per_batch = streamed.groupBy("scored_at").agg(F.countDistinct("model").alias("m")).collect()
    assert all(r.m == len(MODEL_NAMES) for r in per_batch)
    texts = spark.createDataFrame([(x,) for x in lines], "text string")
    batch = score_with_models(texts.withColumn("original_text", F.col("text")), models,
                              ["original_text"])
    a = Counter((r.model, r.original_text, r.prediction) for r in streamed.collect())
    b = Counter((r.model, r.original_text.strip() or None, r.prediction) for r in batch.collect())
    assert a == b
    # A restart with no new input writes nothing.
    q = start_scoring(read_line_stream(spark, folder=f"{root}/in"), models, paths,
                      available_now=True)
    q.awaitTermination()
    assert read_prediction_log(spark, paths.log).count() == len(lines) * len(MODEL_NAMES)


def test_micro_batch_counts(spark, sf001):
    counts = {r.batch_start: r.n_lines for r in stream_jobs.micro_batch(spark, sf001).collect()}
    table = read_table(spark, sf001, "stream_lines")
    expected = {r.b: r.n for r in table.groupBy(
        F.date_trunc("minute", "received_at").alias("b")).agg(F.count("*").alias("n")).collect()}
    assert counts == expected


def test_unknown_model_names_are_rejected(spark, sf001, store):
    from polarity.operators.models import UnknownModel

    with pytest.raises(UnknownModel):
        model_jobs.score_batch(spark, sf001, store, ["logreg", "bayes"])
    with pytest.raises(UnknownModel):
        model_jobs.score_batch(spark, sf001, store, [])


def test_valid_rows_exclude_bad_labels(spark, odd):
    rows = labelled_rows(read_table(spark, odd, "corpus_rows"), None)
    assert rows.where(~F.col("label").isin(0.0, 1.0)).count() == 0
    assert os.environ["TEST_DATA_DIR"]


def test_socket_source_is_configured_without_connecting(spark):
    # Building the streaming table opens no connection; only starting a query would.
    lines = read_line_stream(spark, host="localhost", port=9)
    assert lines.isStreaming
    assert lines.columns == ["text"]
    with pytest.raises(ValueError):
        read_line_stream(spark)
    with pytest.raises(ValueError):
        read_line_stream(spark, folder="/x", host="h", port=1)


def test_interval_counts_of_an_idle_stream_are_empty(spark):
    from polarity.streaming.batches import interval_counts

    assert interval_counts(spark, work_dir(spark, "idle") + "/partials").count() == 0


def test_logged_messages_are_trimmed(spark, store):
    lines = ["  a good one \t", "", " \t ", "\x00x\x1f", "in  side", "\u00a0kept\u00a0"]
    scored = score_lines(spark.createDataFrame([(x,) for x in lines], "text string"),
                         store.load(["logreg"]))
    assert Counter(r.original_text for r in scored.collect()) == Counter(
        ["a good one", None, None, "x", "in  side", "\u00a0kept\u00a0"])


def test_timed_stream(spark, store, tmp_path):
    folder = tmp_path / "lines"
    folder.mkdir()
    (folder / "first.txt").write_text("a fine film\n\nnot my film\n")
    log = run_stream_for(spark, read_line_stream(spark, folder=str(folder)), store.load(["logreg", "svc"]),
                         LogPaths(str(tmp_path / "run")), duration_seconds=8, trigger_seconds=1)
    assert not spark.streams.active
    texts = ["a fine film", None, "not my film"]
    assert Counter((r.model, r.original_text) for r in log.collect()) == Counter(
        (model, text) for model in ("logreg", "svc") for text in texts)


def test_a_large_compacted_log_takes_several_files(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(scoring, "ROWS_PER_FILE", 20)
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines/first.txt").write_text("".join(f"line {i}\n" for i in range(200)))
    log = run_stream_for(spark, read_line_stream(spark, folder=str(tmp_path / "lines")),
                         store.load(["svc"]), LogPaths(str(tmp_path / "run")), None, available_now=True)
    assert sorted(r.original_text for r in log.collect()) == sorted(f"line {i}" for i in range(200))
    assert len(list(tmp_path.glob("run/compacted-*/model=svc/*.csv"))) > 1
