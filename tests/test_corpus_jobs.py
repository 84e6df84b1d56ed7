"""Corpus jobs against the SQL of their expected results and their stated laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from polarity.plans import corpus_jobs as jobs
from tests.sql_check import assert_same, run_sql

SQL_CASES = [
    ("conform_corpus", jobs.conform_corpus, jobs.CONFORM_CORPUS_SQL, False),
    ("read_review_folders", jobs.read_review_folders, jobs.READ_REVIEW_FOLDERS_SQL, False),
    ("read_labelled_lines", jobs.read_labelled_lines, jobs.READ_LABELLED_LINES_SQL, False),
    ("preview", jobs.preview, jobs.PREVIEW_SQL, True),
    ("profile_corpus", jobs.profile_corpus, jobs.PROFILE_CORPUS_SQL, False),
    ("to_feature_table", jobs.to_feature_table, jobs.TO_FEATURE_TABLE_SQL, False),
    ("lookup_text", jobs.lookup_text, jobs.LOOKUP_TEXT_SQL, False),
    ("label_balance", jobs.label_balance, jobs.LABEL_BALANCE_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", SQL_CASES, ids=[o[0] for o in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, name, job, sql, ordered):
    data_dir = request.getfixturevalue(folder)
    n = assert_same(job(spark, data_dir), sql, data_dir, ordered=ordered)
    assert n > 0


def _split_counts(rows):
    counts = {}
    for source, label, split in rows:
        c = counts.setdefault((source, label), [0, 0])
        c[split == "test"] += 1
    return counts


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stratified_split_sizes(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    out = jobs.stratified_split(spark, data_dir)
    rows = [(r.source, r.label, r.split) for r in out.collect()]
    _, n_tweets = run_sql("SELECT count(*) FROM tweets", data_dir)
    _, n_lines = run_sql(f"SELECT count(*) FROM ({jobs.READ_LABELLED_LINES_SQL})", data_dir)
    assert len(rows) == n_tweets[0][0] + n_lines[0][0]
    for (source, _label), (train, test) in _split_counts(rows).items():
        n = train + test
        p = 20 if source == "tweets" else 10
        assert test == (n * p + 50) // 100


def test_stratified_split_ignores_partitioning(spark, sf001):
    a = jobs.stratified_split(spark, sf001)
    key = ["source", "ref", "label", "split"]
    base = sorted(tuple(r) for r in a.select(*key).collect())
    from polarity.operators import corpus as ops
    from polarity.session import read_table
    rows = ops.tweet_rows(read_table(spark, sf001, "tweets")).unionByName(
        ops.sentence_rows(read_table(spark, sf001, "sentence_lines")))
    shuffled = rows.repartition(13, F.rand(7)).orderBy(F.rand(3))
    b = ops.stratified_split(shuffled).select(*key)
    assert sorted(tuple(r) for r in b.collect()) == base
    other_seed = ops.stratified_split(rows, seed=7).select(*key)
    assert sorted(tuple(r) for r in other_seed.collect()) != base


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_shuffle_and_index_is_a_permutation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = jobs.shuffle_and_index(spark, data_dir).collect()
    by_split = {}
    for r in rows:
        by_split.setdefault(r.split, []).append((r.position, r.row_index))
    _, counts = run_sql("SELECT split, count(*) FROM corpus_rows GROUP BY split", data_dir)
    for split, n in counts:
        got = by_split[split]
        assert sorted(p for p, _ in got) == list(range(n))
    again = {(r.split, r.row_index): r.position for r in jobs.shuffle_and_index(spark, data_dir).collect()}
    assert again == {(r.split, r.row_index): r.position for r in rows}
    order = [ri for _, ri in sorted(by_split["train"])]
    assert order != sorted(order, key=int)


def test_invalid_labels_are_quarantined_and_counted(spark):
    from polarity.operators.corpus import validate_labels
    from polarity.session import work_dir

    # Made-up corpus rows with valid, padded, decimal and invalid labels.
    rows = [("train", "0", "a", "1"), ("train", "1", "b", " 0"), ("train", "2", "c", "1.0"),
            ("train", "3", "d", "positive"), ("test", "0", "e", None), ("test", "1", "f", "7")]
    df = spark.createDataFrame(rows, "split string, row_index string, text string, "
                                     "sentiment string")
    checked = validate_labels(df)
    assert sorted((r.row_index, r.label) for r in checked.valid.where("split = 'train'")
                  .collect()) == [("0", 1.0), ("1", 0.0), ("2", 1.0)]
    assert checked.report_excluded() == {"train": 1, "test": 2}
    path = checked.quarantine(work_dir(spark, "quarantine-test"))
    kept = sorted((r.split, r.row_index, r.sentiment) for r in spark.read.parquet(path).collect())
    assert kept == [("test", "0", None), ("test", "1", "7"), ("train", "3", "positive")]
