"""Tables stored as folders, timed streams, unlabelled models and stores that exist already."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from polarity.operators.models import ModelStore
from polarity.operators.training import train_and_save
from polarity.plans import stream_jobs
from polarity.session import read_table, work_dir
from polarity.sources.prediction_log import read_prediction_log
from polarity.streaming.lines import read_table_stream
from polarity.streaming.scoring import stop_after_batch, write_log_stream


@pytest.fixture(scope="module")
def folder_tables(spark, sf0001):
    root = work_dir(spark, "folder-tables")
    for name in ("stream_lines", "prediction_log"):
        read_table(spark, sf0001, name).repartition(5).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [stream_jobs.micro_batch, stream_jobs.write_prediction_log])
def test_streams_read_folder_tables(spark, sf0001, folder_tables, job):
    one_file, folder = job(spark, sf0001), job(spark, folder_tables)
    assert one_file.count() > 0
    assert one_file.exceptAll(folder).isEmpty() and folder.exceptAll(one_file).isEmpty()


def test_stopping_waits_for_the_running_batch(spark, folder_tables):
    root = work_dir(spark, "stopped-stream")
    rows = read_table(spark, folder_tables, "prediction_log").count()
    for _ in range(2):  # the second run starts from the checkpoint and adds nothing
        stream = read_table_stream(spark, folder_tables, "prediction_log",
                                   stream_jobs.PREDICTION_LOG_SCHEMA)
        stop_after_batch(write_log_stream(stream, f"{root}/log", f"{root}/checkpoint"))
        assert read_prediction_log(spark, f"{root}/log").count() == rows


def test_overwriting_a_store_renews_the_vectors(spark):
    def corpus(word):
        rows = [("train", str(i), f"{word} {'good' if i % 2 else 'bad'}", str(i % 2))
                for i in range(40)]
        return spark.createDataFrame(
            rows, "split string, row_index string, text string, sentiment string")

    store = ModelStore(work_dir(spark, "renewed"))
    train_and_save(corpus("first"), store, ["logreg"])
    with pytest.raises(FileExistsError):
        train_and_save(corpus("second"), store, ["logreg"])
    train_and_save(corpus("second"), store, ["logreg"], overwrite=True)
    words = store.load(["logreg"])["logreg"].stages[-2].getVectors()
    assert words.where(F.col("word").isin("first", "second")).first().word == "second"
