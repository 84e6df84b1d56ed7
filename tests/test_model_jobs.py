"""Model jobs: laws of training, persistence, scoring and embeddings."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml.feature import Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from polarity.operators import features as feats
from polarity.operators.models import ModelStore, UnknownModel, score_with_models
from polarity.operators.training import labelled_rows, train_and_save
from polarity.plans import model_jobs as jobs
from polarity.session import path_exists, read_table, work_dir


def test_saved_models_score_like_before_saving(spark, sf001):
    corpus = read_table(spark, sf001, "corpus_rows")
    store = ModelStore(work_dir(spark, "test-store"))
    fitted = train_and_save(corpus, store, ["logreg", "randforest", "svc"])
    test = labelled_rows(corpus, "test")
    before = {(r.model, r.row_index): r.prediction
              for r in score_with_models(test, fitted, ["row_index"]).collect()}
    loaded = store.load(["svc", "logreg"])
    after = {(r.model, r.row_index): r.prediction
             for r in score_with_models(test, loaded, ["row_index"]).collect()}
    assert after == {k: v for k, v in before.items() if k[0] in ("svc", "logreg")}
    with pytest.raises(UnknownModel):
        store.load(["naivebayes"])
    with pytest.raises(Exception):
        store.save("logreg", fitted["logreg"])
    store.save("logreg", fitted["logreg"], overwrite=True)


def test_predict_laws(spark, sf001, store):
    for name in ("logreg", "randforest", "svc"):
        for r in jobs.predict(spark, sf001, store, name).collect():
            assert len(r.raw) == 2
            if name == "svc":
                assert r.probability is None
                assert r.raw[0] == pytest.approx(-r.raw[1])
                assert r.prediction == (1.0 if r.raw[1] > 0.6 else 0.0)
            else:
                assert sum(r.probability) == pytest.approx(1.0)
                assert r.prediction == (1.0 if r.probability[1] > r.probability[0] else 0.0)


def test_score_batch_agrees_with_evaluation(spark, sf001, store):
    scores = jobs.score_batch(spark, sf001, store)
    counts = {r.model: r for r in jobs.evaluate_saved_models(spark, sf001, store).collect()}
    corpus = read_table(spark, sf001, "corpus_rows")
    valid = labelled_rows(corpus, "test").select("row_index", "label")
    joined = scores.join(valid, "row_index")
    for m, r in counts.items():
        part = joined.where(F.col("model") == m)
        assert part.where("prediction = 1 AND label = 1").count() == r.tp
        assert part.where("prediction = 1 AND label = 0").count() == r.fp
    n_test = corpus.where("split = 'test'").count()
    assert scores.count() == 3 * n_test


def test_load_or_fit_rejects_other_settings(spark, sf001):
    path = work_dir(spark, "vectors")
    first = sorted(map(tuple, jobs.load_or_fit_word_vectors(spark, sf001, path).collect()))
    again = sorted(map(tuple, jobs.load_or_fit_word_vectors(spark, sf001, path).collect()))
    assert first == again
    with pytest.raises(feats.WordVectorMismatch):
        jobs.load_or_fit_word_vectors(spark, sf001, path, vector_size=20)


def test_join_embedding_equals_model_transform(spark, sf001, store):
    joined = {(r.split, r.row_index): r.features
              for r in jobs.embed_documents(spark, sf001, store).collect()}
    model = Word2VecModel.load(store.vectors_path).setInputCol("terms").setOutputCol("v")
    docs = feats.prepare_terms(read_table(spark, sf001, "corpus_rows"))
    direct = model.transform(docs).select("split", "row_index", vector_to_array("v").alias("v"))
    n = 0
    for r in direct.collect():
        assert joined[(r.split, r.row_index)] == pytest.approx(r.v, abs=1e-9)
        n += 1
    assert n == len(joined)


def test_averaging_rule(spark):
    vectors = spark.createDataFrame([("w", [2.0, 4.0])], "word string, vector array<double>")
    docs = spark.createDataFrame([(1, ["w"]), (2, ["w", "x"]), (3, ["x"]), (4, [])],
                                 "id int, terms array<string>")
    got = {r.id: r.features for r in feats.embed_documents(docs, vectors, ["id"]).collect()}
    assert got == {1: [2.0, 4.0], 2: [1.0, 2.0], 3: [0.0, 0.0], 4: [0.0, 0.0]}


def test_copied_rows_embed_like_single_rows(spark):
    vectors = spark.createDataFrame([("w", [2.0, 4.0])], "word string, vector array<double>")
    docs = spark.createDataFrame([(1, ["w", "x"]), (1, ["w", "x"]), (2, ["w"])],
                                 "id int, terms array<string>")
    got = sorted((r.id, tuple(r.features))
                 for r in feats.embed_documents(docs, vectors, ["id"]).collect())
    assert got == [(1, (1.0, 2.0)), (1, (1.0, 2.0)), (2, (2.0, 4.0))]


def test_rows_with_one_key_embed_by_their_own_terms(spark):
    vectors = spark.createDataFrame([("w", [2.0, 4.0])], "word string, vector array<double>")
    docs = spark.createDataFrame([(None, ["w"]), (None, ["x"]), (3, None)],
                                 "id int, terms array<string>")
    got = sorted(tuple(r.features) for r in feats.embed_documents(docs, vectors, ["id"]).collect())
    assert got == [(0.0, 0.0), (0.0, 0.0), (2.0, 4.0)]


def test_word_vectors_do_not_depend_on_the_layout(spark, sf001):
    terms = feats.prepare_terms(labelled_rows(read_table(spark, sf001, "corpus_rows"), "train"))
    one, other = ({r.word: r.vector for r in feats.word_vector_table(
        feats.fit_word_vectors(terms.repartition(n))).collect()} for n in (3, 7))
    assert one == other


def test_word_vectors_of_a_large_corpus_train_in_many_tasks(spark, monkeypatch):
    terms = spark.createDataFrame([(["fine", "film", f"w{i % 3}"],) for i in range(200)],
                                  "terms array<string>")
    assert feats.fit_word_vectors(terms).getNumPartitions() == 1
    monkeypatch.setattr(feats, "TERMS_PER_VECTOR_PARTITION", 250)
    spread = feats.fit_word_vectors(terms)
    assert spread.getNumPartitions() == 3
    assert {r.word for r in spread.getVectors().collect()} == {"fine", "film", "w0", "w1", "w2"}


def test_features_for_scoring_and_training(spark, sf001, store):
    direct = {r.row_index: r.features for r in jobs.embed_documents(spark, sf001, store)
              .where("split = 'test'").collect()}
    rows = jobs.featurize_scoring(spark, sf001, store).collect()
    assert {r.row_index for r in rows} == set(direct)
    for r in rows:
        assert r.features == pytest.approx(direct[r.row_index], abs=1e-9)
        assert r.label in (0.0, 1.0, None)
    train = jobs.featurize_training(spark, sf001, store.vectors_path)
    valid = labelled_rows(read_table(spark, sf001, "corpus_rows"), "train")
    assert train.count() == valid.count() and train.where("size(features) != 25").isEmpty()


def test_scoring_without_saved_models_fails_and_writes_nothing(spark, sf001):
    absent = ModelStore(work_dir(spark, "absent"))
    for job in (jobs.featurize_scoring, jobs.embed_documents, jobs.predict, jobs.score_batch,
                jobs.evaluate_saved_models, jobs.approx_area_under_roc):
        with pytest.raises(AnalysisException):
            job(spark, sf001, absent)
    assert not path_exists(spark, absent.root)
