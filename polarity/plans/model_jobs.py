"""Word-vector, training, persistence and scoring jobs over the corpus.

Jobs that train (``train_*``, ``train_and_compare``, ``persist_models``,
``fit_word_vectors``) write to a fresh folder.  Jobs that only use saved models take the
``ModelStore`` that holds them; they fit and write nothing, and fail without it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.operators import metrics
from polarity.operators.corpus import validate_labels
from polarity.operators.features import (
    MIN_COUNT,
    VECTOR_SIZE,
    embed_documents as embed_join,
    load_or_fit_word_vectors as load_or_fit,
    prepare_terms,
    text_stages,
    word_vector_table,
)
from polarity.operators.models import MODEL_NAMES, ModelStore, check_names, score_with_models
from polarity.operators.training import (
    fit_feature_model,
    labelled_rows,
    train_and_save,
    train_classifiers,
)
from polarity.session import DEFAULT_SEED, cut_lineage, read_table, spread_rows, work_dir


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_rows")


def _vectors_table(model) -> DataFrame:
    return word_vector_table(model).select("word", "vector")


def fit_word_vectors(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit 25-dimensional skip-gram vectors on the valid train rows; save and list them."""
    train = labelled_rows(_corpus(spark, data_dir), "train")
    features, _ = fit_feature_model(train, work_dir(spark, "word-vectors"), seed)
    return _vectors_table(features.stages[-1])


def load_or_fit_word_vectors(spark: SparkSession, data_dir: str, path: str | None = None,
                             vector_size: int = VECTOR_SIZE, min_count: int = MIN_COUNT,
                             seed: int = DEFAULT_SEED) -> DataFrame:
    """Reuse the vectors saved at ``path``, or fit them and save them there (default: a new folder)."""
    path = path or work_dir(spark, "word-vectors")
    train = prepare_terms(labelled_rows(_corpus(spark, data_dir), "train"))
    model, _ = load_or_fit(path, train.select("terms"), vector_size, min_count, seed)
    return _vectors_table(model)


def embed_documents(spark: SparkSession, data_dir: str, store: ModelStore) -> DataFrame:
    """Every corpus row's average word vector, computed as a join with the saved vectors."""
    vectors = _vectors_table(Word2VecModel.load(store.vectors_path))
    docs = prepare_terms(spread_rows(_corpus(spark, data_dir))).select(
        "split", "row_index", "terms")
    return embed_join(docs, vectors, ["split", "row_index"])


def featurize_training(spark: SparkSession, data_dir: str, path: str | None = None,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Valid train rows as (row_index, features, label).

    Uses the word vectors saved at ``path``, or fits them and saves them there.  Rows with an invalid label are counted per split and left out.
    """
    validate_labels(_corpus(spark, data_dir)).report_excluded("corpus_rows")
    train = labelled_rows(_corpus(spark, data_dir), "train")
    features, _ = fit_feature_model(train, path, seed)
    return features.transform(train).select(
        "row_index", vector_to_array("features").alias("features"), "label")


def featurize_scoring(spark: SparkSession, data_dir: str, store: ModelStore) -> DataFrame:
    """Test rows with their original text and features from the saved vectors."""
    vectors = Word2VecModel.load(store.vectors_path).setInputCol("terms").setOutputCol("features")
    features = PipelineModel(stages=text_stages() + [vectors])
    test = labelled_rows(_corpus(spark, data_dir), "test", valid_only=False)
    return features.transform(test).select(
        "row_index", "text", vector_to_array("features").alias("features"), "label")


def _train_one(spark: SparkSession, data_dir: str, name: str, seed: int) -> DataFrame:
    corpus = _corpus(spark, data_dir)
    store = ModelStore(work_dir(spark, f"train-{name}"))
    train = labelled_rows(corpus, "train")
    features, _ = fit_feature_model(train, store.vectors_path, seed)
    model = train_classifiers(train, features, [name], seed)[name]
    store.save(name, model)
    test = labelled_rows(corpus, "test")
    scored = score_with_models(test, store.load([name]), ["row_index", "label"])
    return scored.select("row_index", "label", "score", "prediction")


def train_logistic_regression(spark: SparkSession, data_dir: str,
                              seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit and save a logistic regression; score the valid test rows with the saved model."""
    return _train_one(spark, data_dir, "logreg", seed)


def train_random_forest(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit and save a random forest; score the valid test rows with the saved model."""
    return _train_one(spark, data_dir, "randforest", seed)


def train_linear_svc(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit and save a linear SVC; score the valid test rows with the saved model."""
    return _train_one(spark, data_dir, "svc", seed)


def test_counts(corpus: DataFrame, models: dict[str, PipelineModel]) -> DataFrame:
    """tp, fp, fn, tn and F1 of each model on the valid test rows of a corpus."""
    return _counts_with_f1(score_with_models(labelled_rows(corpus, "test"), models,
                                             ["row_index", "label"]))


def _counts_with_f1(scored: DataFrame) -> DataFrame:
    counts = metrics.confusion_counts(scored, ["model"])
    return metrics.with_f1(counts).select("model", "tp", "fp", "fn", "tn", "f1")


def train_and_compare(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train all three classifiers on the valid train rows and compare their test F1."""
    corpus = _corpus(spark, data_dir)
    store = ModelStore(work_dir(spark, "compare"))
    train_and_save(corpus, store, MODEL_NAMES, seed)
    return test_counts(corpus, store.load(MODEL_NAMES))


def persist_models(spark: SparkSession, data_dir: str, names=MODEL_NAMES,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    """Save vectors and all classifiers, reload the named ones and score the valid test rows."""
    names = check_names(names)
    corpus = _corpus(spark, data_dir)
    store = ModelStore(work_dir(spark, "persist"))
    train_and_save(corpus, store, MODEL_NAMES, seed)
    scored = score_with_models(labelled_rows(corpus, "test"), store.load(names),
                               ["row_index"])
    return scored.select("model", "row_index", "prediction")


def predict(spark: SparkSession, data_dir: str, store: ModelStore,
            model: str = "logreg") -> DataFrame:
    """Raw scores, probabilities and predictions of one saved model on the test rows."""
    models = store.load([model])
    test = labelled_rows(_corpus(spark, data_dir), "test", valid_only=False)
    scored = score_with_models(test, models, ["row_index"], with_vectors=True)
    return scored.select("row_index", "raw", "probability", "prediction")


def score_batch(spark: SparkSession, data_dir: str, store: ModelStore,
                names=MODEL_NAMES) -> DataFrame:
    """Score every test row with every chosen saved model in one pass."""
    models = store.load(names)
    test = labelled_rows(_corpus(spark, data_dir), "test", valid_only=False)
    return score_with_models(test, models, ["row_index"]).select(
        "model", "row_index", "score", "prediction")


def evaluate_saved_models(spark: SparkSession, data_dir: str, store: ModelStore,
                          names=MODEL_NAMES) -> DataFrame:
    """Test F1 of the saved models, without fitting anything."""
    return test_counts(_corpus(spark, data_dir), store.load(names))


def approx_area_under_roc(spark: SparkSession, data_dir: str, store: ModelStore,
                          names=MODEL_NAMES) -> DataFrame:
    """Binned area under ROC of each saved model's class-1 scores on the valid test rows."""
    scored = score_with_models(labelled_rows(_corpus(spark, data_dir), "test"), store.load(names),
                               ["label"])
    # The bounds of the bins, their counts and the list of models all read the scores.
    scored = cut_lineage(scored.select("model", "score", "label"))
    return metrics.approx_area_under_roc(scored, ["model"], "score")
