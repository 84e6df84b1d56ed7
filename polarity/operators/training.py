"""Fitting the feature stages and the classifiers on a labelled table.

The feature model (text stages plus word vectors) is fitted once and shared by
all classifiers; each classifier is returned as a complete ``PipelineModel`` so
it can be saved and reloaded as one unit.  Intermediate tables that the fits
scan repeatedly are persisted for the duration of the fits.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.errors import IllegalArgumentException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.functions.labels import label_value
from polarity.operators.corpus import validate_labels
from polarity.operators.features import (
    MIN_COUNT,
    VECTOR_SIZE,
    fit_word_vectors,
    load_or_fit_word_vectors,
    prepare_terms,
    text_stages,
    zero_features,
)
from polarity.operators.models import ModelStore, check_names, classifier
from polarity.session import DEFAULT_SEED, path_exists, spread_rows


def labelled_rows(corpus: DataFrame, split: str | None, valid_only: bool = True) -> DataFrame:
    """Rows of one corpus split as (row_index, text, label double).

    With ``valid_only`` rows whose label is not 0 or 1 are left out; otherwise
    they are kept with a null label.
    """
    rows = spread_rows(corpus).withColumn("label", label_value("sentiment"))
    if valid_only:
        rows = rows.where("label IS NOT NULL")
    if split is not None:
        rows = rows.where(F.col("split") == split)
    return rows.select("row_index", "text", "label")


def fit_feature_model(train: DataFrame, vectors_path: str | None = None,
                      seed: int = DEFAULT_SEED, vector_size: int = VECTOR_SIZE,
                      min_count: int = MIN_COUNT,
                      num_partitions: int | None = None,
                      overwrite: bool = False) -> tuple[PipelineModel, bool]:
    """Text stages plus word vectors fitted on ``train`` (or loaded from ``vectors_path``).

    Returns the feature model and whether the vectors were fitted now; fitted
    vectors are saved at ``vectors_path`` when one is given.  If no term is frequent enough
    for a vector, every document gets the same zero features and nothing is saved.
    """
    prepared = prepare_terms(train).select("terms").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if vectors_path:
            w2v, fitted = load_or_fit_word_vectors(vectors_path, prepared, vector_size,
                                                   min_count, seed, num_partitions,
                                                   overwrite=overwrite)
        else:
            w2v, fitted = fit_word_vectors(prepared, vector_size, min_count, seed,
                                           num_partitions), True
    except IllegalArgumentException as exc:
        if "vocabulary size" not in str(exc):
            raise
        return PipelineModel(stages=text_stages() + zero_features()), True
    finally:
        prepared.unpersist()
    w2v.setInputCol("terms").setOutputCol("features")
    return PipelineModel(stages=text_stages() + [w2v]), fitted


# Rows per partition of a cached table that iterative fits scan many times:
# each iteration is a job, so small tables do best in few partitions.
ROWS_PER_FIT_PARTITION = 50_000


def fit_ready(df: DataFrame, key_col: str = "row_index") -> DataFrame:
    """Cache ``df`` for fits, about ``ROWS_PER_FIT_PARTITION`` rows a partition.

    The layout follows from the keys and the number of rows alone, so a seed gives
    the same models on clusters of any size.  The caller unpersists the result.
    """
    counted = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        partitions = max(1, -(-counted.count() // ROWS_PER_FIT_PARTITION))
        ready = (counted.repartition(partitions, F.xxhash64(key_col)).sortWithinPartitions(key_col)
                 .persist(StorageLevel.MEMORY_AND_DISK))
        ready.count()
        return ready
    finally:
        counted.unpersist()


# Partitions of that table which one task of a linear fit takes: an iteration is a job with
# little work for each row, so it is over soonest in few tasks.
PARTITIONS_PER_LINEAR_TASK = 10


def few_tasks(feats: DataFrame, partitions: int) -> DataFrame:
    """``feats``, which has so many ``partitions``, in the fewer ones that suit a linear fit."""
    return feats.coalesce(max(1, -(-partitions // PARTITIONS_PER_LINEAR_TASK)))


def train_classifiers(train: DataFrame, feature_model: PipelineModel, names,
                      seed: int = DEFAULT_SEED) -> dict[str, PipelineModel]:
    """Fit each named classifier on the shared features of ``train``.

    The fits are independent distributed jobs over the same cached table, so
    they run concurrently.
    """
    names = check_names(names)
    feats = fit_ready(feature_model.transform(train).select("row_index", "features", "label"))
    few = few_tasks(feats, feats.rdd.getNumPartitions())
    try:
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            fitted = pool.map(lambda name: classifier(name, seed).fit(
                feats if name == "randforest" else few), names)
            return {name: PipelineModel(stages=[*feature_model.stages, model])
                    for name, model in zip(names, fitted, strict=True)}
    finally:
        feats.unpersist()


def train_and_save(corpus: DataFrame, store: ModelStore, names, seed: int = DEFAULT_SEED,
                   overwrite: bool = False, vector_partitions: int | None = None,
                   more_texts: DataFrame | None = None) -> dict[str, PipelineModel]:
    """Fit vectors and classifiers on the valid train rows and save them all.

    The word vectors also learn from the column ``text`` of ``more_texts``, if given.

    Rows whose label is not 0 or 1 are counted per split and left out.  Without
    ``overwrite`` a classifier that is already saved fails the run before any fit; with it
    the word vectors are fitted anew together with the classifiers.
    """
    if not overwrite:
        taken = [n for n in check_names(names) if path_exists(corpus.sparkSession, store.path(n))]
        if taken:
            raise FileExistsError(f"already saved in {store.root}: {', '.join(taken)}")
    validate_labels(corpus).report_excluded("training corpus")
    train = labelled_rows(corpus, "train")
    texts = train.select("text")
    if more_texts is not None:
        texts = texts.unionByName(more_texts.select("text"))
    features, _ = fit_feature_model(texts, store.vectors_path, seed,
                                    num_partitions=vector_partitions, overwrite=overwrite)
    models = train_classifiers(train, features, names, seed)
    for name, model in models.items():
        store.save(name, model, overwrite=overwrite)
    return models
