"""Classifiers, their persistence and scoring with several models in one pass.

Each saved classifier is a ``PipelineModel`` of the feature stages (text
preparation and word vectors) followed by the classifier, so it loads and
scores raw text on its own, in batch or in a stream.  When several loaded
models share the same feature stages, the features are computed once and every
classifier scores the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, StopWordsRemover, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.session import DEFAULT_SEED

MODEL_NAMES = ("logreg", "randforest", "svc")

# Decision thresholds: on the class-1 probability for logreg, on the margin for svc.
LOGREG_THRESHOLD = 0.5
SVC_THRESHOLD = 0.6


class UnknownModel(ValueError):
    """A model name outside logreg, randforest and svc."""


def check_names(names) -> list[str]:
    names = list(names)
    if not names:
        raise UnknownModel("choose at least one of " + ", ".join(MODEL_NAMES))
    bad = [n for n in names if n not in MODEL_NAMES]
    if bad:
        raise UnknownModel(f"unknown model name(s) {bad}; choose from {', '.join(MODEL_NAMES)}")
    return names


def logistic_regression(features_col: str = "features", label_col: str = "label"):
    """Binary logistic regression: elastic-net mix 0.5, no regularization."""
    return LogisticRegression(elasticNetParam=0.5, fitIntercept=True, maxIter=1000,
                              regParam=0.0, threshold=LOGREG_THRESHOLD,
                              featuresCol=features_col, labelCol=label_col)


def random_forest(seed: int = DEFAULT_SEED, features_col: str = "features",
                  label_col: str = "label"):
    """Gini forest of 40 trees of depth 7.

    Each row's node in every tree is kept from level to level, which saves walking down the
    trees again and gives the same forest.
    """
    return RandomForestClassifier(numTrees=40, maxDepth=7, impurity="gini", seed=seed,
                                  cacheNodeIds=True, featuresCol=features_col, labelCol=label_col)


def linear_svc(features_col: str = "features", label_col: str = "label"):
    """Linear support-vector classifier; the threshold applies to the margin."""
    return LinearSVC(aggregationDepth=2, maxIter=150, threshold=SVC_THRESHOLD, regParam=0.0,
                     featuresCol=features_col, labelCol=label_col)


def classifier(name: str, seed: int = DEFAULT_SEED):
    check_names([name])
    if name == "logreg":
        return logistic_regression()
    if name == "randforest":
        return random_forest(seed)
    return linear_svc()


def score_of(name: str, raw_col: str, probability_col: str) -> Column:
    """The class-1 score: probability for logreg and randforest, margin for svc."""
    if name == "svc":
        return vector_to_array(raw_col)[1]
    return vector_to_array(probability_col)[1]


def _feature_key(model: PipelineModel) -> tuple:
    """Stages before the classifier, compared by what they compute."""
    key = []
    for s in model.stages[:-1]:
        if isinstance(s, SQLTransformer):
            key.append(("sql", s.getStatement()))
        elif isinstance(s, StopWordsRemover):
            key.append(("stop", tuple(s.getStopWords()), s.getCaseSensitive(),
                        s.getInputCol(), s.getOutputCol()))
        elif isinstance(s, Word2VecModel):
            key.append(("vectors", s.uid))
        else:
            key.append((type(s).__name__, s.uid))
    return tuple(key)


def _renamed_classifier(model: PipelineModel, name: str):
    clf = model.stages[-1].copy()
    clf.setRawPredictionCol(f"_raw_{name}").setPredictionCol(f"_pred_{name}")
    if hasattr(clf, "setProbabilityCol"):
        clf.setProbabilityCol(f"_prob_{name}")
    return clf


def score_with_models(df: DataFrame, models: dict[str, PipelineModel],
                      keep_cols: list[str], with_vectors: bool = False) -> DataFrame:
    """One row per (input row, model): ``keep_cols``, model, score, prediction.

    Models whose feature stages agree share one featurization; their
    classifiers run one after another on the same rows and the per-model
    results are exploded into rows.  With ``with_vectors`` the raw scores and
    probabilities are returned as arrays too.
    """
    groups: dict[tuple, list[str]] = {}
    for name, model in models.items():
        groups.setdefault(_feature_key(model), []).append(name)
    parts = []
    for names in groups.values():
        first = models[names[0]]
        scored = PipelineModel(stages=first.stages[:-1]).transform(df)
        for name in names:
            scored = _renamed_classifier(models[name], name).transform(scored)
        fields = []
        for name in names:
            prob = F.lit(None).cast("array<double>") if name == "svc" \
                else vector_to_array(f"_prob_{name}")
            fields.append(F.struct(
                F.lit(name).alias("model"),
                score_of(name, f"_raw_{name}", f"_prob_{name}").alias("score"),
                F.col(f"_pred_{name}").alias("prediction"),
                vector_to_array(f"_raw_{name}").alias("raw"),
                prob.alias("probability")))
        exploded = scored.select(*keep_cols, F.inline(F.array(*fields)))
        cols = [*keep_cols, "model", "score", "prediction"]
        if with_vectors:
            cols += ["raw", "probability"]
        parts.append(exploded.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class ModelStore:
    """Saved word vectors and classifiers under one folder.

    Layout: ``{root}/word_vectors`` and ``{root}/{name}`` for each classifier,
    each a complete ``PipelineModel`` with its feature stages.
    """

    root: str

    @property
    def vectors_path(self) -> str:
        return f"{self.root}/word_vectors"

    def path(self, name: str) -> str:
        check_names([name])
        return f"{self.root}/{name}"

    def save(self, name: str, model: PipelineModel, overwrite: bool = False) -> None:
        writer = model.write()
        if overwrite:
            writer = writer.overwrite()
        writer.save(self.path(name))

    def load(self, names) -> dict[str, PipelineModel]:
        """Load each named classifier; unknown names are rejected first.

        Stages that classifiers share, the word vectors above all, are loaded once.
        """
        spark = SparkSession.active()
        stages: dict[str, Transformer] = {}
        models = {}
        for name in check_names(names):
            path = self.path(name)
            uids = DefaultParamsReader.loadMetadata(path, spark)["paramMap"]["stageUids"]
            for at, uid in enumerate(uids):
                if uid not in stages:
                    stages[uid] = DefaultParamsReader.loadParamsInstance(
                        PipelineSharedReadWrite.getStagePath(uid, at, len(uids), f"{path}/stages"),
                        spark)
            models[name] = PipelineModel(stages=[stages[uid] for uid in uids])
        return models
