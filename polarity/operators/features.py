"""Text to features: prepared terms, vocabulary, word vectors and document embeddings.

The preparation is a pair of stock ML stages, a ``SQLTransformer`` holding the
cleaning and tokenizing expressions and a ``StopWordsRemover``, so the same
fitted unit serves batch training, batch scoring and stream scoring and can be
saved with the classifiers.

Word vectors are MLlib's skip-gram ``Word2Vec``.  A document's features are the
sum of the vectors of its known terms divided by the number of all its terms,
unknown ones included; no known term gives the zero vector.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    SQLTransformer,
    StopWordsRemover,
    VectorAssembler,
    Word2Vec,
    Word2VecModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.functions.text import clean_text_sql, stop_words, tokenize_sql
from polarity.session import DEFAULT_SEED, move_to_new

# Word-vector settings of the sentiment jobs.
VECTOR_SIZE = 25
MIN_COUNT = 15
WINDOW_SIZE = 5
MAX_ITER = 1
STEP_SIZE = 0.025

# Terms that one task of Word2Vec trains on.  A corpus of up to so many trains in one partition,
# which alone gives the same vectors for a seed however the table is laid out.  A larger one is
# spread over more, so that no task grows with the corpus.
TERMS_PER_VECTOR_PARTITION = 2_000_000


def text_stages(text_col: str = "text", terms_col: str = "terms") -> list:
    """Stages that add ``clean_text``, ``tokens`` and ``terms`` to a table."""
    x = "`" + text_col.replace("`", "``") + "`"
    clean = SQLTransformer(statement=(
        f"SELECT *, {clean_text_sql(x)} AS clean_text, "
        f"{tokenize_sql(clean_text_sql(x))} AS tokens FROM __THIS__"))
    remover = StopWordsRemover(inputCol="tokens", outputCol=terms_col,
                               stopWords=stop_words(), caseSensitive=False, locale="en_US")
    return [clean, remover]


def zero_features(features_col: str = "features") -> list:
    """Stages that stand in for word vectors where no term has one."""
    zero = SQLTransformer(statement="SELECT *, 0D AS no_vector FROM __THIS__")
    return [zero, VectorAssembler(inputCols=["no_vector"], outputCol=features_col)]


def prepare_terms(df: DataFrame, text_col: str = "text", terms_col: str = "terms") -> DataFrame:
    """Add the prepared terms (and the cleaned text and raw tokens) to ``df``."""
    return PipelineModel(stages=text_stages(text_col, terms_col)).transform(df)


def vocabulary(terms_df: DataFrame, min_count: int = MIN_COUNT,
               terms_col: str = "terms") -> DataFrame:
    """Terms seen at least ``min_count`` times, every occurrence counted.

    Counting is partial per task before the shuffle, so a very frequent term
    costs one row per task, not one task for all of its occurrences.
    """
    return (terms_df.select(F.explode(terms_col).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def word2vec(terms_col: str = "terms", features_col: str = "features",
             vector_size: int = VECTOR_SIZE, min_count: int = MIN_COUNT,
             seed: int = DEFAULT_SEED, num_partitions: int = 1) -> Word2Vec:
    return Word2Vec(vectorSize=vector_size, minCount=min_count, windowSize=WINDOW_SIZE,
                    maxIter=MAX_ITER, stepSize=STEP_SIZE, seed=seed,
                    numPartitions=num_partitions, inputCol=terms_col, outputCol=features_col)


def vector_partitions(terms_df: DataFrame, terms_col: str = "terms") -> int:
    """Partitions for Word2Vec, by the number of terms alone."""
    terms = terms_df.agg(F.sum(F.size(terms_col))).first()[0] or 0
    return max(1, -(-terms // TERMS_PER_VECTOR_PARTITION))


def fit_word_vectors(terms_df: DataFrame, vector_size: int = VECTOR_SIZE,
                     min_count: int = MIN_COUNT, seed: int = DEFAULT_SEED,
                     num_partitions: int | None = None, terms_col: str = "terms",
                     features_col: str = "features") -> Word2VecModel:
    """Fit skip-gram vectors on a table of term arrays, in as many partitions as its size asks for.

    The rows are ordered by their content, so the vectors of a single partition do not depend
    on how the table was partitioned.
    """
    num_partitions = num_partitions or vector_partitions(terms_df, terms_col)
    est = word2vec(terms_col, features_col, vector_size, min_count, seed, num_partitions)
    place = F.xxhash64(terms_col)
    return est.fit(terms_df.select(terms_col).repartition(num_partitions, place)
                   .sortWithinPartitions(place, terms_col))


def word_vector_table(model: Word2VecModel) -> DataFrame:
    """The model's vocabulary as (word, vector array<double>)."""
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


class WordVectorMismatch(ValueError):
    """A saved word-vector model was fitted with other settings than requested."""


def load_or_fit_word_vectors(path: str, terms_df: DataFrame, vector_size: int = VECTOR_SIZE,
                             min_count: int = MIN_COUNT, seed: int = DEFAULT_SEED,
                             num_partitions: int | None = None,
                             terms_col: str = "terms",
                             overwrite: bool = False) -> tuple[Word2VecModel, bool]:
    """Load the vectors saved at ``path`` or fit and save them there.

    Returns the model and whether it was fitted now.  A saved model whose size
    or minimum count differs from the request is an error, never reused silently.
    With ``overwrite`` saved vectors are replaced by newly fitted ones.
    """
    model = None if overwrite else load_word_vectors(path)
    if model is not None:
        if model.getVectorSize() != vector_size or model.getMinCount() != min_count:
            raise WordVectorMismatch(
                f"vectors at {path} have size {model.getVectorSize()} and minimum count "
                f"{model.getMinCount()}, not {vector_size} and {min_count}")
        return model.setInputCol(terms_col), False
    model = fit_word_vectors(terms_df, vector_size, min_count, seed, num_partitions, terms_col)
    if overwrite:
        model.write().overwrite().save(path)
    else:
        # Saved under a name of its own first: an interrupted save leaves nothing at ``path``.
        draft = f"{path}-{uuid.uuid4().hex}"
        model.save(draft)
        move_to_new(terms_df.sparkSession, draft, path)
    return model, True


def load_word_vectors(path: str) -> Word2VecModel | None:
    """The saved word-vector model at ``path``, or None when there is none."""
    try:
        return Word2VecModel.load(path)
    except Exception as exc:  # an absent path surfaces as a JVM error
        if is_missing_path(exc):
            return None
        raise


def is_missing_path(exc: Exception) -> bool:
    text = str(exc)
    return any(s in text for s in ("does not exist", "PATH_NOT_FOUND", "FileNotFoundException",
                                   "InvalidInputException"))


def embed_documents(docs: DataFrame, vectors: DataFrame, key_cols: list[str],
                    terms_col: str = "terms", features_col: str = "features",
                    word_col: str = "word", vector_col: str = "vector") -> DataFrame:
    """Average word vectors per document as a join, for vocabularies of any size.

    ``vectors`` is a (word, vector array<double>) table.  Every term occurrence
    is left-joined to its vector (the planner broadcasts the table when it is
    small and shuffles otherwise; adaptive execution splits a hot word's
    partition), so unknown terms stay in the count.  Per document the known
    vectors are summed and divided by the number of occurrences.  Returns
    ``key_cols`` and the features for every row of ``docs``, equal rows included;
    documents without a known term get the zero vector.
    """
    dim_row = vectors.select(F.size(vector_col).alias("d")).limit(1).collect()
    dim = dim_row[0][0] if dim_row else 0
    # Rows may share a key; those with other terms are told apart by the terms' hash, and
    # equal ones are counted by their first term and repeated at the end.
    occurrences = docs.select(*key_cols, F.xxhash64(terms_col).alias("_text"),
                              F.posexplode_outer(terms_col).alias("_at", "_term"))
    found = occurrences.join(vectors.select(F.col(word_col).alias("_term"),
                                            F.col(vector_col).alias("_vec")), "_term", "left")
    summed = (found.groupBy(*key_cols, "_text")
              .agg(F.count("_at").alias("_n"),
                   F.count_if(F.coalesce("_at", F.lit(0)) == 0).alias("_rows"),
                   *[F.sum(F.col("_vec")[i]).alias(f"_s{i}") for i in range(dim)]))
    parts = [F.coalesce(F.try_divide(f"_s{i}", "_n"), F.lit(0.0)) for i in range(dim)]
    return (summed.select(*key_cols, F.array(*parts).cast("array<double>").alias(features_col),
                          F.explode(F.sequence(F.lit(1), F.col("_rows").cast("int"))))
            .drop("col"))
