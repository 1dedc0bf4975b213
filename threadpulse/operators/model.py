"""Term vocabulary, count vectors and the two sentiment classifiers.

The classifiers are Spark ML logistic regressions over raw term counts. The
vocabulary, the positive model and the negative model travel together as one
``PipelineModel`` so that they are saved, loaded and applied as a unit; its
stages read ``terms`` and write ``features``, ``pos_probability`` and
``neg_probability``.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadpulse.functions.scalar import vector_element
from threadpulse.operators.prepare import binarize_labels
from threadpulse.operators.tokenize import with_terms
from threadpulse.session import saved

# A term enters the vocabulary when it occurs in at least this many labelled rows.
MIN_DOCS = 10
# At most this many terms are kept (Spark's CountVectorizer default, 2**18).
MAX_TERMS = 262144
# Logistic regression settings of both classifiers.
REG_PARAM = 1.0
MAX_ITER = 10
FOLDS = 5
# Cached training vectors are split into partitions of about this many rows, until every core has one.
ROWS_PER_PARTITION = 4_000
# No partition of them has many more rows than this.
MOST_ROWS_PER_PARTITION = 250_000
# Rows that take turns at the cross-validation folds together.
ROWS_PER_DEAL = 100_000

POLARITIES = {"positive": "pos", "negative": "neg"}


class EmptyVocabularyError(ValueError):
    """No term occurs in enough labelled rows to build a vocabulary."""


def training_table(labelled: DataFrame) -> DataFrame:
    """Labelled rows with their bag of terms and 0/1 ``positive``/``negative``."""
    terms = with_terms(labelled, "body", keep=["id", "labeldjt"])
    return binarize_labels(terms).select("id", "labeldjt", "terms", "positive", "negative")


def fit_vocabulary(training: DataFrame, min_docs: int = MIN_DOCS,
                   max_terms: int = MAX_TERMS, terms_col: str = "terms") -> DataFrame:
    """Terms present in at least ``min_docs`` rows, with their ``doc_count``.

    Each row contributes its distinct terms once, so this is a single grouping
    by term with map-side combining, whose result is written so that it runs once. Only when more than
    ``max_terms`` terms qualify are total occurrences counted, to keep the most frequent ones.
    """
    docs = (training.select(F.explode(F.array_distinct(terms_col)).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("doc_count"))
            .where(F.col("doc_count") >= min_docs))
    docs = saved(docs, "term-counts")
    found = docs.count()
    if found <= max_terms:
        return docs
    warnings.warn(f"{found - max_terms} of {found} terms are left out of the vocabulary; raise max_terms to keep them",
                  stacklevel=2)
    occurrences = (training.select(F.explode(terms_col).alias("term"))
                   .groupBy("term").agg(F.count(F.lit(1)).alias("occurrences")))
    ranked = docs.join(occurrences, "term")
    return (ranked.orderBy(F.col("occurrences").desc(), F.col("term"))
            .limit(max_terms).select("term", "doc_count"))


def vocabulary_model(vocabulary: DataFrame, input_col: str = "terms",
                     output_col: str = "features") -> CountVectorizerModel:
    """A count vectorizer over the vocabulary terms; raw counts, no weighting.

    The term list comes to the driver, which is bounded by ``MAX_TERMS``.
    """
    return vectorizer_of([r["term"] for r in vocabulary_rows(vocabulary)], input_col, output_col)


def vocabulary_rows(vocabulary: DataFrame) -> list:
    """(term, doc_count) of at most ``MAX_TERMS`` terms, in the order of the vectorizer."""
    return vocabulary.orderBy(F.col("doc_count").desc(), "term").select("term", "doc_count").collect()


def vectorizer_of(terms: list[str], input_col: str = "terms", output_col: str = "features") -> CountVectorizerModel:
    """A count vectorizer over ``terms``; having none is an error."""
    if not terms:
        raise EmptyVocabularyError(
            f"no term occurs in at least {MIN_DOCS} labelled comments; label more comments")
    # ``from_vocabulary`` hands terms to the JVM one by one, 10,000 a second. No term holds white space.
    array = SparkContext._active_spark_context._jvm.java.util.regex.Pattern.compile("\n").split("\n".join(terms))
    model = CountVectorizerModel._create_from_java_class("org.apache.spark.ml.feature.CountVectorizerModel", array)
    return model.setInputCol(input_col).setOutputCol(output_col)._set(vocabSize=len(terms))


def with_folds(df: DataFrame, rows: int, folds: int = FOLDS, seed: int = 2017, id_col: str = "id",
               strata: tuple[str, ...] = ("positive", "negative")) -> DataFrame:
    """Add ``fold`` in [0, folds), with each class spread evenly over the folds.

    The rows of a class take turns in order of a seeded hash of their id, so that every fold
    has a rare class too if it has ``folds`` rows. ``rows`` is the size of ``df``: turns are taken
    in groups of about ROWS_PER_DEAL rows, each sorted by a task of its own.
    """
    draw = F.xxhash64(F.lit(seed), F.col(id_col))
    group = F.pmod(F.xxhash64(F.lit(seed + 1), F.col(id_col)), F.lit(1 + rows // ROWS_PER_DEAL))
    turn = F.row_number().over(Window.partitionBy(*strata, group).orderBy(draw, id_col))
    return df.withColumn("fold", F.pmod(turn - 1, F.lit(folds)).cast("int"))


def classifier(polarity: str, reg_param: float = REG_PARAM, max_iter: int = MAX_ITER) -> LogisticRegression:
    """Binary logistic regression for one polarity: L2, standardized, intercept."""
    prefix = POLARITIES[polarity]
    return LogisticRegression(
        featuresCol="features", labelCol=polarity, maxIter=max_iter, regParam=reg_param,
        elasticNetParam=0.0, standardization=True, fitIntercept=True, family="binomial",
        probabilityCol=f"{prefix}_probability", rawPredictionCol=f"{prefix}_raw",
        predictionCol=f"{prefix}_prediction")


def evaluator(polarity: str, score_col: str | None = None) -> BinaryClassificationEvaluator:
    """Exact area under the ROC curve (no binning of the scores)."""
    prefix = POLARITIES[polarity]
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_col or f"{prefix}_probability", labelCol=polarity,
        metricName="areaUnderROC", numBins=0)


def _metric(value: float) -> float | None:
    return None if value is None or math.isnan(value) else float(value)


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """AUC of ``score_col`` against a 0/1 ``label_col``; None if a class is absent.

    Ties count one half. The curve is built from per-score counts sorted across
    the cluster, so no column is gathered in one place.
    """
    counts = df.agg(F.sum(F.col(label_col)).alias("p"), F.count(F.lit(1)).alias("n")).first()
    if counts["n"] == 0 or counts["p"] in (0, None) or counts["p"] == counts["n"]:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label_col,
                                       metricName="areaUnderROC", numBins=0)
    data = df.select(F.col(score_col).cast("double").alias(score_col),
                     F.col(label_col).cast("double").alias(label_col))
    return _metric(ev.evaluate(data))


def train_polarity(vectors: DataFrame, polarity: str, reg_param: float = REG_PARAM) -> LogisticRegressionModel:
    return classifier(polarity, reg_param).fit(vectors)


def cross_validate(vectors: DataFrame, polarity: str, grid=(REG_PARAM,), folds: int = FOLDS):
    """Pick the regularization by mean fold AUC, then refit on all of ``vectors``.

    ``vectors`` needs a ``fold`` column (see ``with_folds``). Returns the refitted
    model and a list of (reg_param, mean_auc). If a fold lacks a class, its area is
    undefined: every mean_auc is None then, and the first value of ``grid`` is taken.
    """
    classes = vectors.groupBy("fold").agg(F.min(polarity).alias("low"), F.max(polarity).alias("high")).collect()
    defined = len(classes) == folds and all(r["low"] != r["high"] for r in classes)
    if not defined:
        return train_polarity(vectors, polarity, grid[0]), [(float(value), None) for value in grid]
    lr = classifier(polarity)
    params = ParamGridBuilder().addGrid(lr.regParam, list(grid)).build()
    cv = CrossValidator(estimator=lr, estimatorParamMaps=params, evaluator=evaluator(polarity),
                        numFolds=folds, foldCol="fold", parallelism=folds)
    fitted = cv.fit(vectors)
    metrics = [(float(pm[lr.regParam]), _metric(m)) for pm, m in zip(params, fitted.avgMetrics)]
    return fitted.bestModel, metrics


def assemble(vectorizer: CountVectorizerModel, pos_model: LogisticRegressionModel,
             neg_model: LogisticRegressionModel) -> PipelineModel:
    """Vocabulary and both classifiers as one model, emitting only probabilities."""
    for model, prefix in ((pos_model, "pos"), (neg_model, "neg")):
        model.setFeaturesCol("features")
        model.setProbabilityCol(f"{prefix}_probability")
        model.setRawPredictionCol("")
        model.setPredictionCol("")
    return PipelineModel([vectorizer, pos_model, neg_model])


def _known(bags: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each occurrence of a vocabulary term in ``bags``: its row, and its place in the vocabulary."""
    place = pc.index_in(bags.flatten(), value_set=vocabulary)
    known = place.is_valid()
    return pc.list_parent_indices(bags).filter(known).to_numpy(), place.filter(known).to_numpy()


def term_use(vectorizer: CountVectorizerModel) -> Callable[[Column | str], Column]:
    """A function from a bag of terms to a struct (``terms``, ``known_terms``): how many there are, and how many of them
    the vocabulary has. Like ``probabilities``, it runs in the same pass as ``with_terms``."""
    vocabulary = pa.array(vectorizer.vocabulary, pa.string())

    def of_terms(bags: pa.Array) -> pa.Array:
        row, _ = _known(bags, vocabulary)
        return pa.StructArray.from_arrays(
            [pc.list_value_length(bags).cast(pa.int64()), pa.array(np.bincount(row, minlength=len(bags)), pa.int64())], ["terms", "known_terms"])

    return F.arrow_udf(of_terms, StructType().add("terms", "long").add("known_terms", "long"))


def probabilities(model: PipelineModel) -> Callable[[Column | str], Column]:
    """A function from a bag of terms to a struct (``p_pos``, ``p_neg``), the class-1 probabilities of ``model``.

    A probability is the logistic function of the intercept plus the weights of all known terms, as the
    stages of the model give it. Following ``with_terms``, both run in the same pass over
    batches of texts, so that no terms or vectors are passed on between them."""
    vectorizer, *classifiers = model.stages
    vocabulary = pa.array(vectorizer.vocabulary, pa.string())
    weights = [(fitted.coefficients.toArray(), float(fitted.intercept)) for fitted in classifiers]

    def of_terms(bags: pa.Array) -> pa.Array:
        row, place = _known(bags, vocabulary)
        with np.errstate(over="ignore"):
            found = [1 - 1 / (1 + np.exp(intercept + np.bincount(row, weight[place], len(bags)))) for weight, intercept in weights]
        return pa.StructArray.from_arrays([pa.array(p, pa.float64()) for p in found], ["p_pos", "p_neg"])

    return F.arrow_udf(of_terms, StructType().add("p_pos", "double").add("p_neg", "double"))


def score(model: PipelineModel, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``p_pos`` and ``p_neg``, the class-1 probabilities, to rows with ``terms``."""
    keep = [c for c in (df.columns if keep is None else keep) if c != "terms"]
    return df.select(*keep, probabilities(model)("terms").alias("_p")).select(*keep, "_p.p_pos", "_p.p_neg")


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> str:
    """Save vocabulary and classifiers together."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


@dataclass
class TrainedModels:
    """The assembled model and what training measured."""

    model: PipelineModel
    vocabulary_size: int
    metrics: list[dict]
    doc_counts: list[int]

    def term_weights(self) -> pa.Table:
        """One row per polarity and vocabulary term: what one more occurrence adds to the log-odds.

        Weights apply to raw counts: the intercept plus the sum of weights times counts is the
        log-odds of a comment. ``position`` is the term's place in count vectors."""
        vectorizer, *classifiers = self.model.stages
        terms, n = vectorizer.vocabulary, len(self.doc_counts)
        return pa.concat_tables(pa.table({
            "polarity": [polarity] * n, "position": pa.array(range(n), pa.int32()), "term": terms,
            "doc_count": pa.array(self.doc_counts, pa.int64()), "weight": fitted.coefficients.toArray(),
            "intercept": [float(fitted.intercept)] * n}) for polarity, fitted in zip(POLARITIES, classifiers))


def refit(model: PipelineModel, labelled: DataFrame) -> tuple[PipelineModel, int]:
    """Both classifiers fitted anew on all ``labelled`` rows, with the vocabulary of ``model``; and how many rows."""
    vectors = model.stages[0].transform(training_table(labelled)).select("id", "features", "positive", "negative")
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return assemble(model.stages[0], *[train_polarity(vectors, polarity) for polarity in POLARITIES]), vectors.count()
    finally:
        vectors.unpersist()


def partitions_for(rows: int, cores: int) -> int:
    """Partition count for cached training vectors on a cluster with so many ``cores``.

    The fits make one pass over the vectors per iteration, each a job, and every partition sends a
    gradient as long as the vocabulary. So there are no more partitions than cores,
    whatever the number of rows, unless a partition would grow too large for an executor's memory;
    small training sets in few partitions keep the per-task cost down.
    """
    busy = min(math.ceil(rows / ROWS_PER_PARTITION), cores)
    return max(1, busy, math.ceil(rows / MOST_ROWS_PER_PARTITION))


def train_models(labelled: DataFrame, cross_validation: bool = True, seed: int = 2017,
                 grid=(REG_PARAM,), with_train_auc: bool = False, max_terms: int = MAX_TERMS) -> TrainedModels:
    """Fit the vocabulary on all labelled rows, then both classifiers on the train half.

    The split is a seeded hash of the comment id, shared by both polarities. With
    ``cross_validation`` each classifier is chosen by five-fold AUC over ``grid``
    and refitted on the whole train half; the test half is scored for a held-out
    AUC. Labelled rows are small beside the corpus and are cached, sized to
    their row count, while the iterative fits run; the two polarities are fitted
    concurrently, since each fit is a chain of small jobs.
    """
    from concurrent.futures import ThreadPoolExecutor

    from threadpulse.operators.prepare import assign_half

    training = training_table(labelled).persist(StorageLevel.MEMORY_AND_DISK)
    vectors = None
    try:
        vocabulary = vocabulary_rows(fit_vocabulary(training, max_terms=max_terms))
        vectorizer = vectorizer_of([r["term"] for r in vocabulary])
        sizes = {r["half"]: r["n"] for r in
                 assign_half(training.select("id"), seed=seed).groupBy("half")
                 .agg(F.count(F.lit(1)).alias("n")).collect()}
        rows, cores = sum(sizes.values()), labelled.sparkSession.sparkContext.defaultParallelism
        vectors = assign_half(vectorizer.transform(training), seed=seed)
        vectors = vectors.select("id", "features", "positive", "negative", "half")
        if cross_validation:
            vectors = with_folds(vectors, rows, seed=seed, strata=("half", "positive", "negative"))
        # Each classifier gets its share of the cores, since they are fitted at the same time.
        vectors = vectors.repartition(partitions_for(rows, math.ceil(cores / len(POLARITIES))), "id")
        vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
        vectors.count()  # or both fits would make the vectors
        train = vectors.where(F.col("half") == "train")
        test = vectors.where(F.col("half") == "test")

        def fit(polarity: str) -> dict:
            prefix = POLARITIES[polarity]
            if cross_validation:
                model, cv_metrics = cross_validate(train, polarity, grid)
                cv_auc = dict(cv_metrics).get(float(model.getRegParam()))
            else:
                model, cv_auc = train_polarity(train, polarity), None

            def auc(df: DataFrame) -> float | None:
                scored = model.transform(df).select(
                    vector_element(f"{prefix}_probability", 1).alias("s"), polarity)
                return area_under_roc(scored, "s", polarity)

            return {
                "model": model, "polarity": polarity, "vocabulary_size": len(vectorizer.vocabulary),
                "train_rows": sizes.get("train", 0), "test_rows": sizes.get("test", 0),
                "cv_auc": cv_auc, "train_auc": auc(train) if with_train_auc else None,
                "holdout_auc": auc(test), "reg_param": float(model.getRegParam()),
            }

        with ThreadPoolExecutor(max_workers=len(POLARITIES)) as pool:
            results = list(pool.map(fit, POLARITIES))
        models = {r["polarity"]: r.pop("model") for r in results}
        assembled = assemble(vectorizer, models["positive"], models["negative"])
        return TrainedModels(assembled, len(vocabulary), results, [r["doc_count"] for r in vocabulary])
    finally:
        if vectors is not None:
            vectors.unpersist()
        training.unpersist()
