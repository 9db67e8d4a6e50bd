"""Classifiers on TF-IDF + length vectors: featurizing, fitting, predicting and scoring.

Vectors are built by Spark ML transformers from a fitted vocabulary: term counts
(``CountVectorizerModel``), times the IDF (``ElementwiseProduct``), with the raw
length appended last (``VectorAssembler``).  Only the vocabulary and IDF list,
at most 262,144 entries, reach the driver.  Models are Spark ML estimators set up
as the original drivers configure them:

* ``logreg``: L2 logistic regression minimising ``0.5*|w|^2 + sum(log-loss)`` on
  unscaled features, intercept unpenalised, fitted by ``operators/logistic.py``.
* ``sgd``: linear SVM minimising ``mean(hinge) + 1e-4 * 0.5*|w|^2`` on features
  standardised by the training rows' mean and population deviation.  Centring
  is folded into the unpenalised intercept, so vectors stay sparse.
* ``forest``: 100 bootstrap trees, Gini impurity, sqrt(d) features per split,
  grown as deep as Spark allows.
* ``kmeans``: two clusters, 35 iterations, seed 12, scored raw and aligned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, LogisticRegressionModel, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spamsift.functions.frames import sized_by_rows
from spamsift.functions.metrics import confusion_aggs, score_columns
from spamsift.functions.text import terms, text_length
from spamsift.operators import features, ingest, logistic
from spamsift.sources.tables import MODEL_TERMS, table_path

MODELS = ("logreg", "sgd", "forest")
TEST_SHARE = {"logreg": 0.4, "sgd": 0.4, "forest": 0.33, "kmeans": 0.4}
SPLIT_SEED = 42

# Settings as the original drivers use them.
# L-BFGS stops when the loss changes by less than this share; looser limits end short of the optimum.
# A fit that needs more iterations is run again with a higher limit.
LOGREG_MAX_ITER = 2000
LOGREG_TOL = 1e-12
# Close enough for predictions: about one message in a thousand is classified otherwise than at the optimum.
PREDICTION_TOL = 1e-7
SVM_ALPHA = 1e-4
SVM_MAX_ITER = 1000
SVM_TOL = 1e-4
FOREST_TREES = 100
FOREST_MAX_DEPTH = 30
FOREST_SEED = 42
KMEANS_K = 2
KMEANS_ITER = 35
KMEANS_SEED = 12


@dataclass(frozen=True)
class Vocabulary:
    """Terms in index order with their IDF weights."""

    terms: list[str]
    idf: list[float]

    @property
    def size(self) -> int:
        return len(self.terms)


def collect_vocabulary(vocabulary: DataFrame) -> Vocabulary:
    """Bring a fitted vocabulary (term, term_index, idf) to the driver; it holds at most 2^18 rows."""
    rows = vocabulary.select("term", "term_index", "idf").orderBy("term_index").collect()
    return Vocabulary([r["term"] for r in rows], [float(r["idf"]) for r in rows])


def featurizer(vocab: Vocabulary, output: str = "features") -> PipelineModel:
    """Transformers from ``_terms`` and ``_length`` columns to the model vector."""
    stages = []
    if vocab.size:
        stages.append(CountVectorizerModel.from_vocabulary(vocab.terms, inputCol="_terms", outputCol="_tf"))
        stages.append(ElementwiseProduct(scalingVec=Vectors.dense(vocab.idf), inputCol="_tf", outputCol="_tfidf"))
        stages.append(VectorAssembler(inputCols=["_tfidf", "_length"], outputCol=output))
    else:
        stages.append(VectorAssembler(inputCols=["_length"], outputCol=output))
    return PipelineModel(stages=stages)


def featurize(docs: DataFrame, vocab: Vocabulary, text_col: str, output: str = "features") -> DataFrame:
    """Add the model vector of ``text_col`` (TF-IDF over ``vocab``, then length)."""
    prepared = docs.withColumn("_terms", terms(F.col(text_col))).withColumn(
        "_length", text_length(F.col(text_col)).cast("double")
    )
    return featurizer(vocab, output).transform(prepared).drop("_terms", "_length", "_tf", "_tfidf")


def population_scaler(train: DataFrame, features: str = "features", output: str = "scaled") -> ElementwiseProduct:
    """Divide each dimension by its population standard deviation over ``train`` (0 read as 1)."""
    stats = train.select(Summarizer.metrics("variance", "count").summary(F.col(features)).alias("s")).first()["s"]
    n = float(stats["count"])
    factor = (n - 1.0) / n if n > 0 else 1.0
    scale = []
    for variance in stats["variance"].toArray():
        std = (max(float(variance), 0.0) * factor) ** 0.5
        scale.append(1.0 / std if std > 0 else 1.0)
    return ElementwiseProduct(scalingVec=Vectors.dense(scale), inputCol=features, outputCol=output)


def logistic_regression(n_train: int, max_iter: int = LOGREG_MAX_ITER, tol: float = LOGREG_TOL, **settings) -> LogisticRegression:
    """Half the squared weights plus the summed log loss over ``n_train`` rows, fitted to the optimum by default."""
    settings = {"regParam": 1.0 / max(n_train, 1), "elasticNetParam": 0.0, "standardization": False, **settings}
    return LogisticRegression(maxIter=max_iter, tol=tol, **settings)


def fit_logistic(train: DataFrame, n_train: int, c: float = 1.0, tol: float = LOGREG_TOL, **settings) -> LogisticRegressionModel:
    """The optimum of half the squared weights plus ``c`` times the summed log loss of ``n_train`` rows."""
    limit = LOGREG_MAX_ITER
    while True:
        fitted = logistic_regression(n_train, limit, tol, regParam=1.0 / (c * n_train), **settings).fit(train)
        if fitted.summary.totalIterations < limit:
            return fitted
        limit *= 4


def save_logistic(docs: DataFrame, model_id: int, path: str) -> None:
    """Fit on ``docs`` (msg_id, body, label, batch_time) and write tables ``saved_models`` and ``model_terms`` to ``path``.

    The vocabulary and its IDF come from ``docs`` alone.
    """
    spark = docs.sparkSession
    vocab = collect_vocabulary(features.corpus_vocabulary(docs))
    n_rows, until = docs.agg(F.count("*"), F.max(F.unix_micros("batch_time"))).first()
    data = sized_by_rows(featurize(docs, vocab, "body").select("features", "label"), n_rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = logistic.fit(data, tolerance=logistic.PREDICTION_TOL)
    finally:
        data.unpersist()
    weights = fitted.coefficients.tolist()
    model = spark.createDataFrame([(model_id, float(fitted.intercept), weights[-1], n_rows, until)], "model_id long, intercept double, length_weight double, trained_rows long, until long")
    model = model.select("model_id", F.lit("logreg").alias("model"), F.lit(ingest.SPAM).alias("positive_class"), "intercept", "length_weight", "trained_rows", F.timestamp_micros("until").alias("created_at"))
    terms = [(model_id, t, i, idf, w) for i, (t, idf, w) in enumerate(zip(vocab.terms, vocab.idf, weights))]
    model.write.mode("errorifexists").parquet(table_path(path, "saved_models"))
    spark.createDataFrame(terms, MODEL_TERMS).write.mode("errorifexists").parquet(table_path(path, "model_terms"))


def fit_predict(model: str, train: DataFrame, test: DataFrame, n_train: int) -> DataFrame:
    """Fit ``model`` on ``train`` (features, label) and add ``prediction`` to ``test``."""
    if model == "logreg":
        return logistic.fit(train).transform(test)
    if model == "sgd":
        scaler = population_scaler(train)
        estimator = LinearSVC(
            featuresCol="scaled",
            regParam=SVM_ALPHA,
            maxIter=SVM_MAX_ITER,
            tol=SVM_TOL,
            standardization=False,
        )
        fitted = estimator.fit(scaler.transform(train))
        return fitted.transform(scaler.transform(test))
    if model == "forest":
        estimator = RandomForestClassifier(
            numTrees=FOREST_TREES,
            maxDepth=FOREST_MAX_DEPTH,
            impurity="gini",
            featureSubsetStrategy="sqrt",
            bootstrap=True,
            seed=FOREST_SEED,
        )
        return estimator.fit(train).transform(test)
    raise ValueError(f"unknown model {model!r}; expected one of {MODELS}")


def score_predictions(predictions: DataFrame) -> dict:
    """Confusion counts and scores of (label, prediction) rows as one driver-side record."""
    row = predictions.agg(*confusion_aggs(F.col("label"), F.col("prediction"))).select(
        "n_test", "tp", "fp", "fn", "tn", *score_columns()
    ).first()
    return row.asDict()


def kmeans_assign(train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit two-cluster k-means on ``train``; return both sides with a ``cluster`` column."""
    model = KMeans(k=KMEANS_K, maxIter=KMEANS_ITER, seed=KMEANS_SEED, predictionCol="cluster").fit(train)
    return model.transform(train), model.transform(test)


def cluster_scores(train_assigned: DataFrame, test_assigned: DataFrame) -> list[dict]:
    """Score cluster ids as labels: raw, and aligned to each cluster's majority training label."""
    raw = score_predictions(test_assigned.withColumn("prediction", F.col("cluster").cast("double")))
    majority = train_assigned.groupBy("cluster").agg(F.mode("label", deterministic=True).alias("_aligned"))
    aligned_rows = test_assigned.join(majority, "cluster", "left").withColumn(
        "prediction", F.coalesce(F.col("_aligned"), F.col("cluster").cast("double"))
    )
    aligned = score_predictions(aligned_rows)
    return [{"scoring": "raw", **raw}, {"scoring": "aligned", **aligned}]
