"""Offline models on the labelled mail corpus: hold-out split, fits and hold-out scores.

Features are frozen on the corpus: its vocabulary and IDF (fitted on every row
with a body), then the body length.  Labels are pinned: 'ham' 0.0, 'spam' 1.0.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spamsift.functions.frames import sized_by_rows
from spamsift.operators import features, ingest, kmeans, logistic, models, replay
from spamsift.operators.split import holdout
from spamsift.session import checkpointed, scratch_path
from spamsift.sources.tables import read_mail_corpus

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("tp", T.LongType()),
        T.StructField("fp", T.LongType()),
        T.StructField("fn", T.LongType()),
        T.StructField("tn", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("f1", T.DoubleType()),
    ]
)


def labelled_corpus(corpus: DataFrame) -> DataFrame:
    """Corpus rows with a body and a class of exactly 'spam' or 'ham', labelled spam = 1.0."""
    rows = corpus.where(F.col("body").isNotNull() & F.col("category").isin(*ingest.LABELLED))
    return rows.select(
        "msg_id",
        "body",
        F.when(F.col("category") == ingest.SPAM, F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
    )


def holdout_split(spark: SparkSession, data_dir: str, test_share: float = 0.4, seed: int = 42) -> DataFrame:
    """Mark each labelled corpus message as training or test: exactly ceil(share * n) test rows."""
    rows = labelled_corpus(read_mail_corpus(spark, data_dir)).select("msg_id")
    return holdout(rows, ["msg_id"], test_share, seed).select("msg_id", "is_test")


def _split_vectors(spark: SparkSession, data_dir: str, test_share: float) -> DataFrame:
    corpus = read_mail_corpus(spark, data_dir)
    vocab = models.collect_vocabulary(features.corpus_vocabulary(corpus))
    rows = holdout(labelled_corpus(corpus), ["msg_id"], test_share, models.SPLIT_SEED)
    vectors = models.featurize(rows, vocab, "body").select("msg_id", "features", "label", "is_test")
    return sized_by_rows(vectors, rows.count())


def corpus_model_scores(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    """Hold out part of the labelled corpus, fit ``model`` on the rest and score the hold-out."""
    data = _split_vectors(spark, data_dir, models.TEST_SHARE[model]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = data.where(~F.col("is_test"))
        test = data.where(F.col("is_test"))
        n_train = train.count()
        record = models.score_predictions(models.fit_predict(model, train, test, n_train))
    finally:
        data.unpersist()
    return spark.createDataFrame([{"model": model, "n_train": n_train, **record}], SCORE_SCHEMA)


def corpus_logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression on 60% of the labelled corpus, scored on the other 40%."""
    return corpus_model_scores(spark, data_dir, "logreg")


def corpus_svm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised linear SVM on 60% of the labelled corpus, scored on the other 40%."""
    return corpus_model_scores(spark, data_dir, "sgd")


def corpus_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-tree random forest on two thirds of the labelled corpus, scored on the held-out third."""
    return corpus_model_scores(spark, data_dir, "forest")


def corpus_kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-cluster mini-batch k-means (35 passes) on 60% of the labelled corpus, scored raw and aligned."""
    corpus = read_mail_corpus(spark, data_dir)
    vocabulary = features.corpus_vocabulary(corpus)
    rows = holdout(labelled_corpus(corpus), ["msg_id"], models.TEST_SHARE["kmeans"], models.SPLIT_SEED)
    vectors = features.corpus_vectors_long(corpus, vocabulary)
    group, key = ["_group"], ["msg_id"]
    entries = (
        vectors.join(rows.select("msg_id", "label", "is_test"), "msg_id")
        .select(F.lit(0).alias("_group"), "msg_id", "index", F.col("value").alias("x"), "label", "is_test")
    )
    n_rows = rows.count()
    entries = checkpointed(sized_by_rows(entries, n_rows))
    train = entries.where(~F.col("is_test"))
    centres, counts = kmeans.fit(train, group, key, models.KMEANS_K, models.KMEANS_ITER, models.KMEANS_SEED)
    labelled = kmeans.assign(entries, centres, counts, group, key).join(
        entries.select(*group, *key, "label", "is_test").distinct(), [*group, *key]
    )
    train_assigned = labelled.where(~F.col("is_test"))
    test_assigned = labelled.where(F.col("is_test"))
    records = models.cluster_scores(train_assigned, test_assigned)
    n_train = train_assigned.count()
    schema = T.StructType([SCORE_SCHEMA["model"], T.StructField("scoring", T.StringType()), *SCORE_SCHEMA.fields[1:]])
    return spark.createDataFrame([{"model": "kmeans", "n_train": n_train, **r} for r in records], schema)


def corpus_replay_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The corpus as envelope lines of 100 records, also written as text files to ``output`` for a line stream to read."""
    lines = checkpointed(replay.envelope_lines(read_mail_corpus(spark, data_dir)))
    text = lines.repartitionByRange("line_no").sortWithinPartitions("line_no").select("value")
    text.write.mode("errorifexists").text(output or scratch_path(spark, "replay-lines"))
    return lines


def train_logistic_model(spark: SparkSession, data_dir: str, save_path: str | None = None) -> DataFrame:
    """Weights of L2 logistic regression on the whole labelled corpus: ``index, weight``.

    ``index`` is the term's place in the corpus vocabulary, the next one stands for the length and
    -1 for the intercept.  The weights and the vocabulary are written as tables ``weights`` and
    ``vocabulary`` under ``save_path``, from which streams can be scored.
    """
    path = save_path or scratch_path(spark, "logistic-model")
    corpus = read_mail_corpus(spark, data_dir)
    features.corpus_vocabulary(corpus).write.mode("errorifexists").parquet(f"{path}/vocabulary")
    vocab = models.collect_vocabulary(spark.read.parquet(f"{path}/vocabulary"))
    labelled = labelled_corpus(corpus)
    data = sized_by_rows(models.featurize(labelled, vocab, "body"), labelled.count())
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = logistic.fit(data)
    finally:
        data.unpersist()
    rows = [*enumerate(fitted.coefficients.tolist()), (-1, float(fitted.intercept))]
    spark.createDataFrame(rows, "index int, weight double").write.mode("errorifexists").parquet(f"{path}/weights")
    return spark.read.parquet(f"{path}/weights")
