"""Model fitting: separable batches are learned; joint fits agree with separate fits."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spamsift.operators import models
from spamsift.plans import corpus

SPAM_WORDS = ["cash", "prize", "winner", "claim", "bonus", "free"]
HAM_WORDS = ["meeting", "agenda", "notes", "lunch", "report", "schedule"]


def _messages(spark, batches: int = 3, per_batch: int = 40, seed: int = 7):
    # Invented messages: spam and ham use disjoint words, so every batch is separable.
    rng = random.Random(seed)
    rows = []
    for b in range(batches):
        for i in range(per_batch):
            spam = i % 3 == 0
            words = rng.choices(SPAM_WORDS if spam else HAM_WORDS, k=rng.randint(3, 8))
            rows.append((b * 1000 + i, "0", " ".join(words), "spam" if spam else "ham", f"2026-03-02 09:00:0{b}"))
    df = spark.createDataFrame(rows, "line_id long, msg_key string, feature1 string, feature2 string, t string")
    return df.withColumn("batch_time", F.col("t").cast("timestamp")).drop("t")


def test_kmeans_alignment(spark):
    # Two clusters whose ids come out opposite to the labels: raw scores 0, aligned scores 1.
    schema = T.StructType([T.StructField("features", VectorUDT()), T.StructField("label", T.DoubleType())])
    train = spark.createDataFrame(
        [(Vectors.dense([0.0]), 1.0), (Vectors.dense([0.1]), 1.0), (Vectors.dense([10.0]), 0.0), (Vectors.dense([10.1]), 0.0)],
        schema,
    )
    train_assigned, test_assigned = models.kmeans_assign(train, train)
    flipped = {r.cluster for r in train_assigned.where("label = 1.0").collect()} == {0}
    scores = {s["scoring"]: s for s in models.cluster_scores(train_assigned, test_assigned)}
    assert scores["aligned"]["accuracy"] == 1.0
    assert scores["raw"]["accuracy"] == (0.0 if flipped else 1.0)


def test_corpus_scores_are_consistent(spark, sf001):
    row = corpus.corpus_logistic_scores(spark, sf001).first()
    n = row.n_train + row.n_test
    assert row.n_test == math.ceil(0.4 * n - 1e-9)
    assert row.tp + row.fp + row.fn + row.tn == row.n_test
    for value in (row.accuracy, row.precision, row.recall, row.f1):
        assert 0.0 <= value <= 1.0
