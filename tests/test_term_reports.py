"""Term reports and corpus weights against plain Python over the message terms."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest

from spamsift.operators import features
from spamsift.plans import corpus, feed
from spamsift.sources.tables import read_mail_corpus


@pytest.fixture(scope="module")
def ok_batches(spark, data_root):
    return sorted(r.batch_time for r in feed.batch_status(spark, f"{data_root}/sf0.001").collect() if r.status == "ok")


def test_corpus_weights_are_at_the_optimum(spark, sf0001):
    messages = read_mail_corpus(spark, sf0001)
    vocabulary = features.corpus_vocabulary(messages)
    rows = [r.asDict() for r in features.corpus_vectors_long(messages, vocabulary).collect()]
    label = {r.msg_id: 1.0 if r.category == "spam" else -1.0 for r in messages.filter("body is not null and category in ('spam', 'ham')").collect()}
    place = {m: i for i, m in enumerate(label)}
    weights = {r["index"]: r.weight for r in corpus.train_logistic_model(spark, sf0001).collect()}
    x = np.zeros((len(label), len(weights) - 1))
    for r in rows:
        if r["msg_id"] in place:
            x[place[r["msg_id"]], r["index"]] = r["value"]
    y, w = np.array(list(label.values())), np.array([weights[i] for i in range(x.shape[1])])
    pull = -y / (1 + np.exp(y * (x @ w + weights[-1])))
    # Newton's step from the fitted weights is what still separates them from the optimum.
    full = np.c_[x, np.ones(len(x))]
    slope = full.T @ pull + np.r_[w, 0]
    bend = (full.T * (np.abs(pull) * (1 - np.abs(pull)))) @ full + np.diag(np.r_[np.ones(len(w)), 0])
    step = np.linalg.solve(bend, slope)
    assert np.all(np.abs(step) <= 1e-3 * np.abs(np.r_[w, weights[-1]]) + 1e-5)
