"""Seeded hold-out split and confusion-count scores."""

from __future__ import annotations

import math

from spamsift.functions.metrics import score
from spamsift.plans.corpus import holdout_split


def test_corpus_holdout_is_reproducible(spark, sf001):
    first = {(r.msg_id, r.is_test) for r in holdout_split(spark, sf001).collect()}
    second = {(r.msg_id, r.is_test) for r in holdout_split(spark, sf001).collect()}
    assert first == second
    assert sum(t for _, t in first) == math.ceil(0.4 * len(first) - 1e-9)


SCORE_CASES = [
    # (label, prediction) pairs and expected tp, fp, fn, tn, accuracy, precision, recall, f1
    ([(1, 1)] * 2 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 3, (2, 1, 2, 3, 0.625, 0.666667, 0.5, 0.571429)),
    ([(1, 0)] + [(0, 0)] * 3, (0, 0, 1, 3, 0.75, 0.0, 0.0, 0.0)),
    ([(0, 0)] * 4, (0, 0, 0, 4, 1.0, 0.0, 0.0, 0.0)),
]


def test_scores(spark):
    rows = [(case, float(y), float(p)) for case, (pairs, _) in enumerate(SCORE_CASES) for y, p in pairs]
    df = spark.createDataFrame(rows, "case int, label double, prediction double")
    got = {r.case: r for r in score(df, ["case"]).collect()}
    for case, (pairs, expected) in enumerate(SCORE_CASES):
        r = got[case]
        assert r.n_test == len(pairs)
        assert (r.tp, r.fp, r.fn, r.tn) == expected[:4]
        assert [round(v, 6) for v in (r.accuracy, r.precision, r.recall, r.f1)] == list(expected[4:])
