"""The naive Bayes filter carried through the feed equals plain Python, however the lines arrive."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spamsift.functions.text import english_stop_words
from spamsift.plans import streams
from spamsift.sources.tables import read_feed_lines
from tests import brute


def expected_scores(lines) -> dict:
    stop = set(english_stop_words())
    batches = defaultdict(list)
    for batch_time, _, _, text, label in brute.messages(lines).values():
        if label in ("spam", "ham"):
            batches[batch_time].append((label, [t for t in brute.tokenize(text) if t not in stop]))
    seen, taught, rows = {"spam": Counter(), "ham": Counter()}, Counter(), {}
    for batch_time in sorted(batches):
        messages, both = batches[batch_time], seen["spam"].keys() | seen["ham"].keys()
        counts = None
        if taught["spam"] and taught["ham"]:
            counts, sizes = Counter(), {c: seen[c].total() + len(both) for c in seen}
            for label, words in messages:
                score = {c: math.log(taught[c]) + sum(math.log((seen[c][w] + 1) / sizes[c]) for w in words if w in both) for c in seen}
                counts[label, "spam" if score["spam"] > score["ham"] + 1e-6 else "ham"] += 1
            counts = tuple(counts[pair] for pair in (("spam", "spam"), ("ham", "spam"), ("spam", "ham"), ("ham", "ham")))
        rows[batch_time] = (taught.total(), len(messages), counts)
        for label, words in messages:
            seen[label].update(words)
            taught[label] += 1
    return rows


def found_scores(df) -> dict:
    return {r.batch_time: (r.n_learned, r.n_test, None if r.tp is None else (r.tp, r.fp, r.fn, r.tn)) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores_of_a_whole_feed(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    found = streams.stream_naive_bayes_scores(spark, data_dir)
    expected = expected_scores([r.asDict() for r in read_feed_lines(spark, data_dir).collect()])
    assert found_scores(found) == expected and sum(counts is not None for *_, counts in expected.values()) > 10
    for r in found.where("tp is not null").collect():
        assert r.accuracy == pytest.approx((r.tp + r.tn) / r.n_test) and r.f1 == pytest.approx(2 * r.tp / max(2 * r.tp + r.fp + r.fn, 1))


def test_a_restarted_stream_goes_on(spark, sf001, scratch):
    feed, where = os.path.join(scratch, "feed"), {"output": os.path.join(scratch, "out"), "checkpoint": os.path.join(scratch, "progress"), "max_files": 1}
    lines = read_feed_lines(spark, sf001)
    for part in (F.col("line_id") % 3 == 0, F.col("line_id") % 3 != 0):
        lines.where(part).repartition(2).write.mode("append").parquet(f"{feed}/feed_lines.parquet")
        found = streams.stream_naive_bayes_scores(spark, feed, **where)
    assert found_scores(found) == expected_scores([r.asDict() for r in lines.collect()])
