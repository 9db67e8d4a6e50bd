"""Cut-offs, cross-validation, retraining and replay lines against plain Python."""

from __future__ import annotations

import json
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spamsift.operators import ingest, replay
from spamsift.plans import corpus
from spamsift.sources.tables import MAIL_CORPUS, read_mail_corpus, read_table


def counts(labels, predicted) -> tuple:
    pairs = Counter(zip(map(bool, labels), map(bool, predicted)))
    return pairs[True, True], pairs[False, True], pairs[True, False], pairs[False, False]


def close(row, expected) -> bool:
    return all(abs(a - b) <= max(1, 0.005 * row.n_test) for a, b in zip((row.tp, row.fp, row.fn, row.tn), expected))


def test_replayed_corpus_gives_each_row_back(spark, scratch):
    # Made-up mail with characters that JSON or a line reader could change.
    rng = random.Random(2)
    text = lambda: None if rng.random() < 0.1 else "".join(rng.choices('ab"\\\n\r\t é 🎉{}', k=rng.randint(0, 20)))
    rows = [(i * 3, text(), text(), rng.choice(["spam", "Ham ", None]), None) for i in range(257)]
    rows += [rows[5]]
    mail = spark.createDataFrame(rows, MAIL_CORPUS).repartition(7)
    lines = sorted(replay.envelope_lines(mail, 25).collect())
    assert [r.line_no for r in lines] == list(range(11)) and [r.n_records for r in lines] == [25] * 10 + [8]
    packed = [record for r in lines for record in json.loads(r.value).values()]
    ordered = sorted(rows, key=lambda r: r[0])
    assert [tuple(p.get(f"feature{i}") for i in range(3)) for p in packed] == [r[1:4] for r in ordered]
    assert [r.first_msg_id for r in lines] == [ordered[25 * i][0] for i in range(11)]


def test_replay_files_can_be_read_as_lines(spark, sf001, scratch):
    output = os.path.join(scratch, "lines")
    lines = corpus.corpus_replay_lines(spark, sf001, output)
    feed = spark.read.text(output).select(F.monotonically_increasing_id().alias("line_id"), F.lit("f").alias("feed"), F.current_timestamp().alias("batch_time"), "value")
    found = Counter((r.feature0, r.feature1, r.feature2) for r in ingest.envelope_messages(feed).collect())
    named = lambda value: "None" if value is None else value
    assert found == Counter((named(r.subject), named(r.body), named(r.category)) for r in read_mail_corpus(spark, sf001).collect())
    assert lines.count() == feed.count() > 0
