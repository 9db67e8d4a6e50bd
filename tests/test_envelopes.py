"""Envelope validation and flattening against fixed cases and a plain-Python parser."""

from __future__ import annotations

import pytest

from spamsift.operators import ingest
from spamsift.sources.tables import FEED_LINES, read_feed_lines
from tests import brute

# Invented envelope lines, including deliberately broken ones.
CASES = [
    ('{"0":{"feature0":"a","feature1":"Win cash","feature2":"spam"},"1":{"feature0":"b","feature1":"Notes","feature2":"ham"}}',
     None, {"0": ("a", "Win cash", "spam"), "1": ("b", "Notes", "ham")}),
    ('{"0":{"feature0":null,"feature1":12,"feature2":"ham"}}', None, {"0": ("None", "12", "ham")}),
    ('{"0":{"feature1":"a"},"0":{"feature1":"b"}}', None, {"0": ("None", "b", "None")}),
    ("{}", None, {}),
    ('  {"0":{"feature1":[1, "a"],"feature2":true,"feature0":3.5}}\r\n', None, {"0": ("3.5", '[1,"a"]', "true")}),
    ('{"0":{"feature1":"\\u00e9t\\u00e9 ","feature3":{"x":1}}}', None, {"0": ("None", "été ", "None")}),
    ("oops", "not_json", None),
    ("[1]", "not_object", None),
    ("null", "not_object", None),
    ('"text"', "not_object", None),
    ('{"0":5}', "bad_member", None),
    ('{"0":null}', "bad_member", None),
    ('{"0":{"feature1":"a"},"1":5}', "bad_member", None),
    ("", "blank", None),
    ("   ", "blank", None),
    ('﻿{"0":{}}', "not_json", None),
    ('{"0":{}}}', "not_json", None),
    ('{"0":{}} trailing', "not_json", None),
    ('{"0":{}} {"1":{}}', "not_json", None),
    ('{"0":{}}] x', "not_json", None),
    ('{"0":{"feature1":"cut off', "not_json", None),
    ("{'0':{}}", "not_json", None),
    ('{"0":{"feature1":NaN}}', "not_json", None),
]


def _lines(spark, values):
    rows = [(i, "test", None, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FEED_LINES)


def test_fixed_cases(spark):
    lines = _lines(spark, [c[0] for c in CASES])
    rejects = {r.line_id: r.reason for r in ingest.rejected_lines(lines).collect()}
    found: dict[int, dict] = {}
    for r in ingest.envelope_messages(lines).collect():
        found.setdefault(r.line_id, {})[r.msg_key] = (r.feature0, r.feature1, r.feature2)
    for i, (value, reason, members) in enumerate(CASES):
        assert rejects.get(i) == reason, value
        if reason is None:
            assert found.get(i, {}) == members, value


def test_each_line_is_message_source_or_reject(spark):
    lines = _lines(spark, [c[0] for c in CASES] * 2)
    valid = {r.line_id for r in ingest.envelope_messages(lines).select("line_id").distinct().collect()}
    rejected = {r.line_id for r in ingest.rejected_lines(lines).collect()}
    n = len(CASES)
    empty_envelopes = {i + k * n for i, c in enumerate(CASES) if c[2] == {} for k in (0, 1)}
    assert valid.isdisjoint(rejected)
    assert valid | rejected | empty_envelopes == set(range(2 * n))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_plain_python_parser(spark, data_root, folder):
    lines = read_feed_lines(spark, f"{data_root}/{folder}")
    rows = [r.asDict() for r in lines.collect()]
    expected_messages = brute.messages(rows)
    expected_rejects = {}
    for row in brute.distinct_lines(rows):
        reason, _ = brute.classify(row["value"])
        if reason is not None:
            expected_rejects[row["line_id"]] = reason
    got_messages = {
        (r.line_id, r.msg_key): (r.batch_time, r.feed, r.feature0, r.feature1, r.feature2)
        for r in ingest.envelope_messages(lines).collect()
    }
    got_rejects = {r.line_id: r.reason for r in ingest.rejected_lines(lines).collect()}
    assert got_messages == expected_messages
    assert got_rejects == expected_rejects


def test_batch_status_counts(spark, sf001):
    lines = read_feed_lines(spark, sf001)
    rows = [r.asDict() for r in lines.collect()]
    expected: dict = {}
    for row in brute.distinct_lines(rows):
        stats = expected.setdefault(row["batch_time"], [0, 0, 0, 0, 0])
        reason, members = brute.classify(row["value"])
        stats[0] += 1
        if reason is not None:
            stats[1] += 1
            continue
        stats[2] += len(members)
        stats[3] += sum(1 for m in members.values() if m[2] == "spam")
        stats[4] += sum(1 for m in members.values() if m[2] == "ham")
    got = {r.batch_time: r for r in ingest.batch_status(lines).collect()}
    assert set(got) == set(expected)
    for batch, (n_lines, n_rejected, n_messages, n_spam, n_ham) in expected.items():
        row = got[batch]
        assert (row.n_lines, row.n_rejected, row.n_messages, row.n_spam, row.n_ham) == (
            n_lines, n_rejected, n_messages, n_spam, n_ham
        )
        status = "empty" if n_messages == 0 else ("untrainable" if n_spam == 0 or n_ham == 0 else "ok")
        assert row.status == status


def test_class_audit_and_lengths(spark, odd):
    lines = read_feed_lines(spark, odd)
    expected = brute.messages([r.asDict() for r in lines.collect()])
    audit = {(r.feed, r.feature2): (r.n_messages, r.valid) for r in ingest.class_value_audit(lines).collect()}
    counts: dict = {}
    for _, feed, _, _, cls in expected.values():
        counts[(feed, cls)] = counts.get((feed, cls), 0) + 1
    assert audit == {k: (n, k[1] in ("spam", "ham")) for k, n in counts.items()}
    lengths = {(r.line_id, r.msg_key): r.length for r in ingest.message_lengths(lines).collect()}
    assert lengths == {k: len(v[3]) for k, v in expected.items()}


def test_messages_are_parsed_once(spark, sf0001):
    messages = ingest.messages_of_distinct_lines(read_feed_lines(spark, sf0001))
    plan = messages._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(ArrayType(MapType") == 1
