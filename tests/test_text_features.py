"""Tokens, stop words, vocabularies, IDF and vectors."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from spamsift.functions.text import english_stop_words, remove_stop_words, text_length, tokenize
from spamsift.operators import features, ingest
from spamsift.sources.tables import read_feed_lines, read_mail_corpus
from tests import brute

TOKEN_CASES = [
    (" a b ", ["", "a", "b"], 5),
    ("", [""], 0),
    (" ", [], 1),
    ("a\r\nb", ["a", "", "b"], 4),
    ("a\xa0b", ["a\xa0b"], 3),
    ("a\x0bb", ["a", "b"], 3),
    ("É😀", ["é😀"], 2),
    ("ΟΔΟΣ İ", ["οδος", "i̇"], 6),
    ("Win  a prize!", ["win", "", "a", "prize!"], 13),
]


def test_tokenize_cases(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TOKEN_CASES], "t string")
    got = df.select("t", tokenize(F.col("t")).alias("tokens"), text_length(F.col("t")).alias("n")).collect()
    for row, (_, tokens, length) in zip(got, TOKEN_CASES):
        assert row.tokens == tokens, row.t
        assert row.n == length, row.t


def test_stop_word_list_matches_spark_default(spark):
    assert list(english_stop_words()) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(english_stop_words()) == 181


def test_stop_word_removal_keeps_order_repeats_and_empty(spark):
    df = spark.createDataFrame([(["the", "win", "", "the.", "win", "and", "you"],)], "tokens array<string>")
    assert df.select(remove_stop_words(F.col("tokens")).alias("t")).first().t == ["win", "", "the.", "win"]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_same_as_spark_ml_stages(spark, data_root, folder):
    messages = ingest.envelope_messages(read_feed_lines(spark, f"{data_root}/{folder}"))
    ours = messages.select("line_id", "msg_key", tokenize(F.col("feature1")).alias("ours"))
    staged = Tokenizer(inputCol="feature1", outputCol="theirs").transform(messages)
    staged = StopWordsRemover(inputCol="theirs", outputCol="theirs_terms").transform(staged)
    joined = ours.join(staged, ["line_id", "msg_key"]).withColumn(
        "ours_terms", remove_stop_words(F.col("ours"))
    )
    mismatched = joined.where((F.col("ours") != F.col("theirs")) | (F.col("ours_terms") != F.col("theirs_terms")))
    assert mismatched.count() == 0


def test_tokens_match_python(spark, odd):
    messages = ingest.envelope_messages(read_feed_lines(spark, odd))
    for row in features.message_tokens(messages).join(messages, ["line_id", "msg_key"]).collect():
        assert row.tokens == brute.tokenize(row.feature1)


def test_corpus_vocabulary_matches_python(spark, sf001):
    corpus = read_mail_corpus(spark, sf001)
    stop = set(english_stop_words())
    docs = [r.body for r in corpus.collect() if r.body is not None]
    counts, doc_freq = Counter(), Counter()
    for body in docs:
        terms = [t for t in brute.tokenize(body) if t not in stop]
        counts.update(terms)
        doc_freq.update(set(terms))
    order = sorted(counts, key=lambda t: (-counts[t], t))
    got = {r.term: r for r in features.corpus_vocabulary(corpus).collect()}
    assert set(got) == set(counts)
    for index, term in enumerate(order):
        row = got[term]
        assert (row["term_index"], row["count"], row["doc_freq"]) == (index, counts[term], doc_freq[term])
        assert row.idf == pytest.approx(math.log((len(docs) + 1) / (doc_freq[term] + 1)))


def test_small_batch_vectors(spark):
    # Invented four-message batch; the vocabulary ties break by term.
    rows = [
        (0, "0", "Win cash cash now", "spam"),
        (1, "0", "the meeting at noon", "ham"),
        (2, "0", "win  a prize!", "spam"),
        (3, "0", "Meeting notes", "ham"),
    ]
    messages = spark.createDataFrame(rows, "line_id long, msg_key string, feature1 string, feature2 string").withColumn(
        "batch_time", F.lit("2026-03-02 09:00:00").cast("timestamp")
    )
    docs, batches = features.trainable_messages(messages)
    tf, vocabulary = features.batch_vocabulary(docs)
    vocab = {r.term: r.term_index for r in vocabulary.collect()}
    assert sorted(vocab, key=vocab.get) == ["cash", "meeting", "win", "", "noon", "notes", "prize!"]
    weights = features.batch_idf(vocabulary, batches)
    vectors = features.batch_vectors_long(docs, tf, weights)
    got = {}
    for r in vectors.collect():
        got.setdefault(r["line_id"], {})[r["index"]] = round(r["value"], 6)
        assert r.size == 8
    assert got[0] == {0: 1.832581, 2: 0.510826, 7: 17.0}
    assert got[1] == {1: 0.510826, 4: 0.916291, 7: 19.0}
    assert got[2] == {2: 0.510826, 3: 0.916291, 6: 0.916291, 7: 13.0}
    assert got[3] == {1: 0.510826, 5: 0.916291, 7: 13.0}
    labels = {r.line_id: r.label for r in features.label_index(docs).collect()}
    assert labels == {0: 1.0, 1: 0.0, 2: 1.0, 3: 0.0}
