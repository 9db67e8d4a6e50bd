"""Text features in long form: tokens, vocabularies, IDF, TF-IDF, labels and vectors.

The model input of a message is its TF-IDF vector over a vocabulary followed by
the raw text length as the last dimension.  Vocabularies are either fitted once
on the labelled corpus (frozen features) or per one-second batch (the refit
jobs).  Everything stays in long, sparse form ``(doc, index, value)`` until a
model needs vectors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamsift.functions.frames import with_totals
from spamsift.functions.text import terms, text_length, tokenize
from spamsift.operators import ingest
from spamsift.operators.ranking import top_k

# Largest vocabulary kept, as in Spark ML's CountVectorizer default.
VOCAB_SIZE = 1 << 18

MESSAGE_KEY = ["line_id", "msg_key"]


# ---------------------------------------------------------------- tokens


def message_tokens(messages: DataFrame) -> DataFrame:
    """Tokens of each message text (``feature1``)."""
    return messages.select(*MESSAGE_KEY, tokenize(F.col("feature1")).alias("tokens"))


def stop_word_removal(messages: DataFrame) -> DataFrame:
    """Terms of each message: tokens without English stop words, order and repeats kept."""
    with_terms = messages.select(*MESSAGE_KEY, terms(F.col("feature1")).alias("terms"))
    return with_terms.withColumn("n_terms", F.size("terms").cast("int"))


def term_frequencies(docs: DataFrame, key_cols: list[str], text_col: str, group_cols: list[str] = ()) -> DataFrame:
    """Occurrences of each term in each document: ``(*group_cols, *key_cols, term, tf)``.

    A document's terms are exploded in place, so the partial aggregation before
    the shuffle already folds them to one row per (document, term).
    """
    exploded = docs.select(*group_cols, *key_cols, F.explode(terms(F.col(text_col))).alias("term"))
    return exploded.groupBy(*group_cols, *key_cols, "term").agg(F.count(F.lit(1)).alias("tf"))


# ---------------------------------------------------------------- vocabularies


def fit_vocabulary(tf: DataFrame, group_cols: list[str] = (), max_terms: int = VOCAB_SIZE) -> DataFrame:
    """Vocabulary per group: ``(*group_cols, term, term_index, count, doc_freq)``.

    ``count`` is the total occurrences, ``doc_freq`` the documents holding the
    term.  ``term_index`` orders by count descending, then term ascending (code
    point order), from 0; only the first ``max_terms`` are kept.
    """
    stats = tf.groupBy(*group_cols, "term").agg(
        F.sum("tf").cast("long").alias("count"), F.count(F.lit(1)).alias("doc_freq")
    )
    ranked = top_k(
        stats,
        list(group_cols),
        [F.col("count").desc(), F.col("term").asc()],
        max_terms,
        rank_name="_rank",
        salt_on=F.col("term"),
    )
    return ranked.select(
        *group_cols, "term", (F.col("_rank") - 1).cast("int").alias("term_index"), "count", "doc_freq"
    )


def idf_column(n_docs: Column, doc_freq: Column) -> Column:
    """Smoothed inverse document frequency ``ln((N+1)/(df+1))``; a term in every document weighs 0."""
    return F.log((n_docs + F.lit(1)).cast("double") / (doc_freq + F.lit(1)).cast("double"))


def tf_idf_long(tf: DataFrame, weights: DataFrame, join_cols: list[str]) -> DataFrame:
    """Term counts times IDF at each vocabulary index; terms outside the vocabulary drop out."""
    joined = tf.join(weights.select(*join_cols, "term_index", "idf"), join_cols)
    return joined.withColumn("tfidf", F.col("tf").cast("double") * F.col("idf"))


# ---------------------------------------------------------------- corpus (frozen) features


def corpus_documents(corpus: DataFrame) -> DataFrame:
    """Corpus documents: rows with a body."""
    return corpus.where(F.col("body").isNotNull())


def corpus_vocabulary(corpus: DataFrame, max_terms: int = VOCAB_SIZE) -> DataFrame:
    """Frozen vocabulary over the corpus: term, term_index, count, doc_freq, idf."""
    docs = corpus_documents(corpus)
    tf = term_frequencies(docs, ["msg_id"], "body")
    vocab = fit_vocabulary(tf, max_terms=max_terms)
    n_docs = docs.agg(F.count(F.lit(1)).alias("n_docs"))
    return with_totals(vocab, n_docs).select(
        "term", "term_index", "count", "doc_freq", idf_column(F.col("n_docs"), F.col("doc_freq")).alias("idf")
    )


def corpus_vectors_long(corpus: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Long-form corpus vectors ``(msg_id, index, value)`` with the body length at index V."""
    docs = corpus_documents(corpus)
    tf = term_frequencies(docs, ["msg_id"], "body")
    entries = tf_idf_long(tf, vocabulary, ["term"]).select(
        "msg_id", F.col("term_index").alias("index"), F.col("tfidf").alias("value")
    )
    size = vocabulary.agg(F.count(F.lit(1)).cast("int").alias("vocab_size"))
    lengths = with_totals(docs.select("msg_id", text_length(F.col("body")).cast("double").alias("value")), size)
    length_entries = lengths.select("msg_id", F.col("vocab_size").alias("index"), "value")
    return entries.unionByName(length_entries)


def scaler_stats(vectors_long: DataFrame, n_docs: DataFrame) -> DataFrame:
    """Per-dimension mean and population standard deviation (0 reported as 1.0).

    Absent entries count as 0, so sums over the stored entries divided by the
    number of documents give the moments.
    """
    sums = vectors_long.groupBy("index").agg(
        F.sum("value").alias("s1"), F.sum(F.col("value") * F.col("value")).alias("s2")
    )
    n = F.col("n_docs").cast("double")
    mean = F.col("s1") / n
    variance = F.greatest(F.col("s2") / n - mean * mean, F.lit(0.0))
    std = F.sqrt(variance)
    return (
        with_totals(sums, n_docs)
        .where(F.col("s2") > 0)
        .select(
            F.col("index").cast("int").alias("index"),
            mean.alias("mean"),
            F.when(std > 0, std).otherwise(F.lit(1.0)).alias("std"),
        )
    )


# ---------------------------------------------------------------- per-batch (refit) features


def labelled_messages(messages: DataFrame) -> DataFrame:
    """Messages whose class is exactly 'spam' or 'ham'."""
    return messages.where(F.col("feature2").isin(*ingest.LABELLED))


def batch_label_counts(labelled: DataFrame) -> DataFrame:
    """Per batch: labelled messages, spam, ham, the label order and the positive class."""
    counts = labelled.groupBy("batch_time").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(F.col("feature2") == ingest.SPAM).alias("n_spam"),
        F.count_if(F.col("feature2") == ingest.HAM).alias("n_ham"),
    )
    ham_first = F.col("n_ham") >= F.col("n_spam")
    return counts.select(
        "batch_time",
        "n_docs",
        "n_spam",
        "n_ham",
        F.when(ham_first, F.lit(ingest.HAM)).otherwise(F.lit(ingest.SPAM)).alias("first_class"),
        F.when(ham_first, F.lit(ingest.SPAM)).otherwise(F.lit(ingest.HAM)).alias("positive_class"),
    )


def trainable_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labelled messages of trainable batches (both classes present) and those batches.

    Returns ``(docs, batches)``: docs carry ``label`` (0.0 for the batch's more
    frequent class, ties to 'ham'); batches carry n_docs and the class order.
    """
    labelled = labelled_messages(messages)
    batches = batch_label_counts(labelled).where((F.col("n_spam") > 0) & (F.col("n_ham") > 0))
    docs = labelled.join(batches.select("batch_time", "first_class"), "batch_time").withColumn(
        "label", F.when(F.col("feature2") == F.col("first_class"), F.lit(0.0)).otherwise(F.lit(1.0))
    )
    return docs.drop("first_class"), batches


def label_index(docs: DataFrame) -> DataFrame:
    return docs.select(*MESSAGE_KEY, "feature2", "label")


def batch_vocabulary(docs: DataFrame, max_terms: int = VOCAB_SIZE) -> tuple[DataFrame, DataFrame]:
    """Per-batch term frequencies and vocabulary: ``(tf, vocabulary)``."""
    tf = term_frequencies(docs, MESSAGE_KEY, "feature1", ["batch_time"])
    return tf, fit_vocabulary(tf, ["batch_time"], max_terms)


def batch_idf(vocabulary: DataFrame, batches: DataFrame) -> DataFrame:
    """Per-batch IDF over all the batch's labelled messages, before any split."""
    joined = vocabulary.join(batches.select("batch_time", "n_docs"), "batch_time")
    return joined.withColumn("idf", idf_column(F.col("n_docs"), F.col("doc_freq")))


def batch_vectors_long(docs: DataFrame, tf: DataFrame, weights: DataFrame) -> DataFrame:
    """Long-form model input per message: non-zero TF-IDF entries, then the length at index V.

    Columns: batch_time, line_id, msg_key, index, value, size, label.
    """
    counts = weights.groupBy("batch_time").agg(F.count(F.lit(1)).cast("int").alias("vocab_size"))
    sizes = (
        docs.select("batch_time")
        .distinct()
        .join(counts, "batch_time", "left")
        .select("batch_time", F.coalesce(F.col("vocab_size"), F.lit(0)).alias("vocab_size"))
    )
    entries = (
        tf_idf_long(tf, weights, ["batch_time", "term"])
        .where(F.col("tfidf") != 0.0)
        .select("batch_time", *MESSAGE_KEY, F.col("term_index").alias("index"), F.col("tfidf").alias("value"))
    )
    lengths = docs.select(
        "batch_time", *MESSAGE_KEY, text_length(F.col("feature1")).cast("double").alias("value")
    )
    length_entries = lengths.join(sizes, "batch_time").select(
        "batch_time", *MESSAGE_KEY, F.col("vocab_size").alias("index"), "value"
    )
    labels = docs.select(*MESSAGE_KEY, "label")
    return (
        entries.unionByName(length_entries)
        .join(sizes, "batch_time")
        .withColumn("size", F.col("vocab_size") + F.lit(1))
        .drop("vocab_size")
        .join(labels, MESSAGE_KEY)
    )


def pack_vectors(vectors_long: DataFrame, key_cols: list[str], carry_cols: list[str] = ()) -> DataFrame:
    """Group long-form entries into parallel ``indices`` (ascending) and ``values`` arrays per document."""
    packed = vectors_long.groupBy(*key_cols).agg(
        *[F.first(c).alias(c) for c in carry_cols],
        F.max("size").alias("size"),
        F.array_sort(F.collect_list(F.struct(F.col("index").cast("int").alias("i"), F.col("value").alias("v")))).alias(
            "_entries"
        ),
    )
    return packed.select(
        *key_cols,
        *carry_cols,
        "size",
        F.transform("_entries", lambda e: e["i"]).alias("indices"),
        F.transform("_entries", lambda e: e["v"]).alias("values"),
    )
