"""Toxicity scores from a factorization machine over hashed terms.

Next to a weight per term the machine learns a short vector per term; the products of two terms'
vectors score their meeting in one text, such as an insult with the mention of a group, which
single weights miss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.common import WordHashes, text_bytes

# The fit reads at most this many labelled texts, chosen by hash of their id.
SAMPLE_ROWS = 20_000
BUCKETS = 2**20
STEMS = (4, 5)
FACTORS = 4
# Adam steps; each text of a small sample is seen more often.
STEPS = 2_500
BATCH = 32
RATE = 0.05
DECAY = 1e-4
# Terms enter the machine if their log-odds in toxic texts is this many deviations from even.
EVIDENCE = 2.3
# Lower-case ASCII letters; other ASCII characters but letters and digits part words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


class TermBuckets(WordHashes):
    def hashed(self, word: bytes) -> int:
        return super().hashed(word) % BUCKETS

    def terms(self, text: bytes) -> np.ndarray:
        """Buckets of a text's words and of their beginnings, which inflected forms share."""
        words = set(text.translate(LETTERS).split())
        stems = {word[:size] + b"*" for size in STEMS for word in words if len(word) > size}
        return np.unique(self.of([*words, *stems]).astype(np.int32))


def _terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    memo = TermBuckets()
    for batch in batches:
        yield pd.DataFrame({"toxic": batch["toxic"], "terms": [memo.terms(text) for text in batch["text"]]})


def _forward(rows: np.ndarray, counted: np.ndarray, bias: float, weights: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Margins and vector sums of texts whose term numbers are ``rows``, padded where not ``counted``."""
    own = vectors[rows] * counted[..., None]
    total = own.sum(axis=1)
    return bias + (weights[rows] * counted).sum(axis=1) + 0.5 * ((total**2).sum(axis=1) - (own**2).sum(axis=(1, 2))), total


def fit(toxic: np.ndarray, terms: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Buckets that carry evidence, their weights and vectors, and the bias; by Adam on log loss."""
    n, hits = len(toxic), int(toxic.sum())
    share = (hits + 0.5) / (n + 1)
    bias = float(np.log(share / (1 - share)))
    if not 0 < hits < n:
        return np.zeros(0, np.int32), np.zeros(0), np.zeros((0, FACTORS)), bias
    flat, label = np.concatenate(terms), np.repeat(toxic, [len(t) for t in terms])
    bad, good = (np.bincount(flat[label == k], minlength=BUCKETS) for k in (1, 0))
    odds = np.log((bad + 0.5) / (hits + 1)) - np.log((good + 0.5) / (n - hits + 1))
    buckets = np.flatnonzero(np.abs(odds) >= EVIDENCE * np.sqrt(1 / (bad + 0.5) + 1 / (good + 0.5))).astype(np.int32)
    rng = np.random.default_rng(7)
    number = np.full(BUCKETS, len(buckets), np.int64)
    number[buckets] = np.arange(len(buckets))
    kept = [(r := number[t])[r < len(buckets)] for t in terms]
    state = [np.array([bias]), np.append(np.maximum(odds[buckets], 0), 0.0), np.vstack([rng.normal(0, 0.01, (len(buckets), FACTORS)), np.zeros(FACTORS)])]
    first, second = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state]
    order = np.argsort([len(k) for k in kept], kind="stable")
    batches = np.array_split(order, max(1, n // BATCH))
    step, rounds = 0, -(-STEPS // len(batches))
    for _ in range(rounds):
        for i in rng.permutation(len(batches)):
            chosen = batches[i]
            counted = np.arange(max(1, max(len(kept[j]) for j in chosen)))[None, :] < np.array([len(kept[j]) for j in chosen])[:, None]
            rows = np.full(counted.shape, len(buckets))
            rows[counted] = np.concatenate([kept[j] for j in chosen])
            margin, total = _forward(rows, counted, state[0][0], state[1], state[2])
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic[chosen]) / len(chosen)
            slopes = [np.array([error.sum()]), DECAY * state[1], DECAY * state[2]]
            np.add.at(slopes[1], rows, error[:, None] * counted)
            np.add.at(slopes[2], rows, (error[:, None] * counted)[..., None] * (total[:, None, :] - state[2][rows]))
            step += 1
            for x, slope, m, v in zip(state, slopes, first, second):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                x -= RATE * (1 - step / (rounds * len(batches) + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return buckets, state[1][:-1], state[2][:-1], float(state[0][0])


def _fit_sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches) or [pd.DataFrame({"toxic": [], "terms": []})])
    buckets, weights, vectors, bias = fit(rows["toxic"].to_numpy(np.int64), [np.asarray(t, np.int32) for t in rows["terms"]] or [np.zeros(0, np.int32)])
    yield pd.DataFrame({"buckets": [buckets], "weights": [weights], "vectors": [vectors.ravel()], "bias": [bias]})


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Fit the machine on up to ``sample_rows`` texts of ``docs`` whose ``doc_id`` has a 0/1 ``toxic`` label."""
    known = labels.filter("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("bigint").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = text_bytes(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "toxic")
    found = texts.mapInPandas(_terms, "toxic bigint, terms array<int>").repartition(1)
    row = found.mapInPandas(_fit_sample, "buckets array<int>, weights array<double>, vectors array<double>, bias double").first()
    return np.array(row.buckets, np.int64), np.array(row.weights), np.array(row.vectors).reshape(-1, FACTORS), row.bias


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, np.ndarray, float], *columns: str) -> DataFrame:
    """``columns`` and the ``score`` (0 to 1, higher: likelier toxic) of every text; null texts count as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rest = docs.select(*columns).schema

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets, weights, vectors, bias = sent.value
        number = np.full(BUCKETS, -1, np.int32)
        number[buckets] = np.arange(len(buckets))
        memo = TermBuckets()
        for batch in batches:
            margins = []
            for text in batch["text"]:
                rows = number[memo.terms(text)]
                rows = rows[rows >= 0]
                own = vectors[rows]
                margins.append(bias + weights[rows].sum() + 0.5 * ((own.sum(axis=0) ** 2).sum() - (own**2).sum()))
            yield batch[list(columns)].assign(score=1 / (1 + np.exp(-np.clip(np.array(margins, float), -30, 30))))

    return text_bytes(docs, *columns).mapInPandas(run, rest.add("score", "double"))


def _remainder(modulus: int):
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(modulus))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those scored 0.5 or more; learns from labels outside the held-out fifth.

    Rows with a null ``doc_id`` or without text are kept unless the score says otherwise.
    """
    scored = score(docs, train(docs, labels.filter(_remainder(5) != 0)), "doc_id")
    return docs.join(scored.filter("score >= 0.5").select("doc_id").distinct(), "doc_id", "leftanti").select(docs.columns)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and verdict for every document; a fifth of the labels is held out to measure them."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    scored = score(docs, train(docs, labels.filter(_remainder(5) != 0)), "doc_id")
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
