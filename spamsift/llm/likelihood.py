"""Log-likelihood of whole texts from a lattice of subwords.

Every word can be spelled by the pieces of an existing subword vocabulary in many ways, and a word
of the corpus also as one arc of its own.  A text's probability sums over all these ways, and over two
ways to draw words: by the corpus's shares, or by shares of the text's own that vary around them, so
that a rare word seen once may well come again.  Piece
weights start from the vocabulary's scores and are fitted to the corpus by expectation steps over
its distinct words; the sums run forwards (and backwards) in log space for many words at once.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.common import WordHashes, mix, stored, text_bytes

VOCABULARY = "piece_bpe_32k.model"
FITTING_STEPS = 2
# Words that make up this share of all training tokens or more are looked up in memory; there can
# be no more than a million of them.  All others are joined.
FREQUENT_SHARE = 1e-6
WORDS_PER_STEP = 4_000
# How firmly a text's own word shares keep to the corpus's: as if this many words had been read.
FIRMNESS = 2_000.0
# Stands for a text's end; no word can contain a space.
END = b" "
STEP = np.uint64(0x9E3779B97F4A7C15)


def vocabulary(path: str) -> tuple[list[bytes], np.ndarray]:
    """Pieces of a subword vocabulary in lower case (``▁`` as a space), every single byte, and log weights.

    Scores of merge vocabularies are ranks; as for words, a piece's share falls with its rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ranks: dict[bytes, float] = {}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            piece = model.id_to_piece(i).replace("▁", " ").encode().lower()
            if piece and b" " not in piece[1:]:
                ranks[piece] = min(ranks.get(piece, np.inf), -model.get_score(i))
    for byte in range(256):
        ranks.setdefault(bytes([byte]), float(model.get_piece_size()))
    weights = -np.log(np.array(list(ranks.values())) + 10)
    return list(ranks), weights - np.log(np.exp(weights).sum())


class Lattice:
    """Sums over all spellings of words by weighted pieces."""

    def __init__(self, pieces: list[bytes], weights: np.ndarray):
        keys = np.zeros(len(pieces), np.uint64)
        self.longest = max(map(len, pieces))
        for size in range(1, self.longest + 1):
            own = [i for i, piece in enumerate(pieces) if len(piece) == size]
            if own:
                keys[own] = self.keys(np.frombuffer(b"".join(pieces[i] for i in own), np.uint8).reshape(-1, size))[size - 1][:, 0]
        self.order = np.argsort(keys)
        self.sorted = keys[self.order]
        self.weights = np.append(weights, -np.inf)

    def keys(self, codes: np.ndarray) -> list[np.ndarray]:
        """Hashes of all parts of each row of ``codes``: one array for each length, by start."""
        out = [mix(codes.astype(np.uint64) + STEP)]
        while len(out) < min(self.longest, codes.shape[1]):
            out.append(mix(out[-1][:, :-1] * STEP + out[0][:, len(out) :]))
        return out

    def arcs(self, codes: np.ndarray) -> np.ndarray:
        """Piece numbers by word, end and length; the last number stands for none."""
        n, length = codes.shape
        found = np.full((n, length + 1, min(self.longest, length)), len(self.order), np.int64)
        for size, keys in enumerate(self.keys(codes), 1):
            at = np.minimum(np.searchsorted(self.sorted, keys), len(self.order) - 1)
            found[:, size:, size - 1] = np.where(self.sorted[at] == keys, self.order[at], len(self.order))
        return found

    @staticmethod
    def _sum(logs: np.ndarray) -> np.ndarray:
        top = logs.max(axis=1)
        return top + np.log(np.exp(logs - top[:, None]).sum(axis=1))

    def forward(self, arcs: np.ndarray) -> np.ndarray:
        """Log sums over the spellings of every beginning of each word."""
        logs = np.full(arcs.shape[:2], 0.0)
        for end in range(1, arcs.shape[1]):
            sizes = np.arange(1, min(end, self.longest) + 1)
            logs[:, end] = self._sum(logs[:, end - sizes] + self.weights[arcs[:, end, sizes - 1]])
        return logs

    def expected(self, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used in the words, given their counts and all spellings."""
        arcs = self.arcs(codes)
        length = codes.shape[1]
        before = self.forward(arcs)
        after = np.zeros_like(before)
        for start in range(length - 1, -1, -1):
            sizes = np.arange(1, min(length - start, self.longest) + 1)
            after[:, start] = self._sum(after[:, start + sizes] + self.weights[arcs[:, start + sizes, sizes - 1]])
        used = np.zeros(len(self.weights))
        for end in range(1, length + 1):
            sizes = np.arange(1, min(end, self.longest) + 1)
            own = arcs[:, end, sizes - 1]
            share = np.exp(before[:, end - sizes] + self.weights[own] + (after[:, end] - before[:, -1])[:, None]) * counts[:, None]
            used += np.bincount(own.ravel(), share.ravel(), len(used))
        return used[:-1]


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and codes (a space first) of words of one length at a time."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        step = max(1, WORDS_PER_STEP * 10 // (int(length) + 1))
        for start in range(0, len(own), step):
            at = own[start : start + step]
            yield at, np.frombuffer(b"".join(b" " + words[i] for i in at), np.uint8).reshape(len(at), -1)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words of the texts with their training counts, summed over some ten thousand texts."""
    for batch in batches:
        learned = batch["learn"].to_numpy(bool)
        learn = batch["text"][learned]
        counts = Counter(dict.fromkeys((w for text in batch["text"][~learned] for w in text.lower().split()), 0))
        for text in learn:
            counts.update(text.lower().split())
        counts[END] = len(learn)
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})


def _keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    memo = WordHashes()
    for batch in batches:
        yield batch.assign(key=memo.of(batch["word"].tolist()).view(np.int64))


def _fitted(words: DataFrame, pieces: list[bytes], weights: np.ndarray) -> np.ndarray:
    """Piece weights after one more expectation step over the distinct training words."""
    sent = words.sparkSession.sparkContext.broadcast((pieces, weights))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(*sent.value)
        used = np.zeros(len(sent.value[0]))
        for batch in batches:
            for at, codes in _by_length(batch["word"].tolist()):
                used += lattice.expected(codes, np.ones(len(at)))
        yield pd.DataFrame({"piece": np.flatnonzero(used), "used": used[used > 0]})

    learned = words.filter((F.col("n") > 0) & (F.col("word") != F.lit(END))).select("word").mapInPandas(run, "piece int, used double")
    used = np.full(len(pieces), 1e-3)  # so that no byte becomes impossible
    for row in learned.groupBy("piece").agg(F.sum("used").alias("used")).toLocalIterator():
        used[row.piece] += row.used
    return np.log(used) - np.log(used.sum())


def _weighed(words: DataFrame, pieces: list[bytes], weights: np.ndarray, total: int, distinct: int, discount: float) -> DataFrame:
    """Key, training count and log10 probability of every word, and its smoothed share as a baseline.

    A known word's own arc has its share of the training tokens less a discount; what the discounts
    free goes to the spellings, and a thousandth of it to the end.
    """
    sent = words.sparkSession.sparkContext.broadcast((pieces, weights))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(*sent.value)
        memo = WordHashes()
        for batch in batches:
            words = batch["word"].tolist()
            spelled = np.zeros(len(batch))
            for at, codes in _by_length(words):
                spelled[at] = lattice.forward(lattice.arcs(codes))[:, -1]
            spelled = np.where([w == END for w in words], np.log(1e-3), spelled + np.log(0.999))
            n = batch["n"].to_numpy(float)
            with np.errstate(divide="ignore"):
                own = np.log(np.maximum(n - discount, 0) / max(total, 1))
            score = np.logaddexp(own, np.log(max(discount * distinct, 0.5) / max(total, 1)) + spelled) / np.log(10)
            yield pd.DataFrame({"key": memo.of(words).view(np.int64), "n": batch["n"], "score": score, "base": np.log10((n + 1) / (total + distinct + 1))})

    return words.mapInPandas(run, "key bigint, n bigint, score double, base double")


def _parts(known: Broadcast):
    """Per text one row with the sums of its frequent words, and a row for each other word."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo, frequent = WordHashes(), known.value
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                keys, times, others, sums = [], [], [], []
                for text in part["text"]:
                    counts = Counter(text.lower().split())
                    counts[END] = 1
                    n_known = score = base = own = 0
                    before = len(keys)
                    for word, n in counts.items():
                        found = frequent.get(word)
                        if found is None:
                            keys.append(memo[word])
                            times.append(n)
                        else:
                            n_known += n
                            score += n * found[0]
                            base += n * found[1]
                            own += math.lgamma(found[2] + n) - math.lgamma(found[2]) if n > 1 else found[3]
                    own -= math.lgamma(FIRMNESS + counts.total()) - math.lgamma(FIRMNESS)
                    others.append(len(keys) - before)
                    sums.append((memo.hashed(text), counts.total(), n_known, score, base, own / math.log(10)))
                texts = pd.DataFrame(sums, columns=["key", "times", "n_known", "score", "base", "own"]).astype({"key": "uint64"})
                texts = texts.assign(doc_id=part["doc_id"].array, learn=part["learn"].array, text_key=texts["key"].to_numpy().view(np.int64))
                rest = texts[["doc_id", "learn", "text_key"]].loc[np.repeat(texts.index, others)].assign(key=np.array(keys, np.uint64), times=np.array(times, np.int64))
                both = pd.concat([texts, rest])
                yield both.assign(key=both["key"].to_numpy(np.uint64).view(np.int64))

    return run


def score_texts(docs: DataFrame, learn: Column, vocabulary_path: str) -> DataFrame:
    """Log10 probability of every whole text, learned from the rows where ``learn`` holds.

    Texts are lower-cased (A-Z) and cut at ASCII white space; an end follows the last word and counts
    as a token.  One row per input row: ``doc_id, learned, n_tokens, n_known, train_tokens,
    base_score, score``; ``base_score`` is that of word shares with one added to each count.  A null
    text is empty and has its end only; rows with a null ``doc_id`` are scored too.
    """
    read = text_bytes(docs.withColumn("learn", F.coalesce(learn, F.lit(False))), "doc_id", "learn")
    counted = read.select("text", "learn").mapInPandas(_count, "word binary, n bigint")
    words = stored(counted.groupBy("word").agg(F.sum("n").alias("n")), "words")
    facts = words.agg(F.coalesce(F.sum("n"), F.lit(0)), *(F.count_if(F.col("n") == k) for k in (0, 1, 2)), F.count("*")).first()
    total, unseen, once, twice, distinct = facts
    pieces, weights = vocabulary(vocabulary_path)
    for _ in range(FITTING_STEPS):
        weights = _fitted(words, pieces, weights)
    weighed = stored(_weighed(words, pieces, weights, total, distinct - unseen, (once + 1) / (once + 2 * twice + 2)), "word-scores")
    frequent = words.filter(F.col("n") >= F.greatest(F.lit(1), F.lit(FREQUENT_SHARE * total)))
    keyed = frequent.select("word").mapInPandas(_keys, "word binary, key bigint").join(weighed, "key")
    known = {bytes(r.word): (r.score, r.base, FIRMNESS * 10**r.score, math.log(FIRMNESS * 10**r.score)) for r in keyed.select("word", "score", "base").toLocalIterator()}
    parts = read.mapInPandas(
        _parts(docs.sparkSession.sparkContext.broadcast(known)),
        "doc_id bigint, learn boolean, text_key bigint, key bigint, times bigint, n_known double, score double, base double, own double",
    )
    other = weighed.select("key", F.col("n").alias("word_n"), F.col("score").alias("word_score"), F.col("base").alias("word_base"))
    whole = F.col("n_known").isNotNull()
    weight = F.lit(FIRMNESS) * F.pow(F.lit(10.0), "word_score")
    again = F.aggregate(F.sequence(F.lit(1), F.col("times") - 1), F.lit(0.0), lambda done, j: done + F.log10(weight + j))
    own = F.log10(weight) + F.when(F.col("times") > 1, again).otherwise(0.0)
    summed = (
        parts.join(other, "key", "left")
        .groupBy("doc_id", "learn", "text_key")
        .agg(
            F.count_if(whole).alias("copies"),
            F.sum(F.when(whole, F.col("times"))).alias("n_tokens"),
            F.sum(F.when(whole, F.col("n_known")).when(F.col("word_n") > 0, F.col("times")).otherwise(0)).alias("n_known"),
            F.sum(F.when(whole, F.col("base")).otherwise(F.col("times") * F.col("word_base"))).alias("base_score"),
            F.sum(F.when(whole, F.col("score")).otherwise(F.col("times") * F.col("word_score"))).alias("score"),
            F.sum(F.when(whole, F.col("own")).otherwise(own)).alias("own"),
        )
    )
    each = lambda name, kind: (F.col(name) / F.col("copies")).cast(kind).alias(name)
    better, worse = F.greatest("score", "own") / F.col("copies"), F.least("score", "own") / F.col("copies")
    either = better + F.log10((1 + F.pow(F.lit(10.0), worse - better)) / 2)
    rows = summed.withColumn("either", either).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return rows.select("doc_id", F.col("learn").alias("learned"), each("n_tokens", "long"), each("n_known", "long"), F.lit(total).cast("long").alias("train_tokens"), each("base_score", "double"), F.col("either").alias("score"))


def document_likelihoods(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Likelihood of every document; a seventh of them is held out from learning."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    learn = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) != 2
    scored = score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), learn, path)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
