"""Alignment of two tokenizers over the same texts, to carry token-level data from one to the other.

Both token sequences cover the same bytes.  Where a token of each ends at the same byte, a group
ends.  Most groups hold one token of each side, so the two lists of token ends are equal over long
stretches once one is shifted: probes of doubling length jump over these.  Only where a probe
fails are tokens compared one by one, up to the next common end, which gives the next shift.
"""

from __future__ import annotations

import functools
import hashlib
import math
import os
import re
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.bpe import RANK_FILE, SPLIT_PATTERN, Codec
from spamsift.llm.common import stored, text_bytes

PIECE_FILE = "piece_bpe_32k.model"
# The library's splitter runs out of stack on far longer white space; such texts take the slower encoder.
LONG_SPACE = re.compile(r"\s{10000}")
# Id pairs that are looked up at once: links stay where they are, and the table of pairs comes to them slice by slice.
SLICE = 1_000_000
GROUPS = "doc_id bigint, a_ids array<int>, b_ids array<int>, a_groups array<int>, b_groups array<int>"
MEASURES = "doc_id bigint, row bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs array<bigint>, times array<int>"


def overlaps(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Positions of every two tokens that overlap, in order, from the ends of both sides' tokens."""
    left, right, i, shift, size = [], [], 0, 0, len(a)
    while i < size:
        start, step = i, 1
        while i < size and a[i : i + step] == b[i + shift : i + shift + step]:
            i += step
            step *= 2
        while step > 1:
            step //= 2
            if a[i : i + step] == b[i + shift : i + shift + step]:
                i += step
        i = min(i, size)
        left += range(start, i)
        right += range(start + shift, i + shift)
        if i < size:
            j = i + shift
            while True:
                left.append(i)
                right.append(j)
                if a[i] == b[j]:
                    break
                if a[i] < b[j]:
                    i += 1
                else:
                    j += 1
            i += 1
            shift = j + 1 - i
    return left, right


class Pair:
    """Two tokenizers: ``a`` by a byte-level rank file, ``b`` by a sentence-piece model that adds a leading space."""

    def __init__(self, rank_lines: bytes, piece_model: bytes):
        self.codec = Codec(rank_lines)
        ranks = self.codec.ranks
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(n[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", n) else n.replace("▁", " ").encode() for n in names]
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for entry, rank in ranks.items():
            self.a_bytes[rank] = entry

    def encode_a(self, text: str) -> list[int]:
        if len(text) > 10_000 and LONG_SPACE.search(text):
            return self.codec.encode(text).tolist()
        return self.a.encode_ordinary(text)

    def tokens(self, texts: list[str]) -> Iterator[tuple[list[int], list[int], list[int], list[int]]]:
        """Ids of both sides and the positions of overlapping tokens; all empty where a side changes the text."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            whole = f" {text}"
            a = self.encode_a(whole) if text else []
            parts_a, parts_b = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
            if text and b"".join(parts_a) == b"".join(parts_b) == whole.encode():
                yield a, b, *overlaps(list(accumulate(map(len, parts_a))), list(accumulate(map(len, parts_b))))
            else:
                yield [], [], [], []


def group_numbers(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group of each token of both sides: a new one starts where an overlap shares no token with the one before."""
    new = (np.diff(left, prepend=-1) > 0) & (np.diff(right, prepend=-1) > 0)
    group = np.cumsum(new) - 1
    return group[np.diff(left, prepend=-1) > 0], group[np.diff(right, prepend=-1) > 0]


class Spelling:
    """Writes groups as ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, sizes: tuple[int, int]):
        self.inner = [np.array([f"{i},".encode() for i in range(n)], object) for n in sizes]
        self.last = [np.array([f"{i}{end}".encode() for i in range(n)], object) for n, end in zip(sizes, "|;")]

    def spell(self, ids: tuple[np.ndarray, np.ndarray], groups: tuple[np.ndarray, np.ndarray]) -> bytes:
        parts = [np.where(np.diff(g, append=g[-1] + 1) > 0, self.last[side][i], self.inner[side][i]) for side, (i, g) in enumerate(zip(ids, groups))]
        order = np.argsort(np.r_[2 * groups[0], 2 * groups[1] + 1], kind="stable")
        return b"".join(np.concatenate(parts)[order])[:-1]


def _per_text(docs: DataFrame, rank_path: str, piece_path: str, schema: str, rows: Callable) -> DataFrame:
    files = []
    for path in (rank_path, piece_path):
        with open(path, "rb") as file:
            files.append(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(files)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = Pair(*shared.value)
        write = rows(pair)
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.iloc[start : start + 200]
                found = pair.tokens([bytes(text).decode() for text in part["text"]])
                yield pd.DataFrame([(i, *write(*map(np.array, f))) for i, f in zip(part["doc_id"], found)], columns=[c.split()[0] for c in schema.split(", ")])

    return text_bytes(docs, "doc_id").mapInPandas(run, schema)


def align_documents(docs: DataFrame, rank_path: str, piece_path: str) -> DataFrame:
    """Token ids of every whole text by both tokenizers, and the group of each token.

    One row per input row: ``doc_id, a_ids, b_ids, a_groups, b_groups``.  Tokens of equal group cover the
    same bytes of the text and the space before it.  Null and empty texts, and texts that a tokenizer
    does not give back byte by byte, have no tokens; a null ``doc_id`` stays null; repeated rows are
    aligned each.
    """

    def rows(pair: Pair):
        return lambda a, b, left, right: (a, b, *group_numbers(left, right))

    return _per_text(docs, rank_path, piece_path, GROUPS, rows)


def _measures(pair: Pair) -> Callable:
    """Counts, digest and linked id pairs of a text; ``row`` tells rows of one ``doc_id`` apart."""
    spelling = Spelling((len(pair.a_bytes), len(pair.b_bytes)))
    row = iter(range(TaskContext.get().partitionId() << 36, 1 << 62))

    def write(a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple:
        if not len(a):
            return next(row), 0, 0, 0, 0, "", [], []
        groups = group_numbers(left, right)
        pairs, times = np.unique((a[left] << 32) | b[right], return_counts=True)
        digest = hashlib.sha256(spelling.spell((a, b), groups)).hexdigest()
        return next(row), len(a), len(b), groups[0][-1] + 1, len(left), digest, pairs, times

    return write


def link_strengths(docs: DataFrame, rank_path: str, piece_path: str) -> DataFrame:
    """How well the two tokenizers' ids correspond in each text, by how many documents link an id pair.

    One row per input row: ``doc_id, n_a, n_b, n_groups, n_links`` (overlapping tokens), ``n_best`` (links whose
    pair is the one found in the most documents for its first id, ties included), ``count_sum`` (documents of
    the pair, summed over links), ``groups_sha256``.  Texts without tokens (see ``align_documents``) have zeros
    and an empty digest.
    """
    texts = stored(_per_text(docs, rank_path, piece_path, MEASURES, _measures), "aligned")
    linked = texts.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = stored(linked.groupBy("pair").agg(F.count("*").alias("n_docs")).withColumn("a", F.shiftright("pair", 32)), "pairs")
    best = counts.groupBy("a").agg(F.max("n_docs").alias("most"))
    counts = stored(counts.join(best, "a").select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best")), "strengths")
    slices = math.ceil(counts.count() / SLICE) or 1
    own = F.pmod(F.xxhash64("pair"), F.lit(slices))
    rated = [linked.join(F.broadcast(counts.filter(own == i)), "pair") for i in range(slices)]
    sums = functools.reduce(DataFrame.unionAll, rated).groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))
    found = texts.drop("pairs", "times").join(sums, "row", "left")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *(F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("n_best", "count_sum")), "groups_sha256")


def tokenizer_links(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment measures of the whole documents table, to see how safely token labels carry over."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return link_strengths(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(folder, RANK_FILE), os.path.join(folder, PIECE_FILE))
