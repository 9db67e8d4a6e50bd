"""Benchmark questions inside documents, also with other numbers, names or units.

Both sides become templates: numbers, names (capitalised words inside a sentence) and units give
way to typed placeholders.  Five-word template windows of the questions are looked up by hash
among the windows of every document; the values that fill the placeholders must then match one
to one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.common import WordHashes, text_bytes, window_hashes

WINDOW = 5
SHARE = 0.8
# Questions looked up in one pass over the documents; more are taken in further passes.
QUESTIONS_PER_PASS = 20_000
UNITS = frozenset("mm cm m km in ft mi mg g kg lb oz ml l s sec min h hr hours minutes seconds days miles meters metres grams dollars euros cents percent".encode().split())
NUMBER = re.compile(rb"[$\xa3\xe2\x82\xac]*[+-]?\d[\d.,:/]*%?")
EDGES = b".,;:!?()[]{}\"'"
# The low bits of a word's hash: it is a placeholder, it has a capital, it ends a sentence.
SLOT, CAPITAL, STOP = 1, 2, 4
NAME = np.uint64(0x6E616D65 << 3 | SLOT)


class TemplateWords(WordHashes):
    """Hashes of words as they stand in a template, with three flags."""

    def hashed(self, word: bytes) -> int:
        bare = word.strip(EDGES)
        kind = b"<number>" if NUMBER.fullmatch(bare) else b"<unit>" if bare.lower() in UNITS else None
        flags = SLOT * (kind is not None) | CAPITAL * bare.decode()[:1].isupper() | STOP * word.rstrip(b"\"')").endswith((b".", b"!", b"?"))
        return super().hashed(kind or bare.lower()) & ~7 | flags

    def template(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Template words, and which of them are placeholders."""
        marked = self.of(words)
        flags = marked & np.uint64(7)
        inside = np.r_[False, flags[:-1] & np.uint64(STOP) == 0][: len(words)]
        names = inside & (flags & np.uint64(CAPITAL | SLOT) == CAPITAL)
        return np.where(names, NAME, marked >> np.uint64(3)), names | (flags & np.uint64(SLOT) > 0)


def consistent(question: list[bytes], words: list[bytes], slots: np.ndarray, places: list[tuple[int, int]]) -> tuple[float, bool]:
    """Share of placeholder values that map one to one over the matched windows, and whether any differs."""
    pairs = Counter({(question[i + k].strip(EDGES), words[j + k].strip(EDGES)) for i, j in places for k in range(WINDOW) if slots[i + k]})
    if not pairs:
        return 1.0, False
    left, right = Counter(a for a, _ in pairs), Counter(b for _, b in pairs)
    return sum(left[a] == right[b] == 1 for a, b in pairs) / len(pairs), any(a != b for a, b in pairs)


def alignments(hits: list[tuple[int, int]], asked: int, reach: int) -> Iterator[list[tuple[int, int]]]:
    """Ways to lay a question of ``asked`` windows over a text, one for each word where it may start.

    ``hits`` are the places of equal windows in question and text.  Each window is used once: first
    where the question runs on unbroken from its start, then up to ``reach`` words later.
    """
    ordered = sorted((j - i, i, j) for i, j in hits)
    near, end = Counter(), 0
    for first, (start, i, _) in enumerate(ordered):
        while end < len(ordered) and ordered[end][0] < start + reach:
            near[ordered[end][1]] += 1
            end += 1
        if (first == 0 or ordered[first - 1][0] < start) and len(near) >= SHARE * asked:
            pairs, used = {}, set()
            for at in range(first, end):
                _, own, other = ordered[at]
                if own not in pairs and other not in used:
                    pairs[own] = other
                    used.add(other)
                    if len(pairs) == asked:
                        break
            if len(pairs) / asked >= SHARE:
                yield list(pairs.items())
        near[i] -= 1
        if not near[i]:
            del near[i]


def _matches(questions: list[tuple[int, bytes]], docs: DataFrame) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(questions)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = TemplateWords()
        asked = []
        for item_id, text in sent.value:
            words = text.split()
            template, slots = memo.template(words)
            # Inside another text the first word may not start a sentence and so may pass for a name.
            named = window_hashes(np.r_[NAME, template[1:WINDOW]], WINDOW)
            asked.append((item_id, words, slots, window_hashes(template, WINDOW), named))
        holders = defaultdict(list)
        for number, (_, words, _, windows, named) in enumerate(asked):
            for place, window in [*enumerate(windows.tolist()), *((0, w) for w in named.tolist() if words[0][:1].isupper())]:
                holders[window].append((number, place))
        known = np.sort(np.fromiter(holders, np.uint64, len(holders)))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = text.split()
                windows = window_hashes(memo.template(words)[0], WINDOW)
                if not len(windows) or not len(known):
                    continue
                at = np.flatnonzero(known[np.minimum(np.searchsorted(known, windows), len(known) - 1)] == windows)
                hits = defaultdict(list)
                for place, window in zip(at.tolist(), windows[at].tolist()):
                    for number, i in holders[window]:
                        hits[number].append((i, place))
                for number, places in hits.items():
                    item_id, question, slots, own, _ = asked[number]
                    best = None
                    for pairs in alignments(places, len(own), 2 * len(question)):
                        fit, changed = consistent(question, words, slots, pairs)
                        if fit >= SHARE:
                            best = max(best or (False, 0.0), (not changed, len(pairs) / len(own)))
                            if best == (True, 1.0):
                                break
                    if best:
                        rows.append((doc_id, item_id, best[1], not best[0]))
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "share", "changed"])

    return text_bytes(docs, "doc_id").mapInPandas(run, "doc_id bigint, item_id bigint, share double, changed boolean")


def leaked_questions(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark question: ``doc_id, item_id, share, changed``.

    ``share`` is the part (0.8 or more) of the question's five-word template windows found
    together in the text; ``changed`` says that some number, name or unit differs.  At least 0.8
    of the placeholder values must match one to one.  Of several copies in a text the truest counts.  Null texts and questions count as empty;
    questions of under five words are too common to trace and match nothing.  Each repeated
    document row is reported; repeated question rows count once.
    """
    questions = benchmark.select("item_id", "text").dropDuplicates().filter("item_id is not null and text is not null")
    n = questions.count()
    passes = max(1, -(-n // QUESTIONS_PER_PASS))
    found = None
    for part in range(passes):
        block = questions.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part)
        matches = _matches([(r.item_id, r.text.encode()) for r in block.toLocalIterator()], docs)
        found = matches if found is None else found.union(matches)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark question; rows with a null ``doc_id`` stay."""
    return docs.join(leaked_questions(docs, benchmark).select("doc_id").distinct(), "doc_id", "leftanti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark questions found in the whole documents table."""
    return leaked_questions(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
