"""Clusters, nearest vectors and tokenizer alignment on small made-up rows, against brute force."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from spamsift.llm import alignment, bpe, clusters, neighbours

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (bpe.RANK_FILE, alignment.PIECE_FILE)]
SCHEMA = "vec_id bigint, embedding array<double>, cluster string, query string, leaf string"


def table(spark, vectors):
    """Vectors under growing ids, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "c", "q", "l") for i, v in enumerate(vectors)], SCHEMA)


ODD = [None, [], [1.0] * 7, [float("nan")] * 8, [float("inf"), *[1.0] * 7], [None, *[1.0] * 7]]


@pytest.mark.parametrize("rows", [300, 5])
def test_clusters_equal_brute_force(spark, rows):
    rng = np.random.default_rng(4)
    whole = np.round(rng.normal(size=(rows, 8)), 2)
    whole[rows // 2 :] = whole[0]  # half of the rows are copies
    docs = table(spark, [*whole, *ODD])
    found, centroids = clusters.cluster_vectors(docs.union(docs.limit(0)), clusters=9, rounds=4, size=8)
    vectors = np.floor(256 * whole).astype(int)
    first = sorted(range(rows), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:9]
    own = vectors[first]
    for step in range(5):
        distance = ((vectors[:, None] - own[None]) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        if step < 4:
            own = np.array([vectors[cluster == i].sum(axis=0) // (cluster == i).sum() if (cluster == i).any() else c for i, c in enumerate(own)])
    assert centroids == own.tolist()
    assert sorted(map(tuple, found.collect())) == [(i, c, d) for i, (c, d) in enumerate(zip(cluster.tolist(), distance.min(axis=1).tolist()))]


def test_huge_vectors_and_no_vectors_have_clusters(spark):
    found, _ = clusters.cluster_vectors(table(spark, [[1e300] * 8, [-1e300] * 8, [0.0] * 8]), clusters=2, rounds=2, size=8)
    assert found.count() == 3
    assert clusters.cluster_vectors(table(spark, ODD), size=8)[0].count() == 0


def nearest(vectors, ids, query, count):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    score = {i: s for i, s in zip(ids, units @ units[ids.index(query)]) if i != query}
    return sorted(score, key=lambda i: (-round(score[i], 12), i))[:count]


def test_few_vectors_are_all_compared(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 7)
    rng = np.random.default_rng(5)
    whole = rng.normal(size=(60, 8))
    whole[20:45] = whole[3]  # one vector under 26 ids
    docs = table(spark, [*whole, *ODD, [0.0] * 8])
    docs = docs.union(docs.filter("vec_id < 10"))
    found = defaultdict(list)
    for r in neighbours.nearest_vectors(docs, F.col("vec_id") % 3 == 0, size=8).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r["rank"], r.vec_id))
    ids = list(range(60))
    assert found == {q: list(enumerate(nearest(whole, ids, q, 5), 1)) for q in range(0, 60, 3)}


def test_fewer_candidates_than_asked_for_and_none(spark):
    docs = table(spark, [[1.0, 2.0], [1e-200, 3e-200], [1e200, -1e200]])
    found = neighbours.nearest_vectors(docs, F.col("vec_id") == 0, size=2).collect()
    assert [(r["rank"], r.vec_id) for r in found] == [(1, 1), (2, 2)]
    assert found[0].score == pytest.approx(7 / 50**0.5)
    assert neighbours.nearest_vectors(table(spark, ODD), F.lit(True), size=8).count() == 0


def test_most_neighbours_are_found_among_vectors_without_structure(spark):
    whole = np.random.default_rng(6).normal(size=(6000, 64))
    found = defaultdict(set)
    for r in neighbours.nearest_vectors(table(spark, whole), F.col("vec_id") % 50 == 0).collect():
        found[r.query_id].add(r.vec_id)
    ids = list(range(6000))
    hits = [len(found[q] & set(nearest(whole, ids, q, 5))) for q in range(0, 6000, 50)]
    assert sum(hits) / (5 * len(hits)) >= 0.9


def test_overlaps_equal_every_shared_byte():
    rng = random.Random(7)
    for _ in range(300):
        size = rng.randint(1, 60)
        a, b = (sorted({size, *rng.sample(range(1, size + 1), rng.randint(0, size))}) for _ in "ab")
        expected = sorted({(sum(e <= byte for e in a), sum(e <= byte for e in b)) for byte in range(size)})
        assert list(zip(*alignment.overlaps(a, b))) == expected


# Made-up texts; the last are what one of the tokenizers changes or finds hard.
TEXTS = ["The cat sat on the mat, 1,234 times.", "naïve café — 日本語 🎉", "unbelievable internationalisation", " two  spaces ", "a\n\tb", "x", "", None, "<|endoftext|> </s> <0x41>", " " * 40_000, "▁ is a character"]


def test_alignment_equals_brute_force(spark):
    docs = spark.createDataFrame([(i, t, "r", "p") for i, t in enumerate([*TEXTS, TEXTS[0]])], "doc_id bigint, text string, row string, pairs string")
    docs = docs.union(docs.filter("doc_id = 1"))
    a = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.Codec(open(FILES[0], "rb").read()).ranks, special_tokens={})
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    expected, linked, documents = {}, {}, Counter()
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids_a, ids_b = (a.encode_ordinary(f" {text}"), b.encode(text)) if text else ([], [])
        pieces = [b.id_to_piece(i) for i in ids_b]
        pieces = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, pieces)]
        if not text or b"".join(pieces) != f" {text}".encode():
            expected[doc_id], linked[doc_id] = (0, 0, 0, ""), []
            continue
        owner_a = [n for n, i in enumerate(ids_a) for _ in a.decode_single_token_bytes(i)]
        owner_b = [n for n, p in enumerate(pieces) for _ in p]
        links = sorted(set(zip(owner_a, owner_b)))
        groups, last = [], None
        for i, j in links:
            if last is None or (i != last[0] and j != last[1]):
                groups.append(([], []))
            groups[-1][0].extend([i] if last is None or i != last[0] else [])
            groups[-1][1].extend([j] if last is None or j != last[1] else [])
            last = i, j
        spelled = ";".join(",".join(str(ids_a[i]) for i in g) + "|" + ",".join(str(ids_b[j]) for j in h) for g, h in groups)
        expected[doc_id] = len(ids_a), len(ids_b), len(groups), hashlib.sha256(spelled.encode()).hexdigest()
        linked[doc_id] = [(ids_a[i], ids_b[j]) for i, j in links]
        documents.update(set(linked[doc_id]))
    best = defaultdict(int)
    for (i, _), n in documents.items():
        best[i] = max(best[i], n)
    found = alignment.link_strengths(docs, *FILES).collect()
    assert len(found) == docs.count() and sum(r.n_a > 0 for r in found) >= 7
    for r in found:
        own = linked[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.groups_sha256) == expected[r.doc_id], r.doc_id
        assert (r.n_links, r.n_best, r.count_sum) == (len(own), sum(documents[p] == best[p[0]] for p in own), sum(documents[p] for p in own))
    for r in alignment.align_documents(docs, *FILES).collect():
        assert len(set(r.a_groups)) == len(set(r.b_groups)) == expected[r.doc_id][2] and len(r.a_ids) == len(r.a_groups)
    assert alignment.link_strengths(docs.limit(0), *FILES).count() == 0
