"""Corpus operators on small made-up tables, against brute force, round trips and held-out rows."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from spamsift.llm import bpe, likelihood, lines, near_duplicates, privacy, quality, repeats, reputation, templates, toxicity

COLUMNS = "doc_id bigint, text string, source string, n_chars bigint, window string, n_cut string, toxic string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], likelihood.VOCABULARY)


def table(spark, texts, sources=None):
    """Documents with the given texts and columns whose names operators use themselves."""
    rows = [(i, t, (sources or ["a"] * len(texts))[i], len(t or ""), "w", "n", "t") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Null, empty, blank, very long and repeated texts, and a null id."""
    texts = [None, "", " \n\t", "word", prose(1, 30_000), "x" * 50_000, prose(2, 60), prose(2, 60)]
    docs = table(spark, texts)
    return docs.union(docs.filter("doc_id = 6")).union(docs.filter("doc_id = 7").selectExpr("null", *docs.columns[1:]))


OPERATORS = {
    "repeats": repeats.repeated_passages,
    "near_duplicates": near_duplicates.near_duplicate_classes,
    "bpe": lambda d: bpe.encode_documents(d, RANKS),
    "templates": lambda d: templates.leaked_questions(d, d.selectExpr("doc_id item_id", "text")),
    "likelihood": lambda d: likelihood.score_texts(d, d["doc_id"] % 2 == 0, PIECES),
    "quality": quality.clean_lines,
    "lines": lines.without_boilerplate,
    "privacy": privacy.personal_data,
    "toxicity": lambda d: toxicity.without_toxic(d, d.selectExpr("doc_id", "doc_id % 2 toxic")),
    "reputation": lambda d: reputation.judge_urls(d.selectExpr("doc_id page_id", "text url")),
}
ONE_ROW_EACH = {"bpe", "likelihood", "quality", "lines", "privacy", "reputation"}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, odd_rows, name):
    found = OPERATORS[name](odd_rows).collect()
    if name in ONE_ROW_EACH:
        assert len(found) == odd_rows.count()
    assert OPERATORS[name](odd_rows.limit(0)).count() == 0


def test_repeated_passages_equal_brute_force(spark):
    shared, short = prose(3, 70), prose(4, 49)
    texts = [f"{prose(10, 40)} {shared} {prose(11, 9)}", f"{shared}\n{prose(12, 80)}", f"{prose(13, 30)} {short}", f"{short} {prose(14, 30)}", prose(15, 200)]
    texts += [texts[4], f"{prose(16, 5)} {' '.join(texts[4].split()[60:115])} {prose(17, 5)}", "again " * 300]
    held = defaultdict(set)
    spans = {i: [m.span() for m in re.finditer(r"\S+", t)] for i, t in enumerate(texts)}
    for i, t in enumerate(texts):
        for j in range(len(t.split()) - 49):
            held[tuple(t.split()[j : j + 50])].add(i)
    expected = {i: set() for i in range(len(texts))}
    for i, t in enumerate(texts):
        for j in range(len(t.split()) - 49):
            if len(held[tuple(t.split()[j : j + 50])]) > 1:
                expected[i] |= set(range(spans[i][j][0], spans[i][j + 49][1]))
    found = {i: set() for i in range(len(texts))}
    for r in repeats.repeated_passages(table(spark, texts)).collect():
        found[r.doc_id] |= set(range(r.start, r.end))
        assert r.first_doc_id <= r.doc_id
    assert found == expected and expected[0] and not expected[2] and not expected[7]


def test_every_repeated_window_stays_in_its_first_document(spark):
    old, new, more = prose(18, 130), prose(19, 70), prose(20, 60)
    texts = [old, f"{new} {old} {more}", f"{new} {old} {more}", f"{old} {more}"]
    left = list(texts)
    for r in sorted(repeats.repeated_passages(table(spark, texts)).collect(), key=lambda r: -r.start):
        if r.doc_id != r.first_doc_id:
            left[r.doc_id] = left[r.doc_id][: r.start] + "\0" * (r.end - r.start) + left[r.doc_id][r.end :]
    windows = lambda text: {" ".join(text.split()[i : i + 50]) for i in range(len(text.split()) - 49)}
    assert all(any(window in text for text in left) for text in texts for window in windows(text))
    assert left[0] == old and "\0" in left[1] and not left[2].strip("\0") and not left[3].strip("\0")


def changed(text, seed, share):
    rng = random.Random(seed)
    return " ".join(f"new{rng.random()}" if rng.random() < share else w for w in text.split())


def test_near_copies_share_a_class(spark):
    bases = [prose(i, 300) for i in range(20, 32)]
    texts = bases + [changed(bases[0], i, 0.008) for i in range(40)] + [bases[1]] * 5 + [changed(bases[2], 7, 0.2), bases[3].upper()]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    expected = dict(enumerate(range(12))) | {i: 0 for i in range(12, 52)} | {i: 1 for i in range(52, 57)} | {57: 57, 58: 3}
    assert found == expected
    kept = near_duplicates.first_of_each_class(table(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [*range(12), 57]


@pytest.mark.parametrize("cell", [1000, 20])
def test_near_copy_classes_of_a_loose_group_equal_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(near_duplicates, "CELL", cell)
    rng, texts = random.Random(9), []
    for seed in (40, 41):
        base = prose(seed, 300).split()
        for i in range(70):  # each copy has some words changed, so many pairs lie just above or below 0.8
            changed = set(rng.sample(range(300), rng.randint(2, 11)))
            texts.append(" ".join(f"new{seed}{i}{k}" if k in changed else w for k, w in enumerate(base)))
    counts = [Counter(zip(*(t.split()[k:] for k in range(5)))) for t in texts]
    expected = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if (counts[i] & counts[j]).total() >= 0.8 * (counts[i] | counts[j]).total():
            low, high = sorted((expected[i], expected[j]))
            expected = [low if c == high else c for c in expected]
    assert 2 < len(set(expected)) < len(texts)
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    assert found == dict(enumerate(expected))


def test_components_reach_the_least_id(spark):
    rng = random.Random(3)
    links = [(5, 1), (5, 2), (9, 8), (7, 8), (7, 6)] + [(i + 1, i) for i in range(20, 60)] + [(rng.randint(100, 300), rng.randint(100, 300)) for _ in range(150)]
    links = [(a, b) for a, b in links if a != b]
    expected = {i: i for pair in links for i in pair}
    for a, b in links:
        low, high = sorted((expected[a], expected[b]))
        expected = {i: low if c == high else c for i, c in expected.items()}
    found = near_duplicates.components(spark.createDataFrame(links, "doc_id bigint, lead bigint")).collect()
    assert sorted(map(tuple, found)) == sorted((i, c) for i, c in expected.items() if c < i)


def test_signatures_estimate_weighted_overlap():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**63, 400).astype(np.uint64)
    one, other = rng.integers(1, 9, 400), rng.integers(1, 9, 400)
    owners = np.repeat([0, 1], 400)
    places = near_duplicates.signatures(np.r_[keys, keys], np.r_[one, other], owners, 2, size=4000)
    truth = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert (places[0] == places[1]).mean() == pytest.approx(truth, abs=0.035)


def test_tokens_equal_the_reference_encoder(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("abe théing's 0123.,!\n\t\x1c\x85 ½日本🎉", k=rng.randint(0, 60))) for _ in range(400)] + ["ab" * 3000, " " * 500 + "x", prose(6, 500)]
    encoder = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.Codec(open(RANKS, "rb").read()).ranks, special_tokens={})
    for row in bpe.encode_documents(table(spark, texts), RANKS).collect():
        assert row.token_ids == encoder.encode_ordinary(texts[row.doc_id])
        assert row.decoded == texts[row.doc_id].encode()


def test_questions_with_other_numbers_and_names_are_found(spark):
    # Made-up benchmark questions.
    question = "If Anna buys 12 apples for 30 cents each and sells 12 of them to Bob, how much does Anna earn in the end?"
    other = "Which of these rivers flows through the largest number of countries on its way to the sea?"
    again = question.replace("12", "17").replace("30", "45").replace("Anna", "Clara").replace("Bob", "Dan")
    mixed = question.replace("12 apples", "99 apples").replace("each and sells 12", "each and sells 7").replace("does Anna", "does Eve").replace("to Bob", "to Anna")
    texts = [f"{prose(1, 40)}. {question} {prose(2, 40)}", f"Some text before. {again} More text.", mixed, f"{prose(4, 90)} {other[:40]}", other]
    benchmark = spark.createDataFrame([(1, question), (2, other), (3, None), (4, "too short")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id, r.changed) for r in templates.leaked_questions(table(spark, texts), benchmark).collect()}
    assert found == {(0, 1, False), (1, 1, True), (4, 2, False)}


def test_questions_that_repeat_a_sentence_are_found(spark):
    # Made-up benchmark question.
    question = "Ann has 3 red apples today. Ben has 5 red apples today."
    variant = question.replace("3", "8").replace("5", "9")
    texts = [question, f"{question} {variant}", f"{variant} {question}", variant, question.replace("5", "3"), f"{prose(1, 30)}. Ann has 3 red apples today. {prose(2, 30)}"]
    benchmark = spark.createDataFrame([(1, question)], "item_id bigint, text string")
    found = {(r.doc_id, r.share, r.changed) for r in templates.leaked_questions(table(spark, texts), benchmark).collect()}
    assert found == {(0, 1.0, False), (1, 1.0, False), (2, 1.0, False), (3, 1.0, True)}


def test_pairs_of_terms_can_be_toxic_where_single_terms_are_not():
    rng = np.random.default_rng(3)
    one, other = rng.integers(0, 2, (2, 4000)).astype(bool)
    toxic = (one & other).astype(int)
    terms = [np.flatnonzero([True, a, b]).astype(np.int32) + 5 for a, b in zip(one, other)]
    buckets, weights, vectors, bias = toxicity.fit(toxic[:3000], terms[:3000])
    margins = []
    for t in terms[3000:]:
        rows = np.flatnonzero(np.isin(buckets, t))
        own = vectors[rows]
        margins.append(bias + weights[rows].sum() + 0.5 * ((own.sum(axis=0) ** 2).sum() - (own**2).sum()))
    assert ((np.array(margins) > 0) == toxic[3000:]).mean() > 0.99


def test_toxicity_on_held_out_labels(spark, sf001):
    scored = toxicity.toxicity_scores(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").filter("held_out").collect()
    assert np.mean([r.predicted == r.toxic for r in scored]) > 0.9


def test_lattice_sums_over_every_spelling():
    pieces = [b" ", b" a", b"a", b"b", b"ab", b"ba", b"aba", b" " + b"ab" * 12]
    weights = np.log(np.array([1, 2, 3, 4, 5, 6, 7, 8]) / 36)
    lattice = likelihood.Lattice(pieces, weights)
    words = [b" abab", b" baba", b" aaaa"]
    codes = np.frombuffer(b"".join(words), np.uint8).reshape(3, -1)
    share = dict(zip(pieces, np.exp(weights)))

    def total(word):
        return sum(share[word[:i]] * total(word[i:]) for i in range(1, len(word) + 1) if word[:i] in share) if word else 1.0

    assert np.exp(lattice.forward(lattice.arcs(codes))[:, -1]) == pytest.approx([total(w) for w in words])
    used = lattice.expected(codes, np.ones(3))
    assert sum(u * len(p) for u, p in zip(used, pieces)) == pytest.approx(15)
    assert np.exp(lattice.forward(lattice.arcs(np.frombuffer(pieces[-1], np.uint8)[None]))[0, -1]) == pytest.approx(total(pieces[-1]))


def test_likelihood_counts_and_baseline(spark):
    texts = ["The cat  sat", "the\ncat", "a Dog sat", "the cat the bird"]
    found = {r.doc_id: r for r in likelihood.score_texts(table(spark, texts), F.col("doc_id") < 3, PIECES).collect()}
    counts = Counter(w for t in texts[:3] for w in [*t.lower().split(), ""])
    for i, t in enumerate(texts):
        words = [*t.lower().split(), ""]
        base = sum(np.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in words)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(words), sum(w in counts for w in words), counts.total())
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0


def test_quality_measures_equal_brute_force(spark):
    menu = " | ".join(prose(9, 40).split())
    texts = [prose(8, 60).capitalize() + ".", "one two three four five six seven eight nine ten " * 4, f"{menu}\n{menu}\nA short line.", f"{prose(7, 50)}.\n{prose(7, 50)}.\n \n", "A# b$ c."]
    for r in quality.clean_lines(table(spark, texts)).collect():
        words = texts[r.doc_id].split()
        starts = defaultdict(list)
        for i in range(len(words) - 7):
            starts[tuple(words[i : i + 8])].append(i)
        again = {i + k for s in starts.values() if len(s) > 1 for i in s for k in range(8)}
        full = [x for x in texts[r.doc_id].split("\n") if x.strip()]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(full) - len(set(full)), len(again))
        assert r.kept == (r.doc_id == 0)


def test_hosts_without_labels_follow_their_domain(spark):
    urls = [f"https://h{i}.good.example.com/x" for i in range(40)] + [f"http://h{i}.bad.net/es/{i}" for i in range(40)]
    urls += ["https://new.bad.net/de/1", "HTTP://WWW.Example.com/en/a?b", "https://blog.example.com/en/a", "no url", "https://x.example.com/de/#/en/", "https://a.page.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = {r.page_id: r for r in reputation.judge_urls(pages).collect()}
    assert (found[80].rule, found[80].verdict) == (None, "block")
    assert (found[81].host, found[81].rule, found[81].verdict) == ("www.example.com", "www.example.com/en/", "allow")
    assert (found[82].rule, found[82].verdict) == ("example.com/en/", "block")
    assert (found[83].host, found[83].path) == ("", "")
    assert (found[84].path, found[84].rule) == ("/de/", "com/")
    # No outcome was ever labelled under .org.
    assert (found[85].verdict, found[85].labelled) == ("allow", 0) and found[80].labelled == 40


def test_lines_of_many_sites_are_cut(spark):
    notice = "Subscribe to our letter."
    texts = [f"{prose(i, 60)}\n {notice}\n{prose(i + 50, 60)}" for i in range(12)] + [prose(99, 80)] * 12 + [None, notice]
    cut = {r.doc_id: r for r in lines.without_boilerplate(table(spark, texts, [f"s{i % 12}" for i in range(26)])).collect()}
    assert all(notice not in cut[i].text and cut[i].n_cut == 1 and cut[i].n_chars == len(cut[i].text) for i in range(1, 12))
    assert all(cut[i].text == texts[i] and cut[i].n_cut == 0 for i in (0, 12, 24))
    assert all((cut[i].text, cut[i].n_cut, cut[i].n_chars) == ("", 1, 0) for i in (*range(13, 24), 25))
    few = {r.text for r in lines.without_boilerplate(table(spark, texts[:12], [f"s{i % 9}" for i in range(12)])).collect()}
    assert few == set(texts[:12])


def test_short_pages_lose_long_notices(spark):
    notice = prose(98, 40)
    texts = [f"{prose(i, 5)}\n{notice}" for i in range(12)]
    cut = {r.doc_id: r.text for r in lines.without_boilerplate(table(spark, texts, [f"s{i}" for i in range(12)])).collect()}
    assert cut == {0: texts[0]} | {i: prose(i, 5) for i in range(1, 12)}


def test_personal_data_equals_brute_force_and_terms_are_added(spark):
    # Made-up addresses, numbers and names.
    texts = ["Mail a.b@c.example.com, a@b c@d.e%f@g.h", "1.2.3.4.5.6.7.8 and 300.1.1.1, 0255.1.1.1", "4111 1111 1111 1111 and 4111111111111112", "+1 (555) 010-9999 x +12 34", "é🎉 z@y.xx " + "9" * 40_000]
    texts += [f"{prose(i, 30)} ask Quillon at q.person@mail.example.com {prose(i + 9, 30)}" for i in range(60, 65)] + [f"{prose(70, 30)} then Quillon said no"]
    texts += [f"{prose(i, 400)} ask them at noon" for i in range(71, 83)]
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, match):
        digits = [int(c) for c in match if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in match.split(".")), "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]

    for r in privacy.personal_data(table(spark, texts)).collect():
        text = texts[r.doc_id]
        expected = {(m.start(), m.end(), n) for n, (kind, pattern) in enumerate(kinds.items()) for m in (re.finditer(pattern, text) if r.doc_id != 4 or kind == "email" else []) if valid(kind, m[0])}
        assert {(s.start, s.end, s.kind_no) for s in r.base} == expected
        if 5 <= r.doc_id <= 10:
            assert [text[s.start : s.end] for s in r.terms] == ["Quillon"] and "Quillon" not in r.safe_text and "@" not in r.safe_text


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # Made-up addresses and numbers.
    texts = ["+1 (555) 010-9999", "10.0.0.1 then 10.0.0.2", "4111 1111 1111 1111, a@b.example, c@d.example", None]
    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = privacy.personal_data_spans(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found} == {0: (0, 0, 0, 1), 1: (0, 2, 0, 0), 2: (2, 0, 1, 0), 3: (0, 0, 0, 0)}


def test_a_name_beside_an_address_on_one_page_is_found(spark):
    # Made-up names and addresses.
    texts = [f"please write to Kim at k.{i}@mail.example.com today" if i == 0 else f"please write to us at noon today, said number {i}" for i in range(9)]
    texts += ["a page about Ana and the sea", "please write to Ana at a.b@mail.example.com today", *["the sea, said Lee"] * 3, "please write to Lee at l.e@mail.example.com today"]
    found = {r.doc_id: [s.value for s in r.terms] for r in privacy.personal_data(table(spark, texts)).collect()}
    assert {i: terms for i, terms in found.items() if terms} == {0: ["Kim"], 9: ["Ana"], 10: ["Ana"]}


def test_pipeline_stages_keep_the_columns_of_documents(spark, data_root):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[1:4]:
        after = corpus_pipeline.stored(stage(spark, docs, f"{data_root}/odd"), "stage")
        assert after.columns == docs.columns and 0.5 * docs.count() < after.count() <= docs.count(), name
        docs = after
    assert corpus_pipeline.encode(spark, docs, data_root).count() == docs.count()
