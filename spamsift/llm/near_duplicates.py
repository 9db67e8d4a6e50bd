"""Near-duplicate texts by weighted MinHash over multisets of five-word shingles.

Each shingle drops points on a plane of weight and time: independent Poisson processes over the
weight ranges [0,1), [1,2), [2,4), [4,8) and so on, each point in one of the signature's places.
A text takes the points below its shingle's count; a place's value is its earliest point.  Two
texts agree in a place with a chance equal to their weighted Jaccard similarity.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.llm.common import WordHashes, mix, stored, text_bytes, window_hashes

SHINGLE = 5
SIMILARITY = 0.8
# 24 bands of 5 places: a pair at 0.8 shares no band with a chance of 1 in 14,000.
BANDS, ROWS = 24, 5
# Shingle counts are also kept in so many bins: what two texts share in them is never below their true overlap.
BINS = 512
# Members of a band are compared in cells of about so many.
CELL = 1000
STEP = np.uint64(0xD1342543DE82EF95)


def shingles(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles and their counts; a shorter text is one shingle, an empty one has none."""
    return np.unique(window_hashes(words, min(SHINGLE, max(1, len(words)))), return_counts=True)


def _unit(bits: np.ndarray) -> np.ndarray:
    return ((bits >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53


def signatures(keys: np.ndarray, counts: np.ndarray, owners: np.ndarray, texts: int, size: int = BANDS * ROWS) -> np.ndarray:
    """Earliest point of each place, as the bits of its time: a row for each of ``texts`` texts.

    Entry i is a shingle of text ``owners[i]``.  Points are drawn up to a time by which all places
    are likely filled, and on for texts where some are not.
    """
    top = np.frexp(counts - 1)[1] * (counts > 1)  # the range that holds the last unit of weight
    ranges = [np.flatnonzero(top >= level) for level in range(int(top.max(initial=0)) + 1)]
    entry = np.concatenate(ranges)
    level = np.repeat(np.arange(len(ranges)), [len(r) for r in ranges])
    seed = mix(keys[entry] + level.astype(np.uint64) * STEP)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.where(level > 0, low, 1.0)
    weight, owner = counts[entry].astype(float), owners[entry]
    time = -np.log(_unit(seed)) / width
    earliest = np.full(texts * size, np.inf)
    limit = size * (np.log(size) + 2) / np.maximum(np.bincount(owners, counts, texts), 1)
    live = np.flatnonzero(time <= limit[owner])
    while True:
        while len(live):
            seed[live] = now = mix(seed[live] + STEP)
            place = owner[live] * size + (now % np.uint64(size)).astype(np.int64)
            taken = low[live] + width[live] * _unit(mix(now)) < weight[live]
            np.minimum.at(earliest, place[taken], time[live][taken])
            time[live] -= np.log(_unit(mix(now + STEP))) / width[live]
            live = live[time[live] <= limit[owner[live]]]
        open_texts = np.isinf(earliest.reshape(texts, size)).any(axis=1) & (np.bincount(owners, minlength=texts) > 0)
        if not open_texts.any():
            return earliest.view(np.uint64).reshape(texts, size)
        limit = np.where(open_texts, 2 * limit, 0)
        live = np.flatnonzero(time <= limit[owner])


def _near(common: np.ndarray, total: np.ndarray) -> np.ndarray:
    return common >= SIMILARITY * (total - common)


def _overlap(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> bool:
    """Whether two multisets of shingles overlap by ``SIMILARITY`` or more."""
    (a, m), (b, n) = one, other
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    return bool(_near(np.minimum(m[i], n[j]).sum(), m.sum() + n.sum()))


def _binned(keys: np.ndarray, counts: np.ndarray) -> tuple[bytes, int]:
    """Shingle counts by bin, a byte each, in a unit that lets the largest fit; rounded up."""
    bins = np.bincount((keys % np.uint64(BINS)).astype(np.int64), counts, BINS).astype(np.int64)
    unit = max(1, -(-int(bins.max()) // 255))
    return (-(-bins // unit)).astype(np.uint8).tobytes(), unit


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    memo = WordHashes()
    for batch in batches:
        for start in range(0, len(batch), 200):
            part = batch.iloc[start : start + 200]
            found = [shingles(memo.of(text.lower().split())) for text in part["text"]]
            keys, counts = (np.concatenate(x) for x in zip(*found))
            sizes = [len(k) for k, _ in found]
            places = signatures(keys, counts, np.repeat(np.arange(len(part)), sizes), len(part)).reshape(len(part), BANDS, ROWS)
            bands = np.arange(BANDS, dtype=np.uint64)[None, :]
            for i in range(ROWS):
                bands = mix(bands * STEP + places[:, :, i])
            content = [int((mix(k) * mix(n.astype(np.uint64))).sum().view(np.int64)) for k, n in found]
            rows = [list(b) if size else [] for b, size in zip(bands.view(np.int64), sizes)]
            bins, units = zip(*(_binned(k, n) for k, n in found))
            total = [int(n.sum()) for _, n in found]
            yield pd.DataFrame({"doc_id": part["doc_id"], "content": content, "size": sizes, "total": total, "bins": bins, "unit": units, "bands": rows})


def _whole_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``cell``, cut anew so that no cell is split."""
    rest = None
    for batch in batches:
        if len(batch):
            batch = batch if rest is None else pd.concat([rest, batch])
            cut = int(np.searchsorted(batch["cell"].to_numpy(), batch["cell"].iloc[-1]))
            yield batch.iloc[:cut]
            rest = batch.iloc[cut:]
    if rest is not None:
        yield rest


def _cells(part: pd.DataFrame) -> list[slice]:
    cell = part["cell"].to_numpy()
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]]) if len(part) else []
    return [slice(start, end) for start, end in zip(starts, np.r_[starts[1:], len(part)].astype(int))]


def _unpacked(part: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(part["bins"]), np.uint8).reshape(-1, BINS) * part["unit"].to_numpy(np.uint32)[:, None]


def _strongest(bins: np.ndarray, total: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """The most similar pairs that join all members which similar pairs can join: fewer than members."""
    best, by, left, lead = np.full(len(total), -1.0), np.zeros(len(total), np.int64), np.arange(1, len(total)), 0
    while len(left):
        common = np.minimum(bins[left], bins[lead]).sum(axis=1)
        overlap = common / (total[left] + total[lead] - common)
        closer = left[overlap > best[left]]
        best[left], by[closer] = np.maximum(best[left], overlap), lead
        lead = left[best[left].argmax()]
        left = left[left != lead]
        if best[lead] >= SIMILARITY:
            yield np.array([lead]), by[lead]


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The strongest pairs of each cell by their binned counts."""
    for part in _whole_cells(batches):
        ids, total, bins = part["doc_id"].to_numpy(), part["total"].to_numpy(), _unpacked(part)
        pairs = [np.zeros((2, 0), np.int64)]
        for own in _cells(part):
            pairs += [np.stack([ids[own][at], np.full(len(at), ids[own][lead])]) for at, lead in _strongest(bins[own], total[own])]
        one, other = np.concatenate(pairs, axis=1)
        yield pd.DataFrame({"doc_id": np.maximum(one, other), "lead": np.minimum(one, other)}).drop_duplicates()


def _across(bins: np.ndarray, total: np.ndarray, classes: np.ndarray, block: np.ndarray, held: Callable) -> Iterator[tuple[int, int]]:
    """Links that join all classes which similar pairs can join: fewer than classes.

    ``held`` gives a member's shingles and counts.  Members of one of two blocks meet in that block's own cell.
    """
    two, classes = block.min() < block.max(), classes.copy()
    for lead in range(len(total) - 1):
        apart = classes[lead + 1 :] != classes[lead]
        if two:
            apart &= block[lead + 1 :] != block[lead]
        at = np.flatnonzero(apart) + lead + 1
        if len(at):
            common = np.minimum(bins[at], bins[lead]).sum(axis=1)
            close = np.flatnonzero(_near(common, total[at] + total[lead]))
            for i in at[close[np.argsort(-common[close] / (total[at[close]] + total[lead]))]]:
                if classes[i] != classes[lead] and _overlap(held(i), held(lead)):
                    classes[classes == classes[i]] = classes[lead]
                    yield i, lead


def _joining(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Similar pairs that join the classes of each cell."""
    memo = WordHashes()
    for part in _whole_cells(batches):
        ids, classes, block, total, text = (part[c].to_numpy() for c in ("doc_id", "class_id", "block", "total", "text"))
        bins, pairs = _unpacked(part), []
        for own in _cells(part):
            held = functools.cache(lambda i, texts=text[own]: shingles(memo.of(texts[i].lower().split())))
            pairs += [(ids[own][i], ids[own][lead]) for i, lead in _across(bins[own], total[own], classes[own], block[own], held)]
        yield pd.DataFrame(pairs, columns=["doc_id", "lead"])


def _similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs whose shingle multisets overlap by ``SIMILARITY`` or more."""
    memo = WordHashes()
    for batch in batches:
        keep = [_overlap(*(shingles(memo.of(text.lower().split())) for text in pair)) for pair in zip(batch["text"], batch["lead_text"])]
        yield batch.loc[keep, ["doc_id", "lead"]]


def components(links: DataFrame) -> DataFrame:
    """``doc_id, class_id``: the least id that each linked id reaches over ``doc_id, lead`` links; least ids have no row.

    Each pass ties every id's larger neighbours, and then its smaller ones, to its least neighbour, until only
    stars are left.
    """
    links, before = stored(links.select(F.greatest("doc_id", "lead").alias("doc_id"), F.least("doc_id", "lead").alias("lead")).distinct(), "links"), None
    while True:
        both = links.union(links.select("lead", "doc_id"))
        least = both.groupBy("doc_id").agg(F.least(F.min("lead"), F.col("doc_id")).alias("least"))
        larger = both.filter("lead > doc_id").join(least, "doc_id").select(F.col("lead").alias("doc_id"), F.col("least").alias("lead")).distinct()
        least = larger.groupBy("doc_id").agg(F.min("lead").alias("least"))
        smaller = larger.join(least, "doc_id").filter("lead > least").select(F.col("lead").alias("doc_id"), F.col("least").alias("lead"))
        links = stored(smaller.union(least).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("doc_id", "lead").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select("doc_id", F.col("lead").alias("class_id"))
        before = now


def _links(members: DataFrame, heads: DataFrame, texts: DataFrame, every: bool) -> DataFrame:
    """Similar pairs ``doc_id, lead`` among ``members`` (``band, doc_id, class_id``) that join their classes.

    A band's members are dealt into blocks.  Each block is compared in itself, only for its strongest pairs, or
    with all others and until no similar pair stands in two classes if ``every`` class is to be joined.
    """
    bands = members.groupBy("band").agg(F.count("*").alias("n"), F.min("class_id").alias("a"), F.max("class_id").alias("b"))
    bands = bands.filter("a < b").select("band", F.ceil(F.col("n") / CELL).alias("blocks"))
    dealt = members.join(bands, "band").withColumn("block", F.pmod(F.xxhash64("doc_id", "band"), "blocks"))
    met = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)) if every else F.col("block")
    dealt = dealt.withColumn("met", met).withColumn("cell", F.xxhash64("band", F.least("block", "met"), F.greatest("block", "met")))
    cells = dealt.select("cell", "doc_id", "class_id", "block").join(heads.select(F.col("head").alias("doc_id"), "total", "bins", "unit"), "doc_id")
    if every:
        cells = cells.join(texts, "doc_id").repartition("cell").sortWithinPartitions("cell", "doc_id")
        return stored(cells.mapInPandas(_joining, "doc_id bigint, lead bigint").distinct(), "joining")
    cells = cells.repartition("cell").sortWithinPartitions("cell", "doc_id")
    pairs = stored(cells.mapInPandas(_candidates, "doc_id bigint, lead bigint").distinct(), "pairs")
    both = pairs.join(texts, "doc_id").join(texts.select(F.col("doc_id").alias("lead"), F.col("text").alias("lead_text")), "lead")
    return stored(both.mapInPandas(_similar, "doc_id bigint, lead bigint"), "similar")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Class of near copies of every document: ``doc_id, class_id``, the class's least ``doc_id``.

    Two texts are linked if their multisets of five lower-case words overlap by 0.8 or more, and
    classes are what links connect.  Texts of equal multisets are compared once.  Texts that share a
    band are compared twice, by binned counts and then by text: first for the strongest links, which join
    most classes, then for every pair that still stands in different classes.  Null and empty texts form
    one class; null ids are left out.
    """
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    sketched = "doc_id bigint, content bigint, size bigint, total bigint, bins binary, unit bigint, bands array<bigint>"
    sketches = stored(text_bytes(docs, "doc_id").mapInPandas(_sketches, sketched), "sketches")
    first = F.min_by(F.struct("total", "bins", "unit", "bands"), "doc_id").alias("first")
    heads = stored(sketches.groupBy("content", "size").agg(F.min("doc_id").alias("head"), first).select("content", "size", "head", "first.*"), "heads")
    members = heads.select(F.col("head").alias("doc_id"), F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    members = stored(members.join(shared, "band"), "members")
    texts = stored(text_bytes(docs, "doc_id").dropDuplicates(["doc_id"]).join(members.select("doc_id").distinct(), "doc_id", "leftsemi"), "texts")
    links = _links(members.withColumn("class_id", F.col("doc_id")), heads, texts, every=False)
    classes = stored(components(links), "classes")
    placed = members.join(classes, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    more = _links(placed, heads, texts, every=True)
    if not more.isEmpty():
        classes = components(more.union(classes.filter("class_id < doc_id")))
    own = sketches.select("doc_id", "content", "size").join(heads.select("content", "size", "head"), ["content", "size"])
    return own.join(classes.withColumnRenamed("doc_id", "head"), "head", "left").select("doc_id", F.coalesce("class_id", "head").alias("class_id"))


def documents_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copy class of every document, to keep one of each."""
    return near_duplicate_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def first_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text is a near copy of a lower ``doc_id``'s; null ids stay."""
    copies = near_duplicate_classes(docs).filter("class_id < doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "leftanti").select(docs.columns)
