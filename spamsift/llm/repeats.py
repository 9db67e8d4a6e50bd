"""Passages that repeat across documents, found with a sparse suffix array.

A passage of 50 words holds 41 blocks of 10 words, and the block with the least hash is the same
wherever the passage stands.  Only suffixes that start at such a block are kept.  Sorted by their
leading block, suffixes with a common start become neighbours; a match between neighbours is
then extended left and right, window by window, in the texts themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.llm.common import SPACES, WordHashes, stored, text_bytes, window_hashes

BLOCK = 10
PASSAGE = 50
REACH = PASSAGE - BLOCK + 1
WORD = re.compile(rf"[^{SPACES}]+")


def anchors(blocks: np.ndarray) -> np.ndarray:
    """Positions whose block has the least hash (the first of equals) in some run of ``REACH`` blocks."""
    if len(blocks) < REACH:
        return np.zeros(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(blocks, REACH)
    return np.unique(runs.argmin(axis=1) + np.arange(len(runs)))


def _suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    memo = WordHashes()
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.iloc[start : start + 1000]
            ids, places, first = [], [], []
            for doc_id, text in zip(part["doc_id"], part["text"]):
                blocks = window_hashes(memo.of(text.split()), BLOCK)
                at = anchors(blocks)
                if len(at):
                    ids.append(np.full(len(at), doc_id))
                    places.append(at)
                    first.append(blocks[at])
            if ids:
                yield pd.DataFrame({"block": np.concatenate(first).view(np.int64), "doc_id": np.concatenate(ids), "place": np.concatenate(places)})


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted suffixes that start like the one before or after.

    The first and last suffix of a batch are always kept: their neighbour may stand elsewhere.
    What is kept too much is sorted out when windows are compared.
    """
    for batch in batches:
        block = batch["block"].to_numpy()
        same = np.r_[True, block[1:] == block[:-1], True]
        yield batch.loc[same[1:] | same[:-1], ["doc_id", "place"]]


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Windows of 50 words with their character spans: all of a copied text, else those over a matched suffix's first block."""
    memo = WordHashes()
    for batch in batches:
        for start in range(0, len(batch), 200):
            frames = []
            for doc_id, text, copied, places in batch.iloc[start : start + 200][["doc_id", "text", "copied", "places"]].itertuples(index=False):
                hashes = window_hashes(memo.of(text.encode().split()), PASSAGE)
                if not len(hashes):
                    continue
                spans = np.array([m.span() for m in WORD.finditer(text)])
                near = np.full(len(hashes) + 1, int(copied))
                if not copied:
                    np.add.at(near, np.clip(np.array(places) - REACH + 1, 0, len(hashes)), 1)
                    np.add.at(near, np.clip(np.array(places) + 1, 0, len(hashes)), -1)
                    near = np.cumsum(near)
                at = np.flatnonzero(near[:-1] > 0)
                frames.append(pd.DataFrame({"window": hashes[at].view(np.int64), "doc_id": doc_id, "copied": copied, "start": spans[at, 0], "end": spans[at + PASSAGE - 1, 1]}))
            if frames:
                yield pd.concat(frames)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every stretch of shared 50-word windows, cut where the document that keeps them changes.

    One row per part: ``doc_id, start, end, first_doc_id``, in code points, end exclusive.
    ``first_doc_id`` is the least id among the documents that hold the part's windows, so a part with
    ``doc_id = first_doc_id`` is the copy to keep.  Other parts of a document end where such a copy
    begins and may be shorter than 50 words: with all of them cut, every shared window still stands
    whole in its first document.  Texts equal in every character are compared once.  Words stand between ASCII white space and must be equal.  Documents
    without a shared window, short, empty or null texts and null ids have no row; repeated rows of one
    id count as one document.
    """
    docs = docs.select("doc_id", "text", F.sha2("text", 256).alias("digest")).filter("doc_id is not null and text is not null")
    own = docs.select("doc_id", "digest")
    alike = own.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), (F.min("doc_id") < F.max("doc_id")).alias("copied"))
    suffixes = stored(text_bytes(docs, "doc_id").mapInPandas(_suffixes, "block bigint, doc_id bigint, place int"), "suffixes")
    order = ["block", "doc_id", "place"]
    matched = suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_neighbours, "doc_id bigint, place int")
    places = matched.groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    heads = alike.join(places, "doc_id", "left").filter("copied or places is not null")
    near = docs.join(heads, ["doc_id", "digest"])
    windows = stored(near.mapInPandas(_windows, "window bigint, doc_id bigint, copied boolean, start int, end int"), "windows")
    shared = windows.groupBy("window").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"), F.max("copied").alias("copied"))
    shared = shared.filter("copied or first_doc_id < last").select("window", "first_doc_id")
    found = windows.drop("copied").join(shared, "window").groupBy("doc_id", "start", "end").agg(F.min("first_doc_id").alias("first_doc_id"))
    by_place = Window.partitionBy("doc_id").orderBy("start", "end")
    before, after = by_place.rowsBetween(Window.unboundedPreceding, -1), by_place.rowsBetween(1, Window.unboundedFollowing)
    apart = (F.col("start") > F.max("end").over(before)) | (F.col("first_doc_id") != F.lag("first_doc_id").over(by_place))
    stretch = found.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("stretch", F.sum("apart").over(by_place))
    parts = stretch.groupBy("doc_id", "stretch", "first_doc_id").agg(F.min("start").cast("bigint").alias("start"), F.max("end").cast("bigint").alias("end"))
    copies = own.join(alike.select("digest", F.col("doc_id").alias("head")), "digest").select("doc_id", "head").distinct()
    parts = parts.withColumnRenamed("doc_id", "head").join(copies, "head")
    keeps = F.col("doc_id") == F.col("first_doc_id")
    start = F.when(keeps, F.col("start")).otherwise(F.greatest("start", F.max(F.when(keeps, F.col("end"))).over(before)))
    end = F.when(keeps, F.col("end")).otherwise(F.least("end", F.min(F.when(keeps, F.col("start"))).over(after)))
    return parts.select("doc_id", start.alias("start"), end.alias("end"), "first_doc_id").filter("start < end")


def passages_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated passages of the whole documents table, to cut all but their first copies."""
    return repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
