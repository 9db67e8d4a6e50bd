"""Exact k-means over integer vectors, with a filter that spares most distance sums.

All vectors are rotated once onto the directions in which they spread most.  A vector is stored with
its leading rotated coordinates and the length of what they leave out.  The distance between two
vectors is never below the distance of their leading coordinates joined with the difference of
these lengths, so centroids whose bound exceeds a distance already found cannot be nearest.  The
others are compared in integers: rotation and rounding never change a result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.common import stored, usable_vector

# Larger components are cut to this size, so that squared distances of up to 64 components fit 64 bits.
LARGEST = 2**27
# Leading coordinates are kept until they hold this share of the vectors' spread.
SPREAD = 0.5
# Relative slack of the bound, far above the rounding of stored coordinates.
SLACK = 1e-5
ROWS = 2000


def _integers(embeddings: pd.Series, scale: int) -> np.ndarray:
    return np.floor(np.stack(embeddings).astype(float) * scale).clip(-LARGEST, LARGEST).astype(np.int64)


def _summed(df: DataFrame, totals: Callable[[Iterator[pd.DataFrame]], np.ndarray], kind: str) -> dict[int, float]:
    """Sums over all rows: each task adds up its own array, whose length doesn't depend on the rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = totals(batches)
        at = np.flatnonzero(found)
        yield pd.DataFrame({"place": at, "total": found[at]})

    return dict(df.mapInPandas(run, f"place bigint, total {kind}").groupBy("place").agg(F.sum("total")).collect())


def _dense(sums: dict[int, float], size: int, kind: type) -> np.ndarray:
    out = np.zeros(size, kind)
    out[list(sums)] = list(sums.values())
    return out


def rotation(kept: DataFrame, size: int, scale: int) -> np.ndarray:
    """Directions of greatest spread of all vectors, as columns, up to ``SPREAD`` of the whole."""

    def moments(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            if len(batch):
                ones = np.c_[np.ones(len(batch)), _integers(batch["embedding"], scale)]
                total += ones.T @ ones
        return total.ravel()

    total = _dense(_summed(kept.select("embedding"), moments, "double"), (size + 1) ** 2, float).reshape(size + 1, size + 1)
    mean = total[0, 1:] / max(total[0, 0], 1)
    spread, directions = np.linalg.eigh(total[1:, 1:] / max(total[0, 0], 1) - np.outer(mean, mean))
    spread = np.maximum(spread[::-1], 0)
    leading = int(np.searchsorted(spread.cumsum(), SPREAD * spread.sum())) + 1
    return directions[:, ::-1][:, :leading]


def filtered(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Leading rotated coordinates and, last, the length of the rest."""
    lead = vectors @ directions
    return np.c_[lead, np.sqrt(np.maximum((vectors.astype(float) ** 2).sum(axis=1) - (lead**2).sum(axis=1), 0))]


def nearest(vectors: np.ndarray, filters: np.ndarray, centroids: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector, the first of equals, and its squared distance, both exact."""
    theirs = filtered(centroids, directions)
    sizes, their_sizes = (filters**2).sum(axis=1)[:, None], (theirs**2).sum(axis=1)
    bound = sizes + their_sizes - 2 * filters @ theirs.T - SLACK * (sizes + their_sizes) - 1
    cluster = bound.argmin(axis=1)
    distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
    for i, centroid in enumerate(centroids):
        at = np.flatnonzero(bound[:, i] <= distance)
        here = ((vectors[at] - centroid) ** 2).sum(axis=1)
        closer = (here < distance[at]) | ((here == distance[at]) & (i < cluster[at]))
        cluster[at[closer]], distance[at[closer]] = i, here[closer]
    return cluster, distance


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2) -> tuple[DataFrame, list[list[int]]]:
    """Rows ``vec_id, cluster, distance`` (squared) and the centroids they belong to.

    Components become ``floor(scale * x)``.  The first centroids are the vectors whose SHA-256 of
    ``seed:vec_id`` is least; each round moves every centroid that has vectors to their mean, rounded down.
    Fewer vectors than ``clusters`` give fewer centroids.  Vectors that are null, of another size, or hold a
    null or infinite component have no row, nor do null ids; repeated rows count each.
    """
    kept = vectors.select(F.col("vec_id").cast("bigint"), "embedding").filter("vec_id is not null").filter(usable_vector("embedding", size))
    first = kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "embedding").limit(clusters).toPandas()
    centroids = _integers(first["embedding"], scale) if len(first) else np.zeros((1, size), np.int64)
    directions = rotation(kept, size, scale)

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                whole = _integers(batch["embedding"], scale)
                rows = zip(whole.astype(np.int32), filtered(whole, directions).astype(np.float32))
                yield pd.DataFrame([(i, v.tobytes(), f.tobytes()) for i, (v, f) in zip(batch["vec_id"], rows)], columns=["vec_id", "vector", "filter"])

    table = stored(kept.mapInPandas(prepare, "vec_id bigint, vector binary, filter binary"), "vectors")

    def assigned(batches: Iterator[pd.DataFrame], centroids: np.ndarray) -> Iterator[tuple[pd.Series, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.iloc[start : start + ROWS]
                whole = np.frombuffer(b"".join(part["vector"]), np.int32).reshape(len(part), size).astype(np.int64)
                filters = np.frombuffer(b"".join(part["filter"]), np.float32).reshape(len(part), -1).astype(float)
                yield part["vec_id"], whole, *nearest(whole, filters, centroids, directions)

    for _ in range(rounds):

        def sums(batches: Iterator[pd.DataFrame], centroids: np.ndarray = centroids) -> np.ndarray:
            total = np.zeros((len(centroids), size + 1), np.int64)
            for _, whole, cluster, _ in assigned(batches, centroids):
                np.add.at(total, cluster, np.c_[np.ones(len(whole), np.int64), whole])
            return total.ravel()

        total = _dense(_summed(table, sums, "bigint"), len(centroids) * (size + 1), np.int64).reshape(len(centroids), size + 1)
        centroids = np.where(total[:, :1] > 0, total[:, 1:] // np.maximum(total[:, :1], 1), centroids)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, _, cluster, distance in assigned(batches, centroids):
            yield pd.DataFrame({"vec_id": ids, "cluster": cluster, "distance": distance})

    return stored(table.mapInPandas(rows, "vec_id bigint, cluster int, distance bigint"), "clusters"), centroids.tolist()


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster of every embedding, with how tight its cluster and the whole clustering are, and the centroid's digest."""
    rows, centroids = cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    inertia = dict(rows.rollup("cluster").agg(F.try_sum("distance")).collect())
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
    about = [(i, inertia.get(i), inertia[None], digest(c)) for i, c in enumerate(centroids)]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return rows.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
