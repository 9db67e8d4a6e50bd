"""Nearest vectors by cosine, found with a forest of random-projection trees.

Each node of a tree cuts the space by a random direction at the median of a sample, so leaves hold
about equally many vectors.  A query walks all trees through one priority queue: the leaf whose worst
cut it misses by the least comes next, whatever tree it is in.  The vectors of the leaves so found are
compared with the query exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.llm.common import stored, usable_vector

TREES, DEPTH = 4, 6
# Of 4 x 64 leaves a query looks into 72: recall is 0.96 even on vectors without any structure.
LEAVES = 72
# The trees are fitted to about so many vectors, drawn by hash; a leaf holds 8 of them or more.
SAMPLE, LEAF = 16_384, 8
# Most vectors of an average leaf, and queries, that are compared in one group.
BLOCK = 20_000
PRODUCTS = 4_000_000


def _matrix(column: pd.Series) -> np.ndarray:
    """Packed vectors, each scaled by a power of two so that squares neither overflow nor vanish."""
    whole = np.frombuffer(b"".join(column), float).reshape(len(column), -1)
    return np.ldexp(whole, -np.frexp(np.abs(whole).max(axis=1, keepdims=True))[1]) if len(whole) else whole


def _units(whole: np.ndarray) -> np.ndarray:
    return whole / np.sqrt((whole**2).sum(axis=1, keepdims=True))


class Forest:
    """Trees as arrays; node n has the children 2n + 1 and 2n + 2, and the last level's children are leaves."""

    def __init__(self, sample: np.ndarray, seed: int = 7):
        self.depth = min(DEPTH, max(0, int(math.log2(max(len(sample), 1) / LEAF))))
        self.inner = 2**self.depth - 1
        self.directions = np.random.default_rng(seed).normal(size=(TREES, self.inner, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.cuts = np.zeros((TREES, self.inner))
        for tree in range(TREES):
            held = {0: sample}
            for node in range(self.inner):
                own = held.pop(node)
                along = own @ self.directions[tree, node]
                self.cuts[tree, node] = cut = np.median(along) if len(own) else 0.0
                held[2 * node + 1], held[2 * node + 2] = own[along <= cut], own[along > cut]

    def margins(self, units: np.ndarray) -> np.ndarray:
        """Signed distance of each vector from each cut: vectors x trees x nodes."""
        return np.einsum("vd,tnd->vtn", units, self.directions, optimize=True) - self.cuts

    def leaves(self, units: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered through all trees."""
        above = self.margins(units) > 0
        node = np.zeros((len(units), TREES), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + np.take_along_axis(above, node[:, :, None], 2)[:, :, 0]
        return node + np.arange(TREES) * 2 ** (self.depth + 1)

    def search(self, margins: np.ndarray) -> list[int]:
        """The ``LEAVES`` leaves nearest to one query, by the worst cut on the way to each."""
        queue, found, margins = [(0.0, tree, 0) for tree in range(TREES)], [], margins.tolist()
        while queue and len(found) < LEAVES:
            missed, tree, node = heapq.heappop(queue)
            while node < self.inner:
                margin = margins[tree][node]
                near = 2 * node + 1 + (margin > 0)
                heapq.heappush(queue, (max(missed, abs(margin)), tree, 4 * node + 3 - near))
                node = near
            found.append(node + tree * 2 ** (self.depth + 1))
        return found


def _compared(rows: pd.DataFrame, queries: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` nearest rows of each query within one group, ties to the lower id."""
    found = [pd.DataFrame({"query": [], "vec_id": [], "score": []})]
    rows = rows.drop_duplicates(["vec_id", "vector"])
    if len(rows) and len(queries):
        theirs, whole, ids = _matrix(queries["vector"]), _matrix(rows["vector"]), rows["vec_id"].to_numpy()
        units, names = _units(whole).T, queries["query"].to_numpy()
        step = max(1, PRODUCTS // len(rows))
        for start in range(0, len(theirs), step):
            own = theirs[start : start + step]
            near = _units(own) @ units
            least = np.partition(near, -min(count, len(rows)), axis=1)[:, -min(count, len(rows))]
            q, r = np.nonzero(near >= least[:, None] - 1e-12)
            score = (own[q] * whole[r]).sum(axis=1) / np.sqrt((own[q] ** 2).sum(axis=1) * (whole[r] ** 2).sum(axis=1))
            pairs = pd.DataFrame({"query": names[start + q], "vec_id": ids[r], "score": score})
            found.append(pairs.sort_values(["query", "score", "vec_id"], ascending=[True, False, True]).groupby("query").head(count))
    return pd.concat(found).astype({"query": str, "vec_id": np.int64, "score": float})


def nearest_vectors(vectors: DataFrame, queries: Column, count: int = 5, size: int = 64) -> DataFrame:
    """The ``count`` nearest other rows of every row that ``queries`` selects: ``query_id, rank, vec_id, score``.

    ``score`` is the cosine in double precision; ties go to the lower ``vec_id``.  Fewer candidates give fewer
    rows.  Vectors that are null, zero, of another size, or hold a null or infinite component take no part, nor
    do null ids.  Repeated rows count once; an id with several vectors is never its own neighbour, and each of
    its vectors is searched.  A vector that many rows share is searched once, and only the ids that can appear in
    a result, the lowest, are compared.
    """
    usable = usable_vector("embedding", size) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    usable_rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"), queries.alias("asked")).filter(usable)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"vec_id": batch["vec_id"], "vector": [v.tobytes() for v in batch["embedding"]], "asked": batch["asked"]})

    packed = usable_rows.mapInPandas(pack, "vec_id bigint, vector binary, asked boolean")
    copy = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    candidates = stored(packed.select("vec_id", "vector").withColumn("copy", copy).filter(F.col("copy") <= count + 1).drop("copy"), "candidates")
    asked = stored(packed.filter("asked").select("vec_id", F.md5("vector").alias("query"), "vector"), "asked")
    distinct = asked.groupBy("query").agg(F.first("vector").alias("vector"))
    rows = candidates.count()
    drawn = F.pmod(F.xxhash64("vector", "vec_id"), F.lit(2**30)) < 2**30 * SAMPLE // max(rows, SAMPLE)
    sample = candidates.filter(drawn).select("vector").toPandas()
    forest = Forest(_units(_matrix(sample["vector"])) if len(sample) else np.zeros((0, size)))
    row_blocks = math.ceil(rows / 2**forest.depth / BLOCK) or 1
    query_blocks = math.ceil(distinct.count() / BLOCK) or 1

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=list(forest.leaves(_units(_matrix(batch["vector"])))))

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=[forest.search(m) for m in forest.margins(_units(_matrix(batch["vector"])))])

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """A row per leaf and block of the other side; ``own`` blocks bound the size of a group."""
        met = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return df.withColumn("leaf", F.explode("leaf")).withColumn(own, F.pmod(F.xxhash64("vector"), F.lit(blocks)).cast("int")).select("*", met)

    theirs = dealt(candidates.mapInPandas(placed, "vec_id bigint, vector binary, leaf array<bigint>"), "part", row_blocks, "slice", query_blocks)
    ours = dealt(distinct.mapInPandas(searched, "query string, vector binary, leaf array<bigint>"), "slice", query_blocks, "part", row_blocks)
    cell = ["leaf", "part", "slice"]
    near = theirs.groupBy(cell).cogroup(ours.groupBy(cell)).applyInPandas(lambda r, q: _compared(r, q, count + 1), "query string, vec_id bigint, score double")
    best = near.groupBy("query", "vec_id").agg(F.max("score").alias("score"))
    best = best.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))).filter(F.col("place") <= count + 1)
    lists = best.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))
    others = F.filter("near", lambda n: n["vec_id"] != F.col("query_id"))
    found = asked.select(F.col("vec_id").alias("query_id"), "query").distinct().join(lists, "query")
    found = found.select("query_id", F.posexplode(F.slice(others, 1, count)).alias("rank", "found"))
    return found.select("query_id", (F.col("rank") + 1).alias("rank"), "found.vec_id", "found.score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all."""
    return nearest_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
