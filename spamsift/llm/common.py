"""Helpers shared by the corpus operators: stored tables, and word and window hashes."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamsift.session import scratch_path

# Words are what stands between these ASCII characters; bytes.split() cuts at the same ones.
SPACES = r"\x20\x09-\x0D"
MEMO_WORDS = 400_000
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and the whole text as UTF-8 bytes; a null text counts as empty."""
    return docs.select(*columns, F.coalesce("text", F.lit("")).cast("binary").alias("text"))


class WordHashes(dict):
    """64-bit hash of each word, remembered for up to ``MEMO_WORDS`` words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = value = self.hashed(word)
        return value

    def hashed(self, word: bytes) -> int:
        return xxhash.xxh3_64_intdigest(word)

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x + MIX[0]
    x = (x ^ (x >> np.uint64(30))) * MIX[1]
    x = (x ^ (x >> np.uint64(27))) * MIX[2]
    return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive entries; none if there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return hashes[:0]
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * MIX[1] + hashes[i : i + n]
    return mix(out)


def usable_vector(name: str, size: int) -> Column:
    """Whether column ``name`` is an array of exactly ``size`` numbers, none null, infinite or not a number."""
    finite = F.forall(name, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(name) == size) & finite, F.lit(False))
