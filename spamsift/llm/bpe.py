"""Byte-level BPE encoding and decoding against an existing rank file.

The longest vocabulary entries at each position come from one Aho-Corasick pass.  A walk takes
the longest entry that fits its left neighbour and steps back where none does.  A neighbour
pair fits when merging the two entries' bytes gives back exactly these two; a sequence whose
pairs all fit is the one that merging by rank would reach.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from spamsift.llm.common import text_bytes

RANK_FILE = "byte_bpe_50k.tiktoken"
# How texts are cut into pieces that are merged separately, as the rank file's vocabulary expects.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Cuts at the same white space; what lies between is cut further by the pattern above.
CHUNK_PATTERN = r""" ?\S+|\s+(?!\S)|\s+"""
MEMO_ENTRIES = 400_000
MEMO_CHARS = 64
ENCODED = "doc_id bigint, n_tokens bigint, token_ids array<int>, decoded binary"
DIGESTS = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


class Codec:
    """Encoder and decoder for one rank file's contents."""

    def __init__(self, rank_lines: bytes):
        self.ranks = {base64.b64decode(k): int(v) for k, v in map(bytes.split, rank_lines.splitlines())}
        self.entries = {rank: entry for entry, rank in self.ranks.items()}
        self.chunks = regex.compile(CHUNK_PATTERN)
        self.pieces = regex.compile(SPLIT_PATTERN)
        self.found = ahocorasick.Automaton()
        for entry, rank in self.ranks.items():
            self.found.add_word(entry.decode("latin-1"), (len(entry), rank))
        self.found.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}

    def merged(self, data: bytes) -> list[int]:
        """Plain merging of a short byte string: the lowest-ranked neighbours first."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def fit(self, left: int, right: int) -> bool:
        """Whether the two entries stand side by side after merging; remembered."""
        if len(self.fits) >= MEMO_ENTRIES:
            self.fits.clear()
        self.fits[left, right] = found = self.merged(self.entries[left] + self.entries[right]) == [left, right]
        return found

    def encode_piece(self, data: bytes) -> tuple[int, ...]:
        if data in self.ranks:
            return (self.ranks[data],)
        offers: list[list[tuple[int, int]]] = [[] for _ in range(len(data) + 1)]
        for end, entry in self.found.iter(data.decode("latin-1")):
            offers[end + 1 - entry[0]].append(entry)  # by growing length
        # A place left without offers is never entered again, so the walk takes linear time.
        fits, tokens, places, place = self.fits, [], [0], 0
        dead = bytearray(len(data) + 1)
        while place < len(data):
            here = offers[place]
            while here:
                size, rank = here.pop()
                if dead[place + size]:
                    continue
                if tokens:
                    fit = fits.get((tokens[-1], rank))
                    if not (self.fit(tokens[-1], rank) if fit is None else fit):
                        continue
                tokens.append(rank)
                place += size
                places.append(place)
                break
            else:
                dead[places.pop()] = 1
                tokens.pop()
                place = places[-1]
        return tuple(tokens)

    def remember(self, text: str, ids: tuple[int, ...]) -> tuple[int, ...]:
        if len(self.known) >= MEMO_ENTRIES:
            self.known.clear()
        if len(text) <= MEMO_CHARS:
            self.known[text] = ids
        return ids

    def encode_chunk(self, chunk: str) -> tuple[int, ...]:
        pieces = self.pieces.findall(chunk)
        if len(pieces) == 1:
            return self.remember(chunk, self.encode_piece(chunk.encode()))
        ids: list[int] = []
        for piece in pieces:
            ids += self.known.get(piece) or self.remember(piece, self.encode_piece(piece.encode()))
        return self.remember(chunk, tuple(ids))

    def encode(self, text: str) -> np.ndarray:
        # Single spaces always belong to the piece after them; only runs of them need the pattern.
        if "  " in text or "\0" in text or text.endswith(" "):
            chunks = self.chunks.findall(text)
        else:
            chunks = text.replace(" ", "\0 ").split("\0")
        ids: list[int] = []
        known = self.known
        for chunk in chunks:
            ids += known.get(chunk) or self.encode_chunk(chunk)
        return np.array(ids, "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.entries.__getitem__, ids.tolist()))


def _per_text(docs: DataFrame, rank_path: str, schema: str, row) -> DataFrame:
    with open(rank_path, "rb") as file:
        lines = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(lines.value)
        names = [c.split()[0] for c in schema.split(", ")]
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                rows = []
                for doc_id, text in zip(part["doc_id"], part["text"]):
                    ids = codec.encode(bytes(text).decode())
                    rows.append((doc_id, len(ids), *row(ids, codec.decode(ids))))
                yield pd.DataFrame(rows, columns=names)

    return text_bytes(docs, "doc_id").mapInPandas(run, schema)


def encode_documents(docs: DataFrame, rank_path: str) -> DataFrame:
    """Token ids of every whole text, and the bytes they decode to.

    One row per input row: ``doc_id, n_tokens, token_ids, decoded``.  A null or empty text has no
    tokens; a null ``doc_id`` stays null; repeated rows are encoded each.
    """
    return _per_text(docs, rank_path, ENCODED, lambda ids, data: (ids.astype(np.int32), data))


def token_digests(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SHA-256 of every document's token ids (little-endian 32-bit) and of the decoded bytes.

    Lets two encoders be compared, and the round trip be proved, without moving the ids.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    digests = lambda ids, data: (hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(data).hexdigest())
    return _per_text(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, DIGESTS, digests)
