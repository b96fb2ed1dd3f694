"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split into pre-tokens. A minimal perfect hash over the vocabulary
resolves those that are tokens as a whole; the others are merged pair by pair,
lowest rank first, with a heap over a linked list of their bytes.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.llm.texts import FACTOR, Shared, bytes_of, chunks, put, read, slice_hashes

#: How a text is split into pre-tokens: contractions, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Merged pre-tokens that a worker remembers before it starts afresh, and the longest of them in bytes.
REMEMBERED, REMEMBERED_BYTES = 200_000, 64
ENCODED = "struct<ids:array<int>,decoded:binary>"
DIGESTS = "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>"


class PerfectHash:
    """Gives each key a slot of its own in ``range(len(keys))``; other strings get any slot.

    Keys are dealt to buckets by one hash. The largest buckets first, each
    bucket takes the first displacement that sends all its keys to free slots.
    """

    def __init__(self, keys: pa.Array):
        hashes = self.hashes(keys)
        n = len(hashes)
        if len(np.unique(hashes)) < n:
            raise ValueError("the keys repeat")
        self.displacement = np.zeros(n // 3 + 1, np.uint64)
        self.size = np.uint64(n)
        buckets = (hashes % np.uint64(len(self.displacement))).astype(np.int64)
        order = np.argsort(buckets, kind="stable")
        edges = np.searchsorted(buckets[order], np.arange(len(self.displacement) + 1))
        free = np.ones(n, bool)
        for bucket in np.argsort(-np.diff(edges), kind="stable"):
            own = hashes[order[edges[bucket] : edges[bucket + 1]]]
            tried = 0
            while len(own):
                moves = np.arange(tried, tried + 256 * (1 + tried // 256), dtype=np.uint64)
                slots = self.slots(own[None, :], moves[:, None])
                good = free[slots].all(axis=1)
                good[good] = (np.diff(np.sort(slots[good], axis=1), axis=1) != 0).all(axis=1)
                if good.any():
                    at = int(good.argmax())
                    self.displacement[bucket] = moves[at]
                    free[slots[at]] = False
                    break
                tried += len(moves)

    @staticmethod
    def hashes(keys: pa.Array) -> np.ndarray:
        data, offsets = bytes_of(keys)
        return slice_hashes(data, offsets[:-1], offsets[1:])

    def slots(self, hashes: np.ndarray, moves: np.ndarray) -> np.ndarray:
        h = (hashes ^ (moves * np.uint64(FACTOR))) * np.uint64(0xD6E8FEB86659FD93)
        return ((h ^ (h >> np.uint64(32))) % self.size).astype(np.int64)

    def __call__(self, keys: pa.Array) -> np.ndarray:
        hashes = self.hashes(keys)
        return self.slots(hashes, self.displacement[hashes % np.uint64(len(self.displacement))])


class Vocabulary:
    """Tokens by rank, their perfect hash, and the merged pre-tokens seen so far."""

    def __init__(self, tokens: list[bytes], ids: list[int]):
        self.ranks = dict(zip(tokens, ids, strict=True))
        keys = pa.array(tokens, pa.large_binary())
        self.slot_of = PerfectHash(keys)
        slots = np.argsort(self.slot_of(keys))
        self.keys, self.ids = keys.take(pa.array(slots)), np.array(ids, np.int64)[slots]
        by_id: list[bytes | None] = [None] * (max(ids) + 1)
        for token, i in self.ranks.items():
            by_id[i] = token
        self.by_id = pa.array(by_id, pa.large_binary())
        self.merged: dict[bytes, list[int]] = {}
        self.split = regex.compile(SPLIT)

    def merge(self, piece: bytes) -> list[int]:
        """Encode one pre-token: join the neighbours of the lowest rank, leftmost first, until none are left."""
        ranks, n = self.ranks, len(piece)
        after, before = list(range(1, n + 2)), list(range(-1, n))  # part i is piece[i:after[i]]
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            j = after[i]
            if j < 0 or j >= n or after[j] != end:
                continue  # one of the two has been merged meanwhile
            after[i], after[j] = end, -1
            if end < n:
                before[end] = i
                if (r := ranks.get(piece[i : after[end]])) is not None:
                    heapq.heappush(heap, (r, i, after[end]))
            if (h := before[i]) >= 0 and (r := ranks.get(piece[h:end])) is not None:
                heapq.heappush(heap, (r, h, end))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : after[i]]])
            i = after[i]
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offsets at which each text's begin, plus the end."""
        pieces: list[str] = []
        counts = [0]
        for text in texts.to_pylist():
            pieces += self.split.findall(text)
            counts.append(len(pieces))
        found = pa.array(pieces, pa.large_string()).dictionary_encode()
        distinct = found.dictionary.cast(pa.large_binary())
        slots = self.slot_of(distinct)
        whole = pc.equal(self.keys.take(pa.array(slots)), distinct).to_numpy(zero_copy_only=False)
        lengths = np.ones(len(distinct) + 1, np.int64)
        rest, misses = np.flatnonzero(~whole), []
        for piece in distinct.take(pa.array(rest)).to_pylist():
            ids = self.merged.get(piece)
            if ids is None:
                ids = self.merge(piece)
                if len(piece) <= REMEMBERED_BYTES:
                    if len(self.merged) >= REMEMBERED:
                        self.merged.clear()
                    self.merged[piece] = ids
            misses.append(ids)
        lengths[rest + 1] = [len(ids) for ids in misses]
        lengths[0] = 0
        offsets = np.cumsum(lengths)
        flat = np.empty(offsets[-1], np.int32)
        flat[offsets[:-1][whole]] = self.ids[slots[whole]]
        flat[np.repeat(~whole, lengths[1:])] = [i for ids in misses for i in ids]
        lists = pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(flat)).take(found.indices)
        starts = np.zeros(len(pieces) + 1, np.int64)
        np.cumsum(lengths[1:][found.indices.to_numpy()], out=starts[1:])
        return lists.flatten().to_numpy(), starts[counts]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all ids in a row, and the offsets at which each id's begin, plus the end."""
        return bytes_of(self.by_id.take(pa.array(ids)))


def load_vocabulary(path: str) -> tuple[list[bytes], list[int]]:
    """Tokens and ranks of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return [base64.b64decode(token) for token, _ in pairs], [int(rank) for _, rank in pairs]


def _per_text(spark: SparkSession, ranks_path: str, returns: str, result):
    """An Arrow function of texts that gives ``result(ids, offsets, bytes, byte offsets)`` for each chunk."""
    vocabulary = Shared(spark, Vocabulary(*load_vocabulary(ranks_path)))

    @F.arrow_udf(returns)
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = []
            for texts in chunks(batch):
                ids, offsets = vocabulary.value.encode(texts)
                data, ends = vocabulary.value.decode(ids)
                parts.append(result(ids, offsets, data, ends[offsets]))
            yield pa.concat_arrays(parts) if parts else result(np.empty(0, np.int32), np.zeros(1, np.int64), np.empty(0, np.uint8), np.zeros(1, np.int64))

    return encoded


def _lists(ids: np.ndarray, offsets: np.ndarray, data: np.ndarray, ends: np.ndarray) -> pa.Array:
    lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids, pa.int32()))
    decoded = pa.array([data[a:b].tobytes() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)], pa.binary())
    return pa.StructArray.from_arrays([lists, decoded], ["ids", "decoded"])


def _digests(ids: np.ndarray, offsets: np.ndarray, data: np.ndarray, ends: np.ndarray) -> pa.Array:
    ids = ids.astype("<u4")
    of = lambda array, edges: pa.array([hashlib.sha256(array[a:b]).hexdigest() for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)], pa.string())
    return pa.StructArray.from_arrays([pa.array(np.diff(offsets)), of(ids, offsets), of(data, ends)], ["n_tokens", "ids_sha256", "decoded_sha256"])


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (array of token ids) and ``decoded`` (the bytes that they stand for).

    Null and empty texts have no ids. Columns of these names are replaced.
    """
    encoded = docs.withColumn("_encoded", _per_text(docs.sparkSession, ranks_path, ENCODED, _lists)(F.col(text)))
    return put(encoded, {"ids": F.col("_encoded.ids"), "decoded": F.col("_encoded.decoded")}).drop("_encoded")


def token_digests(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add the number of tokens and SHA-256 digests of the ids and of the decoded bytes.

    The ids are hashed as little-endian unsigned 32-bit integers. Texts are
    treated as in ``encode_texts``, but no ids leave the workers.
    """
    encoded = docs.withColumn("_encoded", _per_text(docs.sparkSession, ranks_path, DIGESTS, _digests)(F.col(text)))
    return put(encoded, {c: F.col(f"_encoded.{c}") for c in ("n_tokens", "ids_sha256", "decoded_sha256")}).drop("_encoded")


def ranks_file() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document."""
    return token_digests(read(spark, folder, "documents").select("doc_id", "text"), ranks_file()).drop("text")
