"""Aligns the tokens of two tokenisers: byte-level BPE (A) and sentence pieces (B).

Both encode a text as a whole. Where tokens of both end at the same byte and
the next ones both begin with a space, the text is cut. What lies between two
cuts is a window of token ids, mostly a word. Its alignment depends on its ids
alone, so each worker works it out once and remembers it by them.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlens.llm.byte_bpe import SPLIT, Vocabulary
from emberlens.llm.texts import Shared, bytes_of, chunks, new_folder, read

#: Windows that a worker remembers before it starts afresh.
REMEMBERED = 400_000
#: Characters from which a text is left to the slower encoder, which takes texts of any length.
LONG = 100_000
WINDOWS = pa.schema([("key", pa.large_binary()), ("text", pa.large_string()), ("n_groups", pa.int64()), ("pairs", pa.large_list(pa.int64()))])
#: Bytes of text that are aligned at a time, and pairs whose counts are sent to the executors at once.
TEXT_BYTES, PAIRS = 2 << 20, 1_000_000
ALIGNED = "struct<n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups:string,pairs:array<bigint>,times:array<bigint>>"


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: visible ones for themselves, the others from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_level_tokens(path: str) -> dict[bytes, int]:
    """Tokens and ids of a byte-level BPE file, without its special tokens."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    letters, special = byte_letters(), {t["content"] for t in model["added_tokens"]}
    ids = {token: i for token, i in model["model"]["vocab"].items() if token not in special}
    merged = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in model["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of merged tokens must follow the order of the merges")
    return {bytes(letters[c] for c in token): i for token, i in ids.items()}


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


class Tokens:
    """Token bytes by id, their lengths, and which begin with a space."""

    def __init__(self, by_id: list[bytes]):
        self.bytes = pa.array(by_id, pa.large_binary())
        self.lengths = np.array([len(b) for b in by_id])
        self.spaced = np.array([b[:1] == b" " for b in by_id])

    def spell(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The bytes of several texts' tokens, given in a row with the number of each text's."""
        data, offsets = bytes_of(self.bytes.take(pa.array(ids)))
        return [data[start:end].tobytes() for start, end in pairwise(offsets[np.append(0, np.cumsum(counts))].tolist())]


def groups_of(a: list[int], b: list[int], a_lengths: list[int], b_lengths: list[int]) -> tuple[str, int, list[int]]:
    """Align the ids of a window: its groups as text, their number, and all overlapping pairs.

    The lengths are those of all tokens, by id. A pair is one number, the id of
    A times 2**32 plus that of B.
    """
    text, n, pairs, i, j = "", 0, [], 0, 0
    while i < len(a):
        own, other = str(a[i]), str(b[j])
        ahead = a_lengths[a[i]] - b_lengths[b[j]]  # how far the tokens of A reach beyond those of B
        pairs.append((a[i] << 32) + b[j])
        while ahead:
            if ahead < 0:
                i += 1
                ahead += a_lengths[a[i]]
                own += f",{a[i]}"
            else:
                j += 1
                ahead -= b_lengths[b[j]]
                other += f",{b[j]}"
            pairs.append((a[i] << 32) + b[j])
        i, j, n = i + 1, j + 1, n + 1
        text += f"{own}|{other};"
    return text, n, pairs


class Aligner:
    """Both tokenisers and the windows seen so far. The encoders are made anew in each worker."""

    def __init__(self, byte_level: str, pieces: str):
        self.ranks = byte_level_tokens(byte_level)
        with open(pieces, "rb") as file:
            self.model = file.read()
        self.ready = False

    def prepare(self) -> None:
        self.a_fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        self.a_any = None
        self.b_model = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        by_id = [b""] * (max(self.ranks.values()) + 1)
        for token, i in self.ranks.items():
            by_id[i] = token
        self.a, self.b = Tokens(by_id), Tokens(piece_bytes(self.b_model))
        self.a_lengths, self.b_lengths = self.a.lengths.tolist(), self.b.lengths.tolist()
        self.windows = self.aligned([])
        self.ready = True

    def encode_a(self, text: str) -> np.ndarray:
        if len(text) < LONG:
            return self.a_fast.encode_to_numpy(text, disallowed_special=())
        self.a_any = self.a_any or Vocabulary(list(self.ranks), list(self.ranks.values()))
        return self.a_any.encode(pa.array([text], pa.large_string()))[0]

    def align(self, texts: pa.Array, digest: bool) -> pa.Array:
        """Results for each text, in the form of ``ALIGNED``."""
        if not self.ready:
            self.prepare()
        rows = texts.to_pylist()
        ids_a = [self.encode_a(" " + t) if t else np.empty(0, np.uint32) for t in rows]
        ids_b = self.b_model.encode(rows, num_threads=1)
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(rows)) for ids in (ids_a, ids_b))
        a, b = np.concatenate([np.empty(0, np.int64), *ids_a]).astype(np.int32), np.fromiter(chain.from_iterable(ids_b), np.int32, n_b.sum())
        whole = [(b" " + t.encode() if t else b"") for t in rows]
        same = [[text == own for text, own in zip(whole, tokens.spell(ids, n), strict=True)] for tokens, ids, n in ((self.a, a, n_a), (self.b, b, n_b))]
        fits = np.logical_and(*same) & (n_a > 0) & (n_b > 0)
        a, b = a[np.repeat(fits, n_a)], b[np.repeat(fits, n_b)]
        good, n_a, n_b = np.flatnonzero(fits), n_a[fits], n_b[fits]

        # All good texts lie on one line of bytes, on which both tokenisers' texts end at the same places.
        end_a, end_b = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        _, at_a, at_b = np.intersect1d(end_a, end_b, assume_unique=True, return_indices=True)
        last = np.isin(at_a, np.cumsum(n_a) - 1)
        spaced = np.append(self.a.spaced[a], True)[at_a + 1] & np.append(self.b.spaced[b], True)[at_b + 1]
        cut_a, cut_b = (at[spaced | last] + 1 for at in (at_a, at_b))
        ends = np.searchsorted(cut_a, np.cumsum(n_a)) + 1  # windows up to the end of each text

        # A window's key: the ids of A, -1, the ids of B.
        key = np.full(len(a) + len(b) + len(cut_a), -1, np.int32)
        of_a, of_b = (np.repeat(np.arange(len(cut_a)), np.diff(cut, prepend=0)) for cut in (cut_a, cut_b))
        key[np.arange(len(a)) + np.append(0, cut_b)[of_a] + of_a] = a
        key[np.arange(len(b)) + cut_a[of_b] + of_b + 1] = b
        edges = np.append(0, 4 * (cut_a + cut_b + np.arange(1, len(cut_a) + 1)))
        found = pa.Array.from_buffers(pa.large_binary(), len(cut_a), [None, pa.py_buffer(edges), pa.py_buffer(key)]).dictionary_encode()
        window = found.indices
        known = self.known(found.dictionary)

        offsets = np.append(0, ends)
        letters, edges = bytes_of(known["text"].take(window))
        joined = [letters[start : end - 1].tobytes() for start, end in pairwise(edges[offsets].tolist())]
        n_groups = np.append(0, np.cumsum(known["n_groups"].to_numpy()[window.to_numpy()]))
        lists = known["pairs"].take(window)
        links = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))[offsets]
        pairs = lists.flatten().dictionary_encode()
        text = np.repeat(np.arange(len(good)), np.diff(links))
        distinct, times = np.unique(text * max(len(pairs.dictionary), 1) + pairs.indices.to_numpy(), return_counts=True)
        text, pair = np.divmod(distinct, max(len(pairs.dictionary), 1))

        def per_text(values: np.ndarray) -> pa.Array:
            full = np.zeros(len(rows), np.int64)
            full[good] = values
            return pa.array(full)

        own = np.append(0, np.cumsum(per_text(np.bincount(text, minlength=len(good))).to_numpy())).astype(np.int32)
        groups = [""] * len(rows)
        for i, value in zip(good.tolist(), joined, strict=True):
            groups[i] = hashlib.sha256(value).hexdigest() if digest else value.decode()
        columns = {
            "n_a": per_text(n_a),
            "n_b": per_text(n_b),
            "n_groups": per_text(np.diff(n_groups[offsets])),
            "n_links": per_text(np.diff(links)),
            "groups": pa.array(groups, pa.string()),
            "pairs": pa.ListArray.from_arrays(pa.array(own), pairs.dictionary.take(pa.array(pair))),
            "times": pa.ListArray.from_arrays(pa.array(own), pa.array(times, pa.int64())),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def aligned(self, keys: list[bytes]) -> pa.RecordBatch:
        """Windows with their groups as text, their number, and their pairs."""
        rows = []
        for key in keys:
            ids = array("i", key).tolist()
            middle = ids.index(-1)
            rows.append(groups_of(ids[:middle], ids[middle + 1 :], self.a_lengths, self.b_lengths))
        columns = [[r[i] for r in rows] for i in range(3)]
        return pa.record_batch([pa.array(c, t.type) for c, t in zip([keys, *columns], WINDOWS, strict=True)], WINDOWS)

    def known(self, keys: pa.Array) -> pa.RecordBatch:
        """The alignments of distinct windows; those not seen before are worked out and remembered."""
        at = pc.index_in(keys, self.windows["key"])
        if at.null_count:
            if len(self.windows) > REMEMBERED:
                self.windows, at = self.aligned([]), pa.nulls(len(keys), pa.int32())
            fresh = self.aligned(keys.filter(at.is_null()).to_pylist())
            self.windows = pa.concat_batches([self.windows, fresh])
            at = pc.index_in(keys, self.windows["key"])
        return self.windows.take(at)


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",), digest: bool = False) -> DataFrame:
    """Align both tokenisers' tokens of each text, preceded by a space, and say how usual the links are.

    ``byte_level`` and ``pieces`` are the tokenisers' files. The result has the
    columns ``keep`` of each row and

    * ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens, groups between
      shared ends, and pairs of tokens that overlap;
    * ``groups``: the ids of each group, as ``a1,a2|b1;a3|b2,b3``, or the
      SHA-256 of that in hexadecimal digits if ``digest`` is set;
    * ``n_best``: links whose pair is the most frequent of its B token in all
      texts, ties included; ``count_sum``: the pairs' frequencies, summed.

    Null and empty texts, and those that a tokeniser changes, have no tokens:
    zeros and an empty ``groups``. Repeated rows count each time.
    """
    spark = docs.sparkSession
    shared = Shared(spark, Aligner(byte_level, pieces))

    @F.arrow_udf(ALIGNED)
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays([shared.value.align(part, digest) for part in chunks(batch, TEXT_BYTES)] or [shared.value.align(pa.array([], pa.large_string()), digest)])

    results = ["n_a", "n_b", "n_groups", "n_links", "groups"]
    folder, counted, summed = new_folder(spark), new_folder(spark), new_folder(spark)
    own = [F.col(c).alias(f"_{i}") for i, c in enumerate(keep)]
    found = docs.select(F.monotonically_increasing_id().alias("row"), *own, aligned(F.col(text)).alias("found"))
    found.select("row", *[f"_{i}" for i in range(len(keep))], "found.*").write.parquet(folder)
    found = spark.read.parquet(folder)

    links = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), "link.times")
    counts = links.groupBy("pair").agg(F.sum("times").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1)))
    counts.select("pair", "n", (F.col("n") == most).alias("best")).write.parquet(counted)
    counts = spark.read.parquet(counted)

    # The texts' links stay where they are: at most about PAIRS counts at a time are sent to them.
    parts = -(-counts.count() // PAIRS)
    for part in range(max(parts, 1)):
        some = links.join(F.broadcast(counts.where(F.pmod(F.xxhash64("pair"), F.lit(max(parts, 1))) == part)), "pair")
        sums = some.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
        sums.write.parquet(f"{summed}/part={part}")
    sums = spark.read.parquet(summed).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_best", "count_sum")])
    found = found.join(sums, "row", "left")
    return found.select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(keep)], *results, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")])


def document_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of every document align; ``tokenizers`` is the tokenisers' folder, by default ``TOKENIZER_DIR``."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokens(read(spark, folder, "documents"), *files, digest=True).withColumnRenamed("groups", "groups_sha256")
