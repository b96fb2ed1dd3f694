"""Find passages of benchmark items in documents: Wu-Manber search over words.

The letters of the search are words. Patterns are the windows of ``window``
consecutive words of each item; an item with fewer words is one pattern. A
table of shifts over blocks of two words tells how far the search may jump
when the block at its position ends no pattern, a table of suffix blocks names
the patterns to try where it may not jump, and these are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.llm.texts import FACTOR, Shared, chunks, mixed, put, read, slice_hashes, words_of

#: Words of a window.
WINDOW = 10
#: Bytes of benchmark text whose patterns are searched at a time; more items take more passes.
BLOCK_BYTES = 32 << 20
#: Words are runs of letters, digits and non-ASCII characters, without regard to the case of A to Z.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 0 for b in range(256)], np.uint8)
HITS = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:bigint,stop:bigint>>>"
HITS_ARROW = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))])


class Patterns:
    """Patterns of one length, with the shifts and suffix buckets to search for them.

    ``words`` has a row of word hashes for each pattern, ``texts`` the same
    words as bytes and ``items`` the number of each pattern's item.
    """

    def __init__(self, words: np.ndarray, texts: list[bytes], items: np.ndarray):
        self.size, self.block = words.shape[1], min(2, words.shape[1])
        ends = [self.blocks(words[:, at + 1 - self.block : at + 1]) for at in range(self.block - 1, self.size)]
        keys, where = np.unique(np.concatenate(ends), return_inverse=True)
        self.keys = keys
        self.shifts = np.full(len(keys) + 1, self.size - self.block + 1)
        np.minimum.at(self.shifts, where, np.repeat(np.arange(self.size - self.block, -1, -1), len(words)))
        order = np.argsort(ends[-1], kind="stable")
        self.suffixes, self.words, self.items = ends[-1][order], words[order], items[order]
        self.texts = [texts[i] for i in order]

    @staticmethod
    def blocks(words: np.ndarray) -> np.ndarray:
        return words[:, 0] if words.shape[1] == 1 else mixed(words[:, 0] * np.uint64(FACTOR) + words[:, 1])

    def find(self, words: np.ndarray, first: np.ndarray, text_of) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences in documents whose words begin at ``first``: first word and pattern of each.

        All documents are searched side by side, each at its own position.
        """
        at, stop = first[:-1] + self.size - 1, first[1:]
        found: list[tuple[np.ndarray, np.ndarray]] = []
        while len(at):
            live = at < stop
            at, stop = at[live], stop[live]
            if not len(at):
                break
            block = self.blocks(words[at[:, None] + np.arange(1 - self.block, 1)])
            key = np.minimum(np.searchsorted(self.keys, block), len(self.keys) - 1)
            shift = self.shifts[np.where(self.keys[key] == block, key, -1)]
            if len(here := np.flatnonzero(shift == 0)):
                low, high = (np.searchsorted(self.suffixes, block[here], side) for side in ("left", "right"))
                tries = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange((high - low).sum())
                begin = np.repeat(at[here] - self.size + 1, high - low)
                for part in np.array_split(np.arange(len(tries)), len(tries) // 100_000 + 1):
                    same = (words[begin[part][:, None] + np.arange(self.size)] == self.words[tries[part]]).all(axis=1)
                    found.append((begin[part][same], tries[part][same]))
            at = at + np.maximum(shift, 1)
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        begin, pattern = map(np.concatenate, zip(*found, strict=True))
        real = np.fromiter((text_of(b, b + self.size) == self.texts[p] for b, p in zip(begin.tolist(), pattern.tolist(), strict=True)), bool, len(begin))
        return begin[real], pattern[real]


def compile_patterns(texts: list[str], window: int) -> list[Patterns]:
    """The search tables of a block of items, one for each pattern length."""
    by_size: dict[int, tuple[list, list, list]] = {}
    mapped, starts, ends, first = words_of(pa.array(texts, pa.large_string()), LETTERS)
    hashes = slice_hashes(mapped, starts, ends)
    seen = set()
    for item, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
        size = min(window, b - a)
        for at in range(a, b - size + 1 if size else a):
            text = b" ".join(mapped[starts[i] : ends[i]].tobytes() for i in range(at, at + size))
            if (item, text) not in seen:
                seen.add((item, text))
                rows = by_size.setdefault(size, ([], [], []))
                for row, value in zip(rows, (hashes[at : at + size], text, item), strict=True):
                    row.append(value)
    return [Patterns(np.stack(words), texts, np.array(items)) for words, texts, items in by_size.values()]


def search(texts: pa.Array, patterns: list[Patterns], names: list[str]) -> pa.Array:
    """For each text its words, the words hit, the items with hits and the merged spans of hits."""
    mapped, starts, ends, first = words_of(texts, LETTERS)
    hashes = slice_hashes(mapped, starts, ends)
    text_of = lambda a, b: b" ".join(mapped[starts[i] : ends[i]].tobytes() for i in range(a, b))
    begins, stops, items = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for group in patterns:
        begin, pattern = group.find(hashes, first, text_of)
        begins.append(begin)
        stops.append(begin + group.size)
        items.append(group.items[pattern])
    begin, stop, item = map(np.concatenate, (begins, stops, items))
    found: dict[int, tuple[set[str], list]] = {}
    order = np.argsort(begin, kind="stable")
    doc = np.searchsorted(first, begin, "right") - 1
    for i in order.tolist():
        d, a, b = int(doc[i]), int(begin[i]), int(stop[i])
        own, spans = found.setdefault(d, (set(), []))
        own.add(names[item[i]])
        a, b = a - int(first[d]), b - int(first[d])
        if spans and a <= spans[-1][1]:
            spans[-1][1] = max(b, spans[-1][1])
        else:
            spans.append([a, b])
    rows = []
    for d, n in enumerate(np.diff(first).tolist()):
        own, spans = found.get(d, ((), ()))
        rows.append({"n_words": n, "n_hit": sum(b - a for a, b in spans), "items": sorted(own), "spans": [{"start": a, "stop": b} for a, b in spans]})
    return pa.array(rows, HITS_ARROW)


def find_passages(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add to each document what it shares with the benchmark items.

    New columns: ``n_words``, ``n_hit`` (words inside a shared window),
    ``items`` (ids of the items, as strings, sorted) and ``spans`` (merged
    ranges of shared words, the end exclusive). Null and empty texts have no
    words. Items that are null or without words match nothing, and repeated
    items count once for each id. Columns of these names are replaced.

    The items are searched in blocks of at most ``block_bytes`` of text (a
    longer item is a block of its own), each compiled once and broadcast.
    """
    spark = docs.sparkSession
    hits, rows, size = [], [], 0

    def compile_block() -> None:
        names, texts = [str(r[0]) for r in rows], [r[1] for r in rows]
        tables = Shared(spark, (compile_patterns(texts, window), names))

        @F.arrow_udf(HITS)
        def shared(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.concat_arrays([search(part, *tables.value) for part in chunks(batch)] or [pa.array([], HITS_ARROW)])

        hits.append(shared(F.col(text)))

    wanted = items.where(F.col(item_text).isNotNull() & F.col(item_id).isNotNull())
    for row in wanted.select(F.col(item_id).cast("string"), item_text).distinct().toLocalIterator():
        if rows and size + 4 * len(row[1]) > block_bytes:
            compile_block()
            rows, size = [], 0
        rows.append(row)
        size += 4 * len(row[1])
    compile_block()
    found = docs.withColumn("_hits", F.array(*hits)) if len(hits) > 1 else docs.withColumn("_hits", hits[0])
    if len(hits) > 1:
        found = found.withColumn("_hits", F.arrow_udf(merge_blocks, HITS)("_hits"))
    cols = {c: F.col(f"_hits.{c}") for c in ("n_words", "n_hit", "items", "spans")}
    return put(found, cols).drop("_hits")


def merge_blocks(found: pa.Array) -> pa.Array:
    """Join what the blocks of items found in one document."""
    rows = []
    for blocks in found.to_pylist():
        spans: list[dict] = []
        for span in sorted((s for b in blocks for s in b["spans"]), key=lambda s: s["start"]):
            if spans and span["start"] <= spans[-1]["stop"]:
                spans[-1]["stop"] = max(span["stop"], spans[-1]["stop"])
            else:
                spans.append(span)
        rows.append({"n_words": blocks[0]["n_words"], "n_hit": sum(s["stop"] - s["start"] for s in spans), "items": sorted({i for b in blocks for i in b["items"]}), "spans": spans})
    return pa.array(rows, HITS_ARROW)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark: words hit, number and digest of the items."""
    found = find_passages(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
