"""SimHash near-duplicates: fingerprints that differ in few bits, found over an index of byte positions.

Two 64-bit fingerprints that differ in at most d bits agree in at least 8 - d
of their 8 positional bytes. The index has a posting for each choice of 8 - d
positions, so that exactly the pairs that reach this count meet in a posting.
Those are then verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.llm.texts import checkpoint, chunks, put, read, row_key

#: Words of a shingle, and the bits in which linked fingerprints may differ.
SHINGLE, MAX_BITS = 3, 2
LINKS = "array<struct<a:bigint,b:bigint>>"
LINK = pa.struct([("a", pa.int64()), ("b", pa.int64())])
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: For each byte, eight 8-bit counters that hold its bits.
COUNTERS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """The fingerprint of each text: the majority of each bit over the hashes of its shingles."""
    hashes, counts = [], []
    for text in texts.cast(pa.large_binary()).to_pylist():
        words = text.translate(LOWER).split()
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)] if words else []
        own = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(42)), np.uint64)
        hashes.append(own)
        counts.append(len(own))
    h, n = np.concatenate(hashes), np.array(counts)
    ends = np.cumsum(n)
    out = np.zeros(len(n), np.int64)
    if not (full := np.flatnonzero(n)).size:
        return out
    # Sum at most 255 rows at a time, so that no 8-bit counter overflows, then the sums of each text.
    cuts = np.concatenate([np.arange(a, b, 255) for a, b in zip((ends - n)[full], ends[full], strict=True)])
    sums = np.add.reduceat(COUNTERS[h.view(np.uint8).reshape(-1, 8)], cuts, axis=0).view(np.uint8)
    bits = np.add.reduceat(sums.astype(np.int64), np.searchsorted(cuts, (ends - n)[full]), axis=0)
    out[full] = np.packbits(2 * bits > n[full, None], axis=1, bitorder="little").view(np.int64)[:, 0]
    return out


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """Add the column ``fingerprint``, the 64 bits as a signed number; a text without words has 0."""

    @F.arrow_udf("bigint")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.concatenate([np.empty(0, np.int64), *(fingerprints(part, shingle) for part in chunks(batch))]))

    return put(docs, {"fingerprint": fingerprint(F.col(text))})


def verified_links(postings: pa.Array, max_bits: int) -> pa.Array:
    """Links that connect, in each posting, all members within ``max_bits`` bits of each other.

    Each member is noted at every value that up to half of those bits,
    flipped, turn it into; two members are close enough exactly if they meet at
    a value. So the work is linear in the members, however many pairs they
    make. For an odd ``max_bits`` one of the two may flip a bit more.
    """
    members, edges = postings.flatten().to_numpy().view(np.uint64), postings.offsets.to_numpy() - postings.offsets[0].as_py()
    posting = np.repeat(np.arange(len(postings)), np.diff(edges))
    differ = np.bitwise_or.reduceat(members ^ members[edges[posting]], edges[:-1])[posting] if len(members) else members
    parts = [(posting[:0], members[:0], members[:0] > 0, members[:0])]
    for k in range((max_bits + 1) // 2 + 1):
        for bits in combinations(range(64), k):
            flip = np.uint64(sum(1 << bit for bit in bits))
            if (ok := (flip & ~differ) == 0).any():
                parts.append((posting[ok], members[ok] ^ flip, np.full(ok.sum(), k > max_bits // 2), members[ok]))
    posting, value, far, member = map(np.concatenate, zip(*parts, strict=True))
    order = np.lexsort((member, far, value, posting))
    posting, value, far, member = posting[order], value[order], far[order], member[order]
    first = np.concatenate(([True], (value[1:] != value[:-1]) | (posting[1:] != posting[:-1])))[: len(value)]
    head = np.flatnonzero(first)[np.cumsum(first) - 1]
    links = np.stack((posting, member[head].view(np.int64), member.view(np.int64)), axis=1)[(member[head] != member) & ~far[head]]
    links = np.unique(links, axis=0)
    offsets = np.searchsorted(links[:, 0], np.arange(len(postings) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(links[:, 1]), pa.array(links[:, 2])], fields=list(LINK)))


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` whose connected components are those of all fingerprints within ``max_bits`` bits.

    ``prints`` has distinct numbers in its column ``fingerprint``. Members of a
    posting can only differ in ``max_bits`` bytes, so for two bits a posting
    never holds more than 65,536 of them.
    """
    masks = [sum(255 << 8 * p for p in kept) for kept in combinations(range(8), 8 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    @F.arrow_udf(LINKS)
    def links(postings: pa.Array) -> pa.Array:
        return verified_links(postings, max_bits)

    positions = F.explode(F.array(*[F.struct(F.lit(i).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(signed)]))
    postings = prints.select("fingerprint", positions.alias("key")).groupBy("key").agg(F.collect_list("fingerprint").alias("members"))
    return postings.where(F.size("members") > 1).select(F.explode(links("members")).alias("link")).select("link.*").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest member of each node's component, for all nodes of the links ``(a, b)``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest it knows. Each round's
    links are written to the checkpoint folder, so lost executors cost one round.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links = checkpoint(links)
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
        links = checkpoint(small.select("link.*").where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        before = now


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document with its component of near-duplicates.

    Columns: the id, ``row`` (a key of its id and text), ``fingerprint``,
    ``component_id`` and ``component`` (the component's smallest fingerprint).

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id that a document reaches over such
    links, its own included. Null and empty texts have fingerprint 0 and are
    linked like any other. A null id is never the smallest; a component in
    which all ids are null has a null ``component_id``. Repeated rows are kept.
    """
    rows = with_fingerprint(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), row_key(doc_id, text).alias("row")), "text", shingle)
    rows = checkpoint(rows.select("id", "row", "fingerprint"))
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = components(linked_fingerprints(prints.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    joined = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    by_print = joined.select("fingerprint", "root").join(smallest, "root").withColumnRenamed("root", "component")
    return rows.join(by_print, "fingerprint").select(F.col("id").alias(doc_id), "row", "fingerprint", "component_id", "component")


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint, in hexadecimal digits, and near-duplicate component of every document."""
    found = near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Drop all but one document of each near-duplicate component, all columns kept.

    The document with the smallest id stays; of several rows with that id, or
    with null ids only, one.
    """
    found = near_duplicates(docs, doc_id, text, shingle, max_bits)
    order = F.struct(F.col(doc_id).isNull(), doc_id, "row")
    kept = found.groupBy("component").agg(F.min(order).alias("first")).select(F.col("first.row").alias("_row")).distinct()
    return docs.withColumn("_row", row_key(doc_id, text)).join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
