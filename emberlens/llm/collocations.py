"""Collocations: phrases of up to four words that recur, mined by dynamic itemset counting.

The corpus is split into shards that are scanned in turn, over and over. Words
are counted from the start. A longer phrase is counted from the first scan on
in which both phrases that it consists of, all words but the last and all but
the first, have reached the threshold, and until each shard was scanned once
since. So one scan counts phrases of several lengths, and few in vain.

A phrase reaches the threshold when one shard holds its share of it, as at
least one shard must if the phrase is frequent. So a shard's counts are added
up once and needn't be kept. All that is kept is a Bloom filter of the phrases
that reached the threshold. Its size is fixed, so what the executors are sent
doesn't grow with the corpus; a phrase that it takes for frequent by mistake is
only counted in vain. A last scan counts the phrases that passed by their text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlens.llm.texts import FACTOR, Shared, bytes_of, chunks, mixed, new_folder, read, slice_hashes, words_of

#: Words of the longest phrases, and how often a phrase must occur.
LONGEST, LEAST = 4, 30
#: Parts of the corpus that are scanned in turn.
SHARDS = 2
#: 64-bit words of the filter; it tells about a tenth as many phrases apart as it has bits.
FILTER_WORDS = 1 << 20
#: The lowest 22 bits of a phrase's key pick the filter's word; six bits from each of these on pick a bit in it.
SHIFTS = (22, 28, 34)
#: The filter looks at no more than these bits, so the rest of a key needn't be shuffled.
KEY_BITS = (1 << 40) - 1
#: Bytes of text that are counted at a time.
SCAN_BYTES = 4 << 20
#: Share of a phrase's occurrences, in percent, from which a longer phrase that contains it replaces it.
ABSORBED = 80
#: These end a piece of text; no phrase runs across them.
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
#: Bytes of words in lower case, 0 for those between words. A zero byte belongs to words and stands as 255, which no text has.
LETTERS = np.array([255 if b == 0 else 0 if b in b" \t" or BREAKS[b] else b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
KEYS, COUNTS = "key bigint, longest boolean, n bigint", "lang string, words int, phrase string, n bigint"
KEYS_ARROW = pa.schema([("key", pa.int64()), ("longest", pa.bool_()), ("n", pa.int64())])
COUNTS_ARROW = pa.schema([("lang", pa.string()), ("words", pa.int32()), ("phrase", pa.string()), ("n", pa.int64())])
UNKNOWN = "und"


class Frequent:
    """A Bloom filter of phrases' keys: three bits in one of its words for each."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def __reduce__(self) -> tuple:
        return Frequent.unpacked, (zlib.compress(self.bits.tobytes(), 1),)

    @staticmethod
    def unpacked(data: bytes) -> Frequent:
        return Frequent(np.frombuffer(zlib.decompress(data), np.uint64))

    def has(self, keys: np.ndarray) -> np.ndarray:
        mask = np.zeros(len(keys), np.uint64)
        for shift in SHIFTS:
            mask |= np.uint64(1) << (keys >> np.uint64(shift) & np.uint64(63))
        return self.bits[keys & np.uint64(len(self.bits) - 1)] & mask == mask

    @staticmethod
    def columns(key: Column, size: int) -> tuple[Column, Column]:
        """The same for a column of keys: the number of the filter's word, and the bits in it."""
        bits = [F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(key, shift).bitwiseAND(63).cast("int")) for shift in SHIFTS]
        return key.bitwiseAND(size - 1), bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])


class Phrases:
    """The phrases of some texts, first of one word, then always one word longer.

    ``gram`` has the number of the phrase that begins at each word, or -1.
    For each number there are a place where the phrase begins, how often it
    occurs and a hash of it together with its language.
    """

    def __init__(self, texts: pa.Array, langs: pa.Array):
        mapped, starts, ends, first = words_of(texts, LETTERS)
        data, _ = bytes_of(texts)
        piece = np.searchsorted(np.flatnonzero(BREAKS[data]), starts)
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        self.follows = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
        offsets = np.concatenate(([0], np.cumsum(ends - starts)))
        found = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(mapped[mapped != 0])]).dictionary_encode()
        self.word, self.names, self.zeros = found.indices.to_numpy().astype(np.int64), found.dictionary, not data.all()
        langs = langs.dictionary_encode()
        self.lang, self.langs = langs.indices.to_numpy()[text], langs.dictionary
        self.hashes, lang_hashes = (slice_hashes(data, at[:-1], at[1:]) for data, at in map(bytes_of, (self.names, self.langs)))
        self.size = 1
        _, self.at, self.gram, self.n = np.unique(self.lang * len(self.names) + self.word, return_index=True, return_inverse=True, return_counts=True)
        self.keys = mixed(lang_hashes[self.lang[self.at]] * np.uint64(FACTOR) + self.hashes[self.word[self.at]])

    def lengthen(self, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Go on to phrases of one word more, made of two ``frequent`` ones. Returns the numbers of these two for each."""
        gram = self.gram
        both = (gram[:-1] >= 0) & (gram[1:] >= 0) & frequent[gram[:-1]] & frequent[gram[1:]]
        where = np.flatnonzero(both & self.follows if self.size == 1 else both)
        _, first, inverse, self.n = np.unique(gram[where] * len(self.keys) + gram[where + 1], return_index=True, return_inverse=True, return_counts=True)
        self.at = where[first]
        parts = gram[self.at], gram[self.at + 1]
        self.keys = mixed(self.keys[parts[0]] * np.uint64(FACTOR) + self.hashes[self.word[self.at + self.size]])
        self.gram = np.full(len(gram), -1)
        self.gram[where] = inverse
        self.size += 1
        return parts

    def counts(self, some: np.ndarray) -> pa.RecordBatch:
        """Language, text and count of some of the phrases."""
        at = self.at[some]
        phrase = pc.binary_join_element_wise(*[self.names.take(pa.array(self.word[at + i])) for i in range(self.size)], pa.scalar(b" ", pa.large_binary()))
        if self.zeros:
            phrase = pa.array([p.replace(b"\xff", b"\0") for p in phrase.to_pylist()], pa.large_binary())
        columns = [self.langs.take(pa.array(self.lang[at])).cast(pa.string()), pa.array(np.full(len(at), self.size, np.int32)), phrase.cast(pa.large_string()).cast(pa.string()), pa.array(self.n[some])]
        return pa.record_batch(columns, COUNTS_ARROW)


def new_counts(phrases: Phrases, now: Frequent, before: Frequent | None, longest: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that ``now`` activates and ``before`` didn't; words count if there is no ``before``."""
    fresh = np.full(len(phrases.keys), before is None)
    while True:
        if fresh.any():
            n = int(fresh.sum())
            yield pa.record_batch([pa.array((phrases.keys[fresh] & np.uint64(KEY_BITS)).view(np.int64)), pa.array(np.full(n, phrases.size == longest)), pa.array(phrases.n[fresh])], KEYS_ARROW)
        if phrases.size == longest or not len(fresh):
            return
        earlier = before.has(phrases.keys) if before else np.zeros(len(fresh), bool)
        left, right = phrases.lengthen(now.has(phrases.keys))
        fresh = ~(earlier[left] & earlier[right])


def passed_counts(phrases: Phrases, shorter: Frequent, whole: Frequent, longest: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases in the filters, by text, and of all words of a language as an empty phrase of no words."""
    n = np.bincount(phrases.lang, minlength=len(phrases.langs))
    yield pa.record_batch([phrases.langs.cast(pa.string()), pa.array(np.zeros(len(n), np.int32)), pa.array([""] * len(n)), pa.array(n)], COUNTS_ARROW)
    while len(phrases.keys):
        passed = (whole if phrases.size == longest else shorter).has(phrases.keys)
        yield phrases.counts(passed)
        if phrases.size == longest:
            return
        phrases.lengthen(passed)


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, longest: int = LONGEST, shards: int = SHARDS, filter_words: int = FILTER_WORDS) -> DataFrame:
    """Exact counts ``a`` of the words and phrases that occur at least ``least`` times.

    Columns: ``lang``, ``words``, ``phrase`` (single spaces between words) and
    ``a``. An empty phrase of 0 words has the number of all words of the
    language. Words lie between spaces and tabs, phrases within the pieces
    between ``.,;:!?`` and line ends; A to Z are in lower case. Null and empty
    texts have none. A null language is ``und``. Repeated rows count each time.
    """
    spark = docs.sparkSession
    folder, schema = new_folder(spark), "lang string, text string, shard int"
    shard = (F.monotonically_increasing_id() % shards).cast("int").alias("shard")
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text")).where("text <> ''")
    rows.select("*", shard).write.partitionBy("shard").option("compression", "zstd").parquet(folder)
    corpus = spark.read.schema(schema).parquet(folder)

    def scan(part: DataFrame, returns: str, count, *filters: Shared | None) -> DataFrame:
        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = 0
                for texts in chunks(batch["text"], SCAN_BYTES):
                    phrases = Phrases(texts, batch["lang"].slice(at, len(texts)).cast(pa.large_string()))
                    yield from count(phrases, *[f and f.value for f in filters], longest)
                    at += len(texts)

        return part.select("lang", "text").mapInArrow(counted, returns)

    filters: list[Shared] = []
    shorter, whole = np.zeros(filter_words, np.uint64), np.zeros(filter_words, np.uint64)
    while len(filters) < shards or not np.array_equal(shorter, filters[-shards].value.bits):
        step = len(filters)
        filters.append(Shared(spark, Frequent(shorter.copy())))
        counts = scan(corpus.where(F.col("shard") == step % shards), KEYS, new_counts, filters[step], filters[step - shards] if step >= shards else None)
        reached = counts.groupBy("key", "longest").agg(F.sum("n").alias("n")).where(F.col("n") >= -(-least // shards))
        number, mask = Frequent.columns(F.col("key"), filter_words)
        found = reached.groupBy("longest", number.alias("number")).agg(F.bit_or(mask).alias("mask")).toArrow()
        for bits, wanted in ((shorter, False), (whole, True)):
            new = found.filter(pc.equal(found["longest"], wanted))
            bits[new["number"].to_numpy()] |= new["mask"].to_numpy().view(np.uint64)
        if step >= shards:
            filters[step - shards].box.destroy()  # its last scan has ended
    counts = scan(corpus, COUNTS, passed_counts, *[Shared(spark, Frequent(bits)) for bits in (shorter, whole)])
    return counts.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("a")).where((F.col("a") >= least) | (F.col("words") == 0))


def find_collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, longest: int = LONGEST, most: int = 2_000, shards: int = SHARDS) -> DataFrame:
    """The ``most`` strongest collocations of each language.

    A phrase is as strong as its weakest cut: twice its count, in millionths of
    the summed counts of the two parts (rounded down; of equal cuts the first).
    A phrase is left out if a longer one of at least ``ABSORBED`` percent of
    its count contains it. Columns: ``lang``, ``rank``, ``phrase``, its count
    ``a``, its parts' counts ``l`` and ``r``, the language's words ``n``, and
    ``score``. Ties go to the higher count, then to the text that sorts first.
    Texts are read as in ``phrase_counts``; an empty table gives no rows.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession)
    phrase_counts(docs, text, lang, least, longest, shards).write.parquet(folder)
    counts = spark.read.schema("lang string, words int, phrase string, a bigint").parquet(folder)
    frequent, totals = counts.where("words > 0"), counts.where("words = 0").select("lang", F.col("a").alias("n"))
    exact = lambda c: F.col(c).cast("decimal(20,0)")

    phrases = frequent.where("words > 1").withColumn("list", F.split("phrase", " "))
    part = lambda start, size: F.array_join(F.slice("list", start, size), " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    score = F.call_function("div", exact("a") * 2_000_000, exact("l") + exact("r"))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.sequence(F.lit(2), F.col("words") - 1)
    inner = F.flatten(F.transform(inner, lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: part(at, size))))
    covers = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = weakest.join(covers, ["lang", "phrase"], "left").where(F.coalesce(100 * exact("longer") < ABSORBED * exact("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of every language in the documents."""
    return find_collocations(read(spark, folder, "documents").select("text", "lang"))
