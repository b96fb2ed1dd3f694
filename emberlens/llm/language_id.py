"""Language identification with interpolated Kneser-Ney character models.

One model per language, all stored together: for each order a sorted array of
character n-gram hashes and, beside it, each language's log probability of the
n-gram's last character. A text gets the language with the lowest cross-entropy
per character. How far texts of a language usually lie from its mean, measured
on documents kept out of the counts, decides whether that language is accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.llm.texts import Shared, chunks, mixed, put, read, row_key

#: Characters of an n-gram. A symbol takes 16 bits, so four fill a 64-bit number.
ORDER = 4
#: About so many labelled documents of each language are counted; a fifth of them calibrates instead.
SAMPLE = 1_000
#: Languages with fewer documents than this calibrate with none, so that all of them are counted.
FEW = 20
#: Share of calibration texts of the right language that may be rejected.
REJECTED = 0.002
UNKNOWN = "und"
IDENTIFIED = "struct<lang:string,score:double,accepted:boolean>"
IDENTIFIED_ARROW = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])


class Letters:
    """Maps code points to symbols: letters to a 16-bit number, all others to 0."""

    def __init__(self) -> None:
        self.table: np.ndarray | None = None

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        if self.table is None:  # made once in each worker
            points = np.arange(0x110000)
            letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
            self.table = np.where(letter, np.maximum((points ^ (points >> 16)) & 0xFFFF, 1), 0).astype(np.uint64)
        return self.table[codes]


LETTERS = Letters()


def grams_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each character, packed into a number, and each one's text.

    Lower-case letters are symbols, and anything between letters is one gap.
    A text begins after ``ORDER - 1`` gaps, so no n-gram spans two texts.
    """
    lower = [" " * (ORDER - 1) + t.lower() for t in texts.to_pylist()]
    symbols = LETTERS(np.frombuffer("".join(lower).encode("utf-32-le"), np.uint32))
    lengths = np.fromiter(map(len, lower), np.int64, len(lower))
    starts = np.cumsum(lengths) - lengths
    keep = symbols != 0
    keep[1:] |= keep[:-1].copy()
    pad = (starts[:, None] + np.arange(ORDER - 1)).ravel()
    keep[pad] = True
    counted = keep.copy()
    counted[pad] = False
    text = np.repeat(np.arange(len(lower)), lengths)[counted]
    symbols, counted = symbols[keep], counted[keep]
    grams = symbols.copy()
    for back in range(1, ORDER):
        grams[back:] |= symbols[:-back] << np.uint64(16 * back)
    return grams[counted], text


def shorter(grams: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` symbols of packed n-grams."""
    return grams & np.uint64((1 << 16 * order) - 1)


@dataclass
class Level:
    """N-grams of one order: sorted hashes, log probabilities, and the weights of their contexts."""

    grams: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_weight: np.ndarray

    @staticmethod
    def lookup(keys: np.ndarray, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mixed(packed)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return at, keys[at] == hashes


class LanguageModels:
    """The models of all languages, and how to accept what they find."""

    def __init__(self, langs: list[str], grams: list[np.ndarray], counts: list[np.ndarray]):
        """``grams`` and ``counts`` hold each language's distinct n-grams of the highest order."""
        self.langs = langs
        self.sharpness, self.mean, self.spread, self.limit = 1.0, np.zeros(len(langs)), np.ones(len(langs)), np.inf
        self.symbols = len(np.unique(np.concatenate([shorter(g, 1) for g in grams]))) + 1
        tables = []  # for each order and language: n-grams, counts; below the highest, in how many contexts each occurs
        for order in range(ORDER, 0, -1):
            tables.append(list(zip(grams, counts, strict=True)))
            grams, counts = zip(*(np.unique(shorter(g, order - 1), return_counts=True) for g in grams), strict=True)
        self.levels: list[Level] = []
        for order, own in enumerate(reversed(tables), 1):
            union = np.unique(np.concatenate([g for g, _ in own]))
            above = np.unique(union >> np.uint64(16))
            log_weight = np.zeros((len(above), len(langs)), np.float32)
            lower = np.exp(self.log_p(union, order - 1))
            p = np.empty_like(lower)
            for lang, (gram, count) in enumerate(own):
                ones, twos = (count == 1).sum(), (count == 2).sum()
                discount = ones / (ones + 2 * twos) if ones and twos else 0.5
                at = np.searchsorted(above, gram >> np.uint64(16))
                total = np.bincount(at, count, len(above))
                kinds = np.bincount(at, minlength=len(above))
                weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1)
                log_weight[:, lang] = np.log(weight)
                p[:, lang] = weight[np.searchsorted(above, union >> np.uint64(16))] * lower[:, lang]
                p[np.searchsorted(union, gram), lang] += (count - discount) / total[at]
            by_gram, by_context = np.argsort(mixed(union)), np.argsort(mixed(above))
            self.levels.append(Level(mixed(union)[by_gram], np.log(p)[by_gram].astype(np.float32), mixed(above)[by_context], log_weight[by_context]))

    def log_p(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Each language's log probability of the last symbol after those before it."""
        if order == 0:
            return np.full((len(grams), len(self.langs)), -np.log(self.symbols), np.float32)
        level = self.levels[order - 1]
        at, known = level.lookup(level.grams, shorter(grams, order))
        out = level.log_p[at]
        if len(rest := np.flatnonzero(~known)):
            context, known = level.lookup(level.contexts, shorter(grams[rest], order) >> np.uint64(16))
            out[rest] = self.log_p(grams[rest], order - 1) + np.where(known[:, None], level.log_weight[context], 0)
        return out

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text under each language, and the characters counted."""
        grams, text = grams_of(texts)
        log_p, n = self.log_p(grams), np.bincount(text, minlength=len(texts))
        sums = np.stack([np.bincount(text, log_p[:, i], len(texts)) for i in range(len(self.langs))], axis=1)
        return -sums / np.maximum(n, 1)[:, None], n

    def calibrate(self, entropies: np.ndarray, n: np.ndarray, lang: np.ndarray) -> None:
        """Learn from texts of known language how sure a result is and how far off it may lie."""
        if not len(lang):
            return
        own = entropies[np.arange(len(lang)), lang]
        for i in range(len(self.langs)):
            if (lang == i).sum() > 1:
                self.mean[i] = own[lang == i].mean()
                self.spread[i] = max(np.sqrt(np.mean((own - self.mean[i])[lang == i] ** 2 * n[lang == i])), 1e-3)
        off = (own - self.mean[lang]) * np.sqrt(n) / self.spread[lang]
        self.limit = float(np.quantile(off, 1 - REJECTED, method="higher"))
        losses = {s: -np.log(np.maximum(self.shares(entropies, n, s)[np.arange(len(lang)), lang], 1e-12)).mean() for s in 2.0 ** np.arange(-4, 5)}
        self.sharpness = float(min(losses, key=losses.get))

    @staticmethod
    def shares(entropies: np.ndarray, n: np.ndarray, sharpness: float) -> np.ndarray:
        gap = np.exp(-(entropies - entropies.min(axis=1, keepdims=True)) * np.sqrt(n)[:, None] * sharpness)
        return gap / gap.sum(axis=1, keepdims=True)

    def identify(self, texts: pa.Array) -> pa.Array:
        entropies, n = self.entropies(texts)
        best, rows = entropies.argmin(axis=1), np.arange(len(texts))
        score = self.shares(entropies, n, self.sharpness)[rows, best]
        near = (entropies[rows, best] - self.mean[best]) * np.sqrt(n) / self.spread[best] <= self.limit
        langs = [self.langs[i] if k else UNKNOWN for i, k in zip(best.tolist(), n.tolist(), strict=True)]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(np.where(n > 0, score, 0.0)), pa.array(near & (n > 0))], fields=list(IDENTIFIED_ARROW))


def fit_language_models(docs: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> LanguageModels | None:
    """Fit the models on at most about ``sample`` distinct texts of each language, picked by a hash of their content.

    Copies of a text count once, so the sample stays small however often a text
    recurs. Rows with a null text or language are left out, and so is a language
    without any letter in the texts counted. Without any language there is no model.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    langs = sorted(sizes)
    share = F.create_map(*[F.lit(x) for name in langs for x in (name, min(1.0, sample / sizes[name]))])
    draw = F.pmod(row_key("text"), F.lit(1_000_000))
    picked = labelled.select("text", F.array_position(F.lit(langs), F.col("lang")).alias("lang"), draw.alias("draw"), share[F.col("lang")].alias("share"))
    few = [number for number, name in enumerate(langs, 1) if sizes[name] < FEW]
    picked = picked.where("draw < 1000000 * share").dropDuplicates(["lang", "text"])
    picked = picked.withColumn("held", F.expr("pmod(xxhash64(draw), 5) = 0") & ~F.col("lang").isin(few))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in np.unique(batch["lang"].to_numpy()):
                for part in chunks(batch["text"].filter(pa.array(batch["lang"].to_numpy() == number))):
                    grams, n = np.unique(grams_of(part)[0], return_counts=True)
                    yield pa.record_batch({"lang": pa.array(np.full(len(n), number)), "gram": pa.array(grams.view(np.int64)), "n": pa.array(n)})

    counts = picked.where("not held").select("lang", "text").mapInArrow(count, "lang bigint, gram bigint, n bigint")
    table = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).orderBy("lang").toArrow()
    of, gram, n = (table[c].to_numpy() for c in ("lang", "gram", "n"))
    grams, totals, counted = [], [], np.unique(of)
    if not len(counted):
        return None
    for number in counted:
        order = np.argsort(own := gram[of == number].view(np.uint64))
        grams.append(own[order])
        totals.append(n[of == number][order])
    models = LanguageModels([langs[number - 1] for number in counted], grams, totals)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in chunks(batch["text"]):
                entropies, n = models.entropies(part)
                yield pa.record_batch({"lang": batch["lang"].slice(at, len(part)), "n": pa.array(n), "entropies": pa.array(entropies.astype(float).tolist(), pa.list_(pa.float64()))})
                at += len(part)

    held = picked.where("held").where(F.col("lang").isin(counted.tolist())).select("lang", "text").mapInArrow(measure, "lang bigint, n bigint, entropies array<double>").where("n > 0").collect()
    models.calibrate(np.array([r["entropies"] for r in held]), np.array([r["n"] for r in held]), np.searchsorted(counted, np.array([r["lang"] for r in held], np.int64)))
    return models


def identify_language(docs: DataFrame, models: LanguageModels | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_accepted``; columns of these names are replaced.

    Null texts and texts without a letter get ``und`` with score 0, not
    accepted; so do all texts without a model. A tie goes to the language that
    comes first in the alphabet. A text further from its language than nearly
    all calibration texts keeps the nearest language but isn't accepted.
    """
    if models is None:
        return put(docs, {"lang_pred": F.lit(UNKNOWN), "lang_score": F.lit(0.0), "lang_accepted": F.lit(False)})
    shared = Shared(docs.sparkSession, models)

    @F.arrow_udf(IDENTIFIED)
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays([shared.value.identify(part) for part in chunks(batch)] or [pa.array([], IDENTIFIED_ARROW)])

    found = docs.withColumn("_found", identified(F.col(text)))
    return put(found, {"lang_pred": F.col("_found.lang"), "lang_score": F.col("_found.score"), "lang_accepted": F.col("_found.accepted")}).drop("_found")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the two thirds that aren't held out."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    models = fit_language_models(docs.where(~F.coalesce(held_out, F.lit(False))))
    found = identify_language(docs.select("doc_id", "text"), models)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_accepted").alias("accepted"))
