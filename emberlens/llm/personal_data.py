"""Find personal data: exact patterns, completed by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
A person's number or address often comes again in the same text in a form that
no pattern covers, such as a phone number without its country code. The field
labels the tokens that could be personal data. Besides its neighbours, a token
is linked to the last token before it that is the same or ends in the same
digits, however far away. Loopy message passing carries labels along these
links, so that equal and similar tokens agree within a text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.llm.texts import Shared, chunks, put, read

#: Labels of tokens; the first is no personal data.
KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: Tokens, without signs at their ends; those without a digit or ``@`` are certainly no personal data.
TOKEN = re.compile(r"[^\s,;:()\[\]<>\"']+")
#: Weight of a token that no pattern covers, when the field learns. It may be personal data in another form.
UNSURE = 0.1
#: Most characters between neighbours.
GAP = 3
#: Fewest digits at the end in which similar tokens agree, rounds of message passing, and the least probability of a new span.
TAIL, ROUNDS, SURE = 7, 8, 0.6
FOUND = "struct<base:array<struct<kind:string,start:int,stop:int>>,spans:array<struct<kind:string,start:int,stop:int>>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
FOUND_ARROW = pa.struct([("base", SPANS_ARROW), ("spans", SPANS_ARROW)])
Span = tuple[str, int, int]


def emails(text: str) -> Iterator[Span]:
    """Addresses from left to right; a search for ``@`` first spares most of the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        done = at + 1
        if found := EMAIL.match(text, start):
            done = found.end()
            yield "email", start, done
        at = text.find("@", done)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, by start and then kind."""
    found = list(emails(text)) if "@" in text else []
    if re.search("[0-9]", text):
        found += [("ip", m.start(), m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
        for kind, pattern, least, most in (("card", CARD, 14, 19), ("phone", PHONE, 10, 15)):
            for m in pattern.finditer(text):
                digits = re.sub("[^0-9]", "", m[0])
                if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                    found.append((kind, m.start(), m.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def shape(token: str) -> int:
    """What a token looks like, as bits: signs that it has, its letters, how many digits, and their check digit."""
    own = re.sub("[^0-9]", "", token)
    digits = len(own)
    signs = ("@" in token, token[0] == "+", token.count(".") >= 3, "-" in token, "=" in token, any(c.isalpha() for c in token))
    sizes = (digits == 0, digits <= 3, digits <= 6, digits <= 9, digits <= 13, digits <= 19)
    return sum(1 << i for i, on in enumerate((*signs, *sizes, 14 <= digits <= 19 and luhn(own))) if on)


BITS = 13


def graph_of(text: str, base: list[Span]) -> tuple[list[re.Match], list[int], list[int], list[tuple[int, int, int]]]:
    """Tokens of a text, their shapes, their labels by ``base``, and links (kind of link, token, token)."""
    tokens = [m for m in TOKEN.finditer(text) if re.search("[0-9@]", m[0])] if re.search("[0-9@]", text) else []
    labels, links, last, at = [], [], {}, 0
    for i, m in enumerate(tokens):
        while at < len(base) and base[at][2] <= m.start():
            at += 1
        labels.append(LABELS.index(base[at][0]) if at < len(base) and base[at][1] < m.end() else 0)
        if i and m.start() - tokens[i - 1].end() <= GAP:
            links.append((0, i - 1, i))
        digits = re.sub("[^0-9]", "", m[0])
        keys = {m[0].lower(), digits[-TAIL:]} if len(digits) >= TAIL and "@" not in m[0] else {m[0].lower()}
        links += [(1, j, i) for j in sorted({last[k] for k in keys if k in last})]
        last |= dict.fromkeys(keys, i)
    return tokens, [shape(m[0]) for m in tokens], labels, links


class Field:
    """Weights of token shapes and of both kinds of links, and inference with them."""

    def __init__(self, situations: Counter):
        """Fit by pseudo-likelihood: predict each label from the token's shape and its neighbours' labels.

        ``situations`` counts (label, shape, neighbours), the neighbours being
        how many of each label the token has over each kind of link.
        """
        k = len(LABELS)
        keys = list(situations)
        label = np.array([s[0] for s in keys])
        shapes = (np.array([s[1] for s in keys])[:, None] >> np.arange(BITS)) & 1
        near = np.array([s[2] for s in keys], float).reshape(len(keys), 2, k)
        n = np.array([situations[s] * (1 if s[0] else UNSURE) for s in keys], float)
        self.shapes, self.links = np.zeros((BITS + 1, k)), np.zeros((2, k, k))
        x = np.hstack([shapes, np.ones((len(keys), 1))])
        kind = np.bincount(label, n, k)
        rate = n / np.sqrt(kind[label] * kind.sum())  # common kinds count more, but don't drown the others
        rate /= rate.sum()
        for _ in range(600):
            logits = x @ self.shapes + np.einsum("nek,ekl->nl", near, self.links)
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = p / p.sum(axis=1, keepdims=True)
            error[np.arange(len(keys)), label] -= 1
            error *= rate[:, None]
            self.shapes -= 2 * (x.T @ error + 1e-4 * self.shapes)
            step = np.einsum("nek,nl->ekl", near, error)
            self.links -= step + step.transpose(0, 2, 1) + 1e-4 * self.links  # the same in both directions

    def labels(self, shapes: np.ndarray, known: np.ndarray, links: np.ndarray) -> np.ndarray:
        """Probability of each label for each token; ``known`` tokens keep the label that patterns gave them."""
        own = ((shapes[:, None] >> np.arange(BITS)) & 1) @ self.shapes[:-1] + self.shapes[-1]
        own = np.where((known > 0)[:, None] & (np.arange(len(LABELS)) != known[:, None]), -30.0, own)
        kind, a, b = np.concatenate([links, links[:, [0, 2, 1]]]).T  # each link carries messages both ways
        back = np.roll(np.arange(len(kind)), len(links))
        message = np.zeros((len(kind), len(LABELS)))
        for _ in range(ROUNDS if len(kind) else 0):
            belief = own.copy()
            np.add.at(belief, b, message)
            out = (belief[a] - message[back])[:, :, None] + self.links[kind]
            top = out.max(axis=1)
            fresh = top + np.log(np.exp(out - top[:, None, :]).sum(axis=1))
            message = (message + fresh - fresh.max(axis=1, keepdims=True)) / 2
        np.add.at(own, b, message)
        p = np.exp(own - own.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)


def find_spans(text: str, field: Field | None) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and these together with those that the field adds."""
    base = pattern_spans(text)
    tokens, shapes, known, links = graph_of(text, base)
    if field is None or not tokens:
        return base, base
    p = field.labels(np.array(shapes), np.array(known), np.array(links, np.int64).reshape(-1, 3))
    more: list[Span] = []
    last = -1
    for i in np.flatnonzero((np.array(known) == 0) & (p[:, 1:].max(axis=1) >= SURE)).tolist():
        kind, start, stop = LABELS[p[i].argmax()], tokens[i].start(), tokens[i].end()
        if last == i - 1 and more and more[-1][0] == kind and start - more[-1][2] <= GAP:
            start = more.pop()[1]  # parts of one number
        more.append((kind, start, stop))
        last = i
    return base, sorted(base + more, key=lambda s: (s[1], KINDS.index(s[0])))


def fit_field(docs: DataFrame, text: str = "text") -> Field | None:
    """Fit the field on all documents, with the patterns' spans as labels; None if they hold no token.

    Only counts of distinct situations reach the driver; shapes and neighbours bound their number.
    """
    some = docs.select(F.col(text).alias("text")).where(F.col(text).rlike("[0-9@]"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for value in batch["text"].to_pylist():
                _, shapes, labels, links = graph_of(value, pattern_spans(value))
                near = np.zeros((len(shapes), 2, len(LABELS)), int)
                for kind, a, b in links:
                    near[a, kind, labels[b]] += 1
                    near[b, kind, labels[a]] += 1
                seen.update((y, s, tuple(np.minimum(n, 2).ravel().tolist())) for y, s, n in zip(labels, shapes, near, strict=True))
        if seen:
            label, form, neighbours = zip(*seen, strict=True)
            yield pa.record_batch({"label": pa.array(label, pa.int32()), "shape": pa.array(form, pa.int32()), "near": pa.array(neighbours, pa.list_(pa.int32())), "n": pa.array(list(seen.values()), pa.int64())})

    rows = some.mapInArrow(count, "label int, shape int, near array<int>, n bigint").groupBy("label", "shape", "near").agg(F.sum("n").alias("n")).collect()
    situations = Counter({(r["label"], r["shape"], tuple(r["near"])): r["n"] for r in sorted(rows, key=lambda r: (r["label"], r["shape"], r["near"]))})
    return Field(situations) if situations else None


def find_personal_data(docs: DataFrame, field: Field | None, text: str = "text") -> DataFrame:
    """Add ``base`` (spans of the patterns) and ``spans`` (those and the field's) to each document.

    A span has a kind, a start and an end (exclusive), counted in characters.
    Null and empty texts have none. Columns of these names are replaced.
    """
    shared = Shared(docs.sparkSession, field)

    @F.arrow_udf(FOUND)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        as_rows = lambda spans: [{"kind": k, "start": a, "stop": b} for k, a, b in spans]
        for batch in batches:
            parts = [pa.array([dict(zip(("base", "spans"), map(as_rows, find_spans(t, shared.value)), strict=True)) for t in part.to_pylist()], FOUND_ARROW) for part in chunks(batch)]
            yield pa.concat_arrays(parts or [pa.array([], FOUND_ARROW)])

    df = docs.withColumn("_found", found(F.col(text)))
    return put(df, {"base": F.col("_found.base"), "spans": F.col("_found.spans")}).drop("_found")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the patterns' spans, and all spans."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_field(docs))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")
    kinds = F.transform("base", lambda s: s.kind)
    counts = [(F.array_size(kinds) - F.array_size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
