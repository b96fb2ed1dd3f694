"""Approximate nearest neighbours by cosine: an inverted file, scanned a few dimensions at a time.

Vectors are put into lists around centers. A query probes the lists whose
centers are near enough. Within a list, vectors are rotated at random and held
in blocks of columns: after each block, a hypothesis test on the distance so
far drops the vectors that are unlikely to be among the nearest. Those that
last are compared exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlens.llm.texts import Shared, new_folder, read

#: Vectors that the centers are fitted on, the most centers, and queries that the reach of a probe is fitted on.
SAMPLE, LISTS, TRIALS = 20_000, 1_024, 1_000
#: Share of the sample's nearest neighbours that must lie in probed lists.
REACHED = 0.98
#: Columns of a block, and how many standard errors a distance must lie above the limit to be dropped.
COLUMNS, SURE = 16, 2.5
#: About so many vectors and so many queries meet in one group; larger lists are split.
VECTORS, QUERIES = 4_096, 2_048
FOUND = "query bigint, vec_id bigint, score double"
FOUND_ARROW = pa.schema([("query", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of equal lengths as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def units(rows: np.ndarray) -> np.ndarray:
    """The rows at length 1; they are scaled first, so that no square over- or underflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of the rows of two matrices, pair by pair; equal rows give equal results."""
    a, b = (x / np.abs(x).max(axis=1, keepdims=True) for x in (a, b))
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def first_of_each(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best of each query, the nearest first, ties by id."""
    order = np.lexsort((vec_id, -score, query))
    own = query[order]
    starts = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1]))) if len(own) else np.empty(0, np.int64)
    rank = np.arange(len(own)) - np.repeat(starts, np.diff(np.append(starts, len(own))))
    return order[rank < k]


@dataclass
class Lists:
    """Centers of the lists, a rotation, and how much further than the nearest center a probe reaches."""

    centers: np.ndarray
    rotation: np.ndarray
    reach: float = np.inf

    def distances(self, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum((rows * rows).sum(axis=1)[:, None] + (self.centers * self.centers).sum(axis=1) - 2 * rows @ self.centers.T, 1e-12))

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, k: int) -> Lists:
        """K-means on unit vectors; the reach is what the sample's own nearest neighbours need."""
        draw = np.random.default_rng(7)
        rows = units(np.unique(sample, axis=0))
        found = cls(rows[draw.choice(len(rows), min(lists, len(rows)), replace=False)], np.linalg.qr(draw.standard_normal((rows.shape[1],) * 2))[0])
        for _ in range(12):
            near = found.distances(rows).argmin(axis=1)
            sums = np.zeros_like(found.centers)
            np.add.at(sums, near, rows)
            n = np.bincount(near, minlength=len(sums))
            found.centers = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], found.centers)
        trials = draw.choice(len(rows), min(TRIALS, len(rows)), replace=False)
        likeness = rows[trials] @ rows.T
        likeness[np.arange(len(trials)), trials] = -np.inf
        nearest = np.argsort(-likeness, axis=1)[:, : min(k, len(rows) - 1)]
        away = found.distances(rows[trials])
        needed = np.take_along_axis(away, found.distances(rows).argmin(axis=1)[nearest], axis=1) / away.min(axis=1, keepdims=True)
        if needed.size:
            found.reach = float(np.quantile(needed, REACHED, method="higher"))
        return found

    def probes(self, rows: np.ndarray, sizes: np.ndarray, enough: int) -> list[np.ndarray]:
        """The lists in reach of each row, and further ones until they hold ``enough`` vectors."""
        away = self.distances(units(rows))
        order = np.argsort(away, axis=1, kind="stable")
        near = np.take_along_axis(away, order, axis=1)
        held = np.cumsum(sizes[order], axis=1) - sizes[order]
        take = (near <= self.reach * near[:, :1]) | (held < enough)
        return [lists[some & (sizes[lists] > 0)] for lists, some in zip(order, take, strict=True)]


def scan(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) that may be among each query's ``k`` nearest, given rotated unit vectors.

    The first vectors give each query a limit. For the others the squared
    distance over the first ``d`` of ``D`` columns, times ``D / d``, estimates
    the whole; a pair is dropped when that lies too far above the limit.
    """
    whole = queries.shape[1]
    start = min(len(vectors), max(4 * k, 64))
    known = 2 - 2 * queries @ vectors[:start].T
    limit = np.partition(known, k - 1, axis=1)[:, k - 1] if start >= k else np.full(len(queries), np.inf, np.float32)
    limit = np.maximum(limit, 0) + 1e-5  # single precision
    kept = [np.nonzero(known <= limit[:, None])]
    rest = vectors[start:]
    if not len(rest):
        return kept[0]
    bound = lambda d: limit * (d / whole) * (1 + SURE / math.sqrt(d)) ** 2 if d < whole else limit
    q, v = queries[:, :COLUMNS], rest[:, :COLUMNS]
    partial = (q * q).sum(axis=1)[:, None] + (v * v).sum(axis=1) - 2 * q @ v.T
    a, b = np.nonzero(partial <= bound(min(COLUMNS, whole))[:, None])
    so_far = partial[a, b]
    for at in range(COLUMNS, whole, COLUMNS):
        block = slice(at, at + COLUMNS)
        so_far = so_far + np.square(queries[a, block] - rest[b, block]).sum(axis=1)
        good = so_far <= bound(min(at + COLUMNS, whole))[a]
        a, b, so_far = a[good], b[good], so_far[good]
    kept.append((a, b + start))
    return tuple(map(np.concatenate, zip(*kept, strict=True)))


def search_group(queries: pa.Table, vectors: pa.Table, rotation: np.ndarray, k: int) -> pa.Table:
    """The ``k`` best rows of a group of vectors for each query of a group."""
    if not len(queries) or not len(vectors):
        return FOUND_ARROW.empty_table()
    names, ids = queries["query"].to_numpy(), vectors["ids"].combine_chunks()
    asked, stored = matrix(queries["vector"].combine_chunks()), matrix(vectors["vector"].combine_chunks())
    turned = [(units(rows) @ rotation).astype(np.float32) for rows in (asked, stored)]
    parts = []
    for at in range(0, len(asked), 256):
        a, b = scan(turned[0][at : at + 256], turned[1], k)
        score = np.concatenate([cosines(asked[a[i : i + 65_536] + at], stored[b[i : i + 65_536]]) for i in range(0, len(a), 65_536)] or [np.empty(0)])
        best = first_of_each(a, b, score, k)  # a copy's ids only add rows, so more than k vectors are never needed
        tied = score >= score[best][np.searchsorted(a[best], a, "right") - 1]
        a, b, score = a[tied], b[tied], score[tied]
        n = ids.value_lengths().to_numpy()[b]
        vec_id = ids.take(pa.array(b)).flatten().to_numpy()
        a, score = np.repeat(a, n), np.repeat(score, n)
        best = first_of_each(a, vec_id, score, k)
        parts.append(pa.table([names[a[best] + at], vec_id[best], score[best]], schema=FOUND_ARROW))
    return pa.concat_tables(parts)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no nulls, nothing infinite, and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def find_nearest(vectors: DataFrame, queries: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding", sample: int = SAMPLE, lists: int = LISTS) -> DataFrame:
    """The ``k`` nearest other vectors of each row that ``queries`` holds for: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``score`` is the cosine of the original vectors; ties go to the smaller id.
    Rows take no part if their id or vector is null, or if the vector is zero,
    holds a null or a non-finite number, or hasn't the length of most vectors
    (of the longer of two equally common lengths). Repeated rows count once. A
    query gets fewer rows only if there are fewer other vectors.

    Copies of one vector are searched as one, with their ``k + 1`` smallest
    ids, which are all that a result can hold. The centers are fitted on about
    ``sample`` vectors; every vector is indexed.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.where(F.size("vector") == common["size"])
    some = rows.select("vector").orderBy(F.xxhash64("id"), "id").limit(sample).toArrow()["vector"].combine_chunks()
    fitted = Lists.fit(matrix(some), min(lists, math.isqrt(common["count"]) + 1), k)
    shared = Shared(spark, fitted)

    @F.arrow_udf("int")
    def nearest_list(some: pa.Array) -> pa.Array:
        parts = [shared.value.distances(units(matrix(some.slice(at, 8_192)))).argmin(axis=1) for at in range(0, len(some), 8_192)]
        return pa.array(np.concatenate(parts or [np.empty(0)]), pa.int32())

    # One row for each distinct vector. Each task keeps the smallest ids before any vector moves.
    folder = new_folder(spark)
    copies = rows.withColumn("nth", F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("nth") <= k + 1)
    distinct = copies.groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    distinct.select("vector", "ids", nearest_list("vector").alias("list")).write.parquet(folder)
    distinct = spark.read.schema(distinct.select("vector", "ids", F.lit(0).alias("list")).schema).parquet(folder)
    sizes = np.zeros(len(fitted.centers), np.int64)
    for row in distinct.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]

    @F.arrow_udf("array<int>")
    def probed(some: pa.Array) -> pa.Array:
        parts = [p for at in range(0, len(some), 8_192) for p in shared.value.probes(matrix(some.slice(at, 8_192)), sizes, k + 1)]
        return pa.array(parts, pa.list_(pa.int32()))

    folder = new_folder(spark)
    asked = rows.where("asks").select("id", "vector")
    classes = asked.groupBy("vector").agg(F.min("id").alias("query"))
    classes.select("query", "vector", F.explode(probed("vector")).alias("list")).write.parquet(folder)
    probing = spark.read.parquet(folder)
    asking = {row["list"]: row["count"] for row in probing.groupBy("list").count().collect()}

    # A list of many vectors or many queries is split both ways; each part of the one meets each part of the other.
    numbers = F.array(*[F.struct(F.lit(-(-int(n) // VECTORS)).alias("of_vectors"), F.lit(-(-asking.get(i, 0) // QUERIES)).alias("of_queries")) for i, n in enumerate(sizes)])
    spread = lambda df, key, own, other: df.withColumn("parts", F.get(numbers, F.col("list"))).where("parts.of_vectors > 0 and parts.of_queries > 0").withColumns(
        {own: F.pmod(F.xxhash64(key), F.col(f"parts.of_{own}")).cast("int"), other: F.explode(F.sequence(F.lit(0), F.col(f"parts.of_{other}") - 1))}
    )
    left = spread(probing, "query", "queries", "vectors").groupBy("list", "vectors", "queries")
    right = spread(distinct, "vector", "vectors", "queries").groupBy("list", "vectors", "queries")
    found = left.cogroup(right).applyInArrow(lambda a, b: search_group(a, b, shared.value.rotation, k + 1), FOUND)

    best = lambda key: Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(best("query"))).where(F.col("rank") <= k + 1)
    own = asked.distinct().join(classes, "vector").select(F.col("id").alias("query_id"), "query")
    found = own.join(found.drop("rank"), "query").where("query_id <> vec_id")
    found = found.withColumn("rank", F.row_number().over(best("query_id"))).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of each one whose id is divisible by 50."""
    return find_nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
