"""Shared helpers: reading a table, keys of rows, batches of texts and their words."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Multiplier of the polynomial hashes and its inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)
#: Bytes of text that a worker holds as arrays at a time; a longer text is taken alone.
CHUNK_BYTES = 1 << 20


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names; only a local session without it gets a temporary one."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession) -> str:
    """A path in the shared folder that nothing uses yet."""
    return f"{shared_folder(spark)}/{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


class Shared:
    """A broadcast object that brings its classes along; each worker unpacks it once."""

    def __init__(self, spark: SparkSession, value: object):
        self.box = spark.sparkContext.broadcast([cloudpickle.dumps(value)])

    @property
    def value(self):
        box = self.box.value
        if isinstance(box[0], bytes):
            box[0] = cloudpickle.loads(box[0])
        return box[0]


def row_key(*cols: str) -> Column:
    """A 64-bit key of a row's content; rows that agree in all ``cols`` share it."""
    return F.xxhash64(*[part for c in cols for part in (F.col(c).isNull(), F.col(c))])


def put(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """Add columns at the end; columns of the same names (in any case) are replaced."""
    taken = {name.lower() for name in cols}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken], *[c.alias(n) for n, c in cols.items()])


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Runs of rows of about ``size`` bytes; a null text becomes an empty one."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
        yield texts.slice(at, stop - at)
        at = stop


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offsets at which each begins, plus the end."""
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    ends = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice ``data[start:end]``, from running sums of one polynomial."""
    up = np.full(len(data) + 1, FACTOR, np.uint64)
    down = np.full(len(data) + 1, INVERSE, np.uint64)
    up[0] = down[0] = 1
    np.cumprod(up, out=up)
    np.cumprod(down, out=down)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def words_of(texts: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find the words of each text: runs of bytes whose entry in ``letters`` isn't 0.

    Returns the mapped bytes, the words' starts and ends in them, and for each
    text the number of its first word, plus the number of all words.
    """
    data, offsets = bytes_of(texts)
    mapped = letters[data]
    inside = np.concatenate(([False], mapped != 0, [False]))
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    cut = edges[inside[edges] & inside[edges + 1]]  # a text that ends in a word before one that begins with one
    starts[cut] = ends[cut] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return mapped, starts, ends, np.searchsorted(starts, offsets)
