"""Streaming jobs over the call log as its files land in a folder.

Each job reads new Parquet files of raw call rows as micro-batches, types
them with the same rules as the batch loader, and writes to stored tables
under an output folder together with its checkpoint. Progress lives in the
checkpoint, so a stopped job resumes where it left off, and every sink is
exactly-once: the file sink commits through its metadata log, and the
per-batch sinks overwrite the folder of their batch id when a batch is
replayed. What a job must remember of earlier batches lies in these tables
too, so no row is ever too late to be handled right.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlens.operators.filters import non_medical
from emberlens.operators.typing import TYPED_COLUMNS, type_calls

INCREMENTAL_COLUMNS = [
    "call_number",
    "unit_id",
    "call_type",
    "received_ts",
    "neighborhood",
    "x",
    "y",
    "loaded_at",
]
DEDUP_OUTPUT_COLUMNS = [
    "call_number",
    "unit_id",
    "call_type",
    "received_ts",
    "call_final_disposition",
    "loaded_at",
]
# A row counts toward its receipt hour if it lands within this many hours of the hour's start.
HOURLY_GRACE_HOURS = 25
# A row counts toward a place's day if it lands within this many hours of the day's start.
HOTSPOT_GRACE_HOURS = 48
HOTSPOT_MIN_CALLS = 3


@dataclass
class StreamPaths:
    """Where one streaming job keeps its output tables and its progress."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def read_calls_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Raw call rows from the landing folder, a few files per micro-batch.

    Files are taken oldest first, so a folder filled in loaded_at order is
    read in that order.
    """
    schema = spark.read.parquet(source_dir).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def _run(writer, checkpoint: str):
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def incremental_load(
    spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Type landing files continuously into the stored ``calls`` table.

    Every row is appended exactly once, repeats included; rerunning with
    the same ``out_dir`` resumes from the saved progress.
    """
    paths = StreamPaths(out_dir)
    typed = type_calls(read_calls_stream(spark, source_dir, files_per_batch))
    writer = (
        typed.select(*INCREMENTAL_COLUMNS)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", paths.table("calls"))
    )
    _run(writer, paths.checkpoint)
    return spark.read.parquet(paths.table("calls"))


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A stored table, or no rows while its folder doesn't exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _month(moment: Column) -> Column:
    """The calendar month as a number such as 202207, 0 if unknown; stored tables are divided by it."""
    return F.coalesce(F.year(moment) * 100 + F.month(moment), F.lit(0))


def _earlier(batch: DataFrame, batch_id: int, path: str, schema: T.StructType | str) -> DataFrame:
    """What earlier batches stored for the months that occur in ``batch``; other months aren't read."""
    months = [r["month"] for r in batch.select("month").distinct().collect()]
    table = _read_or_empty(batch.sparkSession, path, schema)
    return table.where((F.col("batch_id") < batch_id) & F.col("month").isin(months))


def _write_months(df: DataFrame, path: str, batch_id: int) -> None:
    df.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(f"{path}/batch_id={batch_id}")


def dedup_stream(
    spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Write each distinct typed row once, dropping exact repeated deliveries.

    Each batch is grouped together with the rows stored before it, which finds
    copies within the batch and stored ones in one shuffle. Copies carry the
    same loaded_at, so only the months of loading that the batch touches are
    read back, and a copy is recognised however late it lands.
    """
    paths = StreamPaths(out_dir)
    typed = type_calls(read_calls_stream(spark, source_dir, files_per_batch))
    typed = typed.withColumn("month", _month(F.col("loaded_at")))
    schema = T.StructType([*typed.schema.fields, T.StructField("batch_id", T.LongType())])
    table = paths.table("distinct_calls")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            both = batch.withColumn("batch_id", F.lit(batch_id)).unionByName(_earlier(batch, batch_id, table, schema))
            first = both.groupBy(*TYPED_COLUMNS).agg(F.min("batch_id").alias("batch_id"))
            _write_months(first.where(F.col("batch_id") == batch_id).drop("batch_id"), table, batch_id)
        finally:
            batch.unpersist()

    _run(typed.writeStream.foreachBatch(write_batch), paths.checkpoint)
    return _read_or_empty(spark, table, schema).select(*DEDUP_OUTPUT_COLUMNS)


_HOURLY_FIELDS = [
    T.StructField("window_start", T.TimestampType()),
    T.StructField("call_type", T.StringType()),
    T.StructField("n_calls", T.LongType()),
]


def _with_field(fields, name: str) -> T.StructType:
    return T.StructType(list(fields) + [T.StructField(name, T.LongType())])


def _partials(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.schema(_with_field(_HOURLY_FIELDS, "batch_id")).parquet(
        paths.table("partial_counts")
    )


def _compacted(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _read_or_empty(
        spark, paths.table("compacted_counts"), _with_field(_HOURLY_FIELDS, "through_batch")
    )


def _last_compaction(spark: SparkSession, paths: StreamPaths) -> int | None:
    return _compacted(spark, paths).agg(F.max("through_batch")).collect()[0][0]


def _counts_upto(spark: SparkSession, paths: StreamPaths, upto=None) -> DataFrame:
    """Latest compaction plus the partials after it, up to batch ``upto``."""
    cols = ["window_start", "call_type", "n_calls"]
    partials = _partials(spark, paths)
    if upto is not None:
        partials = partials.where(F.col("batch_id") <= upto)
    through = _last_compaction(spark, paths)
    parts = partials.select(*cols)
    if through is not None:
        parts = (
            _compacted(spark, paths)
            .where(F.col("through_batch") == through)
            .select(*cols)
            .unionByName(partials.where(F.col("batch_id") > through).select(*cols))
        )
    return parts.groupBy("window_start", "call_type").agg(
        F.sum("n_calls").cast("bigint").alias("n_calls")
    )


def hourly_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current hourly counts of a stream's output folder.

    The latest compaction (if any) plus the partial counts of the batches
    written after it, added per (hour, type).
    """
    return _counts_upto(spark, StreamPaths(out_dir))


def compact_hourly_counts(spark: SparkSession, out_dir: str) -> int | None:
    """Fold the per-batch partial counts into one compacted version.

    Writes the counts through the last finished batch under
    ``through_batch=<batch id>``; readers then add only later partials, so
    a stream may keep running while this job compacts. Rerunning with no
    new batches leaves the latest version as it is. Returns the last batch id folded
    in.
    """
    paths = StreamPaths(out_dir)
    last = _partials(spark, paths).agg(F.max("batch_id")).collect()[0][0]
    if last is None:
        return None
    if _last_compaction(spark, paths) == last:
        return int(last)
    snapshot = _counts_upto(spark, paths, upto=last)
    snapshot.write.mode("overwrite").parquet(
        f"{paths.table('compacted_counts')}/through_batch={last}"
    )
    return int(last)


def hourly_type_counts_stream(
    spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Calls per receipt hour and type; rows landing over a day late set aside.

    Whether a row is late depends only on the row (its loaded_at against
    its hour's start), so each micro-batch is reduced to partial counts per
    (hour, type) and written under its batch id, and late rows go to their
    own table. Replaying a batch overwrites its own folder, so nothing is
    counted twice; the final counts add the partials of all batches.

    Returns ``(counts, late_rows)``; ``compact_hourly_counts`` folds the
    partials of a long-running stream into one version.
    """
    paths = StreamPaths(out_dir)
    typed = type_calls(read_calls_stream(spark, source_dir, files_per_batch)).where(
        F.col("received_ts").isNotNull()
    )
    window_start = F.date_trunc("hour", F.col("received_ts"))
    deadline = window_start + F.expr(f"INTERVAL {HOURLY_GRACE_HOURS} HOURS")
    flagged = typed.withColumn("_late", F.col("loaded_at") > deadline)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            counted = batch.where(~F.col("_late"))
            (
                counted.groupBy(F.date_trunc("hour", "received_ts").alias("window_start"), "call_type")
                .agg(F.count(F.lit(1)).alias("n_calls"))
                .write.mode("overwrite")
                .parquet(f"{paths.table('partial_counts')}/batch_id={batch_id}")
            )
            (
                batch.where(F.col("_late"))
                .drop("_late")
                .write.mode("overwrite")
                .parquet(f"{paths.table('late_rows')}/batch_id={batch_id}")
            )
        finally:
            batch.unpersist()

    _run(flagged.writeStream.foreachBatch(write_batch), paths.checkpoint)
    counts = hourly_counts_table(spark, out_dir)
    late_schema = typed.schema.add("batch_id", T.LongType())
    late = spark.read.schema(late_schema).parquet(paths.table("late_rows")).drop("batch_id")
    return counts, late


_PLACE_DAYS = "day date, x double, y double, n_calls long, first_arrivals array<timestamp>, month int, batch_id long"
_ALERTS = "day date, x double, y double, raised_at timestamp, batch_id long"


def _hotspot_rows(typed: DataFrame) -> DataFrame:
    """Non-medical calls that count for their place and day: ``day, x, y, loaded_at``."""
    day = F.to_date("received_ts")
    in_time = F.col("loaded_at") <= day.cast("timestamp") + F.expr(f"INTERVAL {HOTSPOT_GRACE_HOURS} HOURS")
    known = F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("received_ts").isNotNull()
    return non_medical(typed).where(known & in_time).select(day.alias("day"), "x", "y", "loaded_at")


def _count_place_days(rows: DataFrame) -> DataFrame:
    """Per place and day the number of calls and the earliest arrivals, as many as make an alert.

    The arrivals come from a row-number limit, which Spark applies partially
    before the shuffle, so a busy place forwards few rows per task. They are
    grouped together with the calls to count, which carry no arrival.
    """
    keys = ["day", "x", "y"]
    place = Window.partitionBy(*keys).orderBy("loaded_at")
    first = rows.withColumn("_rn", F.row_number().over(place)).where(F.col("_rn") <= HOTSPOT_MIN_CALLS)
    first = first.select(*keys, F.lit(0).alias("n"), "loaded_at")
    counted = rows.select(*keys, F.lit(1).alias("n"), F.lit(None).cast("timestamp").alias("loaded_at"))
    return counted.unionByName(first).groupBy(*keys).agg(
        F.sum("n").alias("n_calls"), F.sort_array(F.collect_list("loaded_at")).alias("first_arrivals")
    )


def _add_up(counted: DataFrame) -> DataFrame:
    """Counts of several batches as one; each batch brings at most three arrivals per place and day."""
    arrivals = F.slice(F.sort_array(F.flatten(F.collect_list("first_arrivals"))), 1, HOTSPOT_MIN_CALLS)
    return counted.groupBy("day", "x", "y").agg(
        F.sum("n_calls").cast("bigint").alias("n_calls"), arrivals.alias("first_arrivals")
    )


def _alert_time() -> Column:
    return F.get("first_arrivals", F.lit(HOTSPOT_MIN_CALLS - 1))


def hotspot_alerts_stream(
    spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Alert once per place and day with three or more non-medical calls.

    A row counts for its place and receipt day if it lands within 48 hours
    of the day's start. Each batch stores its counts per place and day. An
    alert is raised, and appended to the log, by the batch with which a place
    and day reaches three calls; later batches find it at three already.

    Returns ``(alerts, log)``: the alerts with their final counts and the time
    of the third arrival (``day, x, y, n_calls, first_alert_at``), and the log
    as it was written (``day, x, y, raised_at``).
    """
    paths = StreamPaths(out_dir)
    counted = _hotspot_rows(type_calls(read_calls_stream(spark, source_dir, files_per_batch)))
    counted = counted.withColumn("month", _month(F.col("day")))
    table, log = paths.table("place_days"), paths.table("alerts")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        new = _count_place_days(batch).withColumn("month", _month(F.col("day"))).persist()
        try:
            # Looking up the batch's months fills its cache, so that the two passes of the count don't both read the files.
            before = _add_up(_earlier(batch, batch_id, table, _PLACE_DAYS)).select(
                "day", "x", "y", F.col("n_calls").alias("n_before"), F.col("first_arrivals").alias("_before")
            )
            joined = new.join(before, ["day", "x", "y"], "left").withColumn("n_before", F.coalesce("n_before", F.lit(0)))
            raised = joined.where(
                (F.col("n_before") < HOTSPOT_MIN_CALLS) & (F.col("n_before") + F.col("n_calls") >= HOTSPOT_MIN_CALLS)
            )
            none = F.array().cast("array<timestamp>")
            arrivals = F.sort_array(F.concat("first_arrivals", F.coalesce("_before", none)))
            raised = raised.withColumn("first_arrivals", arrivals).select("day", "x", "y", _alert_time().alias("raised_at"))
            raised.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")
            _write_months(new, table, batch_id)
        finally:
            new.unpersist()
            batch.unpersist()

    _run(counted.writeStream.foreachBatch(write_batch), paths.checkpoint)
    raised = _read_or_empty(spark, log, _ALERTS).drop("batch_id")
    totals = _add_up(_read_or_empty(spark, table, _PLACE_DAYS))
    alerts = raised.join(totals, ["day", "x", "y"]).select("day", "x", "y", "n_calls", _alert_time().alias("first_alert_at"))
    return alerts, raised


def number_alerts(log: DataFrame) -> DataFrame:
    """The alert log in the order of raising, numbered from 1: ``alert_no, day, x, y, raised_at``.

    Alerts are numbered within their day of raising, after all those of the
    days before, so that no task sorts the whole log.
    """
    order = Window.partitionBy("_on").orderBy("raised_at", "day", "x", "y")
    dated = log.withColumn("_on", F.to_date("raised_at"))
    days = dated.groupBy("_on").agg(F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.orderBy("_on").rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("_on", F.coalesce(earlier, F.lit(0)).alias("_earlier"))
    number = (F.col("_earlier") + F.row_number().over(order)).cast("bigint")
    return dated.join(days, "_on").select(number.alias("alert_no"), "day", "x", "y", "raised_at")


def hotspot_alerts_batch(calls: DataFrame) -> DataFrame:
    """The same final alerts computed in batch, for reprocessing and checks."""
    counted = _count_place_days(_hotspot_rows(calls)).where(F.col("n_calls") >= HOTSPOT_MIN_CALLS)
    return counted.select("day", "x", "y", "n_calls", _alert_time().alias("first_alert_at"))
