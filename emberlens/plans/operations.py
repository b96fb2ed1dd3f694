"""Operational views of the deduplicated call log: units, stations, response times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.functions.parsing import parse_timestamp
from emberlens.operators.dedup import latest_per_key, merge_corrections
from emberlens.operators.ranking import top_by_count
from emberlens.operators.timeline import count_close_followers
from emberlens.operators.typing import TYPED_COLUMNS
from emberlens.plans.base import DEDUP_SQL, typed_calls, with_typed
from emberlens.session import stored
from emberlens.sources.tables import read_table

# Columns that decide between deliveries equal in key, loaded_at and disposition.
DEDUP_TIE_BREAK = [
    c
    for c in TYPED_COLUMNS
    if c not in ("call_number", "unit_id", "loaded_at", "call_final_disposition")
]
# Columns a correction may change.
CORRECTED_COLUMNS = ["call_final_disposition", "priority", "on_scene_ts"]


def current_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per (call, unit): the latest delivery.

    Among rows loaded at the same time the greatest disposition wins (NULL
    lowest). Remaining ties are normally identical copies; should they
    differ, a hash of the remaining columns decides, so the choice is
    repeatable and only the columns that a job uses are shuffled.
    """
    typed = typed_calls(spark, tables_dir).where(F.col("call_number").isNotNull())
    keyed = typed.withColumn("_tie", F.xxhash64(*DEDUP_TIE_BREAK))
    order = [F.desc("loaded_at"), F.desc_nulls_last("call_final_disposition"), F.asc("_tie")]
    return latest_per_key(keyed, ["call_number", "unit_id"], order).select(*TYPED_COLUMNS)


def call_log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the deduplicated call table, one current row per call and unit."""
    return stored(current_calls(spark, tables_dir), "current_calls")


CALL_LOG_DEDUP_SQL = with_typed(DEDUP_SQL) + "SELECT * FROM dedup"


def typed_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correction feed, copies removed, op normalised, new values typed."""
    feed = read_table(spark, tables_dir, "call_updates").dropDuplicates(["update_id"])
    return feed.select(
        "update_id",
        "call_number",
        "unit_id",
        F.upper(F.trim(F.col("op"))).alias("op"),
        "call_final_disposition",
        "priority",
        parse_timestamp(F.col("on_scene_dttm")).alias("on_scene_ts"),
        F.col("changed_at").cast("timestamp").alias("changed_at"),
    )


def call_corrections_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated call table with the correction feed applied.

    Corrections are reduced to one net change per key before the join, so
    the large table is joined once against a table no bigger than the feed.
    The corrected table is stored as a new version.
    """
    corrected = merge_corrections(
        current_calls(spark, tables_dir),
        typed_corrections(spark, tables_dir),
        keys=["call_number", "unit_id"],
        value_cols=CORRECTED_COLUMNS,
        order_cols=["changed_at", "update_id"],
    )
    return stored(corrected, "corrected_calls")


CORRECTIONS_SQL = """cu AS (SELECT DISTINCT ON (update_id) update_id, call_number, unit_id,
    upper(trim(op)) AS op, call_final_disposition, priority,
    try_strptime(on_scene_dttm, '%m/%d/%Y %I:%M:%S %p') AS on_scene_ts,
    CAST(changed_at AS TIMESTAMP) AS changed_at
  FROM call_updates ORDER BY update_id),
k AS (SELECT call_number, unit_id,
    bool_or(op = 'D') AS deleted,
    arg_max(call_final_disposition, (changed_at, update_id)) FILTER (WHERE op = 'U' AND call_final_disposition IS NOT NULL) AS new_disp,
    arg_max(priority, (changed_at, update_id)) FILTER (WHERE op = 'U' AND priority IS NOT NULL) AS new_prio,
    arg_max(on_scene_ts, (changed_at, update_id)) FILTER (WHERE op = 'U' AND on_scene_ts IS NOT NULL) AS new_scene,
    max(changed_at) AS last_changed_at
  FROM cu WHERE op IN ('U', 'D') GROUP BY call_number, unit_id)"""

CALL_CORRECTIONS_MERGE_SQL = with_typed(DEDUP_SQL, CORRECTIONS_SQL) + """
SELECT d.call_number, d.unit_id, d.incident_number, d.call_type, d.call_type_group, d.call_date,
  d.received_ts, d.dispatch_ts, COALESCE(k.new_scene, d.on_scene_ts) AS on_scene_ts,
  COALESCE(k.new_disp, d.call_final_disposition) AS call_final_disposition,
  COALESCE(k.new_prio, d.priority) AS priority, d.unit_type, d.address, d.zipcode, d.battalion,
  d.station_area, d.neighborhood, d.x, d.y, d.year, d.month, d.hour, d.loaded_at, k.last_changed_at
FROM dedup d LEFT JOIN k USING (call_number, unit_id)
WHERE k.deleted IS NULL OR NOT k.deleted"""


def call_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many units calls of each type draw: calls per (type, unit count).

    A call's type is that of its row with the lowest unit id.
    """
    dedup = current_calls(spark, tables_dir)
    calls = dedup.groupBy("call_number").agg(
        F.count("unit_id").cast("int").alias("n_units"),
        F.min(_lowest_unit_first("call_type")).getField("call_type").alias("call_type"),
    )
    return calls.groupBy("call_type", "n_units").agg(F.count(F.lit(1)).alias("n_calls"))


CALL_SIZE_HISTOGRAM_SQL = with_typed(DEDUP_SQL) + """,
c AS (SELECT call_number, CAST(count(DISTINCT unit_id) AS INTEGER) AS n_units,
             arg_min_null(call_type, (unit_id IS NULL, unit_id)) AS call_type
      FROM dedup GROUP BY call_number)
SELECT call_type, n_units, count(*) AS n_calls FROM c GROUP BY ALL"""


def call_volume_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit responses by year, battalion and group with subtotals at every level."""
    dedup = current_calls(spark, tables_dir)
    rolled = dedup.rollup("year", "battalion", "call_type_group").agg(
        F.count(F.lit(1)).alias("n_rows"), F.grouping_id().alias("_gid")
    )
    level = (F.lit(3) - F.bit_count(F.col("_gid"))).cast("int")
    return rolled.select(level.alias("level"), "year", "battalion", "call_type_group", "n_rows")


CALL_VOLUME_ROLLUP_SQL = with_typed(DEDUP_SQL) + """
SELECT CAST(3 - bit_count(CAST(grouping(year, battalion, call_type_group) AS INTEGER)) AS INTEGER) AS level,
  year, battalion, call_type_group, count(*) AS n_rows
FROM dedup GROUP BY ROLLUP (year, battalion, call_type_group)"""


def calls_per_capita(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct calls per thousand residents and per km2, per area and year."""
    dedup = current_calls(spark, tables_dir).where(F.col("year").isNotNull())
    areas = read_table(spark, tables_dir, "neighborhoods").select(
        "neighborhood", "population", "area_km2"
    )
    counts = dedup.groupBy("neighborhood", "year").agg(
        F.count_distinct("call_number").alias("n_calls")
    )
    joined = counts.join(areas, "neighborhood")
    return joined.select(
        "neighborhood",
        "year",
        "n_calls",
        (F.col("n_calls") * 1000.0 / F.col("population")).alias("per_1000"),
        (F.col("n_calls") / F.col("area_km2")).alias("per_km2"),
    )


CALLS_PER_CAPITA_SQL = with_typed(DEDUP_SQL) + """
SELECT d.neighborhood, d.year, count(DISTINCT d.call_number) AS n_calls,
  count(DISTINCT d.call_number) * 1000.0 / any_value(n.population) AS per_1000,
  count(DISTINCT d.call_number) / any_value(n.area_km2) AS per_km2
FROM dedup d JOIN neighborhoods n ON d.neighborhood = n.neighborhood
WHERE d.year IS NOT NULL GROUP BY d.neighborhood, d.year"""


def station_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station area and year: unit responses, distinct calls, arrivals."""
    dedup = current_calls(spark, tables_dir).where(
        F.col("station_area").isNotNull() & F.col("year").isNotNull()
    )
    return dedup.groupBy("station_area", "year").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_distinct("call_number").alias("n_calls"),
        F.count("on_scene_ts").alias("n_on_scene"),
    )


STATION_WORKLOAD_SQL = with_typed(DEDUP_SQL) + """
SELECT station_area, year, count(*) AS n_responses, count(DISTINCT call_number) AS n_calls,
  count(on_scene_ts) AS n_on_scene
FROM dedup WHERE station_area IS NOT NULL AND year IS NOT NULL GROUP BY ALL"""


def unit_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit and year: dispatches, arrivals and mean travel minutes."""
    dedup = current_calls(spark, tables_dir).where(F.col("year").isNotNull())
    travel_s = F.unix_seconds(F.col("on_scene_ts")) - F.unix_seconds(F.col("dispatch_ts"))
    return dedup.groupBy("unit_id", "year").agg(
        F.count(F.lit(1)).alias("n_dispatches"),
        F.count("on_scene_ts").alias("n_arrived"),
        (F.avg(F.when(travel_s >= 0, travel_s)) / 60.0).alias("mean_travel_min"),
    )


UNIT_WORKLOAD_SQL = with_typed(DEDUP_SQL) + """
SELECT unit_id, year, count(*) AS n_dispatches, count(on_scene_ts) AS n_arrived,
  avg(CASE WHEN epoch(on_scene_ts) - epoch(dispatch_ts) >= 0 THEN epoch(on_scene_ts) - epoch(dispatch_ts) END) / 60.0
    AS mean_travel_min
FROM dedup WHERE year IS NOT NULL GROUP BY ALL"""


def response_time_quantiles(
    spark: SparkSession, tables_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile response minutes per area and year.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    map tasks pre-aggregate and hot areas do not gather rows in one task.
    """
    dedup = current_calls(spark, tables_dir).where(
        F.col("neighborhood").isNotNull()
        & F.col("year").isNotNull()
        & F.col("received_ts").isNotNull()
        & F.col("on_scene_ts").isNotNull()
        & (F.col("on_scene_ts") >= F.col("received_ts"))
    )
    minutes = (F.unix_seconds("on_scene_ts") - F.unix_seconds("received_ts")) / 60.0
    q = F.percentile_approx(minutes, F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (
        dedup.groupBy("neighborhood", "year")
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
        .select(
            "neighborhood",
            "year",
            "n_rows",
            F.col("_q")[0].alias("p50_min"),
            F.col("_q")[1].alias("p90_min"),
        )
    )


def dispatch_delay_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from receipt to dispatch, summarised per priority value."""
    dedup = current_calls(spark, tables_dir)
    delay = F.unix_seconds(F.col("dispatch_ts")) - F.unix_seconds(F.col("received_ts"))
    return dedup.groupBy("priority").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(delay).alias("n_timed"),
        F.avg(delay).alias("mean_delay_s"),
        F.max(delay).cast("double").alias("max_delay_s"),
    )


DISPATCH_DELAY_BY_PRIORITY_SQL = with_typed(DEDUP_SQL) + """
SELECT priority, count(*) AS n_rows, count(epoch(dispatch_ts) - epoch(received_ts)) AS n_timed,
  avg(epoch(dispatch_ts) - epoch(received_ts)) AS mean_delay_s,
  CAST(max(epoch(dispatch_ts) - epoch(received_ts)) AS DOUBLE) AS max_delay_s
FROM dedup GROUP BY priority"""


def frequent_caller_addresses(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k addresses with the most distinct calls.

    Distinct counting first groups by (address, call), which spreads a
    frequent-caller address over many tasks before the per-address count.
    """
    dedup = current_calls(spark, tables_dir).where(F.col("address").isNotNull())
    per_address = dedup.groupBy("address").agg(F.count_distinct("call_number").alias("n_calls"))
    top = top_by_count(per_address, "address", "address_rank", k)
    return top.select("address_rank", "address", "n_calls")


FREQUENT_CALLER_ADDRESSES_SQL = with_typed(DEDUP_SQL) + """
SELECT CAST(row_number() OVER (ORDER BY n_calls DESC, address) AS INTEGER) AS address_rank, address, n_calls
FROM (SELECT address, count(DISTINCT call_number) AS n_calls FROM dedup WHERE address IS NOT NULL GROUP BY address)
ORDER BY address_rank LIMIT 20"""


def _lowest_unit_first(*cols: str):
    """Struct ordering rows by unit id ascending, a missing unit id last."""
    return F.struct(F.col("unit_id").isNull().alias("_no_unit"), "unit_id", *cols)


def calls_by_lowest_unit(dedup: DataFrame, cols: list[str]) -> DataFrame:
    """One row per call with the given columns of its lowest-unit row."""
    best = F.min(_lowest_unit_first(*cols))
    return dedup.groupBy("call_number").agg(best.alias("_r")).select(
        "call_number", *[F.col(f"_r.{c}").alias(c) for c in cols]
    )


def repeat_calls_same_address(
    spark: SparkSession, tables_dir: str, within_s: int = 3600
) -> DataFrame:
    """Per address, calls and calls within an hour after the previous one there."""
    calls = calls_by_lowest_unit(current_calls(spark, tables_dir), ["address", "received_ts"])
    calls = calls.where(F.col("address").isNotNull() & F.col("received_ts").isNotNull())
    counted = count_close_followers(calls, ["address"], "received_ts", within_s)
    return counted.where(F.col("n_follow") >= 1).select(
        "address", F.col("n_rows").alias("n_calls"), F.col("n_follow").alias("n_repeat")
    )


REPEAT_CALLS_SAME_ADDRESS_SQL = with_typed(DEDUP_SQL) + """,
c AS (SELECT call_number, arg_min_null(address, (unit_id IS NULL, unit_id)) AS address,
             arg_min_null(received_ts, (unit_id IS NULL, unit_id)) AS received_ts
      FROM dedup GROUP BY call_number),
o AS (SELECT address, received_ts,
        lag(received_ts) OVER (PARTITION BY address ORDER BY received_ts, call_number) AS prev_ts
      FROM c WHERE address IS NOT NULL AND received_ts IS NOT NULL)
SELECT address, count(*) AS n_calls,
  count(*) FILTER (WHERE prev_ts IS NOT NULL AND epoch(received_ts) - epoch(prev_ts) <= 3600) AS n_repeat
FROM o GROUP BY address HAVING n_repeat >= 1"""


def first_unit_on_scene(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each call that had an arrival: the first unit there and the response time."""
    dedup = current_calls(spark, tables_dir)
    arrived = F.col("on_scene_ts").isNotNull()
    first = F.min(F.when(arrived, F.struct("on_scene_ts", "unit_id")))
    calls = dedup.groupBy("call_number").agg(
        F.min("received_ts").alias("received_ts"), first.alias("_f")
    )
    out = calls.where(F.col("_f").isNotNull()).select(
        "call_number",
        "received_ts",
        F.col("_f.unit_id").alias("first_unit"),
        F.col("_f.on_scene_ts").alias("first_on_scene_ts"),
    )
    return out.withColumn(
        "response_s",
        F.unix_seconds("first_on_scene_ts") - F.unix_seconds("received_ts"),
    )


FIRST_UNIT_ON_SCENE_SQL = with_typed(DEDUP_SQL) + """
SELECT call_number, min(received_ts) AS received_ts,
  arg_min(unit_id, (on_scene_ts, unit_id)) FILTER (WHERE on_scene_ts IS NOT NULL) AS first_unit,
  min(on_scene_ts) AS first_on_scene_ts,
  CAST(epoch(min(on_scene_ts)) - epoch(min(received_ts)) AS BIGINT) AS response_s
FROM dedup GROUP BY call_number HAVING count(on_scene_ts) > 0"""


# How a response to a call without cause ends.
FALSE_CALL = "No Merit"
HOUR_S, DAY_S = 3600, 86_400


def false_call_burden(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and type, the unit responses to false calls and the travel minutes they cost."""
    dedup = current_calls(spark, tables_dir).where(F.col("year").isNotNull())
    false = F.coalesce(F.col("call_final_disposition") == FALSE_CALL, F.lit(False))
    travel_s = F.unix_seconds("on_scene_ts") - F.unix_seconds("dispatch_ts")
    counts = dedup.groupBy("year", "call_type").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(false).alias("n_false"),
        F.coalesce(F.sum(F.when(false & (travel_s >= 0), travel_s)), F.lit(0)).alias("_lost_s"),
    )
    return counts.select(
        "year",
        "call_type",
        "n_responses",
        "n_false",
        (F.col("n_false") / F.col("n_responses")).alias("false_share"),
        (F.col("_lost_s") / 60).alias("lost_min"),
    )


FALSE_CALL_BURDEN_SQL = with_typed(DEDUP_SQL) + """
SELECT year, call_type, count(*) AS n_responses, count(*) FILTER (WHERE call_final_disposition = 'No Merit') AS n_false,
  n_false / n_responses AS false_share,
  coalesce(sum(epoch(on_scene_ts) - epoch(dispatch_ts)) FILTER (
    WHERE call_final_disposition = 'No Merit' AND on_scene_ts >= dispatch_ts), 0) / 60 AS lost_min
FROM dedup WHERE year IS NOT NULL GROUP BY year, call_type"""


def unit_hour_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit and hour of day, the minutes between dispatch and arrival and the calls they come from.

    The time before an hour's share is known in closed form, so a row gives at
    most 24 shares however long it lasts.
    """
    clock = lambda c: F.unix_date(F.to_date(c)) * DAY_S + F.hour(c) * HOUR_S + F.minute(c) * 60 + F.second(c)
    busy = current_calls(spark, tables_dir).where(F.col("on_scene_ts") > F.col("dispatch_ts"))
    busy = busy.select("unit_id", clock("dispatch_ts").cast("bigint").alias("a"), clock("on_scene_ts").cast("bigint").alias("b")).where("b > a")
    first, last = F.floor(F.col("a") / HOUR_S), F.floor((F.col("b") - 1) / HOUR_S)
    touched = busy.select("unit_id", "a", "b", F.explode(F.sequence(first, F.least(last, first + 23))).alias("_h"))
    touched = touched.withColumn("hour", F.pmod("_h", F.lit(24)).cast("int"))
    # Seconds of this hour of day from the start of 1970 up to a moment.
    until = lambda t: F.floor(t / DAY_S) * HOUR_S + F.greatest(F.lit(0), F.least(F.lit(HOUR_S), F.pmod(t, F.lit(DAY_S)) - F.col("hour") * HOUR_S))
    shares = touched.withColumn("_s", until(F.col("b")) - until(F.col("a")))
    return shares.groupBy("unit_id", "hour").agg(F.count(F.lit(1)).alias("n_calls"), (F.sum("_s") / 60).alias("busy_min"))


UNIT_HOUR_UTILISATION_SQL = with_typed(DEDUP_SQL) + """,
i AS (SELECT call_number, unit_id, dispatch_ts, on_scene_ts,
        unnest(generate_series(date_trunc('hour', dispatch_ts), on_scene_ts, INTERVAL 1 HOUR)) AS h
      FROM dedup WHERE on_scene_ts > dispatch_ts),
s AS (SELECT call_number, unit_id, CAST(hour(h) AS INTEGER) AS hour,
        sum(epoch(least(on_scene_ts, h + INTERVAL 1 HOUR)) - epoch(greatest(dispatch_ts, h))) AS busy_s
      FROM i GROUP BY ALL HAVING busy_s > 0)
SELECT unit_id, hour, count(*) AS n_calls, sum(busy_s) / 60 AS busy_min FROM s GROUP BY unit_id, hour"""
