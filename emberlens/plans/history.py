"""Every past state of the current call table, so that a report can be repeated as of any moment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlens.operators.dedup import latest_per_key
from emberlens.operators.typing import TYPED_COLUMNS
from emberlens.plans.base import typed_calls, with_typed
from emberlens.plans.operations import CORRECTED_COLUMNS, CORRECTIONS_SQL, DEDUP_TIE_BREAK, typed_corrections
from emberlens.session import stored

KEYS = ["call_number", "unit_id"]


def call_table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each state of each (call, unit) with the time from and to which it was valid.

    A state begins when a delivery is loaded or a correction made, and ends
    with the next of either; ``valid_to`` is null for the states valid now, which
    are the corrected current table. A deleted row has no further states.

    Deliveries and corrections are first reduced to one row per key and moment.
    A running window then carries the newest delivery and the newest value of
    each corrected column forward, so the log is never joined with itself.
    """
    typed = typed_calls(spark, tables_dir).where(F.col("call_number").isNotNull())
    order = [F.desc_nulls_last("call_final_disposition"), F.asc("_tie")]
    deliveries = latest_per_key(typed.withColumn("_tie", F.xxhash64(*DEDUP_TIE_BREAK)), [*KEYS, "loaded_at"], order)
    rest = [c for c in TYPED_COLUMNS if c not in KEYS]
    deliveries = deliveries.select(*KEYS, F.col("loaded_at").alias("valid_from"), F.struct(*rest).alias("_row"))

    newest = lambda c: F.max_by(c, F.when((F.col("op") == "U") & F.col(c).isNotNull(), F.col("update_id"))).alias(f"_{c}")
    corrections = typed_corrections(spark, tables_dir).where(F.col("op").isin("U", "D") & F.col("call_number").isNotNull())
    corrections = corrections.groupBy(*KEYS, F.col("changed_at").alias("valid_from")).agg(
        F.max(F.col("op") == "D").alias("_deleted"), *[newest(c) for c in CORRECTED_COLUMNS]
    )
    corrections = corrections.withColumn("last_changed_at", F.col("valid_from"))

    by_time = Window.partitionBy(*KEYS).orderBy("valid_from")
    until_now = by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    carried = ["_row", "last_changed_at", *[f"_{c}" for c in CORRECTED_COLUMNS]]
    states = deliveries.unionByName(corrections, allowMissingColumns=True).select(
        *KEYS,
        "valid_from",
        F.lead("valid_from").over(by_time).alias("valid_to"),
        F.coalesce(F.max("_deleted").over(until_now), F.lit(False)).alias("_deleted"),
        *[F.last(c, ignorenulls=True).over(until_now).alias(c) for c in carried],
    )
    # A delivery and a correction of one moment make one state, that of the later row.
    one_each = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    states = states.where(one_each & ~F.col("_deleted") & F.col("_row").isNotNull())
    value = lambda c: F.coalesce(f"_{c}", f"_row.{c}") if c in CORRECTED_COLUMNS else F.col(f"_row.{c}")
    columns = [F.col(c) if c in KEYS else value(c).alias(c) for c in TYPED_COLUMNS]
    return stored(states.select(*columns, "last_changed_at", "valid_from", "valid_to"), "call_table_history")


def calls_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """The corrected call table as it was known at ``moment``."""
    at = F.lit(moment)
    known = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(known).drop("valid_from", "valid_to")


CALL_TABLE_HISTORY_SQL = with_typed(CORRECTIONS_SQL) + """,
moments AS (SELECT *, lead(t) OVER (PARTITION BY call_number, unit_id ORDER BY t) AS valid_to FROM (
    SELECT call_number, unit_id, loaded_at AS t FROM typed WHERE call_number IS NOT NULL
    UNION SELECT call_number, unit_id, changed_at FROM cu WHERE op IN ('U', 'D'))),
delivered AS (SELECT DISTINCT ON (m.call_number, m.unit_id, m.t) m.t, m.valid_to, typed.*
  FROM moments m JOIN typed ON typed.call_number = m.call_number AND typed.unit_id = m.unit_id AND typed.loaded_at <= m.t
  ORDER BY m.call_number, m.unit_id, m.t, typed.loaded_at DESC, typed.call_final_disposition DESC NULLS LAST),
changes AS (SELECT m.call_number, m.unit_id, m.t, bool_or(op = 'D') AS deleted,
    arg_max(call_final_disposition, (changed_at, update_id)) FILTER (WHERE op = 'U' AND call_final_disposition IS NOT NULL) AS new_disp,
    arg_max(priority, (changed_at, update_id)) FILTER (WHERE op = 'U' AND priority IS NOT NULL) AS new_prio,
    arg_max(on_scene_ts, (changed_at, update_id)) FILTER (WHERE op = 'U' AND on_scene_ts IS NOT NULL) AS new_scene,
    max(changed_at) AS last_changed_at
  FROM moments m JOIN cu ON cu.call_number = m.call_number AND cu.unit_id = m.unit_id AND cu.changed_at <= m.t AND op IN ('U', 'D') GROUP BY ALL)
SELECT d.call_number, d.unit_id, d.incident_number, d.call_type, d.call_type_group, d.call_date,
  d.received_ts, d.dispatch_ts, COALESCE(c.new_scene, d.on_scene_ts) AS on_scene_ts,
  COALESCE(c.new_disp, d.call_final_disposition) AS call_final_disposition,
  COALESCE(c.new_prio, d.priority) AS priority, d.unit_type, d.address, d.zipcode, d.battalion,
  d.station_area, d.neighborhood, d.x, d.y, d.year, d.month, d.hour, d.loaded_at, c.last_changed_at,
  d.t AS valid_from, d.valid_to
FROM delivered d LEFT JOIN changes c USING (call_number, unit_id, t)
WHERE c.deleted IS NULL OR NOT c.deleted"""
