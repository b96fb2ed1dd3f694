"""How many units are on their way at once, and how long calls wait for the first of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlens.plans.base import DEDUP_SQL, with_typed
from emberlens.plans.operations import current_calls

DAY_S = 86_400


def peak_units_en_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per battalion and day, the most units on the way to calls at one moment, when, and for how long.

    Trips are cut at midnight, so every day is counted on its own. Of a unit's
    trips that begin in the same second only the longest counts, and trips that
    overlap become one. What a day holds is thus bounded by its seconds, however
    many calls there are.
    """
    calls = current_calls(spark, tables_dir).where("on_scene_ts > dispatch_ts")
    trips = calls.select("battalion", "unit_id", F.unix_seconds("dispatch_ts").alias("start"), F.unix_seconds("on_scene_ts").alias("stop"))
    number = F.explode(F.sequence(F.floor(F.col("start") / DAY_S), F.floor((F.col("stop") - 1) / DAY_S))).alias("day")
    trips = trips.select("*", number).select(
        "battalion", "unit_id", "day", F.greatest("start", F.col("day") * DAY_S).alias("start"), F.least("stop", (F.col("day") + 1) * DAY_S).alias("stop")
    )
    trips = trips.groupBy("battalion", "unit_id", "day", "start").agg(F.max("stop").alias("stop"))

    earlier = Window.partitionBy("battalion", "unit_id", "day").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max("stop").over(earlier)
    fresh = trips.withColumn("start", F.greatest("start", reached)).where("stop > start")  # only the part that no earlier trip covers
    steps = F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("stop").alias("at"), F.lit(-1).alias("change"))))
    moments = fresh.select("battalion", "day", steps).groupBy("battalion", "day", "at").agg(F.sum("change").alias("change"))

    day = Window.partitionBy("battalion", "day")
    units = F.sum("change").over(day.orderBy("at"))
    levels = moments.where("change <> 0").select("battalion", "day", "at", units.alias("units"), F.lead("at").over(day.orderBy("at")).alias("until"))
    levels = levels.groupBy("battalion", "day", "units").agg(F.min("at").alias("at"), F.sum(F.col("until") - F.col("at")).alias("s"))
    peak = levels.groupBy("battalion", "day").agg(F.max(F.struct("units", "at", "s")).alias("peak"))
    return peak.select(
        "battalion",
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        F.col("peak.units").cast("int").alias("max_units"),
        F.timestamp_seconds("peak.at").alias("peak_at"),
        F.col("peak.s").alias("peak_s"),
    )


PEAK_UNITS_EN_ROUTE_SQL = with_typed(DEDUP_SQL) + """,
t AS (SELECT DISTINCT battalion, unit_id, dispatch_ts AS a, on_scene_ts AS b FROM dedup WHERE on_scene_ts > dispatch_ts),
d AS (SELECT battalion, unit_id, CAST(unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 SECOND, INTERVAL 1 DAY)) AS TIMESTAMP) AS day, a, b FROM t),
c AS (SELECT battalion, unit_id, day, greatest(a, day) AS a, least(b, day + INTERVAL 1 DAY) AS b FROM d),
m AS (SELECT DISTINCT battalion, day, unnest([a, b]) AS since FROM c),
s AS (SELECT *, lead(since) OVER (PARTITION BY battalion, day ORDER BY since) AS until FROM m),
n AS (SELECT s.battalion, s.day, s.since, s.until, count(DISTINCT coalesce(c.unit_id, '')) AS units FROM s JOIN c
      ON c.battalion IS NOT DISTINCT FROM s.battalion AND c.day = s.day AND c.a <= s.since AND c.b > s.since WHERE s.until IS NOT NULL GROUP BY ALL),
p AS (SELECT battalion, day, max(units) AS most FROM n GROUP BY ALL)
SELECT n.battalion, CAST(n.day AS DATE) AS day, CAST(most AS INTEGER) AS max_units, min(since) AS peak_at,
  CAST(sum(epoch(until) - epoch(since)) AS BIGINT) AS peak_s
FROM n JOIN p ON p.battalion IS NOT DISTINCT FROM n.battalion AND p.day = n.day AND n.units = p.most GROUP BY ALL"""


def arrival_wait_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per neighborhood, the share of calls still waiting for a first unit after each number of seconds.

    Where nobody arrived, the wait is only known up to the last dispatch. The
    Kaplan-Meier estimate counts such a call as waiting until then and leaves it
    out afterwards. Calls are counted per second of waiting first, so a
    neighborhood's window has a row for each second and not for each call.
    """
    first = F.min(F.struct(F.col("unit_id").isNull(), "unit_id", "neighborhood"))["neighborhood"].alias("neighborhood")
    calls = current_calls(spark, tables_dir).groupBy("call_number").agg(
        first, F.min("received_ts").alias("received"), F.min("on_scene_ts").alias("arrived"), F.max("dispatch_ts").alias("dispatched")
    )
    wait = F.unix_seconds(F.coalesce("arrived", "dispatched")) - F.unix_seconds("received")
    waits = calls.select("neighborhood", wait.alias("wait_s"), F.col("arrived").isNotNull().alias("came")).where("wait_s >= 0")
    counts = waits.groupBy("neighborhood", "wait_s").agg(F.count("*").alias("n"), F.count_if("came").alias("n_arrived"))

    longer = Window.partitionBy("neighborhood").orderBy(F.desc("wait_s"))
    counts = counts.withColumn("n_waiting", F.sum("n").over(longer)).where("n_arrived > 0")
    stayed = 1 - F.col("n_arrived") / F.col("n_waiting")
    share = F.product(stayed).over(Window.partitionBy("neighborhood").orderBy("wait_s"))
    return counts.select("neighborhood", "wait_s", "n_waiting", "n_arrived", share.alias("waiting_share"))


ARRIVAL_WAIT_CURVE_SQL = with_typed(DEDUP_SQL) + """,
c AS (SELECT call_number, arg_min(struct_pack(v := neighborhood), (unit_id IS NULL, unit_id)).v AS neighborhood,
        epoch(coalesce(min(on_scene_ts), max(dispatch_ts))) - epoch(min(received_ts)) AS wait_s, count(on_scene_ts) > 0 AS came
      FROM dedup GROUP BY call_number HAVING wait_s >= 0),
w AS (SELECT neighborhood, wait_s, count(*) AS n_arrived FROM c WHERE came GROUP BY ALL),
n AS (SELECT w.neighborhood, w.wait_s, w.n_arrived, count(*) AS n_waiting FROM w JOIN c
      ON c.neighborhood IS NOT DISTINCT FROM w.neighborhood AND c.wait_s >= w.wait_s GROUP BY ALL)
SELECT neighborhood, CAST(wait_s AS BIGINT) AS wait_s, n_waiting, n_arrived,
  product(1 - n_arrived / n_waiting) OVER (PARTITION BY neighborhood ORDER BY wait_s) AS waiting_share FROM n"""
