"""Monthly call volume per neighborhood: its trend and season, and next year's forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlens.plans.base import NON_MEDICAL_SQL, non_medical_calls, with_typed
from emberlens.session import stored

# Years of history the yearly trend is fitted on.
TREND_YEARS = 5
# Years of history the monthly profile is averaged over.
SEASON_YEARS = 3


def call_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of next year's monthly non-medical calls per neighborhood.

    The yearly total is projected with a least-squares line through the
    last ``TREND_YEARS`` yearly totals (floored at zero) and spread over the
    months by the area's monthly shares over the last ``SEASON_YEARS``
    years (evenly when the area had no calls in those years). A last year that
    the log covers only in part is left out. The log is read once, for its
    monthly counts; the model works on a few rows per area.

    Columns: neighborhood, year, month, n_calls_forecast, recent_mean,
    trend_total.
    """
    nm = non_medical_calls(spark, tables_dir).where(
        F.col("neighborhood").isNotNull() & F.col("year").isNotNull()
    )
    counts = nm.groupBy("neighborhood", "year", "month").agg(F.count(F.lit(1)).alias("n"))
    monthly = stored(counts, "monthly_counts")
    span = monthly.agg(F.min("year"), F.max(F.struct("year", "month"))).first()
    if span[0] is None:
        return spark.createDataFrame(
            [],
            "neighborhood string, year int, month int, n_calls_forecast double, "
            "recent_mean double, trend_total double",
        )
    first_year, (latest_year, latest_month) = span
    target = latest_year + 1
    # A log that ends before December holds only a part of its last year.
    last_year = latest_year if latest_month == 12 or latest_year == first_year else latest_year - 1
    monthly = monthly.where(F.col("year") <= last_year)

    # An area without calls in a year had none: the year counts as 0.
    years = [float(y) for y in range(max(first_year, last_year - TREND_YEARS + 1), last_year + 1)]
    yr = F.col("year").cast("double")
    fit = (
        monthly.where(F.col("year") >= years[0])
        .groupBy("neighborhood")
        .agg(F.sum("n").cast("double").alias("sy"), F.sum(yr * F.col("n")).alias("sxy"))
        .withColumns({"k": F.lit(float(len(years))), "sx": F.lit(sum(years)), "sxx": F.lit(sum(y * y for y in years))})
    )
    denom = F.col("k") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("k") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom)
    mean_t = F.col("sy") / F.col("k")
    mean_x = F.col("sx") / F.col("k")
    projected = F.coalesce(mean_t + slope * (F.lit(float(target)) - mean_x), mean_t)
    trend = fit.select("neighborhood", F.greatest(projected, F.lit(0.0)).alias("trend_total"))

    recent = monthly.where(F.col("year") > last_year - SEASON_YEARS)
    season = recent.groupBy("neighborhood", "month").agg(F.sum("n").alias("n_month"))
    totals = recent.groupBy("neighborhood").agg(F.sum("n").alias("n_recent"))
    # Every area with history in the trend window gets twelve months; an area
    # without calls in the season window spreads its trend evenly.
    grid = trend.select(
        "neighborhood", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")
    )
    n_month = F.coalesce(F.col("n_month"), F.lit(0))
    share = F.when(F.col("n_recent").isNull(), F.lit(1.0 / 12)).otherwise(n_month / F.col("n_recent"))
    profile = (
        grid.join(totals, "neighborhood", "left")
        .join(season, ["neighborhood", "month"], "left")
        .select(
            "neighborhood",
            "month",
            share.alias("share"),
            (n_month / F.lit(float(SEASON_YEARS))).alias("recent_mean"),
        )
    )
    return profile.join(trend, "neighborhood").select(
        "neighborhood",
        F.lit(target).cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        (F.col("trend_total") * F.col("share")).alias("n_calls_forecast"),
        "recent_mean",
        "trend_total",
    )


def call_volume_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each neighborhood's monthly non-medical calls as trend, season and remainder.

    The trend is a centered average over twelve months, the season the mean
    distance from it per calendar month. Both need two years of months; with
    fewer they are null. The windows run over monthly counts.
    """
    nm = non_medical_calls(spark, tables_dir).where(F.col("neighborhood").isNotNull() & F.col("received_ts").isNotNull())
    month = (F.col("year") * 12 + F.col("month") - 1).alias("m")
    counts = stored(nm.groupBy("neighborhood", month).agg(F.count(F.lit(1)).alias("n")), "monthly_counts")
    first, last = counts.agg(F.min("m"), F.max("m")).first()
    months = F.sequence(F.lit(first).cast("int"), F.lit(last).cast("int"))
    grid = counts.select("neighborhood").distinct().select("neighborhood", F.explode(months).alias("m"))
    grid = grid.join(counts, ["neighborhood", "m"], "left").withColumn("n", F.coalesce("n", F.lit(0)))

    area = Window.partitionBy("neighborhood")
    by_month = area.orderBy("m")
    ends = F.lag("n", 6).over(by_month) + F.lead("n", 6).over(by_month)
    long_enough = F.lit(first is not None and last - first + 1 >= 24)
    trend = F.when(long_enough, (ends / 2 + F.sum("n").over(by_month.rowsBetween(-5, 5))) / 12)
    parts = grid.withColumn("trend", trend).withColumn("_of_year", F.col("m") % 12)
    parts = parts.withColumn("_mean", F.avg(F.col("n") - F.col("trend")).over(Window.partitionBy("neighborhood", "_of_year")))
    # Every calendar month weighs the same, however often it occurs.
    weight = 1 / F.count(F.lit(1)).over(Window.partitionBy("neighborhood", "_of_year"))
    parts = parts.withColumn("_part", F.col("_mean") * weight / 12)
    parts = parts.withColumn("seasonal", F.col("_mean") - F.sum("_part").over(area))
    start = F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("_of_year") + 1, F.lit(1))
    remainder = F.col("n") - F.col("trend") - F.col("seasonal")
    return parts.select("neighborhood", start.alias("month_start"), F.col("n").alias("n_calls"), "trend", "seasonal", remainder.alias("remainder"))


CALL_VOLUME_DECOMPOSITION_SQL = with_typed(NON_MEDICAL_SQL) + """,
c AS (SELECT neighborhood, CAST(date_trunc('month', received_ts) AS DATE) AS month_start, count(*) AS n
      FROM nm WHERE neighborhood IS NOT NULL AND received_ts IS NOT NULL GROUP BY ALL),
m AS (SELECT CAST(unnest(generate_series((SELECT min(month_start) FROM c), (SELECT max(month_start) FROM c), INTERVAL 1 MONTH)) AS DATE) AS month_start),
g AS (SELECT a.neighborhood, m.month_start, coalesce(c.n, 0) AS n_calls
      FROM (SELECT DISTINCT neighborhood FROM c) a CROSS JOIN m LEFT JOIN c USING (neighborhood, month_start)),
t AS (SELECT *, CASE WHEN (SELECT count(*) FROM m) >= 24 THEN
        (lag(n_calls, 6) OVER w / 2 + lead(n_calls, 6) OVER w / 2 + sum(n_calls) OVER (w ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)) / 12 END AS trend
      FROM g WINDOW w AS (PARTITION BY neighborhood ORDER BY month_start)),
s AS (SELECT neighborhood, month(month_start) AS mo, avg(n_calls - trend) AS mean FROM t GROUP BY ALL),
z AS (SELECT neighborhood, mo, mean - avg(mean) OVER (PARTITION BY neighborhood) AS seasonal FROM s)
SELECT t.neighborhood, t.month_start, t.n_calls, t.trend, z.seasonal, t.n_calls - t.trend - z.seasonal AS remainder
FROM t JOIN z ON z.neighborhood = t.neighborhood AND z.mo = month(t.month_start)"""
