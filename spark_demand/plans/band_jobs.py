"""How well the bands of saved forecasts held, and how far to widen them.

``origin_forecasts`` keeps the day each forecast was made, so a band can be
held against the units sold by how far ahead it looked.  A row counts when it
has all seven levels and both ends of its 10-90% band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand import LEVELS
from spark_demand.functions.quantiles import pick_level
from spark_demand.operators import panel as P
from spark_demand.operators import reports as R
from spark_demand.sources.tables import read_origin_forecasts, read_pos_sales

COVERED_PERCENT = 80
"""Share of days that a 10-90% band should hold."""


def saved_bands(forecasts: DataFrame) -> DataFrame:
    """``run_id, menu, origin_date, date, lower, upper`` of the forecasts with a whole band."""
    complete = forecasts.where(F.col("quantiles").isNotNull() & (F.size("quantiles") == len(LEVELS)))
    bands = complete.select(
        "run_id", "menu", "origin_date", "date",
        pick_level("quantiles", 0.1).alias("lower"), pick_level("quantiles", 0.9).alias("upper"),
    )
    return bands.where("lower is not null and upper is not null and not isnan(lower) and not isnan(upper)")


def band_coverage_by_step(spark: SparkSession, root: str) -> DataFrame:
    """Per saved run and forecast step, how often the units sold fell inside, below or above the 10-90% band."""
    sales = P.bind_sales(read_pos_sales(spark, root))
    rows = R.forecast_actuals(saved_bands(read_origin_forecasts(spark, root)), P.daily_demand(sales), P.last_sale_day(sales))
    side = F.when(F.col("actual") < F.col("lower"), "below").when(F.col("actual") > F.col("upper"), "above").otherwise("inside")
    counts = (
        rows.withColumns({"step": F.datediff("date", "origin_date"), "side": side})
        .groupBy("run_id", "step")
        .agg(F.count("*").alias("forecasts"), *(F.count_if(F.col("side") == s).alias(s) for s in ("inside", "below", "above")))
    )
    return counts.withColumn("coverage", F.col("inside") / F.col("forecasts"))


_SOLD = """
SELECT CAST(sold_at AS DATE) AS date, menu, COUNT(*) AS quantity FROM pos_sales
WHERE sold_at IS NOT NULL AND menu IS NOT NULL GROUP BY ALL
"""
_BANDS = """
SELECT run_id, menu, origin_date, date, CAST(quantiles[2] AS DOUBLE) AS lower, CAST(quantiles[6] AS DOUBLE) AS upper
FROM origin_forecasts
WHERE len(quantiles) = 7 AND quantiles[2] IS NOT NULL AND quantiles[6] IS NOT NULL
  AND NOT isnan(quantiles[2]) AND NOT isnan(quantiles[6])
"""
_PAST_BANDS = f"""
SELECT b.*, COALESCE(s.quantity, 0) AS actual FROM ({_BANDS}) b LEFT JOIN ({_SOLD}) s USING (menu, date)
WHERE b.date <= (SELECT MAX(date) FROM ({_SOLD}))
"""

BAND_COVERAGE_BY_STEP_SQL = f"""
SELECT run_id, CAST(date - origin_date AS INTEGER) AS step, COUNT(*) AS forecasts,
       COUNT(*) FILTER (WHERE actual >= lower AND actual <= upper) AS inside,
       COUNT(*) FILTER (WHERE actual < lower) AS below,
       COUNT(*) FILTER (WHERE actual >= lower AND actual > upper) AS above,
       COUNT(*) FILTER (WHERE actual >= lower AND actual <= upper) / COUNT(*) AS coverage
FROM ({_PAST_BANDS}) GROUP BY 1, 2
"""


def band_widening(past: DataFrame, percent: int = COVERED_PERCENT) -> DataFrame:
    """``menu, widen``: the least widening with which ``percent`` of the past bands hold the units sold.

    A band misses by the distance from the units sold to its nearer end.  The
    misses are ranked over the whole table in ranges, and each menu picks its
    own by place, so no task holds all forecasts of a best-seller.  Menus
    whose bands already hold often enough are left out.
    """
    miss = F.greatest(F.col("lower") - F.col("actual"), F.col("actual") - F.col("upper"), F.lit(0.0))
    rows = past.withColumn("widen", miss)
    counts = rows.groupBy("menu").agg(F.count("*").alias("n"), F.count_if(F.col("widen") == 0).alias("held"))
    needed = counts.select("menu", F.expr(f"({percent} * n + 99) div 100 - held").alias("needed")).where("needed > 0")
    order = [F.col(c) for c in ("menu", "widen", "run_id", "origin_date", "date")]
    ranked = P.global_positions(rows.where("widen > 0").select(*order), *order)
    firsts = ranked.groupBy("menu").agg(F.min("_position").alias("first"))
    wanted = needed.join(firsts, "menu").select((F.col("first") + F.col("needed") - 1).alias("_position"))
    return ranked.join(wanted, "_position").select("menu", "widen")


def calibrate_bands_job(spark: SparkSession, root: str) -> DataFrame:
    """Widen the bands of the days still to come by what each item's past bands lacked."""
    sales = P.bind_sales(read_pos_sales(spark, root))
    last = P.last_sale_day(sales)
    bands = saved_bands(read_origin_forecasts(spark, root))
    widening = band_widening(R.forecast_actuals(bands, P.daily_demand(sales), last))
    coming = bands.where(F.col("date") > last).join(widening, "menu", "left").fillna(0.0, ["widen"])
    return coming.select(
        "run_id", "menu", "origin_date", "date", "lower", "upper", "widen",
        F.greatest(F.col("lower") - F.col("widen"), F.lit(0.0)).alias("new_lower"),
        (F.col("upper") + F.col("widen")).alias("new_upper"),
    )


CALIBRATE_BANDS_JOB_SQL = f"""
WITH m AS (SELECT menu, GREATEST(lower - actual, actual - upper, 0) AS miss FROM ({_PAST_BANDS})),
     c AS (SELECT menu, miss, COUNT(*) OVER (PARTITION BY menu ORDER BY miss) AS upto, COUNT(*) OVER (PARTITION BY menu) AS n FROM m),
     w AS (SELECT menu, MIN(miss) AS widen FROM c WHERE 100 * upto >= {COVERED_PERCENT} * n GROUP BY menu)
SELECT run_id, menu, origin_date, date, lower, upper, COALESCE(widen, 0.0) AS widen,
       GREATEST(lower - COALESCE(widen, 0.0), 0.0) AS new_lower, upper + COALESCE(widen, 0.0) AS new_upper
FROM ({_BANDS}) LEFT JOIN w USING (menu) WHERE date > (SELECT MAX(date) FROM ({_SOLD}))
"""
