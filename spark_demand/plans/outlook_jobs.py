"""Forecasts that need no fitted model: simple methods, new items, and series that add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand.operators import new_items as N
from spark_demand.operators import simple_methods as SM
from spark_demand.operators.coherent import base_forecasts, coherent_forecasts
from spark_demand.operators.panel import bind_sales, daily_demand, last_sale_day
from spark_demand.operators.quality import named_daily_demand
from spark_demand.sources.commit_log import new_attempt, publish_version
from spark_demand.sources.tables import read_pos_sales
from spark_demand.workspace import run_folder, written_once


def _day_range(daily: DataFrame) -> tuple[Column, Column]:
    """The first and last day of a written daily table, as constants."""
    days = daily.agg(F.min("date"), F.max("date")).first()
    return tuple(F.lit(day).cast("date") for day in days)


def best_method_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Forecast each item's next 7 days with the simple method that erred least in the last eight weeks.

    A new version below ``out``, which readers follow once it is complete,
    holds the ``forecast`` and the items ``too_new`` for a test.
    """
    out = out or run_folder(spark, "best_method")
    version = new_attempt()
    daily = written_once(daily_demand(bind_sales(read_pos_sales(spark, root))), f"{out}/{version}/daily_demand")
    last = _day_range(daily)[1]
    forecast = written_once(SM.best_method_forecast(daily, last), f"{out}/{version}/forecast")
    written_once(SM.too_new_to_test(daily, last), f"{out}/{version}/too_new")
    publish_version(spark, out, version)
    return forecast


def new_item_forecast_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Forecast days 8 to 30 of each new item from its first week, by how earlier new items went on.

    A new version below ``out``, which readers follow once it is complete,
    holds the ``forecast`` and the new items ``without_forecast``.
    """
    out = out or run_folder(spark, "new_item_forecast")
    version = new_attempt()
    daily = written_once(named_daily_demand(read_pos_sales(spark, root)), f"{out}/{version}/daily_demand")
    first, last = _day_range(daily)
    items = written_once(N.new_items(daily, first), f"{out}/{version}/new_items")
    forecast = written_once(N.new_item_forecast(items, last), f"{out}/{version}/forecast")
    written_once(N.without_forecast(items, forecast, last), f"{out}/{version}/without_forecast")
    publish_version(spark, out, version)
    return forecast


def coherent_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Next week's daily demand per item and branch, item, branch and chain, moved as little as possible to add up."""
    raw = read_pos_sales(spark, root)
    series = base_forecasts(raw, last_sale_day(bind_sales(raw)))
    return coherent_forecasts(series, run_folder(spark, "coherent_forecast"))


BEST_METHOD_JOB_SQL = """
WITH sold AS (
  SELECT menu AS item, CAST(sold_at AS DATE) AS date, COUNT(*) AS n
  FROM pos_sales WHERE sold_at IS NOT NULL AND menu IS NOT NULL GROUP BY 1, 2
), ends AS (SELECT MAX(date) AS last FROM sold),
days AS (
  SELECT item, CAST(UNNEST(generate_series(MIN(date), (SELECT last + 7 FROM ends), INTERVAL 1 DAY)) AS DATE) AS date
  FROM sold GROUP BY item
), filled AS (
  SELECT item, date, CASE WHEN date <= (SELECT last FROM ends) THEN COALESCE(n, 0) END AS n
  FROM days LEFT JOIN sold USING (item, date)
), known AS (
  SELECT item, date, n, LAG(n, 7) OVER w AS last_week,
         (LAG(n, 7) OVER w + LAG(n, 14) OVER w + LAG(n, 21) OVER w + LAG(n, 28) OVER w) / 4.0 AS four_weeks,
         MEDIAN(n) OVER (PARTITION BY item ORDER BY date ROWS 29 PRECEDING) AS median, ROW_NUMBER() OVER w AS counts
  FROM filled WINDOW w AS (PARTITION BY item ORDER BY date)
), forecasts AS (
  SELECT d.item, o.date AS origin, d.date, d.n, d.last_week, d.four_weeks, o.median
  FROM known o JOIN known d ON d.item = o.item AND d.date BETWEEN o.date + 1 AND o.date + 7
  WHERE o.counts >= 30 AND (SELECT last FROM ends) - o.date IN (0, 7, 14, 21, 28, 35, 42, 49, 56)
), errors AS (
  SELECT item, AVG(ABS(n - last_week)) AS a, AVG(ABS(n - four_weeks)) AS b, AVG(ABS(n - median)) AS c
  FROM forecasts WHERE n IS NOT NULL GROUP BY item
), best AS (
  SELECT item, LEAST(a, b, c) AS error,
         CASE LEAST(a, b, c) WHEN a THEN 'last_week' WHEN b THEN 'four_weeks' ELSE 'median' END AS method
  FROM errors
)
SELECT f.item, CAST(f.date - f.origin AS INTEGER) AS step, f.date, b.method, b.error,
       CAST(CASE b.method WHEN 'last_week' THEN last_week WHEN 'four_weeks' THEN four_weeks ELSE median END AS DOUBLE) AS forecast
FROM forecasts f JOIN best b USING (item) WHERE f.n IS NULL
"""

NEW_ITEM_FORECAST_JOB_SQL = """
WITH sold AS (
  SELECT LOWER(TRIM(nfc_normalize(menu))) AS item, CAST(sold_at AS DATE) AS date, COUNT(DISTINCT sale_id) AS n
  FROM pos_sales WHERE sold_at IS NOT NULL AND menu IS NOT NULL GROUP BY 1, 2
), ends AS (SELECT MIN(date) AS first, MAX(date) AS last FROM sold),
starts AS (
  SELECT item, MIN(date) AS start FROM sold GROUP BY item HAVING MIN(date) >= (SELECT first + 30 FROM ends)
), weeks AS (
  SELECT item, start, SUM(n) AS week FROM sold JOIN starts USING (item) WHERE date < start + 7 GROUP BY ALL
), ratios AS (
  SELECT w.item, w.start, d.day, COALESCE(s.n, 0) / w.week AS ratio
  FROM weeks w CROSS JOIN (SELECT UNNEST(range(8, 31)) AS day) d
  LEFT JOIN sold s ON s.item = w.item AND s.date = w.start + CAST(d.day - 1 AS INTEGER)
)
SELECT w.item, CAST(r.day AS INTEGER) AS day, w.start + CAST(r.day - 1 AS INTEGER) AS date,
       w.week * QUANTILE_CONT(r.ratio, 0.1) AS lower, w.week * QUANTILE_CONT(r.ratio, 0.5) AS forecast,
       w.week * QUANTILE_CONT(r.ratio, 0.9) AS upper
FROM weeks w JOIN ratios r ON r.start + 29 <= w.start + 6
WHERE w.start + 6 <= (SELECT last FROM ends)
GROUP BY w.item, w.start, w.week, r.day
"""
