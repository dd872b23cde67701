"""What planners ask of the sales log beyond forecasts: baskets, changed demand, forecasts as known at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand.operators.baskets import frequent_sets, receipt_lines
from spark_demand.operators.change_points import change_points
from spark_demand.operators.panel import bind_sales, daily_demand
from spark_demand.sources.tables import read_origin_forecasts, read_pos_sales


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Sets of menu items on one in a thousand receipts or more, and how much more often than by chance."""
    return frequent_sets(receipt_lines(read_pos_sales(spark, root)))


def demand_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Days on which an item's daily sales moved to a lasting new level, with the means before and after."""
    return change_points(read_pos_sales(spark, root))


def newest_forecasts(saved: DataFrame) -> DataFrame:
    """For each item and date, the newest forecast made before the date.

    Rows without quantiles don't count.  Of forecasts from one origin, the one
    of the latest run holds.  Each group is reduced to its newest row before
    it moves, so no forecast is paired with another.
    """
    made_before = saved.where("origin_date < date and quantiles is not null and size(quantiles) = 7")
    row = F.struct("run_id", "origin_date", "quantiles")
    newest = made_before.groupBy("menu", "date").agg(F.max_by(row, F.struct("origin_date", "run_id", "quantiles")).alias("f"))
    return newest.select(F.col("menu").alias("item"), "date", "f.*")


def forecast_as_of(spark: SparkSession, root: str) -> DataFrame:
    """For every item and sale day, the units sold and what the newest forecast before that day expected.

    The forecast's columns are null where none was made before the day.
    """
    sold = daily_demand(bind_sales(read_pos_sales(spark, root)))
    known = newest_forecasts(read_origin_forecasts(spark, root))
    return sold.join(known, ["item", "date"], "left").select(
        "item",
        "date",
        "quantity",
        "run_id",
        "origin_date",
        F.col("quantiles")[3].cast("double").alias("forecast"),
        F.least(F.col("quantiles")[1], F.col("quantiles")[5]).cast("double").alias("lower"),
        F.greatest(F.col("quantiles")[1], F.col("quantiles")[5]).cast("double").alias("upper"),
    )


FORECAST_AS_OF_SQL = """
WITH sold AS (
  SELECT menu AS item, CAST(sold_at AS DATE) AS date, COUNT(*) AS quantity
  FROM pos_sales WHERE sold_at IS NOT NULL AND menu IS NOT NULL GROUP BY 1, 2
), known AS (
  SELECT * FROM origin_forecasts WHERE origin_date < date AND len(quantiles) = 7
  QUALIFY ROW_NUMBER() OVER (PARTITION BY menu, date ORDER BY origin_date DESC, run_id DESC, quantiles DESC) = 1
)
SELECT s.item, s.date, s.quantity, k.run_id, k.origin_date,
       CAST(k.quantiles[4] AS DOUBLE) AS forecast,
       CAST(least(k.quantiles[2], k.quantiles[6]) AS DOUBLE) AS lower,
       CAST(greatest(k.quantiles[2], k.quantiles[6]) AS DOUBLE) AS upper
FROM sold s LEFT JOIN known k ON s.item = k.menu AND s.date = k.date
"""
