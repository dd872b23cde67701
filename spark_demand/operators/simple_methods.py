"""Forecasts by rules of thumb, each item by the one that was right most often lately.

A fitted model is worth its upkeep only where it beats these.  Each method
forecasts a week from the 30 daily counts before it:

* ``last_week``: the count on the same weekday a week ago,
* ``four_weeks``: the mean of the same weekday's last four counts,
* ``median``: the median of all 30.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_demand import CONTEXT_DAYS
from spark_demand.functions.quantiles import interpolated_quantile
from spark_demand.operators.empirical import recent_series
from spark_demand.operators.model import series_arrays

WEEK = 7
TEST_WEEKS = 8
#: In this order, the first named wins a tie.
METHODS = ("last_week", "four_weeks", "median")


def week_by_method(context: Column) -> dict[str, Column]:
    """Each method's forecasts of the week after ``context``, as an array of 7."""
    weeks = [F.slice(context, CONTEXT_DAYS + 1 - WEEK * k, WEEK) for k in range(1, 5)]
    means = F.array(*[sum((week[day] for week in weeks), F.lit(0.0)) / 4 for day in range(WEEK)])
    middle = interpolated_quantile(F.sort_array(context), 0.5)
    return {
        "last_week": weeks[0].cast("array<double>"),
        "four_weeks": means,
        "median": F.array_repeat(middle, WEEK),
    }


def best_method_forecast(daily: DataFrame, last: Column) -> DataFrame:
    """``item, step, date, method, error, forecast`` for the 7 days after ``last``.

    Each method forecasts the last eight weeks, one by one, from the counts
    before each.  The one with the least mean absolute error (``error``)
    makes the item's forecast.  Items on sale for less than 37 days have no
    week to test and give no row; :func:`too_new_to_test` lists them.
    """
    span = CONTEXT_DAYS + WEEK * TEST_WEEKS
    series = series_arrays(recent_series(daily, F.date_sub(last, span - 1), last))
    origins = series.select("item", "values", F.explode(F.sequence(F.lit(0), F.lit(TEST_WEEKS))).alias("weeks_ago"))
    known = F.size("values") - WEEK * F.col("weeks_ago")
    origins = origins.withColumn("known", known).where(F.col("known") >= CONTEXT_DAYS)
    weeks = origins.select(
        "item",
        "weeks_ago",
        F.slice("values", F.col("known") + 1, WEEK).alias("sold"),
        F.slice("values", F.col("known") - CONTEXT_DAYS + 1, CONTEXT_DAYS).alias("context"),
    )
    weeks = weeks.select("item", "weeks_ago", "sold", *[f.alias(name) for name, f in week_by_method(F.col("context")).items()])
    days = weeks.select("item", "weeks_ago", F.posexplode(F.arrays_zip("sold", *METHODS)).alias("place", "day"))
    # The week to forecast has no sales yet, so it adds nothing to the means.
    by_item = Window.partitionBy("item")
    errors = [F.avg(F.abs(F.col("day.sold") - F.col(f"day.{m}"))).over(by_item).alias(f"{m}_error") for m in METHODS]
    days = days.select("*", *errors).withColumn("error", F.least(*[f"{m}_error" for m in METHODS]))
    method = F.coalesce(*[F.when(F.col(f"{m}_error") == F.col("error"), m) for m in METHODS])
    step = F.col("place") + 1
    return days.where("weeks_ago = 0 and error is not null").select(
        "item",
        step.alias("step"),
        F.date_add(last, step).alias("date"),
        method.alias("method"),
        "error",
        F.coalesce(*[F.when(method == m, F.col(f"day.{m}")) for m in METHODS]).alias("forecast"),
    )


def too_new_to_test(daily: DataFrame, last: Column) -> DataFrame:
    """``item, first_sold`` of the items with too few days for a test of the methods."""
    firsts = daily.groupBy("item").agg(F.min("date").alias("first_sold"))
    return firsts.where(F.col("first_sold") > F.date_sub(last, CONTEXT_DAYS + WEEK - 1))
