"""Forecasts of menu items on sale for a week, by how earlier new items went on.

An earlier new item's sales on a later day, divided by those of its first week,
show how novelty wears off.  A new item's forecast is its own first week times
these ratios.  So the band of ratios depends only on the day number and on
which items came before, which a start date tells: there is one band per start
date and day, and no item is ever paired with another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEEK = 7
#: Days an item counts as new; then the demand model has enough history.
NEW_DAYS = 30
LEVELS = {"lower": 0.1, "forecast": 0.5, "upper": 0.9}


def new_items(daily: DataFrame, first: Column) -> DataFrame:
    """``item, start, week, sold``: items that appeared 30 days or more after ``first``.

    ``week`` is the units sold on days 1 to 7; ``sold`` maps the numbers of
    the first 30 days, from 1, to their sales, without days that had none.
    """
    starts = daily.withColumn("start", F.min("date").over(Window.partitionBy("item")))
    day = F.datediff("date", "start") + 1
    early = starts.where(F.col("start") >= F.date_add(first, NEW_DAYS)).withColumn("day", day).where(F.col("day") <= NEW_DAYS)
    return early.groupBy("item", "start").agg(
        F.sum(F.when(F.col("day") <= WEEK, F.col("quantity"))).alias("week"),
        F.map_from_entries(F.collect_list(F.struct("day", "quantity"))).alias("sold"),
    )


def later_day_ratios(items: DataFrame) -> DataFrame:
    """``start, day, ratios``: quantiles of the sales on ``day`` per unit of the first week.

    They cover all new items whose day 30 came by day 7 of an item that
    started on ``start``; ``ratios`` is null where there is none.
    """
    days = items.select("start", "week", "sold", F.explode(F.sequence(F.lit(WEEK + 1), F.lit(NEW_DAYS))).alias("day"))
    ratio = F.coalesce(F.try_element_at("sold", F.col("day")), F.lit(0)) / F.col("week")
    # Equal ratios of one start date travel as one row, however many items there are.
    counted = days.groupBy("day", "start", ratio.alias("ratio")).agg(F.count("*").alias("items"))
    earlier = Window.partitionBy("day").orderBy(F.unix_date("start")).rangeBetween(Window.unboundedPreceding, WEEK - NEW_DAYS)
    levels = F.array(*[F.lit(p) for p in LEVELS.values()])
    ratios = F.percentile("ratio", levels, F.col("items")).over(earlier)
    return counted.select("start", "day", ratios.alias("ratios")).dropDuplicates(["start", "day"])


def new_item_forecast(items: DataFrame, last: Column) -> DataFrame:
    """``item, day, date, lower, forecast, upper`` for days 8 to 30 of each new item.

    ``items`` come from :func:`new_items`.  Those whose first week is not over
    by ``last``, or before which no new item lasted 30 days, give no row;
    :func:`without_forecast` lists them.
    """
    known = items.where(F.date_add("start", WEEK - 1) <= last)
    # At most 23 rows per calendar day.
    ratios = F.broadcast(later_day_ratios(items).where("ratios is not null"))
    bands = [(F.col("ratios")[i] * F.col("week")).alias(name) for i, name in enumerate(LEVELS)]
    return known.join(ratios, "start").select("item", "day", F.date_add("start", F.col("day") - 1).alias("date"), *bands)


def without_forecast(items: DataFrame, forecast: DataFrame, last: Column) -> DataFrame:
    """``item, start, reason`` of the new items that ``forecast`` lacks."""
    short = F.date_add("start", WEEK - 1) > last
    reason = F.when(short, "first week not over").otherwise("no earlier new item")
    return items.join(forecast, "item", "left_anti").select("item", "start", reason.alias("reason"))
