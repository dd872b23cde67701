"""History/horizon windows over contiguous daily series.

A window (sample) belongs to an item and an origin day ``o`` (the last
context day).  Its context holds the counts of days ``o - L + 1 .. o`` and its
target the counts of ``o + 1 .. o + H``.  Series must be gap-filled first
(:func:`spark_demand.operators.panel.fill_gaps`), so rows are days and frame
offsets are day offsets.

All windows of all items come from one window operator partitioned by item
and ordered by date: Spark shuffles the (already aggregated) daily series
once by item and computes every frame in a single sorted pass.  Each item's
series is at most as long as the calendar, so no partition grows with the
number of sales.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_demand import CONTEXT_DAYS, PREDICTION_DAYS
from spark_demand.operators.panel import check_horizon


def framed(series: DataFrame, context_days: int = CONTEXT_DAYS, horizon_days: int = PREDICTION_DAYS) -> DataFrame:
    """Add ``context`` and ``target`` arrays and their frame sizes to every series row."""
    check_horizon(horizon_days)
    if context_days < 1:
        raise ValueError("a context must cover at least one day")
    w = Window.partitionBy("item").orderBy("date")
    past = w.rowsBetween(-(context_days - 1), Window.currentRow)
    ahead = w.rowsBetween(1, horizon_days)
    return series.select(
        "item",
        F.col("date").alias("origin_date"),
        F.collect_list("quantity").over(past).alias("context"),
        F.count(F.lit(1)).over(past).alias("_ctx_rows"),
        F.collect_list("quantity").over(ahead).alias("_ahead"),
        F.count(F.lit(1)).over(ahead).alias("_tgt_rows"),
    )


def training_windows(
    series: DataFrame, context_days: int = CONTEXT_DAYS, horizon_days: int = PREDICTION_DAYS
) -> DataFrame:
    """Complete samples only: full context and every target day observed.

    Columns: ``item, origin_date, context, target``.  An item with ``n``
    series days yields ``max(0, n - L - H + 1)`` samples.
    """
    f = framed(series, context_days, horizon_days)
    return f.where((F.col("_ctx_rows") == context_days) & (F.col("_tgt_rows") == horizon_days)).select(
        "item", "origin_date", "context", F.col("_ahead").alias("target")
    )


def scoring_windows(
    series: DataFrame,
    last_date: Column,
    context_days: int = CONTEXT_DAYS,
    horizon_days: int = PREDICTION_DAYS,
) -> DataFrame:
    """Every sample with a full context, past origins included.

    Columns: ``item, origin_date, context, target, is_latest``.  ``target``
    always has ``H`` elements, null for days after the data.
    """
    f = framed(series, context_days, horizon_days)
    missing = F.lit(horizon_days) - F.size("_ahead")
    padded = F.concat(F.col("_ahead"), F.array_repeat(F.lit(None).cast("long"), missing.cast("int")))
    return f.where(F.col("_ctx_rows") == context_days).select(
        "item",
        "origin_date",
        "context",
        padded.alias("target"),
        (F.col("origin_date") == last_date).alias("is_latest"),
    )


def day_index_moments(daily: DataFrame, first_date: Column, last_date: Column) -> tuple[float | None, float | None]:
    """Mean and population standard deviation of the day index over the filled series.

    The filled series of an item runs from its first sale day ``a`` through
    ``last_date`` (index ``T``), so its day indices are the integers
    ``a .. T``: their count, sum and sum of squares follow in closed form.
    Only one row per item is aggregated, never the items x days expansion.
    The sums are exact integers; ``(None, None)`` when no item qualifies.
    """
    starts = daily.groupBy("item").agg(F.min("date").alias("start"))
    a = F.datediff("start", first_date).cast("long")
    t = F.datediff(last_date, first_date).cast("long")
    n = t - a + 1
    # n * (a + T) is twice the index sum; the cubic differences are six times
    # the sum of squares; both are whole numbers.
    sum2 = n * (a + t)
    sq6 = t * (t + 1) * (2 * t + 1) - (a - 1) * a * (2 * a - 1)
    wide = "decimal(38,0)"
    row = (
        starts.where(F.col("start") <= last_date)
        .agg(
            F.sum(n.cast(wide)).alias("n"),
            F.sum(sum2.cast(wide)).alias("sum2"),
            F.sum(sq6.cast(wide)).alias("sq6"),
        )
        .first()
    )
    if row is None or not row["n"]:
        return None, None
    count = Fraction(int(row["n"]))
    mean = Fraction(int(row["sum2"]), 2) / count
    var = Fraction(int(row["sq6"]), 6) / count - mean * mean
    return float(mean), math.sqrt(float(var))


def day_index_scaler(daily: DataFrame, first_date: Column, last_date: Column) -> tuple[Column, Column]:
    """:func:`day_index_moments` as two double constants (null when undefined)."""
    mean, std = day_index_moments(daily, first_date, last_date)
    return F.lit(mean).cast("double"), F.lit(std).cast("double")


def standardized_days(origin_index: Column, mean: Column, std: Column, context_days: int, horizon_days: int) -> Column:
    """Standardised day index for days ``o - L + 1 .. o + H``; all 0 when std is 0 or null."""
    offsets = F.sequence(F.lit(1 - context_days), F.lit(horizon_days))
    return F.transform(
        offsets,
        lambda k: F.when(F.coalesce(std, F.lit(0.0)) > 0, ((origin_index + k).cast("double") - mean) / std).otherwise(F.lit(0.0)),
    )
