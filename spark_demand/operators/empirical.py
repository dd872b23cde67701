"""The empirical-quantile model and quantile summaries of daily demand.

The empirical model forecasts every horizon day of a window with the
quantiles of the window's own context counts, linearly interpolated between
order statistics at position ``p * (n - 1)``.  It needs no fitting, it is the
baseline the fitted model must beat, and it is what the saved forecasts
nearly are: one constant set of quantiles per item.

Everything here is built-in Spark expressions: sorting and interpolating a
30-element array happens inside whole-stage generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_demand import CONTEXT_DAYS, LEVELS, PREDICTION_DAYS
from spark_demand.functions.quantiles import interpolated_quantiles
from spark_demand.operators import metrics as M
from spark_demand.operators.panel import (
    check_horizon,
    daily_demand,
    fill_gaps,
    last_sale_day,
)
from spark_demand.operators.windows import scoring_windows


def context_quantiles(context: Column, levels: Sequence[float] = LEVELS) -> Column:
    """Interpolated quantiles of a null-free context array.

    ``sort_array`` is a plain expression, so sorting stays in generated code
    (a lambda-based sort would fall back to interpretation).
    """
    return interpolated_quantiles(F.sort_array(context), levels)


def expand_steps(windows: DataFrame, horizon_days: int) -> DataFrame:
    """One row per window and step ``1..H`` with ``date = origin_date + step``."""
    check_horizon(horizon_days)
    return windows.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon_days)))).withColumn(
        "date", F.date_add("origin_date", F.col("step"))
    )


def score_empirical(windows: DataFrame, horizon_days: int = PREDICTION_DAYS, levels: Sequence[float] = LEVELS) -> DataFrame:
    """Empirical forecasts of every window: ``item, origin_date, step, date, quantiles``."""
    sorted_ctx = windows.select("item", "origin_date", F.sort_array("context").alias("_sorted"))
    scored = sorted_ctx.select("item", "origin_date", interpolated_quantiles(F.col("_sorted"), levels).alias("quantiles"))
    return expand_steps(scored, horizon_days).select("item", "origin_date", "step", "date", "quantiles")


def recent_series(daily: DataFrame, start: Column, last_date: Column) -> DataFrame:
    """Zero-filled series restricted to days ``start .. last_date``.

    Each item's restricted series begins at the later of ``start`` and its
    first sale day.  Only daily rows inside the span are expanded, plus one
    anchor row per item, so a short look-back never fills the whole history.
    """
    firsts = daily.groupBy("item").agg(F.min("date").alias("_first"))
    anchors = firsts.select(
        "item", F.greatest("_first", start).alias("date"), F.lit(0).cast("long").alias("quantity")
    ).where(F.col("date") <= last_date)
    recent = daily.where(F.col("date") >= start).select("item", "date", "quantity")
    merged = recent.unionByName(anchors).groupBy("item", "date").agg(F.sum("quantity").alias("quantity"))
    return fill_gaps(merged, last_date, "zero")


def empirical_week_forecast(
    sales: DataFrame,
    horizon_days: int = PREDICTION_DAYS,
    context_days: int = CONTEXT_DAYS,
    band: tuple[float, float] = (0.1, 0.9),
) -> DataFrame:
    """Next ``horizon_days`` of demand per item with a band, from recent history.

    For each item take its counts on the last ``context_days`` days (from
    its first sale day if later), with 0 on days without a sale, and use
    their 0.1, 0.5 and 0.9 quantiles for every future day.  Only the last
    ``context_days`` of daily counts are read per item: the counts arrive as
    a list of at most ``context_days`` values and the missing days are added
    as zeros, so no calendar is expanded.
    """
    check_horizon(horizon_days)
    daily = daily_demand(sales)
    last = last_sale_day(sales)
    start = F.date_sub(last, context_days - 1)
    per_item = daily.groupBy("item").agg(
        F.min("date").alias("_first"),
        F.collect_list(F.when(F.col("date") >= start, F.col("quantity"))).alias("_recent"),
    )
    days = F.datediff(last, F.greatest("_first", start)) + 1
    padded = per_item.select(
        "item",
        F.concat(
            F.col("_recent"), F.array_repeat(F.lit(0).cast("long"), (days - F.size("_recent")).cast("int"))
        ).alias("_values"),
    )
    levels = (band[0], 0.5, band[1])
    quantiles = padded.select("item", interpolated_quantiles(F.sort_array("_values"), levels).alias("_q"))
    steps = quantiles.select(
        "item", "_q", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("step")
    )
    return steps.select(
        "item",
        F.col("step").cast("int").alias("step"),
        F.date_add(last, F.col("step")).alias("date"),
        F.col("_q")[0].alias("lower"),
        F.col("_q")[1].alias("forecast"),
        F.col("_q")[2].alias("upper"),
    )


def daily_quantiles(sales: DataFrame, levels: Sequence[float] = LEVELS) -> DataFrame:
    """Quantiles of each item's zero-filled daily counts over its whole history.

    Works on the frequency table of counts per item (distinct count values
    only, plus the number of zero days), never on the expanded calendar.  The
    value at level ``q`` is the smallest count whose cumulative frequency
    reaches ``q * n``, an exact rank quantile; it is non-decreasing in ``q``.
    Columns: ``item, level, value``.
    """
    daily = daily_demand(sales)
    last = last_sale_day(sales)
    per_item = daily.groupBy("item").agg(F.min("date").alias("_first"), F.count(F.lit(1)).alias("_sale_days"))
    zeros = per_item.select(
        "item",
        F.lit(0).cast("long").alias("quantity"),
        (F.datediff(last, "_first") + 1 - F.col("_sale_days")).cast("long").alias("_freq"),
    ).where(F.col("_freq") > 0)
    freq = daily.groupBy("item", "quantity").agg(F.count(F.lit(1)).alias("_freq")).unionByName(zeros)
    w = Window.partitionBy("item").orderBy("quantity")
    cum = freq.select(
        "item",
        "quantity",
        F.sum("_freq").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("_freq").over(Window.partitionBy("item")).alias("_n"),
    )
    picks = cum.groupBy("item").agg(
        *[
            F.min(F.when(F.col("_cum") >= F.lit(q) * F.col("_n"), F.col("quantity"))).alias(f"_v{i}")
            for i, q in enumerate(levels)
        ]
    )
    entries = F.array(
        *[F.struct(F.lit(float(q)).alias("level"), F.col(f"_v{i}").cast("double").alias("value")) for i, q in enumerate(levels)]
    )
    return picks.select("item", F.inline(entries))


def backtest(
    sales: DataFrame,
    weeks: int = 8,
    context_days: int = CONTEXT_DAYS,
    horizon_days: int = PREDICTION_DAYS,
    levels: Sequence[float] = LEVELS,
) -> DataFrame:
    """Rolling-origin backtest of the empirical model, scored by pinball loss.

    Origins are ``D - 7k`` for ``k = 1..weeks``.  Only the look-back needed by
    the oldest origin is filled and windowed.  Columns: ``origin_date, level,
    loss, windows``.
    """
    daily = daily_demand(sales)
    last = last_sale_day(sales)
    start = F.date_sub(last, 7 * weeks + context_days - 1)
    series = recent_series(daily, start, last)
    windows = scoring_windows(series, last, context_days, horizon_days)
    origins = [F.date_sub(last, 7 * k) for k in range(1, weeks + 1)]
    chosen = windows.where(F.col("origin_date").isin(*origins))
    scored = chosen.select(
        "item", "origin_date", "target", context_quantiles(F.col("context"), levels).alias("quantiles")
    )
    steps = scored.select(
        "item", "origin_date", "quantiles", F.posexplode("target").alias("_step", "actual")
    )
    losses = M.pinball_by_level(steps, ["origin_date"], "actual", "quantiles", levels)
    # Every window contributes exactly one row per step, so the window count
    # comes out of the same aggregate.
    return losses.select(
        "origin_date", "level", "loss", (F.col("rows") / horizon_days).cast("long").alias("windows")
    )
