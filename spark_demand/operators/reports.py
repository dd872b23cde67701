"""Reports over saved long forecasts: horizon slices, pivots, weekday sums, trends.

Saved forecasts (``menu_forecasts``) hold one row per run, item, origin and
date, but no origin column, so an item and date repeat once per overlapping
origin.  The reports below keep that grain and sum or average over it, as
the saved summaries do, and keep the long table as the main output;
wide pivots are built only for writing.

Usable input rows have a non-null, non-NaN ``predicted_quantity``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_demand.functions.calendar import WEEKDAY_NAMES, weekday_no

Z_95 = 1.96
"""Normal quantile of a two-sided 95% interval."""

_FORECAST_COLUMNS = ["run_id", "menu_id", "time_idx", "predicted_quantity", "p10", "p90", "menu", "date"]


def weekday_frame(spark: SparkSession) -> DataFrame:
    """The seven weekdays: ``weekday_no`` 1 (Monday) to 7 and ``weekday``."""
    schema = T.StructType(
        [T.StructField("weekday_no", T.IntegerType(), False), T.StructField("weekday", T.StringType(), False)]
    )
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(WEEKDAY_NAMES)], schema)


def has_forecast() -> Column:
    """A saved row is usable when its point forecast is present and a number."""
    q = F.col("predicted_quantity")
    return q.isNotNull() & ~F.isnan(q)


def usable_forecasts(saved: DataFrame) -> DataFrame:
    """Saved rows with a usable point forecast."""
    return saved.where(has_forecast())


def drop_incomplete(saved: DataFrame) -> DataFrame:
    """Saved rows with an item, a date and a usable forecast, without quantiles."""
    keep = F.col("menu").isNotNull() & F.col("date").isNotNull() & has_forecast()
    return saved.where(keep).select(_FORECAST_COLUMNS)


def future_date_set(saved: DataFrame, days: int = 7) -> DataFrame:
    """Each run's ``days`` latest distinct dates: ``run_id, date, start``.

    Ranking runs over the distinct run dates only, a few hundred rows per run
    at most, so a run that holds a third of all forecast rows is no hotter
    than any other here.  ``start`` is the run's earliest future date.
    """
    dates = saved.select("run_id", "date").where(F.col("date").isNotNull()).distinct()
    w = Window.partitionBy("run_id").orderBy(F.col("date").desc())
    ranked = dates.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= days)
    return ranked.withColumn("start", F.min("date").over(Window.partitionBy("run_id"))).drop("_rank")


def future_forecasts(saved: DataFrame, days: int = 7) -> DataFrame:
    """Saved rows on their run's ``days`` latest dates, every origin kept."""
    future = future_date_set(saved, days).select("run_id", "date")
    return saved.join(future, ["run_id", "date"], "left_semi").select(_FORECAST_COLUMNS)


def horizon_slice(saved: DataFrame, slice_days: int, future_days: int = 7) -> DataFrame:
    """Future rows within ``slice_days`` days of the run's first future date.

    The slice is inclusive: ``date <= start + slice_days - 1``.  Runs hold at
    most ``future_days`` future dates, so longer slices are not padded.
    """
    if slice_days < 1:
        raise ValueError("a slice must cover at least one day")
    future = future_date_set(saved, future_days)
    kept = future.where(F.col("date") <= F.date_add("start", slice_days - 1)).select("run_id", "date")
    return saved.join(kept, ["run_id", "date"], "left_semi").select(_FORECAST_COLUMNS)


def item_bands(saved: DataFrame) -> DataFrame:
    """Dated forecast and saved band per item: the data behind per-item charts."""
    return usable_forecasts(saved).select(
        "run_id",
        F.col("menu").alias("item"),
        "date",
        F.col("predicted_quantity").cast("double").alias("forecast"),
        F.col("p10").cast("double").alias("lower"),
        F.col("p90").cast("double").alias("upper"),
    )


def pivot_by_date_long(saved: DataFrame) -> DataFrame:
    """Summed point forecast per run, date and item (long form of the date pivot)."""
    return (
        usable_forecasts(saved)
        .groupBy("run_id", "date", F.col("menu").alias("item"))
        .agg(F.sum(F.col("predicted_quantity").cast("double")).alias("quantity"))
    )


def pivot_by_weekday_long(saved: DataFrame) -> DataFrame:
    """Summed point forecast per run, weekday and item, 0 where an item has none.

    The zero rows come from expanding each run's item list to seven weekdays
    in place, not from a cross join.
    """
    usable = usable_forecasts(saved).select("run_id", F.col("menu").alias("item"), "date", "predicted_quantity")
    sums = usable.groupBy("run_id", "item", weekday_no("date").alias("weekday_no")).agg(
        F.sum(F.col("predicted_quantity").cast("double")).alias("_q")
    )
    items = usable.select("run_id", "item").distinct()
    grid = items.select("run_id", "item", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday_no"))
    return (
        grid.join(sums, ["run_id", "item", "weekday_no"], "left")
        .select(
            "run_id",
            F.col("weekday_no").cast("int").alias("weekday_no"),
            F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.col("weekday_no")).alias("weekday"),
            "item",
            F.coalesce("_q", F.lit(0.0)).alias("quantity"),
        )
    )


def weekday_totals(saved: DataFrame) -> DataFrame:
    """Seven rows per run: the summed point forecast of each weekday, 0 if none."""
    usable = usable_forecasts(saved)
    sums = usable.groupBy("run_id", weekday_no("date").alias("weekday_no")).agg(
        F.sum(F.col("predicted_quantity").cast("double")).alias("_t")
    )
    runs = usable.select("run_id").distinct()
    grid = runs.select("run_id", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday_no"))
    return grid.join(sums, ["run_id", "weekday_no"], "left").select(
        "run_id",
        F.col("weekday_no").cast("int").alias("weekday_no"),
        F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.col("weekday_no")).alias("weekday"),
        F.coalesce("_t", F.lit(0.0)).alias("total"),
    )


def mean_with_interval(value: Column, z: float = Z_95) -> list[Column]:
    """``n, mean, lower95, upper95`` aggregates of a column; bounds null when n = 1."""
    n = F.count(value)
    mean = F.avg(value)
    half = F.lit(z) * F.stddev_samp(value) / F.sqrt(n)
    return [
        n.alias("n"),
        mean.alias("mean"),
        F.when(n > 1, mean - half).alias("lower95"),
        F.when(n > 1, mean + half).alias("upper95"),
    ]


def forecast_trend(saved: DataFrame, keys: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Mean point forecast per ``keys``, date and item with a 95% normal interval."""
    value = F.col("predicted_quantity").cast("double")
    return (
        usable_forecasts(saved)
        .groupBy(*keys, "date", F.col("menu").alias("item"))
        .agg(*mean_with_interval(value))
    )


def forecast_actuals(saved: DataFrame, daily: DataFrame, last_date: Column) -> DataFrame:
    """Saved rows dated on or before ``last_date`` with the units actually sold.

    ``daily`` is the daily demand (``item, date, quantity``); a forecast whose
    item sold nothing that day gets 0.  Both sides are keyed by item and
    date, so the join shuffles on that pair and adaptive execution may turn
    it into a broadcast when the forecast side is small.
    """
    past = saved.where(F.col("date") <= last_date)
    sold = daily.select(F.col("item").alias("menu"), "date", F.col("quantity").alias("_sold"))
    return past.join(sold, ["menu", "date"], "left").withColumn(
        "actual", F.coalesce(F.col("_sold"), F.lit(0)).cast("long")
    ).drop("_sold")


def mean_over_steps(forecasts: DataFrame, keys: tuple[str, ...] = ("item", "origin_date"), levels: int = 7) -> DataFrame:
    """Mean of each quantile level over a window's steps: ``*keys, level_means``.

    Earlier scoring runs reduced over the step axis instead of the quantile
    axis; this keeps that reduction as its own, correctly labelled result so
    the two can be compared.
    """
    aggs = [F.avg(F.try_element_at("quantiles", F.lit(i + 1))).alias(f"_m{i}") for i in range(levels)]
    grouped = forecasts.groupBy(*keys).agg(*aggs)
    return grouped.select(*keys, F.array(*[F.col(f"_m{i}") for i in range(levels)]).alias("level_means"))
