"""The daily demand panel: counting, bounds, item ids, future rows, gap filling.

A sales log is bound to two columns, ``ts`` (the sale moment, no time zone)
and ``item`` (the series key, compared exactly).  Every valid row is one unit
sold.  The panel counts units per item and day, gives every item a dense id
in code-point name order and every day an index from the first sale day, and
appends placeholder rows for the days to forecast.

Scale notes:

* Counting is a two-phase hash aggregate: each task combines its rows before
  the shuffle, so a best-selling item that holds a third of the log ships one
  row per task and day, not a third of the log.
* Table-wide bounds (first and last sale day) are computed once per log by
  one small aggregate and then used as constants, with no join; see
  :func:`sale_day_bounds`.
* Item ids come from a range-partitioned sort, so no single task ever sorts
  the whole catalogue; see :func:`item_dictionary`.
* Gap filling never joins against a calendar grid: a per-item window finds
  the next sale day and each row expands to the days until it.
"""

from __future__ import annotations

import weakref

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_demand import PREDICTION_DAYS
from spark_demand.workspace import run_folder, written_once


# --- binding and validation -------------------------------------------------


def bind_sales(raw: DataFrame, time_col: str = "sold_at", item_col: str = "menu") -> DataFrame:
    """Bind a raw log's time and item columns as ``ts`` and ``item``, unchanged."""
    return raw.select(
        F.col(time_col).cast("timestamp_ntz").alias("ts"),
        F.col(item_col).cast("string").alias("item"),
    )


def is_valid_sale() -> Column:
    """A sale counts when it has both a time and an item (blank text is an item)."""
    return F.col("ts").isNotNull() & F.col("item").isNotNull()


def normalize_sales(sales: DataFrame) -> DataFrame:
    """Valid unit sales with their calendar day: ``ts, date, item``.

    ``ts`` has no zone, so the day is taken as written: 23:59:59 stays on
    its day and 00:00:00 starts the next, whatever the session time zone.
    """
    return sales.where(is_valid_sale()).select("ts", F.to_date("ts").alias("date"), "item")


def daily_demand(sales: DataFrame) -> DataFrame:
    """Units sold per item and day: ``item, date, quantity`` (sparse, quantity >= 1)."""
    return normalize_sales(sales).groupBy("item", "date").agg(F.count(F.lit(1)).alias("quantity"))


# --- bounds -----------------------------------------------------------------


_BOUNDS: "weakref.WeakKeyDictionary[DataFrame, tuple]" = weakref.WeakKeyDictionary()


def sale_day_bounds(sales: DataFrame) -> tuple:
    """``(first, last)`` valid sale day of a sales log, as Python dates.

    Both come from one aggregate over the log's two bound columns (with the
    null filters pushed to the scan) and are remembered for the DataFrame,
    so a query that needs them in many places scans for them once and then
    carries them as constants: constant folding and partition pruning of
    date-partitioned logs apply.  An empty log gives ``(None, None)``.
    """
    cached = _BOUNDS.get(sales)
    if cached is None:
        row = normalize_sales(sales).agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
        cached = (row["first"], row["last"]) if row is not None else (None, None)
        _BOUNDS[sales] = cached
    return cached


def first_sale_day(sales: DataFrame) -> Column:
    """The earliest valid sale day, as a date constant."""
    return F.lit(sale_day_bounds(sales)[0]).cast("date")


def last_sale_day(sales: DataFrame) -> Column:
    """The latest valid sale day, as a date constant."""
    return F.lit(sale_day_bounds(sales)[1]).cast("date")


def panel_bounds(sales: DataFrame) -> DataFrame:
    """One row: first and last day, last day index, item-day rows, items and units."""
    daily = daily_demand(sales)
    return daily.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("item").alias("items"),
        F.sum("quantity").cast("long").alias("units"),
    ).select(
        "first_date",
        "last_date",
        F.datediff("last_date", "first_date").cast("int").alias("last_time_idx"),
        "rows",
        "items",
        "units",
    )


def attach_bounds(daily: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the table-wide ``first_date`` and ``last_date`` to every daily row."""
    return daily.withColumns(
        {"first_date": first_sale_day(sales), "last_date": last_sale_day(sales)}
    )


def day_index(daily: DataFrame, first_date: Column) -> DataFrame:
    """Add ``time_idx``: whole days from ``first_date``, so gaps stay gaps."""
    return daily.withColumn("time_idx", F.datediff("date", first_date).cast("int"))


# --- items ------------------------------------------------------------------


def distinct_items(sales: DataFrame) -> DataFrame:
    """Every item with at least one valid sale, compared exactly."""
    return normalize_sales(sales).select("item").distinct()


def global_positions(df: DataFrame, *order: Column, partitions: int | None = None) -> DataFrame:
    """Add ``_position``, the 0-based place of each row in a total ``order``.

    This is a distributed ``row_number`` over the whole table: rows are
    range-partitioned on the order and sorted within each range, so every
    task sorts only its slice.  A row's place is the number of rows in
    earlier ranges (a table with one row per range, small by construction
    and broadcast) plus its position within its own range.  The order must
    be total (ties broken) for the result to be deterministic.

    Range bounds come from a sample, so two evaluations may cut differently;
    the ranged rows are therefore written once to the shared folder, and both
    the counts and the result read that table.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(max(1, partitions), *order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
        .withColumn("_pos", F.col("_row") - F.shiftleft(F.col("_range").cast("long"), 33))
        .drop("_row")
    )
    ranged = written_once(ranged, run_folder(spark, "positions"))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn("_position", F.col("_offset") + F.col("_pos"))
        .drop("_range", "_pos", "_offset")
    )


def item_dictionary(items: DataFrame, partitions: int | None = None) -> DataFrame:
    """Dense 0-based ``item_id`` per ``item`` in ascending code-point order.

    Built with :func:`global_positions`, so no single task sorts the whole
    catalogue.  Spark's string order is binary UTF-8, which equals
    code-point order: ``"10"`` sorts before ``"2"`` and upper case before
    lower case.
    """
    names = items.select("item").where(F.col("item").isNotNull()).distinct()
    ranked = global_positions(names, F.col("item"), partitions=partitions)
    return ranked.select("item", F.col("_position").cast("int").alias("item_id"))


def attach_item_id(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``item_id`` by exact name; a name not in the dictionary gets null."""
    return df.join(dictionary, "item", "left")


# --- future rows ------------------------------------------------------------


def check_horizon(days: int) -> int:
    """Reject horizons below one day (a descending sequence is not empty)."""
    if int(days) < 1:
        raise ValueError(f"a horizon must be at least 1 day, got {days}")
    return int(days)


def future_dates(sales: DataFrame, days: int = PREDICTION_DAYS) -> DataFrame:
    """The ``days`` dates after the last sale day: ``step, date, time_idx``."""
    days = check_horizon(days)
    spark = sales.sparkSession
    last = last_sale_day(sales)
    first = first_sale_day(sales)
    return (
        spark.range(1, days + 1, numPartitions=1)
        .select(F.col("id").cast("int").alias("step"))
        .withColumn("date", F.date_add(last, F.col("step")))
        .withColumn("time_idx", F.datediff("date", first).cast("int"))
    )


def future_grid(sales: DataFrame, dictionary: DataFrame, days: int = PREDICTION_DAYS) -> DataFrame:
    """Every dictionary item with each of the ``days`` dates after the last sale day.

    Each item row expands to ``days`` rows in place; no cross join is built.
    """
    days = check_horizon(days)
    last = last_sale_day(sales)
    first = first_sale_day(sales)
    return (
        dictionary.select("item", "item_id", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("step"))
        .withColumn("date", F.date_add(last, F.col("step")))
        .select("item", "item_id", "date", F.datediff("date", first).cast("int").alias("time_idx"))
    )


def mark_future(grid: DataFrame) -> DataFrame:
    """Flag grid rows as future with a null quantity, never a placeholder 0."""
    return grid.withColumns(
        {"quantity": F.lit(None).cast("long"), "is_future": F.lit(True)}
    )


def extend_panel(sales: DataFrame, days: int = PREDICTION_DAYS) -> DataFrame:
    """History rows with ids and day index, plus flagged future rows.

    Columns: ``item, item_id, date, time_idx, quantity, is_future``.  History
    keeps its gaps; nothing is filled here.
    """
    dictionary = item_dictionary(distinct_items(sales))
    first = first_sale_day(sales)
    history = day_index(daily_demand(sales), first)
    history = attach_item_id(history, dictionary).withColumn("is_future", F.lit(False))
    future = mark_future(future_grid(sales, dictionary, days))
    cols = ["item", "item_id", "date", "time_idx", "quantity", "is_future"]
    return history.select(cols).unionByName(future.select(cols), allowMissingColumns=True)


def future_rows(panel: DataFrame) -> DataFrame:
    """Rows of an extended panel that are future placeholders, by their flag."""
    return panel.where(F.col("is_future"))


def require_item_ids(future: DataFrame) -> DataFrame:
    """One row ``future_rows, missing_ids``; raises when a future row lacks an id.

    The check runs inside the aggregate: ``raise_error`` fails the task that
    meets the first row with no id and names its item.
    """
    checked = future.select(
        F.when(
            F.col("item_id").isNull(),
            F.raise_error(F.concat(F.lit("future row has no item id: "), F.coalesce(F.col("item"), F.lit("<null>")))),
        ).otherwise(F.lit(0)).alias("_checked"),
        F.col("item_id"),
    )
    return checked.agg(
        F.count(F.lit(1)).alias("future_rows"),
        (F.count_if(F.col("item_id").isNull()) + F.sum("_checked")).cast("long").alias("missing_ids"),
    )


def day_calendar(panel: DataFrame) -> DataFrame:
    """Distinct ``time_idx, date`` pairs of a panel."""
    return panel.select("time_idx", "date").distinct()


def attach_date(calendar: DataFrame) -> DataFrame:
    """Every day index from 0 to the calendar's last, with its date or null.

    A day on which no item sold has no calendar row, so its date is null.
    """
    spark = calendar.sparkSession
    last = calendar.select(F.max("time_idx")).scalar()
    indexes = spark.range(1).select(F.explode(F.sequence(F.lit(0), last)).alias("time_idx"))
    return indexes.join(calendar, "time_idx", "left").select(
        F.col("time_idx").cast("int").alias("time_idx"), "date"
    )


# --- gap filling -------------------------------------------------------------


def fill_gaps(daily: DataFrame, last_date: Column, method: str = "zero") -> DataFrame:
    """Make each item's series contiguous from its first sale day to ``last_date``.

    ``method="zero"`` puts 0 on days without sales; ``"ffill"`` repeats the
    latest observed count, as the saved forecasts' training data was prepared.
    Each row is expanded to the days before the item's next sale day (or
    through ``last_date``), found with a per-item window, so no calendar join
    or per-item collection is needed.
    """
    if method not in ("zero", "ffill"):
        raise ValueError("method must be 'zero' or 'ffill'")
    w = Window.partitionBy("item").orderBy("date")
    nxt = F.lead("date").over(w)
    spans = daily.select(
        "item",
        "date",
        "quantity",
        F.coalesce(F.date_sub(nxt, 1), last_date).alias("_until"),
    )
    expanded = spans.select(
        "item",
        F.col("date").alias("_sale_day"),
        "quantity",
        F.explode(F.sequence(F.col("date"), F.col("_until"))).alias("date"),
    )
    if method == "zero":
        qty = F.when(F.col("date") == F.col("_sale_day"), F.col("quantity")).otherwise(F.lit(0).cast("long"))
    else:
        qty = F.col("quantity")
    return expanded.select("item", "date", qty.cast("long").alias("quantity"))


def filled_series(sales: DataFrame, method: str = "zero") -> DataFrame:
    """Contiguous daily series of every item, through the last sale day."""
    return fill_gaps(daily_demand(sales), last_sale_day(sales), method)
