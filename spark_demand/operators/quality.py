"""Data quality checks on the sales log and saved forecasts.

These reports explain what the panel drops or keeps apart: missing values,
lines exported twice, quarantined lines, names that look alike, names that
cannot be pivot columns, and items too short to forecast.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_demand import CONTEXT_DAYS, PREDICTION_DAYS
from spark_demand.operators.panel import global_positions, normalize_sales

# Functions of this module run inside Python tasks; pickling them by value
# lets executors run them without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESERVED_PIVOT_NAMES = ("date", "weekday", "total")
"""Lower-case names a pivot report already uses for its own columns."""


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls and NaNs per column: ``table_name, column_name, nulls, nans``.

    One aggregate pass per table counts every column side by side; NaN is
    counted only for float and double columns, apart from null.
    """
    out = None
    for name, df in tables.items():
        aggs = []
        for field in df.schema.fields:
            c = F.col(field.name)
            aggs.append(F.count_if(c.isNull()).alias(f"n_{field.name}"))
            if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
                aggs.append(F.count_if(F.isnan(c)).alias(f"x_{field.name}"))
        counts = df.agg(*aggs)
        entries = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.col(f"n_{field.name}").cast("long").alias("nulls"),
                (
                    F.col(f"x_{field.name}")
                    if isinstance(field.dataType, (T.FloatType, T.DoubleType))
                    else F.lit(0)
                ).cast("long").alias("nans"),
            )
            for field in df.schema.fields
        ]
        rows = counts.select(F.inline(F.array(*entries)))
        out = rows if out is None else out.unionByName(rows)
    return out


def repeated_lines(raw: DataFrame, key: str = "sale_id") -> DataFrame:
    """Keys found on more than one row, with the copy count and whether all agree.

    Keys are counted first, from their own column alone; whole rows are read
    and compared only where a key repeats.  Copies agree when the smallest
    and largest whole row are equal; row structs order nulls consistently, so
    null fields compare equal.
    """
    repeated = (
        raw.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_key")
    )
    row = F.struct(*[F.col(c) for c in raw.columns])
    grouped = (
        raw.join(repeated, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    )
    return grouped.select(key, "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


def item_row_counts(raw: DataFrame, item_col: str = "menu") -> DataFrame:
    """Rows per item value (null included), ranked most frequent first.

    Ties rank by name in code-point order with null last.  The ranking is
    the distributed :func:`global_positions`, not a single-task window.
    """
    counts = raw.groupBy(F.col(item_col).alias("item")).agg(F.count(F.lit(1)).alias("rows"))
    ranked = global_positions(counts, F.col("rows").desc(), F.col("item").asc_nulls_last())
    return ranked.select("item", "rows", (F.col("_position") + 1).cast("int").alias("position"))


def quarantine_reason() -> Column:
    """Why a raw sales line is unusable, or null when it is usable."""
    no_time = F.col("sold_at").isNull()
    no_item = F.col("menu").isNull()
    return (
        F.when(no_time & no_item, F.lit("no_time_no_item"))
        .when(no_time, F.lit("no_time"))
        .when(no_item, F.lit("no_item"))
    )


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw sales lines into usable lines and quarantined lines with a reason."""
    tagged = raw.withColumn("reason", quarantine_reason())
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull()).select("sale_id", "ticket_id", "recorded_at", "reason")
    return clean, bad


@F.pandas_udf(T.StringType())
def canonical_name(names: pd.Series) -> pd.Series:
    """NFC form, surrounding white space removed, then Unicode lower case."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def named_daily_demand(raw_sales: DataFrame) -> DataFrame:
    """``item, date, quantity`` with look-alike spellings as one item and each ``sale_id`` counted once."""
    sales = raw_sales.where("sold_at is not null and menu is not null").select(
        "menu", F.to_date("sold_at").alias("date"), "sale_id"
    )
    spelt = sales.distinct().groupBy("menu", "date").agg(F.count("*").alias("quantity"))
    return spelt.groupBy(canonical_name("menu").alias("item"), "date").agg(F.sum("quantity").alias("quantity"))


def item_spelling_variants(sales: DataFrame) -> DataFrame:
    """Items whose canonical spelling is shared with another item, for review.

    The Python helper runs once per distinct name, never per sale.  Groups
    of look-alike names are small, so the per-group window is cheap.
    """
    valid = normalize_sales(sales)
    rows = valid.groupBy("item").agg(F.count(F.lit(1)).alias("rows"))
    keyed = rows.withColumn("canonical", canonical_name("item"))
    sized = keyed.withColumn("_variants", F.count(F.lit(1)).over(Window.partitionBy("canonical")))
    return sized.where(F.col("_variants") > 1).select("canonical", "item", "rows")


def pivot_name_clashes(sales: DataFrame) -> DataFrame:
    """Items that cannot stand as distinct pivot columns, with the reason.

    ``case``: another item has the same lower-case form.  ``reserved``: the
    lower-case form is one of the report's own column names.
    """
    items = normalize_sales(sales).select("item").distinct()
    lowered = items.withColumn("_lower", F.lower("item"))
    sized = lowered.withColumn("_same", F.count(F.lit(1)).over(Window.partitionBy("_lower")))
    case = sized.where(F.col("_same") > 1).select("item", F.lit("case").alias("reason"))
    reserved = sized.where(F.col("_lower").isin(*RESERVED_PIVOT_NAMES)).select(
        "item", F.lit("reserved").alias("reason")
    )
    return case.unionByName(reserved)


def item_coverage(
    sales: DataFrame,
    last_date: Column,
    context_days: int = CONTEXT_DAYS,
    horizon_days: int = PREDICTION_DAYS,
) -> DataFrame:
    """History length per item and how many scoring and training windows it yields."""
    daily = normalize_sales(sales).groupBy("item", "date").agg(F.count(F.lit(1)).alias("_q"))
    per_item = daily.groupBy("item").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("sale_days"),
    )
    panel_days = (F.datediff(last_date, F.col("first_date")) + 1).cast("int")
    return per_item.select(
        "item",
        "first_date",
        "last_date",
        "sale_days",
        panel_days.alias("panel_days"),
        F.greatest(panel_days - (context_days - 1), F.lit(0)).cast("int").alias("scoring_windows"),
        F.greatest(panel_days - (context_days + horizon_days - 1), F.lit(0)).cast("int").alias("training_windows"),
    )
