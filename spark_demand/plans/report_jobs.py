"""Report jobs: weekday summaries, horizon slices, trend tables, forecast outputs.

Each job keeps a long table as its result and writes the files people read:
long CSVs with a header and wide pivots with the row key first and item
columns in code-point order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_demand.functions.calendar import weekday_name, weekday_no
from spark_demand.operators import reports as R
from spark_demand.operators.quality import RESERVED_PIVOT_NAMES
from spark_demand.sources import writers as W
from spark_demand.sources.forecast_csv import parse_forecast_csv
from spark_demand.sources.tables import read_forecast_csv_files, read_menu_forecasts
from spark_demand.workspace import run_folder, written_once

SLICE_DAYS = (7, 30, 365)
"""Next week, next month and next year."""


def _csv(df: DataFrame, path: str) -> None:
    df.write.options(
        header="true", quote='"', escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(path)


def column_clashes(long: DataFrame, key: str, column: str = "item") -> DataFrame:
    """Per ``key``, names that cannot be distinct pivot columns, with the reason."""
    names = long.where(F.col(column).isNotNull()).select(key, F.col(column).alias("item")).distinct()
    lowered = names.withColumn("_lower", F.lower("item"))
    counted = lowered.withColumn("_same", F.count(F.lit(1)).over(Window.partitionBy(key, "_lower")))
    case = counted.where(F.col("_same") > 1).select(key, "item", F.lit("case").alias("reason"))
    reserved = counted.where(F.col("_lower").isin(*RESERVED_PIVOT_NAMES)).select(
        key, "item", F.lit("reserved").alias("reason")
    )
    return case.unionByName(reserved)


# --- weekday report ----------------------------------------------------------------


def weekday_report(saved: DataFrame) -> DataFrame:
    """Per run, weekday and item the summed forecast, plus a null-item total row."""
    items = R.pivot_by_weekday_long(saved)
    totals = R.weekday_totals(saved).select(
        "run_id", "weekday_no", "weekday", F.lit(None).cast("string").alias("item"), F.col("total").alias("quantity")
    )
    return items.unionByName(totals)


def weekday_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Weekday x item sums per saved run with totals; writes the wide report."""
    out = run_folder(spark, "weekday_report")
    report = written_once(weekday_report(read_menu_forecasts(spark, root)), f"{out}/long")
    lines = W.pivot_lines(report, "run_id", "weekday_no", "item", "quantity", label="weekday", total="Total")
    W.write_pivot_csv(lines, "run_id", f"{out}/pivot")
    column_clashes(report, "run_id").write.parquet(f"{out}/column_clashes")
    return report


WEEKDAY_REPORT_JOB_SQL = """
WITH u AS (SELECT * FROM menu_forecasts WHERE predicted_quantity IS NOT NULL AND NOT isnan(predicted_quantity)),
     w AS (SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'),
                                 (6, 'Saturday'), (7, 'Sunday')) w(n, name)),
     s AS (SELECT run_id, menu, isodow(date) AS n, SUM(CAST(predicted_quantity AS DOUBLE)) AS q FROM u GROUP BY ALL),
     t AS (SELECT run_id, isodow(date) AS n, SUM(CAST(predicted_quantity AS DOUBLE)) AS q FROM u GROUP BY ALL)
SELECT i.run_id, CAST(w.n AS INTEGER) AS weekday_no, w.name AS weekday, i.menu AS item, COALESCE(s.q, 0.0) AS quantity
FROM (SELECT DISTINCT run_id, menu FROM u) i CROSS JOIN w
LEFT JOIN s ON s.run_id = i.run_id AND s.menu = i.menu AND s.n = w.n
UNION ALL
SELECT r.run_id, CAST(w.n AS INTEGER), w.name, NULL, COALESCE(t.q, 0.0)
FROM (SELECT DISTINCT run_id FROM u) r CROSS JOIN w LEFT JOIN t ON t.run_id = r.run_id AND t.n = w.n
"""


# --- horizon slices -------------------------------------------------------------------


def horizon_reports(saved: DataFrame, slices=SLICE_DAYS, future_days: int = 7) -> DataFrame:
    """Per run, slice, future date and item: summed forecast and row count."""
    usable = R.usable_forecasts(saved)
    future = R.future_date_set(usable, future_days)
    per_date = (
        usable.join(future, ["run_id", "date"])
        .groupBy("run_id", "date", "start", F.col("menu").alias("item"))
        .agg(F.sum(F.col("predicted_quantity").cast("double")).alias("quantity"), F.count(F.lit(1)).alias("rows"))
    )
    expanded = per_date.select(
        "*", F.explode(F.array(*[F.lit(n) for n in slices])).alias("slice_days")
    ).where(F.col("date") <= F.date_add("start", F.col("slice_days") - 1))
    return expanded.select("run_id", F.col("slice_days").cast("int").alias("slice_days"), "date", "item", "quantity", "rows")


def horizon_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """Next week, month and year slices of each saved run, totalled per date and item."""
    out = run_folder(spark, "horizon_reports")
    report = written_once(horizon_reports(read_menu_forecasts(spark, root)), f"{out}/long")
    for n in SLICE_DAYS:
        part = report.where(F.col("slice_days") == n).drop("slice_days")
        _csv(part, f"{out}/slice_{n}/long")
        lines = W.pivot_lines(part, "run_id", "date", "item", "quantity")
        W.write_pivot_csv(lines, "run_id", f"{out}/slice_{n}/pivot")
    return report


HORIZON_REPORTS_JOB_SQL = """
WITH u AS (SELECT * FROM menu_forecasts WHERE predicted_quantity IS NOT NULL AND NOT isnan(predicted_quantity)),
     d AS (SELECT run_id, date, MIN(date) OVER (PARTITION BY run_id) AS start FROM (
             SELECT run_id, date, ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY date DESC) AS rk
             FROM (SELECT DISTINCT run_id, date FROM u WHERE date IS NOT NULL)) WHERE rk <= 7)
SELECT u.run_id, CAST(n AS INTEGER) AS slice_days, u.date, u.menu AS item,
       SUM(CAST(u.predicted_quantity AS DOUBLE)) AS quantity, COUNT(*) AS rows
FROM u JOIN d ON d.run_id = u.run_id AND d.date = u.date, (VALUES (7), (30), (365)) s(n)
WHERE u.date <= d.start + CAST(n - 1 AS INTEGER)
GROUP BY u.run_id, n, u.date, u.menu
"""


# --- trend charts ----------------------------------------------------------------------


def chart_trend(rows: DataFrame) -> DataFrame:
    """Mean forecast per file, date and item with a 95% interval."""
    present = rows.where(F.col("predicted_quantity").isNotNull())
    return present.groupBy("path", "date", F.col("menu").alias("item")).agg(
        *R.mean_with_interval(F.col("predicted_quantity").cast("double"))
    )


def chart_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Trend rows behind the week, month and year charts of every CSV export."""
    out = run_folder(spark, "chart_trend")
    rows = parse_forecast_csv(read_forecast_csv_files(spark, root))
    trend = written_once(chart_trend(rows), f"{out}/trend")
    future = (
        trend.select(F.col("path").alias("_p"), "date").distinct()
        .withColumn("_rank", F.row_number().over(Window.partitionBy("_p").orderBy(F.col("date").desc())))
        .where(F.col("_rank") <= 7)
        .withColumn("start", F.min("date").over(Window.partitionBy("_p")))
        .select(F.col("_p").alias("path"), "date", "start")
    )
    sliced = trend.join(future, ["path", "date"])
    for n in SLICE_DAYS:
        _csv(sliced.where(F.col("date") <= F.date_add("start", n - 1)).drop("start"), f"{out}/trend_{n}")
    return trend


# --- outputs of the forecast job ------------------------------------------------------------


def write_forecast_outputs(spark: SparkSession, sales: DataFrame, long: DataFrame, out: str) -> None:
    """Write the forecast job's files from its long forecast table.

    * ``forecast``: the long forecast as CSV (quantiles as one column each);
    * ``slice_<n>`` and ``pivot_<n>``: 7-, 30- and 365-day slices from the
      first forecast date and their date x item pivots of the 0.5 level (slices
      longer than the forecast hold all of it);
    * ``weekday``: the weekday x item report with a Total column;
    * ``bands``: per-item band tables partitioned by item;
    * ``unscored_items``: items with too little history for a window.
    """
    from spark_demand import LEVELS
    from spark_demand.operators import panel as P

    flat = long.select(
        "item", "item_id", "origin_date", "step", "date", "time_idx", "forecast", "lower", "upper",
        *[F.col("quantiles")[i].alias(f"q{lv}") for i, lv in enumerate(LEVELS)],
    )
    _csv(flat, f"{out}/forecast")
    start = long.select(F.min("date")).first()[0]
    for n in SLICE_DAYS:
        if start is None:
            break
        part = long.where(F.col("date") <= F.date_add(F.lit(start), n - 1))
        _csv(part.select("item", "date", "step", "forecast", "lower", "upper"), f"{out}/slice_{n}")
        keyed = part.select(F.lit(n).alias("slice_days"), "date", "item", F.col("forecast").alias("quantity"))
        W.write_pivot_csv(W.pivot_lines(keyed, "slice_days", "date", "item", "quantity"), "slice_days", f"{out}/pivot_{n}")
    week = long.select(
        F.lit(0).alias("report"), weekday_no("date").alias("weekday_no"), weekday_name("date").alias("weekday"),
        "item", "forecast",
    ).groupBy("report", "weekday_no", "weekday", "item").agg(F.sum("forecast").alias("quantity"))
    W.write_pivot_csv(
        W.pivot_lines(week, "report", "weekday_no", "item", "quantity", label="weekday", total="Total"),
        "report",
        f"{out}/weekday",
    )
    W.write_item_bands(long.select("item", "date", "forecast", "lower", "upper"), f"{out}/bands")
    scored = long.select("item").distinct()
    P.distinct_items(sales).join(scored, "item", "left_anti").write.parquet(
        f"{out}/unscored_items"
    )
