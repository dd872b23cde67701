"""Queries over the sales log that build the daily demand panel.

Each function reads ``pos_sales`` from the table folder ``root`` and returns
a lazy DataFrame.  The ``*_SQL`` constants state the same results in plain
SQL over a view named ``pos_sales``; the test suite checks each query
against its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand.functions.calendar import weekday_name
from spark_demand.operators import panel as P
from spark_demand.sources.tables import read_pos_sales


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return P.bind_sales(read_pos_sales(spark, root))


_VALID = "SELECT sold_at AS ts, CAST(sold_at AS DATE) AS date, menu AS item FROM pos_sales WHERE sold_at IS NOT NULL AND menu IS NOT NULL"
_DAILY = f"SELECT item, date, COUNT(*) AS quantity FROM ({_VALID}) GROUP BY item, date"
_DICT = f"SELECT item, CAST(ROW_NUMBER() OVER (ORDER BY item) - 1 AS INTEGER) AS item_id FROM (SELECT DISTINCT item FROM ({_VALID}))"
_BOUNDS = f"SELECT MIN(date) AS first_date, MAX(date) AS last_date FROM ({_VALID})"


def read_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sales log bound to ``ts, item`` with every row kept as it is."""
    return _sales(spark, root)


READ_SALES_SQL = "SELECT sold_at AS ts, menu AS item FROM pos_sales"


def normalize_sales(spark: SparkSession, root: str) -> DataFrame:
    """Valid unit sales (time and item present) with their sale day."""
    return P.normalize_sales(_sales(spark, root))


NORMALIZE_SALES_SQL = _VALID


def daily_demand(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per item and day."""
    return P.daily_demand(_sales(spark, root))


DAILY_DEMAND_SQL = _DAILY


def panel_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last sale day, last day index, rows, items and units."""
    return P.panel_bounds(_sales(spark, root))


PANEL_BOUNDS_SQL = f"""
SELECT MIN(date) AS first_date, MAX(date) AS last_date,
       CAST(date_diff('day', MIN(date), MAX(date)) AS INTEGER) AS last_time_idx,
       COUNT(*) AS rows, COUNT(DISTINCT item) AS items, CAST(SUM(quantity) AS BIGINT) AS units
FROM ({_DAILY})
"""


def distinct_items(spark: SparkSession, root: str) -> DataFrame:
    """Item names with at least one valid sale."""
    return P.distinct_items(_sales(spark, root))


DISTINCT_ITEMS_SQL = f"SELECT DISTINCT item FROM ({_VALID})"


def item_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Dense 0-based ids in code-point name order."""
    return P.item_dictionary(P.distinct_items(_sales(spark, root)))


ITEM_DICTIONARY_SQL = _DICT


def day_index(spark: SparkSession, root: str) -> DataFrame:
    """Daily demand with whole days since the first sale day."""
    sales = _sales(spark, root)
    return P.day_index(P.daily_demand(sales), P.first_sale_day(sales))


DAY_INDEX_SQL = f"""
SELECT d.item, d.date, d.quantity, CAST(date_diff('day', b.first_date, d.date) AS INTEGER) AS time_idx
FROM ({_DAILY}) d, ({_BOUNDS}) b
"""


def attach_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Daily demand with the table-wide first and last sale day."""
    sales = _sales(spark, root)
    return P.attach_bounds(P.daily_demand(sales), sales)


ATTACH_BOUNDS_SQL = f"SELECT d.item, d.date, d.quantity, b.first_date, b.last_date FROM ({_DAILY}) d, ({_BOUNDS}) b"


def future_dates(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """The next ``days`` dates after the last sale day with their day index."""
    return P.future_dates(_sales(spark, root), days)


FUTURE_DATES_SQL = f"""
SELECT CAST(s AS INTEGER) AS step, CAST(b.last_date + CAST(s AS INTEGER) AS DATE) AS date,
       CAST(date_diff('day', b.first_date, CAST(b.last_date + CAST(s AS INTEGER) AS DATE)) AS INTEGER) AS time_idx
FROM ({_BOUNDS}) b, range(1, 8) t(s)
"""

_GRID = f"""
SELECT i.item, i.item_id, CAST(b.last_date + CAST(s AS INTEGER) AS DATE) AS date,
       CAST(date_diff('day', b.first_date, CAST(b.last_date + CAST(s AS INTEGER) AS DATE)) AS INTEGER) AS time_idx
FROM ({_DICT}) i, ({_BOUNDS}) b, range(1, 8) t(s)
"""


def future_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every item with each of the next 7 days."""
    sales = _sales(spark, root)
    return P.future_grid(sales, P.item_dictionary(P.distinct_items(sales)))


FUTURE_GRID_SQL = _GRID


def mark_future(spark: SparkSession, root: str) -> DataFrame:
    """Future grid rows flagged as future with a null quantity."""
    sales = _sales(spark, root)
    return P.mark_future(P.future_grid(sales, P.item_dictionary(P.distinct_items(sales))))


MARK_FUTURE_SQL = f"SELECT item, item_id, date, time_idx, CAST(NULL AS BIGINT) AS quantity, TRUE AS is_future FROM ({_GRID})"

_PANEL = f"""
SELECT d.item, i.item_id, d.date, CAST(date_diff('day', b.first_date, d.date) AS INTEGER) AS time_idx,
       d.quantity, FALSE AS is_future
FROM ({_DAILY}) d JOIN ({_DICT}) i USING (item), ({_BOUNDS}) b
UNION ALL
{MARK_FUTURE_SQL}
"""


def extend_panel(spark: SparkSession, root: str) -> DataFrame:
    """History plus flagged future rows, with ids and day index."""
    return P.extend_panel(_sales(spark, root))


EXTEND_PANEL_SQL = _PANEL


def future_rows(spark: SparkSession, root: str) -> DataFrame:
    """The future rows of the extended panel."""
    return P.future_rows(P.extend_panel(_sales(spark, root))).drop("is_future")


FUTURE_ROWS_SQL = f"SELECT item, item_id, date, time_idx, quantity FROM ({_PANEL}) WHERE is_future"


def require_item_ids(spark: SparkSession, root: str) -> DataFrame:
    """Count future rows and those without an id, failing when any lacks one."""
    return P.require_item_ids(P.future_rows(P.extend_panel(_sales(spark, root))))


REQUIRE_ITEM_IDS_SQL = f"""
SELECT COUNT(*) AS future_rows, COUNT(*) FILTER (WHERE item_id IS NULL) AS missing_ids
FROM ({_PANEL}) WHERE is_future
"""


def day_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Distinct day index and date pairs of the extended panel."""
    return P.day_calendar(P.extend_panel(_sales(spark, root)))


DAY_CALENDAR_SQL = f"SELECT DISTINCT time_idx, date FROM ({_PANEL})"


def attach_date(spark: SparkSession, root: str) -> DataFrame:
    """Date per day index, null on days when nothing sold."""
    return P.attach_date(P.day_calendar(P.extend_panel(_sales(spark, root))))


ATTACH_DATE_SQL = f"""
WITH cal AS ({DAY_CALENDAR_SQL})
SELECT CAST(t AS INTEGER) AS time_idx, cal.date
FROM range(0, (SELECT MAX(time_idx) + 1 FROM cal)) r(t) LEFT JOIN cal ON cal.time_idx = r.t
"""

_SERIES_DAYS = f"""
SELECT s.item, CAST(g.date AS DATE) AS date
FROM (SELECT item, MIN(date) AS first_date FROM ({_VALID}) GROUP BY item) s, ({_BOUNDS}) b,
     generate_series(s.first_date, b.last_date, INTERVAL 1 DAY) g(date)
"""


def fill_gaps_zero(spark: SparkSession, root: str) -> DataFrame:
    """Contiguous series per item with 0 on days without sales."""
    return P.filled_series(_sales(spark, root), "zero")


FILL_GAPS_ZERO_SQL = f"""
SELECT g.item, g.date, COALESCE(d.quantity, 0) AS quantity
FROM ({_SERIES_DAYS}) g LEFT JOIN ({_DAILY}) d ON d.item = g.item AND d.date = g.date
"""


def fill_gaps_ffill(spark: SparkSession, root: str) -> DataFrame:
    """Contiguous series per item repeating the last observed count."""
    return P.filled_series(_sales(spark, root), "ffill")


FILL_GAPS_FFILL_SQL = f"""
SELECT g.item, g.date,
       LAST_VALUE(d.quantity IGNORE NULLS) OVER (PARTITION BY g.item ORDER BY g.date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS quantity
FROM ({_SERIES_DAYS}) g LEFT JOIN ({_DAILY}) d ON d.item = g.item AND d.date = g.date
"""


def order_panel(spark: SparkSession, root: str) -> DataFrame:
    """The extended panel sorted by item id, then date."""
    panel = P.extend_panel(_sales(spark, root))
    return panel.select("item_id", "date", "item", "time_idx", "quantity", "is_future").orderBy(
        "item_id", "date"
    )


ORDER_PANEL_SQL = f"SELECT item_id, date, item, time_idx, quantity, is_future FROM ({_PANEL}) ORDER BY item_id, date"


def preview(spark: SparkSession, root: str, rows: int = 5) -> DataFrame:
    """The first ``rows`` daily demand rows by date, then item."""
    return P.daily_demand(_sales(spark, root)).select("date", "item", "quantity").orderBy("date", "item").limit(rows)


PREVIEW_SQL = f"SELECT date, item, quantity FROM ({_DAILY}) ORDER BY date, item LIMIT 5"


def weekday_name_of_days(spark: SparkSession, root: str) -> DataFrame:
    """Every sale day with its full English weekday name."""
    days = P.normalize_sales(_sales(spark, root)).select("date").distinct()
    return days.select("date", weekday_name("date").alias("weekday"))


WEEKDAY_NAME_SQL = f"SELECT DISTINCT date, dayname(date) AS weekday FROM ({_VALID})"


def order_weekdays(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per weekday, exactly seven rows Monday first."""
    from spark_demand.operators.reports import weekday_frame

    sales = P.normalize_sales(_sales(spark, root))
    units = sales.groupBy(F.weekday("date").alias("_wd")).agg(F.count(F.lit(1)).alias("units"))
    units = units.select((F.col("_wd") + 1).cast("int").alias("weekday_no"), "units")
    week = weekday_frame(spark)
    return (
        week.join(units, "weekday_no", "left")
        .select("weekday_no", "weekday", F.coalesce("units", F.lit(0)).cast("long").alias("units"))
        .orderBy("weekday_no")
    )


ORDER_WEEKDAYS_SQL = f"""
SELECT CAST(w.n AS INTEGER) AS weekday_no, w.name AS weekday, COALESCE(u.units, 0) AS units
FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'),
             (6, 'Saturday'), (7, 'Sunday')) w(n, name)
LEFT JOIN (SELECT isodow(date) AS n, COUNT(*) AS units FROM ({_VALID}) GROUP BY 1) u ON u.n = w.n
ORDER BY w.n
"""
