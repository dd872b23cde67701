"""Queries over saved long forecasts (``menu_forecasts``), alone or with sales.

Saved quantile lists hold the levels 0.02, 0.1, 0.25, 0.5, 0.75, 0.9 and
0.98 in order.  The ``*_SQL`` constants state each result in plain SQL over
views ``menu_forecasts`` and ``pos_sales``; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand import LEVELS
from spark_demand.functions.quantiles import mean_of_levels, pick_level
from spark_demand.operators import metrics as M
from spark_demand.operators import panel as P
from spark_demand.operators import reports as R
from spark_demand.sources.tables import read_menu_forecasts, read_pos_sales

_LEVELS_SQL = "CAST([" + ", ".join(str(x) for x in LEVELS) + "] AS DOUBLE[])"
_VALID = "SELECT sold_at AS ts, CAST(sold_at AS DATE) AS date, menu AS item FROM pos_sales WHERE sold_at IS NOT NULL AND menu IS NOT NULL"
_DAILY = f"SELECT item, date, COUNT(*) AS quantity FROM ({_VALID}) GROUP BY item, date"
_USABLE = "SELECT * FROM menu_forecasts WHERE predicted_quantity IS NOT NULL AND NOT isnan(predicted_quantity)"
_COLS = "run_id, menu_id, time_idx, predicted_quantity, p10, p90, menu, date"


def _saved(spark: SparkSession, root: str) -> DataFrame:
    return read_menu_forecasts(spark, root)


def _seven_levels(df: DataFrame) -> DataFrame:
    return df.where(F.col("quantiles").isNotNull() & (F.size("quantiles") == len(LEVELS)))


def point_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Median level and mean of levels of every complete saved quantile list."""
    saved = _seven_levels(_saved(spark, root))
    return saved.select(
        "run_id",
        "menu",
        "date",
        "time_idx",
        pick_level("quantiles", 0.5).alias("median"),
        mean_of_levels("quantiles").alias("mean"),
    )


POINT_FORECAST_SQL = """
SELECT run_id, menu, date, time_idx, CAST(quantiles[4] AS DOUBLE) AS median,
       list_avg(CAST(quantiles AS DOUBLE[])) AS mean
FROM menu_forecasts WHERE quantiles IS NOT NULL AND len(quantiles) = 7
"""


def forecast_band(spark: SparkSession, root: str, band: tuple[float, float] = (0.1, 0.9)) -> DataFrame:
    """Requested band levels beside the outermost saved levels (stored as ``p10``/``p90``)."""
    saved = _seven_levels(_saved(spark, root))
    return saved.select(
        "run_id",
        "menu",
        "date",
        pick_level("quantiles", band[0]).alias("lower"),
        pick_level("quantiles", band[1]).alias("upper"),
        pick_level("quantiles", LEVELS[0]).alias("ref_lower"),
        pick_level("quantiles", LEVELS[-1]).alias("ref_upper"),
    )


FORECAST_BAND_SQL = """
SELECT run_id, menu, date, CAST(quantiles[2] AS DOUBLE) AS lower, CAST(quantiles[6] AS DOUBLE) AS upper,
       CAST(quantiles[1] AS DOUBLE) AS ref_lower, CAST(quantiles[7] AS DOUBLE) AS ref_upper
FROM menu_forecasts WHERE quantiles IS NOT NULL AND len(quantiles) = 7
"""


def flatten_forecast(spark: SparkSession, root: str) -> DataFrame:
    """One row per saved quantile element with its level."""
    levels = F.array(*[F.lit(float(q)) for q in LEVELS])
    saved = _saved(spark, root).where(F.col("quantiles").isNotNull())
    exploded = saved.select("run_id", "menu", "date", F.posexplode("quantiles").alias("_pos", "_value"))
    return exploded.select(
        "run_id",
        "menu",
        "date",
        F.try_element_at(levels, (F.col("_pos") + 1).cast("int")).alias("level"),
        F.col("_value").cast("double").alias("value"),
    )


FLATTEN_FORECAST_SQL = f"""
SELECT run_id, menu, date, {_LEVELS_SQL}[u.pos] AS level, CAST(u.value AS DOUBLE) AS value
FROM menu_forecasts, LATERAL (SELECT UNNEST(quantiles) AS value, generate_subscripts(quantiles, 1) AS pos) u
WHERE quantiles IS NOT NULL
"""


def future_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Saved rows on each run's 7 latest dates, every origin included."""
    return R.future_forecasts(_saved(spark, root))


_FUTURE_DATES = """
SELECT run_id, date, MIN(date) OVER (PARTITION BY run_id) AS start FROM (
  SELECT run_id, date, ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY date DESC) AS rk
  FROM (SELECT DISTINCT run_id, date FROM {src} WHERE date IS NOT NULL)) WHERE rk <= 7
"""

FUTURE_FORECASTS_SQL = f"""
SELECT {_COLS} FROM menu_forecasts f
WHERE EXISTS (SELECT 1 FROM ({_FUTURE_DATES.format(src='menu_forecasts')}) d WHERE d.run_id = f.run_id AND d.date = f.date)
"""


def horizon_slice(spark: SparkSession, root: str, slice_days: int = 30) -> DataFrame:
    """Future rows within ``slice_days`` of each run's first future date."""
    return R.horizon_slice(_saved(spark, root), slice_days)


HORIZON_SLICE_SQL = f"""
SELECT {_COLS} FROM menu_forecasts f
WHERE EXISTS (SELECT 1 FROM ({_FUTURE_DATES.format(src='menu_forecasts')}) d
              WHERE d.run_id = f.run_id AND d.date = f.date AND d.date <= d.start + 29)
"""


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Saved rows with an item, a date and a usable point forecast."""
    return R.drop_incomplete(_saved(spark, root))


DROP_INCOMPLETE_SQL = f"""
SELECT {_COLS} FROM menu_forecasts
WHERE menu IS NOT NULL AND date IS NOT NULL AND predicted_quantity IS NOT NULL AND NOT isnan(predicted_quantity)
"""


def item_bands(spark: SparkSession, root: str) -> DataFrame:
    """Per-item dated forecast and saved band, written partitioned by item.

    The rows are written under a fresh run folder partitioned by item, the
    layout a chart service reads one item at a time, and read back.
    """
    from spark_demand.sources.writers import read_item_bands, write_item_bands
    from spark_demand.workspace import run_folder

    bands = R.item_bands(_saved(spark, root))
    out = run_folder(spark, "item_bands")
    write_item_bands(bands, out)
    return read_item_bands(spark, out, bands.schema)


ITEM_BANDS_SQL = f"""
SELECT run_id, menu AS item, date, CAST(predicted_quantity AS DOUBLE) AS forecast,
       CAST(p10 AS DOUBLE) AS lower, CAST(p90 AS DOUBLE) AS upper
FROM ({_USABLE})
"""


def pivot_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Summed point forecast per run, date and item (the date pivot, long form).

    The wide form, dates ascending and one column per item in code-point
    order, is written as one CSV per run; the long form is returned.
    """
    from spark_demand.sources.writers import pivot_lines, write_pivot_csv
    from spark_demand.workspace import run_folder, written_once

    out = run_folder(spark, "date_pivot")
    long = written_once(R.pivot_by_date_long(_saved(spark, root)), f"{out}/long")
    write_pivot_csv(pivot_lines(long, "run_id", "date", "item", "quantity"), "run_id", f"{out}/pivot")
    return long


PIVOT_BY_DATE_SQL = f"""
SELECT run_id, date, menu AS item, SUM(CAST(predicted_quantity AS DOUBLE)) AS quantity
FROM ({_USABLE}) GROUP BY run_id, date, menu
"""


def pivot_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Summed point forecast per run, weekday and item, with zeros."""
    return R.pivot_by_weekday_long(_saved(spark, root))


_WEEK = """(VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'),
               (6, 'Saturday'), (7, 'Sunday')) w(n, name)"""

PIVOT_BY_WEEKDAY_SQL = f"""
WITH u AS ({_USABLE}),
     s AS (SELECT run_id, menu, isodow(date) AS n, SUM(CAST(predicted_quantity AS DOUBLE)) AS q FROM u GROUP BY ALL)
SELECT i.run_id, CAST(w.n AS INTEGER) AS weekday_no, w.name AS weekday, i.menu AS item, COALESCE(s.q, 0.0) AS quantity
FROM (SELECT DISTINCT run_id, menu FROM u) i CROSS JOIN {_WEEK}
LEFT JOIN s ON s.run_id = i.run_id AND s.menu = i.menu AND s.n = w.n
"""


def weekday_totals(spark: SparkSession, root: str) -> DataFrame:
    """Summed point forecast per run and weekday across items."""
    return R.weekday_totals(_saved(spark, root))


WEEKDAY_TOTALS_SQL = f"""
WITH u AS ({_USABLE}),
     s AS (SELECT run_id, isodow(date) AS n, SUM(CAST(predicted_quantity AS DOUBLE)) AS t FROM u GROUP BY ALL)
SELECT r.run_id, CAST(w.n AS INTEGER) AS weekday_no, w.name AS weekday, COALESCE(s.t, 0.0) AS total
FROM (SELECT DISTINCT run_id FROM u) r CROSS JOIN {_WEEK}
LEFT JOIN s ON s.run_id = r.run_id AND s.n = w.n
"""


def forecast_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean point forecast per run, date and item with a 95% interval."""
    return R.forecast_trend(_saved(spark, root))


FORECAST_TREND_SQL = f"""
SELECT run_id, date, menu AS item, COUNT(*) AS n, AVG(CAST(predicted_quantity AS DOUBLE)) AS mean,
       CASE WHEN COUNT(*) > 1 THEN AVG(CAST(predicted_quantity AS DOUBLE)) - 1.96 * STDDEV_SAMP(CAST(predicted_quantity AS DOUBLE)) / SQRT(COUNT(*)) END AS lower95,
       CASE WHEN COUNT(*) > 1 THEN AVG(CAST(predicted_quantity AS DOUBLE)) + 1.96 * STDDEV_SAMP(CAST(predicted_quantity AS DOUBLE)) / SQRT(COUNT(*)) END AS upper95
FROM ({_USABLE}) GROUP BY run_id, date, menu
"""


def _actuals(spark: SparkSession, root: str) -> DataFrame:
    sales = P.bind_sales(read_pos_sales(spark, root))
    return R.forecast_actuals(_saved(spark, root), P.daily_demand(sales), P.last_sale_day(sales))


def forecast_actuals(spark: SparkSession, root: str) -> DataFrame:
    """Saved rows whose date has passed, with the units actually sold."""
    return _actuals(spark, root).select("run_id", "menu_id", "menu", "date", "predicted_quantity", "actual")


_ACTUALS = f"""
SELECT f.*, COALESCE(d.quantity, 0) AS actual
FROM menu_forecasts f LEFT JOIN ({_DAILY}) d ON d.item = f.menu AND d.date = f.date
WHERE f.date <= (SELECT MAX(date) FROM ({_VALID}))
"""

FORECAST_ACTUALS_SQL = f"SELECT run_id, menu_id, menu, date, predicted_quantity, actual FROM ({_ACTUALS})"


def pinball_loss(spark: SparkSession, root: str) -> DataFrame:
    """Mean pinball loss per saved run and quantile level."""
    rows = _actuals(spark, root).where(F.col("quantiles").isNotNull())
    return M.pinball_by_level(rows, ["run_id"]).select("run_id", "level", "loss", "rows")


PINBALL_LOSS_SQL = f"""
SELECT run_id, {_LEVELS_SQL}[k] AS level,
       AVG(GREATEST({_LEVELS_SQL}[k] * (actual - CAST(quantiles[k] AS DOUBLE)),
                    ({_LEVELS_SQL}[k] - 1) * (actual - CAST(quantiles[k] AS DOUBLE)))) AS loss,
       COUNT(*) AS rows
FROM ({_ACTUALS}) a, range(1, 8) t(k)
WHERE quantiles IS NOT NULL
GROUP BY run_id, k
"""


def forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    """MAE, RMSE, SMAPE and MAPE of each run's median forecast."""
    rows = _actuals(spark, root).where(F.col("quantiles").isNotNull())
    return M.point_errors(rows, ["run_id"], F.col("actual"), pick_level("quantiles", 0.5))


_ERRORS_SELECT = """
AVG(ABS(actual - CAST(quantiles[4] AS DOUBLE))) AS mae,
SQRT(AVG((actual - CAST(quantiles[4] AS DOUBLE)) ^ 2)) AS rmse,
AVG(2 * ABS(actual - CAST(quantiles[4] AS DOUBLE)) / (ABS(actual) + ABS(CAST(quantiles[4] AS DOUBLE)) + 1e-8)) AS smape,
AVG(CASE WHEN actual <> 0 THEN ABS(actual - CAST(quantiles[4] AS DOUBLE)) / ABS(actual) END) AS mape,
COUNT(*) FILTER (WHERE actual = 0) AS zero_actuals,
COUNT(*) AS rows
"""

FORECAST_ERRORS_SQL = f"SELECT run_id, {_ERRORS_SELECT} FROM ({_ACTUALS}) WHERE quantiles IS NOT NULL GROUP BY run_id"


def forecast_errors_by_item(spark: SparkSession, root: str) -> DataFrame:
    """The same measures per saved run and item."""
    rows = _actuals(spark, root).where(F.col("quantiles").isNotNull()).withColumnRenamed("menu", "item")
    return M.point_errors(rows, ["run_id", "item"], F.col("actual"), pick_level("quantiles", 0.5))


FORECAST_ERRORS_BY_ITEM_SQL = (
    f"SELECT run_id, menu AS item, {_ERRORS_SELECT} FROM ({_ACTUALS}) WHERE quantiles IS NOT NULL GROUP BY run_id, menu"
)


def attach_item_id(spark: SparkSession, root: str) -> DataFrame:
    """Each run's item names with their saved id and the sales log's id."""
    sales = P.bind_sales(read_pos_sales(spark, root))
    dictionary = P.item_dictionary(P.distinct_items(sales))
    pairs = _saved(spark, root).groupBy("run_id", "menu").agg(F.min("menu_id").alias("saved_id"))
    joined = pairs.join(dictionary.withColumnRenamed("item", "menu"), "menu", "left")
    return joined.select(
        "run_id",
        "menu",
        "saved_id",
        "item_id",
        F.when(F.col("item_id").isNotNull(), F.col("item_id") == F.col("saved_id")).alias("agrees"),
    )


_DICT = f"SELECT item, CAST(ROW_NUMBER() OVER (ORDER BY item) - 1 AS INTEGER) AS item_id FROM (SELECT DISTINCT item FROM ({_VALID}))"

ATTACH_ITEM_ID_SQL = f"""
SELECT p.run_id, p.menu, p.saved_id, d.item_id, CASE WHEN d.item_id IS NOT NULL THEN d.item_id = p.saved_id END AS agrees
FROM (SELECT run_id, menu, MIN(menu_id) AS saved_id FROM menu_forecasts GROUP BY run_id, menu) p
LEFT JOIN ({_DICT}) d ON d.item = p.menu
"""


def attach_item_name(spark: SparkSession, root: str) -> DataFrame:
    """Each run's saved ids with their name, null when saved under several names."""
    grouped = _saved(spark, root).groupBy("run_id", "menu_id").agg(
        F.count_distinct("menu").alias("names"), F.min("menu").alias("_name")
    )
    return grouped.select(
        "run_id", "menu_id", F.when(F.col("names") == 1, F.col("_name")).alias("item"), "names"
    )


ATTACH_ITEM_NAME_SQL = """
SELECT run_id, menu_id, CASE WHEN COUNT(DISTINCT menu) = 1 THEN MIN(menu) END AS item, COUNT(DISTINCT menu) AS names
FROM menu_forecasts GROUP BY run_id, menu_id
"""


def encode_labels(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Encode saved item names with classes fitted on the sales log.

    ``strict=True`` fails on the first name the classes have not seen.
    """
    from spark_demand.operators.encoding import LabelEncoder

    sales = P.bind_sales(read_pos_sales(spark, root))
    encoder = LabelEncoder.fit(P.normalize_sales(sales), "item")
    names = _saved(spark, root).select("menu").distinct()
    coded = encoder.encode(names, "menu", "code", strict=strict)
    return coded.select("menu", "code", F.col("code").isNotNull().alias("seen"))


ENCODE_LABELS_SQL = f"""
SELECT m.menu, d.item_id AS code, d.item_id IS NOT NULL AS seen
FROM (SELECT DISTINCT menu FROM menu_forecasts) m LEFT JOIN ({_DICT}) d ON d.item = m.menu
"""


def band_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per saved run, how often the units sold fell inside its 10-90% band."""
    rows = _actuals(spark, root).where(F.col("quantiles").isNotNull() & (F.size("quantiles") == len(LEVELS)))
    return M.band_coverage(
        rows, ["run_id"], F.col("actual"), pick_level("quantiles", 0.1), pick_level("quantiles", 0.9)
    ).select("run_id", "rows", "inside", "below", "above", "coverage")


BAND_COVERAGE_SQL = f"""
SELECT run_id, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE actual >= CAST(quantiles[2] AS DOUBLE) AND actual <= CAST(quantiles[6] AS DOUBLE)) AS inside,
       COUNT(*) FILTER (WHERE actual < CAST(quantiles[2] AS DOUBLE)) AS below,
       COUNT(*) FILTER (WHERE actual > CAST(quantiles[6] AS DOUBLE)) AS above,
       COUNT(*) FILTER (WHERE actual >= CAST(quantiles[2] AS DOUBLE) AND actual <= CAST(quantiles[6] AS DOUBLE)) / COUNT(*) AS coverage
FROM ({_ACTUALS}) WHERE quantiles IS NOT NULL AND len(quantiles) = 7 GROUP BY run_id
"""


def forecast_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per saved run, how its scored items line up with the items of the sales log.

    ``run_items`` names the run scored, ``shared`` of them sold in the log,
    ``not_scored`` log items the run left out and ``unknown`` run items with
    no valid sale.  Names are compared exactly.  Both sides are reduced to
    distinct names before the one join on the name, and the log count is a
    scalar subquery, so no run is paired with every log item.
    """
    sales = P.bind_sales(read_pos_sales(spark, root))
    log_items = P.distinct_items(sales).withColumnRenamed("item", "menu")
    run_items = _saved(spark, root).where(F.col("menu").isNotNull()).select("run_id", "menu").distinct()
    matched = run_items.join(log_items.withColumn("_sold", F.lit(True)), "menu", "left")
    per_run = matched.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("run_items"),
        F.count("_sold").alias("shared"),
    )
    # A scalar subquery in the same plan: it reuses the join side's shuffle
    # of the distinct log items, so the log is scanned once.
    total = log_items.select(F.count(F.lit(1))).scalar()
    return per_run.select(
        "run_id",
        "run_items",
        total.alias("log_items"),
        "shared",
        (total - F.col("shared")).alias("not_scored"),
        (F.col("run_items") - F.col("shared")).alias("unknown"),
    )


FORECAST_COVERAGE_SQL = f"""
WITH l AS (SELECT DISTINCT item AS menu FROM ({_VALID})),
     r AS (SELECT DISTINCT run_id, menu FROM menu_forecasts WHERE menu IS NOT NULL),
     c AS (SELECT COUNT(*) AS log_items FROM l)
SELECT r.run_id, COUNT(*) AS run_items, c.log_items,
       COUNT(*) FILTER (WHERE r.menu IN (SELECT menu FROM l)) AS shared,
       c.log_items - COUNT(*) FILTER (WHERE r.menu IN (SELECT menu FROM l)) AS not_scored,
       COUNT(*) FILTER (WHERE r.menu NOT IN (SELECT menu FROM l)) AS unknown
FROM r, c GROUP BY r.run_id, c.log_items
"""
