"""Window, empirical-model and backtest queries over the sales log.

The ``*_SQL`` constants state the same results over a view ``pos_sales``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand import CONTEXT_DAYS, LEVELS, PREDICTION_DAYS
from spark_demand.operators import empirical as E
from spark_demand.operators import panel as P
from spark_demand.operators import windows as Wn
from spark_demand.sources.tables import read_pos_sales

_VALID = "SELECT sold_at AS ts, CAST(sold_at AS DATE) AS date, menu AS item FROM pos_sales WHERE sold_at IS NOT NULL AND menu IS NOT NULL"
_DAILY = f"SELECT item, date, COUNT(*) AS quantity FROM ({_VALID}) GROUP BY item, date"
_BOUNDS = f"SELECT MIN(date) AS first_date, MAX(date) AS last_date FROM ({_VALID})"
_SERIES = f"""
SELECT s.item, CAST(g.date AS DATE) AS date, COALESCE(d.quantity, 0) AS quantity
FROM (SELECT item, MIN(date) AS first_date FROM ({_VALID}) GROUP BY item) s, ({_BOUNDS}) b,
     generate_series(s.first_date, b.last_date, INTERVAL 1 DAY) g(date)
LEFT JOIN ({_DAILY}) d ON d.item = s.item AND d.date = CAST(g.date AS DATE)
"""


def _leads(h: int) -> str:
    return "[" + ", ".join(f"LEAD(quantity, {k}) OVER w" for k in range(1, h + 1)) + "]"


_WINDOWS = f"""
SELECT item, date AS origin_date,
       list(quantity) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS context,
       {_leads(7)} AS target
FROM ({_SERIES}) WINDOW w AS (PARTITION BY item ORDER BY date)
"""


def _interp(lst: str, p: float) -> str:
    pos = f"({p} * (len({lst}) - 1))"
    return (
        f"(CAST({lst}[CAST(floor({pos}) AS INTEGER) + 1] AS DOUBLE) + "
        f"(CAST({lst}[CAST(ceil({pos}) AS INTEGER) + 1] AS DOUBLE) - CAST({lst}[CAST(floor({pos}) AS INTEGER) + 1] AS DOUBLE))"
        f" * ({pos} - floor({pos})))"
    )


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return P.bind_sales(read_pos_sales(spark, root))


def _series(sales: DataFrame) -> DataFrame:
    return P.filled_series(sales, "zero")


def sliding_windows(spark: SparkSession, root: str) -> DataFrame:
    """Stride-1 training samples of 30 context and 7 target days per item."""
    sales = _sales(spark, root)
    windows = Wn.training_windows(_series(sales), CONTEXT_DAYS, PREDICTION_DAYS)
    return windows.select(
        "item",
        "origin_date",
        F.datediff("origin_date", P.first_sale_day(sales)).cast("int").alias("time_idx"),
        "context",
        "target",
    )


SLIDING_WINDOWS_SQL = f"""
SELECT item, origin_date, CAST(date_diff('day', (SELECT first_date FROM ({_BOUNDS})), origin_date) AS INTEGER) AS time_idx,
       context, target
FROM ({_WINDOWS}) WHERE len(context) = 30 AND target[7] IS NOT NULL
"""


def scoring_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every prediction sample per item, past origins included."""
    sales = _sales(spark, root)
    return Wn.scoring_windows(_series(sales), P.last_sale_day(sales))


SCORING_WINDOWS_SQL = f"""
SELECT item, origin_date, context, target, origin_date = (SELECT last_date FROM ({_BOUNDS})) AS is_latest
FROM ({_WINDOWS}) WHERE len(context) = 30
"""


def window_features(spark: SparkSession, root: str) -> DataFrame:
    """Model inputs of each prediction sample: item id, scaled days, counts."""
    sales = _sales(spark, root)
    first, last = P.first_sale_day(sales), P.last_sale_day(sales)
    windows = Wn.scoring_windows(_series(sales), last)
    mean, std = Wn.day_index_scaler(P.daily_demand(sales), first, last)
    dictionary = P.item_dictionary(P.distinct_items(sales))
    # Subquery values cannot appear inside an array lambda, so they become
    # columns first and the lambda reads the columns.
    inputs = windows.join(dictionary, "item", "left").withColumns(
        {"_t": F.datediff("origin_date", first), "_m": mean, "_s": std}
    )
    return inputs.select(
        "item",
        "origin_date",
        "item_id",
        Wn.standardized_days(F.col("_t"), F.col("_m"), F.col("_s"), CONTEXT_DAYS, PREDICTION_DAYS).alias(
            "time_features"
        ),
        F.col("context").alias("observed"),
    )


WINDOW_FEATURES_SQL = f"""
WITH b AS ({_BOUNDS}), s AS ({_SERIES}),
     st AS (SELECT AVG(date_diff('day', b.first_date, s.date)) AS m, STDDEV_POP(date_diff('day', b.first_date, s.date)) AS sd FROM s, b),
     d AS (SELECT item, CAST(ROW_NUMBER() OVER (ORDER BY item) - 1 AS INTEGER) AS item_id FROM (SELECT DISTINCT item FROM ({_VALID})))
SELECT w.item, w.origin_date, d.item_id,
       [CASE WHEN st.sd > 0 THEN (date_diff('day', b.first_date, w.origin_date) + k - st.m) / st.sd ELSE 0.0 END
        FOR k IN range(-29, 8)] AS time_features,
       w.context AS observed
FROM ({_WINDOWS}) w JOIN d USING (item), st, b
WHERE len(w.context) = 30
"""


def score_windows_empirical(spark: SparkSession, root: str) -> DataFrame:
    """Empirical-quantile forecasts of every prediction sample and step."""
    sales = _sales(spark, root)
    windows = Wn.scoring_windows(_series(sales), P.last_sale_day(sales))
    return E.score_empirical(windows, PREDICTION_DAYS)


SCORE_WINDOWS_EMPIRICAL_SQL = f"""
WITH w AS (SELECT item, origin_date, list_sort(context) AS s FROM ({_WINDOWS}) WHERE len(context) = 30)
SELECT item, origin_date, CAST(step AS INTEGER) AS step, CAST(origin_date + CAST(step AS INTEGER) AS DATE) AS date,
       [{", ".join(_interp("s", p) for p in LEVELS)}] AS quantiles
FROM w, range(1, 8) t(step)
"""


def empirical_week_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next 7 days per item with a 10-90% band from its last 30 days."""
    return E.empirical_week_forecast(_sales(spark, root))


EMPIRICAL_WEEK_FORECAST_SQL = f"""
WITH b AS ({_BOUNDS}), s AS ({_SERIES}),
     q AS (SELECT item, quantile_cont(quantity, 0.1) AS lo, quantile_cont(quantity, 0.5) AS md, quantile_cont(quantity, 0.9) AS hi
           FROM s, b WHERE s.date >= b.last_date - 29 GROUP BY item)
SELECT item, CAST(step AS INTEGER) AS step, CAST(b.last_date + CAST(step AS INTEGER) AS DATE) AS date,
       CAST(lo AS DOUBLE) AS lower, CAST(md AS DOUBLE) AS forecast, CAST(hi AS DOUBLE) AS upper
FROM q, b, range(1, 8) t(step)
"""


def item_demand_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Rank quantiles of each item's zero-filled daily demand at the model's levels."""
    return E.daily_quantiles(_sales(spark, root))


def backtest_empirical(spark: SparkSession, root: str) -> DataFrame:
    """Eight weekly origins of the empirical model scored by pinball loss."""
    return E.backtest(_sales(spark, root), weeks=8)


BACKTEST_EMPIRICAL_SQL = f"""
WITH b AS ({_BOUNDS}),
     w AS (SELECT item, origin_date, list_sort(context) AS s, target FROM ({_WINDOWS}), b
           WHERE len(context) = 30 AND origin_date IN (SELECT b.last_date - CAST(7 * k AS INTEGER) FROM range(1, 9) t(k))),
     p AS (SELECT origin_date, lv, {_interp("s", 0.5).replace("0.5", "lv")} AS pred, target FROM w,
           (SELECT UNNEST(CAST([{", ".join(str(x) for x in LEVELS)}] AS DOUBLE[])) AS lv) l),
     e AS (SELECT origin_date, lv, CAST(target[k] AS DOUBLE) - pred AS err FROM p, range(1, 8) t(k))
SELECT origin_date, lv AS level, AVG(GREATEST(lv * err, (lv - 1) * err)) AS loss,
       (SELECT COUNT(*) FROM w WHERE w.origin_date = e.origin_date) AS windows
FROM e GROUP BY origin_date, lv
"""
