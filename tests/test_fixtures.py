"""Small hand-made cases with known answers.

The sales rows below are made up for the test: two items over four days,
with a gap, an exact duplicate, a day boundary and rows missing a time or an
item.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_demand.functions.quantiles import mean_of_levels, pick_level
from spark_demand.operators import metrics as M
from spark_demand.operators import panel as P
from spark_demand.operators import reports as R
from spark_demand.operators import windows as Wn

D = dt.date
ROWS = [
    ("2024-03-01 09:00:00", "tea"),
    ("2024-03-01 12:30:00", "tea"),
    ("2024-03-01 23:59:59", "bun"),
    ("2024-03-02 00:00:00", "bun"),
    ("2024-03-04 10:00:00", "tea"),
    ("2024-03-04 11:00:00", "bun"),
    ("2024-03-04 11:00:00", "bun"),
    ("2024-03-04 12:00:00", None),
    (None, "tea"),
]


@pytest.fixture()
def sales(spark):
    schema = T.StructType([T.StructField("ts", T.StringType()), T.StructField("item", T.StringType())])
    raw = spark.createDataFrame(ROWS, schema)
    return raw.select(F.to_timestamp_ntz("ts").alias("ts"), "item")


def _series(df):
    out = {}
    for r in df.orderBy("item", "date").collect():
        out.setdefault(r["item"], []).append(r["quantity"])
    return out


def test_daily_counts(sales):
    got = {(r.item, r.date): r.quantity for r in P.daily_demand(sales).collect()}
    assert got == {
        ("bun", D(2024, 3, 1)): 1,
        ("bun", D(2024, 3, 2)): 1,
        ("bun", D(2024, 3, 4)): 2,
        ("tea", D(2024, 3, 1)): 2,
        ("tea", D(2024, 3, 4)): 1,
    }


def test_gap_filling(sales):
    daily = P.daily_demand(sales)
    last = P.last_sale_day(sales)
    assert _series(P.fill_gaps(daily, last, "zero")) == {"bun": [1, 1, 0, 2], "tea": [2, 0, 0, 1]}
    assert _series(P.fill_gaps(daily, last, "ffill")) == {"bun": [1, 1, 1, 2], "tea": [2, 2, 2, 1]}


def test_windows_of_two_days_and_one(sales):
    series = P.filled_series(sales, "zero")
    got = {
        (r.item, r.origin_date): (list(r.context), list(r.target))
        for r in Wn.training_windows(series, 2, 1).collect()
    }
    assert got == {
        ("bun", D(2024, 3, 2)): ([1, 1], [0]),
        ("bun", D(2024, 3, 3)): ([1, 0], [2]),
        ("tea", D(2024, 3, 2)): ([2, 0], [0]),
        ("tea", D(2024, 3, 3)): ([0, 0], [1]),
    }


def test_ids_and_future_grid(sales):
    dictionary = P.item_dictionary(P.distinct_items(sales))
    assert {r.item: r.item_id for r in dictionary.collect()} == {"bun": 0, "tea": 1}
    grid = P.future_grid(sales, dictionary, 2).collect()
    assert sorted((r.item, r.date, r.time_idx) for r in grid) == [
        ("bun", D(2024, 3, 5), 4),
        ("bun", D(2024, 3, 6), 5),
        ("tea", D(2024, 3, 5), 4),
        ("tea", D(2024, 3, 6), 5),
    ]
    with pytest.raises(ValueError):
        P.future_grid(sales, dictionary, 0)


def test_weekday_pivot_and_totals(spark, sales):
    daily = P.daily_demand(sales)
    saved = daily.select(
        F.lit(1).cast("long").alias("run_id"),
        F.col("item").alias("menu"),
        "date",
        F.col("quantity").cast("float").alias("predicted_quantity"),
    )
    pivot = {(r.weekday, r.item): r.quantity for r in R.pivot_by_weekday_long(saved).collect()}
    totals = {r.weekday: r.total for r in R.weekday_totals(saved).collect()}
    assert (pivot[("Monday", "bun")], pivot[("Monday", "tea")], totals["Monday"]) == (2, 1, 3)
    assert (pivot[("Friday", "bun")], pivot[("Friday", "tea")], totals["Friday"]) == (1, 2, 3)
    assert (pivot[("Saturday", "bun")], pivot[("Saturday", "tea")], totals["Saturday"]) == (1, 0, 1)
    assert totals["Sunday"] == 0 and pivot[("Sunday", "tea")] == 0
    assert len(totals) == 7


def test_quantile_axis_is_not_the_step_axis(spark):
    df = spark.createDataFrame([([[1.0, 2.0, 6.0], [3.0, 4.0, 8.0]],)], "p array<array<double>>")
    steps = df.select(F.posexplode("p").alias("step", "q"))
    levels = (0.1, 0.5, 0.9)
    got = steps.select(
        pick_level("q", 0.5, levels).alias("median"),
        mean_of_levels("q").alias("mean"),
        pick_level("q", 0.1, levels).alias("lo"),
        pick_level("q", 0.9, levels).alias("hi"),
    ).collect()
    assert [(r.median, r.mean, r.lo, r.hi) for r in got] == [(2, 3, 1, 6), (4, 5, 3, 8)]


def test_metrics(spark):
    df = spark.createDataFrame([(3.0, 1.0), (0.0, 1.0), (4.0, 4.0)], "y double, p double")
    r = M.point_errors(df, [], F.col("y"), F.col("p")).first()
    assert r.mae == pytest.approx(1.0)
    assert r.rmse == pytest.approx(1.290994, abs=1e-6)
    assert r.smape == pytest.approx(1.0)
    assert r.mape == pytest.approx(1 / 3)
    assert r.zero_actuals == 1 and r.rows == 3
    q = df.select("y", F.array(F.col("p"), F.col("p")).alias("quantiles"))
    losses = {r.level: r.loss for r in M.pinball_by_level(q, [], "y", "quantiles", (0.1, 0.9)).collect()}
    assert losses[0.1] == pytest.approx(0.366667, abs=1e-6)
    assert losses[0.9] == pytest.approx(0.633333, abs=1e-6)


def test_missing_item_id_fails_the_job(spark):
    future = spark.createDataFrame([("tea", None)], "item string, item_id int")
    with pytest.raises(Exception, match="no item id"):
        P.require_item_ids(future).collect()


def test_other_session_time_zone_keeps_days(spark, sales):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        got = {(r.item, r.date) for r in P.daily_demand(sales).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ("bun", D(2024, 3, 1)) in got and ("bun", D(2024, 3, 2)) in got


def test_mean_over_steps_is_labelled_by_level(spark):
    rows = [("tea", D(2024, 3, 1), 1, [1.0, 2.0, 6.0]), ("tea", D(2024, 3, 1), 2, [3.0, 4.0, 8.0])]
    df = spark.createDataFrame(rows, "item string, origin_date date, step int, quantiles array<double>")
    got = R.mean_over_steps(df, levels=3).first()
    assert list(got.level_means) == [2.0, 3.0, 7.0]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_item_ids_are_dense_in_name_order(spark, reuse):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        names = spark.range(300_000).select(F.sha2(F.col("id").cast("string"), 256).alias("item"))
        ids = [r.item_id for r in P.item_dictionary(names, partitions=7).orderBy("item").collect()]
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert ids == list(range(300_000))
