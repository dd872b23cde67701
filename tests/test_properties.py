"""Property and plan checks over generated inputs.

The sales logs here are generated for the test: random items, days and
missing values.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spark_demand.operators import panel as P
from spark_demand.operators import reports as R
from spark_demand.operators import windows as Wn
from spark_demand.plans import panel_queries as PQ
from spark_demand.plans import window_queries as WQ

ITEMS = ["tea", "Tea", "bun", "국수", "nan", " tea"]
logs = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(min_value=0, max_value=60)),
        st.one_of(st.none(), st.sampled_from(ITEMS)),
        st.integers(min_value=0, max_value=86399),
    ),
    min_size=1,
    max_size=60,
)


def _sales(spark, rows):
    base = dt.datetime(2024, 2, 20)
    data = [
        (None if d is None else base + dt.timedelta(days=d, seconds=s), item) for d, item, s in rows
    ]
    return spark.createDataFrame(data, "ts timestamp_ntz, item string")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=logs)
def test_counts_and_windows_laws(spark, rows):
    sales = _sales(spark, rows)
    valid = sum(1 for d, item, _ in rows if d is not None and item is not None)
    total = P.daily_demand(sales).agg(F.sum("quantity")).first()[0] or 0
    assert total == valid
    if valid == 0:
        return
    series = P.filled_series(sales, "zero")
    lengths = {r.item: r["count"] for r in series.groupBy("item").count().collect()}
    windows = {r.item: r["count"] for r in Wn.training_windows(series, 5, 2).groupBy("item").count().collect()}
    for item, n in lengths.items():
        assert windows.get(item, 0) == max(0, n - 5 - 2 + 1)
    assert series.agg(F.sum("quantity")).first()[0] == valid


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=logs)
def test_weekday_pivot_keeps_totals(spark, rows):
    sales = _sales(spark, rows)
    daily = P.daily_demand(sales)
    saved = daily.select(
        F.lit(1).cast("long").alias("run_id"),
        F.col("item").alias("menu"),
        "date",
        F.col("quantity").cast("float").alias("predicted_quantity"),
    )
    by_item = R.pivot_by_weekday_long(saved).groupBy("weekday_no").agg(F.sum("quantity").alias("s"))
    totals = R.weekday_totals(saved).join(by_item, "weekday_no", "left")
    for r in totals.collect():
        assert abs((r.s or 0.0) - r.total) < 1e-9


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=logs)
def test_day_index_moments_match_the_expanded_series(spark, rows):
    sales = _sales(spark, rows)
    if not any(d is not None and item is not None for d, item, _ in rows):
        return
    first, last = P.first_sale_day(sales), P.last_sale_day(sales)
    mean, std = Wn.day_index_moments(P.daily_demand(sales), first, last)
    t = P.filled_series(sales, "zero").select(F.datediff("date", first).cast("double").alias("t"))
    brute = t.agg(F.avg("t").alias("m"), F.stddev_pop("t").alias("s")).first()
    assert abs(mean - brute.m) < 1e-9
    assert abs(std - brute.s) < 1e-9


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_relational_queries_stay_in_the_jvm(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for query in (PQ.daily_demand, PQ.fill_gaps_zero, PQ.extend_panel, WQ.scoring_windows, WQ.empirical_week_forecast):
        plan = _plan(query(spark, root))
        for python_node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonUDF"):
            assert python_node not in plan, (query.__name__, python_node)


def test_series_windows_are_partitioned_by_item(spark, data_dir):
    plan = _plan(WQ.scoring_windows(spark, f"{data_dir}/sf0.001"))
    assert "hashpartitioning(item" in plan
    window_inputs = plan.split("Window")[0]
    assert "SinglePartition" not in window_inputs


def test_forecast_coverage_scans_the_log_once(spark, data_dir):
    from spark_demand.plans import forecast_queries as FQ

    df = FQ.forecast_coverage(spark, f"{data_dir}/sf0.001")
    df.collect()
    plan = _plan(df)
    assert "ReusedExchange" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
