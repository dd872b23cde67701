"""Simple methods and new items against SQL; forecasts that add up against the conditions of the least change."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from spark_demand.operators.coherent import base_forecasts, coherent_forecasts
from spark_demand.operators.panel import bind_sales, last_sale_day
from spark_demand.plans import outlook_jobs as OJ
from spark_demand.sources.commit_log import latest_version
from spark_demand.sources.tables import POS_SALES_SCHEMA, read_pos_sales
from tests.oracle import assert_matches, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_best_method_matches_sql(spark, data_dir, folder, scratch_dir):
    root = f"{data_dir}/{folder}"
    forecast = OJ.best_method_job(spark, root, scratch_dir)
    assert_matches(forecast, OJ.BEST_METHOD_JOB_SQL, root)
    # Every item is either forecast or listed as too new.
    too_new = {r["item"] for r in spark.read.parquet(f"{latest_version(spark, scratch_dir)}/too_new").collect()}
    known = {r["item"] for r in forecast.select("item").distinct().collect()}
    sold = duckdb_rows("SELECT DISTINCT menu FROM pos_sales WHERE menu IS NOT NULL AND sold_at IS NOT NULL", root)[1]
    assert not too_new & known and too_new | known == {name for (name,) in sold}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_new_items_match_sql(spark, data_dir, folder, scratch_dir):
    root = f"{data_dir}/{folder}"
    forecast = OJ.new_item_forecast_job(spark, root, scratch_dir)
    assert_matches(forecast, OJ.NEW_ITEM_FORECAST_JOB_SQL, root)
    version = latest_version(spark, scratch_dir)
    new = {r["item"] for r in spark.read.parquet(f"{version}/new_items").collect()}
    rest = {r["item"] for r in spark.read.parquet(f"{version}/without_forecast").collect()}
    known = {r["item"] for r in forecast.select("item").distinct().collect()}
    assert not rest & known and rest | known == new


def check_least_change(got: pd.DataFrame):
    """All sums hold, and no small change of a cell would bring the forecasts closer to their bases."""
    assert (got.forecast >= 0).all()
    pull = (got.forecast - got.base) / got.units
    keyed = {(i, b): k for k, (i, b) in enumerate(zip(got["item"].where(got["item"].notna(), None), got.branch.where(got.branch.notna(), None)))}
    cells = got[got["item"].notna() & got.branch.notna()]
    for keys, level in ((cells["item"], lambda i: (i, None)), (cells.branch, lambda b: (None, b)), (cells.units * 0, lambda _: (None, None))):
        for name, total in cells.forecast.groupby(keys).sum().items():
            assert got.forecast[keyed[level(name)]] == pytest.approx(total)
    for k, cell in cells.iterrows():
        slope = pull[k] + pull[keyed[cell["item"], None]] + pull[keyed[None, cell.branch]] + pull[keyed[None, None]]
        assert slope == pytest.approx(0, abs=1e-6) if cell.forecast > 0 else slope > -1e-6


@pytest.mark.parametrize("seed", range(3))
def test_least_change_of_random_series(spark, seed, scratch_dir):
    # Made-up series whose bases are far from adding up, so that some forecasts reach 0.
    draw = random.Random(seed)
    cells = {(f"i{i}", f"b{b}"): draw.randint(1, 60) for i in range(9) for b in range(6) if draw.random() < 0.6}
    rows = [(i, b, n, float(draw.choice([0, 0, 1, 5]))) for (i, b), n in cells.items()]
    for place in (0, 1):
        for name in {key[place] for key in cells}:
            units = sum(n for key, n in cells.items() if key[place] == name)
            rows.append((*((name, None) if place == 0 else (None, name)), units, float(draw.randint(0, 6))))
    rows.append((None, None, sum(cells.values()), 3.0))
    series = spark.createDataFrame(rows, "item string, branch string, units bigint, base double")
    got = coherent_forecasts(series, f"{scratch_dir}/work").toPandas()
    assert len(got) == len(rows) and (got.forecast[got["item"].notna() & got.branch.notna()] == 0).any()
    check_least_change(got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecasts_of_the_samples_add_up(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = OJ.coherent_forecast_job(spark, root).toPandas()
    check_least_change(got)
    log = read_pos_sales(spark, root).select("menu", "branch", "sold_at").toPandas().dropna()
    day = pd.to_datetime(log.sold_at).dt.normalize()
    log = log.assign(day=day)[day > day.max() - dt.timedelta(days=30)]
    cells = got[got["item"].notna() & got.branch.notna()]
    assert len(cells) == len(log.groupby(["menu", "branch"]))
    counts = log.groupby("branch").day.value_counts()
    for _, row in got[got["item"].isna() & got.branch.notna()].iterrows():
        sold = counts[row.branch].to_list()
        assert (row.units, row.base) == (sum(sold), np.median(sold + [0] * (30 - len(sold))))


def test_empty_log_has_no_forecasts(spark, scratch_dir):
    raw = spark.createDataFrame([], POS_SALES_SCHEMA)
    raw.write.parquet(f"{scratch_dir}/pos_sales.parquet")
    assert OJ.best_method_job(spark, scratch_dir).count() == 0
    assert OJ.new_item_forecast_job(spark, scratch_dir).count() == 0
    assert coherent_forecasts(base_forecasts(raw, last_sale_day(bind_sales(raw))), f"{scratch_dir}/work").count() == 0
