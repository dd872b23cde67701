"""Bands by step, the log by day, chain-wide demand, and jobs around a saved model."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spark_demand.operators import panel as P
from spark_demand.plans import band_jobs as BJ
from spark_demand.plans import ingest_jobs as IJ
from spark_demand.plans import model_jobs as MJ
from spark_demand.plans import planning_jobs as PJ
from spark_demand.plans import sales_jobs as SJ
from spark_demand.sources import model_store as S
from spark_demand.sources.commit_log import latest_version
from spark_demand.sources.tables import read_pos_sales
from spark_demand.workspace import run_folder
from tests.oracle import assert_matches

CASES = [
    (BJ.band_coverage_by_step, BJ.BAND_COVERAGE_BY_STEP_SQL),
    (BJ.calibrate_bands_job, BJ.CALIBRATE_BANDS_JOB_SQL),
    (SJ.sales_by_day_job, SJ.SALES_BY_DAY_JOB_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_dir, query, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_matches(query(spark, root), sql, root)


def test_late_lines_join_their_day_and_leave_others_alone(spark, data_dir, scratch_dir):
    raw = read_pos_sales(spark, f"{data_dir}/sf0.001")
    SJ.load_sales_by_day(spark, raw.where(F.col("recorded_at") < F.lit(dt.datetime(2025, 6, 1, 12))), scratch_dir)
    before = set(SJ.sales_by_day(spark, scratch_dir).inputFiles())
    copy = SJ.load_sales_by_day(spark, raw, scratch_dir)
    assert before < set(copy.inputFiles())
    expected = raw.withColumn("sale_date", F.to_date("sold_at"))
    assert copy.exceptAll(expected).count() == expected.exceptAll(copy).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_chain_demand_counts_each_sale_once(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    log = {(r.sale_id, r.sold_at, r.menu) for r in read_pos_sales(spark, root).collect() if r.sold_at and r.menu is not None}
    sales = [(menu, at.date(), 0) for _, at, menu in log]
    sales += [(r["item"], r.ts.date(), 1) for r in IJ.workbook_ingest_job(spark, root).collect()]
    spellings = defaultdict(Counter)
    same = lambda name: unicodedata.normalize("NFC", name).strip().lower()
    for name, _, _ in sales:
        spellings[same(name)][name] += 1
    best = {key: min(names, key=lambda n: (-names[n], n)) for key, names in spellings.items()}
    total, sheets = Counter(), Counter()
    for name, day, sheet in sales:
        total[best[same(name)], day] += 1
        sheets[best[same(name)], day] += sheet
    rows = SJ.chain_demand_job(spark, root).collect()
    assert {(r["item"], r.date): (r.quantity, r.from_workbooks) for r in rows} == {k: (n, sheets[k]) for k, n in total.items()}
    assert len(rows) == len(total)


@pytest.fixture(scope="module")
def saved_model(spark, data_dir):
    work = run_folder(spark, "test_model")
    return MJ.train(spark, read_pos_sales(spark, f"{data_dir}/sf0.001"), f"{work}/model", work, holdout_days=60).model_path


def test_branches_add_up_to_the_chain(spark, data_dir, saved_model, monkeypatch):
    monkeypatch.setattr(MJ, "train", None)
    root = f"{data_dir}/sf0.001"
    rows = PJ.branch_forecast_job(spark, root, saved_model).collect()
    parts = defaultdict(list)
    for r in rows:
        parts[r["item"], r.step].append(r)
    for group in parts.values():
        assert abs(sum(r.share for r in group) - 1) < 1e-9
        assert len({r.chain_forecast for r in group}) == 1
        assert abs(sum(r.forecast for r in group) - group[0].chain_forecast) < 1e-6
    chain = {(r["item"], r.step): r.forecast for r in MJ.forecast_job(spark, root, saved_model).collect()}
    assert parts and all(chain[key] == group[0].chain_forecast for key, group in parts.items())


def test_year_forecast_extends_the_saved_model(spark, data_dir, saved_model, scratch_dir, monkeypatch):
    monkeypatch.setattr(MJ, "train", None)
    root = f"{data_dir}/sf0.001"
    first = PJ.year_forecast_job(spark, root, saved_model, scratch_dir)
    folder = latest_version(spark, scratch_dir)
    again = PJ.year_forecast_job(spark, root, saved_model, scratch_dir)
    assert latest_version(spark, scratch_dir) != folder
    assert first.exceptAll(again).count() == again.exceptAll(first).count() == 0
    own = {(r["item"], r.step): r.quantiles for r in MJ.forecast_job(spark, root, saved_model, days=30).collect()}
    last = P.sale_day_bounds(P.bind_sales(read_pos_sales(spark, root)))[1]
    rows = {(r["item"], r.step): r for r in first.collect()}
    assert len(rows) == first.count() == 365 * len({item for item, _ in own})
    for (item, step), r in rows.items():
        assert r.date == last + dt.timedelta(days=step)
        assert r.quantiles == (own[item, step] if step <= 30 else rows[item, step - 7].quantiles)
    written = spark.read.option("header", True).csv(f"{folder}/outputs/slice_365")
    assert written.count() == len(rows)


def test_refresh_keeps_the_better_model(spark, data_dir, saved_model):
    raw = read_pos_sales(spark, f"{data_dir}/sf0.001")
    before = latest_version(spark, saved_model)
    rows = PJ.refresh_model(spark, raw, saved_model, run_folder(spark, "refresh")).collect()
    better = sum(r.new_loss for r in rows) < sum(r.saved_loss for r in rows)
    assert len(rows) == 7 and {r.promoted for r in rows} == {better}
    assert (latest_version(spark, saved_model) != before) == better
    # A model that forecasts far too much is always replaced.
    saved = S.load_model(spark, saved_model)
    saved.model.weights[..., 0] = 50.0
    poor = run_folder(spark, "poor_model")
    S.save_model(spark, poor, saved.model, saved.dictionary, saved.scaler, saved.settings)
    rows = PJ.refresh_model(spark, raw, poor, run_folder(spark, "refresh")).collect()
    assert {r.promoted for r in rows} == {True}
    assert S.load_model(spark, poor).model.weights[..., 0].max() < 50


def test_later_sales_do_not_change_the_chosen_history(spark, data_dir, scratch_dir):
    raw = read_pos_sales(spark, f"{data_dir}/sf0.001")
    rows = PJ.tune_model(spark, raw, f"{scratch_dir}/model", f"{scratch_dir}/work", contexts=(14, 30)).collect()
    chosen = [r.context_days for r in rows if r.chosen]
    assert chosen == [min(rows, key=lambda r: (r.valid_loss, r.context_days)).context_days]
    assert rows[0].windows == rows[1].windows > 0
    saved = S.load_model(spark, f"{scratch_dir}/model")
    assert [saved.model.context_days] == chosen and saved.settings["cutoff"] == "2025-05-01"

    # Every sale of the last 30 days counts twice.
    late = raw.where(F.col("sold_at") >= F.lit(dt.datetime(2025, 6, 1)))
    again = PJ.tune_model(spark, raw.union(late), f"{scratch_dir}/later", f"{scratch_dir}/again", contexts=(14, 30)).collect()
    assert [(r.valid_loss, r.chosen) for r in again] == [(r.valid_loss, r.chosen) for r in rows]
    assert all(a.test_loss != b.test_loss for a, b in zip(rows, again))
