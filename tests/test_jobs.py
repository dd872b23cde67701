"""Incremental jobs, streaming and the fitted model."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from spark_demand import LEVELS
from spark_demand.operators import model as Mdl
from spark_demand.operators import panel as P
from spark_demand.operators import windows as Wn
from spark_demand.plans import ingest_jobs as IJ
from spark_demand.plans import model_jobs as MJ
from spark_demand.plans import report_jobs as RJ
from spark_demand.sources.tables import read_pos_sales
from spark_demand.streaming import daily_demand_stream as DS
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_equals_whole_table_count(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_matches(IJ.daily_demand_upsert(spark, root), IJ.DAILY_DEMAND_UPSERT_SQL, root)


def test_upsert_rerun_and_new_batches(spark, data_dir, scratch_dir):
    raw = read_pos_sales(spark, f"{data_dir}/sf0.01")
    early = raw.where(F.to_date("recorded_at") < F.lit(dt.date(2024, 6, 1)))
    IJ.merge_daily_batches(spark, early, scratch_dir)
    IJ.merge_daily_batches(spark, early, scratch_dir)
    full = IJ.merge_daily_batches(spark, raw, scratch_dir, close_last_day=True)
    expected = P.daily_demand(P.bind_sales(raw))
    diff = full.select("item", "date", "quantity").exceptAll(expected)
    assert diff.count() == 0
    assert full.count() == expected.count()


def test_upsert_after_a_stop_within_a_day(spark, data_dir, scratch_dir):
    raw = read_pos_sales(spark, f"{data_dir}/sf0.01")
    IJ.merge_daily_batches(spark, raw.where(F.col("recorded_at") < F.lit(dt.datetime(2024, 6, 1, 16))), scratch_dir)
    full = IJ.merge_daily_batches(spark, raw, scratch_dir, close_last_day=True)
    assert full.select("item", "date", "quantity").exceptAll(P.daily_demand(P.bind_sales(raw))).count() == 0
    valid = raw.where("sold_at is not null and menu is not null").count()
    assert full.agg(F.sum("quantity")).first()[0] == valid


def test_stream_reads_a_table_of_part_files(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    read_pos_sales(spark, root).repartition(3).write.parquet(f"{scratch_dir}/pos_sales.parquet")
    parts = DS.streaming_daily_demand(spark, scratch_dir)
    whole = DS.streaming_daily_demand(spark, root)
    assert parts.count() > 0
    assert parts.exceptAll(whole).count() == whole.exceptAll(parts).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streaming_counts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_matches(DS.streaming_daily_demand(spark, root), DS.STREAMING_DAILY_DEMAND_SQL, root)


def test_streaming_restart_counts_once(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.01"
    q, stream = DS.start_stream(spark, root, scratch_dir, file_pattern="pos_sales.parquet")
    q.awaitTermination()
    q, stream = DS.start_stream(spark, root, scratch_dir, file_pattern="pos_sales.parquet")
    q.awaitTermination()
    once = stream.totals(spark).agg(F.sum("quantity"), F.sum("late")).first()
    valid = read_pos_sales(spark, root).where(F.col("sold_at").isNotNull() & F.col("menu").isNotNull()).count()
    assert once[0] + once[1] == valid
    final = stream.final_counts(spark)
    assert final.count() > 0
    assert final.groupBy("item", "date").count().where("count > 1").count() == 0


def test_weekday_report_job_matches_sql(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    assert_matches(RJ.weekday_report_job(spark, root), RJ.WEEKDAY_REPORT_JOB_SQL, root)


def test_horizon_reports_job_matches_sql(spark, data_dir):
    root = f"{data_dir}/odd"
    assert_matches(RJ.horizon_reports_job(spark, root), RJ.HORIZON_REPORTS_JOB_SQL, root)


def _weekly_windows(spark, items=12, days=200, seed=7):
    """Made-up series with a weekly pattern and noise, cut into training windows."""
    rng = np.random.default_rng(seed)
    rows = []
    start = dt.date(2024, 1, 1)
    for i in range(items):
        level = 2 + i
        for d in range(days):
            day = start + dt.timedelta(days=d)
            boost = 3.0 if day.weekday() >= 5 else 1.0
            rows.append((f"item{i:02d}", day, int(rng.poisson(level * boost))))
    series = spark.createDataFrame(rows, "item string, date date, quantity long")
    return series


def test_fit_beats_empirical_on_weekly_pattern(spark):
    series = _weekly_windows(spark)
    train = Wn.training_windows(series.where(F.col("date") < F.lit(dt.date(2024, 6, 1))), 30, 7)
    hold = Wn.training_windows(series.where(F.col("date") >= F.lit(dt.date(2024, 5, 1))), 30, 7)
    fitted = Mdl.fit_forecaster(train, LEVELS, 30, 7, iterations=8)
    losses, n = Mdl.candidate_losses(hold, [Mdl.QuantileForecaster.baseline(LEVELS, 30, 7), fitted])
    assert losses[1].sum() < 0.9 * losses[0].sum()
    again = Mdl.fit_forecaster(train, LEVELS, 30, 7, iterations=8)
    assert np.array_equal(again.weights, fitted.weights)


def test_distributed_gradient_matches_numpy(spark):
    series = _weekly_windows(spark, items=3, days=80)
    windows = Wn.training_windows(series, 30, 7).repartition(5)
    w = Mdl.QuantileForecaster.baseline(LEVELS, 30, 7).weights
    got, n = Mdl.candidate_losses(windows, [Mdl.QuantileForecaster(w, LEVELS, 30, 7)])
    rows = windows.collect()
    ctx = np.array([r.context for r in rows], dtype=float)
    tgt = np.array([r.target for r in rows], dtype=float)
    pred = Mdl.predict_scaled(ctx, w, LEVELS)
    q = np.asarray(LEVELS)
    e = tgt[:, :, None] - pred
    expected = np.maximum(q * e, (q - 1) * e).sum(axis=0)
    assert n == len(rows)
    assert np.allclose(got[0], expected, atol=1e-6)


def test_scores_are_sorted_and_non_negative(spark):
    series = _weekly_windows(spark, items=4, days=90)
    windows = Wn.scoring_windows(series, F.lit(dt.date(2024, 3, 30)), 30, 7)
    model = Mdl.QuantileForecaster.baseline(LEVELS, 30, 30)
    model.weights[..., 0] = -5.0
    for r in Mdl.score(windows.select("item", "origin_date", "context"), model, 7).collect():
        assert all(a <= b for a, b in zip(r.quantiles, r.quantiles[1:]))
        assert min(r.quantiles) >= 0


def test_train_save_load_round_trip(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    evaluation = MJ.train_job(spark, root).collect()
    assert len(evaluation) == len(LEVELS)
    mean_model = sum(r.model_loss for r in evaluation) / len(evaluation)
    mean_base = sum(r.baseline_loss for r in evaluation) / len(evaluation)
    assert mean_model <= mean_base
    pairs = MJ.load_model(spark, root)
    assert pairs.where(F.abs(F.col("before") - F.col("after")) > 0).count() == 0
    assert pairs.count() > 0
    settings = {r.name: r.value for r in MJ.save_model(spark, root).collect()}
    assert settings["context_days"] == "30" and settings["horizon_days"] == "30"
    assert settings["fill"] == "zero" and settings["levels"] == "0.02,0.1,0.25,0.5,0.75,0.9,0.98"
    raw = read_pos_sales(spark, root)
    first, _ = P.sale_day_bounds(P.bind_sales(raw))
    assert settings["day_origin"] == first.isoformat()
    dropped = raw.where(F.col("sold_at").isNull() | F.col("menu").isNull()).count()
    assert settings["dropped_rows"] == str(dropped)


def test_forecast_job_rows(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    sales = P.bind_sales(read_pos_sales(spark, root))
    first, last = P.sale_day_bounds(sales)
    rows = MJ.forecast_job(spark, root).collect()
    cover = {r.item for r in P.daily_demand(sales).groupBy("item").agg(F.min("date").alias("f")).collect()
             if r.f <= last - dt.timedelta(days=29)}
    assert {r.item for r in rows} == cover
    assert len(rows) == 7 * len(cover)
    for r in rows:
        assert r.origin_date == last and r.date == last + dt.timedelta(days=r.step)
        assert r.time_idx == (r.date - first).days
        assert r.forecast == r.quantiles[3] and r.lower == r.quantiles[1] and r.upper == r.quantiles[5]


def test_forecast_with_a_saved_model_fits_nothing(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    model = MJ._train_here(spark, root, "saved_model")[0].model_path
    monkeypatch.setattr(MJ, "train", None)
    once, again = (MJ.forecast_job(spark, root, model, days=30) for _ in range(2))
    assert once.agg(F.max("step")).first()[0] == 30
    assert once.exceptAll(again).count() == again.exceptAll(once).count() == 0


def test_upsert_one_day_at_a_time_matches_bulk(spark, data_dir, scratch_dir):
    raw = read_pos_sales(spark, f"{data_dir}/sf0.001").where(F.to_date("recorded_at") < F.lit(dt.date(2024, 1, 8)))
    for _ in range(10):
        table = IJ.merge_daily_batches(spark, raw, scratch_dir, max_batches=1, close_last_day=True)
    expected = P.daily_demand(P.bind_sales(raw))
    assert table.select("item", "date", "quantity").exceptAll(expected).count() == 0
    assert table.count() == expected.count()


def test_upsert_reads_and_writes_only_new_days(spark, data_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(IJ, "FOLD_EVERY", 3)
    folder = f"{scratch_dir}/log"
    raw = read_pos_sales(spark, f"{data_dir}/sf0.001").where(F.to_date("recorded_at") < F.lit(dt.date(2024, 1, 8)))
    raw.write.parquet(folder)
    merged = 0
    for day in range(2, 9):
        log = spark.read.parquet(folder)
        if day > 2:
            # Lines of merged days are not read again, so changing them changes nothing.
            log = log.withColumn("menu", F.when(F.to_date("recorded_at") < F.lit(dt.date(2024, 1, day - 1)), "changed").otherwise(F.col("menu")))
        log = log.where(F.to_date("recorded_at") < F.lit(dt.date(2024, 1, day)))
        table = IJ.merge_daily_batches(spark, log, f"{scratch_dir}/state", close_last_day=True)
        merged += 1
        assert len({f.rsplit("/", 2)[1] for f in table.inputFiles()}) <= 3
    expected = P.daily_demand(P.bind_sales(raw))
    assert merged == 7 and expected.count() > 0
    got = table.select("item", "date", "quantity")
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0


def test_series_arrays_give_the_same_pass_as_windows(spark):
    series = _weekly_windows(spark, items=5, days=120)
    windows = Wn.training_windows(series, 30, 30)
    arrays = Mdl.series_arrays(series).repartition(3)
    model = [Mdl.QuantileForecaster.baseline(LEVELS, 30, 30)]
    by_windows, n1 = Mdl.candidate_losses(windows, model)
    by_arrays, n2 = Mdl.candidate_losses(arrays, model)
    assert n1 == n2 == windows.count()
    assert np.allclose(by_windows, by_arrays)
    latest, n3 = Mdl.candidate_losses(arrays, model, part=slice(-1, None))
    assert n3 == 5


def test_saving_again_replaces_the_model_for_readers(spark, scratch_dir):
    from spark_demand.sources import model_store as S

    dictionary = spark.createDataFrame([("tea", 0)], "item string, item_id int")
    first = Mdl.QuantileForecaster.baseline(LEVELS, 30, 7)
    second = Mdl.QuantileForecaster.baseline(LEVELS, 30, 7)
    second.weights[..., 0] = 0.5
    settings = {"context_days": 30, "horizon_days": 7, "levels": ",".join(str(x) for x in LEVELS)}
    S.save_model(spark, scratch_dir, first, dictionary, {"time_idx": (1.0, 2.0)}, settings)
    S.save_model(spark, scratch_dir, second, dictionary, {"time_idx": (1.0, 2.0)}, settings)
    loaded = S.load_model(spark, scratch_dir)
    assert np.array_equal(loaded.model.weights, second.weights)
    assert loaded.scaler == {"time_idx": (1.0, 2.0)}


def test_fitted_backtest_sits_beside_the_empirical_backtest(spark, data_dir):
    from spark_demand.plans import window_queries as WQ

    root = f"{data_dir}/sf0.01"
    rows = MJ.backtest_fitted(spark, root).collect()
    empirical = {(r.origin_date, r.level): r for r in WQ.backtest_empirical(spark, root).collect()}
    assert len(rows) == len(empirical) == 8 * len(LEVELS)
    for r in rows:
        e = empirical[(r.origin_date, r.level)]
        assert abs(r.baseline_loss - e.loss) < 1e-12
        assert r.windows == e.windows
        assert np.isfinite(r.model_loss) and r.model_loss >= 0
    # Held-out weeks: the fit's cut-off is the oldest origin.
    model = np.mean([r.model_loss for r in rows])
    baseline = np.mean([r.baseline_loss for r in rows])
    assert model <= 1.02 * baseline
