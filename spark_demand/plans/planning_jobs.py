"""Jobs around a saved model: a forecast per branch, a year ahead, replacing the model, and choosing its history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_demand import CONTEXT_DAYS
from spark_demand.operators import metrics as M
from spark_demand.operators import model as Mdl
from spark_demand.operators import panel as P
from spark_demand.plans import model_jobs as MJ
from spark_demand.plans.report_jobs import write_forecast_outputs
from spark_demand.sources import model_store as S
from spark_demand.sources.commit_log import new_attempt, publish_version
from spark_demand.sources.tables import read_pos_sales
from spark_demand.workspace import run_folder, written_once

WEEK = 7


def _model_for(spark: SparkSession, root: str, model_path: str | None, job: str) -> str:
    """``model_path``, or the place of a model trained now if there is none."""
    if model_path is not None:
        return model_path
    work = run_folder(spark, job)
    return MJ.train(spark, read_pos_sales(spark, root), f"{work}/model", work).model_path


# --- branches ----------------------------------------------------------------------------


def branch_shares(raw_sales: DataFrame, days: int = CONTEXT_DAYS) -> DataFrame:
    """``item, branch, share``: each branch's part of the item's sales on the last ``days`` days."""
    last = P.last_sale_day(P.bind_sales(raw_sales))
    recent = raw_sales.where(F.col("menu").isNotNull() & (F.to_date("sold_at") > F.date_sub(last, days)))
    sold = recent.groupBy(F.col("menu").alias("item"), "branch").agg(F.count("*").alias("n"))
    return sold.select("item", "branch", (F.col("n") / F.sum("n").over(Window.partitionBy("item"))).alias("share"))


def branch_forecast_job(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Next week's forecast of each item, split over the branches by their recent sales.

    The model at ``model_path`` is used as saved; only without one is a model
    trained first.  An item's branches add up to its forecast for the chain.
    """
    saved = S.load_model(spark, _model_for(spark, root, model_path, "branch_forecast"))
    raw = read_pos_sales(spark, root)
    chain = MJ.forecast_rows(P.bind_sales(raw), saved, WEEK, require_ids=False)
    return branch_shares(raw).join(chain, "item").select(
        "item", "branch", "step", "date", "share",
        F.col("forecast").alias("chain_forecast"),
        (F.col("share") * F.col("forecast")).alias("forecast"),
    )


# --- a year ahead ---------------------------------------------------------------------------


def long_forecast(sales: DataFrame, saved: S.SavedModel, days: int) -> DataFrame:
    """Forecasts of ``days`` days, which may be more than the model's horizon.

    Days within the horizon are the model's own.  Later days repeat its last
    week, so each keeps the level and spread forecast for its weekday.
    """
    horizon = saved.model.horizon_days
    own = MJ.forecast_rows(sales, saved, min(days, horizon), require_ids=False)
    if days <= horizon:
        return own
    if horizon < WEEK:
        raise ValueError(f"a model of {horizon} days has no whole week to repeat")
    weeks = F.sequence(F.lit(0), F.lit(days) - F.col("step"), F.lit(WEEK))
    ahead = F.when(F.col("step") > horizon - WEEK, weeks).otherwise(F.array(F.lit(0)))
    # The model's own days are few bytes and would all be repeated by one task.
    spread = own.repartition(sales.sparkSession.sparkContext.defaultParallelism, "item")
    rows = spread.withColumn("ahead", F.explode(ahead))
    return rows.withColumns(
        {
            "step": F.col("step") + F.col("ahead"),
            "date": F.date_add("date", F.col("ahead")),
            "time_idx": F.col("time_idx") + F.col("ahead"),
        }
    ).drop("ahead")


def year_forecast_job(
    spark: SparkSession, root: str, model_path: str | None = None, out: str | None = None, days: int = 365
) -> DataFrame:
    """Forecast every item's next 365 days with a saved model and write the week, month and year reports.

    Only without ``model_path`` is a model trained first.  Files go to a new
    version below ``out``, which readers follow once it is complete; they
    include the items with too little history for a forecast.
    """
    saved = S.load_model(spark, _model_for(spark, root, model_path, "year_forecast_model"))
    out = out or run_folder(spark, "year_forecast")
    version = new_attempt()
    sales = P.bind_sales(read_pos_sales(spark, root))
    long = written_once(long_forecast(sales, saved, days), f"{out}/{version}/forecast_table")
    write_forecast_outputs(spark, sales, long, f"{out}/{version}/outputs")
    publish_version(spark, out, version)
    return long.select("item", "step", "date", "quantiles", "lower", "forecast", "upper")


# --- replacing the saved model ------------------------------------------------------------------


def refresh_model(spark: SparkSession, raw_sales: DataFrame, model_path: str, work: str, holdout_days: int = 30) -> DataFrame:
    """Train on newer sales; the new model replaces the saved one only if it forecasts better.

    Both forecast the last ``holdout_days`` days, which neither was fitted on,
    from the days before.  Returns ``level, saved_loss, new_loss, windows,
    promoted``.
    """
    saved = S.load_model(spark, model_path)
    trained = MJ.train(spark, raw_sales, f"{work}/candidate", work, holdout_days=holdout_days)
    new = S.load_model(spark, trained.model_path)
    windows = MJ.windows_at(trained.daily, trained.cutoff, trained.last_day, saved.model.context_days, holdout_days)
    windows = written_once(windows, f"{work}/held_out")

    def losses(model: Mdl.QuantileForecaster, name: str) -> DataFrame:
        rows = Mdl.score(windows, model, holdout_days).select("quantiles", F.element_at("target", F.col("step")).alias("actual"))
        return M.pinball_by_level(rows, [], levels=model.levels).withColumnRenamed("loss", name)

    both = losses(saved.model, "saved_loss").drop("rows").join(losses(new.model, "new_loss"), "level")
    both = written_once(both, f"{work}/losses")
    better = both.agg(F.avg("new_loss") < F.avg("saved_loss")).first()[0] is True
    if better:
        S.save_model(spark, model_path, new.model, new.dictionary, new.scaler, new.settings)
    return both.select(
        "level", "saved_loss", "new_loss", (F.col("rows") / holdout_days).cast("long").alias("windows"), F.lit(better).alias("promoted")
    )


def model_refresh_job(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Refresh a saved model; without one, the model of a month ago is trained first."""
    raw = read_pos_sales(spark, root)
    if model_path is None:
        earlier = run_folder(spark, "earlier_model")
        model_path = MJ.train(spark, raw, f"{earlier}/model", earlier, holdout_days=60).model_path
    return refresh_model(spark, raw, model_path, run_folder(spark, "model_refresh"))


# --- choosing the length of history ----------------------------------------------------------------


def tune_model(
    spark: SparkSession, raw_sales: DataFrame, model_path: str, work: str, contexts: tuple[int, ...] = (14, 30, 60), days: int = 30
) -> DataFrame:
    """Fit one model per length of history and save the one that forecasts held-out days best.

    No model sees the last ``2 * days`` days.  The first half of them
    (``valid_loss``) chooses the model; the second half (``test_loss``) tells
    how well the choice does on days that had no part in it.  All are judged on
    the items with enough history for the longest.  Returns ``context_days,
    valid_loss, test_loss, windows, chosen``.
    """
    fits = {c: MJ.train(spark, raw_sales, f"{work}/{c}/model", f"{work}/{c}", context_days=c, holdout_days=2 * days) for c in sorted(contexts)}
    longest = max(fits)
    daily, cutoff, last = fits[longest].daily, fits[longest].cutoff, fits[longest].last_day
    valid = written_once(MJ.windows_at(daily, cutoff, last, longest, days), f"{work}/valid")
    test = MJ.windows_at(daily, cutoff + dt.timedelta(days=days), last, longest, days)
    test = written_once(test.join(valid.select("item"), "item", "left_semi"), f"{work}/test")

    def loss(model: Mdl.QuantileForecaster, windows: DataFrame) -> float | None:
        recent = windows.withColumn("context", F.slice("context", longest - model.context_days + 1, model.context_days))
        rows = Mdl.score(recent, model, days).select("quantiles", F.element_at("target", F.col("step")).alias("actual"))
        return M.pinball_by_level(rows, [], levels=model.levels).agg(F.avg("loss")).first()[0]

    losses = {c: (loss(fit.model, valid), loss(fit.model, test)) for c, fit in fits.items()}
    windows = valid.count()
    # Without an item to judge by, the shortest history holds.
    chosen = min(losses, key=lambda c: (losses[c][0] or 0.0, c))
    best = S.load_model(spark, fits[chosen].model_path)
    S.save_model(spark, model_path, best.model, best.dictionary, best.scaler, best.settings)
    rows = [(c, *both, windows, c == chosen) for c, both in losses.items()]
    return spark.createDataFrame(rows, "context_days int, valid_loss double, test_loss double, windows bigint, chosen boolean")


def tune_model_job(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Choose between 14, 30 and 60 days of history and save the model at ``model_path``."""
    work = run_folder(spark, "tune_model")
    return tune_model(spark, read_pos_sales(spark, root), model_path or f"{work}/model", work)
