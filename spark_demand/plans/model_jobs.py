"""Training and forecasting jobs of the fitted quantile model.

``train`` turns a sales log into a saved model; ``forecast`` scores the
latest 30 days of every item with a saved model and writes the forecast
files and reports.  The query functions below run these jobs over a table
folder, with outputs in fresh folders of the shared work area.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand import CONTEXT_DAYS, LEVELS, PREDICTION_DAYS, TRAINING_HORIZON_DAYS
from spark_demand.functions.quantiles import pick_level
from spark_demand.operators import empirical as E
from spark_demand.operators import metrics as M
from spark_demand.operators import model as Mdl
from spark_demand.operators import panel as P
from spark_demand.operators import windows as Wn
from spark_demand.sources import model_store as S
from spark_demand.sources.tables import read_pos_sales
from spark_demand.workspace import run_folder, written_once

BLEND_STEPS = (0.0, 0.25, 0.5, 0.75, 1.0)
"""Fractions of the fitted correction tried on the validation windows."""

VALIDATION_ORIGINS = 7
"""Latest origins of each item, a week of them, on which the fraction is chosen."""


@dataclass
class TrainResult:
    model_path: str
    model: Mdl.QuantileForecaster
    evaluation: DataFrame
    daily: DataFrame
    cutoff: dt.date
    last_day: dt.date


def _levels_text(levels) -> str:
    return ",".join(str(x) for x in levels)


def train(
    spark: SparkSession,
    raw_sales: DataFrame,
    model_path: str,
    work: str,
    context_days: int = CONTEXT_DAYS,
    horizon_days: int = TRAINING_HORIZON_DAYS,
    holdout_days: int = 30,
    iterations: int = 8,
    seed: int = 42,
) -> TrainResult:
    """Fit the global model on a raw sales log and save it with its preparation.

    Valid sales are counted per item and day and zero-filled.  The cut-off
    is ``C = D - holdout_days``; training windows have every context and
    target day on or before ``C``.  The fitted correction is then blended
    with the empirical model by the fraction (from :data:`BLEND_STEPS`) with
    the lowest loss on each item's latest week of windows.  The fit stops
    before the first day these forecast, so it has not seen them.  The evaluation
    compares model and empirical baseline on the windows at origin ``C``,
    whose targets the fit never saw.
    """
    sales = P.bind_sales(raw_sales)
    # The raw log is read once, to write the daily counts; the bounds and the
    # valid-row total come from that small table, and the dropped-row count
    # from the log's row count, which needs no column data.
    daily = written_once(P.daily_demand(sales), f"{work}/daily_demand")
    scan = daily.agg(
        F.sum("quantity").alias("valid"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
    ).first()
    first, last = scan["first"], scan["last"]
    if last is None:
        raise ValueError("the sales log has no valid sale")
    dropped = sales.count() - scan["valid"]
    cutoff = last - dt.timedelta(days=holdout_days)
    series = P.fill_gaps(daily.where(F.col("date") <= F.lit(cutoff)), F.lit(cutoff), "zero")
    # The fit reads its input once per iteration: each item's series as one
    # array, one slice per core (the passes are CPU-bound numpy), cut from its
    # lineage in the shared folder.  Windows are cut from the arrays in tasks.
    slots = spark.sparkContext.defaultParallelism
    arrays = written_once(Mdl.series_arrays(series).repartition(slots), f"{work}/training_series")
    unseen = horizon_days + VALIDATION_ORIGINS - 1
    fitted = Mdl.fit_forecaster(
        arrays, LEVELS, context_days, horizon_days, iterations=iterations, seed=seed, part=slice(None, -unseen)
    )

    candidates = [Mdl.blend(fitted, alpha) for alpha in BLEND_STEPS]
    losses, _ = Mdl.candidate_losses(arrays, candidates, part=slice(-VALIDATION_ORIGINS, None))
    totals = [float(x.sum()) for x in losses]
    pick = min(range(len(BLEND_STEPS)), key=lambda k: (round(totals[k], 9), BLEND_STEPS[k]))
    best = BLEND_STEPS[pick]
    model = candidates[pick]

    mean, std = Wn.day_index_moments(daily, F.lit(first), F.lit(last))
    dictionary = written_once(P.item_dictionary(daily.select("item")), f"{work}/item_dictionary")
    settings = {
        "context_days": context_days,
        "horizon_days": horizon_days,
        "levels": _levels_text(LEVELS),
        "fill": "zero",
        "day_origin": first.isoformat(),
        "items": dictionary.count(),
        "cutoff": cutoff.isoformat(),
        "dropped_rows": dropped,
        "scale": "context mean + 1",
        "blend": best,
        **model.settings,
    }
    model.settings = {k: str(v) for k, v in settings.items()}
    S.save_model(spark, model_path, model, dictionary, {"time_idx": (mean or 0.0, std or 0.0)}, settings)

    evaluation = evaluate_at(daily, model, cutoff, last, context_days, horizon_days)
    return TrainResult(model_path, model, evaluation, daily, cutoff, last)


def windows_at(daily: DataFrame, origin: dt.date, last: dt.date, context_days: int, horizon_days: int) -> DataFrame:
    """Each item's complete window at ``origin``: ``item, origin_date, context, target``."""
    start = F.lit(origin - dt.timedelta(days=context_days - 1))
    framed = Wn.framed(E.recent_series(daily, start, F.lit(last)), context_days, horizon_days)
    return framed.where(
        (F.col("origin_date") == F.lit(origin))
        & (F.col("_ctx_rows") == context_days)
        & (F.col("_tgt_rows") == horizon_days)
    ).select("item", "origin_date", "context", F.col("_ahead").alias("target"))


def evaluate_at(
    daily: DataFrame,
    model: Mdl.QuantileForecaster,
    origin: dt.date,
    last: dt.date,
    context_days: int,
    horizon_days: int,
) -> DataFrame:
    """Pinball loss per level of the model and the empirical baseline at ``origin``."""
    windows = windows_at(daily, origin, last, context_days, horizon_days)
    scored = Mdl.score(windows, model, horizon_days)
    model_rows = scored.select(
        "item", "step", "quantiles", F.element_at("target", F.col("step")).alias("actual")
    )
    base_rows = windows.select(
        "item", E.context_quantiles(F.col("context"), model.levels).alias("quantiles"), F.posexplode("target").alias("_s", "actual")
    )
    model_loss = M.pinball_by_level(model_rows, [], "actual", "quantiles", model.levels).select(
        "level", F.col("loss").alias("model_loss")
    )
    base_loss = M.pinball_by_level(base_rows, [], "actual", "quantiles", model.levels).select(
        "level", F.col("loss").alias("baseline_loss")
    )
    return model_loss.join(base_loss, "level").select("level", "model_loss", "baseline_loss")


def fitted_backtest(
    sales: DataFrame,
    model: Mdl.QuantileForecaster,
    weeks: int = 8,
    horizon_days: int = PREDICTION_DAYS,
) -> DataFrame:
    """Pinball loss of the model and the empirical baseline at weekly origins.

    Origins are ``D - 7k`` for ``k = 1..weeks``, the same windows as the
    empirical backtest, so ``baseline_loss`` equals its loss.  Only the
    look-back of the oldest origin is filled and windowed; both scorers read
    the one set of chosen windows.  Columns: ``origin_date, level,
    model_loss, baseline_loss, windows``.
    """
    context_days = model.context_days
    daily = P.daily_demand(sales)
    last = P.last_sale_day(sales)
    series = E.recent_series(daily, F.date_sub(last, 7 * weeks + context_days - 1), last)
    windows = Wn.scoring_windows(series, last, context_days, horizon_days)
    origins = [F.date_sub(last, 7 * k) for k in range(1, weeks + 1)]
    chosen = windows.where(F.col("origin_date").isin(*origins)).select("item", "origin_date", "context", "target")
    model_rows = Mdl.score(chosen, model, horizon_days).select(
        "origin_date", "quantiles", F.element_at("target", F.col("step")).alias("actual")
    )
    base_rows = chosen.select(
        "origin_date",
        E.context_quantiles(F.col("context"), model.levels).alias("quantiles"),
        F.posexplode("target").alias("_step", "actual"),
    )
    model_loss = M.pinball_by_level(model_rows, ["origin_date"], "actual", "quantiles", model.levels)
    base_loss = M.pinball_by_level(base_rows, ["origin_date"], "actual", "quantiles", model.levels)
    return model_loss.select(
        "origin_date", "level", F.col("loss").alias("model_loss"), (F.col("rows") / horizon_days).cast("long").alias("windows")
    ).join(base_loss.select("origin_date", "level", F.col("loss").alias("baseline_loss")), ["origin_date", "level"]).select(
        "origin_date", "level", "model_loss", "baseline_loss", "windows"
    )


def latest_windows(sales: DataFrame, context_days: int = CONTEXT_DAYS) -> DataFrame:
    """Each item's window ending on the last sale day: ``item, origin_date, context``.

    Only the last ``context_days`` of daily counts are filled; items whose
    first sale is later than ``D - context_days + 1`` get no window.
    """
    first, last = P.sale_day_bounds(sales)
    daily = P.daily_demand(sales)
    start = F.lit(last - dt.timedelta(days=context_days - 1))
    series = E.recent_series(daily, start, F.lit(last))
    framed = Wn.framed(series, context_days, 1)
    return framed.where(
        (F.col("origin_date") == F.lit(last)) & (F.col("_ctx_rows") == context_days)
    ).select("item", "origin_date", "context")


def forecast_rows(
    sales: DataFrame, saved: S.SavedModel, days: int = PREDICTION_DAYS, require_ids: bool = True
) -> DataFrame:
    """Long forecasts of every item's latest window with the saved model.

    Columns: ``item, item_id, origin_date, step, date, time_idx, quantiles,
    forecast, lower, upper``; ids come from the saved dictionary and the day
    index from the saved day origin, so nothing is refitted.  An item that the
    dictionary lacks fails the job, or without ``require_ids`` has a null id.
    """
    P.check_horizon(days)
    origin = dt.date.fromisoformat(saved.settings["day_origin"])
    windows = latest_windows(sales, saved.model.context_days)
    scored = Mdl.score(windows, saved.model, days)
    with_ids = scored.join(saved.dictionary, "item", "left")
    missing = F.raise_error(F.concat(F.lit("future row has no item id: "), F.col("item")))
    checked = with_ids.withColumn("item_id", F.coalesce("item_id", missing)) if require_ids else with_ids
    date = F.date_add("origin_date", F.col("step"))
    return checked.select(
        "item",
        "item_id",
        "origin_date",
        "step",
        date.alias("date"),
        F.datediff(date, F.lit(origin)).cast("int").alias("time_idx"),
        "quantiles",
        pick_level("quantiles", 0.5, saved.model.levels).alias("forecast"),
        pick_level("quantiles", 0.1, saved.model.levels).alias("lower"),
        pick_level("quantiles", 0.9, saved.model.levels).alias("upper"),
    )


# --- queries over a table folder ---------------------------------------------------


def _train_here(spark: SparkSession, root: str, name: str) -> tuple[TrainResult, str, DataFrame]:
    work = run_folder(spark, name)
    raw = read_pos_sales(spark, root)
    result = train(spark, raw, f"{work}/model", work)
    return result, work, raw


def train_job(spark: SparkSession, root: str) -> DataFrame:
    """Train and save the model; per level, model and baseline loss at the cut-off."""
    result, _, _ = _train_here(spark, root, "train_job")
    return result.evaluation


def fit_forecaster(spark: SparkSession, root: str) -> DataFrame:
    """The fitted coefficients: ``step, level, feature, weight``."""
    result, _, _ = _train_here(spark, root, "fit_forecaster")
    return S.read_coefficients(spark, result.model_path)


def save_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit, save, and return the saved settings table."""
    result, _, _ = _train_here(spark, root, "save_model")
    return S.read_settings(spark, result.model_path)


def load_model(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts before saving and after reloading, per item, step and level."""
    result, _, raw = _train_here(spark, root, "load_model")
    sales = P.bind_sales(raw)
    in_memory = S.SavedModel(result.model, P.item_dictionary(P.distinct_items(sales)), {}, result.model.settings)
    before = forecast_rows(sales, in_memory)
    after = forecast_rows(sales, S.load_model(spark, result.model_path))
    levels = F.array(*[F.lit(float(q)) for q in result.model.levels])

    def per_level(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            "item", "step", F.inline(F.arrays_zip(levels.alias("level"), F.col("quantiles").alias(name)))
        )

    return per_level(before, "before").join(per_level(after, "after"), ["item", "step", "level"])


def score_windows(spark: SparkSession, root: str) -> DataFrame:
    """Fitted-model forecasts of every prediction sample and step 1..7."""
    result, _, raw = _train_here(spark, root, "score_windows")
    saved = S.load_model(spark, result.model_path)
    sales = P.bind_sales(raw)
    series = P.filled_series(sales, "zero")
    windows = Wn.scoring_windows(series, P.last_sale_day(sales), saved.model.context_days, PREDICTION_DAYS)
    scored = Mdl.score(windows.select("item", "origin_date", "context"), saved.model, PREDICTION_DAYS)
    return scored.select(
        "item", "origin_date", "step", F.date_add("origin_date", F.col("step")).alias("date"), "quantiles"
    )


def backtest_fitted(spark: SparkSession, root: str, weeks: int = 8) -> DataFrame:
    """Rolling-origin backtest of the fitted model against the empirical model.

    The model is fitted with its cut-off at the oldest origin, ``D - 7 *
    weeks``, so no target day of a scored window was seen by the fit or the
    blend choice.
    """
    work = run_folder(spark, "backtest_fitted")
    raw = read_pos_sales(spark, root)
    result = train(spark, raw, f"{work}/model", work, holdout_days=7 * weeks)
    return fitted_backtest(P.bind_sales(raw), result.model, weeks)


def forecast_job(
    spark: SparkSession, root: str, model_path: str | None = None, days: int = PREDICTION_DAYS
) -> DataFrame:
    """Forecast ``days`` days of every item with a saved model; returns the long forecast.

    The model at ``model_path`` is loaded as it was saved and nothing is
    fitted.  Only without a path is a model trained first.  The forecast, its
    slices, pivots and reports are written to a new folder.
    """
    from spark_demand.plans.report_jobs import write_forecast_outputs

    if model_path is None:
        model_path = _train_here(spark, root, "forecast_job")[0].model_path
    work = run_folder(spark, "forecast_job")
    saved = S.load_model(spark, model_path)
    sales = P.bind_sales(read_pos_sales(spark, root))
    long = written_once(forecast_rows(sales, saved, days), f"{work}/forecast_table")
    write_forecast_outputs(spark, sales, long, f"{work}/outputs")
    return long
