"""A global multi-horizon quantile model fitted on Spark.

One model serves every item.  For a window with context counts ``c`` (L days)
and scale ``s = mean(c) + 1``, the forecast of horizon step ``h`` at level
``q`` is ``s * (x . w[h, q])`` with the features

* ``bias``              - 1,
* ``context_quantile``  - the level-q interpolated quantile of ``c / s``,
* ``same_weekday_mean`` - mean of ``c / s`` over context days on the same
  weekday as the target day (every 7th day back from it),
* ``last_week_mean``    - mean of the last 7 context days over ``s``.

With ``w = (0, 1, 0, 0)`` this is exactly the empirical-quantile model, so the
fit is a correction to that baseline.  The scale makes one weight vector
serve items of any size without per-item parameters, and a window's
forecast depends only on its own context.

Fitting minimises the pinball loss with the majorise-minimise iteration for
quantile regression of Hunter and Lange (2000): every iteration solves a
small weighted least-squares system per step and level.  Each iteration is
one pass over the training windows: an Arrow-batched ``mapInPandas`` turns
each partition into its partial normal equations (numbers per parameter, not
per window), and a grouped sum over exact decimals adds them up, so the
driver only ever sees sums of fixed size and the result does not depend on
the order in which partitions finish.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_demand import CONTEXT_DAYS, LEVELS, TRAINING_HORIZON_DAYS

# Functions of this module run inside Python tasks; pickling them by value
# lets executors run them without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = ("bias", "context_quantile", "same_weekday_mean", "last_week_mean")
BASELINE_WEIGHTS = (0.0, 1.0, 0.0, 0.0)
#: Places of the features that are the same for every step, and of the one that is not.
STEPLESS, WEEKDAY = [0, 1, 3], 2
_CHUNK = 2048
ALL_WINDOWS = slice(None)
_DECIMAL = "decimal(38,12)"


@dataclass
class QuantileForecaster:
    """Fitted weights ``(horizon, levels, features)`` and the fit's settings."""

    weights: np.ndarray
    levels: tuple[float, ...] = LEVELS
    context_days: int = CONTEXT_DAYS
    horizon_days: int = TRAINING_HORIZON_DAYS
    settings: dict = field(default_factory=dict)

    @classmethod
    def baseline(
        cls,
        levels: Sequence[float] = LEVELS,
        context_days: int = CONTEXT_DAYS,
        horizon_days: int = TRAINING_HORIZON_DAYS,
    ) -> "QuantileForecaster":
        w = np.tile(np.array(BASELINE_WEIGHTS), (horizon_days, len(levels), 1))
        return cls(w, tuple(levels), context_days, horizon_days)


# --- features (numpy, inside tasks) -------------------------------------------


def _stack(values: pd.Series, width: int) -> np.ndarray:
    if len(values) == 0:
        return np.zeros((0, width))
    return np.stack([np.asarray(v, dtype=float) for v in values])


def _quantiles(sorted_rows: np.ndarray, levels: Sequence[float]) -> np.ndarray:
    n = sorted_rows.shape[1]
    out = np.empty((sorted_rows.shape[0], len(levels)))
    for j, p in enumerate(levels):
        pos = p * (n - 1)
        lo, hi = int(np.floor(pos)), int(np.ceil(pos))
        out[:, j] = sorted_rows[:, lo] + (sorted_rows[:, hi] - sorted_rows[:, lo]) * (pos - lo)
    return out


def window_features(
    context: np.ndarray, horizon_days: int, levels: Sequence[float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Scale ``(n,)``, context quantiles ``(n, Q)``, same-weekday means ``(n, H)`` and last-week mean ``(n,)``."""
    n, L = context.shape
    s = context.mean(axis=1) + 1.0
    z = context / s[:, None]
    cq = _quantiles(np.sort(z, axis=1), levels)
    wk = np.empty((n, horizon_days))
    for h in range(1, horizon_days + 1):
        if h > 7:  # the same weekday as a week before
            wk[:, h - 1] = wk[:, h - 8]
            continue
        # Context day j (0-based, day o - L + 1 + j) shares the target day's
        # weekday when (o + h) - (o - L + 1 + j) is a multiple of 7.
        cols = [j for j in range(L) if (L - 1 + h - j) % 7 == 0]
        wk[:, h - 1] = z[:, cols].mean(axis=1) if cols else z.mean(axis=1)
    return s, cq, wk, z[:, -min(7, L):].mean(axis=1)


def design(context: np.ndarray, horizon_days: int, levels: Sequence[float]) -> tuple[np.ndarray, np.ndarray]:
    """Scale ``(n,)`` and features ``(n, H, Q, F)`` of context rows ``(n, L)``."""
    s, cq, wk, last7 = window_features(context, horizon_days, levels)
    X = np.empty((len(s), horizon_days, len(levels), len(FEATURES)))
    X[..., 0] = 1.0
    X[..., 1] = cq[:, None, :]
    X[..., 2] = wk[:, :, None]
    X[..., 3] = last7[:, None, None]
    return s, X


def predict_scaled(context: np.ndarray, weights: np.ndarray, levels: Sequence[float]) -> np.ndarray:
    """Raw forecasts ``(n, H, Q)`` before clipping and sorting."""
    s, X = design(context, weights.shape[0], levels)
    return s[:, None, None] * np.einsum("nhqf,hqf->nhq", X, weights)


def finalize(pred: np.ndarray) -> np.ndarray:
    """Clip at 0 and sort the levels, so quantiles never cross or go negative."""
    return np.sort(np.clip(pred, 0.0, None), axis=-1)


# --- distributed fitting --------------------------------------------------------


def series_arrays(series: DataFrame) -> DataFrame:
    """Each item's contiguous daily series as one array: ``item, values``.

    An item's array is as long as its calendar span (days), never as long as
    its sales, so the row stays small however popular the item is.  Fitting
    cuts windows from these arrays inside the task, which reads about
    ``L + H`` times less data per pass than stored windows would.
    """
    points = F.sort_array(F.collect_list(F.struct("date", "quantity")))
    return series.groupBy("item").agg(points.alias("_points")).select(
        "item", F.col("_points.quantity").alias("values")
    )


def _window_chunks(horizon: int):
    def chunks(batches: Iterator[pd.DataFrame]):
        for pdf in batches:
            for start in range(0, len(pdf), _CHUNK):
                part = pdf.iloc[start : start + _CHUNK]
                if len(part):
                    yield _stack(part["context"], 0), _stack(part["target"], horizon)[:, :horizon]

    return chunks


def _series_chunks(context: int, horizon: int, part: slice):
    def chunks(batches: Iterator[pd.DataFrame]):
        ctx_parts, tgt_parts, size = [], [], 0
        for pdf in batches:
            for values in pdf["values"]:
                y = np.asarray(values, dtype=float)
                m = len(y) - context - horizon + 1
                if m <= 0:
                    continue
                ctx = np.lib.stride_tricks.sliding_window_view(y, context)[:m]
                tgt = np.lib.stride_tricks.sliding_window_view(y[context:], horizon)[:m]
                ctx, tgt = ctx[part], tgt[part]
                ctx_parts.append(ctx)
                tgt_parts.append(tgt)
                size += len(ctx)
                if size >= _CHUNK:
                    yield np.concatenate(ctx_parts), np.concatenate(tgt_parts)
                    ctx_parts, tgt_parts, size = [], [], 0
        if size:
            yield np.concatenate(ctx_parts), np.concatenate(tgt_parts)

    return chunks


def _pass_function(
    weights: np.ndarray,
    levels: Sequence[float],
    epsilon: float,
    candidates: Sequence[np.ndarray],
    chunks,
):
    """Per-partition sums for one pass over training windows.

    Returns, flattened: the majorised normal equations ``A (H,Q,F,F)`` and
    ``b (H,Q,F)`` at ``weights``, then the summed scaled pinball loss
    ``(H,Q)`` of every weight set in ``candidates``, then the window count.
    ``chunks`` turns the partition's batches into (context, target) blocks.
    """
    H, Q, Fn = weights.shape

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        A = np.zeros((H, Q, Fn, Fn))
        b = np.zeros((H, Q, Fn))
        losses = np.zeros((len(candidates), H, Q))
        count = 0.0
        for ctx, tgt in chunks(batches):
            # Only the weekday mean depends on the step, so sums over the other
            # features are plain matrix products, one level at a time.
            s, cq, wk, last7 = window_features(ctx, H, levels)
            u = tgt / s[:, None]
            for j, level in enumerate(levels):
                x = np.stack([np.ones(len(s)), cq[:, j], last7])
                residual = lambda w, x=x, j=j: u - x.T @ w[:, j, STEPLESS].T - wk * w[:, j, WEEKDAY]
                r = residual(weights)
                a = s[:, None] / (2.0 * np.maximum(np.abs(r), epsilon))
                a_wk = a * wk
                for k, f in enumerate(STEPLESS):
                    A[:, j, f, STEPLESS] += ((x * x[k]) @ a).T
                cross = (x @ a_wk).T
                A[:, j, WEEKDAY, STEPLESS] += cross
                A[:, j, STEPLESS, WEEKDAY] += cross
                A[:, j, WEEKDAY, WEEKDAY] += np.einsum("nh,nh->h", a_wk, wk)
                rhs = a * u + (level - 0.5) * s[:, None]
                b[:, j, STEPLESS] += (x @ rhs).T
                b[:, j, WEEKDAY] += np.einsum("nh,nh->h", rhs, wk)
                for k, w in enumerate(candidates):
                    rk = r if w is weights else residual(w)
                    losses[k, :, j] += s @ np.maximum(level * rk, (level - 1.0) * rk)
            count += len(ctx)
        stats = np.concatenate([A.ravel(), b.ravel(), losses.ravel(), [count]])
        yield pd.DataFrame({"stats": [stats.tolist()]})

    return run


def _chunks_for(data: DataFrame, context: int, horizon: int, part: slice):
    if "values" in data.columns:
        return data.select("values"), _series_chunks(context, horizon, part)
    if part != ALL_WINDOWS:
        raise ValueError("a part of the windows needs series arrays")
    return data.select("context", "target"), _window_chunks(horizon)


def _sum_stats(data: DataFrame, fn) -> np.ndarray:
    schema = T.StructType([T.StructField("stats", T.ArrayType(T.DoubleType()))])
    partial = data.mapInPandas(fn, schema)
    summed = (
        partial.select(F.posexplode("stats").alias("pos", "value"))
        .groupBy("pos")
        .agg(F.sum(F.col("value").cast(_DECIMAL)).alias("total"))
        .collect()
    )
    out = np.zeros(len(summed))
    for row in summed:
        out[row["pos"]] = float(row["total"])
    return out


def candidate_losses(
    data: DataFrame, models: Sequence["QuantileForecaster"], part: slice = ALL_WINDOWS
) -> tuple[np.ndarray, float]:
    """Summed scaled pinball loss ``(k, H, Q)`` of each model, in one pass.

    ``data`` is either windows (``context, target``) or series arrays
    (``values``); with series, ``part`` selects each item's windows to score,
    oldest first.
    """
    first = models[0]
    H, Q, Fn = first.weights.shape
    source, chunks = _chunks_for(data, first.context_days, H, part)
    fn = _pass_function(first.weights, first.levels, 1e-3, [m.weights for m in models], chunks)
    stats = _sum_stats(source, fn)
    off = H * Q * Fn * Fn + H * Q * Fn
    return stats[off:-1].reshape(len(models), H, Q), stats[-1]


def fit_forecaster(
    data: DataFrame,
    levels: Sequence[float] = LEVELS,
    context_days: int = CONTEXT_DAYS,
    horizon_days: int = TRAINING_HORIZON_DAYS,
    iterations: int = 8,
    epsilon: float = 1e-3,
    ridge: float = 1e-3,
    seed: int = 42,
    part: slice = ALL_WINDOWS,
) -> QuantileForecaster:
    """Fit weights on complete training windows.

    ``data`` holds either windows (``context``, ``target`` arrays) or each
    item's series as one array (``values``, see :func:`series_arrays`), from
    which every complete window is cut inside the tasks; ``part`` then selects
    each item's windows to fit, oldest first.

    Starts from the empirical model and runs ``iterations`` majorise-minimise
    steps; a small ridge term pulls the weights toward that start so a step
    or level with little data stays close to the baseline.  The fit is
    deterministic: ``seed`` is recorded only, since no step is random.
    """
    model = QuantileForecaster.baseline(levels, context_days, horizon_days)
    w = model.weights.copy()
    H, Q, Fn = w.shape
    w0 = w.copy()
    history = []
    for _ in range(iterations):
        source, chunks = _chunks_for(data, context_days, horizon_days, part)
        stats = _sum_stats(source, _pass_function(w, levels, epsilon, [w], chunks))
        n = max(stats[-1], 1.0)
        A = stats[: H * Q * Fn * Fn].reshape(H, Q, Fn, Fn)
        b = stats[H * Q * Fn * Fn : H * Q * Fn * Fn + H * Q * Fn].reshape(H, Q, Fn)
        loss = stats[H * Q * Fn * Fn + H * Q * Fn : -1].reshape(H, Q)
        history.append(float(loss.sum() / n))
        reg = ridge * n * np.eye(Fn)
        w = np.linalg.solve(A + reg, (b + np.einsum("fg,hqg->hqf", reg, w0))[..., None])[..., 0]
    model.weights = w
    model.settings = {
        "iterations": iterations,
        "epsilon": epsilon,
        "ridge": ridge,
        "seed": seed,
        "features": ",".join(FEATURES),
        "training_windows": int(stats[-1]) if iterations else 0,
        "loss_history": ",".join(f"{x:.6f}" for x in history),
    }
    return model


def blend(model: QuantileForecaster, alpha: float) -> QuantileForecaster:
    """Weights moved a fraction ``alpha`` from the empirical model toward ``model``."""
    base = QuantileForecaster.baseline(model.levels, model.context_days, model.horizon_days)
    w = base.weights + alpha * (model.weights - base.weights)
    return QuantileForecaster(w, model.levels, model.context_days, model.horizon_days, dict(model.settings))


# --- scoring ----------------------------------------------------------------------


def score(windows: DataFrame, model: QuantileForecaster, steps: int | None = None) -> DataFrame:
    """Quantile forecasts of every window and step: adds ``step, quantiles``.

    ``windows`` needs ``item, origin_date, context``; other columns pass
    through.  The weights travel with the task closure (a few thousand
    numbers); the work is Arrow-batched numpy per partition.
    """
    steps = model.horizon_days if steps is None else steps
    if not 1 <= steps <= model.horizon_days:
        raise ValueError(f"steps must be within 1..{model.horizon_days}")
    weights = model.weights[:steps]
    levels = model.levels
    keep = [c for c in windows.columns if c != "context"]
    out_fields = [f for f in windows.schema.fields if f.name in keep] + [
        T.StructField("step", T.IntegerType()),
        T.StructField("quantiles", T.ArrayType(T.DoubleType())),
    ]
    schema = T.StructType(out_fields)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf) == 0:
                continue
            ctx = _stack(pdf["context"], 0)
            pred = finalize(predict_scaled(ctx, weights, levels))
            n = len(pdf)
            base = pdf[keep].loc[pdf.index.repeat(steps)].reset_index(drop=True)
            base["step"] = np.tile(np.arange(1, steps + 1, dtype=np.int32), n)
            base["quantiles"] = list(pred.reshape(n * steps, len(levels)))
            yield base

    return windows.mapInPandas(run, schema)
