"""Forecast accuracy: pinball loss per quantile level and point-forecast errors.

With ``y`` the actual, ``p`` the prediction and ``e = y - p``:

* pinball loss at level q: ``max(q * e, (q - 1) * e)``, averaged, not doubled;
* MAE ``mean |e|``, RMSE ``sqrt(mean e^2)``;
* SMAPE ``mean 2|e| / (|y| + |p| + 1e-8)``;
* MAPE ``mean |e| / |y|`` over rows with ``y != 0`` only; the skipped rows are
  counted as ``zero_actuals`` so a reader sees how much MAPE left out.

All measures are plain grouped aggregates, so they combine partially on each
task before the shuffle and a hot group costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_demand import LEVELS
from spark_demand.functions.quantiles import pick_level

SMAPE_EPSILON = 1e-8


def pinball(level: float, actual: Column, prediction: Column) -> Column:
    """Pinball loss of one prediction at quantile ``level``."""
    e = actual.cast("double") - prediction.cast("double")
    return F.greatest(F.lit(level) * e, F.lit(level - 1.0) * e)


def pinball_by_level(
    df: DataFrame,
    keys: Sequence[str],
    actual: str = "actual",
    quantiles: str = "quantiles",
    levels: Sequence[float] = LEVELS,
) -> DataFrame:
    """Mean pinball loss per ``keys`` and level: ``*keys, level, loss, rows``.

    One pass computes every level's mean side by side; the per-level rows are
    produced after the aggregate, on the small grouped result.
    """
    y = F.col(actual)
    aggs = [
        F.avg(pinball(q, y, pick_level(quantiles, q, levels))).alias(f"_l{i}") for i, q in enumerate(levels)
    ]
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), *aggs)
    per_level = F.array(
        *[F.struct(F.lit(float(q)).alias("level"), F.col(f"_l{i}").alias("loss")) for i, q in enumerate(levels)]
    )
    return grouped.select(*keys, F.inline(per_level), "rows")


def point_errors(df: DataFrame, keys: Sequence[str], actual: Column, prediction: Column) -> DataFrame:
    """MAE, RMSE, SMAPE and MAPE per ``keys``, with zero-actual and row counts."""
    y = actual.cast("double")
    p = prediction.cast("double")
    e = y - p
    return df.groupBy(*keys).agg(
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.lit(2.0) * F.abs(e) / (F.abs(y) + F.abs(p) + F.lit(SMAPE_EPSILON))).alias("smape"),
        F.avg(F.when(y != 0, F.abs(e) / F.abs(y))).alias("mape"),
        F.count_if(y == 0).cast("long").alias("zero_actuals"),
        F.count(F.lit(1)).alias("rows"),
    )


def band_coverage(df: DataFrame, keys: Sequence[str], actual: Column, lower: Column, upper: Column) -> DataFrame:
    """Share of actuals inside ``[lower, upper]`` per ``keys``, with counts below and above.

    For a well calibrated 10-90% band about 80% of actuals fall inside and
    about 10% on each side.
    """
    y = actual.cast("double")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y >= lower) & (y <= upper)).cast("long").alias("inside"),
        F.count_if(y < lower).cast("long").alias("below"),
        F.count_if(y > upper).cast("long").alias("above"),
    ).withColumn("coverage", F.col("inside") / F.col("rows"))
