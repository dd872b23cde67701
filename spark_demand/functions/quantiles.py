"""Expressions over quantile arrays: picking levels and interpolating.

A forecast stores its quantiles as ``array<double>`` in level order (see
``spark_demand.LEVELS``).  These helpers stay inside Spark's expression
engine, so they run under whole-stage code generation with no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spark_demand import LEVELS


def level_position(level: float, levels: Sequence[float] = LEVELS) -> int:
    """1-based position of ``level`` in ``levels``; unknown levels are errors."""
    for i, lv in enumerate(levels):
        if abs(lv - level) < 1e-12:
            return i + 1
    raise ValueError(f"level {level} is not one of {list(levels)}")


def pick_level(quantiles: Column | str, level: float, levels: Sequence[float] = LEVELS) -> Column:
    """The element of a quantile array holding ``level``, as a double."""
    col = F.col(quantiles) if isinstance(quantiles, str) else quantiles
    return F.try_element_at(col, F.lit(level_position(level, levels))).cast("double")


def mean_of_levels(quantiles: Column | str) -> Column:
    """Mean of a quantile array's elements (the mean over the quantile axis)."""
    col = F.col(quantiles) if isinstance(quantiles, str) else quantiles
    total = F.aggregate(col, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double"))
    return total / F.size(col)


def interpolated_quantile(sorted_values: Column, p: float) -> Column:
    """Quantile ``p`` of an ascending, null-free array by linear interpolation.

    The position is ``p * (n - 1)`` counted from 0; the value is interpolated
    between the order statistics on either side.  An empty array gives null.
    """
    n = F.size(sorted_values)
    pos = (n - 1).cast("double") * F.lit(float(p))
    lo = F.floor(pos)
    hi = F.ceil(pos)
    v_lo = F.try_element_at(sorted_values, (lo + 1).cast("int")).cast("double")
    v_hi = F.try_element_at(sorted_values, (hi + 1).cast("int")).cast("double")
    return F.when(n > 0, v_lo + (v_hi - v_lo) * (pos - lo))


def interpolated_quantiles(
    sorted_values: Column, levels: Sequence[float] = LEVELS
) -> Column:
    """``array<double>`` of :func:`interpolated_quantile` for every level."""
    return F.array(*[interpolated_quantile(sorted_values, p) for p in levels])
