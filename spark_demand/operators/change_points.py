"""Days on which an item's demand moved to a lasting new level.

The series of an item is cut into stretches so that the squared distance of
each day from its stretch's mean, plus a price per cut, is least.  The search
is exact: from the end backwards, the best split of the days from here on is
the best first cut with the best split behind it.  One task row holds one
item's series, which is as long as the calendar and no longer.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_demand.operators.quality import named_daily_demand

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Days of the shortest stretch.
SHORTEST = 7
#: Costs this close are equal.
EVEN = 1e-6

CUTS = "array<struct<day int, before double, after double>>"


def best_cuts(counts: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """First days of the stretches after the first, for the cheapest split.

    A cut costs 3 v ln(n), where v is half the mean squared difference of
    counts a week apart.  Of equal splits, the one with fewer cuts holds, then
    the one with the earlier first different cut.
    """
    n = len(counts)
    if n < 2 * shortest:
        return []
    price = 1.5 * np.mean((counts[7:] - counts[:-7]) ** 2) * np.log(n)
    # Distances from the overall mean keep the sums small, and so exact.
    level = counts - np.round(counts.mean())
    total = np.concatenate([[0.0], np.cumsum(level)])
    squares = np.concatenate([[0.0], np.cumsum(level**2)])
    cost, cuts, follow = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = 0
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        spread = squares[ends] - squares[start] - (total[ends] - total[start]) ** 2 / (ends - start)
        options = spread + cost[ends] + price * (ends < n)
        number = cuts[ends] + (ends < n)
        even = np.flatnonzero(options <= options.min() + EVEN)
        best = even[np.argmin(number[even])]
        cost[start], cuts[start], follow[start] = options[best], number[best], ends[best]
    found, at = [], follow[0]
    while at < n:
        found.append(int(at))
        at = follow[at]
    return found


def split_series(days: pa.Array, counts: pa.Array, length: pa.Array) -> pa.Array:
    """The cuts of each series, given by its days with sales and their counts."""
    out = []
    for at, sold, n in zip(days, counts, length.to_pylist(), strict=True):
        series = np.zeros(n)
        series[at.values.to_numpy()] = sold.values.to_numpy()
        edges = [0, *best_cuts(series), n]
        means = [float(series[a:b].mean()) for a, b in zip(edges, edges[1:])]
        out.append([{"day": d, "before": x, "after": y} for d, x, y in zip(edges[1:-1], means, means[1:])])
    each = pa.struct({"day": pa.int32(), "before": pa.float64(), "after": pa.float64()})
    return pa.array(out, pa.list_(each))


def change_points(raw_sales: DataFrame) -> DataFrame:
    """``item, date, mean_before, mean_after``: each lasting change of an item's daily sales.

    ``date`` is the first day at the new level.  A ``sale_id`` counts once.
    Spellings that differ in case, outer white space or Unicode form are one
    item.  Series run from the item's first sale day to the last day of any
    sale, with 0 on days without sales.
    """
    daily = named_daily_demand(raw_sales)
    last = raw_sales.where("menu is not null").agg(F.to_date(F.max("sold_at")).alias("last"))
    series = daily.groupBy("item").agg(F.min("date").alias("first"), F.collect_list(F.struct("date", "quantity")).alias("sold"))
    series = series.join(F.broadcast(last)).select(
        "item",
        "first",
        F.transform("sold", lambda s: F.datediff(s["date"], F.col("first"))).alias("days"),
        F.col("sold.quantity").alias("counts"),
        (F.datediff("last", "first") + 1).alias("length"),
    )
    split = F.arrow_udf(split_series, CUTS)
    cuts = series.select("item", "first", F.explode(split("days", "counts", "length")).alias("cut"))
    return cuts.select(
        "item", F.date_add("first", F.col("cut.day")).alias("date"), F.col("cut.before").alias("mean_before"), F.col("cut.after").alias("mean_after")
    )
