"""Forecasts per item and branch, item, branch and chain that add up.

Forecasts made one by one don't add up: a dish sold once a week in each of 50
branches is forecast as 0 in each, but as 7 a day for the chain.  Here every
forecast is moved as little as possible until all sums are right: the squares
of the changes, each divided by the series' units sold, have the least sum,
and no forecast is negative.

The least change has a simple form.  There is one price per item and one per
branch, and an item's forecast in a branch is its base less units times both
prices, or 0 if that is negative.  An item's price follows from the branches'
prices and its own row, so each round is one pass over the items that returns
one sum per branch, from which the branches' next prices follow.  The distance
to the right prices shrinks to two thirds or less in each round.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_demand import CONTEXT_DAYS
from spark_demand.functions.quantiles import interpolated_quantile
from spark_demand.workspace import written_once

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Prices that move by less are final; forecasts then are right to a few millionths of the units sold.
STILL = 1e-8
MOST_ROUNDS = 200


def base_forecasts(raw_sales: DataFrame, last: Column, days: int = CONTEXT_DAYS) -> DataFrame:
    """``item, branch, units, base`` of every series, over the ``days`` days up to ``last``.

    ``item`` is null in the series of a branch and of the chain, ``branch`` in
    those of an item and of the chain.  ``base`` is the median daily count, with
    0 on days without sales.  Lines without a branch count for no series.
    """
    date = F.to_date("sold_at")
    recent = raw_sales.where("menu is not null and branch is not null").where((date > F.date_sub(last, days)) & (date <= last))
    counts = recent.groupBy(F.col("menu").alias("item"), "branch", date.alias("date")).agg(F.count("*").alias("n"))
    sets = [[F.col(c) for c in keys] for keys in (["item", "branch", "date"], ["item", "date"], ["branch", "date"], ["date"])]
    daily = counts.groupingSets(sets, "item", "branch", "date").agg(F.sum("n").alias("n"))
    series = daily.groupBy("item", "branch").agg(F.sum("n").alias("units"), F.sort_array(F.collect_list("n")).alias("sold"))
    filled = F.concat(F.array_repeat(F.lit(0).cast("long"), F.lit(days) - F.size("sold")), "sold")
    return series.select("item", "branch", "units", interpolated_quantile(filled, 0.5).alias("base"))


def item_forecasts(pdf: pd.DataFrame, prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(branch numbers, forecasts)`` of the items' cells, one after the other, at the branches' ``prices``.

    An item's price is where the sum over its branches equals its own base
    plus price times units.  Newton's method finds it exactly, as both sides
    are made of straight lines.
    """
    owner = np.repeat(np.arange(len(pdf)), pdf["branches"].map(len))
    branch = np.concatenate(pdf["branches"].to_list()).astype(int)
    units = np.concatenate(pdf["cell_units"].to_list()).astype(float)
    free = np.concatenate(pdf["cell_bases"].to_list()) - units * prices[branch]
    own_units, own_base = pdf["units"].to_numpy(float), pdf["base"].to_numpy(float)
    price, active = np.zeros(len(pdf)), np.ones(len(free), bool)
    while True:
        total = np.bincount(owner, free * active, len(pdf))
        slope = np.bincount(owner, units * active, len(pdf))
        moved = (total - own_base) / (own_units + slope)
        done = np.allclose(moved, price, rtol=1e-13, atol=1e-13)
        price = moved
        if done:
            return branch, np.maximum(free - units * price[owner], 0.0)
        active = free > units * price[owner]


def sums_by_branch(items: DataFrame, prices: np.ndarray) -> np.ndarray:
    """Each branch's sum of its items' forecasts at the branches' ``prices``."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(len(prices))
        for pdf in batches:
            if len(pdf):
                branch, values = item_forecasts(pdf, prices)
                sums += np.bincount(branch, values, len(prices))
        yield pd.DataFrame({"number": np.flatnonzero(sums), "total": sums[sums != 0]})

    totals = items.mapInPandas(add_up, "number int, total double").groupBy("number").agg(F.sum("total").alias("total")).toPandas()
    return np.bincount(totals["number"], totals["total"], len(prices))


def next_prices(prices: np.ndarray, sums: np.ndarray, units: np.ndarray, base: np.ndarray, chain_base: float) -> np.ndarray:
    """The branches' next prices, each with the chain's price in it.

    A branch's sum falls by at most its units per unit of price.  The new
    prices are right for the steepest fall, so they never go too far.
    """
    wanted = sums + units * prices
    chain = ((wanted + base).sum() / 2 - chain_base) / (1.5 * units.sum())
    return (wanted - base - units * chain) / (2 * units) + chain


def coherent_forecasts(series: DataFrame, work: str) -> DataFrame:
    """``series`` (``item, branch, units, base``) with the ``forecast`` that adds up.

    Only the branches' numbers pass through the driver: a few per branch.
    ``work`` is a new folder for the tables that the rounds read.
    """
    series = written_once(series, f"{work}/series")
    chain = series.where("item is null and branch is null").first()
    if chain is None:
        return series.withColumn("forecast", F.col("base"))
    branches = series.where("item is null and branch is not null").orderBy("branch").toPandas()
    numbers = series.sparkSession.createDataFrame(list(enumerate(branches["branch"])), "number int, branch string")

    cells = series.where("item is not null and branch is not null").join(F.broadcast(numbers), "branch")
    cells = cells.groupBy("item").agg(F.collect_list(F.struct("number", "units", "base")).alias("cells"))
    own = series.where("item is not null and branch is null").select("item", "units", "base")
    items = own.join(cells, "item").select(
        "item",
        "units",
        "base",
        F.col("cells.number").alias("branches"),
        F.col("cells.units").alias("cell_units"),
        F.col("cells.base").alias("cell_bases"),
    )
    items = written_once(items, f"{work}/items")

    units, base = branches["units"].to_numpy(float), branches["base"].to_numpy(float)
    prices = np.zeros(len(branches))
    for _ in range(MOST_ROUNDS):
        moved = next_prices(prices, sums_by_branch(items, prices), units, base, chain["base"])
        still = np.abs(moved - prices).max() < STILL
        prices = moved
        if still:
            break
    else:
        raise RuntimeError(f"the forecasts still change after {MOST_ROUNDS} rounds")

    def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                branch, values = item_forecasts(pdf, prices)
                yield pd.DataFrame({"item": pdf["item"].repeat(pdf["branches"].map(len)).array, "number": branch, "forecast": values})

    lowest = items.mapInPandas(forecast, "item string, number int, forecast double").join(F.broadcast(numbers), "number")
    sets = [[F.col(c) for c in keys] for keys in (["item", "branch"], ["item"], ["branch"], [])]
    sums = lowest.groupingSets(sets, "item", "branch").agg(F.sum("forecast").alias("forecast"))
    same = series["item"].eqNullSafe(sums["item"]) & series["branch"].eqNullSafe(sums["branch"])
    return series.join(sums, same).select(series["item"], series["branch"], "units", "base", "forecast")
