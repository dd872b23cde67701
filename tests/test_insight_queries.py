"""Baskets and change points against exhaustive search; forecasts as of a day against SQL."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from spark_demand.operators.baskets import frequent_sets, receipt_lines
from spark_demand.operators.change_points import best_cuts, change_points
from spark_demand.plans import insight_queries as IQ
from spark_demand.sources.tables import POS_SALES_SCHEMA, read_pos_sales
from tests.oracle import assert_matches


def every_frequent_set(lines, per_mille, least):
    receipts = defaultdict(set)
    for ticket, item in lines:
        receipts[ticket].add(item)
    times = Counter(s for items in receipts.values() for k in range(1, len(items) + 1) for s in combinations(sorted(items), k))
    total, out = len(receipts), {}
    for items, n in times.items():
        if len(items) > 1 and n >= least and 1000 * n >= per_mille * total:
            out[items] = (n, n / total, n / total / math.prod(times[(i,)] / total for i in items))
    return out


@pytest.mark.parametrize("per_mille,least", [(1, 3), (100, 1), (900, 3)])
def test_sets_match_counting_every_subset(spark, per_mille, least):
    draw = random.Random(per_mille)
    # Made-up receipts; some items go together, one is on nearly all.
    menu = ["tea", "Tea", "bun", "차", "soup", "a,b", "", "rice"]
    lines = [(t, i) for t in range(300) for i in {*draw.choices(menu, weights=[9, 5, 5, 3, 2, 1, 1, 1], k=draw.randint(1, 6)), *draw.choices(["tea", "bun"], k=2)}]
    got = frequent_sets(spark.createDataFrame(lines, "ticket_id bigint, item string"), per_mille, least).collect()
    want = every_frequent_set(lines, per_mille, least)
    assert len(got) == len(want) and {tuple(r["items"]) for r in got} == set(want)
    for r in got:
        assert (r.receipts, r.support, r.lift) == pytest.approx(want[tuple(r["items"])])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sets_of_the_sample_log(spark, data_dir, folder):
    log = read_pos_sales(spark, f"{data_dir}/{folder}")
    lines = {(r.ticket_id, r.menu) for r in log.collect() if r.menu is not None}
    want = every_frequent_set(lines, 1, 3)
    got = {tuple(r["items"]): r.receipts for r in IQ.items_bought_together(spark, f"{data_dir}/{folder}").collect()}
    assert got == {k: v[0] for k, v in want.items()}


def test_no_receipts_no_sets(spark):
    assert frequent_sets(receipt_lines(spark.createDataFrame([], POS_SALES_SCHEMA))).collect() == []


def cheapest_split(counts):
    """Every split into stretches of a week or more, by its cost, number of cuts and cuts."""
    n = len(counts)
    price = 3 * (sum((a - b) ** 2 for a, b in zip(counts[7:], counts)) / (n - 7) / 2) * math.log(n)
    best = None
    for k in range(n // 7):
        for cuts in combinations(range(7, n - 6), k):
            edges = [0, *cuts, n]
            if all(b - a >= 7 for a, b in zip(edges, edges[1:])):
                cost = sum(np.var(counts[a:b]) * (b - a) for a, b in zip(edges, edges[1:])) + k * price
                if best is None or cost < best[0] - 1e-6:
                    best = (cost, list(cuts))
    return best[1]


def test_cuts_match_trying_every_split():
    draw = random.Random(4)
    for _ in range(60):
        levels = [draw.choice([0, 2, 9, 30]) for _ in range(4)]
        counts = [max(0, levels[min(3, t // draw.choice([8, 9, 11]))] + draw.randint(-1, 1)) for t in range(draw.randint(14, 36))]
        assert best_cuts(np.array(counts, float)) == cheapest_split(counts)
    assert best_cuts(np.arange(13.0)) == []
    assert best_cuts(np.full(50, 3.0)) == []


def test_change_points_of_a_small_log(spark):
    # Made-up sales: one tea a day, six from day 20 on; lines exported again; another spelling.
    day = dt.datetime(2024, 3, 1, 12)
    rows, number = [], 0
    for t in range(40):
        for k in range(1 if t < 20 else 6):
            number += 1
            rows.append((number, 1, "B", day + dt.timedelta(days=t), day, " TEA " if k else "tea", None))
    rows += rows[:15] + [(9999, 1, "B", None, day, "tea", None), (9998, 1, "B", day, day, None, None), (9997, 1, "B", day, day, "bun", None)]
    got = change_points(spark.createDataFrame(rows, POS_SALES_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [("tea", dt.date(2024, 3, 21), 1.0, 6.0)]


def test_change_points_of_the_samples(spark, data_dir):
    got = IQ.demand_change_points(spark, f"{data_dir}/sf0.01").collect()
    assert got and len({(r["item"], r.date) for r in got}) == len(got)
    assert all(r.mean_before != r.mean_after for r in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_as_of_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_matches(IQ.forecast_as_of(spark, root), IQ.FORECAST_AS_OF_SQL, root)
