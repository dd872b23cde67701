"""Window and empirical-model queries against SQL and brute-force checks."""

from __future__ import annotations

from collections import defaultdict

import pytest

from spark_demand import LEVELS
from spark_demand.plans import panel_queries as PQ
from spark_demand.plans import window_queries as Q
from tests.oracle import assert_matches, duckdb_rows

CASES = [
    (Q.sliding_windows, Q.SLIDING_WINDOWS_SQL),
    (Q.scoring_windows, Q.SCORING_WINDOWS_SQL),
    (Q.window_features, Q.WINDOW_FEATURES_SQL),
    (Q.score_windows_empirical, Q.SCORE_WINDOWS_EMPIRICAL_SQL),
    (Q.empirical_week_forecast, Q.EMPIRICAL_WEEK_FORECAST_SQL),
    (Q.backtest_empirical, Q.BACKTEST_EMPIRICAL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_dir, query, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_matches(query(spark, root), sql, root)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_quantiles_meet_rank_bounds(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    _, series = duckdb_rows(PQ.FILL_GAPS_ZERO_SQL, root)
    counts = defaultdict(list)
    for item, _date, qty in series:
        counts[item].append(qty)
    got = defaultdict(dict)
    for item, level, value in Q.item_demand_quantiles_approx(spark, root).collect():
        got[item][level] = value
    assert set(got) == set(counts)
    for item, values in counts.items():
        n = len(values)
        assert sorted(got[item]) == sorted(LEVELS)
        prev = None
        for q in LEVELS:
            v = got[item][q]
            assert v in values
            assert sum(x < v for x in values) <= (q + 0.01) * n
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert prev is None or v >= prev
            prev = v
