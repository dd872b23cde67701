"""Panel queries against their SQL statements on the sample tables."""

from __future__ import annotations

import pytest

from spark_demand.plans import panel_queries as Q
from tests.oracle import assert_matches

CASES = [
    (Q.read_sales, Q.READ_SALES_SQL, False),
    (Q.normalize_sales, Q.NORMALIZE_SALES_SQL, False),
    (Q.daily_demand, Q.DAILY_DEMAND_SQL, False),
    (Q.panel_bounds, Q.PANEL_BOUNDS_SQL, False),
    (Q.distinct_items, Q.DISTINCT_ITEMS_SQL, False),
    (Q.item_dictionary, Q.ITEM_DICTIONARY_SQL, False),
    (Q.day_index, Q.DAY_INDEX_SQL, False),
    (Q.attach_bounds, Q.ATTACH_BOUNDS_SQL, False),
    (Q.future_dates, Q.FUTURE_DATES_SQL, False),
    (Q.future_grid, Q.FUTURE_GRID_SQL, False),
    (Q.mark_future, Q.MARK_FUTURE_SQL, False),
    (Q.extend_panel, Q.EXTEND_PANEL_SQL, False),
    (Q.future_rows, Q.FUTURE_ROWS_SQL, False),
    (Q.require_item_ids, Q.REQUIRE_ITEM_IDS_SQL, False),
    (Q.day_calendar, Q.DAY_CALENDAR_SQL, False),
    (Q.attach_date, Q.ATTACH_DATE_SQL, False),
    (Q.fill_gaps_zero, Q.FILL_GAPS_ZERO_SQL, False),
    (Q.fill_gaps_ffill, Q.FILL_GAPS_FFILL_SQL, False),
    (Q.order_panel, Q.ORDER_PANEL_SQL, True),
    (Q.preview, Q.PREVIEW_SQL, True),
    (Q.weekday_name_of_days, Q.WEEKDAY_NAME_SQL, False),
    (Q.order_weekdays, Q.ORDER_WEEKDAYS_SQL, True),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_dir, query, sql, ordered, folder):
    root = f"{data_dir}/{folder}"
    assert_matches(query(spark, root), sql, root, ordered=ordered)
