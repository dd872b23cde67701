"""Quality queries against their SQL statements on the sample tables."""

from __future__ import annotations

import pytest

from spark_demand.plans import quality_queries as Q
from tests.oracle import assert_matches

CASES = [
    (Q.null_counts, Q.NULL_COUNTS_SQL),
    (Q.repeated_lines, Q.REPEATED_LINES_SQL),
    (Q.item_row_counts, Q.ITEM_ROW_COUNTS_SQL),
    (Q.quarantine_bad_sales, Q.QUARANTINE_BAD_SALES_SQL),
    (Q.item_spelling_variants, Q.ITEM_SPELLING_VARIANTS_SQL),
    (Q.pivot_name_clashes, Q.PIVOT_NAME_CLASHES_SQL),
    (Q.item_coverage_report, Q.ITEM_COVERAGE_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_dir, query, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_matches(query(spark, root), sql, root)
