"""Data quality queries over the sales log and saved forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand.operators import panel as P
from spark_demand.operators import quality as Qy
from spark_demand.sources.tables import POS_SALES_SCHEMA, read_menu_forecasts, read_pos_sales
from spark_demand.workspace import run_folder

_VALID = "SELECT sold_at AS ts, CAST(sold_at AS DATE) AS date, menu AS item FROM pos_sales WHERE sold_at IS NOT NULL AND menu IS NOT NULL"


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Nulls and NaNs per column of the sales log and the saved forecasts."""
    return Qy.null_counts({"pos_sales": read_pos_sales(spark, root), "menu_forecasts": read_menu_forecasts(spark, root)})


def _null_counts_sql() -> str:
    from spark_demand.sources.tables import MENU_FORECASTS_SCHEMA
    from pyspark.sql import types as T

    parts = []
    for table, schema in (("pos_sales", POS_SALES_SCHEMA), ("menu_forecasts", MENU_FORECASTS_SCHEMA)):
        for f in schema.fields:
            nans = (
                f"COUNT(*) FILTER (WHERE isnan({f.name}))"
                if isinstance(f.dataType, (T.FloatType, T.DoubleType))
                else "0"
            )
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
                f"COUNT(*) FILTER (WHERE {f.name} IS NULL) AS nulls, CAST({nans} AS BIGINT) AS nans FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


NULL_COUNTS_SQL = _null_counts_sql()


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sale ids found on more than one line, with copies and agreement."""
    return Qy.repeated_lines(read_pos_sales(spark, root))


REPEATED_LINES_SQL = """
SELECT sale_id, COUNT(*) AS copies, COUNT(DISTINCT (ticket_id, branch, sold_at, recorded_at, menu, channel)) = 1 AS identical
FROM pos_sales GROUP BY sale_id HAVING COUNT(*) > 1
"""


def item_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per menu value, null included, ranked most frequent first."""
    return Qy.item_row_counts(read_pos_sales(spark, root))


ITEM_ROW_COUNTS_SQL = """
SELECT menu AS item, COUNT(*) AS rows,
       CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, menu ASC NULLS LAST) AS INTEGER) AS position
FROM pos_sales GROUP BY menu
"""


def quarantine_bad_sales(spark: SparkSession, root: str) -> DataFrame:
    """Write usable lines to a clean table and the rest to a quarantine table.

    Returns the quarantine as written: ``sale_id, ticket_id, recorded_at, reason``.
    """
    clean, bad = Qy.split_quarantine(read_pos_sales(spark, root))
    out = run_folder(spark, "sales_quarantine")
    clean.write.parquet(f"{out}/clean")
    bad.write.parquet(f"{out}/quarantine")
    return spark.read.schema(bad.schema).parquet(f"{out}/quarantine")


QUARANTINE_BAD_SALES_SQL = """
SELECT sale_id, ticket_id, recorded_at,
       CASE WHEN sold_at IS NULL AND menu IS NULL THEN 'no_time_no_item'
            WHEN sold_at IS NULL THEN 'no_time' ELSE 'no_item' END AS reason
FROM pos_sales WHERE sold_at IS NULL OR menu IS NULL
"""


def item_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Item names sharing a canonical spelling with another item."""
    return Qy.item_spelling_variants(P.bind_sales(read_pos_sales(spark, root)))


ITEM_SPELLING_VARIANTS_SQL = f"""
WITH r AS (SELECT item, COUNT(*) AS rows, lower(trim(nfc_normalize(item))) AS canonical FROM ({_VALID}) GROUP BY item)
SELECT canonical, item, rows FROM r
WHERE canonical IN (SELECT canonical FROM r GROUP BY canonical HAVING COUNT(*) > 1)
"""


def pivot_name_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Item names that would clash as pivot columns, with the reason."""
    return Qy.pivot_name_clashes(P.bind_sales(read_pos_sales(spark, root)))


PIVOT_NAME_CLASHES_SQL = f"""
WITH i AS (SELECT DISTINCT item, lower(item) AS lo FROM ({_VALID}))
SELECT item, 'case' AS reason FROM i WHERE lo IN (SELECT lo FROM i GROUP BY lo HAVING COUNT(*) > 1)
UNION ALL
SELECT item, 'reserved' AS reason FROM i WHERE lo IN ('date', 'weekday', 'total')
"""


def item_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """History length and window counts per item."""
    sales = P.bind_sales(read_pos_sales(spark, root))
    return Qy.item_coverage(sales, P.last_sale_day(sales))


ITEM_COVERAGE_REPORT_SQL = f"""
WITH v AS ({_VALID}), d AS (SELECT MAX(date) AS last_day FROM v),
     i AS (SELECT item, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(DISTINCT date) AS sale_days FROM v GROUP BY item)
SELECT item, first_date, last_date, sale_days,
       CAST(date_diff('day', first_date, last_day) + 1 AS INTEGER) AS panel_days,
       CAST(GREATEST(date_diff('day', first_date, last_day) + 1 - 29, 0) AS INTEGER) AS scoring_windows,
       CAST(GREATEST(date_diff('day', first_date, last_day) + 1 - 36, 0) AS INTEGER) AS training_windows
FROM i, d
"""
