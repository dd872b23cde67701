"""Explicit schemas and readers for the input tables.

Every table is read with a declared schema, never an inferred one, so a file
whose columns drift fails at the scan instead of silently changing types.
Tables live in a folder as ``<name>.parquet``; readers take that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POS_SALES_SCHEMA = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("ticket_id", T.LongType()),
        T.StructField("branch", T.StringType()),
        T.StructField("sold_at", T.TimestampNTZType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
        T.StructField("menu", T.StringType()),
        T.StructField("channel", T.StringType()),
    ]
)

MENU_FORECASTS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("menu_id", T.IntegerType()),
        T.StructField("time_idx", T.IntegerType()),
        T.StructField("predicted_quantity", T.FloatType()),
        T.StructField("p10", T.FloatType()),
        T.StructField("p90", T.FloatType()),
        T.StructField("menu", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("quantiles", T.ArrayType(T.FloatType())),
    ]
)

ORIGIN_FORECASTS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("menu", T.StringType()),
        T.StructField("origin_date", T.DateType()),
        T.StructField("date", T.DateType()),
        T.StructField("quantiles", T.ArrayType(T.FloatType())),
    ]
)

SALES_WORKBOOKS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

FORECAST_CSV_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

SCHEMAS = {
    "pos_sales": POS_SALES_SCHEMA,
    "menu_forecasts": MENU_FORECASTS_SCHEMA,
    "origin_forecasts": ORIGIN_FORECASTS_SCHEMA,
    "sales_workbooks": SALES_WORKBOOKS_SCHEMA,
    "forecast_csv": FORECAST_CSV_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_pos_sales(spark: SparkSession, root: str) -> DataFrame:
    """The point-of-sale log: one row per unit sold."""
    return read_table(spark, root, "pos_sales")


def read_menu_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Long forecasts saved by earlier scoring runs."""
    return read_table(spark, root, "menu_forecasts")


def read_origin_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Saved forecasts with the last day that each had seen."""
    return read_table(spark, root, "origin_forecasts")


def read_sales_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded sales workbooks, one row per file with its bytes."""
    return read_table(spark, root, "sales_workbooks")


def read_forecast_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw forecast CSV exports, one row per file with its text."""
    return read_table(spark, root, "forecast_csv")
