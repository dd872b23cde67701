"""Tables that other jobs build on: the sales log by day, and one demand table for the chain."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_demand.operators.quality import canonical_name, split_quarantine
from spark_demand.plans.ingest_jobs import ingest_workbooks
from spark_demand.sources.commit_log import CommitLog, new_attempt
from spark_demand.sources.tables import POS_SALES_SCHEMA, read_pos_sales, read_sales_workbooks
from spark_demand.workspace import run_folder, written_once

# --- the log by sale day -------------------------------------------------------------

BY_DAY_SCHEMA = T.StructType([*POS_SALES_SCHEMA.fields, T.StructField("sale_date", T.DateType())])
LOADS_SCHEMA = T.StructType([T.StructField("attempt", T.StringType())])


def sales_by_day(spark: SparkSession, state: str) -> DataFrame:
    """The copy of the sales log under ``state``; filters on ``sale_date`` read those days only."""
    loads = CommitLog(spark, f"{state}/loads", LOADS_SCHEMA).read().collect()
    if not loads:
        return spark.createDataFrame([], BY_DAY_SCHEMA)
    folders = [f"{state}/lines/attempt={r['attempt']}" for r in loads]
    copy = spark.read.schema(BY_DAY_SCHEMA).option("basePath", f"{state}/lines").parquet(*folders)
    return copy.select(BY_DAY_SCHEMA.names)


def _on_days(days: list[dt.date | None]) -> Column:
    """Whether ``sale_date`` is one of ``days``, where null stands for lines without a sale time."""
    dated = F.coalesce(F.col("sale_date").isin([d for d in days if d is not None]), F.lit(False))
    return dated | F.col("sale_date").isNull() if None in days else dated


def load_sales_by_day(spark: SparkSession, raw_sales: DataFrame, state: str) -> DataFrame:
    """Add the lines that the copy under ``state`` lacks; returns the copy.

    The log only grows, so a day with as many lines as before has nothing new
    and is left alone, and a day that the copy lacks is added as it is.  For
    the days that grew, the copy's lines are taken away from the log's,
    repeats counted, and the rest is added in new files of its day.  Lines
    without a sale time form a day of their own.  A load counts once its
    record is written, so after a stop the next one starts over.
    """
    lines = raw_sales.withColumn("sale_date", F.to_date("sold_at"))
    copy = sales_by_day(spark, state)
    had = copy.groupBy(F.col("sale_date").alias("day")).agg(F.count("*").alias("had"))
    counts = lines.groupBy("sale_date").agg(F.count("*").alias("now"))
    grown = counts.join(had, F.col("sale_date").eqNullSafe(F.col("day")), "left").where("now > coalesce(had, 0)")
    # One row per calendar day at most.
    days = grown.select("sale_date", F.col("had").isNotNull().alias("known")).collect()
    if not days:
        return copy
    new = lines.where(_on_days([r["sale_date"] for r in days if not r["known"]]))
    known = [r["sale_date"] for r in days if r["known"]]
    if known:
        new = new.unionByName(lines.where(_on_days(known)).exceptAll(copy.where(_on_days(known))))
    attempt = new_attempt()
    new.hint("rebalance", "sale_date").write.partitionBy("sale_date").parquet(f"{state}/lines/attempt={attempt}")
    CommitLog(spark, f"{state}/loads", LOADS_SCHEMA).commit(spark.createDataFrame([(attempt,)], LOADS_SCHEMA))
    return sales_by_day(spark, state)


def sales_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Copy the sales log into folders by sale day, then load again to show nothing is added twice."""
    state = run_folder(spark, "sales_by_day")
    raw = read_pos_sales(spark, root)
    load_sales_by_day(spark, raw, state)
    return load_sales_by_day(spark, raw, state)


SALES_BY_DAY_JOB_SQL = "SELECT *, CAST(sold_at AS DATE) AS sale_date FROM pos_sales"


# --- demand of the whole chain ----------------------------------------------------------


def chain_demand(spark: SparkSession, raw_sales: DataFrame, workbooks: DataFrame, state: str) -> DataFrame:
    """Daily demand from the sales log and the uploaded workbooks, each sale once.

    Lines exported again share their ``sale_id`` and all their fields, and a
    workbook's content loads once, so neither counts twice.  Spellings that
    differ in case, outer white space or Unicode form are one item, named by
    the spelling that sold most.  ``state``, a new folder, gets the ``demand``
    table, ``spellings`` with each one's item, and what could not be used,
    with the reason: ``quarantine_sales`` and, below ``workbooks``, the
    quarantined files and rows.
    """
    usable, unusable = split_quarantine(raw_sales)
    unusable.write.parquet(f"{state}/quarantine_sales")
    till = usable.select("sale_id", "sold_at", "menu").distinct()
    sheets = ingest_workbooks(spark, workbooks, f"{state}/workbooks")
    sales = till.select(F.col("menu").alias("spelling"), F.to_date("sold_at").alias("date"), F.lit(0).alias("sheet")).union(
        sheets.select("item", F.to_date("ts"), F.lit(1))
    )
    daily = sales.groupBy("spelling", "date").agg(F.count("*").alias("quantity"), F.sum("sheet").alias("from_workbooks"))
    daily = written_once(daily, f"{state}/demand_by_spelling")

    totals = daily.groupBy("spelling").agg(F.sum("quantity").alias("sales")).withColumn("canonical", canonical_name("spelling"))
    best = totals.groupBy("canonical").agg(F.min_by("spelling", F.struct(-F.col("sales"), "spelling")).alias("item"))
    names = written_once(totals.join(best, "canonical").select("spelling", "item"), f"{state}/spellings")
    demand = daily.join(names, "spelling").groupBy("item", "date").agg(
        F.sum("quantity").alias("quantity"), F.sum("from_workbooks").alias("from_workbooks")
    )
    return written_once(demand, f"{state}/demand")


def chain_demand_job(spark: SparkSession, root: str) -> DataFrame:
    """One daily demand table for the whole chain, from the sales log and the workbooks."""
    state = run_folder(spark, "chain_demand")
    return chain_demand(spark, read_pos_sales(spark, root), read_sales_workbooks(spark, root), state)
