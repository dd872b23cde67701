"""Alerts the moment an item outsells the upper end of its forecast band.

The sales log is read as a stream in ``recorded_at`` order.  A sale counts if
it is recorded on the day it was made, so an alert is out while the kitchen
can still prepare more.  Each batch adds its sales to those kept, and counts
the days that it touches again; an exported copy of a line, even one that
arrives in a later batch, changes nothing.

Every attempt at a batch writes new folders, and a record behind them commits
the batch.  A restart repeats a batch without record from its start and skips
one with a record, so no alert is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_demand.sources.commit_log import CommitLog, committed_rows, new_attempt, read_folder
from spark_demand.sources.tables import read_origin_forecasts
from spark_demand.streaming.daily_demand_stream import stream_whole_log


def _columns(**kinds: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in {**kinds, "attempt": T.StringType()}.items()])


SALES_SCHEMA = _columns(menu=T.StringType(), date=T.DateType(), recorded_at=T.TimestampNTZType(), sale_id=T.LongType())
ALERT_SCHEMA = _columns(
    menu=T.StringType(),
    date=T.DateType(),
    run_id=T.LongType(),
    origin_date=T.DateType(),
    upper=T.DoubleType(),
    alerted_at=T.TimestampNTZType(),
)
BATCH_SCHEMA = _columns(batch_id=T.LongType())


def upper_ends(saved: DataFrame) -> DataFrame:
    """``menu, date, run_id, origin_date, upper``: the upper end of each day's newest forecast.

    It is the second highest quantile, as saved levels may be out of order.
    Forecasts with a missing level, or made on the day itself, don't count.
    """
    whole = (F.size("quantiles") == 7) & F.forall("quantiles", lambda q: q.isNotNull() & ~F.isnan(q))
    upper = F.sort_array("quantiles")[5].cast("double").alias("upper")
    usable = saved.where("origin_date < date").where(whole).select("menu", "date", F.struct("origin_date", "run_id", upper).alias("f"))
    newest = usable.groupBy("menu", "date").agg(F.max("f").alias("f"))
    return newest.select("menu", "date", "f.run_id", "f.origin_date", "f.upper")


def outsold(sales: DataFrame, limits: DataFrame) -> DataFrame:
    """``limits`` that the sales outnumber, with ``alerted_at``, when they first did.

    Sales are counted per moment before they are added up, so the group of a
    best-seller is no longer than the seconds of its day.
    """
    moments = sales.select("menu", "date", "recorded_at", "sale_id").distinct().groupBy("menu", "date", "recorded_at").agg(F.count("*").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("menu", "date").orderBy("recorded_at"))
    over = moments.withColumn("n", so_far).join(limits, ["menu", "date"]).where("n > upper")
    return over.groupBy("menu", "date", "run_id", "origin_date", "upper").agg(F.min("recorded_at").alias("alerted_at"))


class SelloutStream:
    """Counts each day's sales as they come in and keeps the alerts below ``state``."""

    def __init__(self, state: str, limits: DataFrame):
        self.state = state.rstrip("/")
        self.limits = limits

    def _batches(self, spark: SparkSession) -> CommitLog:
        return CommitLog(spark, f"{self.state}/batches", BATCH_SCHEMA)

    def alerts(self, spark: SparkSession) -> DataFrame:
        """The alerts so far: ``menu, date, run_id, origin_date, upper, alerted_at``."""
        found = read_folder(spark, f"{self.state}/alerts", ALERT_SCHEMA)
        return committed_rows(found, self._batches(spark)).drop("attempt")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batches = self._batches(spark)
        if not batches.read().where(F.col("batch_id") == batch_id).isEmpty():
            return
        attempt = new_attempt()
        tag = F.lit(attempt).alias("attempt")
        same_day = batch.where("menu is not null and to_date(sold_at) = to_date(recorded_at)")
        sales = same_day.select("menu", F.to_date("sold_at").alias("date"), "recorded_at", "sale_id", tag)
        sales.sortWithinPartitions("date").write.parquet(f"{self.state}/sales/{attempt}")

        kept = read_folder(spark, f"{self.state}/sales", SALES_SCHEMA)
        new = kept.where(F.col("attempt") == attempt)
        days = new.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
        touched = F.col("date").between(F.lit(days["first"]), F.lit(days["last"]))
        known = committed_rows(kept.where(touched), batches).unionByName(new)
        alerts = outsold(known, self.limits.where(touched)).join(self.alerts(spark), ["menu", "date"], "left_anti")
        alerts.select("*", tag).write.parquet(f"{self.state}/alerts/{attempt}")
        batches.commit(spark.createDataFrame([(batch_id, attempt)], BATCH_SCHEMA))


def sellout_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the whole sales log and return every alert on an item that outsold its forecast band."""
    limits = upper_ends(read_origin_forecasts(spark, root))

    def sellouts(state: str) -> SelloutStream:
        return SelloutStream(state, limits)

    return stream_whole_log(spark, root, sellouts).alerts(spark)


SELLOUT_ALERTS_JOB_SQL = """
WITH sales AS (
  SELECT DISTINCT sale_id, menu, CAST(sold_at AS DATE) AS date, recorded_at FROM pos_sales
  WHERE menu IS NOT NULL AND CAST(sold_at AS DATE) = CAST(recorded_at AS DATE)
), counted AS (
  SELECT menu, date, recorded_at,
         COUNT(*) OVER (PARTITION BY menu, date ORDER BY recorded_at RANGE UNBOUNDED PRECEDING) AS n
  FROM sales
), usable AS (
  SELECT menu, date, run_id, origin_date, CAST(list_sort(quantiles)[6] AS DOUBLE) AS upper FROM origin_forecasts
  WHERE origin_date < date AND len(quantiles) = 7 AND list_count(quantiles) = 7
    AND NOT list_contains(quantiles, CAST('nan' AS FLOAT))
), newest AS (
  SELECT * FROM usable
  QUALIFY ROW_NUMBER() OVER (PARTITION BY menu, date ORDER BY origin_date DESC, run_id DESC, upper DESC) = 1
)
SELECT menu, date, run_id, origin_date, upper, MIN(recorded_at) AS alerted_at
FROM counted JOIN newest USING (menu, date) WHERE n > upper GROUP BY ALL
"""
