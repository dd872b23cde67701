"""Alerts on menu items that have gone unsold for much longer than ever before.

A silence is the number of open days (days with a sale of any item) after an
item's sale day until its next one.  One that is over twice as long as any
before it points to a blocked till button, empty stock or a dropped dish.

The alerts follow the streaming daily count: once a day can gain no more
on-time lines, it is added to each item's history.  So late lines never undo
an alert.  The history is one row per item: its last sale day, how many it
had, and its longest silence before.  A record after each step tells up to
which day history and alerts go.  A restart continues behind it, so no alert is
lost or repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_demand.sources.commit_log import CommitLog, committed_rows, new_attempt, read_folder
from spark_demand.streaming.daily_demand_stream import DailyDemandStream, stream_whole_log

#: Sale days an item needs before its silences count.
KNOWN_AFTER = 30
#: A silence must be over this many times as long as any before.
TIMES = 2


def _columns(**kinds: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in {**kinds, "attempt": T.StringType()}.items()])


HISTORY_SCHEMA = _columns(item=T.StringType(), last_sold=T.DateType(), at=T.LongType(), days=T.LongType(), longest=T.LongType())
ALERT_SCHEMA = _columns(item=T.StringType(), last_sold=T.DateType(), longest_before=T.IntegerType(), alert_date=T.DateType())
STEP_SCHEMA = _columns(through=T.DateType(), open_days=T.LongType())


def is_after(through: dt.date | None) -> Column:
    """Whether ``date`` comes after the last day followed; all do if there is none."""
    return F.lit(True) if through is None else F.col("date") > F.lit(through)


def follow_silences(history: DataFrame, sold: DataFrame, open_before: int) -> tuple[DataFrame, DataFrame]:
    """``(history, alerts)`` after the days of ``sold`` (``item, date``), all later than those in ``history``.

    ``open_before`` is the number of open days so far; ``at`` numbers them from 0.
    """
    # One row per calendar day, so the window is small.
    number = F.row_number().over(Window.orderBy("date")) - 1 + open_before
    days = sold.select("date").distinct().select("date", number.cast("long").alias("at"))
    now = days.agg(F.coalesce(F.max("at") + 1, F.lit(open_before)).alias("now"))
    rows = sold.distinct().join(days, "date").select("item", F.col("date").alias("last_sold"), "at", F.lit(1).alias("days"), F.lit(0).alias("longest"))
    rows = rows.union(history.select("item", "last_sold", "at", "days", "longest")).join(F.broadcast(now))

    by_item = Window.partitionBy("item").orderBy("at")
    so_far = by_item.rowsBetween(Window.unboundedPreceding, 0)
    next_sale = F.lead("at").over(by_item)
    rows = rows.withColumns({"silence": F.coalesce(next_sale, "now") - F.col("at") - 1, "latest": next_sale.isNull()})
    earlier = F.max("silence").over(by_item.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.select(
        "item",
        "last_sold",
        "at",
        F.sum("days").over(so_far).alias("days"),
        F.greatest(F.max("longest").over(so_far), F.coalesce(earlier, F.lit(0))).alias("longest"),
        "silence",
        "latest",
    )
    silent = rows.where((F.col("days") >= KNOWN_AFTER) & (F.col("silence") > TIMES * F.col("longest")))
    # The day on which a silence became too long; earlier alerts lie before the new days.
    silent = silent.withColumn("at", F.col("at") + TIMES * F.col("longest") + 1)
    alerts = silent.join(days.select("at", F.col("date").alias("alert_date")), "at")
    alerts = alerts.select("item", "last_sold", F.col("longest").cast("int").alias("longest_before"), "alert_date")
    return rows.where("latest").select("item", "last_sold", "at", "days", "longest"), alerts


class SilentItemStream(DailyDemandStream):
    """The streaming daily count, with alerts as its days become final."""

    def _steps(self, spark: SparkSession) -> CommitLog:
        return CommitLog(spark, f"{self.state}/silence_steps", STEP_SCHEMA)

    def _reached(self, spark: SparkSession) -> tuple[dt.date | None, int, DataFrame]:
        """The last day followed, the open days up to it, and the items' history."""
        last = self._steps(spark).read().orderBy(F.desc("through")).first()
        if last is None:
            return None, 0, spark.createDataFrame([], HISTORY_SCHEMA)
        history = read_folder(spark, f"{self.state}/silence_history/{last['attempt']}", HISTORY_SCHEMA)
        return last["through"], last["open_days"], history

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(batch, batch_id)
        spark = batch.sparkSession
        through, open_days, history = self._reached(spark)
        closed = self.final_counts(spark).where(is_after(through)).select("item", "date")
        size = closed.agg(F.max("date").alias("last"), F.count_distinct("date").alias("days")).first()
        if not size["days"]:
            return
        history, alerts = follow_silences(history, closed, open_days)
        attempt = new_attempt()
        tag = F.lit(attempt).alias("attempt")
        history.select("*", tag).write.parquet(f"{self.state}/silence_history/{attempt}")
        alerts.select("*", tag).write.parquet(f"{self.state}/silence_alerts/{attempt}")
        step = spark.createDataFrame([(size["last"], open_days + size["days"], attempt)], STEP_SCHEMA)
        self._steps(spark).commit(step)

    def alerts(self, spark: SparkSession) -> DataFrame:
        """The alerts so far: ``item, last_sold, longest_before, alert_date``."""
        found = read_folder(spark, f"{self.state}/silence_alerts", ALERT_SCHEMA)
        return committed_rows(found, self._steps(spark)).select("item", "last_sold", "longest_before", "alert_date")

    def alerts_at_end(self, spark: SparkSession) -> DataFrame:
        """All alerts of a log that has ended, whose last days get no more lines."""
        through, open_days, history = self._reached(spark)
        rest = self.totals(spark).where((F.col("quantity") > 0) & is_after(through))
        return self.alerts(spark).union(follow_silences(history, rest.select("item", "date"), open_days)[1])


def silent_item_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the whole sales log and return every alert on an item unsold for much longer than before."""
    return stream_whole_log(spark, root, SilentItemStream).alerts_at_end(spark)


SILENT_ITEM_ALERTS_SQL = """
WITH sold AS (
  SELECT DISTINCT menu AS item, CAST(sold_at AS DATE) AS date FROM pos_sales
  WHERE sold_at IS NOT NULL AND menu IS NOT NULL
    AND recorded_at < CAST(CAST(sold_at AS DATE) + 3 AS TIMESTAMP)
), days AS (
  SELECT date, ROW_NUMBER() OVER (ORDER BY date) AS place FROM (SELECT DISTINCT date FROM sold)
), silences AS (
  SELECT item, date, place, ROW_NUMBER() OVER by_item AS nth,
         COALESCE(LEAD(place) OVER by_item, (SELECT MAX(place) + 1 FROM days)) - place - 1 AS silence
  FROM sold JOIN days USING (date) WINDOW by_item AS (PARTITION BY item ORDER BY place)
), ranked AS (
  SELECT *, MAX(silence) OVER (PARTITION BY item ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS longest
  FROM silences
)
SELECT r.item, r.date AS last_sold, CAST(r.longest AS INTEGER) AS longest_before, d.date AS alert_date
FROM ranked r JOIN days d ON d.place = r.place + 2 * r.longest + 1
WHERE r.nth >= 30 AND r.silence > 2 * r.longest
"""
