"""Streaming daily demand: units per item and sale day from a growing sales log.

The log is read with Structured Streaming in ``recorded_at`` order.  A line
is *on time* when it reaches the log before midnight starting the third day
after its sale day, and *late* otherwise.  Every micro-batch, inside
``foreachBatch``:

1. late lines go to a side table;
2. the batch's on-time and late counts per item and sale day go to a delta
   table;
3. sale days that can no longer gain on-time lines (the log has reached
   their third midnight) are emitted once, with their final counts, to the
   ``final`` table;
4. a progress record commits the batch.

Each batch attempt writes new folders under its own attempt id and readers
keep only committed attempts, so a restart from the stream checkpoint that
replays a batch never counts it twice and nothing is overwritten.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_demand.sources.commit_log import CommitLog, committed_rows, new_attempt, read_folder
from spark_demand.sources.tables import POS_SALES_SCHEMA

LATE_AFTER_DAYS = 3
"""A line is late from midnight starting this many days after its sale day."""

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("item", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("late", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.StringType()),
    ]
)
# Late lines keep arriving after a day is final, so their count is not part of it.
FINAL_SCHEMA = T.StructType([f for f in COUNTS_SCHEMA.fields if f.name != "late"])
PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("max_recorded_at", T.TimestampNTZType()),
        T.StructField("attempt", T.StringType()),
    ]
)


def classify(lines: DataFrame) -> DataFrame:
    """Valid lines with their sale day and an ``is_late`` flag."""
    valid = lines.where(F.col("sold_at").isNotNull() & F.col("menu").isNotNull())
    day = F.to_date("sold_at")
    deadline = F.to_timestamp_ntz(F.date_add(day, LATE_AFTER_DAYS))
    return valid.select(
        F.col("menu").alias("item"),
        day.alias("date"),
        "recorded_at",
        "sale_id",
        (F.col("recorded_at") >= deadline).alias("is_late"),
    )


class DailyDemandStream:
    """State folder and batch function of the streaming daily count."""

    def __init__(self, state: str):
        self.state = state.rstrip("/")
        self.deltas = f"{self.state}/deltas"
        self.late = f"{self.state}/late_lines"
        self.final = f"{self.state}/final"

    def _progress(self, spark: SparkSession) -> CommitLog:
        return CommitLog(spark, f"{self.state}/progress", PROGRESS_SCHEMA)

    def _deltas(self, spark: SparkSession) -> DataFrame:
        return committed_rows(read_folder(spark, self.deltas, COUNTS_SCHEMA), self._progress(spark))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        progress = self._progress(spark)
        done = progress.read()
        if done.where(F.col("batch_id") == batch_id).limit(1).count() > 0:
            return
        attempt = new_attempt()
        stamp = [F.lit(batch_id).cast("long").alias("batch_id"), F.lit(attempt).alias("attempt")]
        lines = classify(batch)
        lines.where(F.col("is_late")).drop("is_late").select("*", *stamp).write.parquet(f"{self.late}/{attempt}")
        counts = lines.groupBy("item", "date").agg(
            F.count_if(~F.col("is_late")).cast("long").alias("quantity"),
            F.count_if(F.col("is_late")).cast("long").alias("late"),
        )
        # Sorted by day, so the date filters of later emissions skip row groups.
        counts.select("*", *stamp).sortWithinPartitions("date").write.parquet(f"{self.deltas}/{attempt}")

        previous = done.agg(F.max("max_recorded_at")).first()[0]
        seen = batch.agg(F.max("recorded_at")).first()[0]
        reached = max([t for t in (previous, seen) if t is not None], default=None)
        if reached is not None and reached != previous:
            # A day closes when the log reaches the midnight starting its third
            # day after: date <= day(reached) - 3.  Days closed before this
            # batch satisfy date <= day(previous) - 3, so only the days in
            # between are emitted now, read with date filters the scan can use.
            newest = reached.date() - dt.timedelta(days=LATE_AFTER_DAYS)
            window = F.col("date") <= F.lit(newest)
            if previous is not None:
                window = window & (F.col("date") > F.lit(previous.date() - dt.timedelta(days=LATE_AFTER_DAYS)))
            this_batch = read_folder(spark, f"{self.deltas}/{attempt}", COUNTS_SCHEMA)
            totals = (
                self._deltas(spark)
                .unionByName(this_batch)
                .where(window)
                .groupBy("item", "date")
                .agg(F.sum("quantity").alias("quantity"))
                .where("quantity > 0")
            )
            totals.select("*", *stamp).write.parquet(f"{self.final}/{attempt}")
        progress.commit(spark.createDataFrame([(batch_id, reached, attempt)], PROGRESS_SCHEMA))

    def final_counts(self, spark: SparkSession) -> DataFrame:
        """Days emitted as final so far, from committed batches."""
        return committed_rows(read_folder(spark, self.final, FINAL_SCHEMA), self._progress(spark))

    def totals(self, spark: SparkSession) -> DataFrame:
        """Counts per item and sale day over every committed batch."""
        return (
            self._deltas(spark)
            .groupBy("item", "date")
            .agg(F.sum("quantity").cast("long").alias("quantity"), F.sum("late").cast("long").alias("late"))
        )


def start_stream(
    spark: SparkSession,
    folder: str,
    state: str,
    file_pattern: str = "*.parquet",
    files_per_batch: int | None = None,
    kind: Callable[[str], Any] = DailyDemandStream,
):
    """Start the streaming count over the Parquet files of ``folder``.

    ``file_pattern`` selects the log's files within the folder; ``kind`` makes
    what processes the batches, given the state folder.  Returns
    ``(query, stream)``; the query's checkpoint lives under ``state``.
    """
    stream = kind(state)
    reader = spark.readStream.schema(POS_SALES_SCHEMA).option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(folder)
    query = (
        lines.writeStream.foreachBatch(stream.process)
        .option("checkpointLocation", f"{stream.state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    return query, stream


def stream_whole_log(spark: SparkSession, root: str, kind: Callable[[str], Any]) -> Any:
    """Stream the whole sales log of the folder ``root`` through what ``kind`` makes; returns that when all is read."""
    from spark_demand.workspace import is_folder, run_folder

    state = run_folder(spark, kind.__name__)
    table = f"{root}/pos_sales.parquet"
    # A table of part files is streamed from its own folder, a single file from the one around it.
    folder, pattern = (table, "*.parquet") if is_folder(spark, table) else (root, "pos_sales.parquet")
    query, stream = start_stream(spark, folder, state, file_pattern=pattern, kind=kind)
    query.awaitTermination()
    return stream


def streaming_daily_demand(spark: SparkSession, root: str) -> DataFrame:
    """Stream the whole sales log through the count, then return the totals."""
    totals = stream_whole_log(spark, root, DailyDemandStream).totals(spark)
    return totals.where((F.col("quantity") > 0) | (F.col("late") > 0))


STREAMING_DAILY_DEMAND_SQL = """
SELECT menu AS item, CAST(sold_at AS DATE) AS date,
       COUNT(*) FILTER (WHERE recorded_at < CAST(CAST(sold_at AS DATE) + 3 AS TIMESTAMP)) AS quantity,
       COUNT(*) FILTER (WHERE recorded_at >= CAST(CAST(sold_at AS DATE) + 3 AS TIMESTAMP)) AS late
FROM pos_sales WHERE sold_at IS NOT NULL AND menu IS NOT NULL GROUP BY 1, 2
"""
