"""Incremental loading jobs: workbook ingest and the daily demand upsert.

Both jobs keep their state as append-only Parquet tables in a folder they
are given (see :mod:`spark_demand.sources.commit_log`): each attempt writes
new folders, and a unit of work (a file's content, a recorded day) counts
as done only once an attempt's commit record names it.  A rerun or restart
skips committed units and ignores rows of attempts that never committed, so
no unit is ever loaded or counted twice, and nothing is deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_demand.operators import panel as P
from spark_demand.sources import workbooks as WB
from spark_demand.sources.commit_log import CommitLog, committed_rows, new_attempt, read_folder
from spark_demand.sources.tables import read_pos_sales
from spark_demand.sources.tables import read_sales_workbooks as read_workbook_files
from spark_demand.workspace import run_folder


# --- workbook ingest --------------------------------------------------------------

LOADED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("row_number", T.IntegerType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("item", T.StringType()),
        T.StructField("file_sha", T.StringType()),
        T.StructField("attempt", T.StringType()),
    ]
)
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("file_sha", T.StringType()),
        T.StructField("attempt", T.StringType()),
    ]
)


def _workbook_files(spark: SparkSession, root: str) -> DataFrame:
    return read_workbook_files(spark, root)


def read_sales_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales rows of every workbook whose header binds, every path counted."""
    return WB.sales_rows(WB.workbook_cells(_workbook_files(spark, root)))


def row_reason() -> Column:
    no_time = F.col("ts").isNull()
    no_item = F.col("item").isNull()
    return (
        F.when(no_time & no_item, F.lit("no_time_no_item"))
        .when(no_time, F.lit("no_time"))
        .when(no_item, F.lit("no_item"))
    )


def sales_log(spark: SparkSession, state: str) -> DataFrame:
    """The loaded sales log: rows of committed ingest attempts only."""
    manifest = CommitLog(spark, f"{state}/manifest", MANIFEST_SCHEMA)
    return committed_rows(read_folder(spark, f"{state}/sales_log", LOADED_SCHEMA), manifest)


def ingest_workbooks(spark: SparkSession, files: DataFrame, state: str) -> DataFrame:
    """Load new workbook files into the sales log under ``state``; returns the log.

    Byte-identical uploads load once, under the earliest modification time
    and then the smallest path; the other copies are recorded as skipped.
    Files whose content the manifest already holds are not read again; one
    that arrives under a new path is recorded as a skipped copy.
    Files whose header lacks ``timestamp`` or ``menu`` go to the file
    quarantine, rows without a valid time or with an empty menu cell to the
    row quarantine.
    """
    manifest = CommitLog(spark, f"{state}/manifest", MANIFEST_SCHEMA)
    attempt = new_attempt()
    # Copies are ranked by hash and path alone; the files' bytes are not moved.
    hashed = files.select("path", "modification_time", F.sha2("content", 256).alias("file_sha"))
    first = F.row_number().over(Window.partitionBy("file_sha").orderBy("modification_time", "path"))
    done = manifest.read().select("file_sha", "path").distinct()
    known = done.select("file_sha").distinct().withColumn("_known", F.lit(True))
    pending = (
        hashed.withColumn("_copy", first)
        .join(done, ["file_sha", "path"], "left_anti")
        .join(known, "file_sha", "left")
        .withColumn("_copy", F.when(F.col("_known"), F.lit(2)).otherwise(F.col("_copy")))
    )
    staging = f"{state}/staging/{attempt}"
    pending.select("path", "modification_time", "file_sha", "_copy").write.parquet(f"{staging}/files")
    listed = spark.read.parquet(f"{staging}/files")
    if listed.limit(1).count() == 0:
        return sales_log(spark, state)
    originals = listed.where(F.col("_copy") == 1).select("path", "file_sha")
    copies = listed.where(F.col("_copy") > 1).select(
        "path", "modification_time", F.lit("skipped_copy").alias("status"), "file_sha"
    )

    WB.workbook_cells(files.join(originals, "path", "left_semi")).write.parquet(f"{staging}/cells")
    cells = spark.read.schema(WB.CELLS_SCHEMA).parquet(f"{staging}/cells")
    keyed = cells.join(originals, "path")

    tag = F.lit(attempt).alias("attempt")
    bad_files = keyed.where(~F.col("header_ok")).select("path", F.col("error").alias("reason"), "file_sha")
    bad_files.select("*", tag).write.parquet(f"{state}/quarantine_files/{attempt}")
    tagged = WB.sales_rows(keyed, "file_sha").withColumn("reason", row_reason())
    tagged.where(F.col("reason").isNotNull()).select(
        "path", "row_number", "ts_text", "reason", "file_sha", tag
    ).write.parquet(f"{state}/quarantine_rows/{attempt}")
    tagged.where(F.col("reason").isNull()).select(
        "path", "row_number", "ts", "item", "file_sha", tag
    ).write.parquet(f"{state}/sales_log/{attempt}")

    quarantined = bad_files.select("file_sha").distinct().withColumn("_bad", F.lit(True))
    status = (
        listed.where(F.col("_copy") == 1)
        .join(quarantined, "file_sha", "left")
        .select(
            "path",
            "modification_time",
            F.when(F.col("_bad"), F.lit("quarantined")).otherwise(F.lit("loaded")).alias("status"),
            "file_sha",
        )
    )
    # The commit comes last: a stop before it leaves rows no reader keeps,
    # and the next run loads these files again under a new attempt.
    manifest.commit(status.unionByName(copies).withColumn("attempt", F.lit(attempt)))
    return sales_log(spark, state)


def workbook_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every workbook into a new sales log, then rerun to show nothing loads twice."""
    state = run_folder(spark, "workbook_ingest")
    files = _workbook_files(spark, root)
    ingest_workbooks(spark, files, state)
    log = ingest_workbooks(spark, files, state)
    return log.select("path", "row_number", "ts", "item")


# --- daily demand upsert ------------------------------------------------------------

TARGET_SCHEMA = T.StructType(
    [
        T.StructField("item", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("last_recorded_day", T.DateType()),
    ]
)
BATCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_day", T.DateType()),
        T.StructField("version", T.LongType()),
        T.StructField("attempt", T.StringType()),
    ]
)


#: Every so many merges the table is written whole again; the merges between add their own counts only.
FOLD_EVERY = 30


def merged_demand(spark: SparkSession, state: str) -> DataFrame:
    """The demand table under ``state``: the last whole version and the counts added since."""
    entries = CommitLog(spark, f"{state}/batches", BATCH_LOG_SCHEMA).read()
    merges = {r["version"]: r["attempt"] for r in entries.select("version", "attempt").distinct().collect()}
    whole = max(merges, default=0) // FOLD_EVERY * FOLD_EVERY
    folders = [f"{state}/target/{attempt}" for version, attempt in merges.items() if version >= whole]
    if not folders:
        return spark.createDataFrame([], TARGET_SCHEMA)
    return _added_up(spark.read.schema(TARGET_SCHEMA).parquet(*folders))


def _added_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("item", "date").agg(
        F.sum("quantity").cast("long").alias("quantity"), F.max("last_recorded_day").alias("last_recorded_day")
    )


def merge_daily_batches(
    spark: SparkSession, raw_sales: DataFrame, state: str, max_batches: int | None = None, close_last_day: bool = False
) -> DataFrame:
    """Merge every not-yet-merged day of logged lines into the demand table.

    A batch is the set of lines whose ``recorded_at`` falls on one calendar
    day.  Days are merged oldest first, and the log only grows at its end, so
    a run reads just the lines recorded after the last merged day.  It writes
    their counts per item and sale day to a new folder; only then are the
    batches logged with it, and readers add up the logged folders (existing
    keys add up, new keys are inserted).  Every ``FOLD_EVERY`` merges the
    whole table is written anew, so readers never add up more than that.  A
    stop before the log entry leaves a folder nobody reads, so no batch is
    ever counted twice.  The newest day in the log may still get
    lines, so it waits until the log has passed it; ``close_last_day`` merges
    it too, for a log that is known to be complete.  With ``max_batches`` only that many of the
    oldest pending days are merged, for running one day at a time.  Returns
    the current table.
    """
    log = CommitLog(spark, f"{state}/batches", BATCH_LOG_SCHEMA)
    last = log.read().agg(F.max("batch_day").alias("day"), F.max("version").alias("version")).first()
    lines = raw_sales
    if last["day"] is not None:
        # A plain comparison with the column, so that the scan can skip what was merged.
        after = dt.datetime.combine(last["day"] + dt.timedelta(days=1), dt.time())
        lines = lines.where(F.col("recorded_at") >= F.lit(after).cast("timestamp_ntz"))
    lines = lines.select(
        F.to_date("recorded_at").alias("batch_day"),
        F.col("sold_at").alias("ts"),
        F.col("menu").alias("item"),
    )
    if not close_last_day:
        lines = lines.where(F.col("batch_day") < F.lit(lines.agg(F.max("batch_day")).first()[0]))
    pending = lines.where(P.is_valid_sale()).withColumn("date", F.to_date("ts"))
    # One row per pending day: at most the number of days in the log.
    days = pending.select("batch_day").distinct().orderBy("batch_day")
    if max_batches is not None:
        days = days.limit(max_batches)
    chosen = [r["batch_day"] for r in days.collect()]
    if not chosen:
        return merged_demand(spark, state)
    if max_batches is not None:
        pending = pending.where(F.col("batch_day") <= chosen[-1])
    counts = pending.groupBy("item", "date").agg(
        F.count(F.lit(1)).alias("quantity"), F.max("batch_day").alias("last_recorded_day")
    )
    version = (last["version"] or 0) + 1
    if version % FOLD_EVERY == 0:
        counts = _added_up(merged_demand(spark, state).unionByName(counts))
    attempt = new_attempt()
    counts.write.parquet(f"{state}/target/{attempt}")
    batch_rows = [(d, version, attempt) for d in chosen]
    log.commit(spark.createDataFrame(batch_rows, BATCH_LOG_SCHEMA))
    return merged_demand(spark, state)


def daily_demand_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge all days of a complete sales log at once, then rerun to show no batch counts twice."""
    state = run_folder(spark, "daily_demand_upsert")
    raw = read_pos_sales(spark, root)
    merge_daily_batches(spark, raw, state, close_last_day=True)
    return merge_daily_batches(spark, raw, state, close_last_day=True)


DAILY_DEMAND_UPSERT_SQL = """
SELECT menu AS item, CAST(sold_at AS DATE) AS date, COUNT(*) AS quantity, MAX(CAST(recorded_at AS DATE)) AS last_recorded_day
FROM pos_sales WHERE sold_at IS NOT NULL AND menu IS NOT NULL GROUP BY 1, 2
"""
