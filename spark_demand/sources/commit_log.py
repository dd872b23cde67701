"""Append-only state for jobs that must survive reruns and restarts.

A job writes each attempt's rows to a new folder named by a fresh attempt
id and, only after those writes succeed, appends one commit record naming
the attempt to a log.  Readers keep only rows of committed attempts, so a
stopped attempt leaves rows nobody reads, and a rerun simply writes a new
attempt.  Nothing is ever overwritten or deleted.

Outputs that a later write replaces work the same way: each write is a new
version, and readers follow the latest one on record.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_demand.workspace import path_exists


def new_attempt() -> str:
    """A fresh attempt id."""
    return uuid.uuid4().hex


def read_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every Parquet file below ``path`` (empty when it does not exist yet)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


class CommitLog:
    """Commit records of one job: one small Parquet folder per commit."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def read(self) -> DataFrame:
        return read_folder(self.spark, self.path, self.schema)

    def commit(self, records: DataFrame) -> None:
        """Append ``records`` as one new commit."""
        records.select([f.name for f in self.schema.fields]).coalesce(1).write.parquet(
            f"{self.path}/commit-{new_attempt()}"
        )


def committed_rows(rows: DataFrame, log: CommitLog, attempt_col: str = "attempt") -> DataFrame:
    """Rows whose attempt has a commit record."""
    attempts = log.read().select(F.col(attempt_col)).distinct()
    return rows.join(attempts, attempt_col, "left_semi")


VERSIONS_SCHEMA = T.StructType(
    [T.StructField("version", T.StringType()), T.StructField("saved_at", T.TimestampNTZType())]
)


def _versions(spark: SparkSession, path: str) -> CommitLog:
    return CommitLog(spark, f"{path}/_versions", VERSIONS_SCHEMA)


def publish_version(spark: SparkSession, path: str, version: str) -> None:
    """Make the folder ``version`` below ``path`` the one that readers of ``path`` follow."""
    _versions(spark, path).commit(spark.createDataFrame([(version, dt.datetime.now())], VERSIONS_SCHEMA))


def latest_version(spark: SparkSession, path: str) -> str:
    """Folder of the version last published at ``path``."""
    latest = _versions(spark, path).read().orderBy(F.col("saved_at").desc(), F.col("version").desc()).limit(1)
    rows = latest.collect()
    if not rows:
        raise FileNotFoundError(f"nothing saved at {path}")
    return f"{path}/{rows[0]['version']}"
