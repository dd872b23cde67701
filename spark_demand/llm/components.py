"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand.workspace import shared_root


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or smaller) neighbours to the least node around it."""
    around = edges.union(edges.select("b", "a")) if larger else edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    least = around.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    tied = around.join(least, F.col("a") == F.col("node"))
    if larger:
        moved = tied.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("node", "least"))
    return moved.filter("a != b").distinct()


def free_past_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished rounds.

    It does so once the driver has collected what refers to them, which an
    idle driver puts off while the disks of the executors fill.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` of every node of ``edges`` (``a, b``); the component is its least node.

    Large-star and small-star steps alternate until every node hangs on the
    least node of its component.  Each round is checkpointed in the shared
    folder; only a count and a checksum reach the driver.  Self-links and
    repeated edges do no harm; nodes found in self-links alone are left out.
    """
    shared_root(edges.sparkSession)
    now = edges.select("a", "b").filter("a != b").distinct().checkpoint()
    before = None
    while before != (state := now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()):
        before = state
        now = _stars(_stars(now, larger=True), larger=False).checkpoint()
    free_past_shuffles(edges.sparkSession)
    tops = now.select(F.col("b").alias("a"), "b")
    return now.union(tops).distinct().select(F.col("a").alias("node"), F.col("b").alias("component"))
