"""Session settings suited to the library's jobs.

The jobs rely on adaptive query execution: it sizes shuffle partitions from
runtime statistics, turns joins into broadcasts only when a side proves
small, and splits skewed join and rebalance partitions.  ``demand_session``
builds a session with those settings on; an existing session's own settings
are never changed by the library.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def demand_session(
    app: str = "spark-demand",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or get) a session with :data:`SCALE_SETTINGS` applied.

    ``checkpoint_dir`` should be a folder every executor can reach; jobs
    write their outputs and cut lineage there.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**SCALE_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
