"""Alerts on outsold forecasts: the whole log against SQL, and a stream in pieces that stops midway."""

from __future__ import annotations

import datetime as dt

import pytest

from spark_demand.sources.tables import ORIGIN_FORECASTS_SCHEMA, POS_SALES_SCHEMA
from spark_demand.streaming.daily_demand_stream import start_stream
from spark_demand.streaming.sellouts import SELLOUT_ALERTS_JOB_SQL, SelloutStream, sellout_alerts_job, upper_ends
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_match_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    alerts = sellout_alerts_job(spark, root)
    assert not alerts.isEmpty()
    assert_matches(alerts, SELLOUT_ALERTS_JOB_SQL, root)


class StopsOnce(SelloutStream):
    """Fails in its second batch after the alerts are saved, as if the machine went down."""

    stopped = False

    def _batches(self, spark):
        log = super()._batches(spark)
        if log.read().count() == 1 and not StopsOnce.stopped:

            def stop(records):
                StopsOnce.stopped = True
                raise RuntimeError("stopped for the test")

            log.commit = stop
        return log


def test_each_alert_comes_once_and_at_its_moment(spark, scratch_dir):
    day = dt.datetime(2024, 5, 1)
    at = lambda hour: day + dt.timedelta(hours=hour)
    # Made-up sales: (sale_id, sold at, recorded at, item); line 2 is exported again, line 4 is recorded a day late.
    batches = [
        [(1, 9, 9, "tea"), (2, 10, 10, "tea"), (3, 10, 10, "bun")],
        [(2, 10, 10, "tea"), (4, 11, 35, "tea"), (5, 12, 12, "tea"), (6, 12, 12, "tea")],
        [(7, 13, 13, "tea"), (8, 14, 14, "bun"), (9, 15, 15, None), (10, 15, 15, "soup")],
    ]
    for rows in batches:
        lines = [(n, 1, "B", at(sold), at(recorded), item, None) for n, sold, recorded, item in rows]
        spark.createDataFrame(lines, POS_SALES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/log")
    levels = lambda upper: [0.0, 0.0, 0.5, 1.0, 1.0, upper, upper + 9]
    before = lambda days: (day - dt.timedelta(days=days)).date()
    saved = [
        (1, "tea", before(2), day.date(), levels(1.5)),
        (1, "tea", before(1), day.date(), levels(3.0)[::-1]),
        (2, "tea", before(0), day.date(), levels(1.0)),
        (2, "tea", before(1), day.date(), [float("nan")] * 7),
        (1, "bun", before(1), day.date(), levels(2.0)),
    ]
    limits = upper_ends(spark.createDataFrame(saved, ORIGIN_FORECASTS_SCHEMA))

    run = lambda: start_stream(spark, f"{scratch_dir}/log", f"{scratch_dir}/state", files_per_batch=1, kind=lambda s: StopsOnce(s, limits))
    query, stream = run()
    with pytest.raises(Exception, match="stopped for the test"):
        query.awaitTermination()
    assert stream.alerts(spark).count() == 0
    query, stream = run()
    query.awaitTermination()
    assert [tuple(r) for r in stream.alerts(spark).collect()] == [("tea", day.date(), 1, before(1), 3.0, at(12))]
