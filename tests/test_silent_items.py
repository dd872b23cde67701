"""Alerts on unsold items: the whole log against SQL, and the same alerts from a stream in pieces."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from spark_demand.sources.tables import POS_SALES_SCHEMA
from spark_demand.streaming.daily_demand_stream import start_stream
from spark_demand.streaming.silent_items import SILENT_ITEM_ALERTS_SQL, SilentItemStream, silent_item_alerts
from tests.oracle import assert_matches, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_match_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_matches(silent_item_alerts(spark, root), SILENT_ITEM_ALERTS_SQL, root)


class StopsOnce(SilentItemStream):
    """Fails in its third batch after the counts are saved, as if the machine went down."""

    stopped = False

    def _reached(self, spark):
        if self._steps(spark).read().count() == 2 and not StopsOnce.stopped:
            StopsOnce.stopped = True
            raise RuntimeError("stopped for the test")
        return super()._reached(spark)


def test_a_stream_in_pieces_gives_the_same_alerts_after_a_stop(spark, scratch_dir):
    draw = random.Random(11)
    start = dt.datetime(2024, 1, 1, 12)
    # Made-up log: items sold on most days, with silences that grow; some lines come late.
    lines = []
    for item, silences in {"tea": [(50, 53), (60, 70), (90, 92)], "bun": [(40, 41), (80, 120)], "차": [(48, 130)], "new": [(0, 95)]}.items():
        for day in range(120):
            if not any(a <= day < b for a, b in silences):
                at = start + dt.timedelta(days=day)
                lines.append((len(lines), 1, "B", at, at + dt.timedelta(days=draw.choice([0, 0, 1, 2, 5])), item, None))
    lines.sort(key=lambda r: r[4])
    root = f"{scratch_dir}/pos_sales.parquet"
    for k in range(0, len(lines), 100):
        part = spark.createDataFrame(lines[k : k + 100], POS_SALES_SCHEMA).coalesce(1)
        part.write.mode("append").parquet(root)

    run = lambda: start_stream(spark, root, f"{scratch_dir}/state", files_per_batch=1, kind=StopsOnce)
    query, _ = run()
    with pytest.raises(Exception, match="stopped for the test"):
        query.awaitTermination()
    query, stream = run()
    query.awaitTermination()
    early = stream.alerts(spark).count()
    got = sorted(tuple(r) for r in stream.alerts_at_end(spark).collect())
    _, want = duckdb_rows(SILENT_ITEM_ALERTS_SQL.replace("pos_sales", f"read_parquet('{root}/*.parquet')"), scratch_dir + "/none")
    assert got == sorted(want) and 0 < early <= len(got)
    assert {r[0] for r in got} == {"tea", "bun", "차"}
