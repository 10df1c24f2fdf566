"""Streams against hand-made messages and alerts: late logins, failed drafts and closures."""

from __future__ import annotations

import datetime as dt
from churnlens.schemas import EVENT_MESSAGES
from churnlens.streaming import inactivity
from tests.conftest import tables_dir
from tests.helpers import T0, event, messages


def test_customers_share_a_bounded_number_of_state_groups(spark, tmp_path):
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")

    def run(bodies):
        messages(spark, bodies).coalesce(1).write.mode("append").parquet(topic)
        query = inactivity.start_inactivity_monitor(
            spark.readStream.schema(EVENT_MESSAGES).parquet(topic), out, str(tmp_path / "checkpoint"),
            trigger={"processingTime": "0 seconds"}, groups=4)
        query.processAllAvailable()
        groups = max(p.stateOperators[0].numRowsTotal for p in query.recentProgress)
        query.stop()
        found = spark.read.parquet(out).selectExpr("customer_id", "date_diff(DAY, timestamp'2026-10-01', last_event_ts)")
        return groups, sorted(map(tuple, found.collect()))

    def day(n, customers):
        return [event(f"C{c}", "login", T0 + dt.timedelta(days=n)) for c in customers]

    start = (T0.replace(tzinfo=None) - dt.datetime(2026, 10, 1)).days
    groups, gaps = run(day(0, range(40)) + day(5, range(20)))
    assert groups <= 4 and gaps == []
    # Customers 20 to 29 come back after their gap, 30 to 39 stay away.
    groups, gaps = run(day(9, range(30)))
    assert groups <= 4 and gaps == [(f"C{c}", start) for c in range(20, 40)]
    assert run(day(20, [0]))[1] == sorted(gaps + [(f"C{c}", start + 9) for c in range(30)])
