"""Monthly outcome metrics, the login-drop boundary, alert query text and a replay cycle."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from churnlens.operators import reports
from churnlens.plans import deadletter
from churnlens.sources.tables import read_table
from tests.conftest import tables_dir

UTC = dt.timezone.utc


def test_outcome_metrics_by_month(spark):
    oct_, nov = dt.datetime(2026, 10, 3, tzinfo=UTC), dt.datetime(2026, 11, 3, tzinfo=UTC)
    hist = spark.createDataFrame([
        (1, "A", Decimal("100.00"), "retained", oct_, oct_ + dt.timedelta(hours=2), oct_),
        (2, "A", Decimal("100.00"), "retained", oct_, oct_ - dt.timedelta(hours=1), oct_),
        (3, "B", Decimal("50.00"), "churned", oct_, None, oct_),
        (4, "B", Decimal("50.00"), "no_response", nov, None, nov),
        (5, "C", Decimal("10.00"), "rejected", nov, None, nov),
    ], "id bigint, customer_id string, mrr decimal(10,2), outcome string, alert_created_at timestamp, "
       "approved_at timestamp, created_at timestamp")
    rows = reports.outcome_metrics(hist).orderBy("month").collect()
    assert [r.month.month for r in rows] == [10, 11]
    assert abs(rows[0].retention_rate - 2 / 3) < 1e-12 and rows[0].mean_response_hours == 0.5
    assert rows[0].mrr_protected == Decimal("100.00") and rows[0].prev_retention_rate is None
    assert rows[1].retention_rate == 0.0 and rows[1].mean_response_hours is None
    assert rows[1].mrr_protected == Decimal("0.00") and abs(rows[1].prev_retention_rate - 2 / 3) < 1e-12


def test_replay_cycle_sends_the_batch_and_removes_it(spark):
    folder = tables_dir("sf0.01")
    before = read_table(spark, folder, "undelivered_events")
    batch = deadletter.replay_batch(spark, folder)
    after = deadletter.dead_letter_replay_cycle(spark, folder)
    assert after.count() == before.count() - batch.count()
    assert after.join(batch.select("id"), "id").count() == 0
    root = spark.conf.get("spark.sql.warehouse.dir")
    sent = spark.read.parquet(f"{root}/churnlens/dead_letter_replay_cycle/sent_messages")
    assert sent.count() >= batch.count()
    assert sent.where(F.col("value").isNull()).count() == 0
