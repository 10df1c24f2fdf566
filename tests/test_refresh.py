"""Daily refreshes and recovery from an outage give what a full detection would."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from churnlens.operators import deadletter as dl
from churnlens.plans import deadletter
from churnlens.sources.store import job_table_path, read_every_version, read_version, write_table
from tests.helpers import UTC, event, iso, messages

KEY_AND_SCORE = ["customer_id", "alert_type", "window_start", "window_end", "risk_score"]
BUFFER = ("id bigint, customer_id string, event_json string, buffered_at string, attempts int, "
          "status string, last_error string")


def alerts_of(df):
    return sorted(tuple(r) for r in df.select(*KEY_AND_SCORE).collect())


@pytest.fixture(scope="module")
def arrivals(spark):
    """Made-up messages of four days; some tell of events from weeks before, one of next month."""
    draw, bodies, days = random.Random(5), [], []
    for day, oldest in [(6, 2), (7, 1), (9, 40), (20, 3)]:
        for _ in range(40):
            happened = dt.datetime(2026, 10, day, tzinfo=UTC) - dt.timedelta(hours=draw.randrange(24 * oldest) // 9 * 9)
            kind = draw.choice(["error", "support_ticket", "login"])
            bodies.append(event(draw.choice(["C-1", "C-2"]), kind, happened, open_hours=draw.choice([None, 30])))
            days.append(day)
        bodies.append("no event")
        days.append(day)
    bodies.append(event("C-1", "login", dt.datetime(2026, 11, 15, tzinfo=UTC)))
    days.append(9)
    day = F.element_at(F.array(*map(F.lit, days)), F.col("offset").cast("int") + 1)
    rows = messages(spark, bodies).withColumn("timestamp", F.make_timestamp(F.lit(2026), F.lit(10), day, F.lit(23), F.lit(59), F.lit(59)))
    return rows.cache()


def broker(batch):
    refused = F.col("customer_id") == "C-7"
    return batch.withColumns({"delivered": ~refused, "error": F.when(refused, F.lit("refused"))})


@pytest.mark.parametrize("n", [None, 3])
def test_outage_recovery_sends_all_it_can_once_and_corrects_alerts(spark, tmp_path, n):
    start, state = dt.datetime(2026, 10, 5, 10, tzinfo=UTC), f"outage-{uuid.uuid4().hex}"
    known = [event("C-1", "error", start), event("C-1", "error", start)]
    missed = [event("C-1", "error", start + dt.timedelta(minutes=m)) for m in range(4)]
    messages(spark, known).write.parquet(str(tmp_path / "event_messages.parquet"))
    texts = [r.value.decode() for r in messages(spark, missed).orderBy("offset").collect()]
    rows = [(i, "C-1", text, iso(start)[:-1], None, "pending", None) for i, text in enumerate(texts)]
    rows += [(10, "C-7", texts[0], None, 17, "pending", "old"), (11, "C-1", "no event", None, 0, "pending", None),
             (12, "C-1", texts[0], None, 20, "failed_permanent", "old"), (13, "C-1", texts[0], None, 1, "held", "old")]
    buffer = spark.createDataFrame(rows, BUFFER)
    buffer.write.parquet(str(tmp_path / "undelivered_events.parquet"))
    # An earlier run was lost after the broker had taken event 0 and before the buffer was written.
    write_table(broker(dl.sendable(buffer).where("id = 0").select("id", "customer_id", "event_json", "attempts")),
                job_table_path(spark, state, "replay_results"))

    changes = deadletter.outage_recovery(spark, str(tmp_path), broker, state, n).collect()
    assert changes and {(r.alert_type, r.risk_before, r.change) for r in changes} == {("incident", None, "new")}
    assert max(r.risk_after for r in changes) == 72                          # six errors
    left = read_version(spark, job_table_path(spark, state, "undelivered_events")).orderBy("id").collect()
    assert [(r.id, r.attempts, r.status, r.last_error) for r in left] == [
        (10, 20, "failed_permanent", "refused"), (12, 20, "failed_permanent", "old"), (13, 1, "held", "old")]
    sent = read_every_version(spark, job_table_path(spark, state, "replay_results")).groupBy("id").count().collect()
    assert {r.id: r["count"] for r in sent} == {0: 1, 1: 1, 2: 1, 3: 1, 10: 3, 11: 1}
    rejected = read_version(spark, job_table_path(spark, state, "rejected_messages")).collect()
    assert [(r.offset, r.reason) for r in rejected] == [(11, "not_json")]
