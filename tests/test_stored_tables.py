"""Versions of stored tables, strict message decoding, model caching and inactivity gaps."""

from __future__ import annotations

import datetime as dt
import uuid
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnlens.operators import reports
from churnlens.plans import interventions
from churnlens.sources.store import job_table_path, latest_version, read_version, write_table
from churnlens.sources.tables import read_table
from churnlens.streaming.inactivity import _first_and_last_of_day
from tests.conftest import tables_dir


def test_a_table_can_be_replaced_by_a_job_that_reads_it(spark, tmp_path):
    path = str(tmp_path / "t")
    with pytest.raises(FileNotFoundError):
        read_version(spark, path)
    write_table(spark.range(3), path)
    write_table(read_version(spark, path).where("id > 0"), path)
    assert sorted(r.id for r in read_version(spark, path).collect()) == [1, 2]
    with pytest.raises(Exception):
        write_table(spark.range(3).select(F.raise_error(F.lit("made to fail"))), path)
    assert read_version(spark, path).count() == 2 and latest_version(spark, path).endswith("v00000002")


# Made-up messages: valid JSON objects, and near misses.
BODY = '"customer_id":"C-1","event_type":"login","timestamp":"2026-10-05T00:00:00Z"'


def test_second_outreach_run_drafts_only_what_failed(spark):
    def failing():
        def reply(prompt):
            if zlib.crc32(prompt.encode()) % 2:
                raise RuntimeError("made to fail")
            return "first"
        return reply

    folder, state = tables_dir("sf0.01"), f"outreach-{uuid.uuid4().hex}"
    first = interventions.auto_outreach(spark, folder, failing, state=state).select("alert_id").collect()
    failed = {r.id for r in read_version(spark, job_table_path(spark, state, "replies")).where("text IS NULL").collect()}
    second = interventions.auto_outreach(spark, folder, lambda: lambda prompt: "second", state=state)
    assert first and failed and {r.alert_id for r in second.collect()} == failed
    assert not failed & {r.alert_id for r in first}
    assert interventions.auto_outreach(spark, folder, failing, state=state).count() == 0


def test_new_alerts_get_vectors_once(spark):
    def factory():
        return lambda texts: np.array([[len(t) + 1.0] * 384 for t in texts])

    folder, state = tables_dir("sf0.001"), f"vectors-{uuid.uuid4().hex}"
    before = read_table(spark, folder, "alert_vectors")
    first = interventions.embed_alerts(spark, folder, factory, state=state)
    opened = reports.open_alerts(read_table(spark, folder, "alerts"), read_table(spark, folder, "accounts"))
    assert opened.join(first.where("model = 'text-embed-384-v2'"), opened.id == first.alert_id, "left_anti").count() == 0
    assert before.join(first, "alert_id", "left_anti").count() == 0
    assert first.count() == first.select("alert_id").distinct().count()
    again = interventions.embed_alerts(spark, folder, factory, as_of=dt.datetime(2027, 1, 1), state=state)
    assert again.exceptAll(first).count() == 0 and again.count() == first.count()


def test_feed_by_tier_is_a_prefix_of_the_full_ranking(spark):
    rows = [(1, "A", "low", 5.0), (2, "A", "medium", 5.0), (3, "B", "low", None), (4, "B", "high", 1.0),
            (5, "B", "HIGH", 9.0), (6, "C", "critical", 7.0)]
    alerts = spark.createDataFrame(rows, "id long, customer_id string, severity string, priority_score double")
    done = spark.createDataFrame([(6,)], "alert_id long")
    full = [(r.tier, r["rank"], r.id) for r in reports.alert_feed_by_tier(alerts, done).collect()]
    assert sorted(full) == [("auto_outreach", 1, 1), ("auto_outreach", 2, 2), ("auto_outreach", 3, 3), ("reviewed", 1, 4)]
    top = [(r.tier, r["rank"], r.id) for r in reports.alert_feed_by_tier(alerts, done, n=1).collect()]
    assert sorted(top) == [("auto_outreach", 1, 1), ("reviewed", 1, 4)]


def test_a_busy_day_is_reduced_to_its_ends():
    day = 86_400_000_000
    frame = pd.DataFrame({"customer_id": ["a"] * 5 + ["b"], "event_us": [3, 1, 2, day + 4, day + 5, 7]})
    (ends,) = _first_and_last_of_day(iter([frame]))
    assert sorted(map(tuple, ends.values.tolist())) == [("a", 1), ("a", 3), ("a", day + 4), ("a", day + 5), ("b", 7)]
