"""One draft for each burst of trouble, and no answered prompt sent twice."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from churnlens.operators.episodes import alert_episodes
from churnlens.plans.episodes import episode_outreach
from churnlens.sources.store import job_table_path, read_version
from tests.conftest import tables_dir
from tests.helpers import T0, event, messages
from tests.test_recovery import embedder

HOUR = dt.timedelta(hours=1)


def test_windows_that_overlap_by_way_of_others_are_one_episode(spark):
    spans = [("a", 0, 2, 60), ("a", 1, 9, 72), ("a", 3, 4, 99), ("a", 8, 10, 60), ("a", 10, 11, 60), ("a", 20, 21, 60),
             ("b", 1, 3, 40), ("b", 1, 3, 40)]
    rows = [(c, "incident", T0 + a * HOUR, T0 + b * HOUR, score) for c, a, b, score in spans]
    alerts = spark.createDataFrame(
        rows, "customer_id string, alert_type string, window_start timestamp, window_end timestamp, risk_score int")
    hour = (F.unix_timestamp("episode_start") - int(T0.timestamp())) / 3600
    got = {tuple(r) for r in alert_episodes(alerts).select(
        "customer_id", hour.cast("int"), "windows", "risk_score", "severity").collect()}
    assert got == {("a", 0, 4, 99, "critical"), ("a", 10, 1, 60, "medium"), ("a", 20, 1, 60, "medium"),
                   ("b", 1, 2, 40, "medium")}


class Noting:
    """A made-up text model that writes down its calls, and ends its task at the one named ``last``."""

    takes_key = True
    cache_key = "tests.noting"

    def __init__(self, path, last=None):
        self.path, self.last = path, last

    def __call__(self, prompt, request_key):
        if prompt == self.last:
            raise SystemExit("the task is lost")
        with open(self.path, "a") as calls:
            calls.write(f"{request_key}\n")
        if prompt == "p3":
            raise ValueError("no answer")
        return f" reply to {prompt} "


def test_a_burst_gets_one_draft_also_when_it_goes_on(spark):
    customer = spark.read.parquet(f"{tables_dir('sf0.001')}/accounts.parquet").first().id
    minutes = lambda *at: [event(customer, ts=T0 + dt.timedelta(minutes=m), event_id=str(m)) for m in at]
    state, folder = f"episodes-{uuid.uuid4().hex}", tables_dir("sf0.001")
    writer = lambda: lambda prompt: "We can help. Confidence: 80"

    def run(*at):
        rows = episode_outreach(spark, folder, writer, embedder, state, messages=messages(spark, minutes(*at))).collect()
        return rows, read_version(spark, job_table_path(spark, state, "interventions")).collect()

    rows, drafts = run(0, 5, 10, 15, 20)
    assert [(r.windows > 1, r.severity, r.approved_by) for r in rows] == [(True, "medium", "auto")] and len(drafts) == 1
    assert [r.status for r in read_version(spark, job_table_path(spark, state, "episode_alerts")).collect()] == ["closed"]
    longer, again = run(-20, 0, 5, 10, 15, 20, 50, 55, 60)
    assert len(longer) == 1 and longer[0].episode_start < rows[0].episode_start and longer[0].approved_by == "auto"
    assert {r.id for r in again} == {r.id for r in drafts}
