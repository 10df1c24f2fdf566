"""Recovery runs that build on each other, retained cases in the knowledge base, and merged alerts."""

from __future__ import annotations

import datetime as dt
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators import lifecycle
from churnlens.plans import interventions
from churnlens.schemas import INTERVENTIONS
from churnlens.sources.store import  write_table
from churnlens.sources.tables import Tables
from tests.conftest import tables_dir

DAY = dt.datetime(2026, 11, 5, tzinfo=dt.timezone.utc)


def embedder():
    """A made-up embedding model: letter counts."""
    return lambda texts: np.array([[t.count(chr(97 + i % 26)) + 0.01 * (i + 1) for i in range(384)] for t in texts])


class FailsForSome:
    """A made-up text model that fails for customers whose id ends in 1."""

    takes_key = True

    def __call__(self, prompt, request_key):
        if request_key.endswith("1"):
            raise RuntimeError("made to fail")
        return "help. Confidence: 80"


def test_each_unhandled_alert_gets_one_intervention_over_two_runs(spark):
    folder, state = tables_dir("sf0.001"), f"recovery-{uuid.uuid4().hex}"
    interventions.recover(spark, folder, FailsForSome, embedder, DAY, state)
    middle = interventions.handled_alerts(spark, folder, state).collect()
    interventions.recover(spark, folder, lambda: lambda prompt: "second", embedder, DAY + dt.timedelta(days=1), state)
    rows = interventions.handled_alerts(spark, folder, state).collect()
    t = Tables(spark, folder)
    known, handled = {r.id for r in t.accounts.collect()}, {r.alert_id for r in t.interventions.collect()}
    was_open = {r.id for r in middle if r.status == "open" or r.approved_by}
    assert len(rows) == len({r.id for r in rows}) == len(middle)
    for r in rows:
        due = r.id in was_open and r.customer_id in known and r.id not in handled
        assert (r.approved_by is not None) == due
        if due:
            low = r.severity in ("low", "medium")
            assert (r.approved_by, r.status) == (("auto", "closed") if low else ("pending_human_review", "open"))
            assert r.handled_at.day == (6 if r.customer_id.endswith("1") else 5)


def test_merged_alerts_keep_every_intervention(spark):
    t = Tables(spark, tables_dir("sf0.01"))
    alerts, kept = lifecycle.consolidate_alerts(t.alerts, t.interventions)
    assert alerts.agg(F.sum("merged_alerts")).first()[0] == t.alerts.count()
    assert kept.count() == t.interventions.count()

    def unknown(rows, known):
        return rows.join(known.select(F.col("id").alias("alert_id")), "alert_id", "left_anti").count()

    assert unknown(kept, alerts) == unknown(t.interventions, t.alerts)
    again, _ = lifecycle.consolidate_alerts(alerts.drop("merged_alerts"), kept)
    assert again.where("merged_alerts > 1").count() == 0 and again.count() == alerts.count()


def test_an_intervention_survives_a_collision_of_ids(spark, tmp_path):
    command = spark.createDataFrame([(7, "call", None, "auto")], "alert_id long, action string, ai_reasoning string, approved_by string")
    none = spark.createDataFrame([], INTERVENTIONS)
    (own,) = lifecycle.create_interventions(none, command, DAY).collect()
    # Made up: another alert's intervention already holds the id that this command hashes to.
    taken = lifecycle.create_interventions(none, command, DAY).withColumn("alert_id", F.lit(8).cast("long"))
    once = write_table(lifecycle.create_interventions(taken, command, DAY), str(tmp_path / "interventions"))
    assert {r.alert_id for r in once.collect()} == {7, 8} and once.select("id").distinct().count() == 2
    assert own.id in {r.id for r in once.collect()}
    assert lifecycle.create_interventions(once, command, DAY).count() == 2
