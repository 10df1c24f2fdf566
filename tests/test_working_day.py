"""Jobs that share a state see what the others wrote."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal
from churnlens.plans import deadletter, interventions, lifecycle
from churnlens.sources.store import JobTables
from churnlens.sources.tables import Tables
from tests.conftest import tables_dir
from tests.test_recovery import embedder

FOLDER = "sf0.001"


def writer():
    """A made-up text model."""
    return lambda prompt: "We can help. Confidence: 80"


def test_decisions_and_account_changes_reach_the_next_job(spark):
    folder, state = tables_dir(FOLDER), f"shared-{uuid.uuid4().hex}"
    approved = {r.id: r for r in lifecycle.approve_interventions(spark, folder, state).collect()}
    closed = {r.id for r in lifecycle.close_alerts(spark, folder, state).where("status = 'closed'").collect()}
    changed = {r.id: r.mrr for r in lifecycle.upsert_accounts(spark, folder, state=state).collect()}
    lifecycle.record_outcomes(spark, folder, state)
    t, before = JobTables(spark, folder, state), Tables(spark, folder)
    assert {r.id: r.approved_by for r in t.interventions.collect()} == {k: r.approved_by for k, r in approved.items()}
    assert {r.id for r in t.alerts.where("status = 'closed'").collect()} == closed
    assert {r.id: r.mrr for r in t.accounts.collect()} == changed != {r.id: r.mrr for r in before.accounts.collect()}


def test_each_replay_cycle_takes_the_next_events(spark):
    folder, state = tables_dir(FOLDER), f"replay-{uuid.uuid4().hex}"
    left = [{r.id for r in deadletter.dead_letter_replay_cycle(spark, folder, n=3, state=state).collect()}
            for _ in range(2)]
    everything = {r.id for r in Tables(spark, folder).undelivered_events.collect()}
    assert left[1] < left[0] < everything and len(everything) - len(left[1]) == 6


def test_unanswered_customers_are_escalated_once(spark):
    folder, state = tables_dir("sf0.01"), f"escalation-{uuid.uuid4().hex}"
    first = interventions.escalate_unanswered(spark, folder, writer, embedder, state=state).collect()
    t = JobTables(spark, folder, state)
    new = t.alerts.join(Tables(spark, folder).alerts.select("id"), "id", "left_anti").join(
        t.interventions.selectExpr("alert_id AS id", "approved_by", "status AS draft"), "id").collect()
    assert first and {r.customer_id for r in first} == {r.customer_id for r in new}
    assert {(r.severity, r.status, r.approved_by, r.draft) for r in new} == {
        ("high", "open", "pending_human_review", "pending")}
    assert not interventions.escalate_unanswered(spark, folder, writer, embedder, state=state).collect()


def test_repeating_a_working_day_drafts_nothing(spark):
    folder, state = tables_dir(FOLDER), f"day-{uuid.uuid4().hex}"
    day = dt.datetime(2026, 11, 9, tzinfo=dt.timezone.utc)
    first, again = (sorted(interventions.recovery_day(spark, folder, writer, embedder, day, state).collect())
                    for _ in range(2))
    assert sum(r.auto_drafts + r.reviewed_drafts for r in first) > 0
    assert [r[:5] for r in first] == [r[:5] for r in again]
    assert not any(r.auto_drafts or r.reviewed_drafts for r in again)
