"""Reviewer commands give the same tables as applying them one by one in time order."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings, strategies as st

from churnlens.operators import lifecycle
from churnlens.schemas import ALERTS, INTERVENTIONS

UTC = dt.timezone.utc
NOW = dt.datetime(2026, 11, 1, tzinfo=UTC)
ACTIONS = ("action_id bigint, command string, intervention_id bigint, alert_id bigint, actor string, "
           "outcome string, edited_action string, acted_at timestamp")

command = st.tuples(
    st.sampled_from(["approve", "reject", "record_outcome", "close_alert"]),
    st.integers(min_value=1, max_value=4),                 # target id (4 does not exist)
    st.integers(min_value=0, max_value=3),                 # time step: ties are common
    st.sampled_from(["ann", "Bob ", "cy"]),
    st.sampled_from([None, "retained", "churned"]),
    st.sampled_from([None, "edited text"]),
)


def sequential(commands):
    """Brute force: apply commands one at a time in (acted_at, action_id) order."""
    inter = {i: {"action": f"act {i}", "approved_by": "auto", "status": "pending", "outcome": None,
                 "approved_at": None, "outcome_at": None} for i in (1, 2, 3)}
    alerts = {i: {"status": "open", "updated_at": None} for i in (1, 2, 3)}
    for aid, cmd, target, at, actor, outcome, edited in sorted(commands, key=lambda c: (c[3], c[0])):
        if cmd == "close_alert":
            if target in alerts:
                alerts[target] = {"status": "closed", "updated_at": at}
            continue
        row = inter.get(target)
        if row is None:
            continue
        if cmd == "approve":
            row.update(status="approved", approved_by=actor, approved_at=at)
            if edited is not None:
                row["action"] = edited
        elif cmd == "reject":
            row.update(outcome="rejected", status="rejected", outcome_at=at)
        elif outcome is not None:
            row.update(outcome=outcome, outcome_at=at)
    return inter, alerts


@settings(max_examples=10, deadline=None)
@given(st.lists(command, min_size=1, max_size=25))
def test_commands_match_one_by_one(spark, drawn):
    rows = []
    for n, (cmd, target, step, actor, outcome, edited) in enumerate(drawn, start=1):
        at = (NOW + dt.timedelta(seconds=10 * step)).replace(tzinfo=None)
        is_alert = cmd == "close_alert"
        rows.append((n, cmd, None if is_alert else target, target if is_alert else None, actor, outcome, edited, at))
    rows += rows[:2]  # repeated rows change nothing
    commands = spark.createDataFrame(rows, ACTIONS)
    inter = spark.createDataFrame([(i, 100 + i, f"act {i}", None, "auto", "pending", None, None, None, NOW)
                                   for i in (1, 2, 3)], INTERVENTIONS)
    alerts = spark.createDataFrame([(i, "A", "incident", "high", 80, None, "open", NOW, None) for i in (1, 2, 3)],
                                   ALERTS)
    new_i, new_a, _ = lifecycle.apply_review_actions(inter, alerts, commands)
    want_i, want_a = sequential([(r[0], r[1], r[2] if r[2] is not None else r[3], r[7], r[4], r[5], r[6])
                                 for r in rows])
    got_i = {r.id: {k: r[k] for k in want_i[1]} for r in new_i.collect()}
    got_a = {r.id: {"status": r.status, "updated_at": r.updated_at} for r in new_a.collect()}
    assert got_i == want_i
    assert got_a == want_a
