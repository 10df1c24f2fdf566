"""Reports, mutations and the undelivered-event buffer on hand-made tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from churnlens.operators import deadletter, lifecycle, quality, reports
from churnlens.schemas import ACCOUNTS, ALERTS, INTERVENTIONS
from tests.conftest import tables_dir

UTC = dt.timezone.utc
NOW = dt.datetime(2026, 11, 1, tzinfo=UTC)
ACTIONS = ("action_id bigint, command string, intervention_id bigint, alert_id bigint, actor string, "
           "outcome string, edited_action string, acted_at timestamp")


def _accounts(spark, rows):
    return spark.createDataFrame([(i, n, Decimal(m), p, ind, NOW, None) for i, n, m, p, ind in rows], ACCOUNTS)


def _alerts(spark, rows):
    return spark.createDataFrame([(i, c, t, s, r, None, st, NOW, None) for i, c, t, s, r, st in rows], ALERTS)


def test_mrr_at_risk_counts_each_account_once(spark):
    acc = _accounts(spark, [("A", "a", "500.00", "pro", None), ("B", "b", "500.00", "pro", None)])
    al = _alerts(spark, [(1, "A", "incident", "high", 80, "open"), (2, "A", "support", "low", 10, "open"),
                         (3, "B", "incident", "high", 80, "open"), (4, "B", "incident", "high", 80, "open")])
    row = reports.mrr_at_risk(al, acc).first()
    assert row.mrr_at_risk == Decimal("1000.00") and row.mrr_at_risk_distinct_values == Decimal("500.00")


def test_no_open_alerts_gives_zeros(spark):
    acc = _accounts(spark, [("A", "a", "500.00", "pro", None)])
    al = _alerts(spark, [(1, "A", "incident", "high", 80, "closed")])
    assert reports.mrr_at_risk(al, acc).first().mrr_at_risk == Decimal("0.00")
    assert tuple(reports.alert_stats(al).first()) == (0,) * 8
    empty_i = spark.createDataFrame([], INTERVENTIONS)
    assert tuple(reports.kpi_summary(al, acc, empty_i).first()) == (Decimal("0.00"), 0, 0, 0, 0)


def test_priority_is_null_for_non_positive_revenue(spark):
    acc = _accounts(spark, [("A", "a", "-1.00", "pro", None), ("B", "b", "0.00", "pro", None)])
    al = _alerts(spark, [(1, "A", "incident", "high", 80, "open"), (2, "B", "incident", "high", 80, "open")])
    got = {r.id: r.priority_score for r in reports.open_alerts(al, acc).collect()}
    assert got == {1: None, 2: 0.0}
    assert [r.id for r in reports.top_alerts(reports.open_alerts(al, acc)).collect()] == [2, 1]


def test_empty_filter_list_does_not_filter(spark):
    acc = _accounts(spark, [("A", "a", "5.00", "pro", None)])
    al = _alerts(spark, [(1, "A", "incident", "low", 10, "open"), (2, "A", "odd", "high", 80, "open")])
    o = reports.open_alerts(al, acc)
    assert reports.filter_alerts(o, [], []).count() == 2
    assert [r.id for r in reports.filter_alerts(o).collect()] == []
    assert {r.id: r.tier for r in reports.route_alerts(o).collect()} == {1: "auto_outreach", 2: "reviewed"}


def test_upsert_accounts(spark):
    acc = _accounts(spark, [("A", "a", "5.00", "pro", "saas"), ("B", "b", "7.00", "pro", "saas")])
    changes = spark.createDataFrame([
        (1, "A", "a2", Decimal("6.00"), "pro", None, NOW, "crm"),
        (2, "A", None, Decimal("9.00"), "pro", "x", NOW + dt.timedelta(minutes=1), "crm"),  # rejected
        (3, "C", "c", Decimal("1.00"), "starter", "y", NOW, "crm"),
        (3, "C", "c", Decimal("1.00"), "starter", "y", NOW, "crm"),
    ], "change_id bigint, customer_id string, name string, mrr decimal(10,2), plan string, industry string, "
       "changed_at timestamp, source string")
    as_of = dt.datetime(2026, 12, 1, tzinfo=UTC)
    got = {r.id: r for r in lifecycle.upsert_accounts(acc, changes, as_of).collect()}
    assert got["A"].name == "a2" and got["A"].industry is None and got["A"].updated_at is not None
    assert got["A"].created_at.year == 2026 and got["B"].updated_at is None
    assert got["C"].created_at == as_of.replace(tzinfo=None) and got["C"].updated_at is None
    assert lifecycle.rejected_account_changes(changes).count() == 1
    seeded = {r.id: r for r in lifecycle.upsert_accounts(acc, changes, as_of, keep_updated_at=True).collect()}
    assert seeded["A"].updated_at is None


def _interventions(spark, ids):
    return spark.createDataFrame([(i, 100 + i, f"act {i}", None, "auto", "pending", None, None, None, NOW)
                                  for i in ids], INTERVENTIONS)


def test_review_commands_apply_in_time_order(spark):
    inter = _interventions(spark, [1, 2, 3])
    t = [NOW + dt.timedelta(seconds=10 * k) for k in range(6)]
    cmds = spark.createDataFrame([
        (1, "approve", 1, None, "ann", None, "edited", t[0]),
        (2, "reject", 1, None, "bob", None, None, t[1]),
        (3, "approve", 1, None, "cy", None, None, t[2]),
        (4, "record_outcome", 2, None, "ann", None, None, t[0]),     # NULL outcome: ignored
        (5, "record_outcome", 2, None, "ann", "retained", None, t[1]),
        (5, "record_outcome", 2, None, "ann", "retained", None, t[1]),  # repeated row
        (6, "approve", 99, None, "ann", None, None, t[0]),            # unknown id
        (7, "close_alert", None, 101, "ann", None, None, t[3]),
    ], ACTIONS)
    alerts = _alerts(spark, [(101, "A", "incident", "high", 80, "open")])
    new_i, new_a, unknown = lifecycle.apply_review_actions(inter, alerts, cmds)
    got = {r.id: r for r in new_i.collect()}
    assert (got[1].status, got[1].approved_by, got[1].action, got[1].outcome) == ("approved", "cy", "edited", "rejected")
    assert (got[2].outcome, got[2].status) == ("retained", "pending")
    assert got[3].status == "pending"
    assert new_a.first().status == "closed"
    assert {r.action_id for r in unknown.collect()} == {6}
    again, _, _ = lifecycle.apply_review_actions(new_i, new_a, cmds)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, new_i.collect()))


def test_merge_detected_alerts_is_idempotent_and_keeps_closed(spark):
    ws = dt.datetime(2026, 10, 5, tzinfo=UTC)
    stored = spark.createDataFrame([
        (1, "A", "incident", "medium", 60, '{"window_start": "2026-10-05T00:00:00.000000Z"}', "closed", NOW, None),
        (2, "A", "incident", "medium", 60, "{'window_start': '2026-10-05T00:00:00.000000Z'}", "open", NOW, None),
    ], ALERTS)
    detected = spark.createDataFrame([("A", "incident", ws, ws + dt.timedelta(hours=1), 96),
                                      ("B", "support", ws, ws + dt.timedelta(days=1), 60)],
                                     "customer_id string, alert_type string, window_start timestamp, "
                                     "window_end timestamp, risk_score int")
    merged = lifecycle.merge_detected_alerts(stored, detected, NOW)
    got = {r.id: r for r in merged.collect()}
    assert got[1].risk_score == 96 and got[1].status == "closed" and got[1].severity == "critical"
    assert got[2].risk_score == 60  # non-JSON details carry no key
    assert len(got) == 3
    again = lifecycle.merge_detected_alerts(merged, detected, NOW)
    assert again.count() == 3


def test_create_interventions_rerun_adds_nothing(spark):
    inter = _interventions(spark, [1])
    cmds = spark.createDataFrame([(7, "action 7", None, "auto")],
                                 "alert_id bigint, action string, ai_reasoning string, approved_by string")
    once = lifecycle.create_interventions(inter, cmds, NOW)
    assert once.count() == 2 and once.where(F.col("alert_id") == 7).first().status == "pending"
    assert lifecycle.create_interventions(once, cmds, NOW).count() == 2


def test_replay_results(spark):
    buf = spark.createDataFrame([(1, "A", "{}", "2026-10-01T00:00:00", 18, "pending", None),
                                 (2, "A", "{}", "2026-10-01T00:00:00", 19, "pending", None),
                                 (3, "A", "{}", "2026-10-01T00:00:00", None, "pending", "x"),
                                 (4, "A", "{}", "2026-10-01T00:00:00", 3, "pending", None)],
                                "id bigint, customer_id string, event_json string, buffered_at string, "
                                "attempts int, status string, last_error string")
    att = spark.createDataFrame([(1, 1, "A", None, NOW, False, "e1"), (2, 2, "A", None, NOW, False, "e2"),
                                 (3, 4, "A", None, NOW, False, "boom"),
                                 (4, 4, "A", None, NOW + dt.timedelta(seconds=1), True, None),
                                 (5, 99, "A", None, NOW, False, "unknown")],
                                "attempt_id bigint, buffer_id bigint, customer_id string, event_json string, "
                                "attempted_at timestamp, delivered boolean, error string")
    got = {r.id: (r.attempts, r.status, r.last_error) for r in deadletter.apply_replay_results(buf, att).collect()}
    assert got == {1: (19, "pending", "e1"), 2: (20, "failed_permanent", "e2"), 3: (None, "pending", "x")}


def test_replay_batch_orders_unparseable_last(spark):
    buf = spark.createDataFrame([(1, "A", "{}", "bad", 0, "pending", None),
                                 (2, "A", "{}", "2026-10-02T00:00:00", None, "pending", None),
                                 (3, "A", "{}", "2026-10-01T00:00:00", 20, "pending", None),
                                 (4, "A", "{}", "2026-10-03T00:00:00", 1, "failed_permanent", None)],
                                "id bigint, customer_id string, event_json string, buffered_at string, "
                                "attempts int, status string, last_error string")
    assert [(r.position, r.id) for r in deadletter.replay_batch(buf).collect()] == [(1, 2), (2, 1)]


def test_knowledge_duplicates_up_to_white_space(spark):
    docs = spark.createDataFrame([(5, " a  b\n"), (3, "a b"), (9, "A b"), (4, "c")], "id bigint, content string")
    assert sorted(map(tuple, quality.knowledge_duplicates(docs).collect())) == [(5, 3)]


def test_constraint_violations_on_odd_tables(spark):
    folder = tables_dir("odd")
    acc, al, inter = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("accounts", "alerts", "interventions"))
    v = quality.constraint_violations(acc, al, inter)
    assert v.groupBy("table_name", "row_key", "rule").count().where(F.col("count") > 1).count() == 0
    orphans = al.join(acc.select(F.col("id").alias("customer_id")), "customer_id", "left_anti").count()
    assert v.where((F.col("table_name") == "alerts") & (F.col("rule") == "missing_parent")).count() == orphans


def test_rejection_can_leave_status_alone(spark):
    inter = _interventions(spark, [1])
    cmds = spark.createDataFrame([(1, "reject", 1, None, "ann", None, None, NOW)], ACTIONS)
    assert lifecycle.record_outcomes(inter, cmds).first().status == "rejected"
    row = lifecycle.record_outcomes(inter, cmds, sync_status=False).first()
    assert (row.status, row.outcome) == ("pending", "rejected")
