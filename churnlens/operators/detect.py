"""Churn-signal detectors over parsed events and their window aggregates.

Three rule detectors score windows (error bursts, support overload, silent churn) and are
unioned into alerts keyed by (customer_id, alert_type, window_start). Event-level detectors
flag critical failures, SLA breaches, login drops and inactivity.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, functions as F

from churnlens.functions import scoring
from churnlens.operators.windows import (
    GROUP_KEYS, error_windows_from_panes, login_windows_from_panes, pane_table,
    ticket_windows_from_panes)
from churnlens.sources.store import stored

ALERT_KEY = ["customer_id", "alert_type", "window_start"]

# Rule thresholds: an incident needs at least 5 errors in a window, support load at
# least 3 tickets, silent churn at most 3 logins.
INCIDENT_MIN_ERRORS = 5
SUPPORT_MIN_TICKETS = 3
SILENT_CHURN_MAX_LOGINS = 3


def evidence(error_count=None, error_types=None, ticket_count=None, max_open_hours=None,
             login_count=None, avg_features_used=None) -> Column:
    """The counts behind an alert, one struct layout for every detector (fields a detector
    does not use are NULL and vanish from its JSON)."""
    def c(v, t):
        return (F.col(v) if isinstance(v, str) else F.lit(None)).cast(t)
    return F.struct(c(error_count, "bigint").alias("error_count"),
                    c(error_types, "array<string>").alias("error_types"),
                    c(ticket_count, "bigint").alias("ticket_count"),
                    c(max_open_hours, "int").alias("max_open_hours"),
                    c(login_count, "bigint").alias("login_count"),
                    c(avg_features_used, "double").alias("avg_features_used"))


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    return F.lit(value)


def detect_incidents(windows: DataFrame, min_errors: int = INCIDENT_MIN_ERRORS) -> DataFrame:
    """Error windows with at least ``min_errors`` errors, scored 12 per error (max 100)."""
    score = scoring.incident_score("error_count")
    return (windows.where(F.col("error_count") >= min_errors)
            .select("window_start", "window_end", *GROUP_KEYS, "error_count", "error_types",
                    F.lit("incident").alias("alert_type"), score.alias("risk_score"),
                    evidence(error_count="error_count", error_types="error_types").alias("evidence"))
            .withColumn("severity", scoring.severity_for_score("risk_score")))


def detect_support_load(windows: DataFrame, min_tickets: int = SUPPORT_MIN_TICKETS,
                        aged_hours: int = 24) -> DataFrame:
    """Ticket windows with at least ``min_tickets`` tickets, scored 20 per ticket plus 20
    when one was open over ``aged_hours`` (max 100)."""
    score = scoring.support_score("ticket_count", "max_open_hours", aged_hours)
    return (windows.where(F.col("ticket_count") >= min_tickets)
            .select("window_start", "window_end", *GROUP_KEYS, "ticket_count", "max_open_hours",
                    F.lit("support").alias("alert_type"), score.alias("risk_score"),
                    evidence(ticket_count="ticket_count", max_open_hours="max_open_hours").alias("evidence"))
            .withColumn("severity", scoring.severity_for_score("risk_score")))


def observation_bounds(events: DataFrame, ts_from: str = "event_ts",
                       ts_to: str | None = None) -> tuple[dt.datetime, dt.datetime]:
    """Day start of the earliest event and the day start after the latest.

    A one-row aggregate; only the two instants reach the driver. ``events`` may also be a
    pane table, with the earliest and latest times in ``ts_from`` and ``ts_to``.
    """
    row = events.agg(F.date_trunc("day", F.min(ts_from)).alias("lo"),
                     (F.date_trunc("day", F.max(ts_to or ts_from)) + F.expr("INTERVAL 1 DAY")).alias("hi")).first()
    return row["lo"], row["hi"]


def detect_silent_churn(windows: DataFrame, obs_start, obs_end,
                        max_logins: int = SILENT_CHURN_MAX_LOGINS) -> DataFrame:
    """Login windows with at most ``max_logins`` logins that lie wholly inside the
    observation period ``[obs_start, obs_end)``, scored 100 less 5 per login.

    Windows cut by either edge of the observed data are partial and would overstate
    silence, so they are left out. A customer with no login in a window forms no row
    (see :func:`detect_inactivity` for that case).
    """
    score = scoring.silent_churn_score("login_count")
    inside = (F.col("window_start") >= _ts(obs_start)) & (F.col("window_end") <= _ts(obs_end))
    return (windows.where((F.col("login_count") <= max_logins) & inside)
            .select("window_start", "window_end", *GROUP_KEYS, "login_count", "avg_features_used",
                    F.lit("silent_churn").alias("alert_type"), score.alias("risk_score"),
                    evidence(login_count="login_count", avg_features_used="avg_features_used").alias("evidence"))
            .withColumn("severity", scoring.severity_for_score("risk_score")))


def combine_alerts(*signals: DataFrame, with_evidence: bool = False) -> DataFrame:
    """Union detector outputs into one row per alert key.

    When changes of name, MRR or plan split a key over several groups, the highest
    score wins; severity follows the score. With ``with_evidence`` the winning group's
    evidence is kept too (ties broken by the evidence itself, so the pick is repeatable);
    that needs a sort-based aggregate, while the score alone is a hash aggregate.
    """
    cols = ["customer_id", "alert_type", "window_start", "window_end", "risk_score"]
    if with_evidence:
        cols.append("evidence")
    union = signals[0].select(*cols)
    for s in signals[1:]:
        union = union.unionByName(s.select(*cols))
    grouped = union.groupBy(*ALERT_KEY, "window_end")
    if not with_evidence:
        return (grouped.agg(F.max("risk_score").alias("risk_score"))
                .select(*ALERT_KEY, "window_end", "risk_score",
                        scoring.severity_for_score("risk_score").alias("severity")))
    best = F.max(F.struct(F.col("risk_score"), F.col("evidence"))).alias("best")
    return (grouped.agg(best)
            .select(*ALERT_KEY, "window_end", F.col("best.risk_score").alias("risk_score"),
                    scoring.severity_for_score("best.risk_score").alias("severity"),
                    F.col("best.evidence").alias("evidence")))


def detect_alerts(events: DataFrame, obs_start=None, obs_end=None, with_evidence: bool = False) -> DataFrame:
    """All three detectors over parsed events, one row per alert key.

    The events are reduced once to a pane table shared by the three detectors (and by the
    observation bounds when they are not given), which is
    written once; it is far smaller than the events it summarises.
    """
    return alerts_from_panes(stored(pane_table(events), "panes"), obs_start, obs_end, with_evidence)


def alerts_from_panes(panes: DataFrame, obs_start=None, obs_end=None, with_evidence: bool = False) -> DataFrame:
    """:func:`detect_alerts` from stored panes, which may come from several runs: panes of the
    same time and customer add up."""
    if obs_start is None or obs_end is None:
        lo, hi = observation_bounds(panes, "first_ts", "last_ts")
        obs_start = lo if obs_start is None else obs_start
        obs_end = hi if obs_end is None else obs_end
    return combine_alerts(
        detect_incidents(error_windows_from_panes(panes)),
        detect_support_load(ticket_windows_from_panes(panes)),
        detect_silent_churn(login_windows_from_panes(panes), obs_start, obs_end),
        with_evidence=with_evidence,
    )


def peak_alerts(alerts: DataFrame) -> DataFrame:
    """One row per (customer_id, alert_type): the peak score, the earliest window start
    reaching it, and how many alert keys the pair has."""
    # max over (score, -start) picks the highest score and, among equal scores, the
    # earliest window in one aggregate pass.
    peak = F.max(F.struct(F.col("risk_score"), (-F.unix_micros("window_start")).alias("neg_start")))
    return (alerts.groupBy("customer_id", "alert_type")
            .agg(peak.alias("p"), F.count(F.lit(1)).alias("windows"))
            .select("customer_id", "alert_type", F.col("p.risk_score").alias("risk_score"),
                    scoring.severity_for_score("p.risk_score").alias("severity"),
                    F.timestamp_micros(-F.col("p.neg_start")).alias("first_peak_start"),
                    "windows"))


def detect_critical_failures(events: DataFrame) -> DataFrame:
    """Error events of severity exactly 'critical', as incident signals."""
    return (events.where((F.col("event_type") == "error") & (F.col("severity") == "critical"))
            .select("partition", "offset", "customer_id", "event_ts", "error_type"))


def detect_sla_breaches(events: DataFrame, hours: int = 24,
                        severities: tuple[str, ...] = ("high", "critical")) -> DataFrame:
    """High or critical support tickets open at least ``hours`` hours."""
    return (events.where((F.col("event_type") == "support_ticket")
                         & F.col("severity").isin(*severities)
                         & (F.col("open_hours") >= hours))
            .select("partition", "offset", "customer_id", "event_ts", "open_hours", "severity"))


def detect_login_drop(events: DataFrame, as_of, ratio: float = 0.8, days: int = 7) -> DataFrame:
    """Customers whose logins in ``[as_of - days, as_of)`` fell by at least ``ratio`` from
    the ``days`` before that (which must hold at least one login)."""
    t = _ts(as_of)
    recent_from = t - F.expr(f"INTERVAL {days} DAYS")
    previous_from = t - F.expr(f"INTERVAL {2 * days} DAYS")
    ts = F.col("event_ts")
    logins = events.where((F.col("event_type") == "login") & (ts >= previous_from) & (ts < t))
    counts = logins.groupBy("customer_id").agg(
        F.count_if(ts >= recent_from).alias("recent_logins"),
        F.count_if(ts < recent_from).alias("previous_logins"))
    # The kept share is exact decimal arithmetic: in binary floating point 1 - 0.8 is
    # slightly below 0.2, which would miss a drop of exactly 80%.
    kept_share = F.lit(Decimal(1) - Decimal(str(ratio)))
    return (counts.where((F.col("previous_logins") > 0)
                         & (F.col("recent_logins") <= F.col("previous_logins") * kept_share))
            .select("customer_id", "previous_logins", "recent_logins",
                    (F.lit(1.0) - F.col("recent_logins") / F.col("previous_logins")).alias("drop_ratio")))


def detect_inactivity(accounts: DataFrame, events: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Accounts whose latest event before ``as_of`` is at or before ``as_of - days``,
    including accounts never seen (``last_event_ts`` NULL)."""
    t = _ts(as_of)
    last = (events.where(F.col("event_ts") < t).groupBy("customer_id")
            .agg(F.max("event_ts").alias("last_event_ts")))
    joined = accounts.select(F.col("id").alias("customer_id")).join(last, "customer_id", "left")
    return joined.where(F.col("last_event_ts").isNull()
                        | (F.col("last_event_ts") <= t - F.expr(f"INTERVAL {days} DAYS")))


def dedupe_events(events: DataFrame, broker_ts_col: str = "broker_ts") -> DataFrame:
    """One row per non-NULL ``event_id``: the copy first seen by the broker (then lowest
    partition, then offset). Rows without an event id are all kept.

    ``row_number() == 1`` per event id plans as a group limit: each map task keeps only
    its first copy per id before the shuffle, so even a much-repeated id moves few rows.
    """
    # Without an id, the message's own position is the key.
    position = F.when(F.col("event_id").isNull(), F.struct("partition", "offset"))
    first = Window.partitionBy("event_id", position).orderBy(F.col(broker_ts_col), "partition", "offset")
    return (events.withColumn("_copy", F.row_number().over(first))
            .where(F.col("_copy") == 1).drop("_copy", broker_ts_col))


def event_attribute_drift(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customers whose events carry a name, MRR (to the cent) or plan that differs from the
    account row; NULL on the event side counts as different.

    Events are first counted per distinct (customer, name, MRR, plan) combination, which
    partial-aggregates before the shuffle, so the join to accounts sees one row per
    combination however many events a customer sends.
    """
    combos = (events.groupBy("customer_id", "customer_name", "mrr", "plan")
              .agg(F.count(F.lit(1)).alias("_n")))
    acc = accounts.select(F.col("id").alias("customer_id"), F.col("name").alias("a_name"),
                          F.col("mrr").alias("a_mrr"), F.col("plan").alias("a_plan"))
    joined = combos.join(acc, "customer_id")
    mrr_event = F.round(F.col("mrr"), 2)

    def weighted(differs):
        return F.sum(F.when(differs, F.col("_n")).otherwise(F.lit(0)))

    counts = joined.groupBy("customer_id").agg(
        F.sum("_n").alias("events"),
        weighted(~F.col("customer_name").eqNullSafe(F.col("a_name"))).alias("name_mismatches"),
        weighted(~mrr_event.eqNullSafe(F.col("a_mrr").cast("double"))).alias("mrr_mismatches"),
        weighted(~F.col("plan").eqNullSafe(F.col("a_plan"))).alias("plan_mismatches"))
    return counts.where((F.col("name_mismatches") + F.col("mrr_mismatches") + F.col("plan_mismatches")) > 0)
