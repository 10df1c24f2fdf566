"""Jobs over the stored alert, account and intervention tables: the alert feed, the review
queue, dashboard summaries and account lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import detect, reports, reviews
from churnlens.sources import events as ev
from churnlens.sources.tables import Tables


def open_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.open_alerts(t.alerts, t.accounts)


def top_alerts(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.top_alerts(reports.open_alerts(t.alerts, t.accounts), n)


def filter_alerts(spark: SparkSession, tables_dir: str, severities=("critical", "high"),
                  types=tuple(reports.ALERT_TYPES)) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.filter_alerts(reports.open_alerts(t.alerts, t.accounts), severities, types)


def route_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.route_alerts(reports.open_alerts(t.alerts, t.accounts))


def unhandled_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    rows = reports.unhandled_alerts(reports.open_alerts(t.alerts, t.accounts), t.interventions)
    return rows.select("id", "customer_id", "severity", "priority_score")


def alert_feed_by_tier(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.alert_feed_by_tier(reports.open_alerts(t.alerts, t.accounts), t.interventions, n)


def review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.review_queue(t.interventions, t.alerts, t.accounts)


def alert_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.alert_stats(Tables(spark, tables_dir).alerts)


def mrr_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.mrr_at_risk(t.alerts, t.accounts)


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.kpi_summary(t.alerts, t.accounts, t.interventions)


def alert_display_rows(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.alert_display_rows(reports.ranked_open_alerts(reports.open_alerts(t.alerts, t.accounts), n))


def intervention_previews(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.intervention_previews(reports.pending_reviews(t.interventions, t.alerts, t.accounts))


def account_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.account_lookup(t.accounts, t.alerts)


def accounts_by_plan(spark: SparkSession, tables_dir: str, plan: str = "enterprise") -> DataFrame:
    return reports.accounts_by_plan(Tables(spark, tables_dir).accounts, plan)


def high_value_accounts(spark: SparkSession, tables_dir: str, min_mrr: float = 3000) -> DataFrame:
    return reports.high_value_accounts(Tables(spark, tables_dir).accounts, min_mrr)


def account_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.account_risk_summary(t.alerts, t.accounts)


def intervention_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.intervention_history(t.interventions, t.alerts, t.accounts)


def outcome_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.outcome_metrics(reports.intervention_history(t.interventions, t.alerts, t.accounts))


def _first_copies(t: Tables) -> DataFrame:
    return detect.dedupe_events(ev.parse_events_with_broker_time(t.event_messages))


def account_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's events, alerts and interventions in order, for account reviews."""
    t = Tables(spark, tables_dir)
    history = reports.intervention_history(t.interventions, t.alerts, t.accounts).join(
        t.interventions.select("id", "approved_by"), "id")
    return reviews.account_timeline(_first_copies(t), t.alerts, history, t.accounts)


def intervention_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether customers changed their behaviour after an intervention."""
    t = Tables(spark, tables_dir)
    return reviews.intervention_effect(_first_copies(t), reports.intervention_history(t.interventions, t.alerts, t.accounts))


def revenue_kept_and_lost(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.revenue_kept_and_lost(t.interventions, t.alerts, t.accounts, t.account_changes)
