"""Jobs that maintain the stored tables: account upserts, alert merges and backfills,
reviewer commands, and constraint checks. Each writes the new table version under the
session's output folder and returns it. Jobs with the same ``state`` build on each other:
what one has written is what the next one reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnlens.functions.ids import hashed_id
from churnlens.operators import detect, lifecycle, quality
from churnlens.plans.detection import DEFAULT_AS_OF
from churnlens.sources import events as ev
from churnlens.sources.store import JobTables, job_table_path, write_table
from churnlens.sources.tables import Tables, read_table

INTERVENTION_COLUMNS = ["id", "alert_id", "action", "approved_by", "status", "outcome",
                        "approved_at", "outcome_at"]


def upsert_accounts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                    job: str = "upsert_accounts", keep_updated_at: bool = False,
                    state: str | None = None) -> DataFrame:
    """Merge the account change feed into the account table; rejected changes are written
    beside it."""
    t, job = JobTables(spark, tables_dir, state), state or job
    write_table(lifecycle.rejected_account_changes(t.account_changes),
                job_table_path(spark, job, "rejected_account_changes"))
    merged = lifecycle.upsert_accounts(t.accounts, t.account_changes, as_of, keep_updated_at)
    return write_table(merged, job_table_path(spark, job, "accounts"))


def seed_accounts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, state: str | None = None) -> DataFrame:
    """Bulk-load account records as an upsert that leaves existing update times alone."""
    return upsert_accounts(spark, tables_dir, as_of, job="seed_accounts", keep_updated_at=True, state=state)


def merge_detected_alerts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                          state: str | None = None) -> DataFrame:
    """Detect alerts from the topic and upsert them into the stored alerts by key."""
    t = JobTables(spark, tables_dir, state)
    detected = detect.detect_alerts(ev.parse_events(t.event_messages), with_evidence=True)
    merged = lifecycle.merge_detected_alerts(t.alerts, detected, as_of)
    stored = write_table(merged, job_table_path(spark, state or "merge_detected_alerts", "alerts"))
    return stored.select("id", "customer_id", "alert_type", "severity", "risk_score", "status",
                         "created_at", "updated_at")


def batch_alert_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild alerts from the whole archived topic in one batch run.

    Messages are decoded once and written as one table holding events and rejects (so
    the quarantine and the detectors read stored rows, not the topic twice); alerts are
    then detected from the stored events and written with ids derived from their key, so
    a rerun writes the same table.
    """
    messages = read_table(spark, tables_dir, "event_messages")
    decoded = ev.decode_messages(messages)
    decoded = decoded.select(
        *[c for c in decoded.columns if c != "value"],
        F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value"),
        F.when(F.col("reject_reason").isNull(), "events").otherwise("rejected").alias("kind"))
    stored = write_table(decoded, job_table_path(spark, "batch_alert_backfill", "decoded"),
                         partition_by=["kind"])
    write_table(ev.rejected_rows(stored.where(F.col("kind") == "rejected")),
                job_table_path(spark, "batch_alert_backfill", "rejected_messages"))
    events = ev.valid_events(stored.where(F.col("kind") == "events"))
    detected = detect.detect_alerts(events, with_evidence=True)
    details = lifecycle.alert_details(detected)
    alerts = detected.select(
        hashed_id(*detect.ALERT_KEY).alias("id"), "customer_id", "alert_type",
        "window_start", "window_end", "severity", "risk_score", F.lit("open").alias("status"),
        details.alias("details"))
    return write_table(alerts, job_table_path(spark, "batch_alert_backfill", "alerts"))


def consolidate_alerts(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Merge stored alerts that repeat one burst, so that no customer is contacted twice for it;
    interventions then name the alert that is kept."""
    t, job = JobTables(spark, tables_dir, state), state or "consolidate_alerts"
    alerts, interventions = lifecycle.consolidate_alerts(t.alerts, t.interventions)
    write_table(interventions, job_table_path(spark, job, "interventions"))
    return write_table(alerts, job_table_path(spark, job, "alerts")).select(
        "id", "customer_id", "alert_type", "severity", "risk_score", "status", "created_at", "merged_alerts")


def close_alerts(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    t = JobTables(spark, tables_dir, state)
    out = write_table(lifecycle.close_alerts(t.alerts, t.review_actions),
                      job_table_path(spark, state or "close_alerts", "alerts"))
    return out.select("id", "status", "updated_at")


def approve_interventions(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    t = JobTables(spark, tables_dir, state)
    out = write_table(lifecycle.approve_interventions(t.interventions, t.review_actions),
                      job_table_path(spark, state or "approve_interventions", "interventions"))
    return out.select(*INTERVENTION_COLUMNS)


def record_outcomes(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    t = JobTables(spark, tables_dir, state)
    out = write_table(lifecycle.record_outcomes(t.interventions, t.review_actions),
                      job_table_path(spark, state or "record_outcomes", "interventions"))
    return out.select(*INTERVENTION_COLUMNS)


def apply_review_actions(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """The whole batch of reviewer commands on interventions and alerts; commands for
    unknown ids are written to their own table."""
    t = JobTables(spark, tables_dir, state)
    interventions, alerts, unknown = lifecycle.apply_review_actions(t.interventions, t.alerts, t.review_actions)
    write_table(alerts, job_table_path(spark, state or "apply_review_actions", "alerts"))
    write_table(unknown, job_table_path(spark, state or "apply_review_actions", "unknown_targets"))
    out = write_table(interventions, job_table_path(spark, state or "apply_review_actions", "interventions"))
    return out.select(*INTERVENTION_COLUMNS)


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.constraint_violations(t.accounts, t.alerts, t.interventions)


def knowledge_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.knowledge_duplicates(read_table(spark, tables_dir, "knowledge_docs"))
