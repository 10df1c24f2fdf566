"""Jobs from the raw event topic to parsed events, window aggregates and alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnlens.operators import archive, detect, reports, windows
from churnlens.sources import events as ev
from churnlens.sources.store import job_table_path, stored, write_table
from churnlens.sources.tables import read_table

# Default evaluation instant for the time-relative detectors: the end of the observed month.
DEFAULT_AS_OF = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.parse_events(read_table(spark, tables_dir, "event_messages"))


def parse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events decoded from every valid topic message."""
    return _events(spark, tables_dir)


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages that cannot become events, with the first reason."""
    return ev.rejected_messages(read_table(spark, tables_dir, "event_messages"))


def encode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events re-encoded as keyed JSON messages."""
    return ev.encode_events(_events(spark, tables_dir))


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with re-sent copies removed, one row per event id."""
    messages = read_table(spark, tables_dir, "event_messages")
    return detect.dedupe_events(ev.parse_events_with_broker_time(messages))


def error_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.error_windows(_events(spark, tables_dir))


def ticket_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.ticket_windows(_events(spark, tables_dir))


def login_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.login_windows(_events(spark, tables_dir))


ALERT_COLUMNS = ["customer_id", "alert_type", "window_start", "window_end", "risk_score", "severity"]


def detect_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect.detect_incidents(windows.error_windows(_events(spark, tables_dir))).drop("evidence")


def detect_support_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect.detect_support_load(windows.ticket_windows(_events(spark, tables_dir))).drop("evidence")


def detect_silent_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    panes = stored(windows.pane_table(_events(spark, tables_dir)), "panes")
    lo, hi = detect.observation_bounds(panes, "first_ts", "last_ts")
    return detect.detect_silent_churn(windows.login_windows_from_panes(panes), lo, hi).drop("evidence")


def detect_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect.detect_alerts(_events(spark, tables_dir)).select(*ALERT_COLUMNS)


def peak_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect.peak_alerts(detect.detect_alerts(_events(spark, tables_dir)))


def contact_priority_feed(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Which customers to contact first: alerts detected from raw events, collapsed to
    peaks, weighted by account revenue, top ``n``."""
    peaks = detect.peak_alerts(detect.detect_alerts(_events(spark, tables_dir)))
    return reports.contact_priority_feed(peaks, read_table(spark, tables_dir, "accounts"), n)


def detect_critical_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect.detect_critical_failures(_events(spark, tables_dir))


def detect_sla_breaches(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    return detect.detect_sla_breaches(_events(spark, tables_dir), hours)


def detect_login_drop(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                      ratio: float = 0.8) -> DataFrame:
    return detect.detect_login_drop(_events(spark, tables_dir), as_of, ratio)


def detect_inactivity(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                      days: int = 7) -> DataFrame:
    return detect.detect_inactivity(read_table(spark, tables_dir, "accounts"),
                                    _events(spark, tables_dir), as_of, days)


def event_attribute_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect.event_attribute_drift(_events(spark, tables_dir),
                                        read_table(spark, tables_dir, "accounts"))


def archive_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid event as an event-log row, written as a table partitioned by month.

    The write replaces the table as a whole, so rerunning over the same topic gives the
    same rows. Rows are gathered by month first, with busy months split over several tasks,
    so that a month is a few large files."""
    messages = read_table(spark, tables_dir, "event_messages")
    log = archive.archive_events(ev.parse_events_with_broker_time(messages))
    return write_table(log.hint("rebalance", F.col("month")), job_table_path(spark, "archive_events", "event_log"), partition_by=["month"])
