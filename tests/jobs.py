"""Library jobs by name, for the tests."""

from churnlens.plans import deadletter, detection, interventions, lifecycle, reports, retrieval

JOBS = {
    "parse_events": detection.parse_events,
    "rejected_messages": detection.rejected_messages,
    "error_windows": detection.error_windows,
    "ticket_windows": detection.ticket_windows,
    "login_windows": detection.login_windows,
    "detect_incidents": detection.detect_incidents,
    "detect_support_load": detection.detect_support_load,
    "detect_silent_churn": detection.detect_silent_churn,
    "detect_alerts": detection.detect_alerts,
    "peak_alerts": detection.peak_alerts,
    "contact_priority_feed": detection.contact_priority_feed,
    "detect_critical_failures": detection.detect_critical_failures,
    "detect_sla_breaches": detection.detect_sla_breaches,
    "detect_login_drop": detection.detect_login_drop,
    "detect_inactivity": detection.detect_inactivity,
    "event_attribute_drift": detection.event_attribute_drift,
    "dedupe_events": detection.dedupe_events,
}
for _name in ["open_alerts", "top_alerts", "filter_alerts", "route_alerts", "unhandled_alerts",
              "review_queue", "alert_stats", "mrr_at_risk", "kpi_summary", "alert_display_rows",
              "intervention_previews", "account_lookup", "accounts_by_plan", "high_value_accounts",
              "account_risk_summary", "intervention_history", "outcome_metrics",
              "account_timeline", "intervention_effect", "revenue_kept_and_lost"]:
    JOBS[_name] = getattr(reports, _name)

for _name in ["upsert_accounts", "seed_accounts", "close_alerts", "approve_interventions",
              "record_outcomes", "apply_review_actions", "constraint_violations",
              "knowledge_duplicates", "merge_detected_alerts", "consolidate_alerts", "batch_alert_backfill"]:
    JOBS[_name] = getattr(lifecycle, _name)

for _name in ["dead_letter_events", "replay_batch", "apply_replay_results", "dead_letter_stats",
              "dead_letter_replay_cycle"]:
    JOBS[_name] = getattr(deadletter, _name)
JOBS["archive_events"] = detection.archive_events
JOBS["encode_events"] = detection.encode_events

for _name in ["semantic_search", "semantic_search_l2", "semantic_search_approx", "approx_search_recall",
              "knowledge_context"]:
    JOBS[_name] = getattr(retrieval, _name)

for _name in ["alert_query_text", "outreach_prompt", "recommendation_prompt", "extract_confidence",
              "reasoning_trace", "outcomes_to_knowledge"]:
    JOBS[_name] = getattr(interventions, _name)
