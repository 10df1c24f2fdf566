"""Alert feed, review queue, account lookups and dashboard summaries.

Dimension joins to ``accounts`` are plain equi-joins: Catalyst broadcasts the account side
only when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and adaptive
execution re-plans from the measured size, so no side is broadcast on faith. Aggregations
by customer run before the join, which shrinks a busy customer's rows to one per task.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window, functions as F

from churnlens.functions.ordering import number_all, number_top
from churnlens.functions.scoring import priority_score

ALERT_TYPES = ["incident", "support", "silent_churn"]

# Routing of open alerts by severity: low and medium go to automatic outreach, high and
# critical to a recommendation that a person reviews.
AUTO_SEVERITIES = ["low", "medium"]
REVIEWED_SEVERITIES = ["high", "critical"]

# Display labels for alert types; any other type is shown title-cased.
TYPE_LABELS = {"incident": "Incident", "support": "Support Load", "silent_churn": "Silent Churn"}


def _account_facts(accounts: DataFrame) -> DataFrame:
    return accounts.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"),
                           "mrr", "plan")


def open_alerts(alerts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Alerts with status exactly 'open' joined to their account, with
    ``priority_score = risk_score x ln(mrr + 1)``. Orphan alerts drop out."""
    joined = alerts.where(F.col("status") == "open").join(_account_facts(accounts), "customer_id")
    return joined.select("id", "customer_id", "customer_name", "mrr", "plan", "alert_type",
                         "severity", "risk_score", "details", "status", "created_at",
                         priority_score("risk_score", "mrr").alias("priority_score"))


def alert_feed_order() -> list:
    return [F.col("priority_score").desc_nulls_last(), F.col("id").asc()]


def ranked_open_alerts(open_rows: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` open alerts of highest priority (NULL last, then id), all columns, with
    ``rank`` 1..n."""
    return number_top(open_rows, alert_feed_order(), n, "rank")


def top_alerts(open_rows: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` open alerts of highest priority (NULL last, then id), ranked 1..n."""
    ranked = ranked_open_alerts(open_rows, n)
    return ranked.select("rank", "id", "customer_id", "customer_name", "mrr", "alert_type",
                         "severity", "risk_score", "priority_score")


def filter_alerts(open_rows: DataFrame, severities=("critical", "high"),
                  types=tuple(ALERT_TYPES)) -> DataFrame:
    """Open alerts whose severity and type are in the chosen lists; an empty list does not
    filter its column."""
    out = open_rows
    if severities:
        out = out.where(F.col("severity").isin(*severities))
    if types:
        out = out.where(F.col("alert_type").isin(*types))
    return out.select("id", "severity", "alert_type", "risk_score", "priority_score")


def tier_of(severity) -> F.Column:
    s = F.col(severity) if isinstance(severity, str) else severity
    return (F.when(s.isin(*AUTO_SEVERITIES), F.lit("auto_outreach"))
            .when(s.isin(*REVIEWED_SEVERITIES), F.lit("reviewed")))


def route_alerts(open_rows: DataFrame) -> DataFrame:
    """Each open alert's handling tier: 'auto_outreach', 'reviewed', or NULL for a severity
    outside both lists."""
    return open_rows.select("id", "severity", tier_of("severity").alias("tier"))


def unhandled_alerts(open_rows: DataFrame, interventions: DataFrame) -> DataFrame:
    """Open alerts no intervention names, whatever that intervention's status."""
    # Distinct ids first: an alert with many interventions is one row per task before the
    # shuffle, not one per intervention.
    handled = interventions.select(F.col("alert_id").alias("id")).distinct()
    return open_rows.join(handled, "id", "left_anti")


def alert_feed_by_tier(open_rows: DataFrame, interventions: DataFrame, n: int | None = None) -> DataFrame:
    """Unhandled alerts ranked within their handling tier: highest priority first (NULL last),
    then lowest id. With ``n``, each tier's first ``n``; alerts without a tier are left out."""
    rows = (unhandled_alerts(open_rows, interventions).withColumn("tier", tier_of("severity"))
            .where(F.col("tier").isNotNull())
            .select("tier", "id", "customer_id", "severity", "priority_score"))
    order = [F.col("priority_score").desc_nulls_last(), F.col("id").asc()]
    rank = number_all if n is None else partial(number_top, n=n)
    auto, reviewed = (rank(rows.where(F.col("tier") == tier), order, name="rank")
                      for tier in ("auto_outreach", "reviewed"))
    return auto.unionByName(reviewed).select("tier", "rank", "id", "customer_id", "severity", "priority_score")


def pending_reviews(interventions: DataFrame, alerts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Pending interventions with alert and account facts, unordered. The alert's own
    status is not filtered."""
    pending = interventions.where(F.col("status") == "pending").select(
        "id", "alert_id", "action", "ai_reasoning", "approved_by", "created_at")
    alert_facts = alerts.select(F.col("id").alias("alert_id"), "customer_id", "alert_type",
                                "severity", "risk_score")
    acc = accounts.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"), "mrr")
    return pending.join(alert_facts, "alert_id").join(acc, "customer_id")


def review_queue(interventions: DataFrame, alerts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Pending interventions with alert and account facts, newest first (then id),
    numbered from 1."""
    joined = pending_reviews(interventions, alerts, accounts)
    # Only ids and times are sorted; the long texts join their numbers afterwards.
    numbers = number_all(joined.select("id", "created_at"), [F.col("created_at").desc(), F.col("id").asc()], "position")
    return joined.join(numbers.select("id", "position"), "id").select("position", "id", "alert_id", "action", "ai_reasoning", "approved_by",
                           "created_at", "alert_type", "severity", "risk_score", "customer_name", "mrr")


def alert_stats(alerts: DataFrame) -> DataFrame:
    """One row of open-alert counts: total, per severity and per alert type (zeros when
    there are none). Not joined to accounts."""
    o = alerts.where(F.col("status") == "open")
    sev, typ = F.col("severity"), F.col("alert_type")
    return o.agg(
        F.count(F.lit(1)).alias("total_open_alerts"),
        F.count_if(sev == "critical").alias("critical_alerts"),
        F.count_if(sev == "high").alias("high_alerts"),
        F.count_if(sev == "medium").alias("medium_alerts"),
        F.count_if(sev == "low").alias("low_alerts"),
        F.count_if(typ == "silent_churn").alias("silent_churn"),
        F.count_if(typ == "incident").alias("incidents"),
        F.count_if(typ == "support").alias("support_tickets"),
    )


def accounts_at_risk(alerts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts with at least one open alert, each once."""
    open_ids = alerts.where(F.col("status") == "open").select(F.col("customer_id").alias("id")).distinct()
    return accounts.join(open_ids, "id", "left_semi")


def mrr_at_risk(alerts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Revenue of accounts with an open alert, once per account; and the sum of their
    distinct MRR values (equal MRRs counted once). Both 0 when there is none."""
    at_risk = accounts_at_risk(alerts, accounts)
    return at_risk.agg(
        F.coalesce(F.sum("mrr"), F.lit(0)).cast("decimal(20,2)").alias("mrr_at_risk"),
        F.coalesce(F.sum_distinct("mrr"), F.lit(0)).cast("decimal(20,2)").alias("mrr_at_risk_distinct_values"),
    )


def kpi_summary(alerts: DataFrame, accounts: DataFrame, interventions: DataFrame) -> DataFrame:
    """One row: MRR at risk, critical, high and total open alerts, pending reviews.

    The three sources are stacked into one column set and reduced by a single global
    aggregation, rather than joining one-row results.
    """
    risk = accounts_at_risk(alerts, accounts).select(F.col("mrr").alias("risk_mrr"))
    open_rows = alerts.where(F.col("status") == "open").select(
        "severity", F.lit(1).alias("is_open"))
    queue = pending_reviews(interventions, alerts, accounts).select(F.lit(1).alias("is_pending"))
    stacked = risk.unionByName(open_rows, allowMissingColumns=True).unionByName(
        queue, allowMissingColumns=True)
    return stacked.agg(
        F.coalesce(F.sum("risk_mrr"), F.lit(0)).cast("decimal(20,2)").alias("mrr_at_risk"),
        F.count_if(F.col("severity") == "critical").alias("critical_open"),
        F.count_if(F.col("severity") == "high").alias("high_open"),
        F.count("is_open").alias("total_open"),
        F.count("is_pending").alias("pending_reviews"),
    )


def type_label(alert_type) -> F.Column:
    t = F.col(alert_type) if isinstance(alert_type, str) else alert_type
    labels = F.create_map(*[F.lit(x) for kv in TYPE_LABELS.items() for x in kv])
    return F.coalesce(F.try_element_at(labels, t), F.initcap(F.replace(t, F.lit("_"), F.lit(" "))))


def alert_display_rows(top: DataFrame) -> DataFrame:
    """Display labels for feed rows (from :func:`ranked_open_alerts`): upper-case severity, title-case plan, money text with
    thousands separators and two decimals, and a readable alert type."""
    return top.select(
        "id",
        F.upper("severity").alias("severity_label"),
        F.initcap("plan").alias("plan_label"),
        F.format_number(F.col("mrr"), 2).alias("mrr_text"),
        type_label("alert_type").alias("type_label"),
    )


def text_preview(text, length: int) -> F.Column:
    """The first ``length`` characters of ``text`` (NULL read as empty), always followed by
    an ellipsis."""
    t = F.col(text) if isinstance(text, str) else text
    return F.concat(F.substring(F.coalesce(t, F.lit("")), 1, length), F.lit("..."))


def intervention_previews(queue: DataFrame, reasoning_chars: int = 500,
                          action_chars: int = 80) -> DataFrame:
    """Shortened reasoning and action texts for the review list."""
    return queue.select("id", text_preview("ai_reasoning", reasoning_chars).alias("reasoning_preview"),
                        text_preview("action", action_chars).alias("action_preview"))


def account_lookup(accounts: DataFrame, alerts: DataFrame) -> DataFrame:
    """Accounts named by some alert's customer id (exact match), each once."""
    return accounts.join(alerts.select(F.col("customer_id").alias("id")).distinct(), "id", "left_semi")


def accounts_by_plan(accounts: DataFrame, plan: str = "enterprise") -> DataFrame:
    return accounts.where(F.col("plan") == plan)


def high_value_accounts(accounts: DataFrame, min_mrr: float = 3000) -> DataFrame:
    return accounts.where(F.col("mrr") >= F.lit(min_mrr))


def account_risk_summary(alerts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account with an open alert: open alerts by type, the highest open risk and
    ``priority_score = max_risk_score x ln(mrr + 1)``."""
    t = F.col("alert_type")
    per_customer = (alerts.where(F.col("status") == "open").groupBy("customer_id").agg(
        F.count_if(t == "incident").alias("open_incident"),
        F.count_if(t == "support").alias("open_support"),
        F.count_if(t == "silent_churn").alias("open_silent_churn"),
        F.max("risk_score").alias("max_risk_score")))
    joined = per_customer.join(accounts.select(F.col("id").alias("customer_id"), "mrr"), "customer_id")
    return joined.select("customer_id", "mrr", "open_incident", "open_support", "open_silent_churn",
                         "max_risk_score",
                         priority_score("max_risk_score", "mrr").alias("priority_score"))


def intervention_history(interventions: DataFrame, alerts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every intervention with its alert and account facts, whatever its status."""
    i = interventions.select("id", "alert_id", "status", "outcome", "approved_at", "outcome_at", "created_at")
    a = alerts.select(F.col("id").alias("alert_id"), "customer_id", "alert_type", "severity",
                      F.col("created_at").alias("alert_created_at"))
    c = accounts.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"), "mrr")
    joined = i.join(a, "alert_id").join(c, "customer_id")
    return joined.select("id", "alert_id", "customer_id", "customer_name", "mrr", "alert_type",
                         "severity", "status", "outcome", "alert_created_at", "approved_at",
                         "outcome_at", "created_at")


def outcome_metrics(history: DataFrame) -> DataFrame:
    """Per UTC month of intervention: retention rate, mean hours from alert to approval,
    MRR of distinct retained customers, and the previous month's retention rate.

    Reduced first per (month, customer), so a customer's rows meet once, then per month.
    """
    o = F.col("outcome")
    hours = (F.unix_micros("approved_at") - F.unix_micros("alert_created_at")) / F.lit(3.6e9)
    per_customer = (history.withColumn("month", F.date_trunc("month", "created_at"))
                    .groupBy("month", "customer_id").agg(
                        F.count_if(o == "retained").alias("retained"),
                        F.count_if(o.isin("retained", "churned", "no_response")).alias("decided"),
                        F.sum(hours).alias("hours_sum"),
                        F.count(hours).alias("hours_n"),
                        F.max("mrr").alias("mrr")))
    monthly = per_customer.groupBy("month").agg(
        F.sum("retained").alias("retained"),
        F.sum("decided").alias("decided"),
        F.sum("hours_sum").alias("hours_sum"),
        F.sum("hours_n").alias("hours_n"),
        F.coalesce(F.sum(F.when(F.col("retained") > 0, F.col("mrr"))), F.lit(0))
        .cast("decimal(20,2)").alias("mrr_protected"))
    rate = F.when(F.col("decided") > 0, F.col("retained") / F.col("decided"))
    mean_hours = F.when(F.col("hours_n") > 0, F.col("hours_sum") / F.col("hours_n"))
    out = monthly.select("month", rate.alias("retention_rate"), mean_hours.alias("mean_response_hours"),
                         "mrr_protected")
    # One row per month: the window over all months is small however large the history.
    return out.withColumn("prev_retention_rate", F.lag("retention_rate").over(Window.orderBy("month")))


def revenue_kept_and_lost(interventions: DataFrame, alerts: DataFrame, accounts: DataFrame,
                          changes: DataFrame) -> DataFrame:
    """Customers and revenue retained and lost per UTC month, at what each paid at the time.

    A customer's last outcome of a month counts. Its revenue is that of the last account change up
    to then, so later changes alter no past month; without one it is the account's, or else 0.
    """
    outcomes = interventions.where(F.col("outcome").isin("retained", "churned") & F.col("outcome_at").isNotNull())
    last = (outcomes.select("id", "alert_id", "outcome", "outcome_at")
            .join(alerts.select(F.col("id").alias("alert_id"), "customer_id"), "alert_id")
            .groupBy("customer_id", F.date_trunc("month", "outcome_at").alias("month"))
            .agg(F.max(F.struct("outcome_at", "id", "outcome")).alias("last"))
            .select("customer_id", "month", "last.outcome_at", "last.outcome"))
    valid = changes.where("name IS NOT NULL AND mrr IS NOT NULL AND plan IS NOT NULL").select(
        "customer_id", "changed_at", "change_id", F.col("mrr").alias("then"))
    paid = (last.join(valid, "customer_id").where(F.col("changed_at") <= F.col("outcome_at"))
            .groupBy("customer_id", "month").agg(F.max(F.struct("changed_at", "change_id", "then"))["then"].alias("then")))
    valued = (last.join(paid, ["customer_id", "month"], "left")
              .join(accounts.select(F.col("id").alias("customer_id"), "mrr"), "customer_id", "left")
              .withColumn("revenue", F.coalesce("then", "mrr", F.lit(0))))

    def total(outcome: str):
        return F.sum(F.when(F.col("outcome") == outcome, F.col("revenue")).otherwise(0)).cast("decimal(20,2)")

    return valued.groupBy("month").agg(
        F.count_if(F.col("outcome") == "retained").alias("retained_customers"),
        F.count_if(F.col("outcome") == "churned").alias("churned_customers"),
        total("retained").alias("mrr_retained"), total("churned").alias("mrr_lost"))


def contact_priority_feed(peaks: DataFrame, accounts: DataFrame, n: int = 100) -> DataFrame:
    """Peak alerts weighted by account revenue: the ``n`` of highest priority, ranked.

    Order: priority descending (NULL last), then customer id and alert type ascending.
    """
    acc = accounts.select(F.col("id").alias("customer_id"), "name", "mrr")
    joined = peaks.join(acc, "customer_id").withColumn(
        "priority_score", priority_score("risk_score", "mrr"))
    order = [F.col("priority_score").desc_nulls_last(), F.col("customer_id").asc(),
             F.col("alert_type").asc()]
    ranked = number_top(joined, order, n, "rank")
    return ranked.select("rank", "customer_id", "name", "mrr", "alert_type", "risk_score",
                         "severity", "priority_score")
