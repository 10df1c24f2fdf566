"""Contacting each customer once for each burst of trouble."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnlens.operators import detect, episodes, lifecycle, reports
from churnlens.plans.detection import DEFAULT_AS_OF
from churnlens.plans.interventions import drafted_for, ledger_path
from churnlens.schemas import INTERVENTIONS
from churnlens.sources import events as ev
from churnlens.sources.store import job_table_path, latest_version, stored, write_table
from churnlens.sources.tables import Tables

EPISODE_ALERTS = ("id long, customer_id string, alert_type string, episode_start timestamp, episode_end timestamp, "
                  "windows long, risk_score int, severity string, details string, status string, created_at timestamp")


def episode_outreach(spark: SparkSession, tables_dir: str, writer: Callable, embedder: Callable, state: str,
                     as_of=DEFAULT_AS_OF, messages: DataFrame | None = None, concurrency: int = 4) -> DataFrame:
    """Draft one intervention for every episode of trouble, and close what was answered automatically.

    Low and medium episodes get an outreach message; high and critical ones a recommendation for
    review, written with the five nearest knowledge documents. Runs with the same ``state`` build
    on each other: an episode that went on since is known and gets no second draft, failed drafts
    are asked for again, and answered prompts are not. ``messages`` takes the place of the topic.
    Episodes of customers without an account are listed but get no draft.
    """
    t = Tables(spark, tables_dir)
    alerts_path, drafts_path = (job_table_path(spark, state, name) for name in ("episode_alerts", "interventions"))

    def written(path: str, schema) -> DataFrame:
        found = latest_version(spark, path)
        return spark.read.parquet(found) if found else spark.createDataFrame([], schema)

    events = ev.parse_events(t.event_messages if messages is None else messages)
    found = stored(episodes.alert_episodes(detect.detect_alerts(events)), "episodes")
    drafts = written(drafts_path, INTERVENTIONS)
    alerts = stored(episodes.episode_alerts(found, written(alerts_path, EPISODE_ALERTS), drafts, as_of), "episode-alerts")

    due = stored(reports.unhandled_alerts(reports.open_alerts(alerts, t.accounts), drafts), "due-episodes")
    commands = drafted_for(due, t.knowledge_docs, writer, embedder, ledger_path(spark, state), concurrency)
    sent = lifecycle.create_interventions(drafts, commands.where("approved_by = 'auto'"), as_of, status="approved")
    drafts = write_table(lifecycle.create_interventions(sent, commands.where("approved_by <> 'auto'"), as_of), drafts_path)

    # Read from the stored drafts, so that a run that ended between the two tables is made up for.
    drafted = drafts.groupBy(F.col("alert_id").alias("id")).agg(F.min("approved_by").alias("approved_by"))
    alerts = alerts.join(drafted, "id", "left")
    write_table(alerts.withColumn("status", F.when(F.col("approved_by") == "auto", "closed").otherwise(F.col("status")))
                .drop("approved_by"), alerts_path)
    return alerts.select("customer_id", "alert_type", "episode_start", "episode_end", "windows", "risk_score",
                         "severity", "approved_by")
