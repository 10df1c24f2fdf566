"""Episodes: one row for each burst of trouble, however many sliding windows saw it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from churnlens.functions.ids import hashed_id
from churnlens.functions.scoring import severity_for_score


def alert_episodes(alerts: DataFrame) -> DataFrame:
    """Merge detected alerts of one customer and type whose windows overlap, also by way of others.

    Windows that only touch stay apart. An episode has the earliest start, the latest end, the
    number of ``windows`` and the highest score with its severity. One customer's windows are
    ordered in one task; there are at most a few for each hour, however many events they count.
    """
    order = Window.partitionBy("customer_id", "alert_type").orderBy("window_start", "window_end")
    reached = F.max("window_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    first = F.coalesce(F.col("window_start") >= reached, F.lit(True))
    numbered = alerts.withColumn("_first", first.cast("int")).withColumn("_episode", F.sum("_first").over(order))
    return numbered.groupBy("customer_id", "alert_type", "_episode").agg(
        F.min("window_start").alias("episode_start"), F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"), F.max("risk_score").alias("risk_score")).withColumn(
        "severity", severity_for_score("risk_score")).drop("_episode")


def episode_alerts(episodes: DataFrame, known: DataFrame, interventions: DataFrame, as_of) -> DataFrame:
    """One alert for each episode, under the id it had in ``known`` (an earlier result) if it was there.

    Later events may move an episode's bounds or join two, so an episode is known by any overlap;
    of several alerts, one that has an intervention goes on. New episodes are open.
    """
    handled = interventions.select(F.col("alert_id").alias("id")).distinct().withColumn("_handled", F.lit(True))
    old = known.join(handled, "id", "left").select(
        "customer_id", "alert_type", F.col("episode_start").alias("_start"), F.col("episode_end").alias("_end"),
        F.struct(F.col("_handled").isNull(), F.col("episode_start"), "id", "status", "created_at").alias("_old"))
    same = ((episodes.customer_id == old.customer_id) & (episodes.alert_type == old.alert_type)
            & (episodes.episode_start < old["_end"]) & (old["_start"] < episodes.episode_end))
    columns = [episodes[c] for c in episodes.columns]
    found = episodes.join(old, same, "left").groupBy(*columns).agg(F.min("_old").alias("_old"))
    details = F.to_json(F.struct("episode_start", "episode_end", "windows"))
    return found.select(
        F.coalesce("_old.id", hashed_id(F.lit("episode"), "customer_id", "alert_type", "episode_start")).alias("id"),
        *episodes.columns, details.alias("details"), F.coalesce("_old.status", F.lit("open")).alias("status"),
        F.coalesce("_old.created_at", F.lit(as_of).cast("timestamp")).alias("created_at"))
