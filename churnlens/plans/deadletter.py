"""Jobs over the undelivered-event buffer and the producer's send log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnlens.operators import deadletter as dl, detect, windows
from churnlens.operators.refresh import alert_changes
from churnlens.sources import events as ev
from churnlens.sources.store import (JobTables, job_table_path, latest_version, read_every_version, read_version,
                                     stored, write_table)
from churnlens.sources.tables import Tables


def dead_letter_events(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Failed first sends stored as pending buffer rows; the buffer with them appended is
    written."""
    t = JobTables(spark, tables_dir, state)
    new = dl.dead_letter_events(t.send_attempts)
    write_table(dl.append_to_buffer(t.undelivered_events, new),
                job_table_path(spark, state or "dead_letter_events", "undelivered_events"))
    return new


def replay_batch(spark: SparkSession, tables_dir: str, n: int = dl.REPLAY_BATCH) -> DataFrame:
    return dl.replay_batch(Tables(spark, tables_dir).undelivered_events, n)


def apply_replay_results(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    t = JobTables(spark, tables_dir, state)
    out = write_table(dl.apply_replay_results(t.undelivered_events, t.send_attempts),
                      job_table_path(spark, state or "apply_replay_results", "undelivered_events"))
    return out.select("id", "attempts", "status", "last_error")


def dead_letter_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dl.dead_letter_stats(Tables(spark, tables_dir).undelivered_events)


def send_to_topic(messages: DataFrame, *, brokers: str | None = None, topic: str | None = None,
                  path: str | None = None) -> None:
    """Publish messages (``key``, ``value``) to the topic, or append them to a folder of
    message files standing in for it."""
    if brokers:
        (messages.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", brokers).option("topic", topic).save())
    else:
        messages.write.mode("append").parquet(path)


def dead_letter_replay_cycle(spark: SparkSession, tables_dir: str, n: int = dl.REPLAY_BATCH,
                             brokers: str | None = None, topic: str = "customer-events",
                             state: str | None = None) -> DataFrame:
    """One replay cycle: pick the next batch, resend it, and write back the buffer.

    The batch is fixed by writing it first, so the messages sent and the rows removed are
    the same rows even if a step is retried. A publish either completes for the whole batch
    or fails the job, so on success every batch row counts as delivered and leaves the
    buffer; on failure the buffer is left as it was. The next cycle with the same ``state``
    takes the next batch.
    """
    t, job = JobTables(spark, tables_dir, state), state or "dead_letter_replay_cycle"
    batch = write_table(dl.replay_batch(t.undelivered_events, n),
                        job_table_path(spark, job, "batch"))
    outbox = job_table_path(spark, job, "sent_messages")
    send_to_topic(dl.replay_messages(batch, topic), brokers=brokers, topic=topic, path=outbox)
    remaining = t.undelivered_events.join(batch.select("id"), "id", "left_anti")
    return write_table(remaining, job_table_path(spark, job, "undelivered_events"))


def resend_all(spark: SparkSession, tables_dir: str, broker: Callable[[DataFrame], DataFrame], state: str,
               n: int | None = None) -> DataFrame | None:
    """Resend buffered events, cycle by cycle, until none is left to send; returns the results
    of all cycles, or None if there was nothing to send.

    ``broker`` sends a batch and returns it with ``delivered`` and ``error``. A cycle takes all
    events that can be sent, or the oldest ``n``. Its results are stored before the buffer is
    changed, and each cycle begins by settling the last stored results. A run that ended between
    the two steps thus sends no accepted event again; one that ended while it was sending does.
    """
    buffer_path, results_path = (job_table_path(spark, state, name) for name in ("undelivered_events", "replay_results"))
    t = JobTables(spark, tables_dir, state)
    while True:
        if latest_version(spark, results_path):
            write_table(dl.settle_cycle(t.undelivered_events, read_version(spark, results_path)), buffer_path)
        buffer = t.undelivered_events
        if dl.sendable(buffer).isEmpty():
            return read_every_version(spark, results_path) if latest_version(spark, results_path) else None
        batch = dl.replay_batch(buffer, n) if n else dl.sendable(buffer)
        write_table(broker(batch.select("id", "customer_id", "event_json", "attempts")), results_path)


def outage_recovery(spark: SparkSession, tables_dir: str, broker: Callable[[DataFrame], DataFrame], state: str,
                    n: int | None = None, topic: str = "customer-events") -> DataFrame:
    """Resend what a broker outage held back, and correct the alerts that the gap had distorted.

    See :func:`resend_all` for ``broker`` and ``n``. Accepted events are kept as messages in the
    table ``resent_messages``, those of them that are no events in ``rejected_messages``, and the
    corrected alerts in ``detected_alerts``. Returns each alert key with its score before and
    after. The topic is decoded once: what was resent only adds its own counts.
    """
    def path(name: str) -> str:
        return job_table_path(spark, state, name)

    panes = stored(windows.pane_table(ev.parse_events(JobTables(spark, tables_dir, state).event_messages)), "panes")
    before = after = stored(detect.alerts_from_panes(panes), "alerts-before")
    results = resend_all(spark, tables_dir, broker, state, n)
    if results is not None:
        # A resent message has no place in the topic's partitions yet; its buffer id stands for the offset.
        accepted = dl.replay_messages(results.where("delivered"), topic).select(
            "key", "value", "topic", F.lit(-1).alias("partition"), F.col("id").alias("offset"),
            F.current_timestamp().alias("timestamp"))
        decoded = stored(ev.decode_messages(write_table(accepted, path("resent_messages"))), "decoded-resent")
        write_table(ev.rejected_rows(decoded), path("rejected_messages"))
        resent = stored(windows.pane_table(ev.valid_events(decoded)), "panes")
        after = detect.alerts_from_panes(panes.unionByName(resent))
    return alert_changes(before, write_table(after, path("detected_alerts")))
