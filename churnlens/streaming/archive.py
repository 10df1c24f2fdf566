"""Continuous archiving of the event topic into the month-partitioned event log.

Both outputs are file sinks, which commit each micro-batch through the checkpoint's
metadata log: a batch interrupted mid-write is redone on restart and readers of the sink
folder only see committed files, so no message is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from churnlens.operators.archive import archive_events
from churnlens.sources import events as ev

TRIGGER = {"processingTime": "30 seconds"}


def start_event_archive(messages: DataFrame, log_path: str, rejects_path: str, checkpoint_root: str,
                        trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the archive query (valid events, partitioned by month) and the quarantine
    query (messages that cannot become events, with their reason)."""
    trig = trigger or TRIGGER
    log = (archive_events(ev.parse_events_with_broker_time(messages)).writeStream.format("parquet")
           .option("path", log_path).option("checkpointLocation", f"{checkpoint_root}/event_log")
           .partitionBy("month").outputMode("append").trigger(**trig).start())
    rejects = (ev.rejected_messages(messages).writeStream.format("parquet")
               .option("path", rejects_path).option("checkpointLocation", f"{checkpoint_root}/rejects")
               .outputMode("append").trigger(**trig).start())
    return [log, rejects]
