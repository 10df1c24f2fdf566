"""Streaming inactivity: report each gap of ``days`` or more in a customer's events.

A gap is reported when event time has moved ``days`` past the event before it, or when the
customer comes back, whichever is seen first; so the gaps found do not depend on how events
are cut into micro-batches. Per customer the state is the latest event and whether the gap
after it was reported, so it grows with the number of customers, not events. Customers share a
fixed number of state groups, as handing a group to Python costs far more than a customer in it.
Accounts that never send an event cannot time out in a stream; the batch form
(:func:`churnlens.operators.detect.detect_inactivity`) covers them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from churnlens.sources import events as ev

OUTPUT_SCHEMA = "customer_id string, last_event_ts timestamp, reported_at_watermark timestamp"
STATE_SCHEMA = "customers array<string>, last_us array<long>, reported array<boolean>"
DAY_US = 86_400_000_000
STATE_GROUPS = 1024


def _inactivity(days: int):
    span = days * DAY_US

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = {name: (last, told) for name, last, told in zip(*state.get)} if state.exists else {}
        now, gaps, arrived = state.getCurrentWatermarkMs(), [], defaultdict(list)
        if not state.hasTimedOut:
            for pdf in batches:
                for customer, time in zip(pdf["customer_id"], pdf["event_us"].tolist()):
                    arrived[customer].append(time)
        for customer, times in arrived.items():
            last, reported = known.get(customer, (None, False))
            for time in sorted(times):
                if last is not None and time - last >= span and not reported:
                    gaps.append((customer, last))
                if last is None or time > last:
                    last, reported = time, False
            known[customer] = last, reported
        for customer, (last, reported) in known.items():
            if not reported and customer not in arrived and (last + span) // 1000 < now:
                gaps.append((customer, last))
                known[customer] = last, True
        if not known:
            return
        state.update((list(known), *map(list, zip(*known.values()))))
        waiting = [last for last, reported in known.values() if not reported]
        if waiting:
            # A timeout must lie past the watermark, also where the gap has already passed.
            state.setTimeoutTimestamp(max((min(waiting) + span) // 1000, now + 1))
        if gaps:
            customers, ends = zip(*gaps)
            yield pd.DataFrame({"customer_id": customers, "last_event_ts": pd.to_datetime(ends, unit="us"),
                                "reported_at_watermark": pd.Timestamp(now, unit="ms")})

    return step


def _first_and_last_of_day(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Gaps of days lie between one day's last event and a later day's first, so the others
    need not leave the task; a busy customer sends a few rows."""
    for pdf in batches:
        days = pdf.groupby(["customer_id", pdf["event_us"] // DAY_US])["event_us"].agg(["min", "max"]).reset_index(0)
        ends = pd.concat([days[["customer_id", k]].set_axis(["customer_id", "event_us"], axis=1)
                          for k in ("min", "max")]).drop_duplicates()
        yield ends


def inactive_customers(messages: DataFrame, days: int = 7, watermark: str = "5 minutes",
                       groups: int = STATE_GROUPS) -> DataFrame:
    """Streaming rows of customers whose events stopped for ``days`` (1 or more) of event time.

    ``groups`` is the number of groups that share out the customers; a checkpoint keeps to its own.
    """
    events = ev.parse_events(messages).select("customer_id", F.unix_micros("event_ts").alias("event_us"))
    ends = (events.mapInPandas(_first_and_last_of_day, "customer_id string, event_us long")
            .withColumn("event_ts", F.timestamp_micros("event_us")).withWatermark("event_ts", watermark))
    grouped = ends.withColumn("state_group", F.pmod(F.xxhash64("customer_id"), F.lit(groups)))
    return grouped.groupBy("state_group").applyInPandasWithState(
        _inactivity(days), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def start_inactivity_monitor(messages: DataFrame, path: str, checkpoint: str, days: int = 7,
                             trigger: dict | None = None, groups: int = STATE_GROUPS) -> StreamingQuery:
    """Continuously append inactive customers to a table (file sink, exactly once)."""
    return (inactive_customers(messages, days, groups=groups).writeStream.format("parquet")
            .option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())
