"""Builders for small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import json

from churnlens.schemas import EVENT_MESSAGES

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 10, 5, 0, 0, tzinfo=UTC)


def iso(ts: dt.datetime) -> str:
    return ts.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def event(customer="C-1", event_type="error", ts=T0, **fields) -> dict:
    body = {"event_id": fields.pop("event_id", None), "customer_id": customer, "customer_name": "Acme",
            "mrr": 1000.0, "plan": "pro", "industry": "saas", "event_type": event_type,
            "severity": fields.pop("severity", "low"), "timestamp": iso(ts) if isinstance(ts, dt.datetime) else ts}
    body.update(fields)
    return body


def messages(spark, bodies, start_offset: int = 0):
    """Topic messages from event dicts (or raw bytes/strings), one per item, partition 0."""
    rows = []
    for i, b in enumerate(bodies):
        if isinstance(b, dict):
            value = json.dumps({k: v for k, v in b.items() if v is not None or k in b.get("_keep_null", [])}).encode()
        elif isinstance(b, str):
            value = b.encode()
        else:
            value = b
        rows.append((b"k", value, "customer-events", 0, start_offset + i, T0 + dt.timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, EVENT_MESSAGES)
