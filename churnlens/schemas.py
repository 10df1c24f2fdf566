"""Declared schemas of the stored tables and of the event message.

Nothing is inferred: readers select and cast to these types, and ``conform`` fills the
declared defaults for columns a writer leaves out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

# Fields of one event message, in wire order, with the Spark type each is read as.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("event_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("customer_name", T.StringType()),
    ("mrr", T.DoubleType()),
    ("plan", T.StringType()),
    ("industry", T.StringType()),
    ("event_type", T.StringType()),
    ("severity", T.StringType()),
    ("timestamp", T.StringType()),
    ("error_type", T.StringType()),
    ("error_count", T.IntegerType()),
    ("ticket_subject", T.StringType()),
    ("open_hours", T.IntegerType()),
    ("session_duration_min", T.IntegerType()),
    ("features_used", T.IntegerType()),
]
EVENT_FIELD_NAMES = [name for name, _ in EVENT_FIELDS]

# Parsed event rows: source position, the 15 fields, and the event time.
EVENTS = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
    + [T.StructField(n, t) for n, t in EVENT_FIELDS]
    + [T.StructField("event_ts", T.TimestampType())]
)

# Messages as a stream source delivers them.
EVENT_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

ACCOUNTS = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("mrr", T.DecimalType(10, 2), False),
    T.StructField("plan", T.StringType(), False),
    T.StructField("industry", T.StringType()),
    T.StructField("created_at", T.TimestampType(), False),
    T.StructField("updated_at", T.TimestampType()),
])

ALERTS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("customer_id", T.StringType(), False),
    T.StructField("alert_type", T.StringType(), False),
    T.StructField("severity", T.StringType(), False),
    T.StructField("risk_score", T.IntegerType(), False),
    T.StructField("details", T.StringType()),
    T.StructField("status", T.StringType(), False),
    T.StructField("created_at", T.TimestampType(), False),
    T.StructField("updated_at", T.TimestampType()),
])

INTERVENTIONS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("alert_id", T.LongType(), False),
    T.StructField("action", T.StringType(), False),
    T.StructField("ai_reasoning", T.StringType()),
    T.StructField("approved_by", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("outcome", T.StringType()),
    T.StructField("approved_at", T.TimestampType()),
    T.StructField("outcome_at", T.TimestampType()),
    T.StructField("created_at", T.TimestampType(), False),
])

KNOWLEDGE = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("content", T.StringType(), False),
    T.StructField("category", T.StringType(), False),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("metadata", T.StringType()),
    T.StructField("created_at", T.TimestampType(), False),
])

EVENT_LOG = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("source_partition", T.IntegerType()),
    T.StructField("source_offset", T.LongType()),
    T.StructField("customer_id", T.StringType(), False),
    T.StructField("event_type", T.StringType(), False),
    T.StructField("severity", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("month", T.StringType()),
])

EVENT_BUFFER = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("customer_id", T.StringType(), False),
    T.StructField("event_json", T.StringType(), False),
    T.StructField("buffered_at", T.TimestampType(), False),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("last_error", T.StringType()),
])

# Declared column defaults, applied when a writer omits the column.
DEFAULTS: dict[str, dict[str, object]] = {
    "accounts": {"mrr": 0, "plan": "starter"},
    "alerts": {"severity": "low", "risk_score": 0, "status": "open"},
    "interventions": {"approved_by": "auto", "status": "pending"},
    "event_buffer": {"attempts": 0, "status": "pending"},
}

# Declared text length limits, in characters.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "accounts": {"id": 20, "name": 100, "plan": 20, "industry": 50},
    "alerts": {"customer_id": 20, "alert_type": 30, "severity": 20, "status": 20},
    "interventions": {"approved_by": 50, "status": 20, "outcome": 30},
}

# Columns declared NOT NULL, per table, in declaration order.
REQUIRED: dict[str, list[str]] = {
    "accounts": ["id", "name", "mrr", "plan", "created_at"],
    "alerts": ["id", "customer_id", "alert_type", "severity", "risk_score", "status", "created_at"],
    "interventions": ["id", "alert_id", "action", "approved_by", "status", "created_at"],
}

TABLE_SCHEMAS = {
    "accounts": ACCOUNTS,
    "alerts": ALERTS,
    "interventions": INTERVENTIONS,
    "knowledge_docs": KNOWLEDGE,
    "event_log": EVENT_LOG,
    "event_buffer": EVENT_BUFFER,
}


def conform(df: DataFrame, table: str, now: Column | None = None) -> DataFrame:
    """Select a table's declared columns in order, cast to their types.

    Columns missing from ``df`` take the declared default, ``now`` for ``created_at``
    (when given), and NULL otherwise.
    """
    schema = TABLE_SCHEMAS[table]
    defaults = DEFAULTS.get(table, {})
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            col = F.col(field.name)
        elif field.name in defaults:
            col = F.lit(defaults[field.name])
        elif field.name == "created_at" and now is not None:
            col = now
        else:
            col = F.lit(None)
        cols.append(col.cast(field.dataType).alias(field.name))
    return df.select(*cols)
