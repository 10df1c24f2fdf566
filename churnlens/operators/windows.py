"""Sliding-window aggregations of events per customer.

Windows are epoch-aligned and half-open, ``[window_start, window_end)``; an event falls in
every window that contains its ``event_ts`` (size / slide windows). Groups are (window,
customer_id, customer_name, mrr, plan), with NULLs grouping together.

Batch aggregation runs in two steps. Events are first combined into *panes*, tumbling
windows one slide long (10 minutes for errors, 1 hour for tickets, 1 day for logins), in a
single aggregation over all event types: one scan, partial aggregation inside the scan
stage, and a busy customer's burst collapsed to one row per pane before the shuffle. Each
pane is then expanded to the size/slide windows that contain it (a pane starting at p lies
in window w exactly when p is in w), so the expansion works on panes, not raw events.
Every measure is combinable (counts add, maxima and distinct sets merge), so the result
equals a direct window aggregation.

On streaming input, where Spark keeps the window state, use ``panes=False``: each
aggregation is then a single ``groupBy(window(...))`` so that one stateful operator holds
each window until the watermark passes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from churnlens.functions.scoring import severity_name, severity_rank

GROUP_KEYS = ["customer_id", "customer_name", "mrr", "plan"]

# (window size, slide) per detector input.
ERROR_WINDOW = ("1 hour", "10 minutes")
TICKET_WINDOW = ("24 hours", "1 hour")
LOGIN_WINDOW = ("7 days", "1 day")

_MICROS = {"10 minutes": 600_000_000, "1 hour": 3_600_000_000, "1 day": 86_400_000_000}

# Pane length per event type; other types get day panes (they only feed time bounds).
PANE_SLIDES = {"error": ERROR_WINDOW[1], "support_ticket": TICKET_WINDOW[1], "login": LOGIN_WINDOW[1]}


def events_of_type(events: DataFrame, event_type: str) -> DataFrame:
    """Events whose ``event_type`` equals ``event_type`` exactly (case-sensitive)."""
    return events.where(F.col("event_type") == F.lit(event_type))


def _tumble(ts: Column, slide: str) -> Column:
    us = _MICROS[slide]
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(us)).cast("long") * F.lit(us))


def pane_table(events: DataFrame, lexical_severity: bool = False) -> DataFrame:
    """Per (event_type, pane_start, customer attributes): row count, worst severity rank,
    longest open hours, distinct error types, sum and count of features used, and the
    earliest and latest event time. One aggregation over all event types.

    With ``lexical_severity`` the panes also keep the alphabetically greatest severity
    text (``sev_text``), for callers that want maxima by text order instead of rank."""
    t = F.col("event_type")
    pane = F.when(t == "error", _tumble(F.col("event_ts"), PANE_SLIDES["error"])) \
        .when(t == "support_ticket", _tumble(F.col("event_ts"), PANE_SLIDES["support_ticket"])) \
        .otherwise(_tumble(F.col("event_ts"), "1 day"))
    return events.groupBy("event_type", pane.alias("pane_start"), *GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(severity_rank("severity")).alias("sev"),
        F.max("open_hours").alias("oh"),
        F.collect_set("error_type").alias("types"),
        F.sum("features_used").alias("fsum"),
        F.count("features_used").alias("fcnt"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        *([F.max("severity").alias("sev_text")] if lexical_severity else []),
    )


def _expand(panes: DataFrame, size: str, slide: str, *aggs) -> DataFrame:
    grouped = panes.groupBy(F.window("pane_start", size, slide).alias("w"), *GROUP_KEYS).agg(*aggs)
    return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          *GROUP_KEYS, *[c for c in grouped.columns if c not in ("w", *GROUP_KEYS)])


def _direct(events: DataFrame, size: str, slide: str, *aggs) -> DataFrame:
    grouped = events.groupBy(F.window("event_ts", size, slide).alias("w"), *GROUP_KEYS).agg(*aggs)
    return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          *GROUP_KEYS, *[c for c in grouped.columns if c not in ("w", *GROUP_KEYS)])


def _worst(lexical: bool):
    return (F.max("sev_text") if lexical else F.max("sev")).alias("sev")


def _worst_name(lexical: bool):
    return (F.col("sev") if lexical else severity_name("sev")).alias("max_severity")


def error_windows_from_panes(panes: DataFrame, size: str = ERROR_WINDOW[0],
                             slide: str = ERROR_WINDOW[1], lexical_severity: bool = False) -> DataFrame:
    out = _expand(events_of_type(panes, "error"), size, slide,
                  F.sum("n").alias("error_count"),
                  _worst(lexical_severity),
                  F.array_sort(F.array_distinct(F.flatten(F.collect_list("types")))).alias("error_types"))
    return out.select("window_start", "window_end", *GROUP_KEYS, "error_count",
                      _worst_name(lexical_severity), "error_types")


def ticket_windows_from_panes(panes: DataFrame, size: str = TICKET_WINDOW[0],
                              slide: str = TICKET_WINDOW[1], lexical_severity: bool = False) -> DataFrame:
    out = _expand(events_of_type(panes, "support_ticket"), size, slide,
                  F.sum("n").alias("ticket_count"),
                  F.max("oh").alias("max_open_hours"),
                  _worst(lexical_severity))
    return out.select("window_start", "window_end", *GROUP_KEYS, "ticket_count",
                      F.col("max_open_hours").cast("int").alias("max_open_hours"),
                      _worst_name(lexical_severity))


def login_windows_from_panes(panes: DataFrame, size: str = LOGIN_WINDOW[0],
                             slide: str = LOGIN_WINDOW[1]) -> DataFrame:
    out = _expand(events_of_type(panes, "login"), size, slide,
                  F.sum("n").alias("login_count"),
                  F.sum("fsum").alias("fsum"),
                  F.sum("fcnt").alias("fcnt"))
    return _login_columns(out)


def _login_columns(out: DataFrame) -> DataFrame:
    avg = F.when(F.col("fcnt") > 0, F.col("fsum").cast("double") / F.col("fcnt"))
    return out.select("window_start", "window_end", *GROUP_KEYS, "login_count",
                      avg.alias("avg_features_used"))


def error_windows(events: DataFrame, panes: bool = True, lexical_severity: bool = False) -> DataFrame:
    """Errors per customer in 1-hour windows sliding by 10 minutes.

    ``error_count`` counts rows (re-sent copies count again; the payload's own count is
    ignored); ``max_severity`` is the worst of low < medium < high < critical, other values
    ignored (or, with ``lexical_severity``, the alphabetically greatest text);
    ``error_types`` is the sorted set of distinct non-NULL error types.
    """
    errors = events_of_type(events, "error")
    if panes or lexical_severity:
        return error_windows_from_panes(pane_table(errors, lexical_severity), lexical_severity=lexical_severity)
    out = _direct(errors, *ERROR_WINDOW,
                  F.count(F.lit(1)).alias("error_count"),
                  F.max(severity_rank("severity")).alias("sev"),
                  F.array_sort(F.collect_set("error_type")).alias("error_types"))
    return out.select("window_start", "window_end", *GROUP_KEYS, "error_count",
                      severity_name("sev").alias("max_severity"), "error_types")


def ticket_windows(events: DataFrame, panes: bool = True, lexical_severity: bool = False) -> DataFrame:
    """Support tickets per customer in 24-hour windows sliding hourly, with the longest
    ``open_hours`` and the worst severity (see :func:`error_windows`)."""
    tickets = events_of_type(events, "support_ticket")
    if panes or lexical_severity:
        return ticket_windows_from_panes(pane_table(tickets, lexical_severity), lexical_severity=lexical_severity)
    out = _direct(tickets, *TICKET_WINDOW,
                  F.count(F.lit(1)).alias("ticket_count"),
                  F.max("open_hours").alias("max_open_hours"),
                  F.max(severity_rank("severity")).alias("sev"))
    return out.select("window_start", "window_end", *GROUP_KEYS, "ticket_count",
                      F.col("max_open_hours").cast("int").alias("max_open_hours"),
                      severity_name("sev").alias("max_severity"))


def login_windows(events: DataFrame, panes: bool = True) -> DataFrame:
    """Logins per customer in 7-day windows sliding daily, with the mean of non-NULL
    ``features_used`` (NULL when there is none)."""
    logins = events_of_type(events, "login")
    if panes:
        return login_windows_from_panes(pane_table(logins))
    out = _direct(logins, *LOGIN_WINDOW,
                  F.count(F.lit(1)).alias("login_count"),
                  F.sum("features_used").alias("fsum"),
                  F.count("features_used").alias("fcnt"))
    return _login_columns(out)
