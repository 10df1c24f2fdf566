"""Replay results give the same buffer as a row-by-row reading of the send log."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings, strategies as st

from churnlens.operators import deadletter

T0 = dt.datetime(2026, 10, 2)
BUFFER = ("id bigint, customer_id string, event_json string, buffered_at string, attempts int, "
          "status string, last_error string")
ATTEMPTS = ("attempt_id bigint, buffer_id bigint, customer_id string, event_json string, "
            "attempted_at timestamp, delivered boolean, error string")

attempt = st.tuples(st.sampled_from([1, 2, 3, 9]), st.booleans(), st.integers(min_value=0, max_value=3),
                    st.sampled_from(["timeout", "broker down"]))
start = st.sampled_from([None, 0, 17, 19])


def brute(starts, attempts):
    out = {}
    for bid, a0 in starts.items():
        mine = sorted((a for a in attempts if a[1] == bid), key=lambda a: (a[4], a[0]))
        if any(a[5] for a in mine):
            continue
        failures = [a for a in mine if not a[5]]
        if not failures:
            out[bid] = (a0, "pending", "old")
            continue
        n = (a0 or 0) + len(failures)
        out[bid] = (n, "failed_permanent" if n >= 20 else "pending", failures[-1][6])
    return out


@settings(max_examples=10, deadline=None)
@given(st.tuples(start, start, start), st.lists(attempt, max_size=15))
def test_replay_results_match_brute_force(spark, starts, drawn):
    initial = dict(zip((1, 2, 3), starts))
    buffer = spark.createDataFrame([(i, "C", "{}", "2026-10-01T00:00:00", a, "pending", "old")
                                    for i, a in initial.items()], BUFFER)
    rows = [(n, bid, "C", None, T0 + dt.timedelta(minutes=m), ok, None if ok else err)
            for n, (bid, ok, m, err) in enumerate(drawn, start=1)]
    log = spark.createDataFrame(rows, ATTEMPTS) if rows else spark.createDataFrame([], ATTEMPTS)
    got = {r.id: (r.attempts, r.status, r.last_error)
           for r in deadletter.apply_replay_results(buffer, log).collect()}
    assert got == brute(initial, rows)
