"""Properties: scores stay in range, and window results ignore row order and partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings, strategies as st

from churnlens.functions import scoring
from churnlens.operators import windows

counts = st.lists(st.integers(min_value=0, max_value=10_000), min_size=1, max_size=30)


@settings(max_examples=5, deadline=None)
@given(counts)
def test_scores_stay_in_range(spark, values):
    df = spark.createDataFrame([(v, v % 200) for v in values], "n long, h int")
    rows = df.select(scoring.incident_score("n").alias("a"), scoring.support_score("n", "h").alias("b"),
                     scoring.silent_churn_score("n").alias("c")).collect()
    assert all(0 <= x <= 100 for r in rows for x in r)


events_strategy = st.lists(
    st.tuples(st.sampled_from(["error", "support_ticket", "login", "Login"]),
              st.integers(min_value=0, max_value=3 * 24 * 60),
              st.sampled_from(["C-1", "C-2", "C-3"]),
              st.sampled_from(["low", "medium", "high", "critical", None, "urgent"])),
    min_size=1, max_size=60)
