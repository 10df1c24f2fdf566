"""Thresholds and scores of the window detectors on hand-made events."""

from __future__ import annotations

import datetime as dt

import pytest

from churnlens.functions.scoring import severity_for_score
from churnlens.operators import windows


def test_severity_thresholds(spark):
    df = spark.createDataFrame([(39,), (40,), (74,), (75,), (89,), (90,), (None,)], "s int")
    got = [r[0] for r in df.select(severity_for_score("s")).collect()]
    assert got == ["low", "medium", "medium", "high", "high", "critical", "low"]
