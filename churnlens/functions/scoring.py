"""Risk scores, severities and revenue-weighted priority as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Severity levels from least to most severe.
SEVERITY_LEVELS = ["low", "medium", "high", "critical"]

# Score thresholds: at or above 90 is critical, 75 high, 40 medium, anything else low.
CRITICAL_AT = 90
HIGH_AT = 75
MEDIUM_AT = 40


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def severity_rank(severity: Column | str) -> Column:
    """1 for low up to 4 for critical; NULL for any other text (exact match)."""
    s = _col(severity)
    expr = None
    for rank, level in enumerate(SEVERITY_LEVELS, start=1):
        expr = F.when(s == level, F.lit(rank)) if expr is None else expr.when(s == level, F.lit(rank))
    return expr


def severity_name(rank: Column | str) -> Column:
    """Inverse of :func:`severity_rank`; NULL stays NULL."""
    return F.try_element_at(F.array(*[F.lit(x) for x in SEVERITY_LEVELS]), _col(rank).cast("int"))


def severity_for_score(score: Column | str, critical_at: int = CRITICAL_AT,
                       high_at: int = HIGH_AT, medium_at: int = MEDIUM_AT) -> Column:
    """Map a 0-100 risk score to a severity; a NULL score reads as low."""
    s = _col(score)
    return (F.when(s >= critical_at, F.lit("critical"))
            .when(s >= high_at, F.lit("high"))
            .when(s >= medium_at, F.lit("medium"))
            .otherwise(F.lit("low")))


def priority_score(risk_score: Column | str, mrr: Column | str) -> Column:
    """risk x ln(mrr + 1); NULL when mrr + 1 <= 0 or either input is NULL."""
    m = _col(mrr).cast("double") + F.lit(1.0)
    return F.when(m > 0, _col(risk_score).cast("double") * F.ln(m))


def incident_score(error_count: Column | str) -> Column:
    """Incident risk: 12 points per error in the window, at most 100."""
    return F.least(F.lit(100), F.lit(12) * _col(error_count)).cast("int")


def support_score(ticket_count: Column | str, max_open_hours: Column | str,
                  aged_hours: int = 24) -> Column:
    """Support risk: 20 points per ticket plus 20 when a ticket was open over a day."""
    bonus = F.when(_col(max_open_hours) > aged_hours, F.lit(20)).otherwise(F.lit(0))
    return F.least(F.lit(100), F.lit(20) * _col(ticket_count) + bonus).cast("int")


def silent_churn_score(login_count: Column | str) -> Column:
    """Silent-churn risk: 100 less 5 points per login, at least 0."""
    return F.greatest(F.lit(0), F.lit(100) - F.lit(5) * _col(login_count)).cast("int")
