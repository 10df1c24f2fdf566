"""Data quality checks: declared-constraint violations and near-duplicate documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from churnlens.schemas import LENGTH_LIMITS, REQUIRED


def _violations(df: DataFrame, table: str, *rules: Column) -> DataFrame:
    """A row for each rule (a column that names it, or is NULL) that a row of ``df`` breaks."""
    broken = F.explode(F.array_compact(F.array(*rules)))
    return df.select(F.lit(table).alias("table_name"),
                     F.coalesce(F.col("id").cast("string"), F.lit("")).alias("row_key"), broken.alias("rule"))


def constraint_violations(accounts: DataFrame, alerts: DataFrame, interventions: DataFrame) -> DataFrame:
    """One row per (table, row id, rule) broken: NOT NULL, text length (in characters),
    the 0-100 range of ``risk_score``, duplicate primary keys, and references to a missing
    parent (alerts to accounts, interventions to alerts). The rules on single rows take one
    pass per table."""
    tables = {"accounts": accounts, "alerts": alerts, "interventions": interventions}
    parts = []
    for name, df in tables.items():
        rules = [F.when(F.col(col).isNull(), f"null_{col}") for col in REQUIRED[name]]
        rules += [F.when(F.char_length(col) > limit, f"length_{col}") for col, limit in LENGTH_LIMITS[name].items()]
        if name == "alerts":
            rules.append(F.when(~F.col("risk_score").between(0, 100), "range_risk_score"))
        parts.append(_violations(df, name, *rules))
        repeated = df.where(F.col("id").isNotNull()).groupBy("id").count().where(F.col("count") > 1)
        parts.append(_violations(repeated, name, F.lit("duplicate_id")))
    for name, key, parents in (("alerts", "customer_id", accounts), ("interventions", "alert_id", alerts)):
        orphans = tables[name].where(F.col(key).isNotNull()).join(
            parents.select(F.col("id").alias(key)), key, "left_anti")
        parts.append(_violations(orphans, name, F.lit("missing_parent")))
    return reduce(DataFrame.unionByName, parts).distinct()


def normalized_content(content) -> F.Column:
    """Text with leading and trailing white space removed and inner runs of white space
    collapsed to one space; case is kept."""
    c = F.col(content) if isinstance(content, str) else content
    return F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " ")


def knowledge_duplicates(docs: DataFrame) -> DataFrame:
    """Documents repeating another's content up to white space: every member of a group
    of two or more except its lowest id, with ``kept_id`` that lowest id.

    Groups are keyed by a SHA-256 digest of the normalised text, so the shuffle carries
    32-byte keys instead of whole documents; the per-group minimum is partially aggregated
    before the shuffle, so one heavily repeated text costs one row per task.
    """
    keyed = docs.select("id", F.sha2(normalized_content("content"), 256).alias("_k"))
    groups = (keyed.groupBy("_k").agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1))
    return keyed.join(groups, "_k").where(F.col("id") != F.col("kept_id")).select("id", "kept_id")
