"""Intermediate tables in the cluster's shared folder, and numbering without one big task."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from churnlens.session import checkpoint_root


def per_process(name: str, make: Callable[[], Any]) -> Any:
    """What ``make`` returned when this process first asked for ``name``, so that tasks share caches.

    Task functions arrive with globals of their own, hence the registry among the loaded modules.
    """
    held = sys.modules.setdefault("_churnlens_held", ModuleType("_churnlens_held")).__dict__
    if name not in held:
        held[name] = make()
    return held[name]


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared folder; nothing is written there yet."""
    return f"{checkpoint_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return a scan of it.

    Later steps read the stored rows, so a lost executor repeats none of the work before
    them, and the optimizer plans joins from the table's true size.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(rows: DataFrame, label: str, key: str, most: int, slices: int = 64) -> DataFrame:
    """At most ``most`` rows of each ``label``, the same ones for the same keys.

    Rows are dealt into slices by a hash of ``key``, and each slice gives its first few, so that
    a label that most rows have is ranked by many tasks.
    """
    order = Window.partitionBy(label, "_slice").orderBy("_hash", key)
    return (rows.withColumn("_hash", F.xxhash64(key))
            .withColumn("_slice", F.pmod("_hash", F.lit(slices)))
            .withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") <= max(1, most // slices)).drop("_hash", "_slice", "_rank"))


def numbered(df: DataFrame, group: str, order: list[str], name: str, slices: int) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, as column ``name``.

    Rows are dealt into ``slices`` by a hash of ``order``; a slice starts where the counts of
    the slices before it end. A group that holds most rows is thus numbered by many tasks.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_n"))
              .select(group, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy(group, "_slice").orderBy(*order)
    return (sliced.withColumn("_row", F.row_number().over(within))
            .join(starts, [group, "_slice"])
            .withColumn(name, F.col("_start") + F.col("_row") - 1)
            .drop("_slice", "_row", "_start"))
