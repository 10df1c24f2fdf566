"""Retrieval jobs: nearest knowledge documents for alert query vectors, and the context
built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import retrieval
from churnlens.sources.tables import Tables


def semantic_search(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    t = Tables(spark, tables_dir)
    return retrieval.semantic_search(t.alert_vectors, t.knowledge_docs, k, "cosine")


def semantic_search_l2(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    t = Tables(spark, tables_dir)
    return retrieval.semantic_search(t.alert_vectors, t.knowledge_docs, k, "l2")


def semantic_search_approx(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    t = Tables(spark, tables_dir)
    return retrieval.semantic_search_approx(t.alert_vectors, t.knowledge_docs, k)


def approx_search_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    exact = retrieval.semantic_search(t.alert_vectors, t.knowledge_docs, 5)
    approx = retrieval.semantic_search_approx(t.alert_vectors, t.knowledge_docs, 5)
    return retrieval.search_recall(t.alert_vectors, exact, approx)


def knowledge_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    search = retrieval.semantic_search(t.alert_vectors, t.knowledge_docs, 5)
    return retrieval.knowledge_context(t.alert_vectors, search, t.knowledge_docs)
