"""From raw documents to packed training sequences, in stages that are each stored.

A stage takes the session, the documents its predecessor kept and the folder of tables. All
but the last return the documents they keep, with every column. Near-copies are told apart row
by row; for decontamination, rows with the same id are one document. ``run`` writes each stage
to the cluster's shared folder and reads it back, so lost executors never repeat an earlier
stage. What a stage drops grows with the documents, so those joins are sort-merge joins at
every size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnlens.llm import language_id, toxicity
from churnlens.llm.decontamination import contamination
from churnlens.llm.packing import pack
from churnlens.llm.queries import table, tokenizer
from churnlens.llm.shared import stored
from churnlens.llm.simhash import near_copies


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are more likely clean than toxic; null and empty texts are clean."""
    model = toxicity.train(docs, table(spark, folder, "labels"))
    return docs.where(toxicity.severity(model)["toxic"] < 0.5)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in one of the languages that ``lang`` names; null texts go.

    Where no document names a language there is none to learn, and all texts with letters stay.
    """
    network = language_id.train(docs, doubt=True)
    if network is None:
        return docs.where(language_id.has_letters("text"))
    return docs.where(language_id.language(network)["lang"] != language_id.UNDETERMINED)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-copies, that with the smallest id; null ids come last.

    Rows are told apart by numbers of their own, so ids may repeat or be null.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_copies(rows.select(F.col("_row").alias("doc_id"), "text"), shingle=3, max_bits=2).select(
        F.col("doc_id").alias("_row"), F.col("component_id").alias("_group"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = (rows.select("_row", "doc_id").join(groups.hint("merge"), "_row")
            .groupBy("_group").agg(F.min(order)["_row"].alias("_row")))
    return rows.join(kept.hint("merge"), "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that share no ten-word passage with a benchmark item."""
    found = contamination(docs, table(spark, folder, "benchmark")).where("n_hit > 0").select("doc_id")
    return docs.join(found.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The kept documents as sequences of at most 4096 token ids."""
    return pack(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; returns the packed sequences."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
