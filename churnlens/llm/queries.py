"""The corpus operators applied to the tables of a folder (``<folder>/<table>.parquet``).

Every function takes the session and the folder and returns one row per input row, or per
piece of it, with checksums in place of long values where those suffice to compare results.
Tokenizer files come from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from churnlens.llm import language_id, prefix_bpe, toxicity
from churnlens.llm.decontamination import contamination
from churnlens.llm.lm_scoring import cross_entropy_difference
from churnlens.llm.packing import pack
from churnlens.llm.shared import new_folder
from churnlens.llm.sharding import shard_by_bytes
from churnlens.llm.simhash import near_copies
from churnlens.llm.token_files import read_token_files, write_token_files
from churnlens.llm.url_rules import judge_urls
from churnlens.llm.vector_copies import vector_links

HOST_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequences that documents are cut into."""
    pieces = pack(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "bucket")


def vector_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more; the smallest id of each is kept."""
    return vector_links(table(spark, folder, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """The expected severity (0 clean, 1 mild, 2 severe) of every document, and whether it is toxic."""
    docs = table(spark, folder, "documents")
    model = toxicity.train(docs, table(spark, folder, "labels"))
    return docs.select("doc_id", toxicity.severity(model).alias("s")).select(
        "doc_id", F.col("s.expected").alias("severity"), F.col("s.toxic").alias("score"),
        (F.col("s.toxic") >= 0.5).alias("toxic"))


def text_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group of near-copies it belongs to."""
    found = near_copies(table(spark, folder, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, and list what the files hold."""
    files = new_folder(spark, "tokens")
    written = write_token_files(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), files)
    return read_token_files(written, files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 24 shards of even bytes, equal texts together."""
    return shard_by_bytes(table(spark, folder, "documents"), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def conversation_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document reads like an assistant's answers than like the corpus."""
    answers = table(spark, folder, "conversations").where("role = 'assistant'")
    return cross_entropy_difference(table(spark, folder, "documents"), answers)


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all ids, set aside from training."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = table(spark, folder, "documents")
    network = language_id.train(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), language_id.language(network).alias("l")).select(
        "doc_id", "held_out", F.col("l.lang").alias("lang_pred"), F.col("l.score").alias("score"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with checksums of their ids and of what these decode to."""
    ranks = tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = table(spark, folder, "documents").select("doc_id", prefix_bpe.encode("text", ranks).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(prefix_bpe.decode("ids", ranks), 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and the host rule that says so."""
    judged = judge_urls(table(spark, folder, "pages"), HOST_RULES)
    return judged.select("page_id", "host", "path",
                         F.when(F.col("rule").isin(*HOST_RULES), F.col("rule")).alias("rule"), "verdict")
