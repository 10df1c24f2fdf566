"""The undelivered-event buffer: storing failed sends, choosing what to resend, and
recording the results of resends.

The buffer is a table of events the producer could not deliver, with an attempt count and
a status; every operation is a set-based step over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from churnlens.functions.ids import hashed_id
from churnlens.functions.ordering import number_top

# A buffered event is given up after this many failed attempts.
MAX_ATTEMPTS = 20
# Events resent per replay cycle.
REPLAY_BATCH = 200

BUFFER_COLUMNS = ["id", "customer_id", "event_json", "buffered_at", "attempts", "status", "last_error"]


def buffered_time(buffered_at: Column) -> Column:
    """Buffer time as an instant: timestamps pass through; ISO-8601 text without a zone
    reads as UTC (the session zone); unparseable text gives NULL."""
    return buffered_at.try_cast("timestamp")


def dead_letter_events(send_attempts: DataFrame) -> DataFrame:
    """First-time sends that failed, as pending buffer rows with no attempts yet.

    The id is derived from the send attempt, so storing the same failures again yields the
    same ids."""
    failed = send_attempts.where(F.col("buffer_id").isNull() & (F.col("delivered") == F.lit(False)))
    return failed.select(
        hashed_id(F.lit("buffer"), F.col("attempt_id")).alias("id"), "attempt_id", "customer_id",
        "event_json", F.col("attempted_at").alias("buffered_at"), F.lit(0).alias("attempts"),
        F.lit("pending").alias("status"), F.col("error").alias("last_error"))


def append_to_buffer(buffer: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The buffer with ``new_rows`` appended; rows whose id is already buffered are not
    added again."""
    current = buffer.select(*[F.col(c) if c != "buffered_at" else buffered_time(F.col(c)).alias(c)
                              for c in BUFFER_COLUMNS])
    fresh = new_rows.select(*BUFFER_COLUMNS).join(current.select("id"), "id", "left_anti")
    return current.unionByName(fresh)


def sendable(buffer: DataFrame) -> DataFrame:
    """The events still to be sent: status exactly 'pending' with attempts left (NULL attempts
    read as 0)."""
    return buffer.where((F.col("status") == "pending")
                        & (F.coalesce(F.col("attempts"), F.lit(0)) < MAX_ATTEMPTS))


def replay_batch(buffer: DataFrame, n: int = REPLAY_BATCH) -> DataFrame:
    """The next ``n`` of the :func:`sendable` events, oldest first (unparseable times last),
    then by id; numbered."""
    eligible = sendable(buffer).withColumn("_t", buffered_time(F.col("buffered_at")))
    ranked = number_top(eligible, [F.col("_t").asc_nulls_last(), F.col("id").asc()], n, "position")
    return ranked.select("position", "id", "customer_id", "event_json", "attempts")


def settle_cycle(buffer: DataFrame, results: DataFrame) -> DataFrame:
    """The buffer after a replay cycle: delivered events leave it, refused ones have one attempt
    more than when they were sent and are given up at the attempt limit.

    ``results`` holds the batch (``id``, ``attempts``) with ``delivered`` and ``error``. Settling
    the same cycle again changes nothing."""
    sent = results.select("id", "delivered", (F.coalesce("attempts", F.lit(0)) + 1).alias("_attempts"),
                          F.col("error").alias("_error"))
    refused = F.col("_attempts").isNotNull()
    attempts = F.when(refused, F.greatest("attempts", "_attempts")).otherwise(F.col("attempts"))
    changed = {
        "attempts": attempts.cast("int"),
        "status": F.when(refused & (attempts >= MAX_ATTEMPTS), F.lit("failed_permanent")).otherwise(F.col("status")),
        "last_error": F.when(refused, F.col("_error")).otherwise(F.col("last_error"))}
    left = buffer.join(sent, "id", "left").where(~F.coalesce("delivered", F.lit(False)))
    return left.select(*[changed.get(c, F.col(c)).alias(c) for c in buffer.columns])


def apply_replay_results(buffer: DataFrame, send_attempts: DataFrame) -> DataFrame:
    """The buffer after resends: an event with any delivered attempt leaves the buffer;
    otherwise each failed attempt adds one to ``attempts``, ``last_error`` becomes the error
    of the latest failure, and the status becomes 'failed_permanent' at the attempt limit.
    Attempts for unknown buffer ids change nothing; rows without attempts are unchanged."""
    replays = send_attempts.where(F.col("buffer_id").isNotNull())
    failed = ~F.col("delivered")
    order = F.struct(F.col("attempted_at"), F.col("attempt_id"))
    results = replays.groupBy(F.col("buffer_id").alias("id")).agg(
        F.max(F.col("delivered").cast("int")).alias("_delivered"),
        F.count_if(failed).alias("_failures"),
        F.max_by(F.col("error"), F.when(failed, order)).alias("_error"))
    joined = buffer.join(results, "id", "left")
    kept = joined.where(F.coalesce(F.col("_delivered"), F.lit(0)) == 0)
    tried = F.coalesce(F.col("_failures"), F.lit(0)) > 0
    attempts = F.when(tried, F.coalesce(F.col("attempts"), F.lit(0)) + F.col("_failures")).otherwise(F.col("attempts"))
    return kept.select(
        *[c for c in buffer.columns if c not in ("attempts", "status", "last_error")],
        attempts.cast("int").alias("attempts"),
        F.when(tried & (attempts >= MAX_ATTEMPTS), F.lit("failed_permanent")).otherwise(F.col("status")).alias("status"),
        F.when(tried, F.col("_error")).otherwise(F.col("last_error")).alias("last_error"))


def dead_letter_stats(buffer: DataFrame) -> DataFrame:
    """Buffered events per status (NULL is its own group)."""
    return buffer.groupBy("status").agg(F.count(F.lit(1)).alias("events"))


def replay_messages(batch: DataFrame, topic: str = "customer-events") -> DataFrame:
    """A replay batch as topic messages keyed by customer id."""
    return batch.select(F.col("customer_id").cast("binary").alias("key"),
                        F.col("event_json").cast("binary").alias("value"),
                        F.lit(topic).alias("topic"), "id")
