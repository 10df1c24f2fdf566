"""Jobs that draft interventions with models: automatic outreach for low and medium
alerts, reviewed recommendations for high and critical ones, and the knowledge base they
draw on.

Model replies are written once, before anything is derived from them, so the interventions
logged and the alerts closed come from the same stored replies even when tasks are retried.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnlens.functions.ids import hashed_id
from churnlens.operators import detect, inference, lifecycle, prompts, reports, retrieval, reviews
from churnlens.plans.detection import DEFAULT_AS_OF
from churnlens.plans.lifecycle import apply_review_actions, merge_detected_alerts, upsert_accounts
from churnlens.sources import events as ev
from churnlens.sources.store import JobTables, job_table_path, latest_version, stored, write_table
from churnlens.sources.tables import Tables


def _ts(value):
    return F.lit(value).cast("timestamp") if not isinstance(value, dt.datetime) else F.lit(value)


def alert_query_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return prompts.alert_query_text(reports.open_alerts(t.alerts, t.accounts))


def outreach_prompt(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return prompts.outreach_prompt(reports.open_alerts(t.alerts, t.accounts))


def recommendation_prompt(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    open_rows = reports.open_alerts(t.alerts, t.accounts)
    vectors = t.alert_vectors.join(
        open_rows.where(F.col("severity").isin(*reports.REVIEWED_SEVERITIES)).select(F.col("id").alias("alert_id")),
        "alert_id", "left_semi")
    search = retrieval.semantic_search(vectors, t.knowledge_docs, 5)
    contexts = retrieval.knowledge_context(vectors, search, t.knowledge_docs)
    return prompts.recommendation_prompt(open_rows, contexts)


def extract_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prompts.extract_confidence(Tables(spark, tables_dir).interventions)


def _hits(search: DataFrame) -> DataFrame:
    return search.groupBy("alert_id").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "category", "similarity"))),
        lambda h: F.struct(h["category"].alias("category"), h["similarity"].alias("similarity"))).alias("hits"))


def reasoning_trace(spark: SparkSession, tables_dir: str, model_name: str = "local model") -> DataFrame:
    """The audit trace of every stored intervention: for automatic outreach the model and
    alert facts; for reviewed recommendations the alert summary, the retrieval query, the
    documents retrieved for the alert's vector and the confidence stated in its reasoning."""
    t = Tables(spark, tables_dir)
    alerts = reports.open_alerts(t.alerts.withColumn("status", F.lit("open")), t.accounts)
    queries = prompts.alert_query_text(alerts)
    auto = F.col("approved_by") == "auto"
    reviewed = t.interventions.where(~auto).select("alert_id").distinct()
    search = retrieval.semantic_search(t.alert_vectors.join(reviewed, "alert_id", "left_semi"), t.knowledge_docs, 5)
    facts = (alerts.select(F.col("id").alias("alert_id"), "alert_type", "severity", "risk_score", "customer_name")
             .join(queries.withColumnRenamed("id", "alert_id"), "alert_id")
             .join(_hits(search), "alert_id", "left"))
    rows = t.interventions.select("id", "alert_id", "approved_by", "ai_reasoning").join(facts, "alert_id")
    rows = rows.withColumn("confidence", prompts.confidence_of("ai_reasoning"))
    trace = F.when(auto, prompts.outreach_trace(model_name)).otherwise(prompts.reviewed_trace(rows))
    return rows.select("id", "alert_id", F.when(auto, "auto_outreach").otherwise("reviewed").alias("tier"),
                       trace.alias("trace"))


def _with_request_keys(asks: DataFrame, alerts: DataFrame) -> DataFrame:
    """Prompts with a key that stays the same whenever an alert's draft is asked for again."""
    return asks.join(alerts.select("id", F.concat_ws("/", "id", "customer_id").alias("request_key")), "id")


def generate_text(spark: SparkSession, tables_dir: str, model_factory: Callable,
                  concurrency: int = 4) -> DataFrame:
    """Model replies for the outreach prompts, each asked for once, written and read back."""
    t = Tables(spark, tables_dir)
    asks = prompts.outreach_prompt(reports.open_alerts(t.alerts, t.accounts))
    return write_table(inference.generate_text_once(asks, model_factory, ledger_path(spark, None), concurrency),
                       job_table_path(spark, "generate_text", "replies"))


def ledger_path(spark: SparkSession, state: str | None) -> str:
    """Where the replies of a ``state`` are kept; a run without one has a ledger of its own."""
    return job_table_path(spark, state or f"run-{uuid.uuid4().hex}", "ledger")


def auto_outreach(spark: SparkSession, tables_dir: str, model_factory: Callable,
                  as_of=DEFAULT_AS_OF, model_name: str = "local model", concurrency: int = 4,
                  state: str | None = None) -> DataFrame:
    """Draft outreach for unhandled open low and medium alerts, log each success as an
    approved automatic intervention and close its alert. A failed call writes nothing, so
    the alert stays open and unhandled: the next run with the same ``state`` tries it again
    and no other (see :class:`churnlens.sources.store.JobTables`)."""
    t = JobTables(spark, tables_dir, state)
    job = state or "auto_outreach"
    eligible = stored(reports.unhandled_alerts(reports.open_alerts(t.alerts, t.accounts), t.interventions)
                      .where(F.col("severity").isin(*reports.AUTO_SEVERITIES)), "eligible")
    asks = _with_request_keys(prompts.outreach_prompt(eligible), eligible)
    replies = write_table(inference.generate_text_once(asks, model_factory, ledger_path(spark, state), concurrency),
                          job_table_path(spark, job, "replies"))
    done = replies.where(F.col("text").isNotNull()).join(
        eligible.select("id", "alert_type", "severity"), "id")
    commands = done.select(F.col("id").alias("alert_id"), F.col("text").alias("action"),
                           prompts.outreach_trace(model_name).alias("ai_reasoning"),
                           F.lit("auto").alias("approved_by"))
    logged = write_table(lifecycle.create_interventions(t.interventions, commands, as_of, status="approved"),
                         job_table_path(spark, job, "interventions"))
    # What this state has drafted, not only this run: a run that ended before it closed its alerts
    # leaves that to the next one.
    drafted = logged.where("approved_by = 'auto'").join(
        Tables(spark, tables_dir).interventions.select("id"), "id", "left_anti")
    closed = t.alerts.join(drafted.select(F.col("alert_id").alias("id"), F.lit(True).alias("_done")).distinct(),
                           "id", "left")
    is_done = F.coalesce(F.col("_done") & (F.col("status") != "closed"), F.lit(False))
    write_table(closed.select(*[F.when(is_done, F.lit("closed")).otherwise(F.col(c)).alias(c) if c == "status"
                                else F.when(is_done, _ts(as_of)).otherwise(F.col(c)).alias(c) if c == "updated_at"
                                else F.col(c) for c in t.alerts.columns]),
                job_table_path(spark, job, "alerts"))
    return stored(commands.select("alert_id", "action", "approved_by", F.lit("approved").alias("status"),
                                  _ts(as_of).cast("timestamp").alias("created_at")), "outreach")


def recommend_interventions(spark: SparkSession, tables_dir: str, model_factory: Callable,
                            as_of=DEFAULT_AS_OF, concurrency: int = 4,
                            state: str | None = None) -> DataFrame:
    """For unhandled open high and critical alerts with a query vector: retrieve five
    documents, prompt the model, read its confidence and queue the reply as a pending
    intervention for human review. The alert stays open; failed calls write nothing."""
    t = JobTables(spark, tables_dir, state)
    job = state or "recommend_interventions"
    open_rows = reports.open_alerts(t.alerts, t.accounts)
    eligible = stored(reports.unhandled_alerts(open_rows, t.interventions)
                      .where(F.col("severity").isin(*reports.REVIEWED_SEVERITIES))
                      .join(t.alert_vectors.select(F.col("alert_id").alias("id")), "id", "left_semi"), "eligible")
    vectors = t.alert_vectors.join(eligible.select(F.col("id").alias("alert_id")), "alert_id", "left_semi")
    # Stored, as the prompts and the audit traces both read it.
    search = stored(retrieval.semantic_search(vectors, t.knowledge_docs, 5), "retrieved")
    contexts = retrieval.knowledge_context(vectors, search, t.knowledge_docs)
    asks = _with_request_keys(prompts.recommendation_prompt(eligible, contexts), eligible)
    replies = write_table(inference.generate_text_once(asks, model_factory, ledger_path(spark, state), concurrency),
                          job_table_path(spark, job, "replies"))
    facts = (eligible.select("id", "alert_type", "severity", "risk_score", "customer_name")
             .join(prompts.alert_query_text(eligible), "id")
             .join(_hits(search).withColumnRenamed("alert_id", "id"), "id", "left"))
    done = (replies.where(F.col("text").isNotNull()).join(facts, "id")
            .withColumn("confidence", prompts.confidence_of("text")))
    commands = done.select(F.col("id").alias("alert_id"), F.col("text").alias("action"),
                           prompts.reviewed_trace(done).alias("ai_reasoning"),
                           F.lit("pending_human_review").alias("approved_by"), "confidence")
    commands = stored(commands, "recommendations")
    write_table(lifecycle.create_interventions(t.interventions, commands.drop("confidence"), as_of),
                job_table_path(spark, job, "interventions"))
    return commands.select("alert_id", "action", "confidence", "approved_by",
                           F.lit("pending").alias("status"), _ts(as_of).alias("created_at"))


def drafted_for(due: DataFrame, docs: DataFrame, writer: Callable, embedder: Callable, ledger: str,
                concurrency: int = 4) -> DataFrame:
    """Interventions to create for open alerts (rows of ``reports.open_alerts``), whatever their tier.

    Low and medium alerts get an outreach message, high and critical ones a recommendation for
    review, for which the five nearest knowledge documents are retrieved. Failed calls give no row.
    """
    queries = prompts.alert_query_text(due.where(F.col("severity").isin(*reports.REVIEWED_SEVERITIES)))
    vectors = stored(queries.select(F.col("id").alias("alert_id"), inference.embed_column(
        "query_text", embedder).alias("embedding")), "query-vectors")
    near = stored(retrieval.semantic_search(vectors, docs, 5), "retrieved")
    asks = prompts.outreach_prompt(due).unionByName(
        prompts.recommendation_prompt(due, retrieval.knowledge_context(vectors, near, docs)))
    replies = inference.generate_text_once(asks, writer, ledger, concurrency)
    auto = F.col("severity").isin(*reports.AUTO_SEVERITIES)
    return stored(replies.where("text IS NOT NULL").join(due.select("id", "severity"), "id").select(
        F.col("id").alias("alert_id"), F.col("text").alias("action"), F.lit(None).cast("string").alias("ai_reasoning"),
        F.when(auto, "auto").otherwise("pending_human_review").alias("approved_by")), "drafts")


def escalate_unanswered(spark: SparkSession, tables_dir: str, writer: Callable, embedder: Callable,
                        as_of=DEFAULT_AS_OF, state: str | None = None) -> DataFrame:
    """Hand over customers whose automatic outreach went unanswered while their errors go on.

    Each gets an open alert of high severity and a recommendation for human review. That is then
    the customer's last contact, so a later run with the same ``state`` escalates nobody again.
    """
    t, job = JobTables(spark, tables_dir, state), state or "escalate_unanswered"
    events = detect.dedupe_events(ev.parse_events_with_broker_time(t.event_messages))
    found = stored(reviews.unanswered_contacts(t.interventions, t.alerts, t.accounts, events, as_of), "unanswered")
    alerts, before = t.alerts, t.interventions
    new = found.join(before.select(F.col("id").alias("intervention_id"), "alert_id"), "intervention_id").join(
        alerts.select(F.col("id").alias("alert_id"), "alert_type"), "alert_id").select(
        hashed_id(F.lit("escalation"), "intervention_id").alias("id"), "customer_id", "alert_type",
        F.lit("high").alias("severity"), F.lit(75).alias("risk_score"),
        F.to_json(F.struct("intervention_id", "errors_since", "last_login_at")).alias("details"),
        F.lit("open").alias("status"), _ts(as_of).cast("timestamp").alias("created_at"),
        F.lit(None).cast("timestamp").alias("updated_at"))
    new = stored(new.join(alerts.select("id"), "id", "left_anti"), "escalations")
    write_table(alerts.select(*new.columns).unionByName(new), job_table_path(spark, job, "alerts"))
    due = reports.open_alerts(new, t.accounts)
    commands = drafted_for(due, t.knowledge_docs, writer, embedder, ledger_path(spark, state))
    write_table(lifecycle.create_interventions(before, commands, as_of), job_table_path(spark, job, "interventions"))
    return found


def embed_texts(spark: SparkSession, tables_dir: str, model_factory: Callable) -> DataFrame:
    return inference.embed_texts(Tables(spark, tables_dir).knowledge_docs, model_factory)


def build_knowledge_base(spark: SparkSession, tables_dir: str, model_factory: Callable,
                         known: DataFrame | None = None, more: DataFrame | None = None,
                         dim: int = inference.EMBEDDING_DIM) -> DataFrame:
    """Embed the corpus and store it as the retrieval table: one row per distinct content
    (exact text), the lowest id kept; content already in ``known`` is skipped, so a rerun
    over the stored table adds nothing. ``more`` holds further documents (``category``,
    ``content``), such as retained cases. A vector of another size than ``dim`` fails the job."""
    docs = Tables(spark, tables_dir).knowledge_docs.select("id", "content", "category", "metadata", "created_at")
    if more is not None:
        docs = docs.unionByName(more.select(
            hashed_id(F.lit("knowledge"), F.col("content")).alias("id"), "content", "category",
            F.lit(None).cast("string").alias("metadata"), _ts(DEFAULT_AS_OF).cast("timestamp").alias("created_at")))
    keyed = docs.withColumn("_k", F.sha2(F.col("content"), 256))
    first = keyed.groupBy("_k").agg(F.min("id").alias("id"))
    distinct = keyed.join(first, ["_k", "id"], "left_semi").dropDuplicates(["_k"])
    if known is not None:
        distinct = distinct.join(known.select(F.sha2(F.col("content"), 256).alias("_k")), "_k", "left_anti")
    rows = distinct.select("id", "content", "category",
                           inference.embed_column("content", model_factory, dim).alias("embedding"),
                           "metadata", "created_at")
    out = rows if known is None else known.select(*rows.columns).unionByName(rows)
    return write_table(out, job_table_path(spark, "build_knowledge_base", "knowledge_docs"))


def embed_alerts(spark: SparkSession, tables_dir: str, model_factory: Callable,
                 model_name: str = "text-embed-384-v2", as_of=DEFAULT_AS_OF,
                 state: str | None = None) -> DataFrame:
    """Give every open alert a query vector of the current model, so that newly detected
    alerts can receive recommendations. Vectors of other alerts stay as they are."""
    t = JobTables(spark, tables_dir, state)
    texts = prompts.alert_query_text(reports.open_alerts(t.alerts, t.accounts)).select(
        F.col("id").alias("alert_id"), "query_text")
    current = t.alert_vectors.where(F.col("model") == model_name).select("alert_id")
    new = texts.join(current, "alert_id", "left_anti").select(
        "alert_id", F.lit(model_name).alias("model"),
        inference.embed_column("query_text", model_factory).alias("embedding"),
        _ts(as_of).cast("timestamp").alias("embedded_at"))
    new = write_table(new, job_table_path(spark, state or "embed_alerts", "new_vectors"))
    kept = t.alert_vectors.select(*new.columns).join(new.select("alert_id"), "alert_id", "left_anti")
    return write_table(kept.select(*new.columns).unionByName(new),
                       job_table_path(spark, state or "embed_alerts", "alert_vectors"))


def outcomes_to_knowledge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retained intervention cases as past-case knowledge documents, ready for
    :func:`build_knowledge_base`."""
    return _past_cases(Tables(spark, tables_dir)).select("source_id", "category", "content")


def _past_cases(t: Tables) -> DataFrame:
    history = reports.intervention_history(t.interventions, t.alerts, t.accounts).where(F.col("outcome") == "retained")
    rows = (history.select("id", "alert_type", "severity", "customer_id")
            .join(t.accounts.select(F.col("id").alias("customer_id"), "plan"), "customer_id")
            .join(t.interventions.select("id", "action"), "id"))
    content = F.format_string("Past case: %s alert (%s severity) on the %s plan; the customer was retained. "
                              "Action taken: %s", F.col("alert_type"), F.col("severity"), F.col("plan"), F.col("action"))
    return rows.select(F.col("id").alias("source_id"), F.lit("past_case").alias("category"), content.alias("content"),
                       "alert_type", "severity", "plan", "action")


def learn_from_outcomes(spark: SparkSession, tables_dir: str, model_factory: Callable, as_of=DEFAULT_AS_OF,
                        state: str | None = None) -> DataFrame:
    """Add retained cases to the knowledge base, so that later recommendations can retrieve them.

    Cases that agree in alert type, severity, plan and action are one document, named by the
    lowest intervention id. A run with the ``state`` of an earlier one adds only new cases. A
    case takes a negative id, made from its intervention's, so it never meets a document's.
    """
    t, job = JobTables(spark, tables_dir, state), state or "learn_from_outcomes"
    path = job_table_path(spark, job, "knowledge_docs")
    if state and latest_version(spark, path):
        base = t.knowledge_docs
    else:
        base = build_knowledge_base(spark, tables_dir, model_factory).select(
            "*", F.lit("document").alias("origin"), F.col("id").alias("source_id"))
    case = ["alert_type", "severity", "plan", "action"]
    key = F.sha2(F.to_json(F.struct(*case), {"ignoreNullFields": "false"}), 256)
    cases = _past_cases(t).withColumn("metadata", F.to_json(F.struct(key.alias("case"))))
    first = cases.groupBy("metadata").agg(F.min("source_id").alias("source_id"))
    new = (cases.join(first, ["metadata", "source_id"], "left_semi")
           .join(base.where("origin = 'case'").select("metadata"), "metadata", "left_anti"))
    rows = new.select((-1 - F.col("source_id")).alias("id"), "content", "category",
                      inference.embed_column("content", model_factory).alias("embedding"), "metadata",
                      _ts(as_of).cast("timestamp").alias("created_at"), F.lit("case").alias("origin"), "source_id")
    return write_table(base.select(*rows.columns).unionByName(rows), path).select(
        "origin", "source_id", "id", "category", "content", "embedding")


def recover(spark: SparkSession, tables_dir: str, writer: Callable, embedder: Callable, as_of, state: str) -> None:
    """One whole recovery run: refresh the alerts from the events, give new ones a query vector,
    and draft an intervention for every unhandled alert. It builds on the tables of earlier runs
    with the same ``state``, so a later run drafts only what is new or failed before."""
    merge_detected_alerts(spark, tables_dir, as_of, state)
    embed_alerts(spark, tables_dir, embedder, as_of=as_of, state=state)
    auto_outreach(spark, tables_dir, writer, as_of, state=state)
    recommend_interventions(spark, tables_dir, writer, as_of, state=state)


def handled_alerts(spark: SparkSession, tables_dir: str, state: str) -> DataFrame:
    """The alerts of ``state``, each with the intervention that its runs drafted, if any."""
    t, before = JobTables(spark, tables_dir, state), Tables(spark, tables_dir)
    drafted = t.interventions.join(before.interventions.select("id"), "id", "left_anti").select(
        F.col("alert_id").alias("id"), "approved_by", F.col("created_at").alias("handled_at"))
    return t.alerts.select("id", "customer_id", "alert_type", "severity", "risk_score", "status", "created_at").join(
        drafted, "id", "left")


def recovery_day(spark: SparkSession, tables_dir: str, writer: Callable, embedder: Callable, as_of,
                 state: str) -> DataFrame:
    """A whole working day on the tables of ``state``, and what it leaves for each account.

    Account changes and reviewer decisions come first, so that closed alerts get no draft and
    retained cases can be retrieved; then the alerts are refreshed and everything still open is
    drafted for. The same day again adds no draft.
    """
    upsert_accounts(spark, tables_dir, as_of, state=state)
    apply_review_actions(spark, tables_dir, state)
    learn_from_outcomes(spark, tables_dir, embedder, as_of, state)
    before = JobTables(spark, tables_dir, state).interventions.select("id")
    recover(spark, tables_dir, writer, embedder, as_of, state)
    t = JobTables(spark, tables_dir, state)
    by_customer = t.alerts.select(F.col("id").alias("alert_id"), "customer_id")
    drafted = t.interventions.join(before, "id", "left_anti").join(by_customer, "alert_id")

    def counted(rows: DataFrame, **counts) -> DataFrame:
        return rows.groupBy("customer_id").agg(*[F.count_if(when).alias(name) for name, when in counts.items()])

    found = t.accounts.select(F.col("id").alias("customer_id"), "mrr", "plan")
    for part in (counted(t.alerts, open_alerts=F.col("status") == "open"),
                 counted(reports.pending_reviews(t.interventions, t.alerts, t.accounts), pending_reviews=F.lit(True)),
                 counted(drafted, auto_drafts=F.col("approved_by") == "auto",
                         reviewed_drafts=F.col("approved_by") == "pending_human_review")):
        found = found.join(part, "customer_id", "left")
    return found.na.fill(0, ["open_alerts", "pending_reviews", "auto_drafts", "reviewed_drafts"])
