"""Set-based table mutations: account upserts, alert merges, reviewer commands and
intervention inserts.

Each function takes the current table and a batch of commands and returns the next
version of the table; nothing is updated in place. Commands apply as if run one by one in
(time, id) order: for every column a command type sets, the value comes from the last
command that sets it, found per target key in one aggregation over the commands (partial
aggregation first, so a much-commanded target costs one row per task). Commands for ids the
table lacks change nothing, and repeated identical commands change nothing, so replaying a
batch gives the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from churnlens.functions.ids import hashed_id
from churnlens.functions.scoring import severity_for_score
from churnlens.functions.strict_json import is_one_object, sealed_elements


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    return F.lit(value)


# ---------------------------------------------------------------- accounts


ACCOUNT_COLUMNS = ["id", "name", "mrr", "plan", "industry", "created_at", "updated_at"]


def rejected_account_changes(changes: DataFrame) -> DataFrame:
    """Changes that cannot apply: a NULL name, MRR or plan."""
    return changes.where(F.col("name").isNull() | F.col("mrr").isNull() | F.col("plan").isNull())


def upsert_accounts(accounts: DataFrame, changes: DataFrame, as_of,
                    keep_updated_at: bool = False) -> DataFrame:
    """Merge a change feed into the account table.

    Valid changes apply in (changed_at, change_id) order, so the last one per customer
    wins. An existing account takes the winner's name, MRR, plan and industry (a NULL
    industry included), keeps ``created_at`` and gets ``updated_at = as_of`` (or keeps it
    with ``keep_updated_at``, for bulk seeding). An unknown id is inserted with
    ``created_at = as_of`` and no ``updated_at``. Accounts without changes are unchanged.
    """
    t = _ts(as_of)
    valid = changes.where(F.col("name").isNotNull() & F.col("mrr").isNotNull() & F.col("plan").isNotNull())
    last = Window.partitionBy("customer_id").orderBy(F.col("changed_at").desc(), F.col("change_id").desc())
    winners = (valid.withColumn("_n", F.row_number().over(last)).where(F.col("_n") == 1)
               .select(F.col("customer_id").alias("id"), F.col("name").alias("c_name"),
                       F.col("mrr").alias("c_mrr"), F.col("plan").alias("c_plan"),
                       F.col("industry").alias("c_industry"), F.lit(True).alias("_changed")))
    # Existing accounts take their winning change through a left join (the change side is
    # small and can be broadcast); unknown ids are found with an anti join on ids only, so
    # the account table itself is never shuffled as a whole.
    changed = F.coalesce(F.col("_changed"), F.lit(False))
    current = accounts.join(winners, "id", "left")
    updated = F.col("updated_at") if keep_updated_at else F.when(changed, t).otherwise(F.col("updated_at"))
    kept = current.select(
        "id",
        F.when(changed, F.col("c_name")).otherwise(F.col("name")).alias("name"),
        F.when(changed, F.col("c_mrr")).otherwise(F.col("mrr")).cast("decimal(10,2)").alias("mrr"),
        F.when(changed, F.col("c_plan")).otherwise(F.col("plan")).alias("plan"),
        F.when(changed, F.col("c_industry")).otherwise(F.col("industry")).alias("industry"),
        "created_at",
        updated.cast("timestamp").alias("updated_at"),
    )
    inserted = winners.join(accounts.select("id"), "id", "left_anti").select(
        "id", F.col("c_name").alias("name"), F.col("c_mrr").cast("decimal(10,2)").alias("mrr"),
        F.col("c_plan").alias("plan"), F.col("c_industry").alias("industry"),
        t.cast("timestamp").alias("created_at"), F.lit(None).cast("timestamp").alias("updated_at"))
    return kept.unionByName(inserted)


# ---------------------------------------------------------------- alerts


DETAILS_KEY = T.StructType([T.StructField("window_start", T.StringType())])


def stored_alert_window_start(details: Column) -> Column:
    """``window_start`` read from an alert's JSON details; NULL unless the details are one
    strict JSON object (no single quotes, NaN or text around it) that has the field."""
    elements = sealed_elements(details, DETAILS_KEY)
    start = F.get(elements, F.lit(0))["window_start"].try_cast("timestamp")
    return F.when(is_one_object(details, elements), start)


ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def alert_details(detected: DataFrame) -> Column:
    """JSON details for detected alerts: window bounds in ISO-8601 UTC plus the fields of
    the ``evidence`` struct when the rows carry one."""
    fields = [F.date_format("window_start", ISO_UTC).alias("window_start"),
              F.date_format("window_end", ISO_UTC).alias("window_end")]
    if "evidence" in detected.columns:
        fields.append(F.col("evidence.*"))
    return F.to_json(F.struct(*fields))


def merge_detected_alerts(stored: DataFrame, detected: DataFrame, as_of) -> DataFrame:
    """Upsert detected alerts into stored alerts by (customer_id, alert_type, window_start).

    Every stored alert with the key of a detection takes the higher of the two scores and
    the severity of that score; ``updated_at = as_of`` when the score rose; its status is
    kept, so closed alerts stay closed. A detection with no stored alert is inserted as an
    open alert with an id derived from its key. Other stored alerts are unchanged.

    One full outer join on the key does all three cases, so the detections are computed
    once. Stored alerts whose details carry no key pass by the join.
    """
    t = _ts(as_of)
    keyed = stored.withColumn("_ws", stored_alert_window_start(F.col("details"))).withColumn("_stored", F.lit(True))
    keyless = keyed.where(F.col("_ws").isNull())
    keyed = keyed.where(F.col("_ws").isNotNull())
    det = detected.select(F.col("customer_id").alias("_d_customer"), F.col("alert_type").alias("_d_type"),
                          F.col("window_start").alias("_d_ws"), F.col("risk_score").alias("d_score"),
                          alert_details(detected).alias("d_details"))
    on = ((keyed["customer_id"] == det["_d_customer"]) & (keyed["alert_type"] == det["_d_type"])
          & (keyed["_ws"] == det["_d_ws"]))
    joined = keyed.join(det, on, "full_outer")
    is_stored = F.coalesce(F.col("_stored"), F.lit(False))
    matched = is_stored & F.col("d_score").isNotNull()
    rose = matched & (F.col("d_score") > F.col("risk_score"))
    score = F.when(matched, F.greatest("risk_score", "d_score")).when(is_stored, F.col("risk_score")).otherwise(F.col("d_score"))
    merged = joined.select(
        F.when(is_stored, F.col("id")).otherwise(hashed_id(F.col("_d_customer"), F.col("_d_type"), F.col("_d_ws"))).alias("id"),
        F.when(is_stored, F.col("customer_id")).otherwise(F.col("_d_customer")).alias("customer_id"),
        F.when(is_stored, F.col("alert_type")).otherwise(F.col("_d_type")).alias("alert_type"),
        F.when(matched | ~is_stored, severity_for_score(score)).otherwise(F.col("severity")).alias("severity"),
        score.cast("int").alias("risk_score"),
        F.when(is_stored, F.col("details")).otherwise(F.col("d_details")).alias("details"),
        F.when(is_stored, F.col("status")).otherwise(F.lit("open")).alias("status"),
        F.when(is_stored, F.col("created_at")).otherwise(t).alias("created_at"),
        F.when(rose, t).when(is_stored, F.col("updated_at")).otherwise(F.lit(None)).cast("timestamp").alias("updated_at"))
    return merged.unionByName(keyless.select(*merged.columns))


def consolidate_alerts(alerts: DataFrame, interventions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge alerts that repeat one burst: same customer, type and window start.

    Returns both tables. A burst keeps its lowest id (with that alert's details), highest
    score with the severity of it, and earliest creation; it is closed if any of its alerts
    was. ``merged_alerts`` counts them. Alerts without a readable window start stay alone and
    unchanged. Interventions of merged alerts name the kept one.
    """
    key = ["customer_id", "alert_type", "_ws"]
    keyed = alerts.withColumn("_ws", stored_alert_window_start(F.col("details")))
    alone = F.when(F.col("_ws").isNull(), F.col("id")).alias("_alone")
    first = F.min_by(F.struct("severity", "status", "details"), "id").alias("_first")
    bursts = keyed.groupBy(*key, alone).agg(
        F.min("id").alias("id"), F.max("risk_score").alias("risk_score"), first,
        F.bool_or(F.col("status") == "closed").alias("_closed"), F.min("created_at").alias("created_at"),
        F.max("updated_at").alias("updated_at"), F.count(F.lit(1)).alias("merged_alerts"))
    several = F.col("merged_alerts") > 1
    merged = bursts.select(
        "id", "customer_id", "alert_type",
        F.when(several, severity_for_score("risk_score")).otherwise(F.col("_first.severity")).alias("severity"),
        "risk_score", F.col("_first.details").alias("details"),
        F.when(F.col("_closed"), "closed").otherwise(F.col("_first.status")).alias("status"),
        "created_at", "updated_at", "merged_alerts")
    moved = (keyed.select("id", *key).join(bursts.where(several & F.col("_ws").isNotNull())
                                           .select(*key, F.col("id").alias("_kept")), key)
             .where(F.col("id") != F.col("_kept")).select(F.col("id").alias("alert_id"), "_kept"))
    pointed = interventions.join(moved, "alert_id", "left").withColumn("alert_id", F.coalesce("_kept", "alert_id"))
    return merged, pointed.select(*interventions.columns)


# ---------------------------------------------------------------- reviewer commands


@dataclass(frozen=True)
class Setter:
    """Columns a kind of command sets: ``values`` maps column name to the value
    expression, over command rows for which ``applies`` is true."""

    name: str
    applies: Column
    values: dict[str, Column]


def apply_commands(target: DataFrame, commands: DataFrame, target_key: str, command_key: str,
                   setters: list[Setter]) -> DataFrame:
    """Apply ``setters`` to ``target``: each column takes the value of the last command
    (by ``acted_at``, then ``action_id``) of a setter that sets it; columns no command sets
    keep their value. ``target`` keeps its rows and column order."""
    order = F.struct(F.col("acted_at"), F.col("action_id"))
    # Per setter: the values of its last command, with that command's position in "_at".
    aggs = [F.max_by(F.struct(*[v.alias(c) for c, v in s.values.items()], order.alias("_at")),
                     F.when(s.applies, order)).alias(f"_set_{s.name}") for s in setters]
    last = commands.where(F.col(command_key).isNotNull()).groupBy(
        F.col(command_key).alias(target_key)).agg(*aggs)
    joined = target.join(last, target_key, "left")
    out = []
    for col in target.columns:
        owners = [s for s in setters if col in s.values]
        if not owners:
            out.append(F.col(col))
            continue
        # Of the setters that set this column, the one whose last command is latest wins.
        expr = F.col(col)
        for s in owners:
            at = F.col(f"_set_{s.name}._at")
            wins = at.isNotNull()
            for other in owners:
                if other is not s:
                    o = F.col(f"_set_{other.name}._at")
                    wins = wins & (o.isNull() | (at > o))
            expr = F.when(wins, F.col(f"_set_{s.name}")[col]).otherwise(expr)
        out.append(expr.cast(target.schema[col].dataType).alias(col))
    return joined.select(*out)


def _is(command: str) -> Column:
    return F.col("command") == command


def approve_setter() -> Setter:
    return Setter("approve", _is("approve"), {
        "status": F.lit("approved"), "approved_by": F.col("actor"), "approved_at": F.col("acted_at")})


def edit_setter() -> Setter:
    return Setter("edit", _is("approve") & F.col("edited_action").isNotNull(),
                  {"action": F.col("edited_action")})


def outcome_setter() -> Setter:
    return Setter("outcome", _is("record_outcome") & F.col("outcome").isNotNull(),
                  {"outcome": F.col("outcome"), "outcome_at": F.col("acted_at")})


def reject_setter(sync_status: bool = True) -> Setter:
    """A rejection records the outcome 'rejected'; with ``sync_status`` (the default) the
    status becomes 'rejected' too, so the row leaves the review queue."""
    values = {"outcome": F.lit("rejected"), "outcome_at": F.col("acted_at")}
    if sync_status:
        values["status"] = F.lit("rejected")
    return Setter("reject", _is("reject"), values)


def close_setter() -> Setter:
    return Setter("close", _is("close_alert"), {"status": F.lit("closed"), "updated_at": F.col("acted_at")})


def close_alerts(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    """Alerts named by 'close_alert' commands become 'closed', ``updated_at`` the time of
    their last such command."""
    return apply_commands(alerts, actions.where(_is("close_alert")), "id", "alert_id", [close_setter()])


def approve_interventions(interventions: DataFrame, actions: DataFrame) -> DataFrame:
    """'approve' commands set status 'approved', ``approved_by`` (the actor as given) and
    ``approved_at``, and replace ``action`` with the edited text when there is one. The
    alert is not touched."""
    return apply_commands(interventions, actions.where(_is("approve")), "id", "intervention_id",
                          [approve_setter(), edit_setter()])


def record_outcomes(interventions: DataFrame, actions: DataFrame, sync_status: bool = True) -> DataFrame:
    """'record_outcome' commands with an outcome set ``outcome`` and ``outcome_at``;
    'reject' commands set outcome (and, with ``sync_status``, status) 'rejected' and
    ``outcome_at``."""
    cmds = actions.where(_is("record_outcome") | _is("reject"))
    return apply_commands(interventions, cmds, "id", "intervention_id",
                          [outcome_setter(), reject_setter(sync_status)])


def apply_review_actions(interventions: DataFrame, alerts: DataFrame,
                         actions: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The whole batch of reviewer commands, in time order, on both tables.

    Returns (interventions, alerts, unknown) where ``unknown`` lists commands whose target
    id is in neither table.
    """
    i_cmds = actions.where(_is("approve") | _is("reject") | _is("record_outcome"))
    new_interventions = apply_commands(
        interventions, i_cmds, "id", "intervention_id",
        [approve_setter(), edit_setter(), outcome_setter(), reject_setter()])
    new_alerts = close_alerts(alerts, actions)
    unknown_i = i_cmds.join(interventions.select(F.col("id").alias("intervention_id")),
                            "intervention_id", "left_anti")
    unknown_a = actions.where(_is("close_alert")).join(alerts.select(F.col("id").alias("alert_id")),
                                                       "alert_id", "left_anti")
    return new_interventions, new_alerts, unknown_i.unionByName(unknown_a)


# ---------------------------------------------------------------- interventions


def intervention_id(alert_id: Column, action: Column, approved_by: Column) -> Column:
    return hashed_id(F.lit("intervention"), alert_id, action, approved_by)


def _unused_ids(new: DataFrame, stored: DataFrame) -> DataFrame:
    """``new`` without the rows that ``stored`` already holds (same id and alert). A row whose
    id belongs to another alert, by a chance collision of hashes, gets a second one."""
    owners = stored.select("id", F.col("alert_id").alias("_owner"))
    order = Window.partitionBy("id").orderBy("alert_id", "action", "approved_by")
    tried = new.withColumn("_turn", F.row_number().over(order)).join(owners, "id", "left")
    known = F.col("_owner").eqNullSafe(F.col("alert_id"))
    clash = F.col("_owner").isNotNull() | (F.col("_turn") > 1)
    again = hashed_id(F.lit("second"), F.col("alert_id"), F.col("action"), F.col("approved_by"))
    return (tried.where(~known).withColumn("id", F.when(clash, again).otherwise(F.col("id")))
            .join(stored.select("id", "alert_id"), ["id", "alert_id"], "left_anti").select(*new.columns))


def create_interventions(interventions: DataFrame, commands: DataFrame, as_of,
                         status: str = "pending") -> DataFrame:
    """Append one intervention per command (``alert_id``, ``action``, ``ai_reasoning``,
    ``approved_by``) with ``status``, no outcome, ``created_at = as_of`` and an id derived
    from the command. A command already applied (same id) adds nothing, so a rerun of the
    same batch leaves the table as it is."""
    t = _ts(as_of)
    new = commands.select(
        intervention_id(F.col("alert_id"), F.col("action"), F.col("approved_by")).alias("id"),
        F.col("alert_id").cast("long").alias("alert_id"), "action", "ai_reasoning", "approved_by",
        F.lit(status).alias("status"), F.lit(None).cast("string").alias("outcome"),
        (t if status == "approved" else F.lit(None)).cast("timestamp").alias("approved_at"),
        F.lit(None).cast("timestamp").alias("outcome_at"), t.alias("created_at"))
    new = _unused_ids(new.dropDuplicates(["alert_id", "action", "approved_by"]), interventions)
    return interventions.select(*new.columns).unionByName(new)
