"""Create interventions, apply review actions and build the review queue."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.text import preview
from churnlens.functions.times import utc_literal
from churnlens.operators.accounts import with_customer
from churnlens.operators.alerts import PROACTIVE
from churnlens.operators.keys import with_new_ids
from churnlens.operators.ordering import with_ordered_row_number

# `approved_by` values for automated messages, drafts awaiting human review, and approvals with no actor.
AUTO_APPROVER = "auto"
AWAITING_REVIEW = "pending_human_review"
DEFAULT_APPROVER = "dashboard_user"

# Review action kinds that apply to interventions; `resolve` applies to alerts.
INTERVENTION_ACTIONS = ("approve", "reject", "edit", "outcome")

REASONING_PREVIEW_CHARACTERS = 500


def interventions_from_drafts(
    drafts: DataFrame, free_ids: range, as_of: datetime
) -> DataFrame:
    """Create an intervention for each draft. Check-ins are auto-approved; recommendations await human review."""
    is_proactive = F.col("route") == PROACTIVE
    initial_state = {
        "approved_by": F.when(is_proactive, AUTO_APPROVER).otherwise(AWAITING_REVIEW),
        "status": F.when(is_proactive, "approved").otherwise("pending"),
        "approved_at": F.when(is_proactive, utc_literal(as_of)),
        "created_at": utc_literal(as_of),
    }
    return with_new_ids(drafts, ["alert_id"], free_ids).withColumns(initial_state)


def interventions_from_requests(
    interventions: DataFrame,
    valid_requests: DataFrame,
    free_ids: range,
    as_of: datetime,
) -> DataFrame:
    """Create a pending intervention for each request that is not already in ``interventions``."""
    new_requests = valid_requests.join(
        interventions.select("request_id"), "request_id", "left_anti"
    )
    new_interventions = with_new_ids(new_requests, ["request_id"], free_ids)
    return new_interventions.withColumns(
        {"status": F.lit("pending"), "created_at": utc_literal(as_of)}
    )


def filter_intervention_actions(actions: DataFrame) -> DataFrame:
    return actions.filter(
        F.col("kind").isin(*INTERVENTION_ACTIONS) & F.isnotnull("intervention_id")
    )


def get_alert_resolutions(actions: DataFrame) -> DataFrame:
    """Return the alert ``id`` and ``closed_at`` time of each ``resolve`` action."""
    resolutions = actions.filter("kind = 'resolve' AND alert_id IS NOT NULL")
    return resolutions.selectExpr("alert_id AS id", "acted_at AS closed_at")


def _action_order_key() -> Column:
    return F.struct("acted_at", "action_id")


def _apply_updates(df: DataFrame, updates: DataFrame) -> DataFrame:
    """Join ``updates`` on ``id`` and overwrite columns with the fields of each non-null struct."""
    struct_fields = [field for field in updates.schema if field.name != "id"]
    updated_columns = {
        column: F.expr(f"IF({field.name} IS NULL, {column}, {field.name}.{column})")
        for field in struct_fields
        for column in field.dataType.names
    }
    return (
        df.join(updates, "id", "left")
        .withColumns(updated_columns)
        .drop(*(field.name for field in struct_fields))
    )


def apply_decisions(interventions: DataFrame, actions: DataFrame) -> DataFrame:
    """Apply ``approve``, ``reject`` and ``outcome`` actions to interventions, regardless of status.

    Applying actions sequentially is last-write-wins per column, so a single aggregation finds the
    final values, however many actions an intervention has.
    """
    kind = F.col("kind")

    def get_latest(kinds: tuple[str, ...], fields_sql: str) -> Column:
        return F.max_by(
            F.expr(f"struct({fields_sql})"),
            F.when(kind.isin(*kinds), _action_order_key()),
        )

    status = get_latest(
        ("approve", "reject"), "IF(kind = 'approve', 'approved', 'rejected') AS status"
    )
    approval = get_latest(
        ("approve",),
        f"coalesce(actor, '{DEFAULT_APPROVER}') AS approved_by, acted_at AS approved_at",
    )
    outcome = get_latest(
        ("reject", "outcome"),
        "IF(kind = 'reject', 'rejected', outcome) AS outcome, acted_at AS outcome_at",
    )
    updates = (
        actions.filter(kind.isin("approve", "reject", "outcome"))
        .groupBy(F.col("intervention_id").alias("id"))
        .agg(
            status.alias("decision"),
            approval.alias("approval"),
            outcome.alias("result"),
        )
    )
    return _apply_updates(interventions, updates)


def _filter_edits(actions: DataFrame) -> DataFrame:
    return actions.filter("kind = 'edit' AND edited_text IS NOT NULL")


def apply_edits(interventions: DataFrame, actions: DataFrame) -> DataFrame:
    """Update each pending intervention's text and ``edited_at`` from its latest ``edit`` action."""
    latest_edit = F.max_by(
        F.expr("struct(edited_text AS action, acted_at AS edited_at)"),
        _action_order_key(),
    )
    edits = (
        _filter_edits(actions)
        .groupBy(F.col("intervention_id").alias("id"))
        .agg(latest_edit.alias("edit"))
    )
    should_apply = F.expr("status = 'pending' AND edit IS NOT NULL")
    updates = {
        name: F.when(should_apply, F.col(f"edit.{name}")).otherwise(F.col(name))
        for name in ("action", "edited_at")
    }
    return interventions.join(edits, "id", "left").withColumns(updates).drop("edit")


def _filter_edits_before_decision(actions: DataFrame) -> DataFrame:
    decisions = actions.filter("kind IN ('approve', 'reject')")
    first_decisions = decisions.groupBy("intervention_id").agg(
        F.min(_action_order_key()).alias("decided")
    )
    # Spark splits skewed partitions only if the join shares no partitioning with adjacent operators.
    return (
        _filter_edits(actions)
        .join(first_decisions.hint("rebalance"), "intervention_id", "left")
        .filter(F.isnull("decided") | (_action_order_key() < F.col("decided")))
        .hint("rebalance")
    )


def apply_actions(interventions: DataFrame, actions: DataFrame) -> DataFrame:
    """Apply all actions to interventions, as if processed in order of ``acted_at``, then ``action_id``."""
    return apply_decisions(
        apply_edits(interventions, _filter_edits_before_decision(actions)), actions
    )


def replay_actions(interventions: DataFrame, action_history: DataFrame) -> DataFrame:
    """Apply actions as ``apply_actions`` does, when part of ``action_history`` has already been applied.

    A late-arriving approval can invalidate a previously accepted edit, so a pending row saves its
    original text in ``unreviewed_action`` and every replay starts from that text.
    """
    replay_ids = action_history.selectExpr(
        "intervention_id AS id", "true AS replayed"
    ).distinct()
    original_text = F.expr(
        "IF(replayed, coalesce(unreviewed_action, IF(status = 'pending', action, NULL)), NULL)"
    )
    reset_columns = {
        "unreviewed_action": F.coalesce(original_text, "unreviewed_action"),
        "action": F.coalesce(original_text, "action"),
        "status": F.when(original_text.isNotNull(), "pending").otherwise(
            F.col("status")
        ),
        "edited_at": F.when(original_text.isNull(), F.col("edited_at")),
    }
    return apply_actions(
        interventions.join(replay_ids, "id", "left")
        .withColumns(reset_columns)
        .drop("replayed"),
        action_history,
    )


def with_alert(interventions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add alert attributes to interventions, dropping those with no matching alert."""
    alert_columns = (
        "customer_id",
        "alert_type",
        "severity",
        "risk_score",
        "created_at AS alert_created_at",
    )
    return interventions.join(
        alerts.selectExpr("id AS alert_id", *alert_columns), "alert_id"
    )


def build_intervention_history(
    interventions: DataFrame, alerts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Inner join interventions with their alert and customer attributes."""
    return with_customer(with_alert(interventions, alerts), customers)


def pending(
    interventions: DataFrame, alerts: DataFrame, customers: DataFrame
) -> DataFrame:
    return build_intervention_history(
        interventions.filter("status = 'pending'"), alerts, customers
    )


def review_queue(
    interventions: DataFrame, alerts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return all pending interventions, numbered newest first, with a preview of the model's reasoning."""
    queue = with_ordered_row_number(
        pending(interventions, alerts, customers),
        [F.desc("created_at"), "id"],
        "queue_position",
    )
    return queue.withColumn(
        "reasoning_preview",
        preview(F.col("ai_reasoning"), REASONING_PREVIEW_CHARACTERS),
    )
