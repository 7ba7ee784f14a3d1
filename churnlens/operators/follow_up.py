"""What customers did after an intervention, judged by their own events."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.scoring import (
    DEFAULT_BANDS,
    MILD_SEVERITIES,
    URGENT_SEVERITIES,
    round_metric,
)
from churnlens.functions.times import epoch_seconds, format_iso, utc_literal
from churnlens.operators.interventions import (
    AUTO_APPROVER,
    build_intervention_history,
    with_alert,
)
from churnlens.operators.keys import latest_per_key, with_new_ids
from churnlens.operators.rules import filter_attributable_events
from churnlens.sources.scratch import materialize_with_stats

# A customer has stopped logging in after this long, and an approval is prompt within this long of its alert.
LOGIN_INACTIVITY_THRESHOLD = timedelta(hours=36)
FAST_RESPONSE_THRESHOLD = timedelta(hours=24)
# Logins are compared over this long before and after an approval.
REENGAGEMENT_WINDOW = timedelta(days=14)


def find_unanswered_outreach(
    interventions: DataFrame,
    alerts: DataFrame,
    customers: DataFrame,
    events: DataFrame,
    as_of: datetime,
    login_pause: timedelta = LOGIN_INACTIVITY_THRESHOLD,
) -> DataFrame:
    """Customers whose last automatic message went unanswered, who had an error since and have stopped logging in.

    Those with a severe alert since that message are left out, as a person is looking at them already.
    """
    automatic = interventions.filter(
        (F.col("approved_by") == AUTO_APPROVER)
        & (F.col("created_at") < utc_literal(as_of))
    )
    messages = build_intervention_history(
        automatic, alerts.filter(F.col("severity").isin(*MILD_SEVERITIES)), customers
    ).selectExpr(
        "customer_id",
        "id AS intervention_id",
        "alert_type",
        "outcome",
        "created_at AS sent_at",
    )
    severe = alerts.filter(F.col("severity").isin(*URGENT_SEVERITIES)).groupBy(
        "customer_id"
    )
    unanswered = (
        latest_per_key(
            messages.hint("rebalance"), ["customer_id"], ["sent_at", "intervention_id"]
        )
        .filter("outcome IS NULL OR outcome = 'no_response'")
        .join(
            severe.agg(F.max("created_at").alias("last_severe")), "customer_id", "left"
        )
        .filter("last_severe IS NULL OR last_severe <= sent_at")
    )
    relevant = events.filter(
        F.col("event_type").isin("error", "login")
        & (F.col("event_ts") < utc_literal(as_of))
    )
    # Grouping by the message, not by the key of the join, leaves the join free to split a busy customer.
    return (
        relevant.join(materialize_with_stats(unanswered), "customer_id")
        .groupBy(
            F.struct("customer_id", "intervention_id", "alert_type").alias("message")
        )
        .agg(
            F.expr(
                "count_if(event_type = 'error' AND event_ts > sent_at) AS errors_since"
            ),
            F.expr("max(event_ts) FILTER (WHERE event_type = 'login') AS last_login"),
        )
        .filter("errors_since > 0")
        .filter(
            F.isnull("last_login")
            | (F.col("last_login") < utc_literal(as_of - login_pause))
        )
        .select("message.*", "errors_since", "last_login")
    )


def build_escalation_alerts(
    unanswered: DataFrame, free_ids: range, as_of: datetime
) -> DataFrame:
    """An open alert, just high enough to reach a person, for each row of `unanswered_outreach`."""
    evidence = F.struct(
        "intervention_id",
        "errors_since",
        format_iso(F.col("last_login")).alias("last_login"),
    )
    alert = {
        "severity": F.lit("high"),
        "risk_score": F.lit(DEFAULT_BANDS.high),
        "details": F.to_json(evidence),
        "status": F.lit("open"),
        "created_at": utc_literal(as_of),
    }
    return with_new_ids(unanswered, ["customer_id"], free_ids).withColumns(alert)


def measure_reengagement(
    interventions: DataFrame,
    alerts: DataFrame,
    events: DataFrame,
    span: timedelta = REENGAGEMENT_WINDOW,
) -> DataFrame:
    """For each approved intervention, its customer's logins in the ``span`` before and from the approval.

    ``reengaged`` tells whether they grew. It is null unless the login history covers both spans.
    """
    approved = interventions.filter(
        "status IN ('approved', 'sent') AND approved_at IS NOT NULL"
    )
    prompt = (
        F.col("approved_at")
        <= F.col("alert_created_at") + F.lit(FAST_RESPONSE_THRESHOLD)
    ).alias("within_24h")
    case = F.struct(
        F.col("id").alias("intervention_id"),
        "customer_id",
        "alert_type",
        "approved_at",
        prompt,
    )
    cases = with_alert(approved, alerts).select("customer_id", case.alias("case"))
    edges = cases.withColumn("edge", F.explode(F.lit([-1, 0, 1])))
    logins = (
        filter_attributable_events(events)
        .filter("event_type = 'login'")
        .selectExpr("customer_id", "event_ts AS time")
    )
    counted = _with_subsequent_logins(
        edges.withColumn(
            "time", F.col("case.approved_at") + F.lit(span) * F.col("edge")
        ),
        logins,
    )

    def at(edge: int, column: str) -> Column:
        return F.max(F.when(F.col("edge") == edge, F.col(column)))

    totals = counted.groupBy("case").agg(
        (at(-1, "logins_from") - at(0, "logins_from")).alias("logins_before"),
        (at(0, "logins_from") - at(1, "logins_from")).alias("logins_after"),
        at(0, "next_login").alias("next_login"),
    )
    known = logins.agg(
        F.array(F.min("time") + F.lit(span), F.max("time") - F.lit(span))
    ).scalar()
    is_covered = F.col("case.approved_at").between(known[0], known[1])
    return totals.select(
        "case.*",
        "logins_before",
        "logins_after",
        F.when(F.col("logins_after") > 0, F.col("next_login")).alias("first_login_at"),
        F.when(is_covered, F.col("logins_after") > F.col("logins_before")).alias(
            "reengaged"
        ),
    )


def compute_reengagement_rates(cases: DataFrame) -> DataFrame:
    """The share of the known cases of `reengagement` that came back, by alert type and promptness."""
    share = round_metric(F.avg(F.col("reengaged").cast("int"))).alias("reengaged_share")
    known = cases.filter("reengaged IS NOT NULL")
    return known.groupBy("alert_type", "within_24h").agg(
        F.count("*").alias("interventions"), share
    )


def _with_subsequent_logins(moments: DataFrame, logins: DataFrame) -> DataFrame:
    """Add to each (``customer_id``, ``time``) how many ``logins_from`` then on there are, and the ``next_login``.

    A range join would pair all of a busy customer's moments with all of their logins. Here both are sorted together
    within each hour, and the hours after it add their totals.
    """
    tallies = logins.groupBy("customer_id", "time").agg(
        F.count("*").alias("logins"), F.col("time").alias("login")
    )
    hour = F.floor(epoch_seconds(F.col("time")) / 3600)
    points = materialize_with_stats(
        moments.unionByName(tallies, allowMissingColumns=True).withColumn("hour", hour)
    )
    later = (
        Window.partitionBy("customer_id")
        .orderBy(F.desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hours = points.groupBy("customer_id", "hour").agg(
        F.sum(F.sum("logins")).over(later).alias("later_logins"),
        F.min(F.min("login")).over(later).alias("later_login"),
    )
    rest_of_hour = Window.partitionBy("customer_id", "hour").orderBy(F.desc("time"))
    found = {
        "logins_from": F.zeroifnull(F.sum("logins").over(rest_of_hour))
        + F.zeroifnull("later_logins"),
        "next_login": F.coalesce(F.min("login").over(rest_of_hour), "later_login"),
    }
    return (
        points.join(hours, ["customer_id", "hour"])
        .withColumns(found)
        .filter("login IS NULL")
    )
