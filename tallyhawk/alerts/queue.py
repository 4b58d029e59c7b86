"""Audit queue of alerts to review, each with its current status."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhawk.alerts.decisions import (
    IN_REVIEW,
    PENDING,
    decision_log,
    build_submissions,
    record_decisions,
    with_latest_decision,
)
from tallyhawk.alerts.publication import Target, alert_log, get_latest_snapshot
from tallyhawk.sources.workspace import checkpoint

_SPENDER_COLUMNS = ["spender_name", "current_party", "state_code"]
_METRIC_COLUMNS = [
    "deviation_sum",
    "relative_deviation",
    "months_above",
    "months_spent",
]


def build_audit_queue(snapshots: DataFrame, decisions: DataFrame) -> DataFrame:
    """Build the queue in rank order from the latest snapshot, which contains only the top-ranked spenders."""
    queue_position = F.row_number().over(
        Window.partitionBy("data_as_of").orderBy("deviation_rank", "spender_id")
    )
    ranked_df = get_latest_snapshot(snapshots).withColumn(
        "queue_position", queue_position.cast("bigint")
    )
    alerts = ranked_df.select(
        "spender_id",
        "queue_position",
        "deviation_rank",
        *_SPENDER_COLUMNS,
        *_METRIC_COLUMNS,
        "window_start",
        "window_end",
        "data_as_of"
    )
    return with_latest_decision(alerts, decisions, snapshots)


def build_live_audit_queue(
    alerts: DataFrame, snapshots: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Preview the queue that would result from publishing the current alerts."""
    current_alerts = checkpoint(
        alerts.select(
            "spender_id", *_SPENDER_COLUMNS, "deviation_rank", *_METRIC_COLUMNS
        )
    )
    return with_latest_decision(current_alerts, decisions, snapshots)


def read_audit_queue(target: Target) -> DataFrame:
    """Build the queue from the target's alert and decision logs."""
    return build_audit_queue(alert_log(target).read(), decision_log(target).read())


def claim_next_case(
    target: Target, user: str, note: str | None, now: datetime
) -> DataFrame:
    """Mark the first pending alert as in review and return the decision, or no rows if none is pending."""
    next_alert = (
        read_audit_queue(target)
        .filter(F.col("verdict") == PENDING)
        .orderBy("queue_position")
        .limit(1)
    )
    return record_decisions(
        target,
        build_submissions(target, next_alert, IN_REVIEW, note),
        alert_log(target).read(),
        user,
        now,
    )
