"""Append-only log of auditor decisions on alerts. Newer decisions supersede older ones."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.alerts.publication import ALERT_KEY, Target
from tallyhawk.functions.dates import timestamp_literal
from tallyhawk.operators.keyed import latest_per_key, with_surrogate_keys
from tallyhawk.sources.database import JdbcLogTable
from tallyhawk.sources.schemas import INPUT_SCHEMAS
from tallyhawk.sources.tables import Log
from tallyhawk.sources.workspace import checkpoint

# Auditor verdicts, plus the default status for alerts with no decision.
IN_REVIEW = "em_analise"
CLEARED = "sem_irregularidade"
REFERRED = "encaminhado"
PENDING = "pendente"

VERDICTS = (IN_REVIEW, CLEARED, REFERRED)
DECISION_ORDER_COLUMNS = ["recorded_at", "decision_id"]


def decision_log(target: Target) -> Log | JdbcLogTable:
    return target.log("decision_log", INPUT_SCHEMAS["audit_decisions"])


def filter_valid_decisions(decisions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return decisions that have a known verdict and reference a published alert."""
    return decisions.filter(F.col("verdict").isin(*VERDICTS)).join(
        snapshots.select(*ALERT_KEY), ALERT_KEY, "left_semi"
    )


def import_decisions(target: Target, decisions: DataFrame, snapshots: DataFrame) -> int:
    """Import valid external decisions not already in the log, preserving their authors and timestamps."""
    log = decision_log(target)
    return log.append(
        filter_valid_decisions(decisions, snapshots).join(
            log.read(), "decision_id", "left_anti"
        )
    )


def build_submissions(
    target: Target, alerts: DataFrame, verdict: str, note: str | None
) -> DataFrame:
    """Build one submission per alert, assigning decision ids not yet used in the target's log."""
    submissions = alerts.select(
        *ALERT_KEY,
        F.lit(verdict).alias("verdict"),
        F.lit(note).cast("string").alias("note")
    )
    return with_surrogate_keys(submissions, decision_log(target).read(), "decision_id")


def record_decisions(
    target: Target,
    submissions: DataFrame,
    snapshots: DataFrame,
    user: str,
    now: datetime,
) -> DataFrame:
    """Append valid decisions not already in the log, and return every submission with its ``outcome``.

    The system sets ``recorded_by`` and ``recorded_at``, ignoring submitted values so neither can be
    forged. A resubmitted decision keeps its original author and timestamp.
    """
    outcome = (
        F.when(~F.col("verdict").isin(*VERDICTS) | F.isnull("verdict"), "bad_verdict")
        .when(F.isnull("is_published"), "unknown_alert")
        .otherwise("recorded")
    )
    outcomes = checkpoint(
        submissions.join(
            snapshots.selectExpr(*ALERT_KEY, "true AS is_published"), ALERT_KEY, "left"
        ).select(
            "decision_id",
            "spender_id",
            "data_as_of",
            "verdict",
            "note",
            outcome.alias("outcome"),
        )
    )
    log = decision_log(target)
    new_decisions = outcomes.filter("outcome = 'recorded'").join(
        log.read(), "decision_id", "left_anti"
    )
    log.append(
        new_decisions.drop("outcome").withColumns(
            {"recorded_by": F.lit(user), "recorded_at": timestamp_literal(now)}
        )
    )
    audit_metadata = log.read().selectExpr(
        "decision_id", "'recorded' AS outcome", "recorded_by", "recorded_at"
    )
    enriched_outcomes = outcomes.join(
        audit_metadata, ["decision_id", "outcome"], "left"
    )
    return enriched_outcomes.select(*outcomes.columns, "recorded_by", "recorded_at")


def with_latest_decision(
    alerts: DataFrame, decisions: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Add each spender's latest valid decision across all snapshots, so a new load does not reopen cases."""
    spender_decisions = decisions.join(
        alerts.select("spender_id"), "spender_id", "left_semi"
    )
    latest_decisions = latest_per_key(
        filter_valid_decisions(spender_decisions, snapshots).drop("data_as_of"),
        ["spender_id"],
        DECISION_ORDER_COLUMNS,
    )
    return alerts.join(
        latest_decisions.drop("decision_id"), "spender_id", "left"
    ).fillna({"verdict": PENDING})
