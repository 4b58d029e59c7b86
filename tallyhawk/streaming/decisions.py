"""Maintain each member's audit status from a stream of decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.alerts.decisions import DECISION_ORDER_COLUMNS, filter_valid_decisions
from tallyhawk.operators.keyed import latest_per_key
from tallyhawk.operators.merge import KeyedTable
from tallyhawk.sources.tables import Store
from tallyhawk.streaming.feed import run_stream

STATUS_SCHEMA = """
    spender_id bigint, decision_id bigint, data_as_of timestamp_ntz, verdict string, recorded_by string,
    recorded_at timestamp_ntz, decision_count bigint"""


def sync_audit_status(
    decisions: DataFrame, snapshots: DataFrame, store: Store
) -> DataFrame:
    """Upsert each spender's latest valid decision and decision count, and return the status table.

    Both are held in Spark's state store, one row per spender, which is versioned together with the
    stream's offsets. A replayed micro-batch therefore yields the same rows without double-counting.

    Processes the available data and returns. A long-running stream would not see alerts published
    after it started, and would drop the decisions that refer to them.
    """
    table = KeyedTable(store, "audit_status", STATUS_SCHEMA, "spender_id")
    valid_df = filter_valid_decisions(decisions.drop("note"), snapshots)
    status_df = latest_per_key(
        valid_df,
        ["spender_id"],
        DECISION_ORDER_COLUMNS,
        F.count("*").alias("decision_count"),
    )
    run_stream(status_df, table.merge, store, "audit_status")
    return table.read()
