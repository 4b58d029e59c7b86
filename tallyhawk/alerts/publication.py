"""Publish the top-ranked spenders to an append-only alert log.

An alert is a snapshot of a spender's metrics as of one load. Stored alerts are immutable, even if later
data would change the metrics, because auditors base their decisions on the values they were shown.
"""

import uuid
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.errors import EmptyInputError
from tallyhawk.functions.dates import timestamp_literal
from tallyhawk.operators.ordering import top_rows, with_row_numbers
from tallyhawk.session import run_concurrently
from tallyhawk.sources.database import JdbcCatalog, JdbcLogTable
from tallyhawk.sources.frames import cast_to_schema, create_small_df
from tallyhawk.sources.tables import Log, Store
from tallyhawk.sources.workspace import checkpoint_with_count

ALERT_KEY = ["data_as_of", "spender_id"]

ALERTS_SCHEMA = """
    data_as_of timestamp_ntz, spender_id bigint, spender_name string, current_party string, state_code string,
    deviation_rank int, deviation_sum decimal(18,2), relative_deviation decimal(18,4), months_above int,
    months_spent int, window_start date, window_end date, published_at timestamp_ntz, run_id string,
    origin string, rows_received bigint"""
PUBLICATIONS_SCHEMA = """
    run_id string, origin string, data_as_of timestamp_ntz, published_at timestamp_ntz, rows_received bigint,
    rows_new bigint"""

# Storage backend for the alert, publication and decision logs.
Target = Store | JdbcCatalog


class PublicationRun(NamedTuple):
    run_id: str
    origin: str
    data_as_of: datetime
    published_at: datetime
    rows_received: int
    rows_new: int


def alert_log(target: Target) -> Log | JdbcLogTable:
    return target.log("alert_log", ALERTS_SCHEMA)


def publication_log(target: Target) -> Log | JdbcLogTable:
    return target.log("publication_log", PUBLICATIONS_SCHEMA)


def import_snapshots(target: Target, snapshots: DataFrame) -> int:
    """Import externally published alerts not already in the log. Imported rows have a null ``run_id``."""
    log = alert_log(target)
    new_alerts = snapshots.join(log.read(), ALERT_KEY, "left_anti")
    metadata_columns = {
        "run_id": F.lit(None),
        "origin": F.lit("import"),
        "rows_received": F.lit(None),
    }
    return log.append(
        cast_to_schema(new_alerts.withColumns(metadata_columns), ALERTS_SCHEMA)
    )


def publish_alerts(
    target: Target,
    alerts: DataFrame,
    data_window: DataFrame,
    origin: str,
    now: datetime,
    dry_run: bool = False,
) -> PublicationRun:
    """Append alerts not already published for this load, and log the run.

    ``data_window`` is a single row identifying the source load and month range. A dry run only counts rows.
    Each alert stores its full run metadata, so a run interrupted between its two appends is backfilled
    into the publication log here. This keeps the ``rows_new`` total consistent with the alert log.

    Raises:
        EmptyInputError: If there are no alerts, which means the ranking itself is empty.
    """
    run_id = uuid.uuid4().hex
    window_row, (incoming_alerts, rows_received), _ = run_concurrently(
        target.spark,
        data_window.first,
        lambda: checkpoint_with_count(alerts),
        lambda: dry_run or _backfill_interrupted_runs(target),
    )
    metadata_columns = {
        "data_as_of": timestamp_literal(window_row["data_as_of"]),
        "window_start": F.lit(window_row["window_start"]),
        "window_end": F.lit(window_row["window_end"]),
        "published_at": timestamp_literal(now),
        "run_id": F.lit(run_id),
        "origin": F.lit(origin),
        "rows_received": F.lit(rows_received),
    }
    enriched_alerts = cast_to_schema(
        incoming_alerts.withColumns(metadata_columns), ALERTS_SCHEMA
    )
    if not rows_received:
        raise EmptyInputError("no spender is in alert, so there is nothing to publish")
    log = alert_log(target)
    new_alerts = enriched_alerts.join(
        log.read().filter(F.col("data_as_of") == metadata_columns["data_as_of"]),
        "spender_id",
        "left_anti",
    )
    run = PublicationRun(
        run_id,
        origin,
        window_row["data_as_of"],
        now,
        rows_received,
        new_alerts.count() if dry_run else log.append(new_alerts),
    )
    if not dry_run:
        publication_log(target).append(
            create_small_df(target.spark, [run], PUBLICATIONS_SCHEMA)
        )
    return run


def _backfill_interrupted_runs(target: Target) -> None:
    alerts_table = alert_log(target)
    runs_table = publication_log(target)
    if alerts_table.exists():
        alerts_by_run = (
            alerts_table.read()
            .filter("run_id IS NOT NULL")
            .groupBy(*PublicationRun._fields[:-1])
        )
        missing_runs = alerts_by_run.agg(F.count("*").alias("rows_new")).join(
            runs_table.read(), "run_id", "left_anti"
        )
        if not missing_runs.isEmpty():
            runs_table.append(missing_runs)


def get_recent_runs(target: Target, k: int = 10) -> DataFrame:
    """Return the latest ``k`` publication runs, including runs that added no alerts."""
    runs = (
        publication_log(target).read().withColumnRenamed("published_at", "executed_at")
    )
    latest_runs = top_rows(
        runs, [F.desc("executed_at"), "rows_new", "run_id"], k, "top_position"
    )
    return latest_runs.select(
        "top_position",
        "executed_at",
        "origin",
        "data_as_of",
        "rows_received",
        "rows_new",
    )


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    return snapshots.filter(
        F.col("data_as_of") == snapshots.agg(F.max("data_as_of")).scalar()
    )


def compare_with_published(
    expected_alerts: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Compare the currently alerted spenders with the latest published snapshot by list position."""
    combined_df = expected_alerts.selectExpr(
        "spender_id", "deviation_rank", "true AS is_expected"
    ).unionByName(
        get_latest_snapshot(snapshots).selectExpr(
            "spender_id", "deviation_rank", "false AS is_expected"
        )
    )
    flagged_df = combined_df.withColumn(
        "is_alone", F.expr("count(*) OVER (PARTITION BY spender_id) = 1")
    )
    ranked_df = with_row_numbers(
        flagged_df,
        ["deviation_rank", "spender_id"],
        "list_position",
        by=["is_expected"],
    )
    return ranked_df.groupBy("list_position").agg(
        F.expr("max(spender_id) FILTER (WHERE is_expected) AS expected_id"),
        F.expr("max(spender_id) FILTER (WHERE NOT is_expected) AS published_id"),
        F.expr("count(*) = 2 AND min(spender_id) = max(spender_id) AS is_match"),
        F.expr("bool_or(is_alone AND is_expected) AS only_expected"),
        F.expr("bool_or(is_alone AND NOT is_expected) AS only_published"),
    )


def alert_history(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("spender_id", "spender_name").agg(
        F.min("data_as_of").alias("first_alert"),
        F.max("data_as_of").alias("last_alert"),
        F.count("*").alias("publications"),
    )


def recent_publications(snapshots: DataFrame, k: int = 10) -> DataFrame:
    """Return the latest ``k`` publications, each with its new row count and cumulative snapshot size."""
    publications = snapshots.groupBy("published_at", "data_as_of").agg(
        F.count("*").alias("rows_new")
    )
    latest_publications = top_rows(
        publications, [F.desc("published_at"), F.desc("data_as_of")], k, "top_position"
    )
    insert_counts = publications.selectExpr(
        "data_as_of", "published_at AS added_at", "rows_new AS added"
    )
    return (
        latest_publications.join(insert_counts, "data_as_of")
        .filter("added_at <= published_at")
        .groupBy("top_position", *publications.columns)
        .agg(F.sum("added").alias("snapshot_rows"))
    )
