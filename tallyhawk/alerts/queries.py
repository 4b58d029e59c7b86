"""Alert and decision jobs that read from a directory of input tables."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.alerts import publication, queue, triage
from tallyhawk.alerts.decisions import import_decisions, record_decisions
from tallyhawk.session import map_concurrently
from tallyhawk.settings import Settings
from tallyhawk.sources.catalog import FileCatalog
from tallyhawk.sources.tables import Store
from tallyhawk.warehouse.models import RANKING_COLUMNS, Warehouse


def alert_publication(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    origin: str = "manual",
) -> DataFrame:
    """Append the current alerts to the alert log, and return the full log with new rows flagged."""
    warehouse = _prepare_publication(spark, data_dir, out_dir)
    store = warehouse.store
    run = publication.publish_alerts(
        store,
        *warehouse.gather("alerts", "data_window"),
        origin,
        warehouse.settings.now
    )
    log_df = publication.alert_log(store).read()
    return log_df.withColumn("is_new", F.col("run_id").eqNullSafe(run.run_id)).drop(
        "run_id", "origin", "rows_received"
    )


def publication_run_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    origins: Sequence[str] = ("schedule", "manual"),
    interval: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Publish the current alerts once per origin, and list recent runs, including those that added no alerts.

    If there are no alerts, nothing is published and no run is logged.
    """
    warehouse = _prepare_publication(spark, data_dir, out_dir)
    alerts, data_window = map_concurrently(
        spark, warehouse.keep, ("alerts", "data_window")
    )
    for run_index, origin in enumerate(() if alerts.isEmpty() else origins):
        publication.publish_alerts(
            warehouse.store,
            alerts,
            data_window,
            origin,
            warehouse.settings.now + run_index * interval,
        )
    return publication.get_recent_runs(warehouse.store)


def audit_desk_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: publication.Target | None = None,
    user: str = "audit_desk",
    note: str = "receipts requested",
    review_after: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Publish the alerts, mark the first pending case as in review, and return the updated queue.

    All three steps use the same ``target``: a database or, by default, the logs in ``out_dir``.
    """
    warehouse = _prepare_publication(spark, data_dir, out_dir, target)
    target = target or warehouse.store
    now = warehouse.settings.now
    import_decisions(
        target, _read_decisions(spark, data_dir), _read_snapshots(spark, data_dir)
    )
    publication.publish_alerts(
        target, *warehouse.gather("alerts", "data_window"), user, now
    )
    queue.claim_next_case(target, user, note, now + review_after)
    detail_columns = (
        "relative_deviation",
        "months_above",
        "months_spent",
        "window_start",
        "window_end",
    )
    return queue.read_audit_queue(target).drop(*detail_columns)


def decision_recording(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    user: str = "audit_desk",
) -> DataFrame:
    """Append valid submitted decisions to the log as ``user``, and return each submission's outcome."""
    submissions = _read_decisions(spark, data_dir)
    snapshots = _read_snapshots(spark, data_dir)
    return record_decisions(
        Store.at(spark, out_dir), submissions, snapshots, user, Settings.from_env().now
    )


def audit_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published alerts with the latest decision for each member."""
    return queue.build_audit_queue(
        _read_snapshots(spark, data_dir), _read_decisions(spark, data_dir)
    )


def live_audit_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit queue from the current metrics, before they are published."""
    alerts = Warehouse.over(spark, data_dir).parse_once(RANKING_COLUMNS).alerts
    return queue.build_live_audit_queue(
        alerts, _read_snapshots(spark, data_dir), _read_decisions(spark, data_dir)
    )


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's first and last alert timestamps and alert count."""
    return publication.alert_history(_read_snapshots(spark, data_dir))


def recent_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest publications with the number of alerts each added."""
    return publication.recent_publications(_read_snapshots(spark, data_dir))


def published_alert_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the latest published snapshot matches the current ranking's members and order."""
    expected_alerts = Warehouse.over(spark, data_dir).top_of_ranking
    return publication.compare_with_published(
        expected_alerts, _read_snapshots(spark, data_dir)
    )


def alert_triage_model(
    spark: SparkSession, data_dir: str, holdout_start: date = triage.HOLDOUT_START
) -> DataFrame:
    """Predict each alert's referral probability using a model trained on decisions for earlier alerts."""
    labelled_alerts = triage.label_alerts(
        _read_snapshots(spark, data_dir), _read_decisions(spark, data_dir)
    )
    return triage.score_alerts(labelled_alerts, holdout_start)


def _prepare_publication(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    target: publication.Target | None = None,
) -> Warehouse:
    """Import previously published alerts into the target and return the warehouse."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    publication.import_snapshots(
        target or warehouse.store, _read_snapshots(spark, data_dir)
    )
    return warehouse.parse_once(RANKING_COLUMNS)


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return FileCatalog(spark, data_dir).read("alert_snapshots")


def _read_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return FileCatalog(spark, data_dir).read("audit_decisions")
