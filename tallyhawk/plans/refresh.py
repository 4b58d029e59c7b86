"""Daily pipeline from a downloaded file to published alerts, gated so that invalid data never reaches the auditors.

Every step is idempotent: it overwrites its output or appends only missing rows, so an interrupted run is safe to retry.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tallyhawk.alerts.publication import (
    PublicationRun,
    alert_log,
    compare_with_published,
    publish_alerts,
)
from tallyhawk.errors import EmptyInputError
from tallyhawk.ingest.bronze import bronze_table, load_years
from tallyhawk.ingest.history import ExtractionResult, ingest_histories
from tallyhawk.ingest.member_service import MemberService, RecordedService
from tallyhawk.plans.full_build import BuildResult, Suite, build_warehouse
from tallyhawk.plans.rebuild import LOAD_CHECKS, RebuildResult, rebuild_marts
from tallyhawk.quality.gate import AUDIT_FOLDER, Check
from tallyhawk.settings import Settings
from tallyhawk.sources.catalog import Catalog
from tallyhawk.sources.tables import Store
from tallyhawk.warehouse.models import DIMENSION_COLUMNS, STAR_MODELS, Warehouse

logger = logging.getLogger(__name__)

# A publication's origin is this prefix followed by the file year that triggered it.
ORIGIN_PREFIX = "daily_refresh:"


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh run. ``publication`` is None if the run was blocked or had no spenders to rank."""

    file_year: int
    rows_loaded: int
    histories: ExtractionResult
    warehouse: Warehouse
    rebuild: RebuildResult | BuildResult
    publication: PublicationRun | None = None
    snapshot_matches: bool | None = None


def refresh_year(
    catalog: Catalog,
    store: Store,
    settings: Settings,
    file_year: int,
    lines: DataFrame | None = None,
    checks: Sequence[Check] | Suite = LOAD_CHECKS,
    service: MemberService | None = None,
) -> RefreshResult:
    """Load one file, rebuild from all files loaded so far and, if the checks pass, publish the alerts.

    ``lines`` holds the raw file lines with their ``loaded_at`` and defaults to ``ledger_raw``.
    ``checks`` is a list of fact table checks or a full suite. Histories come from ``service`` if given, otherwise
    from ``history_responses``. A failed load or fetch raises before any transformation runs. Members
    without a history do not stop the extraction, because the quality gate reports their entries and blocks publication.
    """
    rows_loaded = load_years(
        store, catalog.read("ledger_raw") if lines is None else lines, [file_year]
    )
    bronze = bronze_table(store).read()
    responses = (service or RecordedService(catalog.read("history_responses"))).ask(
        bronze
    )
    histories = ingest_histories(
        store,
        bronze,
        responses,
        settings.history_failure_budget,
        use_cache=True,
        enforce_budget=False,
    )
    warehouse = Warehouse(
        catalog, store, settings, bronze=bronze, history=histories.events
    )
    audit_store = store.folder(AUDIT_FOLDER).folder(f"refresh_{file_year}")
    warehouse.parse_once(DIMENSION_COLUMNS, "dimension_entries")
    if isinstance(checks, Suite):
        rebuild = build_warehouse(warehouse, checks, audit_store, is_parsed=True)
    else:
        warehouse.save_all(*STAR_MODELS)
        rebuild = rebuild_marts(warehouse, audit_store, checks)
    result = RefreshResult(file_year, rows_loaded, histories, warehouse, rebuild)
    return _publish(result, audit_store) if rebuild.published else result


def _publish(result: RefreshResult, audit_store: Store) -> RefreshResult:
    warehouse = result.warehouse
    store, alerts = warehouse.store, warehouse.alerts
    origin = f"{ORIGIN_PREFIX}{result.file_year}"
    try:
        publication = publish_alerts(
            store, alerts, warehouse.data_window, origin, warehouse.settings.now
        )
    except EmptyInputError as exc:
        logger.warning("%s", exc)
        return result
    comparison = compare_with_published(alerts, alert_log(store).read())
    if mismatch_count := audit_store.table("published_alerts").replace(
        comparison.filter("NOT is_match")
    ):
        logger.error(
            "the latest published snapshot differs from the metrics in %d positions",
            mismatch_count,
        )
    return replace(result, publication=publication, snapshot_matches=not mismatch_count)
