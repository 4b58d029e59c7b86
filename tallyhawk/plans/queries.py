"""End-to-end pipelines over a directory of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.alerts.publication import alert_log
from tallyhawk.functions.money import coalesce_zero
from tallyhawk.ingest.bronze import bronze_table, list_file_years, to_bronze
from tallyhawk.ingest.member_service import RecordedService
from tallyhawk.plans.full_build import STEP_RESULT_SCHEMA, Suite, build_warehouse
from tallyhawk.plans.operational_run import run_operational_audit
from tallyhawk.plans.rebuild import LOAD_CHECKS, rebuild_marts
from tallyhawk.plans.refresh import ORIGIN_PREFIX, RefreshResult, refresh_year
from tallyhawk.quality.gate import AUDIT_FOLDER, Check
from tallyhawk.settings import Settings
from tallyhawk.sources.catalog import FileCatalog
from tallyhawk.sources.frames import combine_aggregates, create_small_df
from tallyhawk.sources.tables import Store
from tallyhawk.warehouse.models import Warehouse

_GATE_REPORT_SCHEMA = """
    file_year int, check_name string, severity string, violations bigint, passed boolean, published boolean,
    serving_year int"""
_REISSUE_REPORT_SCHEMA = """
    file_year int, bronze_rows bigint, data_as_of timestamp_ntz, failed_nodes string, skipped_nodes bigint,
    published boolean, rows_new bigint, deviation_total decimal(38,2), alert_ids string"""


def gated_mart_rebuild(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checks: Sequence[Check] = LOAD_CHECKS,
) -> DataFrame:
    """Ingest the files year by year, rebuilding the marts after each year only if the checks pass.

    Returns one row per run and check, including whether the run was published and which year's marts were served after it.
    """
    full_warehouse = Warehouse.over(spark, data_dir, out_dir)
    report_rows, serving_year = [], None
    for year in list_file_years(full_warehouse.bronze):
        cumulative_bronze = full_warehouse.bronze.filter(F.col("file_year") <= year)
        warehouse = Warehouse(
            full_warehouse.catalog,
            full_warehouse.store,
            full_warehouse.settings,
            bronze=cumulative_bronze,
            versions=full_warehouse.versions,
        )
        warehouse.save("fact")
        rebuild = rebuild_marts(
            warehouse,
            full_warehouse.store.folder(AUDIT_FOLDER).folder(f"through_{year}"),
            checks,
        )
        if rebuild.published:
            serving_year = year
        report_rows += [
            (year, *outcome, rebuild.published, serving_year)
            for outcome in rebuild.outcomes
        ]
    return full_warehouse.store.save(
        "gate_report",
        create_small_df(spark, report_rows, _GATE_REPORT_SCHEMA).coalesce(1),
    )


def daily_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the daily pipeline once per file, oldest first, and return the alert log with each alert's triggering file year."""
    catalog = FileCatalog(spark, data_dir)
    store = Store.at(spark, out_dir)
    settings = Settings.from_env()
    for year in list_file_years(catalog.read("ledger_raw")):
        refresh_year(catalog, store, settings, year)
    alerts = alert_log(store).read()
    return alerts.selectExpr(
        "data_as_of",
        "spender_id",
        f"try_cast(replace(origin, '{ORIGIN_PREFIX}') AS int) AS file_year",
        "spender_name",
        "current_party",
        "state_code",
        "cast(deviation_rank AS bigint)",
        "cast(deviation_sum AS decimal(38,2))",
        "cast(months_above AS bigint)",
        "cast(months_spent AS bigint)",
        "window_start",
        "window_end",
    )


def reissue_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the pipeline for each reissued file, newest first, publishing only if the full check suite passes.

    Returns one row per run with its load statistics, the models or checks that failed, and the new alerts.
    """
    catalog = FileCatalog(spark, data_dir)
    store = Store.at(spark, out_dir)
    settings = Settings.from_env()
    bronze = bronze_table(store)
    reissued_lines = catalog.read("ledger_reissued")
    if not bronze.was_created():
        bronze.replace(to_bronze(catalog.read("ledger_raw")))
    service = RecordedService(catalog.read("history_reissued"))
    report_rows = [
        _to_report_row(
            refresh_year(
                catalog, store, settings, year, reissued_lines, Suite(), service
            )
        )
        for year in reversed(list_file_years(reissued_lines))
    ]
    return store.save(
        "reissue_report",
        create_small_df(spark, report_rows, _REISSUE_REPORT_SCHEMA).coalesce(1),
    )


def _to_report_row(run: RefreshResult) -> tuple:
    warehouse, build = run.warehouse, run.rebuild
    new_alerts = (
        alert_log(warehouse.store)
        .read()
        .filter(F.col("run_id") == (run.publication and run.publication.run_id))
    )
    bronze_rows, data_as_of, *alert_stats = combine_aggregates(
        warehouse.bronze.agg(F.count("*").alias("bronze_rows")),
        warehouse.load_span.select("newest_load"),
        new_alerts.agg(
            F.count("*").alias("rows_new"),
            coalesce_zero(F.sum("deviation_sum")).alias("deviation_total"),
            F.expr(
                "listagg(string(spender_id), ',') WITHIN GROUP (ORDER BY deviation_rank, spender_id) AS alert_ids"
            ),
        ),
    ).first()
    failed_nodes = ",".join(build.blocked_by) or None
    return (
        run.file_year,
        bronze_rows,
        data_as_of,
        failed_nodes,
        build.skipped,
        build.published,
        *alert_stats,
    )


def warehouse_full_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and test every model in dependency order, skipping those downstream of a failure, and report each step."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    steps = [
        (step_no, *step)
        for step_no, step in enumerate(build_warehouse(warehouse).steps, start=1)
    ]
    return warehouse.store.save(
        "build_report",
        create_small_df(spark, steps, f"step_no int, {STEP_RESULT_SCHEMA}").coalesce(1),
    )


def operational_audit_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Run the operational pipeline from raw files to the lake and owner audit, and summarise each stage's output."""
    return run_operational_audit(
        FileCatalog(spark, data_dir),
        Store.at(spark, out_dir),
        Settings.from_env(),
        years,
    )
