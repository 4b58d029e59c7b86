"""CLI command handlers. Each returns an exit code, or None on success."""

import inspect
import os
from argparse import Namespace
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.alerts.decisions import record_decisions
from tallyhawk.alerts.publication import (
    Target,
    alert_log,
    publish_alerts,
    get_recent_runs,
)
from tallyhawk.alerts.queue import read_audit_queue, claim_next_case
from tallyhawk.errors import ConfigurationError
from tallyhawk.functions.dates import timestamp_literal
from tallyhawk.ingest.bronze import bronze_table, load_years
from tallyhawk.ingest.history import history_table
from tallyhawk.ingest.member_service import (
    LiveService,
    MemberService,
    RecordedService,
    fetch_histories,
    http_fetch,
)
from tallyhawk.operational import lake
from tallyhawk.plans.full_build import STEP_RESULT_SCHEMA, Suite, build_warehouse
from tallyhawk.plans.operational_run import run_operational_audit
from tallyhawk.plans.rebuild import LOAD_CHECKS
from tallyhawk.plans.refresh import refresh_year
from tallyhawk.privacy.consumers import register_release, release_folder
from tallyhawk.privacy.release import release as release_role
from tallyhawk.queries import discover_queries
from tallyhawk.settings import ENV_PREFIX, Settings
from tallyhawk.sources.catalog import Catalog, FileCatalog
from tallyhawk.sources.database import JdbcCatalog
from tallyhawk.sources.frames import create_small_df
from tallyhawk.sources.ledger_files import read_csv_years, read_zip_years
from tallyhawk.sources.tables import Store
from tallyhawk.streaming import changes, polling
from tallyhawk.streaming.decisions import sync_audit_status
from tallyhawk.streaming.feed import read_feed
from tallyhawk.warehouse.export import export_views, register_views, summarise_export
from tallyhawk.warehouse.models import Warehouse

EXIT_BLOCKED = 3


@dataclass
class Invocation:
    """Parsed command options and the sources and targets they configure."""

    spark: SparkSession
    options: Namespace
    settings: Settings

    @cached_property
    def store(self) -> Store:
        return Store.at(self.spark, self.options.out)

    @cached_property
    def files(self) -> FileCatalog:
        if not self.options.data:
            raise ConfigurationError("name the folder of input tables with --data")
        return FileCatalog(self.spark, self.options.data)

    @cached_property
    def database(self) -> JdbcCatalog | None:
        url = getattr(self.options, "jdbc_url", None)
        env_vars = {
            name: f"{ENV_PREFIX}JDBC_{name.upper()}" for name in ("user", "password")
        }
        credentials = {
            name: os.environ[env_var]
            for name, env_var in env_vars.items()
            if env_var in os.environ
        }
        return (
            JdbcCatalog(self.spark, url, credentials, self.settings.jdbc_connections)
            if url
            else None
        )

    @property
    def source(self) -> Catalog:
        return self.database or self.files

    @property
    def target(self) -> Target:
        """Storage backend for alerts, publication runs and decisions."""
        return self.database or self.store

    @property
    def member_service(self) -> MemberService:
        if self.options.url:
            return LiveService(
                self.store, http_fetch(self.options.url), self.settings.now
            )
        return RecordedService(self.source.read("history_responses"))

    @cached_property
    def published(self) -> Warehouse:
        return Warehouse.published(self.files, self.store, self.settings)

    def downloaded_lines(self, years: list[int]) -> DataFrame | None:
        """Read ledger lines from ``--csv`` or ``--zip`` and add ``loaded_at``. Return None if neither is set."""
        if self.options.csv:
            lines = read_csv_years(
                self.spark, self.options.csv, years, not self.options.single_line
            )
        elif self.options.zip:
            lines = read_zip_years(self.spark, self.options.zip, years)
        else:
            return None
        return lines.withColumn("loaded_at", timestamp_literal(self.settings.now))

    def live_entries(self, above: int | None, through: int | None) -> DataFrame:
        """Read operational ledger entries with ids in ``(above, through]``, denormalized to the lake schema."""
        if self.database:
            entries = self.database.read(
                "expense_entries", above=above, through=through
            )
        else:
            entries = polling.make_range_reader(self.files.read("expense_entries"))(
                above, through
            )
        return lake.denormalize_entries(entries, self.source)

    def show(self, df: DataFrame) -> None:
        df.show(self.options.rows, truncate=60)


def run(call: Invocation) -> None:
    """Run a named query and show its first rows. With --out, also save its tables and full result."""
    name = call.options.name
    out_dir = call.options.out
    query = discover_queries()[name]
    query_kwargs = (
        {"out_dir": out_dir} if "out_dir" in inspect.signature(query).parameters else {}
    )
    result_df = query(call.spark, call.options.data, **query_kwargs)
    call.show(
        call.store.folder("results").save(name, result_df) if out_dir else result_df
    )


def load_bronze(call: Invocation) -> None:
    """Load or backfill file years into the bronze table."""
    years = call.options.years
    downloaded_lines = call.downloaded_lines(years)
    lines = (
        call.source.read("ledger_raw") if downloaded_lines is None else downloaded_lines
    )
    print(f"{load_years(call.store, lines, years, call.settings.now)} rows loaded")


def load_history(call: Invocation) -> int | None:
    """Refresh the histories of the members in the bronze table."""
    bronze = bronze_table(call.store).read_existing()
    failure_budget = call.settings.history_failure_budget
    extraction = fetch_histories(
        call.store, bronze, call.member_service, failure_budget, call.options.use_cache
    )
    print(extraction)
    return None if extraction.is_stored else EXIT_BLOCKED


def refresh(call: Invocation) -> int | None:
    """Run the daily pipeline for one file year: load, rebuild subject to quality checks, and publish alerts."""
    year = call.options.year
    lines = call.downloaded_lines([call.options.year])
    checks = (
        Suite(only_warn=call.options.only_warn)
        if call.options.full_suite
        else LOAD_CHECKS
    )
    result = refresh_year(
        call.source, call.store, call.settings, year, lines, checks, call.member_service
    )
    failure_summary = f"failed checks: {', '.join(result.rebuild.blocked_by) or 'none'}"
    print(
        f"{result.rows_loaded} rows loaded",
        result.histories,
        failure_summary,
        result.publication,
        sep="\n",
    )
    return (
        None
        if result.rebuild.published and result.snapshot_matches is not False
        else EXIT_BLOCKED
    )


def build(call: Invocation) -> int | None:
    """Build every model with the full test suite, skipping models downstream of a failure."""
    stored_tables = (
        {"bronze": bronze_table, "history": history_table}
        if call.options.stored
        else {}
    )
    input_overrides = {
        name: table(call.store).read_existing() for name, table in stored_tables.items()
    }
    warehouse = Warehouse(call.source, call.store, call.settings, **input_overrides)
    result = build_warehouse(warehouse, Suite(only_warn=call.options.only_warn))
    create_small_df(call.spark, result.steps, STEP_RESULT_SCHEMA).show(
        len(result.steps), truncate=60
    )
    return None if result.published else EXIT_BLOCKED


def sql(call: Invocation) -> None:
    """Run SQL over the metric views and category_dimension, as published or as released to dashboards."""
    if call.options.released:
        register_release(release_folder(call.store), call.settings)
    else:
        register_views(call.published)
        call.published.served_categories.createOrReplaceTempView("category_dimension")
    call.show(call.spark.sql(call.options.query))


def export(call: Invocation) -> None:
    """Export the published metric views and the category names as Parquet and CSV."""
    views = call.published.metric_views() | {
        "category_dimension": call.published.served_categories
    }
    call.show(summarise_export(export_views(views, call.store.folder("export"))))


def publish(call: Invocation) -> None:
    """Publish alerts to the file-based log or a database, using the stored marts without rebuilding them."""
    marts = call.published
    options = call.options
    now = call.settings.now
    print(
        publish_alerts(
            call.target,
            marts.alerts,
            marts.data_window,
            options.origin,
            now,
            options.dry_run,
        )
    )


def runs(call: Invocation) -> None:
    """List the latest publication runs, including those that added no alerts."""
    call.show(get_recent_runs(call.target, call.options.rows))


def decide(call: Invocation) -> None:
    """Record the audit_decisions submitted in --data, and show rejected submissions."""
    submissions = call.files.read("audit_decisions")
    alerts = alert_log(call.target).read()
    outcomes = record_decisions(
        call.target, submissions, alerts, call.options.user, call.settings.now
    )
    call.show(outcomes.filter("outcome <> 'recorded'"))


def take(call: Invocation) -> None:
    """Claim the first pending case in the queue for review."""
    call.show(
        claim_next_case(
            call.target, call.options.user, call.options.note, call.settings.now
        )
    )


def queue(call: Invocation) -> None:
    """Show the audit queue built from the alert and decision logs."""
    call.show(read_audit_queue(call.target).orderBy("queue_position"))


def operational(call: Invocation) -> None:
    """Run the operational pipeline: six tables, rollup, lake and owner audit."""
    years = call.options.years
    downloaded_lines = call.downloaded_lines(years)
    staged_lines = (
        None
        if downloaded_lines is None
        else call.store.save("staged_lines", downloaded_lines)
    )
    call.show(
        run_operational_audit(
            call.source, call.store, call.settings, years, staged_lines
        )
    )


def reload_lake(call: Invocation) -> None:
    """Overwrite the lake with a full load of the operational ledger."""
    print(
        f"rows per year: {lake.reload_lake(call.source, call.store, call.settings.expected_years)}"
    )


def poll(call: Invocation) -> None:
    """Incrementally load new ledger entries into the lake. A new consumer starts after the lake's maximum id."""
    table = lake.lake_table(call.store)
    cursor = polling.Cursor(call.store, call.options.consumer)
    start_id = (
        table.read().agg(F.max("entry_id")).first()[0]
        if cursor.position() is None
        else None
    )
    end_id = polling.poll_inserts(
        call.live_entries,
        table,
        cursor,
        call.settings.poll_size,
        call.settings.now,
        start_id,
    )
    print(f"cursor: {end_id}")


def refetch(call: Invocation) -> None:
    """Reload the specified entries from the ledger into the lake."""
    live_entries = call.live_entries(None, None)
    call.show(
        polling.refetch_keys(
            live_entries,
            lake.lake_table(call.store),
            call.spark.read.parquet(call.options.keys),
        )
    )


def sync(call: Invocation) -> None:
    """Sync a table from a landing directory of change events or decisions."""
    target = call.options.target
    trigger_interval = call.options.every
    feed = read_feed(
        call.spark,
        call.options.feed,
        "audit_decisions" if target == "status" else "entry_changes",
    )
    if target == "status":
        if trigger_interval:
            raise ConfigurationError(
                "the status is checked against the alerts at its start, so it cannot keep running"
            )
        sync_audit_status(feed, alert_log(call.store).read_existing(), call.store)
    elif target == "lake":
        changes.sync_lake(
            feed, call.source, call.store, call.settings, trigger_interval
        )
    elif target == "replica":
        changes.sync_replica(feed, call.source, call.store, trigger_interval)
    else:
        changes.sync_rollup(feed, call.source, call.store, trigger_interval)


def release(call: Invocation) -> None:
    """Write the datasets that a role is authorized to read."""
    print(
        f"released: {', '.join(release_role(call.source, call.store, call.options.role))}"
    )
