"""Ingestion jobs that read from a directory of input tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.errors import ServiceUnavailableError
from tallyhawk.functions.dates import timestamp_literal
from tallyhawk.ingest.bronze import (
    bronze_table,
    list_file_years,
    load_years,
    profile_years,
    to_bronze,
)
from tallyhawk.ingest.history import history_table, ingest_histories, get_registry_ids
from tallyhawk.ingest.member_service import RecordedService, fetch_histories
from tallyhawk.session import map_concurrently
from tallyhawk.settings import Settings
from tallyhawk.sources.catalog import FileCatalog
from tallyhawk.sources.frames import create_small_df
from tallyhawk.sources.tables import Store
from tallyhawk.sources.workspace import checkpoint_with_count

logger = logging.getLogger(__name__)

PAST_YEARS = (2023, 2024)

_FETCH_REPORT_SCHEMA = """
    run_at timestamp_ntz, use_cache boolean, outcome string, ids_wanted bigint, ids_fetched bigint,
    ids_cached bigint, ids_failed bigint, snapshot_rows bigint"""


def bronze_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Backfill past years into the bronze table, creating it if needed, and profile every stored year.

    Defaults to the ``PAST_YEARS`` present in the source. Raises ``EmptyInputError`` if a requested year has no rows.
    """
    raw_df = FileCatalog(spark, data_dir).read("ledger_raw")
    store = Store.at(spark, out_dir)
    table = bronze_table(store)
    if not table.was_created():
        table.replace(to_bronze(raw_df))
    backfill_years = (
        set(PAST_YEARS).intersection(list_file_years(raw_df))
        if years is None
        else years
    )
    load_years(store, raw_df, backfill_years, Settings.from_env().now)
    return profile_years(table.read()).drop("min_hash", "max_hash")


def history_snapshot_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a flattened history snapshot for the ledger's members, falling back to cached responses."""
    catalog = FileCatalog(spark, data_dir)
    result = ingest_histories(
        Store.at(spark, out_dir),
        catalog.read("ledger_raw"),
        catalog.read("history_responses"),
        Settings.from_env().history_failure_budget,
        use_cache=True,
    )
    logger.log(logging.INFO if result.is_stored else logging.WARNING, "%s", result)
    return result.events.withColumn("within_budget", F.lit(result.within_budget))


def history_fetch_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay every recorded extraction, with and without the cache, and report each outcome and snapshot size."""
    catalog = FileCatalog(spark, data_dir)
    failure_budget = Settings.from_env().history_failure_budget
    root_store = Store.at(spark, out_dir)
    responses_df = catalog.read("history_responses")
    members_df, member_count = checkpoint_with_count(
        get_registry_ids(catalog.read("ledger_raw")).selectExpr("string(registry_id)")
    )
    run_timestamps = (
        sorted(
            run_at for (run_at,) in responses_df.select("run_at").distinct().collect()
        )
        if member_count
        else []
    )

    def replay_runs(use_cache: bool) -> list[tuple]:
        store = root_store.folder("with_cache" if use_cache else "without_cache")
        report_rows = []
        for run_at in run_timestamps:
            service = RecordedService(
                responses_df.filter(F.col("run_at") <= timestamp_literal(run_at))
            )
            try:
                result = fetch_histories(
                    store, members_df, service, failure_budget, use_cache
                )
                outcome = "stored" if result.is_stored else "over_budget"
                counts = (
                    member_count - result.cached - result.failed,
                    result.cached,
                    result.failed,
                )
            except ServiceUnavailableError:
                outcome, counts = "service_down", (None, None, None)
            report_rows.append(
                (
                    run_at,
                    use_cache,
                    outcome,
                    member_count,
                    *counts,
                    history_table(store).read().count(),
                )
            )
        return report_rows

    rows_without_cache, rows_with_cache = map_concurrently(
        spark, replay_runs, (False, True)
    )
    return root_store.save(
        "fetch_report",
        create_small_df(
            spark, rows_without_cache + rows_with_cache, _FETCH_REPORT_SCHEMA
        ).coalesce(1),
    )
