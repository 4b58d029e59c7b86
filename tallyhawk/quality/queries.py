"""Standalone data quality checks over a directory of input tables.

Checks that take ``out_dir`` write their failing rows to its ``audit`` directory. A failed check never
raises: the quality gate is responsible for blocking a build.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.quality import entries, freshness, reconciliation, series, versions
from tallyhawk.quality.gate import AUDIT_FOLDER, store_failures
from tallyhawk.quality.rules import find_duplicate_keys
from tallyhawk.settings import Settings
from tallyhawk.sources.catalog import FileCatalog
from tallyhawk.warehouse.fact import with_amount_flags
from tallyhawk.warehouse.models import MART_COLUMNS, Warehouse
from tallyhawk.warehouse.scope import filter_target_term, filter_member_entries

logger = logging.getLogger(__name__)


def duplicate_entry_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    key: Sequence[str] = ("entry_hash",),
) -> DataFrame:
    """Find duplicate ledger entries, within or across source files."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    file_year_aggs = F.min("file_year").alias("first_file_year"), F.max(
        "file_year"
    ).alias("last_file_year")
    return store_failures(
        warehouse.store,
        "duplicate_entries",
        find_duplicate_keys(warehouse.bronze, key, *file_year_aggs),
    )


def fact_integrity_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find entries with no matching spender version, vendor, classified category or calendar date."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    violations = entries.find_integrity_violations(
        warehouse.attributed, warehouse.category_rules, warehouse.settings
    )
    return store_failures(warehouse.store, "fact_integrity", violations)


def negative_amount_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find negative amounts in categories that do not allow credits."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    violations = entries.find_forbidden_negatives(
        warehouse.entries, warehouse.category_rules
    )
    return store_failures(warehouse.store, "forbidden_negative", violations)


def inconsistency_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the share of entries with inconsistent amounts is within the configured threshold."""
    warehouse = Warehouse.over(spark, data_dir)
    flagged = with_amount_flags(warehouse.entries, warehouse.category_rules)
    return entries.compute_inconsistency_rate(
        flagged, warehouse.settings.max_inconsistent_share
    )


def party_drift_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find entries whose party in the ledger differs from the member's point-in-time party. Warning only."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    return store_failures(
        warehouse.store, "party_drift", entries.party_drift(warehouse.attributed)
    )


def version_assignment_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find entries whose assigned version differs from an independent lookup by spender ID."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    mismatches = versions.find_misassigned_versions(
        warehouse.attributed, warehouse.spender_dimension, warehouse.settings
    )
    return store_failures(warehouse.store, "version_assignment", mismatches)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts across the raw ledger, the fact table and the monthly table."""
    warehouse = Warehouse.over(spark, data_dir).parse_once()
    fact, monthly = warehouse.gather("fact", "monthly_deviation")
    return reconciliation.fact_reconciliation(
        warehouse.bronze_totals, fact
    ).unionByName(
        reconciliation.monthly_reconciliation(
            warehouse.entries, monthly, warehouse.settings
        )
    )


def allocation_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check that the allocations across a member's versions sum to the monthly deviation."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    allocation_totals = reconciliation.reconcile_allocations(
        warehouse.monthly_deviation
    )
    return store_failures(
        warehouse.store, "allocation", allocation_totals, failing="NOT passed"
    )


def metric_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that totals match across all metric views."""
    warehouse = Warehouse.over(spark, data_dir).parse_once(MART_COLUMNS)
    return reconciliation.metric_consistency(
        warehouse.metric_views(),
        warehouse.ranked(warehouse.entries),
        warehouse.party_misattribution,
    )


def year_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every expected yearly file was loaded into both the raw ledger and the entries."""
    warehouse = Warehouse.over(spark, data_dir)
    return entries.year_coverage(
        warehouse.bronze_totals, warehouse.entries, warehouse.settings.expected_years
    )


def series_gap_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the months of the target term, flagging those with no ledger entries."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    months = series.flag_series_gaps(
        filter_target_term(warehouse.entries, warehouse.settings)
    )
    return store_failures(warehouse.store, "series_gap", months, failing="is_gap")


def series_jump_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the closed months, flagging sudden changes in spend or spender count."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    months = series.flag_series_jumps(
        filter_member_entries(warehouse.matured, warehouse.settings),
        warehouse.publication_breaks,
    )
    return store_failures(warehouse.store, "series_jump", months, failing="is_jump")


def category_drop_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return spend per category and closed month, flagging sharp drops in large categories with no known break."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    months = series.flag_category_drops(
        filter_target_term(warehouse.matured, warehouse.settings),
        warehouse.publication_breaks,
    )
    return store_failures(warehouse.store, "category_drop", months, failing="is_drop")


def category_vanish_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return counts per category and year, flagging high-volume categories that disappear with no known break."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    years = series.flag_vanished_categories(
        filter_target_term(warehouse.entries, warehouse.settings),
        warehouse.publication_breaks,
    )
    return store_failures(
        warehouse.store, "category_vanish", years, failing="has_vanished"
    )


def activity_gap_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find member activity gaps of three or more months, which suggest leave or a missing batch. Warning only."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    gaps = series.find_activity_gaps(
        filter_member_entries(warehouse.matured, warehouse.settings)
    )
    return store_failures(warehouse.store, "activity_gap", gaps)


def freshness_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report data freshness for each consumer table. SLA breaches are stored and logged as failures."""
    warehouse = Warehouse.over(spark, data_dir, out_dir)
    report = warehouse.save("freshness_report")
    if (
        breach_count := warehouse.store.folder(AUDIT_FOLDER)
        .table("sla")
        .replace(freshness.find_sla_breaches(report))
    ):
        logger.error(
            "check sla failed: %d consumer tables hold data older than promised",
            breach_count,
        )
    return report


def source_freshness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the ledger and the member histories are still being refreshed."""
    return freshness.check_source_freshness(
        FileCatalog(spark, data_dir), Settings.from_env().now
    )
