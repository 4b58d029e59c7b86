"""Row-level data quality checks on ledger entries."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.quality.gate import Severity
from tallyhawk.quality.rules import label_violations
from tallyhawk.settings import Settings
from tallyhawk.sources.frames import create_small_df
from tallyhawk.warehouse.dimensions import with_category_rules

_ENTRY_COLUMNS = ["entry_hash", "spender_id", "category_code", "period", "net_amount"]

_UNRESOLVED_CONDITIONS = {
    "missing_version": "version_key IS NULL AND NOT is_office",
    "missing_vendor": "vendor_key IS NULL",
    "unclassified_category": "expense_group IS NULL",
}


def find_unresolved_entries(
    attributed_entries: DataFrame, rules: DataFrame, check_name: str
) -> DataFrame:
    """Return entries that fail the given check: ``missing_version``, ``missing_vendor`` or ``unclassified_category``."""
    return (
        with_category_rules(attributed_entries, rules)
        .filter(_UNRESOLVED_CONDITIONS[check_name])
        .select(*_ENTRY_COLUMNS)
    )


def find_integrity_violations(
    attributed_entries: DataFrame, rules: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per entry and unresolved dimension. An issue date outside the calendar range is only a warning."""
    conditions = {
        name: F.expr(condition) for name, condition in _UNRESOLVED_CONDITIONS.items()
    }
    conditions["issue_outside_calendar"] = ~F.col("issue_date").between(
        settings.calendar_start, settings.calendar_end
    )
    severity = F.when(
        F.col("check_name").isin(*_UNRESOLVED_CONDITIONS), Severity.ERROR.value
    ).otherwise(Severity.WARN.value)
    violations = label_violations(
        with_category_rules(attributed_entries, rules), conditions, "check_name"
    )
    return violations.select("check_name", severity.alias("severity"), *_ENTRY_COLUMNS)


def find_forbidden_negatives(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Return entries with a negative net amount in categories that do not allow credits."""
    credits = with_category_rules(entries.filter("net_amount < 0"), rules)
    return credits.filter("NOT allows_negative").select(*_ENTRY_COLUMNS, "file_year")


def find_inconsistent_entries(flagged_entries: DataFrame) -> DataFrame:
    return flagged_entries.filter("is_inconsistent").select(
        *_ENTRY_COLUMNS, "gross_amount", "disallowed_amount"
    )


def compute_inconsistency_rate(
    flagged_entries: DataFrame, max_share: Decimal
) -> DataFrame:
    """Return one row with the count and share of entries with inconsistent amounts, checked against ``max_share``."""
    counts = flagged_entries.agg(
        F.count("*").alias("entry_count"),
        F.count_if("is_inconsistent").alias("inconsistent_count"),
    )
    return counts.withColumns(
        {
            "inconsistent_share": F.try_divide("inconsistent_count", "entry_count"),
            "passed": F.col("inconsistent_count") <= F.col("entry_count") * max_share,
        }
    )


def party_drift(attributed_entries: DataFrame) -> DataFrame:
    """Return entries whose published party differs from the member's party at the time of the expense."""
    mismatches = attributed_entries.filter(
        "party_at_spend IS NOT NULL AND published_party IS DISTINCT FROM party_at_spend"
    )
    return mismatches.select(
        "entry_hash",
        "spender_id",
        "period",
        "net_amount",
        "published_party",
        "party_at_spend",
    )


def year_coverage(
    bronze_totals: DataFrame, entries: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Return the raw row and entry counts for each expected file year. A year passes if both are non-zero."""
    expected_years = create_small_df(
        entries.sparkSession, [(year,) for year in years], "file_year int"
    )
    raw_counts = bronze_totals.select("file_year", "raw_rows")
    entry_counts = entries.groupBy("file_year").agg(F.count("*").alias("entry_count"))
    counts = (
        expected_years.join(raw_counts, "file_year", "left")
        .join(entry_counts, "file_year", "left")
        .fillna(0)
    )
    return counts.withColumn("passed", F.expr("raw_rows > 0 AND entry_count > 0"))
