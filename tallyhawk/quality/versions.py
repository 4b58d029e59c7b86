"""Checks on the spender dimension's SCD Type 2 history and on the versions assigned to entries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhawk.operators.lookups import prepare_lookup
from tallyhawk.operators.temporal import point_in_time_join
from tallyhawk.quality.rules import label_violations
from tallyhawk.settings import Settings
from tallyhawk.warehouse.scope import filter_target_term


def find_version_window_violations(
    versions: DataFrame,
    key_cols: Sequence[str] = ("registry_id",),
    tracked_cols: Sequence[str] = ("party", "state_code"),
) -> DataFrame:
    """Find empty validity windows, gaps, overlaps, unchanged versions and keys without exactly one current row."""
    version_window = Window.partitionBy(*key_cols).orderBy("version_no")
    unbounded_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tracked_values = F.struct(*tracked_cols)
    compared = versions.withColumns(
        {
            "is_first": F.row_number().over(version_window) == 1,
            "previous_end": F.lag("valid_to").over(version_window),
            "previous_values": F.lag(tracked_values).over(version_window),
            "current_rows": F.count_if("is_current").over(unbounded_window),
        }
    )
    conditions = {
        "empty_window": F.expr("valid_from >= valid_to"),
        "gap_or_overlap": F.expr(
            "NOT is_first AND valid_from IS DISTINCT FROM previous_end"
        ),
        "unchanged": tracked_values.eqNullSafe(F.col("previous_values")),
        "current_count": F.expr("is_first AND current_rows <> 1"),
    }
    violations = label_violations(compared, conditions, "fault")
    return violations.selectExpr(
        *key_cols,
        "if(fault = 'current_count', NULL, version_no) AS version_no",
        "fault",
    )


def find_misassigned_versions(
    attributed: DataFrame, spender_dimension: DataFrame, settings: Settings
) -> DataFrame:
    """Find entries that resolve to a different version when joined on spender ID instead of registry ID."""
    expected = spender_dimension.filter("NOT is_office").selectExpr(
        "spender_id",
        "version_key AS expected_key",
        "party AS expected_party",
        "valid_from",
        "valid_to",
    )
    joined = point_in_time_join(
        attributed.filter("NOT is_office"),
        expected,
        "spender_id",
        "reference_date",
        settings.calendar_years,
        "inner",
    )
    return joined.filter("version_key IS DISTINCT FROM expected_key").selectExpr(
        "entry_hash",
        "spender_id",
        "reference_date",
        "expected_key",
        "expected_party",
        "version_key AS assigned_key",
        "party_at_spend AS assigned_party",
    )


def check_known_cases(
    attributed: DataFrame, cases: DataFrame, settings: Settings
) -> DataFrame:
    """Count a member's entries before and after each verified party change, and those with the wrong party.

    ``cases`` has the columns ``registry_id``, ``change_date``, ``party_before`` and ``party_after``.
    """
    members = prepare_lookup(cases.select("registry_id").distinct())
    member_entries = filter_target_term(attributed, settings).join(
        members, "registry_id", "left_semi"
    )
    daily_counts = member_entries.groupBy(
        "registry_id", "reference_date", "party_at_spend"
    ).count()
    conditions = {
        "entries_before": "reference_date < change_date",
        "entries_after": "reference_date >= change_date",
        "contradictions": "party_at_spend IS DISTINCT FROM if(reference_date < change_date, party_before, party_after)",
    }
    aggs = (
        F.expr(f"coalesce(sum(count) FILTER (WHERE {condition}), 0) AS {name}")
        for name, condition in conditions.items()
    )
    return (
        cases.distinct()
        .join(daily_counts, "registry_id", "left")
        .groupBy(*cases.columns)
        .agg(*aggs)
    )
