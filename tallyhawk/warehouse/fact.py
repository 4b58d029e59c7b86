"""The fact table: one row per entry. Anomalous entries are flagged, never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.functions import is_true
from tallyhawk.functions.identity import office_version_key
from tallyhawk.operators.temporal import point_in_time_join
from tallyhawk.settings import Settings
from tallyhawk.warehouse.dimensions import with_category_rules
from tallyhawk.warehouse.schemas import column_names
from tallyhawk.warehouse.scope import Periods


def attribute_entries(
    entries: DataFrame, versions: DataFrame, settings: Settings
) -> DataFrame:
    """Add the member's party and state as of each entry's reference date, using a point-in-time join.

    The source overwrites the party on all historical rows when a member changes party, so the source
    values are kept only for audit, as ``published_party`` and ``published_state``.
    """
    published = entries.withColumnsRenamed(
        {"party": "published_party", "state_code": "published_state"}
    )
    member_history = versions.selectExpr(
        "registry_id",
        "version_key",
        "party AS party_at_spend",
        "state_code AS state_at_spend",
        "valid_from",
        "valid_to",
    )
    return point_in_time_join(
        published,
        member_history,
        "registry_id",
        "reference_date",
        settings.calendar_years,
    )


def with_amount_flags(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``is_credit`` and ``is_inconsistent``. Credits in categories that allow them need not reconcile."""
    has_mismatch = F.expr("abs(gross_amount - disallowed_amount - net_amount) > 0.01")
    is_credit = F.col("net_amount") < 0
    flags = {
        "is_credit": is_credit,
        "is_inconsistent": is_true(
            has_mismatch & ~(is_credit & F.col("allows_negative"))
        ),
    }
    return (
        with_category_rules(entries, rules)
        .withColumns(flags)
        .selectExpr(*entries.columns, *flags)
    )


def build_fact(
    attributed_entries: DataFrame,
    rules: DataFrame,
    closed: Periods,
    comparable: Periods,
    settings: Settings,
) -> DataFrame:
    keys_and_flags = {
        "version_key": F.when(
            F.col("is_office"), office_version_key("spender_id")
        ).otherwise(F.col("version_key")),
        "vendor_hash": F.md5("vendor_key"),
        "is_target_term": F.col("term").eqNullSafe(settings.target_term),
        "is_closed": closed.contains(),
        "is_comparable": comparable.contains(),
    }
    return (
        with_amount_flags(attributed_entries, rules)
        .withColumns(keys_and_flags)
        .selectExpr(*column_names("fact"))
    )
