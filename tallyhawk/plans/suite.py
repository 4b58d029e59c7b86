"""Definitions of the warehouse layers and models, with the data quality checks for each model."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhawk.errors import MissingInputError
from tallyhawk.functions.text import read_number
from tallyhawk.plans.rebuild import LOAD_CHECKS
from tallyhawk.quality import entries, freshness, reconciliation, series, versions
from tallyhawk.quality.gate import Check, Severity
from tallyhawk.quality.rules import (
    find_duplicate_keys,
    find_null_rows,
    find_orphan_keys,
)
from tallyhawk.sources.frames import create_small_df
from tallyhawk.sources.schemas import INPUT_SCHEMAS
from tallyhawk.warehouse.models import DIMENSIONS, MARTS, Warehouse
from tallyhawk.warehouse.scope import filter_target_term, filter_member_entries


@dataclass(frozen=True)
class Model:
    """A warehouse model with its upstream dependencies and data quality checks."""

    name: str
    reads: Sequence[str] = ()
    checks: Sequence[Check] = ()


@dataclass(frozen=True)
class Layer:
    """A group of independent models, materialised as tables if ``is_stored`` and otherwise left as views.

    Marts are first staged as candidates, which are not visible to consumers.
    """

    name: str
    is_stored: bool
    models: Sequence[Model]


def _unique_check(model: str, *key_columns: str, where: str = "true") -> Check:
    name = f"{model}_unique_{'_'.join(key_columns)}"
    return Check(
        name,
        lambda models: find_duplicate_keys(
            getattr(models, model).filter(where), key_columns
        ),
    )


def _not_null_check(model: str, column: str) -> Check:
    return Check(
        f"{model}_filled_{column}",
        lambda models: find_null_rows(getattr(models, model), column),
    )


def _foreign_key_check(
    column: str,
    dimension: str,
    dimension_key: str | None = None,
    severity: Severity = Severity.ERROR,
) -> Check:
    name = f"fact_known_{column}"
    return Check(
        name,
        lambda models: find_orphan_keys(
            models.fact, column, getattr(models, dimension), dimension_key
        ),
        severity,
    )


def _find_missing_years(models: Warehouse) -> DataFrame:
    return entries.year_coverage(
        models.bronze_totals, models.fact, models.settings.expected_years
    ).filter("NOT passed")


def _find_unreconciled_fact_totals(models: Warehouse) -> DataFrame:
    totals = reconciliation.fact_reconciliation(
        models.bronze_totals, models.fact, models.repeated_hashes
    )
    return totals.filter("NOT passed")


def _find_series_gaps(models: Warehouse) -> DataFrame:
    return series.flag_series_gaps(
        filter_target_term(models.fact, models.settings)
    ).filter("is_gap")


def _find_series_jumps(models: Warehouse) -> DataFrame:
    return series.flag_series_jumps(
        filter_member_entries(models.matured, models.settings),
        models.publication_breaks,
    ).filter("is_jump")


def _find_category_drops(models: Warehouse) -> DataFrame:
    return series.flag_category_drops(
        filter_target_term(models.matured, models.settings), models.publication_breaks
    ).filter("is_drop")


def _find_vanished_categories(models: Warehouse) -> DataFrame:
    category_years = series.flag_vanished_categories(
        filter_target_term(models.fact, models.settings), models.publication_breaks
    )
    return category_years.filter("has_vanished")


def _find_activity_gaps(models: Warehouse) -> DataFrame:
    return series.find_activity_gaps(
        filter_member_entries(models.matured, models.settings)
    )


def _find_version_window_violations(models: Warehouse) -> DataFrame:
    return versions.find_version_window_violations(
        models.spender_dimension.filter("NOT is_office")
    )


def _find_misassigned_versions(models: Warehouse) -> DataFrame:
    return versions.find_misassigned_versions(
        models.fact, models.spender_dimension, models.settings
    )


def _find_contradicted_cases(models: Warehouse) -> DataFrame:
    """Return verified party changes that the fact table contradicts, or no rows if the optional ``known_cases`` is missing."""
    try:
        cases = models.catalog.read("known_cases")
    except MissingInputError:
        cases = create_small_df(models.spark, [], INPUT_SCHEMAS["known_cases"])
    parsed_cases = cases.withColumn("registry_id", read_number("registry_id"))
    return versions.check_known_cases(
        models.fact, parsed_cases, models.settings
    ).filter("contradictions > 0")


def _find_unreconciled_months(models: Warehouse) -> DataFrame:
    totals = reconciliation.monthly_reconciliation(
        models.fact, models.monthly_deviation, models.settings
    )
    return totals.filter("NOT passed")


def _find_misallocated_months(models: Warehouse) -> DataFrame:
    return reconciliation.reconcile_allocations(models.monthly_deviation).filter(
        "NOT passed"
    )


def _find_inconsistent_metrics(models: Warehouse) -> DataFrame:
    views = models.metric_views()
    ranked = models.ranked(models.fact)
    return reconciliation.metric_consistency(
        views, ranked, models.party_misattribution
    ).filter("NOT passed")


def _keyed(
    name: str, key_columns: Sequence[str], dependencies: Sequence[str], *checks: Check
) -> Model:
    """Define a model with a uniqueness check on ``key_columns``."""
    return Model(name, dependencies, [_unique_check(name, *key_columns), *checks])


_SOURCES = [
    Model("bronze", [], [_not_null_check("bronze", "entry_hash")]),
    Model("history"),
    _keyed(
        "category_rules",
        ["category_code"],
        [],
        _not_null_check("category_rules", "category_code"),
    ),
    Model(
        "publication_breaks",
        [],
        [_not_null_check("publication_breaks", "category_code")],
    ),
]

_STAGING = [
    Model("entries", ["bronze"]),
    _keyed("events", ["registry_id", "event_position"], ["history"]),
]

_DIMENSIONS = [
    _keyed(
        "spender_dimension",
        ["version_key"],
        ["entries", "events"],
        _not_null_check("spender_dimension", "version_key"),
        _unique_check("spender_dimension", "spender_id", "version_no"),
        _unique_check(
            "spender_dimension", "registry_id", "version_no", where="NOT is_office"
        ),
        Check("version_window", _find_version_window_violations),
    ),
    _keyed("vendor_dimension", ["vendor_hash"], ["entries"]),
    _keyed(
        "category_dimension",
        ["category_code"],
        ["entries", "category_rules"],
        _not_null_check("category_dimension", "expense_group"),
    ),
    _keyed("calendar_dimension", ["calendar_day"], ["entries", "publication_breaks"]),
]

_FACT = Model(
    "fact",
    ["entries", "events", "category_rules", "publication_breaks", *DIMENSIONS],
    [
        *LOAD_CHECKS,
        _not_null_check("fact", "entry_hash"),
        _foreign_key_check("version_key", "spender_dimension"),
        _foreign_key_check("vendor_hash", "vendor_dimension"),
        _foreign_key_check("category_code", "category_dimension"),
        _foreign_key_check(
            "issue_date", "calendar_dimension", "calendar_day", Severity.WARN
        ),
        Check("fact_reconciliation", _find_unreconciled_fact_totals),
        Check("year_coverage", _find_missing_years),
        Check("series_gap", _find_series_gaps),
        Check("series_jump", _find_series_jumps),
        Check("category_drop", _find_category_drops),
        Check("category_vanish", _find_vanished_categories),
        Check("activity_gap", _find_activity_gaps, Severity.WARN),
        Check("version_assignment", _find_misassigned_versions),
        Check("known_cases", _find_contradicted_cases),
    ],
)

_MONTHLY = _keyed(
    "monthly_deviation",
    ["spender_id", "version_key", "period"],
    ["fact", "spender_dimension"],
    Check("monthly_reconciliation", _find_unreconciled_months),
    Check("allocation", _find_misallocated_months),
)

_MARTS = [
    _keyed(
        "spender_profile",
        ["spender_id"],
        ["monthly_deviation", "spender_dimension", "fact"],
    ),
    _keyed("party_deviation", ["party"], ["monthly_deviation"]),
    _keyed(
        "party_misattribution", ["party"], ["monthly_deviation", "spender_dimension"]
    ),
    _keyed(
        "spend_concentration",
        ["spender_id", "state_code", "category_code", "vendor_key"],
        ["fact", "spender_dimension", "vendor_dimension"],
    ),
    _keyed(
        "freshness_report",
        ["consumer_table"],
        ["fact"],
        Check(
            "sla", lambda models: freshness.find_sla_breaches(models.freshness_report)
        ),
    ),
]

_METRICS = [
    _keyed("spender_metrics", ["spender_id"], ["spender_profile"]),
    _keyed(
        "category_excess",
        ["spender_id", "state_code", "category_code"],
        ["spend_concentration"],
    ),
    _keyed("vendor_pareto", ["spender_id", "vendor_key"], ["spend_concentration"]),
    Model(
        "metric_context",
        MARTS,
        [Check("metric_consistency", _find_inconsistent_metrics)],
    ),
]

LAYERS = (
    Layer("source", False, _SOURCES),
    Layer("staging", False, _STAGING),
    Layer("dimension", True, _DIMENSIONS),
    Layer("fact", True, [_FACT]),
    Layer("monthly", True, [_MONTHLY]),
    Layer("mart", True, _MARTS),
    Layer("metric", False, _METRICS),
)
