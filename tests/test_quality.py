"""Test that each data quality check accepts valid data and detects injected violations."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhawk.quality import (
    entries,
    freshness,
    reconciliation,
    rules,
    series,
    versions,
)
from tallyhawk.quality.gate import store_failures
from tallyhawk.sources.frames import create_small_df
from tallyhawk.warehouse.models import Warehouse
from tests.helpers import values
from tests.rows import (
    AIR,
    NOW,
    CATEGORY_RULES,
    make_closing_line,
    event,
    line,
    response,
)

MEASURES_SCHEMA = (
    "spender_id bigint, category_code bigint, period date, net_amount decimal(14,2)"
)


def month(number: int) -> date:
    return date(2023, number, 1)


@pytest.fixture
def breaks(spark):
    return lambda *known_breaks: create_small_df(
        spark, known_breaks, "category_code bigint, break_start date"
    )


def test_generic_rules_detect_violations(spark):
    df = create_small_df(
        spark, [(1, 5), (1, 13), (2, None), (None, 0)], "k int, month int"
    )
    assert values(rules.find_duplicate_keys(df, ["k"])) == [(1, 2)]
    assert values(rules.find_duplicate_keys(df, ["k", "month"])) == []
    assert values(rules.find_null_rows(df, "month")) == [(2, None)]
    assert values(rules.find_orphan_keys(df, "k", spark.range(2, 9), "id")) == [(1, 2)]
    violations = rules.find_constraint_violations(
        df, {"valid": "month BETWEEN 1 AND 12", "positive": "month > 0"}
    )
    assert values(violations) == [
        (1, 13, "valid"),
        (None, 0, "positive"),
        (None, 0, "valid"),
    ]


def test_only_failing_rows_are_stored_for_audit(spark, store):
    assert values(
        store_failures(store, "odd", spark.range(4), failing="id % 2 = 1")
    ) == [0, 1, 2, 3]
    assert values(spark.read.parquet(f"{store.root}/audit/odd")) == [1, 3]


def test_entry_checks_detect_violations(inputs, store, settings):
    lines = [
        line(net=1),
        line(net=-2, category_code=str(AIR), gross_amount="50"),
        line(net=3, registry_id="9"),
        line(net=4, vendor_doc="-", vendor_name=" "),
        line(net=5, category_code="99"),
        line(net=6, issued_at="2021-12-31"),
        line(net=-7),
        line(net=8, gross_amount="8.02"),
        line(net=9, gross_amount="9.01", party="red"),
    ]
    catalog = inputs(
        ledger_raw=lines, history_responses=[response()], category_rules=CATEGORY_RULES
    )
    warehouse = Warehouse(catalog, store, settings)
    fact = warehouse.save("fact")
    category_rules = warehouse.category_rules
    assert values(
        entries.find_integrity_violations(fact, category_rules, settings),
        "net_amount",
        "check_name",
        "severity",
    ) == [
        (3, "missing_version", "error"),
        (4, "missing_vendor", "error"),
        (5, "unclassified_category", "error"),
        (6, "issue_outside_calendar", "warn"),
    ]
    assert values(
        entries.find_forbidden_negatives(fact, category_rules), "net_amount"
    ) == [-7]
    assert values(entries.find_inconsistent_entries(fact), "net_amount") == [8]
    assert values(entries.party_drift(fact), "net_amount") == [9]
    assert values(
        versions.find_misassigned_versions(fact, warehouse.spender_dimension, settings),
        "assigned_key",
    ) == [None]
    coverage = entries.year_coverage(warehouse.bronze_totals, fact, [2023, 2024])
    assert values(coverage) == [(2023, 9, 9, True), (2024, 0, 0, False)]


@pytest.mark.parametrize(("faulty", "passed"), [(3, True), (4, False)])
def test_inconsistency_rate_threshold_is_inclusive(spark, faulty, passed):
    flagged_df = spark.range(1000).withColumn("is_inconsistent", F.col("id") < faulty)
    assert (
        entries.compute_inconsistency_rate(flagged_df, Decimal("0.003")).first().passed
        is passed
    )


def test_detects_version_window_violations(spark):
    def make_version(registry_id, version_no, party, start_year, end_year, is_current):
        return (
            registry_id,
            version_no,
            party,
            None,
            datetime(start_year, 1, 1),
            datetime(end_year, 1, 1),
            is_current,
        )

    dimension_rows = [
        *(
            make_version(1, 1, "A", 1900, 2023, False),
            make_version(1, 2, "B", 2023, 9999, True),
        ),
        *(
            make_version(2, 1, "A", 2023, 2023, False),
            make_version(2, 2, "A", 2024, 9999, False),
        ),
    ]
    schema = """registry_id int, version_no int, party string, state_code string, valid_from timestamp_ntz,
        valid_to timestamp_ntz, is_current boolean"""
    assert values(
        versions.find_version_window_violations(
            create_small_df(spark, dimension_rows, schema)
        )
    ) == [
        (2, 1, "empty_window"),
        (2, 2, "gap_or_overlap"),
        (2, 2, "unchanged"),
        (2, None, "current_count"),
    ]


def test_known_cases_count_contradictions(spark, inputs, store, settings):
    history = response(1, [event("RED"), event("BLUE", at="2023-03-15T10:15")])
    catalog = inputs(
        ledger_raw=[line(issued_at=f"2023-03-{day}") for day in (14, 15, 16)],
        history_responses=[history],
    )
    verified_changes = [
        (registry_id, date(2023, 3, 15), "RED", "BLUE") for registry_id in (1001, 1002)
    ]
    schema = (
        "registry_id bigint, change_date date, party_before string, party_after string"
    )
    cases = create_small_df(spark, verified_changes, schema)
    results = versions.check_known_cases(
        Warehouse(catalog, store, settings).attributed, cases, settings
    )
    counts = values(
        results, "registry_id", "entries_before", "entries_after", "contradictions"
    )
    assert counts == [(1001, 1, 2, 1), (1002, 0, 0, 0)]


def test_detects_series_and_activity_gaps(spark):
    measures = create_small_df(
        spark,
        [(1, 1, month(number), Decimal(0)) for number in (1, 4, 8)],
        MEASURES_SCHEMA,
    )
    assert values(
        series.flag_series_gaps(measures).filter("is_gap"), "month(period)"
    ) == [2, 3, 5, 6, 7]
    assert series.flag_series_gaps(measures.limit(0)).isEmpty()
    assert values(series.find_activity_gaps(measures)) == [(1, month(8), month(4), 3)]


def test_jump_detection_requires_three_prior_months_and_ignores_categories_with_known_breaks(
    spark, breaks
):
    monthly_spend = [100, 900, 100, 100, 100, 60, 170, 59, 171]
    rows = [
        (1, 1, month(number), Decimal(net))
        for number, net in enumerate(monthly_spend, 1)
    ]
    measures = create_small_df(spark, rows, MEASURES_SCHEMA)
    assert values(
        series.flag_series_jumps(measures, breaks()).filter("is_jump"), "period"
    ) == [month(8), month(9)]
    assert (
        series.flag_series_jumps(measures, breaks((1, None)))
        .filter("is_jump")
        .isEmpty()
    )


def test_high_spend_category_drops_are_flagged_until_first_known_break(spark, breaks):
    high_spend_by_month = {1: 400_000, 2: 400_000, 3: 400_000, 4: 100_000}
    rows = [
        (1, 1, month(number), Decimal(net))
        for number, net in high_spend_by_month.items()
    ]
    rows += [
        (1, 2, month(number), Decimal(1000 if number < 5 else 1))
        for number in range(1, 7)
    ]
    measures = create_small_df(spark, rows, MEASURES_SCHEMA)

    def find_drops(*known_breaks):
        return values(
            series.flag_category_drops(measures, breaks(*known_breaks)).filter(
                "is_drop"
            ),
            "category_code",
            "period",
        )

    assert find_drops() == [(1, month(5)), (1, month(6))]
    assert find_drops((1, month(6)), (1, month(9))) == [(1, month(5))]


def test_missing_high_volume_category_is_flagged_unless_it_has_known_break(
    spark, breaks
):
    rows = (
        [(1, 1, month(1), None)] * 100
        + [(1, 2, month(1), None)] * 99
        + [(1, 3, date(2024, 1, 1), None)]
    )
    measures = create_small_df(spark, rows, MEASURES_SCHEMA)
    assert values(
        series.flag_vanished_categories(measures, breaks()).filter("has_vanished"),
        "category_code",
    ) == [1]
    assert (
        series.flag_vanished_categories(measures, breaks((1, date(2024, 12, 1))))
        .filter("has_vanished")
        .isEmpty()
    )


def test_reconciliation_detects_mismatches_between_layers(inputs, store, settings):
    lines = [line(1, 10), line(2, 20), line(3, 60), make_closing_line()]
    warehouse = Warehouse(
        inputs(ledger_raw=lines, history_responses=map(response, (1, 2, 3))),
        store,
        settings,
    )
    fact = warehouse.save("fact")
    monthly = warehouse.save("monthly_deviation")
    views = warehouse.metric_views()
    ranked = warehouse.ranked(fact)
    misattribution = warehouse.party_misattribution

    def get_failed_checks(report):
        return values(report.filter("NOT passed"), "check_name")

    assert (
        get_failed_checks(
            reconciliation.fact_reconciliation(warehouse.bronze_totals, fact)
        )
        == []
    )
    duplicates_report = reconciliation.fact_reconciliation(
        warehouse.bronze_totals, fact.union(fact)
    )
    assert get_failed_checks(duplicates_report) == [
        "distinct_keys",
        "net_total",
        "row_count",
    ]
    assert (
        get_failed_checks(
            reconciliation.monthly_reconciliation(fact, monthly, settings)
        )
        == []
    )
    assert get_failed_checks(
        reconciliation.monthly_reconciliation(fact, monthly.limit(0), settings)
    ) == ["monthly_spend"]
    assert reconciliation.reconcile_allocations(monthly).isEmpty()
    misallocated_df = monthly.withColumn(
        "allocated_deviation", F.expr("allocated_deviation + 0.0101")
    )
    assert (
        values(reconciliation.reconcile_allocations(misallocated_df), "passed")
        == [False] * 3
    )
    incomplete_views = views | {
        "vendor_pareto": views["vendor_pareto"].filter("spender_id > 1")
    }
    assert get_failed_checks(
        reconciliation.metric_consistency(incomplete_views, ranked, misattribution)
    ) == ["vendor_pareto"]


@pytest.mark.parametrize(
    ("age", "outcome"),
    [
        (timedelta(hours=26), "pass"),
        (timedelta(hours=26, seconds=1), "warn"),
        (timedelta(hours=49), "error"),
    ],
)
def test_freshness_uses_unrounded_age(inputs, store, settings, age, outcome):
    catalog = inputs(ledger_raw=[line(loaded_at=NOW - age)])
    source_freshness = freshness.check_source_freshness(catalog, NOW)
    assert values(source_freshness, "source_name", "outcome") == [
        ("history", "error"),
        ("ledger", outcome),
    ]
    breaches = freshness.find_sla_breaches(
        Warehouse(catalog, store, settings).freshness_report
    )
    assert breaches.count() == (0 if outcome == "pass" else 4)
