"""Tests for warehouse metrics against hand-calculated expected values."""

import math
from collections import defaultdict
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tallyhawk.sources.frames import create_small_df
from tallyhawk.warehouse import queries
from tallyhawk.warehouse.export import export_views, register_views
from tallyhawk.warehouse.models import METRIC_VIEWS, STAR_MODELS, Warehouse
from tallyhawk.warehouse.scope import closed_periods, comparable_periods
from tests.helpers import run_named_sql, values
from tests.rows import (
    AIR,
    FUEL,
    CATEGORY_RULES,
    make_closing_line,
    event,
    line,
    response,
)

PARTY_SWITCH_EVENTS = [event("RED"), event("BLUE", at="2023-03-15T10:15")]


@pytest.fixture
def build(inputs, store, settings):
    """Return a factory for warehouses where March 2023 is comparable and spenders default to party RED in one state."""

    def make_warehouse(lines, histories=None, **overrides):
        responses = [
            response(spender_id, (histories or {}).get(spender_id))
            for spender_id in range(1, 9)
        ]
        catalog = inputs(
            ledger_raw=[*lines, make_closing_line()],
            history_responses=responses,
            category_rules=CATEGORY_RULES,
        )
        return Warehouse(catalog, store, replace(settings, **overrides))

    return make_warehouse


def test_deviation_is_allocated_by_spend_or_equally_when_total_is_zero(build):
    lines = [line(1, 100), line(2, 200), line(3, 300), line(4, 250), line(5, 50)]
    lines += [
        line(4, 750, issued_at="2023-03-16"),
        line(5, -50, issued_at="2023-03-16"),
    ]
    warehouse = build(
        lines, {4: PARTY_SWITCH_EVENTS, 5: PARTY_SWITCH_EVENTS}, alert_rank=2
    )
    monthly_df = warehouse.keep("monthly_deviation")
    assert values(
        monthly_df, "spender_id", "party", "deviation", "z_score", "allocated_deviation"
    ) == [
        (1, "RED", -100, -0.674491, -100),
        (2, "RED", 0, 0, 0),
        (3, "RED", 100, 0.674491, 100),
        (4, "BLUE", 800, 5.395926, 600),
        (4, "RED", 800, 5.395926, 200),
        (5, "BLUE", -200, -1.348982, -100),
        (5, "RED", -200, -1.348982, -100),
    ]
    alerts_df = warehouse.spender_metrics.filter("in_alert")
    assert values(
        alerts_df,
        "deviation_rank",
        "label",
        "trajectory",
        "months_spent",
        "relative_deviation",
    ) == [
        (1, "Ana (BLUE-AA)", "RED → BLUE", 1, 4.0),
        (2, "Ana (RED-AA)", "RED", 1, 0.5),
    ]
    errors = values(warehouse.party_misattribution, "party", "spend", "spend_error")
    assert errors == [("BLUE", 700, 300), ("RED", 900, -300)]


def test_medians_are_truncated_to_cents_and_single_peer_has_null_z_score(build):
    warehouse = build(
        [line(1, "1.00"), line(2, "1.07"), line(3, 5)], {3: [event(state="BB")]}
    )
    baseline = values(
        warehouse.compared_months.filter("spender_id = 1"),
        "peer_count",
        "peer_median",
        "peer_mad",
    )
    assert baseline == [(2, Decimal("1.03"), Decimal("0.03"))]
    assert values(
        warehouse.monthly_deviation.filter("spender_id = 3"), "deviation", "z_score"
    ) == [(0, None)]


def test_entry_on_party_switch_date_is_attributed_to_previous_party(build):
    lines = [
        line(1, 1, issued_at="2023-03-15T23:00"),
        line(1, 2, issued_at="2023-03-16"),
        line(1, 3, issued_at="2023"),
    ]
    fact_df = build(lines, {1: PARTY_SWITCH_EVENTS}).fact.filter("NOT is_office")
    assert values(fact_df, "net_amount", "party_at_spend") == [
        (1, "RED"),
        (2, "BLUE"),
        (3, "RED"),
    ]


def test_credits_can_push_vendor_hhi_above_one(build):
    amounts = {1: (75, 25), 2: (150, -50), 3: (5, -5)}
    lines = [
        line(spender_id, net, vendor_doc=str(doc))
        for spender_id in amounts
        for doc, net in enumerate(amounts[spender_id])
    ]
    assert values(build(lines).vendor_hhi, "spender_id", "hhi") == [
        (1, 0.625),
        (2, 2.5),
        (3, None),
    ]


def test_peers_without_category_spend_count_as_zero(build):
    warehouse = build(
        [
            line(1, 90, category_code=str(AIR), vendor_doc="2"),
            line(1, 10),
            line(2, 20),
            line(3, 30),
        ]
    )
    excess_df = warehouse.category_excess.filter("spender_id = 1")
    assert values(excess_df, "excess_rank", "category_code", "excess") == [
        (1, AIR, 90),
        (2, FUEL, -10),
    ]
    vendors_df = warehouse.vendor_pareto.filter("spender_id = 1")
    assert values(vendors_df, "vendor_position", "running_share") == [(1, 0.9), (2, 1)]


@pytest.mark.parametrize(
    ("latest", "first_break", "last_closed", "last_comparable"),
    [
        (date(2026, 9, 1), date(2025, 8, 1), date(2026, 5, 1), date(2025, 7, 1)),
        (date(2026, 9, 1), date(2025, 8, 2), date(2026, 5, 1), date(2025, 8, 1)),
        (date(2099, 1, 1), None, date(2026, 12, 1), date(2026, 12, 1)),
        (date(2023, 1, 1), date(2022, 1, 1), date(2022, 9, 1), None),
        (date(2022, 4, 1), None, None, None),
        (None, date(2025, 8, 1), None, None),
    ],
)
def test_periods_close_after_lag_and_are_comparable_before_series_break(
    settings, latest, first_break, last_closed, last_comparable
):
    closed = closed_periods(latest, settings)
    assert (closed.last, comparable_periods(closed, first_break).last) == (
        last_closed,
        last_comparable,
    )


def test_star_schema_build_is_idempotent(spark, awkward, store):
    first_run, second_run = (
        values(queries.star_schema_build(spark, awkward, store.root)) for _ in range(2)
    )
    assert first_run == second_run
    star_tables = {
        name: spark.read.parquet(f"{store.root}/{name}") for name in STAR_MODELS
    }
    assert star_tables["fact"].count() + star_tables["rejects"].count() == len(
        run_named_sql(awkward, "hashed_lines")
    )
    assert not any("person_id" in table.columns for table in star_tables.values())


def test_empty_ledger_yields_empty_views_and_one_context_row(
    spark, inputs, store, settings
):
    register_views(Warehouse(inputs(), store, settings))
    row_counts = {name: spark.table(name).count() for name in METRIC_VIEWS}
    assert row_counts == dict.fromkeys(METRIC_VIEWS, 0) | {"metric_context": 1}


def test_export_preserves_special_characters_and_overwrites_previous_output(
    spark, store
):
    rows = [(' a, "b\0"\\', 1), ("line\nbreak\r\n→ é ", 2), (None, 3)]
    export_views(
        {"view": create_small_df(spark, [("old", 0)], "name string, spend int")}, store
    )
    exports = export_views(
        {"view": create_small_df(spark, rows, "name string, spend int")}, store
    )
    assert values(exports["view", "csv"]) == values(exports["view", "parquet"]) == rows


def test_approx_baseline_rank_error_is_within_one_percent(spark, inputs):
    spender_ids = range(1, 3001)
    totals = sorted(spender_id**2 % 9973 for spender_id in spender_ids)
    input_dir = inputs(
        ledger_raw=[
            line(spender_id, total)
            for spender_id, total in zip(spender_ids, totals, strict=True)
        ]
        + [line(4000, 7)],
        history_responses=[
            *map(response, spender_ids),
            response(4000, [event(state="BB")]),
        ],
    ).folder
    large_group, singleton_group = (
        queries.approx_peer_baseline(spark, input_dir).orderBy("state_code").collect()
    )
    abs_deviations = sorted(abs(total - large_group.approx_median) for total in totals)
    low = math.floor(0.49 * len(totals)) - 1
    high = math.ceil(0.51 * len(totals)) - 1
    assert large_group.peer_count == len(totals)
    assert totals[low] <= large_group.approx_median <= totals[high]
    assert abs_deviations[low] <= large_group.approx_mad <= abs_deviations[high]
    assert singleton_group[2:] == (1, 7, 0)


def test_approx_distinct_counts_are_within_five_percent(spark, samples, awkward):
    for input_dir in (str(samples / "sf0.1"), awkward):
        groups = defaultdict(list)
        for entry in run_named_sql(input_dir, "keyed_entries"):
            for period in (entry["period"], None):
                groups[entry["category_code"], period].append(entry)
        estimates = queries.approx_vendor_counts(spark, input_dir).collect()
        assert {row[:2]: row.entry_count for row in estimates} == {
            key: len(group) for key, group in groups.items()
        }
        for row in estimates:
            for estimate, column in [
                (row.approx_vendors, "vendor_key"),
                (row.approx_spenders, "spender_id"),
            ]:
                assert estimate == pytest.approx(
                    len({entry[column] for entry in groups[row[:2]]} - {None}), rel=0.05
                )
