"""Query tests on small datasets, with expected results calculated by hand from the definitions."""

from datetime import date, datetime, timedelta
from statistics import correlation

import pytest

from tallyhawk.queries import discover_queries
from tests import rows
from tests.helpers import assert_same_rows, run_queries_concurrently, write_tables
from tests.rows import (
    AIR,
    FUEL,
    LOADED_AT,
    make_alert,
    make_entry,
    event,
    make_company_partner,
    make_person_partner,
    line,
    response,
)

PUMP, TAXI = "11111111000111", "12345678901"
A = "11111111000111"
A_BRANCH = "11111111000222"
B = "22222222000122"
C = "33333333000133"
HOLDING = "44444444000144"
EARLIER = LOADED_AT - timedelta(days=1)
LATER = LOADED_AT + timedelta(hours=1)
MARCH = date(2023, 3, 1)
DECEMBER = date(2023, 12, 1)


def ledger() -> dict[str, list[dict]]:
    """Build the ledger input tables.

    Members in state AA spend 10, 20, 30, 40, 50 and 450 in March, and 100 and 60 in April. State BB has one member.
    """
    taxi_fields = {"vendor_doc": TAXI, "vendor_name": f"Taxi {TAXI}"}
    air_fields = {"category_code": str(AIR), "category_name": "Air fares"}
    top_spender_lines = [
        line(6, " 200 "),
        *[line(6, 100, **taxi_fields)] * 2,
        line(6, 30, **air_fields),
        line(6, 15, **air_fields, **taxi_fields),
    ]
    other_lines = [
        line(6, 5, **air_fields, vendor_doc=TAXI, vendor_name="A cab"),
        line(7, 9),
        rows.make_closing_line(),
    ]
    other_lines += [line(spender_id, 10 * spender_id) for spender_id in range(1, 6)] + [
        line(1, 100, "2023-04"),
        line(2, 60, "2023-04"),
    ]
    histories = [*map(response, range(1, 7)), response(7, [event("BLUE", "BB")])]
    return {
        "ledger_raw": top_spender_lines + other_lines,
        "history_responses": histories,
        "category_rules": rows.CATEGORY_RULES,
    }


def make_operational_tables() -> dict[str, list[dict]]:
    """Build the operational input tables.

    Company roots A and B tie for the most owners. Eva has a null document ID, and Ivo owns C through a holding company.
    """
    saturday = datetime(2024, 3, 2)
    monday = datetime(2024, 3, 4)
    entries = [
        make_entry(1, "10", payee_id=1, issued_at=saturday),
        make_entry(2, "20", payee_id=2, issued_at=monday),
        make_entry(3, "30", payee_id=3, issued_at=monday),
        make_entry(4, "15", payee_id=4, issued_at=monday),
        make_entry(5, "25", payee_id=None, party=""),
        make_entry(
            6, "7", 2023, payee_id=1, spender_id=2, category_code=AIR, party="BLUE"
        ),
        make_entry(
            7, "2", 2023, payee_id=2, spender_id=2, category_code=AIR, party="BLUE"
        ),
    ]
    partners = [
        make_person_partner(company, "Eva", doc=None) for company in (A, A_BRANCH, B)
    ]
    partners += [
        make_person_partner(A, "Ivo", doc="i"),
        make_person_partner(B, "Lia", doc="l"),
    ]
    partners += [
        make_company_partner(C, HOLDING),
        make_person_partner(HOLDING, "Ivo", doc="i"),
    ]
    vendors = [(A, "A"), (A_BRANCH, "A"), (B, "B"), (C, "C")]
    return {
        "expense_entries": entries,
        "spenders": [rows.make_spender(1), rows.make_spender(2)],
        "payees": [
            rows.make_payee(payee_id, *vendor)
            for payee_id, vendor in enumerate(vendors, start=1)
        ],
        "companies": [rows.company(company) for company in (A, A_BRANCH, B, C)],
        "company_partners": partners,
        "alert_snapshots": [
            make_alert(1, EARLIER),
            make_alert(1),
            make_alert(2),
            make_alert(3, published_at=LATER),
        ],
    }


MEAN_RANKS = [5, 7, 5, 4, 3, 1, 2]
MEDIAN_RANKS = [5, 7, 5, 3, 2, 1, 4]
STATE_AA = ("AA", 13 / 14, 4, 90.0, 57.5, 10, 450)
STATE_BB = ("BB", 0.0, 1, 9.0, 9.0, 9, 9)

# Maps each query name to (filter condition, columns to compare, expected rows).
EXAMPLES = {
    "baseline_comparison": (
        "true",
        "*",
        [
            (1, -70.0, -5.0, 5, 5, 0, False),
            (2, -100.0, -35.0, 7, 7, 0, False),
            (3, -70.0, -5.0, 5, 5, 0, False),
            (4, -60.0, 5.0, 4, 3, 1, False),
            (5, -50.0, 15.0, 3, 2, 1, False),
            (6, 350.0, 415.0, 1, 1, 0, False),
            (7, 0.0, 0.0, 2, 4, -2, False),
        ],
    ),
    "baseline_agreement": (
        "true",
        "*",
        [(3, 1, 769 / 9, 379 / 9, 7, 7, correlation(MEAN_RANKS, MEDIAN_RANKS))],
    ),
    "party_baseline_comparison": ("true", "*", [("RED", 6, 8, 0.0, 48.75, 1, 1)]),
    "baseline_gap_extremes": (
        "true",
        "*",
        [
            ("high", 1, *STATE_AA),
            ("high", 2, *STATE_BB),
            ("low", 1, *STATE_BB),
            ("low", 2, *STATE_AA),
        ],
    ),
    "party_deviation": (
        "true",
        "*",
        [
            ("RED", 6, 8, 760, 390, 48.75, True, 1),
            ("BLUE", 1, 1, 9, 0, 0.0, False, None),
        ],
    ),
    "alert_drilldown": (
        "spender_id = 6",
        "*",
        [
            (6, "category", 1, 1, str(FUEL), 400, 335, 400 / 450),
            (6, "category", 2, 1, str(AIR), 50, 50, 50 / 450),
            (6, "vendor", 1, 1, PUMP, 230, None, 230 / 450),
            (6, "vendor", 2, 1, TAXI, 220, None, 1.0),
        ],
    ),
    "metric_trace": (
        "spender_id = 6",
        "entry_position raw_net_amount deviation_sum mart_spend entry_spend reconciles",
        [
            (position, raw_amount, 415, 450, 450, True)
            for position, raw_amount in enumerate(
                [" 200 ", "100", "100", "30", "15"], start=1
            )
        ],
    ),
    "metric_context": (
        "true",
        "*",
        [(MARCH, date(2023, 4, 1), 2, DECEMBER, LOADED_AT, 3.0, True, 0, None, None)],
    ),
    "vendor_dimension": (
        "true",
        "vendor_key doc_kind vendor_name spelling_count first_period last_period",
        [
            (PUMP, "CNPJ", "Pump Ltd", 1, MARCH, DECEMBER),
            (TAXI, "CPF", f"Taxi {TAXI}", 2, MARCH, MARCH),
        ],
    ),
    "category_dimension": (
        "true",
        "*",
        [(FUEL, "Fuel", "Road", False, None), (AIR, "Air fares", "Air", True, None)],
    ),
    "personal_data_census": ("true", "*", [("CNPJ", 1, 0), ("CPF", 1, 1)]),
    "person_id_leak_check": (
        "true",
        "spender_id category_code doc_exposed name_exposed",
        [(6, FUEL, True, True), (6, AIR, True, True)],
    ),
    "common_owner_vendors": (
        "true",
        "*",
        [(1, FUEL, "Eva", None, 2, 3, 60, 0.6), (1, FUEL, "Ivo", "i", 2, 3, 45, 0.45)],
    ),
    "owner_groups": (
        "true",
        "partner_name partner_doc company_count",
        [("Eva", None, 3), ("Ivo", "i", 2)],
    ),
    "indirect_owners": ("true", "company_id partner_name", [(C, "Ivo")]),
    "top_spenders": (
        "true",
        "top_position spender_name party entry_count string(mean_ticket) spend",
        [
            (1, "Member 1", "RED", 4, "18.75", 75),
            (2, "Member 1", "", 1, "25.00", 25),
            (3, "Member 2", "BLUE", 2, "4.50", 9),
        ],
    ),
    "top_vendors": ("true", "*", [(1, "A", 4, 39), (2, "B", 1, 30), (3, "C", 1, 15)]),
    "top_categories": ("true", "*", [(1, "Fuel", 5, 100), (2, "Air fares", 2, 9)]),
    "top_parties": ("true", "*", [(1, "RED", 4, 75), (2, "BLUE", 2, 9)]),
    "weekend_share": ("true", "*", [(True, 1, 10, 25), (False, 3, 65, 75)]),
    "avg_monthly_cost": ("true", "spender_months string(avg_cost)", [(2, "54.50")]),
    "load_summary": ("true", "*", [(2, 4, 2, 7, 109)]),
    "partition_profile": (
        "true",
        "period_year entry_count spend",
        [(2023, 2, 9), (2024, 5, 100)],
    ),
    "alert_history": (
        "spender_id < 3",
        "*",
        [
            (1, "Member 1", EARLIER, LOADED_AT, 2),
            (2, "Member 2", LOADED_AT, LOADED_AT, 1),
        ],
    ),
    "recent_publications": (
        "true",
        "*",
        [
            (1, LATER, LOADED_AT, 1, 3),
            (2, LOADED_AT, LOADED_AT, 2, 2),
            (3, EARLIER, EARLIER, 1, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def build_example_query(name: str):
        condition, columns, _ = EXAMPLES[name]
        return (
            lambda *args: discover_queries()[name](*args)
            .filter(condition)
            .selectExpr(*columns.split())
        )

    input_dir = write_tables(
        tmp_path_factory.mktemp("examples"), ledger() | make_operational_tables()
    )
    return run_queries_concurrently(
        spark, {name: build_example_query(name) for name in EXAMPLES}, input_dir
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result()[1], EXAMPLES[name][2])
