"""Factories for input rows. All names, tax IDs and keys in the tests are synthetic."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count

NOW = datetime(2026, 10, 7, 9)
LOADED_AT = datetime(2026, 10, 7, 6)
PSEUDONYM_KEY = "made-up-test-key"

FUEL, AIR = 21, 701

CATEGORY_RULES = [
    {
        "category_code": FUEL,
        "category_name": "Fuel",
        "expense_group": "Road",
        "allows_negative": False,
    },
    {
        "category_code": AIR,
        "category_name": "Air fares",
        "expense_group": "Air",
        "allows_negative": True,
    },
]

_id_counter = count(1)


def line(spender=1, net="100", period="2023-03", **fields) -> dict:
    """Build a valid, unique ledger line for a member, with registry_id = spender_id + 1000."""
    year, month = period.split("-")
    return {
        "spender_id": str(spender),
        "registry_id": str(1000 + spender),
        "spender_name": f"Member {spender}",
        "person_id": "00000000191",
        "party": "RED",
        "state_code": "AA",
        "term": "57",
        "category_code": str(FUEL),
        "category_name": "Fuel",
        "vendor_name": "Pump Ltd",
        "vendor_doc": "11.111.111/0001-11",
        "invoice_number": str(next(_id_counter)),
        "issued_at": f"{period}-10T00:00:00",
        "gross_amount": str(net),
        "disallowed_amount": "0",
        "net_amount": str(net),
        "period_year": year,
        "period_month": month,
        "file_year": int(year),
        "loaded_at": LOADED_AT,
        **fields,
    }


def make_closing_line(period="2023-12") -> dict:
    """Build an office ledger line (never ranked) that closes all periods at least four months before `period`."""
    return line(900, period=period, registry_id=None, state_code="NA")


def event(party="RED", state="AA", at="2023-02-01T00:00", **fields) -> dict:
    return {
        "id": 1,
        "name": "Ana",
        "party": party,
        "state_code": state,
        "term": 57,
        "event_at": at,
        **fields,
    }


def response(spender=1, events=None, **fields) -> dict:
    return {
        "response_id": next(_id_counter),
        "registry_id": str(1000 + spender),
        "run_at": LOADED_AT,
        "attempt": 1,
        "http_status": 200,
        "body": json.dumps(
            {"data": [event()] if events is None else events, "links": []}
        ),
        **fields,
    }


def make_entry(entry_id, net="100", year=2024, **fields) -> dict:
    return {
        "entry_id": entry_id,
        "spender_id": 1,
        "payee_id": 1,
        "category_code": FUEL,
        "party": "RED",
        "state_code": "AA",
        "term": 57,
        "gross_amount": Decimal(net),
        "net_amount": Decimal(net),
        "period_month": 3,
        "period_year": year,
        **fields,
    }


def make_change(change_seq, entry_id, net="100", year=2024, **fields) -> dict:
    return {
        "change_seq": change_seq,
        "changed_at": LOADED_AT,
        **make_entry(entry_id, net, year, **fields),
    }


def make_spender(spender_id=1, **fields) -> dict:
    return {
        "spender_id": spender_id,
        "spender_name": f"Member {spender_id}",
        "created_at": LOADED_AT,
        **fields,
    }


def make_payee(payee_id=1, doc="11.111.111/0001-11", name="Pump Ltd") -> dict:
    return {"payee_id": payee_id, "vendor_doc": doc, "vendor_name": name}


def company(company_id, **fields) -> dict:
    return {"company_id": company_id, "legal_name": f"{company_id} Ltd", **fields}


def make_company_partner(company_id, holding_id, share_pct=100.0) -> dict:
    return make_person_partner(
        company_id, f"{holding_id} Ltd", share_pct, holding_id
    ) | {"partner_type": "PESSOA_JURIDICA"}


def make_person_partner(
    company_id, name, share_pct=100.0, doc="***.000.001-**"
) -> dict:
    return {
        "company_id": company_id,
        "partner_type": "PESSOA_FISICA",
        "partner_doc": doc,
        "partner_name": name,
        "share_pct": share_pct,
    }


def make_alert(spender_id, data_as_of=LOADED_AT, rank=1, **fields) -> dict:
    return {
        "data_as_of": data_as_of,
        "spender_id": spender_id,
        "spender_name": f"Member {spender_id}",
        "state_code": "AA",
        "deviation_rank": rank,
        "deviation_sum": Decimal(1000),
        "relative_deviation": Decimal("0.5"),
        "months_above": 5,
        "months_spent": 10,
        "window_start": date(2023, 2, 1),
        "window_end": date(2023, 11, 1),
        "published_at": data_as_of,
        **fields,
    }


def make_decision(decision_id, spender_id=1, verdict="em_analise", **fields) -> dict:
    return {
        "decision_id": decision_id,
        "spender_id": spender_id,
        "data_as_of": LOADED_AT,
        "verdict": verdict,
        "recorded_by": "someone",
        "recorded_at": LOADED_AT,
        **fields,
    }


def make_valid_tables() -> dict[str, list[dict]]:
    """Build valid input tables covering two years of steady spending by six members."""
    months = [(year, month) for year in (2023, 2024) for month in range(1, 13)]
    members = range(1, 7)
    lines = [
        line(
            member,
            100 * member + month,
            f"{year}-{month:02d}",
            loaded_at=LOADED_AT - timedelta(hours=2024 - year),
        )
        for year, month in months
        for member in members
    ]
    return {
        "ledger_raw": lines,
        "history_responses": list(map(response, members)),
        "category_rules": CATEGORY_RULES,
    }
