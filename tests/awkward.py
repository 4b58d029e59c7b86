"""Small random input tables that are dense with edge cases: ties, zero totals, nulls, duplicates and cycles.

All data is synthetic, and much of the text is intentionally malformed.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests import rows

MEMBER_IDS = range(1, 31)
COMPANY_IDS = [
    f"{root:08d}{branch:04d}00" for root in range(1, 21) for branch in (1, 2)
]

_AMOUNTS = [
    "100",
    "100",
    "100",
    "50",
    "0",
    "0.01",
    "1.07",
    "33.33",
    "250.5",
    " 75 ",
    "400000",
    "999999.99",
]
_INVALID_NUMBERS = [
    None,
    "",
    " ",
    "-1",
    "+1",
    "1.0",
    "1e1",
    "x",
    "1\n",
    "\t1",
    "１",
    "1" * 19,
]
_INVALID_AMOUNTS = [
    None,
    "",
    "n/a",
    "1.234",
    "1.",
    ".5",
    "+5",
    "1,5",
    "1e3",
    "12345678901",
    "5\n",
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    " ",
    "2024",
    "2023-02-30",
    "2023-03-10T25:00",
    "10/03/2023",
    "1899-12-31",
    "2099-12-31 23:59",
]
_NAMES = [
    "Pump Ltd",
    "pump ltd",
    " Pump Ltd ",
    "Café 12345678901",
    'A "b";\r\nc\0\\',
    "Ωμ 会",
    "😀",
    "￮",
    None,
    "",
]
_DOCS = [
    *COMPANY_IDS[:12],
    "00.000.001/0001-00",
    "000.000.010-00",
    "00000001000",
    "123",
    "n/a",
    None,
    " ",
]
_PARTIES = ["RED", "RED", "BLUE", "BLUE", "GREEN", " RED ", "red", "", None]
_STATES = ["AA", "AA", "AA", "BB", "BB", "CC", " ", None]
_CATEGORIES = [rows.FUEL, rows.FUEL, rows.AIR, 22, 23]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    snapshots = _generate_snapshots(rng)
    return {
        "ledger_raw": _generate_ledger(rng),
        "history_responses": _generate_responses(rng),
        "category_rules": [
            *rows.CATEGORY_RULES,
            {"category_code": 22, "category_name": "Fuel", "expense_group": "Road"},
            {"category_code": 24, "category_name": "Unused"},
        ],
        "publication_breaks": [
            {"category_code": 23, "break_start": None},
            {
                "category_code": rows.AIR,
                "break_start": date(2024, 2, rng.choice([1, 15])),
            },
            {"category_code": rows.AIR, "break_start": date(2025, 1, 1)},
        ],
        "expense_entries": [
            rows.make_entry(entry_id, **_generate_entry_fields(rng))
            for entry_id in range(10, 610, 2)
        ],
        "entry_changes": _generate_changes(rng),
        "spenders": [
            rows.make_spender(
                spender_id,
                spender_name=f"Member {spender_id % 11}",
                card_number=rng.choice([None, "7"]),
            )
            for spender_id in range(1, 15)
        ],
        "payees": [
            rows.make_payee(
                payee_id, rng.choice(_DOCS), rng.choice(_NAMES) or "Unnamed"
            )
            for payee_id in range(1, 41)
        ],
        "companies": [
            rows.company(company_id, legal_name=rng.choice(_NAMES))
            for company_id in rng.sample(COMPANY_IDS, 30)
        ],
        "company_partners": _generate_partners(rng),
        "alert_snapshots": snapshots,
        "audit_decisions": _generate_decisions(rng, snapshots),
    }


def _generate_ledger(rng: Random) -> list[dict]:
    months = [f"2023-{month:02d}" for month in (2, 3, 4, 6, 7, 8, 9, 12)] + [
        "2024-01",
        "2024-02",
        "2024-03",
    ]
    lines = [rows.make_closing_line("2024-08"), rows.line(1, period="2021-05")]
    for _ in range(700):
        period = rng.choice(months)
        category = rng.choice(_CATEGORIES)
        line = rows.line(
            rng.choice(MEMBER_IDS),
            rng.choice([*_AMOUNTS, "-100", "-0.02"]),
            period,
            category_code=str(category),
            category_name=rng.choice(_NAMES),
            issued_at=f"{period}-{rng.choice(['01', '10', '20'])}{rng.choice(['', ' 10:15', 'T23:59:59'])}",
            party=rng.choice(_PARTIES),
            vendor_name=rng.choice(_NAMES),
            vendor_doc=rng.choice(_DOCS),
            document_id=rng.choice(["0", "00", " 7", "", None]),
            spec_code=rng.choice(["0", "1", None]),
            card_number=rng.choice(["8", " ", None]),
            loaded_at=rows.LOADED_AT
            - timedelta(days=rng.randrange(3), microseconds=rng.randrange(10**6)),
        )
        lines += [
            _corrupt_line(rng, line) if rng.random() < 0.3 else line
        ] * rng.choice([1] * 12 + [2, 3])
    offsetting_lines = [
        rows.line(1, net, "2023-10", issued_at=f"2023-10-{day}")
        for net, day in [(5, "01"), (-5, "20")]
    ]
    tied_lines = [rows.line(member_id, period="2023-11") for member_id in (31, 32, 33)]
    mismatched_id_lines = [
        rows.line(32, registry_id="9999"),
        rows.line(2, registry_id="1005"),
    ]
    return lines + offsetting_lines + tied_lines + mismatched_id_lines


def _corrupt_line(rng: Random, line: dict) -> dict:
    edge_case_values = {
        "spender_id": [*_INVALID_NUMBERS, " 001 "],
        "registry_id": [*_INVALID_NUMBERS, "1002", "9999", "01003"],
        "category_code": [*_INVALID_NUMBERS, "9" * 18],
        "term": [*_INVALID_NUMBERS, "56", "057"],
        "period_month": [*_INVALID_NUMBERS, "0", "13", "9" * 18],
        "period_year": [*_INVALID_NUMBERS, "1999", "2100"],
        "instalment": _INVALID_NUMBERS,
        "net_amount": _INVALID_AMOUNTS,
        "gross_amount": _INVALID_AMOUNTS + _AMOUNTS,
        "disallowed_amount": [*_INVALID_AMOUNTS, "0.01", "0.02"],
        "issued_at": _EDGE_CASE_TIMESTAMPS,
        "refunded_at": _EDGE_CASE_TIMESTAMPS,
        "state_code": ["NA", " NA ", None],
        "spender_name": _NAMES,
    }
    return line | {
        field: rng.choice(edge_case_values[field])
        for field in rng.sample(list(edge_case_values), 2)
    }


def _generate_responses(rng: Random) -> list[dict]:
    def generate_history() -> list[dict]:
        timestamps = [
            f"2023-{month:02d}-10T{time}"
            for month in (1, 3, 6, 9)
            for time in ("00:00", "10:15")
        ]
        return [
            rows.event(
                rng.choice(_PARTIES),
                rng.choice(_STATES),
                rng.choice([*timestamps, "2023-02-01", "2023-09-03T00:30", None]),
                term=rng.choice([55, 56, 57, 57, 57, " 57"]),
                name=rng.choice(_NAMES),
                note=rng.choice(_NAMES),
            )
            for _ in range(rng.randrange(9))
        ]

    failures = [
        {"http_status": 503},
        {"http_status": None, "body": None},
        {"body": '{"data": [{"id"'},
    ]
    failures += [
        {"body": body}
        for body in ('{"data": [1]}', '{"data": []} x', '{"data": null}', "[]")
    ]
    earlier_run = [
        rows.response(member_id, generate_history(), run_at=datetime(2026, 9, 1))
        for member_id in [*MEMBER_IDS, 77]
    ]
    later_run = [
        rows.response(member_id, generate_history(), **rng.choice([{}] * 8 + failures))
        for member_id in MEMBER_IDS
    ]
    mid_month_change = rows.response(
        1, [rows.event(), rows.event("BLUE", "BB", "2023-10-10")], registry_id=" 01001 "
    )
    tied_member_responses = [
        rows.response(member_id, [rows.event(state="DD")]) for member_id in (31, 32, 33)
    ]
    return [
        *earlier_run,
        *later_run,
        mid_month_change,
        *tied_member_responses,
        rows.response(registry_id="x"),
    ]


def _generate_entry_fields(rng: Random) -> dict:
    return {
        "net": rng.choice(["100", "100", "-100", "0", "0.01", "33.33"]),
        "year": rng.choice([2023] * 8 + [2024] * 8 + [2019, 2204]),
        "period_month": rng.choice([1, 2, 3, 13]),
        "spender_id": rng.randrange(1, 19),
        "payee_id": rng.choice([None, 1, *range(1, 44)]),
        "category_code": rng.choice(_CATEGORIES),
        "party": rng.choice(_PARTIES),
        "state_code": rng.choice([*_STATES, "NA"]),
        "term": rng.choice([56, 57, 57, 57]),
        "issued_at": rng.choice(
            [None, datetime(2023, 9, 3, 0, 30), datetime(2024, 3, 1, 23, 59)]
        ),
        "refund_amount": rng.choice([None, Decimal(1)]),
        "passenger": rng.choice(_NAMES),
    }


def _generate_changes(rng: Random) -> list[dict]:
    changes = [
        rows.make_change(
            sequence,
            rng.choice([10, rng.randrange(700), rng.randrange(590, 640)]),
            changed_at=datetime(rng.choice([2023, 2024, 2025]), 1, 1),
            **_generate_entry_fields(rng),
        )
        for sequence in range(200)
    ]
    with_duplicates = changes + rng.sample(changes, 30)
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_partners(rng: Random) -> list[dict]:
    shares = [None, 0.0, 10.0, 25.0, 50.0, 50.0, 100.0]
    names = [
        "José  Silva",
        "JOSE SILVA",
        " jose silva",
        *(f"Owner {i}" for i in range(12)),
    ]
    person_partners = [
        rows.make_person_partner(
            rng.choice(COMPANY_IDS),
            rng.choice(names),
            rng.choice(shares),
            rng.choice([None, "", "***.1-**"]),
        )
        for _ in range(60)
    ]
    company_partners = [
        rows.make_company_partner(
            *rng.choices(COMPANY_IDS[:20], k=2), rng.choice(shares)
        )
        for _ in range(25)
    ]
    foreign_partner = rows.make_company_partner(COMPANY_IDS[0], COMPANY_IDS[-1]) | {
        "partner_type": "ESTRANGEIRO"
    }
    partners = [
        *person_partners,
        *company_partners,
        rows.make_company_partner(COMPANY_IDS[3], COMPANY_IDS[3]),
        foreign_partner,
    ]
    second_roles = [
        row | {"partner_role": "Manager"} for row in rng.sample(partners, 5)
    ]
    return partners + second_roles + rng.sample(partners, 8)


def _generate_snapshots(rng: Random) -> list[dict]:
    return [
        rows.make_alert(
            member_id,
            loaded_at,
            rng.randrange(1, 6),
            spender_name=rng.choice(["Ana", "ana"]),
            published_at=loaded_at + timedelta(hours=rng.choice([1, 25])),
        )
        for loaded_at in (datetime(2026, 8, day) for day in range(10, 18))
        for member_id in rng.sample(MEMBER_IDS, 8)
    ]


def _generate_decisions(rng: Random, snapshots: list[dict]) -> list[dict]:
    verdicts = [
        "em_analise",
        "sem_irregularidade",
        "encaminhado",
        "Encaminhado",
        "em_analise ",
    ]
    return [
        rows.make_decision(
            decision_id,
            rng.choice([alert["spender_id"]] * 5 + [99]),
            rng.choice(verdicts),
            data_as_of=alert["data_as_of"],
            recorded_at=datetime(2026, 9, rng.randrange(1, 4)),
            note=rng.choice(_NAMES),
        )
        for decision_id, alert in enumerate(rng.choices(snapshots, k=90))
    ]
